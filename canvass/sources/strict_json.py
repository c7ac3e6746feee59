"""Standards-compliant JSON serialization: NaN and infinite values are written as null."""

from __future__ import annotations

import json
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, transform, transform_values, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
)

from canvass.functions.numeric import finite_or_null


def dumps(document: Any) -> str:
    """Serialize a small document, which may contain NumPy values and dates, to strict JSON."""
    raw_json = json.dumps(document, default=_json_default)
    sanitized = json.loads(raw_json, parse_constant=lambda _: None)
    return json.dumps(sanitized, indent=2, ensure_ascii=False, allow_nan=False)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write a DataFrame of any size as strict JSON Lines, including null fields."""
    columns = [
        _to_json_safe(col(field.name), field.dataType).alias(field.name)
        for field in df.schema
    ]
    df.select(columns).write.json(path, ignoreNullFields=False)


def _json_default(value: Any) -> Any:
    return value.tolist() if isinstance(value, np.ndarray | np.generic) else str(value)


def _to_json_safe(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, DoubleType | FloatType):
        return finite_or_null(value)
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: _to_json_safe(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return transform_values(
            value, lambda _, element: _to_json_safe(element, data_type.valueType)
        )
    if isinstance(data_type, StructType):
        fields = [
            _to_json_safe(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return when(value.isNotNull(), struct(fields))
    return value
