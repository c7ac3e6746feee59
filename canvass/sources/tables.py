"""Readers for Parquet input tables and the tab-separated snapshot file."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from canvass.schema import SNAPSHOT_COLUMNS, SNAPSHOT_TYPES, to_ddl


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_snapshot_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a trusted tab-separated snapshot, failing fast on an invalid header or a malformed line.

    The header may use another naming convention for the 29 columns, such as ``ID`` or ``MntWines``.
    """
    options = {"sep": "\t", "header": True}
    header = spark.read.options(**options).csv(path).columns
    if [_normalise_column_name(name) for name in header] != [
        _normalise_column_name(name) for name in SNAPSHOT_COLUMNS
    ]:
        raise ValueError(
            f"{path} does not have the {len(SNAPSHOT_COLUMNS)} snapshot columns: {header}"
        )
    schema = to_ddl(dict(zip(header, SNAPSHOT_TYPES.values())))
    reader = spark.read.schema(schema).options(
        **options, mode="FAILFAST", enforceSchema=False
    )
    return reader.csv(path).toDF(*SNAPSHOT_COLUMNS)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, such as fitted parameters or settings.

    Converting through Arrow produces a local relation, so Spark knows its size and can scan it
    without starting a Python worker.
    """
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(to_arrow_table(rows, struct_type), struct_type)


def to_arrow_table(rows: Iterable[Sequence | Mapping], schema: StructType) -> pa.Table:
    """Convert rows to an Arrow table whose types match the given Spark schema."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def _normalise_column_name(name: str) -> str:
    return name.lower().replace("_", "").removeprefix("customer")
