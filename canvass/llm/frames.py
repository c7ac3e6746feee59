"""DataFrame helpers that avoid shuffling text and mitigate skew from hot keys."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from canvass.sources.scratch import materialize

BLOOM_FILTER_WORDS = 1 << 20

_BLOOM_BITS_PER_KEY = 4
_MAX_HOT_KEYS = 1000
_ROWS_PER_SALT = 100
_MAX_SALTS = 2048


def pack_row(df: DataFrame, *exclude_cols: str) -> Column:
    """Pack the columns into a struct named ``row`` to avoid name collisions with intermediate columns.

    If ``exclude_cols`` covers every column, all columns are packed.
    """
    names = df.drop(*exclude_cols).columns or df.columns
    return F.struct(*("`" + name.replace("`", "``") + "`" for name in names)).alias(
        "row"
    )


def unpack_row(df: DataFrame, result_cols: Mapping[str, Column]) -> DataFrame:
    """Select the fields of ``row`` followed by ``result_cols``, which replace fields of the same name."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        *(column.alias(name) for name, column in result_cols.items()),
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    packed = df.select(pack_row(df), struct.alias("result"))
    return unpack_row(
        packed,
        {name: col("result")[name] for name in packed.schema["result"].dataType.names},
    )


class BloomFilter:
    """A Bloom filter built from DataFrame operations, for matching rows by key without shuffling them.

    It has no false negatives. It is stored as a table of at most ``words`` 64-bit words, so it can be
    broadcast regardless of the number of keys. Above about six keys per word the false positive rate
    climbs, which slows the caller's exact check but never changes the result.
    """

    def __init__(
        self, rows: DataFrame, *key: Column | str, words: int = BLOOM_FILTER_WORDS
    ):
        self._words = words
        word_index, mask = self._address(key)
        self._table = materialize(
            rows.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
        )

    def flag(self, rows: DataFrame, output_col: str, *key: Column | str) -> DataFrame:
        """Add a boolean column that is false only if the key is definitely not in the filter."""
        word_index, mask = self._address(key)
        might_contain = coalesce(col("_bits").bitwiseAND(mask) == mask, lit(False))
        joined = rows.join(broadcast(self._table), word_index == col("_word"), "left")
        return joined.withColumn(output_col, might_contain).drop("_word", "_bits")

    def _address(self, key: tuple[Column | str, ...]) -> tuple[Column, Column]:
        key_hash = xxhash64(*key)
        bit_positions = (
            shiftrightunsigned(key_hash, 58 - 6 * i).bitwiseAND(63)
            for i in range(_BLOOM_BITS_PER_KEY)
        )
        bits = (
            call_function("shiftleft", lit(1).cast("long"), position.cast("int"))
            for position in bit_positions
        )
        return pmod(key_hash, lit(self._words)), reduce(
            lambda mask, bit: mask.bitwiseOR(bit), bits
        )


def salted_join(
    rows: DataFrame, groups: DataFrame, key: str, size_col: str, salt_by: Column
) -> DataFrame:
    """Join ``rows`` to ``groups`` (one row per key), salting hot keys to spread them across tasks.

    ``groups`` should be materialized, with each group's row count in ``size_col``. Only the 1,000
    largest groups are salted, which keeps the broadcast small; any other holds under 0.1% of the rows.
    """
    hot_keys = broadcast(
        groups.filter(col(size_col) > _ROWS_PER_SALT)
        .orderBy(desc(size_col), key)
        .limit(_MAX_HOT_KEYS)
        .select(
            key,
            least(ceil(col(size_col) / _ROWS_PER_SALT), lit(_MAX_SALTS)).alias(
                "_salts"
            ),
        )
    )
    num_salts = coalesce("_salts", lit(1))
    salted_rows = rows.join(hot_keys, key, "left").withColumn(
        "_salt", pmod(xxhash64(salt_by), num_salts)
    )
    replicated_groups = groups.join(hot_keys, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_rows.drop("_salts")
        .join(replicated_groups.drop("_salts"), [key, "_salt"])
        .drop("_salt")
    )


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_labelled: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return ``id``, ``text`` and ``label`` for a deterministic sample of at most ``max_labelled`` labelled ids.

    Null ids and labels other than 0 and 1 are ignored, and an id with both labels resolves to 1. The
    limit allows the labels to be broadcast, so the corpus is scanned once and never shuffled.
    """
    sampled_labels = (
        labels.select(
            col(id_col).alias("id"), col(label_col).cast("int").alias("label")
        )
        .filter(col("id").isNotNull() & col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("id"), "id")
        .limit(max_labelled)
    )
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    return texts.join(broadcast(materialize(sampled_labels)), "id")
