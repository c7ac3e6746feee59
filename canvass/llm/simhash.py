"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002), indexed in sharded BK-trees.

Identical fingerprints are deduplicated first. However the bits are divided into blocks, two fingerprints
within Hamming distance ``r`` differ in at most ``r`` blocks (Manku, Jain and Das Sarma, 2007), so a
fingerprint only needs to probe the trees that match it on some combination of all but ``r`` blocks.
Buckets are hash-partitioned into shards, and an oversized shard is split into parts whose trees are
broadcast and probed by the other parts. No match is missed and no task holds more than a few parts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    lower,
    lpad,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from canvass.llm.bk_tree import BKForest
from canvass.llm.components import connected_components
from canvass.llm.frames import (
    BLOOM_FILTER_WORDS,
    BloomFilter,
    pack_row,
    salted_join,
    unpack_row,
)
from canvass.llm.shingles import hash_shingles_batch
from canvass.llm.texts import text_function
from canvass.sources.scratch import materialize

_MAX_MASKS = 64
_BYTE_LSB_MASK = 0x0101010101010101


@dataclass(frozen=True)
class SimHashConfig:
    """Near-duplicate criteria and search partitioning. The size settings affect performance only, never results."""

    shingle_words: int = 3
    max_distance: int = 3
    shard_size: int = 16_384
    """Upper bound on the average number of fingerprints in the trees of one shard part."""
    bucket_size: int = 256
    """More blocks are used once unrelated fingerprints would grow a tree beyond this size."""
    broadcast_nodes: int = 1_000_000
    """Broadcast threshold for the trees of oversized shards, in nodes of 24 bytes each."""
    sieve_words: int = BLOOM_FILTER_WORDS


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash, the bitwise majority of the text's shingle hashes; 0 if it has no words."""

    def simhash(texts: pa.Array) -> dict:
        return {"bits": _majority_bits(*hash_shingles_batch(texts, shingle_words))}

    # Make the column non-nullable, or a downstream join would rehash every text just to filter out nulls.
    return coalesce(text_function(simhash, "bits long")(text)["bits"], lit(0))


def find_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``fingerprint`` (16 hex digits), ``component_id`` and ``component_size`` to every row, and drop the text.

    Near duplicates are grouped into connected components, each identified by its smallest document id.
    Texts are never truncated. Null and empty texts have fingerprint zero and are matched like any other.
    Duplicate rows are preserved. Null ids are ignored, so ``component_id`` is null only if all ids in the
    component are null. Empty input produces empty output.
    """
    fingerprints = materialize(
        _compute_fingerprints(docs, pack_row(docs, text_col), id_col, text_col, config)
    )
    labelled = salted_join(
        fingerprints,
        _cluster_fingerprints(fingerprints, config),
        "bits",
        "copies",
        col("id"),
    )
    fingerprint_hex = lower(lpad(F.hex("bits"), 16, "0"))
    component_cols = {name: col(name) for name in ("component_id", "component_size")}
    return unpack_row(labelled, {"fingerprint": fingerprint_hex, **component_cols})


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row per ``find_near_duplicates`` component, choosing one with the smallest id.

    A Bloom filter lets documents without a near duplicate bypass the shuffle.
    """
    fingerprints = materialize(
        _compute_fingerprints(docs, pack_row(docs), id_col, text_col, config).drop(
            "row"
        )
    )
    clusters = _cluster_fingerprints(fingerprints, config)
    duplicates = salted_join(
        fingerprints, clusters.filter("component_size > 1"), "bits", "copies", col("id")
    )
    bloom_filter = BloomFilter(duplicates, "id", words=config.sieve_words)
    flagged = bloom_filter.flag(
        docs.select(pack_row(docs), col(id_col).alias("id")), "suspect", "id"
    )

    candidates = _compute_fingerprints(
        flagged.filter("suspect").select("row.*"),
        pack_row(docs),
        id_col,
        text_col,
        config,
    )
    min_id_aggs = min_by("row", struct(col("id").isNull(), "id")).alias("row"), F.min(
        "id"
    ).alias("id")
    representatives = (
        candidates.groupBy("bits")
        .agg(*min_id_aggs)
        .join(clusters, "bits")
        .groupBy("root")
        .agg(*min_id_aggs)
    )
    return (
        flagged.filter("NOT suspect")
        .select("row")
        .union(representatives.select("row"))
        .select("row.*")
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges ``a``, ``b`` that form the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` is a materialized table of distinct longs in a ``bits`` column. Each part searches its
    own trees locally. When a shard has several parts, its trees must also be probed by the other parts:
    they are broadcast if their node count is within the threshold, and shuffled to those tasks otherwise.
    """
    trees = materialize(_build_shard_trees(fingerprints, config))
    search_inputs = trees.withColumn("probes", col("values"))
    multipart_trees = trees.filter("parts > 1")
    if num_nodes := multipart_trees.agg(F.sum(size("values"))).first()[0]:
        cross_part_inputs = _cross_part_probes(
            multipart_trees, broadcast=num_nodes <= config.broadcast_nodes
        )
        search_inputs = search_inputs.unionByName(cross_part_inputs.drop("visitor"))

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for mask, *list_scalars in zip(*batch.columns):
                *tree_arrays, probes = (
                    scalar.values.to_numpy() for scalar in list_scalars
                )
                yield _spanning_edges(
                    BKForest(mask.as_py(), *tree_arrays), probes, config.max_distance
                )

    return search_inputs.select(
        "mask", "values", "edges", "children", "probes"
    ).mapInArrow(search_trees, "a long, b long")


def build_block_masks(num_fingerprints: int, config: SimHashConfig) -> list[int]:
    """Build bitmasks, as signed longs, such that fingerprints within ``max_distance`` match under at least one."""
    radius = config.max_distance
    if not 0 <= radius < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    num_blocks = radius + 1
    while (
        num_fingerprints
        > config.bucket_size * 2 ** (64 * (num_blocks - radius) / num_blocks)
        and math.comb(num_blocks + 1, radius) <= _MAX_MASKS
    ):
        num_blocks += 1
    block_masks = [
        (1 << 64 * (block + 1) // num_blocks) - (1 << 64 * block // num_blocks)
        for block in range(num_blocks)
    ]
    masks = [
        sum(combination)
        for combination in combinations(block_masks, num_blocks - radius)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _majority_bits(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each segment of hashes, return the bits that are set in more than half of them."""
    # A count over up to 255 hashes fits in a byte, so one 64-bit sum counts eight bit positions at once.
    chunk_starts = np.union1d(
        np.arange(0, len(hashes), 255), bounds[bounds < len(hashes)]
    )
    bit_counts = np.zeros((len(chunk_starts) + 1, 8, 8), np.int64)
    for shift in range(8):
        packed_counts = np.add.reduceat(hashes >> shift & _BYTE_LSB_MASK, chunk_starts)
        bit_counts[1:, :, shift] = packed_counts.view(np.uint8).reshape(-1, 8)
    majority = (
        np.diff(bit_counts.cumsum(axis=0)[chunk_starts.searchsorted(bounds)], axis=0).T
        > np.diff(bounds) // 2
    )
    return np.packbits(majority.T, bitorder="little").view(np.int64)


def _compute_fingerprints(
    docs: DataFrame, row: Column, id_col: str, text_col: str, config: SimHashConfig
) -> DataFrame:
    return docs.select(
        row,
        col(id_col).alias("id"),
        fingerprint(text_col, config.shingle_words).alias("bits"),
    )


def _cluster_fingerprints(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return one row per distinct fingerprint: ``bits``, ``copies``, and its component's ``root``, id and size."""
    distinct = materialize(
        fingerprints.groupBy("bits").agg(
            F.min("id").alias("first_id"), count("*").alias("copies")
        )
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct.select("bits"), config)
    ).withColumnRenamed("node", "bits")
    with_roots = materialize(
        distinct.join(roots, "bits", "left").withColumn(
            "root", coalesce("root", "bits")
        )
    )
    components = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id"),
        F.sum("copies").alias("component_size"),
        count("*").alias("members"),
    )
    labelled = salted_join(
        with_roots, materialize(components), "root", "members", col("bits")
    )
    return materialize(labelled.drop("first_id", "members"))


def _build_shard_trees(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Build one row of BK-trees for each mask, shard and part."""
    num_fingerprints = fingerprints.count()
    masks = array(
        *(
            lit(mask).cast("long")
            for mask in build_block_masks(num_fingerprints, config)
        )
    )
    # Shards are half full on average, so only those with a skewed bucket are split into parts.
    num_shards = max(1, math.ceil(2 * num_fingerprints / config.shard_size))
    shard = pmod(xxhash64(col("bits").bitwiseAND(col("mask"))), lit(num_shards))
    sharded = fingerprints.withColumn("mask", explode(masks)).withColumn("shard", shard)
    part_counts = sharded.groupBy("mask", "shard").agg(
        ceil(count("*") / config.shard_size).alias("parts")
    )
    partitioned = (
        sharded.join(
            materialize(part_counts.filter("parts > 1")), ["mask", "shard"], "left"
        )
        .fillna({"parts": 1})
        .withColumn("part", pmod(xxhash64("mask", "bits"), col("parts")))
    )
    group_keys = ["mask", "shard", "part", "parts"]

    def build_forest(group: pa.Table) -> pa.Table:
        forest = BKForest.build(group["bits"].to_numpy(), group["mask"][0].as_py())
        arrays = {
            "values": [forest.values],
            "edges": [forest.edges],
            "children": [forest.children],
        }
        return pa.table({key: group[key][:1] for key in group_keys} | arrays)

    schema = "mask long, shard long, part long, parts long, values array<long>, edges array<long>, children array<long>"
    return partitioned.groupBy(group_keys).applyInArrow(build_forest, schema)


def _cross_part_probes(trees: DataFrame, broadcast: bool) -> DataFrame:
    """Pair each part's trees with every later part of its shard, using that part's fingerprints as ``probes``."""
    join_keys = ["mask", "shard", "part"]
    probes = (
        trees.filter("part > 0")
        .selectExpr("mask", "shard", "part AS visitor", "values AS probes")
        .withColumn("part", explode(sequence(lit(0), col("visitor") - 1)))
        .repartition(*join_keys, "visitor")
    )
    if broadcast:
        return probes.join(F.broadcast(trees), join_keys)
    replicated_trees = trees.filter("part + 1 < parts").withColumn(
        "visitor", expr("explode(sequence(part + 1, parts - 1))")
    )
    return probes.join(replicated_trees.hint("merge"), [*join_keys, "visitor"])


def _spanning_edges(
    forest: BKForest, probes: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Merge matches incrementally with union-find, and return at most one edge per fingerprint, not one per pair."""
    unique_values, inverse = np.unique(
        np.concatenate([probes, forest.values]), return_inverse=True
    )
    parents = np.arange(len(unique_values))
    for probe_indices, node_indices in forest.search(probes, radius):
        left = inverse[probe_indices]
        right = inverse[len(probes) + node_indices]
        while (unmerged := parents[left] != parents[right]).any():
            left = parents[left[unmerged]]
            right = parents[right[unmerged]]
            np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := parents[parents], parents):
                parents = grandparents
    is_non_root = parents != np.arange(len(unique_values))
    return pa.record_batch(
        {"a": unique_values[is_non_root], "b": unique_values[parents[is_non_root]]}
    )
