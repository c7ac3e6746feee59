"""Best-fit bin packing of documents into training sequences that mix sources and keep duplicates apart."""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Callable, Hashable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    xxhash64,
)

from canvass.llm.texts import (
    ASCII_WHITESPACE,
    to_bytes_list,
    sizes_to_offsets,
    from_utf8_buffer,
    offsets_to_segment_ids,
    iter_text_slices,
    text_function,
    to_utf8_buffer,
    word_count,
    find_word_spans,
)
from canvass.sources.scratch import materialize

PIECES_PER_SHARD = 4096

_TOKENS_PER_BATCH = 1 << 17
_PIECE_COLUMNS = ("id", "source", "cluster", "piece_no", "token_start", "n_tokens")
_PLACEMENT_FIELDS = {"bin_no": "long", "bin_offset": "long", "bin_tokens": "long"}


def pack_documents(
    docs: DataFrame,
    token_count: Column,
    cluster: Column,
    capacity: int,
    id_col: str = "doc_id",
    source_col: str = "source",
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Pack documents into bins of ``capacity`` tokens, with at most one piece per source or duplicate cluster in each.

    Returns one row per piece: the id, ``source``, ``cluster``, ``piece_no``, its ``token_start`` in
    the document, ``n_tokens``, ``bin_id``, its ``bin_offset`` and the bin's total ``bin_tokens``.

    A document is split only if it exceeds the capacity, into full pieces and a remainder. A null or
    zero token count produces one empty piece. A null source or cluster never conflicts. Rows are
    deduplicated on id, token count, source and cluster. Ties are broken by id, so the result does
    not depend on row order. Empty input produces empty output.

    Pieces are hash-partitioned into shards of about ``shard_pieces``, which are packed independently.
    Every shard therefore follows the corpus distribution, however skewed a source or cluster is. A source
    with a third of the pieces still needs one bin per piece, which limits utilization when pieces are short.
    """
    doc_sizes = docs.select(
        col(id_col).alias("id"),
        col(source_col).alias("source"),
        cluster.alias("cluster"),
        greatest(token_count.cast("long"), lit(0)).alias("tokens"),
    )
    doc_sizes = materialize(doc_sizes.distinct())
    num_shards = _shard_count(doc_sizes, capacity, shard_pieces)
    pieces = _explode_and_shard(
        doc_sizes, doc_sizes.columns, capacity, num_shards
    ).select("shard", *_PIECE_COLUMNS)

    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, capacity)

    schema = pieces.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in _PLACEMENT_FIELDS.items()}
    ).schema
    return (
        pieces.groupBy("shard")
        .applyInArrow(pack, schema)
        .withColumn("bin_id", col("bin_no") * num_shards + col("shard"))
        .select(
            col("id").alias(id_col),
            *_PIECE_COLUMNS[1:],
            "bin_id",
            "bin_offset",
            "bin_tokens",
        )
    )


def pack_tokens(
    docs: DataFrame,
    cluster: Column,
    capacity: int,
    end_id: int | str | None = None,
    ids_col: str = "ids",
    id_col: str = "doc_id",
    source_col: str = "source",
    shard_pieces: int = PIECES_PER_SHARD,
    deal_by_id: bool = False,
) -> DataFrame:
    """Pack arrays of token ids into training sequences, following the rules of ``pack_documents``.

    Returns one row per sequence: ``bin_id``, at most ``capacity`` token ``ids``, and its ``pieces`` in
    order, each with the document's id, ``token_start``, ``bin_offset`` and ``n_tokens``. These give a
    trainer the boundaries for its attention mask. ``end_id``, if given, is appended to every document.
    ``sources`` and ``clusters`` have one entry per piece. Tokens are integers, or strings for string input.

    If ``ids_col`` holds text, it is tokenized on ASCII whitespace. The pieces are shuffled as compressed
    text, at a fraction of the size of an array of words, and are tokenized in the task that packs them.

    ``deal_by_id`` assigns pieces to shards as ``pack_documents`` does, so their placement does not depend
    on row order. All duplicates of a row then go to the same task, so ids should be mostly unique.

    A null array is treated as empty, and null tokens are dropped. Duplicate rows are all packed. Empty input
    produces empty output. Tokens are shuffled once, and a task holds at most about ``shard_pieces`` sequences.
    """
    input_type = docs.select(ids_col).dtypes[0][1]
    is_text = input_type == "string"
    ids_type = (
        "array<string>" if input_type in ("string", "array<string>") else "array<int>"
    )
    if is_text:
        ids = col(ids_col)
        token_count = coalesce(word_count("ids"), lit(0)) + int(end_id is not None)
    else:
        ids = array_compact(coalesce(col(ids_col).cast(ids_type), array()))
        token_count = F.size("ids").cast("long")
        if end_id is not None:
            ids = array_append(ids, end_id)
    renamed = docs.select(id_col, source_col, cluster, ids).toDF(
        "id", "source", "cluster", "ids"
    )
    with_counts = renamed.withColumn("tokens", token_count)
    # Texts sharded by id need no row numbers, and are cheaper to read twice than to materialize.
    if not (is_text and deal_by_id):
        with_counts = materialize(
            with_counts.withColumn("row_no", monotonically_increasing_id())
        )
    shard_keys = ["id", "source", "cluster", "tokens"] if deal_by_id else ["row_no"]
    num_shards = _shard_count(with_counts, capacity, shard_pieces)
    contents = None
    if is_text:
        # The splitter also counts the tokens. A separate UDF would need a second Python worker per task.
        split_result = _make_text_splitter(capacity, end_id is not None)("ids")
        with_counts = with_counts.withColumns(
            {"tokens": split_result["tokens"], "ids": split_result["parts"]}
        )
        contents = col("ids")
    pieces = _explode_and_shard(with_counts, shard_keys, capacity, num_shards, contents)
    piece_tokens = (
        col("content")
        if is_text
        else expr("slice(ids, int(token_start) + 1, int(n_tokens))")
    )
    span_cols = ["token_start", "bin_offset", "n_tokens"]

    def assemble_sequences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        packed = _pack_shard(pa.Table.from_batches(batches), capacity).sort_by("bin_no")
        batch_ids = packed["bin_no"].to_numpy() // max(1, _TOKENS_PER_BATCH // capacity)
        for start, end in pairwise(sizes_to_offsets(np.bincount(batch_ids)).tolist()):
            yield build_sequence_batch(packed[start:end])

    def build_sequence_batch(packed: pa.Table) -> pa.RecordBatch:
        bin_numbers, piece_counts = np.unique(
            packed["bin_no"].to_numpy(), return_counts=True
        )
        piece_offsets = sizes_to_offsets(piece_counts)
        tokens, *piece_fields = (
            packed[name].combine_chunks() for name in ("ids", "id", *span_cols)
        )
        if is_text:
            tokens = _decompress_piece_tokens(
                tokens, packed["n_tokens"].to_numpy(), end_id
            )
        sequences = {
            "bin_id": bin_numbers * num_shards + packed["shard"][0].as_py(),
            "ids": pa.ListArray.from_arrays(
                tokens.offsets.take(piece_offsets), tokens.values
            ),
            "pieces": pa.ListArray.from_arrays(
                piece_offsets,
                pa.StructArray.from_arrays(piece_fields, [id_col, *span_cols]),
            ),
            "sources": pa.ListArray.from_arrays(
                piece_offsets, packed["source"].combine_chunks()
            ),
            "clusters": pa.ListArray.from_arrays(
                piece_offsets, packed["cluster"].combine_chunks()
            ),
        }
        return pa.record_batch(sequences)

    dtypes = dict(renamed.dtypes)
    piece_schema = ", ".join(
        [f"`{id_col}`: {dtypes['id']}", *(f"{name}: long" for name in span_cols)]
    )
    schema = (
        f"bin_id long, ids {ids_type}, pieces array<struct<{piece_schema}>>, "
        f"sources array<{dtypes['source']}>, clusters array<{dtypes['cluster']}>"
    )
    return (
        pieces.select("shard", *_PIECE_COLUMNS, piece_tokens.alias("ids"))
        .groupBy("shard")
        .applyInArrow(assemble_sequences, schema)
    )


def explode_sequences(
    sequences: DataFrame, capacity: int, id_col: str = "doc_id"
) -> DataFrame:
    """Explode the output of ``pack_tokens`` to one row per piece, with the ``pack_documents`` columns and ``ids``.

    Concatenating the ``ids`` of one ``bin_id`` in ``bin_offset`` order reproduces its full sequence.
    """
    pos, piece = col("pos"), col("col")
    return sequences.select("*", posexplode("pieces")).select(
        piece[id_col].alias(id_col),
        col("sources")[pos].alias("source"),
        col("clusters")[pos].alias("cluster"),
        floor(piece["token_start"] / capacity).alias("piece_no"),
        piece["token_start"].alias("token_start"),
        piece["n_tokens"].alias("n_tokens"),
        "bin_id",
        piece["bin_offset"].alias("bin_offset"),
        F.size("ids").cast("long").alias("bin_tokens"),
        F.slice(
            "ids", piece["bin_offset"].cast("int") + 1, piece["n_tokens"].cast("int")
        ).alias("ids"),
    )


def best_fit(
    sizes: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    capacity: int,
) -> tuple[list[int], list[int], list[int]]:
    """Assign each piece in order to the tightest compatible bin; return its bin, its offset and the bin's total.

    Open bins are sorted by remaining capacity, then by creation order. The search starts at the first bin
    with enough space and skips bins whose bitmaps show a source or cluster conflict.
    """
    open_bins: list[tuple[int, int, int, int]] = []
    bin_numbers, offsets, bin_totals = [], [], []
    for size, source_bit, cluster_bit in zip(sizes, _bits(sources), _bits(clusters)):
        for index in range(bisect_left(open_bins, (size,)), len(open_bins)):
            remaining, bin_no, source_bitmap, cluster_bitmap = open_bins[index]
            if not (source_bitmap & source_bit or cluster_bitmap & cluster_bit):
                del open_bins[index]
                break
        else:
            remaining, bin_no, source_bitmap, cluster_bitmap = (
                capacity,
                len(bin_totals),
                0,
                0,
            )
            bin_totals.append(0)
        bin_numbers.append(bin_no)
        offsets.append(bin_totals[bin_no])
        bin_totals[bin_no] += size
        insort(
            open_bins,
            (
                remaining - size,
                bin_no,
                source_bitmap | source_bit,
                cluster_bitmap | cluster_bit,
            ),
        )
    return bin_numbers, offsets, [bin_totals[bin_no] for bin_no in bin_numbers]


def _piece_count(capacity: int) -> Column:
    return greatest(ceil(col("tokens") / capacity), lit(1))


def _shard_count(docs: DataFrame, capacity: int, shard_pieces: int) -> int:
    if capacity < 1:
        raise ValueError("capacity must be positive")
    return math.ceil(
        (docs.agg(F.sum(_piece_count(capacity))).first()[0] or 1) / shard_pieces
    )


def _explode_and_shard(
    docs: DataFrame,
    shard_keys: Sequence[str],
    capacity: int,
    num_shards: int,
    contents: Column | None = None,
) -> DataFrame:
    """Explode documents to one row per piece, and assign shards by hashing ``shard_keys`` and the piece number.

    ``contents`` is an array with one element per piece, which becomes that piece's ``content`` column.
    """
    start = col("piece_no") * capacity
    derived_cols = {
        "shard": pmod(xxhash64(*shard_keys, "piece_no"), lit(num_shards)),
        "token_start": start,
        "n_tokens": least(col("tokens") - start, lit(capacity)),
    }
    if contents is None:
        pieces = docs.withColumn(
            "piece_no", explode(sequence(lit(0), _piece_count(capacity) - 1))
        )
    else:
        # A non-outer explode would make Spark evaluate the array a second time to filter out empty arrays.
        pieces = docs.select(
            "*", posexplode_outer(contents).alias("piece_no", "content")
        )
        pieces = pieces.withColumn("piece_no", col("piece_no").cast("long"))
    return pieces.withColumns(derived_cols)


def _make_text_splitter(
    capacity: int, has_eos: bool
) -> Callable[[Column | str], Column]:
    """Build a UDF that counts a text's ``tokens`` and splits it into compressed ``parts`` of ``capacity`` words.

    If the EOS token does not fit in the last part, an empty part is added for it.
    """

    def split_texts(texts: pa.Array) -> dict:
        data, offsets = to_utf8_buffer(texts)
        word_starts, _ = find_word_spans(data, offsets)
        word_bounds = np.searchsorted(word_starts, offsets)
        part_offsets = sizes_to_offsets(
            np.maximum(-(-(np.diff(word_bounds) + has_eos) // capacity), 1)
        )
        text_ids = offsets_to_segment_ids(part_offsets)
        first_words = (
            word_bounds[text_ids]
            + (np.arange(len(text_ids)) - part_offsets[text_ids]) * capacity
        )
        byte_offsets = np.append(word_starts, len(data))[
            np.append(first_words, len(word_starts))
        ]
        parts = [
            pa.compress(data[start:end], "zstd", asbytes=True)
            for start, end in pairwise(byte_offsets.tolist())
        ]
        part_structs = pa.StructArray.from_arrays(
            [parts, np.diff(byte_offsets)], ["data", "size"]
        )
        return {
            "tokens": np.diff(word_bounds) + has_eos,
            "parts": pa.ListArray.from_arrays(part_offsets, part_structs),
        }

    return text_function(
        split_texts, "tokens long, parts array<struct<data: binary, size: long>>"
    )


def _decompress_piece_tokens(
    parts: pa.StructArray, n_tokens: np.ndarray, end_id: int | str | None
) -> pa.ListArray:
    """Decompress and tokenize the parts, appending ``end_id`` to each piece that has one more token than words."""
    compressed = zip(
        to_bytes_list(parts.field("data")), parts.field("size").to_numpy().tolist()
    )
    texts = pa.array(
        [pa.decompress(data, size, "zstd", True) for data, size in compressed],
        pa.large_string(),
    )
    eos_token = pa.array([str(end_id)], pa.large_string())
    tokens = []
    for rows, text_slice in iter_text_slices(texts):
        data, offsets = to_utf8_buffer(text_slice)
        word_starts, word_ends = find_word_spans(data, offsets)
        words = from_utf8_buffer(
            data.translate(None, ASCII_WHITESPACE),
            sizes_to_offsets(word_ends - word_starts),
        )
        word_bounds = np.searchsorted(word_starts, offsets)
        indices = np.insert(
            np.arange(len(words)),
            word_bounds[1:][np.diff(word_bounds) < n_tokens[rows]],
            len(words),
        )
        tokens.append(
            pa.concat_arrays([words, eos_token]).take(indices).cast(pa.string())
        )
    return pa.ListArray.from_arrays(
        sizes_to_offsets(n_tokens), pa.concat_arrays(tokens)
    )


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    """Pack one shard and return its pieces in packing order, with the ``_PLACEMENT_FIELDS`` columns added."""
    shard = _sort_for_packing(shard)
    placements = best_fit(
        *(shard[name].to_pylist() for name in ("n_tokens", "source", "cluster")),
        capacity,
    )
    return pa.table(
        dict(zip(shard.column_names, shard.columns))
        | dict(zip(_PLACEMENT_FIELDS, placements))
    )


def _sort_for_packing(pieces: pa.Table) -> pa.Table:
    """Sort pieces by descending length, with those of the most frequent source first.

    That source needs one bin per piece, and the remaining pieces then fill those bins.
    """
    tiebreakers = [
        (name, "ascending") for name in ("id", "piece_no", "source", "cluster")
    ]
    pieces = pieces.sort_by([("n_tokens", "descending"), *tiebreakers])
    source_bits = _bits(pieces["source"].to_pylist())
    return pieces.take(
        sorted(range(len(source_bits)), key=lambda index: source_bits[index] != 1)
    )


def _bits(keys: Sequence[Hashable]) -> list[int]:
    """Map each repeated non-null key to its own bit, so bitmaps are exact, and all other keys to 0.

    The most frequent key gets the lowest bit.
    """
    repeated_keys = [
        key
        for key, count in Counter(keys).most_common()
        if count > 1 and key is not None
    ]
    bit_by_key = {key: 1 << rank for rank, key in enumerate(repeated_keys)}
    return [bit_by_key.get(key, 0) for key in keys]
