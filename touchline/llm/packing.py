"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length.

``tokenize_and_chunk`` produces token chunks, ``pack_sequences`` assigns each chunk a sequence and offset,
and ``assemble_sequences`` concatenates their token ids. Chunks are sorted by length and distributed
round-robin into bounded-size groups, so all groups have a similar length distribution. In each group,
the reduction of Martello and Toth ("Lower Bounds and Reduction Procedures for the Bin Packing Problem",
1990) fixes sequences guaranteed to be in an optimal packing of the group, and best-fit decreasing packs the rest.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sort_array,
    struct,
)

from touchline.llm.batches import (
    build_list_array,
    unpack_list_array,
    map_column,
    counts_to_offsets,
    broadcast_value,
    concat_ranges,
    build_text_array,
)
from touchline.llm.frames import add_row_index
from touchline.llm.word_encoder import WordEncoder, sanitize_text
from touchline.operators.rows import unique_column_name
from touchline.session import checkpoint

CHUNKS_PER_GROUP = 50_000
TOKEN_ID_BYTES = 4


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_path: str | Path,
    capacity: int,
    end_id: int,
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text into chunk rows of ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32).

    ``end_id`` is appended to each document's tokens, so a null or empty text yields only that id. Only
    documents longer than ``capacity`` are split, into full chunks and possibly a shorter final one. Duplicate
    rows produce duplicate chunks. Other columns pass through unless they collide with the four output names.
    """
    get_encoder = broadcast_value(
        documents.sparkSession,
        WordEncoder(Path(tokenizer_path).read_text("utf-8")).checked(),
    )

    def encode_chunks(texts: pa.Array) -> list[pa.Array]:
        offsets, ids = unpack_list_array(get_encoder().encode(texts))
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
        offsets = offsets + np.arange(len(offsets))
        n_chunks = -(-np.diff(offsets) // capacity)
        starts = np.repeat(offsets[:-1], n_chunks) + capacity * concat_ranges(
            np.zeros_like(n_chunks), n_chunks
        )
        return [
            build_list_array(
                counts_to_offsets(n_chunks),
                build_text_array(
                    TOKEN_ID_BYTES * np.append(starts, len(ids)), ids, pa.binary()
                ),
            )
        ]

    drop_cols = [text_column, "piece", "start", "length"]
    tokenized_df = map_column(
        documents,
        sanitize_text(text_column),
        encode_chunks,
        "ids array<binary>",
        drop=drop_cols,
    )
    chunks_df = tokenized_df.select("*", posexplode("ids").alias("piece", "ids")).drop(
        tokenized_df["ids"]
    )
    return chunks_df.withColumns(
        {
            "start": col("piece").cast("long") * capacity,
            "length": (octet_length("ids") / TOKEN_ID_BYTES).cast("long"),
        }
    )


def pack_sequences(
    chunks: DataFrame,
    capacity: int,
    key: tuple[str, ...] = ("doc_id", "piece"),
    group_size: int = CHUNKS_PER_GROUP,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset`` based on its ``length``, so no sequence exceeds ``capacity``.

    Chunks are laid out contiguously from offset 0. Ties on length are broken by ``key``, so the result
    is independent of partitioning; null and duplicate keys are packed normally. Rows whose length is
    null or outside 1 to ``capacity`` are kept, with nulls in both new columns. Other columns pass
    through unless they collide with the two output names, and are shuffled only once.
    """
    row_id_col = unique_column_name(chunks, "_row")
    checkpointed_df = checkpoint(
        chunks.drop("sequence_id", "offset").withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    lengths_df = checkpointed_df.select(
        col(row_id_col).alias("row"),
        col("length").cast("long"),
        struct(*key).alias("key"),
    )
    ranked_df = add_row_index(
        lengths_df.filter(col("length").between(1, capacity)),
        "rank",
        [desc("length"), col("key")],
    )
    n_groups = max(1, math.ceil(ranked_df.count() / group_size))
    assignments_df = (
        ranked_df.select(
            "row", "length", "rank", (col("rank") % n_groups).alias("group")
        )
        .groupBy("group")
        .applyInArrow(
            lambda group: _pack_group(group, capacity),
            "row long, sequence_id long, offset long",
        )
    )
    return checkpointed_df.join(
        assignments_df.withColumnRenamed("row", row_id_col), row_id_col, "left"
    ).drop(row_id_col)


def assemble_sequences(
    packed_chunks: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Return one row per sequence with its token ``ids``, its ``documents`` and their start ``offsets``."""

    def get_chunk_field(name: str) -> Column:
        return col("pieces")[name]

    chunk = struct("offset", col(id_column).alias("document"), "ids")
    sequences = packed_chunks.filter("sequence_id IS NOT NULL").groupBy("sequence_id")
    return sequences.agg(sort_array(collect_list(chunk)).alias("pieces")).select(
        "sequence_id",
        aggregate(
            get_chunk_field("ids"), lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        get_chunk_field("document").alias("documents"),
        get_chunk_field("offset").alias("offsets"),
    )


def _pack_group(group: pa.Table, capacity: int) -> pa.Table:
    """Pack one group's chunks into sequences. Each sequence's id is the rank of its first chunk."""
    group = group.sort_by([("rank", "descending")])
    lengths = group["length"].to_pylist()
    ranks = group["rank"].to_pylist()
    unassigned_by_length: dict[int, list[int]] = {}
    for chunk_index, length in enumerate(lengths):
        unassigned_by_length.setdefault(length, []).append(chunk_index)
    fixed_sequences, remaining_lengths = reduce_by_dominance(lengths, capacity)
    assignments = np.empty((len(lengths), 2), np.int64)
    for sequence in [
        *fixed_sequences,
        *best_fit_decreasing(remaining_lengths, capacity),
    ]:
        sequence_id = ranks[unassigned_by_length[sequence[0]][-1]]
        offset = 0
        for length in sequence:
            assignments[unassigned_by_length[length].pop()] = sequence_id, offset
            offset += length
    return pa.table(
        [group["row"], *assignments.T], names=["row", "sequence_id", "offset"]
    )


def reduce_by_dominance(
    lengths: list[int], capacity: int
) -> tuple[list[list[int]], list[int]]:
    """Return sequences of up to three lengths that can be fixed without losing optimality, and the remaining lengths.

    Lengths are tried in descending order, repeating each while a dominant subset exists for its remaining capacity.
    """
    remaining_lengths = sorted(lengths)
    fixed_sequences = []
    for length in sorted(set(lengths), reverse=True):
        while (index := bisect_right(remaining_lengths, length)) and remaining_lengths[
            index - 1
        ] == length:
            del remaining_lengths[index - 1]
            dominant_subset = _find_dominant_subset(
                remaining_lengths, capacity - length
            )
            if dominant_subset is None:
                remaining_lengths.insert(index - 1, length)
                break
            for other_length in dominant_subset:
                del remaining_lengths[bisect_right(remaining_lengths, other_length) - 1]
            fixed_sequences.append([length, *dominant_subset])
    return fixed_sequences, remaining_lengths


def _find_dominant_subset(lengths: list[int], capacity: int) -> list[int] | None:
    """Return up to two of the ascending ``lengths`` that dominate every subset fitting ``capacity``, or None if not found."""
    n_feasible = bisect_right(lengths, capacity)
    if n_feasible == 0:
        return []
    longest = lengths[n_feasible - 1]
    if longest == capacity or n_feasible == 1 or lengths[0] + lengths[1] > capacity:
        return [longest]
    if n_feasible > 2 and sum(lengths[:3]) <= capacity:
        return None
    pairs = list(_iter_best_fit_pairs(lengths, n_feasible, capacity))
    if all(longer + shorter <= longest for longer, shorter in pairs):
        return [longest]
    first, second = pairs[0]
    if first == longest and all(
        shorter <= second or longer + shorter <= first for longer, shorter in pairs
    ):
        return [first, second]
    return None


def _iter_best_fit_pairs(
    lengths: list[int], n_feasible: int, capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield each distinct feasible length, descending, paired with the largest equal or shorter length that fits with it."""
    index = n_feasible - 1
    while index > 0:
        if n_compatible := bisect_right(lengths, capacity - lengths[index], hi=index):
            yield lengths[index], lengths[n_compatible - 1]
        index = bisect_left(lengths, lengths[index]) - 1


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Assign each length, longest first, to the fullest sequence with enough remaining capacity."""
    sequences: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect_left(open_bins, (length, 0))
        if bin_index == len(open_bins):
            open_bins.append((capacity, len(sequences)))
            sequences.append([])
        remaining_capacity, sequence_index = open_bins.pop(bin_index)
        sequences[sequence_index].append(length)
        if remaining_capacity > length:
            insort(open_bins, (remaining_capacity - length, sequence_index))
    return sequences
