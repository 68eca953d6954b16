"""Helpers for running NumPy and Arrow code over a DataFrame in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchline.operators.rows import unique_column_name

T = TypeVar("T")

SLICE_BYTES = 2 << 20
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def broadcast_value(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a size-bounded value and return a getter for the worker's copy, which is cached across tasks.

    The value is pickled along with its classes, so executors do not need this package installed.
    """
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get_value() -> T:
        if "value" not in broadcast.value:
            broadcast.value["value"] = cloudpickle.loads(broadcast.value["pickled"])
        return broadcast.value["value"]

    return get_value


def map_column(
    df: DataFrame,
    source: Column,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    schema: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to slices of a string or array column and append the results as the columns in ``schema``.

    New columns replace existing ones of the same name. All others pass through, except those in ``drop``.
    If the session has no Arrow batch size configured, it is set to ``SLICE_BYTES``, because the JVM and
    the Python worker each buffer one or two batches.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_CONF_KEY, SLICE_BYTES)
    added_schema = StructType.fromDDL(schema)
    input_df = df.withColumn(unique_column_name(df, "_source"), source).drop(
        *added_schema.names, *drop
    )
    output_schema = StructType([*input_df.schema.fields[:-1], *added_schema.fields])

    def append_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            *passthrough, values = batch.columns
            yield pa.record_batch(
                [*passthrough, *func(values)], names=output_schema.names
            )
        # The Python worker is reused by other stages, so release this stage's scratch memory.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    # Rename columns by position because mapInArrow cannot resolve names that contain a dot.
    return input_df.toDF(*(f"_{i}" for i in range(len(input_df.columns)))).mapInArrow(
        append_columns, output_schema
    )


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that the last column of each slice holds about ``SLICE_BYTES``."""
    for batch in batches:
        values = batch.columns[-1]
        is_list = pa.types.is_list(values.type)
        lengths = (
            (pc.list_value_length if is_list else pc.binary_length)(values)
            .fill_null(0)
            .to_numpy()
        )
        for start, end in pairwise(
            compute_chunk_offsets(lengths, SLICE_BYTES // 4 if is_list else SLICE_BYTES)
        ):
            yield batch.slice(start, end - start)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``func`` with batches of complete groups, each sorted by ``order_by``, and the group boundary offsets.

    Unlike ``applyInArrow``, this has no per-group call overhead, so it suits large numbers of small groups.
    Keys must be non-null integers, and the caller is responsible for bounding the group size.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            pending.append(batch)
            if any(pending[0][key][0] != batch[key][-1] for key in keys):
                rows = pa.concat_batches(pending)
                group_starts = find_run_starts(*(rows[key].to_numpy() for key in keys))
                yield from func(rows.slice(0, group_starts[-1]), group_starts)
                pending = [rows.slice(group_starts[-1])]
        if pending:
            rows = pa.concat_batches(pending)
            yield from func(rows, np.array([0, rows.num_rows]))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_partition, schema)
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def counts_to_offsets(counts: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def compute_chunk_offsets(sizes: np.ndarray, target_size: int) -> np.ndarray:
    """Return offsets that split items into chunks smaller than ``target_size``, excluding each chunk's last item."""
    return np.append(
        find_run_starts(counts_to_offsets(sizes)[:-1] // target_size), len(sizes)
    )


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and flattened values of a numeric list array, treating null lists as empty."""
    counts = pc.list_value_length(lists).fill_null(0).to_numpy()
    return counts_to_offsets(counts), lists.flatten().to_numpy(zero_copy_only=False)


def list_array_to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return build_list_array(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def unpack_text_array(texts: pa.Array) -> tuple[np.ndarray, bytes]:
    """Return the zero-based offsets and UTF-8 bytes of a string array, treating nulls as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return offsets - offsets[0], data[offsets[0] : offsets[-1]].to_pybytes()


def build_text_array(
    offsets: np.ndarray, data: bytes | np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build a string or binary array by slicing ``data`` at ``offsets``, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)
