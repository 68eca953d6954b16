"""Incrementally written Parquet tables that support idempotent replay of their last batch."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from touchline.operators.rows import keep_first
from touchline.session import run_concurrently
from touchline.sinks import folders
from touchline.sinks.tables import overwrite_table


@dataclass(frozen=True)
class BatchLog:
    """A log with one partition per batch. New batches become visible on commit; a replay overwrites the batch."""

    spark: SparkSession
    path: str
    schema: str

    def write(
        self, df: DataFrame, batch_id: int, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write and commit a batch, then read it back."""
        written = overwrite_table(df, f"{self.path}/batch={batch_id}", partition_by)
        folders.write_marker(self.spark, f"{self.path}/_finished/{batch_id}")
        return written

    def next_batch_id(self) -> int:
        return (
            max(
                map(int, folders.children(self.spark, f"{self.path}/_finished")),
                default=-1,
            )
            + 1
        )

    def read(self, start: int = 0, before: int | None = None) -> DataFrame:
        """Read the committed batches in the range ``[start, before)``, including the ``batch`` column."""
        end = self.next_batch_id() if before is None else before
        return self.read_batches(range(max(start, 0), end))

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        paths = [f"{self.path}/batch={batch_id}" for batch_id in batch_ids]
        reader = self.spark.read.schema(f"{self.schema}, batch bigint")
        return (
            reader.option("basePath", self.path).parquet(*paths)
            if paths
            else reader.parquet()
        )


class KeyedTable:
    """A merge-on-read table with one row per key. Upsert cost scales with batch size, not table size.

    Each batch writes only changed rows, and readers take the latest row per key. A full snapshot is
    written every ``snapshot_every`` batches, so readers never need to scan earlier batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 32,
    ):
        self._log = BatchLog(spark, path, schema)
        self._keys = keys
        self._snapshot_every = snapshot_every

    def next_batch_id(self) -> int:
        return self._log.next_batch_id()

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key. Keys must be unique within ``df`` and batch IDs must be consecutive."""
        if batch_id > 0 and batch_id % self._snapshot_every == 0:
            existing = self.read(before=batch_id).withColumn("batch", lit(batch_id - 1))
            df = self._newest(
                existing.unionByName(df.withColumn("batch", lit(batch_id)))
            )
        self._log.write(df, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state before the given batch."""
        end = self.next_batch_id() if before is None else before
        return self._newest(
            self._log.read(
                (end - 1) // self._snapshot_every * self._snapshot_every, end
            )
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        return keep_first(versions, self._keys, [desc("batch")]).drop("batch")


class IndexedLog:
    """A batch log with a key-to-batch index, used to skip batches that have no matching keys."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        index_schema = StructType(
            [StructType.fromDDL(schema)[key] for key in keys]
        ).add("stored_in", "long")
        self._log = BatchLog(spark, path, schema)
        self._index = KeyedTable(
            spark, f"{path}_index", index_schema.toDDL(), index_schema.names
        )
        self._keys = list(keys)

    def write(
        self, df: DataFrame, batch_id: int, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a batch and return it with all earlier batches that share a key, including the ``batch`` column."""
        batch_keys = (
            self._log.write(df, batch_id, partition_by).select(*self._keys).distinct()
        )
        matches = (
            self._index.read(before=batch_id)
            .join(batch_keys, self._keys, "semi")
            .select("stored_in")
            .distinct()
        )
        index_entries = batch_keys.withColumn("stored_in", lit(batch_id).cast("bigint"))
        prior_batches, _ = run_concurrently(
            self._log.spark,
            [matches.collect, lambda: self._index.upsert(index_entries, batch_id)],
        )
        return self._log.read_batches(
            [*(row.stored_in for row in prior_batches), batch_id]
        )
