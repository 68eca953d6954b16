"""Resumable backfill of every complete run in the archive into the fifteen tables."""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, count_distinct

from touchline.operators.rows import union_all
from touchline.session import checkpoint, run_concurrently, new_folder
from touchline.sinks import folders
from touchline.sinks.batches import BatchLog
from touchline.sinks.tables import overwrite_table, read_parquet
from touchline.sources.archive import current, filter_deliveries, read_deliveries
from touchline.tables.aliases import read_overrides
from touchline.tables.layouts import ALL_LAYOUTS, Layout
from touchline.tables.publishing import (
    SLICE,
    IncrementalPublisher,
    build_published_table,
    stage_packed_rows,
)
from touchline.tables.runs import aligned_rows
from touchline.tables.sheets import PACKED_SCHEMA

# About half a terabyte of responses, which bounds the work lost to an interruption.
RUNS_PER_SLICE = 1_000_000


@dataclass(frozen=True)
class Backfill:
    """A resumable load of the archive in ``data_dir`` into the ``target`` directory.

    Each invocation range-partitions unassigned runs by day into new *slices* and persists the
    assignments. A slice's *version* is a hash of its runs' current documents, so a late-arriving
    document triggers reprocessing. Each table partition is written to a staging directory, marked
    with the version and renamed to ``<table>/slice=<name>``, so it is either complete or absent.
    Up-to-date partitions are skipped, and replaced partitions are retained under ``_outdated``.
    The target file system must support atomic renames.
    """

    spark: SparkSession
    data_dir: str
    target: str
    runs_per_slice: int = RUNS_PER_SLICE

    def run(self, max_parts: int | None = None) -> int:
        """Write missing or stale table partitions, up to ``max_parts``, and return the number written."""
        num_written = 0
        for slice_info in self._slices():
            stale_layouts = [
                layout
                for layout in ALL_LAYOUTS
                if not self._has_version(self._part(layout, slice_info), slice_info)
            ]
            if layouts_to_write := stale_layouts[
                : None if max_parts is None else max_parts - num_written
            ]:
                self._write_parts(
                    self._aligned_rows(slice_info), layouts_to_write, slice_info
                )
                num_written += len(layouts_to_write)
        return num_written

    @property
    def folder(self) -> IncrementalPublisher:
        return IncrementalPublisher(self.spark, self.target)

    @property
    def _assignments(self) -> BatchLog:
        return BatchLog(
            self.spark, f"{self.target}/_progress/runs", "run_id bigint, name string"
        )

    def _part(self, layout: Layout, slice_info: Row) -> str:
        return f"{self.target}/{layout.table_name}/{SLICE}={slice_info.name}"

    def _has_version(self, path: str, slice_info: Row) -> bool:
        return folders.exists(self.spark, f"{path}/_version-{slice_info.version}")

    def _mark_version(self, path: str, slice_info: Row) -> None:
        folders.write_marker(self.spark, f"{path}/_version-{slice_info.version}")

    def _slices(self) -> list[Row]:
        """Assign new runs to slices and return each slice's ``name``, ``version``, ``first_day`` and ``last_day``."""
        agg_funcs = {"version": bit_xor, "first_day": F.min, "last_day": F.max}
        agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
        documents = current(read_deliveries(self.spark, self.data_dir)).selectExpr(
            "run_id",
            "xxhash64(source, doc_id) AS version",
            "snapshot AS first_day",
            "snapshot AS last_day",
        )
        runs = checkpoint(documents.groupBy("run_id").agg(*agg_exprs))
        new_runs = runs.join(self._assignments.read(), "run_id", "anti")
        if num_new_runs := new_runs.count():
            batch_id = self._assignments.next_batch_id()
            partitioned_runs = new_runs.repartitionByRange(
                math.ceil(num_new_runs / self.runs_per_slice), "first_day", "run_id"
            )
            self._assignments.write(
                partitioned_runs.selectExpr(
                    "run_id", f"'{batch_id}-' || spark_partition_id() AS name"
                ),
                batch_id,
            )
        return sorted(
            runs.join(self._assignments.read(), "run_id")
            .groupBy("name")
            .agg(*agg_exprs)
            .collect()
        )

    def _aligned_rows(self, slice_info: Row) -> DataFrame:
        """Return a slice's packed rows, staging them so that a restart does not decode them again."""
        staging_path = f"{self.target}/_work/aligned-{slice_info.name}"
        if not self._has_version(staging_path, slice_info):
            # The date predicate is pushed down to the scan, skipping files outside the slice's date range.
            in_date_range = col("snapshot").between(
                slice_info.first_day, slice_info.last_day
            )
            runs = self._assignments.read().filter(col("name") == slice_info.name)
            deliveries = filter_deliveries(
                read_deliveries(self.spark, self.data_dir).filter(in_date_range),
                runs,
                "run_id",
            )
            stage_packed_rows(
                aligned_rows(
                    deliveries,
                    read_overrides(self.spark, self.data_dir),
                    complete_only=True,
                ),
                staging_path,
            )
            self._mark_version(staging_path, slice_info)
        return read_parquet(self.spark, staging_path, PACKED_SCHEMA)

    def _write_parts(
        self, rows: DataFrame, layouts: Sequence[Layout], slice_info: Row
    ) -> None:
        extra_columns = self.folder.record_extra_columns(rows)

        def write_partition(layout: Layout) -> None:
            staging_path = f"{self.target}/_work/{layout.table_name}-{slice_info.name}"
            partition_path = self._part(layout, slice_info)
            overwrite_table(
                build_published_table(rows, layout, extra_columns), staging_path
            )
            self._mark_version(staging_path, slice_info)
            if folders.exists(self.spark, partition_path):
                outdated_path = f"{self.target}/_outdated/{layout.table_name}/{slice_info.name}-{uuid.uuid4().hex}"
                folders.move_into_place(self.spark, partition_path, outdated_path)
            folders.move_into_place(self.spark, staging_path, partition_path)

        run_concurrently(
            self.spark, [partial(write_partition, layout) for layout in layouts]
        )


def backfill_all(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load every complete run, logged or not, resuming from any existing output in ``target``.

    Returns the row count and distinct name count per run and table.
    """
    backfill = Backfill(spark, data_dir, target or new_folder(spark, "backfill"))
    backfill.run()
    tables = backfill.folder.tables()

    def select_names(layout: Layout) -> DataFrame:
        return tables[layout.table_name].selectExpr(
            "run_id",
            f"'{layout.table_name}' AS table_name",
            f"{layout.name_field} AS name",
        )

    return (
        union_all(map(select_names, ALL_LAYOUTS))
        .groupBy("run_id", "table_name")
        .agg(count("*").alias("n_rows"), count_distinct("name").alias("n_names"))
    )


def backfill_resume(
    spark: SparkSession, data_dir: str, target: str | None = None, stop_after: int = 7
) -> DataFrame:
    """Stop a backfill after ``stop_after`` table partitions, then resume it. The result matches ``backfill_all``."""
    target = target or new_folder(spark, "backfill")
    Backfill(spark, data_dir, target).run(max_parts=stop_after)
    return backfill_all(spark, data_dir, target)
