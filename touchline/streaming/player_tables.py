"""Incrementally update the eleven player tables as pages arrive."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, desc, expr, format_string, isnull, lit
from pyspark.sql.types import StructType

from touchline.operators.joins import prepare_join_side
from touchline.operators.rows import with_occurrence_index, union_all
from touchline.operators.skew import compute_salt
from touchline.session import checkpoint, run_concurrently
from touchline.sinks.folders import make_directory
from touchline.sinks.tables import overwrite_table, read_parquet, replace_partitions
from touchline.sources.archive import SCOPE_COLUMNS, SCOPE_SCHEMA
from touchline.streaming.job import StreamJob
from touchline.tables.layouts import PLAYER_LAYOUTS, PageLayout
from touchline.tables.pages import (
    SHEET_SCHEMA,
    build_current_page_sheets,
    pack_page_sheets,
)
from touchline.tables.sheets import unpack_table

PAGES_PER_BUCKET = 100_000

_DOCUMENT_COLUMNS = ("doc_id", *SCOPE_COLUMNS)
_PARTITION_COLUMNS = ("batch", "bucket")
_JOURNAL_SCHEMA = f"doc_id bigint, {SCOPE_SCHEMA}, fetched_at timestamp, {SHEET_SCHEMA}, bucket bigint"


class PlayerTables(StreamJob):
    """Maintain the player tables from each run's latest usable pages, partitioned by batch and run bucket.

    Each batch's pages are decoded into a journal, from which any partition can be rebuilt. When a retry
    supersedes an earlier page, that page gets a tombstone in the ``retired`` table and only its partition
    is rewritten. A batch reads only the earlier batches that contain its runs.
    """

    sources = ("pages",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        pages_per_bucket: int = PAGES_PER_BUCKET,
    ):
        super().__init__(spark, folder)
        self._pages_per_bucket = pages_per_bucket
        self._journal = self.indexed_log("journal", _JOURNAL_SCHEMA, ["run_id"])
        self._retired = self.keyed_table(
            "retired", "folder string, doc_id bigint", ["folder", "doc_id"]
        )

    def table(self, layout: PageLayout) -> DataFrame:
        """Read the stored player table for ``layout``."""
        path = f"{self.folder}/{layout.table_name}"
        make_directory(self.spark, path)
        fields_ddl = ", ".join(
            f"{item.name} {item.data_type}" for item in layout.fields
        )
        return read_parquet(
            self.spark, path, f"doc_id bigint, {SCOPE_SCHEMA}, {fields_ddl}"
        ).drop(*_PARTITION_COLUMNS)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        bucket = compute_salt(
            ["run_id"], max(1, math.ceil(batch_df.count() / self._pages_per_bucket))
        )
        sheets = build_current_page_sheets(batch_df, PLAYER_LAYOUTS).withColumn(
            "bucket", bucket
        )
        entries = sheets.select(*StructType.fromDDL(_JOURNAL_SCHEMA).names)
        journal = self._journal.write(
            entries, batch_id, ["table_name", "bucket"]
        ).withColumn("folder", _partition_path())

        outdated_pages = checkpoint(_find_outdated_pages(journal, batch_id))
        self._retired.upsert(outdated_pages, batch_id)
        tombstones = self._retired.read(before=batch_id + 1).join(
            outdated_pages, "folder", "semi"
        )
        tombstones = prepare_join_side(
            tombstones.withColumn("is_retired", lit(True)), 64
        ).rows
        flagged_journal = journal.join(tombstones, ["folder", "doc_id"], "left")
        stale_partitions = _find_stale_partitions(flagged_journal)

        needs_write = (col("batch") == batch_id) | _partition_path().isin(
            [partition.folder for partition in stale_partitions]
        )
        packed_rows = pack_page_sheets(
            flagged_journal.filter(needs_write & isnull("is_retired")),
            keep=_PARTITION_COLUMNS,
        )
        tables = {
            layout.table_name: unpack_table(
                packed_rows, layout, keep=_DOCUMENT_COLUMNS + _PARTITION_COLUMNS
            )
            for layout in PLAYER_LAYOUTS
        }
        writes = [
            partial(replace_partitions, df, f"{self.folder}/{name}", _PARTITION_COLUMNS)
            for name, df in tables.items()
        ]
        # replace_partitions skips partitions with no incoming rows, so clear those explicitly.
        empty_df = packed_rows.select(*_DOCUMENT_COLUMNS).limit(0)
        writes += [
            partial(overwrite_table, empty_df, f"{self.folder}/{partition.folder}")
            for partition in stale_partitions
            if partition.is_emptied
        ]
        run_concurrently(self.spark, writes)

    def result(self) -> DataFrame:
        def summarize_table(layout: PageLayout) -> DataFrame:
            non_null_count_sql = " + ".join(
                f"int({name} IS NOT NULL)"
                for name in layout.names
                if name != layout.name_field
            )
            return self.table(layout).selectExpr(
                "run_id",
                f"'{layout.table_name}' AS table_name",
                "Player",
                "doc_id",
                f"{non_null_count_sql} AS n_values",
            )

        return union_all(map(summarize_table, PLAYER_LAYOUTS))


def _find_outdated_pages(journal: DataFrame, batch_id: int) -> DataFrame:
    """Find superseded or duplicate fetches of this batch's pages across all batches. Reads only key columns.

    A batch journals at most one fetch per page, so the versions of a page are bounded by the number of batches.
    """
    page_key = ["run_id", "table_name"]
    latest_first = [desc("fetched_at"), desc("doc_id"), "batch"]
    page_versions = journal.join(
        journal.filter(f"batch = {batch_id}").select(*page_key), page_key, "semi"
    )
    outdated_pages = with_occurrence_index(
        page_versions, page_key, latest_first
    ).filter("occurrence > 0")
    return outdated_pages.select("folder", "doc_id")


def _find_stale_partitions(flagged_journal: DataFrame) -> list[Row]:
    """Collect each partition ``folder`` containing a retired page, with ``is_emptied`` set if no rows remain."""
    count_exprs = count("is_retired").alias("n_retired"), expr(
        "count_if(is_retired IS NULL AND problem IS NULL) n_left"
    )
    stale_partitions = (
        flagged_journal.groupBy("folder").agg(*count_exprs).filter("n_retired > 0")
    )
    return stale_partitions.selectExpr("folder", "n_left = 0 AS is_emptied").collect()


def _partition_path() -> Column:
    """Return a journal entry's output partition path, relative to the job's folder."""
    return format_string("%s/batch=%d/bucket=%d", "table_name", *_PARTITION_COLUMNS)


def stream_player_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update the player tables from the page stream; return each stored row's source page and non-null value count."""
    return PlayerTables(spark, target).load(data_dir)
