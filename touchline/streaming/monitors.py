"""Streaming aggregations over deliveries. State lives in Spark's state store; updates are upserted to a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, size

from touchline.functions.measures import MICROS_PER_MINUTE, utc_week_start
from touchline.sinks.batches import KeyedTable
from touchline.sources.archive import DOCUMENT_TABLES, is_usable
from touchline.streaming.job import StreamJob
from touchline.tables.aliases import read_overrides
from touchline.tables.runs import SLOTS, slot
from touchline.tables.season import season_sheets

LATE_AFTER_MICROS = 60 * MICROS_PER_MINUTE


class AggregateJob(StreamJob):
    """Base class for jobs whose ``transform`` aggregates by ``keys`` and returns rows matching ``schema``."""

    output_mode = "update"
    keys: tuple[str, ...]
    schema: str

    @property
    def table(self) -> KeyedTable:
        return self.keyed_table("table", self.schema, self.keys)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class RunArrivals(AggregateJob):
    """Track the first arrival time of each of a run's 13 responses. State is 13 timestamps per run."""

    sources = tuple(DOCUMENT_TABLES)
    keys = ("run_id",)
    schema = "run_id bigint, n_slots int, ready boolean, first_at timestamp, ready_at timestamp"

    def transform(self, deliveries: DataFrame) -> DataFrame:
        first_arrivals_sql = ", ".join(
            f"min(IF(slot = '{name}', landed_at, NULL))" for name in SLOTS
        )
        return (
            deliveries.withColumn("slot", slot())
            .filter(is_usable() & col("slot").isNotNull())
            .groupBy("run_id")
            .agg(expr(f"array_compact(array({first_arrivals_sql})) AS filled_at"))
            .withColumn("ready", size("filled_at") == len(SLOTS))
            .selectExpr(
                "run_id",
                "size(filled_at) AS n_slots",
                "ready",
                "array_min(filled_at) AS first_at",
                "IF(ready, array_max(filled_at), NULL) AS ready_at",
            )
        )


class FetchHealth(AggregateJob):
    """Count fetches per source and week. Duplicates can arrive arbitrarily late, so state retains every fetch ID."""

    sources = tuple(DOCUMENT_TABLES)
    keys = ("source", "week_start")
    schema = "source string, week_start date, n_fetches bigint, n_failed bigint, n_rate_limited bigint, n_late bigint"

    def transform(self, deliveries: DataFrame) -> DataFrame:
        return (
            deliveries.select(
                "source",
                "doc_id",
                "status",
                utc_week_start(col("fetched_at")).alias("week_start"),
                is_usable().alias("usable"),
                expr(
                    f"unix_micros(landed_at) - unix_micros(fetched_at) > {LATE_AFTER_MICROS} AS late"
                ),
            )
            .dropDuplicates(["source", "doc_id"])
            .groupBy(*self.keys)
            .agg(
                count("*").alias("n_fetches"),
                expr("count_if(NOT usable) AS n_failed"),
                expr("count_if(status = 429) AS n_rate_limited"),
                count_if("late").alias("n_late"),
            )
        )


class NewNames(AggregateJob):
    """Track season-feed player names missing from ``overrides``, with the first occurrence of each."""

    sources = ("season",)
    keys = ("league", "player_name")
    schema = "league string, player_name string, first_doc_id bigint, first_snapshot date, n_documents bigint"

    def __init__(self, spark: SparkSession, folder: str | None, overrides: DataFrame):
        super().__init__(spark, folder)
        self._covered = overrides.filter("source = 'season'").selectExpr(
            "league", "raw_name AS player_name"
        )

    def transform(self, deliveries: DataFrame) -> DataFrame:
        names_sql = "array_compact(array_distinct(transform(`rows`, record -> record['player_name'])))"
        return (
            season_sheets(deliveries.filter(is_usable()))
            .selectExpr(
                "doc_id",
                "league",
                "struct(fetched_at, doc_id, snapshot) AS sighting",
                f"{names_sql} AS names",
            )
            .dropDuplicates(["doc_id"])
            .withColumn("player_name", explode("names"))
            .join(self._covered, list(self.keys), "anti")
            .groupBy(*self.keys)
            .agg(F.min("sighting").alias("first"), count("*").alias("n_documents"))
            .selectExpr(
                *self.keys,
                "first.doc_id AS first_doc_id",
                "first.snapshot AS first_snapshot",
                "n_documents",
            )
        )


def stream_run_arrivals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return how many of each run's 13 responses have arrived and when the run became ready to refresh."""
    return RunArrivals(spark, target).load(data_dir)


def stream_fetch_health(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count total, failed, rate-limited and late (over an hour) fetches per source and UTC fetch week."""
    return FetchHealth(spark, target).load(data_dir)


def stream_new_names(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the season-feed player names that have no alias override yet."""
    return NewNames(spark, target, read_overrides(spark, data_dir)).load(data_dir)
