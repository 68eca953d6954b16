"""Data quality jobs for archived responses: deduplication, validation and completeness checks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
    when,
)

from touchline.operators.rows import keep_first, union_all
from touchline.session import checkpoint, new_folder
from touchline.sinks.tables import Store, as_store
from touchline.sources.archive import (
    SCOPE_COLUMNS,
    decode_current_documents,
    is_usable,
    filter_deliveries,
    read_deliveries,
    read_table,
)
from touchline.sources.files import save_payloads, scan_payloads
from touchline.tables.fantasy import fantasy_sheets
from touchline.tables.layouts import PAGE_LAYOUTS
from touchline.tables.pages import validate_page_tables
from touchline.tables.runs import SLOTS, slot
from touchline.tables.season import season_sheets

# Page validation statuses, most severe first.
PAGE_STATUSES = (
    "unknown_page",
    "too_large",
    "missing_table",
    "missing_label",
    "wrong_width",
    "ok",
)


def _read_distinct_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated fetches, replacing the body with a ``usable`` flag."""
    deliveries = read_deliveries(spark, data_dir)
    return deliveries.select(
        "source",
        "page",
        "doc_id",
        *SCOPE_COLUMNS,
        "fetched_at",
        is_usable().alias("usable"),
    ).distinct()


def current_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest usable response and the number of ``attempts`` for each run, source and page."""
    document = struct("fetched_at", "doc_id", "league", "season", "snapshot")
    return (
        _read_distinct_fetches(spark, data_dir)
        .groupBy("run_id", "source", "page")
        .agg(
            F.max(when(col("usable"), document)).alias("newest"),
            count("*").alias("attempts"),
        )
        .filter("newest IS NOT NULL")
        .select("run_id", "source", "page", "newest.*", "attempts")
        .drop("fetched_at")
    )


def validate_documents(
    spark: SparkSession, data_dir: str, target: Store | str | None = None
) -> DataFrame:
    """Assign each fetch a status in ``verdict`` and write invalid current documents, with bodies, to ``quarantine``.

    A fetch is ``failed`` or ``superseded`` unless it is current. A current feed may be ``bad_json``
    or ``bad_shape``; a current page gets the most severe of ``PAGE_STATUSES`` across its extracted tables.
    """

    def validate_pages(pages: DataFrame) -> DataFrame:
        problem = expr("IF(rule IS NULL, 'unknown_page', problem)")
        return (
            validate_page_tables(pages, PAGE_LAYOUTS)
            .withColumn("problem", problem)
            .selectExpr("*", "rule.table_name")
        )

    def validate_source(
        source: str, validator: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        def decode(usable_fetches: DataFrame) -> DataFrame:
            return validator(usable_fetches).selectExpr(
                "source",
                "doc_id",
                *SCOPE_COLUMNS,
                "page",
                "fetched_at",
                "table_name",
                "coalesce(problem, 'ok') AS verdict",
            )

        return decode_current_documents(
            read_deliveries(spark, data_dir, source), decode, "table_name"
        ).drop("table_name")

    validators = {
        "pages": validate_pages,
        "fantasy": fantasy_sheets,
        "season": season_sheets,
    }
    validation_results = union_all(
        validate_source(source, validator) for source, validator in validators.items()
    )
    severity_rank = array_position(lit(list(PAGE_STATUSES)), col("verdict"))
    statuses = checkpoint(
        keep_first(validation_results, ["source", "doc_id"], [severity_rank])
    )
    invalid_documents = statuses.filter("verdict <> 'ok'")
    # Re-read the few invalid bodies to avoid carrying every body through validation.
    bodies = filter_deliveries(
        read_deliveries(spark, data_dir).filter(is_usable()),
        invalid_documents,
        "doc_id",
    ).selectExpr("source", "doc_id", "landed_at", "body AS broken_body")
    quarantined = invalid_documents.join(
        keep_first(bodies, ["source", "doc_id"], ["landed_at"]), ["source", "doc_id"]
    )
    quarantined = quarantined.drop("landed_at").withColumnRenamed("broken_body", "body")
    as_store(spark, target).overwrite(quarantined, "quarantine")
    return (
        _read_distinct_fetches(spark, data_dir)
        .join(
            statuses.select("source", "doc_id", "verdict"), ["source", "doc_id"], "left"
        )
        .selectExpr(
            "source",
            "doc_id",
            "run_id",
            "page",
            "coalesce(verdict, IF(usable, 'superseded', 'failed')) AS verdict",
        )
    )


def run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the thirteen expected responses each run is missing, including empty and unlogged runs."""
    fetch_stats = (
        _read_distinct_fetches(spark, data_dir)
        .groupBy("run_id")
        .agg(
            count("*").alias("n_fetches"),
            count_if(~col("usable")).alias("n_failed"),
            collect_set(when(col("usable"), slot())).alias("filled"),
        )
    )
    return (
        read_table(spark, data_dir, "scrape_runs")
        .withColumn("logged", lit(True))
        .join(fetch_stats, "run_id", "full")
        .fillna({"logged": False, "n_fetches": 0, "n_failed": 0})
        .select(
            *SCOPE_COLUMNS,
            "logged",
            "n_fetches",
            "n_failed",
            array_except(lit(sorted(SLOTS)), coalesce("filled", array())).alias(
                "missing"
            ),
        )
    )


def scan_saved_documents(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the archive as one file per response, read the files back and return each one's size and SHA-256."""
    export_dir = target or new_folder(spark, "documents")
    save_payloads(read_deliveries(spark, data_dir).filter("body <> ''"), export_dir)
    return scan_payloads(spark, export_dir).select(
        "source",
        "doc_id",
        *SCOPE_COLUMNS,
        "page",
        octet_length("body").cast("bigint").alias("n_bytes"),
        sha2("body", 256).alias("sha256"),
    )
