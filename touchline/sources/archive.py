"""Readers for the archive: six Parquet tables of runs, saved responses and manually maintained name mappings.

A *run* fetches thirteen documents for one league and season. A *fetch* is one attempt to retrieve a
document; it may have duplicate deliveries with the same ``doc_id``. A fetch is *usable* if its
status is 200 and its body is not null. The latest usable fetch is the run's *current* document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from touchline.operators.joins import prepare_join_side, sparse_join
from touchline.operators.rows import keep_first, union_all
from touchline.session import apply_document_settings

SCOPE_COLUMNS = ("run_id", "league", "season", "snapshot")
SCOPE_SCHEMA = "run_id bigint, league string, season int, snapshot date"
SEASON_KEYS = ("league", "season")
RUN_ORDER = ("snapshot", "run_id")

DOCUMENT_TABLES = {
    "pages": "stat_pages",
    "fantasy": "fantasy_feeds",
    "season": "season_feeds",
}

_FEED_SCHEMA = (
    "doc_id bigint, run_id bigint, league string, season int, snapshot date, "
    "fetched_at timestamp, landed_at timestamp, status int, body string"
)
SCHEMAS = {
    "scrape_runs": "run_id bigint, league string, season int, snapshot date, started_at timestamp, launched_by string",
    "stat_pages": f"{_FEED_SCHEMA}, page string",
    "fantasy_feeds": _FEED_SCHEMA,
    "season_feeds": _FEED_SCHEMA,
    "name_overrides": (
        "override_id bigint, league string, source string, raw_name string, canonical_name string, edited_at timestamp"
    ),
    "name_reviews": (
        "review_id bigint, league string, source string, raw_name string, candidate_name string, "
        "same_player boolean, reviewed_at timestamp"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an archive table with its declared schema and batch sizes tuned for whole documents."""
    apply_document_settings(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def tag_source(deliveries: DataFrame, source: str) -> DataFrame:
    """Add ``source`` and ``page`` columns so that all sources share a schema. ``page`` is null for feeds."""
    page = col("page") if source == "pages" else lit(None).cast("string")
    return deliveries.withColumns({"source": lit(source), "page": page})


def read_deliveries(spark: SparkSession, data_dir: str, *sources: str) -> DataFrame:
    """Read all deliveries from the given sources, defaulting to all three."""
    return union_all(
        tag_source(read_table(spark, data_dir, DOCUMENT_TABLES[source]), source)
        for source in sources or DOCUMENT_TABLES
    )


def is_usable() -> Column:
    """Return a predicate for successful fetches. An empty or malformed body still counts as usable."""
    return col("status").isNotNull() & (col("status") == 200) & col("body").isNotNull()


def current(deliveries: DataFrame) -> DataFrame:
    """Return the latest usable fetch per run, source and page, ignoring any later failures.

    Bodies are shuffled if they are used downstream; ``decode_current_documents`` avoids that.
    """
    return _newest(deliveries.filter(is_usable()))


def decode_current_documents(
    deliveries: DataFrame, decode: Callable[[DataFrame], DataFrame], *keys: str
) -> DataFrame:
    """Decode the current documents. ``decode`` must emit one row per key, with the same ``keys`` for every fetch.

    Decoding runs before deduplication, so bodies are never shuffled. The trade-off is that the few
    superseded fetches and duplicate deliveries are decoded too.
    """
    return _newest(decode(deliveries.filter(is_usable())).drop("body"), *keys)


def _newest(fetches: DataFrame, *keys: str) -> DataFrame:
    return keep_first(
        fetches,
        ["source", "page", *keys],
        [desc("fetched_at"), desc("doc_id")],
        scope=["run_id"],
    )


def filter_deliveries(
    deliveries: DataFrame, selected_ids: DataFrame, key: str
) -> DataFrame:
    """Keep deliveries whose ``run_id`` or ``doc_id`` is in ``selected_ids``, dropping the rest before any shuffle."""
    return sparse_join(
        deliveries, prepare_join_side(selected_ids.select(key).distinct(), 8), key
    )


def decode_current_for_season(
    deliveries: DataFrame,
    league: str,
    season: int,
    decode: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Decode the current documents for one league and season. Predicate pushdown avoids reading other bodies.

    The exception is a fetch labeled with a different league or season than the rest of its run, since
    it may supersede a matching fetch. Checking for these only scans the key columns.
    """
    is_in_season = (col("league") == league) & (col("season") == season)
    matched = deliveries.filter(is_in_season)
    mislabeled = deliveries.filter(~is_in_season).join(
        matched.select("run_id").distinct(), "run_id", "semi"
    )
    return decode_current_documents(
        matched if mislabeled.isEmpty() else matched.unionByName(mislabeled), decode
    ).filter(is_in_season)


def decode_usable_fetches(
    deliveries: DataFrame, decode: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Decode all usable fetches, including superseded ones, and deduplicate to one row per fetch."""
    return keep_first(
        decode(deliveries.filter(is_usable())).drop("body"),
        ["source", "doc_id"],
        ["landed_at"],
    )


def keep_latest_run(documents: DataFrame, *keys: str) -> DataFrame:
    """Keep the latest run per league, season and any additional ``keys``. Each row must represent a whole run."""
    return keep_first(
        documents, keys, [desc(name) for name in RUN_ORDER], scope=SEASON_KEYS
    )


def keep_earliest_run(documents: DataFrame) -> DataFrame:
    """Keep the earliest run per league and season. Each row must represent a whole run."""
    return keep_first(documents, (), RUN_ORDER, scope=SEASON_KEYS)
