"""Data quality checks for schema drift, stale data and inconsistent sources."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    first,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    sort_array,
    when,
    xxhash64,
)

from touchline.functions.json_text import STRING_MARKER, infer_field_types, mark_strings
from touchline.operators import labels
from touchline.operators.json_tables import explode_records, with_json_array
from touchline.operators.rows import with_occurrence_index, append_null_row
from touchline.operators.sequences import cumulative_counts, with_previous
from touchline.operators.skew import salted_join
from touchline.session import checkpoint
from touchline.sources.archive import (
    RUN_ORDER,
    SCOPE_COLUMNS,
    SEASON_KEYS,
    decode_current_documents,
    read_deliveries,
)
from touchline.tables import layouts
from touchline.tables.fantasy import explode_fantasy_rows, read_fantasy_sheets
from touchline.tables.layouts import PLAYER_LAYOUTS, PLAYER_STANDARD, TEAM_STANDARD
from touchline.tables.pages import (
    PLAYER_CLUB_STINTS,
    read_packed_pages,
    read_page_tables,
)
from touchline.tables.profiles import read_profiles
from touchline.tables.season import read_season_sheets, explode_season_sheets
from touchline.tables.sheets import matches_layouts, field, statistics

# A page's club, opponent and player tables; any further tables are legends.
N_MAIN_TABLES = 3
# Tables expected to list exactly the same players as the main table.
SAME_ROSTER_LAYOUTS = (
    layouts.PLAYER_MISC,
    layouts.PLAYER_DEFENSE,
    layouts.PLAYER_SHOOTING,
    layouts.PLAYER_CREATION,
    layouts.PLAYER_PASSING,
    layouts.PLAYER_PASS_TYPES,
    layouts.PLAYER_POSSESSION,
)
SHARED_MEASURES = ("minutes", "goals", "assists", "xg")
# HyperLogLog sketches with 2 ** 15 registers have a standard error of about 0.6%.
SKETCH_BITS = 15

_SERIES_KEYS = (*SEASON_KEYS, "page", "table_idx")


def _read_main_tables(
    spark: SparkSession, data_dir: str, *column_exprs: str
) -> DataFrame:
    return read_page_tables(spark, data_dir, *column_exprs).filter(
        col("table_idx") < N_MAIN_TABLES
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables whose columns were added, removed or reordered since the league and season's previous run."""
    tables_with_headers = _read_main_tables(
        spark, data_dir, "table.header AS header"
    ).filter("size(header) > 0")
    tables = labels.suffix_duplicates(labels.flatten_header(tables_with_headers))
    headers = tables.select(
        *SCOPE_COLUMNS, "page", "table_idx", col("columns.label").alias("layout")
    )
    return (
        with_previous(
            headers, _SERIES_KEYS, RUN_ORDER, col("snapshot"), ["run_id", "layout"]
        )
        .filter("layout <> previous.layout")
        .selectExpr(
            *SCOPE_COLUMNS,
            "page",
            "table_idx",
            "previous.run_id AS previous_run_id",
            "sort_array(array_except(layout, previous.layout)) AS added",
            "sort_array(array_except(previous.layout, layout)) AS removed",
            """filter(layout, label -> array_contains(previous.layout, label))
               <> filter(previous.layout, label -> array_contains(layout, label)) AS reordered""",
        )
    )


def stale_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each table's cells are unchanged since the previous run, with both runs' row counts.

    Only a SHA-256 digest of each table is shuffled.
    """
    column_exprs = (
        "bigint(size(table.`rows`)) AS n_rows",
        "unhex(sha2(to_json(table.`rows`), 256)) AS digest",
    )
    digests = _read_main_tables(spark, data_dir, *column_exprs).select(
        *SCOPE_COLUMNS, "page", "table_idx", "n_rows", "digest"
    )
    digests_with_previous = with_previous(
        digests.filter("n_rows > 0"),
        _SERIES_KEYS,
        RUN_ORDER,
        col("snapshot"),
        ["run_id", "n_rows", "digest"],
    )
    return digests_with_previous.selectExpr(
        *SCOPE_COLUMNS,
        "page",
        "table_idx",
        "n_rows",
        "previous.run_id AS previous_run_id",
        "previous.n_rows AS previous_n_rows",
        "digest = previous.digest AS unchanged",
    )


def feed_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields in the feeds' player records: JSON types, counts, and first and last snapshots."""

    def read_records(source: str, array_key: str | None) -> DataFrame:
        def decode(feeds: DataFrame) -> DataFrame:
            return with_json_array(
                feeds.withColumn("body", mark_strings(col("body"))),
                "body",
                array_key,
                "string",
            )

        return explode_records(
            decode_current_documents(read_deliveries(spark, data_dir, source), decode)
        )

    return (
        read_records("fantasy", f"{STRING_MARKER}elements")
        .unionByName(read_records("season", None))
        .select(
            "source",
            "doc_id",
            "snapshot",
            explode(infer_field_types(col("record"))).alias("field", "json_type"),
        )
        .groupBy("source", "field", "json_type")
        .agg(
            count("*").alias("n_records"),
            count_distinct("doc_id").alias("n_documents"),
            F.min("snapshot").alias("first_snapshot"),
            F.max("snapshot").alias("last_snapshot"),
        )
    )


def unmatched_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find club and position ids that fantasy players reference but their feed does not define."""
    return (
        explode_fantasy_rows(read_fantasy_sheets(spark, data_dir))
        .selectExpr(
            "run_id",
            "id",
            "stack(2, 'team', team, team_name, 'position', element_type, position) AS (lookup, missing_id, found)",
        )
        .filter("found IS NULL")
        .groupBy("run_id", "lookup", "missing_id")
        .agg(
            count("*").alias("n_rows"),
            sort_array(collect_set("id")).alias("player_ids"),
        )
    )


def source_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare season-feed and page values for the same players, per league, season and measure."""
    stack_args = ", ".join(
        f"'{measure}', double(page_{measure}), double(feed_{measure})"
        for measure in SHARED_MEASURES
    )
    return (
        read_profiles(spark, data_dir)
        .selectExpr(
            *SEASON_KEYS,
            f"stack({len(SHARED_MEASURES)}, {stack_args}) AS (measure, page, feed)",
        )
        .dropna(subset=["page", "feed"])
        .groupBy(*SEASON_KEYS, "measure")
        .agg(
            count("*").alias("n_pairs"),
            expr("count_if(feed > page) AS n_feed_higher"),
            expr("count_if(feed < page) AS n_feed_lower"),
            expr("avg(abs(feed - page)) AS mean_abs_diff"),
            expr("max(abs(feed - page)) AS max_abs_diff"),
            expr(
                """IF(min(page) < max(page) AND min(feed) < max(feed),
                      try_divide(covar_pop(page, feed), stddev_pop(page) * stddev_pop(feed)), NULL) AS correlation"""
            ),
        )
    )


def team_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each club's published goals with its players' total, before and after keep-first deduplication."""
    club_layout = replace(TEAM_STANDARD, one_row_per_name=True)
    player_layout = PLAYER_CLUB_STINTS.only("Squad", "Goals")
    rows = read_packed_pages(spark, data_dir, club_layout, player_layout).select(
        "run_id",
        "name",
        "row_no",
        matches_layouts(club_layout).alias("is_club"),
        coalesce(field(club_layout, "Team"), field(player_layout, "Squad")).alias(
            "Team"
        ),
        coalesce(field(club_layout, "Goals"), field(player_layout, "Goals")).alias(
            "goals"
        ),
    )
    return (
        with_occurrence_index(rows, ["is_club", "name"], ["row_no"], scope=["run_id"])
        .groupBy("run_id", "Team")
        .agg(
            F.max("is_club").alias("is_listed"),
            expr("max(goals) FILTER (WHERE is_club) AS team_goals"),
            expr("count_if(NOT is_club) AS n_players"),
            expr("coalesce(sum(goals) FILTER (WHERE NOT is_club), 0) AS player_goals"),
            expr(
                "coalesce(sum(goals) FILTER (WHERE NOT is_club AND occurrence = 0), 0) AS kept_goals"
            ),
        )
        .filter("is_listed AND Team IS NOT NULL")
        .selectExpr(
            "* EXCEPT (is_listed)",
            """CASE WHEN n_players = 0 THEN 'no_players'
                    WHEN team_goals IS NULL THEN 'unknown'
                    WHEN team_goals = player_goals THEN 'ok'
                    ELSE 'mismatch' END AS verdict""",
        )
    )


def cross_page_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players who are ``missing`` or ``extra`` on a run's other pages compared with its main page."""
    main_table = PLAYER_STANDARD.table_name
    tables_by_player = (
        read_packed_pages(spark, data_dir, PLAYER_STANDARD, *SAME_ROSTER_LAYOUTS)
        .select("run_id", "name", "table_name")
        .withColumn(
            "run_tables", collect_set("table_name").over(Window.partitionBy("run_id"))
        )
        .groupBy("run_id", "name")
        .agg(
            first("run_tables").alias("run_tables"),
            collect_set("table_name").alias("listed_in"),
        )
        .filter(col("name").isNotNull() & array_contains("run_tables", main_table))
    )
    in_main_table = array_contains("listed_in", main_table)
    mismatched_tables = when(
        in_main_table, array_except("run_tables", "listed_in")
    ).otherwise(col("listed_in"))
    gap_type = when(in_main_table, "missing").otherwise("extra")
    return tables_by_player.select(
        "run_id",
        explode(mismatched_tables).alias("table_name"),
        col("name").alias("Player"),
        gap_type.alias("gap"),
    )


def stat_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact null counts, range, median and standard deviation of each numeric player column by season.

    All metrics are derived from per-value counts, so no task holds an entire column.
    """
    group_keys = ["table_name", "season", "stat"]
    values = statistics(
        read_packed_pages(spark, data_dir, *PLAYER_LAYOUTS), PLAYER_LAYOUTS
    )
    counts = checkpoint(cumulative_counts(values, group_keys, "value"))
    means = counts.groupBy(*group_keys).agg(expr("sum(value * n / total) AS mean"))
    lower_median = expr("min(value) FILTER (WHERE 2 * running >= total)")
    upper_median = expr("min(value) FILTER (WHERE 2 * running > total)")
    return (
        salted_join(counts, means, group_keys, row_key=["value"])
        .groupBy(*group_keys)
        .agg(
            F.sum("n").alias("n_rows"),
            expr("sum(IF(value IS NULL, n, 0)) AS n_null"),
            count("value").alias("n_distinct"),
            F.min("value").alias("min_value"),
            ((lower_median + upper_median) / 2).alias("median"),
            F.max("value").alias("max_value"),
            expr(
                "IF(count(value) = 1, 0, sqrt(sum(pow(value - mean, 2) * n / total))) AS stddev"
            ),
        )
    )


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct players and name spellings by league and season, with subtotals and a grand total.

    HyperLogLog sketches are built once per league and season, then merged for the totals.
    """

    def build_sketch(col_name: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise skip them.
        return hll_sketch_agg(
            when(col(col_name).isNotNull(), xxhash64(col_name)), SKETCH_BITS
        ).alias(col_name)

    def estimate_distinct(col_name: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(col_name))

    records = explode_season_sheets(read_season_sheets(spark, data_dir))
    sketches = records.groupBy(*SEASON_KEYS).agg(
        count("*").alias("n"), build_sketch("id"), build_sketch("player_name")
    )
    return (
        append_null_row(sketches)
        .cube(*SEASON_KEYS)
        .agg(
            expr("coalesce(sum(n), 0) AS n_records"),
            estimate_distinct("id").alias("n_players"),
            estimate_distinct("player_name").alias("n_spellings"),
            (grouping("league") + grouping("season") == 2).alias("is_overall"),
        )
        .filter("n_records > 0 OR is_overall")
        .drop("is_overall")
    )
