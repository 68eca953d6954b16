"""Detect renamed or moved columns from their values.

Each column is profiled as a small feature vector. Archived tables with the expected header
provide the baseline mean and standard deviation of those features for each known statistic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    broadcast,
    col,
    desc,
    explode,
    expr,
    length,
    size,
    stddev_pop,
    to_json,
    try_element_at,
)

from touchline.functions.arrays import typed_lit
from touchline.functions.column_sums import compute_column_sums
from touchline.operators.joins import prepare_join_side
from touchline.operators.labels import (
    find_label_position,
    rename_mapped,
    suffix_duplicates,
)
from touchline.operators.rows import (
    with_columns_computed_once,
    keep_first,
    greedy_match_pairs,
)
from touchline.session import checkpoint
from touchline.sources.archive import decode_current_documents, read_deliveries
from touchline.tables.layouts import PAGE_LAYOUTS, PageLayout
from touchline.tables.pages import lookup_published_name, select_page_tables

# Features of a column profile. Totals grow over a season, so size is also measured per match played.
COLUMN_FEATURES = {
    "missing": "(own.cells - own.texts) / own.cells",
    "textual": "try_divide(own.texts - own.numbers, own.texts)",
    "decimals": "try_divide(own.decimal_places, own.numbers)",
    "zero": "try_divide(own.zeros, own.numbers)",
    "negative": "try_divide(own.negatives, own.numbers)",
    "size": "ln(try_divide(own.magnitude, own.numbers) + 0.01)",
    "size_per_match": "IF(own.numbers > 0, ln(try_divide(own.magnitude, matches.magnitude) + 0.001), NULL)",
    "spread": "ln(try_divide(own_stddev, try_divide(own.magnitude, own.numbers)) + 0.1)",
    "follows_matches": "try_divide(try_divide(own.products, own.pairs), own_stddev * matches_stddev)",
}
# Added to each feature's standard deviation so that some variation is always tolerated.
MIN_SPREAD = 0.05
# Maximum distance (RMS z-score, less any hint bonus) at which a column can match a known statistic.
MAX_FEATURE_DISTANCE = 3.0
# Bonus, in standard deviations, for an unchanged label or position. Disambiguates similar statistics.
HINT_WEIGHT = 1.0

_TABLE_KEYS = ["doc_id", "run_id", "table_name"]


def relabel_changed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per column that differs from its table's expected header, with the inferred statistic.

    ``change`` is ``renamed`` or ``moved`` if the values match a ``known_label`` that is missing or out
    of order in that table, and ``new`` otherwise. ``stat`` is the published column name, or null if
    the table drops the label. ``misfit`` is the distance from the baseline in standard deviations.
    """
    return detect_changed_columns(
        read_deliveries(spark, data_dir, "pages"), PAGE_LAYOUTS
    )


def with_label_repairs(pages: DataFrame, layouts: Sequence[PageLayout]) -> DataFrame:
    """Add a ``label_repairs`` map to deliveries so that renamed columns are read under their known labels."""
    repairs = (
        detect_changed_columns(pages, layouts)
        .filter("change = 'renamed'")
        .groupBy("doc_id", "table_name")
        .agg(expr("map_from_entries(collect_list((col_idx, known_label))) AS labels"))
        .groupBy("doc_id")
        .agg(
            expr(
                "map_from_entries(collect_list((table_name, labels))) AS label_repairs"
            )
        )
    )
    return pages.join(
        prepare_join_side(repairs, 8 * length(to_json("label_repairs"))).rows,
        "doc_id",
        "left",
    )


def detect_changed_columns(
    pages: DataFrame, layouts: Sequence[PageLayout]
) -> DataFrame:
    """Detect changes as in ``relabel_changed_columns``, using the given page deliveries as both input and baseline."""
    tables = checkpoint(_aggregate_column_stats(pages, layouts))
    # Safe to broadcast: one expected header per layout and one baseline per label, regardless of page count.
    with_expected_header = tables.join(
        broadcast(checkpoint(_most_common_headers(tables, layouts))), "table_name"
    )
    baselines = broadcast(
        _compute_baselines(
            _profile_columns(with_expected_header.filter("labels = usual"))
        )
    )

    in_place_sql = "filter(array_intersect(labels, usual), (label, at) -> label = array_intersect(usual, labels)[at])"
    drifted_tables = with_expected_header.filter("labels <> usual").withColumn(
        "in_place", expr(in_place_sql)
    )
    changed_columns = checkpoint(
        _profile_columns(drifted_tables).filter("NOT array_contains(in_place, label)")
    )
    matched_columns = greedy_match_pairs(
        _find_candidate_labels(changed_columns, baselines),
        "col_idx",
        "known_label",
        "cost",
        scope=_TABLE_KEYS,
    )
    return changed_columns.join(
        matched_columns, [*_TABLE_KEYS, "col_idx"], "left"
    ).select(
        *_TABLE_KEYS,
        "col_idx",
        "label",
        expr(
            "IF(known_label IS NULL, 'new', IF(known_label = label, 'moved', 'renamed')) AS change"
        ),
        "known_label",
        lookup_published_name(layouts, "known_label").alias("stat"),
        "misfit",
    )


def _aggregate_column_stats(
    pages: DataFrame, layouts: Sequence[PageLayout]
) -> DataFrame:
    """Return one row per non-empty labelled table, with ``sums`` for all columns, including dropped ones."""
    column_exprs = {
        "labels": col("columns.label"),
        "matches_at": find_label_position("90s"),
        "lines": col("rows"),
    }

    def decode(documents: DataFrame) -> DataFrame:
        tables = rename_mapped(
            suffix_duplicates(select_page_tables(documents, layouts)),
            "rule.other_spellings",
        )
        return with_columns_computed_once(tables, column_exprs).select(
            *documents.columns, "rule.table_name", *column_exprs
        )

    return (
        decode_current_documents(pages, decode, "table_name")
        .filter("size(lines) > 0 AND size(labels) > 0")
        .select(
            *_TABLE_KEYS,
            "labels",
            "matches_at",
            compute_column_sums(col("lines"), col("matches_at")).alias("sums"),
        )
    )


def _profile_columns(tables: DataFrame) -> DataFrame:
    """Explode ``_aggregate_column_stats`` to one row per labelled column, with ``col_idx``, ``label`` and features."""
    stddev_exprs = (
        f"sqrt(try_divide({stats_col}.squares, {stats_col}.numbers)) AS {stats_col}_stddev"
        for stats_col in ("own", "matches")
    )
    return (
        tables.selectExpr(
            "* EXCEPT (sums, matches_at)",
            "get(sums, matches_at) AS matches",
            "posexplode(slice(sums, 1, size(labels))) AS (col_idx, own)",
        )
        .selectExpr("*", "labels[col_idx] AS label", *stddev_exprs)
        .withColumns(
            {
                feature: expr(expression)
                for feature, expression in COLUMN_FEATURES.items()
            }
        )
        .drop("own", "matches", "own_stddev", "matches_stddev")
    )


def _most_common_headers(tables: DataFrame, layouts: Sequence[PageLayout]) -> DataFrame:
    """Return each table's most common header among those containing every label in its layout."""
    labels_by_table = {
        layout.table_name: [*layout.dropped, *(field.label for field in layout.fields)]
        for layout in layouts
    }
    required_labels = try_element_at(
        typed_lit(labels_by_table, "map<string, array<string>>"), "table_name"
    )
    complete_tables = tables.filter(size(array_except(required_labels, "labels")) == 0)
    most_common = keep_first(
        complete_tables.groupBy("table_name", "labels").count(),
        ["table_name"],
        [desc("count"), "labels"],
    )
    return most_common.selectExpr("table_name", "labels AS usual")


def _compute_baselines(column_profiles: DataFrame) -> DataFrame:
    """Compute each feature's mean and smoothed standard deviation per table and known label."""
    return column_profiles.groupBy("table_name", col("label").alias("known_label")).agg(
        array(*(avg(feature) for feature in COLUMN_FEATURES)).alias("means"),
        array(*(stddev_pop(feature) + MIN_SPREAD for feature in COLUMN_FEATURES)).alias(
            "spreads"
        ),
    )


def _find_candidate_labels(
    changed_columns: DataFrame, baselines: DataFrame
) -> DataFrame:
    """Pair each changed column with its table's missing or moved labels that are within the distance threshold."""
    z_scores_sql = ", ".join(
        f"({feature} - means[{idx}]) / spreads[{idx}]"
        for idx, feature in enumerate(COLUMN_FEATURES)
    )
    rms_sql = "sqrt(aggregate(scores, 0D, (sum, score) -> sum + score * score) / size(scores))"
    expected_predecessor_sql = "get(usual, int(array_position(usual, known_label)) - 2)"
    renamed_in_place_sql = f"NOT array_contains(usual, label) AND get(labels, col_idx - 1) <=> {expected_predecessor_sql}"
    return (
        changed_columns.withColumn(
            "known_label", explode(array_except("usual", "in_place"))
        )
        .join(baselines, ["table_name", "known_label"])
        .withColumn("scores", expr(f"array_compact(array({z_scores_sql}))"))
        .withColumn("misfit", expr(rms_sql))
        .withColumn(
            "cost",
            col("misfit")
            - HINT_WEIGHT * expr(f"int(label = known_label OR {renamed_in_place_sql})"),
        )
        .filter(col("cost") <= MAX_FEATURE_DISTANCE)
        .select(*_TABLE_KEYS, "col_idx", "known_label", "misfit", "cost")
    )
