"""Column and row lineage of the page cleaning steps, for tracing a published value or dropped row to its source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    count,
    expr,
    posexplode,
    struct,
)

from touchline.functions.arrays import bind, lookup_by_key
from touchline.functions.markup import split_cells
from touchline.operators.rows import with_columns_computed_once
from touchline.sources.archive import decode_current_documents, read_deliveries
from touchline.tables.layouts import PAGE_LAYOUTS
from touchline.tables.pages import (
    validate_page_tables,
    filter_pages_for_layouts,
    lookup_published_name,
    sheet,
)


def _compute_table_metrics(
    spark: SparkSession, data_dir: str, **metrics: Column
) -> DataFrame:
    """Return one row per current page and extracted table, with ``table_name`` and the given ``metrics``."""

    def compute_metrics(pages: DataFrame) -> DataFrame:
        tables = validate_page_tables(
            filter_pages_for_layouts(pages, PAGE_LAYOUTS), PAGE_LAYOUTS
        )
        return with_columns_computed_once(tables, metrics).select(
            *pages.columns, "rule.table_name", *metrics
        )

    return decode_current_documents(
        read_deliveries(spark, data_dir, "pages"), compute_metrics, "table_name"
    )


def column_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each source column was mapped, with page counts, per table, position and label.

    ``fate`` is ``dropped``, ``passed`` (passed through, not named by the layout) or ``published`` (as
    ``column_name``). Club table columns are mapped by position, so this reveals mislabelled columns.
    """
    valid_header = expr("IF(problem IS NULL, try_element_at(header, -1), NULL)")
    return (
        _compute_table_metrics(
            spark,
            data_dir,
            labels=split_cells(valid_header),
            kept=concat("columns", "other_columns"),
        )
        .select(
            "table_name",
            "snapshot",
            "kept",
            posexplode("labels").alias("col_idx", "label"),
        )
        .withColumn(
            "read_as",
            lookup_by_key(col("kept.position"), col("kept.label"), col("col_idx")),
        )
        .withColumn("column_name", lookup_published_name(PAGE_LAYOUTS, "read_as"))
        .withColumn(
            "fate",
            expr(
                "IF(read_as IS NULL, 'dropped', IF(column_name IS NULL, 'passed', 'published'))"
            ),
        )
        .groupBy("table_name", "col_idx", "label", "fate", "column_name")
        .agg(
            count("*").alias("n_pages"),
            F.min("snapshot").alias("first_snapshot"),
            F.max("snapshot").alias("last_snapshot"),
        )
    )


def row_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source and published row counts for each current page and extracted table.

    ``n_listed`` excludes repeated headers and equals ``n_published`` plus ``n_discarded``. Discarded
    rows are duplicate player rows, or all rows if the page has a ``problem``.
    """

    def summarize_sheet(parsed_sheet: Column) -> Column:
        return struct(
            parsed_sheet["problem"].alias("problem"),
            array_size(parsed_sheet["rows"]).alias("n"),
        )

    return _compute_table_metrics(
        spark,
        data_dir,
        outcome=bind(sheet(), summarize_sheet),
        n_rows=array_size("rows"),
    ).selectExpr(
        "doc_id",
        "run_id",
        "table_name",
        "outcome.problem",
        "coalesce(n_rows, 0) AS n_listed",
        "coalesce(outcome.n, 0) AS n_published",
        "n_listed - n_published AS n_discarded",
    )
