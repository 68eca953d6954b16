"""Row-level validation of numeric values in published tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    concat,
    get,
    inline,
    lit,
    struct,
    transform,
    try_element_at,
    when,
)

from touchline.functions.arrays import typed_lit
from touchline.functions.cells import as_text
from touchline.operators.rows import with_columns_computed_once
from touchline.sinks.tables import Store, as_store
from touchline.sources.archive import SCOPE_COLUMNS, read_deliveries
from touchline.tables.layouts import PAGE_LAYOUTS
from touchline.tables.pages import build_current_page_sheets, pack_page_sheets
from touchline.tables.sheets import statistic_names, statistic_values

# Maps each total to its components. A rule applies to every table that has all of its columns.
TOTAL_COMPONENTS = {
    "Goals": ("npGoals", "Penalties"),
    "TackledPlayers": ("TacklesDefThird", "TacklesMidThird", "TacklesAttThird"),
    "Presses": ("PressesDefThird", "PressesMidThird", "PressesAttThird"),
    "PenaltiesAgainst": ("PenaltiesAllowed", "PenaltiesSaved", "PenaltiesMissed"),
}


def validate_table_rows(
    spark: SparkSession, data_dir: str, target: Store | str | None = None
) -> DataFrame:
    """Report page table numbers that fail to parse (``unreadable``) or to equal their components' sum (``wrong_sum``).

    An unreadable cell has a value that cannot be cast to its column's type, so it silently becomes null.
    Each invalid row is written to ``quarantined_rows`` with all its cells and problems. ``row_idx`` is
    its position on the page, counting repeated headers. Rows that a table discards are not checked.
    """
    sheets = build_current_page_sheets(
        read_deliveries(spark, data_dir, "pages"), PAGE_LAYOUTS, numbered=True
    )
    rows = pack_page_sheets(sheets, keep=["cells", "integers_at", "decimals_at"])
    invalid_rows = (
        with_columns_computed_once(
            rows,
            {
                "problems": array_compact(
                    concat(_find_unparseable_cells(), _find_sum_mismatches())
                )
            },
        )
        .filter("size(problems) > 0")
        .selectExpr(
            "doc_id",
            *SCOPE_COLUMNS,
            "table_name",
            "int(element_at(cells, -1)) AS row_idx",
            "name",
            "slice(cells, 1, size(cells) - 1) AS cells",
            "problems",
        )
    )
    quarantined_rows = as_store(spark, target).overwrite(
        invalid_rows, "quarantined_rows"
    )
    return quarantined_rows.select(
        "run_id", "table_name", "row_idx", "name", inline("problems")
    )


def _cell_text(stat_idx: Column) -> Column:
    """Return the raw cell text of a packed row's statistic, given its index in ``statistic_values``."""
    return get("cells", get(concat("integers_at", "decimals_at"), stat_idx))


def _problem_struct(stat_idx: Column, problem: str) -> Column:
    stat = statistic_names(PAGE_LAYOUTS)[stat_idx]
    return struct(
        stat.alias("stat"),
        _cell_text(stat_idx).alias("value"),
        lit(problem).alias("problem"),
    )


def _find_unparseable_cells() -> Column:
    def check_cell(value: Column, stat_idx: Column) -> Column:
        return when(
            value.isNull() & as_text(_cell_text(stat_idx)).isNotNull(),
            _problem_struct(stat_idx, "unreadable"),
        )

    return transform(statistic_values(), check_cell)


def _find_sum_mismatches() -> Column:
    rules = {
        layout.table_name: [
            {
                "total": layout.statistics.index(total),
                "parts": [
                    layout.statistics.index(component) for component in components
                ],
            }
            for total, components in TOTAL_COMPONENTS.items()
            if {total, *components} <= set(layout.statistics)
        ]
        for layout in PAGE_LAYOUTS
    }

    def check_rule(rule: Column) -> Column:
        # Cast to decimal because sums of 64-bit counts can overflow.
        total = col("integers")[rule["total"]].cast("decimal(38, 0)")
        residual = aggregate(
            rule["parts"],
            total,
            lambda acc, component_idx: acc - col("integers")[component_idx],
        )
        return when(residual != 0, _problem_struct(rule["total"], "wrong_sum"))

    rules_by_table = typed_lit(
        rules, "map<string, array<struct<total: int, parts: array<int>>>>"
    )
    return transform(try_element_at(rules_by_table, "table_name"), check_rule)
