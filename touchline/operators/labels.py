"""Select and rename the columns of scraped tables.

Headers vary between pages, so they are stored as data rather than schema. These operators work on
table frames and update ``columns``, an array of (position, label) pairs, without moving cells.
Labels are matched exactly. A table that fails validation is kept and flagged in ``problem``; only
the first failure is recorded.

Any argument that takes a list or mapping of labels also accepts the name of a column containing
one, so a single query plan can handle each page type differently.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, struct, transform, when

from touchline.functions.arrays import bind, typed_lit_sql, lookup_by_key
from touchline.functions.markup import cell_at, split_cells

Labels = Sequence[str] | str

# Number of preceding columns with the same label as the column at index ``at``.
_OCCURRENCE_SQL = "at - size(array_remove(slice(columns.label, 1, at), column.label))"


def flatten_header(tables: DataFrame) -> DataFrame:
    """Add ``columns`` from the last header row, ignoring group headers above it. Labels may be duplicated."""
    labels = coalesce(split_cells(expr("try_element_at(header, -1)")), array())
    columns = transform(
        labels,
        lambda label, index: struct(index.alias("position"), label.alias("label")),
    )
    return tables.withColumn("columns", columns)


def find_label_position(label: str) -> Column:
    """Return the cell position of the first column with ``label``, or null if there is none."""
    return lookup_by_key(col("columns.label"), col("columns.position"), label)


def label_occurrences() -> Column:
    """Return, for each column, the number of preceding columns with the same label."""
    return expr(f"transform(columns, (column, at) -> {_OCCURRENCE_SQL})")


def drop_header_rows(
    tables: DataFrame, label: str = "Rk", where: str = "true"
) -> DataFrame:
    """Drop header rows repeated in the body, identified by a cell under ``label`` equal to the label itself.

    Tables that lack the label or do not satisfy ``where`` are unchanged.
    """
    return tables.withColumn("rows", _without_header_rows(label, where))


@cache
def _without_header_rows(label: str, where: str) -> Column:
    def filter_rows(pos: Column) -> Column:
        return when(pos.isNull(), col("rows")).otherwise(
            F.filter("rows", lambda line: cell_at(line, pos) != label)
        )

    return bind(when(expr(where), find_label_position(label)), filter_rows)


def require_labels(tables: DataFrame, labels: Labels) -> DataFrame:
    """Flag tables that lack any of ``labels`` as ``missing_label``."""
    return tables.withColumn("problem", _check_missing_labels(tables, labels))


def drop_labels(tables: DataFrame, labels: Labels) -> DataFrame:
    """Drop all columns whose label is in ``labels``, flagging tables that lack any of them as ``missing_label``."""
    remaining_columns = expr(
        f"filter(columns, column -> NOT array_contains({_labels_to_sql(labels)}, column.label))"
    )
    return tables.withColumns(
        {"columns": remaining_columns, "problem": _check_missing_labels(tables, labels)}
    )


def suffix_duplicates(tables: DataFrame) -> DataFrame:
    """Add numeric suffixes to duplicate labels from left to right: ``X``, ``X1``, ``X2``."""
    suffix_sql = f"IF({_OCCURRENCE_SQL} = 0, '', string({_OCCURRENCE_SQL}))"
    return tables.withColumn(
        "columns", _relabel_columns(f"column.label || {suffix_sql}")
    )


def rename_positional(tables: DataFrame, names: Labels) -> DataFrame:
    """Replace labels by position, flagging a column count mismatch as ``wrong_width``. Null names are ignored."""
    return tables.withColumns(
        {
            "columns": _relabel_columns(
                f"coalesce(get({_labels_to_sql(names)}, at), column.label)"
            ),
            "problem": _flag_problem(
                tables,
                f"array_size({_labels_to_sql(names)}) <> size(columns)",
                "wrong_width",
            ),
        }
    )


def rename_mapped(tables: DataFrame, mapping: Mapping[str, str] | str) -> DataFrame:
    """Apply all renames in ``mapping`` simultaneously. Unmapped labels are kept and unused entries are ignored."""
    mapping_sql = (
        mapping
        if isinstance(mapping, str)
        else typed_lit_sql(dict(mapping), "map<string, string>")
    )
    return tables.withColumn(
        "columns",
        _relabel_columns(
            f"coalesce(try_element_at({mapping_sql}, column.label), column.label)"
        ),
    )


def rename_at(tables: DataFrame, labels_by_position: str) -> DataFrame:
    """Rename individual columns using a position-to-label map column. A null map is a no-op."""
    label_sql = (
        f"coalesce(try_element_at({labels_by_position}, column.position), column.label)"
    )
    return tables.withColumn("columns", _relabel_columns(label_sql))


def keep_columns(tables: DataFrame, labels: Labels) -> DataFrame:
    """Select exactly ``labels``, in the given order. Missing labels get a null position.

    Columns with other labels are moved to ``other_columns``.
    """
    position_sql = (
        "get(columns, int(array_position(columns.label, wanted)) - 1).position"
    )
    return tables.withColumns(
        {
            "columns": expr(
                f"transform({_labels_to_sql(labels)}, wanted -> ({position_sql} AS position, wanted AS label))"
            ),
            "other_columns": expr(
                f"filter(columns, column -> NOT array_contains({_labels_to_sql(labels)}, column.label))"
            ),
        }
    )


def _labels_to_sql(labels: Labels) -> str:
    return (
        labels
        if isinstance(labels, str)
        else typed_lit_sql(list(labels), "array<string>")
    )


def _relabel_columns(label: str) -> Column:
    return expr(
        f"transform(columns, (column, at) -> (column.position AS position, {label} AS label))"
    )


def _check_missing_labels(tables: DataFrame, labels: Labels) -> Column:
    return _flag_problem(
        tables,
        f"size(array_except({_labels_to_sql(labels)}, columns.label)) > 0",
        "missing_label",
    )


def _flag_problem(tables: DataFrame, condition_sql: str, problem: str) -> Column:
    existing_problem = "problem" if "problem" in tables.columns else "NULL"
    return expr(f"coalesce({existing_problem}, IF({condition_sql}, '{problem}', NULL))")
