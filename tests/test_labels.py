"""Tests for selecting and renaming the columns of scraped tables."""

import pytest

from touchline.operators import labels
from touchline.operators.html_tables import select_table, with_html_tables
from touchline.tables.layouts import (
    ALL_LAYOUTS,
    OPPONENT_STANDARD,
    PLAYER_LAYOUTS,
    TEAM_STANDARD,
)


@pytest.fixture
def table(spark):
    def build_table(*header, rows=()):
        df = spark.createDataFrame(
            [(["Group", "\n".join(header)], list(rows))],
            "header array<string>, rows array<string>",
        )
        return labels.flatten_header(df)

    return build_table


def columns(tables_df):
    return [tuple(column) for column in tables_df.first().columns]


def test_drop_labels_removes_all_matching_columns(table):
    result_df = labels.drop_labels(table("xA", "xG", "xA"), ["xA"])
    assert columns(result_df) == [(1, "xG")]
    assert result_df.first().problem is None


def test_drop_labels_is_case_sensitive_and_flags_missing_label(table):
    assert labels.drop_labels(table("xA"), ["XA"]).first().problem == "missing_label"


def test_duplicate_labels_are_suffixed_left_to_right(table):
    suffixed = labels.suffix_duplicates(
        table("Cmp", "Att", "Cmp", "cmp", "Cmp", "Cmp1")
    )
    assert [label for _, label in columns(suffixed)] == [
        "Cmp",
        "Att",
        "Cmp1",
        "cmp",
        "Cmp2",
        "Cmp1",
    ]


def test_rename_positional_requires_matching_column_count(table):
    assert columns(labels.rename_positional(table("a", "a"), ["x", "y"])) == [
        (0, "x"),
        (1, "y"),
    ]
    assert (
        labels.rename_positional(table("a", "b"), ["x"]).first().problem
        == "wrong_width"
    )


def test_first_validation_error_is_preserved(table):
    assert (
        labels.rename_positional(labels.require_labels(table("a"), ["b"]), [])
        .first()
        .problem
        == "missing_label"
    )


def test_rename_mapped_matches_exactly_without_chaining(table):
    mapping = {"a": "b", "b": "c", "PKAtt": "Penalties", "it's ${x} \\": "odd"}
    renamed = labels.rename_mapped(table("a", "b", "PKatt", "it's ${x} \\"), mapping)
    assert [label for _, label in columns(renamed)] == ["b", "c", "PKatt", "odd"]


def test_keep_columns_reorders_and_tracks_unselected_columns(table):
    selected_df = labels.keep_columns(table("a", "b", "c"), ["c", "absent", "a"])
    assert columns(selected_df) == [(2, "c"), (None, "absent"), (0, "a")]
    assert [column.label for column in selected_df.first().other_columns] == ["b"]


def test_drops_repeated_headers_and_keeps_rows_with_blank_rank(table):
    rows = ["x\n1", "Name\nRk", "Rk\n"]
    assert labels.drop_header_rows(table("Name", "Rk", rows=rows)).first().rows == [
        "x\n1",
        "Rk\n",
    ]
    assert (
        labels.drop_header_rows(table("Name", "Rank", rows=rows)).first().rows == rows
    )


def test_select_table_flags_missing_table(spark):
    pages = with_html_tables(
        spark.createDataFrame(
            [("<table><td>a</table><table><td>b</table>",)], "body string"
        )
    )
    assert select_table(pages, 1).first()[-2:] == (["b"], None)
    assert select_table(pages, 2).first()[-2:] == (None, "missing_table")


def test_layouts_have_unique_labels_and_column_names():
    assert (
        len(ALL_LAYOUTS),
        len(TEAM_STANDARD.fields),
        len(OPPONENT_STANDARD.fields),
    ) == (15, 21, 19)
    assert all(
        len({field.label for field in layout.fields}) == len(layout.fields)
        for layout in ALL_LAYOUTS
    )
    wide_columns = [
        name.lower() for layout in PLAYER_LAYOUTS for name in layout.names[1:]
    ]
    assert len(set(wide_columns)) == len(wide_columns)
