"""Tests for HTML table extraction. The malformed markup is synthetic."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col, lit

from tests.support import plain_html
from tests.support.made_up import build_html_table
from touchline.functions import markup
from touchline.functions.irregular_markup import parse_tables
from touchline.operators.html_tables import (
    html_table_rows,
    html_tables,
    select_table,
    with_html_tables,
)


def regular(*cells):
    return build_html_table(["A", "B", "C"], [cells])


# Each case holds a page's HTML and the expected body rows of each of its tables.
CASES = {
    "tags and entities": (
        regular(
            '<a href="/x">A &amp; B</a>', "&eacute;&#233;&#xE9;", "&amp;lt;&lt;td&gt;"
        ),
        [[["A & B", "ééé", "&lt;<td>"]]],
    ),
    "white space": (
        regular(" a \n  b ", "a&nbsp;b&nbsp;", "a\tb\rc &nbsp;d"),
        [[["a b", "a\xa0b", "a\tb c d"]]],
    ),
    "white space by wide characters": (
        regular("😀 😀 ", " 😀\n😀", "  "),
        [[["😀 😀", "😀 😀", ""]]],
    ),
    "rare entities": (
        regular("&apos;", "&#x1F600;&#150;", "R&D &amp"),
        [[["'", "😀–", "R&D &"]]],
    ),
    "line breaks": (regular("a<br>b", "a <BR/> b", "<br>"), [[["a b", "a b", ""]]]),
    "short row": (regular("1"), [[["1", "", ""]]]),
    "colspan": (
        build_html_table("ABC", ["<tr><td colspan=2>0</td><td>1</td></tr>"]),
        [[["0", "0", "1"]]],
    ),
    "rowspan": (
        build_html_table("ABC", ["<tr><td>a<td>b<td rowspan=9>c", "<tr><td>d"]),
        [[["a", "b", "c"], ["d", "", "c"]]],
    ),
    "wide colspan": (
        '<table><tr><td colspan="1200">a<td rowspan=0000000000002>b</table>',
        [[["a"] * 1200 + ["b"]]],
    ),
    "padded entity": (
        regular(f"&#{233:05000};", "&#99999999999;", ""),
        [[["é", "\N{REPLACEMENT CHARACTER}", ""]]],
    ),
    "invalid spans": (
        "<table><tr><td colspan=0>a<td colspan=x rowspan=-1>b</table>",
        [[["a", "b"]]],
    ),
    "commented out": (f"<!--{regular('1', '2', '3')}-->", [[["1", "2", "3"]]]),
    "upper case, unclosed": (
        "<TABLE><TR><TH>A<TH>B<TR><TD>1<TD>2</TABLE>",
        [[["1", "2"]]],
    ),
    "bracket in attribute": (
        "<table><tr><td title='a > b'>1<td title=\"<td>\">2</table>",
        [[["1", "2"]]],
    ),
    "footer comes last": (
        "<table><tfoot><tr><td>f</tfoot><tbody><tr><td>b</table>",
        [[["b"], ["f"]]],
    ),
    "later heading stays": (
        "<table><tr><th>A<tr><td>1<tr><th>A</table>",
        [[["1"], ["A"]]],
    ),
    "hidden text": (
        regular('1<span style="DISPLAY : none"><span>0</span>0</span>2', "", ""),
        [[["12", "", ""]]],
    ),
    "hidden cell and row": (
        '<table><tr style="display:none"><td>x<tr><td style="display: none">y<td>z',
        [[["z"]]],
    ),
    "hidden ancestor": (
        f'<div style="display:none"><div></div>{regular("x")}</div>{regular("1")}',
        [[["1", "", ""]]],
    ),
    "table without text": (
        f"<table><tr><td> </td></tr></table>{regular('1')}",
        [[["1", "", ""]]],
    ),
    "table in a script": (
        f"<script>w('{regular('x')}')</script>{regular('1')}",
        [[["1", "", ""]]],
    ),
    "cut off": ('<table><tr><td>1<td>2<tr><td>3<a href="/', [[["1", "2"], ["3", ""]]]),
    "control characters": (
        regular("a\x1fb", "a\x1eb", "1\x1d2"),
        [[["a\x1fb", "a\x1eb", "1\x1d2"]]],
    ),
    "section outside a table": (f"<thead>x</thead>{regular('1')}", [[["1", "", ""]]]),
    "no table": ("<p>Back soon</p>", []),
    "empty": ("", []),
}


@pytest.fixture(scope="module")
def case_rows(spark):
    pages = spark.createDataFrame(
        [(name, page) for name, (page, _) in CASES.items()], "name string, body string"
    )
    return html_table_rows(pages).collect()


@pytest.mark.parametrize("name", CASES)
def test_extracts_table_rows(case_rows, name):
    expected = [
        (t, r, cells)
        for t, table in enumerate(CASES[name][1])
        for r, cells in enumerate(table)
    ]
    assert (
        sorted(
            (row.table_idx, row.row_idx, row.cells)
            for row in case_rows
            if row.name == name
        )
        == expected
    )


def test_rejects_page_with_oversized_spans(spark):
    pages = spark.createDataFrame(
        [("<table><tr><td colspan=99999999999>a</table>",)], "body string"
    )
    assert select_table(with_html_tables(pages), 0).first().problem == "too_large"


def test_skips_unrequested_tables_and_preserves_indexes(spark):
    page = "thead> <xthead>".join(regular(cell) for cell in "123")
    pages = spark.createDataFrame(
        [(page,), (page + '<p style="display:none">',)], "body string"
    )
    actual = [
        row.tables for row in with_html_tables(pages, wanted=lit([1, 5])).collect()
    ]
    assert [[table and table.rows for table in tables] for tables in actual] == [
        [None, ["2\n\n"], None]
    ] * 2


def test_is_regular_avoids_backtracking_on_long_text(spark):
    long_text = "x" * 200_000
    pages = [
        long_text + regular(f'<a href="{long_text}">{long_text}</a>{suffix}')
        for suffix in ("", "<", f'<a href="{long_text}')
    ]
    result_df = spark.createDataFrame(zip(pages), "body string").select(
        markup.is_regular(markup.compact_html(col("body")))
    )
    assert [row[0] for row in result_df.collect()] == [True, False, False]


def test_extra_cell_does_not_extend_header(spark):
    [table] = html_tables(
        spark.createDataFrame([(regular(*"1234"),)], "body string")
    ).collect()
    assert (table.header[-1], table.rows) == ("A\nB\nC", ["1\n2\n3\n4"])


def test_uncomment_html_strips_opening_then_closing_markers(spark):
    uncommented_cols = [
        markup.uncomment_html(lit(text)) for text in ("a<!--b-->c", "-<!--->")
    ]
    assert tuple(spark.range(1).select(*uncommented_cols).first()) == ("abc", "")


def test_most_sample_pages_use_jvm_fast_path(spark, archives):
    pages = spark.createDataFrame(
        [(doc["body"],) for doc in archives("sample").current("pages")], "body string"
    )
    assert (
        pages.agg(
            avg(markup.is_regular(markup.compact_html(col("body"))).cast("int"))
        ).first()[0]
        > 0.8
    )


CELL_FRAGMENTS = [
    "",
    "a",
    "7",
    "é",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    "\N{EM SPACE}",
    "/",
    ";",
    "$1",
    '"',
    " colspan=2",
    "&nbsp;",
    "&amp;",
    "&lt;",
    "&#32;",
    "&#x27;",
    "&#8217;",
    "&thinsp;",
    "<br>",
    '<br class="x" />',
    "<b>",
    "</b>",
    '<a href="/p" title="colspan=3">',
    "</a>",
]
WHITESPACE = st.sampled_from(["", "", "\n", " \n  "])
CELLS = st.builds(
    lambda tag, attributes, fragments, gap: f"<{tag}{attributes}>{''.join(fragments)}</{tag}>{gap}",
    st.sampled_from(["td", "td", "th"]),
    st.sampled_from(
        [
            "",
            "",
            "",
            ' class="x"',
            " colspan=2",
            ' id=a colspan="12" style="color:red"',
            ' title=" colspan=4"',
        ]
    ),
    st.lists(st.sampled_from(CELL_FRAGMENTS), max_size=4),
    WHITESPACE,
)
ROWS = st.lists(
    st.builds(
        lambda gap, cells: f"<tr>{gap}{''.join(cells)}</tr>{gap}",
        WHITESPACE,
        st.lists(CELLS, min_size=1, max_size=4),
    ),
    min_size=1,
    max_size=3,
).map("".join)
BODY = "<tbody>{gap}{body}</tbody>{gap}"
FOOT = "<tfoot>{gap}{foot}</tfoot>{gap}"
TABLES = st.builds(
    lambda columns, sections, **parts: (
        "<table>{gap}"
        + columns
        + "<thead>{gap}{head}<tr><th>A</th></tr></thead>{gap}"
        + sections
        + "</table>"
    ).format(**parts),
    st.sampled_from(
        ["", '<caption>x</caption><colgroup>{gap}<col><col span="2"/></colgroup>{gap}']
    ),
    st.sampled_from([BODY, BODY + FOOT, FOOT + BODY, BODY + BODY]),
    gap=WHITESPACE,
    head=ROWS,
    body=ROWS,
    foot=ROWS,
)


def test_both_parsers_match_reference_parser_on_regular_pages(spark):
    pages = []

    @settings(
        max_examples=400,
        database=None,
        derandomize=True,
        suppress_health_check=list(HealthCheck),
    )
    @given(
        st.lists(TABLES, min_size=1, max_size=2).map(
            "<p>text</p><style>td > a { color: red }</style>".join
        )
    )
    def collect_pages(page):
        pages.append(page)

    collect_pages()
    # A hidden element routes a page to the fallback parser without changing its tables.
    page_variants = [
        (i, page + suffix)
        for i, page in enumerate(pages)
        for suffix in ("", '<p style="display:none">')
    ]
    df = spark.createDataFrame(page_variants, "number int, body string")
    df = df.withColumn("regular", markup.is_regular(markup.compact_html(col("body"))))
    actual = {
        (row.number, row.regular, row.table_idx): (row.header, row.rows)
        for row in html_tables(df).collect()
    }
    assert actual == {
        (page_idx, is_regular, table_idx): tuple(
            ["\n".join(cells) for cells in section] for section in table
        )
        for page_idx, page in enumerate(pages)
        for table_idx, table in enumerate(plain_html.tables(page))
        for is_regular in (True, False)
    }


TAG_SOUP_FRAGMENTS = [
    "<table>",
    "</table>",
    "<tr>",
    "</tr>",
    "<td>",
    "</td>",
    "<th rowspan=3>",
    "<td colspan=99999999999>",
    "<thead>",
    "</tbody>",
    "<tfoot>",
    "<caption>",
    "<p>",
    '<b style="display:none">',
    '<tr style="display:none">',
    "</b>",
    "<br>",
    "<script>",
    "<",
    "'",
    "x",
    "&#" + "9" * 5000,
    "&#xD800;",
    "<td/>",
    '<td style="display:none">',
    "<td>x</td>",
]


@settings(max_examples=1500, database=None, derandomize=True, deadline=None)
@given(st.lists(st.sampled_from(TAG_SOUP_FRAGMENTS), max_size=14).map("".join))
def test_parse_tables_does_not_raise_on_malformed_html(tag_soup):
    for table in parse_tables("<table>" + tag_soup) or ():
        "".join(table["header"] + table["rows"]).encode()
