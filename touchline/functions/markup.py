"""Parse HTML tables into arrays of lines.

A *line* is one table row: its cell values joined by line feeds, which never occur inside a cell. Lines
are several times smaller than arrays of cells and are split only when individual cells are needed.

Most pages are *regular*: every table is a ``thead`` followed by a ``tbody`` and an optional ``tfoot``,
every cell is closed, and there are no hidden elements or rowspans. These pages are parsed with built-in
string functions that replace tags with separator characters and split on them, avoiding per-cell
processing. Only irregular pages fall back to a Python UDF.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from html.entities import html5, name2codepoint

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_repeat,
    arrow_udf,
    call_function,
    concat,
    conv,
    decode,
    flatten,
    get,
    isnotnull,
    length,
    lit,
    lpad,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    repeat,
    replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    unhex,
    when,
)

from touchline.functions.arrays import bind, typed_lit
from touchline.functions.irregular_markup import CELL_SEPARATOR, parse_tables

TABLES_TYPE = "array<struct<header: array<string>, rows: array<string>>>"

# Control characters used as placeholders for tags. A page that already contains one is irregular.
_SPAN, _ROW, _CELL = "\x1d", "\x1e", "\x1f"

# Regular pages only use HTML 4 named entities and numeric references to common printable characters.
_NAMED_ENTITIES = {name: html5[f"{name};"] for name in name2codepoint}
_NUMERIC_ENTITY_PATTERN = (
    r"#0{0,4}(?:3[2-9]|[4-9]\d|1[01]\d|1[6-9]\d|[2-9]\d\d|[1-9]\d{3})"
    r"|#x0{0,4}(?i:[2-6a-f][\da-f]|[1-9a-c][\da-f]{2,3})"
)


def _build_regular_page_pattern() -> str:
    """Build a non-backtracking regex that matches only HTML that ``parse_regular_tables`` parses correctly."""
    # Java's regex engine scans fastest with explicitly enumerated character classes and plain greedy quantifiers.
    # The enclosing possessive groups prevent backtracking into them.
    # Tags must be lowercase. Attributes must not contain angle brackets, hide an element or set a rowspan.
    forbidden = r"<>\x1c\x1d\x1e\x1f"
    attr_value = rf"""(?:"[^"{forbidden}]*"|'[^'{forbidden}]*'|[\w.-]++)"""
    visible_style = rf'style="(?:(?!(?i:none))[^"&{forbidden}])*+"'
    attributes = rf"(?:\s++(?:(?!style|colspan|rowspan)[a-z][a-z\d-]*+(?:={attr_value})?+|{visible_style}))*+"
    tag_end = rf"(?:>|{attributes}\s*+/?>)"

    # A cell must be closed, may span up to 99 columns, and contains only text, known entities and inline tags.
    colspan = r"""(?: colspan=(?:"[1-9]\d?"|[1-9]\d?))?+"""
    entity = rf"&(?:{_NUMERIC_ENTITY_PATTERN}|{'|'.join(_NAMED_ENTITIES)});"
    text = rf"(?:[^<>&\x1c\x1d\x1e]+|</?(?:a|span|b|i|em|strong|abbr|img){tag_end}|<br{tag_end}|{entity})*+"
    cell = rf"<t[dh](?:>|{attributes}{colspan}{attributes}\s*+>){text}</t[dh]>\s*+"
    rows = rf"(?:<tr{tag_end}\s*+(?:{cell})++</tr>\s*+)++"

    # The header must contain a label, which guarantees the table has text. A table may be truncated after a body row.
    has_label = r"(?=(?s:(?!</thead>).)*?[>\x1f]\w)"
    preamble = (
        rf"(?:(?:<caption>[^{forbidden}]*+</caption>|</?col(?:group)?+{tag_end})\s*+)*+"
    )
    bodies = rf"(?:<tbody>\s*+{rows}(?:</tbody>\s*+|\z))++"
    footer = rf"<tfoot>\s*+{rows}</tfoot>\s*+"
    table = (
        rf"<table{tag_end}\s*+{preamble}<thead>{has_label}\s*+{rows}</thead>\s*+"
        rf"(?:{footer}{bodies}|{bodies}(?:{footer})?+)(?:</table>|\z)"
    )

    # Outside tables, allow text, other tags, and script or style elements that contain no tags.
    script = "|".join(
        rf"<{tag}{tag_end}(?:[^<]++|<\s)*+</{tag}>" for tag in ("script", "style")
    )
    non_table = (
        rf"[^<]+|</?(?!table|thead|script|style)(?:[a-z][a-z\d]*+|!DOCTYPE){tag_end}"
    )
    return rf"\A(?:{non_table}|{table}|{script})*+\z"


def uncomment_html(page: Column) -> Column:
    """Remove every ``<!--`` and then every ``-->`` to expose commented-out tables."""
    return _replace_all(page, {"<!--": "", "-->": ""})


def compact_html(page: Column) -> Column:
    """Uncomment the page and replace the most common cell boundaries with a separator, halving its length.

    Returns null if the page already contains the separator.
    """
    compacted = _replace_all(page, {"</td><td>": _CELL, "</th><th>": _CELL})
    return when(~page.contains(_CELL), uncomment_html(compacted))


def is_regular(compacted: Column) -> Column:
    """Check whether the tables in ``compact_html`` output can be parsed with built-in functions alone."""
    return compacted.rlike(_build_regular_page_pattern()).eqNullSafe(True)


def parse_regular_tables(
    compacted: Column, index_filter: Callable[[Column], Column] = isnotnull
) -> Column:
    """Parse each table of a regular page, as returned by ``compact_html``, into ``header`` and ``rows``.

    Tables whose index does not satisfy ``index_filter`` are null.
    """

    def parse_fragments(fragments: Column) -> Column:
        def parse_table(header: Column, index: Column) -> Column:
            sections = array(
                header, substring_index(get(fragments, 2 * index + 2), "</table>", 1)
            )
            lines = transform(
                transform(transform(sections, _move_footer_last), _replace_break_tags),
                _parse_section_lines,
            )
            parsed = bind(
                lines,
                lambda parts: struct(parts[0].alias("header"), parts[1].alias("rows")),
            )
            return when(index_filter(index), parsed)

        return transform(F.filter(fragments, lambda _, i: i % 2 == 1), parse_table)

    # The split yields alternating headers and bodies. A literal prefix lets the regex engine skip ahead quickly.
    return bind(split(compacted, r"thead>(?<=<thead>|</thead>)\s*+"), parse_fragments)


def parse_irregular_tables(page: Column) -> Column:
    """Parse each visible, non-empty table of any page into ``header`` and ``rows``; null if they are too large."""
    return arrow_udf(_parse_pages, TABLES_TYPE)(make_valid_utf8(uncomment_html(page)))


def split_cells(line: Column | str) -> Column:
    """Split a line into its cell values."""
    return split(line, CELL_SEPARATOR)


def cell_at(line: Column, index: Column) -> Column:
    """Return the cell at ``index`` without splitting the whole line. The index must be in range."""
    prefix = call_function("substring_index", line, lit(CELL_SEPARATOR), index + 1)
    return substring_index(prefix, CELL_SEPARATOR, -1)


def pad_table(table: Column) -> Column:
    """Pad every line of the table with empty cells to match the widest line.

    The last header line is not padded, so that an extra cell in the body does not add a column label.
    """

    def count_separators(line: Column) -> Column:
        return octet_length(line) - octet_length(replace(line, lit(CELL_SEPARATOR)))

    def pad_if_ragged(counts: Column) -> Column:
        def pad(line: Column) -> Column:
            return concat(
                line, repeat(lit(CELL_SEPARATOR), counts[0] - count_separators(line))
            )

        n_group_headers = size(table["header"]) - 1
        header = transform(
            table["header"],
            lambda line, i: when(i < n_group_headers, pad(line)).otherwise(line),
        )
        padded = struct(
            header.alias("header"), transform(table["rows"], pad).alias("rows")
        )
        return when(size(counts) > 1, padded).otherwise(table)

    counts = array_distinct(
        transform(concat(table["header"], table["rows"]), count_separators)
    )
    return bind(sort_array(counts, asc=False), pad_if_ragged)


def _parse_pages(pages: pa.Array) -> pa.Array:
    lines_type = pa.list_(pa.string())
    tables = [parse_tables(page.as_py()) if page.is_valid else [] for page in pages]
    return pa.array(
        tables, pa.list_(pa.struct([("header", lines_type), ("rows", lines_type)]))
    )


def _replace_all(text: Column, replacements: Mapping[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def _move_footer_last(section: Column) -> Column:
    swapped = array_join(reverse(split(section, r"</tfoot>\s*+", 2)), "")
    return when(section.startswith("<tfoot>"), swapped).otherwise(section)


def _replace_break_tags(section: Column) -> Column:
    return when(
        section.contains("<br"), regexp_replace(section, "<br[^>]*+>", "\n")
    ).otherwise(section)


def _parse_section_lines(section: Column) -> Column:
    """Parse the header or body of a regular table into lines."""
    quoted = r""""[^"]*+"|'[^']*+'"""
    colspan_pattern = rf"""<t[dh](?:{quoted}|[^>"'])*? colspan="?(\d++)[^>]*+>"""
    with_spans = regexp_replace(section, colspan_pattern, f"$1{_SPAN}")
    text = when(section.contains(" colspan="), with_spans).otherwise(section)
    # Strip all tags in one pass, leaving "<" to mark the end of a cell and "<</tr>" the end of a row.
    text = regexp_replace(
        text, r"<(?:/t[dh]>(?<=(<)....)\s*+(</tr>)?+\s*+|/?t[^>]*>\s*+|[^>]*>)", "$1$2"
    )
    text = _decode_entities(_replace_all(text, {"<</tr>": _ROW, "<": _CELL}))
    text = replace(bind(text, _normalize_whitespace), lit(_CELL), lit(CELL_SEPARATOR))
    lines = bind(split(text, _ROW), lambda parts: F.slice(parts, 1, size(parts) - 1))
    return transform(lines, _expand_colspans)


def _decode_entities(text: Column) -> Column:
    """Decode HTML entities. Assumes that every ampersand starts a known entity, as on a regular page."""

    def decode_entity(part: Column) -> Column:
        name = substring_index(part, ";", 1)
        from_hex = conv(name.substr(3, 8), 16, 16)
        from_decimal = conv(name.substr(2, 8), 10, 16)
        code_point = when(name.startswith("#x"), from_hex).otherwise(from_decimal)
        numeric = decode(unhex(lpad(code_point, 4, "0")), "UTF-16BE")
        named = try_element_at(typed_lit(_NAMED_ENTITIES, "map<string, string>"), name)
        return concat(
            when(name.startswith("#"), numeric).otherwise(named),
            substr(part, length(name) + 2),
        )

    parts = transform(
        split(text, "&"),
        lambda part, i: when(i == 0, part).otherwise(decode_entity(part)),
    )
    return array_join(parts, "")


def _normalize_whitespace(text: Column) -> Column:
    """Trim each cell and collapse line breaks and whitespace runs to a single space. Most inputs need neither."""
    cell_char = f"[^{_SPAN}{_ROW}{_CELL}]"
    # Each pattern starts by matching whitespace, so any other character is rejected after a single check.
    trimmed = regexp_replace(
        text, rf"(?U)\s(?:(?<!{cell_char}\s)\s*+|(?<!\s\s)\s*+(?!{cell_char}))", ""
    )
    needs_cleanup = text.rlike(
        rf"(?U)\s(?:\s|(?!{cell_char})|(?<!{cell_char}\s)|(?<=[\r\n]))"
    )
    return when(
        needs_cleanup, regexp_replace(trimmed, r"(?U)\s(?:\s++|(?<=[\r\n]))", " ")
    ).otherwise(text)


def _expand_colspans(line: Column) -> Column:
    """Repeat each cell of the line once per column that it spans."""

    def repeat_cell(cell: Column) -> Column:
        colspan = when(
            cell.contains(_SPAN), substring_index(cell, _SPAN, 1).cast("int")
        ).otherwise(1)
        return array_repeat(substring_index(cell, _SPAN, -1), colspan)

    expanded = array_join(
        flatten(transform(split_cells(line), repeat_cell)), CELL_SEPARATOR
    )
    return when(line.contains(_SPAN), expanded).otherwise(line)
