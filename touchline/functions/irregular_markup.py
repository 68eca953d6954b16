"""Table extraction for the minority of pages that need a stack-based HTML parser.

Built-in string functions cannot handle hidden elements, row spans, unclosed cells or rare entities.
These helpers never raise, regardless of input.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field
from typing import NamedTuple

# Delimiter between the cells of a row. Cell text cannot contain it, because line breaks become spaces.
CELL_SEPARATOR = "\n"
# A page's tables are stored in a single row, so reject pages whose span expansion adds more characters than this.
MAX_SPANNED_CHARACTERS = 1 << 26

# Elements that have no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Nesting depth of each table tag. Opening one implicitly closes all open table tags at the same depth or deeper.
TABLE_TAG_DEPTHS = {
    "table": 0,
    "caption": 1,
    "thead": 1,
    "tbody": 1,
    "tfoot": 1,
    "tr": 2,
    "td": 3,
    "th": 3,
}

# Fast path: even irregular pages consist mostly of simple cells, so match consecutive ones as a single token.
_IGNORABLE_ATTRIBUTES_PATTERN = (
    r"""(?:\s++(?!style|colspan|rowspan)[\w-]++=(?:"[^"<]*+"|'[^'<]*+'))*+>"""
)
_SIMPLE_CELL_PATTERN = rf"<t[dh]{_IGNORABLE_ATTRIBUTES_PATTERN}(?:[^<]++|</?(?:a|span|b){_IGNORABLE_ATTRIBUTES_PATTERN})*+(?:</t[dh]>\s*+|(?=<t[dh]>|</tr>))"
_TOKEN_RE = re.compile(
    rf"""((?:<td>[^<]*+</td>|{_SIMPLE_CELL_PATTERN})++)
      | <(script|style)(?=[\s/>]).*?(?:</\2\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:=\s*"[^"]*+"|=\s*'[^']*+'|[^>=]++|=)*+)(>?)
      | <[!?/][^>]*+>?
      | ([^<]++|<)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_CELL_START_RE = re.compile(rf"<[tT][dhDH]{_IGNORABLE_ATTRIBUTES_PATTERN}")
_INNER_TAG_RE = re.compile(rf"</?[a-zA-Z]++{_IGNORABLE_ATTRIBUTES_PATTERN}")
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_SPAN_RE = re.compile(r"\s*\+?0*([1-9][0-9]*)")
_WHITESPACE_RE = re.compile(r"\s{2,}|[\r\n]")
_LONG_ENTITY_NUMBER_RE = re.compile(r"(?<=&#)[0-9]{8,}")


class Cell(NamedTuple):
    pieces: list[str]
    colspan: int
    rowspan: int


@dataclass
class Row:
    """A table row. Simple cells are stored directly as normalized text."""

    cells: list[Cell | str] = field(default_factory=list)
    has_data: bool = False
    is_simple: bool = True


@dataclass
class Table:
    sections: dict[str, list[Row]] = field(
        default_factory=lambda: {"thead": [], "tbody": [], "tfoot": []}
    )
    has_text: bool = False

    def spanned_characters(self) -> int:
        """Return an upper bound on the characters added by expanding spans and padding the other rows to match."""
        rows = [row for section in self.sections.values() for row in section]
        cells = (
            cell
            for row in rows
            if not row.is_simple
            for cell in row.cells
            if isinstance(cell, Cell)
        )
        return sum(
            cell.colspan
            * (len(rows) + min(cell.rowspan, len(rows)) * sum(map(len, cell.pieces)))
            for cell in cells
            if cell.colspan > 1 or cell.rowspan > 1
        )


class Element(NamedTuple):
    """An open element, with the table, section, row and cell that its content belongs to."""

    tag: str = ""
    hidden: bool = False
    table: Table | None = None
    section: str = "tbody"
    row: Row | None = None
    pieces: list[str] | None = None


def parse_tables(page: str) -> list[dict] | None:
    """Return the ``header`` and ``rows`` of each visible, non-empty table in order; None if spans exceed the limit."""
    parsed_tables = []
    tables = [table for table in _collect_tables(page) if table.has_text]
    if sum(table.spanned_characters() for table in tables) > MAX_SPANNED_CHARACTERS:
        return None
    for table in tables:
        header, body, footer = table.sections.values()
        if not header:
            body_start = next(
                (i for i, row in enumerate(body) if row.has_data), len(body)
            )
            header, body = body[:body_start], body[body_start:]
        parsed_tables.append(
            {
                "header": _expand_spans(header),
                "rows": _expand_spans(body) + _expand_spans(footer),
            }
        )
    return parsed_tables


def _collect_tables(page: str) -> list[Table]:
    tables: list[Table] = []
    stack = [Element()]
    for (
        simple_cells,
        _,
        end_slash,
        tag,
        attributes,
        closing_bracket,
        text,
    ) in _TOKEN_RE.findall(page):
        if simple_cells and stack[-1].table:
            _apply_implied_tags(stack, tables, "td")
            _add_simple_cells(stack[-1], simple_cells)
        elif text:
            _add_text(stack[-1], _decode_entities(text))
        elif closing_bracket and end_slash:
            _handle_end_tag(stack, tag.lower())
        elif closing_bracket:
            _handle_start_tag(stack, tables, tag.lower(), attributes)
    return tables


def _decode_entities(text: str) -> str:
    return (
        html.unescape(
            _LONG_ENTITY_NUMBER_RE.sub(
                lambda match: str(_parse_bounded_int(match[0])), text
            )
        )
        if "&" in text
        else text
    )


def _parse_bounded_int(digits: str) -> int:
    """Parse an integer, capped at 2**53. Uses ``float`` because ``int`` rejects very long digit strings."""
    return int(min(float(digits), 2.0**53))


def _normalize_whitespace(text: str) -> str:
    return _WHITESPACE_RE.sub(" ", text.strip())


def _add_simple_cells(parent: Element, markup: str) -> None:
    if not parent.hidden:
        texts = [
            (
                cell
                if cell.replace(".", "").isalnum()
                else _normalize_whitespace(
                    _decode_entities(_INNER_TAG_RE.sub("", cell))
                )
            )
            for cell in _CELL_START_RE.split(markup.replace("</td>", ""))[1:]
        ]
        parent.row.cells += texts
        parent.row.has_data |= "<td" in markup.lower()
        parent.table.has_text |= any(texts)


def _add_text(parent: Element, text: str) -> None:
    if parent.table and not parent.hidden:
        parent.table.has_text |= bool(text.strip())
        if parent.pieces is not None:
            parent.pieces.append(text)


def _apply_implied_tags(stack: list[Element], tables: list[Table], tag: str) -> None:
    """Apply the end tags, and any missing ``<tr>``, implied by opening ``tag``."""
    depth = TABLE_TAG_DEPTHS[tag]
    while (
        TABLE_TAG_DEPTHS.get(stack[-1].tag, depth) >= depth
        or stack[-1].tag == "caption"
    ):
        stack.pop()
    if tag in ("td", "th") and stack[-1].tag != "tr":
        _handle_start_tag(stack, tables, "tr", "")


def _handle_start_tag(
    stack: list[Element], tables: list[Table], tag: str, attribute_text: str
) -> None:
    is_table_part = bool(TABLE_TAG_DEPTHS.get(tag) and stack[-1].table)
    if is_table_part:
        _apply_implied_tags(stack, tables, tag)
    elif tag == stack[-1].tag and tag in ("p", "li"):
        stack.pop()

    attributes = {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE_RE.findall(attribute_text))
    }
    _, hidden, table, section, row, text_fragments = stack[-1]
    hidden = hidden or bool(_HIDDEN_STYLE_RE.search(attributes.get("style", "")))
    if tag == "table":
        table = Table()
        section = "tbody"
        row = None
        text_fragments = None
        tables.append(table)
    elif is_table_part and not hidden:
        if tag == "tr":
            table.sections[section].append(row := Row())
        elif tag in ("td", "th"):
            colspan = _parse_span(attributes.get("colspan", ""))
            rowspan = _parse_span(attributes.get("rowspan", ""))
            row.cells.append(Cell(text_fragments := [], colspan, rowspan))
            row.has_data |= tag == "td"
            row.is_simple = False
        elif tag != "caption":
            section = tag

    element = Element(tag, hidden, table, section, row, text_fragments)
    if tag == "br":
        _add_text(element, "\n")
    elif tag in TABLE_TAG_DEPTHS or not (
        tag in VOID_TAGS or attribute_text.endswith("/")
    ):
        stack.append(element)


def _handle_end_tag(stack: list[Element], tag: str) -> None:
    """Close the innermost open ``tag``. An unmatched end tag never closes anything beyond an enclosing table tag."""
    depth = TABLE_TAG_DEPTHS.get(tag, len(TABLE_TAG_DEPTHS))
    for position in range(len(stack) - 1, 0, -1):
        open_tag = stack[position].tag
        if open_tag == tag:
            del stack[position:]
        if open_tag == tag or TABLE_TAG_DEPTHS.get(open_tag, depth) < depth:
            return


def _parse_span(value: str) -> int:
    match = _SPAN_RE.match(value)
    return _parse_bounded_int(match[1]) if match else 1


def _expand_spans(rows: list[Row]) -> list[str]:
    """Serialize rows as delimited strings, copying each colspan or rowspan cell into every position it covers."""
    lines = []
    active_rowspans: dict[int, tuple[str, int]] = {}
    for row_index, row in enumerate(rows):
        active_rowspans = {
            column: span
            for column, span in active_rowspans.items()
            if span[1] > row_index
        }
        if row.is_simple and not active_rowspans:
            lines.append(CELL_SEPARATOR.join(row.cells))
            continue
        texts: list[str] = []
        for cell in row.cells:
            while active_rowspans and len(texts) in active_rowspans:
                texts.append(active_rowspans[len(texts)][0])
            if isinstance(cell, str):
                texts.append(cell)
                continue
            text = _normalize_whitespace("".join(cell.pieces))
            if cell.rowspan > 1:
                spanned_columns = range(len(texts), len(texts) + cell.colspan)
                active_rowspans.update(
                    dict.fromkeys(spanned_columns, (text, row_index + cell.rowspan))
                )
            texts += [text] * cell.colspan
        for column in range(len(texts), max(active_rowspans, default=-1) + 1):
            texts.append(active_rowspans.get(column, ("",))[0])
        lines.append(CELL_SEPARATOR.join(texts))
    return lines
