"""Reference HTML table parser built on an element tree. Shares no code with the library's parsers."""

import re
from html.parser import HTMLParser

VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
SECTION_TAGS = {"thead", "tbody", "tfoot"}
CELL_TAGS = {"td", "th"}
ALLOWED_PARENT_TAGS = {
    **dict.fromkeys(SECTION_TAGS | {"caption"}, {"table"}),
    "tr": {"table"} | SECTION_TAGS,
    **dict.fromkeys(CELL_TAGS, {"table", "tr"} | SECTION_TAGS),
}


class Node:
    def __init__(self, tag, attributes=()):
        self.tag = tag
        self.attributes = dict(reversed(list(attributes)))
        self.children = []

    def visible(self):
        def is_visible(child):
            style = re.sub(r"\s", "", child.attributes.get("style") or "").lower()
            return child.tag not in ("script", "style") and "display:none" not in style

        return [
            child
            for child in self.children
            if isinstance(child, str) or is_visible(child)
        ]

    def elements(self, *tags):
        return [
            child
            for child in self.visible()
            if isinstance(child, Node) and (not tags or child.tag in tags)
        ]

    def text(self):
        return (
            "\n"
            if self.tag == "br"
            else "".join(c if isinstance(c, str) else c.text() for c in self.visible())
        )

    def tables(self):
        for child in self.elements():
            if child.tag == "table":
                yield child
            yield from child.tables()

    def span(self, name):
        value = self.attributes.get(name) or ""
        return max(int(value), 1) if value.isdigit() else 1


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Node("")]

    def handle_starttag(self, tag, attrs):
        if tag in ALLOWED_PARENT_TAGS and any(
            node.tag == "table" for node in self.path
        ):
            while self.path[-1].tag not in ALLOWED_PARENT_TAGS[tag]:
                self.path.pop()
            if tag in CELL_TAGS and self.path[-1].tag != "tr":
                self.handle_starttag("tr", [])
        self.path[-1].children.append(node := Node(tag, attrs))
        if tag not in VOID_TAGS:
            self.path.append(node)

    def handle_endtag(self, tag):
        open_tags = [node.tag for node in self.path]
        if tag in open_tags:
            del self.path[len(open_tags) - 1 - open_tags[::-1].index(tag) :]

    def handle_data(self, data):
        self.path[-1].children.append(data)


def build_cell_grid(rows):
    grid = {}
    for y, row in enumerate(rows):
        x = 0
        for cell in row.elements(*CELL_TAGS):
            while (y, x) in grid:
                x += 1
            text = re.sub(
                r"\s+",
                lambda m: " " if len(m[0]) > 1 or m[0] in "\r\n" else m[0],
                cell.text().strip(),
            )
            for row_offset in range(min(cell.span("rowspan"), len(rows) - y)):
                grid.update(
                    {
                        (y + row_offset, x + col_offset): text
                        for col_offset in range(cell.span("colspan"))
                    }
                )
            x += cell.span("colspan")
    widths = [0] * len(rows)
    for y, x in grid:
        widths[y] = max(widths[y], x + 1)
    return [
        [grid.get((y, x), "") for x in range(width)] for y, width in enumerate(widths)
    ]


def tables(page):
    """Return (header rows, data rows) for each table. All rows except the label row are padded to the table width."""
    builder = TreeBuilder()
    builder.feed(page.replace("<!--", "").replace("-->", ""))
    builder.close()
    parsed_tables = []
    for table in builder.path[0].tables():
        rows = {section: [] for section in SECTION_TAGS}
        for child in table.elements("tr", *SECTION_TAGS):
            rows[child.tag if child.tag in rows else "tbody"] += (
                [child] if child.tag == "tr" else child.elements("tr")
            )
        head, body = rows["thead"], rows["tbody"]
        if not head:
            while body and not body[0].elements("td"):
                head.append(body.pop(0))
        grids = build_cell_grid(head), build_cell_grid(body) + build_cell_grid(
            rows["tfoot"]
        )
        width = max((len(row) for grid in grids for row in grid), default=0)
        if table.text().strip():
            header_rows, data_rows = (
                [row + [""] * (width - len(row)) for row in grid] for grid in grids
            )
            parsed_tables.append((header_rows[:-1] + grids[0][-1:], data_rows))
    return parsed_tables
