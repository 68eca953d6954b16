"""Pure-Python reference implementation of an archive's document selection, table parsing and name matching."""

import json
import re
import unicodedata
from collections import Counter, defaultdict
from functools import cache, cached_property
from operator import itemgetter

import pyarrow.parquet as pq
from pandas._libs.parsers import STR_NA_VALUES

from tests.support import plain_html
from touchline.tables.layouts import (
    CLUB_LAYOUTS,
    PAGE_LAYOUTS,
    PLAYER_LAYOUTS,
    PLAYER_STANDARD,
    SEASON_PLAYERS,
)

SCOPE_COLUMNS = ("run_id", "league", "season", "snapshot")
FANTASY = "players_fpl"
SEASON = "players_understat"
STANDARD = "playerstandard"
PLAYER_TABLES = [layout.table_name for layout in PLAYER_LAYOUTS]
ELEMENT_FIELDS = (
    "id",
    "element_type",
    "first_name",
    "second_name",
    "photo",
    "team",
    "web_name",
    "points_per_game",
    "now_cost",
    "clean_sheets",
)
INVALID = object()

run_sort_key = itemgetter("snapshot", "run_id")


def select_fields(row, *names):
    return {name: row[name] for name in names}


def group_by(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def deduplicate_by_key(rows, *keys):
    return [group[0] for group in group_by(rows, *keys).values()]


def select_run_rows(rows, *keys, choose=max):
    """Return the rows of one run per league, season and ``keys``, choosing the latest run by default."""
    groups = [
        (group, choose(map(run_sort_key, group)))
        for group in group_by(rows, "league", "season", *keys).values()
    ]
    return [
        row
        for group, selected_run in groups
        for row in group
        if run_sort_key(row) == selected_run
    ]


def total(values):
    non_null = [value for value in values if value is not None]
    return sum(non_null) if non_null else None


def read(cell, data_type):
    if cell is None or cell in STR_NA_VALUES:
        return None
    digits = cell.replace(",", "")
    if data_type == "bigint":
        return (
            int(digits)
            if re.fullmatch(r"[+-]?[0-9]+", digits) and -(2**63) <= int(digits) < 2**63
            else None
        )
    if data_type == "double":
        return (
            float(digits)
            if re.fullmatch(
                r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", digits
            )
            else None
        )
    return cell


@cache
def fold(name):
    decomposed = unicodedata.normalize("NFD", name.replace("&#039;", "'"))
    text = "".join(
        c for c in decomposed if not unicodedata.category(c).startswith("M")
    ).lower()
    text = text.translate(
        str.maketrans({"ø": "o", "ł": "l", "đ": "d", "ß": "ss", "æ": "ae"})
    )
    return " ".join(
        "".join(c if c.isalpha() or c.isdecimal() else " " for c in text).split()
    )


@cache
def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def parse_json(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return INVALID


def make_labels_unique(labels):
    return [
        label + str(labels[:i].count(label) or "") for i, label in enumerate(labels)
    ]


def drop_repeated_headers(header, rows):
    labels = header[-1] if header else []
    return [
        row for row in rows if "Rk" not in labels or row[labels.index("Rk")] != "Rk"
    ]


parse_page_tables = cache(plain_html.tables)


def get_page_error(doc, layout):
    tables = parse_page_tables(doc["body"])
    if len(tables) <= layout.table_idx:
        return "missing_table"
    header, _ = tables[layout.table_idx]
    labels = header[-1] if header else []
    is_club = layout in CLUB_LAYOUTS
    if not set(labels) >= {*layout.dropped, *([] if is_club else ["Player"])}:
        return "missing_label"
    if is_club and sum(label not in layout.dropped for label in labels) != len(
        layout.fields
    ):
        return "wrong_width"
    return None


def parse_page_rows(doc, layout):
    """Parse one table from a page, keeping duplicate players. ``cells`` maps every unique label to its text."""
    if doc["page"] != layout.page or get_page_error(doc, layout):
        return []
    header, rows = parse_page_tables(doc["body"])[layout.table_idx]
    rows = [[*row, row_idx] for row_idx, row in enumerate(rows)]
    unique_labels = make_labels_unique(header[-1])
    retained_indices = [
        i for i, label in enumerate(header[-1]) if label not in layout.dropped
    ]
    if layout in CLUB_LAYOUTS:
        field_indices, extra_indices = retained_indices, []
    else:
        rows = drop_repeated_headers(header, rows)
        normalized_labels = {
            i: (
                "#Pl"
                if (layout.page, unique_labels[i]) == ("possession", "#PI")
                else unique_labels[i]
            )
            for i in retained_indices
        }
        field_indices = [
            next(
                (i for i in retained_indices if normalized_labels[i] == field.label),
                None,
            )
            for field in layout.fields
        ]
        extra_indices = [
            i
            for i in retained_indices
            if normalized_labels[i] not in [field.label for field in layout.fields]
        ]
    return [
        {
            **select_fields(doc, "doc_id", *SCOPE_COLUMNS),
            **{
                field.name: None if i is None else read(row[i], field.data_type)
                for field, i in zip(layout.fields, field_indices)
            },
            "row_idx": row[-1],
            "texts": {
                field.name: row[i]
                for field, i in zip(layout.fields, field_indices)
                if i is not None
            },
            "cells": dict(reversed(list(zip(unique_labels, row)))),
            "extras": [
                (i, unique_labels[i], read(row[i], "string")) for i in extra_indices
            ],
        }
        for row in rows
    ]


def fantasy_rows(doc):
    feed = parse_json(doc["body"])
    if not isinstance(feed, dict) or not all(
        isinstance(feed.get(key), list)
        for key in ("elements", "teams", "element_types")
    ):
        return []
    teams = [
        (team["id"], team.get("name"))
        for team in feed["teams"]
        if team.get("id") is not None
    ]
    positions = [
        (pos["id"], pos.get("plural_name_short"))
        for pos in feed["element_types"]
        if pos.get("id") is not None
    ]
    if len(dict(teams)) < len(teams) or len(dict(positions)) < len(positions):
        return []
    if any(
        all(element.get(name) is None for element in feed["elements"])
        for name in ELEMENT_FIELDS
    ):
        return []
    rows = [
        {
            **select_fields(doc, "doc_id", "fetched_at", *SCOPE_COLUMNS),
            **{name: e.get(name) for name in ELEMENT_FIELDS},
        }
        for e in feed["elements"]
    ]
    for row in rows:
        name_parts = (row["first_name"], row["second_name"])
        cost_tenths = row["now_cost"]
        row["tenths"], row["now_cost"] = cost_tenths, (
            None if cost_tenths is None else cost_tenths / 10
        )
        row["player"] = None if None in name_parts else " ".join(name_parts)
        row["position"], row["team_name"] = dict(positions).get(
            row["element_type"]
        ), dict(teams).get(row["team"])
    return rows


def parse_season_rows(doc):
    records = parse_json(doc["body"])
    if not isinstance(records, list) or not all(
        isinstance(record, dict) for record in records
    ):
        return []
    string_records = [
        {
            key: v if v is None or isinstance(v, str) else json.dumps(v)
            for key, v in r.items()
        }
        for r in records
    ]
    columns = SEASON_PLAYERS.names
    return [
        {
            **select_fields(doc, "doc_id", "fetched_at", *SCOPE_COLUMNS),
            **{name: r.get(name) for name in columns},
            "record": r,
        }
        for r in string_records
    ]


def match(raw_name, canonical_names, override):
    if override is not None:
        return override, "override"
    if raw_name in canonical_names:
        return raw_name, "exact"
    tokens = fold(raw_name).split()
    candidates = [
        c
        for c in canonical_names
        if tokens
        and (other_tokens := fold(c).split())
        and (other_tokens[0] == tokens[0] or other_tokens[-1] == tokens[-1])
    ]
    distances = {name: levenshtein(fold(raw_name), fold(name)) for name in candidates}
    min_distance = min(distances.values(), default=3)
    nearest = [
        name for name, distance in distances.items() if distance == min_distance <= 2
    ]
    if len(nearest) == 1:
        return nearest[0], "fuzzy" if min_distance else "folded"
    return None, "tie" if nearest else "none"


class Archive:
    def __init__(self, folder):
        self.folder = str(folder)

    def table(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    @cached_property
    def fetches(self):
        sources = {
            "pages": "stat_pages",
            "fantasy": "fantasy_feeds",
            "season": "season_feeds",
        }
        rows = [
            {"page": None, **row, "source": source}
            for source, name in sources.items()
            for row in self.table(name)
        ]
        return [
            {**row, "usable": row["status"] == 200 and row["body"] is not None}
            for row in deduplicate_by_key(rows, "source", "doc_id")
        ]

    def usable(self, source):
        return [
            doc for doc in self.fetches if doc["usable"] and doc["source"] == source
        ]

    def current(self, source):
        groups = group_by(self.usable(source), "run_id", "page").values()
        return [max(group, key=itemgetter("fetched_at", "doc_id")) for group in groups]

    @cached_property
    def tables(self):
        """The fifteen parsed tables keyed by name, with ``table_name`` and ``name`` added to every row."""
        tables = {
            FANTASY: [
                {**row, "name": row["player"]}
                for doc in self.current("fantasy")
                for row in fantasy_rows(doc)
            ],
            SEASON: [
                {**row, "name": row["player_name"]}
                for doc in self.current("season")
                for row in parse_season_rows(doc)
            ],
        }
        for layout in PAGE_LAYOUTS:
            rows = [
                {**row, "name": row[layout.name_field]}
                for doc in self.current("pages")
                for row in parse_page_rows(doc, layout)
            ]
            tables[layout.table_name] = (
                rows
                if layout in CLUB_LAYOUTS
                else deduplicate_by_key(rows, "run_id", "Player")
            )
        return {
            name: [{**row, "table_name": name} for row in rows]
            for name, rows in tables.items()
        }

    def rows_of(self, *names):
        return [row for name in names for row in self.tables[name]]

    @cached_property
    def spells(self):
        spells = []
        for doc in self.current("pages"):
            identities_by_name = defaultdict(list)
            for row_no, row in enumerate(parse_page_rows(doc, PLAYER_STANDARD)):
                row.update(
                    row_no=row_no,
                    Squad=read(row["cells"]["Squad"], "string"),
                    Born=read(row["cells"]["Born"], "bigint"),
                )
                seen = identities_by_name[row["Player"]]
                identity = (row["Born"], row["Nation"])
                kind = (
                    "kept"
                    if not seen
                    else "transfer" if seen[0] == identity else "namesake"
                )
                spells.append({**row, "occurrence": len(seen), "kind": kind})
                seen.append(identity)
        return spells

    @cached_property
    def overrides(self):
        edits = sorted(
            self.table("name_overrides"), key=itemgetter("edited_at", "override_id")
        )
        return {
            (edit["league"], edit["source"], edit["raw_name"]): edit["canonical_name"]
            for edit in edits
        }

    @cached_property
    def canonical(self):
        names_by_run = defaultdict(set)
        for row in self.tables[FANTASY]:
            names_by_run[row["run_id"]] |= {row["player"]} - {None}
        return names_by_run

    @cached_property
    def spelled_rows(self):
        rows = self.rows_of(SEASON, *PLAYER_TABLES)
        return [
            {
                **row,
                "raw_name": row["name"],
                "source": "season" if row["table_name"] == SEASON else "pages",
            }
            for row in rows
        ]

    @cached_property
    def aliases(self):
        key_columns = ("run_id", "league", "source", "raw_name")
        aliases = []
        for run_id, league, source, raw_name in group_by(
            self.spelled_rows, *key_columns
        ):
            if raw_name is not None:
                target, method = match(
                    raw_name,
                    self.canonical[run_id],
                    self.overrides.get((league, source, raw_name)),
                )
                aliases.append(
                    {
                        **dict(zip(key_columns, (run_id, league, source, raw_name))),
                        "canonical_name": target,
                        "method": method,
                    }
                )
        return aliases

    @cached_property
    def aligned(self):
        join_key = itemgetter("run_id", "league", "source", "raw_name")
        canonical_by_key = {
            join_key(alias): alias["canonical_name"] for alias in self.aliases
        }
        aligned = []
        for rows in group_by(self.spelled_rows, "run_id", "table_name").values():
            targets = {
                row["raw_name"]: canonical_by_key.get(join_key(row)) for row in rows
            }
            target_counts = Counter(targets.values())
            for row in rows:
                raw_name = row["raw_name"]
                target = targets[row["raw_name"]]
                status = (
                    "kept"
                    if target in (None, raw_name)
                    else (
                        "withheld"
                        if target in targets or target_counts[target] > 1
                        else "renamed"
                    )
                )
                aligned.append(
                    {
                        **row,
                        "aligned_name": target if status == "renamed" else raw_name,
                        "status": status,
                    }
                )
        return aligned

    @cached_property
    def complete_runs(self):
        return set.intersection(
            *({row["run_id"] for row in rows} for rows in self.tables.values())
        )
