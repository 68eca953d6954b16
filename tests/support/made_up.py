"""Build small test archives. All people, clubs and documents here are synthetic."""

import html
import itertools
import json
import random
import re
from datetime import UTC, date, datetime, time, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from touchline.sources.archive import DOCUMENT_TABLES, SCHEMAS
from touchline.tables.layouts import PLAYER_LAYOUTS, PLAYER_STANDARD

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
PLAYER_DETAIL_LABELS = ["Rk", "Player", "Nation", "Pos", "Squad", "Age", "Born"]
CLUBS = ["Ashby & Dale", "Brómley Town", "Corby"]
POSITIONS = ["GKP", "DEF", "MID", "FWD"]


def build_player_labels(layout):
    """Return a header with every label that the layout reads or drops."""
    field_labels = [field.label for field in layout.fields]
    raw_labels = [
        (
            label[:-1]
            if re.search("[123]$", label) and label[:-1] in field_labels
            else label
        )
        for label in field_labels
    ]
    return PLAYER_DETAIL_LABELS + [
        label
        for label in (*raw_labels, *layout.dropped)
        if label not in PLAYER_DETAIL_LABELS
    ]


CLUB_LABELS = [
    "Squad",
    "# Pl",
    "Age",
    "Poss",
    *build_player_labels(PLAYER_STANDARD)[len(PLAYER_DETAIL_LABELS) : -1],
]


def build_html_table(labels, rows):
    """Render a standard HTML table. Each row is a list of cell markup or a raw HTML string."""
    header_cells = "".join(f"<th>{html.escape(label)}</th>" for label in labels)
    body = "\n".join(
        (
            row
            if isinstance(row, str)
            else f"<tr>{''.join(f'<td>{cell}</td>' for cell in row)}</tr>"
        )
        for row in rows
    )
    group_header = '<tr><th></th><th colspan="2">Group</th></tr>'
    return f"<table><thead>{group_header}<tr>{header_cells}</tr></thead><tbody>{body}</tbody></table>"


def build_fantasy_element(element_id, given_name, surname, **fields):
    return {
        "id": element_id,
        "element_type": 1,
        "first_name": given_name,
        "second_name": surname,
        "photo": f"{element_id}.jpg",
        "team": 1,
        "web_name": surname,
        "points_per_game": "1.0",
        "now_cost": 50,
        "clean_sheets": 0,
        **fields,
    }


def build_fantasy_feed(elements, **overrides):
    teams = [{"id": team_id, "name": name} for team_id, name in enumerate(CLUBS, 1)]
    positions = [
        {"id": position_id, "plural_name_short": name}
        for position_id, name in enumerate(POSITIONS, 1)
    ]
    return json.dumps(
        {"elements": elements, "teams": teams, "element_types": positions, **overrides}
    )


class ArchiveBuilder:
    def __init__(self):
        self.rows = {name: [] for name in SCHEMAS}
        self._ids = {name: itertools.count(1) for name in SCHEMAS}

    def run(
        self, run_id, league="EPL", season=2021, snapshot=date(2021, 9, 6), logged=True
    ):
        run = {
            "run_id": run_id,
            "league": league,
            "season": season,
            "snapshot": snapshot,
        }
        if logged:
            self.rows["scrape_runs"].append(
                {**run, "started_at": datetime.combine(snapshot, time(), UTC)}
            )
        return run

    def fetch(self, run, doc_type, body, minute=0, late=timedelta(minutes=1), **fields):
        """Add a feed (``fantasy`` or ``season``) or a page, fetched ``minute`` minutes into the run's snapshot date."""
        table = DOCUMENT_TABLES.get(doc_type, "stat_pages")
        fetched_at = datetime.combine(run["snapshot"], time(), UTC) + timedelta(
            minutes=minute
        )
        row = {
            "doc_id": next(self._ids[table]),
            **run,
            "page": doc_type,
            "fetched_at": fetched_at,
            "landed_at": fetched_at + late,
        }
        self.rows[table].append({**row, "status": 200, "body": body, **fields})
        return self.rows[table][-1]

    def override(self, source, raw_name, canonical_name, day=1, league="EPL"):
        edit = {
            "override_id": next(self._ids["name_overrides"]),
            "edited_at": datetime(2021, 1, day, tzinfo=UTC),
        }
        names = {
            "league": league,
            "source": source,
            "raw_name": raw_name,
            "canonical_name": canonical_name,
        }
        self.rows["name_overrides"].append({**edit, **names})

    def verdict(self, raw_name, candidate_name, same_player, year):
        review = {
            "review_id": next(self._ids["name_reviews"]),
            "reviewed_at": datetime(year, 1, 1, tzinfo=UTC),
        }
        names = {
            "league": "EPL",
            "source": "pages",
            "raw_name": raw_name,
            "candidate_name": candidate_name,
        }
        self.rows["name_reviews"].append(
            {**review, **names, "same_player": same_player}
        )

    def write(self, archive_dir):
        archive_dir.mkdir(parents=True, exist_ok=True)
        for name, rows in self.rows.items():
            write_table(name, rows, archive_dir / f"{name}.parquet")
        return str(archive_dir)


def write_table(name, rows, path):
    columns = (column.split() for column in SCHEMAS[name].split(", "))
    pq.write_table(
        pa.Table.from_pylist(
            rows,
            pa.schema(
                [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
            ),
        ),
        path,
    )


# First and second name in the fantasy feed, then the spellings on the pages and in the season feed.
PLAYER_NAME_VARIANTS = [
    ("José", "Núñez", "Jose Nunez", "JOSÉ NUNES"),
    ("Jan", "Reed", "Jon Reed", "Jan Reed"),
    ("Jen", "Reed", "Jen Reed", "Jen  Reed "),
    ("Sam", "O'Dell", "Sam O’Dell", "Sam O&#039;Dell"),
    ("Søren", "Łuczak-Weiß", "Soren Luczak Weiss", "Weiß Søren"),
    ("Иван", "Петров", "Ivan Petrov", "Иван Петрoв"),
    ("Ali", "Twin", "Ali Twin", "Ali Twin"),
    ("Ali", "Twin", "Ali Twin", "Ali Twin"),
    ("Kim", "Lee da Silva dos Santos", "Kimzinho", "Kimzinho"),
    ("Max", "Berg", "Max Bergg", "Max Berg"),
    ("Noa", "Holt", "Max Beerg", "max berg"),
    ("Bo", "Swap", "Cy Swop", "Bo Swap"),
    ("Cy", "Swop", "Bo Swap", "Bo Swap"),
    (None, "Solo", "N/A", None),
    ("?", "!", "? !", "..."),
    (" Pad", "Ded ", "", ""),
    ("Ed", "😀", "Ed �", "Ed"),
    *(
        (
            f"Uri{letter * 3}",
            f"{letter}ovskiy",
            f"Uri{letter * 3} {letter}ovskiy",
            f"Uri{letter * 3} {letter}ovski",
        )
        for letter in "bcdfghk"
    ),
]
EDGE_CASE_CELLS = [
    "",
    "N/A",
    "3*",
    "1,234",
    "+0.4",
    "-0.0",
    "1e2",
    ".5",
    "7.",
    "1d",
    "NaN",
    "٣",
    " 12 ",
    "99999999999999999999",
    "-3",
]
# Deliberately corrupted synthetic feed bodies.
MALFORMED_FEEDS = [
    "",
    " ",
    "null",
    "[]",
    "{}",
    "[1, {}]",
    '[{"id": "1"}, null]',
    '{"id": "1"}',
    "[{'id': 1}]",
    '[{"id": NaN}]',
    '[{"id": "1"}] trailing',
    '[{"id": "1"}], [{"id": "2"}]',
    '[{"id": "1"}]]',
    '[{"id": "1"},]',
    '[{"id": "1"',
    '[{"id": tru}]',
    '{"elements": 5}',
    "<html>Back soon</html>",
    '[{"id": "1", "id": 2}, {"id": "3"}]',
    '["{\\"a\\": 1}"]',
    '[{"id": "1"}]], "x": [1',
    '[{"id": "1"}], "x": null',
    '[{"id": "1"}], "x": null}}',
    '[{"id": "1"}]}, "x": {"y": 1',
]


def _generate_cell(rng, label):
    if rng.random() < 0.04:
        return rng.choice(EDGE_CASE_CELLS)
    return str(rng.randint(400, 2400) if label == "Min" else rng.randint(0, 9))


def _generate_page(rng, layout, fault_rate):
    labels, club_labels = build_player_labels(layout), list(CLUB_LABELS)
    if rng.random() < 0.3:
        labels.insert(
            rng.randrange(len(labels)),
            rng.choice(["No. Caps", "goals", "Player", "", "a`b", "run_id"]),
        )
    if rng.random() < 0.2:
        labels[8], labels[9] = labels[9], labels[8]
        labels = ["#PI" if label == "#Pl" else label for label in labels]
    if rng.random() < fault_rate:
        labels.remove(rng.choice(["Born", "Player", labels[10]]))
    if rng.random() < fault_rate:
        club_labels.append("Crowd")
    players = [player for player in PLAYER_NAME_VARIANTS if rng.random() < 0.95]
    rows = []
    for rank, (_, _, name, _) in enumerate(players + rng.sample(players, 3)):
        details = {
            "Rk": rng.choice([str(rank)] * 9 + [""]),
            "Player": f'<a href="/p">{html.escape(name)}</a>',
            "Nation": rng.choice(["xx XX", "xx XX", ""]),
            "Pos": rng.choice(["DF", "MF,DF", "FW", "MF", "GK", ""]),
            "Squad": html.escape(rng.choice([*CLUBS, ""])),
            "Age": "25-123",
            "Born": rng.choice(["1999", "1999", "2001", ""]),
        }
        rows.append(
            [
                details.get(label) if label in details else _generate_cell(rng, label)
                for label in labels
            ]
        )
    rows.insert(5, [html.escape(label) for label in labels])
    if rng.random() < 0.3:
        rows.insert(
            2,
            rng.choice(
                [
                    '<tr style="display: none"><td>0<td>Hidden',
                    "<tr><td>9<td rowspan=2>Tall<br>Row",
                    "<tr></tr>",
                ]
            ),
        )
    clubs, opponents = (
        build_html_table(
            club_labels,
            [
                [
                    html.escape(name),
                    *(_generate_cell(rng, label) for label in club_labels[1:]),
                ]
                for name in names
            ],
        )
        for names in (
            [*CLUBS, "Corby", "", "Dunmore"],
            [*(f"vs {club}" for club in CLUBS), "vs Corby", "Dunmore"],
        )
    )
    page = f"<html><body>{clubs}\r\n{opponents}<!--{build_html_table(labels, rows)}--></body></html>"
    truncation_offsets = [match.end() for match in re.finditer("</tr>|</thead>", page)]
    return page[: rng.choice(truncation_offsets)] if rng.random() < fault_rate else page


def _generate_fantasy_feed(rng, fault_rate):
    elements = [
        build_fantasy_element(
            element_id,
            given_name,
            surname,
            element_type=rng.choice(
                [[1, 2, 3, 4, 2, 3][element_id % 6]] * 30 + [9, None]
            ),
            team=rng.choice([element_id % 3 + 1] * 8 + [1, 7, None]),
            photo=rng.choice([f"{element_id}.jpg"] * 20 + ["", None]),
            now_cost=rng.choice(
                [50, 50, 50, 60, 60, 45, 110, 130] * 4 + [0, None, 1001]
            ),
            points_per_game=rng.choice(
                ["4.5", "5.4", "0.1", "0.2", "-1", "7.25", "1e1"] * 4
                + ["", "n/a", None]
            ),
            news={"nested": [1]},
        )
        for element_id, (given_name, surname, _, _) in enumerate(PLAYER_NAME_VARIANTS)
        if rng.random() < 0.95
    ]
    elements += [
        {**elements[0], "now_cost": 99},
        build_fantasy_element(None, "No", "Id"),
        build_fantasy_element(2**63 - 1, "Big", "", web_name=""),
    ]
    if rng.random() >= fault_rate:
        return build_fantasy_feed(elements)
    return rng.choice(
        [
            build_fantasy_feed(elements, teams=None),
            build_fantasy_feed(elements, teams=[]),
            build_fantasy_feed(elements, teams=[{"id": 1, "name": "A"}] * 2),
            build_fantasy_feed([{**element, "photo": None} for element in elements]),
            build_fantasy_feed(elements) + "}",
            f"[{build_fantasy_feed(elements)}]",
        ]
    )


def _generate_season_feed(rng):
    records = [
        {
            "id": rng.choice([str(player_id)] * 20 + ["", None]),
            "player_name": name,
            "games": rng.choice(["3", 4]),
            "time": _generate_cell(rng, "Min"),
            **{
                key: _generate_cell(rng, key)
                for key in ("goals", "xG", "assists", "shots")
            },
            "position": rng.choice(["D", "M F", "GK", None]),
            "team_title": rng.choice([*CLUBS, "Corby,Dunmore", ""]),
            **rng.choice(
                [{}] * 5
                + [{"u21.eligible": True}, {"XG": "1"}, {"note": 'said "no"\n'}]
            ),
        }
        for player_id, (_, _, _, name) in enumerate(PLAYER_NAME_VARIANTS)
        if rng.random() < 0.95
    ]
    return json.dumps(
        [*records, {**records[1], "goals": "40"}],
        ensure_ascii=rng.random() < 0.5,
        indent=rng.choice([None, 1]),
    )


def odd_archive(seed=0):
    """Build an archive with duplicates, retries, ties, late-arriving and malformed documents, and edge-case names."""
    rng = random.Random(seed)
    archive = ArchiveBuilder()
    day_offsets = {
        ("EPL", 2021): (0, 0, 0, 7, 34, 35),
        ("EPL", 2020): (0, 9),
        ("epl", 2021): (0,),
        ("Лига/1 %=_*", 2021): (3, 5),
        ("", 2019): (0,),
    }
    run_ids = iter(rng.sample(range(-5, 95), 100))
    for (league, season), offsets in day_offsets.items():
        for run_idx, offset in enumerate(offsets):
            run = archive.run(
                next(run_ids),
                league,
                season,
                date(season, 12, 20) + timedelta(offset),
                logged=run_idx != 2,
            )
            fault_rate = 0.25 if run_idx in (3, 4) else 0
            body_factories = {
                layout.page: lambda layout=layout: _generate_page(
                    rng, layout, fault_rate
                )
                for layout in PLAYER_LAYOUTS
            }
            body_factories.update(
                fantasy=lambda: _generate_fantasy_feed(rng, 3 * fault_rate),
                season=lambda: _generate_season_feed(rng),
            )
            for doc_type, body in body_factories.items():
                for _ in range(rng.choice([1, 1, 2, 3])):
                    delay = rng.choice(
                        [timedelta(minutes=1), timedelta(hours=1), timedelta(days=400)]
                    )
                    archive.fetch(
                        run,
                        doc_type,
                        body(),
                        minute=rng.choice([0, 10, 10, 21]),
                        late=delay,
                    )
                failure = rng.choice(
                    [{"status": None}, {"status": 429}, {"status": 500}, {"body": None}]
                )
                archive.fetch(
                    run, doc_type, **{"body": "Please wait", **failure}, minute=30
                )

    for body in MALFORMED_FEEDS:
        run = archive.run(next(run_ids), snapshot=date(2022, 1, 5))
        for doc_type in ("fantasy", "season", "stats"):
            archive.fetch(run, doc_type, body)
    archive.run(next(run_ids))
    # Documents whose metadata conflicts with their run's log entry, and pages with unknown names.
    run = archive.run(next(run_ids), snapshot=date(2022, 2, 1))
    archive.fetch(run, "season", _generate_season_feed(rng))
    archive.fetch(
        {**run, "league": "epl"}, "season", _generate_season_feed(rng), minute=1
    )
    archive.fetch(
        {**run, "league": "epl"}, "stats", _generate_page(rng, PLAYER_STANDARD, 0)
    )
    archive.fetch({**run, "season": 2020}, "fantasy", _generate_fantasy_feed(rng, 0))
    for page in ("Stats", "fantasy", "", "a/b_c.txt"):
        archive.fetch(
            run,
            "stats",
            "﻿" + build_html_table(["Rk", "X", "X", "X1"], [["1", "2"], ["Rk"]]),
            page=page,
        )

    archive.override("pages", "Kimzinho", "Kim Lee da Silva dos Santos")
    archive.override("season", "Kimzinho", "Kim Lee da Silva dos Santos", day=1)
    archive.override("season", "Kimzinho", None, day=2)
    archive.override("season", "Weiß Søren", "Wrong Target")
    archive.override("season", "Weiß Søren", "Søren Łuczak-Weiß")
    archive.override("pages", "Ivan Petrov", "Nobody Known")
    archive.override("pages", "Bo Swap", "Cy Swop")
    archive.override("pages", "Cy Swop", "Bo Swap")
    for (given_name, surname, raw_name, _), candidate in itertools.product(
        PLAYER_NAME_VARIANTS, PLAYER_NAME_VARIANTS[::4]
    ):
        archive.verdict(
            raw_name,
            f"{candidate[0]} {candidate[1]}",
            rng.choice([candidate[:2] == (given_name, surname)] * 9 + [None]),
            rng.choice([2020, 2022]),
        )

    for name in DOCUMENT_TABLES.values():
        archive.rows[name] += rng.sample(
            archive.rows[name], len(archive.rows[name]) // 5
        )
        rng.shuffle(archive.rows[name])
    return archive
