"""Brute-force reference implementations for the jobs that have an exact expected result.

Each function is named after its job and yields dicts, which may contain keys beyond the job's output columns.
"""

import hashlib
import itertools
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from operator import itemgetter

from tests.support.plain_archive import (
    FANTASY,
    INVALID,
    PLAYER_TABLES,
    SCOPE_COLUMNS,
    SEASON,
    STANDARD,
    fantasy_rows,
    deduplicate_by_key,
    fold,
    group_by,
    levenshtein,
    select_run_rows,
    get_page_error,
    parse_page_tables,
    parse_json,
    select_fields,
    read,
    run_sort_key,
    parse_season_rows,
    total,
    make_labels_unique,
    drop_repeated_headers,
)
from touchline.tables.layouts import ALL_LAYOUTS, PAGE_LAYOUTS, PAGES, PLAYER_LAYOUTS

SOURCES = ("pages", "fantasy", "season")
EXPECTED = {}


def expected(function):
    EXPECTED[function.__name__] = function
    return function


def iter_consecutive_pairs(rows, keys, sort_key=run_sort_key):
    for group in group_by(rows, *keys).values():
        yield from itertools.pairwise(sorted(group, key=sort_key))


def safe_subtract(a, b):
    return None if a is None or b is None else a - b


def safe_divide(a, b, factor=1):
    return None if a is None or not b else factor * a / b


def drop_null_names(rows):
    return [row for row in rows if row["name"] is not None]


def slot(doc):
    return (
        doc["source"]
        if doc["source"] != "pages"
        else doc["page"] if doc["page"] in PAGES else None
    )


def iter_page_tables(archive):
    for doc in archive.current("pages"):
        for table_idx, (header, rows) in enumerate(parse_page_tables(doc["body"])):
            yield {**doc, "table_idx": table_idx, "header": header, "rows": rows}


def deduplicate_fantasy_rows(rows):
    return deduplicate_by_key(
        [row for row in rows if row["id"] is not None], "doc_id", "id"
    )


def deduplicate_season_rows(rows):
    numeric_fields = {
        "minutes": ("time", "bigint"),
        "goals": ("goals", "bigint"),
        "assists": ("assists", "bigint"),
        "xg": ("xG", "double"),
    }
    unique_rows = deduplicate_by_key([row for row in rows if row["id"]], "doc_id", "id")
    return [
        {
            **row,
            **{
                name: read(row[key], data_type)
                for name, (key, data_type) in numeric_fields.items()
            },
        }
        for row in unique_rows
    ]


def eligible(rows):
    for row in deduplicate_fantasy_rows(rows):
        if (
            row["position"] is not None
            and (row["tenths"] or 0) > 0
            and read(row["points_per_game"], "double") is not None
        ):
            yield {**row, "points": Fraction(row["points_per_game"].replace(",", ""))}


def get_published_rows(archive):
    other_rows = archive.rows_of(FANTASY, "teamstandard", "opponentstandard")
    return archive.aligned + [
        {**row, "aligned_name": row["name"], "status": "kept"} for row in other_rows
    ]


@expected
def current_documents(archive):
    attempts = group_by(archive.fetches, "run_id", "source", "page")
    for source in SOURCES:
        for doc in archive.current(source):
            yield {**doc, "attempts": len(attempts[doc["run_id"], source, doc["page"]])}


@expected
def validate_documents(archive):
    current_keys = {
        (source, doc["doc_id"]) for source in SOURCES for doc in archive.current(source)
    }

    def classify_document(doc):
        if not doc["usable"]:
            return "failed"
        if (doc["source"], doc["doc_id"]) not in current_keys:
            return "superseded"
        if doc["source"] != "pages":
            rows = (
                fantasy_rows(doc)
                if doc["source"] == "fantasy"
                else parse_season_rows(doc)
            )
            return (
                "bad_json"
                if parse_json(doc["body"]) is INVALID
                else "ok" if rows else "bad_shape"
            )
        if doc["page"] not in PAGES:
            return "unknown_page"
        errors = {
            get_page_error(doc, layout)
            for layout in PAGE_LAYOUTS
            if layout.page == doc["page"]
        }
        return next(
            (
                name
                for name in ("missing_table", "missing_label", "wrong_width")
                if name in errors
            ),
            "ok",
        )

    return [{**doc, "verdict": classify_document(doc)} for doc in archive.fetches]


@expected
def run_completeness(archive):
    run_log = {run["run_id"]: run for run in archive.table("scrape_runs")}
    fetches = group_by(archive.fetches, "run_id")
    for run_id in {*run_log, *(key for (key,) in fetches)}:
        docs = fetches[(run_id,)]
        yield {
            **run_log.get(run_id, dict.fromkeys(SCOPE_COLUMNS)),
            "run_id": run_id,
            "logged": run_id in run_log,
            "n_fetches": len(docs),
            "n_failed": sum(not doc["usable"] for doc in docs),
            "missing": sorted(
                {"fantasy", "season", *PAGES}
                - {slot(doc) for doc in docs if doc["usable"]}
            ),
        }


@expected
def scan_saved_documents(archive):
    for doc in archive.fetches:
        if content := (doc["body"] or "").encode():
            yield {
                **doc,
                "n_bytes": len(content),
                "sha256": hashlib.sha256(content).hexdigest(),
            }


@expected
def html_table_rows(archive):
    return [
        {**t, "row_idx": i, "cells": cells}
        for t in iter_page_tables(archive)
        for i, cells in enumerate(t["rows"])
    ]


@expected
def table_headers(archive):
    for table in iter_page_tables(archive):
        *group_headers, labels = table["header"] or [[]]
        for i, (label, unique_label) in enumerate(
            zip(labels, make_labels_unique(labels))
        ):
            column = {
                "col_idx": i,
                "label": label,
                "occurrence": labels[:i].count(label),
                "unique_label": unique_label,
            }
            yield {
                **table,
                **column,
                "group_label": group_headers[-1][i] if group_headers else None,
            }


@expected
def infer_column_types(archive):
    for table in iter_page_tables(archive):
        for i, cells in enumerate(
            zip(*drop_repeated_headers(table["header"], table["rows"]))
        ):
            values = [cell for cell in cells if read(cell, "string") is not None]
            compatible_types = [
                dtype
                for dtype in ("bigint", "double", "string")
                if all(read(v, dtype) is not None for v in set(values))
            ]
            dtype = compatible_types[0] if values else "double"
            yield {
                **table,
                "col_idx": i,
                "inferred_type": dtype,
                "n_cells": len(cells),
                "n_null": len(cells) - len(values),
            }


@expected
def select_season(archive):
    for doc in archive.current("season"):
        rows = (
            parse_season_rows(doc)
            if (doc["league"], doc["season"]) == ("EPL", 2021)
            else []
        )
        for field in {key for row in rows for key in row["record"]}:
            for i, row in enumerate(rows):
                yield {
                    **doc,
                    "record_idx": i,
                    "field": field,
                    "value": row["record"].get(field),
                }


@expected
def player_spells(archive):
    return archive.spells


@expected
def passthrough_columns(archive):
    for row in archive.rows_of(*PLAYER_TABLES):
        for col_idx, label, value in row["extras"]:
            yield {**row, "col_idx": col_idx, "label": label, "value": value}


def build_publish_summary(archive, choose=max):
    rows = group_by(get_published_rows(archive), "run_id", "table_name")
    complete_runs = [
        run
        for run in archive.table("scrape_runs")
        if run["run_id"] in archive.complete_runs
    ]
    for run, layout in itertools.product(
        select_run_rows(complete_runs, choose=choose), ALL_LAYOUTS
    ):
        table_rows = rows[run["run_id"], layout.table_name]
        yield {
            **run,
            **select_fields(table_rows[0], "table_name", "doc_id"),
            "n_rows": len(table_rows),
            "n_renamed": sum(row["status"] == "renamed" for row in table_rows),
            "n_values": sum(
                row[name] is not None for row in table_rows for name in layout.names
            ),
        }


@expected
def refresh_all(archive):
    return build_publish_summary(archive)


@expected
def refresh_from_tree(archive):
    return build_publish_summary(archive)


@expected
def refresh_season(archive):
    return [
        row
        for row in build_publish_summary(archive)
        if (row["league"], row["season"]) == ("EPL", 2021)
    ]


@expected
def validate_table_rows(archive):
    thirds = ("DefThird", "MidThird", "AttThird")
    sum_components = {
        "Goals": ["npGoals", "Penalties"],
        "TackledPlayers": [f"Tackles{third}" for third in thirds],
        "Presses": [f"Presses{third}" for third in thirds],
        "PenaltiesAgainst": ["PenaltiesAllowed", "PenaltiesSaved", "PenaltiesMissed"],
    }
    for layout in PAGE_LAYOUTS:
        for row, stat in itertools.product(
            archive.tables[layout.table_name], layout.statistics
        ):
            text = row["texts"].get(stat)
            components = [row[column] for column in sum_components.get(stat, [stat])]
            if row[stat] is None and read(text, "string") is not None:
                yield {**row, "stat": stat, "value": text, "problem": "unreadable"}
            elif None not in (row[stat], *components) and row[stat] != sum(components):
                yield {**row, "stat": stat, "value": text, "problem": "wrong_sum"}


@expected
def backfill_resume(archive):
    for (run_id, _), rows in group_by(
        get_published_rows(archive), "run_id", "table_name"
    ).items():
        if run_id in archive.complete_runs:
            yield {
                **rows[0],
                "n_rows": len(rows),
                "n_names": len({row["aligned_name"] for row in rows} - {None}),
            }


@expected
def overwrite_latest_players(archive):
    return select_run_rows(archive.tables[STANDARD])


@expected
def overwrite_database_table(archive):
    return select_run_rows(archive.tables[FANTASY])


@expected
def replace_one_season(archive):
    for key, rows in group_by(archive.tables[SEASON], "league", "season").items():
        yield from select_run_rows(rows, choose=max if key == ("EPL", 2021) else min)


@expected
def fold_names(archive):
    for source, table in {
        "fantasy": FANTASY,
        "season": SEASON,
        "pages": STANDARD,
    }.items():
        for (name,), rows in group_by(
            drop_null_names(archive.tables[table]), "name"
        ).items():
            yield {
                "source": source,
                "name": name,
                "folded": fold(name),
                "n_runs": len(group_by(rows, "run_id")),
            }


@expected
def match_names(archive):
    return archive.aliases


@expected
def align_player_names(archive):
    return archive.aligned


@expected
def name_match_coverage(archive):
    rollup_rows = [{**row, "league": None} for row in archive.aliases]
    for rows in group_by(archive.aliases + rollup_rows, "league", "source").values():
        unmatched = [row["raw_name"] for row in rows if row["canonical_name"] is None]
        method_counts = Counter(row["method"] for row in rows)
        yield {
            **rows[0],
            **{
                f"n_{name}": method_counts[name]
                for name in ("override", "exact", "folded", "fuzzy", "tie", "none")
            },
            "n_names": len(rows),
            "matched_share": 1 - len(unmatched) / len(rows),
            "n_open_spellings": len(set(unmatched)),
        }


@expected
def unmatched_name_suggestions(archive):
    matched = {
        key: {row["canonical_name"] for row in rows}
        for key, rows in group_by(archive.aliases, "run_id", "source").items()
    }
    unmatched = [row for row in archive.aliases if row["canonical_name"] is None]
    for (_, source, raw), rows in group_by(
        unmatched, "league", "source", "raw_name"
    ).items():
        candidates = {
            name
            for row in rows
            for name in archive.canonical[row["run_id"]]
            - matched[row["run_id"], source]
        }
        scores = [
            (
                -len(set(fold(raw).split()) & set(fold(n).split())),
                levenshtein(fold(raw), fold(n)),
                n,
            )
            for n in candidates
        ]
        for rank, (neg_overlap, distance, name) in enumerate(sorted(scores)[:3], 1):
            yield {
                **rows[0],
                "rank": rank,
                "candidate_name": name,
                "shared_words": -neg_overlap,
                "distance": distance,
            }


@expected
def player_profile(archive):
    aligned = group_by(archive.aligned, "run_id", "table_name", "aligned_name")
    for (run_id, player), rows in group_by(
        archive.tables[FANTASY], "run_id", "player"
    ).items():
        table_matches = [
            (
                aligned[run_id, name, player]
                if player is not None and len(rows) == 1
                else []
            )
            for name in (STANDARD, SEASON)
        ]
        page, feed = (
            matches[0] if len(matches) == 1 else defaultdict(lambda: None)
            for matches in table_matches
        )
        joined_fields = {
            "page_name": page["Player"],
            "page_minutes": page["Min"],
            "page_goals": page["Goals"],
            "page_assists": page["Assists"],
            "page_xg": page["xG"],
            "feed_name": feed["player_name"],
            "feed_team": feed["team_title"],
            "feed_minutes": read(feed["time"], "bigint"),
            "feed_goals": read(feed["goals"], "bigint"),
            "feed_assists": read(feed["assists"], "bigint"),
            "feed_xg": read(feed["xG"], "double"),
        }
        yield from ({**row, **joined_fields} for row in rows)


@expected
def club_name_crosswalk(archive):
    spells = group_by(archive.spells, "run_id", "Player")
    votes = defaultdict(Counter)
    for row in player_profile(archive):
        page_spells = (
            spells[row["run_id"], row["page_name"]]
            if row["page_name"] is not None
            else []
        )
        names = {"pages": page_spells[0]["Squad"] if len(page_spells) == 1 else None}
        names["season"] = None if "," in (row["feed_team"] or "") else row["feed_team"]
        for source, name in names.items():
            if name is not None and row["team_name"] is not None:
                votes[row["league"], row["season"], source, name][row["team_name"]] += 1
    for key, vote_counts in votes.items():
        best_match = min(vote_counts, key=lambda name: (-vote_counts[name], name))
        result = {
            "team_name": best_match,
            "votes": vote_counts[best_match],
            "total_votes": vote_counts.total(),
        }
        yield {**dict(zip(("league", "season", "source", "other_name"), key)), **result}


@expected
def player_identities(archive):
    nodes = {
        (row["league"], row["name"])
        for row in drop_null_names(archive.rows_of(FANTASY, SEASON, *PLAYER_TABLES))
    }
    links = [
        {(row["league"], row["raw_name"]), (row["league"], row["canonical_name"])}
        for row in archive.aliases
    ]
    for table, key in ((FANTASY, "photo"), (SEASON, "id")):
        links += [
            {(r["league"], r["name"]) for r in rows}
            for (value,), rows in group_by(archive.tables[table], key).items()
            if value
        ]
    components = {node: {node} for node in nodes}
    for link in links:
        merged = set().union(*(components[node] for node in link & nodes))
        components.update(dict.fromkeys(merged, merged))
    for node, members in components.items():
        yield dict(
            zip(
                ("league", "name", "identity_league", "identity_name", "n_spellings"),
                (*node, *min(members), len(members)),
            )
        )


@expected
def similar_names(archive):
    normalized_names = sorted(
        {fold(row["name"]) for row in drop_null_names(archive.rows_of(FANTASY, SEASON))}
    )
    trigrams = {
        name: {name[i : i + 3] for i in range(len(name) - 2)}
        for name in normalized_names
        if len(name) >= 3
    }
    for (a, x), (b, y) in itertools.combinations(trigrams.items(), 2):
        overlap = len(x & y)
        if 10 * overlap >= 7 * (len(x) + len(y) - overlap):
            yield {"name_a": a, "name_b": b, "similarity": overlap / len(x | y)}


@expected
def player_wide_stats(archive):
    null_row = {name: None for layout in PLAYER_LAYOUTS for name in layout.names}
    for rows in group_by(
        drop_null_names(archive.rows_of(*PLAYER_TABLES)), "run_id", "Player"
    ).values():
        yield {
            **null_row,
            **{key: value for row in rows for key, value in row.items()},
            "n_tables": len(rows),
        }


def unpivot_player_stats(archive):
    for layout in PLAYER_LAYOUTS:
        stats = [field.name for field in layout.fields if field.data_type != "string"]
        for row in archive.tables[layout.table_name]:
            key = select_fields(row, *SCOPE_COLUMNS, "table_name", "Player")
            yield from (
                {
                    **key,
                    "stat": stat,
                    "value": None if row[stat] is None else float(row[stat]),
                }
                for stat in stats
            )


@expected
def player_stats_long(archive):
    return [
        row
        for row in unpivot_player_stats(archive)
        if row["Player"] is not None and row["value"] is not None
    ]


def compute_page_totals(rows):
    columns = {"minutes": "Min", "goals": "Goals", "assists": "Assists", "xg": "xG"}
    return {
        name: total(row[column] for row in rows) for name, column in columns.items()
    }


@expected
def player_season_totals(archive):
    for (_, player, *_), rows in group_by(
        archive.spells, "run_id", "Player", "Born", "Nation"
    ).items():
        sums = compute_page_totals(rows)
        squads = sorted({row["Squad"] for row in rows} - {None})
        if player is not None:
            yield {
                **rows[0],
                **sums,
                "n_spells": len(rows),
                "squads": squads,
                "goals90": safe_divide(sums["goals"], sums["minutes"], 90),
            }


@expected
def team_balance(archive):
    opponents = group_by(archive.tables["opponentstandard"], "run_id", "Team")
    for (run_id,), teams in group_by(
        deduplicate_by_key(
            drop_null_names(archive.tables["teamstandard"]), "run_id", "Team"
        ),
        "run_id",
    ).items():
        rows = []
        for team in teams:
            opponent = (
                opponents[run_id, "vs " + team["Team"]]
                or [{"Goals": None, "xGc": None}]
            )[0]
            goals = {
                "goals_for": team["Goals"],
                "goals_against": opponent["Goals"],
                "goal_diff": safe_subtract(team["Goals"], opponent["Goals"]),
            }
            rows.append(
                {
                    **team,
                    **goals,
                    "xg_for": team["xG"],
                    "xg_against": opponent["xGc"],
                    "xg_diff": safe_subtract(team["xG"], opponent["xGc"]),
                }
            )
        ranked = sorted(
            (row["goal_diff"] for row in rows if row["goal_diff"] is not None),
            reverse=True,
        )
        yield from (
            {
                **row,
                "rank": (
                    None
                    if row["goal_diff"] is None
                    else ranked.index(row["goal_diff"]) + 1
                ),
            }
            for row in rows
        )


@expected
def stat_leaders(archive):
    latest = select_run_rows(player_stats_long(archive), "table_name")
    for rows in group_by(latest, "run_id", "table_name", "stat").values():
        top_values = sorted((row["value"] for row in rows), reverse=True)[:5]
        yield from (
            {**row, "rank": top_values.index(row["value"]) + 1}
            for row in rows
            if row["value"] in top_values and row["value"] > 0
        )


@expected
def position_percentiles(archive):
    rates = [
        {**row, "position": row["Pos"].split(",")[0], "stat": stat, "value": row[stat]}
        for row in drop_null_names(select_run_rows(archive.tables[STANDARD]))
        for stat in ("G90", "A90", "xG90", "xA90")
        if row["Pos"] is not None and (row["Min"] or 0) >= 450 and row[stat] is not None
    ]
    for peers in group_by(rates, "season", "position", "stat").values():
        for row in peers:
            yield {
                **row,
                "n_peers": len(peers),
                "percentile": 100
                * sum(p["value"] <= row["value"] for p in peers)
                / len(peers),
            }


@expected
def finishing_rollup(archive):
    keys = ("season", "league", "position")
    players = [
        {**row, "position": (row["Pos"] or "unknown").split(",")[0]}
        for row in drop_null_names(select_run_rows(archive.tables[STANDARD]))
    ]
    for level in range(4):
        for key, rows in (
            group_by(players, *keys[:level]) if level else {(): players}
        ).items():
            sums = compute_page_totals(rows)
            group = dict(itertools.zip_longest(keys, key))
            yield {
                **group,
                **sums,
                "level": level,
                "n_players": len(rows),
                "goals_per_xg": safe_divide(sums["goals"], sums["xg"]),
            }


@expected
def value_picks(archive):
    for rows in group_by(
        eligible(select_run_rows(archive.tables[FANTASY])),
        "league",
        "season",
        "position",
    ).values():
        for rank, row in enumerate(
            sorted(rows, key=lambda r: (-r["points"] / r["tenths"], r["id"]))[:5], 1
        ):
            yield {
                **row,
                "rank": rank,
                "points_per_game": float(row["points"]),
                "value": float(row["points"]) / row["now_cost"],
            }


@expected
def header_drift(archive):
    tables = [
        table
        for table in iter_page_tables(archive)
        if table["table_idx"] < 3 and table["header"]
    ]
    for prev, table in iter_consecutive_pairs(
        tables, ("league", "season", "page", "table_idx")
    ):
        old, new = make_labels_unique(prev["header"][-1]), make_labels_unique(
            table["header"][-1]
        )
        if old != new:
            yield {
                **table,
                "previous_run_id": prev["run_id"],
                "added": sorted(set(new) - set(old)),
                "removed": sorted(set(old) - set(new)),
                "reordered": [label for label in old if label in new]
                != [label for label in new if label in old],
            }


@expected
def stale_tables(archive):
    tables = [
        table
        for table in iter_page_tables(archive)
        if table["table_idx"] < 3 and table["rows"]
    ]
    prev_tables = {
        id(table): prev
        for prev, table in iter_consecutive_pairs(
            tables, ("league", "season", "page", "table_idx")
        )
    }
    for table in tables:
        prev = prev_tables.get(id(table))
        yield {
            **table,
            "n_rows": len(table["rows"]),
            "previous_run_id": prev and prev["run_id"],
            "previous_n_rows": prev and len(prev["rows"]),
            "unchanged": prev and prev["rows"] == table["rows"],
        }


@expected
def feed_field_census(archive):
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        type(None): "null",
        dict: "object",
        list: "array",
    }
    occurrences = defaultdict(list)
    for doc in archive.current("fantasy") + archive.current("season"):
        records = parse_json(doc["body"])
        if doc["source"] == "fantasy":
            records = records.get("elements") if isinstance(records, dict) else None
        for record in records if isinstance(records, list) else []:
            for field, value in record.items() if isinstance(record, dict) else []:
                occurrences[doc["source"], field, json_types[type(value)]].append(
                    (doc["snapshot"], doc["doc_id"])
                )
    for key, docs in occurrences.items():
        counts = {
            "n_records": len(docs),
            "n_documents": len(set(docs)),
            "first_snapshot": min(docs)[0],
            "last_snapshot": max(docs)[0],
        }
        yield {**dict(zip(("source", "field", "json_type"), key)), **counts}


@expected
def unmatched_lookups(archive):
    for lookup, join_key, value_column in (
        ("team", "team", "team_name"),
        ("position", "element_type", "position"),
    ):
        unmatched = [
            row for row in archive.tables[FANTASY] if row[value_column] is None
        ]
        for (run_id, missing_id), rows in group_by(
            unmatched, "run_id", join_key
        ).items():
            ids = sorted({row["id"] for row in rows} - {None})
            yield {
                "run_id": run_id,
                "lookup": lookup,
                "missing_id": missing_id,
                "n_rows": len(rows),
                "player_ids": ids,
            }


@expected
def source_disagreement(archive):
    for rows in group_by(player_profile(archive), "league", "season").values():
        for measure in ("minutes", "goals", "assists", "xg"):
            if pairs := [
                pair
                for pair in map(itemgetter(f"page_{measure}", f"feed_{measure}"), rows)
                if None not in pair
            ]:
                page, feed = zip(*pairs)
                diffs = [float(b - a) for a, b in pairs]
                yield {
                    **rows[0],
                    "measure": measure,
                    "n_pairs": len(pairs),
                    "n_feed_higher": sum(diff > 0 for diff in diffs),
                    "n_feed_lower": sum(diff < 0 for diff in diffs),
                    "mean_abs_diff": statistics.mean(map(abs, diffs)),
                    "max_abs_diff": max(map(abs, diffs)),
                    "correlation": (
                        statistics.correlation(page, feed)
                        if len(set(page)) > 1 < len(set(feed))
                        else None
                    ),
                }


@expected
def team_totals_check(archive):
    squads = group_by(archive.spells, "run_id", "Squad")
    for team in deduplicate_by_key(
        drop_null_names(archive.tables["teamstandard"]), "run_id", "Team"
    ):
        players, team_goals = squads[team["run_id"], team["Team"]], team["Goals"]
        player_goals = sum(row["Goals"] or 0 for row in players)
        yield {
            **team,
            "team_goals": team_goals,
            "n_players": len(players),
            "player_goals": player_goals,
            "kept_goals": sum(
                row["Goals"] or 0 for row in players if row["kind"] == "kept"
            ),
            "verdict": (
                "no_players"
                if not players
                else (
                    "unknown"
                    if team_goals is None
                    else "ok" if team_goals == player_goals else "mismatch"
                )
            ),
        }


@expected
def cross_page_gaps(archive):
    names = {
        key: {r["Player"] for r in drop_null_names(rows)}
        for key, rows in group_by(
            archive.rows_of(*PLAYER_TABLES), "run_id", "table_name"
        ).items()
    }
    for (run_id, table), players in names.items():
        baseline = names.get((run_id, STANDARD))
        if baseline is not None and table not in (
            "playingtime",
            "keeperbasic",
            "keeperadvanced",
        ):
            for name in baseline ^ players:
                yield {
                    "run_id": run_id,
                    "table_name": table,
                    "Player": name,
                    "gap": "missing" if name in baseline else "extra",
                }


@expected
def stat_profile(archive):
    aggregates = {
        "min_value": min,
        "median": statistics.median,
        "max_value": max,
        "stddev": statistics.pstdev,
    }
    for rows in group_by(
        unpivot_player_stats(archive), "table_name", "season", "stat"
    ).values():
        values = [row["value"] for row in rows if row["value"] is not None]
        counts = {
            "n_rows": len(rows),
            "n_null": len(rows) - len(values),
            "n_distinct": len(set(values)),
        }
        yield {
            **rows[0],
            **counts,
            **{
                name: agg(values) if values else None
                for name, agg in aggregates.items()
            },
        }


@expected
def fantasy_changes(archive):
    tracked_fields = (
        "clean_sheets",
        "now_cost",
        "player",
        "points_per_game",
        "position",
        "team_name",
    )
    feeds = group_by(
        deduplicate_fantasy_rows(archive.tables[FANTASY]), "run_id"
    ).values()
    runs = [{**rows[0], "by_id": {row["id"]: row for row in rows}} for rows in feeds]
    for prev, run in iter_consecutive_pairs(runs, ("league", "season")):
        for key in {*prev["by_id"], *run["by_id"]}:
            old, new = prev["by_id"].get(key), run["by_id"].get(key)
            fields = [
                name
                for name in tracked_fields
                if old and new and old[name] != new[name]
            ]
            if fields or not (old and new):
                change = {
                    "change": "changed" if fields else "added" if new else "removed",
                    "changed_fields": fields,
                }
                yield {
                    **run,
                    **change,
                    "previous_run_id": prev["run_id"],
                    "id": key,
                    "player": (new or old)["player"],
                }


@expected
def player_master_upsert(archive):
    records = deduplicate_season_rows(
        [row for doc in archive.usable("season") for row in parse_season_rows(doc)]
    )
    for rows in group_by(records, "id").values():
        yield {
            **max(rows, key=itemgetter("snapshot", "fetched_at", "doc_id")),
            "first_snapshot": min(r["snapshot"] for r in rows),
        }


@expected
def price_history(archive):
    for rows in group_by(
        deduplicate_fantasy_rows(archive.tables[FANTASY]), "league", "season", "id"
    ).values():
        versions = [
            list(group)
            for _, group in itertools.groupby(
                sorted(rows, key=run_sort_key), itemgetter("now_cost", "team_name")
            )
        ]
        starts = [group[0]["snapshot"] for group in versions] + [None]
        for i, group in enumerate(versions):
            yield {
                **group[0],
                "version": i + 1,
                "valid_from": starts[i],
                "valid_to": starts[i + 1],
                "n_runs": len(group),
            }


@expected
def weekly_player_deltas(archive):
    for prev, row in iter_consecutive_pairs(
        deduplicate_season_rows(archive.tables[SEASON]), ("league", "season", "id")
    ):
        deltas = {
            name: safe_subtract(row[name], prev[name])
            for name in ("minutes", "goals", "assists", "xg")
        }
        corrected = any(
            (deltas[name] or 0) < 0 for name in ("minutes", "goals", "assists")
        )
        yield {
            **row,
            **deltas,
            "days": (row["snapshot"] - prev["snapshot"]).days,
            "corrected": corrected,
        }


@expected
def player_form(archive):
    for deltas in group_by(
        weekly_player_deltas(archive), "league", "season", "id"
    ).values():
        for snapshot in {row["snapshot"] for row in deltas}:
            window = [
                row for row in deltas if 0 <= (snapshot - row["snapshot"]).days <= 27
            ]
            sums = {
                name: total(row[name] for row in window)
                for name in ("minutes", "goals", "assists")
            }
            can_compute_rate = None not in sums.values() and sums["minutes"] > 0
            rate = (
                90 * (sums["goals"] + sums["assists"]) / sums["minutes"]
                if can_compute_rate
                else None
            )
            yield {
                **deltas[0],
                **sums,
                "snapshot": snapshot,
                "n_deltas": len(window),
                "involvements90": rate,
            }


@expected
def prices_as_of(archive):
    prices = group_by(deduplicate_fantasy_rows(archive.tables[FANTASY]), "run_id")
    for runs in group_by(archive.table("scrape_runs"), "league", "season").values():
        price_run = None
        for run in sorted(runs, key=run_sort_key):
            price_run = run if prices[(run["run_id"],)] else price_run
            for row in prices[(price_run["run_id"],)] if price_run else []:
                yield {
                    **row,
                    **run,
                    "price_run_id": price_run["run_id"],
                    "age_days": (run["snapshot"] - price_run["snapshot"]).days,
                }


@expected
def club_moves(archive):
    valid_rows = [
        row
        for row in archive.tables[FANTASY]
        if row["photo"] and row["team_name"] is not None
    ]
    for old, new in iter_consecutive_pairs(
        deduplicate_by_key(valid_rows, "run_id", "photo"), ("photo",)
    ):
        if (old["league"], old["team_name"]) != (new["league"], new["team_name"]):
            clubs = {
                "from_league": old["league"],
                "from_team": old["team_name"],
                "to_league": new["league"],
                "to_team": new["team_name"],
            }
            yield {
                **new,
                **clubs,
                "last_seen": old["snapshot"],
                "first_seen": new["snapshot"],
            }


def compute_pagerank(edges, iterations=20):
    nodes = {node for edge in edges for node in edge}
    targets = {
        node: [dst for src, dst in edges if src == node] or nodes for node in nodes
    }
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        contributions = Counter()
        for node in nodes:
            for target in targets[node]:
                contributions[target] += scores[node] / len(targets[node])
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


@expected
def club_transfer_rank(archive):
    edges = [
        ((m["from_league"], m["from_team"]), (m["to_league"], m["to_team"]))
        for m in club_moves(archive)
    ]
    for club, score in compute_pagerank(edges).items():
        moves = {
            "moves_in": sum(dst == club for _, dst in edges),
            "moves_out": sum(src == club for src, _ in edges),
        }
        yield {"league": club[0], "team": club[1], "score": score, **moves}


@expected
def career_totals(archive):
    for (key,), rows in group_by(
        deduplicate_season_rows(select_run_rows(archive.tables[SEASON])), "id"
    ).items():
        sums = {
            name: total(row[name] for row in rows)
            for name in ("minutes", "goals", "assists", "xg")
        }
        counts = {
            "n_seasons": len(group_by(rows, "season")),
            "n_leagues": len(group_by(rows, "league")),
        }
        name = max(drop_null_names(rows), key=run_sort_key, default={}).get("name")
        yield {
            "id": key,
            "player_name": name,
            **counts,
            **sums,
            "goals_per_xg": safe_divide(sums["goals"], sums["xg"]),
        }


@expected
def stream_player_tables(archive):
    for layout in PLAYER_LAYOUTS:
        for row in archive.tables[layout.table_name]:
            yield {
                **row,
                "n_values": sum(row[name] is not None for name in layout.names[1:]),
            }


@expected
def stream_fantasy_latest(archive):
    for docs in group_by(
        filter(fantasy_rows, archive.usable("fantasy")), "league", "season"
    ).values():
        yield from fantasy_rows(
            max(docs, key=itemgetter("snapshot", "fetched_at", "doc_id"))
        )


@expected
def stream_price_changes(archive):
    rows = deduplicate_fantasy_rows(
        [row for doc in archive.usable("fantasy") for row in fantasy_rows(doc)]
    )
    priced_rows = [row for row in rows if row["now_cost"] is not None]
    for old, new in iter_consecutive_pairs(
        priced_rows, ("league", "season", "id"), itemgetter("fetched_at", "doc_id")
    ):
        if old["now_cost"] != new["now_cost"]:
            yield {**new, "old_cost": old["now_cost"], "new_cost": new["now_cost"]}


@expected
def stream_run_arrivals(archive):
    landed_docs = [
        {**doc, "slot": slot(doc)}
        for doc in archive.fetches
        if doc["usable"] and slot(doc)
    ]
    for (run_id,), docs in group_by(landed_docs, "run_id").items():
        arrival_times = [
            min(doc["landed_at"] for doc in group)
            for group in group_by(docs, "slot").values()
        ]
        ready = len(arrival_times) == 13
        yield {
            "run_id": run_id,
            "n_slots": len(arrival_times),
            "ready": ready,
            "first_at": min(arrival_times),
            "ready_at": max(arrival_times) if ready else None,
        }


@expected
def stream_fetch_health(archive):
    fetches = [
        {
            **doc,
            "week_start": doc["fetched_at"].date()
            - timedelta(doc["fetched_at"].weekday()),
        }
        for doc in archive.fetches
    ]
    for docs in group_by(fetches, "source", "week_start").values():
        yield {
            **docs[0],
            "n_fetches": len(docs),
            "n_failed": sum(not doc["usable"] for doc in docs),
            "n_rate_limited": sum(doc["status"] == 429 for doc in docs),
            "n_late": sum(
                doc["landed_at"] - doc["fetched_at"] > timedelta(hours=1)
                for doc in docs
            ),
        }


@expected
def stream_feed_pairing(archive):
    def index_by_normalized_name(rows, name_column):
        groups = group_by(
            [{**row, "folded": fold(row[name_column] or "")} for row in rows], "folded"
        )
        return {
            normalized: group[0]
            for (normalized,), group in groups.items()
            if normalized and len(group) == 1
        }

    for fantasy_doc, season_doc in itertools.product(
        archive.usable("fantasy"), archive.usable("season")
    ):
        if fantasy_doc["run_id"] == season_doc["run_id"] and abs(
            fantasy_doc["fetched_at"] - season_doc["fetched_at"]
        ) <= timedelta(minutes=10):
            fantasy = index_by_normalized_name(fantasy_rows(fantasy_doc), "player")
            season = index_by_normalized_name(
                parse_season_rows(season_doc), "player_name"
            )
            for name in fantasy.keys() & season.keys():
                ids = {"fantasy_id": fantasy[name]["id"], "feed_id": season[name]["id"]}
                yield {
                    **fantasy[name],
                    **season[name],
                    **ids,
                    "fantasy_doc_id": fantasy_doc["doc_id"],
                    "season_doc_id": season_doc["doc_id"],
                }


@expected
def stream_new_names(archive):
    records = [
        row for doc in archive.usable("season") for row in parse_season_rows(doc)
    ]
    for (league, name), rows in group_by(records, "league", "player_name").items():
        if name is not None and archive.overrides.get((league, "season", name)) is None:
            first = min(rows, key=itemgetter("fetched_at", "doc_id"))
            yield {
                **first,
                "first_doc_id": first["doc_id"],
                "first_snapshot": first["snapshot"],
                "n_documents": len(group_by(rows, "doc_id")),
            }


STYLE_FEATURE_COLUMNS = {
    "shots": "ShotsTotal",
    "passes": "PassesAttempted",
    "key_passes": "KeyPasses",
    "tackles": "TackledPlayers",
    "presses": "Presses",
    "clearances": "Clearances",
    "dribbles": "DribbleAttempt",
    "box_touches": "TouchesAttPen",
}


@expected
def style_features(archive):
    tables = (
        "shootingstats",
        "passingstats",
        "defensivestats",
        "possessionstats",
        STANDARD,
    )
    runs = set.intersection(
        *({row["run_id"] for row in archive.tables[name]} for name in tables)
    )
    player_rows = group_by(archive.rows_of(*tables), "run_id", "Player")
    players = []
    for base in drop_null_names(
        select_run_rows(
            [row for row in archive.tables[STANDARD] if row["run_id"] in runs]
        )
    ):
        row = {
            key: value
            for record in player_rows[base["run_id"], base["Player"]]
            for key, value in record.items()
        }
        row["position"] = (row["Pos"] or "").split(",")[0]
        if (
            (row["Min"] or 0) >= 450
            and row["position"] in ("DF", "MF", "FW")
            and None not in map(row.get, STYLE_FEATURE_COLUMNS.values())
        ):
            players.append(row)
    for feature, count_column in STYLE_FEATURE_COLUMNS.items():
        rates = [90 * row[count_column] / row["Min"] for row in players] or [0]
        mean = statistics.mean(rates)
        stddev = statistics.pstdev(rates)
        for row, rate in zip(players, rates):
            row[feature] = (rate - mean) / stddev if stddev else 0.0
    return players


@expected
def fantasy_clubs(archive):
    for doc in archive.current("fantasy"):
        feed = parse_json(doc["body"])
        squads = group_by(deduplicate_fantasy_rows(fantasy_rows(doc)), "team")
        for club in (feed.get("teams") or []) if isinstance(feed, dict) else []:
            squad = squads[(club["id"],)]
            costs = [row["now_cost"] for row in squad if row["now_cost"] is not None]
            fields = {
                name: club.get(name)
                for name in ("id", "name", "short_name", "strength")
            }
            yield {
                **doc,
                **fields,
                "n_players": len(squad),
                "mean_cost": statistics.mean(costs) if costs else None,
            }


def get_pages_with_layouts(archive):
    return [
        (doc, layout)
        for doc in archive.current("pages")
        for layout in PAGE_LAYOUTS
        if doc["page"] == layout.page
    ]


@expected
def row_lineage(archive):
    published_counts = Counter(
        (row["doc_id"], name) for name, rows in archive.tables.items() for row in rows
    )
    for doc, layout in get_pages_with_layouts(archive):
        header, rows = (
            parse_page_tables(doc["body"])[layout.table_idx :] or [([], [])]
        )[0]
        n_listed = len(
            rows if layout.by_position else drop_repeated_headers(header, rows)
        )
        n_published = published_counts[doc["doc_id"], layout.table_name]
        counts = {
            "n_listed": n_listed,
            "n_published": n_published,
            "n_discarded": n_listed - n_published,
        }
        error = get_page_error(doc, layout) or (None if n_listed else "no_rows")
        yield {**doc, **counts, "table_name": layout.table_name, "problem": error}


@expected
def column_lineage(archive):
    occurrences = defaultdict(list)
    for doc, layout in get_pages_with_layouts(archive):
        labels = (
            []
            if get_page_error(doc, layout)
            else parse_page_tables(doc["body"])[layout.table_idx][0][-1]
        )
        name_iter = iter(layout.names)
        name_by_label = {field.label: field.name for field in layout.fields}
        for col_idx, (label, unique_label) in enumerate(
            zip(labels, make_labels_unique(labels))
        ):
            status, name = "dropped", None
            if label not in layout.dropped:
                name = (
                    next(name_iter)
                    if layout.by_position
                    else name_by_label.get(
                        layout.other_spellings.get(unique_label, unique_label)
                    )
                )
                status = "published" if name else "passed"
            occurrences[layout.table_name, col_idx, label, status, name].append(
                doc["snapshot"]
            )
    for key, snapshots in occurrences.items():
        counts = {
            "n_pages": len(snapshots),
            "first_snapshot": min(snapshots),
            "last_snapshot": max(snapshots),
        }
        yield {
            **dict(zip(("table_name", "col_idx", "label", "fate", "column_name"), key)),
            **counts,
        }
