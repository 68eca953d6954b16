"""Tests for stats-based player linkage and column matching, using ground truth withheld from the jobs."""

import json
import random

import pytest
from tests.support.compare import rows_of
from tests.support.made_up import (
    ArchiveBuilder,
    build_fantasy_element,
    build_fantasy_feed,
    build_html_table,
    build_player_labels,
)
from tests.support.plain_archive import parse_page_tables, make_labels_unique
from touchline.plans.namesakes import split_namesakes
from touchline.plans.relabelling import detect_changed_columns
from touchline.sources.archive import read_deliveries
from touchline.tables.layouts import PLAYER_DEFENSE, PLAYER_STANDARD


def run_player_linkage(
    spark, archive_dir, club_spells, fantasy_elements, season_records
):
    labels = build_player_labels(PLAYER_STANDARD)
    rows = [
        [
            dict(zip(("Player", "Born", "Squad", "Pos", "Min", "Gls"), spell)).get(
                label, 0
            )
            for label in labels
        ]
        for spell in club_spells
    ]
    keys = ("id", "player_name", "team_title", "position", "time", "goals")
    archive = ArchiveBuilder()
    run = archive.run(1)
    archive.fetch(
        run,
        "stats",
        build_html_table(["Squad"], [["A"]]) * 2 + build_html_table(labels, rows),
    )
    archive.fetch(run, "fantasy", build_fantasy_feed(fantasy_elements))
    archive.fetch(
        run,
        "season",
        json.dumps([dict(zip(keys, record), assists="0") for record in season_records]),
    )
    linked_df = split_namesakes(spark, archive.write(archive_dir))
    return sorted(
        linked_df.select("person_no", "born", "fantasy_id", "feed_id").collect()
    )


def test_namesakes_are_linked_to_correct_records_across_sources(spark, tmp_path):
    club_spells = [
        ("Ali Twin", 1990, "Corby", "DF", 900, 0),
        ("Ali Twin", 1990, "Brómley Town", "DF", 600, 1),
        ("Ali Twin", 1999, "Corby", "DF", 400, 1),
        ("Alí Twin", 2001, "Corby", "FW", 1500, 9),
        ("Bo Solo", 1995, "Corby", "MF", 800, 2),
    ]
    fantasy_elements = [
        build_fantasy_element(
            fantasy_id,
            "Ali",
            "Twin",
            team=team,
            element_type=position,
            minutes=minutes,
            goals_scored=goals,
            assists=0,
        )
        for fantasy_id, team, position, minutes, goals in [
            (1, 3, 2, 400, 1),
            (2, 2, 2, 1500, 1),
            (3, 1, 1, 0, 0),
        ]
    ]
    season_records = [
        ("a", "Twinho", "Corby FC", "F", "1490", "9"),
        ("b", "ALI TWIN", "Corby,Bromley", "D", "1512", "1"),
        ("c", "Ali Twinn", "Corby", "D M", "395", "1"),
        ("d", "Bo Solo", "Corby", "M", "800", "2"),
    ]
    expected = [
        (1, 1990, 2, "b"),
        (2, 1999, 1, "c"),
        (3, 2001, None, "a"),
        (4, None, 3, None),
    ]
    assert (
        run_player_linkage(
            spark, tmp_path, club_spells, fantasy_elements, season_records
        )
        == expected
    )


# Each case holds two namesakes' page stats (club, minutes, goals), then their season feed records in reverse order.
AMBIGUOUS_MATCH_CASES = {
    "two clubs of one town": (
        [("Manchester City", 900, 0), ("Manchester United", 900, 0)],
        [("Ali Twin", "Man Utd", 900, 0), ("Ali Twin", "Man City", 900, 0)],
    ),
    "both records prefer one person": (
        [("Corby", 900, 0), ("Corby", 1000, 0)],
        [("Ali Twin", "Corby", 940, 0), ("Ali Twin", "Corby", 905, 0)],
    ),
    "a nickname and one more goal": (
        [("Corby", 300, 0), ("Corby", 1500, 9)],
        [("Zizo", "Corby", 1490, 10), ("Ali Twin", "Corby", 300, 0)],
    ),
}


@pytest.mark.parametrize("case", AMBIGUOUS_MATCH_CASES)
def test_resolves_ambiguous_namesakes(spark, tmp_path, case):
    page_stats, feed_stats = AMBIGUOUS_MATCH_CASES[case]
    club_spells = [
        ("Ali Twin", born, club, "DF", *totals)
        for born, (club, *totals) in zip((1990, 1999), page_stats)
    ]
    season_records = [
        (feed_id, name, club, "D", *totals)
        for feed_id, (name, club, *totals) in zip("ba", feed_stats)
    ]
    for name, club, club_alias in [
        ("Bo Solo", "Manchester City", "Man City"),
        ("Cy Lone", "Manchester United", "Man Utd"),
    ]:
        club_spells.append((name, 1995, club, "MF", 2000, 2))
        season_records.append((name, name, club_alias, "M", 2000, 2))
    assert run_player_linkage(spark, tmp_path, club_spells, [], season_records) == [
        (1, 1990, None, "a"),
        (2, 1999, None, "b"),
    ]


def test_name_variants_are_linked_regardless_of_minutes(spark, tmp_path):
    club_spells = [
        ("Ali Twin", 1990, "Corby", "DF", 900, 0),
        ("Ali Twin", 1991, "Dover", "GK", 0, 0),
        ("Ali Twin", 1992, "Epsom", "MF", 2000, 3),
        ("Ali Twin", 1993, "Frome", "FW", 1500, 9),
    ]
    season_records = [
        ("a", "Ali Twinn", "Corby", "D", "990", "0"),
        ("b", "A. Twin", "Dover", "GK", "0", "0"),
        ("c", "Twin Ali", "Epsom", "M", None, "3"),
        ("d", "Aly Twyn", "Frome FC", "F", "1700", "10"),
    ]
    expected = [
        (1, 1990, None, "a"),
        (2, 1991, None, "b"),
        (3, 1992, None, "c"),
        (4, 1993, None, "d"),
    ]
    assert (
        run_player_linkage(spark, tmp_path, club_spells, [], season_records) == expected
    )


def test_zero_minute_record_is_linked_by_name_not_club_alone(spark, tmp_path):
    club_spells = [
        ("Ali Twin", 1990, "Corby", "DF", 10, 0),
        ("Ali Twin", 1999, "Corby", "FW", 10, 0),
    ]
    fantasy_elements = [
        build_fantasy_element(
            fantasy_id,
            *name.split(),
            team=3,
            element_type=position,
            minutes=0,
            goals_scored=0,
            assists=0,
        )
        for fantasy_id, name, position in [(1, "Bo Bench", 2), (2, "Aly Twyn", 4)]
    ]
    assert run_player_linkage(spark, tmp_path, club_spells, fantasy_elements, []) == [
        (1, 1990, None, None),
        (2, 1999, 2, None),
    ]


def test_identifies_renamed_and_reordered_columns(spark, archives, tmp_path):
    rng = random.Random(5)
    archive = ArchiveBuilder()
    ground_truth = {}
    for doc_idx, doc in enumerate(
        doc for doc in archives("sample").current("pages") if doc["page"] == "defense"
    ):
        header, rows = (parse_page_tables(doc["body"])[2:] or [([[]], [])])[0]
        labels, body = list(header[-1]), doc["body"]
        if doc_idx % 3 == 0 and sorted(labels) == sorted(
            build_player_labels(PLAYER_DEFENSE)
        ):
            # Simulate schema drift: give four columns meaningless labels, rotate their positions and add a new column.
            positions = [
                labels.index(label) for label in ("Tkl%", "Press", "Clr", "Err")
            ]
            source_positions = {
                **dict(enumerate(range(len(labels)))),
                **dict(zip(positions, positions[1:] + positions[:1])),
            }
            ground_truth.update(
                {
                    (doc["doc_id"], f"C{pos}"): make_labels_unique(labels)[
                        source_positions[pos]
                    ]
                    for pos in positions
                }
            )
            ground_truth[doc["doc_id"], "Height"] = None
            reordered_rows = [
                [
                    *(row[pos] for pos in source_positions.values()),
                    f"1.{rng.randint(70, 99)}",
                ]
                for row in rows
            ]
            renamed_labels = [
                f"C{pos}" if pos in positions else label
                for pos, label in enumerate(labels)
            ]
            body = build_html_table(["Squad"], [["A"]]) * 2 + build_html_table(
                [*renamed_labels, "Height"], reordered_rows
            )
        archive.rows["stat_pages"].append({**doc, "body": body})
    changed_df = detect_changed_columns(
        read_deliveries(spark, archive.write(tmp_path), "pages"), [PLAYER_DEFENSE]
    )
    actual = {(row.doc_id, row.label): row.known_label for row in changed_df.collect()}
    assert len(ground_truth) >= 20
    assert sum(
        actual[key] == label for key, label in ground_truth.items()
    ) >= 0.95 * len(ground_truth)
