"""Tests for candidate pair pruning in namesake record linkage. The players are synthetic."""

from pyspark.sql.functions import raise_error, when

from touchline.plans import namesakes

ENTRY_SCHEMA = (
    "run_id int, entry int, shared_name string, page int, fantasy int, feed int, "
    "facts struct<name: string, clubs: array<string>, position: string, minutes: int, goals: int, assists: int>"
)


def test_skips_name_and_club_comparison_for_incompatible_totals(spark, monkeypatch):
    original_cost = namesakes._cost

    def guarded_cost(a, b):
        return when(a["goals"] == b["goals"], original_cost(a, b)).otherwise(
            raise_error("compared in vain")
        )

    monkeypatch.setattr(namesakes, "_cost", guarded_cost)
    striker = ("al ek", ["corby"], "F", 3000, 30, 9)
    keeper = ("al ek", ["corby"], "G", 90, 0, 0)
    pages = [
        (1, 1, "al ek", 1, None, None, striker),
        (1, 2, "al ek", 2, None, None, keeper),
    ]
    feed = [
        (1, 3, "al ek", None, None, 3, keeper),
        (1, 4, "al ek", None, None, 4, striker),
    ]
    merged_df = namesakes._merge_entries(
        spark.createDataFrame(pages, ENTRY_SCHEMA),
        spark.createDataFrame(feed, ENTRY_SCHEMA),
    )
    assert sorted((row.page, row.feed) for row in merged_df.collect()) == [
        (1, 4),
        (2, 3),
    ]
