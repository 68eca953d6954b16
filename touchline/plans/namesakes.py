"""Entity resolution for different players who share a name.

An *entry* is one source's record of one person in one run. Entries are matched across sources
by the similarity of their name, club, position and season totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    min_by,
    nullif,
    size,
    struct,
    when,
)

from touchline.functions.names import normalized_edit_distance, fold, tokenize_name
from touchline.operators.rows import (
    with_columns_computed_once,
    greedy_match_pairs,
    renumber_rows,
)
from touchline.session import checkpoint
from touchline.sources.archive import union_all
from touchline.tables.fantasy import (
    explode_fantasy_rows,
    deduplicate_by_id,
    read_fantasy_sheets,
)
from touchline.tables.pages import PLAYER_CLUB_STINTS, read_packed_pages
from touchline.tables.season import (
    deduplicate_records_by_id,
    read_season_sheets,
    explode_season_sheets,
    season_total_columns,
)
from touchline.tables.sheets import unpack_table

# Maximum cost at which two entries can match. A mismatched club, position or goal count each adds about 1.
MAX_COST = 5.0
MAX_COST_DIFFERENT_NAME = 2.5

# Struct columns that identify an entry in its source. An entry has one; a resolved person has up to three.
_RECORD_COLUMNS = ("page", "fantasy", "feed")


def split_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run and person with a shared normalized name, including their record in each source.

    Pages distinguish people by birth year and nation, and feeds by id. A source's columns are null
    if it has no matching record. ``person_no`` numbers the people who share a name, starting at 1.
    """
    readers = (_read_page_entries, _read_fantasy_entries, _read_feed_entries)
    entries = checkpoint(
        _normalize_attributes(
            _filter_runs_with_namesakes(
                union_all(read(spark, data_dir) for read in readers)
            )
        )
    )
    pages, fantasy, feed = (
        entries.filter(f"{record_col} IS NOT NULL") for record_col in _RECORD_COLUMNS
    )
    people = _merge_entries(checkpoint(_merge_entries(pages, fantasy)), feed).filter(
        "shared_name IS NOT NULL"
    )
    return renumber_rows(people, ["entry"], scope=["run_id", "shared_name"]).selectExpr(
        "run_id",
        "shared_name",
        "row_no + 1 AS person_no",
        "page.*",
        "fantasy.*",
        "feed.*",
        "facts.position",
        "facts.minutes",
        "facts.goals",
        "facts.assists",
    )


def _read_page_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = PLAYER_CLUB_STINTS.only(
        "Born", "Nation", "Squad", "Pos", "Min", "Goals", "Assists"
    )
    return (
        unpack_table(
            read_packed_pages(spark, data_dir, layout),
            layout,
            keep=["run_id", "row_no"],
        )
        .groupBy("run_id", col("Player").alias("name"), "Born", "Nation")
        .agg(
            expr("struct(1 AS source, min(row_no) AS row_no) AS entry"),
            expr("concat_ws(',', sort_array(collect_set(Squad))) AS clubs"),
            min_by("Pos", "row_no").alias("position"),
            F.sum("Min").alias("minutes"),
            F.sum("Goals").alias("goals"),
            F.sum("Assists").alias("assists"),
        )
        .withColumn(
            "page",
            expr(
                "struct(name AS page_name, Born AS born, Nation AS nation, clubs AS squads)"
            ),
        )
    )


def _read_fantasy_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    sheets = read_fantasy_sheets(
        spark, data_dir, counts=["minutes", "goals_scored", "assists"]
    )
    return explode_fantasy_rows(deduplicate_by_id(sheets)).selectExpr(
        "run_id",
        "player AS name",
        "team_name AS clubs",
        "position",
        "minutes",
        "goals_scored AS goals",
        "assists",
        "struct(2 AS source, row_no) AS entry",
        "struct(id AS fantasy_id, player AS fantasy_name, photo) AS fantasy",
    )


def _read_feed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    records = explode_season_sheets(
        deduplicate_records_by_id(read_season_sheets(spark, data_dir))
    )
    return records.withColumns(season_total_columns()).selectExpr(
        "run_id",
        "player_name AS name",
        "team_title AS clubs",
        "position",
        "minutes",
        "goals",
        "assists",
        "struct(3 AS source, row_no) AS entry",
        "struct(id AS feed_id, player_name AS feed_name) AS feed",
    )


def _filter_runs_with_namesakes(entries: DataFrame) -> DataFrame:
    """Normalize names, set ``shared_name`` if any source repeats the name, and keep runs that have such a name."""
    max_name_count = greatest(
        *(
            count(record_col).over(Window.partitionBy("run_id", "name"))
            for record_col in _RECORD_COLUMNS
        )
    )
    return checkpoint(
        entries.withColumn("name", fold(col("name")))
        .repartition("run_id")
        .withColumn(
            "shared_name", when((max_name_count > 1) & (col("name") != ""), col("name"))
        )
        .withColumn("n_shared", count("shared_name").over(Window.partitionBy("run_id")))
        .filter("n_shared > 0")
    )


def _normalize_attributes(entries: DataFrame) -> DataFrame:
    """Normalize each entry's matching attributes into a ``facts`` struct."""
    attributes = struct(
        "name",
        "clubs",
        expr("left(position, 1) AS position"),
        "minutes",
        "goals",
        "assists",
    )
    with_clubs = entries.drop("clubs").join(
        _normalize_clubs(entries), ["run_id", "entry"], "left"
    )
    return with_clubs.select(
        "run_id", "entry", attributes.alias("facts"), "shared_name", *_RECORD_COLUMNS
    )


def _normalize_clubs(entries: DataFrame) -> DataFrame:
    """Map each entry's ``clubs`` to full normalized names that are consistent across sources.

    Each player with a unique name and a single club votes for the club name used by the first source
    that lists the player. A club without votes keeps its name.
    """
    name_window = Window.partitionBy("run_id", "name")
    club_window = Window.partitionBy("run_id", "source", "club")
    can_vote = expr("shared_name IS NULL AND name <> '' AND NOT contains(clubs, ',')")
    vote = when(
        can_vote, F.min(when(can_vote, struct("source", "club"))).over(name_window)
    )
    n_votes = count("vote").over(Window.partitionBy("run_id", "source", "club", "vote"))
    vote_sort_key = when(
        col("n_votes") > 0, struct("vote.source", -col("n_votes"), "vote.club")
    )
    return (
        entries.selectExpr("*", "entry.source", "explode(split(clubs, ',')) AS club")
        .withColumn("club", fold(col("club")))
        .repartition("run_id")
        .withColumn("vote", vote)
        .withColumn("n_votes", n_votes)
        .withColumn(
            "club",
            nullif(
                coalesce(F.min(vote_sort_key).over(club_window)["club"], "club"),
                lit(""),
            ),
        )
        .groupBy("run_id", "entry")
        .agg(nullif(collect_set("club"), array()).alias("clubs"))
    )


def _merge_entries(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union two sets of entries, merging those that refer to the same person into one row."""
    a, b = col("a.facts"), col("b.facts")
    max_cost = when(a["name"] == b["name"], MAX_COST).otherwise(MAX_COST_DIFFERENT_NAME)
    # Cost terms are non-negative, so the cheap ones can prune most pairs before names and clubs are compared.
    pairs = (
        _with_blocking_keys(existing, "a")
        .join(_with_blocking_keys(incoming, "b"), ["run_id", "block"])
        .filter(_sum_cost_terms(_cheap_cost_terms(a, b)) <= max_cost)
    )
    candidates = (
        with_columns_computed_once(
            pairs, {"cost": when(~_is_unused_teammate(a, b), _cost(a, b))}
        )
        .filter(col("cost") <= max_cost)
        .selectExpr("run_id", "a.entry AS person", "b.entry AS entry", "cost")
    )
    matches = greedy_match_pairs(
        candidates, "entry", "person", "cost", scope=["run_id"]
    )
    return (
        union_all([existing, incoming.join(matches, ["run_id", "entry"], "left")])
        .groupBy("run_id", coalesce("person", "entry").alias("entry"))
        .agg(
            min_by("facts", "entry").alias("facts"),
            *(F.min(c).alias(c) for c in ("shared_name", *_RECORD_COLUMNS)),
        )
    )


def _with_blocking_keys(entries: DataFrame, alias: str) -> DataFrame:
    """Explode join side ``a`` or ``b`` by blocking key. Namesakes pair with all of the other side in their run.

    Other entries are blocked on name tokens, clubs, and goals with assists, so that each can match its
    own record before a namesake does. Zero goals and assists is too common to be a useful key.
    """
    attributes = col("facts")
    goals_assists_key = when(
        (attributes["goals"] > 0) | (attributes["assists"] > 0),
        concat_ws("+", attributes["goals"], attributes["assists"]),
    )
    # Each side has a wildcard block for its namesakes and all of the other side. Normalized names never contain "*".
    wildcard_keys = (
        when(isnotnull("shared_name") | lit(side != alias), f"*{side}") for side in "ab"
    )
    name_and_club_keys = tokenize_name(coalesce(attributes["name"], lit(""))), coalesce(
        attributes["clubs"], array()
    )
    blocking_keys = array_distinct(
        array_compact(
            concat(*name_and_club_keys, array(goals_assists_key, *wildcard_keys))
        )
    )
    return entries.select(
        "run_id", "entry", "facts", explode(blocking_keys).alias("block")
    ).alias(alias)


def _is_unused_teammate(a: Column, b: Column) -> Column:
    """Return whether only one of the two has played and their names share no token and differ in most characters.

    Club and position alone would match any unused player to a teammate with few minutes.
    """
    has_similar_name = arrays_overlap(
        tokenize_name(a["name"]), tokenize_name(b["name"])
    ) | (normalized_edit_distance(a["name"], b["name"]) <= 0.5)
    return ((a["minutes"] > 0) != (b["minutes"] > 0)).eqNullSafe(
        True
    ) & ~has_similar_name.eqNullSafe(True)


def _cost(a: Column, b: Column) -> Column:
    """Compute the matching cost of two attribute structs. Lower means more similar."""

    def is_same_club(club_a: Column, club_b: Column) -> Column:
        """Return whether one name contains all tokens of the other, e.g. "corby fc" and "corby"."""
        return size(
            array_union(tokenize_name(club_a), tokenize_name(club_b))
        ) == greatest(size(tokenize_name(club_a)), size(tokenize_name(club_b)))

    shares_club = exists(
        a["clubs"],
        lambda club_a: exists(b["clubs"], lambda club_b: is_same_club(club_a, club_b)),
    )
    return _sum_cost_terms(
        [
            2 * normalized_edit_distance(a["name"], b["name"]),
            (~shares_club).cast("double"),
            *_cheap_cost_terms(a, b),
        ]
    )


def _cheap_cost_terms(a: Column, b: Column) -> list[Column]:
    """Return the cost terms that are cheap to compute: position and season totals."""

    def log_distance(stat: str, scale: float, rel_tol: float = 0.0) -> Column:
        value_a = a[stat].cast("double")
        value_b = b[stat].cast("double")
        return log1p(
            F.abs(value_a - value_b)
            / (scale + rel_tol * least(F.abs(value_a), F.abs(value_b)))
        )

    return [
        (a["position"] != b["position"]).cast("double"),
        log_distance("minutes", 90),
        log_distance("goals", 0.5, rel_tol=0.25),
        log_distance("assists", 0.5, rel_tol=0.25),
    ]


def _sum_cost_terms(terms: list[Column]) -> Column:
    """Sum the cost terms, counting each null as 0.5 (half a mismatch)."""
    return sum(coalesce(term, lit(0.5)) for term in terms)
