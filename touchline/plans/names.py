"""Entity resolution jobs that reconcile player and club names across the three sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    first,
    levenshtein,
    lit,
    min_by,
    nullif,
    size,
    struct,
    when,
)

from touchline.functions.names import fold, ngrams, tokenize_name
from touchline.operators.graphs import connected_components
from touchline.operators.name_matching import METHODS
from touchline.operators.rows import top_n_per_key
from touchline.operators.set_similarity import find_similar_pairs
from touchline.operators.skew import with_group_total
from touchline.session import checkpoint
from touchline.sinks.tables import Store, as_store
from touchline.sources.archive import SEASON_KEYS, read_deliveries
from touchline.tables.aliases import (
    ALIAS_SCOPE,
    OVERRIDE_KEY,
    alias_table,
    player_rows,
    read_overrides,
)
from touchline.tables.fantasy import explode_fantasy_rows, read_fantasy_sheets
from touchline.tables.layouts import (
    FANTASY_PLAYERS,
    PLAYER_LAYOUTS,
    PLAYER_STANDARD,
    SEASON_PLAYERS,
)
from touchline.tables.pages import PLAYER_CLUB_STINTS
from touchline.tables.profiles import PAGE_TOTALS, build_profiles
from touchline.tables.publishing import publish_tables, stage_packed_rows
from touchline.tables.runs import aligned_rows
from touchline.tables.season import read_season_sheets, explode_season_sheets
from touchline.tables.sheets import matches_layouts, field, unpack_table


def _read_distinct_names(
    spark: SparkSession, data_dir: str, *extra_columns: Column
) -> DataFrame:
    """Return the distinct non-null player names per run and source, backed by a checkpoint."""
    rows = player_rows(
        read_deliveries(spark, data_dir), *(layout.only() for layout in PLAYER_LAYOUTS)
    )
    return checkpoint(
        rows.select(*ALIAS_SCOPE, "name", *extra_columns).distinct()
    ).filter("name IS NOT NULL")


def fold_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's player names with their normalized form and the number of runs they appear in."""
    return (
        player_rows(read_deliveries(spark, data_dir), PLAYER_STANDARD.only())
        .filter("name IS NOT NULL")
        .groupBy("source", "name")
        .agg(count_distinct("run_id").alias("n_runs"))
        .select("source", "name", fold(col("name")).alias("folded"), "n_runs")
    )


def match_names(
    spark: SparkSession, data_dir: str, target: Store | str | None = None
) -> DataFrame:
    """Write ``aliases``, mapping each run's page and season-feed names to fantasy names, with the match method."""
    aliases = alias_table(
        _read_distinct_names(spark, data_dir), read_overrides(spark, data_dir)
    )
    return as_store(spark, target).overwrite(aliases, "aliases")


def align_player_names(
    spark: SparkSession, data_dir: str, target: Store | str | None = None
) -> DataFrame:
    """Write the season table and the eleven player tables with fantasy names as a common join key.

    Returns each row's raw and aligned name, and whether it was kept, renamed or withheld.
    """
    layouts = (SEASON_PLAYERS, *PLAYER_LAYOUTS)
    rows = aligned_rows(
        read_deliveries(spark, data_dir), read_overrides(spark, data_dir)
    )
    staged_rows = stage_packed_rows(rows.filter(matches_layouts(*layouts)))
    publish_tables(staged_rows, layouts, as_store(spark, target))
    return staged_rows.selectExpr(
        "run_id", "table_name", "raw_name", "name AS aligned_name", "status"
    )


def name_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's match rate against the fantasy names, per league and overall (null league)."""
    aliases = alias_table(
        _read_distinct_names(spark, data_dir), read_overrides(spark, data_dir)
    )
    unmatched_name = expr("IF(canonical_name IS NULL, raw_name, NULL) AS open_name")
    return (
        aliases.groupBy("league", "source", "method", unmatched_name)
        .count()
        .groupingSets([["league", "source"], ["source"]], "league", "source")
        .agg(
            F.sum("count").alias("n_names"),
            *(
                expr(f"sum(IF(method = '{method}', count, 0)) AS n_{method}")
                for method in METHODS
            ),
            expr("sum(IF(open_name IS NULL, count, 0)) / sum(count) AS matched_share"),
            count_distinct("open_name").alias("n_open_spellings"),
        )
    )


def unmatched_name_suggestions(
    spark: SparkSession, data_dir: str, top: int = 3
) -> DataFrame:
    """Suggest the most likely fantasy names for each unmatched name, to help maintain the alias overrides.

    Candidates are the unmatched fantasy names from the same run, ranked by shared word count and
    then by edit distance. Pairs repeat across a league's runs, so they are deduplicated before scoring.
    """
    names = _read_distinct_names(spark, data_dir)
    aliases = checkpoint(alias_table(names, read_overrides(spark, data_dir)))
    candidates = (
        names.filter("source = 'fantasy'")
        .selectExpr(
            "run_id",
            "explode(array('pages', 'season')) AS source",
            "name AS canonical_name",
        )
        .join(aliases, ["run_id", "source", "canonical_name"], "anti")
        .withColumnRenamed("canonical_name", "candidate_name")
        .withColumn("other", fold(col("candidate_name")))
    )
    unmatched = aliases.filter("canonical_name IS NULL").withColumn(
        "own", fold(col("raw_name"))
    )
    pairs = unmatched.join(candidates, ["run_id", "source"]).select(
        *OVERRIDE_KEY, "candidate_name", "own", "other"
    )
    shared_words = size(
        array_intersect(tokenize_name(col("own")), tokenize_name(col("other")))
    )
    scored_pairs = pairs.distinct().withColumns(
        {"shared_words": shared_words, "distance": levenshtein("own", "other")}
    )
    suggestions = top_n_per_key(
        scored_pairs,
        OVERRIDE_KEY,
        [desc("shared_words"), "distance", "candidate_name"],
        top,
    )
    return suggestions.select(
        *OVERRIDE_KEY, "rank", "candidate_name", "shared_words", "distance"
    )


def club_name_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each page or season-feed club name to the fantasy club with which it shares the most players."""
    squad_layout = PLAYER_CLUB_STINTS.only("Squad")
    rows = checkpoint(
        player_rows(read_deliveries(spark, data_dir), PAGE_TOTALS, squad_layout).drop(
            "extras"
        )
    )
    unambiguous_squads = (
        unpack_table(rows, squad_layout, keep=["run_id"])
        .groupBy("run_id", col("Player").alias("page_name"))
        .agg(when(count("*") == 1, first("Squad")).alias("pages"))
    )
    votes = (
        build_profiles(rows, read_overrides(spark, data_dir))
        .filter("team_name IS NOT NULL")
        .join(unambiguous_squads, ["run_id", "page_name"], "left")
        .selectExpr(
            *SEASON_KEYS,
            "team_name",
            "stack(2, 'pages', pages, 'season', IF(contains(feed_team, ','), NULL, feed_team)) AS (source, other_name)",
        )
        .filter("other_name IS NOT NULL")
    )
    return (
        votes.groupBy(*SEASON_KEYS, "source", "other_name", "team_name")
        .count()
        .groupBy(*SEASON_KEYS, "source", "other_name")
        .agg(
            min_by("team_name", struct(-col("count"), "team_name")).alias("team_name"),
            F.max("count").alias("votes"),
            F.sum("count").alias("total_votes"),
        )
    )


def player_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster (league, name) pairs into player identities across sources, seasons and leagues.

    Names are linked by a name match, a shared fantasy photo or a shared season-feed id. Each connected
    component is identified by its minimum (league, name). Different players with the same name in a
    league share a node and are therefore merged.
    """
    person_key = nullif(
        coalesce(field(FANTASY_PLAYERS, "photo"), field(SEASON_PLAYERS, "id")), lit("")
    )
    names = _read_distinct_names(spark, data_dir, person_key.alias("person_key"))
    source_nodes = names.select(
        "source", "person_key", struct("league", "name").alias("node")
    ).distinct()
    nodes = source_nodes.select("node").distinct()

    alias_edges = (
        alias_table(names, read_overrides(spark, data_dir))
        .filter("raw_name <> canonical_name")
        .selectExpr(
            "struct(league, raw_name AS name) AS src",
            "struct(league, canonical_name AS name) AS dst",
        )
        .distinct()
        .join(nodes, col("dst") == col("node"), "semi")
    )
    # Link each node to the minimum node with the same key, connecting them without generating every pair.
    keyed_nodes = source_nodes.filter("person_key IS NOT NULL")
    with_min_node = with_group_total(
        keyed_nodes, ["source", "person_key"], ["node"], F.min, col("node")
    )
    components = connected_components(
        alias_edges.union(with_min_node.selectExpr("node AS src", "group_total AS dst"))
    )

    members = nodes.join(components, "node", "left").selectExpr(
        "node", "coalesce(root, node) AS root"
    )
    return with_group_total(members, ["root"], ["node"], F.sum, lit(1)).selectExpr(
        "node.*",
        "root.league AS identity_league",
        "root.name AS identity_name",
        "group_total AS n_spellings",
    )


def similar_names(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Find pairs of normalized feed names, from any league and season, whose trigram similarity meets ``threshold``."""
    fantasy_names = explode_fantasy_rows(read_fantasy_sheets(spark, data_dir)).select(
        col("player").alias("name")
    )
    season_names = explode_season_sheets(read_season_sheets(spark, data_dir)).select(
        col("player_name").alias("name")
    )
    normalized_names = (
        fantasy_names.union(season_names)
        .distinct()
        .select(fold(col("name")).alias("item"))
        .distinct()
    )
    pairs = find_similar_pairs(
        checkpoint(normalized_names.withColumn("tokens", ngrams(col("item"), 3))),
        threshold,
    )
    return pairs.toDF("name_a", "name_b", "similarity")
