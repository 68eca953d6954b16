"""Graph, similarity, nearest-neighbour and knapsack tests against brute force, sized to exercise every split path."""

import itertools
import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from tests.support import plain_jobs
from tests.support.plain_archive import group_by
from touchline.functions.knapsack import solve_knapsack
from touchline.operators.graphs import connected_components, page_rank
from touchline.operators.neighbours import nearest_neighbours
from touchline.operators.set_similarity import find_similar_pairs
from touchline.plans.fantasy import BUDGET_TENTHS, POSITION_QUOTAS


def test_connected_components_handles_long_chain_hub_and_cycle(spark):
    chain = random.Random(0).sample(range(200), 200)
    hub = [(500, spoke) for spoke in range(300, 700)]
    edges = [
        *itertools.pairwise(chain),
        *hub,
        *hub,
        (900, 901),
        (901, 902),
        (902, 900),
        (950, 950),
    ]
    roots = dict(
        connected_components(spark.createDataFrame(edges, "src int, dst int")).collect()
    )
    assert roots == {
        **dict.fromkeys(range(1, 200), 0),
        **dict.fromkeys(range(301, 700), 300),
        901: 900,
        902: 900,
    }


def test_page_rank_handles_duplicate_edges_dangling_nodes_and_sharded_hub(spark):
    rng = random.Random(0)
    edges = [
        (rng.choice([0, rng.randrange(12)]), rng.randrange(20)) for _ in range(80)
    ] + [(30, 1)]
    ranked = page_rank(
        spark.createDataFrame(edges, "src int, dst int"), 7, 0.85, edges_per_shard=4
    ).collect()
    assert {row.node: row.score for row in ranked} == pytest.approx(
        plain_jobs.compute_pagerank(edges, 7), rel=1e-12
    )


@pytest.mark.parametrize(("threshold", "crowded"), [(0.7, 2), (0.5, 8)])
def test_similar_pairs_stay_exact_when_buckets_are_split_and_tiled(
    spark, threshold, crowded
):
    rng = random.Random(2)
    token_sets = [
        set(rng.sample("abcdefghijklmn", rng.randint(0, 10))) for _ in range(300)
    ]
    token_sets += [{*"uvwxyz", str(number)} for number in range(25)] + [{"a"}] * 5
    items_df = spark.createDataFrame(
        [(i, sorted(tokens)) for i, tokens in enumerate(token_sets)],
        "item int, tokens array<string>",
    )
    pairs = (
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in itertools.combinations(enumerate(token_sets), 2)
        if x
    )
    assert sorted(
        find_similar_pairs(items_df, threshold, crowded, tile_rows=6).collect()
    ) == [p for p in pairs if p[2] >= threshold]


@pytest.mark.parametrize("n_points", [3, 600])
def test_nearest_neighbours_are_exact_with_skewed_vectors_and_labels(spark, n_points):
    rng = random.Random(3)
    points = [
        (
            i,
            "hot" if i % 3 == 0 else str(rng.randrange(150)),
            [0.0] * 4 if rng.random() < 0.33 else [rng.gauss(0, 1) for _ in range(4)],
        )
        for i in range(n_points)
    ]
    df = spark.createDataFrame(points, "id bigint, label string, vector array<double>")
    neighbours_by_id = group_by(nearest_neighbours(df, 5, cell_rows=24).collect(), "id")
    for point_id, label, vector in points:
        nearest = sorted(neighbours_by_id[(point_id,)], key=lambda row: row.rank)
        expected = sorted(
            math.dist(vector, other)
            for _, other_label, other in points
            if other_label != label
        )[:5]
        assert [row.distance for row in nearest] == pytest.approx(expected)
        assert [
            math.dist(vector, points[row.other_id][2]) for row in nearest
        ] == pytest.approx(expected)
        assert len(
            {row.other_id for row in nearest if points[row.other_id][1] != label}
        ) == len(expected)


def test_solve_knapsack_matches_brute_force(spark):
    rng = random.Random(4)
    quotas = {"a": 1, "b": 2}
    budget = 12
    points = [
        "0.1",
        "0.2",
        "0.3",
        "-1",
        "2",
        "9000.000000000000000001",
        "0.3000000000000000000001",
        "1e40",
    ]
    item_lists = [
        [
            (rng.choice("abbc"), rng.choice(points), rng.randint(1, 12))
            for _ in range(rng.randint(0, 11))
        ]
        for _ in range(300)
    ]
    df = spark.createDataFrame(
        zip(item_lists), "items array<struct<group: string, points: string, cost: int>>"
    )

    def score_team(team):
        return sum(Fraction(item.points) for item in team), -sum(
            item.cost for item in team
        )

    for items, selection in df.withColumn(
        "chosen", solve_knapsack(col("items"), quotas, budget)
    ).collect():
        feasible_teams = [
            t
            for t in itertools.combinations(items, 3)
            if Counter(i.group for i in t) == quotas and -score_team(t)[1] <= budget
        ]
        assert (selection is None) == (not feasible_teams)
        if feasible_teams:
            team = tuple(items[index] for index in sorted(set(selection.indexes)))
            assert team in feasible_teams and score_team(team) == max(
                map(score_team, feasible_teams)
            )
            assert selection.points == float(score_team(team)[0])


def compute_max_points_by_cost(players):
    """Return the best ``(points, -cost)`` of a squad, or None, by tracking the maximum points per total cost."""
    points_by_cost = {0: 0}
    for position, quota in POSITION_QUOTAS.items():
        dp = [points_by_cost] + [{} for _ in range(quota)]
        for player in (p for p in players if p["position"] == position):
            for n_selected in range(quota, 0, -1):
                for cost, points in dp[n_selected - 1].items():
                    if (new_cost := cost + player["tenths"]) <= BUDGET_TENTHS:
                        new_points = points + player["hundredths"]
                        dp[n_selected][new_cost] = max(
                            new_points, dp[n_selected].get(new_cost, new_points)
                        )
        points_by_cost = dp[quota]
    return max(
        ((points, -cost) for cost, points in points_by_cost.items()), default=None
    )
