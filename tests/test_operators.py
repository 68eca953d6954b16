"""Tests for row selection, lookup, sequence and salting operators against standard Spark windows and joins."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lag, lit, struct

from touchline.operators import joins, rows, sequences, skew
from touchline.operators.joins import prepare_join_side, lookup, sparse_join
from touchline.operators.json_tables import json_array_table, json_records_table


def same(actual_df, expected_df):
    return sorted(actual_df.collect(), key=repr) == sorted(
        expected_df.select(*actual_df.columns).collect(), key=repr
    )


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with one hot key, low-frequency keys, a null key and some null values."""
    rng = random.Random(1)
    keys = ["hot"] * 300 + [None] * 9 + [str(rng.randrange(40)) for _ in range(200)]
    positions = rng.sample(range(2000), len(keys))
    return spark.createDataFrame(
        [
            (k, pos, rng.choice([None, *range(-3, 6)]))
            for k, pos in zip(keys, positions)
        ],
        "key string, at int, value int",
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_keep_first_respects_order_within_each_scope(spark, partitions):
    names = [(1, "A"), (1, "B"), (1, "A"), (1, None), (1, None), (2, "A")]
    df = spark.createDataFrame(
        [(pos, *row) for pos, row in enumerate(names)], "at int, run int, name string"
    ).repartition(partitions)
    assert sorted(
        row.at for row in rows.keep_first(df, ["name"], ["at"], ["run"]).collect()
    ) == [0, 1, 3, 5]
    assert [
        row.occurrence
        for row in sorted(
            rows.with_occurrence_index(df, ["name"], ["at"], ["run"]).collect()
        )
    ] == [0, 0, 1, 0, 1, 0]
    assert [
        row.row_no
        for row in sorted(
            rows.renumber_rows(df.filter("at <> 1"), ["at"], ["run"]).collect()
        )
    ] == [0, 1, 2, 3, 0]


def test_keep_first_preserves_input_columns(spark):
    df = spark.createDataFrame(
        [("A", 7, 8), ("A", 9, 1)], "name string, Rank int, _rank int"
    )
    assert [
        row.asDict() for row in rows.keep_first(df, ["name"], ["Rank"]).collect()
    ] == [df.first().asDict()]


def test_greedy_match_falls_back_to_next_best_candidate(spark):
    rng = random.Random(2)
    pairs = [
        (rng.randrange(9), left, right)
        for left in range(12)
        for right in rng.sample(range(12), 5)
    ]
    expected = []
    for pair in sorted(pairs):
        if all(pair[1] != matched[1] and pair[2] != matched[2] for matched in expected):
            expected.append(pair)
    df = spark.createDataFrame(pairs + pairs[:20], "cost int, a int, b int")
    assert sorted(rows.greedy_match_pairs(df, "a", "b", "cost").collect()) == expected


def test_evaluate_until_accepted_skips_later_batches_for_resolved_keys(spark):
    first_valid_by_key = {"sound": 0, "second": 1, "late": 20, "never": 99}
    evaluated = []

    def evaluate(batch_df):
        evaluated.extend(batch_df.select("key", "at").collect())
        return batch_df.filter("at >= first_sound").withColumn(
            "part", explode(lit([1, 2]))
        )

    candidates = [
        (key, pos, first_valid)
        for key, first_valid in first_valid_by_key.items()
        for pos in range(40)
    ]
    df = spark.createDataFrame(candidates, "key string, at int, first_sound int")
    accepted = (
        rows.evaluate_until_accepted(df, ["key"], ["at"], evaluate)
        .select("key", "at", "part")
        .collect()
    )
    assert sorted(accepted) == [
        (key, first_valid_by_key[key], part)
        for key in ("late", "second", "sound")
        for part in (1, 2)
    ]
    assert sorted(evaluated) == sorted(
        (key, pos) for key, pos, first_valid in candidates if pos < 2 or first_valid > 1
    )


def test_join_side_is_broadcast_only_when_small(spark):
    assert prepare_join_side(spark.range(10), 8)[1:] == (10, True)
    assert prepare_join_side(spark.range(10), 1 << 22)[1:] == (10, False)


@pytest.mark.parametrize("how", ["inner", "left", "anti"])
@pytest.mark.parametrize(
    ("row_bytes", "max_blocks"), [(8, 100), (1 << 22, 100), (1 << 22, 1)]
)
def test_sparse_join_matches_standard_join_even_with_saturated_filter(
    spark, monkeypatch, how, row_bytes, max_blocks
):
    monkeypatch.setattr(joins, "MAX_FILTER_BLOCKS", max_blocks)
    key_expr = "int(CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id - 500 END) AS key"
    df = spark.range(3000).selectExpr(
        "id AS `a.b`", key_expr, "1 AS _has_partner", "2 AS _filter_0"
    )
    right_df = spark.range(-700, 3000, 7).selectExpr(
        "nullif(id, 0) AS key", "array(id) AS value"
    )
    joined = sparse_join(df, prepare_join_side(right_df, row_bytes), "key", how)
    expected = df.join(right_df, "key", how)
    assert joined.dtypes == expected.dtypes
    assert sorted(joined.collect(), key=repr) == sorted(expected.collect(), key=repr)


@pytest.mark.parametrize("how", ["inner", "left", "anti"])
def test_sparse_join_shuffles_few_unmatched_rows(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(200_000).selectExpr("id", "string(id) AS body")
    joined = sparse_join(
        df, prepare_join_side(session.range(0, 200_000, 100), 1 << 22), "id", how
    )
    assert (
        joined.toArrow().num_rows
        == {"inner": 2000, "left": 200_000, "anti": 198_000}[how]
    )

    def count_shuffled_rows(node):
        rows_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return rows_written + sum(
            count_shuffled_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    assert (
        4000 <= count_shuffled_rows(joined._jdf.queryExecution().executedPlan()) < 8000
    )


def test_json_documents_explode_into_record_or_field_rows(spark):
    bodies = spark.createDataFrame(
        zip(['{"list": [{"a": 1}, {}]}', '[{"a": 1}, {"b": "x"}]', "[{"]), "body string"
    )
    assert json_array_table(bodies, "body", "list", "struct<a: int>").collect() == [
        (0, (1,)),
        (1, (None,)),
    ]
    fields = json_records_table(bodies, "body").collect()
    assert fields == [(0, "a", "1"), (0, "b", None), (1, "a", None), (1, "b", "x")]


def test_lookup_respects_scope_and_returns_null_when_unmatched(spark):
    players = spark.createDataFrame(
        [(1, 7), (1, 8), (1, None), (2, 7)], "run int, team int"
    )
    teams = spark.createDataFrame(
        [(1, 7, "A"), (1, None, "B"), (1, None, "C")], "run int, id int, name string"
    )
    result_df = lookup(players, teams, "team", "id", "name", "team_name", ["run"])
    assert set(result_df.collect()) == {
        (1, 7, "A"),
        (1, 8, None),
        (1, None, None),
        (2, 7, None),
    }


def test_lookup_raises_on_duplicate_key(spark):
    teams = spark.createDataFrame([(7, "A"), (7, "B")], "id bigint, name string")
    with pytest.raises(PySparkException, match="not unique: 7"):
        lookup(spark.range(9), teams, "id", "id", "name", "team_name").collect()


@pytest.mark.parametrize("block_size", [1, 15, 5000])
def test_blockwise_sequences_match_window_functions(skewed, block_size):
    block = floor(col("at") / block_size)
    value = col("value")
    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy("at")
    lagged_df = sequences.with_previous(skewed, ["key"], ["at"], block, ["value"])
    assert same(
        lagged_df,
        skewed.withColumn("previous", lag(struct("value")).over(ordered_window)),
    )
    for blockwise_aggregate, aggregate in (
        (sequences.running_sum, F.sum),
        (sequences.running_max, F.max),
    ):
        expected = skewed.withColumns(
            {
                "running": aggregate(value).over(ordered_window),
                "total": aggregate(value).over(key_window),
            }
        )
        assert same(
            blockwise_aggregate(skewed, ["key"], ["at"], block, value), expected
        )


def test_cumulative_counts_cover_full_double_range(spark):
    values = [
        float("-inf"),
        -1e300,
        -1.0,
        -1e-9,
        0.0,
        1e-9,
        2e-9,
        5.0,
        1e300,
        float("inf"),
    ]
    df = spark.createDataFrame(
        [("k", value) for value in [*values, *values, None]], "key string, value double"
    )
    counts = {
        row.value: row[2:]
        for row in sequences.cumulative_counts(df, ["key"], "value").collect()
    }
    assert counts == {
        None: (1, None, 20),
        **{value: (2, 2 * rank, 20) for rank, value in enumerate(values, 1)},
    }


@pytest.mark.parametrize("aggregate", [F.min, F.sum])
def test_salted_group_total_matches_window_aggregate(skewed, aggregate):
    salted = skew.with_group_total(skewed, ["key"], ["at"], aggregate, col("value"))
    assert same(
        salted,
        skewed.withColumn(
            "group_total", aggregate("value").over(Window.partitionBy("key"))
        ),
    )


def test_salted_join_matches_standard_join(skewed):
    key_counts = skewed.groupBy("key").count().filter("count > 5")
    assert same(
        skew.salted_join(skewed, key_counts, ["key"], ["at"], "left"),
        skewed.join(key_counts, "key", "left"),
    )


def test_tiled_join_produces_each_pair_exactly_once(spark):
    left, right = skew.assign_join_tiles(
        spark.range(30), spark.range(20), ["id"], lit(3), lit(2)
    )
    pairs = left.join(right.withColumnRenamed("id", "other"), "tile").collect()
    assert sorted(pair[1:] for pair in pairs) == [
        (a, b) for a in range(30) for b in range(20)
    ]
    assert len({tuple(pair.tile) for pair in pairs}) == 6
