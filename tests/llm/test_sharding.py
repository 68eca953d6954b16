import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm import plain
from touchline.llm.jobs import shard_documents
from touchline.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_move,
    compute_shard_id,
    write_shards,
)

KEYS = np.random.default_rng(0).integers(-(2**63), 2**63, 30_000)


def reference_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    sizes = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in sizes for slot in range(sizes[shard])
    }


@pytest.mark.parametrize("n_shards", [1, 2, 24, 1000, 2**31 - 1])
def test_vectorized_jump_hash_matches_scalar_reference(n_shards):
    assert jump_hash(KEYS[:500], n_shards).tolist() == [
        reference_jump_hash(key, n_shards) for key in KEYS[:500].tolist()
    ]


def test_shards_are_balanced_and_adding_a_shard_moves_minimal_keys():
    before = jump_hash(KEYS, 24)
    after = jump_hash(KEYS, 25)
    assert np.bincount(before) == pytest.approx(np.full(24, len(KEYS) / 24), rel=0.12)
    assert set(after[before != after]) == {24}
    assert (before != after).mean() == pytest.approx(1 / 25, rel=0.12)


def test_shard_documents_returns_metadata_for_every_document(
    spark, corpus_dir, corpus_texts
):
    rows = shard_documents(spark, corpus_dir).collect()
    encoded = {doc_id: (text or "").encode() for doc_id, text in corpus_texts.items()}
    assert sorted(row[:4] for row in rows) == sorted(
        (n, len(b) + 8, zlib.crc32(b), "key") for n, b in encoded.items()
    )
    assert_contiguous_slots(rows)
    assert {row.shard for row in rows} == set(range(24))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {24}


def test_assign_shards_handles_null_keys_duplicates_and_column_collisions(spark):
    rows = [
        *enumerate(plain.EDGE_CASE_TEXTS),
        (None, "x"),
        (None, None),
        (3, "again"),
        (3, "again"),
    ]
    df = plain.documents(spark, rows).withColumns(
        {"SHARD": lit("old"), "slot": lit(-1), "_part": lit("mine")}
    )
    first, second = (
        assign_shards(input_df, "doc_id", 3, ["text"]).collect()
        for input_df in (df, df.repartition(5))
    )
    assert Counter(first) == Counter(second)
    assert Counter((row.doc_id, row.text, row._part) for row in first) == Counter(
        (*row, "mine") for row in rows
    )
    assert len({row.shard for row in first if row.doc_id is None}) == 1
    assert_contiguous_slots(first)
    assert assign_shards(df.limit(0), "doc_id", 3).isEmpty()


def test_find_rows_to_move_is_consistent_with_written_shards(spark, tmp_path):
    write_shards(assign_shards(spark.range(300), "id", 4), str(tmp_path / "shards"))
    shard_by_id = {
        row.id: row.shard
        for row in spark.read.parquet(str(tmp_path / "shards")).collect()
    }
    moves = find_rows_to_move(
        spark.range(300).select(col("id").cast("int")), "id", 4, 6
    ).collect()
    assert len(shard_by_id) == 300 and 70 < len(moves) < 130
    assert all(
        row.shard == shard_by_id[row.id] and row.new_shard in (4, 5) for row in moves
    )


def test_compute_shard_id_rejects_zero_shards():
    with pytest.raises(ValueError, match="at least one"):
        compute_shard_id("id", 0)
