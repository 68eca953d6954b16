import struct
import zlib
from collections import Counter
from functools import cache

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm import plain
from touchline.llm.jobs import PACKING_TOKENIZER, pack_documents, build_packing_plan
from touchline.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    tokenize_and_chunk,
    pack_sequences,
    reduce_by_dominance,
)
from touchline.llm.word_encoder import get_tokenizer_path


def compute_min_sequence_count(lengths, capacity):
    @cache
    def solve(remaining):
        """Return the minimum (sequence count, last sequence length) over all packing orders of ``remaining``."""
        subproblems = (
            (*solve(remaining[:i] + remaining[i + 1 :]), remaining[i])
            for i in range(len(remaining))
        )
        candidates = (
            (n, used + length) if used + length <= capacity else (n + 1, length)
            for n, used, length in subproblems
        )
        return min(candidates, default=(0, capacity))

    return solve(tuple(sorted(lengths)))[0]


def build_expected_chunks(rows):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(PACKING_TOKENIZER)))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(ids), 4096)):
            chunk = ids[start : start + 4096]
            yield doc_id, chunk_index, start, len(chunk), zlib.crc32(
                struct.pack(f"<{len(chunk)}I", *chunk)
            )


def validate_and_get_sequence_lengths(rows):
    """Assert that the chunks in each sequence are contiguous and return the sequence lengths."""
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    return list(sequence_lengths.values())


@settings(max_examples=600, deadline=None)
@given(
    st.lists(st.integers(1, 30), max_size=10)
    | st.lists(st.integers(6, 16), max_size=10)
)
def test_reduction_preserves_optimality(lengths):
    fixed, remaining = reduce_by_dominance(lengths, 30)
    assert sorted(sum(fixed, remaining)) == sorted(lengths)
    assert all(sum(sequence) <= 30 for sequence in fixed)
    assert len(fixed) + compute_min_sequence_count(
        remaining, 30
    ) == compute_min_sequence_count(lengths, 30)


def test_reduction_fixes_singles_pairs_and_triples():
    fixed, remaining = reduce_by_dominance(
        [99, 94, 79, 64, 50, 46, 43, 37, 32, 19, 18, 7, 6, 3], 100
    )
    assert fixed[:2] == [[99], [94, 6]] and 79 in remaining
    assert reduce_by_dominance([50, 30, 20, 19, 18], 100)[0][0] == [50, 30, 20]


def test_best_fit_prefers_the_fullest_sequence():
    assert best_fit_decreasing([1, 4, 5, 7], 10) == [[7], [5, 4, 1]]


def test_job_packs_expected_tokens_with_high_utilization(
    spark, corpus_dir, corpus_texts
):
    rows = pack_documents(spark, corpus_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(
        build_expected_chunks(corpus_texts.items())
    )
    lengths = validate_and_get_sequence_lengths(rows)
    assert max(lengths) <= 4096
    assert len(lengths) <= 1.01 * sum(lengths) / 4096 + 1


def test_packing_handles_edge_case_texts_exact_fits_and_duplicate_rows(spark):
    rows = [
        *enumerate([*plain.EDGE_CASE_TEXTS, "a " * 4095, "a " * 4096]),
        (None, "no id"),
        (4, "a"),
        (4, "other"),
    ]
    packed = build_packing_plan(plain.documents(spark, rows)).collect()
    assert Counter(row[:5] for row in packed) == Counter(build_expected_chunks(rows))
    assert max(validate_and_get_sequence_lengths(packed)) == 4096
    assert build_packing_plan(plain.documents(spark, [])).isEmpty()


def test_packing_is_independent_of_partitioning_and_keeps_unpackable_rows(spark):
    chunks = spark.range(600).selectExpr(
        "id AS doc_id",
        "0 AS piece",
        "nullif(id * 37 % 103, 5) AS length",
        "'mine' AS _rank",
        "'old' AS offset",
    )
    first, second = (
        sorted(pack_sequences(df, 100, group_size=100).collect())
        for df in (chunks, chunks.repartition(3))
    )
    assert (
        first == second
        and len(first) == 600
        and {row._rank for row in first} == {"mine"}
    )
    assert {row.length for row in first if row.sequence_id is None} == {
        None,
        0,
        101,
        102,
    }
    lengths = validate_and_get_sequence_lengths(
        [row for row in first if row.sequence_id is not None]
    )
    assert max(lengths) <= 100 and len(lengths) < 1.05 * sum(lengths) / 100


def test_assembled_sequences_contain_each_chunk_at_its_offset(spark):
    docs = plain.documents(
        spark,
        ["one two three four five six seven eight nine", "ten", None, "eleven twelve"],
    )
    conflicting_df = docs.withColumns(
        {"ids": lit("old"), "piece": lit("old"), "length": lit("old")}
    )
    packed = pack_sequences(
        tokenize_and_chunk(
            conflicting_df, get_tokenizer_path(PACKING_TOKENIZER), 8, end_id=1
        ),
        8,
    )
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    assert [len(row.ids) for row in sequences.values()] == [32, 32]
    for row in packed.collect():
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset : 4 * (row.offset + row.length)] == row.ids
        assert (row.doc_id, row.offset) in zip(sequence.documents, sequence.offsets)
