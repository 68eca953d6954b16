from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm import plain
from tests.llm.test_packing import build_expected_chunks
from tests.llm.test_toxicity import LABELS, TEXTS

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "score": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
CONFLICTING_COLUMN_NAMES = [
    "Score",
    "_score",
    "kept",
    "id",
    "count",
    "toxic",
    "blob",
    "secrets",
    "_before",
    "length",
    "a.b",
]


def build_document_rows(rows):
    return [
        (doc_id, text, "mine", None if text is None else len(text))
        for doc_id, text in rows
    ]


def write_corpus(output_dir, rows, labels):
    for name, schema, values in [
        ("documents", DOCUMENTS_SCHEMA, build_document_rows(rows)),
        ("labels", LABELS_SCHEMA, labels),
    ]:
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in values], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, tmp_path, monkeypatch
):
    original = plain.generate_words(1000, 300)
    near_duplicate = plain.apply_random_edits(original, 0, 2)
    # The password is a dummy test value.
    extra_texts = [
        " ".join(original),
        " ".join(near_duplicate),
        TEXTS[1],
        None,
        "",
        "password=made-up-password",
    ]
    texts = dict(enumerate(TEXTS + extra_texts))
    data_dir = write_corpus(tmp_path, [*texts.items(), (2, texts[2])], LABELS)
    monkeypatch.setattr(corpus_pipeline, "new_folder", lambda *_: f"{data_dir}/stages")
    packed = corpus_pipeline.run(spark, data_dir).collect()

    non_toxic = [
        (doc_id, text) for doc_id, text in texts.items() if doc_id % 5 or doc_id >= 400
    ]
    deduplicated = [
        (doc_id, text) for doc_id, text in non_toxic if doc_id not in (401, 402)
    ]
    redacted = [*deduplicated[:-1], (405, "password=[REDACTED]")]
    for (name, _), rows in zip(
        corpus_pipeline.PIPELINE_STAGES,
        [[*non_toxic, (2, texts[2])], deduplicated, redacted],
    ):
        stage_df = spark.read.parquet(f"{data_dir}/stages/{name}")
        assert stage_df.columns == DOCUMENTS_SCHEMA.names
        assert sorted(map(tuple, stage_df.collect())) == sorted(
            build_document_rows(rows)
        )
    assert sorted(row[:5] for row in packed) == list(build_expected_chunks(redacted))


@pytest.mark.parametrize("name", dict(corpus_pipeline.PIPELINE_STAGES))
def test_stage_handles_edge_case_texts_null_ids_duplicates_and_column_conflicts(
    spark, tmp_path, name
):
    distinct_rows = [*enumerate(plain.EDGE_CASE_TEXTS), (None, "no id"), (None, None)]
    rows = [*distinct_rows, distinct_rows[4]]
    extra_cols = [
        lit(None if i % 2 else "mine").cast("string").alias(col_name)
        for i, col_name in enumerate(CONFLICTING_COLUMN_NAMES)
    ]
    docs = plain.documents(spark, rows).select("*", *extra_cols)
    data_dir = write_corpus(tmp_path, [], [(4, 0), (4, 0), (5, None), (None, 1)])
    dict(corpus_pipeline.PIPELINE_STAGES)[name](spark, docs, data_dir).write.parquet(
        f"{data_dir}/result"
    )
    result = spark.read.parquet(f"{data_dir}/result")
    if name == "packing":
        assert Counter(row[:5] for row in result.collect()) == Counter(
            build_expected_chunks(rows)
        )
    else:
        expected = plain.documents(
            spark, distinct_rows if name == "near_dedup" else rows
        ).select("*", *extra_cols)
        assert result.dtypes == docs.dtypes and Counter(result.collect()) == Counter(
            expected.collect()
        )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).isEmpty()
