import math
import os
import pickle
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.llm import plain
from touchline.llm.batches import counts_to_offsets
from touchline.llm.block_max import BlockMaxIndex
from touchline.llm.jobs import score_toxicity
from touchline.llm.toxicity import fit_toxicity

# Synthetic placeholders for toxic words.
TOXIC_WORDS = ["grobnik", "snarfle", "vexwit", "blorté", "mudlark", "zounder"]


def generate_text(doc_id):
    rng = random.Random(doc_id)
    toxic_words = (
        rng.choices(TOXIC_WORDS, k=rng.randint(2, 5)) if doc_id % 5 == 0 else []
    )
    return " ".join([*plain.generate_words(doc_id, rng.randint(20, 200)), *toxic_words])


TEXTS = [generate_text(doc_id) for doc_id in range(400)]
LABELS = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [(None, 1), (301, None), (9999, 1), (0, 0), *LABELS[:3]]
    return fit_toxicity(
        plain.documents(spark, TEXTS), labels(spark, LABELS + edge_case_labels)
    )


def test_block_max_search_is_exact_and_skips_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    dense = np.zeros((8000, 60))
    dense[np.arange(8000)[:, None], rng.integers(60, size=(8000, 3))] = rng.integers(
        1, 9, (8000, 3)
    )
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    index = BlockMaxIndex(
        60,
        counts_to_offsets((dense > 0).sum(axis=1)),
        np.nonzero(dense)[1],
        dense[dense > 0],
    )
    scanned_blocks = []
    original_read = index._read_blocks
    monkeypatch.setattr(
        index,
        "_read_blocks",
        lambda *args: scanned_blocks.extend(args[-1]) or original_read(*args),
    )
    for query in dense[:200]:
        row_ids, scores = index.search(np.flatnonzero(query), query[query > 0], 10)
        dot_products = (dense @ query).round(12)
        assert (
            row_ids.tolist() == np.argsort(-dot_products, kind="stable")[:10].tolist()
        )
        assert scores == pytest.approx(dot_products[row_ids])
    assert len(scanned_blocks) < 200 * 125 / 2


def test_index_size_scales_with_postings_not_terms_times_blocks():
    index = BlockMaxIndex(20_001, np.arange(20_001), np.arange(20_000), np.ones(20_000))
    assert len(pickle.dumps(index)) < 100 * 20_000
    assert index.search(np.array([7, 19_999, 20_000]), np.array([0.2, 0.5, 0.9]), 5)[
        0
    ].tolist() == [19_999, 7]


def test_evidence_matches_nearest_neighbors_by_corpus_tf_idf(spark, model):
    assert set(model.vocabulary.to_pylist()) == set(TOXIC_WORDS)
    counts = [
        Counter(word for word in re.findall(r"\w+", text) if word in TOXIC_WORDS)
        for text in TEXTS
    ]
    idf = {
        word: 1 + math.log(401 / (1 + sum(word in doc_counts for doc_counts in counts)))
        for word in TOXIC_WORDS
    }

    def vectorize(doc_id):
        n_oov = len(TEXTS[doc_id].split()) - counts[doc_id].total()
        weights = [
            (
                (1 + math.log(counts[doc_id][word])) * idf[word]
                if word in counts[doc_id]
                else 0
            )
            for word in TOXIC_WORDS
        ]
        return [*weights, (1 + math.log(1 + n_oov)) / 2]

    cosines = plain.compute_cosine_matrix(list(map(vectorize, range(400)))).round(12)
    scored = {
        row.doc_id: row for row in model.score(plain.documents(spark, TEXTS)).collect()
    }
    for doc_id in range(0, 400, 5):
        nearest = sorted(
            (-cosines[doc_id, example_id], example_id) for example_id in range(300)
        )[:15]
        assert [
            (-neighbor.cosine, neighbor.example_id)
            for neighbor in scored[doc_id].evidence
        ] == nearest
        assert scored[doc_id].terms == sorted(counts[doc_id])
    assert all(
        (row.score > 0.9) if doc_id % 5 == 0 else (row.score < 0.05)
        for doc_id, row in scored.items()
    )


def test_handles_edge_case_texts_duplicates_and_column_collisions(spark, model):
    toxic = [
        (50, "word " * 50_000 + "“GROBNIK”, BLORTÉ! " * 3),
        (None, "vexwit snarfle"),
    ]
    clean = [
        *enumerate(plain.EDGE_CASE_TEXTS),
        (4, "a"),
        (None, None),
        (51, "word " * 50_000 + "grobnik"),
    ]
    docs = plain.documents(spark, toxic + clean).withColumns(
        {"score": lit("mine"), "_score": lit("mine")}
    )
    assert Counter(map(tuple, model.drop_toxic(docs).collect())) == Counter(
        (*row, "mine", "mine") for row in clean
    )
    assert all(0 < row.score < 1 for row in model.score(docs).collect())
    assert model.score(docs.limit(0)).isEmpty()


def test_rare_word_forms_fall_back_to_their_stem(spark):
    def build_text(doc_id):
        # Only one form of this synthetic toxic word occurs in more than one document.
        forms = [f"Knörz{doc_id}{suffix}" for suffix in "abc"] + ["knörzig"] * (
            doc_id < 200
        )
        return " ".join([TEXTS[doc_id], *forms]) if doc_id % 10 == 1 else TEXTS[doc_id]

    label_rows = [(doc_id, int(doc_id % 10 in (0, 1, 5))) for doc_id in range(400)]
    docs = plain.documents(spark, list(map(build_text, range(400))))
    model = fit_toxicity(docs, labels(spark, label_rows[:300]))
    assert [
        term for term in model.vocabulary.to_pylist() if "knörz" in term or "*" in term
    ] == ["knörz*"]
    scored = sorted(model.score(docs).collect())
    assert [(row.doc_id, int(row.score >= 0.7)) for row in scored] == label_rows
    assert scored[391].terms == ["knörz*"]


def test_term_selection_counts_long_toxic_near_duplicates_once(spark):
    # Synthetic rare words, each with a unique stem, in near-duplicates that differ only in their last word.
    rare_texts = [" ".join(f"{letter}{i:04}" for i in range(1500)) for letter in "xyz"]
    near_duplicates = [
        f"{text} grobnik snarfle {i}{text[0]}" for text in rare_texts for i in range(40)
    ]
    clean = [" ".join(plain.generate_words(1000 + i, 2000)) for i in range(200)]
    label_rows = [
        (400 + i, int(i < len(near_duplicates)))
        for i in range(len(near_duplicates + clean))
    ]
    model = fit_toxicity(
        plain.documents(spark, TEXTS + near_duplicates + clean),
        labels(spark, LABELS + label_rows),
    )
    assert set(model.vocabulary.to_pylist()) == set(TOXIC_WORDS)
    unseen_docs = plain.documents(
        spark, ["vexwit mudlark zounder", rare_texts[0][:600], TEXTS[301]]
    )
    assert sorted(row.doc_id for row in model.drop_toxic(unseen_docs).collect()) == [
        1,
        2,
    ]


def test_term_selection_includes_words_from_any_near_duplicate(spark):
    # In each synthetic near-duplicate group, the first document is clean and only the last has the new toxic word.
    originals = [" ".join(plain.generate_words(1000 + i, 200)) for i in range(12)]
    near_duplicates = [
        f"{text} {suffix}"
        for text in originals
        for suffix in ("", "grobnik", "quarnix")
    ]
    label_rows = [(400 + i, int(i % 3 > 0)) for i in range(len(near_duplicates))]
    model = fit_toxicity(
        plain.documents(spark, TEXTS + near_duplicates),
        labels(spark, LABELS + label_rows),
    )
    assert set(model.vocabulary.to_pylist()) == {*TOXIC_WORDS, "quarnix"}


def test_large_vocabulary_retains_all_significant_terms(spark):
    # Each synthetic toxic word occurs in eight unrelated toxic documents.
    rng = random.Random(0)
    toxic_words = [f"x{i:04}" for i in range(5000)]
    shuffled_words = [
        word for _ in range(8) for word in rng.sample(toxic_words, len(toxic_words))
    ]
    toxic = [
        " ".join(shuffled_words[start : start + 100])
        for start in range(0, len(shuffled_words), 100)
    ]
    clean = [
        " ".join(f"{word:05}" for word in rng.sample(range(2000), 500))
        for _ in range(400)
    ]
    label_rows = [
        (doc_id, int(doc_id < len(toxic))) for doc_id in range(len(toxic + clean))
    ]
    model = fit_toxicity(
        plain.documents(spark, toxic + clean), labels(spark, label_rows)
    )
    assert model.vocabulary.to_pylist() == toxic_words
    unseen_docs = plain.documents(
        spark,
        [" ".join(toxic_words[:100]), " ".join(toxic_words[-100:]), "00001 00002"],
    )
    assert [row.doc_id for row in model.drop_toxic(unseen_docs).collect()] == [2]


def test_fit_respects_model_size_limits(spark):
    docs = plain.documents(spark, TEXTS)
    model = fit_toxicity(
        docs, labels(spark, LABELS), max_examples=200, max_terms=4, max_postings=30
    )
    assert len(model.vocabulary) == 4 and 25 < len(model.index._weights) <= 30


def test_examples_are_deduplicated_by_doc_id(spark):
    rows = [*enumerate(TEXTS), *((5, f"{TEXTS[5]} {i}") for i in range(200))]
    model = fit_toxicity(plain.documents(spark, rows), labels(spark, LABELS))
    assert model.example_ids.tolist().count(5) == 1


@pytest.mark.parametrize(
    ("texts", "verdicts", "score"),
    [([], [], 0.5), ([None, "a", "b"], [(0, 0), (1, 0)], 0.25)],
)
def test_score_falls_back_to_prior_without_toxic_examples(
    spark, texts, verdicts, score
):
    model = fit_toxicity(plain.documents(spark, texts), labels(spark, verdicts))
    assert model.score(
        plain.documents(spark, ["anything"])
    ).first().score == pytest.approx(score)


# In the smaller sample, most of the rarer toxic words occur in at most one labelled document.
@pytest.mark.parametrize(
    ("sample", "least_share", "most_error"),
    [("sf0.1", 0.9, 0.02), ("sf0.01", 0.8, 0.03)],
)
def test_job_is_accurate_on_held_out_rows_and_excludes_them_from_evidence(
    spark, sample, least_share, most_error
):
    corpus_dir = os.path.join(os.environ["TEST_DATA_DIR"], sample)
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    }
    rows = score_toxicity(spark, corpus_dir).collect()
    held_out = {
        row.doc_id: row
        for row in rows
        if row.held_out and true_labels.get(row.doc_id) is not None
    }
    confusion = Counter(
        (true_labels[doc_id], row.predicted) for doc_id, row in held_out.items()
    )
    assert (
        confusion[1, 1]
        >= least_share * (confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        > 0
    )
    assert (
        np.mean(
            [(row.score - true_labels[doc_id]) ** 2 for doc_id, row in held_out.items()]
        )
        < most_error
    )
    assert (
        not {neighbor.example_id for row in rows for neighbor in row.evidence}
        & held_out.keys()
    )
