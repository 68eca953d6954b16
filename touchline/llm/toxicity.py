"""Toxicity scoring with k-nearest neighbours over labelled examples, using exact TF-IDF cosine similarity.

A few words can make a long text toxic, so neighbours over the full vocabulary would only share its
topic. The vocabulary is therefore restricted to words that occur significantly more often in toxic
examples than in clean ones. Word forms too rare to be significant alone are pooled by stem. Inverse
document frequencies are computed over the whole corpus. All out-of-vocabulary (OOV) words map to one
final term, so a single significant word has less weight in a long text. Neighbours cast a
similarity-weighted vote, which a logistic function converts to a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    explode,
    isnull,
    least,
    lit,
    log,
    sha2,
    shiftrightunsigned,
    size,
    substring,
    when,
    xxhash64,
)

from touchline.llm.batches import (
    build_list_array,
    unpack_list_array,
    map_column,
    counts_to_offsets,
    broadcast_value,
    slice_batches,
    build_text_array,
    unpack_text_array,
)
from touchline.llm.block_max import BlockMaxIndex
from touchline.llm.frames import bounded_sample
from touchline.llm.minhash_dedup import text_groups
from touchline.llm.word_encoder import sanitize_text
from touchline.operators.rows import unique_column_name
from touchline.session import checkpoint, checkpoint_and_measure

THRESHOLD = 0.7
N_NEIGHBOURS = 15
MAX_EXAMPLES = 50_000
# Minimum ratio of a word's frequency in toxic examples to its frequency in clean ones.
MIN_ENRICHMENT = 10
# Multiple-testing correction: a word's likelihood ratio must reach the distinct word count raised to this power.
SIGNIFICANCE_POWER = 2 / 3
# Stems are fixed-length prefixes, so stemming is language-independent. Stem terms end with a marker.
STEM_LENGTH = 5
STEM_MARKER = "*"
# Multiplier on the log-likelihood ratio threshold for stems, since one example can contain several forms of a stem.
STEM_PENALTY = 2
# Weight used in place of an inverse document frequency for the final OOV term.
OTHER_WORDS_WEIGHT = 0.5
# Weight of a prior vote for "clean", which outweighs neighbours with low similarity.
VOTE_SMOOTHING = 0.5

_ASCII_SYMBOLS_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
)
_NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7f\pL\pM\pN]"
_EVIDENCE_TYPE = "array<struct<example_id: long, toxic: int, cosine: double>>"

# Sparse vectors in CSR layout: row offsets, term ids and term counts.
_TermCounts = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """A block-max index of labelled examples. Built by ``fit_toxicity``, which bounds its size."""

    vocabulary: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    example_labels: np.ndarray
    n_neighbours: int
    slope: float = 0.0
    intercept: float = 0.0

    def score(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Replace the text column with ``score`` (0 to 1), matched ``terms`` and the nearest examples as ``evidence``.

        Evidence is sorted by descending similarity, then ascending id. Texts with no vocabulary terms,
        including null and empty ones, have no evidence and get the same score as training examples
        with no such terms. Texts are not truncated, each input row yields one output row, and there is
        no shuffle. Other columns pass through unless their names collide with the three output columns.
        """
        get_model = broadcast_value(documents.sparkSession, self)
        text = sanitize_text(text_column)
        schema = f"score double, terms array<string>, evidence {_EVIDENCE_TYPE}"
        return map_column(
            documents,
            text,
            lambda texts: get_model()._judge(texts),
            schema,
            drop=[text_column],
        )

    def drop_toxic(
        self,
        documents: DataFrame,
        threshold: float = THRESHOLD,
        text_column: str = "text",
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        get_model = broadcast_value(documents.sparkSession, self)
        text = sanitize_text(text_column)
        score_column = unique_column_name(documents, "_score")
        scored = map_column(
            documents,
            text,
            lambda texts: get_model()._judge(texts)[:1],
            f"{score_column} double",
        )
        return scored.filter(col(score_column) < threshold).drop(score_column)

    def _judge(self, texts: pa.Array) -> list[pa.Array]:
        offsets, terms, counts = _vectorize_texts(texts, self.vocabulary)
        weights = _normalized_tfidf(offsets, terms, counts, self.idf)
        no_hits = np.empty(0, np.int64), np.empty(0)
        hits = [
            (
                self.index.search(
                    terms[start:end], weights[start:end], self.n_neighbours
                )
                if end - start > 1
                else no_hits
            )
            for start, end in pairwise(offsets)
        ]
        hit_offsets = counts_to_offsets([len(indices) for indices, _ in hits])
        indices, cosines = map(np.concatenate, zip(*hits))
        ids = self.example_ids[indices]
        labels = self.example_labels[indices]
        votes = _weighted_votes(hit_offsets, labels, cosines)
        evidence = pa.StructArray.from_arrays(
            [ids, labels, cosines], ["example_id", "toxic", "cosine"]
        )
        return [
            pa.array(_sigmoid(self.slope * votes + self.intercept)),
            build_list_array(
                offsets - np.arange(len(offsets)),
                self.vocabulary.take(terms[terms < len(self.vocabulary)]),
            ),
            build_list_array(hit_offsets, evidence),
        ]


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    n_neighbours: int = N_NEIGHBOURS,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int | None = None,
    max_postings: int | None = None,
) -> ToxicityModel:
    """Fit a model on ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Training uses a deterministic sample of at most ``max_examples`` labelled documents, which bounds
    the model size. Exact duplicates are merged into one example, toxic if any of their labels is, and
    near-duplicates count once during term selection. Rows that share an id form a separate example
    with their lexicographically smallest text. Labels that are null or match no document are ignored.
    With no examples, every text scores 0.5.

    By default, all significant terms are kept and every example containing one is indexed. Set
    ``max_terms`` or ``max_postings`` to trade recall for a smaller model.
    """
    texts = documents.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    examples = checkpoint(_sample_examples(texts, labels, max_examples))
    vocabulary = _select_enriched_terms(examples, max_terms)
    idf = _inverse_document_frequencies(texts, vocabulary)
    vectors = _vectorize_examples(examples, vocabulary, n_neighbours, max_postings)
    (offsets, terms), (_, counts) = (
        unpack_list_array(vectors[name].combine_chunks())
        for name in ("terms", "counts")
    )
    index = BlockMaxIndex(
        len(idf), offsets, terms, _normalized_tfidf(offsets, terms, counts, idf)
    )
    example_ids = vectors["doc_id"].to_numpy()
    example_labels = vectors["toxic"].to_numpy()
    return _calibrate(
        ToxicityModel(
            vocabulary, idf, index, example_ids, example_labels, n_neighbours
        ),
        examples,
    )


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        col("toxic").isin(0, 1)
    )
    labelled = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labelled = checkpoint(labelled.join(texts.groupBy("doc_id").count(), "doc_id"))
    sampled = bounded_sample(labelled, "doc_id", labelled.count(), max_examples)
    return (
        texts.join(broadcast(checkpoint(sampled)), "doc_id")
        .groupBy(
            when(col("count") > 1, col("doc_id").cast("string")).otherwise(
                sha2("text", 256)
            )
        )
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.max("toxic").alias("toxic"),
            F.min("text").alias("text"),
        )
        .select("doc_id", "toxic", "text")
    )


def _word_document_counts(examples: DataFrame) -> DataFrame:
    """Return partial counts that sum to the ``toxic`` and ``clean`` document frequencies of each ``word``.

    Near-duplicates are not independent samples: counting them all would make every rare word in a heavily
    duplicated text significant. Each near-duplicate cluster therefore counts once per word and label.
    """

    def count_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            word_offsets, words = _tokenize(batch["text"])
            unique_words = pc.unique(words)
            offsets, terms, _ = _count_terms(word_offsets, words, unique_words)
            row_indices = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            clusters = pc.dictionary_encode(
                batch["component_id"], null_encoding="encode"
            )
            cluster_indices, is_toxic = (
                clusters.indices.to_numpy().astype(np.int64),
                batch["toxic"].to_numpy()[row_indices] == 1,
            )
            packed_keys, key_indices = np.unique(
                cluster_indices[row_indices] << 32 | terms, return_inverse=True
            )
            doc_counts = [
                np.bincount(key_indices[mask], minlength=len(packed_keys))
                for mask in (is_toxic, ~is_toxic)
            ]
            keys = clusters.dictionary.take(packed_keys >> 32), unique_words.take(
                packed_keys & 0xFFFFFFFF
            )
            yield pa.record_batch(
                [*keys, *doc_counts], names=["component_id", "word", "toxic", "clean"]
            )

    def count_deduplicated(label: str) -> Column:
        return (
            when(isnull("component_id"), F.sum(label))
            .otherwise(least(F.sum(label), lit(1)))
            .alias(label)
        )

    duplicates = text_groups(examples).filter("NOT kept")
    members = duplicates.select(
        explode(array("doc_id", "component_id")).alias("doc_id"), "component_id"
    ).distinct()
    return (
        examples.join(broadcast(checkpoint(members)), "doc_id", "left")
        .select("component_id", "toxic", "text")
        .mapInArrow(
            count_documents, "component_id long, word string, toxic long, clean long"
        )
        .filter("word <> ''")
        .groupBy("component_id", "word")
        .agg(count_deduplicated("toxic"), count_deduplicated("clean"))
    )


def _select_enriched_terms(examples: DataFrame, max_terms: int | None) -> pa.Array:
    """Return the words and stems that are significantly enriched in toxic examples, sorted alphabetically.

    Stems are tested using only the word forms that are not significant alone. A selected stem replaces all its forms.
    """
    sums = {"toxic": F.sum("toxic"), "clean": F.sum("clean")}
    partial_counts = _word_document_counts(examples)
    named_sums = [value.alias(name) for name, value in sums.items()]
    doc_counts, totals = checkpoint_and_measure(
        partial_counts.groupBy("word").agg(*named_sums), n_words=F.count("*"), **sums
    )
    if not (totals["toxic"] and totals["clean"]):
        return pa.array([], pa.string())

    def compute_log_ratio_term(label: str) -> Column:
        expected = (col("toxic") + col("clean")) * (
            totals[label] / (totals["toxic"] + totals["clean"])
        )
        return when(col(label) > 0, col(label) * log(col(label) / expected)).otherwise(
            0
        )

    log_ratio = compute_log_ratio_term("toxic") + compute_log_ratio_term("clean")
    is_enriched = (
        col("toxic") / totals["toxic"]
        >= MIN_ENRICHMENT * col("clean") / totals["clean"]
    )
    min_log_ratio = SIGNIFICANCE_POWER * math.log(totals["n_words"])
    is_significant = is_enriched & (log_ratio >= min_log_ratio)
    stem = concat(substring("word", 1, STEM_LENGTH), lit(STEM_MARKER)).alias("word")
    stems = doc_counts.filter(~is_significant).groupBy(stem).agg(*named_sums)
    selected = doc_counts.filter(is_significant).union(
        stems.filter(is_enriched & (log_ratio >= STEM_PENALTY * min_log_ratio))
    )
    if max_terms is not None:
        selected = selected.orderBy(log_ratio.desc(), "word").limit(max_terms)
    terms = {row.word for row in selected.select("word").collect()}
    redundant_words = {
        term
        for term in terms
        if not term.endswith(STEM_MARKER) and term[:STEM_LENGTH] + STEM_MARKER in terms
    }
    return pa.array(sorted(terms - redundant_words), pa.string())


def _inverse_document_frequencies(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    n_terms = len(vocabulary)

    def count_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last entry holds the total document count.
        doc_counts = np.zeros(n_terms + 1, np.int64)
        for batch in slice_batches(batches):
            _, terms, _ = _count_terms(*_tokenize(batch["text"]), vocabulary)
            doc_counts += np.append(
                np.bincount(terms, minlength=n_terms), batch.num_rows
            )
        yield pa.record_batch(
            [np.arange(n_terms + 1), doc_counts], names=["term", "holders"]
        )

    doc_counts = np.zeros(n_terms + 1)
    partial_counts = texts.select("text").mapInArrow(
        count_documents, "term long, holders long"
    )
    for term, count in partial_counts.groupBy("term").sum("holders").collect():
        doc_counts[term] = count
    return np.append(
        1 + np.log((1 + doc_counts[-1]) / (1 + doc_counts[:-1])), OTHER_WORDS_WEIGHT
    )


def _vectorize_examples(
    examples: DataFrame,
    vocabulary: pa.Array,
    n_neighbours: int,
    max_postings: int | None,
) -> pa.Table:
    """Return the examples' term count vectors sorted by id, capped at ``max_postings`` total entries if set.

    Examples with no vocabulary terms all have the same direction, so only a few clean ones are kept.
    """

    def vectorize(texts: pa.Array) -> list[pa.Array]:
        offsets, terms, counts = _vectorize_texts(texts, vocabulary)
        return [
            build_list_array(offsets, terms.astype(np.int32)),
            build_list_array(offsets, counts.astype(np.int32)),
        ]

    schema = "terms array<int>, counts array<int>"
    term_counts = checkpoint(
        map_column(examples, col("text"), vectorize, schema, drop=["text"])
    )
    oov_only = (
        term_counts.filter("size(terms) = 1 AND toxic = 0")
        .orderBy("doc_id")
        .limit(n_neighbours)
    )
    with_terms = term_counts.filter("size(terms) > 1").withColumn(
        "turn", shiftrightunsigned(xxhash64("doc_id"), 1)
    )
    vectors = with_terms.union(oov_only.withColumn("turn", lit(-1)))
    if max_postings is not None:
        sizes = (
            vectors.select("turn", size("terms").alias("size"))
            .toArrow()
            .sort_by("turn")
        )
        over_limit = sizes["turn"].to_numpy()[
            np.cumsum(sizes["size"].to_numpy()) > max_postings
        ]
        if len(over_limit):
            vectors = vectors.filter(col("turn") < int(over_limit[0]))
    return vectors.toArrow().sort_by("doc_id")


def _calibrate(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Calibrate the model with Platt scaling on each example's leave-one-out vote."""
    other_neighbours = F.filter(
        "evidence", lambda neighbour: neighbour["example_id"] != col("doc_id")
    )
    scored = (
        replace(model, n_neighbours=model.n_neighbours + 1)
        .score(examples)
        .select(
            "toxic", F.slice(other_neighbours, 1, model.n_neighbours).alias("others")
        )
        .selectExpr("toxic", "others.toxic AS labels", "others.cosine AS cosines")
        .toArrow()
    )
    (offsets, labels), (_, cosines) = (
        unpack_list_array(scored[name].combine_chunks())
        for name in ("labels", "cosines")
    )
    votes = _weighted_votes(offsets, labels, cosines)
    is_toxic = scored["toxic"].to_numpy() == 1
    order = np.lexsort((votes, is_toxic))
    targets = np.where(
        is_toxic[order], 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    inputs = np.column_stack([votes[order], np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(50):
        scores = _sigmoid(inputs @ coefficients)
        hessian = (inputs.T * scores * (1 - scores)) @ inputs + 1e-6 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, inputs.T @ (scores - targets))
    return replace(
        model, slope=float(coefficients[0]), intercept=float(coefficients[1])
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split texts into lowercase alphanumeric tokens, returning per-text offsets and the flattened tokens."""
    offsets, data = unpack_text_array(texts)
    cleaned = pc.replace_substring_regex(
        build_text_array(offsets, data.translate(_ASCII_SYMBOLS_TO_SPACE)),
        _NON_ASCII_SYMBOL_PATTERN,
        " ",
    )
    words = pc.ascii_split_whitespace(pc.utf8_lower(cleaned))
    return words.offsets.to_numpy(), words.values


def _lookup_term_ids(words: pa.Array, vocabulary: pa.Array) -> pa.Array:
    """Return each word's vocabulary index, falling back to its stem's, or null if neither is present."""
    term_ids = pc.index_in(words, value_set=vocabulary)
    is_stem = pc.ends_with(vocabulary, STEM_MARKER)
    if not is_stem.true_count:
        return term_ids
    stems = pc.utf8_rtrim(vocabulary.filter(is_stem), STEM_MARKER)
    stem_indices = pc.index_in(
        pc.utf8_slice_codeunits(words, 0, STEM_LENGTH), value_set=stems
    )
    return pc.coalesce(
        term_ids, pc.indices_nonzero(is_stem).cast(pa.int32()).take(stem_indices)
    )


def _count_terms(
    offsets: np.ndarray, words: pa.Array, vocabulary: pa.Array
) -> _TermCounts:
    """Count the occurrences of each vocabulary term in each text."""
    term_ids = _lookup_term_ids(words, vocabulary).fill_null(-1).to_numpy()
    matched_positions = np.flatnonzero(term_ids >= 0)
    row_indices = np.searchsorted(offsets, matched_positions, side="right") - 1
    packed_keys, counts = np.unique(
        row_indices << 32 | term_ids[matched_positions], return_counts=True
    )
    return (
        np.searchsorted(packed_keys >> 32, np.arange(len(offsets))),
        packed_keys & 0xFFFFFFFF,
        counts,
    )


def _vectorize_texts(texts: pa.Array, vocabulary: pa.Array) -> _TermCounts:
    """Count terms as ``_count_terms`` does, appending to each vector a term holding the OOV word count plus 1."""
    word_offsets, words = _tokenize(texts)
    offsets, terms, counts = _count_terms(word_offsets, words, vocabulary)
    n_words = np.diff(
        counts_to_offsets(pc.binary_length(words).to_numpy() > 0)[word_offsets]
    )
    oov_counts = 1 + n_words - np.diff(counts_to_offsets(counts)[offsets])
    terms = np.insert(terms, offsets[1:], len(vocabulary))
    counts = np.insert(counts, offsets[1:], oov_counts)
    return offsets + np.arange(len(offsets)), terms, counts


def _normalized_tfidf(
    offsets: np.ndarray, terms: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts)) * idf[terms]
    return weights / np.repeat(
        np.sqrt(_segment_sums(offsets, weights**2)), np.diff(offsets)
    )


def _weighted_votes(
    offsets: np.ndarray, labels: np.ndarray, cosines: np.ndarray
) -> np.ndarray:
    """Return the smoothed fraction of toxic neighbours for each text, weighted by squared cosine similarity."""
    return _segment_sums(offsets, labels * cosines**2) / (
        _segment_sums(offsets, cosines**2) + VOTE_SMOOTHING
    )


def _segment_sums(offsets: np.ndarray, values: np.ndarray) -> np.ndarray:
    n_segments = len(offsets) - 1
    return np.bincount(
        np.repeat(np.arange(n_segments), np.diff(offsets)), values, n_segments
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
