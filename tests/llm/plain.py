"""Synthetic test data and brute-force Python reference implementations of the corpus operators."""

import random
import re
from itertools import combinations

import duckdb
import numpy as np

# Synthetic edge cases: nulls, blanks, unusual whitespace, two- to four-byte characters and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t",
    "a",
    "It's 3,141.59!  Isn't it?\r\nYes;no:maybe. x'sx 'S",
    "naïve café  x   y　 z\u0085w \u0085\n  \x1c \x00 é ́ ΟΔΥΣΣΕΥΣ. İ",
    "日本語のテキスト。😀👩‍👩‍👧 ﻿�",
    "before<|endoftext|> after <|startoftext|>.",
    "word " * 30_000,
    "x" * 20_000,
]
EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0] * 8,
    [None] + [1.0] * 7,
    [float("nan")] + [1.0] * 7,
    [float("-inf")] + [1.0] * 7,
]


def documents(spark, texts):
    """Create a ``doc_id``, ``text`` DataFrame from texts or ``(doc_id, text)`` pairs."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string")


def generate_words(seed, n_words):
    rng = random.Random(seed)
    return [f"w{rng.randrange(3000)}" for _ in range(n_words)]


def apply_random_edits(words, seed, n_edits):
    rng, words = random.Random(seed), list(words)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return words


def find_component_roots(nodes, edges):
    """Map each node to the smallest node in its connected component using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in nodes}


def build_shingles(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def cluster_texts(texts):
    """Cluster texts by Jaccard similarity, mapping each ID to (shingle count, component root, keep flag)."""
    shingles = {doc_id: build_shingles(text) for doc_id, text in texts.items()}

    def is_similar(a, b):
        return not a.isdisjoint(b) and 100 * len(a & b) >= 75 * len(a | b)

    roots = find_component_roots(
        shingles,
        [
            (a, b)
            for a, b in combinations(shingles, 2)
            if is_similar(shingles[a], shingles[b])
        ],
    )
    return {
        doc_id: (len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingles
    }


def compute_cosine_matrix(vectors):
    unit_vectors = np.asarray(vectors, np.float64) / np.linalg.norm(
        np.asarray(vectors, np.float64), axis=1, keepdims=True
    )
    return unit_vectors @ unit_vectors.T


def find_secret_spans(text, whole_match=False):
    """Return generic secret rule matches as (kind, start, end), ordered by start offset, then rule order."""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment_pattern}", 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span(0 if whole_match else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def run_sql(query, data_dir, table_name):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(table_name)
    return sorted(connection.sql(query).fetchall())


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
