"""Compute the word shingles of a text, as an exact set or as a MinHash signature.

Text is split into words on ASCII whitespace, and only A to Z are lowercased. A text with fewer words
than the shingle width produces a single shingle containing all of them.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from touchline.llm.batches import matrix_to_list_array, counts_to_offsets

MAX_VALUES_PER_BATCH = 1 << 20


def shingle_set(text: bytes, width: int) -> set[bytes]:
    words = text.lower().split()
    return set(
        map(b" ".join, zip(*(words[start:] for start in range(min(width, len(words))))))
    )


def sketch(texts: pa.Array, width: int, n_permutations: int) -> list[pa.Array]:
    """Return each text's distinct shingle count, a 128-bit digest of its shingle set, and its MinHash signature.

    Each signature entry is the full 64-bit hash of the shingle that ranks first under its permutation.
    Storing the 32-bit minima instead would cause collisions between unrelated texts in a large corpus.
    """
    offsets, word_hashes = _hash_words(texts)
    rng = np.random.default_rng(0)
    factors = rng.integers(1 << 64, size=width, dtype=np.uint64) | np.uint64(1)
    permutations = rng.integers(
        1 << 32, size=(n_permutations, 1), dtype=np.uint32
    ) | np.uint32(1)
    # Zero-pad each text so that a short text's only shingle does not extend into the next text.
    padded = np.insert(word_hashes, np.repeat(offsets[1:], width), 0)
    shingle_hashes = sum(
        padded[i : len(padded) - width + i] * factor for i, factor in enumerate(factors)
    )
    sizes = []
    digests = []
    signatures = np.zeros((len(texts), n_permutations), np.uint64)
    for row, (start, end) in enumerate(pairwise(offsets.tolist())):
        padded_start = start + row * width
        n_words = end - start
        sorted_hashes = np.sort(
            shingle_hashes[
                padded_start : padded_start + max(n_words - width + 1, min(n_words, 1))
            ]
        )
        distinct_hashes = np.concatenate(
            [
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            ]
        )
        sizes.append(len(distinct_hashes))
        digests.append(xxhash.xxh3_128_digest(distinct_hashes))
        if len(distinct_hashes):
            keys = (distinct_hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
            batch_size = max(1, MAX_VALUES_PER_BATCH // len(keys))
            for i in range(0, n_permutations, batch_size):
                signatures[row, i : i + batch_size] = distinct_hashes[
                    (permutations[i : i + batch_size] * keys).argmin(axis=1)
                ]
    return [
        pa.array(sizes, pa.int64()),
        pa.array(digests, pa.binary()),
        matrix_to_list_array(signatures.view(np.int64)),
    ]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets at which each text's words begin, and a flat array of 64-bit word hashes."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    words = pc.dictionary_encode(tokens.values.cast(pa.binary()))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return (
        counts_to_offsets(is_word)[tokens.offsets.to_numpy()],
        hashes[words.indices.to_numpy()[is_word]],
    )
