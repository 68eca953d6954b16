"""Tokenization of Arrow text batches, with a cache so the tokenizers library encodes each distinct word only once.

Texts are split at boundaries that word-splitting tokenizers never merge across: before a space followed
by a visible character, after a line feed between two visible characters, and between a letter and a
punctuation mark. The pieces repeat so often that a cache lookup is several times faster than encoding them.
"""

from __future__ import annotations

import os
import string
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from tokenizers import Tokenizer

from touchline.llm.batches import (
    compute_chunk_offsets,
    build_list_array,
    counts_to_offsets,
    build_text_array,
    unpack_text_array,
)

MEMO_BYTES = 32 << 20
CACHE_CHUNKS = 1024
BYTES_PER_CALL = 1 << 13

# Covers every boundary type, plus text that must not be split. It must encode to the same ids whole and split.
PROBE_TEXT = (
    "It's 12,5% été, Cafés.\nNext  line!\n\n\tx  y é ́ ΟΣ; don't... 日本 \U0001f600 "
)

_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.list_(pa.int32())})
_VISIBLE_ASCII_BYTES = bytes(range(0x21, 0x7F))
# No whitespace character starts with one of these bytes in UTF-8.
_VISIBLE_START_BYTES = _VISIBLE_ASCII_BYTES + bytes(
    [*range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_BYTE_CLASSES = (
    _VISIBLE_START_BYTES,
    _VISIBLE_ASCII_BYTES,
    string.ascii_letters.encode(),
    b".,;:!?",
)
_CLASS_BITS = bytes(
    sum((byte in members) << bit for bit, members in enumerate(_BYTE_CLASSES))
    for byte in range(256)
)


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def sanitize_text(column: str) -> Column:
    """Prepare text for tokenization by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


class WordEncoder:
    """A tokenizer with a bounded cache. When it is broadcast, each worker reuses its cache across tasks."""

    def __init__(self, definition: str) -> None:
        self.definition = definition
        self._memo = _CACHE_SCHEMA.empty_table()

    def __reduce__(self) -> tuple[type, tuple[str]]:
        return WordEncoder, (self.definition,)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def checked(self) -> WordEncoder:
        """Return this encoder, or raise ``ValueError`` if splitting at word boundaries changes the probe text's ids."""
        if self.encode(pa.array([PROBE_TEXT])).values.to_pylist() != self._whole(
            PROBE_TEXT
        ):
            raise ValueError(
                "The tokenizer must split words at spaces and punctuation and add no prefix"
            )
        return self

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids without adding special tokens. Null and empty texts yield empty lists."""
        offsets, data = unpack_text_array(texts)
        boundaries = _find_word_boundaries(offsets, data)
        words = pc.dictionary_encode(build_text_array(boundaries, data))
        ids = self._look_up(words.dictionary).take(words.indices)
        return build_list_array(
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)], ids.values
        )

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words, encoding and caching misses. A full cache is reset to just these words."""
        word_indices = pc.index_in(self._memo["word"], value_set=words)
        hit_indices = word_indices.drop_null().to_numpy()
        miss_indices = np.setdiff1d(
            np.arange(len(words)), hit_indices, assume_unique=True
        )
        unordered_ids = (
            self._memo["ids"].filter(word_indices.is_valid()).combine_chunks()
        )
        if len(miss_indices):
            uncached_words = words.take(miss_indices)
            chunk_ranges = pairwise(
                compute_chunk_offsets(
                    pc.binary_length(uncached_words).to_numpy(), BYTES_PER_CALL
                )
            )
            encoded = pa.concat_arrays(
                [
                    self._encode_words(uncached_words[start:end])
                    for start, end in chunk_ranges
                ]
            )
            # Appending a chunk is zero-copy.
            self._memo = pa.concat_tables(
                [self._memo, pa.table([uncached_words, encoded], schema=_CACHE_SCHEMA)]
            )
            unordered_ids = pa.concat_arrays([unordered_ids, encoded])
        ids = unordered_ids.take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )
        if (
            self._memo.nbytes > MEMO_BYTES
            or self._memo["word"].num_chunks > CACHE_CHUNKS
        ):
            self._memo = pa.table([words, ids], schema=_CACHE_SCHEMA)
        return ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        texts = words.to_numpy(zero_copy_only=False).tolist()
        if self._whole(" "):
            encoding = self.tokenizer.encode(
                texts, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(texts) + 1))
        else:
            # If the tokenizer drops whitespace, all words can be encoded as one string, which is twice as fast.
            encoding = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
            token_starts = np.fromiter(chain.from_iterable(encoding.offsets), np.int64)[
                ::2
            ]
            offsets = np.searchsorted(
                token_starts, counts_to_offsets(pc.utf8_length(words).to_numpy() + 1)
            )
        return build_list_array(offsets, pa.array(encoding.ids, pa.int32()))


def _find_word_boundaries(text_offsets: np.ndarray, data: bytes) -> np.ndarray:
    """Return the start offset of each word in ``data``, followed by ``len(data)``."""
    raw = np.frombuffer(data, np.uint8)
    bits = np.frombuffer(data.translate(_CLASS_BITS), np.uint8)
    starts_visible, is_visible, is_letter, is_punctuation = (
        (bits & (1 << bit)) > 0 for bit in range(len(_BYTE_CLASSES))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (raw[:-1] == ord(" ")) & starts_visible[1:]
    is_boundary[1:-1] |= is_letter[:-1] & is_punctuation[1:]
    is_boundary[2:-1] |= is_visible[:-2] & (raw[1:-1] == ord("\n")) & starts_visible[2:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
