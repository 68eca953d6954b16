"""Byte-level BPE: encode text to token ids with character offsets, and decode ids back to text.

The tokenizers library operates on characters, so each of the 256 byte values is mapped to a printable
character in the vocabulary. Decoding reverses that mapping. A token may contain only part of a character,
so token bytes are concatenated before they are decoded as UTF-8.
"""

from __future__ import annotations

import base64
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from touchline.llm.batches import (
    build_list_array,
    unpack_list_array,
    map_column,
    broadcast_value,
    build_text_array,
    unpack_text_array,
)
from touchline.llm.word_encoder import WordEncoder, sanitize_text

REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()

_ENCODED_SCHEMA = "ids array<int>, starts array<int>, ends array<int>"
_DECODED_SCHEMA = "bytes binary"


def bytes_to_unicode() -> list[str]:
    """Map each byte to its Latin-1 character if printable, otherwise to the next unused code point from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    unused_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(unused_code_points))
        for byte in range(256)
    ]


class ByteBpeTokenizer:
    """Byte-level BPE tokenizer. Special token strings are treated as ordinary text."""

    def __init__(self, model: models.BPE) -> None:
        tokenizer = Tokenizer(model)
        # The pre-tokenizer also splits text into contractions and runs of letters, digits, symbols and whitespace.
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self._encoder = WordEncoder(tokenizer.to_str()).checked()
        to_byte = {ord(char): byte for byte, char in enumerate(bytes_to_unicode())}
        tokens = {
            token_id: token.translate(to_byte).encode("latin-1")
            for token, token_id in tokenizer.get_vocab().items()
        }
        # The extra final entry is the fallback for out-of-vocabulary ids.
        self._token_bytes = pa.array(
            [
                tokens.get(token_id, REPLACEMENT_BYTES)
                for token_id in range(max(tokens) + 2)
            ]
        )

    @classmethod
    def from_json(cls, path: str | Path) -> ByteBpeTokenizer:
        """Load the vocabulary and merges from a ``tokenizers`` JSON file."""
        return cls(Tokenizer.from_file(str(path)).model)

    @classmethod
    def from_ranks(cls, path: str | Path) -> ByteBpeTokenizer:
        """Load a tiktoken file, in which each line contains a Base64-encoded token and its rank.

        In this format, any two adjacent tokens can merge if their concatenation is a token, lowest rank first.
        Every split of a token into two valid tokens therefore becomes a merge rule.
        """
        byte_to_char = bytes_to_unicode()
        ranks = {
            "".join(byte_to_char[byte] for byte in base64.b64decode(token)): int(rank)
            for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())
        }
        merges = [
            (token[:split], token[split:])
            for token in sorted(ranks, key=ranks.get)
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        return cls(models.BPE(ranks, merges, ignore_merges=True))

    def encode(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Replace the text column with token ``ids`` and their code point offsets, ``starts`` and ``ends`` (exclusive).

        A character split across tokens is included in each token's span. Null or empty text yields empty
        arrays, and long text is not truncated. Each input row, including duplicates, yields one output row,
        without a shuffle. Other columns pass through unless their names collide with the three output columns.
        """
        get_bpe = broadcast_value(documents.sparkSession, self)
        text = sanitize_text(text_column)
        return map_column(
            documents,
            text,
            lambda texts: get_bpe()._encode(texts),
            _ENCODED_SCHEMA,
            drop=[text_column],
        )

    def decode(self, encoded: DataFrame, ids_column: str = "ids") -> DataFrame:
        """Replace the ids column with the raw ``bytes`` and their UTF-8 decoding, ``text``.

        A slice of a longer id sequence may start or end mid-character. ``text`` then contains U+FFFD at that
        position, but the ``bytes`` of adjacent slices still concatenate to the original. A null or unknown id
        decodes to U+FFFD, and a null array to empty output. Rows and other columns are handled as in ``encode``.
        """
        get_bpe = broadcast_value(encoded.sparkSession, self)
        decoded = map_column(
            encoded,
            col(ids_column),
            lambda ids: [get_bpe()._decode(ids)],
            _DECODED_SCHEMA,
            drop=[ids_column],
        )
        return decoded.withColumn("text", make_valid_utf8(col("bytes").cast("string")))

    def round_trip(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Like ``encode``, but also decode the ids to ``bytes``. Fusing both steps halves the Python workers needed."""
        get_bpe = broadcast_value(documents.sparkSession, self)
        text = sanitize_text(text_column)

        def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
            ids, starts, ends = get_bpe()._encode(texts)
            return [ids, starts, ends, get_bpe()._decode(ids)]

        return map_column(
            documents,
            text,
            encode_and_decode,
            f"{_ENCODED_SCHEMA}, {_DECODED_SCHEMA}",
            drop=[text_column],
        )

    def _encode(self, texts: pa.Array) -> list[pa.Array]:
        n_char_starts, starts_mid_char = self._character_tables
        id_lists = self._encoder.encode(texts)
        offsets, ids = unpack_list_array(id_lists)
        char_offsets = np.concatenate(
            [np.zeros(1, np.int32), np.cumsum(n_char_starts[ids], dtype=np.int32)]
        )
        base_offsets = np.repeat(char_offsets[offsets[:-1]], np.diff(offsets))
        starts = char_offsets[:-1] - base_offsets - starts_mid_char[ids]
        ends = char_offsets[1:] - base_offsets
        return [
            id_lists,
            build_list_array(offsets, starts),
            build_list_array(offsets, ends),
        ]

    def _decode(self, id_lists: pa.ListArray) -> pa.Array:
        offsets, ids = unpack_list_array(id_lists)
        unknown_id = len(self._token_bytes) - 1
        lookup_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(
            np.int32
        )
        token_offsets, data = unpack_text_array(self._token_bytes.take(lookup_ids))
        return build_text_array(token_offsets[offsets], data, pa.binary())

    @cached_property
    def _character_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables for the number of characters that start in each token and whether it starts mid-character."""
        offsets, data = unpack_text_array(self._token_bytes)
        is_continuation = (np.frombuffer(data, np.uint8) & 0xC0) == 0x80
        return (
            np.add.reduceat(~is_continuation, offsets[:-1], dtype=np.int32),
            is_continuation[offsets[:-1]],
        )
