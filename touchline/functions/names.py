"""Column helpers for building player names and normalizing them for matching."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    arrow_udf,
    concat,
    greatest,
    length,
    levenshtein,
    lit,
    regexp_replace,
    replace,
    sequence,
    split,
    transform,
    translate,
    trim,
    when,
)

# ASCII equivalents for letters that have no Unicode decomposition.
ASCII_REPLACEMENTS = {"ø": "o", "ł": "l", "đ": "d", "ß": "ss", "æ": "ae"}
# Cyrillic letters that remain after folding, and the closest phonetic Latin equivalent of each.
CYRILLIC_LETTERS = "абвгдђежзиіјклљмнњопрстћуфхцчџшщыэюя"
LATIN_LETTERS = "abvgddezziijkllmnnoprstcufhccdssyeua"


def full_name(first_name: Column, last_name: Column) -> Column:
    """Join the two names with a space, without trimming. Returns null if either is null."""
    return concat(first_name, lit(" "), last_name)


def fold(name: Column) -> Column:
    """Normalize a name to lowercase words separated by single spaces, without accents or punctuation."""
    text = arrow_udf(_lowercase_and_strip_accents, "string")(
        replace(name, lit("&#039;"), lit("'"))
    )
    for letter, replacement in ASCII_REPLACEMENTS.items():
        text = replace(text, lit(letter), lit(replacement))
    return trim(regexp_replace(text, r"[^\p{L}\p{Nd}]+", " "))


def latinized(folded: Column) -> Column:
    """Transliterate the Cyrillic letters of a folded name to approximate Latin equivalents."""
    return translate(folded, CYRILLIC_LETTERS, LATIN_LETTERS)


def normalized_edit_distance(left: Column, right: Column) -> Column:
    """Return the Levenshtein distance divided by the longer length: 0 if identical, 1 if completely different."""
    return levenshtein(left, right) / greatest(length(left), length(right), lit(1))


def tokenize_name(folded: Column) -> Column:
    """Split a folded name into distinct tokens. An empty name yields an empty array."""
    return array_distinct(array_remove(split(folded, " "), ""))


def ngrams(text: Column, size: int) -> Column:
    """Return the distinct character n-grams of length ``size``, or an empty array if the text is shorter."""
    starts = sequence(lit(1), length(text) - size + 1)
    distinct_ngrams = array_distinct(
        transform(starts, lambda start: text.substr(start, lit(size)))
    )
    return when(length(text) >= size, distinct_ngrams).otherwise(
        array().cast("array<string>")
    )


def _lowercase_and_strip_accents(names: pa.Array) -> pa.Array:
    """Lowercase names and strip their accents, once per distinct name in the batch.

    Runs in Python because Spark has no built-in Unicode normalization.
    """

    def strip_accents(name: str) -> str:
        decomposed = unicodedata.normalize("NFD", name)
        return "".join(
            char for char in decomposed if unicodedata.category(char)[0] != "M"
        )

    encoded = names.dictionary_encode()
    normalized = [
        (name if name.isascii() else strip_accents(name)).lower()
        for name in encoded.dictionary.to_pylist()
    ]
    return pa.array(normalized, pa.string()).take(encoded.indices)
