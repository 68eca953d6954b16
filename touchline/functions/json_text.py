"""Strict parsing of JSON documents stored in a string column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    from_json,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_replace,
    reverse,
    size,
    substr,
    transform,
    transform_keys,
    transform_values,
    try_element_at,
    when,
    xxhash64,
)

from touchline.functions.arrays import (
    bind,
    typed_lit,
    deduplicate_by_key,
    has_duplicates,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

STRING_MARKER = "s"
# Maps a value's first character (after ``mark_strings``) to its JSON type; anything else is a number.
_TYPE_BY_FIRST_CHARACTER = {
    STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def _parse_with_envelope(text: Column, data_type: str) -> Column:
    """Wrap ``text`` in an envelope and parse it, because ``from_json`` alone ignores content after the first value.

    The envelope ends with a sentinel key that the input cannot forge: the hash of the input.
    """
    envelope = concat(
        lit('{"values":{"text":'),
        text,
        lit(',"'),
        _envelope_checksum(text),
        lit('":null}}'),
    )
    return from_json(
        envelope, f"values map<string, {data_type}>, error string", _STRICT_JSON_OPTIONS
    )


def _envelope_checksum(text: Column) -> Column:
    return xxhash64(text).cast("string")


def _is_clean_parse(envelope: Column, text: Column) -> Column:
    has_expected_keys = map_keys(envelope["values"]) == array(
        lit("text"), _envelope_checksum(text)
    )
    return (envelope["error"].isNull() & has_expected_keys).eqNullSafe(True)


def is_valid_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one well-formed JSON value."""
    return bind(
        _parse_with_envelope(text, "string"),
        lambda envelope: _is_clean_parse(envelope, text),
    )


def decode_json(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, returning null for invalid JSON. Fields with mismatched types become null.

    Documents are parsed a second time only if the first attempt fails, to distinguish malformed
    JSON from a schema mismatch.
    """
    return bind(
        _parse_with_envelope(text, data_type),
        lambda envelope: when(
            _is_clean_parse(envelope, text) | is_valid_json(text),
            envelope["values"]["text"],
        ),
    )


def decode_records(text: Column) -> Column:
    """Parse a JSON array of objects into string-to-string maps; return null for any other document."""

    def validate_records(records: Column) -> Column:
        return when(
            size(array_compact(records)) == size(records),
            transform(records, _keep_last_per_key),
        )

    return bind(decode_json(text, "array<map<string, string>>"), validate_records)


def mark_strings(text: Column) -> Column:
    """Prefix every JSON string and key with ``STRING_MARKER`` so types remain distinguishable after parsing."""
    return regexp_replace(text, r'"((?:[^"\\]++|\\.)*+"?)', f'"{STRING_MARKER}$1')


def infer_field_types(marked_value: Column) -> Column:
    """Map each key of an object from ``mark_strings`` output to its JSON type; return null for non-objects."""

    def infer_json_type(_: Column, value: Column) -> Column:
        types = typed_lit(_TYPE_BY_FIRST_CHARACTER, "map<string, string>")
        return coalesce(
            when(value.isNull(), "null"),
            try_element_at(types, value.substr(1, 1)),
            lit("number"),
        )

    fields = from_json(
        when(marked_value.startswith("{"), marked_value), "map<string, string>"
    )
    field_types = transform_values(bind(fields, _keep_last_per_key), infer_json_type)
    return transform_keys(
        field_types, lambda key, _: substr(key, lit(len(STRING_MARKER) + 1))
    )


def _keep_last_per_key(record: Column) -> Column:
    """Deduplicate map keys, keeping the last value as most JSON parsers do. Spark retains all duplicates."""

    def build_deduplicated_map(entries: Column) -> Column:
        return map_from_entries(deduplicate_by_key(entries, lambda entry: entry["key"]))

    return when(
        has_duplicates(map_keys(record)),
        bind(reverse(map_entries(record)), build_deduplicated_map),
    ).otherwise(record)
