"""Parse JSON documents into one row per record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    flatten,
    map_keys,
    transform,
    try_element_at,
)

from touchline.functions.json_text import decode_json, decode_records
from touchline.operators.rows import with_columns_computed_once, explode_once


def with_json_array(
    df: DataFrame, json_col: str, field: str | None, record_type: str
) -> DataFrame:
    """Add ``records``: the array under ``field``, or the top-level array if ``field`` is None. Null if invalid."""
    if field is None:
        records = decode_json(col(json_col), f"array<{record_type}>")
    else:
        records = decode_json(
            col(json_col), f"struct<`{field}`: array<{record_type}>>"
        )[field]
    return with_columns_computed_once(df, {"records": records})


def explode_records(df: DataFrame, records_col: str = "records") -> DataFrame:
    """Explode an array into one row per element, with ``record_idx`` and ``record``."""
    return explode_once(df, records_col, "record_idx", "record")


def explode_record_fields(df: DataFrame, records_col: str = "records") -> DataFrame:
    """Explode an array of maps into long format, with ``record_idx``, ``field`` and ``value``.

    A document's fields are the union of its records' keys. Fields missing from a record get a null value.
    """
    fields = array_distinct(
        flatten(transform(records_col, lambda record: map_keys(record)))
    )
    return (
        explode_records(
            with_columns_computed_once(df, {"_fields": fields}), records_col
        )
        .withColumn("field", explode("_fields"))
        .withColumn("value", try_element_at("record", "field"))
        .drop("_fields", "record")
    )


def json_array_table(
    df: DataFrame, json_col: str, field: str | None, record_type: str
) -> DataFrame:
    """Apply ``explode_records`` to the array parsed by ``with_json_array``. Invalid documents produce no rows."""
    return explode_records(
        with_json_array(df, json_col, field, record_type).drop(json_col)
    )


def json_records_table(df: DataFrame, json_col: str) -> DataFrame:
    """Parse records of unknown schema and apply ``explode_record_fields``. Only arrays of objects produce rows."""
    return explode_record_fields(
        with_columns_computed_once(df, {"records": decode_records(col(json_col))}).drop(
            json_col
        )
    )
