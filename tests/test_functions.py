"""Unit tests for column expressions on individual values."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, get, lit, transform

from tests.support.made_up import MALFORMED_FEEDS
from tests.support.plain_archive import INVALID, parse_json
from touchline.functions import cells, json_text, measures, names
from touchline.functions.arrays import deduplicate_by_key
from touchline.operators.column_types import infer_types


@pytest.fixture
def apply(spark):
    def evaluate(function, values, data_type="string"):
        df = spark.createDataFrame(
            [(value,) for value in values], f"value {data_type}"
        ).coalesce(1)
        return [row[0] for row in df.select(function(col("value"))).collect()]

    return evaluate


def test_parses_integers(apply):
    cases = {
        "1,234": 1234,
        "+7": 7,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "1.0": None,
        " 1": None,
        "1\n": None,
        "3*": None,
        "٣": None,
        "": None,
        None: None,
    }
    assert apply(cells.as_integer, cases) == list(cases.values())


def test_parses_decimals(apply):
    cases = {
        "+0.4": 0.4,
        "2": 2.0,
        ".5": 0.5,
        "7.": 7.0,
        "1E-2": 0.01,
        "1,000.5": 1000.5,
        "1d": None,
        "NaN": None,
        "Infinity": None,
        "25-123": None,
        ".": None,
    }
    assert apply(cells.as_decimal, cases) == list(cases.values())


@pytest.mark.parametrize(
    ("data_type", "reader"),
    [("bigint", cells.as_integer), ("double", cells.as_decimal)],
)
def test_batch_number_parsing_matches_per_cell_parsing(spark, data_type, reader):
    texts = [
        "1,234",
        "+7",
        "9223372036854775808",
        "1.0",
        " 1",
        "1 2",
        "",
        ",",
        ".5",
        "7.",
        "1E-2",
        "1d",
        "NaN",
        ".",
    ]
    df = spark.createDataFrame(
        [([left, "name", right],) for left in texts for right in texts],
        "line array<string>",
    )
    positions = lit([2, 0, None, 9])
    parsed_per_cell = transform(positions, lambda idx: reader(get("line", idx)))
    rows = df.select(
        cells.parse_numbers_at(col("line"), positions, data_type), parsed_per_cell
    ).collect()
    assert [row[0] for row in rows] == [row[1] for row in rows]


def test_as_text_preserves_values_except_null_markers(apply):
    assert apply(cells.as_text, ["DF,MF", "N/A", "na", "", "None"]) == [
        "DF,MF",
        None,
        "na",
        None,
        None,
    ]


def test_infer_types_uses_widest_cell_type(spark):
    columns = {
        "bigint": ["1,234", ""],
        "double": ["+0.4", "2"],
        "string": ["1", "1d"],
        "double, all null": ["NA"],
    }
    df = spark.createDataFrame(
        [(name, v) for name, values in columns.items() for v in values],
        "name string, value string",
    )
    assert {
        row.name: row.inferred_type for row in infer_types(df, ["name"]).collect()
    } == {n: n.split(",")[0] for n in columns}


def test_json_validation_is_strict(apply):
    texts = [*MALFORMED_FEEDS, '"text"', "01", '["\t"]', '["\\x"]', "[1] ", '{"a": 1}}']
    assert apply(json_text.is_valid_json, texts) == [
        parse_json(text) is not INVALID for text in texts
    ]


def test_decode_records_preserves_values_as_strings(apply):
    [records] = apply(
        json_text.decode_records,
        ['[{"a": " x\\u00e9 ", "A": 12, "b.c": true, "d": null, "e": ""}]'],
    )
    assert records == [{"a": " xé ", "A": "12", "b.c": "true", "d": None, "e": ""}]


def test_infer_field_types_distinguishes_quoted_and_unquoted_values(apply):
    text = r'{"a": "1", "b": 1e999, "c": "say \"x\"\\", "d": true, "e": null, "f": {"g": 1}, "": [], "h": 1, "h": ""}'
    [types] = apply(
        lambda value: json_text.infer_field_types(json_text.mark_strings(value)), [text]
    )
    assert types == {
        "a": "string",
        "b": "number",
        "c": "string",
        "d": "boolean",
        "e": "null",
        "f": "object",
        "": "array",
        "h": "string",
    }


def test_fold_normalizes_names_and_is_idempotent(apply):
    cases = {
        "José  NÚÑEZ ": "jose nunez",
        "José": "jose",
        "O&#039;Dell-Smith": "o dell smith",
        "ØŁĐẞÆ": "oldssae",
        "İ\xa0Йо": "i ио",
        "?!": "",
        None: None,
    }
    assert apply(names.fold, cases) == list(cases.values())
    assert apply(names.fold, cases.values()) == list(cases.values())


def test_transliterates_cyrillic_to_latin(apply):
    assert len(names.CYRILLIC_LETTERS) == len(names.LATIN_LETTERS)
    assert apply(names.latinized, ["иван петров"]) == ["ivan petrov"]


def test_full_name_preserves_whitespace_and_propagates_null(apply):
    assert apply(
        lambda first_name: names.full_name(first_name, lit("B")), ["A ", None]
    ) == ["A  B", None]


def test_prices_are_scaled_exactly(apply):
    assert apply(measures.scale_price, [55, 3], "bigint") == [5.5, 0.3]


def test_weeks_start_on_monday_in_utc(apply):
    timestamps = [
        datetime(2021, 9, 6, tzinfo=UTC),
        datetime(2021, 9, 5, 23, 59, 59, 999999, UTC),
        datetime(1969, 12, 28, 12, tzinfo=UTC),
    ]
    assert apply(measures.utc_week_start, timestamps, "timestamp") == [
        date(2021, 9, 6),
        date(2021, 8, 30),
        date(1969, 12, 22),
    ]


def test_deduplicate_by_key_preserves_order_and_treats_nulls_as_one_key(apply):
    deduplicated = apply(
        lambda items: deduplicate_by_key(items, lambda item: item % 10),
        [[12, 1, 2, None, 11, None, 3], []],
        "array<int>",
    )
    assert deduplicated == [[12, 1, None, 3], []]
