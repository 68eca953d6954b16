"""Helpers for comparing results as multisets of rows."""

import math
from collections import Counter


def rows_of(df):
    """Collect a DataFrame's rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def _to_hashable(value):
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value


def _row_sort_key(row):
    exact_key = repr([None if isinstance(value, float) else value for value in row])
    return exact_key, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _is_close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual, expected, columns):
    """Assert that the rows match on ``columns``, ignoring row order and small floating-point differences."""
    actual_counts, expected_counts = (
        Counter(tuple(_to_hashable(row[name]) for name in columns) for row in rows)
        for rows in (actual, expected)
    )
    extra, missing = (
        sorted(diff.elements(), key=_row_sort_key)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert len(extra) == len(
        missing
    ), f"{columns}\nunexpected: {extra[:5]}\nmissing: {missing[:5]}"
    for extra_row, missing_row in zip(extra, missing):
        assert all(
            map(_is_close, extra_row, missing_row)
        ), f"{columns}\nunexpected: {extra_row}\nmissing: {missing_row}"
