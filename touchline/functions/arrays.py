"""Array expressions for work that never leaves one document and therefore needs no shuffle."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    expr,
    get,
    size,
    sort_array,
    struct,
    transform,
)


def typed_lit(value: object, data_type: str) -> Column:
    """Nested lists and dicts as one literal of the given type."""
    return expr(typed_lit_sql(value, data_type))


def typed_lit_sql(value: object, data_type: str) -> str:
    """``constant`` as SQL text. The two characters that SQL would interpret are written as JSON escapes."""
    text = json.dumps(value).replace("'", r"\u0027").replace("$", r"\u0024")
    return f"from_json(r'{text}', '{data_type}')"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however many lambdas and branches mention it."""
    return transform(array(value), lambda bound: use(bound))[0]


def lookup_by_key(keys: Column, values: Column, key: Column | str) -> Column:
    """The item of ``values`` that stands where ``key`` first stands in ``keys``; null if it is null or absent."""
    return get(values, array_position(keys, key).cast("int") - 1)


def has_duplicates(values: Column) -> Column:
    """Whether some non-null value occurs twice."""
    present = array_compact(values)
    return size(array_distinct(present)) < size(present)


def deduplicate_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """The first item of every key, in the original order. Null keys count as one key.

    ``items`` is read once per kept item, so pass a column or a bound value, not a computation.
    """
    by_key = sort_array(
        transform(
            items, lambda item, at: struct(key(item).alias("key"), at.alias("at"))
        )
    )

    def firsts(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda entry, i: (i == 0)
            | ~entry["key"].eqNullSafe(get(ordered, i - 1)["key"]),
        )

    return transform(sort_array(bind(by_key, firsts)["at"]), lambda at: items[at])
