"""Column helpers for prices, per-90 rates, positions and UTC dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    date_sub,
    lit,
    pmod,
    substring_index,
    try_divide,
    unix_micros,
    weekday,
)

# Per-90 rates are unreliable below this many minutes.
MIN_MINUTES = 450

MICROS_PER_MINUTE = 60 * 1_000_000
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE


def scale_price(cost: Column, divisor: int = 10) -> Column:
    """Convert a price in tenths to a double. Division avoids the rounding error of multiplying by 0.1."""
    return cost / divisor


def per90(count: Column, minutes: Column) -> Column:
    """Return the count per 90 minutes played, or null if ``minutes`` is zero or null."""
    return try_divide(count * 90.0, minutes)


def primary_position(positions: Column) -> Column:
    """Return the first position in a comma-separated list such as ``MF,DF``."""
    return substring_index(positions, ",", 1)


def time_bucket(moment: Column, bucket_micros: int) -> Column:
    """Return the timestamp's bucket index, counting intervals of ``bucket_micros`` from the Unix epoch."""
    epoch_micros = unix_micros(moment)
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, lit(bucket_micros)), lit(bucket_micros)
    )


def utc_date(moment: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(time_bucket(moment, MICROS_PER_DAY).cast("int"))


def utc_week_start(moment: Column) -> Column:
    """Return the Monday that starts the timestamp's week in UTC."""
    day = utc_date(moment)
    return date_sub(day, weekday(day))
