"""Format-preserving pseudonymization of PII, using only built-in Spark functions.

Each value is parsed as a mixed-radix number, with radices chosen so that every number represents a
valid value of the same format. A keyed Feistel network permutes that number, and the result is
rendered in the original layout. Equal values therefore get the same pseudonym in every document,
regardless of punctuation, distinct values never collide, and anyone with the secret can restore the
text. No lookup table or shuffle is needed.

Some layouts cannot represent every value unambiguously. 25/12/1984 is clearly day-first, but a
pseudonym such as 03/04/2001 would be restored as month-first. A result that would be detected as
another format is therefore permuted again until the format matches (cycle walking; Black and Rogaway,
2002). Only these values get pseudonyms that are inconsistent across layouts.

The formats have small domains, so this obfuscates values but is not a certified cipher. The key
appears as a literal in the query plan: keep plans and event logs as private as the secret.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    format_string,
    least,
    left,
    lit,
    overlay,
    pmod,
    raise_error,
    regexp_extract_all,
    reverse,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_to_date,
    when,
    xxhash64,
    zip_with,
)

from touchline.functions.arrays import bind
from touchline.operators.rows import unique_column_name

CIPHER_ROUNDS = 10
# Each cycle-walking step succeeds for at least 40% of values, so fewer than 1 in 10**22 reach this limit.
MAX_STEPS = 100
MIN_DATE = "1900-01-01"
# Encodes the 73,049 days from 1900 to 2099 as two mixed-radix digits.
DAY_RADICES = (17, 4297)
MONTH_PATTERN = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
# May is omitted because its short and full names are the same.
SHORT_MONTH_PATTERN = "(?:Jan|Feb|Mar|Apr|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"


class PiiFormat(NamedTuple):
    """The regex, parser and formatter for a type of PII. Every match of ``pattern`` must contain a digit or ``@``."""

    kind: str
    pattern: str
    # Parses a value into an array of (digit, radix) structs, or null if the value is invalid.
    read: Callable[[Column], Column]
    # Renders new digits in the layout of the original value.
    write: Callable[[Column, Column], Column]


def _place(digit: Column, radix: Column | int) -> Column:
    return struct(
        digit.cast("int").alias("digit"), lit(radix).cast("int").alias("radix")
    )


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]"), 0).cast("array<int>")


def _with_decimal_radix(digits: Column) -> Column:
    return transform(digits, lambda digit: _place(digit, 10))


def _interleave(gaps: Column, replacements: Column) -> Column:
    return array_join(
        zip_with(
            gaps, replacements, lambda gap, replacement: concat_ws("", gap, replacement)
        ),
        "",
    )


def _replace_last_digits(value: Column, digits: Column) -> Column:
    """Replace the last digits of ``value`` with ``digits``, preserving all other characters."""
    leading_digits = F.slice(
        _extract_digits(value), 1, size(_extract_digits(value)) - size(digits)
    )
    return _interleave(
        split(value, "[0-9]"), concat(leading_digits, digits).cast("array<string>")
    )


def _luhn_sum(digits: Column) -> Column:
    weighted = transform(
        reverse(digits),
        lambda d, i: when((i % 2 == 1) & (d < 9), d * 2 % 9).otherwise(d),
    )
    return aggregate(weighted, lit(0), lambda total, digit: total + digit)


def _parse_card(value: Column) -> Column:
    """Parse a card number, excluding the first digit (the card network, which is preserved) and the check digit."""
    return _with_decimal_radix(
        F.slice(_extract_digits(value), 2, size(_extract_digits(value)) - 2)
    )


def _format_card(value: Column, digits: Column) -> Column:
    """Format a card number, preserving its Luhn remainder so valid numbers stay valid and mistyped ones invalid."""
    with_zero_check = concat(
        F.slice(_extract_digits(value), 1, 1), digits, array(lit(0))
    )
    check_digit = pmod(
        _luhn_sum(_extract_digits(value)) - _luhn_sum(with_zero_check), lit(10)
    )
    return _replace_last_digits(value, concat(digits, array(check_digit)))


def _extract_base36_digits(value: Column) -> Column:
    """Extract ASCII digits as 0 to 9 and ASCII letters as 10 to 35."""
    chars = regexp_extract_all(value, lit("[0-9A-Za-z]"), 0)
    return transform(chars, lambda char: conv(char, 36, 10).cast("int"))


def _iban_remainder(value: Column) -> Column:
    base36_digits = _extract_base36_digits(
        concat(substr(value, lit(5)), left(value, lit(4)))
    )
    return aggregate(
        base36_digits,
        lit(0),
        lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97,
    )


def _parse_iban(value: Column) -> Column:
    is_valid = (_iban_remainder(value) == 1) & substring(value, 3, 2).between(
        "02", "98"
    )
    return when(is_valid, _with_decimal_radix(_extract_digits(substr(value, lit(5)))))


def _format_iban(value: Column, digits: Column) -> Column:
    return bind(
        overlay(_replace_last_digits(value, digits), lit("00"), 3),
        lambda with_zero_check: overlay(
            with_zero_check,
            format_string("%02d", 98 - _iban_remainder(with_zero_check)),
            3,
        ),
    )


def _parse_ssn(value: Column) -> Column:
    """Parse an SSN. The area must be 001 to 899, excluding 666, and the group and serial must be nonzero."""
    area, group, serial = (split(value, "-")[i].cast("int") for i in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    radix_digits = (
        _place(area - 1 - (area > 666).cast("int"), 898),
        _place(group - 1, 99),
        _place(serial - 1, 9999),
    )
    return when(is_valid, array(*radix_digits))


def _format_ssn(value: Column, digits: Column) -> Column:
    area = digits[0] + 1 + (digits[0] >= 665).cast("int")
    return format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)


def _parse_phone(value: Column) -> Column:
    """Parse up to ten trailing digits, so a North American number maps consistently with or without a country code."""
    n_digits = size(_extract_digits(value))
    n_changed = when(value.startswith("+"), least(n_digits - 1, lit(10))).otherwise(10)
    return when(
        n_digits.between(8, 15),
        _with_decimal_radix(F.slice(_extract_digits(value), -n_changed, n_changed)),
    )


def _octet_floor(octet: Column) -> Column:
    """Return the smallest octet with the same number of digits, used to preserve the address length."""
    return when(octet >= 100, 100).when(octet >= 10, 10).otherwise(0)


def _split_octets(value: Column) -> Column:
    return split(value, r"\.").cast("array<int>")


def _parse_ip_address(value: Column) -> Column:
    def encode_octet(octet: Column) -> Column:
        return _place(
            octet - _octet_floor(octet),
            when(octet >= 100, 156).when(octet >= 10, 90).otherwise(10),
        )

    is_valid = (array_max(_split_octets(value)) <= 255) & ~value.rlike(r"\b0[0-9]")
    return when(is_valid, transform(_split_octets(value), encode_octet))


def _format_ip_address(value: Column, digits: Column) -> Column:
    octets = zip_with(
        _split_octets(value), digits, lambda octet, digit: _octet_floor(octet) + digit
    )
    return array_join(octets.cast("array<string>"), ".")


def _parse_email(value: Column) -> Column:
    """Parse the ASCII letters and digits of the local part. Letter case and the domain are preserved."""
    base36_digits = _extract_base36_digits(substring_index(value, "@", 1))
    return transform(
        base36_digits,
        lambda n: when(n > 9, _place(n - 10, 26)).otherwise(_place(n, 10)),
    )


def _format_email(value: Column, digits: Column) -> Column:
    def replace_char(old_char: Column, digit: Column) -> Column:
        return F.char(
            when(old_char >= "a", ord("a"))
            .when(old_char >= "A", ord("A"))
            .otherwise(ord("0"))
            + digit
        )

    local_part = substring_index(value, "@", 1)
    chars = zip_with(
        regexp_extract_all(local_part, lit("[0-9A-Za-z]"), 0), digits, replace_char
    )
    return concat_ws(
        "@",
        _interleave(split(local_part, "[0-9A-Za-z]"), chars),
        substring_index(value, "@", -1),
    )


def _parse_date(layout: str, value: Column) -> Column:
    high, low = DAY_RADICES
    return bind(
        datediff(try_to_date(value, layout), lit(MIN_DATE)),
        lambda day: when(
            day.between(0, high * low - 1),
            array(_place(day / low, high), _place(day % low, low)),
        ),
    )


def _format_date(layout: str, value: Column, digits: Column) -> Column:
    return date_format(
        date_add(lit(MIN_DATE), digits[0] * DAY_RADICES[1] + digits[1]), layout
    )


def _parse_timestamp(value: Column) -> Column:
    """Parse only the date part, so it maps like a standalone date and the time of day is preserved."""
    return _parse_date("yyyy-MM-dd", substring(value, 1, 10))


def _format_timestamp(value: Column, digits: Column) -> Column:
    return overlay(value, _format_date("yyyy-MM-dd", value, digits), 1)


def make_date_format(pattern: str, layout: str) -> PiiFormat:
    """Create a format for dates from 1900 to 2099 in a Spark datetime ``layout``. All layouts share one permutation."""
    return PiiFormat(
        "date", pattern, partial(_parse_date, layout), partial(_format_date, layout)
    )


FORMATS = (
    PiiFormat(
        "email",
        r"[\p{L}0-9._%+-]{1,64}+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++){1,16}",
        _parse_email,
        _format_email,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)",
        _parse_iban,
        _format_iban,
    ),
    PiiFormat(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _parse_card,
        _format_card,
    ),
    PiiFormat("social_security", r"\d{3}-\d\d-\d{4}", _parse_ssn, _format_ssn),
    PiiFormat(
        "ip_address",
        r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)",
        _parse_ip_address,
        _format_ip_address,
    ),
    PiiFormat(
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d{1,3}(?:[ -]?\d){7,12}(?!\.\d)",
        _parse_phone,
        _replace_last_digits,
    ),
    make_date_format(r"\d{4}-\d\d-\d\d", "yyyy-MM-dd"),
    PiiFormat("date", r"\d{4}-\d\d-\d\dT\d\d", _parse_timestamp, _format_timestamp),
    make_date_format(r"\d{4}/\d\d/\d\d", "yyyy/MM/dd"),
    make_date_format(r"(?:1[3-9]|[23]\d)/\d\d/\d{4}", "dd/MM/yyyy"),
    make_date_format(r"(?:1[3-9]|[23]\d)/[1-9]/\d{4}", "d/M/yyyy"),
    make_date_format(r"\d\d/\d\d/\d{4}", "MM/dd/yyyy"),
    make_date_format(r"(?:[1-9]/[1-9]\d?|1[0-2]/[1-9])/\d{4}", "M/d/yyyy"),
    make_date_format(r"\d\d\.\d\d\.\d{4}", "dd.MM.yyyy"),
    make_date_format(rf"{MONTH_PATTERN} [1-9]\d?, \d{{4}}", "MMMM d, yyyy"),
    make_date_format(rf"[1-9]\d? {MONTH_PATTERN} \d{{4}}", "d MMMM yyyy"),
    make_date_format(rf"{SHORT_MONTH_PATTERN} [1-9]\d?, \d{{4}}", "MMM d, yyyy"),
    make_date_format(rf"[1-9]\d? {SHORT_MONTH_PATTERN} \d{{4}}", "d MMM yyyy"),
    make_date_format(rf"\d\d-(?:{SHORT_MONTH_PATTERN}|May)-\d{{4}}", "dd-MMM-yyyy"),
)


def pseudonymize(
    documents: DataFrame,
    secret: str,
    formats: Sequence[PiiFormat] = FORMATS,
    text_column: str = "text",
) -> DataFrame:
    """Replace the PII in each text and add ``pseudonyms``, the ``kind`` and ``value`` of each pseudonym in text order.

    Values are matched left to right and must not be adjacent to a letter or digit. Earlier formats
    take precedence. Matches that fail validation, such as 30 February, are left unchanged. Null text
    stays null, and null or empty text has no pseudonyms. Texts are scanned in full, and each input row
    produces one output row, including duplicates. Other columns pass through, except that an existing
    ``pseudonyms`` column is overwritten.
    """
    return _replace_identifiers(documents, secret, formats, text_column, direction=1)


def restore(
    documents: DataFrame,
    secret: str,
    formats: Sequence[PiiFormat] = FORMATS,
    text_column: str = "text",
) -> DataFrame:
    """Reverse ``pseudonymize``, given the same secret and formats."""
    return _replace_identifiers(
        documents, secret, formats, text_column, direction=-1
    ).drop("pseudonyms")


def permute(start: Column, radices: Column, key: Column, direction: int = 1) -> Column:
    """Apply a Feistel network keyed by ``key`` to the digits in ``start``, or its inverse if ``direction`` is -1.

    The two halves are the even and odd positions. Each round adds an offset to every digit of one
    half, modulo its radix. The offsets are derived from a keyed hash of the other half.
    """

    def apply_round(digits: Column, round_index: Column) -> Column:
        def shift_digit(seed: Column, digit: Column, i: Column) -> Column:
            radix = radices[i]
            shifted = pmod(
                digit + direction * pmod(xxhash64(seed, i), radix), radix
            ).cast("int")
            return when(i % 2 == round_index % 2, shifted).otherwise(digit)

        fixed_half = F.filter(digits, lambda _, i: i % 2 != round_index % 2)
        message = concat(array(round_index), radices, fixed_half).cast("array<string>")
        return bind(
            sha2(concat_ws(",", key, message), 256),
            lambda seed: transform(
                digits, lambda digit, i: shift_digit(seed, digit, i)
            ),
        )

    return aggregate(lit(list(range(CIPHER_ROUNDS))[::direction]), start, apply_round)


def _cycle_walk(
    start: Column,
    step: Callable[[Column], Column],
    try_format: Callable[[Column], Column],
) -> Column:
    """Apply ``step`` to ``start`` one or more times and return the first non-null result of ``try_format``."""

    def make_state(digits: Column, value: Column) -> Column:
        return struct(digits.alias("digits"), value.alias("value"))

    def advance(state: Column, _: Column) -> Column:
        next_state = bind(
            step(state["digits"]), lambda digits: make_state(digits, try_format(digits))
        )
        return when(state["value"].isNull(), next_state).otherwise(state)

    final_state = aggregate(
        array_repeat(lit(0), MAX_STEPS),
        make_state(start, lit(None).cast("string")),
        advance,
    )
    return coalesce(
        final_state["value"],
        raise_error("A format's pattern matches too few of the values that it writes"),
    )


def _replace_identifiers(
    documents: DataFrame,
    secret: str,
    formats: Sequence[PiiFormat],
    text_column: str,
    direction: int,
) -> DataFrame:
    if not secret:
        raise ValueError("The secret must not be empty")
    key = hashlib.sha256(secret.encode()).hexdigest()
    pii_pattern = (
        "(?<![0-9A-Za-z])(?:"
        + "|".join(f"(?:{fmt.pattern})" for fmt in formats)
        + ")(?![0-9A-Za-z])"
    )

    def find_format_index(value: Column) -> Column:
        return coalesce(
            *(
                when(value.rlike(f"^(?:{fmt.pattern})$"), i)
                for i, fmt in enumerate(formats)
            )
        )

    def build_replacement(value: Column, format_index: Column) -> Column:
        kind = lit([fmt.kind for fmt in formats])[format_index]

        def dispatch_by_format(build_expr: Callable[[PiiFormat], Column]) -> Column:
            return coalesce(
                *(
                    when(format_index == i, build_expr(fmt))
                    for i, fmt in enumerate(formats)
                )
            )

        def try_format(digits: Column) -> Column:
            candidate = dispatch_by_format(lambda fmt: fmt.write(value, digits))
            return bind(
                candidate,
                lambda new_value: when(
                    find_format_index(new_value) == format_index, new_value
                ),
            )

        def replace_if_valid(radix_digits: Column) -> Column:
            def run_cycle_walk(radices: Column) -> Column:
                step = partial(
                    permute,
                    radices=radices,
                    key=concat(lit(key), kind),
                    direction=direction,
                )
                return _cycle_walk(radix_digits["digit"], step, try_format)

            replaced = struct(
                kind.alias("kind"),
                bind(radix_digits["radix"], run_cycle_walk).alias("value"),
            )
            unchanged = struct(
                lit(None).cast("string").alias("kind"), value.alias("value")
            )
            return when(size(radix_digits) > 0, replaced).otherwise(unchanged)

        return bind(dispatch_by_format(lambda fmt: fmt.read(value)), replace_if_valid)

    def replace_match(value: Column) -> Column:
        return bind(
            find_format_index(value),
            lambda format_index: build_replacement(value, format_index),
        )

    text = col(text_column)
    temp_column = unique_column_name(documents, "_values")
    matches = when(
        text.rlike("[0-9@]"), regexp_extract_all(text, lit(pii_pattern), 0)
    ).otherwise(array())
    replacements = col(temp_column)
    new_text = when(
        size(replacements) > 0,
        _interleave(split(text, pii_pattern), replacements["value"]),
    ).otherwise(text)
    return (
        documents.withColumn(temp_column, transform(matches, replace_match))
        .withColumns(
            {
                text_column: new_text,
                "pseudonyms": F.filter(replacements, lambda x: x["kind"].isNotNull()),
            }
        )
        .drop(temp_column)
    )
