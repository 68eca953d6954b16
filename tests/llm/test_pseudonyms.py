import datetime
import ipaddress
import re

import pytest
from pyspark.sql.functions import lit

from tests.llm import plain
from touchline.llm.jobs import SECRET_CONF_KEY, pseudonymize_documents
from touchline.llm.pseudonyms import pseudonymize, restore

# The secret and all PII in this file are synthetic test data.
SECRET = "made-up secret"
PII_SAMPLES = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "3782 822463 10005",
    ],
    "iban": [
        "GB82 WEST 1234 5698 7654 32",
        "GB82WEST12345698765432",
        "DE89370400440532013000",
    ],
    "social_security": ["123-45-6789", "899-99-9999"],
    "phone": ["+1 (202) 555-0143", "202-555-0143", "+44 20 7946 0958", "+4930901820"],
    "ip_address": ["192.0.2.17", "10.200.30.255"],
    "email": [
        "Jane.Doe42@mail.example.com",
        "jane.doe42@mail.example.com",
        "josé@example.org",
    ],
    "date": [
        "1984-02-29",
        "02/29/1984",
        "29.02.1984",
        "February 29, 1984",
        "29 February 1984",
    ],
}
NON_PII_TEXT = "2021-02-30 1850-01-01 000-12-3456 666-12-3456 256.1.1.1 1.2.3.4.5 GB00WEST12345698765432 v2.0 a4111111111111111"


def digits(value):
    return re.sub(r"\D", "", value)


def luhn_remainder(value):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits(value)))
        )
        % 10
    )


def shape(value):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", value)))


def rewrite_texts(spark, texts, secret=SECRET, rewrite=pseudonymize):
    return [
        row.text
        for row in sorted(rewrite(plain.documents(spark, texts), secret).collect())
    ]


@pytest.fixture(scope="module")
def pseudonyms(spark):
    """Pseudonymize each ``PII_SAMPLES`` value in a separate document and return the pseudonyms by PII type."""
    texts = [
        f"Write to {value}, or call."
        for values in PII_SAMPLES.values()
        for value in values
    ]
    pseudonyms_by_type = {pii_type: [] for pii_type in PII_SAMPLES}
    for row in sorted(pseudonymize(plain.documents(spark, texts), SECRET).collect()):
        [(pii_type, value)] = row.pseudonyms
        assert row.text == f"Write to {value}, or call."
        pseudonyms_by_type[pii_type].append(value)
    return pseudonyms_by_type


def test_pseudonymization_changes_values_and_preserves_format(pseudonyms):
    for pii_type, values in PII_SAMPLES.items():
        for value, pseudonym in zip(values, pseudonyms[pii_type], strict=True):
            assert value != pseudonym and (
                shape(value) == shape(pseudonym) or "February" in value
            )


def test_pseudonyms_preserve_checksums_and_validity(pseudonyms):
    assert [luhn_remainder(card) for card in pseudonyms["card"]] == [0, 0, 1, 0]
    for iban in pseudonyms["iban"]:
        assert (
            int(
                "".join(
                    str(int(char, 36))
                    for char in (iban[4:] + iban[:4]).replace(" ", "")
                )
            )
            % 97
            == 1
        )
    assert all(ipaddress.ip_address(address) for address in pseudonyms["ip_address"])


def test_pseudonyms_are_consistent_across_documents_and_formats(pseudonyms):
    for pii_type in ("card", "iban", "phone"):
        assert digits(pseudonyms[pii_type][0]).endswith(digits(pseudonyms[pii_type][1]))
    assert pseudonyms["email"][0].lower() == pseudonyms["email"][1]
    date_formats = ["%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y", "%B %d, %Y", "%d %B %Y"]
    assert (
        len(set(map(datetime.datetime.strptime, pseudonyms["date"], date_formats))) == 1
    )


def test_date_pseudonym_is_consistent_in_timestamp_and_slash_formats(spark):
    iso_date, *variants = rewrite_texts(
        spark, ["1984-02-29", "1984-02-29T23:59:01Z", "1984/02/29"]
    )
    assert iso_date != "1984-02-29" and variants == [
        f"{iso_date}T23:59:01Z",
        iso_date.replace("-", "/"),
    ]


def test_day_first_dates_stay_unambiguous_and_round_trip(spark):
    days = [
        datetime.date(1900, 1, 1) + datetime.timedelta(offset)
        for offset in [*range(12, 73_049, 97), 73_048]
    ]
    dates = [f"{day:%d/%m/%Y}" for day in days if day.day > 12] + [
        f"29/02/{year}" for year in range(1904, 2100, 4)
    ]
    texts = [
        " ".join(dates),
        "29/02/1900 29/02/1985 31/04/2000 13/13/2000 25/12/1899 25/12/2100 32/01/2000",
    ]
    pseudonymized = rewrite_texts(spark, texts)
    date_pseudonyms = pseudonymized[0].split()
    assert pseudonymized[1] == texts[1] and len(set(date_pseudonyms)) == len(set(dates))
    assert all(
        datetime.datetime.strptime(date, "%d/%m/%Y").day > 12
        for date in date_pseudonyms
    )
    assert sum(old == new for old, new in zip(dates, date_pseudonyms, strict=True)) < 6
    assert rewrite_texts(spark, pseudonymized, rewrite=restore) == texts


def test_restricted_date_formats_are_consistent_where_possible_and_always_round_trip(
    spark,
):
    date_formats = {
        "{0:%d/%m/%Y}": lambda day: day.day > 12,
        "{0.day}/{0.month}/{0.year}": lambda day: day.day > 12 and day.month < 10,
        "{0.month}/{0.day}/{0.year}": lambda day: min(day.day, day.month) < 10,
        "{0:%b} {0.day}, {0.year}": lambda day: day.month != 5,
        "{0.day} {0:%b %Y}": lambda day: day.month != 5,
        "{0:%d-%b-%Y}": lambda day: True,
    }
    days = [
        datetime.date(1900, 1, 1) + datetime.timedelta(offset)
        for offset in range(0, 73_049, 241)
    ]
    texts = [
        "; ".join(map(fmt.format, filter(is_supported, days)))
        for fmt, is_supported in date_formats.items()
    ]
    *pseudonymized, iso_text = rewrite_texts(spark, [*texts, " ".join(map(str, days))])
    pseudonym_by_date = dict(
        zip(days, map(datetime.date.fromisoformat, iso_text.split()), strict=True)
    )
    for (fmt, is_supported), text in zip(date_formats.items(), pseudonymized):
        actual = dict(zip(filter(is_supported, days), text.split("; "), strict=True))
        assert len(set(actual.values())) == len(actual) and not any(
            actual[day] == fmt.format(day) for day in actual
        )
        assert all(
            actual[day] == fmt.format(pseudonym_by_date[day])
            for day in actual
            if is_supported(pseudonym_by_date[day])
        )
    assert rewrite_texts(spark, pseudonymized, rewrite=restore) == texts


def test_pseudonymization_is_a_keyed_permutation_of_the_format_domain(spark):
    addresses = [".".join(f"{number:04}") for number in range(10_000)]
    texts = [" ".join(addresses[start::8]) for start in range(8)]
    first, second = (
        " ".join(rewrite_texts(spark, texts, secret)).split()
        for secret in (SECRET, "another")
    )
    assert sorted(first) == sorted(second) == addresses
    assert sum(a == b for a, b in zip(first, second)) < 10


def test_restore_recovers_original_texts(spark):
    days = [
        datetime.date(1900, 1, 1) + datetime.timedelta(offset)
        for offset in [*range(0, 73_049, 211), 73_048]
    ]
    ssns = [f"{area:03}-01-9999" for area in range(1, 900)]
    texts = [
        *plain.EDGE_CASE_TEXTS,
        "; ".join(sum(PII_SAMPLES.values(), [NON_PII_TEXT])),
        " ".join(map(str, days + ssns)),
    ]
    assert rewrite_texts(spark, rewrite_texts(spark, texts), rewrite=restore) == texts


def test_preserves_edge_case_texts_non_pii_and_extra_columns(spark):
    rows = [
        *enumerate(
            [*plain.EDGE_CASE_TEXTS, NON_PII_TEXT, "1" * 50_000, "a." * 20_000 + "@"]
        ),
        (4, "a"),
        (None, "a"),
    ]
    docs = plain.documents(spark, rows).withColumns(
        {"pseudonyms": lit("old"), "_values": lit("mine")}
    )
    assert [tuple(row) for row in pseudonymize(docs, SECRET).collect()] == [
        (*row, [], "mine") for row in rows
    ]
    assert pseudonymize(docs.limit(0), SECRET).isEmpty()


def test_job_replaces_all_pii_without_shuffles_or_python_udfs(
    spark, corpus_dir, corpus_texts
):
    session = spark.newSession()
    with pytest.warns(UserWarning, match="anyone can reverse"):
        pseudonymize_documents(session, corpus_dir)
    session.conf.set(SECRET_CONF_KEY, SECRET)
    result = pseudonymize_documents(session, corpus_dir)
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b",
        re.IGNORECASE,
    )
    rows = result.collect()
    for row in rows:
        pii_values = pii_pattern.findall(corpus_texts[row.doc_id] or "")
        assert row.n_replaced == len(pii_values) and not any(
            value in row.text for value in pii_values
        )
        assert pii_pattern.sub("", row.text or "") == pii_pattern.sub(
            "", corpus_texts[row.doc_id] or ""
        )
    assert len(rows) == len(corpus_texts) and any(row.n_replaced for row in rows)
    assert not re.search(
        "Exchange|Python|Arrow|Pandas", plain.get_physical_plan(result)
    )
