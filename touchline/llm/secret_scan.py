"""Incremental secret scanning backed by a ledger of scanned blobs, using only built-in Spark functions.

Each document version is content-addressed by the SHA-256 of its text, called its *blob*. The ledger is
a Parquet directory with one row per scanned (blob, rule version) pair, with or without findings. Only
pairs missing from the ledger are scanned, so duplicates, reverts and reruns need no rescan, and changing
a rule reruns only that rule. The ledger stores offsets, never the secrets themselves.

The ledger is append-only, each row is self-contained, and duplicate rows are harmless, so an
interrupted scan is safe to retry.
"""

from __future__ import annotations

import codecs
import hashlib
import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    create_map,
    decode,
    element_at,
    encode,
    inline,
    isnull,
    length,
    lit,
    make_valid_utf8,
    posexplode_outer,
    regexp_extract_all,
    rlike,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

from touchline.functions.arrays import bind
from touchline.llm.frames import quoted
from touchline.operators.joins import prepare_join_side, sparse_join
from touchline.operators.rows import (
    with_columns_computed_once,
    union_all,
    unique_column_name,
)
from touchline.session import checkpoint_and_measure
from touchline.sinks.folders import make_directory

LEDGER_SCHEMA = (
    "blob binary, rule_version string, spans array<struct<start: long, end: long>>"
)
PLACEHOLDER = "[REDACTED]"


class Rule(NamedTuple):
    """A secret detection rule. ``pattern`` is matched left to right, without overlap.

    The secret is the capture group ``group``, which must be at the end of the match. Secrets shorter
    than ``min_length`` characters are ignored. A finding spans only the secret unless ``whole_match``
    is set, in which case it includes the matched prefix, such as the variable name in an assignment.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return (
            f"{self.kind}-{hashlib.sha256(json.dumps(self).encode()).hexdigest()[:12]}"
        )


GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
RULES = (
    *GENERIC_RULES,
    Rule(
        "private_key",
        r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY)-----[A-Za-z0-9+/=\s]++-----END \1-----",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", 1, 6),
)


def find_secrets(
    documents: DataFrame,
    ledger_path: str,
    rules: Sequence[Rule] = RULES,
    text_column: str = "text",
) -> DataFrame:
    """Update the ledger and add ``blob`` and ``secrets`` columns to every row.

    Each secret has a ``kind`` and ``start`` and ``end`` code point offsets (end exclusive). Secrets are
    sorted by start, then by rule order, and secrets from different rules may overlap. Texts are scanned
    in full, and null text is treated as empty. Each input row produces one output row, including
    duplicates. Other columns, such as a path or revision, pass through, except that existing ``blob``
    and ``secrets`` columns are overwritten.
    """
    return _with_secret_spans(
        documents, ledger_path, rules, text_column, "blob", "secrets"
    )


def update_ledger(
    documents: DataFrame,
    ledger_path: str,
    rules: Sequence[Rule] = RULES,
    text_column: str = "text",
) -> int:
    """Scan the (blob, rule version) pairs missing from the ledger and return the number of blobs scanned.

    New texts with no duplicates are scanned without being shuffled. Only the remaining pending texts
    are shuffled, to deduplicate them before scanning.
    """
    make_directory(documents.sparkSession, ledger_path)
    texts = with_columns_computed_once(
        documents.select(col(text_column).alias("text")), {"blob": _blob("text")}
    )
    entries = _read_ledger(documents.sparkSession, ledger_path, rules)
    scanned_blobs = entries.groupBy("blob").agg(
        collect_set("rule_version").alias("seen")
    )
    all_rules = lit([rule.version for rule in rules])
    pending_rules = array_except(all_rules, coalesce("seen", array()))
    is_new_unique = isnull("seen") & (col("count") == 1)
    blobs, counts = checkpoint_and_measure(
        texts.groupBy("blob").count().join(scanned_blobs, "blob", "left"),
        blobs=count("*"),
        due=count_if(size(pending_rules) > 0),
        lone=count_if(is_new_unique),
    )
    pending_dfs = []
    if counts["lone"]:
        # Most blobs are new and unique on the first scan but few are later, so join against the smaller key set.
        key_filter, how = (
            (is_new_unique, "inner")
            if 2 * counts["lone"] < counts["blobs"]
            else (~is_new_unique, "anti")
        )
        blob_keys = prepare_join_side(blobs.filter(key_filter).select("blob"), 64)
        pending_dfs.append(
            sparse_join(texts, blob_keys, "blob", how).withColumn("due", all_rules)
        )
    if counts["due"] > counts["lone"]:
        remaining_blobs = blobs.filter(
            ~is_new_unique & (size(pending_rules) > 0)
        ).select("blob", pending_rules.alias("due"))
        remaining_texts = sparse_join(
            texts, prepare_join_side(remaining_blobs, 64 + 32 * size("due")), "blob"
        )
        pending_dfs.append(remaining_texts.dropDuplicates(["blob"]))
    if pending_dfs:
        _scan_blobs(union_all(pending_dfs), rules).write.mode("append").parquet(
            ledger_path
        )
    return counts["due"]


def redact_secrets(
    documents: DataFrame,
    ledger_path: str,
    rules: Sequence[Rule] = RULES,
    text_column: str = "text",
) -> DataFrame:
    """Replace secrets with a placeholder, merging overlaps. All rows and columns are kept, and null text stays null."""
    blob_column = unique_column_name(documents, "_blob")
    secrets_column = unique_column_name(documents, "_secrets")
    with_secrets = _with_secret_spans(
        documents, ledger_path, rules, text_column, blob_column, secrets_column
    )
    return with_secrets.withColumn(
        text_column, _redact_text(col(text_column), col(secrets_column))
    ).drop(blob_column, secrets_column)


def _with_secret_spans(
    documents: DataFrame,
    ledger_path: str,
    rules: Sequence[Rule],
    text_column: str,
    blob_column: str,
    secrets_column: str,
) -> DataFrame:
    update_ledger(documents, ledger_path, rules, text_column)
    rule_number = array_position(
        lit([rule.version for rule in rules]), col("rule_version")
    ).cast("int")

    def build_finding(span: Column) -> Column:
        kind = element_at(lit([rule.kind for rule in rules]), span["rule"])
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    findings = (
        _read_ledger(documents.sparkSession, ledger_path, rules)
        .select(
            col("blob").alias(blob_column), rule_number.alias("rule"), inline("spans")
        )
        .groupBy(blob_column)
        .agg(
            transform(
                sort_array(collect_set(struct("start", "rule", "end"))), build_finding
            ).alias(secrets_column)
        )
    )
    hashed_documents = documents.withColumn(blob_column, _blob(text_column)).drop(
        secrets_column
    )
    joined = sparse_join(
        hashed_documents,
        prepare_join_side(findings, 64 + 64 * size(secrets_column)),
        blob_column,
        "left",
    )
    return joined.select(
        *map(quoted, hashed_documents.columns),
        coalesce(secrets_column, array()).alias(secrets_column),
    )


def _redact_text(text: Column, secrets: Column) -> Column:
    """Redact the text by joining the gaps between secrets with placeholders.

    With starts and ends sorted independently, there is a gap wherever an end is at or before the next
    start. Gaps are sliced from UTF-32, whose fixed width avoids scanning the text to find an offset.
    """
    gap_starts = concat(array(lit(0)), sort_array(secrets["end"]).cast("array<int>"))
    gap_ends = concat(secrets["start"].cast("array<int>"), array(length(text)))

    def extract_gaps(utf32_text: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            gap_bytes = substring(utf32_text, 4 * start + 1, 4 * (end - start))
            return when(
                start <= end,
                decode(concat(lit(codecs.BOM_UTF32_BE), gap_bytes), "UTF-32"),
            )

        return zip_with(gap_starts, gap_ends, extract_gap)

    redacted = array_join(
        bind(encode(make_valid_utf8(text), "UTF-32"), extract_gaps), PLACEHOLDER
    )
    return when(size(secrets) > 0, redacted).otherwise(text)


def _blob(text_column: str) -> Column:
    return unhex(sha2(coalesce(col(text_column), lit("")), 256))


def _read_ledger(
    spark: SparkSession, ledger_path: str, rules: Sequence[Rule]
) -> DataFrame:
    entries = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
    return entries.filter(col("rule_version").isin([rule.version for rule in rules]))


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan each blob with the pending rules in its ``due`` column and return the ledger rows.

    Spark has no function that returns the offsets of all regex matches, so they are computed as a
    running sum of the lengths of the matches and the gaps between them.
    """

    def get_lengths(strings: Column, name: str) -> Column:
        return transform(strings, lambda s: length(s)).alias(name)

    def match_rule(rule: Rule) -> Column:
        pattern = lit(rule.pattern)
        lengths = arrays_zip(
            get_lengths(split("text", pattern), "gap"),
            get_lengths(regexp_extract_all("text", pattern, 0), "match"),
            get_lengths(regexp_extract_all("text", pattern, rule.group), "secret"),
        )
        matches = when(rlike("text", pattern), lengths).alias("matches")
        return when(
            array_contains("due", rule.version),
            struct(lit(rule.version).alias("rule_version"), matches),
        )

    running_window = (
        Window.partitionBy("blob", "rule_version")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    min_length = create_map(
        *(lit(item) for rule in set(rules) for item in (rule.version, rule.min_length))
    )
    is_whole_match = col("rule_version").isin(
        [rule.version for rule in rules if rule.whole_match]
    )
    span_length = when(is_whole_match, col("of.match")).otherwise(col("of.secret"))
    span = struct((col("end") - span_length).alias("start"), "end")
    return (
        blobs.select(
            "blob", inline(array_compact(array(*map(match_rule, dict.fromkeys(rules)))))
        )
        .repartition("blob")
        .select("blob", "rule_version", posexplode_outer("matches").alias("at", "of"))
        .withColumn("end", F.sum(col("of.gap") + col("of.match")).over(running_window))
        .groupBy("blob", "rule_version")
        .agg(
            collect_list(
                when(col("of.secret") >= min_length[col("rule_version")], span)
            ).alias("spans")
        )
    )
