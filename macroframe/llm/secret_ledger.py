"""Incremental secret scanning of a file history. Each distinct content is scanned once per rule version.

Most file versions share their content with others, and most of a history is unchanged between runs. Contents
(*blobs*) are therefore keyed by SHA-256, and a ledger records the rule versions applied to each blob along with their
findings. It stores only a secret's offsets and fingerprint, never its value. Everything runs in Spark SQL functions.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from macroframe.functions.arrays import let
from macroframe.llm.expressions import (
    nested_literal,
    content_hash,
    find_match_spans,
    prefix_scan,
    temp_column_name,
    sanitize_text,
)
from macroframe.llm.joins import prepare_corpus_join
from macroframe.llm.secret_rules import SECRET_RULES, SecretRule
from macroframe.operators.keys import bloom_filter_rows
from macroframe.sources.scratch import materialize
from macroframe.sources.versioned import VersionedTable

_SCANS_SCHEMA = (
    "blob binary, rule_versions array<bigint>, "
    "findings array<struct<start:int,end:int,kind:string,fingerprint:string,rule_version:bigint>>"
)


class SecretLedger:
    """A persistent ledger of scan results, scoped to a set of rules.

    A *history* is any DataFrame with one row per file version; only its text column is read. Null text is treated
    as empty. Duplicate rows and identical texts map to one blob, and an empty history is a no-op.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        rules: Sequence[SecretRule] = SECRET_RULES,
    ):
        if not rules:
            raise ValueError("at least one rule is needed")
        self._table = VersionedTable(spark, location, _SCANS_SCHEMA)
        self._rules = list(dict.fromkeys(rules))
        self._versions = nested_literal(
            [rule.version for rule in self._rules], "array<bigint>"
        )

    def update(self, history_df: DataFrame, text: str = "text") -> DataFrame:
        """Scan the (blob, rule version) pairs missing from the ledger and return the new entries.

        Entries are appended in a single commit, so an interrupted run leaves the ledger unchanged.
        """
        content_df = history_df.select(sanitize_text(text).alias("content"))
        hashed_df = content_df.withColumn("blob", content_hash(col("content")))
        if self._table.exists:
            pending_df = self._unseen(hashed_df)
        else:
            pending_df = hashed_df.distinct().withColumn(
                "rule_versions", self._versions
            )
        findings = concat(
            *(_scan(col("content"), rule, col("rule_versions")) for rule in self._rules)
        )
        return self._table.append(pending_df.withColumn("findings", findings))

    def findings(self, history_df: DataFrame, text: str = "text") -> DataFrame:
        """Add or replace the ``secrets`` column on a history already processed by ``update``.

        Each finding has ``start``, exclusive ``end`` (in code points), ``kind``, ``fingerprint`` and ``rule_version``,
        and the array is sorted by those fields. Findings from different rules may overlap; findings from other rule
        versions are excluded.
        """
        blob_col = temp_column_name()
        findings_col = temp_column_name()
        entries_df = self._table.read().select(
            col("blob").alias(blob_col), explode("findings").alias("finding")
        )
        current_df = entries_df.filter(
            array_contains(self._versions, col("finding.rule_version"))
        )
        lookup_df = prepare_corpus_join(
            current_df.groupBy(blob_col).agg(
                sort_array(collect_list("finding")).alias(findings_col)
            )
        )
        joined_df = history_df.withColumn(
            blob_col, content_hash(sanitize_text(text))
        ).join(lookup_df, blob_col, "left")
        return joined_df.withColumn("secrets", coalesce(findings_col, array())).drop(
            blob_col, findings_col
        )

    def _unseen(self, hashed_df: DataFrame) -> DataFrame:
        """Return the blobs that still need scanning, with their missing ``rule_versions``.

        The lookup uses only hashes, to avoid shuffling content that has already been scanned.
        """
        scanned_df = (
            self._table.read()
            .groupBy("blob")
            .agg(flatten(collect_list("rule_versions")).alias("seen"))
        )
        missing_versions = array_except(
            self._versions, coalesce("seen", array())
        ).alias("rule_versions")
        blobs_df = hashed_df.select("blob").distinct().join(scanned_df, "blob", "left")
        pending_df = materialize(
            blobs_df.select("blob", missing_versions).filter(size("rule_versions") > 0)
        )
        return (
            bloom_filter_rows(hashed_df, pending_df, "blob")
            .dropDuplicates(["blob"])
            .join(pending_df, "blob")
        )


def scan_secrets(
    history_df: DataFrame,
    location: str,
    text: str = "text",
    rules: Sequence[SecretRule] = SECRET_RULES,
) -> DataFrame:
    """Update the ``SecretLedger`` at ``location`` from a history, and return the history with a ``secrets`` column."""
    ledger = SecretLedger(history_df.sparkSession, location, rules)
    ledger.update(history_df, text)
    return ledger.findings(history_df, text)


def redact(text: Column, spans: Column, mask: str = "[REDACTED]") -> Column:
    """Replace each group of overlapping spans in the text with ``mask``. Spans must be sorted by start."""

    def mask_spans(chars: Column, max_ends: Column) -> Column:
        def text_before(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            gap = array_join(F.slice(chars, prev_end + 1, span["start"] - prev_end), "")
            return when(span["start"] >= prev_end, gap)

        tail = substr(text, element_at(max_ends, -1) + 1)
        return array_join(array_append(transform(spans, text_before), tail), mask)

    # Every substring call rescans the string from the start, whereas a character array is sliced directly by index.
    masked = let(
        split(text, ""),
        lambda chars: let(
            prefix_scan(spans["end"], greatest), lambda ends: mask_spans(chars, ends)
        ),
    )
    return when(size(spans) > 0, masked).otherwise(text)


def _scan(content: Column, rule: SecretRule, pending_versions: Column) -> Column:
    version = lit(rule.version).cast("bigint")
    pattern = lit(rule.pattern)

    def build_finding(span: Column, secret: Column) -> Column:
        fields = {
            "start": span["start"],
            "end": span["end"],
            "kind": lit(rule.kind),
            "fingerprint": sha2(secret, 256),
            "rule_version": version,
        }
        return when(
            length(secret) >= rule.min_length,
            struct(*(v.alias(name) for name, v in fields.items())),
        )

    def extract_findings(spans: Column) -> Column:
        secrets = when(
            size(spans) > 0, regexp_extract_all(content, pattern, rule.group)
        ).otherwise(array())
        return array_compact(zip_with(spans, secrets, build_finding))

    keyword_filter = (
        reduce(or_, map(content.contains, rule.keywords))
        if rule.keywords
        else lit(True)
    )
    should_scan = array_contains(pending_versions, version) & keyword_filter
    return when(
        should_scan, let(find_match_spans(content, pattern), extract_findings)
    ).otherwise(array())
