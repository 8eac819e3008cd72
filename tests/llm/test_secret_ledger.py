"""All credentials in this file are synthetic test data."""

import re

from pyspark.sql.functions import col

from macroframe.llm.queries import secret_report
from macroframe.llm.secret_ledger import SecretLedger, redact, scan_secrets
from macroframe.llm.secret_rules import SecretRule
from macroframe.session import create_small_df
from tests.building import rows, stop_before_commit
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    random_strings,
    executed_plan,
    sha256,
)

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
PIN = SecretRule("pin", "pin ([0-9]+)", ("pin",), 1, 4)
KEY = SecretRule("key", "key-[a-z]+")


def brute_force_secrets(text):
    spans = sorted(
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, end, kind in spans
    )
    return (
        *(sum(span[3] == kind for span in spans) for kind in REFERENCE_RULES),
        sha256(serialized_spans),
        serialized_spans,
    )


def make_history_df(spark, versions):
    return create_small_df(spark, versions, "path string, revision int, text string")


def kinds_by_version(findings_df):
    return rows(findings_df.select("path", "revision", "secrets.kind"))


def test_secret_report_matches_brute_force(spark, tables):
    fragments = [
        "token",
        "API_key",
        "ſecret",
        "Passwd",
        *":=\"' 😀x",
        "AKIA",
        "0123456789",
        "ABCDEFG",
        "abcdef",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_strings(fragments, 1500, 30),
        "token:token:abcdefg",
        "😀 secret=abcdef " * 30_000,
    ]
    report_df = secret_report(spark, tables(documents=list(enumerate(texts))))
    assert rows(report_df) == [
        (n, *brute_force_secrets(text or "")) for n, text in enumerate(texts)
    ]
    assert "Python" not in executed_plan(report_df)


def test_scans_only_new_blob_and_rule_version_pairs(spark, location):
    def scan_and_count_rules(rules, versions):
        added_df = SecretLedger(spark, location, rules).update(
            make_history_df(spark, versions)
        )
        return sorted(len(row.rule_versions) for row in added_df.collect())

    old_history = [
        ("a", 1, "pin 1234 key-x"),
        ("a", 2, "clean"),
        ("copy", 1, "pin 1234 key-x"),
        (None, None, None),
    ]
    new_history = [*old_history, ("a", 3, "pin 1234 key-x"), ("b", 1, "pin 12345")]
    longer_pin = SecretRule("pin", PIN.pattern, PIN.keywords, 1, 5)
    assert scan_and_count_rules([PIN, KEY], old_history) == [2, 2, 2]
    assert scan_and_count_rules([PIN, KEY], old_history) == []
    assert scan_and_count_rules([longer_pin, KEY], new_history) == [1, 1, 1, 2]

    assert kinds_by_version(
        SecretLedger(spark, location, [longer_pin, KEY]).findings(
            make_history_df(spark, new_history)
        )
    ) == [
        (None, None, []),
        ("a", 1, ["key"]),
        ("a", 2, []),
        ("a", 3, ["key"]),
        ("b", 1, ["pin"]),
        ("copy", 1, ["key"]),
    ]
    assert scan_and_count_rules([PIN, KEY], new_history) == [1]


def test_interrupted_scan_is_retried_and_ledger_stores_only_fingerprints(
    spark, location
):
    history_df = make_history_df(spark, [("a", 1, "pin 987654")])
    with stop_before_commit("location"):
        scan_secrets(history_df, location, rules=[PIN])
    (row,) = scan_secrets(history_df, location, rules=[PIN]).collect()
    assert row.secrets == [(0, 10, "pin", sha256("987654"), PIN.version)]


def test_detects_provider_formats(spark, location):
    examples = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\n"
        + "bWFkZSB1cA==\n" * 5000
        + "-----END RSA PRIVATE KEY-----",
        "jwt": f"eyJ{'x' * 10}.eyJ{'y' * 10}.{'z' * 20}",
        "url_password": "db://user:made-up@example.org",
        "authorization": f"Authorization: Bearer {'x' * 20}",
        "github_token": f"ghp_{'x' * 36}",
        "slack_token": f"xoxb-{'x' * 12}",
        "google_api_key": f"AIza{'x' * 35}",
    }
    findings_df = scan_secrets(documents(spark, examples.values()), location)
    assert collect_column(findings_df, "secrets.kind") == [[kind] for kind in examples]


def test_redaction_merges_overlapping_secrets(spark, location):
    hex_secret = "0a" * 12
    texts = [
        f'😀 token="{hex_secret}zz" é {hex_secret}',
        f"{hex_secret}﻿😀",
        "nothing",
        None,
    ]
    findings_df = scan_secrets(documents(spark, texts), location)
    redacted_df = findings_df.withColumn(
        "text", redact(col("text"), col("secrets"), "#")
    )
    assert collect_column(redacted_df, "text") == ['😀 #" é #', "#﻿😀", "nothing", None]
