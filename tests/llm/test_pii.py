"""All addresses and numbers in this file are synthetic test data."""

import random
import re

import numpy as np
import pytest

from macroframe.llm import boosting
from macroframe.llm.pii import find_pii, train_pii_model
from macroframe.llm.queries import pii_report
from macroframe.session import create_small_df
from tests.building import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    random_strings,
    random_sentence,
    sha256,
)

EXAMPLE_SCHEMA = "text string, spans array<struct<kind:string,start:int,end:int>>"


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and is_luhn_valid(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force_pii(text):
    matches_by_kind = {
        kind: [m for m in re.finditer(pattern, text) if is_valid(m[0])]
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
    }
    serialized_spans = ",".join(
        f"{kind}:{m.start()}:{m.end()}"
        for kind, matches in matches_by_kind.items()
        for m in matches
    )
    return (
        *map(len, matches_by_kind.values()),
        sha256(serialized_spans),
        serialized_spans,
    )


def example(seed):
    """Generate a text and its labeled phone spans. Unformatted numbers can only be classified by the preceding words."""
    rng = random.Random(seed)
    cue, template, is_phone = rng.choice(
        [
            ("call ", "##########", True),
            ("order ", "##########", False),
            ("", "(###) ###-####", True),
        ]
        + [("", "20##-0#-1#", False), ("", "##########", False)]
    )
    prefix, value = f"{random_sentence(seed, 6)} {cue}", re.sub(
        "#", lambda _: rng.choice("23456789"), template
    )
    span = {"kind": "phone", "start": len(prefix), "end": len(prefix + value)}
    return f"{prefix}{value} {random_sentence(-seed, 4)}", [span] * is_phone


@pytest.fixture(scope="module")
def untrained(spark):
    return train_pii_model(create_small_df(spark, [], EXAMPLE_SCHEMA))


@pytest.fixture(scope="module")
def trained(spark):
    return train_pii_model(
        create_small_df(
            spark,
            [*map(example, range(600)), (None, None), ("", [None])],
            EXAMPLE_SCHEMA,
        )
    )


def test_rule_based_spans_match_brute_force_regardless_of_model(
    spark, untrained, trained
):
    fragments = [
        *"@@..-+ _a(😀٣0",
        "1.",
        "255.",
        "256",
        "007.",
        "b.c",
        "+1 555 ",
        "4111 1111 1111 1111",
        "1234",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_strings(fragments, 3000, 25),
        "a@b.c_d@e.f @g.h@i.j",
    ]
    expected = [(n, *brute_force_pii(text or "")) for n, text in enumerate(texts)]
    assert rows(pii_report(documents(spark, texts), untrained)) == expected
    for actual, baseline in zip(
        rows(pii_report(documents(spark, texts), trained)), expected, strict=True
    ):
        assert actual[:6] == baseline[:6] and set(baseline[6].split(",")) <= {
            "",
            *actual[6].split(","),
        }


def test_model_uses_format_and_context_on_unseen_texts(spark, trained):
    texts, expected_spans = zip(*map(example, range(1000, 1300)))
    detections = collect_column(find_pii(documents(spark, texts), trained), "pii")
    predicted_spans = [
        [{name: span[name] for name in ("kind", "start", "end")} for span in doc_spans]
        for doc_spans in detections
    ]
    assert (
        np.mean(
            [
                predicted == expected
                for predicted, expected in zip(predicted_spans, expected_spans)
            ]
        )
        >= 0.98
    )


def test_overlapping_spans_are_redacted_with_one_tag(spark, untrained):
    texts = ["😀 10.0.0.1@example.org, +1 (555) 555-0100.", None, "plain"]
    assert collect_column(find_pii(documents(spark, texts), untrained), "redacted") == [
        "😀 [IP], [PHONE].",
        "",
        "plain",
    ]


def test_long_character_runs_are_scanned_in_linear_time(spark, untrained):
    runs = [
        "a" * 10**6,
        "1" * 10**6,
        "+1" + "(" * 10**6,
        "a." * 10**5 + " @ ",
        "0" * 10**5 + ".1.1.999",
    ]
    pii_df = find_pii(
        documents(spark, [f"{run} x@example.org" for run in runs]), untrained
    )
    assert collect_column(pii_df, "pii.start") == [[len(run) + 1] for run in runs]


def test_boosting_learns_interaction_and_calibration_recovers_probabilities():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 4, (12_000, 3)).astype(np.float32)
    probabilities = np.where((features[:, 0] > 0) ^ (features[:, 1] > 1), 0.9, 0.2)
    targets = rng.random(len(probabilities)) < probabilities
    margins = boosting.predict_margins(
        boosting.fit_boosted_trees(features[:8000], targets[:8000], count=3, depth=3),
        features[8000:],
    )
    slope, intercept = boosting.calibrate(margins, targets[8000:])
    raw_mae, calibrated_mae = (
        np.abs(boosting.sigmoid(m) - probabilities[8000:]).mean()
        for m in (margins, slope * margins + intercept)
    )
    assert calibrated_mae < 0.03 < raw_mae
