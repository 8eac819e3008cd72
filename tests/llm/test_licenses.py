import re

from macroframe.llm.license_signatures import SIGNATURES, Signature
from macroframe.llm.licenses import scan_licenses
from macroframe.llm.queries import license_report
from tests.building import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    lowercase_words,
    random_strings,
    executed_plan,
    random_sentence,
)

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "CC BY-NC-SA 3.0": ["cc-by-nc-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": ["cc-by-nc-nd"],
    "Creative Commons Namensnennung – Weitergabe unter gleichen Bedingungen": [
        "cc-by-sa"
    ],
    "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU Affero General Public License": ["agpl"],
    "the GNU General Public License as published by the Free Software Foundation; either version 2\n"
    " * of the License, or (at your option) any later version": ["gpl-2-or-later"],
    "GPLv3, or MPL 2.0": ["gpl-3", "mpl-2"],
    "// SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3-or-later"],
    "# SPDX-License-Identifier: MIT-0": ["mit-0"],
    "the 3-clause BSD license": ["bsd-3-clause"],
    "Neither the name of Acme Ltd. nor the names of its staff may be used to endorse or promote": [
        "bsd-3-clause"
    ],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "Tous droits réservés. All rights reserved.": ["all-rights-reserved"],
    "Er kam mit einer Lizenz, and the Apache flew in public under the permit licensed to it": [],
}


def brute_force_licenses(text, signatures):
    """Match every signature against the text, then resolve overlapping detections by pairwise comparison."""
    normalized = " ".join(lowercase_words(text))
    detections = []
    for rule_index, signature in enumerate(signatures):
        for match in re.finditer(
            f"(?<![^ ])(?:{signature.pattern})(?![^ ])", normalized
        ):
            start, end = (normalized.count(" ", 0, offset) for offset in match.span())
            detections.append(
                (start, end + 1, rule_index, signature.label, signature.priority)
            )
    detections.sort(key=lambda d: (d[0], -d[1], -d[4], d[2]))
    outermost = [
        d
        for n, d in enumerate(detections)
        if not any(o[0] <= d[0] and d[1] <= o[1] for o in detections[:n])
    ]
    return detections, [
        d
        for d in outermost
        if not any(o[0] < d[1] and d[0] < o[1] and o[4] > d[4] for o in outermost)
    ]


def test_notices_get_the_most_specific_label(spark):
    assert (
        dict(
            zip(
                NOTICES,
                collect_column(scan_licenses(documents(spark, NOTICES)), "licenses"),
            )
        )
        == NOTICES
    )


def test_keyword_prefilter_has_no_false_negatives(spark):
    signature_texts = [
        re.sub(r"[^\w|]+", " ", s.pattern.replace("[sc]", "s")).replace("|", " . ")
        for s in SIGNATURES
    ]
    texts = [*EDGE_CASE_TEXTS, *NOTICES, " . ".join(signature_texts)]
    actual = rows(
        scan_licenses(documents(spark, texts)), "doc_id", "detections", "notices"
    )
    assert actual == [
        (doc_id, *brute_force_licenses(text, SIGNATURES))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        len(SIGNATURES) > 250
        and len({detection.rule for detection in actual[-1][1]}) > 180
    )


def test_overlap_resolution_matches_brute_force(spark):
    patterns = {
        "a b": 50,
        "a b c": 10,
        "b c a": 60,
        "c a(?: a)*": 60,
        "[ab] b": 50,
        "b [abc] b": 90,
        "b b": 70,
    }
    signatures = [
        Signature(pattern, ("b", "c"), pattern, priority)
        for pattern, priority in patterns.items()
    ]
    texts = random_strings(["a ", "b, ", "C-", "ab "], 300, 25)
    actual = rows(
        scan_licenses(documents(spark, texts), signatures=signatures),
        "doc_id",
        "detections",
        "notices",
    )
    assert actual == [
        (doc_id, *brute_force_licenses(text, signatures))
        for doc_id, text in enumerate(texts)
    ]


def test_report_keeps_base_phrases_contained_in_longer_notices(spark, tables):
    repeated_notice_text = random_sentence(1, 99) + " cc by nc" * 20_000
    texts = [
        None,
        "é CC BY-NC-SA; thunder the mit license; UNDER_the\nMIT license",
        repeated_notice_text,
    ]
    report_df = license_report(spark, tables(documents=list(enumerate(texts))))
    assert rows(report_df) == [
        (0, 0, 0, None, None, "", "", 0.0),
        (1, 13, 2, 1, 9, "cc-by-nc,mit", "cc-by-nc,cc-by-nc-sa,mit", 0.8),
        (2, 60_099, 20_000, 99, 60_096, "cc-by-nc", "cc-by-nc", 0.8),
    ]
    assert not re.search("Python|Exchange", executed_plan(report_df))
