"""The license statements below are synthetic test data; none applies to this library."""

import random
import re

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import collect_multiset, collect_list
from tillroll.llm import licenses
from tillroll.llm.license_rules import RULES

LICENSE_STATEMENTS = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0": ["apache-2.0"],
    "the GNU Lesser General Public License": ["lgpl"],
    "GNU Affero General Public License v3": ["agpl-3.0"],
    "GNU General Public License as published by the Free Software Foundation; either version 2 of the License,\n"
    "or (at your option) any later version": ["gpl-2.0-or-later"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "CC BY-NC-SA 4.0 and CC-BY": ["cc-by", "cc-by-nc-sa-4.0"],
    "https://creativecommons.org/licenses/by-nc/4.0/": ["cc-by-nc"],
    "This is not licensed under the GNU General Public License. All rights reserved.": [
        "all-rights-reserved"
    ],
    "distribute this software for any purpose with or without fee is hereby granted, provided that": [
        "isc"
    ],
    "Submit license plates, mit Gruß, acc by noon.": [],
}


def brute_force_detections(text: str) -> list[tuple]:
    """Apply every rule without the keyword prefilter, then compare all pairs of matches to flag suppressed ones."""
    normalized = b" ".join(
        re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())
    ).decode()
    matches = sorted(
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule_index,
        )
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalized)
    )

    def suppresses(other, match):
        if RULES[other[2]].priority != RULES[match[2]].priority:
            return (
                RULES[other[2]].priority > RULES[match[2]].priority
                and other[0] <= match[1]
                and match[0] <= other[1]
            )
        return (
            other[2] < match[2]
            if other[:2] == match[:2]
            else other[0] <= match[0] and match[1] <= other[1]
        )

    return [
        (*match, any(suppresses(other, match) for other in matches))
        for match in matches
    ]


def test_every_pattern_alternative_contains_rule_keyword():
    assert len(RULES) > 250
    for rule in RULES:
        required = rule.pattern
        while (
            stripped := re.sub(r"\([^()]*\)(\?|\{.*?\})?", " ", required)
        ) != required:
            required = stripped
        assert all(
            rule.keyword in alternative.split() for alternative in required.split("|")
        ), rule


def test_most_specific_match_takes_precedence(spark):
    assert collect_list(
        licenses.detect_licenses(documents(spark, LICENSE_STATEMENTS)), "labels"
    ) == list(LICENSE_STATEMENTS.values())


def test_keyword_prefilter_and_local_suppression_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        *LICENSE_STATEMENTS,
        "gpl",
        "cc by",
        "sa",
        "3.0",
        "license",
        "mit",
        "not in the public domain",
        "gnu",
        "apache",
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(120)]
    detections = collect_list(
        licenses.detect_licenses(documents(spark, texts)), "detections"
    )
    actual = [
        [
            (match.first_word, match.last_word, match.rule, match.suppressed)
            for match in row
        ]
        for row in detections
    ]
    assert actual == [brute_force_detections(text) for text in texts]


def test_edge_case_rows_have_no_license_and_long_text_is_fully_scanned(spark):
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1] + " cc by" * 5000 + " 4.0"]
    df = with_conflicting_columns(
        documents(spark, texts), "labels score detections n_words"
    )
    result_df = licenses.detect_licenses(df.union(df))
    assert result_df.columns == df.columns
    assert collect_multiset(result_df.selectExpr("size(detections)", "score")) == {
        (0, 0.0): 2 * len(EDGE_CASE_TEXTS),
        (5001, 0.9): 2,
    }
