"""Tests for license signature rules and overlap resolution. All notices are synthetic."""

import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.llm.samples import collect_by_id, make_corpus, random_text
from tillbook.llm.license_rules import RULES, Priority, LicenseRule
from tillbook.llm.licenses import scan_licenses

NOTICES = {
    "Released under the MIT License.": ["mit"],
    " * Licensed under the Apache\n * License, Version 2.0 (the 'License');": [
        "apache-2.0"
    ],
    "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc"],
    "https://creativecommons.org/licenses/by-nc-sa/3.0/": ["cc-by-nc-sa"],
    "the GNU General Public License, version 3.": ["gpl", "gpl-3.0"],
    "the GNU Lesser General Public Licence v2.1 or later": ["lgpl-2.1-or-later"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "This is not licensed under the GPL v3, but BSD-licensed.": ["bsd"],
    "Copyright (c) 2020 Somebody. ALL RIGHTS_RESERVED": ["copyright", "reserved"],
    "Er kommt mit dem Zug und der Apache-Server läuft.": [],
    "acc by, cc byé and general public licenses": [],
}


def test_assigns_most_specific_license_label(spark):
    actual = collect_by_id(scan_licenses(make_corpus(spark, dict(enumerate(NOTICES)))))
    assert {
        text: actual[doc_id]["labels"] for doc_id, text in enumerate(NOTICES)
    } == NOTICES
    assert [actual[doc_id]["score"] for doc_id in (0, 1, 2, 3, 9)] == [
        0.5,
        0.95,
        0.8,
        1,
        0,
    ]


def test_counts_base_phrases_across_entire_document(spark):
    long_text = f"{random_text(random.Random(0), 100_000)} {'cc by ' * 20_000}"
    actual = collect_by_id(
        scan_licenses(
            make_corpus(spark, {1: None, 2: "", 3: "?!", 4: long_text, 5: "cc by mail"})
        )
    )
    empty_result = [0, 0, None, None, [], [], 0.0, []]
    assert [list(actual[doc_id].values()) for doc_id in (1, 2, 3)] == [empty_result] * 3
    assert list(actual[4].values())[:5] == [
        140_000,
        20_000,
        100_000,
        139_998,
        ["cc-by"],
    ]
    assert (actual[5]["labels"], actual[5]["detections"]) == (["cc-by"], [])


def test_overlap_suppression_matches_pairwise_comparison(spark):
    rng = random.Random(1)
    phrases = [" ".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(25)]
    rules = [
        LicenseRule(f"r{i}", rng.choice(list(Priority)[:3]), phrase, phrase)
        for i, phrase in enumerate(phrases)
    ]
    texts = {doc_id: " ".join(rng.choices("abcdd", k=30)) for doc_id in range(40)}
    actual = collect_by_id(scan_licenses(make_corpus(spark, texts), rules, base={}))
    for doc_id, text in texts.items():
        matches = [
            (match.start() // 2, match.end() // 2 + 1, rule_index, rule.priority)
            for rule_index, rule in enumerate(rules)
            for match in re.finditer(rule.pattern, text)
        ]
        unsuppressed = [
            (start, stop, f"r{rule_index}")
            for start, stop, rule_index, priority in matches
            if not any(
                (
                    other_priority > priority
                    and other_start < stop
                    and other_stop > start
                )
                or (
                    other_priority == priority
                    and other_stop >= stop
                    and (other_start, -other_stop, other_index)
                    < (start, -stop, rule_index)
                )
                for other_start, other_stop, other_index, other_priority in matches
            )
        ]
        assert [
            tuple(match.values()) for match in actual[doc_id]["detections"]
        ] == sorted(unsuppressed)


@pytest.mark.filterwarnings("ignore::hypothesis.errors.HypothesisWarning")
@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.data())
def test_keyword_prefilter_has_no_false_negatives(data):
    for rule in RULES:
        match = data.draw(st.from_regex(rule.pattern, fullmatch=True))
        assert set(rule.keywords.split()) <= set(match.split(" ")), rule
