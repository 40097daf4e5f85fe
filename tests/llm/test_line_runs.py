"""Tests that winnowing-based deduplication detects every repeated run of lines."""

import random

import pytest

from tests.llm import plain
from tests.llm.samples import collect_by_id, make_corpus, random_text
from tillbook.llm.line_runs import remove_repeated_runs


@pytest.mark.parametrize("min_lines", [1, 3, 5])
def test_matches_reference_with_few_distinct_lines(spark, as_if_large, min_lines):
    rng = random.Random(min_lines)
    lines = ["a", "a", " a\r", "b", "c", "d", "", "\t"]
    texts = {
        doc_id: "\n".join(rng.choices(lines, k=rng.randrange(25)))
        for doc_id in range(-5, 60)
    }
    texts |= {100: None, 101: "", 102: "\n\n", 103: "a\n" * 30}
    actual = collect_by_id(remove_repeated_runs(make_corpus(spark, texts), min_lines))
    assert {
        doc_id: row["text"] for doc_id, row in actual.items()
    } == plain.deduplicate_lines(texts, min_lines)


def test_extends_run_in_both_directions_and_reports_source(spark):
    lines = [f"line {i}" for i in range(50_000)]
    texts = {
        1: "\n".join(lines),
        2: "\n".join(
            ["own", *lines[10:13], "", *lines[13:20], "own again", *lines[:2]]
        ),
        3: "\n".join(lines[5:]),
    }
    actual = collect_by_id(remove_repeated_runs(make_corpus(spark, texts)))
    assert actual[1]["text"] == texts[1]
    assert actual[2] == {
        "n_lines": 15,
        "n_removed": 11,
        "text": "own\nown again\nline 0\nline 1",
        "runs": [{"first": 1, "last": 11, "source": 1}],
    }
    assert (actual[3]["text"], actual[3]["n_removed"]) == ("", 49_995)


def test_deduplicates_documents_shorter_than_window(spark):
    texts = {
        1: "one",
        2: " one\r",
        3: "one\ntwo",
        4: "one\n\ntwo",
        5: "two\none",
        6: "one\ntwo\n3",
    }
    actual = collect_by_id(remove_repeated_runs(make_corpus(spark, texts)))
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == texts | {
        2: "",
        4: "",
    }
    assert actual[2]["runs"] == [{"first": 0, "last": 0, "source": 1}]
    assert actual[4]["runs"] == [{"first": 0, "last": 2, "source": 3}]


def test_removes_short_runs_that_meet_word_threshold(spark):
    rng = random.Random(0)
    paragraph, below_threshold, first_half, second_half = (
        random_text(rng, num_words) for num_words in (50, 49, 25, 25)
    )
    texts = {
        1: f"a\n{paragraph}\nb\n{below_threshold}\nc\n{first_half}\n{second_half}",
        2: f"d\n{paragraph}\ne\n{below_threshold}\nf\n{first_half}\n{second_half}\ng\n{first_half}",
        3: paragraph,
        4: f"h\n{paragraph}\nb\ni",
        5: f"a\n{paragraph}\nb\n{below_threshold}\nj",
    }
    actual = collect_by_id(remove_repeated_runs(make_corpus(spark, texts)))
    expected = {
        1: texts[1],
        2: f"d\ne\n{below_threshold}\nf\ng\n{first_half}",
        3: "",
        4: "h\ni",
        5: "j",
    }
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == expected
    assert actual[5]["runs"] == [{"first": 0, "last": 3, "source": 1}]


@pytest.mark.parametrize("min_lines", [2, 3, 5])
def test_matches_reference_with_mixed_line_lengths(spark, min_lines):
    rng = random.Random(min_lines)
    lines = [
        random_text(rng, num_words)
        for num_words in (0, 1, 1, 2, 12, 13, 13, 24, 25, 26, 49, 50, 80)
    ]
    texts = {
        doc_id: "\n".join(rng.choices(lines, k=rng.randrange(10)))
        for doc_id in range(150)
    }
    actual = collect_by_id(remove_repeated_runs(make_corpus(spark, texts), min_lines))
    assert {
        doc_id: row["text"] for doc_id, row in actual.items()
    } == plain.deduplicate_lines(texts, min_lines)
    for row in actual.values():
        assert (
            sum(run["last"] - run["first"] + 1 for run in row["runs"])
            == row["n_removed"]
        )
