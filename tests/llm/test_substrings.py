"""Test prefix-doubling substring deduplication against a brute-force sliding-window reference."""

import random

import numpy as np
import pytest

from tests.llm import plain
from tests.llm.samples import collect_by_id, make_corpus, random_text
from tillbook.llm import substrings


@pytest.mark.parametrize("window", [1, 7, 20])
def test_deduplicates_across_blocks_and_buckets(spark, monkeypatch, window):
    monkeypatch.setattr(substrings, "BLOCK_BYTES", 900)
    monkeypatch.setattr(substrings, "WINDOWS_PER_BUCKET", 300)
    rng = random.Random(window)
    passages = [
        random_text(rng, size)
        for size in (window - 1, window, window + 1, 2 * window + 3)
    ]
    texts = {
        doc_id: rng.choice(" \n\t").join(
            [random_text(rng, 9, 2), rng.choice(passages), random_text(rng, 3)]
        )
        for doc_id in rng.sample(range(-50, 2**40), 40)
    }
    texts |= {
        -(2**63): None,
        1: "",
        2: " \n ",
        3: "ha " * (2 * window),
        2**63 - 1: passages[-1],
    }

    actual = collect_by_id(
        substrings.remove_repeated_passages(make_corpus(spark, texts), window)
    )
    expected_words = plain.deduplicate_words(texts, window)
    expected_lengths = plain.longest_repeat_lengths(texts, window)
    assert {
        doc_id: plain.split_on_whitespace(row["text"]) for doc_id, row in actual.items()
    } == expected_words
    assert {
        doc_id: row["longest_repeat"] for doc_id, row in actual.items()
    } == expected_lengths
    for doc_id, row in actual.items():
        assert row["n_words"] == len(plain.split_on_whitespace(texts[doc_id]))
        assert row["n_removed"] == row["n_words"] - len(expected_words[doc_id])
        assert row["n_removed"] == sum(
            span["stop"] - span["start"] for span in row["removed"]
        )


def test_preserves_whitespace_and_matches_words_exactly(spark):
    long_word = "é" * 5000
    texts = {
        1: f"a b c d {long_word}x",
        2: " keep\tthis:\na  b\nc d  too ",
        3: f"A b c d {long_word}y",
        4: f"{random_text(random.Random(0), 200_000, 10**9)} a b c d",
    }
    docs = make_corpus(spark, texts).repartition(3)
    actual = collect_by_id(substrings.remove_repeated_passages(docs, 4, measure=False))
    assert actual[2]["text"] == " keep\tthis:\n too "
    assert actual[2]["removed"] == [{"start": 2, "stop": 6}]
    assert [actual[doc_id]["text"] for doc_id in (1, 3, 4)] == [
        texts[1],
        texts[3],
        texts[4][:-7],
    ]


def test_only_one_copy_of_duplicate_passage_reaches_next_level(spark, monkeypatch):
    rng = random.Random(6)
    passage = random_text(rng, 200, 10**9)
    texts = {
        doc_id: f"{random_text(rng, doc_id, 10**9)} {passage} own{doc_id}"
        for doc_id in range(30)
    }
    candidate_counts = {}
    original_repeated_runs = substrings._repeated_runs

    def repeated_runs_spy(candidates, level, count):
        candidate_counts[level.length] = count
        return original_repeated_runs(candidates, level, count)

    monkeypatch.setattr(substrings, "_repeated_runs", repeated_runs_spy)
    actual = collect_by_id(
        substrings.remove_repeated_passages(make_corpus(spark, texts))
    )
    assert [actual[doc_id]["n_removed"] for doc_id in texts] == [0] + [200] * 29
    assert {row["longest_repeat"] for row in actual.values()} == {160}
    assert list(candidate_counts) == [5, 10]
    assert candidate_counts[10] == 191


@pytest.mark.parametrize("measure", [True, False])
def test_handles_partial_duplicates_and_null_or_duplicate_ids(
    spark, as_if_large, measure
):
    rng = random.Random(8)
    long_passage, repeated_passage, unique_passage = (
        random_text(rng, size, 10**9).split() for size in (170, 40, 30)
    )
    words_by_id = {
        # One partial copy precedes the first full copy, and another follows the last.
        -3: long_passage[30:75],
        1: long_passage,
        2: ["before", *long_passage, "after"],
        3: long_passage[:159],
        4: [*repeated_passage, "between", *repeated_passage],
        5: [*repeated_passage[:39], "own", *long_passage[:19], "more"],
        6: unique_passage,
    }
    for size in (19, 20, 79, 80):
        words_by_id[10 * size] = words_by_id[10 * size + 1] = random_text(
            rng, size, 10**9
        ).split()
    texts = {doc_id: " ".join(words) for doc_id, words in words_by_id.items()} | {
        7: None,
        8: "",
        9: "",
    }
    # Rows with a null or duplicate doc_id must not count as repeated passages.
    invalid_rows = [(None, texts[6]), (6, texts[6]), (1, "shorter")]
    docs = spark.createDataFrame(
        [*texts.items(), *invalid_rows], "doc_id long, text string"
    )

    actual = collect_by_id(substrings.remove_repeated_passages(docs, measure=measure))
    expected_words = plain.deduplicate_words(texts, 20)
    expected_lengths = plain.longest_repeat_lengths(texts, 20)
    assert {
        doc_id: plain.split_on_whitespace(row["text"]) for doc_id, row in actual.items()
    } == expected_words
    assert {doc_id: row["longest_repeat"] for doc_id, row in actual.items()} == {
        doc_id: length if measure else min(length, 20)
        for doc_id, length in expected_lengths.items()
    }
    assert actual[1]["removed"] == [{"start": 30, "stop": 75}]
    assert actual[4]["removed"] == [{"start": 41, "stop": 81}]


def test_window_grouping_handles_hash_collisions():
    order, boundaries = substrings._group_equal_windows(
        np.array([5, 5, 5, 1]), np.array([7, 8, 7, 7])
    )
    assert [sorted(group) for group in np.split(order, boundaries[1:-1])] == [
        [3],
        [0, 2],
        [1],
    ]
