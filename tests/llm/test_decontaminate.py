"""Tests for decontamination: retrieval recall above the threshold and false-positive filtering."""

import random

import numpy as np
import pytest

from tests.llm.samples import make_corpus, random_text, with_conflicting_columns
from tests.support import make_df, collect_sorted
from tillbook.llm import decontaminate
from tillbook.llm.wand import BlockMaxIndex

ITEM_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("step", [1, 3, 256])
@pytest.mark.parametrize("threshold", [0.05, 0.4, 0.9])
def test_block_max_wand_matches_exhaustive_scoring(monkeypatch, threshold, step):
    monkeypatch.setattr("tillbook.llm.wand.RANGES_PER_STEP", step)
    rng = np.random.default_rng(1)
    frequency = 0.8 / np.arange(1, 301) ** 0.8
    impacts = (
        (rng.random((250, 300)) < frequency) * rng.random((250, 300)) / frequency**0.3
    )
    impacts /= impacts.sum(axis=1, keepdims=True)
    queries = (rng.random((200, 300)) < 2 * frequency) | (impacts[:200] > 0.03)
    entries, terms = np.nonzero(impacts)
    index = BlockMaxIndex(terms, entries, impacts[entries, terms], threshold)

    batches = index.search(*np.nonzero(queries[:, index.vocabulary]))
    hits = sorted(hit for batch in batches for hit in zip(*batch))
    scores = queries @ impacts.T
    assert [hit[:2] for hit in hits] == list(zip(*np.nonzero(scores >= threshold)))
    assert [hit[2] for hit in hits] == pytest.approx(scores[scores >= threshold])


@pytest.mark.parametrize("shard_words", [700, decontaminate.SHARD_WORDS])
def test_detects_leaks_at_any_offset(spark, monkeypatch, shard_words):
    monkeypatch.setattr(decontaminate, "SHARD_WORDS", shard_words)
    rng = random.Random(2)
    items = [
        (item_id, random_text(rng, 20), random_text(rng, 10)) for item_id in range(30)
    ]
    items += [
        (30, random_text(rng, 300), "yes"),
        (None, random_text(rng, 12), None),
        (32, None, None),
    ]
    items += [(33, "yes or no", "no"), items[0]]
    item_texts = [f"{question} {answer or ''}" for _, question, answer in items]
    edited_words = item_texts[2].split()
    edited_words[10] = "edit"
    texts = {
        0: f"{random_text(rng, 100_025)} {item_texts[0]}",
        1: f"{random_text(rng, 50)}\n{item_texts[1].upper().replace(' ', ', ')}! {random_text(rng, 200)}",
        2: " ".join(edited_words),
        3: f"{items[3][1]} {random_text(rng, 10)}",
        4: " ".join(rng.sample(item_texts[4].split(), 30)),
        5: f"{random_text(rng, 33)} {item_texts[30]} {item_texts[31]}",
        6: "yes or no no",
        7: None,
        8: "",
    }
    benchmark = with_conflicting_columns(make_df(spark, items, ITEM_SCHEMA))
    leaks = collect_sorted(
        decontaminate.find_leaks(make_corpus(spark, texts), benchmark)
    )
    assert [(*row[:2], *row[4:]) for row in leaks] == [
        (0, 0, 1, 1),
        (1, 1, 1, 1),
        (2, 2, 0.95, 1),
        (3, 3, 1, 0),
        (5, None, 1, 0),
        (5, 30, 1, 1),
    ]
    assert leaks[0][2:4] == (99_968, 1)


def test_detects_question_only_and_answer_only_leaks(spark):
    rng = random.Random(3)
    lengths = [(30, 15), (10, 40), (200, 8), (8, 7), (5, 4)]
    items = [
        (item_id, random_text(rng, question_len), random_text(rng, answer_len))
        for item_id, (question_len, answer_len) in enumerate(lengths)
    ]
    quotes = [
        items[0][2],
        items[1][1],
        items[2][2],
        items[3][1],
        " ".join(items[4][1:]),
    ]
    too_short = [items[3][2], items[4][1]]
    texts = [
        f"{random_text(rng, 60)} {quote} {random_text(rng, 90)}"
        for quote in quotes + too_short
    ]
    docs = make_corpus(spark, dict(enumerate(texts)))
    benchmark = make_df(spark, items, ITEM_SCHEMA)
    assert collect_sorted(
        decontaminate.find_leaks(docs, benchmark).drop("passage_start")
    ) == [
        (0, 0, 1, 0, 1),
        (1, 1, 1, 1, 0),
        (2, 2, 1, 0, 1),
        (3, 3, 1, 1, 0),
        (4, 4, 1, 1, 1),
    ]
    assert collect_sorted(
        decontaminate.drop_contaminated(docs, benchmark).select("doc_id")
    ) == [(5,), (6,)]


def test_bm25_scores_are_normalized_by_item_self_score(spark):
    benchmark = make_df(spark, [(1, "a a b c", None), (2, "c d", None)], ITEM_SCHEMA)
    permissive_rule = decontaminate.ContaminationRule(
        min_score=0.01, min_overlap=0, min_words=0
    )
    leaks = decontaminate.find_leaks(
        make_corpus(spark, {1: "a c"}), benchmark, permissive_rule
    )
    idf_rare = np.log(1 + 1.5 / 1.5)
    idf_common = np.log(1 + 0.5 / 2.5)
    tf_twice, tf_once = 2 / (2 + 1.5), 1 / (1 + 1.5)
    first_score = (idf_rare * tf_twice + idf_common * tf_once) / (
        idf_rare * tf_twice + (idf_rare + idf_common) * tf_once
    )
    expected = [first_score, idf_common / (idf_common + idf_rare)]
    assert [row[3] for row in collect_sorted(leaks)] == pytest.approx(expected)
