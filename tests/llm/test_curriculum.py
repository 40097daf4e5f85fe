"""Tests for curriculum mixing: per-source targets, sampling and training order."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import DOCUMENT_SCHEMA, collect_by_id, with_conflicting_columns
from tests.support import make_df, settings, collect_sorted
from tillbook.llm.curriculum import round_robin_schedules, mix_documents, plan_mix


def documents(spark, doc_specs: list[tuple[str | None, int]]):
    rows = [
        (doc_id, "w " * num_words, None, source)
        for doc_id, (source, num_words) in enumerate(doc_specs)
    ]
    edge_case_rows = [
        rows[0],
        (None, "no id", None, "Z"),
        (-1, None, None, doc_specs[0][0]),
    ]
    return with_conflicting_columns(
        make_df(spark, rows + edge_case_rows, DOCUMENT_SCHEMA)
    )


def test_caps_targets_and_redistributes_excess(spark, as_if_large):
    # Sorted by code point (nulls last), the sources have weights 1, 2, 3, 1 and 2. With 1000 words,
    # "a" hits its cap immediately, and "Z" only after the excess is redistributed.
    doc_specs = (
        [("", 10)] * 60
        + [("Z", 10)] * 9
        + [("a", 10)]
        + [("é", 10)] * 10
        + [(None, 10)] * 20
    )
    actual = collect_by_id(plan_mix(documents(spark, doc_specs)).documents)
    assert actual.pop(-1)["taken"] == 0
    targets, sampled_words = {}, Counter()
    for doc_id, row in actual.items():
        targets[doc_specs[doc_id][0]] = row["target"]
        sampled_words[doc_specs[doc_id][0]] += row["taken"]
        assert row["taken"] in (0, 10, 20, 30)
    assert targets == {"": 175, "Z": 270, "a": 30, "é": 175, None: 350}
    assert all(
        abs(sampled_words[source] - target) <= 5 for source, target in targets.items()
    )


def test_source_proportions_follow_schedules_at_every_step(spark):
    rng = random.Random(1)
    doc_specs = [(source, rng.randint(1, 20)) for source in "ab" for _ in range(1500)]
    docs = documents(spark, doc_specs)
    schedule = round_robin_schedules([(1, 0), (0, 1)])
    placements = collect_sorted(
        plan_mix(docs, schedule).placements.select("step", "doc_id", "position")
    )
    assert [step for step, *_ in placements] == list(range(len(placements)))
    total_words = sum(num_words for _, num_words in doc_specs)
    cumulative_words = Counter()
    for _, doc_id, position in placements:
        cumulative_words[doc_specs[doc_id][0]] += doc_specs[doc_id][1]
        assert cumulative_words["b"] / total_words == pytest.approx(
            position**2 / 2, abs=0.001
        )
        assert cumulative_words.total() / total_words == pytest.approx(
            position, abs=0.002
        )


def test_mix_is_sorted_and_independent_of_partitioning(spark, as_if_large):
    docs = documents(
        spark, [("hot", 5)] * 200 + [("rare", 5)] * 10 + [("long", 100_000)]
    )
    expected = [
        doc_id
        for _, doc_id in collect_sorted(
            plan_mix(docs).placements.select("step", "doc_id")
        )
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        mixed = mix_documents(docs.repartition(5)).toArrow()
    assert (
        mixed["doc_id"].to_pylist() == expected and mixed.column_names == docs.columns
    )
    assert Counter(expected) == dict.fromkeys(range(210), 3) | {210: 1}


@pytest.mark.parametrize(
    "weights", ["array(1)", "array(1, -1)", "array(1, NULL)", "NULL"]
)
def test_rejects_invalid_schedule(spark, weights):
    with pytest.raises(ValueError, match="schedule"):
        plan_mix(
            make_df(spark, [(1, "w", None, "a")], DOCUMENT_SCHEMA), F.expr(weights)
        )
