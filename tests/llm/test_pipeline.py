"""End-to-end tests for the corpus pipeline stages. All texts and the toxic word are synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    random_text,
    with_conflicting_columns,
    write_tables,
)
from tests.support import make_df, collect_sorted
from tillbook.sources.scratch import materialize

CLEAN = range(100)
TOXIC = range(100, 112)
COPIES = (200, 201)
LEAKS = (300,)
WORDLESS = (400, 401)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Return document rows and a directory with the documents, labels and benchmark tables."""
    rng = random.Random(1)
    benchmark_text = random_text(rng, 30)
    texts = {doc_id: random_text(rng, 100 if doc_id else 30_000) for doc_id in CLEAN}
    texts |= {doc_id: f"{random_text(rng, 100)} grumblewort" for doc_id in TOXIC}
    texts |= {
        200: texts[1],
        201: f"{texts[2]} more",
        300: f"{random_text(rng, 70)} {benchmark_text}",
    }
    texts |= {400: None, 401: ""}
    sources = ["hot"] * 8 + ["rare", None]
    rows = [
        (doc_id, text, None, sources[doc_id % 10]) for doc_id, text in texts.items()
    ]
    rows += [rows[5], (None, "no id", None, None)]
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(110)]
    data_dir = tmp_path_factory.mktemp("planted")
    return rows, write_tables(
        spark, data_dir, documents=rows, labels=labels, benchmark=[(1, benchmark_text)]
    )


def test_each_stage_processes_previous_stage_output(spark, planted):
    rows, data_dir = planted
    docs = with_conflicting_columns(make_df(spark, rows, DOCUMENT_SCHEMA))
    columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, data_dir))
        ids_by_stage[name] = sorted(docs.toArrow()["doc_id"].to_pylist())
    assert ids_by_stage["toxicity"] == [*CLEAN, *COPIES, *LEAKS, *WORDLESS]
    assert ids_by_stage["near_duplicates"] == [*CLEAN, *LEAKS, *WORDLESS]
    assert ids_by_stage["decontamination"] == [*CLEAN, *WORDLESS]
    sample_counts = Counter(ids_by_stage["mixing"])
    assert {sample_counts[doc_id] for doc_id in CLEAN if doc_id % 10 >= 8} == {3}
    assert {sample_counts[doc_id] for doc_id in CLEAN if doc_id % 10 < 8} == {0, 1}
    assert ids_by_stage["token_ids"] == ids_by_stage["mixing"]


def test_tokens_are_stored_in_curriculum_order(spark, as_if_large, planted, tmp_path):
    rows, data_dir = planted
    stored_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "store"))
    clean_df = make_df(spark, [row for row in rows if row[0] in CLEAN], DOCUMENT_SCHEMA)
    expected_order = (
        corpus_pipeline.mix_sources(spark, clean_df, data_dir)
        .toArrow()["doc_id"]
        .to_pylist()
    )
    assert [
        doc_id for _, doc_id in collect_sorted(stored_df.select("start", "doc_id"))
    ] == expected_order


def test_empty_tables_produce_empty_store(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path)).isEmpty()
