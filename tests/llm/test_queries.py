"""Test full-table queries against SQL, reference implementations or held-out labels."""

import hashlib
import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm import plain
from tests.llm.samples import read_texts, write_tables
from tests.plain import reference_connected_components
from tests.support import (
    assert_frames_equal,
    run_queries_concurrently,
    get_physical_plan,
    read_rows,
    run_sql,
    collect_sorted,
)
from tillbook.llm import queries

QUERIES = {
    query.__name__: query
    for query in (
        queries.nearest_embeddings,
        queries.license_scan,
        queries.source_mix,
        queries.line_dedup,
        queries.benchmark_leaks,
        queries.near_duplicates,
        queries.substring_dedup,
        queries.token_ids,
        queries.language_id,
        queries.toxicity,
    )
}


@pytest.fixture(scope="module")
def results(spark, realistic):
    return {
        name: future.result()
        for name, future in run_queries_concurrently(spark, QUERIES, realistic).items()
    }


@pytest.mark.parametrize(
    "name", ["nearest_embeddings", "license_scan", "substring_dedup"]
)
def test_query_matches_reference_sql(results, realistic, name):
    expected = run_sql(realistic, queries.read_sql_statement(name))
    assert_frames_equal(results[name].select(expected.column_names), expected)


def test_line_dedup(results, realistic):
    deduplicated = plain.deduplicate_lines(read_texts(realistic), 3)
    expected = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in deduplicated.items()
    ]
    assert (
        collect_sorted(results["line_dedup"].select(["doc_id", "kept_sha256"]))
        == expected
    )


def test_near_duplicates(results, realistic):
    texts = read_texts(realistic)
    pairs = list(plain.find_similar_pairs(texts))
    degrees = Counter(doc_id for pair in pairs for doc_id in pair)
    cluster_ids = {
        doc_id: min(component)
        for component in reference_connected_components(pairs)
        for doc_id in component
    }
    expected = sorted(
        (doc_id, cluster_ids.get(doc_id, doc_id), degrees[doc_id]) for doc_id in texts
    )
    assert collect_sorted(results["near_duplicates"]) == expected


def test_benchmark_leaks(results, realistic):
    def normalize_text(text: str) -> str:
        return "".join(filter(str.isalnum, text.lower()))

    benchmark_items = [
        normalize_text(row["text"]) for row in read_rows(realistic, "benchmark")
    ]
    texts = {
        doc_id: normalize_text(text)
        for doc_id, text in sorted(read_texts(realistic).items())
    }
    expected = [
        (doc_id, any(item in text for item in benchmark_items))
        for doc_id, text in texts.items()
    ]
    assert (
        collect_sorted(results["benchmark_leaks"].select(["doc_id", "contaminated"]))
        == expected
    )


def test_source_mix(results, realistic):
    docs = {row["doc_id"]: row for row in read_rows(realistic, "documents")}
    sources = sorted({row["source"] for row in docs.values()})
    weights = {source: rank % 3 + 1 for rank, source in enumerate(sources)}
    word_counts = {
        doc_id: len(plain.split_on_whitespace(row["text"]))
        for doc_id, row in docs.items()
    }
    rows = results["source_mix"].to_pylist()
    assert {row["doc_id"]: row["size"] for row in rows} == word_counts
    for source, weight in weights.items():
        source_rows = [row for row in rows if docs[row["doc_id"]]["source"] == source]
        target = sum(word_counts.values()) * weight / sum(weights.values())
        assert all(math.isclose(row["target"], target) for row in source_rows)
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(r["size"] for r in source_rows) / 2
        )


def test_token_ids(results, realistic):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    )
    expected, start = [], 0
    for doc_id, text in sorted(read_texts(realistic).items()):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_sorted(results["token_ids"]) == expected


def test_language_id_on_held_out_documents(results, realistic):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(realistic, "documents")}
    predictions = {
        doc_id: lang
        for doc_id, is_held_out, lang, _ in collect_sorted(results["language_id"])
        if is_held_out
    }
    assert set(predictions) == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert (
        np.mean([labels[doc_id] == lang for doc_id, lang in predictions.items()]) > 0.98
    )


def test_embeddings_with_null_and_non_finite_values(spark, tmp_path):
    invalid_vectors = [None, [None, 1], [math.nan, 1], [math.inf, 1]]
    vectors = [[0.999, -0.001], [-0.5, 0.5], [-0.5, 0.5], [0, 0], *invalid_vectors]
    rows = [(20 * i - 40, vector) for i, vector in enumerate(vectors)]
    data_dir = write_tables(spark, tmp_path, embeddings=rows)
    expected = run_sql(data_dir, queries.read_sql_statement("nearest_embeddings"))
    assert_frames_equal(queries.nearest_embeddings(spark, data_dir), expected)


@pytest.mark.parametrize("documents", [[], [(1, None, None, None)]])
def test_tables_with_no_rows_or_only_nulls(spark, results, tmp_path, documents):
    null_rows = [(1, None)] * len(documents)
    other_tables = dict.fromkeys(["labels", "benchmark", "embeddings"], null_rows)
    data_dir = write_tables(spark, tmp_path, documents=documents, **other_tables)
    for name, future in run_queries_concurrently(spark, QUERIES, data_dir).items():
        assert future.result().schema.types == results[name].schema.types
        assert len(future.result()) == (
            0 if name == "nearest_embeddings" else len(documents)
        )


@pytest.mark.parametrize("query", [queries.license_scan, queries.source_mix])
def test_license_scan_and_source_mix_run_entirely_in_jvm(
    spark, realistic, monkeypatch, query
):
    df_class, plans = type(spark.range(0)), []
    original_write = df_class.write.fget

    def write_spy(df):
        plans.append(get_physical_plan(df))
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(write_spy))
    plans.append(get_physical_plan(query(spark, realistic)))
    assert not any(
        keyword in plan
        for plan in plans
        for keyword in ("Python", "Pandas", "Arrow", "RDD")
    )
