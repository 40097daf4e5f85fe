"""Ready-to-run queries for the LLM operators, each taking a SparkSession and an input directory.

The directory contains `documents`, `labels`, `benchmark` and `embeddings` as `<table>.parquet`.
Large outputs, such as texts and token ids, are returned as digests. If a query or its leading
columns can be expressed in SQL, `sql/<query>.sql` provides a DuckDB reference for the tests.
"""

import os
from collections.abc import Sequence
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import token_store
from tillbook.llm.corpus import deduplicate_documents
from tillbook.llm.curriculum import plan_mix
from tillbook.llm.decontaminate import build_completion_items, find_leaks
from tillbook.llm.jaccard import similarity_classes
from tillbook.llm.language import identify_languages, fit_profiles
from tillbook.llm.licenses import scan_licenses
from tillbook.llm.line_runs import remove_repeated_runs
from tillbook.llm.substrings import remove_repeated_passages
from tillbook.llm.top_products import top_products
from tillbook.llm.toxicity import fit_chain, score_toxicity
from tillbook.sources.scratch import scratch_path

# Tokenizer file name, relative to the TOKENIZER_DIR environment variable, and the token id
# appended to each document.
TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_sql_statement(query_name: str) -> str:
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 inner products for every 20th embedding, quantized in steps of 1/64."""

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * 64
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", quantize).alias("vector")
    )
    return top_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels as comma-separated strings."""
    scanned = scan_licenses(read_table(spark, folder, "documents")).drop("detections")
    label_columns = {
        name: F.array_join(name, ",") for name in ("base_labels", "labels")
    }
    return scanned.withColumns(label_columns)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count and first placement in the default curriculum."""
    mix = plan_mix(read_table(spark, folder, "documents"))
    first_placements = mix.placements.filter("epoch = 0").selectExpr(
        "doc_id", "position AS first_position", "step AS first_step"
    )
    return mix.documents.join(first_placements, "doc_id", "left")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate runs of lines; return per-document counts and a digest of the remaining text."""
    return remove_repeated_runs(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "n_lines",
        "n_removed",
        "size(runs) AS n_runs",
        "sha2(text, 256) AS kept_sha256",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag benchmark contamination per document, with the maximum leak score and overlaps."""
    docs = read_table(spark, folder, "documents")
    leaks = find_leaks(
        docs, build_completion_items(read_table(spark, folder, "benchmark"))
    )
    metrics = ("score", "question_overlap", "answer_overlap")
    docs_and_leaks = (
        docs.select("doc_id").dropna().unionByName(leaks, allowMissingColumns=True)
    )
    return docs_and_leaks.groupBy("doc_id").agg(
        (F.count("score") > 0).alias("contaminated"),
        F.count("score").alias("n_items"),
        *[F.coalesce(F.max(name), F.lit(0.0)).alias(name) for name in metrics],
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's similarity class and links (Jaccard 0.8 on five-word shingles)."""
    return similarity_classes(read_table(spark, folder, "documents"))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 20-word windows; return per-document counts and a digest of the output text."""
    normalized = F.trim(F.regexp_replace("text", r"[\x09-\x0D]\s*| \s+", " "))
    return remove_repeated_passages(
        read_table(spark, folder, "documents"), window=20
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized, 256).alias("kept_sha256"),
        "longest_repeat",
    )


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write token ids in `doc_id` order, then read them back and summarize each document."""
    return stored_token_digests(
        deduplicate_documents(read_table(spark, folder, "documents"))
    )


def stored_token_digests(
    docs: DataFrame,
    order: Sequence[Column | str] = ("doc_id",),
    location: str | None = None,
) -> DataFrame:
    """Write a token store (to a scratch path by default) and return per-document checksums."""
    location = location or scratch_path(docs.sparkSession, "tokens")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    token_store.write_tokens(
        docs, location, tokenizer_file, EOS_TOKEN_ID, order, by_word=True
    )
    stored = token_store.read_documents(docs.sparkSession, location)
    return stored.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using profiles fitted without the 25% `held_out` split."""
    docs = read_table(spark, folder, "documents")
    held_out = F.expr("crc32(string(doc_id)) % 4 = 2")
    predictions = identify_languages(docs, fit_profiles(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict toxicity and its type per document using a classifier chain fitted on `labels`."""
    docs = read_table(spark, folder, "documents")
    return score_toxicity(docs, fit_chain(docs, read_table(spark, folder, "labels")))
