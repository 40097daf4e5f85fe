"""Preprocess raw documents into training tokens using the `tillbook.llm` operators.

The pipeline filters toxic documents, removes near duplicates (keeping one per cluster), and drops
documents contaminated with benchmark items. The remaining documents are mixed into a curriculum
and written as token IDs in training order::

    spark-submit corpus_pipeline.py TABLES_FOLDER TOKEN_STORE

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
other tables. All stages treat null text as empty, drop rows with a null `doc_id`, and return empty
output for empty input. Up to the mixing stage, rows with the same `doc_id` are treated as one
document, and extra columns pass through unchanged regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.corpus import settle
from tillbook.llm.curriculum import mix_documents
from tillbook.llm.decontaminate import build_completion_items, drop_contaminated
from tillbook.llm.jaccard import drop_near_duplicates
from tillbook.llm.queries import read_table, stored_token_digests
from tillbook.llm.toxicity import drop_toxic, fit_chain
from tillbook.session import build_session
from tillbook.sources.scratch import release, retain, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain fitted on `labels`, if there are any labels."""
    return drop_toxic(docs, fit_chain(docs, read_table(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` per near-duplicate cluster, plus all documents with no words."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_contaminated(
        docs, build_completion_items(read_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence, in training order. Null counts as its own source."""
    return mix_documents(docs)


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, location: str | None = None
) -> DataFrame:
    """Write token IDs for all rows, including duplicates, in input file order.

    Returns `doc_id`, `start`, `n_tokens` and `ids_crc32` for each row, read back from the token
    store. If `location` is omitted, the store is temporary and lasts until the application exits.
    """
    is_scan = docs._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation"
    if not (is_scan and docs.inputFiles()) or "_metadata" in docs.columns:
        docs = settle(docs.select("doc_id", "text"))
    # Part file numbers are only zero-padded to five digits, so sort by file name length first.
    sort_cols = [
        F.length("_metadata.file_name"),
        "_metadata.file_name",
        "_metadata.row_index",
    ]
    return stored_token_digests(docs, sort_cols, location)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, location: str | None = None) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing to Parquet between stages."""
    docs = read_table(spark, sf_dir, "documents")
    *transform_stages, (_, write_stage) = STAGES
    for _, stage in transform_stages:
        with scratch_scope():
            previous_docs, docs = docs, retain(settle(stage(spark, docs, sf_dir)))
        release(previous_docs)
    return write_stage(spark, docs, sf_dir, location)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "folder", help="holds documents, labels and benchmark as <table>.parquet"
    )
    parser.add_argument("store", help="a new folder for the token ids")
    arguments = parser.parse_args()
    stored = run(build_session(), arguments.folder, arguments.store)
    stored.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()
