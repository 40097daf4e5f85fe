"""Helpers for normalizing operator input and materializing large intermediate results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.sources.scratch import materialize

# By default, Spark keeps shuffle files until the next garbage collection, so disk usage grows with
# each step. It also sends Python 64 MB batches and holds several copies of each off-heap.
STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
}


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))


def select_texts(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per document with `doc_id`, sanitized `text` and any extra `columns`."""
    df = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text"), *columns
    )
    return deduplicate_documents(df)


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id`, keeping the longest text and dropping rows with a null ID."""
    return deduplicate_by_key(docs, "doc_id", F.length("text"), F.xxhash64("text"))


def deduplicate_by_key(rows: DataFrame, key: str, *order_by: Column) -> DataFrame:
    """Keep the row with the highest `order_by` per non-null key, breaking ties by content hash.

    Keys are almost always unique already, so this is checked first by shuffling only the keys.
    """
    rows = rows.filter(F.col(key).isNotNull())
    if rows.select(F.count(key) == F.count_distinct(key)).first()[0]:
        return rows
    row = F.struct("*")
    top_row = F.max_by(row, F.struct(*order_by, F.xxhash64(F.to_json(row))))
    return materialize(rows.groupBy(key).agg(top_row.alias("row")).select("row.*"))


def with_deterministic_order(rows: DataFrame) -> DataFrame:
    """Materialize `rows` if the plan has an exchange, so task retries see the same row order."""
    has_exchange = "Exchange" in rows._jdf.queryExecution().executedPlan().toString()
    return settle(rows) if has_exchange else rows


def settle(rows: DataFrame) -> DataFrame:
    """Materialize `rows`, temporarily applying any STEP_SETTINGS not set on the session."""
    conf = rows.sparkSession.conf
    unset_keys = [key for key in STEP_SETTINGS if conf.get(key, None) is None]
    for key in unset_keys:
        conf.set(key, STEP_SETTINGS[key])
    try:
        return materialize(rows)
    finally:
        for key in unset_keys:
            conf.unset(key)
