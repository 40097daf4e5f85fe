"""Helpers for building small DataFrames from literal rows."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def literal_rows(rows: Iterable[Sequence], schema: str) -> Column:
    """Return a generator column that emits `rows` with the given schema for each input row."""
    row_type = StructType.fromDDL(schema)
    records = [dict(zip(row_type.names, row, strict=True)) for row in rows]
    json_col = F.lit(json.dumps(records, default=str))
    return F.inline(F.from_json(json_col, ArrayType(row_type), {"mode": "FAILFAST"}))


def inline_values(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a DataFrame from literal rows. Unlike `createDataFrame`, it needs no Python workers."""
    return spark.range(1, numPartitions=1).select(literal_rows(rows, schema))
