"""Column expressions for integer counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def clamp_count(
    value: Column, low: int | None = None, high: int | None = None
) -> Column:
    """Truncate a number toward zero to a bigint and clamp it to the given bounds."""
    count = value.cast("bigint")
    if low is not None:
        count = F.when(count < low, low).otherwise(count)
    if high is not None:
        count = F.when(count > high, high).otherwise(count)
    return count
