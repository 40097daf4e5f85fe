"""Conform DataFrames to a table schema by applying defaults and then casting types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.times import parse_utc
from tillbook.schema import NOW, TEXT, TIME, Table


def apply_defaults(df: DataFrame, table: Table, now: Column) -> DataFrame:
    """Fill omitted columns with their default values, preserving explicit nulls.

    A column is omitted if it is absent from `df` or, for an individual row, listed in that
    row's `omitted` array. `now` is the insertion timestamp.
    """
    default_exprs = {}
    for field in table.fields:
        if field.default is None:
            continue
        default = (now if field.default is NOW else F.lit(field.default)).cast(
            field.type
        )
        if field.name not in df.columns:
            default_exprs[field.name] = default
        elif "omitted" in df.columns:
            is_omitted = F.expr(f"array_contains(omitted, '{field.name}')")
            default_exprs[field.name] = F.when(is_omitted, default).otherwise(
                df[field.name]
            )
    return df.withColumns(default_exprs)


def conform_types(df: DataFrame, table: Table) -> DataFrame:
    """Cast the table columns present in `df` to their declared types.

    Amounts are rounded to cents and timezone-aware timestamps become naive UTC. Failed casts
    return null, so check bounds first if invalid values must be distinguished from missing ones.
    """
    dtypes = dict(df.dtypes)
    cast_exprs = {
        field.name: _convert(df[field.name], dtypes[field.name], field.type)
        for field in table.fields
        if dtypes.get(field.name, field.type) != field.type
    }
    return df.withColumns(cast_exprs)


def _convert(value: Column, source_type: str, target_type: str) -> Column:
    if target_type == TIME and source_type == TEXT:
        return parse_utc(value)
    if target_type == TIME and source_type == "timestamp":
        since_epoch = F.unix_micros(value) * F.expr("INTERVAL 1 MICROSECOND")
        return F.expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch
    return value.try_cast(target_type)


def conversion_status(raw: Column, converted: Column, failure_status: str) -> Column:
    """Return `missing` for null input, `ok` for a successful conversion, else `failure_status`."""
    return (
        F.when(raw.isNull(), "missing")
        .when(converted.isNull(), failure_status)
        .otherwise("ok")
    )
