"""Set-based validation of table constraints.

A `Rule` holds a SQL predicate that is true for rows that violate it. Row-level rules can be
evaluated directly. Cross-row rules require a `mark_` function to join a flag column onto the
rows first. In both cases, any number of rules can then be evaluated in a single pass.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.masks import make_ephemeral_hasher
from tillbook.operators.joins import (
    lookup_join,
    materialize_for_stats,
    prefilter_by_keys,
    union_all,
)
from tillbook.schema import MONEY, STORED_TABLES, TEXT, Table


class Rule(NamedTuple):
    name: str
    column: str
    broken: str


def null_rules(rows: DataFrame, table: Table) -> list[Rule]:
    """Build NOT NULL rules, skipping columns absent from `rows`, such as unassigned keys."""
    present_fields = [field for field in table.fields if field.name in rows.columns]
    return [
        Rule("not_null", f.name, f"{f.name} IS NULL")
        for f in present_fields
        if f.required
    ]


def bound_rules(rows: DataFrame, table: Table) -> list[Rule]:
    """Build length rules for strings, and finiteness and overflow rules for uncast amounts."""
    dtypes = dict(rows.dtypes)
    rules = []
    for field in table.fields:
        name = field.name
        if name in dtypes and field.length:
            rules.append(Rule("too_long", name, f"length({name}) > {field.length}"))
        elif name in dtypes and field.type == MONEY and dtypes[name] != MONEY:
            is_finite = f"abs({name}) < double('Infinity')"
            cast_fails = f"try_cast({name} AS {MONEY}) IS NULL"
            rules.append(Rule("not_finite", name, f"NOT {is_finite}"))
            rules.append(Rule("overflow", name, f"{is_finite} AND {cast_fails}"))
    return rules


def build_check_rule(column: str, condition: str) -> Rule:
    """Build a CHECK constraint rule. As in SQL, a condition that evaluates to null passes."""
    return Rule("check", column, f"NOT ({condition})")


def build_row_rules(rows: DataFrame, table: Table) -> list[Rule]:
    """Build all row-level rules: NOT NULL, bounds and CHECK constraints."""
    check_rules = [
        build_check_rule(field.name, field.check)
        for field in table.fields
        if field.check
    ]
    return null_rules(rows, table) + bound_rules(rows, table) + check_rules


def mark_orphans(
    rows: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> tuple[DataFrame, list[Rule]]:
    """Add foreign key flags and build their rules. Each parent must be unique on its key."""
    flagged_df, rules = rows, []
    for fk in table.foreign_keys:
        flag_col = f"_has_{fk.parent}"
        parent_keys = parents[fk.parent].selectExpr(fk.column, f"true AS {flag_col}")
        flagged_df = lookup_join(
            flagged_df,
            prefilter_by_keys(parent_keys, rows, [fk.column]),
            fk.column,
            "left",
        )
        is_orphan = f"{fk.column} IS NOT NULL AND {flag_col} IS NULL"
        rules.append(Rule("foreign_key", fk.column, is_orphan))
    return flagged_df, rules


def mark_duplicates(
    rows: DataFrame, table: Table, existing_df: DataFrame | None = None
) -> tuple[DataFrame, list[Rule]]:
    """Flag every row that shares a primary key or unique value, and build the matching rules."""
    flagged_df, rules = rows, []
    for rule_name, columns in _unique_columns(table):
        if not set(columns) <= set(rows.columns):
            continue
        values_df = rows.selectExpr(*columns)
        if existing_df is not None:
            values_df = values_df.union(
                prefilter_by_keys(existing_df.selectExpr(*columns), rows, columns)
            )
        flag_col = f"_repeats_{len(rules)}"
        duplicates_df = (
            values_df.groupBy(*columns)
            .agg(F.expr(f"count(*) > 1 AS {flag_col}"))
            .filter(flag_col)
        )
        flagged_df = lookup_join(
            flagged_df, materialize_for_stats(duplicates_df), columns, "left"
        )
        rules.append(Rule(rule_name, ",".join(columns), flag_col))
    return flagged_df, rules


def mark_violations(
    rows: DataFrame,
    table: Table,
    parents: Mapping[str, DataFrame],
    existing_df: DataFrame | None = None,
) -> tuple[DataFrame, list[Rule]]:
    """Add flags and build all rules needed to validate `rows` for insertion into `existing_df`."""
    flagged_df, unique_rules = mark_duplicates(rows, table, existing_df)
    flagged_df, fk_rules = mark_orphans(flagged_df, table, parents)
    return flagged_df, build_row_rules(rows, table) + fk_rules + unique_rules


def any_violation(rules: Sequence[Rule]) -> str:
    return " OR ".join(f"({rule.broken})" for rule in rules) or "false"


def first_violation(
    rules: Sequence[Rule], labels: Mapping[str, str] | None = None
) -> Column:
    """Return a row's first violated rule as `rule:column` or its label, or null if it is valid."""
    cases = " ".join(
        f"WHEN {rule.broken} THEN '{labels[rule.name] if labels else f'{rule.name}:{rule.column}'}'"
        for rule in rules
    )
    return F.expr(f"CASE {cases} END")


def all_violations(rules: Sequence[Rule]) -> str:
    """Build a SQL expression for the array of a row's violated rules, each as `rule:column`."""
    labels_sql = ", ".join(
        f"IF({rule.broken}, '{rule.name}:{rule.column}', NULL)" for rule in rules
    )
    return f"array_compact(array({labels_sql}))"


def violations(rows: DataFrame, rules: Sequence[Rule], *select_exprs: str) -> DataFrame:
    """Return one row per violation, with `select_exprs`, `rule` and `column_name`."""
    stack_args = ", ".join(
        f"'{rule.name}', '{rule.column}', {rule.broken}" for rule in rules
    )
    return (
        rows.filter(any_violation(rules))
        .selectExpr(
            *select_exprs,
            f"stack({len(rules)}, {stack_args}) AS (rule, column_name, _broken)",
        )
        .filter("_broken")
        .drop("_broken")
    )


def row_key(table: Table) -> str:
    """Build a SQL expression for a row's primary key as a colon-separated string."""
    return f"concat_ws(':', {', '.join(table.key)})"


def find_orphans(
    rows: DataFrame, table: Table, parents: Mapping[str, DataFrame], *select_exprs: str
) -> DataFrame:
    """Return `select_exprs`, `column_name` and `missing_id` for each foreign key violation.

    All foreign keys of the table are checked in one pass over its rows.
    """
    flagged_df, rules = mark_orphans(rows, table, parents)
    stack_args = ", ".join(
        f"'{r.column}', IF({r.broken}, {r.column}, NULL)" for r in rules
    )
    stack_expr = f"stack({len(rules)}, {stack_args}) AS (column_name, missing_id)"
    return (
        flagged_df.filter(any_violation(rules))
        .selectExpr(*select_exprs, stack_expr)
        .dropna(subset="missing_id")
    )


def find_primary_key_conflicts(
    messages: DataFrame, existing_df: DataFrame, table: Table
) -> DataFrame:
    """Return the primary keys that would be duplicated if the messages were inserted."""
    key_cols = list(table.key)
    incoming_keys = messages.selectExpr(*key_cols, "message_id").dropna().distinct()
    existing_keys = prefilter_by_keys(
        existing_df.selectExpr(*key_cols), messages, key_cols
    )
    return (
        union_all([incoming_keys, existing_keys])
        .groupBy(*key_cols)
        .agg(
            F.expr("count_if(message_id IS NULL) AS stored_rows"),
            F.expr("count(message_id) AS incoming_rows"),
            F.expr("min(message_id) AS first_message_id"),
            F.expr("max(message_id) AS last_message_id"),
        )
        .filter("stored_rows + incoming_rows > 1")
    )


def find_unique_conflicts(
    messages: DataFrame, existing_df: DataFrame, table: Table
) -> DataFrame:
    """Find messages that share a unique column's value with another message or an existing row.

    Returns `column_name`, `message_id`, `incoming_holders` and the lowest conflicting key as
    `stored_<key>`. The values may contain PII, so only their keyed hashes are compared.
    """
    (key,) = table.key
    unique_cols = [field.name for field in table.fields if field.unique]
    join_keys = ["column_name", "value"]
    digest = make_ephemeral_hasher()(F.col("value"))
    incoming_values = messages.unpivot("message_id", unique_cols, *join_keys).filter(
        "value IS NOT NULL"
    )
    incoming_values = incoming_values.withColumn("value", digest).distinct()
    existing_values = prefilter_by_keys(
        existing_df.unpivot(key, unique_cols, *join_keys).withColumn("value", digest),
        incoming_values,
        join_keys,
    )
    conflicts_df = (
        union_all([incoming_values, existing_values])
        .groupBy(*join_keys)
        .agg(
            F.expr("count(message_id) AS incoming_holders"),
            F.expr(f"min({key}) AS stored_{key}"),
        )
        .filter(
            f"incoming_holders > 1 OR (incoming_holders = 1 AND stored_{key} IS NOT NULL)"
        )
    )
    return lookup_join(
        incoming_values, materialize_for_stats(conflicts_df), join_keys
    ).drop("value")


def is_consistent(tables: Mapping[str, DataFrame]) -> bool:
    """Check all constraints on the seven stored tables, using one scan of each and one shuffle.

    Each row defines its primary key and unique values, and references its parents' keys. The
    tables are consistent if no value is defined twice and every referenced value is defined.
    Adjacent keys are packed into 64-bit bitmaps, shrinking the shuffle 64x for sequential keys.
    """
    constraint_values = union_all(
        _stack_constraint_values(tables[name], table)
        for name, table in STORED_TABLES.items()
    )
    bit_mask = "shiftleft(1L, int(number & 63))"
    bitmaps_df = constraint_values.groupBy(
        "domain", "text", F.expr("shiftright(number, 6)")
    ).agg(
        F.expr("count_if(holds) AS holders"),
        F.expr(f"bit_or(IF(holds, {bit_mask}, 0)) AS held"),
        F.expr(f"bit_or({bit_mask}) AS mentioned"),
    )
    return (
        bitmaps_df.filter("bit_count(held) <> holders OR mentioned <> held").count()
        == 0
    )


def _stack_constraint_values(rows: DataFrame, table: Table) -> DataFrame:
    def build_entry(
        table_name: str, columns: Sequence[str], is_definition: bool
    ) -> str:
        *text_cols, number_expr = columns
        if table.field(number_expr).type == TEXT:
            text_cols, number_expr = columns, "0L"
        concat_args = ", ".join(["':'", *text_cols])
        return f"xxhash64('{table_name}.{columns[0]}'), concat_ws({concat_args}), {number_expr}, {is_definition}"

    entries = [
        build_entry(table.name, columns, True) for _, columns in _unique_columns(table)
    ]
    entries += [build_entry(fk.parent, [fk.column], False) for fk in table.foreign_keys]
    # Encode row-level violations as dangling references so the same check catches them.
    entries.append(
        f"0L, '', IF({any_violation(build_row_rules(rows, table))}, 0L, NULL), false"
    )
    stack_expr = (
        f"stack({len(entries)}, {', '.join(entries)}) AS (domain, text, number, holds)"
    )
    return rows.selectExpr(stack_expr).filter("number IS NOT NULL")


def _unique_columns(table: Table) -> list[tuple[str, list[str]]]:
    unique_constraints = [
        ("unique", [field.name]) for field in table.fields if field.unique
    ]
    return [("primary_key", list(table.key)), *unique_constraints]
