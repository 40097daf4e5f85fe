"""Jobs that load, generate, extend and sample the full dataset.

Jobs that populate a warehouse fail if it already contains tables, unless `overwrite` is set.
An interrupted run commits nothing, so it is safe to retry.
"""

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.draws import RowRandom
from tillbook.functions.money import money_sum
from tillbook.generate.dataset import Sizes, generate_dataset, generate_extension
from tillbook.operators import constraints
from tillbook.operators.joins import lookup_join, union_all
from tillbook.operators.pricing import order_totals
from tillbook.schema import STORED_TABLES, DEPENDENCY_TIERS
from tillbook.session import run_concurrently
from tillbook.sources.inline import inline_values
from tillbook.sources.scratch import materialize, retain
from tillbook.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)


class DatasetRefused(Exception):
    """Raised when rows violate declared constraints. Nothing is loaded.

    `violations` has one row per invalid row: `table_name`, `row_key` and the `broken` constraints.
    """

    def __init__(self, violations: DataFrame):
        super().__init__("The data set breaks declared rules; nothing was loaded.")
        self.violations = violations


def bad_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `table_name`, `row_key` and `broken` for each invalid row in the seven tables."""
    violation_dfs = []
    for name, table in STORED_TABLES.items():
        parent_keys = {
            fk.parent: tables[fk.parent].selectExpr(fk.column).distinct()
            for fk in table.foreign_keys
        }
        flagged, rules = constraints.mark_violations(tables[name], table, parent_keys)
        violation_dfs.append(
            flagged.filter(constraints.any_violation(rules)).selectExpr(
                f"'{name}' AS table_name",
                f"{constraints.row_key(table)} AS row_key",
                f"{constraints.all_violations(rules)} AS broken",
            )
        )
    return union_all(violation_dfs)


def count_bad_rows(tables: Mapping[str, DataFrame]) -> int:
    """Count `bad_rows`, short-circuiting if the much cheaper consistency check passes."""
    return 0 if constraints.is_consistent(tables) else bad_rows(tables).count()


def validate_constraints(txn: Transaction) -> None:
    """Raise `DatasetRefused` if the staged tables violate any constraint."""
    if not constraints.is_consistent(txn):
        raise _build_validation_error(txn)


def load_dataset(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], overwrite: bool = False
) -> None:
    """Replace the warehouse contents with the seven tables, or raise `DatasetRefused`.

    Validation runs on the written files rather than the source, so a slow source such as CSV or a
    database is read only once, and the committed data is exactly what was validated.
    """
    with warehouse.transaction() as txn:
        txn.start_afresh(overwrite)
        for tier in DEPENDENCY_TIERS:
            txn.replace_all(
                {t.name: tables[t.name].selectExpr(*t.columns) for t in tier}
            )
        validate_constraints(txn)


def populate(
    warehouse: Warehouse,
    sizes: Sizes,
    seed: int,
    clock: datetime,
    overwrite: bool = False,
) -> DataFrame:
    """Replace the warehouse contents with a synthetic dataset and return a one-row summary."""
    with warehouse.transaction() as txn:
        txn.start_afresh(overwrite)
        written = generate_dataset(
            warehouse.spark, sizes, seed, clock, keep=txn.replace
        )
        return _validate_and_summarize(txn, written)


def extend(warehouse: Warehouse, sizes: Sizes, seed: int, clock: datetime) -> DataFrame:
    """Append synthetic rows to all seven tables and return a one-row summary of the new rows.

    Keys continue from the current maximum, unique columns stay unique, and no existing row changes.
    """
    with warehouse.transaction() as txn:
        existing = {name: txn[name] for name in STORED_TABLES}
        appended = generate_extension(existing, sizes, seed, clock, keep=txn.append)
        return _validate_and_summarize(txn, appended)


def sample_dataset(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    rate: float = 0.10,
    seed: int = 0,
    overwrite: bool = False,
) -> None:
    """Populate the warehouse with a sample of customers and guest orders, plus their related rows.

    Customers are sampled by a hash of their key, so their orders can be filtered without a join.
    """
    if not 0 <= rate <= 1:
        raise ValueError(f"The rate must lie between 0 and 1, not at {rate}.")
    customer_filter = RowRandom(seed, "customer_id").fraction("sampled customer") < rate
    guest_filter = RowRandom(seed, "order_id").fraction("sampled guest") < rate
    sample = {name: tables[name] for name in STORED_TABLES if name != "order_items"}
    sample["customers"] = sample["customers"].filter(customer_filter)
    sample["store_orders"] = sample["store_orders"].filter(
        F.when(F.expr("customer_id IS NULL"), guest_filter).otherwise(customer_filter)
    )
    with warehouse.transaction() as txn:
        txn.start_afresh(overwrite)
        txn.replace_all(sample)
        lines = tables["order_items"]
        sampled_ids = txn["store_orders"].selectExpr("order_id")
        sampled_lines = lookup_join(lines, sampled_ids, "order_id", "left_semi")
        txn.replace("order_items", sampled_lines.selectExpr(*lines.columns))


def summarize_dataset(
    tables: Mapping[str, DataFrame], within: Mapping[str, DataFrame]
) -> DataFrame:
    """Return a one-row summary of the row counts, revenue and mismatched totals in `tables`.

    Invalid rows are counted over `within`, the full dataset that the tables belong to.
    """
    spark = tables["stores"].sparkSession
    metrics = _compute_metrics(tables)
    metrics_row, bad_count = run_concurrently(
        spark, metrics.first, lambda: count_bad_rows(within)
    )
    summary = inline_values(spark, [metrics_row], metrics.schema.toDDL())
    return summary.selectExpr(
        "* EXCEPT (wrong_totals)", f"{bad_count}L AS bad_rows", "wrong_totals"
    )


def _validate_and_summarize(
    txn: Transaction, written: Mapping[str, DataFrame]
) -> DataFrame:
    summary = summarize_dataset(written, within=txn)
    metrics = summary.first()
    if metrics.bad_rows:
        raise _build_validation_error(txn)
    log.info(
        "Invented %s.",
        ", ".join(f"{name}: {n}" for name, n in metrics.asDict().items()),
    )
    return summary


def _build_validation_error(txn: Transaction) -> DatasetRefused:
    # Materialize the violations, because their source files are deleted on rollback.
    return DatasetRefused(retain(materialize(bad_rows(txn))))


def _compute_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    orders = tables["store_orders"].join(
        order_totals(tables["order_items"]), "order_id", "left"
    )
    tables_to_count = {
        "stores": tables["stores"],
        "customers": tables["customers"],
        "ingredients": tables["ingredients"],
        "menu_items": tables["menu_items"],
        "orders": orders,
        "recipe_lines": tables["item_ingredients"],
        "order_items": tables["order_items"],
    }
    order_exprs = ("customer_id IS NULL AS guest", "total_amount", "charged")
    combined = union_all(
        df.selectExpr(f"'{name}' AS kind", *(order_exprs if df is orders else ()))
        for name, df in tables_to_count.items()
    )
    return combined.agg(
        *[F.expr(f"count_if(kind = '{name}') AS {name}") for name in tables_to_count],
        F.expr("count_if(guest) AS guest_orders"),
        money_sum("total_amount").alias("revenue"),
        F.expr("count_if(total_amount IS DISTINCT FROM charged) AS wrong_totals"),
    )
