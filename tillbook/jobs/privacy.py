"""Jobs that permanently erase customer PII or create a pseudonymized copy of the data."""

import logging
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.generate.dataset import DEFAULT_CLOCK, DEFAULT_SEED
from tillbook.generate.dimensions import generate_customers
from tillbook.jobs.datasets import validate_constraints
from tillbook.operators.deletes import set_null
from tillbook.operators.joins import lookup_join
from tillbook.operators.ordering import with_row_number
from tillbook.operators.profiles import count_by_table
from tillbook.schema import STORE_ORDERS, STORED_TABLES
from tillbook.sources.scratch import materialize
from tillbook.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

# Columns that identify a customer in tables other than `customers`.
PII_COLUMNS = ("customer_id", "email_mask", "phone_mask")


class ErasureResult(NamedTuple):
    """Per-table `deleted` and `changed` row counts, and the `superseded` parts still on disk."""

    deleted: dict[str, int]
    changed: dict[str, int]
    superseded: list[str]


def erase_customers(warehouse: Warehouse, requests: DataFrame) -> ErasureResult:
    """Erase the requested customers from every warehouse table that references them.

    Their rows in `customers` are deleted. Orders, receipts, quarantined messages and extracts are
    kept with the customer ID and masked contact details set to null, even if the customer row no
    longer exists. Erasure is only complete once the superseded files, which readers of older
    commits may still need, are removed.
    """
    with warehouse.transaction() as txn:
        erased = materialize(requests.select("customer_id").dropna().distinct())
        counts = _count_customer_references(txn, erased)
        txn.together(
            *[
                partial(_erase_from_table, txn, name, erased)
                for name in counts
                if counts[name]
            ]
        )
        if remaining := [
            name
            for name, count in _count_customer_references(txn, erased).items()
            if count
        ]:
            raise RuntimeError(
                f"Erased customers are still named in {', '.join(remaining)}."
            )
    result = ErasureResult(
        {"customers": counts.pop("customers", 0)}, counts, warehouse.unused_parts()
    )
    log.info("Rows deleted: %s. Rows changed: %s. To be removed: %s.", *result)
    return result


def pseudonymize(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], secret: str
) -> None:
    """Copy the tables to an empty warehouse, replacing customer IDs, names and contact details.

    New IDs are assigned from 1, ordered by a hash keyed with `secret`. All other customer
    attributes except the sign-up time are generated from the new ID, and orders are remapped to
    it. The ID mapping is a scratch table that is deleted when the job ends.
    """
    if not secret:
        raise ValueError("Without a secret, anybody could work out the new keys.")
    spark = warehouse.spark
    # Use a scalar subquery instead of a literal to keep the secret out of query plans and logs.
    secret_col = spark.createDataFrame(pa.table({"secret": [secret]})).scalar()
    sort_key = F.sha2(F.concat_ws(":", secret_col, "customer_id"), 256).alias("draw")
    with warehouse.transaction() as txn:
        txn.start_afresh(overwrite=False)
        hashed = tables["customers"].select("customer_id", "created_at", sort_key)
        mapping = with_row_number(hashed, ["draw", "customer_id"], "new_id")
        synthetic = generate_customers(
            spark, mapping.count(), DEFAULT_SEED, DEFAULT_CLOCK
        )
        signup_times = mapping.selectExpr("new_id AS customer_id", "created_at")
        new_ids = mapping.select("customer_id", "new_id")
        orders = lookup_join(tables["store_orders"], new_ids, "customer_id", "left")

        output = {
            name: tables[name].select(table.columns)
            for name, table in STORED_TABLES.items()
        }
        output["customers"] = synthetic.drop("created_at").join(
            signup_times, "customer_id"
        )
        orders = orders.withColumn("customer_id", F.col("new_id"))
        output["store_orders"] = orders.select(STORE_ORDERS.columns)
        txn.replace_all(output)
        validate_constraints(txn)


def _count_customer_references(
    tables: Mapping[str, DataFrame], customers: DataFrame
) -> dict[str, int]:
    """Count the rows referencing the given customers in each table with a `customer_id`."""
    references = {
        name: lookup_join(
            df.select("customer_id"), customers, "customer_id", "left_semi"
        )
        for name, df in tables.items()
        if "customer_id" in df.columns
    }
    return dict(count_by_table(rows=references).collect()) if references else {}


def _erase_from_table(changes: Transaction, name: str, erased: DataFrame) -> None:
    def remove_pii(df: DataFrame) -> DataFrame:
        if name == "customers":
            return lookup_join(df, erased, "customer_id", "left_anti")
        return set_null(df, erased, [c for c in PII_COLUMNS if c in df.columns])

    changes.rewrite(name, [erased], remove_pii, key=changes[name].columns[:1])
