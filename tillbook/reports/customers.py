"""Customer value and retention reports. Guest orders are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import TOTAL_TYPE, money_sum
from tillbook.functions.times import month_start
from tillbook.operators.joins import lookup_join
from tillbook.operators.ordering import with_running_totals
from tillbook.sources.scratch import materialize


def customer_value_ranking(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Rank all customers with orders by total spend. Ties share rank, decile and running total.

    Ranking runs over distinct spend amounts, so any number of tied customers reduces to one row.
    """
    customer_spend = materialize(
        orders.groupBy("customer_id")
        .agg(
            F.expr("count(*) AS total_orders"),
            F.expr("max(order_timestamp) AS last_order_at"),
            money_sum("total_amount").alias("total_spent"),
        )
        .join(customers.selectExpr("customer_id"), "customer_id")
    )
    ranked_amounts = with_running_totals(
        customer_spend.groupBy("total_spent").agg(
            F.expr("count(*) AS tied"), F.expr("sum(total_spent) AS spent")
        ),
        group=[],
        order=[F.desc("total_spent")],
        totals={"customers": "tied", "cumulative": "spent"},
    ).selectExpr("total_spent", "customers - tied AS ahead", "cumulative")
    return lookup_join(customer_spend, ranked_amounts, "total_spent").selectExpr(
        *customer_spend.columns,
        "ahead + 1 AS spend_rank",
        f"int(1 + 10 * ahead DIV {max(customer_spend.count(), 1)}) AS decile",
        f"CAST(cumulative AS {TOTAL_TYPE}) AS cumulative_spent",
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts based on first order month."""
    return (
        orders.filter("customer_id IS NOT NULL")
        .groupBy("customer_id", month_start("order_timestamp").alias("month"))
        .agg(F.expr("sum(total_amount) AS spent"))
        .selectExpr("*", "min(month) OVER (PARTITION BY customer_id) AS cohort_month")
        .groupBy("cohort_month", "month")
        .agg(
            F.expr("count(*) AS active_customers"), money_sum("spent").alias("revenue")
        )
        # The whole cohort is active in its first month, so the maximum equals the cohort size.
        .selectExpr(
            "*", "max(active_customers) OVER (PARTITION BY cohort_month) AS cohort_size"
        )
        .selectExpr(
            "cohort_month",
            "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month)"
            " AS months_since",
            "cohort_size",
            "active_customers",
            "active_customers / cohort_size AS retention",
            "revenue",
        )
    )
