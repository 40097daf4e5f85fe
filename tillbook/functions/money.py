"""Exact money. Stored amounts are decimal(10,2); sums and products are decimal(38,2)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.schema import MONEY

TOTAL_TYPE = "decimal(38,2)"

# Order line revenue at the price charged and at the current menu price.
CHARGED_AMOUNT_SQL = "quantity * price_at_time_of_order"
LIST_AMOUNT_SQL = "quantity * price"


def to_money(amount: Column) -> Column:
    """Round to cents, half away from zero. Return null for NaN, infinity or overflow.

    Doubles are rounded from their shortest decimal representation, so 2.675 becomes 2.68 even
    though the nearest floating-point value is slightly below 2.675.
    """
    return amount.try_cast(MONEY)


def money_sum(expression: str) -> Column:
    """Return the exact sum of a SQL expression, or 0.00 if there are no rows."""
    return F.expr(f"CAST(coalesce(sum({expression}), 0) AS {TOTAL_TYPE})")


def adjust_price(price: Column, rate: Column) -> Column:
    """Adjust a price by a decimal rate, such as -0.05, and round to cents."""
    return F.round(price * (rate + 1), 2)


def clamp_money(amount: Column) -> Column:
    """Clamp a decimal to the range of the MONEY type and cast it to that type."""
    max_amount = F.expr("99999999.99")
    exceeded_bound = F.when(amount > max_amount, max_amount).when(
        amount < -max_amount, -max_amount
    )
    return F.coalesce(exceeded_bound, amount).cast(MONEY)
