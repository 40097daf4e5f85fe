"""Load sign-ups into the customers table. Contact details are masked before any write."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.masks import mask_email, mask_phone
from tillbook.functions.text import cut
from tillbook.operators.conform import conform_types
from tillbook.operators.constraints import (
    Rule,
    any_violation,
    bound_rules,
    first_violation,
    build_row_rules,
)
from tillbook.operators.keys import assign_keys
from tillbook.operators.messages import filter_unprocessed
from tillbook.operators.unique_masks import make_contacts_unique
from tillbook.schema import CUSTOMERS
from tillbook.sources.scratch import materialize
from tillbook.sources.warehouse import Warehouse

RECEIPTS = "signup_receipts"
QUARANTINE = "signup_quarantine"

# Limit masked values to less than the column length to leave room for a disambiguating number.
CONTACT_RULES = [
    Rule("no_at_sign", "email", "NOT contains(email, '@')"),
    Rule("too_long", "email", "length(email) > 240"),
    Rule("too_long", "phone_number", "length(phone_number) > 13"),
]


def load_customers(warehouse: Warehouse, signups: DataFrame) -> None:
    """Append valid sign-ups to `customers` with new keys and masked, unique contact details.

    RECEIPTS records each accepted message with its key and its masks before disambiguation.
    QUARANTINE records the ID and reason for each rejected message. Messages already in either
    table are skipped, so the job is idempotent.
    """
    phone = cut(F.col("phone_number"), CUSTOMERS.field("phone_number").length)
    masks = {"email": mask_email(F.col("email")), "phone_number": mask_phone(phone)}
    with warehouse.transaction() as txn:
        stored = txn["customers"]
        unprocessed_df = filter_unprocessed(signups, txn, [RECEIPTS, QUARANTINE])
        masked_df = conform_types(unprocessed_df.withColumns(masks), CUSTOMERS).drop(
            "received_at"
        )
        reason = first_violation(build_row_rules(masked_df, CUSTOMERS) + CONTACT_RULES)
        validated_df = materialize(masked_df.distinct()).withColumn("reason", reason)

        accepted_df = validated_df.filter("reason IS NULL").drop("reason")
        keyed_df = assign_keys(accepted_df, stored, "customer_id", ["message_id"])
        rejected_df = validated_df.filter("reason IS NOT NULL").selectExpr(
            "message_id", "reason"
        )
        written_tables = txn.append_all(
            {
                "customers": make_contacts_unique(keyed_df, "customer_id", stored),
                RECEIPTS: keyed_df.selectExpr(
                    "message_id",
                    "customer_id",
                    "email AS email_mask",
                    "phone_number AS phone_mask",
                ),
                QUARANTINE: rejected_df,
            }
        )
        inserted_df = written_tables["customers"]
        if not inserted_df.filter(
            any_violation(bound_rules(inserted_df, CUSTOMERS))
        ).isEmpty():
            raise ValueError(
                "A mask has more holders than there are numbers that fit its column."
            )
