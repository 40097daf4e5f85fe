"""Reports on unmasked sign-ups. None of them returns contact details."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.masks import mask_email, mask_phone, make_ephemeral_hasher
from tillbook.functions.text import lower
from tillbook.operators.components import connected_components
from tillbook.operators.joins import lookup_join, materialize_for_stats, union_all
from tillbook.sources.scratch import materialize, release

# Shorter numbers are treated as extensions or typos and are not used for matching.
MIN_PHONE_DIGITS = 7


def mask_exposure_audit(signups: DataFrame) -> DataFrame:
    """Summarize how many plaintext values share each mask and how many masking leaves unchanged."""
    audits = []
    for column, mask_fn in (("email", mask_email), ("phone_number", mask_phone)):
        distinct_values = signups.selectExpr(f"{column} AS value").dropna().distinct()
        mask_counts = (
            distinct_values.withColumn("mask", mask_fn(F.col("value")))
            .groupBy("mask")
            .agg(
                F.expr("count(*) AS hidden"),
                F.expr("count_if(value = mask) AS unchanged"),
            )
        )
        audits.append(
            mask_counts.selectExpr(
                f"'{column}' AS column_name",
                "coalesce(sum(hidden), 0) AS clear_values",
                "count(*) AS masks",
                "count_if(hidden = 1) AS singled_out",
                "coalesce(max(hidden), 0) AS largest_group",
                "coalesce(sum(unchanged), 0) AS unchanged",
            )
        )
    return union_all(audits)


def link_duplicate_signups(signups: DataFrame) -> DataFrame:
    """Group sign-ups that are transitively linked by a shared email address or phone number.

    Sign-ups are never compared pairwise. Each contact is a vertex identified by its first
    sign-up, and each sign-up is one edge between its two contacts, so the edge count stays linear
    even if millions share a phone number. `group_id` is the lowest `message_id` in the group.
    """
    contacts = materialize(_hash_linkable_contacts(signups))
    linked = contacts
    for contact_col, vertex_col in (("email", "a"), ("phone", "b")):
        shared_contacts = (
            contacts.filter(f"{contact_col} IS NOT NULL")
            .groupBy(contact_col)
            .agg(F.expr(f"IF(count(*) > 1, min(message_id), NULL) AS {vertex_col}"))
            .dropna()
        )
        linked = lookup_join(linked, shared_contacts, contact_col, "left")
    edges = materialize(
        linked.selectExpr(
            "message_id",
            "coalesce(a, b, message_id) AS a",
            "coalesce(b, a, message_id) AS b",
        )
    )
    components = connected_components(
        edges.filter("a <> b").selectExpr("a", "b").distinct()
    )
    members = materialize(
        lookup_join(edges, components.toDF("a", "component"), "a", "left").selectExpr(
            "message_id", "coalesce(component, a) AS component"
        )
    )
    release(contacts, edges, components)
    groups = members.groupBy("component").agg(
        F.expr("min(message_id) AS first"), F.expr("count(*) AS size")
    )
    return lookup_join(
        members, materialize_for_stats(groups.filter("size > 1")), "component", "left"
    ).selectExpr(
        "message_id",
        "coalesce(first, message_id) AS group_id",
        "coalesce(size, 1) AS group_size",
    )


def _hash_linkable_contacts(signups: DataFrame) -> DataFrame:
    """Return deduplicated sign-ups with normalized, hashed contacts. Invalid contacts are null."""
    email = lower(F.trim("email"))
    phone_digits = F.regexp_replace("phone_number", "[^0-9*]+", "")
    hash_fn = make_ephemeral_hasher()
    return signups.select(
        "message_id",
        F.when(F.instr(email, "@") > 1, hash_fn(email)).alias("email"),
        F.when(
            phone_digits.rlike(f"^[0-9]{{{MIN_PHONE_DIGITS},}}$"), hash_fn(phone_digits)
        ).alias("phone"),
    ).distinct()
