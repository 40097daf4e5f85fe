"""Add numeric suffixes to colliding masked contact values to satisfy unique constraints.

Each variant of a mask is identified by a slot: slot 0 is the unsuffixed mask, slot 1 has suffix
1000, and so on. Rows are assigned the lowest free slots in order, which keeps values within the
column's length limit. Masks are so skewed that one can cover much of a table, so rows are
numbered with the range-partitioned operators in `ordering` rather than a window function.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import prefilter_by_keys, union_all
from tillbook.operators.ordering import with_group_row_number, with_running_totals

FIRST_SUFFIX = 1000


class SuffixFormat(NamedTuple):
    """Rules for adding a numeric suffix to a mask and parsing both back from a stored value.

    `numbered` is a regex that matches an entire suffixed value. `mask` and `number` are the
    replacement patterns that extract its two parts.
    """

    applies: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    numbered: str
    mask: str
    number: str


def _add_email_suffix(mask: Column, number: Column) -> Column:
    return F.overlay(mask, F.concat(F.lit("+"), number), F.instr(mask, "@"), 0)


def _add_phone_suffix(mask: Column, number: Column) -> Column:
    """Append the suffix, inserting a 0 as its fifth digit if the mask contains no digits.

    Otherwise `****` with suffix 1000 would collide with another phone's mask, `****1000`. No
    suffix starts with 0, so the result can't collide with a suffixed form of that mask either.
    """
    padded_number = F.overlay(number, F.lit("0"), 5, 0)
    return F.concat(
        mask, F.when(mask.rlike(r"\p{Nd}"), number).otherwise(padded_number)
    )


EMAIL_FORMAT = SuffixFormat(
    applies=lambda mask: mask.contains("@"),
    write=_add_email_suffix,
    numbered=r"(?s)\A([^@]*)\+([1-9]\d{3,17})(@.*)\z",
    mask="$1$3",
    number="$2",
)
PHONE_FORMAT = SuffixFormat(
    applies=lambda mask: mask.isNotNull(),
    write=_add_phone_suffix,
    numbered=r"\A(?:(\*+\p{Nd}{4})([1-9]\d{3,17})|(\P{Nd}*)([1-9]\d{3})0(\d{0,14}))\z",
    mask="$1$3",
    number="$2$4$5",
)
CONTACT_FORMATS = {"email": EMAIL_FORMAT, "phone_number": PHONE_FORMAT}


def make_masks_unique(
    df: DataFrame, column: str, order_col: str, suffix_format: SuffixFormat
) -> DataFrame:
    """Suffix duplicate masks in `column`, adding `unique_value` and a `numbered` flag.

    For each mask, the row with the lowest `order_col` gets no suffix. Values that can't be
    suffixed, such as an email address without @, are left unchanged.
    """
    mask = F.col(column)
    can_suffix = F.coalesce(suffix_format.applies(mask), F.lit(False))
    group_exprs = {"_applies": can_suffix, "_mask": F.coalesce(mask, F.lit(""))}
    slots_df = _assign_initial_slots(
        df.withColumns(group_exprs), list(group_exprs), order_col
    )
    slot = F.expr("IF(_applies, slot, 0)")
    output_exprs = {
        "numbered": slot > 0,
        "unique_value": _format_mask(suffix_format, mask, slot),
    }
    return slots_df.withColumns(output_exprs).drop(*group_exprs, "slot")


def make_contacts_unique(
    df: DataFrame, key: str, existing_df: DataFrame | None = None
) -> DataFrame:
    """Make the masked `email` and `phone_number` of new customers unique, in order of `key`.

    Values already present in `existing_df` are never reused.
    """
    group_cols = ["contact", "mask"]
    contacts_df = df.unpivot(key, list(CONTACT_FORMATS), *group_cols)
    if existing_df is None:
        slots_df = _assign_initial_slots(contacts_df, group_cols, key)
    else:
        occupied_slots = union_all(
            _get_occupied_slots(existing_df, column) for column in CONTACT_FORMATS
        )
        slots_df = _assign_free_slots(
            contacts_df,
            prefilter_by_keys(occupied_slots, contacts_df, group_cols),
            group_cols,
            key,
        )
    pivoted_df = slots_df.groupBy(key).agg(
        *[
            F.expr(f"max(IF(contact = '{name}', slot, NULL)) AS _{name}")
            for name in CONTACT_FORMATS
        ]
    )
    unique_values = {
        name: _format_mask(fmt, F.col(name), F.col(f"_{name}"))
        for name, fmt in CONTACT_FORMATS.items()
    }
    return df.join(pivoted_df, key).withColumns(unique_values).selectExpr(*df.columns)


def _format_mask(suffix_format: SuffixFormat, mask: Column, slot: Column) -> Column:
    number = (slot + (FIRST_SUFFIX - 1)).cast("string")
    return F.when(slot > 0, suffix_format.write(mask, number)).otherwise(mask)


def _get_occupied_slots(existing_df: DataFrame, column: str) -> DataFrame:
    suffix_format = CONTACT_FORMATS[column]
    value = existing_df[column]
    number = F.regexp_replace(value, suffix_format.numbered, suffix_format.number).cast(
        "bigint"
    )
    slot = F.when(
        value.rlike(suffix_format.numbered), number - (FIRST_SUFFIX - 1)
    ).otherwise(0)
    mask = F.regexp_replace(value, suffix_format.numbered, suffix_format.mask)
    return existing_df.select(
        F.lit(column).alias("contact"), mask.alias("mask"), slot.alias("taken")
    )


def _assign_initial_slots(
    df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Add `slot`, a zero-based row number within each group."""
    return with_group_row_number(df, group_cols, [order_col], "slot")


def _assign_free_slots(
    contacts_df: DataFrame,
    occupied_slots: DataFrame,
    group_cols: Sequence[str],
    key: str,
) -> DataFrame:
    """Assign each mask's k-th free slot to the k-th contact with that mask.

    The slot is k plus the number of occupied slots that have at most k free slots below them.
    """
    combined_df = union_all(
        [
            contacts_df.selectExpr(*group_cols, "false AS stored", key),
            occupied_slots.selectExpr(*group_cols, "true AS stored", f"taken AS {key}"),
        ]
    )
    numbered_df = _assign_initial_slots(combined_df, [*group_cols, "stored"], key)
    # Consecutive occupied slots share the same `free_below` count, so they collapse into one row.
    collapsed_df = (
        numbered_df.selectExpr(
            *group_cols,
            f"IF(stored, {key} - slot, slot) AS free_below",
            f"IF(stored, NULL, {key}) AS {key}",
        )
        .groupBy(*group_cols, "free_below", key)
        .agg(F.expr(f"count_if({key} IS NULL) AS taken"))
    )
    cumulative_df = with_running_totals(
        collapsed_df, group_cols, ["free_below", key], {"skipped": "taken"}
    )
    new_contacts = cumulative_df.filter(f"{key} IS NOT NULL")
    return new_contacts.selectExpr(*group_cols, key, "free_below + skipped AS slot")
