"""Numeric suffixes keep masked values unique. All contact data here is synthetic."""

import random
from itertools import count

from tests.support import make_df, collect_sorted
from tillbook.operators.unique_masks import (
    EMAIL_FORMAT,
    PHONE_FORMAT,
    make_contacts_unique,
    make_masks_unique,
)

CONTACT_SCHEMA = "id long, email string, phone_number string"


def numbered(spark, masks, mask_format):
    df = make_df(spark, list(enumerate(masks)), "id long, mask string")
    return [
        row[-1]
        for row in collect_sorted(make_masks_unique(df, "mask", "id", mask_format))
    ]


def test_first_occurrence_of_email_gets_no_suffix(spark):
    masks = ["a*@x@y", "a*@x@y", "A*@x@y", "a*@x@y", "none", "none", None, "@x", "@x"]
    assert numbered(spark, masks, EMAIL_FORMAT) == (
        [
            "a*@x@y",
            "a*+1000@x@y",
            "A*@x@y",
            "a*+1001@x@y",
            "none",
            "none",
            None,
            "@x",
            "+1000@x",
        ]
    )


def test_suffixed_phone_never_collides_with_another_mask(spark, as_if_large):
    masks = (
        ["****"] * 12_000
        + ["****1000", "****1001", "****9999", "", "n/a"] * 3
        + [None] * 2
    )
    values = numbered(spark, masks, PHONE_FORMAT)
    assert values[-2:] == [None, None]
    assert len(set(values[:-2])) == len(masks) - 2
    for mask, value in zip(masks[:-2], values):
        assert (
            value == mask or value.startswith(mask) and int(value[len(mask) :]) >= 1000
        )


def test_new_contacts_get_lowest_unused_suffix(spark, as_if_large):
    rng = random.Random(4)

    def format_email(mask, slot):
        return mask.replace("@", f"+{999 + slot}@", 1) if slot else mask

    def format_phone(mask, slot):
        suffix = str(999 + slot) if slot else ""
        needs_padding = slot and not mask[-1:].isdecimal()
        return mask + (f"{suffix[:4]}0{suffix[4:]}" if needs_padding else suffix)

    base_masks = [
        ("a*@x", "*1234"),
        ("b\n@x@y", "*٩٩٩٩"),
        ("@x", "*"),
        ("+*@x", ""),
        ("c@x", "n/a"),
    ]
    existing_rows = [
        (0, format_email(email, slot), format_phone(phone, slot))
        for email, phone in base_masks[:4]
        for slot in [*rng.sample(range(150), 90), 999_000]
    ]
    existing_rows += [
        (0, "a*+0999@x", "*12340999"),
        (0, "a*+" + "9" * 30 + "@x", "*1234 "),
    ]
    new_rows = [
        (key, rng.choice(base_masks)[0], rng.choice(base_masks)[1])
        for key in range(500)
    ]

    expected, used = [], {value for row in existing_rows for value in row[1:]}
    for key, email, phone in new_rows:
        unique_email = next(
            v for slot in count() if (v := format_email(email, slot)) not in used
        )
        unique_phone = next(
            v for slot in count() if (v := format_phone(phone, slot)) not in used
        )
        used |= {unique_email, unique_phone}
        expected.append((key, unique_email, unique_phone))

    actual_df = make_contacts_unique(
        make_df(spark, new_rows, CONTACT_SCHEMA),
        "id",
        make_df(spark, existing_rows, CONTACT_SCHEMA),
    )
    assert collect_sorted(actual_df) == expected
