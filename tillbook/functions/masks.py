"""PII masking that keeps contact details recognizable to their owner."""

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def mask_email(email: Column) -> Column:
    """Mask everything between the first code point and the first @: `a***@x.test`.

    Values with no @, or nothing to mask before it, are returned unchanged.
    """
    mask_length = F.instr(email, "@") - 2
    return F.when(
        mask_length > 0, F.overlay(email, _repeat_asterisks(mask_length), 2)
    ).otherwise(email)


def mask_phone(phone: Column) -> Column:
    """Keep only Unicode digits and mask all but the last four: `*****2345`.

    Values with one to four digits are fully masked. Values with no digits are returned unchanged.
    """
    digits = F.regexp_replace(phone, r"\P{Nd}+", "")
    digit_count = F.length(digits)
    return (
        F.when(digit_count > 4, F.lpad(F.substring(digits, -4, 4), digit_count, "*"))
        .when(digit_count > 0, _repeat_asterisks(digit_count))
        .otherwise(phone)
    )


def make_ephemeral_hasher() -> Callable[[Column], Column]:
    """Return a SHA-256 hasher with a new random key, for equality checks on contact details.

    The key is never written to a table, so digests on shared storage resist dictionary attacks.
    """
    key = F.lit(secrets.token_hex(16))
    return lambda text: F.unhex(F.sha2(F.concat(key, text), 256))


def _repeat_asterisks(count: Column) -> Column:
    return F.repeat(F.lit("*"), count)
