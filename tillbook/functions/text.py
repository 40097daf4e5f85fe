"""String cleaning and formatting. Lengths are measured in Unicode code points."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_line(text: Column) -> Column:
    """Replace every line feed with a comma and a space."""
    return F.replace(text, F.lit("\n"), F.lit(", "))


def cut(text: Column, length: int) -> Column:
    return F.substring(text, 1, length)


def lower(text: Column) -> Column:
    """Convert to lowercase using Unicode's default mapping, regardless of the system locale."""
    return _strip_collation(F.lower(F.collate(text, "UNICODE")))


def upper(text: Column) -> Column:
    """Convert to uppercase using Unicode's default mapping, regardless of the system locale."""
    return _strip_collation(F.upper(F.collate(text, "UNICODE")))


def capitalize(text: Column) -> Column:
    """Convert the first code point to uppercase and the rest to lowercase."""
    return F.concat(upper(cut(text, 1)), lower(F.substr(text, F.lit(2))))


def _strip_collation(collated: Column) -> Column:
    """Remove the collation to restore binary string comparison."""
    return collated.cast("binary").cast("string")
