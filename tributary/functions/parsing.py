"""Parsers for exported text and decoders for coded values.

Everything here is a built-in Spark expression, so it stays inside whole-stage code
generation and behaves the same whether or not ANSI mode is on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money as exported: optional leading minus, digits, at most two decimals.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
# An ISO calendar date written exactly as yyyy-MM-dd.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Integer text: optional minus and digits.
INTEGER_PATTERN = r"^-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Exported amount text to ``decimal(18,2)``.

    Outer spaces and thousands commas are removed; anything that is not a plain decimal
    with at most two places (NULL, blank, ``PENDING``) becomes NULL.
    """
    text = F.replace(F.trim(_col(c)), F.lit(","), F.lit(""))
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast(f"decimal({precision},{scale})"))


def parse_iso_date(c: Column | str) -> Column:
    """Date text to a date: trimmed, exactly yyyy-MM-dd and a real calendar day, else NULL.

    Once the pattern holds, a plain date cast reads the day (no pattern formatter needed);
    the ``try_`` form turns impossible days such as 2023-02-30 into NULL.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def parse_date(c: Column | str, pattern: str) -> Column:
    """Date text in another layout (for example ``dd/MM/yyyy``) to a date; NULL if it does not
    match the pattern or names no real day."""
    return F.try_to_date(F.trim(_col(c)), pattern)


def parse_integer_text(c: Column | str, type_name: str = "bigint") -> Column:
    """Integer text (optional minus, digits) to ``type_name``; other text or overflow is NULL."""
    text = _col(c)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))


def decode_sex(gender: Column | str) -> Column:
    """Gender code to a label: exactly ``M`` or ``F``; any other code or NULL is ``unknown``."""
    g = _col(gender)
    return F.when(g == "M", "Male").when(g == "F", "Female").otherwise("unknown")


def seniority(months: Column | str, threshold: int = 15) -> Column:
    """``Senior`` for strictly more than ``threshold`` months of service, else ``Junior``."""
    return F.when(_col(months) > threshold, "Senior").otherwise("Junior")
