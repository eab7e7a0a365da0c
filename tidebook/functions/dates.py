"""Strict reading of dates typed as text."""

from pyspark.sql import Column, functions as F

ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_date(text: Column) -> Column:
    """DATE for text that is exactly YYYY-MM-DD and a real calendar day.

    Anything else, including a leading space, single-digit months and
    impossible days such as 2026-02-31, is null.
    """
    return F.when(text.rlike(ISO_DATE_SHAPE), F.try_to_date(text, "yyyy-MM-dd"))


def is_bad_date(text: Column) -> Column:
    """True for non-null text that :func:`strict_date` cannot read."""
    return text.isNotNull() & strict_date(text).isNull()
