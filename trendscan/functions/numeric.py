"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")
NAN = float("nan")


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ieee_divide(a: Column | str, b: Column | str) -> Column:
    """Float division with IEEE-754 results for a zero divisor.

    ``x / 0`` gives plus or minus infinity and ``0 / 0`` (or ``NaN / 0``) NaN,
    as NumPy would; null on either side gives null. Plain ``/`` raises under ANSI mode and
    ``try_divide`` returns null, so neither fits returns and ratios.
    """
    a, b = as_col(a), as_col(b)
    on_zero = (
        F.when(a.isNull(), F.lit(None).cast("double"))
        .when(F.isnan(a), F.lit(NAN))
        .when(a > 0, F.lit(INF))
        .when(a < 0, F.lit(-INF))
        .otherwise(F.lit(NAN))
    )
    return F.when(b == 0, on_zero).otherwise(a / b)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null. Spark orders NaN above every number, so a value that
    is compared or ranked must be cleaned first."""
    return F.nanvl(as_col(c).cast("double"), F.lit(None).cast("double"))


def strip_separators(c: Column | str) -> Column:
    """Deletes thousands separators: ``"71,500"`` becomes ``"71500"``."""
    return F.regexp_replace(as_col(c), ",", "")


# A feed number after its commas are deleted: optional minus, digits, and an
# optional dot followed by digits; nothing after them, not even a line end.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def is_feed_number(c: Column | str) -> Column:
    """True when a feed field holds a well-formed number (commas allowed)."""
    return F.coalesce(strip_separators(c).rlike(NUMBER_PATTERN), F.lit(False))


def feed_number(c: Column | str) -> Column:
    """Feed text to double, commas deleted. Validate with ``is_feed_number``
    first; this never raises and gives null for bad text."""
    return strip_separators(c).try_cast("double")
