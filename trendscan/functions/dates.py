"""Date helpers for the exchange calendar."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendscan.functions.numeric import as_col

# Year-month-day with or without zero padding, e.g. 2024-01-05 or 2024-1-5.
YMD_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def parse_ymd(c: Column | str) -> Column:
    """Parses year-month-day text, zero padding optional; null when invalid."""
    c = as_col(c)
    return F.when(c.rlike(YMD_PATTERN), F.try_to_date(c, "yyyy-M-d"))


def day_number(c: Column | str = "dt") -> Column:
    """Days since 1970-01-01; the integer order key that range frames need."""
    return F.unix_date(as_col(c))


def is_weekend(c: Column | str = "dt") -> Column:
    """Saturday or Sunday (``weekday`` counts Monday as 0)."""
    return F.weekday(as_col(c)) >= 5


def feed_date_key(c: Column | str = "dt") -> Column:
    """The exchange's request key for a date, ``yyyyMMdd``."""
    return F.date_format(as_col(c), "yyyyMMdd")


def to_date(value: _dt.date | str | None) -> _dt.date | None:
    """Accepts a ``date`` or ISO text; ``None`` stays ``None``."""
    if value is None or isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)


def today() -> _dt.date:
    return _dt.date.today()
