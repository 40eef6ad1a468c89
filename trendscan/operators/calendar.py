"""Stored-date ordinals: the position of each distinct stored date.

"The previous stored date" and "the dates between two bars" become integer
arithmetic on ordinals plus an equi-join, instead of a range join. The date
dimension holds one row per distinct date (bounded by the calendar span, a
few thousand rows for decades of trading), so numbering it in one ordered
window and broadcasting it is safe at any number of symbols.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def date_ordinals(df: DataFrame, dt: str = "dt", ordinal: str = "o") -> DataFrame:
    """``(dt, o)``: distinct dates of ``df`` numbered 1, 2, ... in order."""
    dates = df.select(dt).distinct()
    return dates.withColumn(ordinal, F.row_number().over(Window.orderBy(dt)))
