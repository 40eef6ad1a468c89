"""Per-symbol time-series windows.

Every window here partitions by symbol and orders by ``day`` (the integer day
number of ``dt``), so Spark plans one exchange and one sort for all of them.
A symbol holds at most one row per stored date, so a window partition is
bounded by the number of stored dates, whatever the number of symbols.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trendscan.functions.dates import day_number
from trendscan.functions.numeric import ieee_divide

DAY = "day"


def with_day(df: DataFrame, dt: str = "dt") -> DataFrame:
    """Adds ``day``, the order key shared by row and calendar windows."""
    return df.withColumn(DAY, day_number(dt))


def symbol_window(symbol: str = "code", order: str = DAY) -> WindowSpec:
    return Window.partitionBy(symbol).orderBy(order)


def add_moving_averages(
    df: DataFrame,
    windows: dict[str, int],
    value: str = "close",
    symbol: str = "code",
) -> DataFrame:
    """Adds one row-counted simple moving average per ``{name: n}``.

    The mean of the symbol's last ``n`` rows through the current one; null
    until ``n`` rows exist. Computed from a running sum, so the cost per row
    does not grow with ``n`` (Spark re-aggregates a sliding row frame for
    every row). Exact while the values lie on an integer grid, as exchange
    prices in won do.
    """
    w = symbol_window(symbol)
    out = df.withColumn("_rows", F.row_number().over(w)).withColumn(
        "_running", F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    for name, n in windows.items():
        earlier = F.coalesce(F.lag("_running", n).over(w), F.lit(0.0))
        out = out.withColumn(name, F.when(F.col("_rows") >= n, (F.col("_running") - earlier) / F.lit(float(n))))
    return out.drop("_running", "_rows")


def calendar_frame(weeks: int, symbol: str = "code") -> WindowSpec:
    """Rows with ``dt`` after the current date minus ``7 * weeks`` days, up to
    and including the current row: the right-closed frame of a "52-week"
    rolling window (a row exactly 364 days back is out)."""
    return symbol_window(symbol).rangeBetween(-(7 * weeks - 1), 0)


def rolling_max(value: str, weeks: int, symbol: str = "code") -> Column:
    return F.max(value).over(calendar_frame(weeks, symbol))


def rolling_min(value: str, weeks: int, symbol: str = "code") -> Column:
    return F.min(value).over(calendar_frame(weeks, symbol))


def shift(value: str, rows: int, symbol: str = "code") -> Column:
    """The value ``rows`` rows earlier in the symbol's history (null before)."""
    return F.lag(value, rows).over(symbol_window(symbol))


def one_row_return(value: str = "close", symbol: str = "code") -> Column:
    """``value / previous value - 1`` with IEEE division; 0 on the first row."""
    prev = shift(value, 1, symbol)
    return F.when(prev.isNull(), F.lit(0.0)).otherwise(ieee_divide(F.col(value), prev) - F.lit(1.0))


def lead_ratio(value: str, rows: int, symbol: str = "code") -> Column:
    """``value`` ``rows`` rows later over the current value, minus 1."""
    later = F.lead(value, rows).over(symbol_window(symbol))
    return ieee_divide(later, F.col(value)) - F.lit(1.0)
