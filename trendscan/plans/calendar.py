"""The exchange trading calendar and catch-up date lists.

A day trades when it is Monday to Friday and not a listed holiday; the
holiday list is the union of all valid landed holiday calendars. Day ranges
come from ``spark.range``, so they are generated in parallel.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendscan.functions.dates import is_weekend, to_date, today
from trendscan.operators.latest import latest_date
from trendscan.sources.landing import decode_holidays
from trendscan.sources.schemas import BENCHMARK_CODE
from trendscan.sources.tables import benchmark_series


def day_range(spark: SparkSession, start: _dt.date, end: _dt.date) -> DataFrame:
    """``(dt)``: every day from ``start`` through ``end``; empty when
    ``start`` is after ``end``."""
    n = (end - start).days + 1
    return spark.range(0, max(n, 0)).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("dt"))


def mark_days(days: DataFrame, holidays: DataFrame) -> DataFrame:
    """Adds ``is_trading`` and ``reason`` (``weekend``, ``holiday`` or null)
    to a frame of days. A missing date doesn't trade. The holiday list is
    bounded by the calendar, so it is broadcast."""
    h = F.broadcast(holidays.select(F.col("holiday").alias("dt"), F.lit(True).alias("_holiday")))
    joined = days.join(h, "dt", "left")
    reason = F.when(is_weekend("dt"), F.lit("weekend")).when(F.col("_holiday"), F.lit("holiday"))
    return joined.withColumn("reason", reason).withColumn("is_trading", F.col("dt").isNotNull() & F.col("reason").isNull()).drop("_holiday")


def trading_calendar(spark: SparkSession, landing: DataFrame, start, end) -> DataFrame:
    """``(dt, is_trading, reason)`` for every day from ``start`` through
    ``end``; ranges across New Year use every year's holidays."""
    days = day_range(spark, to_date(start), to_date(end))
    return mark_days(days, decode_holidays(landing)).select("dt", "is_trading", "reason")


def trading_days(days: DataFrame, landing: DataFrame) -> DataFrame:
    """The rows of ``days`` that fall on trading days."""
    return mark_days(days, decode_holidays(landing)).where("is_trading").drop("is_trading", "reason")


def stored_mark(stock_bars: DataFrame, index_bars: DataFrame, benchmark: str = BENCHMARK_CODE) -> _dt.date | None:
    """The earlier of the two high-water marks (a missing one is ignored)."""
    marks = [latest_date(stock_bars), latest_date(benchmark_series(index_bars, benchmark))]
    marks = [m for m in marks if m is not None]
    return min(marks) if marks else None


def pending_dates(
    spark: SparkSession,
    stock_bars: DataFrame,
    index_bars: DataFrame,
    landing: DataFrame,
    end=None,
    start=None,
    benchmark: str = BENCHMARK_CODE,
) -> DataFrame:
    """``(dt)``: trading days from the stored mark through ``end`` (default
    today), both inclusive, so the mark day itself is reloaded. ``start``
    stands in for the mark when both tables are empty."""
    end = to_date(end) or today()
    mark = stored_mark(stock_bars, index_bars, benchmark) or to_date(start)
    if mark is None:
        return spark.createDataFrame([], "dt date")
    return trading_days(day_range(spark, mark, end), landing).select("dt")
