"""The trend screen as it stood each night, from everything known by then.

A backtest on corrected tables looks ahead: on the night itself some bars were
missing or had other values. Each bar therefore gets the span of nights on
which it held: from the day it was fetched until a later fetch or a holiday
calendar replaced it. Most bars never change, so most of a night's factors are
those of the final tables. Only symbols that some later change concerns are
computed anew for the nights before it.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendscan.functions.dates import day_number
from trendscan.functions.rules import DEFAULT_RULES, TrendRules
from trendscan.operators.latest import keep_latest
from trendscan.operators.windows import one_row_return, with_day
from trendscan.plans.factors import DEFAULT_SPEC, FactorSpec, factor_history, relative_strength_of
from trendscan.plans.ingest import VERSION
from trendscan.plans.screens import flag_history
from trendscan.session import materialize
from trendscan.sources.landing import decoded_responses, explode_bars, listed_holidays
from trendscan.sources.tables import benchmark_series

ALWAYS, NEVER = _dt.date(1600, 1, 1), _dt.date(9999, 12, 31)
VALUES = ["close", "high", "low"]


def bar_versions(given: DataFrame, landed: DataFrame, holidays: DataFrame) -> DataFrame:
    """``(dt, code, close, high, low, since, until)``: every version of each bar
    and the nights it held, from ``since`` to before ``until``; without values
    while there was no bar. ``landed`` bars apply from the day of their fetch,
    unless their day was known to be closed by then; when a calendar closes it
    later, the given bar returns, or none."""
    bar = F.struct(*VALUES).alias("bar")
    days = F.broadcast(landed.select("dt").distinct())  # bounded by the calendar
    fixed = given.join(days, "dt", "left_anti").select("dt", "code", *VALUES, F.lit(ALWAYS).alias("since"), F.lit(NEVER).alias("until"))
    first = given.join(days, "dt", "left_semi").select("dt", "code", F.lit(ALWAYS).alias("since"), bar)

    fetched = landed.where(F.weekday("dt") < 5).withColumn("since", F.to_date("fetched_at"))
    fetched = keep_latest(fetched.select("dt", "code", "since", *VERSION, *VALUES), ["dt", "code", "since"], VERSION)
    closed = F.broadcast(holidays.select(F.col("holiday").alias("dt"), F.col("since").alias("closed")))  # bounded by the calendar
    fetched = fetched.join(closed, "dt", "left").where("closed IS NULL OR since < closed")
    back = fetched.where("closed IS NOT NULL").select("dt", "code", "closed").distinct().join(first.select("dt", "code", "bar"), ["dt", "code"], "left")
    changes = first.unionByName(fetched.select("dt", "code", "since", bar)).unionByName(back.select("dt", "code", F.col("closed").alias("since"), "bar"))

    of_bar = Window.partitionBy("dt", "code").orderBy("since")  # one bar's versions, one for each day of a fetch at most
    before = F.lag("bar").over(of_bar)
    changes = changes.where("since IS NOT NULL").withColumn("same", before.eqNullSafe(F.col("bar")) & F.lag("since").over(of_bar).isNotNull()).where("NOT same")
    spans = changes.withColumn("until", F.coalesce(F.lead("since").over(of_bar), F.lit(NEVER)))
    return spans.select("dt", "code", "bar.*", "since", "until").unionByName(fixed)


def _index_returns(versions: DataFrame, nights: DataFrame) -> DataFrame:
    """``(dt, index_ret)``: the benchmark's return of each night as known then.
    Nights and benchmark bars are both bounded by the calendar."""
    known = versions.where("close IS NOT NULL").join(F.broadcast(nights), (F.col("night") >= F.col("since")) & (F.col("night") < F.col("until")) & (F.col("dt") <= F.col("night")))
    return with_day(known).select("dt", "night", one_row_return("close", "night").alias("index_ret")).where("dt = night").select("dt", "index_ret")


def _anew_schema(spec: FactorSpec) -> str:
    values = [c for c in spec.columns if c not in ("dt", "code", "rs")]
    return ", ".join(["dt int", "code string", *(f"{c} double" for c in values), "ret double"])


def _factors_as_held(spec: FactorSpec) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """A function from all versions of one symbol's bars, and nights, to the
    symbol's factors on these nights. Only one symbol's versions, which the
    calendar bounds, are in memory, and no night gets a copy of them."""
    columns = [c.split()[0] for c in _anew_schema(spec).split(", ")]
    p = spec.momentum_period

    def factors(versions: pd.DataFrame, nights: pd.DataFrame) -> pd.DataFrame:
        versions = versions.sort_values("dt")
        day, since, until, *values = (versions[c].to_numpy() for c in ("dt", "since", "until", *VALUES))
        rows = []
        for night in nights["night"]:
            held = (since <= night) & (until > night) & (day <= night)
            days, (close, high, low) = day[held], (v[held] for v in values)
            first = np.searchsorted(days, night)
            if first == len(days):  # no bar that night
                continue
            frame = np.searchsorted(days, night - 7 * spec.extreme_weeks, "right")
            highest, lowest = high[frame:].max(), np.fmin.reduce(low[frame:])
            running = np.append(0.0, np.cumsum(close))
            for n in range(first + 1, len(days) + 1):  # rows through the night's bar
                means = [(running[n] - running[n - w]) / w if n >= w else None for w in spec.sma_windows]
                momentum = close[n - 1 - p] - close[n - 2 - p] if n >= p + 2 else None
                with np.errstate(all="ignore"):
                    ret = close[n - 1] / close[n - 2] - 1 if n > 1 else 0.0
                rows.append((night, versions["code"].iloc[0], close[n - 1], *means, highest, lowest, momentum, ret))
        return pd.DataFrame(rows, columns=columns)

    return factors


def screen_as_known(stock_bars: DataFrame, index_bars: DataFrame, landing: DataFrame, rules: TrendRules = DEFAULT_RULES, spec: FactorSpec = DEFAULT_SPEC) -> DataFrame:
    """``(dt, code, passed_then, passed_now)`` for each day that stock responses
    were requested for, and each symbol that passes the trend screen of that day:
    with what had been fetched by midnight, or with all that is known now."""
    nights = landing.where("dataset = 'stock' AND dt IS NOT NULL").select(F.col("dt").alias("night")).distinct()
    nights = materialize(nights)  # bounded by the calendar
    n_nights, first_night = nights.agg(F.count("*"), F.min("night")).first()
    if not n_nights:
        return landing.sparkSession.createDataFrame([], "dt date, code string, passed_then boolean, passed_now boolean")
    decoded = decoded_responses(landing.where("dataset != 'holiday'")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        holidays = materialize(listed_holidays(landing))
        bars = materialize(bar_versions(stock_bars, explode_bars(decoded, "stock"), holidays))
        benchmark = materialize(bar_versions(benchmark_series(index_bars, spec.benchmark), explode_bars(decoded, "index"), holidays))
    finally:
        decoded.unpersist()
    current = lambda versions: versions.where((F.col("until") == F.lit(NEVER)) & F.col("close").isNotNull())
    extra = {"ret": one_row_return("close")}
    now = factor_history(current(bars), current(benchmark), spec, extra, since=first_night)
    now = materialize(now.join(F.broadcast(nights), F.col("dt") == F.col("night"), "left_semi"))

    # nights before the last change of one of a symbol's bars, from the bar's own day on
    late = bars.where((F.col("until") == F.lit(NEVER)) & (F.col("since") > F.col("dt")))
    nights_before = F.explode(F.sequence(F.greatest("dt", F.lit(first_night)), F.date_sub("since", 1)))
    late = late.where(F.col("since") > F.lit(first_night)).select("code", nights_before.alias("night")).distinct()
    late = materialize(late.join(F.broadcast(nights), "night", "left_semi"))
    versions = bars.where("close IS NOT NULL").select("code", *VALUES, *(day_number(c).alias(c) for c in ("dt", "since", "until")))
    asked = late.select("code", day_number("night").alias("night"))
    anew = versions.groupBy("code").cogroup(asked.groupBy("code")).applyInPandas(_factors_as_held(spec), _anew_schema(spec))
    anew = anew.withColumn("dt", F.date_from_unix_date("dt"))

    unchanged = now.join(late.withColumnRenamed("night", "dt"), ["dt", "code"], "left_anti")
    then = unchanged.drop("rs").unionByName(anew).join(F.broadcast(_index_returns(benchmark, nights)), "dt", "left")
    then = materialize(then.withColumn("rs", relative_strength_of(F.col("ret"), F.col("index_ret"))))
    passed = lambda rows, name: flag_history(rows, n_nights, rules, spec).where("passed").select("dt", "code", F.lit(True).alias(name))
    both = passed(then, "passed_then").join(passed(now, "passed_now"), ["dt", "code"], "full")
    return both.fillna(False, ["passed_then", "passed_now"])
