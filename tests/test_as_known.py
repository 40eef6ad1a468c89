"""Nightly screens as they stood, against a replay night by night."""

import datetime as dt
import os

import numpy as np
import pandas as pd
from landing_rows import holiday_body, landing, stock_body
from pyspark.sql import functions as F

from trendscan import catalog
from trendscan.operators.latest import overlay
from trendscan.plans import as_known, ingest, screens
from trendscan.plans.calendar import trading_days
from trendscan.plans.factors import FactorSpec, factor_history
from trendscan.sources.landing import explode_bars, decoded_responses, listed_holidays
from trendscan.sources.schemas import BAR_COLUMNS, BARS_SCHEMA
from trendscan.sources.tables import load_tables


def replay(stock, index, rows, night):
    """The symbols that pass on ``night`` with only ``rows`` landed."""
    tables = []
    for given, landed in ((stock, ingest.latest_landed_bars(rows)), (index, ingest.latest_landed_index(rows))):
        tables.append(overlay(given, trading_days(landed, rows).select(*BAR_COLUMNS), ["dt", "code"]))
    passing = screens.trend_screen(*tables, as_of=night)
    return {r.code for r in passing.where(F.col("dt") == F.lit(night)).collect()}


def test_equals_a_replay_of_single_nights(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    stock, index = load_tables(spark, folder)
    rows = catalog._landing_of(spark, folder).cache()
    found = catalog.screen_as_known(spark, folder).cache()
    differ = [r.dt for r in found.where("passed_then != passed_now").select("dt").distinct().orderBy("dt").limit(3).collect()]
    assert differ
    for night in [*differ, dt.date(2024, 12, 20), dt.date(2025, 12, 30)]:
        own = found.where(F.col("dt") == F.lit(night)).collect()
        assert {r.code for r in own if r.passed_then} == replay(stock, index, rows.where(F.to_date("fetched_at") <= F.lit(night)), night)
        assert {r.code for r in own if r.passed_now} == replay(stock, index, rows, night)


def test_versions_of_a_bar(spark):
    friday, d = dt.date(2024, 2, 9), lambda day: dt.date(2024, 2, day)
    body = lambda price: stock_body([("A", *[price] * 4, "1", "1")])
    rows = landing(  # made-up responses
        spark,
        [
            (1, friday, "stock", 200, body("2"), "2024-02-09T20:00:00"),
            (2, friday, "stock", 200, body("2"), "2024-02-10T20:00:00"),
            (3, friday, "stock", 200, body("3"), "2024-02-12T20:00:00"),
            (4, friday, "holiday", 200, holiday_body(["2024-02-09"]), "2024-02-14T20:00:00"),
            (5, friday, "stock", 200, body("4"), "2024-02-15T20:00:00"),
        ],
    )
    given = spark.createDataFrame([(friday, "A", *[1.0] * 6), (d(8), "A", *[9.0] * 6)], BARS_SCHEMA)
    for stored, last in ((given, [(1.0, d(14), as_known.NEVER)]), (given.limit(0), [(None, d(14), as_known.NEVER)])):
        versions = as_known.bar_versions(stored, explode_bars(decoded_responses(rows), "stock"), listed_holidays(rows))
        got = [(r.close, r.since, r.until) for r in versions.where(F.col("dt") == friday).orderBy("since").collect()]
        first = [(1.0, as_known.ALWAYS, d(9))] if last[0][0] else []
        assert got == first + [(2.0, d(9), d(12)), (3.0, d(12), d(14))] + last


def test_factors_of_many_nights_from_one_copy_of_the_versions(spark):
    made, first = np.random.default_rng(3), dt.date(2024, 1, 1)
    spec, rows = FactorSpec(sma_windows=(2, 5), extreme_weeks=1, momentum_period=3), []
    for day in range(40):
        if day % 7 == 3:
            continue  # no bar on any night
        fetched = sorted({day, *made.integers(day, 60, day % 3).tolist()})
        for since, until in zip(fetched, [*fetched[1:], 99]):
            low, close, high = sorted(made.integers(0, 50, 3).tolist())
            rows.append((day, "A", *map(float, (close, high, low)), since, until))
    versions = pd.DataFrame(rows, columns=["dt", "code", "close", "high", "low", "since", "until"])
    nights = [0, 1, 3, 12, 25, 39]
    got = as_known._factors_as_held(spec)(versions.sample(frac=1, random_state=0), pd.DataFrame({"night": nights})).astype(object)
    got = [tuple(None if pd.isna(v) else v for v in row) for row in got.itertuples(index=False)]
    index = spark.createDataFrame([], BARS_SCHEMA)
    expected = []
    for night in nights:
        held = [(first + dt.timedelta(days=r[0]), "A", 0.0, r[3], r[4], r[2], 0.0, 0.0) for r in rows if r[0] <= night and r[5] <= night < r[6]]
        history = factor_history(spark.createDataFrame(held, BARS_SCHEMA), index, spec, {"ret": as_known.one_row_return("close")})
        for r in history.where(F.col("dt") == F.lit(first + dt.timedelta(days=night))).drop("rs").collect():
            expected.append((night, *(None if v != v else v for v in r[1:])))
    assert got == expected and len(got) == 5
