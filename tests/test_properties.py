"""Properties over random panels with gaps, halts and short histories."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trendscan.plans import factors
from trendscan.plans.factors import FactorSpec
from trendscan.sources.schemas import BARS_SCHEMA

START = dt.date(2024, 1, 1)
SPEC = FactorSpec(sma_windows=(3, 7), extreme_weeks=2, momentum_period=2)

symbol = st.tuples(
    st.integers(min_value=0, max_value=40),  # first day
    st.lists(st.booleans(), min_size=1, max_size=40),  # traded on each following day
    st.lists(st.integers(min_value=0, max_value=50), min_size=40, max_size=40),  # closes
)


def _panel(spark, symbols):
    rows = []
    for s, (first, traded, closes) in enumerate(symbols):
        for i, t in enumerate(traded):
            if t or i == 0:
                d = START + dt.timedelta(days=first + i)
                c = float(closes[i])
                rows.append((d, f"{s:06d}", c, c + 1, max(c - 1, 0.0), c, float(i % 3), c))
    index = [(START + dt.timedelta(days=i), "kospi", 1.0, 1.0, 1.0, float(100 + (i * 7) % 5), 1.0, 1.0) for i in range(90)]
    return spark.createDataFrame(rows, BARS_SCHEMA), spark.createDataFrame(index, BARS_SCHEMA)


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b or abs(a - b) <= 1e-9 * max(1.0, abs(a))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(symbol, min_size=1, max_size=6))
def test_one_date_path_equals_windowed_path(spark, symbols):
    stock, index = _panel(spark, symbols)
    d = stock.agg(F.max("dt")).first()[0]
    snap = {r["code"]: r for r in factors.factor_snapshot(stock, index, SPEC).collect()}
    hist = {r["code"]: r for r in factors.factor_history(stock, index, SPEC).where(F.col("dt") == d).collect()}
    assert set(snap) == set(hist)
    for code, row in snap.items():
        assert all(_same(row[c], hist[code][c]) for c in SPEC.columns[2:]), (code, row, hist[code])


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(symbol, min_size=1, max_size=6), st.integers(min_value=0, max_value=80))
def test_history_since_a_date_equals_the_full_history_cut(spark, symbols, offset):
    stock, index = _panel(spark, symbols)
    since = START + dt.timedelta(days=offset)
    got = {(r["dt"], r["code"]): r for r in factors.factor_history(stock, index, SPEC, since=since).collect()}
    full = factors.factor_history(stock, index, SPEC).where(F.col("dt") >= F.lit(since))
    want = {(r["dt"], r["code"]): r for r in full.collect()}
    assert set(got) == set(want)
    for key, row in got.items():
        assert all(_same(row[c], want[key][c]) for c in SPEC.columns[2:]), (key, row, want[key])
