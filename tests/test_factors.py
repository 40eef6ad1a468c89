"""Factor definitions on small hand-computed panels."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from trendscan.plans import factors
from trendscan.plans.factors import FactorSpec
from trendscan.sources.schemas import BARS_SCHEMA

D = dt.date


def bars(spark, rows):
    """rows: (dt, code, close) or (dt, code, high, low, close)."""
    full = []
    for r in rows:
        if len(r) == 3:
            d, code, close = r
            high, low = close, close
        else:
            d, code, high, low, close = r
        full.append((d, code, float(close), float(high), float(low), float(close), 100.0, 100.0 * close))
    return spark.createDataFrame(full, BARS_SCHEMA)


DAYS = [D(2024, 1, 8), D(2024, 1, 9), D(2024, 1, 10), D(2024, 1, 11), D(2024, 1, 12)]
CLOSES = [100, 150, 300, 240, 360]
INDEX = [100, 125, 125, 100, 125]
SPEC = FactorSpec(sma_windows=(3,), momentum_period=2)


def _panel(spark, with_last_index=True):
    stock = bars(spark, [(d, "000010", c) for d, c in zip(DAYS, CLOSES)])
    idx_rows = [(d, "kospi", c) for d, c in zip(DAYS, INDEX)]
    if not with_last_index:
        idx_rows = idx_rows[:-1]
    return stock, bars(spark, idx_rows)


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b or abs(a - b) < 1e-9


def test_row_windows_and_relative_strength(spark):
    stock, index = _panel(spark)
    got = factors.factor_history(stock, index, SPEC).orderBy("dt").collect()
    assert [r["sma3"] for r in got][:2] == [None, None]
    assert all(_same(a, b) for a, b in zip([r["sma3"] for r in got][2:], [550 / 3, 230.0, 300.0]))
    assert [r["sma_momentum"] for r in got] == [None, None, None, 50.0, 150.0]
    rs = [r["rs"] for r in got]
    assert math.isnan(rs[0]) and rs[1] == 2.0 and rs[2] == math.inf and _same(rs[3], 1.0) and _same(rs[4], 2.0)
    ret = factors.daily_returns(stock, index).orderBy("dt").collect()
    assert [r["ret"] for r in ret][:3] == [0.0, 0.5, 1.0]
    assert [r["index_ret"] for r in ret][:3] == [0.0, 0.25, 0.0]


def test_snapshot_equals_last_history_row(spark):
    stock, index = _panel(spark)
    snap = factors.factor_snapshot(stock, index, SPEC).collect()
    last = factors.factor_history(stock, index, SPEC).where(F.col("dt") == D(2024, 1, 12)).collect()
    assert len(snap) == 1
    assert all(_same(snap[0][c], last[0][c]) for c in SPEC.columns[2:])


def test_shuffled_input_gives_same_result(spark):
    rows = [(d, "000010", c) for d, c in zip(DAYS, CLOSES)] + [(d, "000020", c * 2) for d, c in zip(DAYS, CLOSES)]
    random.Random(7).shuffle(rows)
    shuffled = bars(spark, rows).repartition(5)
    ordered = bars(spark, sorted(rows))
    _, index = _panel(spark)
    a = sorted(factors.factor_history(shuffled, index, SPEC).collect())
    b = sorted(factors.factor_history(ordered, index, SPEC).collect())
    assert all(all(_same(x, y) if isinstance(x, float) else x == y for x, y in zip(ra, rb)) for ra, rb in zip(a, b))


def test_symbol_without_latest_bar_is_absent(spark):
    stock, index = _panel(spark)
    other = bars(spark, [(d, "000020", 10) for d in DAYS[:4]])
    snap = factors.factor_snapshot(stock.unionByName(other), index, SPEC)
    assert [r["code"] for r in snap.collect()] == ["000010"]


def test_lagging_benchmark(spark):
    stock, index = _panel(spark, with_last_index=False)
    rs = factors.relative_strength(stock, index).collect()
    assert rs[0]["dt"] == D(2024, 1, 11) and _same(rs[0]["rs"], 1.0)
    snap = factors.factor_snapshot(stock, index, SPEC).collect()
    assert snap[0]["rs"] is None


def test_sma_slope_and_momentum_differ(spark):
    stock, _ = _panel(spark)
    slope = factors.sma_slope(stock, window=3, period=2).collect()[0]["sma_slope"]
    assert _same(slope, 300 - 550 / 3)
    mom = factors.price_momentum(stock, period=2).collect()[0]["sma_momentum"]
    assert mom == 150.0


def test_52_week_boundary(spark):
    stock = bars(spark, [(D(2024, 1, 1), "A", 999, 1, 500), (D(2024, 1, 2), "A", 500, 50, 300), (D(2024, 12, 30), "A", 100, 90, 95)])
    got = factors.period_extremes(stock).collect()[0]
    assert (got["high52"], got["low52"]) == (500.0, 50.0)
    hist = factors.factor_history(stock, stock.limit(0)).orderBy("dt").collect()
    assert [(r["high52"], r["low52"]) for r in hist] == [(999.0, 1.0), (999.0, 1.0), (500.0, 50.0)]


def test_averages_need_full_windows_and_ignore_calendar_gaps(spark):
    # a 10-day gap between the 2nd and 3rd bar does not matter to row counts
    days = [D(2024, 1, 2), D(2024, 1, 3), D(2024, 1, 15), D(2024, 1, 16)]
    stock = bars(spark, [(d, "A", c) for d, c in zip(days, [10, 20, 30, 40])])
    got = factors.moving_averages(stock, windows=(3, 4, 5)).collect()[0]
    assert (got["sma3"], got["sma4"], got["sma5"]) == (30.0, 25.0, None)


def test_later_bars_never_change_earlier_factors(spark):
    stock, index = _panel(spark)
    early = stock.where(F.col("dt") <= D(2024, 1, 10))
    a = sorted(factors.factor_history(early, index, SPEC).collect())
    b = sorted(factors.factor_history(stock, index, SPEC).where(F.col("dt") <= D(2024, 1, 10)).collect())
    assert all(all(_same(x, y) if isinstance(x, float) else x == y for x, y in zip(ra, rb)) for ra, rb in zip(a, b))


def test_snapshot_with_gaps_reaches_older_rows(spark):
    # A trades every day; B stops for weeks, so its last rows lie before the
    # snapshot's recent-date cutoff and must still be found.
    days = [D(2024, 1, 1) + dt.timedelta(days=i) for i in range(60)]
    rows = [(d, "A", 100 + (i * 7) % 13, 90, 95 + (i * 5) % 11) for i, d in enumerate(days)]
    b_days = days[:20] + days[55:]
    rows += [(d, "B", 200 + (i * 3) % 17, 150, 180 + (i * 11) % 19) for i, d in enumerate(b_days)]
    stock = bars(spark, rows)
    index = bars(spark, [(d, "kospi", 1000 + i) for i, d in enumerate(days)])
    spec = FactorSpec(sma_windows=(5, 12), extreme_weeks=1, momentum_period=3)
    snap = {r["code"]: r for r in factors.factor_snapshot(stock, index, spec).collect()}
    hist = {r["code"]: r for r in factors.factor_history(stock, index, spec).where(F.col("dt") == days[-1]).collect()}
    assert set(snap) == set(hist) == {"A", "B"}
    for code in snap:
        assert all(_same(snap[code][c], hist[code][c]) for c in spec.columns[2:]), code
    assert snap["B"]["sma12"] is not None
