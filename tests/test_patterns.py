"""Price bases and symbols that move together, on made-up histories."""

import datetime as dt

import numpy as np

from trendscan.plans import patterns
from trendscan.plans.patterns import co_moving_symbols, price_bases
from trendscan.sources.schemas import BARS_SCHEMA

START = dt.date(2024, 1, 1)


def bases(spark, prices, volumes=None):
    volumes = volumes or [10.0] * len(prices)
    rows = [(START + dt.timedelta(days=i), "A", *[float(p)] * 4, float(v), 1.0) for i, (p, v) in enumerate(zip(prices, volumes))]
    found = price_bases(spark.createDataFrame(rows, BARS_SCHEMA).repartition(3)).collect()
    day = lambda d: None if d is None else (d - START).days
    return [(r.code, day(r.start_dt), r.pullbacks, round(r.first_depth, 6), round(r.last_depth, 6), r.pivot, day(r.breakout_dt), r.volume_ratio) for r in found]


def test_a_base_of_shallower_pullbacks_and_its_breakout(spark):
    prices = [80, 100, 100, 80, 98, 90, 96, 99, 110]
    assert bases(spark, prices) == [("A", 1, 2, 0.2, round(1 - 90 / 98, 6), 98.0, 7, None)]
    flat = [100] * 50  # enough rows before the breakout for its volume
    volumes = [10.0] * (len(flat) + len(prices))
    volumes[57] = 30.0
    assert bases(spark, flat + prices, volumes)[-1][-2:] == (57, 3.0)


def test_what_ends_or_prevents_a_base(spark):
    assert bases(spark, [100, 90, 100, 80, 100]) == []  # deeper
    assert bases(spark, [100, 80, 101, 95, 101]) == []  # from above the first high
    assert bases(spark, [100, 80, 95, 90, 94]) == []  # the last low isn't confirmed
    assert bases(spark, [100, 80, 95, 90, 94.5]) == [("A", 0, 2, 0.2, round(1 - 90 / 95, 6), 95.0, None, None)]
    assert bases(spark, [100, 1, 80, 95, 90, 94.5], [1, 0, 1, 1, 1, 1])[0][1:3] == (0, 2)  # a day without trading
    assert bases(spark, [100]) == [] == bases(spark, [5], [0])


def test_closest_symbols_over_many_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(patterns, "BLOCK", 6)
    monkeypatch.setattr(patterns, "ROWS_AT_ONCE", 2)
    made, n = np.random.default_rng(1), 12
    prices = {f"S{i:02d}": np.cumprod(made.uniform(0.9, 1.1, n)) for i in range(20)}
    prices["S03"] = prices["S07"] = prices["S11"]  # equal correlations rank by peer
    prices["S05"] = np.ones(n)  # never moves
    gaps = {"S11": {4}, "S12": {2, 3}, "S13": set(range(5)), "S14": {n - 1}}  # S13 has too few dates, S14 no latest bar
    returns, rows = {}, []
    for code, close in prices.items():
        days = [i for i in range(n) if i not in gaps.get(code, ())]
        returns[code] = {b: close[b] / close[a] - 1 for a, b in zip(days, days[1:])} | {days[0]: 0.0}
        rows += [(START + dt.timedelta(days=i), code, *[float(close[i])] * 4, 1.0, 1.0) for i in days]
    expected = {}
    for code in returns.keys() - {"S05", "S14"}:
        found = []
        for peer in returns.keys() - {"S05", "S14", code}:
            both = sorted(returns[code].keys() & returns[peer].keys())
            if len(both) >= 9:
                found.append((-round(np.corrcoef([[returns[c][i] for i in both] for c in (code, peer)])[0, 1], 9), peer, len(both)))
        expected.update({(code, rank): (peer, -corr, dates) for rank, (corr, peer, dates) in enumerate(sorted(found)[:3], 1)})
    got = co_moving_symbols(spark.createDataFrame(rows, BARS_SCHEMA), peers=3, window=n, common=9).collect()
    assert {(r.code, r["rank"]): (r.peer, round(r.corr, 9), r.dates) for r in got} == expected
    assert len(got) == len(expected) == 17 * 3


def test_complete_series_are_compared_in_one_product():
    made = np.random.default_rng(2).normal(0.001, 0.02, (40, 250))
    made[3] = 0.5
    gappy = np.column_stack([made, np.full(40, np.nan)])  # the same dates, by the way for series with gaps
    for least in (250, 251):
        (whole, n), (parts, m) = (patterns._correlations(rows[:20], rows[20:], least) for rows in (made, gappy))
        assert np.allclose(whole, parts, atol=1e-12) and (n == m).all()
        assert np.isneginf(whole[3]).all() and np.isneginf(whole).all() == (least > 250)
