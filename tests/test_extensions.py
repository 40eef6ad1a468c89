"""User functions per symbol, user-defined factors and outside factor tables."""

import datetime as dt
import math

import pandas as pd
from pyspark.sql import functions as F

from trendscan.operators.grouped import map_symbol_groups
from trendscan.operators.windows import with_day
from trendscan.plans import factors
from trendscan.sources.schemas import BARS_SCHEMA


def _panel(spark):
    rows = []
    for s, code in enumerate(["000010", "00A020", "000030"]):
        for i in range(70 - 15 * s):
            d = dt.date(2024, 1, 1) + dt.timedelta(days=i + (i // 5) * 2)
            close = float(1000 + ((i * 37 + s * 11) % 97) * 10)
            rows.append((d, code, close, close + 5, close - 5, close, float(i % 4), close * (i % 4)))
    return spark.createDataFrame(rows, BARS_SCHEMA)


def test_pandas_group_function_matches_the_builtin_average(spark):
    bars = _panel(spark).repartition(4)

    def sma10(g: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"dt": g["dt"], "code": g["code"], "sma10": g["close"].rolling(10).mean()})

    got = map_symbol_groups(bars, sma10, "dt date, code string, sma10 double", columns=["close"]).toPandas()
    want = factors.factor_history(bars, bars.limit(0), factors.FactorSpec(sma_windows=(10,))).toPandas()
    both = got.merge(want[["dt", "code", "sma10"]], on=["dt", "code"], suffixes=("_pd", ""))
    assert len(both) == len(want) == len(got)
    assert (both["sma10_pd"].isna() == both["sma10"].isna()).all()
    assert ((both["sma10_pd"] - both["sma10"]).abs().fillna(0) < 1e-9).all()


def test_row_mean_matches_brute_force(spark):
    bars = _panel(spark)
    got = with_day(bars).withColumn("m", factors.row_mean("volume_valued", 5)).toPandas()
    for code, g in got.sort_values("dt").groupby("code"):
        vals = g["volume_valued"].tolist()
        for i, m in enumerate(g["m"].tolist()):
            if i < 4:
                assert m is None or math.isnan(m)
            else:
                assert abs(m - sum(vals[i - 4 : i + 1]) / 5) < 1e-6


def test_custom_and_outside_factors_attach_by_code(spark):
    bars = _panel(spark)
    snap = factors.factor_snapshot(bars, bars.limit(0), factors.FactorSpec(sma_windows=(10,)))
    with_custom = factors.with_custom_factors(snap, bars, {"value_mean5": factors.row_mean("volume_valued", 5)})
    assert with_custom.count() == snap.count()
    outside = spark.createDataFrame([("000010", 1.5)], "code string, score double")
    aligned = factors.align_factors(with_custom, outside)
    got = {r["code"]: r["score"] for r in aligned.collect()}
    assert got["000010"] == 1.5 and all(v is None for c, v in got.items() if c != "000010")
    assert aligned.columns[: len(with_custom.columns)] == with_custom.columns
    assert with_custom.where(F.col("value_mean5").isNull()).count() == 0


def test_registered_group_function_matches_a_plain_recursion(spark, data_dir):
    import os

    from trendscan import catalog

    folder = os.path.join(data_dir, "sf0.001")
    got = catalog.map_symbol_groups(spark, folder, span=20).toPandas()
    bars = pd.read_parquet(os.path.join(folder, "stock_bars.parquet")).sort_values(["code", "dt"])
    alpha = 2 / 21
    want = {}
    for code, g in bars.groupby("code"):
        ema = None
        for d, c in zip(g["dt"], g["close"]):
            ema = c if ema is None else alpha * c + (1 - alpha) * ema
            want[(code, pd.Timestamp(d).date())] = ema
    assert len(got) == len(want) == len(bars)
    for row in got.itertuples(index=False):
        assert abs(row.ema20 - want[(row.code, pd.Timestamp(row.dt).date())]) <= 1e-9 * max(1.0, abs(row.ema20))


def test_pass_runs(spark):
    from trendscan.plans.analytics import pass_runs

    # stored dates have ordinals 1..10; A passes on 1-3 and 6-10, B on 2 and 4-5, C on 10 only
    days = [(dt.date(2024, 1, 1) + dt.timedelta(days=o), o) for o in range(1, 11)]
    dates = spark.createDataFrame(days, "dt date, o int")
    day = dict((o, d) for d, o in days)
    passes = [("A", o) for o in [1, 2, 3, 6, 7, 8, 9, 10]] + [("B", o) for o in [2, 4, 5]] + [("C", 10)]
    frame = spark.createDataFrame([(day[o], c, o) for c, o in passes], "dt date, code string, o int")
    got = {r["code"]: (r["current_run"], r["longest_run"], r["last_pass"]) for r in pass_runs(frame, dates, 10).collect()}
    assert got == {"A": (5, 5, day[10]), "B": (0, 2, day[5]), "C": (1, 1, day[10])}
