"""Rule boundaries, top-k and the 1-99 rating on hand-made snapshots."""

import datetime as dt
import math

from pyspark.sql import functions as F

from trendscan.operators.ranking import approx_value_rank, rating_1_to_99, top_k, value_rank
from trendscan.plans.screens import RULE_NAMES, Compare, Screen, TopK, apply_screen, with_rule_flags

SNAP = "dt date, code string, close double, sma50 double, sma150 double, sma200 double, high52 double, low52 double, sma_momentum double, rs double"
D = dt.date(2024, 6, 28)

# code, close, sma50, sma150, sma200, high52, low52, sma_momentum, rules expected to fail or be null
CASES = [
    ("pass", 100, 90, 80, 70, 110, 50, 1, set()),
    ("r1", 75, 90, 80, 70, 90, 50, 1, {"r1", "r5"}),
    ("r2", 100, 90, 70, 70, 110, 50, 1, {"r2"}),
    ("r3", 100, 90, 80, 70, 110, 50, 0, {"r3"}),
    ("r4", 100, 80, 80, 70, 110, 50, 1, {"r4"}),
    ("r5", 100, 100, 80, 70, 110, 50, 1, {"r5"}),
    ("r6", 130, 90, 80, 70, 140, 100, 1, {"r6"}),
    ("r7lo", 150, 90, 80, 70, 200, 50, 1, {"r7"}),
    ("r7hi", 100, 90, 80, 70, 80, 50, 1, {"r7"}),
    ("young", 100, 90, 80, None, 110, 50, 1, {"r1", "r2", "r4"}),
]


def _snapshot(spark):
    rows = [(D, c, *[None if v is None else float(v) for v in vals[:7]], 1.0) for c, *vals in CASES]
    return spark.createDataFrame(rows, SNAP)


def test_rule_boundaries(spark):
    got = {r["code"]: r for r in with_rule_flags(_snapshot(spark)).collect()}
    for code, *_, failing in CASES:
        row = got[code]
        not_true = {r for r in RULE_NAMES if row[r] is not True}
        assert not_true == failing, code
        assert row["passed"] is (not failing)
    assert got["young"]["r1"] is None and got["young"]["r2"] is None and got["young"]["r4"] is None


STRENGTH = [("A", math.inf), ("B", 2.0), ("C", 2.0), ("D", -1.0), ("E", math.nan), ("F", None)]


def _strength(spark):
    return spark.createDataFrame([(D, c, v) for c, v in STRENGTH], "dt date, code string, rs double")


def test_top_k_skips_nan_and_null_and_breaks_ties_by_code(spark):
    df = _strength(spark)
    assert [r["code"] for r in top_k(df, 2, "rs").collect()] == ["A", "B"]
    assert sorted(r["code"] for r in top_k(df, 10, "rs").collect()) == ["A", "B", "C", "D"]


def test_rating(spark):
    got = {r["code"]: r["rating"] for r in value_rank(_strength(spark), "rs").select("code", rating_1_to_99().alias("rating")).collect()}
    assert got == {"A": 99, "B": 33, "C": 33, "D": 1, "E": None, "F": None}


def test_rating_of_a_single_value_is_99(spark):
    df = spark.createDataFrame([(D, "A", 0.5), (D, "B", None)], "dt date, code string, rs double")
    got = {r["code"]: r["rating"] for r in value_rank(df, "rs").select("code", rating_1_to_99().alias("rating")).collect()}
    assert got == {"A": 99, "B": None}


def test_exact_rank_over_many_ranges_with_a_hot_value(spark):
    # a third of the rows share one value; ranks must still be exact
    n = 3000
    df = spark.range(n).select(F.col("id").cast("string").alias("code"), F.when(F.col("id") % 3 == 0, F.lit(7.0)).otherwise(F.col("id").cast("double")).alias("rs"))
    got = value_rank(df, "rs", rows_per_bucket=100).toPandas()
    want = got["rs"].rank(method="min").astype(int)
    assert (got["rank"] == want).all()
    approx = approx_value_rank(df, "rs").toPandas().merge(got[["code", "rank"]], on="code", suffixes=("_a", ""))
    assert ((approx["rank_a"] - approx["rank"]).abs() <= 0.01 * n).all()
    ordered = approx.sort_values(["rs", "rank_a"])
    assert ordered["rank_a"].is_monotonic_increasing


def test_custom_screen_with_top_k(spark):
    snap = _snapshot(spark).withColumn("rs", F.when(F.col("code") == "pass", 5.0).otherwise(F.lit(1.0)))
    screen = Screen({"price": Compare("close", ">", "sma50"), "strongest": TopK("rs", 1)})
    assert [r["code"] for r in apply_screen(snap, screen).collect()] == ["pass"]
    assert apply_screen(snap, Screen()).count() == len(CASES)


def test_exact_rank_within_groups(spark):
    from trendscan.operators.ranking import value_rank_by_group

    # group 0 holds most rows and a hot value shared by a third of them
    df = spark.range(4000).select(
        (F.when(F.col("id") < 3000, F.lit(0)).otherwise(F.col("id") % 3 + 1)).alias("g"),
        F.col("id").cast("string").alias("code"),
        F.when(F.col("id") % 3 == 0, F.lit(5.0)).when(F.col("id") % 7 == 0, F.lit(float("nan"))).otherwise((F.col("id") * 37 % 101).cast("double")).alias("v"),
    )
    got = value_rank_by_group(df, "g", "v", buckets=8).toPandas()
    valid = got[got["v"].notna()].copy()
    want = valid.groupby("g")["v"].rank(method="min")
    assert (valid["rank"] == want).all()
    assert (valid["n"] == valid.groupby("g")["v"].transform("count")).all()
    assert got[got["v"].isna()]["rank"].isna().all()


def test_first_rows_of_large_groups_come_from_parts(spark, monkeypatch):
    from trendscan.operators import ranking

    rows = spark.range(30_000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 10_007).alias("v"), "id")
    order = [F.desc("v"), F.asc("id")]
    want = ranking.first_per_group(rows, 2_000, ["g"], order).select("g", "rank", "id")
    monkeypatch.setattr(ranking, "ROWS_PER_PART", 100)
    made = []
    monkeypatch.setattr(ranking, "materialize", lambda df: made.append(df.count()) or df)
    got = ranking.first_per_group(rows, 2_000, ["g"], order).select("g", "rank", "id")
    assert made and got.count() == 6_000 and got.exceptAll(want).count() == 0
