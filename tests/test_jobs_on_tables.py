"""Jobs without reference SQL, checked against a brute-force version on
the stored tables."""

import datetime as dt
import math
import os

import pytest
from oracle_compare import compare
from pyspark.sql import functions as F

from trendscan import catalog
from trendscan.plans import screens
from trendscan.sources.tables import load_tables


@pytest.fixture(scope="module")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_screen_as_of_equals_screen_on_cut_tables(spark, sf001):
    stock, index = load_tables(spark, sf001)
    for as_of in [dt.date(2024, 6, 30), dt.date(2023, 3, 1)]:
        got = screens.screen_as_of(stock, index, as_of).toPandas()
        cut = [t.where(F.col("dt") <= F.lit(as_of)) for t in (stock, index)]
        want = screens.trend_screen(*cut).toPandas()
        assert compare(got, want) == []
    assert screens.screen_as_of(stock, index, dt.date(2000, 1, 1)).count() == 0


def test_custom_screen_with_the_eight_rules_equals_trend_screen(spark, sf001):
    got = sorted(r["code"] for r in catalog.screen_custom(spark, sf001).collect())
    want = sorted(r["code"] for r in catalog.trend_screen(spark, sf001).collect())
    assert got == want


def test_every_date_screen_ends_with_the_latest_screen(spark, sf001):
    every = catalog.screen_every_date(spark, sf001)
    last = every.agg(F.max("dt")).first()[0]
    got = sorted(r["code"] for r in every.where(F.col("dt") == last).collect())
    want = sorted(r["code"] for r in catalog.trend_screen(spark, sf001).collect())
    assert got == want


def test_approximate_rating_stays_within_its_bound(spark, sf001):
    exact = catalog.strength_rating(spark, sf001).toPandas()
    approx = catalog.approx_strength_rating(spark, sf001).toPandas()
    both = exact.merge(approx, on=["dt", "code"], suffixes=("", "_a"))
    assert len(both) == len(exact) == len(approx)
    rated = both[both["rating"].notna()]
    n = len(rated)
    bound = 1 + math.ceil(98 * 0.01 * n / max(n - 1, 1))
    assert ((rated["rating"] - rated["rating_a"]).abs() <= bound).all()
    assert rated["rating_a"].between(1, 99).all()
    ordered = rated.sort_values(["rs", "rating_a"])
    assert ordered["rating_a"].is_monotonic_increasing
    assert both[both["rating"].isna()]["rating_a"].isna().all()


def test_latest_landed_bars_ignore_input_order(spark, data_dir):
    from trendscan.plans import ingest
    from trendscan.sources.tables import read_landing, table_path

    landing = read_landing(spark, table_path(os.path.join(data_dir, "sf0.01"), "landing"))
    shuffled = landing.orderBy(F.rand(11)).repartition(7)
    doubled = shuffled.unionByName(landing.where(F.col("dataset") == "stock"))  # repeated fetches
    want = ingest.latest_landed_bars(landing).toPandas()
    assert compare(ingest.latest_landed_bars(shuffled).toPandas(), want) == []
    assert compare(ingest.latest_landed_bars(doubled).toPandas(), want) == []
