"""The stored factor table after loads and late corrections."""

import os

import pytest
from oracle_compare import compare
from pyspark.sql import functions as F

from trendscan import catalog
from trendscan.plans import factor_store
from trendscan.plans.factors import factor_history
from trendscan.plans.ingest import load_dates
from trendscan.sources.schemas import BARS_SCHEMA
from trendscan.sources.store import INDEX, STOCK, BarStore
from trendscan.sources.tables import load_tables


@pytest.fixture
def loaded(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    return folder, catalog._landing_of(spark, folder), catalog.open_store(spark, folder)


def test_corrections_return_the_rows_that_change(spark, loaded):
    folder, landing, store = loaded
    early = landing.where("dataset = 'holiday' OR fetched_at < '2025-12-01'")
    load_dates(store, early, landing.select("dt").distinct())
    before = factor_history(store.read(STOCK), store.read(INDEX)).toPandas()
    load_dates(store, landing, landing.select("dt").distinct())
    after = factor_history(store.read(STOCK), store.read(INDEX)).toPandas()

    got = catalog.factor_corrections(spark, folder).toPandas()
    both = after.merge(before, on=["dt", "code"], how="left", suffixes=("", "_old"), indicator=True)
    same = both["_merge"] == "both"
    for c in ("close", "sma50", "sma150", "sma200", "high52", "low52", "sma_momentum", "rs"):
        new, old = both[c], both[f"{c}_old"]
        same &= (new == old) | (new.isna() & old.isna()) | ((new - old).abs() < 1e-9 * new.abs())
    assert len(got) > 0 and not same.all()
    assert compare(got, both.loc[~same, list(got.columns)].reset_index(drop=True)) == []


def test_a_correction_rewrites_only_rows_that_differ(spark, tmp_path):
    def bars(rows):
        return spark.createDataFrame([(d, c, p, p, p, p, v, v) for d, c, p, v in rows], "dt string, code string, a double, b double, c double, d double, e double, f double").select(
            F.col("dt").cast("date"), "code", *(F.col(x).alias(f.name) for x, f in zip("abcdef", BARS_SCHEMA.fields[2:]))
        )

    store = BarStore(spark, str(tmp_path / "store"))
    store.seed(bars([("2024-01-02", "A", 10.0, 1.0), ("2024-01-02", "B", 10.0, 1.0), ("2024-01-03", "A", 11.0, 1.0)]), bars([("2024-01-02", "kospi", 100.0, 1.0)]))
    factor_store.build_factors(store)
    store.write_dates(STOCK, bars([("2024-01-02", "A", 12.0, 1.0), ("2024-01-02", "B", 10.0, 9.0)]))
    changed = factor_store.correct_factors(store, "2024-01-02")
    # A's later high and low cover its corrected first day; B's volume is in no factor
    assert sorted((str(r.dt), r.code, r.high52) for r in changed.collect()) == [("2024-01-02", "A", 12.0), ("2024-01-03", "A", 12.0)]
    now = factor_store.read_factors(store).toPandas()
    assert compare(now, factor_history(store.read(STOCK), store.read(INDEX)).toPandas()) == []
    assert factor_store.correct_factors(store, "2024-01-02").count() == 0


def test_the_factor_table_is_whole_after_an_increment(spark, data_dir, tmp_path):
    folder, root = os.path.join(data_dir, "sf0.001"), str(tmp_path / "store")
    store = BarStore(spark, root)
    stock, index = (t.where("dt >= '2024-11-01'") for t in load_tables(spark, folder))
    store.seed(stock, index)
    increment = catalog.factor_history_increment(spark, folder, end="2025-01-10", store_root=root)
    assert 0 < increment.count() < store.read(STOCK).count()
    whole = catalog.factor_history_store(spark, folder, end="2025-01-10", store_root=root).toPandas()
    assert compare(whole, factor_history(store.read(STOCK), store.read(INDEX)).toPandas()) == []
