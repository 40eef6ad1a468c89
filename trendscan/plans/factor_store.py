"""The stored factor table: the factors of every stored bar, kept current
after loads and corrections.

The table lies beside the bar tables of a store. It is first written whole;
later changes rewrite only the dates they touch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendscan.functions.dates import to_date
from trendscan.operators.latest import latest_date, overlay
from trendscan.plans import ingest
from trendscan.plans.factors import FACTOR_COLUMNS, factor_history
from trendscan.session import materialize
from trendscan.sources.store import INDEX, STOCK, BarStore

FACTORS = "factor_history"
FACTORS_SCHEMA = (
    "dt date, code string, close double, sma50 double, sma150 double, sma200 double, "
    "high52 double, low52 double, sma_momentum double, rs double"
)
#: Numbers closer than this share of their size count as equal.
TOLERANCE = 1e-9


def read_factors(store: BarStore) -> DataFrame:
    return store.read(FACTORS, FACTORS_SCHEMA, FACTOR_COLUMNS)


def build_factors(store: BarStore) -> None:
    """Adds the factors of every stored date that the factor table lacks, be it
    all of them or those before the first load that kept it current."""
    stock = store.read(STOCK)
    lacking = stock.select("dt").distinct().join(read_factors(store).select("dt").distinct(), "dt", "left_anti")
    dates = [r[0] for r in lacking.collect()]  # bounded by the calendar
    store.write_dates(FACTORS, factor_history(stock, store.read(INDEX)), dates)


def append_factors(store: BarStore, landing: DataFrame, end=None) -> DataFrame:
    """Catches the bars up to ``end`` and replaces the factor rows dated on or
    after the stock mark from before the load. Returns those rows."""
    mark = latest_date(store.read(STOCK))
    ingest.catch_up(store, landing, end)
    stock = store.read(STOCK)
    reloaded = stock if mark is None else stock.where(F.col("dt") >= F.lit(mark))
    dates = [r[0] for r in reloaded.select("dt").distinct().collect()]  # bounded by the calendar
    store.write_dates(FACTORS, factor_history(stock, store.read(INDEX), since=mark), dates)
    rows = read_factors(store)
    return rows if mark is None else rows.where(F.col("dt") >= F.lit(to_date(mark)))


def _differs(column: str) -> Column:
    """Whether a recomputed number is another than the stored one. Null equals
    null and NaN equals NaN; the strict comparison keeps infinities apart."""
    new, old = F.col(column), F.col(f"_old_{column}")
    near = F.abs(new - old) < TOLERANCE * F.greatest(F.abs(new), F.abs(old))
    return ~(new.eqNullSafe(old) | F.coalesce(near, F.lit(False)))


def correct_factors(store: BarStore, since) -> DataFrame:
    """Recomputes the factors from ``since`` on, the earliest date whose bars
    changed, and replaces exactly the rows that are new or differ. Returns
    those rows; all others stay as they are, also within a rewritten date."""
    values = [c for c in FACTOR_COLUMNS if c not in ("dt", "code")]
    stored = read_factors(store).where(F.col("dt") >= F.lit(to_date(since)))
    old = stored.select("dt", "code", F.lit(True).alias("_stored"), *(F.col(c).alias(f"_old_{c}") for c in values))
    now = factor_history(store.read(STOCK), store.read(INDEX), since=since).join(old, ["dt", "code"], "left")
    changed = F.col("_stored").isNull()
    for column in values:
        changed = changed | _differs(column)
    rows = materialize(now.where(changed).select(*FACTOR_COLUMNS))
    touched = [r[0] for r in rows.select("dt").distinct().collect()]  # bounded by the calendar
    kept = stored.where(F.col("dt").isin(*(F.lit(d) for d in touched))).select(*FACTOR_COLUMNS)
    store.write_dates(FACTORS, overlay(kept, rows, ["dt", "code"]), touched)
    return rows
