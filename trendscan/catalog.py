"""Ready-to-run jobs over a folder of tables.

Every function here takes a ``SparkSession`` and the folder holding
``stock_bars.parquet``, ``index_bars.parquet`` and ``landing.parquet``, runs
one job with its default parameters (overridable by keyword) and returns a
DataFrame. Jobs that write (loads, upserts, streams) write into a fresh
store under the session's shared work folder (``spark.checkpoint.dir``)
whose read-only base is the folder's stored tables, unless a ``store_root``
is given; the source folder is only ever read.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from trendscan.functions.dates import to_date
from trendscan.operators.latest import latest_date
from trendscan.plans import analytics, as_known, factor_store, factors, ingest, patterns, screens
from trendscan.plans.calendar import pending_dates as _pending_dates
from trendscan.plans.calendar import trading_calendar as _trading_calendar
from trendscan.plans.factors import DEFAULT_SPEC, FactorSpec
from trendscan.session import new_folder
from trendscan.sources import landing as _landing
from trendscan.sources.store import BarStore
from trendscan.sources.tables import load_tables, read_landing, table_path
from trendscan.streaming import jobs as streams


def _tables(spark: SparkSession, tables_dir: str):
    return load_tables(spark, tables_dir)


def _landing_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landing(spark, table_path(tables_dir, "landing"))


def late_calendars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holiday responses that arrived after everything in the landing table."""
    return read_landing(spark, table_path(tables_dir, "late_calendars"))


def open_store(spark: SparkSession, tables_dir: str, store_root: str | None = None, empty: bool = False) -> BarStore:
    """The store a writing job works on: ``store_root`` as it is, or a fresh
    store under the shared work folder whose base is the folder's stored
    tables (read, never written), or nothing with ``empty``."""
    if store_root:
        return BarStore(spark, store_root)
    base = {} if empty else {t: table_path(tables_dir, t) for t in ("stock_bars", "index_bars")}
    return BarStore(spark, new_folder(spark, "store"), base=base)


# ------------------------------------------------------------------ factors


def factor_snapshot(spark, tables_dir, spec: FactorSpec = DEFAULT_SPEC) -> DataFrame:
    return factors.factor_snapshot(*_tables(spark, tables_dir), spec)


def factor_history(spark, tables_dir, spec: FactorSpec = DEFAULT_SPEC) -> DataFrame:
    return factors.factor_history(*_tables(spark, tables_dir), spec)


def moving_averages(spark, tables_dir, windows=(50, 150, 200)) -> DataFrame:
    return factors.moving_averages(_tables(spark, tables_dir)[0], windows)


def period_extremes(spark, tables_dir, weeks: int = 52) -> DataFrame:
    return factors.period_extremes(_tables(spark, tables_dir)[0], weeks)


def price_momentum(spark, tables_dir, period: int = 20, window: int = 200) -> DataFrame:
    return factors.price_momentum(_tables(spark, tables_dir)[0], period, window)


def sma_slope(spark, tables_dir, window: int = 200, period: int = 20) -> DataFrame:
    return factors.sma_slope(_tables(spark, tables_dir)[0], window, period)


def daily_returns(spark, tables_dir) -> DataFrame:
    return factors.daily_returns(*_tables(spark, tables_dir))


def relative_strength(spark, tables_dir) -> DataFrame:
    return factors.relative_strength(*_tables(spark, tables_dir))


# ------------------------------------------------------------------ screens


def trend_screen(spark, tables_dir, rules=screens.DEFAULT_RULES, spec: FactorSpec = DEFAULT_SPEC) -> DataFrame:
    return screens.trend_screen(*_tables(spark, tables_dir), rules, spec)


def screen_rule_flags(spark, tables_dir, rules=screens.DEFAULT_RULES) -> DataFrame:
    return screens.screen_rule_flags(*_tables(spark, tables_dir), rules)


def screen_as_of(spark, tables_dir, as_of=None) -> DataFrame:
    """Defaults to the latest stored date minus 91 days."""
    stock, index = _tables(spark, tables_dir)
    if as_of is None:
        latest = latest_date(stock)
        as_of = latest - _dt.timedelta(days=91) if latest else _dt.date.today()
    return screens.screen_as_of(stock, index, as_of)


def screen_every_date(spark, tables_dir) -> DataFrame:
    return screens.screen_every_date(*_tables(spark, tables_dir))


def screen_custom(spark, tables_dir, screen: screens.Screen = screens.TREND_RULES) -> DataFrame:
    return screens.screen_custom(*_tables(spark, tables_dir), screen)


def trend_screen_commented(spark, tables_dir, min_rating: int = 70) -> DataFrame:
    """``min_rating`` 70: the strength rating a trend screen commonly asks
    for; the rule text itself only says higher is stronger."""
    return screens.trend_screen_commented(*_tables(spark, tables_dir), min_rating)


def screen_as_known(spark, tables_dir) -> DataFrame:
    """Compare each landed day's trend screen as it stood that night with the
    same screen after all later corrections."""
    return as_known.screen_as_known(*_tables(spark, tables_dir), _landing_of(spark, tables_dir))


def top_strength(spark, tables_dir, k: int = 99) -> DataFrame:
    return screens.top_strength(*_tables(spark, tables_dir), k)


def strength_rating(spark, tables_dir) -> DataFrame:
    return screens.strength_rating(*_tables(spark, tables_dir))


def strength_rating_history(spark, tables_dir) -> DataFrame:
    return screens.strength_rating_history(*_tables(spark, tables_dir))


def approx_strength_rating(spark, tables_dir) -> DataFrame:
    return screens.strength_rating(*_tables(spark, tables_dir), approximate=True)


def rule_top_strength(spark, tables_dir, k: int = 99) -> DataFrame:
    return screens.rule_top_strength(*_tables(spark, tables_dir), k)


def rule_above_long_averages(spark, tables_dir) -> DataFrame:
    return screens.rule_screen(*_tables(spark, tables_dir), "r1", ["close", "sma150", "sma200"])


def rule_long_average_order(spark, tables_dir) -> DataFrame:
    return screens.rule_screen(*_tables(spark, tables_dir), "r2", ["sma150", "sma200"])


def rule_momentum_positive(spark, tables_dir) -> DataFrame:
    return screens.rule_screen(*_tables(spark, tables_dir), "r3", ["sma_momentum"])


def rule_short_average_leads(spark, tables_dir) -> DataFrame:
    return screens.rule_screen(*_tables(spark, tables_dir), "r4", ["sma50", "sma150", "sma200"])


def rule_above_short_average(spark, tables_dir) -> DataFrame:
    return screens.rule_screen(*_tables(spark, tables_dir), "r5", ["close", "sma50"])


def rule_off_the_low(spark, tables_dir) -> DataFrame:
    return screens.rule_screen(*_tables(spark, tables_dir), "r6", ["close", "low52"])


def rule_near_the_high(spark, tables_dir) -> DataFrame:
    return screens.rule_screen(*_tables(spark, tables_dir), "r7", ["close", "high52"])


# ------------------------------------------------------------------ reports


def latest_bars(spark, tables_dir) -> DataFrame:
    return analytics.latest_bars(_tables(spark, tables_dir)[0])


def absent_from_snapshot(spark, tables_dir) -> DataFrame:
    return analytics.absent_from_snapshot(_tables(spark, tables_dir)[0])


def history_depth(spark, tables_dir) -> DataFrame:
    return analytics.history_depth(_tables(spark, tables_dir)[0])


def bar_gaps(spark, tables_dir) -> DataFrame:
    return analytics.bar_gaps(_tables(spark, tables_dir)[0])


def unmatched_index_dates(spark, tables_dir) -> DataFrame:
    return analytics.unmatched_index_dates(*_tables(spark, tables_dir))


def stored_marks(spark, tables_dir) -> DataFrame:
    return analytics.stored_marks(*_tables(spark, tables_dir))


def new_high_low_counts(spark, tables_dir, weeks: int = 52) -> DataFrame:
    return analytics.new_high_low_counts(_tables(spark, tables_dir)[0], weeks)


def rule_breadth(spark, tables_dir) -> DataFrame:
    return analytics.rule_breadth(*_tables(spark, tables_dir))


def rule_contribution(spark, tables_dir, horizon: int = 20) -> DataFrame:
    return analytics.rule_contribution(*_tables(spark, tables_dir), horizon)


def screen_transitions(spark, tables_dir) -> DataFrame:
    return analytics.screen_transitions(*_tables(spark, tables_dir))


def screen_persistence(spark, tables_dir) -> DataFrame:
    return analytics.screen_persistence(*_tables(spark, tables_dir))


def screen_backtest(spark, tables_dir, horizon: int = 20) -> DataFrame:
    return analytics.screen_backtest(*_tables(spark, tables_dir), horizon)


def screen_portfolio(spark, tables_dir) -> DataFrame:
    return analytics.screen_portfolio(*_tables(spark, tables_dir))


def price_bases(spark, tables_dir) -> DataFrame:
    return patterns.price_bases(_tables(spark, tables_dir)[0])


def co_moving_symbols(spark, tables_dir, peers: int = 10) -> DataFrame:
    return patterns.co_moving_symbols(_tables(spark, tables_dir)[0], peers)


# ------------------------------------------------------------------ landed responses


def validate_responses(spark, tables_dir) -> DataFrame:
    return _landing.validate_responses(_landing_of(spark, tables_dir))


def decode_stock(spark, tables_dir) -> DataFrame:
    return _landing.decode_stock(_landing_of(spark, tables_dir))


def decode_index(spark, tables_dir) -> DataFrame:
    return _landing.decode_index(_landing_of(spark, tables_dir))


def decode_holidays(spark, tables_dir) -> DataFrame:
    return _landing.decode_holidays(_landing_of(spark, tables_dir))


def landing_years(landing: DataFrame) -> tuple[_dt.date | None, _dt.date | None]:
    """January 1 of the first and December 31 of the last requested year."""
    lo, hi = landing.agg(F.min("dt"), F.max("dt")).first()
    if lo is None:
        return None, None
    return _dt.date(lo.year, 1, 1), _dt.date(hi.year, 12, 31)


def trading_calendar(spark, tables_dir, start=None, end=None) -> DataFrame:
    """Defaults to every day of the years the landed responses request."""
    landing = _landing_of(spark, tables_dir)
    if start is None or end is None:
        lo, hi = landing_years(landing)
        start, end = start or lo, end or hi
    if start is None:
        return spark.createDataFrame([], "dt date, is_trading boolean, reason string")
    return _trading_calendar(spark, landing, start, end)


def pending_dates(spark, tables_dir, end=None) -> DataFrame:
    stock, index = _tables(spark, tables_dir)
    return _pending_dates(spark, stock, index, _landing_of(spark, tables_dir), end)


def missing_responses(spark, tables_dir, end=None) -> DataFrame:
    """``(dt, dataset, request_key)``: pending trading days (as ``pending_dates``)
    for which no valid stock or benchmark response has landed, and the date as
    a request to the feed names it."""
    landing = _landing_of(spark, tables_dir)
    return ingest.missing_responses(pending_dates(spark, tables_dir, end), landing)


def latest_landed_bars(spark, tables_dir) -> DataFrame:
    return ingest.latest_landed_bars(_landing_of(spark, tables_dir))


def bar_revisions(spark, tables_dir) -> DataFrame:
    return ingest.bar_revisions(_tables(spark, tables_dir)[0], _landing_of(spark, tables_dir))


def fetch_health(spark, tables_dir) -> DataFrame:
    return ingest.fetch_health(_landing_of(spark, tables_dir))


# ------------------------------------------------------------------ loads


def upsert_bars(spark, tables_dir, store_root: str | None = None) -> DataFrame:
    store = open_store(spark, tables_dir, store_root)
    return ingest.upsert_bars(store, _landing_of(spark, tables_dir))


def ingest_dates(spark, tables_dir, dates=None, store_root: str | None = None) -> DataFrame:
    """Defaults to every date the landed responses request."""
    landing = _landing_of(spark, tables_dir)
    store = open_store(spark, tables_dir, store_root)
    if dates is None:
        days = landing.select("dt").distinct()
        return ingest.load_dates(store, landing, days).tables()
    return ingest.ingest_dates(store, landing, dates).tables()


def catch_up(spark, tables_dir, end=None, store_root: str | None = None) -> DataFrame:
    store = open_store(spark, tables_dir, store_root)
    return ingest.catch_up(store, _landing_of(spark, tables_dir), end).tables()


def quarantine_report(spark, tables_dir, store_root: str | None = None) -> DataFrame:
    """Load all requested dates, then read back what the load set aside: every
    invalid response as landed, with the reason."""
    landing = _landing_of(spark, tables_dir)
    store = open_store(spark, tables_dir, store_root)
    report = ingest.load_dates(store, landing, landing.select("dt").distinct()).quarantine
    return report.select("fetch_id", "dt", "dataset", "status", "reason", "fetched_at", "body")


def retract_late_holidays(spark, tables_dir, store_root: str | None = None) -> DataFrame:
    """Load all requested dates, then undo the days that holiday calendars
    arriving later declare closed; both tables, read back after the writes."""
    landing = _landing_of(spark, tables_dir)
    store = open_store(spark, tables_dir, store_root)
    ingest.load_dates(store, landing, landing.select("dt").distinct())
    ingest.retract_closed_days(store, landing, late_calendars(spark, tables_dir))
    return store.tables()


def initial_load(spark, tables_dir, start=None, end=None, store_root: str | None = None) -> DataFrame:
    """Defaults to the first through the last requested date."""
    landing = _landing_of(spark, tables_dir)
    if start is None or end is None:
        lo, hi = landing.agg(F.min("dt"), F.max("dt")).first()
        start, end = start or lo, end or hi
    store = open_store(spark, tables_dir, store_root, empty=True)
    if start is None:
        return store.tables()
    return ingest.initial_load(store, landing, start, end).tables()


def refresh_and_screen(spark, tables_dir, end=None, store_root: str | None = None) -> DataFrame:
    """Catch up, then screen the updated tables (read back after the writes)."""
    store = open_store(spark, tables_dir, store_root)
    ingest.catch_up(store, _landing_of(spark, tables_dir), end)
    return screens.trend_screen(store.read("stock_bars"), store.read("index_bars"))


def factor_history_increment(spark, tables_dir, end=None, store_root: str | None = None) -> DataFrame:
    """Catch up, then recompute factor rows of the reloaded and new dates."""
    store = open_store(spark, tables_dir, store_root)
    return factor_store.append_factors(store, _landing_of(spark, tables_dir), end)


def factor_history_store(spark, tables_dir, end=None, store_root: str | None = None) -> DataFrame:
    """Keep the stored factor table current through a catch-up, and read it back whole."""
    store = open_store(spark, tables_dir, store_root)
    factor_store.build_factors(store)
    factor_store.append_factors(store, _landing_of(spark, tables_dir), end)
    return factor_store.read_factors(store)


def factor_corrections(spark, tables_dir, since="2025-12-01 00:00:00") -> DataFrame:
    """Load the prices fetched before ``since`` and store their factors, then
    load the later fetches: returns the factor rows, however old, that these
    add or correct. Both loads know every holiday calendar."""
    landing = _landing_of(spark, tables_dir)
    store = open_store(spark, tables_dir)
    calendar, late = F.col("dataset") == "holiday", F.col("fetched_at") >= F.lit(since).cast("timestamp_ntz")
    ingest.load_dates(store, landing.where(calendar | ~late), landing.select("dt").distinct())
    factor_store.build_factors(store)
    days = landing.where(~calendar & late).select("dt").distinct()
    first = days.agg(F.min("dt")).first()[0]
    if first is None:
        return factor_store.read_factors(store).limit(0)
    ingest.load_dates(store, landing, days)
    return factor_store.correct_factors(store, first)


def purge_replaced(spark, tables_dir, since="2025-07-01 00:00:00") -> DataFrame:
    """Load all requested dates twice, first with the prices fetched before
    ``since`` only, then delete the data that the second load replaced. Both
    tables, read back after the deletion."""
    landing = _landing_of(spark, tables_dir)
    store = open_store(spark, tables_dir)
    early = (F.col("dataset") == "holiday") | (F.col("fetched_at") < F.lit(since).cast("timestamp_ntz"))
    for part in (landing.where(early), landing):
        ingest.load_dates(store, part, landing.select("dt").distinct())
    for table in ("stock_bars", "index_bars"):
        store.purge(table)
    return store.tables()


def suspect_bars(spark, tables_dir, store_root: str | None = None) -> DataFrame:
    """Merge all landed bars, then list those that contradict themselves or jump."""
    return analytics.suspect_bars(upsert_bars(spark, tables_dir, store_root))


def load_report(spark, tables_dir, dates=None, store_root: str | None = None) -> DataFrame:
    """Load ``dates`` (by default all that price responses request) and report
    what the load did to each date of both tables; the report is stored too."""
    landing = _landing_of(spark, tables_dir)
    if dates is None:
        days = landing.where(F.col("dataset").isin("stock", "index")).select("dt").distinct()
    else:
        days = spark.createDataFrame([(to_date(d),) for d in dates], "dt date")
    return ingest.load_with_report(open_store(spark, tables_dir, store_root), landing, days)


# ------------------------------------------------------------------ streams


def _stream_root(spark: SparkSession, root: str | None) -> str:
    return root or new_folder(spark, "stream")


def _landing_stream(spark: SparkSession, tables_dir: str, files_per_batch: int | None):
    return streams.read_landing_stream(spark, table_path(tables_dir, "landing"), files_per_batch)


def streaming_latest_bars(spark, tables_dir, files_per_batch: int | None = None, root: str | None = None) -> DataFrame:
    """Streams the landing table through to the end and returns the latest
    landed version of every stock bar. A ``root`` that already holds state
    and a checkpoint resumes where the last run stopped."""
    root = _stream_root(spark, root)
    store = BarStore(spark, root)
    query = streams.streaming_latest_bars(
        _landing_stream(spark, tables_dir, files_per_batch), store, os.path.join(root, "_checkpoint")
    )
    query.awaitTermination()
    return streams.landed_bars(store)


def streaming_fetch_health(spark, tables_dir, files_per_batch: int | None = None, root: str | None = None) -> DataFrame:
    """Streams the landing table through to the end, keeping per-date fetch
    statistics current, and returns them."""
    root = _stream_root(spark, root)
    store = BarStore(spark, root)
    query = streams.streaming_fetch_health(
        _landing_stream(spark, tables_dir, files_per_batch), store, os.path.join(root, "_checkpoint")
    )
    query.awaitTermination()
    return streams.fetch_health_table(store)


def _run_ingest_stream(spark, tables_dir, files_per_batch, root, on_change=None) -> BarStore:
    root = _stream_root(spark, root)
    stock, index = _tables(spark, tables_dir)
    store = BarStore(spark, root, base={t: table_path(tables_dir, t) for t in ("stock_bars", "index_bars")})
    query = streams.streaming_ingest(
        _landing_stream(spark, tables_dir, files_per_batch),
        store,
        stock,
        index,
        os.path.join(root, "_checkpoint"),
        on_change=on_change,
    )
    query.awaitTermination()
    return store


def streaming_ingest(spark, tables_dir, files_per_batch: int | None = None, root: str | None = None) -> DataFrame:
    """Streams every landed response into copies of both stored tables and
    returns the final tables."""
    return _run_ingest_stream(spark, tables_dir, files_per_batch, root).tables()


def streaming_refresh_and_screen(spark, tables_dir, files_per_batch: int | None = None, root: str | None = None) -> DataFrame:
    """Streams landed responses into the stored tables, rewriting the trend
    screen after every batch that changed them; returns the last screen."""
    root = _stream_root(spark, root)
    screen_path = os.path.join(root, "trend_screen")
    hook = streams.screen_on_change(screens.trend_screen, screen_path)
    store = _run_ingest_stream(spark, tables_dir, files_per_batch, root, on_change=hook)
    try:
        return spark.read.parquet(screen_path)
    except AnalysisException:  # no batch changed the tables: screen them as stored
        return screens.trend_screen(store.read("stock_bars"), store.read("index_bars"))


# ------------------------------------------------------------------ user extensions


def map_symbol_groups(spark, tables_dir, span: int = 20) -> DataFrame:
    """Runs a pandas indicator (an exponential moving average of close) over
    every symbol's date-ordered history: ``(dt, code, ema{span})``."""
    from trendscan.operators.grouped import ewm_close
    from trendscan.operators.grouped import map_symbol_groups as _map

    stock = _tables(spark, tables_dir)[0]
    return _map(stock, ewm_close(span), f"dt date, code string, ema{span} double", columns=["close"])


def liquidity_factor() -> dict:
    """A liquidity factor bound by name: the mean value traded over 20 rows."""
    return {"value_sma20": factors.row_mean("volume_valued", 20)}


def custom_factor(spark, tables_dir, k: int = 20) -> DataFrame:
    """Binds a user factor (``value_sma20``, the mean value traded over the
    last 20 rows) and screens with it beside a built-in one: symbols above
    their 50-row average that are among the ``k`` most traded."""
    stock, index = _tables(spark, tables_dir)
    snap = factors.snapshot_aggregates(stock, index).select(*DEFAULT_SPEC.columns)
    snap = factors.with_custom_factors(snap, stock, liquidity_factor(), look_back=20)
    screen = screens.Screen({"above_sma50": screens.Compare("close", ">", "sma50"), "liquid": screens.TopK("value_sma20", k)})
    return screens.apply_screen(snap, screen).select("dt", "code", "close", "sma50", "value_sma20")
