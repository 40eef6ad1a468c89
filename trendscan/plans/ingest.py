"""Loading landed responses into the stored tables.

All jobs share one shape: validate and decode the landed responses, keep
the latest version of every bar, restrict it to trading days among the
dates being loaded, and overlay it on the stored rows of those dates.
Incoming rows replace stored rows with the same ``(dt, code)``; every other
stored row stays, nothing is deleted, and only the touched dates are
rewritten. Every step is a pure function of the landing table and the stored
rows, and a table changes only when a write is complete, so rerunning a load
(after a stop, a failure or a lost executor) gives the same tables as one run.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendscan.functions.dates import feed_date_key, to_date
from trendscan.operators.latest import keep_latest, overlay
from trendscan.plans.calendar import day_range, pending_dates, trading_days
from trendscan.sources.landing import decode_index, decode_stock, decoded_responses, explode_bars, invalid_responses, validate_responses
from trendscan.sources.schemas import BAR_COLUMNS, BENCHMARK_CODE, BENCHMARK_NAME, PRICE_FIELDS
from trendscan.sources.store import INDEX, STOCK, BarStore

VERSION = ["fetched_at", "fetch_id", "pos"]
LANDED_COLUMNS = BAR_COLUMNS + ["fetch_id", "fetched_at"]


def latest_landed_bars(landing: DataFrame) -> DataFrame:
    """Per ``(dt, code)``, the landed stock bar from the latest fetch (ties:
    larger ``fetch_id``, then larger ``pos``). Exact duplicate responses
    give equal candidates, so they need no separate pass."""
    bars = decode_stock(landing, dedupe=False)
    return keep_latest(bars, ["dt", "code"], VERSION).select(*LANDED_COLUMNS)


def latest_landed_index(landing: DataFrame, name: str = BENCHMARK_NAME, code: str = BENCHMARK_CODE) -> DataFrame:
    """Per requested date, the benchmark record of the latest valid fetch."""
    rows = decode_index(landing, name, code, dedupe=False)
    return keep_latest(rows, ["dt"], VERSION).select(*LANDED_COLUMNS)


def bar_revisions(stock_bars: DataFrame, landing: DataFrame) -> DataFrame:
    """``(dt, code, field, stored, landed)`` for each stored value that the
    latest landed bar would change; keys on one side only are ignored."""
    landed = latest_landed_bars(landing).select("dt", "code", *[F.col(f).alias(f"_l_{f}") for f in PRICE_FIELDS])
    both = stock_bars.select("dt", "code", *PRICE_FIELDS).join(landed, ["dt", "code"])
    pairs = F.array(
        *[
            F.struct(F.lit(f).alias("field"), F.col(f).alias("stored"), F.col(f"_l_{f}").alias("landed"))
            for f in PRICE_FIELDS
        ]
    )
    cells = both.select("dt", "code", F.explode(pairs).alias("_c")).select("dt", "code", "_c.*")
    return cells.where(~F.col("stored").eqNullSafe(F.col("landed")))


def missing_responses(days: DataFrame, landing: DataFrame, datasets: tuple[str, ...] = ("stock", "index")) -> DataFrame:
    """``(dt, dataset, request_key)`` for each day of ``days`` and each price
    dataset without any valid landed response: what a load of those days would
    leave unchanged, and the date as a new request to the feed names it. The
    days are bounded by the calendar."""
    wanted = days.select("dt").distinct().select("dt", F.explode(F.array(*[F.lit(d) for d in datasets])).alias("dataset"))
    in_days = landing.join(F.broadcast(days.select("dt").distinct()), "dt", "left_semi")
    good = validate_responses(in_days.where(F.col("dataset").isin(*datasets))).where("valid").select("dt", "dataset")
    return wanted.join(good.distinct(), ["dt", "dataset"], "left_anti").withColumn("request_key", feed_date_key("dt"))


def fetch_health(landing: DataFrame) -> DataFrame:
    """Per requested ``(dt, dataset)``: fetches, valid fetches, first and
    last arrival, and whether the latest fetch is valid."""
    return count_fetches(validate_responses(landing.where("dt IS NOT NULL")))


def count_fetches(verdicts: DataFrame) -> DataFrame:
    """Counts the verdicts of :func:`validate_responses`. They are compact, and
    every aggregate combines map-side, so a date polled thousands of times costs
    no more in the shuffle than any other."""
    return verdicts.groupBy("dt", "dataset").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if("valid").alias("valid_fetches"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
        F.max_by("valid", F.struct("fetched_at", "fetch_id")).alias("latest_valid"),
    )


@dataclass
class LoadResult:
    """What a load wrote, plus its reports."""

    store: BarStore
    loaded_dates: list[_dt.date]
    missing: DataFrame  # (dt, dataset): requested trading days with no valid response
    quarantine: DataFrame  # every invalid response set aside so far, with its reason
    changes: DataFrame | None = None  # CHANGES: per date and table, what the load did to the stored rows, if asked for

    def tables(self) -> DataFrame:
        return self.store.tables()


QUARANTINE = "quarantine"
QUARANTINE_SCHEMA = "fetch_id bigint, dt date, dataset string, status int, reason string, fetched_at timestamp_ntz, body string"


def quarantined(store: BarStore) -> DataFrame:
    """Every response that loads of this store set aside, once."""
    rows = store.read_folder(store.path(QUARANTINE), QUARANTINE_SCHEMA)
    return store.spark.createDataFrame([], QUARANTINE_SCHEMA) if rows is None else rows.dropDuplicates(["fetch_id"])


def set_aside(store: BarStore, decoded: DataFrame) -> None:
    """Appends the invalid responses of :func:`decoded_responses` that the
    quarantine doesn't hold yet, so a repeated load adds none."""
    new = invalid_responses(decoded)
    if (known := store.read_folder(store.path(QUARANTINE), QUARANTINE_SCHEMA)) is not None:
        new = new.join(known.select("fetch_id"), "fetch_id", "left_anti").select(*new.columns)
    new.write.mode("append").parquet(store.path(QUARANTINE))


CHANGES = "dt date, table string, added bigint, changed bigint, unchanged bigint"


def count_changes(table: str, stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per date, how many incoming bars are new, differ from the stored bar
    with the same code, or equal it (:data:`CHANGES`)."""
    old = stored.select("dt", "code", F.struct(*PRICE_FIELDS).alias("old"))
    both = incoming.select("dt", "code", F.struct(*PRICE_FIELDS).alias("new")).join(old, ["dt", "code"], "left")
    return both.groupBy("dt").agg(
        F.count_if(F.col("old").isNull()).alias("added"),
        F.count_if(F.col("old") != F.col("new")).alias("changed"),
        F.count_if(F.col("old") == F.col("new")).alias("unchanged"),
    ).select("dt", F.lit(table).alias("table"), "added", "changed", "unchanged")


def load_dates(
    store: BarStore,
    landing: DataFrame,
    dates: DataFrame,
    benchmark_name: str = BENCHMARK_NAME,
    benchmark: str = BENCHMARK_CODE,
    count: bool = False,
) -> LoadResult:
    """Loads the landed responses of ``dates`` (a frame with ``dt``) into
    both stored tables, skipping non-trading days. Stocks are written before
    the benchmark; a requested trading day without a valid response leaves
    its table unchanged.

    Every response of the requested days, of any dataset and on closed days
    too, and every one without a date, which loads nowhere, is parsed once into compact rows (verdict plus typed records), kept
    for the few actions of the load; quarantine, both decoders and the
    missing-day report all read that one frame. Holiday calendars only stand
    for their year, so all of them are judged, whatever their date.

    With ``count``, the incoming bars are compared with the stored ones before
    they replace them.
    """
    spark = store.spark
    requested = dates.select("dt").distinct()
    day_list = sorted(r[0] for r in trading_days(requested, landing).select("dt").collect())  # bounded by the calendar
    calendars = landing.where(F.col("dataset") == "holiday").select("dt")
    judged = [r[0] for r in requested.unionByName(calendars).distinct().collect() if r[0]]  # bounded by the calendar
    days = spark.createDataFrame([(d,) for d in day_list], "dt date")
    decoded = decoded_responses(landing.where(F.col("dt").isNull() | F.col("dt").isin(*[F.lit(d) for d in judged])), benchmark_name, benchmark)
    decoded = decoded.persist(StorageLevel.MEMORY_AND_DISK)
    changes = []
    try:
        set_aside(store, decoded)
        priced = decoded.where(F.col("dt").isin(*[F.lit(d) for d in day_list]))
        for table, incoming in (
            (STOCK, keep_latest(explode_bars(priced, "stock"), ["dt", "code"], VERSION)),
            (INDEX, keep_latest(explode_bars(priced, "index"), ["dt"], VERSION)),
        ):
            incoming = incoming.select(*BAR_COLUMNS)
            touched = sorted(r[0] for r in incoming.select("dt").distinct().collect())  # bounded by day_list
            if not touched:
                continue
            stored = store.read(table).where(F.col("dt").isin(*[F.lit(d) for d in touched]))
            if count:
                changes += count_changes(table, stored, incoming).collect()  # one row for each date
            store.write_dates(table, overlay(stored, incoming, ["dt", "code"]), touched)
        good = decoded.where("valid").select("dt", "dataset").distinct()
        wanted = days.select("dt", F.explode(F.array(F.lit("stock"), F.lit("index"))).alias("dataset"))
        missing = _collected(spark, wanted.join(good, ["dt", "dataset"], "left_anti"), "dt date, dataset string")
    finally:
        decoded.unpersist()
    return LoadResult(store, day_list, missing, quarantined(store), spark.createDataFrame(changes, CHANGES) if count else None)


REPORT = "load_report"
REPORT_SCHEMA = "dt date, table string, outcome string, added bigint, changed bigint, unchanged bigint"


def load_with_report(store: BarStore, landing: DataFrame, dates: DataFrame, **kw) -> DataFrame:
    """Loads ``dates`` and stores a report (:data:`REPORT_SCHEMA`) with a row for
    each date and table. ``outcome`` is ``closed`` for a day without trading,
    ``missing`` without a valid response, which doesn't stop the load, and else
    ``loaded``. Returns the report of these dates, read back."""
    days = dates.select("dt").distinct()
    result = load_dates(store, landing, days, count=True, **kw)
    opened = store.spark.createDataFrame([(d, True) for d in result.loaded_dates], "dt date, opened boolean")
    tables = F.when(F.col("dataset") == "stock", STOCK).otherwise(INDEX)
    missing = result.missing.select("dt", tables.alias("table"), F.lit(True).alias("missing"))
    rows = days.select("dt", F.explode(F.array(F.lit(STOCK), F.lit(INDEX))).alias("table")).join(opened, "dt", "left")
    rows = rows.join(missing, ["dt", "table"], "left").join(result.changes, ["dt", "table"], "left")
    outcome = F.when(F.col("opened").isNull(), "closed").when(F.col("missing"), "missing").otherwise("loaded")
    report = rows.select("dt", "table", outcome.alias("outcome"), "added", "changed", "unchanged").fillna(0)
    store.write_dates(REPORT, report)
    return store.read(REPORT, schema=REPORT_SCHEMA).join(F.broadcast(days), "dt", "left_semi")


def retract_closed_days(store: BarStore, landing: DataFrame, calendars: DataFrame) -> list[_dt.date]:
    """Undoes loaded days that ``calendars``, holiday responses which arrived
    after a load of ``landing``, declare closed: such a day gets back the rows
    it had before any load, if it had any. Returns the days.

    Those rows come from the store's base or from what it was seeded with.
    Invalid calendars close nothing and join the quarantine."""
    both = landing.unionByName(calendars.select(*landing.columns))
    load_dates(store, both, store.spark.createDataFrame([], "dt date"))  # no day: only the quarantine
    open_before = trading_days(landing.select("dt").distinct(), landing).select("dt")
    closed = sorted(r[0] for r in open_before.join(trading_days(open_before, both), "dt", "left_anti").collect())
    if closed:
        for table in (STOCK, INDEX):
            before = store.read(table, given=True)
            store.write_dates(table, before.where(F.col("dt").isin(*[F.lit(d) for d in closed])), closed)
    return closed


def _collected(spark, df: DataFrame, schema: str) -> DataFrame:
    """A small report, at most two rows per requested day, materialised
    while the parsed responses are still cached."""
    return spark.createDataFrame(df.collect(), schema)


def ingest_dates(store: BarStore, landing: DataFrame, dates: list, **kw) -> LoadResult:
    """Loads a chosen set of dates (non-trading days are skipped)."""
    frame = store.spark.createDataFrame([(to_date(d),) for d in dates], "dt date")
    return load_dates(store, landing, frame, **kw)


def catch_up(store: BarStore, landing: DataFrame, end=None, start=None, benchmark: str = BENCHMARK_CODE, **kw) -> LoadResult:
    """Brings both tables up to ``end`` (default today) from the earlier of
    their marks, both inclusive; the mark day is reloaded, which repairs a
    half-written day. Older days are not revisited. ``start`` is used when
    both tables are empty."""
    pending = pending_dates(store.spark, store.read(STOCK), store.read(INDEX), landing, end, start, benchmark)
    return load_dates(store, landing, pending, benchmark=benchmark, **kw)


def initial_load(store: BarStore, landing: DataFrame, start, end, **kw) -> LoadResult:
    """Creates both tables from landed responses alone, loading every
    trading day from ``start`` through ``end``."""
    days = day_range(store.spark, to_date(start), to_date(end))
    return load_dates(store, landing, days, **kw)


def upsert_bars(store: BarStore, landing: DataFrame) -> DataFrame:
    """Merges every landed stock bar of a trading day into the stored panel;
    rewrites only the dates with incoming rows. Bodies are parsed once: the
    compact bars are kept while their dates are listed and written."""
    incoming = trading_days(latest_landed_bars(landing), landing).select(*BAR_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = sorted(r[0] for r in incoming.select("dt").distinct().collect())  # bounded by the calendar
        if touched:
            stored = store.read(STOCK).where(F.col("dt").isin(*[F.lit(d) for d in touched]))
            store.write_dates(STOCK, overlay(stored, incoming, ["dt", "code"]), touched)
    finally:
        incoming.unpersist()
    return store.read(STOCK)
