"""Structured Streaming jobs over landed exchange responses.

The landing folder is read as a file stream; each job keeps its state in
tables under a root folder and in the query's checkpoint, so it resumes
after a stop or a lost executor from the last committed batch.

Every per-batch step is idempotent and order-free: a version of a bar is
kept when its ``(fetched_at, fetch_id, pos)`` is the greatest seen so far,
and stored dates are recomputed from the initial tables plus that state.
A batch replayed after a failure therefore writes the same rows again, and
batch boundaries or late arrivals never change the final tables.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendscan.operators.latest import keep_latest, overlay
from trendscan.plans.calendar import mark_days
from trendscan.plans.ingest import count_fetches, set_aside
from trendscan.sources.landing import decode_holidays, decoded_responses, explode_bars, validate_responses
from trendscan.sources.schemas import BAR_COLUMNS, BENCHMARK_CODE, BENCHMARK_NAME, LANDING_SCHEMA
from trendscan.sources.store import INDEX, STOCK, BarStore

VERSION = ["fetched_at", "fetch_id", "pos"]
LANDED_STOCK = "landed_stock"
LANDED_INDEX = "landed_index"
HOLIDAYS = "holidays"
VERDICTS = "verdicts"
LANDED_SCHEMA = (
    "dt date, code string, open double, high double, low double, close double, volume double, "
    "volume_valued double, fetch_id bigint, fetched_at timestamp_ntz, pos int"
)
LANDED_COLUMNS = BAR_COLUMNS + VERSION[:2] + ["pos"]
VERDICTS_SCHEMA = "fetch_id bigint, dt date, dataset string, fetched_at timestamp_ntz, valid boolean, reason string"


def stream_path(path: str) -> str:
    """A path a file stream can watch. A folder is watched as it is; a single
    file becomes a glob that matches only that file, since a file stream
    needs a folder or a pattern."""
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return os.path.join(folder, f"[{name[0]}]{name[1:]}")
    return path


def read_landing_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed responses as a stream, in file arrival order."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(path))


def _start(stream: DataFrame, fn, checkpoint: str, once: bool = True) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


# --------------------------------------------------------------- state merges


def merge_latest(store: BarStore, table: str, incoming: DataFrame, keys: list[str]) -> list:
    """Merges landed versions into a ``dt``-partitioned state table: per key
    the greatest ``(fetched_at, fetch_id, pos)`` wins, whichever arrived
    first. Returns the touched dates."""
    incoming = keep_latest(incoming, keys, VERSION).select(*LANDED_COLUMNS)
    touched = sorted(r[0] for r in incoming.select("dt").distinct().collect())  # bounded by the calendar
    if touched:
        stored = store.read(table, schema=LANDED_SCHEMA).where(F.col("dt").isin(*[F.lit(d) for d in touched]))
        merged = keep_latest(stored.unionByName(incoming), keys, VERSION)
        store.write_dates(table, merged.select(*LANDED_COLUMNS), touched)
    return touched


def landed_bars(store: BarStore) -> DataFrame:
    """The state of ``streaming_latest_bars``: the latest landed version of
    every stock bar, as ``latest_landed_bars`` returns it."""
    return store.read(LANDED_STOCK, schema=LANDED_SCHEMA).select(*BAR_COLUMNS, "fetch_id", "fetched_at")


def _apply_batch(store: BarStore, batch: DataFrame, batch_id: int, benchmark_name: str, benchmark: str) -> tuple[list, list]:
    """Updates the landed state from one batch: latest stock and benchmark
    versions, and the holidays the batch lists; invalid responses go to the
    quarantine with their reason. Returns the dates whose landed bars
    changed and the newly listed holidays."""
    decoded = decoded_responses(batch, benchmark_name, benchmark)
    decoded = decoded.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        set_aside(store, decoded)
        touched = merge_latest(store, LANDED_STOCK, explode_bars(decoded, "stock"), ["dt", "code"])
        touched += merge_latest(store, LANDED_INDEX, explode_bars(decoded, "index"), ["dt"])
    finally:
        decoded.unpersist()
    holidays = decode_holidays(batch)
    new_days = sorted(r[0] for r in holidays.collect())  # a calendar's worth of dates
    if new_days:
        # one folder per batch: a replayed batch rewrites the same folder
        holidays.write.mode("overwrite").parquet(os.path.join(store.path(HOLIDAYS), f"batch={batch_id}"))
    return sorted(set(touched)), new_days


def all_holidays(store: BarStore) -> DataFrame:
    listed = store.read_folder(store.path(HOLIDAYS), "holiday date")
    return store.spark.createDataFrame([], "holiday date") if listed is None else listed.select("holiday").distinct()


# --------------------------------------------------------------- latest bars


def streaming_latest_bars(stream: DataFrame, store: BarStore, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keeps the latest landed version of every stock bar current."""

    def batch(df: DataFrame, batch_id: int) -> None:
        decoded = decoded_responses(df.where(F.col("dataset") == "stock")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            merge_latest(store, LANDED_STOCK, explode_bars(decoded, "stock"), ["dt", "code"])
        finally:
            decoded.unpersist()

    return _start(stream, batch, checkpoint, once=once)


# --------------------------------------------------------------- fetch health


def streaming_fetch_health(stream: DataFrame, store: BarStore, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keeps a verdict for every response that names a date, from which
    :func:`fetch_health_table` counts. Each batch judges its responses once and
    rewrites the dates they are for; an exact copy counts once, in any batch.
    So nothing but these compact rows is kept from batch to batch."""

    def batch(df: DataFrame, batch_id: int) -> None:
        verdicts = validate_responses(df.where("dt IS NOT NULL")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = sorted(r[0] for r in verdicts.select("dt").distinct().collect())  # bounded by the calendar
            if touched:
                stored = store.read(VERDICTS, schema=VERDICTS_SCHEMA).where(F.col("dt").isin(*[F.lit(d) for d in touched]))
                store.write_dates(VERDICTS, overlay(stored, verdicts, ["fetch_id"]), touched)
        finally:
            verdicts.unpersist()

    return _start(stream, batch, checkpoint, once=once)


def fetch_health_table(store: BarStore) -> DataFrame:
    """Per-date fetch statistics of everything streamed so far."""
    return count_fetches(store.read(VERDICTS, schema=VERDICTS_SCHEMA))


# --------------------------------------------------------------- ingest


def rebuild_dates(store: BarStore, initial_stock: DataFrame, initial_index: DataFrame, dates: list) -> bool:
    """Recomputes the stored rows of ``dates`` from the initial tables and
    the landed state: on a trading day the latest landed bars replace the
    initial ones; on any other day the initial rows stand, or none. So a day
    that a later calendar closes loses what was loaded for it. Returns whether
    any of the dates has landed rows, applied or withdrawn."""
    if not dates:
        return False
    spark = store.spark
    in_dates = F.col("dt").isin(*[F.lit(d) for d in dates])
    days = spark.createDataFrame([(d,) for d in dates], "dt date")
    trading = mark_days(days, all_holidays(store)).where("is_trading").select("dt")
    landed_rows = False
    for table, initial, landed in (
        (STOCK, initial_stock, LANDED_STOCK),
        (INDEX, initial_index, LANDED_INDEX),
    ):
        known = store.read(landed, schema=LANDED_SCHEMA).where(in_dates)
        incoming = known.join(F.broadcast(trading), "dt", "left_semi").select(*BAR_COLUMNS)
        rows = overlay(initial.where(in_dates).select(*BAR_COLUMNS), incoming, ["dt", "code"])
        store.write_dates(table, rows, dates)
        landed_rows = landed_rows or not known.isEmpty()
    return landed_rows


def streaming_ingest(
    stream: DataFrame,
    store: BarStore,
    initial_stock: DataFrame,
    initial_index: DataFrame,
    checkpoint: str,
    on_change=None,
    benchmark_name: str = BENCHMARK_NAME,
    benchmark: str = BENCHMARK_CODE,
    once: bool = True,
) -> StreamingQuery:
    """Keeps both stored tables current as responses land.

    Each batch updates the landed state, then rebuilds every date whose
    landed bars or holiday status changed from ``initial_*`` (the tables as
    they were before the stream started) plus the state. ``on_change(store)``
    runs after a batch that applied or withdrew landed rows.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched, new_holidays = _apply_batch(store, df, batch_id, benchmark_name, benchmark)
        finally:
            df.unpersist()
        changed = rebuild_dates(store, initial_stock, initial_index, sorted(set(touched) | set(new_holidays)))
        if changed and on_change is not None:
            on_change(store)

    return _start(stream, batch, checkpoint, once=once)


def screen_on_change(screen_fn, out_path: str):
    """An ``on_change`` hook that rewrites the screen of the stored tables."""

    def hook(store: BarStore) -> None:
        screen_fn(store.read(STOCK), store.read(INDEX)).write.mode("overwrite").parquet(out_path)

    return hook

