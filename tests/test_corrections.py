"""Late holiday calendars, the quarantine, and what a snapshot reads."""

import datetime as dt

from landing_rows import holiday_body, landing, stock_body
from pyspark.sql import functions as F

from trendscan import catalog
from trendscan.functions.numeric import ieee_divide, is_feed_number
from trendscan.plans.factors import recent_rows
from trendscan.plans.ingest import load_dates, retract_closed_days
from trendscan.sources.schemas import BARS_SCHEMA
from trendscan.sources.store import INDEX, STOCK, BarStore
from trendscan.streaming import jobs

FRIDAY, MONDAY = dt.date(2024, 2, 9), dt.date(2024, 2, 12)
BAR = ("005930", "10", "12", "9", "11", "1,000", "11,000")
STORED = (FRIDAY, "000020", 5.0, 5.0, 5.0, 5.0, 1.0, 5.0)


def responses(spark):
    """Made-up responses; the calendar that closes Friday is the last to arrive."""
    return landing(
        spark,
        [
            (1, FRIDAY, "stock", 200, stock_body([BAR]), "2024-02-09T20:00:00"),
            (2, MONDAY, "stock", 200, stock_body([BAR]), "2024-02-12T20:00:00"),
            (3, dt.date(2024, 1, 1), "holiday", 500, "<html>", "2024-02-12T21:00:00"),
            (4, MONDAY, "bond", 200, "{}", "2024-02-12T22:00:00"),
            (5, dt.date(2024, 2, 10), "stock", 200, "{}", "2024-02-12T23:00:00"),
            (6, dt.date(2024, 1, 1), "holiday", 200, holiday_body(["2024-02-09"]), "2024-02-20T20:00:00"),
        ],
    )


def base_store(spark, tmp_path, name, rows):
    base = {}
    for table, own in ((STOCK, rows), (INDEX, [])):
        base[table] = str(tmp_path / f"{name}-{table}")
        spark.createDataFrame(own, BARS_SCHEMA).write.parquet(base[table])
    return BarStore(spark, str(tmp_path / name), base)


def keys(store):
    return sorted((r.dt, r.code) for r in store.read(STOCK).collect())


def test_a_late_calendar_undoes_the_day_it_closes(spark, tmp_path):
    rows = responses(spark)
    early, late = rows.where("fetch_id < 6"), rows.where("fetch_id = 6")
    for name, stored in (("kept", [STORED]), ("none", [])):
        store = base_store(spark, tmp_path, name, stored)
        load_dates(store, early, early.select("dt"))
        assert keys(store) == sorted([*((r[0], r[1]) for r in stored), (FRIDAY, "005930"), (MONDAY, "005930")])
        for _ in range(2):
            assert retract_closed_days(store, early, late) == [FRIDAY]
            assert keys(store) == [*((r[0], r[1]) for r in stored), (MONDAY, "005930")]


def test_a_closed_day_gets_back_what_a_store_was_seeded_with(spark, tmp_path):
    rows = responses(spark)
    store = BarStore(spark, str(tmp_path / "seeded")).seed(spark.createDataFrame([STORED], BARS_SCHEMA), None)
    load_dates(store, rows.where("fetch_id < 6"), rows.select("dt"))
    assert retract_closed_days(BarStore(spark, store.root), rows.where("fetch_id < 6"), rows.where("fetch_id = 6")) == [FRIDAY]
    assert keys(store) == [(FRIDAY, "000020"), (MONDAY, "005930")]


def test_a_stream_ends_equal_whatever_arrives_last(spark, tmp_path):
    rows = responses(spark).orderBy("fetch_id").collect()
    for name, stored in (("kept", [STORED]), ("none", [])):
        for order in (1, -1):
            store, changes = base_store(spark, tmp_path, f"{name}{order}", []), []
            source = tmp_path / f"{name}{order}-landing"
            initial = spark.createDataFrame(stored, BARS_SCHEMA)
            for row in rows[::order]:
                spark.createDataFrame([row], responses(spark).schema).coalesce(1).write.mode("append").parquet(str(source))
                stream = spark.readStream.schema(responses(spark).schema).parquet(str(source))
                jobs.streaming_ingest(stream, store, initial, initial.limit(0), str(tmp_path / f"{name}{order}-state"), on_change=lambda s: changes.append(keys(s))).awaitTermination()
            assert keys(store) == [*((r[0], r[1]) for r in stored), (MONDAY, "005930")] == changes[-1]


def test_every_invalid_response_is_set_aside_once(spark, tmp_path):
    rows = responses(spark)
    store = base_store(spark, tmp_path, "quarantine", [])
    load_dates(store, rows, rows.select("dt").where(F.col("dt") == FRIDAY))
    for _ in range(2):
        found = load_dates(store, rows.unionByName(rows), rows.select("dt")).quarantine.collect()
        assert sorted((r.fetch_id, r.dataset, r.reason, r.body) for r in found) == [(3, "holiday", "status", "<html>"), (4, "bond", "dataset", "{}"), (5, "stock", "no_records", "{}")]


def test_late_holidays_of_the_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    found = catalog.retract_late_holidays(spark, folder)
    whole = catalog._landing_of(spark, folder).unionByName(catalog.late_calendars(spark, folder))
    store = catalog.open_store(spark, folder)
    load_dates(store, whole, catalog._landing_of(spark, folder).select("dt").distinct())
    assert found.exceptAll(store.tables()).count() == store.tables().exceptAll(found).count() == 0


def test_numbers_with_a_line_end_and_null_ratios(spark):
    row = spark.createDataFrame([("5\n", "5", None, 0.0, 1.0)], "a string, b string, n double, z double, o double")
    r = row.select(is_feed_number("a"), is_feed_number("b"), ieee_divide("n", "z"), ieee_divide("o", "n"), ieee_divide("o", "z")).first()
    assert tuple(r) == (False, True, None, None, float("inf"))


def test_symbols_without_a_latest_bar_are_not_read_back(spark):
    last = dt.date(2024, 6, 28)
    dates = [last - dt.timedelta(days=i) for i in range(700)]
    rows = [(d, "live", *[1.0] * 6) for d in dates] + [(d, "dead", *[1.0] * 6) for d in dates[400:]] + [(d, "gaps", *[1.0] * 6) for d in dates[::7]]
    found = recent_rows(spark.createDataFrame(rows, BARS_SCHEMA), last, 200, 364)
    assert {r.code for r in found.select("code").distinct().collect()} == {"live", "gaps"}
    assert found.where("code = 'gaps'").count() == 100
