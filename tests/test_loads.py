"""Calendar, pending dates and upserts into a partitioned store."""

import datetime as dt
import glob
import os

import pytest
from landing_rows import holiday_body, landing, stock_body
from pyspark.sql import functions as F

from trendscan.plans import ingest
from trendscan.plans.calendar import pending_dates, trading_calendar
from trendscan.session import new_folder
from trendscan.sources.schemas import BARS_SCHEMA
from trendscan.sources.store import INDEX, STOCK, BarStore
from trendscan.streaming import jobs

D = dt.date
HOLIDAYS = holiday_body(["2024-01-01", "2024-02-09", "2024-02-12"])


def _bar(d, code, close):
    return (d, code, float(close), float(close), float(close), float(close), 1.0, float(close))


def test_trading_calendar_reasons(spark):
    lan = landing(spark, [(1, D(2024, 1, 2), "holiday", 200, HOLIDAYS, "2024-01-02T06:00:00")])
    got = {r["dt"]: (r["is_trading"], r["reason"]) for r in trading_calendar(spark, lan, D(2024, 2, 8), D(2024, 2, 12)).collect()}
    assert got == {
        D(2024, 2, 8): (True, None), D(2024, 2, 9): (False, "holiday"), D(2024, 2, 10): (False, "weekend"),
        D(2024, 2, 11): (False, "weekend"), D(2024, 2, 12): (False, "holiday"),
    }
    assert trading_calendar(spark, lan, D(2024, 2, 8), D(2024, 2, 7)).count() == 0


def test_pending_dates_from_the_earlier_mark(spark):
    lan = landing(spark, [(1, D(2024, 1, 2), "holiday", 200, HOLIDAYS, "2024-01-02T06:00:00")])
    stock = spark.createDataFrame([_bar(D(2024, 2, 13), "A", 1)], BARS_SCHEMA)
    index = spark.createDataFrame([_bar(D(2024, 2, 8), "kospi", 1), _bar(D(2024, 2, 14), "kosdaq", 1)], BARS_SCHEMA)
    got = [r["dt"] for r in pending_dates(spark, stock, index, lan, end=D(2024, 2, 14)).orderBy("dt").collect()]
    assert got == [D(2024, 2, 8), D(2024, 2, 13), D(2024, 2, 14)]
    assert pending_dates(spark, stock, index, lan, end=D(2024, 2, 1)).count() == 0


def _date_files(store, table, day):
    """The data files of a date, of all its versions."""
    return sorted(glob.glob(os.path.join(store.path(table), "*", f"dt={day}", "*.parquet")))


def _files(path):
    return sorted((os.path.join(r, f), os.path.getmtime(os.path.join(r, f))) for r, _, fs in os.walk(path) for f in fs)


def test_upsert_replaces_adds_and_keeps(spark):
    store = BarStore(spark, new_folder(spark, "store-test"))
    stored = [_bar(D(2024, 1, 2), "000010", 1), _bar(D(2024, 1, 3), "000010", 2), _bar(D(2024, 1, 3), "000020", 3)]
    store.seed(spark.createDataFrame(stored, BARS_SCHEMA), None)
    untouched = _date_files(store, STOCK, "2024-01-02")
    rows = [
        (1, D(2024, 1, 3), "stock", 200, stock_body([("000010", "20", "20", "20", "20", "1", "20")]), "2024-01-03T18:00:00"),
        (2, D(2024, 1, 3), "stock", 200, stock_body([("000010", "21", "21", "21", "21", "1", "21")]), "2024-01-03T19:00:00"),
        (3, D(2024, 1, 4), "stock", 200, stock_body([("000010", "4", "4", "4", "4", "1", "4")]), "2024-01-04T18:00:00"),
        (4, D(2024, 1, 6), "stock", 200, stock_body([("000010", "9", "9", "9", "9", "1", "9")]), "2024-01-06T18:00:00"),
    ]
    lan = landing(spark, rows)
    first = sorted((r["dt"], r["code"], r["close"]) for r in ingest.upsert_bars(store, lan).collect())
    want = [(D(2024, 1, 2), "000010", 1.0), (D(2024, 1, 3), "000010", 21.0), (D(2024, 1, 3), "000020", 3.0), (D(2024, 1, 4), "000010", 4.0)]
    assert first == want
    assert _date_files(store, STOCK, "2024-01-02") == untouched
    again = sorted((r["dt"], r["code"], r["close"]) for r in ingest.upsert_bars(store, lan).collect())
    assert again == want


def test_catch_up_creates_missing_tables_and_reruns_cleanly(spark):
    store = BarStore(spark, new_folder(spark, "store-empty"))
    index_body = '{"output": [{"IDX_NM": "코스피", "OPNPRC_IDX": "1", "HGPRC_IDX": "1", "LWPRC_IDX": "1", "CLSPRC_IDX": "2,500.5", "ACC_TRDVOL": "1", "ACC_TRDVAL": "1"}]}'
    rows = [
        (1, D(2024, 1, 2), "holiday", 200, HOLIDAYS, "2024-01-02T06:00:00"),
        (2, D(2024, 2, 8), "stock", 200, stock_body([("000010", "1", "1", "1", "5", "1", "1")]), "2024-02-08T18:00:00"),
        (3, D(2024, 2, 8), "index", 200, index_body, "2024-02-08T18:00:00"),
        (4, D(2024, 2, 9), "stock", 200, stock_body([("000010", "1", "1", "1", "6", "1", "1")]), "2024-02-09T18:00:00"),
    ]
    lan = landing(spark, rows)
    result = ingest.catch_up(store, lan, end=D(2024, 2, 14), start=D(2024, 2, 8))
    assert result.loaded_dates == [D(2024, 2, 8), D(2024, 2, 13), D(2024, 2, 14)]
    tables = sorted(tuple(r) for r in result.tables().select("table", "dt", "code", "close").collect())
    assert tables == [("index_bars", D(2024, 2, 8), "kospi", 2500.5), ("stock_bars", D(2024, 2, 8), "000010", 5.0)]
    missing = sorted(tuple(r) for r in result.missing.collect())
    assert (D(2024, 2, 13), "stock") in missing and (D(2024, 2, 14), "index") in missing
    rerun = ingest.catch_up(store, lan, end=D(2024, 2, 14))
    assert sorted(tuple(r) for r in rerun.tables().select("table", "dt", "code", "close").collect()) == tables
    assert store.read(INDEX).where(F.col("code") == "kospi").count() == 1


def test_a_load_that_stops_before_publishing_changes_nothing(spark, monkeypatch):
    store = BarStore(spark, new_folder(spark, "store-stopped"))
    old = [_bar(D(2024, 1, 2), "000010", 1), _bar(D(2024, 1, 3), "000010", 2), _bar(D(2024, 1, 3), "000020", 3)]
    store.write_dates(STOCK, spark.createDataFrame(old, BARS_SCHEMA))
    rows = [
        (1, D(2024, 1, 3), "stock", 200, stock_body([("000010", "20", "20", "20", "20", "1", "20")]), "2024-01-03T18:00:00"),
        (2, D(2024, 1, 4), "stock", 200, stock_body([("000010", "4", "4", "4", "4", "1", "4")]), "2024-01-04T18:00:00"),
    ]
    lan = landing(spark, rows)

    def stop(self, table, folders):
        raise RuntimeError("stopped")

    def stored():
        return sorted((r["dt"], r["code"], r["close"]) for r in store.read(STOCK).collect())

    before = stored()
    reader = store.read(STOCK)
    with monkeypatch.context() as patched:
        patched.setattr(BarStore, "_publish", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            ingest.load_dates(store, lan, lan.select("dt"))
        with pytest.raises(RuntimeError, match="stopped"):
            ingest.upsert_bars(store, lan)
    assert stored() == before and len(before) == 3
    assert store.replaced_folders(STOCK) == []
    ingest.load_dates(store, lan, lan.select("dt"))
    want = [(D(2024, 1, 2), "000010", 1.0), (D(2024, 1, 3), "000010", 20.0), (D(2024, 1, 3), "000020", 3.0), (D(2024, 1, 4), "000010", 4.0)]
    assert stored() == want
    # a job that read the table before the load still sees it as it was
    assert sorted((r["dt"], r["code"], r["close"]) for r in reader.collect()) == before
    assert [os.path.basename(f) for f in store.replaced_folders(STOCK)] == ["dt=2024-01-03"]


def test_a_write_replaces_the_dates_it_names(spark):
    store = BarStore(spark, new_folder(spark, "store-whole"))
    first, second = D(2024, 1, 2), D(2024, 1, 3)
    frame = lambda *rows: spark.createDataFrame(list(rows), BARS_SCHEMA)
    store.write_dates(STOCK, frame(_bar(first, "A", 1), _bar(second, "A", 1)))
    store.write_dates(STOCK, frame(_bar(first, "A", 2), _bar(second, "A", 2)))
    assert sorted(r["close"] for r in store.read(STOCK).collect()) == [2.0, 2.0]
    store.write_dates(STOCK, frame(_bar(second, "A", 3)), [first, second])  # the first date has no rows any more
    assert [(r["dt"], r["close"]) for r in store.read(STOCK).collect()] == [(second, 3.0)]
    store.write_dates(STOCK, frame(), [second])
    assert store.exists(STOCK) and store.read(STOCK).count() == 0


def test_store_reads_written_dates_over_a_read_only_base(spark, tmp_path):
    base_path = str(tmp_path / "base_stock.parquet")
    base_rows = [_bar(D(2024, 1, 2), "000010", 1), _bar(D(2024, 1, 3), "000010", 2), _bar(D(2024, 1, 3), "000020", 3)]
    spark.createDataFrame(base_rows, BARS_SCHEMA).write.parquet(base_path)
    before = _files(base_path)
    store = BarStore(spark, new_folder(spark, "store-base"), base={STOCK: base_path})
    store.write_dates(STOCK, spark.createDataFrame([_bar(D(2024, 1, 3), "000010", 20)], BARS_SCHEMA))
    got = sorted((r["dt"], r["code"], r["close"]) for r in store.read(STOCK).collect())
    # the written date replaces the base rows of that date entirely
    assert got == [(D(2024, 1, 2), "000010", 1.0), (D(2024, 1, 3), "000010", 20.0)]
    assert _files(base_path) == before
    assert store.exists(STOCK) and not store.exists(INDEX)


def test_catch_up_in_two_steps_equals_one(spark, data_dir):
    from oracle_compare import compare

    from trendscan import catalog

    folder = os.path.join(data_dir, "sf0.001")
    landing = catalog._landing_of(spark, folder)
    end = D(2025, 12, 31)
    once = catalog.open_store(spark, folder)
    ingest.catch_up(once, landing, end=end)
    twice = catalog.open_store(spark, folder)
    ingest.catch_up(twice, landing, end=D(2025, 6, 30))
    ingest.catch_up(twice, landing, end=end)
    assert compare(twice.tables().toPandas(), once.tables().toPandas()) == []
    assert once.read(STOCK).agg(F.max("dt")).first()[0] > D(2025, 6, 30)


def test_a_large_date_is_written_by_several_tasks(spark):
    store = BarStore(spark, new_folder(spark, "store-hot"))
    rows = spark.range(200_000).select(
        F.lit(D(2024, 1, 2)).alias("dt"),
        F.format_string("%06d", F.col("id")).alias("code"),
        *[F.col("id").cast("double").alias(c) for c in ["open", "high", "low", "close", "volume", "volume_valued"]],
    )
    small = rows.limit(10).withColumn("dt", F.lit(D(2024, 1, 3)))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    try:
        store.write_dates(STOCK, rows.unionByName(small).repartition(16))
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    hot, cold = _date_files(store, STOCK, "2024-01-02"), _date_files(store, STOCK, "2024-01-03")
    assert len(hot) > 1 and len(cold) == 1
    assert store.read(STOCK).count() == 200_010


def _undated_and_dated(spark):
    """Made-up responses; the first two name no date."""
    body = stock_body([("000030", "9", "9", "9", "9", "1", "9")])
    return landing(
        spark,
        [
            (1, None, "stock", 200, body, "2024-01-03T17:00:00"),
            (2, None, "index", 500, "<html>", "2024-01-03T17:00:00"),
            (3, D(2024, 1, 3), "stock", 200, stock_body([("000010", "20", "20", "20", "20", "1", "20")]), "2024-01-03T18:00:00"),
        ],
    )


@pytest.mark.parametrize("alone", [True, False])
def test_a_response_without_a_date_changes_no_table(spark, tmp_path, alone):
    rows = _undated_and_dated(spark)
    rows = rows.where("dt IS NULL") if alone else rows
    old = [_bar(D(2024, 1, 2), "000010", 1), _bar(D(2024, 1, 3), "000020", 3)]
    want = [(r[0], r[1], r[5]) for r in old]
    want = want if alone else sorted([*want, (D(2024, 1, 3), "000010", 20.0)])

    def stored(store):
        return sorted((r["dt"], r["code"], r["close"]) for r in store.read(STOCK).collect())

    upserted, loaded, streamed, latest = (BarStore(spark, str(tmp_path / n)).seed(spark.createDataFrame(old, BARS_SCHEMA), None) for n in "abcd")
    ingest.upsert_bars(upserted, rows)
    result = ingest.load_dates(loaded, rows, rows.select("dt"))
    assert sorted((r.fetch_id, r.reason) for r in result.quarantine.collect()) == [(1, "no_date"), (2, "status")]

    rows.write.parquet(str(tmp_path / "landing"))
    stream = lambda: spark.readStream.schema(rows.schema).parquet(str(tmp_path / "landing"))
    initial = spark.createDataFrame(old, BARS_SCHEMA)
    jobs.streaming_ingest(stream(), streamed, initial, initial.limit(0), str(tmp_path / "c-state")).awaitTermination()
    assert stored(upserted) == stored(loaded) == stored(streamed) == want

    jobs.streaming_latest_bars(spark.readStream.schema(rows.schema).parquet(str(tmp_path / "landing")), latest, str(tmp_path / "d-state")).awaitTermination()
    assert jobs.landed_bars(latest).count() == (0 if alone else 1)
    jobs.streaming_fetch_health(stream(), latest, str(tmp_path / "e-state")).awaitTermination()
    assert jobs.fetch_health_table(latest).count() == (0 if alone else 1)


def test_a_purge_deletes_only_what_was_replaced(spark, tmp_path):
    store = BarStore(spark, str(tmp_path / "store"))
    given, first, second = D(2024, 1, 2), D(2024, 1, 3), D(2024, 1, 4)
    frame = lambda *rows: spark.createDataFrame(list(rows), BARS_SCHEMA)
    store.seed(frame(_bar(given, "A", 1), _bar(first, "A", 1)), None)
    store.write_dates(STOCK, frame(_bar(first, "A", 2), _bar(second, "A", 2)))
    store.write_dates(STOCK, frame(_bar(first, "A", 3)))
    before = sorted(tuple(r) for r in store.read(STOCK).collect())
    replaced = store.replaced_folders(STOCK)
    assert len(replaced) == 1 and BarStore(spark, store.root).purge(STOCK) == []  # written by another run
    assert store.purge(STOCK) == replaced and store.purge(STOCK) == []
    assert not os.path.exists(replaced[0])
    assert sorted(tuple(r) for r in store.read(STOCK).collect()) == before
    assert [r["close"] for r in store.read(STOCK, given=True).orderBy("dt").collect()] == [1.0, 1.0]
