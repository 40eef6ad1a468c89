"""Streaming jobs end where the batch jobs are, whatever the batches, their
order or a restart in between."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from oracle_compare import compare

from trendscan import catalog
from trendscan.plans import ingest
from trendscan.session import new_folder


def _split_landing(data_dir, folder, parts, reverse=False):
    """Copies the stored tables and splits landing into ``parts`` files in
    arrival order (or reversed). Returns the file paths, not yet in place."""
    src = os.path.join(data_dir, "sf0.001")
    os.makedirs(os.path.join(folder, "landing.parquet"))
    for t in ("stock_bars", "index_bars"):
        shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(folder, f"{t}.parquet"))
    table = pq.read_table(os.path.join(src, "landing.parquet"))
    step = -(-table.num_rows // parts)
    chunks = [table.slice(i * step, step) for i in range(parts)]
    if reverse:
        chunks.reverse()
    staged = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"chunk-{i:03d}.parquet")
        pq.write_table(chunk, path)
        staged.append(path)
    return staged


def _arrive(staged, folder, upto):
    for path in staged[:upto]:
        target = os.path.join(folder, "landing.parquet", os.path.basename(path))
        if not os.path.exists(target):
            shutil.copy(path, target)


@pytest.fixture()
def tables(tmp_path, data_dir):
    return str(tmp_path)


@pytest.mark.parametrize("reverse", [False, True])
def test_latest_bars_and_health_across_batches_and_restart(spark, data_dir, tables, reverse):
    staged = _split_landing(data_dir, tables, 5, reverse)
    bars_root, health_root = new_folder(spark, "stream-bars"), new_folder(spark, "stream-health")
    _arrive(staged, tables, 2)
    catalog.streaming_latest_bars(spark, tables, files_per_batch=1, root=bars_root)
    catalog.streaming_fetch_health(spark, tables, files_per_batch=1, root=health_root)
    _arrive(staged, tables, 5)
    bars = catalog.streaming_latest_bars(spark, tables, files_per_batch=2, root=bars_root).toPandas()
    health = catalog.streaming_fetch_health(spark, tables, files_per_batch=2, root=health_root).toPandas()
    assert compare(bars, catalog.latest_landed_bars(spark, tables).toPandas()) == []
    assert compare(health, catalog.fetch_health(spark, tables).toPandas()) == []


def test_ingest_stream_equals_one_batch_load(spark, data_dir, tables):
    staged = _split_landing(data_dir, tables, 3)
    root = new_folder(spark, "stream-ingest")
    _arrive(staged, tables, 1)
    catalog.streaming_ingest(spark, tables, files_per_batch=1, root=root)
    _arrive(staged, tables, 3)
    streamed = catalog.streaming_ingest(spark, tables, files_per_batch=1, root=root).toPandas()
    batch = catalog.ingest_dates(spark, tables).toPandas()
    assert compare(streamed, batch) == []
    # a rerun with nothing new changes nothing
    again = catalog.streaming_ingest(spark, tables, files_per_batch=1, root=root).toPandas()
    assert compare(again, batch) == []


def test_screen_refreshes_with_the_stream(spark, data_dir, tables):
    staged = _split_landing(data_dir, tables, 2)
    _arrive(staged, tables, 2)
    screened = catalog.streaming_refresh_and_screen(spark, tables, files_per_batch=1).toPandas()
    store = catalog.open_store(spark, tables)
    ingest.load_dates(store, catalog._landing_of(spark, tables), catalog._landing_of(spark, tables).select("dt").distinct())
    from trendscan.plans import screens

    want = screens.trend_screen(store.read("stock_bars"), store.read("index_bars")).toPandas()
    assert compare(screened, want) == []
