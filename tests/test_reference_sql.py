"""Every job with reference SQL returns what the SQL returns on DuckDB."""

import os

import pytest
from oracle_compare import compare, duck

from trendscan import catalog
from trendscan.plans.sql import oracle_queries

# Jobs that write the stored tables run on the smallest tables only.
LOADS = {
    "upsert_bars",
    "ingest_dates",
    "catch_up",
    "initial_load",
    "refresh_and_screen",
    "factor_history_increment",
    "factor_history_store",
    "load_report",
    "purge_replaced",
    "suspect_bars",
    "streaming_ingest",
    "streaming_refresh_and_screen",
}
READS = sorted(set(oracle_queries()) - LOADS)


def _check(spark, tables_dir, name):
    job = getattr(catalog, name)
    got = job(spark, tables_dir).toPandas()
    want = duck(tables_dir, oracle_queries()[name])
    assert compare(got, want) == []


@pytest.mark.parametrize("name", READS)
def test_read_jobs_sf001(spark, data_dir, name):
    _check(spark, os.path.join(data_dir, "sf0.01"), name)


@pytest.mark.parametrize("name", READS)
def test_read_jobs_odd_tables(spark, data_dir, name):
    """Tables with nulls, repeated rows and repeated keys."""
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    _check(spark, odd, name)


@pytest.mark.parametrize("name", sorted(LOADS))
def test_load_jobs_sf0001(spark, data_dir, name):
    _check(spark, os.path.join(data_dir, "sf0.001"), name)
