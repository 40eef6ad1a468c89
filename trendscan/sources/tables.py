"""Readers for the stored tables and the landing table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendscan.sources.schemas import BAR_COLUMNS, BARS_SCHEMA, BENCHMARK_CODE, LANDING_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    """Reads a bar table (stock panel or benchmark series) with the declared
    schema; works for a single Parquet file or a ``dt``-partitioned folder."""
    return spark.read.schema(BARS_SCHEMA).parquet(path).select(*BAR_COLUMNS)


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Reads landed exchange responses with the declared schema."""
    return spark.read.schema(LANDING_SCHEMA).parquet(path)


def benchmark_series(index_bars: DataFrame, code: str = BENCHMARK_CODE) -> DataFrame:
    """The rows of one benchmark code, compared exactly."""
    return index_bars.where(F.col("code") == F.lit(code))


def load_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(stock_bars, index_bars)`` from a folder holding both Parquet tables."""
    return (
        read_bars(spark, table_path(tables_dir, "stock_bars")),
        read_bars(spark, table_path(tables_dir, "index_bars")),
    )
