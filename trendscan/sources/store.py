"""The bar store: the stock panel and the benchmark series as ordinary Parquet
tables under one root folder, partitioned by load and date.

A load appends the whole rows of the dates it changes under its own ``load``
and then records them as finished, in one small file. Readers join a table with
the latest finished load of each date, so a load that stops halfway changes
nothing and can be repeated. Each table has one writer at a time. Codes stay
inside the files, never in folder names, so leading zeros survive.

A store may start from read-only base tables (any Parquet layout): a date
written to the store replaces that date's base rows, and every other date
is read from the base. Loads into a fresh store therefore write only the
dates they touch and never copy or modify the base.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from trendscan.sources.schemas import BAR_COLUMNS, BARS_SCHEMA

STOCK = "stock_bars"
INDEX = "index_bars"
#: One row for each date of a finished load, in the order of ``number``.
#: ``given`` rows are a table's own history, not loaded from responses.
FINISHED = "dt date, number bigint, load string, given boolean"


class BarStore:
    def __init__(self, spark: SparkSession, root: str, base: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = dict(base or {})
        self._own_loads: set[str] = set()

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def read_folder(self, path: str, schema: T.StructType | str) -> DataFrame | None:
        """A plain Parquet folder, or None if there is none."""
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _finished(self, table: str) -> DataFrame | None:
        return self.read_folder(os.path.join(self.root, "finished", table), FINISHED)

    def exists(self, table: str) -> bool:
        if self._finished(table) is not None:
            return True
        return table in self.base and self.read_folder(self.base[table], BARS_SCHEMA) is not None

    def read(self, table: str, schema=BARS_SCHEMA, columns: list[str] | None = None, given: bool = False) -> DataFrame:
        """The stored table (written dates, then base rows of every other
        date), or an empty frame with its schema when neither exists yet (a
        first load creates it). Later writes don't change a frame once read.
        With ``given``, the table as it was before any load from responses."""
        if isinstance(schema, str):
            schema = T.StructType.fromDDL(schema)
        columns = columns or [f.name for f in schema.fields]
        finished = self._finished(table)
        if finished is not None and given:
            finished = finished.where("given")
        parts = []
        if table in self.base and (base := self.read_folder(self.base[table], schema)) is not None:
            parts.append(base)
        if finished is not None:
            latest = F.broadcast(finished.groupBy("dt").agg(F.max_by("load", "number").alias("load")))  # bounded by the calendar
            parts = [part.join(latest, "dt", "left_anti") for part in parts]
            written = self.read_folder(self.path(table), T.StructType([*schema.fields, T.StructField("load", T.StringType())]))
            if written is not None:
                parts.append(written.join(latest, ["dt", "load"], "left_semi"))
        rows = [part.select(*columns) for part in parts] or [self.spark.createDataFrame([], schema).select(*columns)]
        return rows[0] if len(rows) == 1 else rows[0].unionByName(rows[1])

    def write_dates(self, table: str, rows: DataFrame, dates: Iterable[_dt.date] | None = None, given: bool = False) -> None:
        """Replaces the rows of exactly ``dates``, by default those in ``rows``;
        a date without rows is emptied, and all other dates stay. Rows without
        a date are never written. Rows are rebalanced by date, so a small date
        is one file and adaptive execution splits a large or hot date over
        several tasks and files."""
        if dates is None:
            dates = [r[0] for r in rows.where("dt IS NOT NULL").select("dt").distinct().collect()]  # bounded by the calendar
        dates = sorted(set(dates))
        if not dates:
            return
        load = f"v{uuid.uuid4().hex}"
        self._own_loads.add(load)
        dated = rows.where(F.col("dt").isin(*(F.lit(d) for d in dates))).withColumn("load", F.lit(load))
        dated.hint("rebalance", "dt").write.mode("append").partitionBy("load", "dt").parquet(self.path(table))
        one = self.spark.range(1)
        self._publish(table, one.select(F.explode(F.array(*(F.lit(d) for d in dates))).alias("dt"), F.lit(load).alias("load"), F.lit(given).alias("given")))

    def _publish(self, table: str, written: DataFrame) -> None:
        """Makes written dates current. One file appears at once or not at all."""
        finished = self._finished(table)
        last = finished.agg(F.max("number")).first()[0] if finished is not None else None
        entries = written.withColumn("number", F.lit((last or 0) + 1).cast("bigint"))
        entries.coalesce(1).write.mode("append").parquet(os.path.join(self.root, "finished", table))

    def _replaced(self, table: str) -> list[tuple[str, str]]:
        """(load, folder) of every date that a later load replaced. What was
        given stays: it is needed to undo a load."""
        finished = self._finished(table)
        if finished is None:
            return []
        newest = F.max("number").alias("newest")
        keep = finished.groupBy("dt", F.lit(False).alias("original")).agg(newest).unionByName(finished.where("given").groupBy("dt", F.lit(True).alias("original")).agg(newest))
        old = finished.join(F.broadcast(keep.select("dt", F.col("newest").alias("number"))), ["dt", "number"], "left_anti")
        return sorted((r.load, os.path.join(self.path(table), f"load={r.load}", f"dt={r.dt}")) for r in old.collect())  # dates x loads

    def replaced_folders(self, table: str) -> list[str]:
        """Folders of dates that later writes replaced. Nothing reads them any
        more, apart from jobs that started before, so they can be deleted."""
        return [folder for _, folder in self._replaced(table)]

    def purge(self, table: str) -> list[str]:
        """Deletes the replaced folders that this object wrote, and returns
        them. Those of earlier runs are left to whoever keeps the storage (see
        :meth:`replaced_folders`). Current data is never touched, so a purge
        that stops halfway can be repeated."""
        gone = []
        for load, folder in self._replaced(table):
            if load in self._own_loads and self._delete(folder):
                gone.append(folder)
        return gone

    def _delete(self, folder: str) -> bool:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def seed(self, stock_bars: DataFrame | None, index_bars: DataFrame | None) -> "BarStore":
        """Fills the tables with given history, which later loads build on."""
        for table, rows in ((STOCK, stock_bars), (INDEX, index_bars)):
            if rows is not None:
                self.write_dates(table, rows.select(*BAR_COLUMNS), given=True)
        return self

    def tables(self) -> DataFrame:
        """Both tables as one frame with a ``table`` column."""
        stock = self.read(STOCK).select(F.lit(STOCK).alias("table"), *BAR_COLUMNS)
        index = self.read(INDEX).select(F.lit(INDEX).alias("table"), *BAR_COLUMNS)
        return stock.unionByName(index)
