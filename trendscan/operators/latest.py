"""Latest-date helpers and keep-the-latest-version deduplication."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_date(df: DataFrame, col: str = "dt") -> _dt.date | None:
    """The table-wide latest date: one scalar aggregate over a single column.
    Used as a literal afterwards, so later filters prune Parquet row groups
    and ``dt`` partitions."""
    return df.agg(F.max(col)).first()[0]


def latest_rows(df: DataFrame, col: str = "dt") -> DataFrame:
    """Rows on the table-wide latest date (one date for all symbols, not each
    symbol's own last row)."""
    d = latest_date(df, col)
    if d is None:
        return df.limit(0)
    return df.where(F.col(col) == F.lit(d))


def keep_latest(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is greatest.

    Exact copies give equal candidates, so duplicates need no separate pass.
    ``max_by`` aggregates partially before the shuffle, so a key polled many
    times (a hot date) is collapsed map-side.
    """
    payload = [c for c in df.columns if c not in keys]
    winner = F.max_by(F.struct(*payload), F.struct(*order))
    return df.groupBy(*keys).agg(winner.alias("_w")).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in payload])


def overlay(base: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Incoming rows replace base rows with the same key; other base rows
    stay and new keys are added. One shuffle on the key; nothing deleted."""
    cols = base.columns
    both = base.select(*cols, F.lit(0).alias("_prio")).unionByName(incoming.select(*cols, F.lit(1).alias("_prio")))
    return keep_latest(both, keys, ["_prio"]).select(*cols)
