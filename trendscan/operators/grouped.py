"""User functions over each symbol's history.

A symbol holds at most one bar per trading day, so one group is bounded by
the calendar (about 250 rows a year) however many symbols or bytes the panel
grows to; groups are spread over tasks by a hash of the symbol and handed to
pandas as Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame


def map_symbol_groups(
    bars: DataFrame,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    symbol: str = "code",
    order: str = "dt",
    columns: list[str] | None = None,
) -> DataFrame:
    """Runs ``fn`` on each symbol's rows sorted by ``order`` and unions the
    frames it returns (which must match ``schema``). ``columns`` prunes the
    input to what ``fn`` reads."""
    if columns:
        bars = bars.select(*dict.fromkeys([symbol, order, *columns]))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        return fn(group.sort_values(order, kind="stable").reset_index(drop=True))

    return bars.groupBy(symbol).applyInPandas(run, schema)


def ewm_close(span: int, name: str | None = None) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """An example indicator: the exponential moving average of close with
    the given span, one value per bar."""
    out = name or f"ema{span}"

    def fn(g: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"dt": g["dt"], "code": g["code"], out: g["close"].ewm(span=span, adjust=False).mean()})

    return fn
