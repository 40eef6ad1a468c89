"""Patterns in price histories: bases before a breakout, and symbols that move together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendscan.operators.grouped import map_symbol_groups
from trendscan.operators.ranking import first_per_group
from trendscan.operators.windows import one_row_return, with_day
from trendscan.plans.factors import latest_dates, recent_rows
from trendscan.session import materialize

#: A turn counts once the close has moved by this percentage from it.
SWING = 5
VOLUME_ROWS = 50
BASES = "code string, start_dt date, pullbacks long, first_depth double, last_depth double, pivot double, breakout_dt date, volume_ratio double"


def swings(close: np.ndarray, swing: int = SWING) -> list[int]:
    """The rows of alternating highs and lows, a high first; ties to the earliest."""
    turns: list[int] = []
    best = 0
    for i, price in enumerate(close):
        high = len(turns) % 2 == 0
        if price > close[best] if high else price < close[best]:
            best = i
        elif 100 * price <= (100 - swing) * close[best] if high else 100 * price >= (100 + swing) * close[best]:
            turns.append(best)
            best = i
    return turns


def _bases(bars: pd.DataFrame) -> pd.DataFrame:
    bars = bars[bars["volume"] > 0]
    close, volume, dates = bars["close"].to_numpy(), bars["volume"].to_numpy(), bars["dt"].to_numpy()
    turns = swings(close) if len(close) else []
    bases: list[list[int]] = []  # each as the places of its highs in turns
    for at in range(0, len(turns) - 1, 2):
        high, low = close[turns[at]], close[turns[at + 1]]
        if bases:
            last = bases[-1][-1]
            shallower = low * close[turns[last]] > close[turns[last + 1]] * high
            if shallower and high <= close[turns[bases[-1][0]]]:
                bases[-1].append(at)
                continue
        bases.append([at])
    rows = []
    for base in bases:
        if len(base) < 2:
            continue
        depth = lambda at: 1 - close[turns[at + 1]] / close[turns[at]]
        pivot, after = close[turns[base[-1]]], turns[base[-1] + 1] + 1
        end = turns[base[-1] + 2] + 1 if base[-1] + 2 < len(turns) else len(close)
        out = np.flatnonzero(close[after:end] > pivot)
        row = after + out[0] if len(out) else None
        ratio = volume[row] / volume[row - VOLUME_ROWS : row].mean() if row is not None and row >= VOLUME_ROWS else None
        rows.append((bars["code"].iloc[0], dates[turns[base[0]]], len(base), depth(base[0]), depth(base[-1]), pivot, None if row is None else dates[row], ratio))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in BASES.split(", ")])


def price_bases(stock_bars: DataFrame) -> DataFrame:
    """Each symbol's price bases: two or more pullbacks from a high, each
    shallower than the one before and none from above the first high. A base
    ends with a breakout, the first close above its last high (the pivot) before
    the price turns again, if there is one; ``volume_ratio`` is that day's volume
    over the mean of the 50 rows before. Days without trading don't count.

    A symbol's history is one group, which the calendar bounds."""
    return map_symbol_groups(stock_bars, _bases, BASES, columns=["close", "volume"])


WINDOW_DATES, COMMON_DATES, PEERS = 250, 200, 10
#: About as many symbols are in a block; a task correlates a few blocks.
BLOCK = 4096
#: So many symbols of a block are correlated with another block at a time.
ROWS_AT_ONCE = 128


def _correlations(one: np.ndarray, other: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlations of all pairs of rows over the columns that both have,
    and how many these are; minus infinity for too few, or if either row is
    constant there. Rows that have all columns take a single product."""
    has, had = np.isfinite(one), np.isfinite(other)
    with np.errstate(all="ignore"):
        if has.all() and had.all():
            moved = [rows - rows.mean(axis=1, keepdims=True) for rows in (one, other)]
            vx, vy = ((m * m).sum(axis=1, keepdims=True) for m in moved)
            x, y = (np.where(v <= 1e-12 * (rows * rows).sum(axis=1, keepdims=True), np.nan, m / np.sqrt(v)) for m, v, rows in zip(moved, (vx, vy), (one, other)))
            corr, n = x @ y.T, np.broadcast_to(one.shape[1], (len(one), len(other)))
            bad = np.isnan(corr) if one.shape[1] >= least else True
        else:
            x, y = np.where(has, one, 0), np.where(had, other, 0)
            has, had = has.astype(float), had.astype(float)
            n = has @ had.T
            sx, sy, xx, yy = x @ had.T, has @ y.T, (x * x) @ had.T, has @ (y * y).T
            vx, vy = xx - sx * sx / n, yy - sy * sy / n
            corr = (x @ y.T - sx * sy / n) / np.sqrt(vx * vy)
            bad = (n < least) | (vx <= 1e-12 * xx) | (vy <= 1e-12 * yy) | np.isnan(corr)
    np.clip(corr, -1, 1, out=corr)
    corr[bad] = -np.inf
    return corr, n


def _closest(corr: np.ndarray, others: np.ndarray, peers: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``peers`` greatest finite values of each row, equal
    ones by their column's name."""
    edge = np.partition(corr, -peers, axis=1)[:, -peers] if corr.shape[1] > peers else np.full(len(corr), -np.inf)
    row, at = np.nonzero((corr >= edge[:, None] - 1e-12) & (corr > -np.inf))
    order = np.lexsort((others[at], -corr[row, at].round(12), row))
    row, at = row[order], at[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < peers
    return row[first], at[first]


def _blocks(batches: Iterator[pa.RecordBatch], dates: int) -> Iterator[pa.RecordBatch]:
    """Packs return series: those with a return on every date, and the others."""
    for batch in batches:
        codes, bars = batch.column("code"), batch.column("bars")
        at, ret = bars.flatten().flatten()
        values = np.full((len(codes), dates), np.nan)
        values[pc.list_parent_indices(bars).to_numpy(), at.to_numpy()] = ret.to_numpy(zero_copy_only=False)
        whole = np.isfinite(values).all(axis=1)
        for rows in (np.flatnonzero(whole), np.flatnonzero(~whole)):
            if len(rows):
                yield pa.RecordBatch.from_pydict({"codes": [codes.take(pa.array(rows)).to_pylist()], "series": [values[rows].tobytes()]})


def co_moving_symbols(stock_bars: DataFrame, peers: int = PEERS, window: int = WINDOW_DATES, common: int = COMMON_DATES) -> DataFrame:
    """``(code, peer, rank, corr, dates)``: for each symbol with a bar on the
    latest date, the ``peers`` others whose daily returns correlate most with its
    own over the last ``window`` stored dates. A pair needs ``common`` dates with
    finite returns of both, and no constant returns. Equal correlations rank by
    peer.

    Symbols are packed into blocks of return series, and pairs of blocks are
    spread over the cluster; a pair of blocks gives each symbol ``peers`` rows."""
    dates = latest_dates(stock_bars, window)
    if not dates:
        return stock_bars.sparkSession.createDataFrame([], "code string, peer string, rank int, corr double, dates long")
    recent = with_day(recent_rows(stock_bars, dates[-1], 2, 1, and_later=True, values=("close",)))
    returns = recent.select("dt", "code", one_row_return("close").alias("ret")).where(F.col("dt") >= F.lit(dates[-1]))
    place = F.array_position(F.array(*(F.lit(d) for d in dates)), F.col("dt")).cast("int") - 1
    series = returns.select("code", F.struct(place.alias("at"), "ret").alias("bar")).groupBy("code").agg(F.collect_list("bar").alias("bars"))
    series = series.where(F.exists("bars", lambda b: b["at"] == 0))  # a bar on the latest date
    symbols = stock_bars.where(F.col("dt") == F.lit(dates[0])).count()
    series = series.repartition(-(-symbols // BLOCK), "code")
    blocks = materialize(series.mapInArrow(lambda batches: _blocks(batches, len(dates)), "codes array<string>, series binary"))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for pair in frame.itertuples(index=False):
                one, other = (np.frombuffer(s).reshape(-1, len(dates)) for s in (pair.series, pair.other_series))
                codes, others = np.array(pair.codes, str), np.array(pair.other_codes, str)
                for start in range(0, len(codes), ROWS_AT_ONCE):
                    own = codes[start : start + ROWS_AT_ONCE]
                    corr, n = _correlations(one[start : start + ROWS_AT_ONCE], other, common)
                    if codes[0] == others[0]:  # a block with itself
                        corr[np.arange(len(own)), start + np.arange(len(own))] = -np.inf
                    row, at = _closest(corr, others, peers)
                    yield pd.DataFrame({"code": own[row], "peer": others[at], "corr": corr[row, at], "dates": n[row, at].astype(np.int64)})

    # blocks meet here, not symbols; the hint keeps them from being broadcast whole
    pairs = blocks.crossJoin(blocks.select(F.col("codes").alias("other_codes"), F.col("series").alias("other_series")).hint("shuffle_replicate_nl"))
    found = pairs.mapInPandas(compare, "code string, peer string, corr double, dates long")
    ranked = first_per_group(found, peers, ["code"], [F.round("corr", 12).desc(), F.asc("peer")])
    return ranked.select("code", "peer", F.col("rank").cast("int").alias("rank"), "corr", "dates")
