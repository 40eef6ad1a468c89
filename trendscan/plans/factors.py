"""The eight screening factors of the trend screen, and their parts.

Two evaluation paths give the same numbers:

* ``factor_history`` computes every factor for every stored bar with
  per-symbol windows: one exchange on ``code`` and one sort.
* ``factor_snapshot`` needs one date only. It reads just the recent rows
  each symbol needs (``recent_rows``: a date cutoff pushed into the scan,
  plus older rows of symbols with gaps), numbers them from the latest
  backwards and folds them into one aggregation per symbol, so neither the
  whole history nor a sliding frame is processed. ``factor_history`` with
  ``since`` uses the same pruning for the rows of recent dates.

Definitions (``n`` counts the symbol's own rows in date order, gaps are not
filled):

* ``sma{n}``: mean close of the last ``n`` rows; null with fewer rows.
* ``high{w}`` / ``low{w}``: greatest high and least low over rows with
  ``dt`` after the date minus ``7 * w`` days; no warm-up, zeros count.
* ``sma_momentum``: close ``p`` rows back minus close ``p + 1`` rows back;
  null with fewer than ``p + 2`` rows. Despite its name it is one day's price
  change, not the slope of an average (see ``sma_slope``).
* ``rs``: the symbol's one-row return divided by the benchmark's return on
  the same date, with IEEE division (``x / 0`` is infinite, ``0 / 0`` NaN);
  null when the benchmark has no bar that day. When the benchmark falls the
  sign flips, so the worst losers get the largest ``rs``.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendscan.functions.dates import to_date
from trendscan.functions.numeric import ieee_divide
from trendscan.operators.latest import latest_date
from trendscan.operators.windows import (
    DAY,
    add_moving_averages,
    one_row_return,
    rolling_max,
    rolling_min,
    shift,
    symbol_window,
    with_day,
)
from trendscan.session import materialize
from trendscan.sources.schemas import BENCHMARK_CODE
from trendscan.sources.tables import benchmark_series

FACTOR_COLUMNS = ["dt", "code", "close", "sma50", "sma150", "sma200", "high52", "low52", "sma_momentum", "rs"]


@dataclass(frozen=True)
class FactorSpec:
    """Parameters of the factor set; the defaults are the trend screen's."""

    sma_windows: tuple[int, ...] = (50, 150, 200)
    extreme_weeks: int = 52
    momentum_period: int = 20
    momentum_window: int = 200  # named by the momentum factor; it does not change the value
    benchmark: str = BENCHMARK_CODE

    @property
    def sma_names(self) -> dict[str, int]:
        return {f"sma{n}": n for n in self.sma_windows}

    @property
    def high_name(self) -> str:
        return f"high{self.extreme_weeks}"

    @property
    def low_name(self) -> str:
        return f"low{self.extreme_weeks}"

    @property
    def columns(self) -> list[str]:
        return ["dt", "code", "close", *self.sma_names, self.high_name, self.low_name, "sma_momentum", "rs"]


DEFAULT_SPEC = FactorSpec()


# ---------------------------------------------------------------- returns


def benchmark_returns(index_bars: DataFrame, code: str = BENCHMARK_CODE) -> DataFrame:
    """``(dt, index_ret)``: one-row returns of one benchmark series.

    One series has at most one row per date, so this frame is bounded by the
    number of calendar days and is safe to broadcast.
    """
    series = with_day(benchmark_series(index_bars, code).select("dt", "code", "close"))
    return series.select("dt", one_row_return("close").alias("index_ret"))


def daily_returns(stock_bars: DataFrame, index_bars: DataFrame, benchmark: str = BENCHMARK_CODE) -> DataFrame:
    """``(dt, code, ret, index_ret)`` for every stored stock bar."""
    stock = with_day(stock_bars.select("dt", "code", "close")).select("dt", "code", one_row_return("close").alias("ret"))
    return stock.join(F.broadcast(benchmark_returns(index_bars, benchmark)), "dt", "left").select(
        "dt", "code", "ret", "index_ret"
    )


def relative_strength_of(ret: Column, index_ret: Column) -> Column:
    return F.when(index_ret.isNull(), F.lit(None).cast("double")).otherwise(ieee_divide(ret, index_ret))


# ---------------------------------------------------------------- history


def factor_history(
    stock_bars: DataFrame,
    index_bars: DataFrame,
    spec: FactorSpec = DEFAULT_SPEC,
    extra: dict[str, Column] | None = None,
    since: _dt.date | str | None = None,
) -> DataFrame:
    """Every factor for every stored bar, as if that bar's date were the
    latest: later rows never change earlier values. ``extra`` adds further
    per-symbol window columns computed in the same pass. ``since`` keeps
    only the rows on or after that date and reads just the history they
    look back on (row-counted factors of ``extra`` must not look further
    back than the built-in ones)."""
    since = to_date(since)
    if since is not None:
        keep_rows = _snapshot_rows(spec, None)
        stock_bars = recent_rows(stock_bars, since, keep_rows, 7 * spec.extreme_weeks, and_later=True)
    bars = with_day(stock_bars.select("dt", "code", "close", "high", "low"))
    p = spec.momentum_period
    cols = {
        spec.high_name: rolling_max("high", spec.extreme_weeks),
        spec.low_name: rolling_min("low", spec.extreme_weeks),
        "sma_momentum": shift("close", p) - shift("close", p + 1),
        "ret": one_row_return("close"),
    }
    cols.update(extra or {})
    bars = add_moving_averages(bars.withColumns(cols), spec.sma_names)
    bench = F.broadcast(benchmark_returns(index_bars, spec.benchmark))
    out = bars.join(bench, "dt", "left").withColumn("rs", relative_strength_of(F.col("ret"), F.col("index_ret")))
    if since is not None:
        out = out.where(F.col("dt") >= F.lit(since))
    return out.select(*spec.columns, *(extra or {}))


# ---------------------------------------------------------------- snapshot


def _snapshot_rows(spec: FactorSpec, slope: tuple[int, int] | None) -> int:
    need = [max(spec.sma_windows, default=1), spec.momentum_period + 2, 2]
    if slope:
        need.append(slope[0] + slope[1])
    return max(need)


def latest_dates(stock_bars: DataFrame, n: int, through: _dt.date | None = None) -> list[_dt.date]:
    """The ``n`` latest distinct stored dates (on or before ``through``),
    newest first: one small job over the ``dt`` column."""
    dates = stock_bars.select("dt")
    if through is not None:
        dates = dates.where(F.col("dt") <= F.lit(through))
    return [r[0] for r in dates.distinct().orderBy(F.col("dt").desc()).limit(n).collect()]


def recent_rows(
    stock_bars: DataFrame,
    d: _dt.date,
    keep_rows: int,
    frame_days: int,
    and_later: bool = False,
    kept: list[_dt.date] | None = None,
    values: tuple[str, ...] = ("close", "high", "low"),
) -> DataFrame:
    """The rows a one-date snapshot on ``d`` needs, without shuffling the
    whole history (with ``and_later``, also every row after ``d``, which is
    what factor rows from ``d`` onwards need).

    For every symbol the result holds a complete suffix of its history that
    covers its last ``keep_rows`` rows and every row of the calendar frame
    ``(d - frame_days, d]``. Numbering it from the latest row backwards gives
    the numbers the whole history would, and counting it gives the symbol's
    bar count whenever that count is below ``keep_rows`` (above it, every
    row-count threshold of the snapshot is met either way).

    It is the rows on or after a cutoff (the earlier of the ``keep_rows``-th
    latest stored date and the frame start), a date filter that reaches the
    Parquet scan, plus the older rows of the few symbols with gaps that have
    fewer rows after the cutoff than they need. Symbols without a bar on ``d``
    (or later, with ``and_later``) have no factors, so their older rows are never
    read. The symbols with gaps are found by a
    partial aggregation over two columns; when there are none, older history
    is not read at all.
    """
    everything = stock_bars.select("dt", "code", *values)
    bars = everything.where(F.col("dt") <= F.lit(d))
    if kept is None:
        kept = latest_dates(stock_bars, keep_rows, d)
    cutoff = min(kept[-1], d - _dt.timedelta(days=frame_days - 1)) if kept else d
    recent = (everything if and_later else bars).where(F.col("dt") >= F.lit(cutoff))
    until_d = F.col("dt") <= F.lit(d)
    counts = (everything if and_later else bars).groupBy("code").agg(
        F.count_if(until_d).alias("_all"), F.count_if(until_d & (F.col("dt") >= F.lit(cutoff))).alias("_recent"), F.max("dt").alias("_last")
    )
    live = counts.where(F.col("_last") >= F.lit(d))
    short = live.where(F.col("_recent") < F.least(F.col("_all"), F.lit(keep_rows))).select("code")
    if short.isEmpty():
        return recent
    older = bars.where(F.col("dt") < F.lit(cutoff)).join(short, "code", "left_semi")
    return recent.unionByName(older)


def snapshot_aggregates(
    stock_bars: DataFrame,
    index_bars: DataFrame,
    spec: FactorSpec = DEFAULT_SPEC,
    as_of: _dt.date | str | None = None,
    slope: tuple[int, int] | None = None,
    want_rs: bool = True,
) -> DataFrame:
    """Factors on one date ``D`` (the latest stock date, or the latest on or
    before ``as_of``) for the symbols with a bar on ``D``.

    Each symbol's rows are numbered backwards from its latest (``k = 1``);
    only the rows the factors need are kept and folded in one aggregation
    per symbol. Output: ``spec.columns`` plus ``rows`` (the symbol's bar
    count, exact below the deepest look-back), ``ret`` and, with
    ``slope=(n, p)``, ``sma_slope``.
    """
    as_of = to_date(as_of)
    if as_of is not None:
        stock_bars = stock_bars.where(F.col("dt") <= F.lit(as_of))
        index_bars = index_bars.where(F.col("dt") <= F.lit(as_of))
    keep_rows = _snapshot_rows(spec, slope)
    kept = latest_dates(stock_bars, keep_rows)
    if not kept:
        return _empty_snapshot(stock_bars, spec, slope)
    d = kept[0]
    d_day = (d - _dt.date(1970, 1, 1)).days
    horizon = d_day - 7 * spec.extreme_weeks  # rows on or before this day are outside the frame

    bars = with_day(recent_rows(stock_bars, d, keep_rows, 7 * spec.extreme_weeks, kept=kept))
    back = Window.partitionBy("code").orderBy(F.col(DAY).desc())
    numbered = bars.withColumn("k", F.row_number().over(back)).withColumn(
        "_rows", F.count(F.lit(1)).over(Window.partitionBy("code"))
    )
    needed = numbered.where((F.col("k") <= keep_rows) | (F.col(DAY) > horizon))

    k, close = F.col("k"), F.col("close")

    def at(i: int) -> Column:
        return F.max(F.when(k == i, close))

    def window_sum(lo: int, hi: int) -> Column:
        return F.sum(F.when((k >= lo) & (k <= hi), close))

    in_frame = F.col(DAY) > horizon
    aggs = [
        F.max(F.when(k == 1, F.col("dt"))).alias("dt"),
        at(1).alias("close"),
        F.max("_rows").alias("rows"),
        F.max(F.when(in_frame, F.col("high"))).alias(spec.high_name),
        F.min(F.when(in_frame, F.col("low"))).alias(spec.low_name),
        (at(spec.momentum_period + 1) - at(spec.momentum_period + 2)).alias("sma_momentum"),
        at(2).alias("_prev_close"),
    ]
    for name, n in spec.sma_names.items():
        aggs.append(window_sum(1, n).alias(f"_sum_{name}"))
    if slope:
        n, p = slope
        aggs += [window_sum(1, n).alias("_slope_now"), window_sum(p + 1, p + n).alias("_slope_then")]
    per_symbol = needed.groupBy("code").agg(*aggs).where(F.col("dt") == F.lit(d))

    rows = F.col("rows")
    cols = {}
    for name, n in spec.sma_names.items():
        cols[name] = F.when(rows >= n, F.col(f"_sum_{name}") / F.lit(float(n)))
    cols["ret"] = F.when(rows < 2, F.lit(0.0)).otherwise(ieee_divide(F.col("close"), F.col("_prev_close")) - F.lit(1.0))
    if slope:
        n, p = slope
        cols["sma_slope"] = F.when(
            rows >= n + p, F.col("_slope_now") / F.lit(float(n)) - F.col("_slope_then") / F.lit(float(n))
        )
    per_symbol = per_symbol.withColumns(cols)

    if want_rs:
        bench = benchmark_returns(index_bars, spec.benchmark).where(F.col("dt") == F.lit(d))
        per_symbol = per_symbol.join(F.broadcast(bench), "dt", "left").withColumn(
            "rs", relative_strength_of(F.col("ret"), F.col("index_ret"))
        )
    else:
        per_symbol = per_symbol.withColumn("rs", F.lit(None).cast("double"))
    extra = ["rows", "ret"] + (["sma_slope"] if slope else [])
    return per_symbol.select(*spec.columns, *extra)


def _empty_snapshot(stock_bars: DataFrame, spec: FactorSpec, slope) -> DataFrame:
    cols = [F.lit(None).cast("date").alias("dt"), F.lit(None).cast("string").alias("code")]
    cols += [F.lit(None).cast("double").alias(c) for c in spec.columns[2:]]
    cols += [F.lit(None).cast("bigint").alias("rows"), F.lit(None).cast("double").alias("ret")]
    if slope:
        cols.append(F.lit(None).cast("double").alias("sma_slope"))
    return stock_bars.limit(0).select(*cols)


def factor_snapshot(
    stock_bars: DataFrame,
    index_bars: DataFrame,
    spec: FactorSpec = DEFAULT_SPEC,
    as_of: _dt.date | str | None = None,
) -> DataFrame:
    """The eight factors for every symbol with a bar on the table-wide latest
    date ``D``; symbols without a bar that day are absent."""
    return snapshot_aggregates(stock_bars, index_bars, spec, as_of).select(*spec.columns)


# ---------------------------------------------------------------- single factors


def moving_averages(stock_bars: DataFrame, windows: tuple[int, ...] = (50, 150, 200)) -> DataFrame:
    """``(dt, code, sma{n}...)`` on the latest date."""
    spec = FactorSpec(sma_windows=tuple(windows))
    snap = snapshot_aggregates(stock_bars, stock_bars.limit(0), spec, want_rs=False)
    return snap.select("dt", "code", *spec.sma_names)


def period_extremes(stock_bars: DataFrame, weeks: int = 52) -> DataFrame:
    """``(dt, code, high{w}, low{w})`` on the latest date: a date-bounded
    filter and one partial aggregation per symbol, no window at all."""
    d = latest_date(stock_bars)
    if d is None:
        return stock_bars.limit(0).select("dt", "code", F.col("high").alias(f"high{weeks}"), F.col("low").alias(f"low{weeks}"))
    start = d - _dt.timedelta(days=7 * weeks)
    frame = stock_bars.where((F.col("dt") > F.lit(start)) & (F.col("dt") <= F.lit(d)))
    on_d = stock_bars.where(F.col("dt") == F.lit(d)).select("code")
    agg = frame.groupBy("code").agg(F.max("high").alias(f"high{weeks}"), F.min("low").alias(f"low{weeks}"))
    return agg.join(on_d, "code", "left_semi").select(F.lit(d).alias("dt"), "code", f"high{weeks}", f"low{weeks}")


def price_momentum(stock_bars: DataFrame, period: int = 20, window: int = 200) -> DataFrame:
    """``(dt, code, sma_momentum)`` on the latest date: the close ``period``
    rows back minus the close ``period + 1`` rows back. ``window`` is the
    average the factor is named after; it does not enter the value."""
    spec = FactorSpec(sma_windows=(), momentum_period=period, momentum_window=window)
    snap = snapshot_aggregates(stock_bars, stock_bars.limit(0), spec, want_rs=False)
    return snap.select("dt", "code", "sma_momentum")


def sma_slope(stock_bars: DataFrame, window: int = 200, period: int = 20) -> DataFrame:
    """``(dt, code, sma_slope)``: the ``window``-row average on the latest
    date minus the same average ``period`` rows earlier; null with fewer than
    ``window + period`` rows. The rising long average the trend screen's
    third rule describes."""
    spec = FactorSpec(sma_windows=())
    snap = snapshot_aggregates(stock_bars, stock_bars.limit(0), spec, slope=(window, period), want_rs=False)
    return snap.select("dt", "code", "sma_slope")


def shared_latest_date(stock_bars: DataFrame, index_bars: DataFrame, benchmark: str = BENCHMARK_CODE) -> _dt.date | None:
    """The latest date with both a stock bar and a benchmark bar."""
    bench_dates = benchmark_series(index_bars, benchmark).select("dt")
    stock_dates = stock_bars.select("dt").distinct()
    return latest_date(stock_dates.join(F.broadcast(bench_dates), "dt", "left_semi"))


def relative_strength(stock_bars: DataFrame, index_bars: DataFrame, benchmark: str = BENCHMARK_CODE) -> DataFrame:
    """``(dt, code, rs)`` on the latest date both tables share. When the
    benchmark lags the stocks this is older than the latest stock date."""
    e = shared_latest_date(stock_bars, index_bars, benchmark)
    spec = FactorSpec(sma_windows=(), benchmark=benchmark)
    if e is None:
        return _empty_snapshot(stock_bars, spec, None).select("dt", "code", "rs")
    snap = snapshot_aggregates(stock_bars, index_bars, spec, as_of=e)
    return snap.select("dt", "code", "rs")


# ---------------------------------------------------------------- user factors


def row_mean(value: str, n: int, symbol: str = "code") -> Column:
    """Mean of ``value`` over the symbol's last ``n`` rows through the
    current one; null until ``n`` rows exist. For user-defined factors."""
    frame = symbol_window(symbol).rowsBetween(-(n - 1), 0)
    return F.when(F.count(value).over(frame) == n, F.avg(value).over(frame))


def with_custom_factors(
    snapshot: DataFrame,
    stock_bars: DataFrame,
    custom: dict[str, Column],
    symbol: str = "code",
    look_back: int | None = None,
) -> DataFrame:
    """Adds user factors to a one-date snapshot. Each factor is a ``Column``
    over the symbol's bars (per-symbol windows ordered by ``day`` are
    available, as in ``row_mean``), evaluated as of every bar; the row on
    the snapshot's date is attached by symbol, so a factor can be used in
    screens like the built-in ones. With ``look_back``, the number of a symbol's
    latest rows that the factors need, older ones aren't read."""
    if not custom:
        return snapshot
    if look_back is not None:
        snapshot = materialize(snapshot)
        if (latest := latest_date(snapshot)) is not None:
            values = tuple(c for c in stock_bars.columns if c not in ("dt", "code"))
            stock_bars = recent_rows(stock_bars, latest, look_back, 1, values=values)
    bars = with_day(stock_bars).withColumns(custom)
    values = bars.join(snapshot.select("dt", symbol), ["dt", symbol], "left_semi").select(symbol, *custom)
    return snapshot.join(values, symbol, "left")


def align_factors(snapshot: DataFrame, outside: DataFrame, key: str = "code") -> DataFrame:
    """Attaches an outside per-symbol factor table to a snapshot by ``key``.
    The outside table must hold one row per key; symbols missing from it get
    null factors, which fail every comparison in a screen."""
    extra = [c for c in outside.columns if c != key and c not in snapshot.columns]
    return snapshot.join(outside.select(key, *extra), key, "left").select(*snapshot.columns, *extra)
