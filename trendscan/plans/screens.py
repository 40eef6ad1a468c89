"""Trend screens over the factor snapshot.

The top-k strength rule ranks the whole snapshot (not only the symbols that
pass the other rules), by ``rs`` descending with ties broken by code; null
and NaN ``rs`` are never ranked. So fewer than ``k`` symbols passing all
eight rules is normal, and an empty screen is a valid answer.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendscan.functions.rules import DEFAULT_RULES, TrendRules, all_of, factor, scaled, trend_rule_columns
from trendscan.operators.ranking import (
    BROADCAST_ROW_LIMIT,
    approx_value_rank,
    rating_1_to_99,
    top_k,
    top_k_flag,
    top_k_per_group,
    value_rank,
    value_rank_by_group,
)
from trendscan.plans.factors import (
    DEFAULT_SPEC,
    FactorSpec,
    daily_returns,
    factor_history,
    relative_strength_of,
    snapshot_aggregates,
)
from trendscan.session import materialize

RULE_NAMES = [f"r{i}" for i in range(1, 9)]


def with_rule_flags(snapshot: DataFrame, rules: TrendRules = DEFAULT_RULES, spec: FactorSpec = DEFAULT_SPEC) -> DataFrame:
    """Adds r1-r8 and ``passed`` to a one-date snapshot. ``passed`` is true
    exactly when all eight are true (null counts as not passing)."""
    flagged = materialize(snapshot).withColumns(trend_rule_columns(rules, spec.high_name, spec.low_name))
    flagged = top_k_flag(flagged, rules.top_k, "rs", "code", "r8")
    return flagged.withColumn("passed", F.coalesce(all_of(*[F.col(r) for r in RULE_NAMES]), F.lit(False)))


def screen_rule_flags(stock_bars, index_bars, rules: TrendRules = DEFAULT_RULES, spec: FactorSpec = DEFAULT_SPEC, as_of=None) -> DataFrame:
    """Each rule's verdict for every symbol on the latest date."""
    snap = snapshot_aggregates(stock_bars, index_bars, spec, as_of)
    return with_rule_flags(snap, rules, spec).select("dt", "code", *RULE_NAMES, "passed")


def trend_screen(stock_bars, index_bars, rules: TrendRules = DEFAULT_RULES, spec: FactorSpec = DEFAULT_SPEC, as_of=None) -> DataFrame:
    """Symbols passing all eight rules on the latest date (or the latest on
    or before ``as_of``), with their factors."""
    snap = snapshot_aggregates(stock_bars, index_bars, spec, as_of)
    return with_rule_flags(snap, rules, spec).where("passed").select(*spec.columns)


def screen_as_of(stock_bars, index_bars, as_of: _dt.date | str, rules: TrendRules = DEFAULT_RULES, spec: FactorSpec = DEFAULT_SPEC) -> DataFrame:
    """The trend screen as it would have run on ``as_of``: rows after it are
    invisible, so later data never changes the result."""
    return trend_screen(stock_bars, index_bars, rules, spec, as_of=as_of)


def rule_screen(stock_bars, index_bars, rule: str, operands: list[str], rules: TrendRules = DEFAULT_RULES) -> DataFrame:
    """Symbols passing one of r1-r7 on the latest date, with the operands."""
    snap = snapshot_aggregates(stock_bars, index_bars, DEFAULT_SPEC)
    cond = trend_rule_columns(rules)[rule]
    return snap.where(cond).select("dt", "code", *operands)


def rule_top_strength(stock_bars, index_bars, k: int = 99) -> DataFrame:
    """The top-k strength rule on its own: ``(dt, code, rs)``."""
    snap = snapshot_aggregates(stock_bars, index_bars, FactorSpec(sma_windows=()))
    return top_k(snap.select("dt", "code", "rs"), k, "rs", "code")


def top_strength(stock_bars, index_bars, k: int = 99) -> DataFrame:
    """The ``k`` strongest symbols by ``rs`` with their rank 1..k. Only the
    at most ``k`` winners are numbered, so the final ordering is bounded."""
    snap = snapshot_aggregates(stock_bars, index_bars, FactorSpec(sma_windows=()))
    winners = top_k(snap.select("dt", "code", "rs"), k, "rs", "code")
    order = Window.orderBy(F.col("rs").desc(), F.col("code").asc())
    return winners.withColumn("rank", F.row_number().over(order).cast("int"))


def strength_rating(stock_bars, index_bars, approximate: bool = False) -> DataFrame:
    """A 1-99 rating of ``rs`` on the latest date: ``rank`` is 1 plus the
    number of strictly smaller ``rs`` (ties share it), and ``rating = 1 +
    floor(98 * (rank - 1) / (n - 1))``, 99 when only one symbol is rated.
    Null and NaN ``rs`` get a null rating. ``approximate=True`` uses
    quantile ranges instead of an exact ranking (rank error below 1 % of n).
    """
    snap = snapshot_aggregates(stock_bars, index_bars, FactorSpec(sma_windows=())).select("dt", "code", "rs")
    ranker = approx_value_rank if approximate else value_rank
    ranked = ranker(materialize(snap), "rs")
    return ranked.select("dt", "code", "rs", rating_1_to_99().alias("rating"))


def strength_rating_history(stock_bars, index_bars, spec: FactorSpec = DEFAULT_SPEC) -> DataFrame:
    """``(dt, code, rs, rating)`` for every stored bar: the 1-99 rating of
    ``rs`` among the symbols with a bar that day, ranked as in
    ``strength_rating``. Each date is ranked in parallel ranges, so no task
    holds a whole day's symbols."""
    returns = daily_returns(stock_bars, index_bars, spec.benchmark)
    rs = returns.select("dt", "code", relative_strength_of(F.col("ret"), F.col("index_ret")).alias("rs"))
    ranked = value_rank_by_group(rs, "dt", "rs")
    return ranked.select("dt", "code", "rs", rating_1_to_99().alias("rating"))


def trend_screen_commented(
    stock_bars,
    index_bars,
    min_rating: int,
    slope_window: int = 200,
    slope_period: int = 20,
    rules: TrendRules = DEFAULT_RULES,
) -> DataFrame:
    """The trend screen as its rule descriptions state it: r1, r2, r4-r7 as in
    ``trend_screen``, a rising 200-row average (``sma_slope > 0``) in place
    of the momentum rule, and a 1-99 strength rating of at least
    ``min_rating`` in place of the top-k rule."""
    snap = snapshot_aggregates(stock_bars, index_bars, DEFAULT_SPEC, slope=(slope_window, slope_period))
    ranked = value_rank(materialize(snap), "rs").withColumn("rating", rating_1_to_99())
    r = trend_rule_columns(rules)
    cond = all_of(r["r1"], r["r2"], r["r4"], r["r5"], r["r6"], r["r7"], factor("sma_slope") > 0, F.col("rating") >= F.lit(int(min_rating)))
    return ranked.where(cond).select(*DEFAULT_SPEC.columns, "sma_slope", "rating")


# ------------------------------------------------------------- custom screens


@dataclass(frozen=True)
class Compare:
    """``left [* left_scale] op right [* right_scale]`` with ``op`` '>' or
    '<'; ``right`` is a factor name or a number."""

    left: str
    op: str
    right: str | float
    left_scale: float | None = None
    right_scale: float | None = None

    def column(self) -> Column:
        lhs = scaled(self.left, self.left_scale)
        if isinstance(self.right, str):
            rhs = scaled(self.right, self.right_scale)
        else:
            rhs = F.lit(float(self.right) * (1.0 if self.right_scale is None else float(self.right_scale)))
        if self.op == ">":
            return lhs > rhs
        if self.op == "<":
            return lhs < rhs
        raise ValueError(f"unsupported comparison {self.op!r}")


@dataclass(frozen=True)
class TopK:
    """``top k by factor``: among the ``k`` largest values of the whole
    snapshot, ties by code; null and NaN are never ranked."""

    factor: str
    k: int


@dataclass(frozen=True)
class Screen:
    """Named conditions; a symbol passes when every one is true."""

    conditions: dict[str, Compare | TopK] = field(default_factory=dict)


TREND_RULES = Screen(
    {
        "r1a": Compare("close", ">", "sma150"),
        "r1b": Compare("close", ">", "sma200"),
        "r2": Compare("sma150", ">", "sma200"),
        "r3": Compare("sma_momentum", ">", 0.0),
        "r4a": Compare("sma50", ">", "sma150"),
        "r4b": Compare("sma50", ">", "sma200"),
        "r5": Compare("close", ">", "sma50"),
        "r6": Compare("close", ">", "low52", right_scale=1.3),
        "r7a": Compare("close", ">", "high52", right_scale=0.75),
        "r7b": Compare("close", "<", "high52", right_scale=1.25),
        "r8": TopK("rs", 99),
    }
)


def apply_screen(snapshot: DataFrame, screen: Screen, key: str = "code") -> DataFrame:
    """Rows of ``snapshot`` that satisfy every condition of ``screen``."""
    if any(isinstance(c, TopK) for c in screen.conditions.values()):
        snapshot = materialize(snapshot)
    flagged, flags = snapshot, []
    for name, cond in screen.conditions.items():
        col = f"_c_{name}"
        if isinstance(cond, TopK):
            flagged = top_k_flag(flagged, cond.k, cond.factor, key, col)
        else:
            flagged = flagged.withColumn(col, F.coalesce(cond.column(), F.lit(False)))
        flags.append(F.col(col))
    if flags:
        flagged = flagged.where(all_of(*flags))
    return flagged.select(*snapshot.columns)


def screen_custom(stock_bars, index_bars, screen: Screen = TREND_RULES, spec: FactorSpec = DEFAULT_SPEC, extra: DataFrame | None = None) -> DataFrame:
    """Screens the latest snapshot with user-written conditions. ``extra``
    is an optional per-symbol factor table joined on ``code`` first."""
    snap = snapshot_aggregates(stock_bars, index_bars, spec).select(*spec.columns)
    if extra is not None:
        snap = snap.join(extra, "code", "left")
    return apply_screen(snap, screen).select("dt", "code")


# ------------------------------------------------------------- every date


def history_rule_flags(stock_bars, index_bars, rules: TrendRules = DEFAULT_RULES, spec: FactorSpec = DEFAULT_SPEC, extra=None) -> DataFrame:
    """r1-r8 and ``passed`` for every stored bar, each date evaluated on the
    rows up to it."""
    return flag_history(factor_history(stock_bars, index_bars, spec, extra), stock_bars.select("dt").distinct().count(), rules, spec)


def flag_history(hist: DataFrame, n_dates: int, rules: TrendRules = DEFAULT_RULES, spec: FactorSpec = DEFAULT_SPEC) -> DataFrame:
    """Adds r1-r8 and ``passed`` to factor rows of ``n_dates`` dates. The top-k
    rule ranks the symbols with a row on that date: a per-date rank filter
    that Spark limits map-side before its shuffle."""
    flagged = hist.withColumns(trend_rule_columns(rules, spec.high_name, spec.low_name))
    winners = top_k_per_group(hist.select("dt", "code", "rs"), rules.top_k, "dt", "rs").select(
        "dt", "code", F.lit(True).alias("r8")
    )
    # at most k winners per stored date: bounded by k and the calendar
    if rules.top_k * n_dates <= BROADCAST_ROW_LIMIT:
        winners = F.broadcast(winners)
    flagged = flagged.join(winners, ["dt", "code"], "left").withColumn("r8", F.coalesce(F.col("r8"), F.lit(False)))
    return flagged.withColumn("passed", F.coalesce(all_of(*[F.col(r) for r in RULE_NAMES]), F.lit(False)))


def screen_every_date(stock_bars, index_bars, rules: TrendRules = DEFAULT_RULES, spec: FactorSpec = DEFAULT_SPEC) -> DataFrame:
    """``(dt, code, rs)`` for every stored date and every symbol passing all
    eight rules that day."""
    return history_rule_flags(stock_bars, index_bars, rules, spec).where("passed").select("dt", "code", "rs")
