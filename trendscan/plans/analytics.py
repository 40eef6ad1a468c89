"""Reports over the stored panel: coverage, gaps, breadth and backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendscan.functions.numeric import ieee_divide
from trendscan.functions.rules import DEFAULT_RULES, TrendRules
from trendscan.operators.calendar import date_ordinals
from trendscan.operators.latest import latest_date, latest_rows
from trendscan.operators.windows import DAY, lead_ratio, rolling_max, rolling_min, shift, symbol_window, with_day
from trendscan.plans.factors import DEFAULT_SPEC, FactorSpec
from trendscan.plans.screens import RULE_NAMES, history_rule_flags
from trendscan.session import materialize
from trendscan.sources.schemas import BAR_COLUMNS, BENCHMARK_CODE
from trendscan.sources.tables import benchmark_series


def latest_bars(stock_bars: DataFrame) -> DataFrame:
    """The stored bars of the table-wide latest date."""
    return latest_rows(stock_bars.select(*BAR_COLUMNS))


def _per_symbol(stock_bars: DataFrame) -> DataFrame:
    return stock_bars.groupBy("code").agg(
        F.count(F.lit(1)).alias("bars"), F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt")
    )


def absent_from_snapshot(stock_bars: DataFrame) -> DataFrame:
    """Symbols with stored bars but none on the latest date ``D``: every
    latest-date screen drops them silently."""
    d = latest_date(stock_bars)
    return _per_symbol(stock_bars).where(F.col("last_dt") < F.lit(d)).select("code", "last_dt", "bars")


def history_depth(stock_bars: DataFrame, spec: FactorSpec = DEFAULT_SPEC) -> DataFrame:
    """Bars per symbol on the latest date and which row-counted factors
    that history allows."""
    d = latest_date(stock_bars)
    per = _per_symbol(stock_bars).where(F.col("last_dt") == F.lit(d))
    flags = {f"has_{name}": F.col("bars") >= n for name, n in spec.sma_names.items()}
    flags["has_momentum"] = F.col("bars") >= spec.momentum_period + 2
    return per.withColumns(flags).select(F.lit(d).alias("dt"), "code", "bars", "first_dt", *flags)


def stored_marks(stock_bars: DataFrame, index_bars: DataFrame, benchmark: str = BENCHMARK_CODE) -> DataFrame:
    """High-water marks: the latest stock date and the latest benchmark date."""
    stock = stock_bars.agg(F.max("dt").alias("mark")).select(F.lit("stock_bars").alias("table"), "mark")
    index = benchmark_series(index_bars, benchmark).agg(F.max("dt").alias("mark"))
    return stock.unionByName(index.select(F.lit("index_bars").alias("table"), "mark"))


def unmatched_index_dates(stock_bars: DataFrame, index_bars: DataFrame, benchmark: str = BENCHMARK_CODE) -> DataFrame:
    """Dates on which exactly one of the stock table and the benchmark series
    has rows: ``no_benchmark`` or ``no_stocks``."""
    stock = stock_bars.select("dt").distinct().withColumn("_s", F.lit(True))
    bench = benchmark_series(index_bars, benchmark).select("dt").distinct().withColumn("_b", F.lit(True))
    both = stock.join(bench, "dt", "full")
    side = F.when(F.col("_b").isNull(), F.lit("no_benchmark")).when(F.col("_s").isNull(), F.lit("no_stocks"))
    return both.select("dt", side.alias("side")).where(F.col("side").isNotNull())


def bar_gaps(stock_bars: DataFrame) -> DataFrame:
    """``(code, dt)`` for stored dates strictly inside a symbol's history on
    which it has no bar. Each bar is compared with the symbol's previous bar
    by stored-date ordinal, and only the missing ordinals are generated."""
    dates = F.broadcast(date_ordinals(stock_bars))
    bars = stock_bars.select("dt", "code").join(dates, "dt")
    prev_o = F.lag("o").over(Window.partitionBy("code").orderBy("o"))
    steps = bars.withColumn("_prev", prev_o).where(F.col("o") - F.col("_prev") > 1)
    missing = steps.select("code", F.explode(F.sequence(F.col("_prev") + 1, F.col("o") - 1)).alias("o"))
    return missing.join(dates, "o").select("code", "dt")


def new_high_low_counts(stock_bars: DataFrame, weeks: int = 52) -> DataFrame:
    """Per stored date: symbols with a bar, and how many trade at their
    trailing ``weeks``-week high or low (halted bars, volume 0, count in
    neither)."""
    bars = with_day(stock_bars.select("dt", "code", "high", "low", "volume"))
    bars = bars.withColumns({"_hi": rolling_max("high", weeks), "_lo": rolling_min("low", weeks)})
    trading = F.col("volume") != 0
    return bars.groupBy("dt").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.count_if(trading & (F.col("high") == F.col("_hi"))).alias("new_highs"),
        F.count_if(trading & (F.col("low") == F.col("_lo"))).alias("new_lows"),
    )


def rule_breadth(stock_bars: DataFrame, index_bars: DataFrame, rules: TrendRules = DEFAULT_RULES, spec: FactorSpec = DEFAULT_SPEC) -> DataFrame:
    """Per stored date: symbols with a bar, how many pass each rule (null and
    false not counted) and how many pass all eight."""
    flags = history_rule_flags(stock_bars, index_bars, rules, spec)
    counts = [F.count_if(F.col(r)).alias(r) for r in RULE_NAMES]
    return flags.groupBy("dt").agg(F.count(F.lit(1)).alias("symbols"), *counts, F.count_if("passed").alias("passed"))


def screen_transitions(stock_bars: DataFrame, index_bars: DataFrame, rules: TrendRules = DEFAULT_RULES, spec: FactorSpec = DEFAULT_SPEC) -> DataFrame:
    """``(dt, code, event)``: ``enter`` when a symbol passes the trend
    screen on a stored date but not on the previous one (or on the first
    stored date), ``exit`` on the stored date after its last pass of a run,
    including when it has no bar that day."""
    dates = F.broadcast(date_ordinals(stock_bars))
    last_o = dates.agg(F.max("o")).first()[0] or 0
    passes = history_rule_flags(stock_bars, index_bars, rules, spec).where("passed").select("dt", "code").join(dates, "dt")
    w = Window.partitionBy("code").orderBy("o")
    runs = passes.withColumns({"_prev": F.lag("o").over(w), "_next": F.lead("o").over(w)})
    enters = runs.where(F.col("_prev").isNull() | (F.col("_prev") != F.col("o") - 1)).select(
        "dt", "code", F.lit("enter").alias("event")
    )
    ends = runs.where((F.col("_next").isNull() | (F.col("_next") != F.col("o") + 1)) & (F.col("o") < F.lit(last_o)))
    exits = ends.select("code", (F.col("o") + 1).alias("o")).join(dates, "o").select(
        "dt", "code", F.lit("exit").alias("event")
    )
    return enters.unionByName(exits)


def screen_backtest(stock_bars: DataFrame, index_bars: DataFrame, horizon: int = 20, rules: TrendRules = DEFAULT_RULES, spec: FactorSpec = DEFAULT_SPEC) -> DataFrame:
    """Per date with at least one passing symbol: how many passed, how many
    have a close ``horizon`` rows later, their mean forward return, and the
    benchmark's forward return over ``horizon`` of its own rows."""
    flags = history_rule_flags(stock_bars, index_bars, rules, spec, extra={"fwd": lead_ratio("close", horizon)})
    picked = flags.where("passed")
    per_date = picked.groupBy("dt").agg(
        F.count(F.lit(1)).alias("passed"), F.count("fwd").alias("with_fwd"), F.avg("fwd").alias("mean_fwd")
    )
    bench = with_day(benchmark_series(index_bars, spec.benchmark).select("dt", "code", "close"))
    index_fwd = bench.select("dt", lead_ratio("close", horizon).alias("index_fwd"))
    return per_date.join(F.broadcast(index_fwd), "dt", "left").select("dt", "passed", "with_fwd", "mean_fwd", "index_fwd")


def rule_contribution(stock_bars: DataFrame, index_bars: DataFrame, horizon: int = 20, rules: TrendRules = DEFAULT_RULES, spec: FactorSpec = DEFAULT_SPEC) -> DataFrame:
    """What each rule adds to the screen: per rule, the bars that it alone keeps
    out over all dates (false or null where the other seven are true), how many
    have a close ``horizon`` rows later, and their mean forward return. The row
    ``all`` covers the bars that pass; a rule that never decides alone has 0 bars."""
    flags = history_rule_flags(stock_bars, index_bars, rules, spec, extra={"fwd": lead_ratio("close", horizon)})
    failed = F.array_compact(F.array(*(F.when(~F.coalesce(F.col(r), F.lit(False)), F.lit(r)) for r in RULE_NAMES)))
    decided = flags.select("fwd", failed.alias("failed")).where(F.size("failed") <= 1)
    counts = decided.groupBy(F.coalesce(F.get("failed", F.lit(0)), F.lit("all")).alias("rule")).agg(
        F.count(F.lit(1)).alias("bars"), F.count("fwd").alias("with_fwd"), F.avg("fwd").alias("mean_fwd")
    )
    rows = stock_bars.sparkSession.createDataFrame([(r,) for r in (*RULE_NAMES, "all")], "rule string")
    return rows.join(counts, "rule", "left").fillna(0, ["bars", "with_fwd"])


def pass_runs(passes: DataFrame, dates: DataFrame, last_o: int) -> DataFrame:
    """``(code, current_run, longest_run, last_pass)`` from ``passes`` (``dt,
    code, o``: a symbol passing on the stored date with ordinal ``o``) and
    the date ordinals. A pass on consecutive stored dates has consecutive
    ordinals, so ``o - row number`` is constant within a run; runs are
    counted per symbol, whose rows are bounded by the calendar."""
    runs = passes.withColumn("_run", F.col("o") - F.row_number().over(Window.partitionBy("code").orderBy("o")))
    per_run = runs.groupBy("code", "_run").agg(F.count(F.lit(1)).alias("_len"), F.max("o").alias("_end"), F.max("dt").alias("_end_dt"))
    per_code = per_run.groupBy("code").agg(
        F.max("_len").alias("longest_run"),
        F.max_by("_len", "_end").alias("_last_len"),
        F.max("_end").alias("_last_end"),
        F.max("_end_dt").alias("last_pass"),
    )
    current = F.when(F.col("_last_end") == F.lit(last_o), F.col("_last_len")).otherwise(F.lit(0)).cast("bigint")
    return per_code.select("code", current.alias("current_run"), F.col("longest_run").cast("bigint"), "last_pass")


def screen_persistence(stock_bars: DataFrame, index_bars: DataFrame, rules: TrendRules = DEFAULT_RULES, spec: FactorSpec = DEFAULT_SPEC) -> DataFrame:
    """``(code, current_run, longest_run, last_pass)`` for every symbol that
    ever passes the trend screen: runs count consecutive stored dates on
    which it passes; ``current_run`` is the run ending on the latest stored
    date (0 when it does not pass that day)."""
    dates = F.broadcast(date_ordinals(stock_bars))
    last_o = dates.agg(F.max("o")).first()[0] or 0
    passes = history_rule_flags(stock_bars, index_bars, rules, spec).where("passed").select("dt", "code").join(dates, "dt")
    return pass_runs(passes, dates, last_o)


#: The exchange's daily price limit, in percent of the previous close.
PRICE_LIMIT = 30


def suspect_bars(stock_bars: DataFrame, limit: int = PRICE_LIMIT) -> DataFrame:
    """``(dt, code, problem, close, prev_close)`` for bars that can't be right or
    distort every later average: ``range`` when a traded bar opens or closes
    outside its own low and high, ``halt`` when the close moves without any
    trade, ``jump`` when it moves by more than ``limit`` percent from the
    symbol's row before, as an unadjusted share split does. One row each."""
    bars = with_day(stock_bars).withColumn("prev_close", shift("close", 1))
    outside = (F.least("open", "close") < F.col("low")) | (F.greatest("open", "close") > F.col("high"))
    moved = F.abs(F.col("close") - F.col("prev_close"))
    problems = {
        "range": (F.col("volume") > 0) & outside,
        "halt": (F.col("volume") == 0) & (moved > 0),
        "jump": 100 * moved > limit * F.col("prev_close"),
    }
    found = F.array_compact(F.array(*(F.when(is_so, F.lit(name)) for name, is_so in problems.items())))
    return bars.select("dt", "code", F.explode(found).alias("problem"), "close", "prev_close")


def screen_portfolio(stock_bars: DataFrame, index_bars: DataFrame, rules: TrendRules = DEFAULT_RULES, spec: FactorSpec = DEFAULT_SPEC) -> DataFrame:
    """A portfolio that moves, at each stored date's close, into equal parts of
    that date's trend screen, without costs: per date the symbols held into it,
    those bought and sold at its close, the day's mean return (0 with none held,
    and for a symbol without a bar that day), and the growth of the portfolio and
    of the benchmark since the first date. Only one row for each date is in the
    final windows."""
    dates = materialize(date_ordinals(stock_bars))
    following = symbol_window()
    extra = {"_next": F.lead("close").over(following), "_next_day": F.lead(DAY).over(following)}
    passes = history_rule_flags(stock_bars, index_bars, rules, spec, extra=extra).where("passed")
    passes = passes.join(F.broadcast(dates), "dt").join(F.broadcast(dates.select((F.col("o") - 1).alias("o"), F.unix_date("dt").alias("_expected"))), "o", "left")
    again = F.lead("o").over(Window.partitionBy("code").orderBy("o")) == F.col("o") + 1
    gain = F.when(F.col("_next_day") == F.col("_expected"), ieee_divide(F.col("_next"), F.col("close")) - 1).otherwise(0.0)
    listed = passes.select("o", gain.alias("gain"), again.alias("again")).groupBy("o").agg(F.count("*").alias("listed"), F.avg("gain").alias("ret"), F.count_if("again").alias("stay"))
    listed = materialize(listed)
    held = listed.select((F.col("o") + 1).alias("o"), F.col("listed").alias("held"), "ret", "stay")
    days = dates.join(held, "o", "left").join(listed.select("o", "listed"), "o", "left").fillna(0)

    benchmark = benchmark_series(index_bars, spec.benchmark).select("dt", F.col("close").alias("index_close"))
    through = Window.orderBy("dt").rowsBetween(Window.unboundedPreceding, 0)  # bounded by the calendar
    days = days.join(benchmark, "dt", "full").withColumn("index_close", F.last("index_close", ignorenulls=True).over(through)).where("o IS NOT NULL")
    days = days.withColumn("equity", F.product(1 + F.col("ret")).over(through))
    return days.select(
        "dt",
        "held",
        (F.col("listed") - F.col("stay")).alias("bought"),
        (F.col("held") - F.col("stay")).alias("sold"),
        "ret",
        "equity",
        (F.col("equity") / F.max("equity").over(through) - 1).alias("drawdown"),
        ieee_divide(F.col("index_close"), F.first("index_close").over(through)).alias("index_equity"),
    )
