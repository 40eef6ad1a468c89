"""Screen rules as Spark column expressions.

A rule is a boolean ``Column`` over the factor columns. Comparisons are
strict and in doubles, constants included; a null operand gives null, and
``&`` follows SQL three-valued logic. NaN never satisfies a comparison.
"""

from __future__ import annotations

import functools
import operator
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendscan.functions.numeric import nan_to_null


def factor(name: str) -> Column:
    """A bound factor, NaN treated as null."""
    return nan_to_null(F.col(name))


def constant(value: float) -> Column:
    return F.lit(float(value)).cast("double")


def scaled(name: str, by: float | None) -> Column:
    return factor(name) if by is None else factor(name) * constant(by)


def gt(a: Column, b: Column) -> Column:
    return a > b


def lt(a: Column, b: Column) -> Column:
    return a < b


def all_of(*rules: Column) -> Column:
    return functools.reduce(operator.and_, rules)


@dataclass(frozen=True)
class TrendRules:
    """Thresholds of the eight trend rules, with their customary defaults."""

    above_low: float = 1.3
    near_high_floor: float = 0.75
    near_high_ceiling: float = 1.25
    top_k: int = 99


DEFAULT_RULES = TrendRules()


def trend_rule_columns(rules: TrendRules = DEFAULT_RULES, high: str = "high52", low: str = "low52") -> dict[str, Column]:
    """Rules r1-r7 over the snapshot columns; r8 (top-k strength) needs a
    ranking and is added by ``plans.screens.with_rule_flags``."""
    close, sma50, sma150, sma200 = factor("close"), factor("sma50"), factor("sma150"), factor("sma200")
    return {
        # r1: price above both long averages
        "r1": gt(close, sma150) & gt(close, sma200),
        # r2: 150-row average above the 200-row average
        "r2": gt(sma150, sma200),
        # r3: momentum factor positive
        "r3": gt(factor("sma_momentum"), constant(0)),
        # r4: 50-row average above both long averages
        "r4": gt(sma50, sma150) & gt(sma50, sma200),
        # r5: price above the 50-row average
        "r5": gt(close, sma50),
        # r6: price more than 30 % above the 52-week low
        "r6": gt(close, scaled(low, rules.above_low)),
        # r7: price within 25 % of the 52-week high
        "r7": gt(close, scaled(high, rules.near_high_floor)) & lt(close, scaled(high, rules.near_high_ceiling)),
    }
