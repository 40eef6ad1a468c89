"""Top-k selection and ranking without moving a whole table into one task.

* ``top_k`` / ``top_k_flag``: Spark plans ``orderBy().limit(k)`` as a
  per-partition top-k followed by a merge of at most ``k`` rows per
  partition, so only ``k``-bounded data meets in one place.
* ``first_per_group``, ``top_k_per_group``: a rank filter that Spark turns into
  a map-side ``WindowGroupLimit`` before the shuffle; a large ``k`` is taken
  from parts of each group first.
* ``value_rank``: the exact "1 + number of strictly smaller values" rank.
  Values are split into quantile ranges; each range is ranked in its own
  task and shifted by the exact count of all lower ranges.
* ``approx_value_rank``: the same ranges without the in-range ranking, for
  very large sets; the rank error is bounded by the range width.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendscan.functions.numeric import nan_to_null
from trendscan.session import materialize

# Above this many rows a side is never forced into a broadcast (top-k
# winners are a few small columns, so this is tens of megabytes at most).
BROADCAST_ROW_LIMIT = 1_000_000
# Spark limits a rank filter before the shuffle up to this many rows a group
# (its default); beyond, one window task sorts so many rows at most.
MAP_SIDE_LIMIT = 1000
ROWS_PER_PART = 1_000_000


def rankable(value: str) -> Column:
    """Neither null nor NaN."""
    return nan_to_null(value).isNotNull()


def ranking_order(value: str, tie: str) -> list[Column]:
    """Descending value (plus infinity first), ties by ``tie`` ascending."""
    return [F.col(value).desc(), F.col(tie).asc()]


def top_k(df: DataFrame, k: int, value: str, tie: str = "code") -> DataFrame:
    """The first ``k`` rows by ``value`` descending then ``tie`` ascending;
    null and NaN values are never ranked."""
    return df.where(rankable(value)).orderBy(*ranking_order(value, tie)).limit(int(k))


def top_k_flag(df: DataFrame, k: int, value: str, key: str = "code", flag: str = "in_top") -> DataFrame:
    """Adds boolean ``flag``: whether the row's ``key`` is among the top
    ``k`` of the whole frame (false for null or NaN values)."""
    winners = top_k(df.select(key, value), k, value, key).select(key, F.lit(True).alias(flag))
    if k <= BROADCAST_ROW_LIMIT:
        winners = F.broadcast(winners)
    joined = df.join(winners, key, "left")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False))).select(*df.columns, flag)


def first_per_group(df: DataFrame, k: int, groups: list[str], order: list[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered from 1.

    Up to ``MAP_SIDE_LIMIT``, Spark drops later rows before its shuffle. Beyond
    it, a group is dealt over parts of about ``ROWS_PER_PART`` rows by a hash of
    the rows, only the first ``k`` of each part go on, and this repeats until
    a group is that small. So no task sorts a whole large group."""
    ranked = lambda rows, keys: rows.withColumn(rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col(rank) <= k)
    while k > MAP_SIDE_LIMIT:
        largest = df.groupBy(*groups).count().agg(F.max("count")).first()[0] or 0
        parts = largest // max(ROWS_PER_PART, 2 * k)
        if parts < 2:
            break
        dealt = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
        df = materialize(ranked(dealt, [*groups, "_part"]).drop("_part", rank))
    return ranked(df, groups)


def top_k_per_group(df: DataFrame, k: int, group: str, value: str, tie: str = "code", rank: str = "rank") -> DataFrame:
    """Rows ranked ``k`` or better within each ``group``."""
    return first_per_group(df.where(rankable(value)), k, [group], ranking_order(value, tie), rank)


def _range_bounds(df: DataFrame, value: str, buckets: int, rel_error: float) -> list[float]:
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.approxQuantile(value, probs, rel_error)
    return sorted(set(bounds))


def _bucket(value: str, bounds: list[float]) -> Column:
    """Number of bounds strictly below the value: equal values share a
    bucket and buckets rise with the value."""
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(float(b)) for b in bounds])
    return F.size(F.filter(arr, lambda b: b < F.col(value)))


def _offsets(counts: dict[int, int]) -> tuple[Column, int]:
    """Rows below each bucket, as a literal lookup on ``_bucket``, and the
    total number of rows."""
    total, pairs = 0, []
    for b in sorted(counts):
        pairs += [F.lit(b), F.lit(total).cast("bigint")]
        total += counts[b]
    if len(pairs) <= 2:
        return F.lit(0).cast("bigint"), total
    return F.create_map(*pairs)[F.col("_bucket")], total


def value_rank(
    df: DataFrame,
    value: str,
    rank: str = "rank",
    total: str = "n",
    rows_per_bucket: int = 50_000,
) -> DataFrame:
    """Adds ``rank`` = 1 + number of rows with a strictly smaller ``value``
    (ties share the lower rank) and ``total`` = number of ranked rows. Rows
    with a null or NaN value get null for both.

    Ties are first collapsed into (value, count) pairs, so a value held by a
    third of all rows becomes one row. The pairs are split into quantile
    ranges; each range is ranked by its own window task and shifted by the
    exact count of all lower ranges, collected as one number per range.
    """
    ranked_rows = df.where(rankable(value))
    pairs = ranked_rows.groupBy(value).agg(F.count(F.lit(1)).alias("_cnt"))
    n_pairs = pairs.count()
    buckets = max(1, min(1000, math.ceil(n_pairs / rows_per_bucket)))
    bounds = _range_bounds(pairs, value, buckets, 0.5 / buckets)
    pairs = pairs.withColumn("_bucket", _bucket(value, bounds))
    counts = {r[0]: r[1] for r in pairs.groupBy("_bucket").agg(F.sum("_cnt")).collect()}
    offset, n = _offsets(counts)
    below = Window.partitionBy("_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranks = pairs.select(
        value,
        (offset + F.coalesce(F.sum("_cnt").over(below), F.lit(0)) + F.lit(1)).alias(rank),
    )
    if n_pairs <= BROADCAST_ROW_LIMIT:
        # one row per distinct value, counted above: a value shared by many
        # rows then never concentrates them in one join task
        ranks = F.broadcast(ranks)
    out = df.join(ranks, value, "left")
    return out.withColumn(total, F.when(F.col(rank).isNotNull(), F.lit(n).cast("bigint"))).select(
        *df.columns, rank, total
    )


def value_rank_by_group(
    df: DataFrame,
    group: str,
    value: str,
    rank: str = "rank",
    total: str = "n",
    buckets: int = 64,
    accuracy: int = 10_000,
) -> DataFrame:
    """``value_rank`` within each ``group`` (such as a date), for every group
    at once and without gathering a group into one task.

    Ties collapse to ``(group, value, count)``; each group's values are cut
    into ``buckets`` quantile ranges (``percentile_approx``, which merges
    map-side); each ``(group, range)`` is ranked by its own window task and
    shifted by the exact count of the group's lower ranges, taken from a
    table of at most groups x buckets rows. Approximate bounds only move
    rows between ranges; the ranks stay exact.
    """
    pairs = df.where(rankable(value)).groupBy(group, value).agg(F.count(F.lit(1)).alias("_cnt"))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = pairs.groupBy(group).agg(
        F.percentile_approx(value, probs, accuracy).alias("_bounds"), F.sum("_cnt").alias(total)
    )
    pairs = pairs.join(bounds, group).withColumn(
        "_bucket", F.size(F.filter("_bounds", lambda b: b < F.col(value)))
    )
    per_bucket = pairs.groupBy(group, "_bucket").agg(F.sum("_cnt").alias("_in_bucket"))
    lower = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(group, "_bucket", F.coalesce(F.sum("_in_bucket").over(lower), F.lit(0)).alias("_offset"))
    below = Window.partitionBy(group, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranks = pairs.join(offsets, [group, "_bucket"]).select(
        group,
        value,
        (F.col("_offset") + F.coalesce(F.sum("_cnt").over(below), F.lit(0)) + F.lit(1)).alias(rank),
        F.col(total).cast("bigint").alias(total),
    )
    return df.join(ranks, [group, value], "left").select(*df.columns, rank, total)


def approx_value_rank(
    df: DataFrame,
    value: str,
    rank: str = "rank",
    total: str = "n",
    buckets: int = 400,
    rel_error: float = 0.0005,
) -> DataFrame:
    """Approximate ``value_rank`` without any shuffle of the rows.

    The rank used is 1 + the exact number of rows in lower quantile ranges.
    Rows strictly inside one range number at most ``n / buckets + 2 *
    rel_error * n``, which bounds the error (0.35 % of n by default). Ranks
    never decrease as the value rises, and equal values share a rank.
    """
    ranked_rows = df.where(rankable(value))
    bounds = _range_bounds(ranked_rows, value, buckets, rel_error)
    bucketed = df.withColumn("_bucket", F.when(rankable(value), _bucket(value, bounds)))
    counts = {
        r[0]: r[1]
        for r in bucketed.where(F.col("_bucket").isNotNull()).groupBy("_bucket").count().collect()
    }
    offset, n = _offsets(counts)
    return bucketed.select(
        *df.columns,
        F.when(F.col("_bucket").isNotNull(), offset + F.lit(1)).alias(rank),
        F.when(F.col("_bucket").isNotNull(), F.lit(n).cast("bigint")).alias(total),
    )


def rating_1_to_99(rank: str = "rank", total: str = "n") -> Column:
    """``1 + floor(98 * (rank - 1) / (n - 1))``, 99 when ``n`` is 1; null
    for unranked rows. Integer arithmetic, so no rounding."""
    r, n = F.col(rank).cast("bigint"), F.col(total).cast("bigint")
    scaled = F.lit(1) + F.floor((F.lit(98) * (r - 1)) / F.greatest(n - 1, F.lit(1)))
    return F.when(r.isNull(), F.lit(None)).when(n == 1, F.lit(99)).otherwise(scaled).cast("int")
