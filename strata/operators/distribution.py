"""Distribution operators: window-over-window drift with total variation distance, interquartile
outlier flags and approximate quantiles.

All of them aggregate first (partial aggregation per task, then a shuffle of per-group states), so a
dominant group never ships its rows to one place: counts merge as numbers, exact quantiles are found among
ranges of counted values, and approximate percentiles merge as quantile sketches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_root


def _lit_instant(value: dt.datetime | dt.date, as_timestamp: bool) -> Column:
    return F.lit(value).cast("timestamp" if as_timestamp else "date")


def window_drift(df: DataFrame, when: Column, bucket: Column, *, old: tuple, new: tuple, label: str = "bucket",
                 as_timestamp: bool = False) -> DataFrame:
    """Per bucket: counts and shares in an old and a new half-open window, their absolute difference,
    and the total variation distance (half the sum of differences) repeated on every row.

    A window with no rows has share 0 in every bucket. Rows outside both windows are ignored.
    """
    lo_old, hi_old = (_lit_instant(v, as_timestamp) for v in old)
    lo_new, hi_new = (_lit_instant(v, as_timestamp) for v in new)
    side = F.when((when >= lo_old) & (when < hi_old), "old").when((when >= lo_new) & (when < hi_new), "new")
    tagged = df.select(side.alias("__side"), bucket.alias(label)).filter(F.col("__side").isNotNull())
    counts = tagged.groupBy(label).agg(F.count_if(F.col("__side") == "old").cast("bigint").alias("old_count"),
                                       F.count_if(F.col("__side") == "new").cast("bigint").alias("new_count"))
    # Totals and the distance are windows over the per-bucket counts: one row per bucket, a size
    # bounded by the number of buckets, so gathering them in one task is safe.
    everything = Window.partitionBy()

    def share(c: str) -> Column:
        total = F.sum(c).over(everything)
        return F.when(total > 0, F.col(c) / total).otherwise(F.lit(0.0))

    shares = counts.select(label, "old_count", "new_count", share("old_count").alias("old_share"),
                           share("new_count").alias("new_share"))
    shares = shares.withColumn("abs_diff", F.abs(F.col("new_share") - F.col("old_share")))
    return shares.select(label, "old_count", "new_count", "old_share", "new_share", "abs_diff",
                         (F.sum("abs_diff").over(everything) / F.lit(2.0)).alias("tvd"))


def exact_quantiles(df: DataFrame, value: str, by: Sequence[str], probabilities: Sequence[float]) -> DataFrame:
    """``by`` columns and the array ``quantiles`` of each group's values; groups without values are left out.

    Interpolates linearly between sorted values at position p * (n - 1), as ``percentile`` does. That function holds
    all distinct values of a group in one buffer. Here values are counted first and parted into ranges in the order of
    group and value. A value's rank is the number of rows in earlier ranges plus those before it in its own, so a
    task holds one range, however large the group.
    """
    checkpoint_root(df.sparkSession)
    counts = df.filter(F.col(value).isNotNull()).groupBy(*by, F.col(value).cast("double").alias("__value")).agg(F.count(F.lit(1)).alias("__n"))
    # Written once, as a second evaluation could draw other borders between the ranges.
    placed = counts.repartitionByRange(*by, "__value").withColumn("__range", F.spark_partition_id()).checkpoint()

    ranges, group = Window.partitionBy(*by).orderBy("__range"), Window.partitionBy(*by)
    sizes = placed.groupBy(*by, "__range").agg(F.sum("__n").alias("__size")).select(
        *(F.col(c).alias(f"__by_{c}") for c in by), F.col("__range").alias("__of"),
        (F.sum("__size").over(ranges) - F.col("__size")).alias("__before"), F.sum("__size").over(group).alias("__total"))
    same = [F.col(c).eqNullSafe(F.col(f"__by_{c}")) for c in by]
    in_range = Window.partitionBy(*by, "__range").orderBy("__value")
    ranked = placed.join(sizes, reduce(Column.__and__, same, F.col("__range") == F.col("__of"))).withColumn(
        "__end", F.col("__before") + F.sum("__n").over(in_range))

    def at(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("__end")) & (rank >= F.col("__end") - F.col("__n")), F.col("__value")))

    places = [F.lit(p) * (F.col("__total") - 1) for p in probabilities]
    ends = ranked.groupBy(*by, "__total").agg(*(at(side(place)).alias(f"__{name}{i}") for i, place in enumerate(places)
                                                for name, side in (("low", F.floor), ("high", F.ceil))))

    def between(i: int, place: Column) -> Column:
        low, high = F.col(f"__low{i}"), F.col(f"__high{i}")
        return F.when(low == high, low).otherwise((F.ceil(place) - place) * low + (place - F.floor(place)) * high)

    return ends.select(*by, F.array(*(between(i, place) for i, place in enumerate(places))).alias("quantiles"))


def iqr_outliers(df: DataFrame, value: str, by: Sequence[str], k: float = 1.5) -> DataFrame:
    """Add the group's exact quartiles ``q1, q3`` and ``is_outlier`` (beyond ``k`` interquartile ranges).

    Quartiles interpolate linearly between sorted values at position p * (n - 1). NULL group keys form
    their own group (a NULL-safe join brings the quartiles back).
    """
    quartiles = exact_quantiles(df, value, by, [0.25, 0.75]).select(
        *[F.col(c).alias(f"__by_{c}") for c in by], F.col("quantiles")[0].alias("q1"), F.col("quantiles")[1].alias("q3"))
    cond = None
    for c in by:
        term = F.col(c).eqNullSafe(F.col(f"__by_{c}"))
        cond = term if cond is None else cond & term
    joined = df.join(quartiles, cond, "left").drop(*[f"__by_{c}" for c in by])
    iqr = F.col("q3") - F.col("q1")
    return joined.withColumn("is_outlier", F.coalesce((F.col(value) < F.col("q1") - k * iqr)
                                                      | (F.col(value) > F.col("q3") + k * iqr), F.lit(False)))


def approx_quantiles(df: DataFrame, value: str, by: Sequence[str], probabilities: Sequence[float],
                     names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Per group: exact row count and approximate quantiles (rank error about n / ``accuracy``)."""
    q = F.percentile_approx(F.col(value), list(probabilities), accuracy)
    g = df.groupBy(*by).agg(F.count(F.lit(1)).cast("bigint").alias("__n"), q.alias("__q"))
    return g.select(*by, "__n", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])
