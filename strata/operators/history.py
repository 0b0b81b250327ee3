"""Versioned history: type-2 slowly changing dimensions, point-in-time views and as-of joins.

Validity intervals are half-open ``[effective_from, effective_to)``; a NULL end means the version is
still open (current).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scd2(df: DataFrame, key: str, ts: str, tracked: Sequence[str], *, valid_from: str = "effective_from",
         valid_to: str = "effective_to", current: str = "is_current") -> DataFrame:
    """Type-2 history of ``tracked`` columns per ``key`` ordered by ``ts`` (rows with a NULL ``ts`` are
    left out: they have no place in time).

    * Rows sharing a key and an instant collapse to one: the greatest tracked values, compared in
      the listed order with NULL lowest (an aggregate, combined map-side).
    * A row opens a new version only when its tracked values differ (NULL equal to NULL) from the
      previous kept row, so unchanged re-deliveries collapse into one version.
    * Each version ends where the next one starts; the last is open and current.

    Previous and next rows come from :func:`strata.operators.sequence.with_neighbours`, partitioned by
    key and day, so a key with a very long history is not sorted in one task.
    """
    from strata.operators.sequence import with_neighbours

    per_instant = (df.filter(F.col(ts).isNotNull()).groupBy(key, ts)
                   .agg(F.max(F.struct(*[F.col(c) for c in tracked])).alias("__v"))
                   .withColumn("__day", F.to_date(ts)))
    prev = with_neighbours(per_instant, key, "__day", ts, ["__v"], lags=1)
    changes = prev.filter(F.col("__v_lag1").isNull() | ~F.col("__v").eqNullSafe(F.col("__v_lag1")))
    versions = changes.select(key, "__v", F.col(ts).alias(valid_from), "__day")
    nxt = with_neighbours(versions, key, "__day", valid_from, [valid_from, "__v"], leads=1)
    return nxt.select(key, *[F.col(f"__v.{c}").alias(c) for c in tracked], valid_from,
                      F.col(f"{valid_from}_lead1").alias(valid_to),
                      F.col(f"{valid_from}_lead1").isNull().alias(current))


def active_at(history: DataFrame, ts: Column, *, valid_from: str = "effective_from",
              valid_to: str = "effective_to") -> DataFrame:
    """Versions valid at instant ``ts``: start at or before it, end open or after it."""
    return history.filter((F.col(valid_from) <= ts) & (F.col(valid_to).isNull() | (F.col(valid_to) > ts)))


def join_as_of(facts: DataFrame, history: DataFrame, key: str, instant: Column, *, valid_from: str = "effective_from",
               valid_to: str = "effective_to", prefix: str = "__h_") -> DataFrame:
    """Attach to each fact the version of its key valid at ``instant`` (a left join; NULLs when none).

    The join is an equi-join on the key with the interval as an extra condition, so Spark partitions
    both sides by key; intervals of one key never overlap, hence at most one match per fact.
    """
    h = history.select(*[F.col(c).alias(prefix + c) for c in history.columns])
    cond = ((F.col(key) == F.col(prefix + key)) & (F.col(prefix + valid_from) <= instant)
            & (F.col(prefix + valid_to).isNull() | (F.col(prefix + valid_to) > instant)))
    return facts.join(h, cond, "left")

