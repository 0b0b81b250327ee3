"""Change feed between two snapshots of a keyed table.

Without a storage-level change log, changes are recovered by diffing snapshots: a full outer join on
the key, and a NULL-safe comparison of every compared column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def change_feed(old: DataFrame, new: DataFrame, keys: Sequence[str], compare: Sequence[str], values: Sequence[str] = ()) -> DataFrame:
    """``keys``, ``_change_type`` (insert / update / delete) and ``changed_columns`` (ascending).

    Unchanged keys produce no row; inserts and deletes carry an empty column list. ``values`` names compared
    columns to return as well: as they are in ``new``, or in ``old`` for a deleted key.
    """
    compare = sorted(compare)
    o = old.select(*keys, F.struct(*compare).alias("__old"))
    n = new.select(*keys, F.struct(*compare).alias("__new"))
    joined = o.join(n, list(keys), "full_outer")
    diff = F.array_compact(F.array(*[
        F.when(~F.col(f"__old.{c}").eqNullSafe(F.col(f"__new.{c}")), F.lit(c)) for c in compare]))
    change = (F.when(F.col("__old").isNull(), "insert").when(F.col("__new").isNull(), "delete")
              .when(F.size(diff) > 0, "update"))
    return (joined.select(*keys, change.alias("_change_type"),
                          F.when(F.col("__old").isNotNull() & F.col("__new").isNotNull(), diff)
                          .otherwise(F.array().cast("array<string>")).alias("changed_columns"),
                          *(F.when(F.col("__new").isNull(), F.col(f"__old.{c}")).otherwise(F.col(f"__new.{c}")).alias(c) for c in values))
            .filter(F.col("_change_type").isNotNull()))
