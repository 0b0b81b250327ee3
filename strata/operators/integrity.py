"""Referential integrity between a child table and its parent table.

All three are joins that never multiply child rows: anti and semi joins emit each child row at most
once however often the parent key repeats. Spark picks the join strategy from its size estimates
(a broadcast only when the parent side is estimated under the broadcast threshold).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orphan_rows(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose key matches no parent key (NULL keys never match, so they are orphans too)."""
    parent_keys = parent.select(F.col(parent_key or key).alias(key))
    return child.join(parent_keys, key, "left_anti")


def enforce_foreign_key(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose key exists in the parent, each kept once."""
    parent_keys = parent.select(F.col(parent_key or key).alias(key))
    return child.join(parent_keys, key, "left_semi")


def orphan_keys(child: DataFrame, parent: DataFrame, key: str, count_name: str = "references") -> DataFrame:
    """Distinct non-null child keys absent from the parent, with the number of child rows using each.

    The child is aggregated to one row per key first (map-side partial counts), so only distinct
    keys take part in the anti join.
    """
    counts = (child.filter(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).cast("bigint").alias(count_name)))
    return orphan_rows(counts, parent.filter(F.col(key).isNotNull()), key)
