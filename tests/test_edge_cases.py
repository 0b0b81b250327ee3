"""Small cases in which results depended on something that must not matter."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.functions.columns import strict_date
from strata.plans.identity import link_quality


def test_date_with_line_break_is_no_date(spark):
    rows = spark.createDataFrame([("2024-01-02",), ("2024-01-02\n",)], "d string").select(strict_date(F.col("d")).isNull()).collect()
    assert [r[0] for r in rows] == [False, True]


def test_only_later_links_of_a_pair_are_repeats(spark):
    links = spark.createDataFrame([(1, "a", "b", "t"), (2, "a", "b", "t"), (3, "a", "c", "t")],
                                  "link_id long, source_identity_resolution_id string, target_identity_resolution_id string, relationship_type string")
    records = spark.createDataFrame([("a",), ("b",)], "identity_resolution_id string")
    assert link_quality(links, records).first().repeated_pair_links == 1
