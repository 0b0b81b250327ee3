"""Results do not depend on how many shuffle partitions Spark uses."""

from __future__ import annotations

import pytest

from strata.plans import analytics, claims, gold, identity, reports


@pytest.mark.parametrize("job", [claims.silver_claims_build, gold.gold_patient_history, analytics.length_of_stay,
                                 analytics.vital_sign_trends, identity.patient_identity_clusters,
                                 identity.resolved_identity_build, reports.latest_patient_records],
                         ids=lambda f: f.__name__)
def test_same_rows_for_any_partition_count(spark, sf001, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(job(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    a, b = (sorted(map(tuple, r), key=repr) for r in results)
    assert a == b and len(a) > 0
