"""Approximate monitoring queries stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from strata.config import RunConfig
from strata.plans import analytics
from strata.plans.layers import Layers


def test_approx_unique_patients_within_bound(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    approx = analytics.approx_unique_patients_by_file(spark, d)
    exact = (spark.read.parquet(f"{d}/medical_event_feed.parquet").groupBy("_file_name", "source_system")
             .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("patient_id").alias("exact")))
    cond = (approx["_file_name"] == exact["_file_name"]) & approx["source_system"].eqNullSafe(exact["source_system"])
    rows = approx.join(exact, cond).select("events", "n", "approx_patients", "exact").collect()
    assert len(rows) == approx.count() == exact.count()
    for r in rows:
        assert r["events"] == r["n"] and r["approx_patients"] >= 0
        if r["exact"] < 20:
            assert abs(r["approx_patients"] - r["exact"]) <= 1
        else:
            assert abs(r["approx_patients"] - r["exact"]) <= 0.05 * r["exact"]


def test_approx_quantiles_rank_within_bound(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    got = {r["procedure_code"]: r for r in analytics.approx_claim_amount_quantiles(spark, d).collect()}
    claims = Layers(spark, d, RunConfig()).claims_fact.filter(F.col("claim_amount").isNotNull())
    groups = {}
    for r in claims.select("procedure_code", "claim_amount").collect():
        groups.setdefault(r["procedure_code"], []).append(r["claim_amount"])
    assert set(got) == set(groups)
    for code, values in groups.items():
        values.sort()
        n = len(values)
        assert got[code]["claims"] == n
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[code][name]]
            assert ranks and min(abs(rank - target) for rank in ranks) <= max(1, 0.01 * n)
        assert got[code]["p25"] <= got[code]["p50"] <= got[code]["p75"] <= got[code]["p95"]
