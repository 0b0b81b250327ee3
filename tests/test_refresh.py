"""The scheduled refresh: every table built, bronze + quarantine = landing, and a rerun changes nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from strata.config import RunConfig
from strata.operators.rules import RuleViolation
from strata.plans import claims, events, gold, identity, patients
from strata.plans.refresh import REPORT_NAMES, medallion_refresh_run
from strata.sources.export import WRITE_OPTIONS
from strata.sources.schemas import LANDING_SCHEMAS
from strata.sources.tables import read_table


def test_refresh_builds_every_table_and_reruns_idempotently(spark, sf001, scratch, monkeypatch):
    out = os.path.join(scratch, "medallion")
    first = {r["table_name"]: r["rows"] for r in medallion_refresh_run(spark, sf001, output_dir=out).collect()}
    assert set(first) == set(REPORT_NAMES.values())
    for entity_rows, (kept, rejected) in [
        (spark.read.parquet(f"{sf001}/patient_feed.parquet").count(), ("bronze_patients_ingest", "patient_quarantine")),
        (spark.read.parquet(f"{sf001}/claim_feed.parquet").count(), ("bronze_claims_ingest", "claim_quarantine")),
        (spark.read.parquet(f"{sf001}/medical_event_feed.parquet").count(),
         ("bronze_medical_events_ingest", "medical_event_quarantine")),
    ]:
        assert first[kept] + first[rejected] == entity_rows
    assert first["silver_patients_build"] == patients.silver_patients_build(spark, sf001).count()
    assert first["silver_claims_build"] == claims.silver_claims_build(spark, sf001).count()
    assert first["silver_medical_events_build"] == events.silver_medical_events_build(spark, sf001).count()
    props = dict(spark.sql("SHOW TBLPROPERTIES strata.gold_patients").collect())
    assert props.get("layer") == "gold"
    second = {r["table_name"]: r["rows"] for r in medallion_refresh_run(spark, sf001, output_dir=out).collect()}
    assert second == first
    counts = spark.table("strata.rule_counts")
    assert counts.select("table_name").distinct().count() == 8
    judged = counts.filter("table_name = 'bronze_claims'").select((F.col("passed") + F.col("failed")).alias("n")).distinct()
    assert [r["n"] for r in judged.collect()] == [spark.read.parquet(f"{sf001}/claim_feed.parquet").count()]

    # A broken rule stops the run, and the published gold and identity tables stay on the version before.
    gated = ["gold_patients", "gold_claims", "resolved_identity", "gold_identity_metrics"]
    published = {name: sorted(spark.table(f"strata.{name}").inputFiles()) for name in gated}
    silver_claims, resolved = claims.silver_claims, identity.resolved_identity
    for module, name, broken in [
        (claims, "silver_claims", lambda *args: silver_claims(*args).union(silver_claims(*args))),
        (identity, "resolved_identity", lambda *args: resolved(*args).withColumn("entity_id", F.lit(None).cast("string"))),
    ]:
        with monkeypatch.context() as patch, pytest.raises(RuleViolation):
            patch.setattr(module, name, broken)
            medallion_refresh_run(spark, sf001, output_dir=out)
        assert {name: sorted(spark.table(f"strata.{name}").inputFiles()) for name in gated} == published


def test_refresh_from_clean_files_without_rejects(spark, sf001, scratch):
    """Only rows that pass every rule, as CSV files: the quarantine tables are empty and the run goes through."""
    landing, cfg = os.path.join(scratch, "landing"), RunConfig()
    for entity, feed, rules in [("patients", "patient_feed", patients.patient_quarantine_rows),
                                ("claims", "claim_feed", claims.claim_quarantine_rows),
                                ("medical_events", "medical_event_feed", events.event_quarantine_rows)]:
        schema, key = LANDING_SCHEMAS[entity], LANDING_SCHEMAS[entity].fieldNames()[0]
        rows = read_table(spark, sf001, feed)
        clean = rows.filter(F.col(key).isNotNull()).join(rules(rows, cfg).select(key), key, "left_anti")
        clean.select(*schema.fieldNames()).write.options(**WRITE_OPTIONS).csv(os.path.join(landing, entity, "first.csv"))
    report = medallion_refresh_run(spark, sf001, output_dir=os.path.join(scratch, "out"), landing_root=landing)
    rows = {r["table_name"]: r["rows"] for r in report.collect()}
    assert rows["patient_quarantine"] == rows["claim_quarantine"] == rows["medical_event_quarantine"] == 0
    assert rows["gold_claims_fact"] > 0


def test_a_large_month_is_written_by_several_tasks_and_sorted_by_patient(spark, scratch):
    fact = spark.range(0, 200_000, 1, 8).select(F.sha2(F.col("id").cast("string"), 256).alias("patient_id"),
                                                F.lit(2024).alias("claim_year"), F.lit(1).alias("claim_month"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "1m")
    try:
        gold.write_fact(fact, os.path.join(scratch, "fact"), "claim_year", "claim_month")
    finally:
        spark.conf.set(size, before)
    files = spark.read.parquet(os.path.join(scratch, "fact")).inputFiles()
    assert len(files) > 1
    for file in files:
        ids = [r["patient_id"] for r in spark.read.parquet(file).collect()]
        assert ids == sorted(ids)
