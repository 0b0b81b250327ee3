"""Physical-plan checks: narrow layers stay narrow, nothing runs in Python, no cartesian products, and
per-patient sequences are not partitioned by patient alone."""

from __future__ import annotations

import importlib

import pytest

from strata.config import RunConfig
from strata.plans.layers import Layers

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

# Jobs whose plans are inspected (streams and writers run actions when called, so they are left out).
JOBS = [
    ("strata.plans.patients", ["bronze_patients_ingest", "patient_quarantine", "patient_rule_report",
                               "silver_patients_build", "silver_patients_quality_metrics", "patient_validation_flags"]),
    ("strata.plans.claims", ["bronze_claims_ingest", "claim_quarantine", "silver_claims_build", "latest_claim_status"]),
    ("strata.plans.events", ["bronze_medical_events_ingest", "medical_event_quarantine", "clinical_measurements",
                             "silver_medical_events_build", "retained_recent_events"]),
    ("strata.plans.gold", ["gold_patient_history", "gold_claims_fact", "gold_medical_events_fact",
                           "claims_with_patient_version", "patients_active_at"]),
    ("strata.plans.analytics", ["length_of_stay", "vital_sign_trends", "care_pathway_transitions", "patient_360",
                                "claim_amount_outliers", "claim_amount_drift", "approx_claim_amount_quantiles"]),
    ("strata.plans.reports", ["quarantine_reason_counts", "orphan_claims", "orphan_patient_keys", "dataset_summary",
                              "export_validation_errors", "first_export_errors", "latest_patient_records",
                              "source_staleness_report", "latest_job_runs"]),
    ("strata.plans.identity", ["resolved_identity_build", "enriched_identity_build", "identity_metrics_build",
                               "identity_reachability", "fuzzy_duplicate_patients", "identity_coverage"]),
    ("strata.plans.landing", ["rescued_landing_rows", "patient_json_ingest"]),
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", [(m, n) for m, names in JOBS for n in names])
def test_no_python_and_no_pair_enumeration(spark, sf001, module, name):
    plan = plan_of(getattr(importlib.import_module(module), name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), name
    assert not any(node in plan for node in PAIR_NODES), name


def test_bronze_and_silver_patients_are_narrow(spark, sf001):
    layers = Layers(spark, sf001, RunConfig())
    for df in (layers.bronze_patients, layers.silver_patients, layers.bronze_claims, layers.bronze_events):
        plan = plan_of(df)
        assert "Exchange" not in plan
        assert "PushedFilters" in plan


def test_latest_delivery_uses_partial_group_limit(spark, sf001):
    assert "WindowGroupLimit" in plan_of(Layers(spark, sf001, RunConfig()).silver_claims)


def test_sequences_partition_by_patient_and_day(spark, sf001):
    from strata.plans.analytics import stays

    plan = plan_of(stays(Layers(spark, sf001, RunConfig()).events_fact))
    windows = [line for line in plan.splitlines() if "Window [" in line and "row_number" in line]
    assert windows and all("event_date" in line.split("Window [")[1] for line in windows)


@pytest.mark.parametrize("module,name,scans", [("analytics", "length_of_stay", 2), ("gold", "gold_patient_history", 1), ("gold", "gold_claims_fact", 2),
                                               ("analytics", "patient_360", 7)])
def test_inputs_are_read_once_for_each_use(spark, sf001, module, name, scans):
    plan = plan_of(getattr(importlib.import_module(f"strata.plans.{module}"), name)(spark, sf001))
    assert plan.count("FileScan") <= scans


def test_event_metrics_spread_events_before_counting_ids(spark, sf001):
    from strata.plans.events import bronze_medical_events_quality_metrics

    plan = bronze_medical_events_quality_metrics(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    # The plan is printed from the result down to the scan.
    assert "RepartitionByExpression [event_id" in plan[plan.rindex("Aggregate"):]


def test_neighbours_spread_a_key_that_a_join_has_gathered(spark):
    from strata.operators.sequence import with_neighbours

    events = spark.createDataFrame([("p", 1, 1), ("p", 2, 2)], "patient string, day int, event int")
    known = events.join(spark.createDataFrame([("p",)], "patient string").hint("merge"), "patient", "left_semi")
    plan = plan_of(with_neighbours(known, "patient", "day", "event", ["event"], leads=1))
    assert "SortMergeJoin" in plan
    assert any("hashpartitioning(patient" in line and ", day" in line for line in plan.splitlines())
