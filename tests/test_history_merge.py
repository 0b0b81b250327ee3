"""Merging late patient rows into the stored type-2 dimension."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.config import RunConfig
from strata.operators.change_feed import change_feed
from strata.operators.rules import RuleViolation
from strata.plans import gold, refresh
from strata.plans.gold import DIMENSION_COLUMNS, PATIENT_TRACKED, merge_patient_history, patient_dimension


def silver(spark, rows):
    """Silver rows ``(patient, day, region)``; other tracked columns are NULL."""
    schema = "patient_id string, effective_date timestamp, region string"
    df = spark.createDataFrame([(p, dt.datetime(2024, 1, day), region) for p, day, region in rows], schema)
    others = {c: F.lit(None).cast("string") for c in PATIENT_TRACKED if c != "region"}
    return df.withColumns(others)


def merged_changes(spark, old, new):
    stored, every = patient_dimension(silver(spark, old)), silver(spark, old + new)
    merged = merge_patient_history(stored, every, silver(spark, new))
    assert sorted(map(repr, merged.collect())) == sorted(map(repr, patient_dimension(every).collect()))
    key = ["patient_id", "effective_from"]
    found = change_feed(stored, merged, key, [c for c in DIMENSION_COLUMNS if c not in key], ["effective_to", "is_current"])
    return sorted((r[0], r[1].day, r[2], r[3], r[4] and r[4].day, r[5]) for r in found.collect())


def test_a_late_row_moves_the_start_of_a_stored_version(spark):
    assert merged_changes(spark, [("p", 1, "A"), ("p", 3, "B"), ("q", 1, "A")], [("p", 2, "B")]) == [
        ("p", 1, "update", ["effective_to"], 2, False), ("p", 2, "insert", [], None, True), ("p", 3, "delete", [], None, True)]


def test_a_late_row_parts_a_version_that_two_equal_rows_made(spark):
    assert merged_changes(spark, [("p", 1, "A"), ("p", 3, "A")], [("p", 2, "B"), ("new", 5, "A")]) == [
        ("new", 5, "insert", [], None, True), ("p", 1, "update", ["effective_to", "is_current"], 2, False),
        ("p", 2, "insert", [], 3, False), ("p", 3, "insert", [], None, True)]


def test_a_repeated_row_changes_nothing(spark):
    assert merged_changes(spark, [("p", 1, "A"), ("p", 3, "B")], [("p", 3, "B"), ("p", 4, "B")]) == []


def test_the_published_dimension_equals_a_full_rebuild(spark, sf001, scratch, monkeypatch):
    changes = refresh.gold_patient_history_merge(spark, sf001, "2022-10-01T00:00:00Z", output_dir=scratch).collect()
    want = gold.gold_patient_history(spark, sf001)
    got = spark.table("strata_merge.gold_patients")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert {r["_change_type"] for r in changes} >= {"insert", "update"}
    # The old intervals with the changes applied are those of the merged table.
    feed = spark.read.parquet(f"{sf001}/patient_feed.parquet").filter("_ingested_at < '2022-10-01'")
    old = patient_dimension(refresh.patients.silver_patients(refresh.patients.bronze_patients(feed, RunConfig()), RunConfig()))
    state = {(r.patient_id, r.effective_from): (r.effective_to, r.is_current) for r in old.collect()}
    for r in changes:
        if r["_change_type"] == "delete":
            del state[r["patient_id"], r["effective_from"]]
        else:
            state[r["patient_id"], r["effective_from"]] = (r["effective_to"], r["is_current"])
    assert state == {(r.patient_id, r.effective_from): (r.effective_to, r.is_current) for r in got.collect()}

    files = got.inputFiles()
    merge = gold.merge_patient_history
    monkeypatch.setattr(gold, "merge_patient_history", lambda *args: merge(*args).union(merge(*args)))
    with pytest.raises(RuleViolation):
        refresh.gold_patient_history_merge(spark, sf001, output_dir=scratch)
    assert spark.table("strata_merge.gold_patients").inputFiles() == files
