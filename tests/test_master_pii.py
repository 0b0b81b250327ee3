"""Master patient records and the scan for identifiers. All people and numbers are made up for these tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.operators.pii import scan_columns
from strata.plans import audit, gold, patients
from strata.plans.master import ATTRIBUTES, master_patient_records, master_records

AS_OF = dt.datetime(2024, 4, 15)


def test_each_attribute_survives_by_itself(spark):
    day = {n: dt.datetime(2024, 1, n) for n in range(1, 10)}
    empty = dict.fromkeys(ATTRIBUTES)
    rows = [
        empty | {"patient_id": "p1", "first_name": "Ann", "last_name": "Old", "mrn": "M1", "effective_date": day[1], "_ingested_at": day[1]},
        empty | {"patient_id": "p2", "first_name": " ", "last_name": "New ", "effective_date": day[3], "_ingested_at": day[2]},
        empty | {"patient_id": "p2", "gender": "F", "effective_date": None, "_ingested_at": day[9]},
        # Dates after the run count as its own date, so the later delivery wins.
        empty | {"patient_id": "p1", "insurance_id": "I1", "effective_date": dt.datetime(2030, 1, 1), "_ingested_at": day[4]},
        empty | {"patient_id": "p2", "insurance_id": "I2", "effective_date": dt.datetime(2029, 1, 1), "_ingested_at": day[5]},
        empty | {"patient_id": None, "first_name": "Nobody", "effective_date": day[9], "_ingested_at": day[9]},
    ]
    schema = ", ".join(["patient_id string", *(f"{c} string" for c in ATTRIBUTES), "effective_date timestamp, _ingested_at timestamp"])
    order = [part.split()[0] for part in schema.split(", ")]
    feed = spark.createDataFrame([tuple(r[c] for c in order) for r in rows + rows[:2]], schema)
    master = spark.createDataFrame([("p1", "p1"), ("p2", "p1"), ("p3", "p3")], "patient_id string, master_patient_id string")
    claims = spark.createDataFrame([("p1", 2.5), ("p2", 1.0), ("p2", None)], "patient_id string, claim_amount double")
    events = spark.createDataFrame([("p2",), ("p2",)], "patient_id string")
    found = sorted(map(tuple, master_records(feed, master, claims, events, F.lit(AS_OF)).collect()))
    assert found == [("p1", ["p1", "p2"], "Ann", "New ", None, "F", "M1", "I2", None, 3, 3.5, 2),
                     ("p3", ["p3"], None, None, None, None, None, None, None, 0, 0.0, 0)]


def test_every_patient_and_fact_has_one_master(spark, sf001, scratch):
    records = master_patient_records(spark, sf001, output_dir=scratch).collect()
    ids = [i for r in records for i in r.patient_ids]
    feed = spark.read.parquet(f"{sf001}/patient_feed.parquet")
    assert sorted(ids) == sorted(r[0] for r in feed.select("patient_id").distinct().collect() if r[0] is not None)
    assert sum(r.claim_count for r in records) == gold.gold_claims_fact(spark, sf001).count()
    assert sum(r.event_count for r in records) == gold.gold_medical_events_fact(spark, sf001).count()
    assert spark.read.parquet(f"{scratch}/patient_master_map").count() == len(ids)


def test_identifiers_are_counted_once_a_value(spark):
    values = ["123-45-6789 and 123-45-6789", "0123-45-6789", "123-45-67890", "call (555) 123-4567", "555.123 4567", "555-123-45678", "A@B.Cd", "a @b.cd", " @b.cd", "x@y.c", None]
    df = spark.createDataFrame([(v, None, 1) for v in values], "`odd.name` string, empty string, number int")
    assert [tuple(r) for r in scan_columns(df).collect()] == [("odd.name", 10, 1, 2, 1), ("empty", 0, 0, 0, 0)]
    assert scan_columns(df.select("number")).count() == 0


def test_scan_has_every_text_column(spark, sf001):
    found = audit.pii_column_scan(spark, sf001).collect()
    silver = {f.name for f in patients.silver_patients_build(spark, sf001).schema if f.dataType.simpleString() == "string"}
    assert {r.column_name for r in found if r.table_name == "silver_patients_build"} == silver
    assert len({r.table_name for r in found}) == 9 and len({r[:2] for r in found}) == len(found)
