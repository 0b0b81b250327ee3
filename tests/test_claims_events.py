"""Claim and clinical event layers: parsing boundaries, classification, measurements and the split law."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.config import RunConfig
from strata.plans import claims as C
from strata.plans import events as E
from strata.plans import gold
from strata.sources.schemas import CLAIM_RAW, MEDICAL_EVENT_RAW

AS_OF = dt.datetime(2024, 4, 15, tzinfo=dt.timezone.utc)
CFG = RunConfig(as_of=AS_OF)
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def claim(cid="CLM_0000000001", **kw):
    """A clean raw claim (made-up values); keyword overrides per field."""
    base = dict(claim_id=cid, patient_id="PAT_000000001", claim_amount="120.00", claim_date="2024-01-10",
                diagnosis_code="I10", procedure_code="99213", claim_status="paid", provider_id="PCP_0001",
                service_location="Office", source_system="CLAIMS_SYSTEM", _ingested_at=T0, _file_name="claims/c.csv")
    base.update(kw)
    return base


def event(eid="EVT_00000000001", **kw):
    """A clean raw clinical event (made-up values); keyword overrides per field."""
    base = dict(event_id=eid, patient_id="PAT_000000001", event_date="2024-04-01", event_type="vital_signs",
                medical_provider="DR_0001", event_details="Vitals", clinical_results="BP: 120/80",
                source_system="LAB_SYSTEM", _ingested_at=T0, _file_name="medical_events/e.csv")
    base.update(kw)
    return base


def frame(spark, schema, records):
    schema = T.StructType(schema.fields + [T.StructField("_file_name", T.StringType())])
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in records], schema)


@pytest.mark.parametrize("text,expected", [("$1,234.50", 1234.5), ("abc", 0.0), ("1.2.3", 0.0), ("1e3", 13.0),
                                           (" 12.40 ", 12.4), ("$-12", 12.0), ("", 0.0)])
def test_amount_parsing(spark, text, expected):
    df = spark.createDataFrame([(text,)], "claim_amount string")
    assert df.select(C.amount_numeric().alias("a")).first()["a"] == pytest.approx(expected)


def test_claim_quarantine_and_negative_amounts(spark):
    raw = frame(spark, CLAIM_RAW, [claim("CLM_0000000001", claim_amount="-5"),
                                   claim("CLM_0000000002", claim_amount="$-5"),
                                   claim("C1", patient_id=None, claim_amount="", claim_date=None, source_system="x")])
    bronze = C.bronze_claims(raw, CFG)
    quarantine = C.claim_quarantine_rows(raw, CFG)
    assert bronze.count() + quarantine.count() == 3
    assert bronze.first()["_claim_amount_numeric"] == 5.0
    reasons = dict(quarantine.select("claim_id", "_quarantine_reason").collect())
    assert reasons["CLM_0000000001"] == "NEGATIVE_CLAIM_AMOUNT;"
    assert reasons["C1"] == ("INVALID_CLAIM_ID;INVALID_PATIENT_ID;MISSING_CLAIM_AMOUNT;MISSING_CLAIM_DATE;"
                             "INVALID_SOURCE_SYSTEM;")


@pytest.mark.parametrize("amount,dx,px,score", [("5000.01", "I10", None, 3), ("5000", "I10", "99213", 2),
                                                 ("501", "I10", None, 1), ("500", "I10", None, 0)])
def test_claim_complexity(spark, amount, dx, px, score):
    raw = frame(spark, CLAIM_RAW, [claim(claim_amount=amount, diagnosis_code=dx, procedure_code=px)])
    assert C.bronze_claims(raw, CFG).first()["claim_complexity_score"] == score


@pytest.mark.parametrize("dx,valid", [("I10", True), ("M25.512", True), ("i10", False), (None, True),
                                      ("E11.9 ", False), ("I10\n", False)])
def test_diagnosis_codes(spark, dx, valid):
    raw = frame(spark, CLAIM_RAW, [claim(diagnosis_code=dx)])
    assert C.bronze_claims(raw, CFG).first()["diagnosis_code_valid"] is valid


@pytest.mark.parametrize("px,valid", [("99213", True), ("G0121", False), (None, True), ("9921", False)])
def test_procedure_codes(spark, px, valid):
    raw = frame(spark, CLAIM_RAW, [claim(procedure_code=px)])
    assert C.bronze_claims(raw, CFG).first()["procedure_code_valid"] is valid


def test_status_standardization_and_reasonable_amounts(spark):
    raw = frame(spark, CLAIM_RAW, [claim("CLM_0000000001", claim_status="Accepted"),
                                   claim("CLM_0000000002", claim_status="on_hold", claim_amount="1e3"),
                                   claim("CLM_0000000003", claim_status=" paid", claim_amount=" 99.5 ")])
    got = dict(C.bronze_claims(raw, CFG).select("claim_id", "claim_status_standardized").collect())
    assert got == {"CLM_0000000001": "approved", "CLM_0000000002": "on_hold", "CLM_0000000003": " paid"}
    report = {r["rule"]: r for r in C.rule_report(raw, C.bronze_rules()).collect()}
    assert report["reasonable_claim_amounts"]["passed"] == 2  # '1e3' is not a plain decimal


def test_silver_claims_takes_latest_delivery_and_known_patients(spark):
    later = T0 + dt.timedelta(days=1)
    raw = frame(spark, CLAIM_RAW, [
        claim("CLM_0000000001", claim_status="submitted"),
        claim("CLM_0000000001", claim_status="denied", _ingested_at=later),
        claim("CLM_0000000002", patient_id="PAT_UNKNOWN01"),
        claim("CLM_0000000003", claim_amount="2000000"),
    ])
    patients = spark.createDataFrame([("PAT_000000001",), ("PAT_000000001",)], "patient_id string")
    silver = C.silver_claims(C.bronze_claims(raw, CFG), patients, CFG)
    got = {r["claim_id"]: r for r in silver.collect()}
    assert set(got) == {"CLM_0000000001"}
    assert got["CLM_0000000001"]["claim_status"] == "denied"
    assert got["CLM_0000000001"]["claim_category"] == "coded"
    assert got["CLM_0000000001"]["claim_date"] == dt.date(2024, 1, 10)


@pytest.mark.parametrize("provider,kind", [("NP_0007", "nurse_practitioner"), ("SANDRA RN_1", "physician"),
                                           (None, "unknown"), (" pa_0003", "physician_assistant"),
                                           ("RN_0012", "registered_nurse")])
def test_provider_types(spark, provider, kind):
    raw = frame(spark, MEDICAL_EVENT_RAW, [event(medical_provider=provider)])
    assert E.bronze_events(raw, CFG).first()["provider_type"] == kind


@pytest.mark.parametrize("text,sys,dia,normal,flags,vitals", [
    ("BP: 180/120", 180, 120, True, "", True),
    ("BP: 201/90", 201, 90, False, "HYPERTENSIVE_CRISIS;", True),
    ("BP: 69/50", 69, 50, False, "HYPOTENSIVE_EMERGENCY;", True),
    ("Blood Pressure: 120/80", None, None, None, "", True),
    ("bp: 120/80", None, None, None, "", True),
    ("BP: 120 / 80", None, None, None, "", True),
    ("BP:118/76, HR: 70", 118, 76, True, "", True),
    (None, None, None, None, "", False),
])
def test_blood_pressure(spark, text, sys, dia, normal, flags, vitals):
    raw = frame(spark, MEDICAL_EVENT_RAW, [event(clinical_results=text)])
    row = E.measurement_columns(raw, AS_OF).first()
    assert (row["blood_pressure_systolic"], row["blood_pressure_diastolic"]) == (sys, dia)
    assert row["bp_within_normal_range"] is normal
    assert row["clinical_safety_flags"] == flags
    assert row["has_vital_signs"] is vitals


def test_stale_flag_boundary(spark):
    day90 = (AS_OF.date() - dt.timedelta(days=90)).isoformat()
    day91 = (AS_OF.date() - dt.timedelta(days=91)).isoformat()
    raw = frame(spark, MEDICAL_EVENT_RAW, [event("EVT_00000000001", event_date=day90, clinical_results=None),
                                           event("EVT_00000000002", event_date=day91, clinical_results=None)])
    got = dict(E.measurement_columns(raw, AS_OF).select("event_id", "clinical_safety_flags").collect())
    assert got == {"EVT_00000000001": "", "EVT_00000000002": "STALE_CLINICAL_DATA;"}


def test_event_quarantine_reasons(spark):
    raw = frame(spark, MEDICAL_EVENT_RAW, [
        event("EVT_00000000001", event_date="2024-04-16"),
        event("EVT_00000000002", event_date="04/01/2024"),
        event("EVT_00000000003", event_date=None, event_type=""),
        event("EVT_00000000004", source_system="ADT"),
        event("EVT_00000000005"),
    ])
    bronze = E.bronze_events(raw, CFG)
    quarantine = E.event_quarantine_rows(raw, CFG)
    assert bronze.count() + quarantine.count() == 5
    reasons = dict(quarantine.select("event_id", "_quarantine_reason").collect())
    assert reasons == {"EVT_00000000001": "FUTURE_EVENT_DATE;", "EVT_00000000002": "INVALID_EVENT_DATE;",
                       "EVT_00000000003": "MISSING_EVENT_DATE;MISSING_EVENT_TYPE;",
                       "EVT_00000000004": "INVALID_SOURCE_SYSTEM;"}
    assert quarantine.select("_clinical_safety_flag").distinct().first()[0] == "QUARANTINED_FOR_CLINICAL_REVIEW"
    row = bronze.first()
    assert row["event_type_standardized"] == "vital_signs" and row["event_urgency"] == "medium"
    assert row["clinical_completeness_score"] == pytest.approx(1.0)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_split_laws_on_landing_tables(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    n_claims = spark.read.parquet(f"{d}/claim_feed.parquet").count()
    assert C.bronze_claims_ingest(spark, d).count() + C.claim_quarantine(spark, d).count() == n_claims
    n_events = spark.read.parquet(f"{d}/medical_event_feed.parquet").count()
    assert (E.bronze_medical_events_ingest(spark, d).count() + E.medical_event_quarantine(spark, d).count()
            == n_events)
    silver = C.silver_claims_build(spark, d)
    assert silver.count() == silver.select("claim_id").distinct().count()
    events = E.silver_medical_events_build(spark, d)
    assert events.count() == events.select("event_id").distinct().count()
    assert events.filter(F.col("medical_provider") != F.trim("medical_provider")).count() == 0


def test_every_claim_delivery_has_one_outcome(spark, sf001, odd):
    for folder in (sf001, odd):
        got = C.claim_delivery_outcomes(spark, folder).persist()
        found = {r.outcome: r["count"] for r in got.groupBy("outcome").count().collect()}
        assert sum(found.values()) == spark.read.parquet(f"{folder}/claim_feed.parquet").count()
        assert found["quarantined"] == C.claim_quarantine(spark, folder).count() == got.filter("reasons IS NOT NULL").count()
        kept, fact = got.filter("outcome = 'gold'").select("claim_id"), gold.gold_claims_fact(spark, folder).select("claim_id")
        assert sorted(kept.collect()) == sorted(fact.collect())
        last = got.filter("outcome NOT IN ('quarantined', 'superseded')")
        assert last.count() == last.select("claim_id").distinct().count() == got.filter("outcome != 'quarantined'").select("claim_id").distinct().count()
        got.unpersist()
