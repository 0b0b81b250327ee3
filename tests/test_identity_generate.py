"""Identity resolution and synthetic generation: worked scores, survivor rules, clustering, distributions."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.config import RunConfig
from strata.plans import identity as I
from strata.sources.schemas import IDENTITY_RECORD, PATIENT_RAW

AS_OF = dt.datetime(2024, 4, 15, tzinfo=dt.timezone.utc)
CFG = RunConfig(as_of=AS_OF)
FULL = ("PAT_1", "12345678", "I10", "PCP_0001", "0.7", "true", "0.6", "45", "0.5")


def record(rid, entity, src="EHR_SYSTEM", payload=FULL, conf=0.5, start=None, rtype="clinical_encounter"):
    """A made-up identity record."""
    start = start or AS_OF - dt.timedelta(hours=1)
    return (rid, entity, "patient", rtype, payload, conf, start, None, src)


def test_confidence_and_canonical_entity(spark):
    df = spark.createDataFrame([record("IR_1", "MRN_12345678"), record("IR_2", "PAT_1", rtype="lab_order"),
                                record("IR_3", "PAT_9", src=None, payload=None, rtype="care_coordination")],
                               IDENTITY_RECORD)
    got = {r["identity_resolution_id"]: r for r in I.resolved_identity(I.bronze_identity(df, CFG), CFG).collect()}
    assert got["IR_1"]["confidence_score"] == pytest.approx(0.94) and got["IR_1"]["entity_id"] == "MRN_12345678"
    assert got["IR_2"]["confidence_score"] == pytest.approx(0.752) and got["IR_2"]["entity_id"] == "MRN_12345678"
    assert got["IR_3"]["confidence_score"] == pytest.approx(0.3) and got["IR_3"]["entity_id"] == "PAT_9"


def test_survivor_strategies(spark):
    older, newer = AS_OF - dt.timedelta(days=2), AS_OF - dt.timedelta(days=1)
    df = spark.createDataFrame([record("IR_1", "E1", src="LAB_SYSTEM", start=newer),
                                record("IR_2", "E1", src="EHR_SYSTEM", start=older),
                                record("IR_3", "E1", src="EHR_SYSTEM", start=older),
                                record("IR_4", "E2", start=AS_OF + dt.timedelta(days=1))], IDENTITY_RECORD)
    bronze = I.bronze_identity(df, CFG)
    assert bronze.count() == 3  # future start dropped
    scored = bronze.withColumn("calc", I.calculated_confidence())
    recency = I.resolve_conflicts(scored, "recency").first()
    confidence = I.resolve_conflicts(scored, "confidence").first()
    assert recency["identity_resolution_id"] == "IR_1"
    assert confidence["identity_resolution_id"] == "IR_2"


def test_exact_repeats_kept_once_and_payload_hash(spark):
    rec = record("IR_1", "E1", payload=("PAT_1", None, None, None, None, None, None, "12", None))
    df = spark.createDataFrame([rec, rec], IDENTITY_RECORD)
    rows = I.bronze_identity(df, CFG).collect()
    import hashlib
    assert len(rows) == 1
    assert rows[0]["identity_resolution_hash"] == hashlib.sha256(
        b'{"patient_id":"PAT_1","care_gap_days":"12"}').hexdigest()


def test_enrichment_counts_links_once_each(spark):
    recs = spark.createDataFrame([record("A", "E1"), record("B", "E2", conf=0.9), record("C", "E3", conf=0.5)],
                                 IDENTITY_RECORD)
    resolved = I.resolved_identity(I.bronze_identity(recs, CFG), CFG)
    links = spark.createDataFrame([(1, "A", "B", "t"), (2, "A", "B", "t"), (3, "A", "Z", "t"), (4, "A", None, "t"),
                                   (5, "B", "C", "t")],
                                  "link_id bigint, source_identity_resolution_id string, "
                                  "target_identity_resolution_id string, relationship_type string")
    got = {r["identity_resolution_id"]: r for r in I.enrich_relationships(resolved, links, CFG).collect()}
    assert list(got["A"]["related_identity_resolutions"]) == ["B", "B"]
    assert got["A"]["relationship_count"] == 2
    assert got["C"]["relationship_count"] == 0 and got["C"]["centrality_score"] == 0.0
    assert got["A"]["age_hours"] == pytest.approx(1.0)
    assert got["A"]["enriched_attributes"]["relationship_count"] == "2"


def patient_row(pid, **kw):
    """A made-up landing patient row for clustering tests."""
    base = dict(patient_id=pid, mrn=None, first_name=None, last_name=None, date_of_birth=None, ssn=None,
                source_system="EHR_SYSTEM", _file_name="f")
    base.update(kw)
    names = [f.name for f in PATIENT_RAW.fields] + ["_file_name"]
    return tuple(base.get(n) for n in names)


def test_patient_clusters_are_transitive(spark):
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PATIENT_RAW.fields) + ", _file_name string"
    df = spark.createDataFrame([
        patient_row("PAT_3", ssn="123-45-6789"),
        patient_row("PAT_2", ssn=" 123456789 ", first_name="Ann ", last_name="Lee", date_of_birth="1980-01-01"),
        patient_row("PAT_1", first_name="ann", last_name="LEE", date_of_birth="1980-01-01"),
        patient_row("PAT_4", mrn="MRN_1", source_system="EHR_SYSTEM"),
        patient_row("PAT_5", mrn="MRN_1", source_system="LAB_SYSTEM"),
        patient_row("PAT_6", ssn=""),
        patient_row("PAT_7", ssn=""),
    ], schema)
    got = {r["patient_id"]: (r["cluster_id"], r["cluster_size"], list(r["matched_on"]))
           for r in I.patient_clusters(df).collect()}
    assert got["PAT_3"] == ("PAT_1", 3, ["ssn"])
    assert got["PAT_2"] == ("PAT_1", 3, ["name_dob", "ssn"])
    assert got["PAT_1"] == ("PAT_1", 3, ["name_dob"])
    assert got["PAT_4"] == ("PAT_4", 1, []) and got["PAT_5"] == ("PAT_5", 1, [])
    assert got["PAT_6"] == ("PAT_6", 1, [])


def test_clinical_attributes_come_from_the_most_trusted_record_with_a_value(spark):
    old = AS_OF - dt.timedelta(days=2)

    def payload(code, gap=None, mrn="12345678"):
        return ("p", mrn, code, "DR_1", None, None, None, gap, None)

    best = record("IR_9", "E1", payload=payload(" ", "3"))
    recs = spark.createDataFrame([best, best, record("IR_2", "E2", payload=payload("I10"), start=old), record("IR_3", "E3", payload=payload("J45")),
                                  record("IR_1", "E4", src="LAB_SYSTEM", payload=payload("E11", "5"))], IDENTITY_RECORD)
    patients = spark.createDataFrame([("p",), ("q",)], "patient_id string")
    got = {r.patient_id: r for r in I.clinical_enrichment(patients, I.bronze_identity(recs, CFG), CFG).collect()}
    p = got["p"]
    assert (p.records, p.diagnosis_code, p.care_gap_days, p.care_provider, p.readmission_risk) == (4, "J45", "3", "DR_1", None)
    assert p.conflicting_attributes == ["care_gap_days", "diagnosis_code"]
    assert tuple(got["q"]) == ("q", 0, None, None, None, None, None, [])
