"""Patient bronze, quarantine and silver: worked cases, boundaries and the split law."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.config import RunConfig
from strata.plans import patients as P
from strata.sources.schemas import PATIENT_RAW

AS_OF = dt.datetime(2024, 4, 15, tzinfo=dt.timezone.utc)
CFG = RunConfig(as_of=AS_OF)
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def patient(pid="PAT_000001", **kw):
    """A clean raw patient row (all values made up for the test); keyword overrides per field."""
    base = dict(patient_id=pid, mrn="MRN_00000001", first_name="Ada", last_name="Stone", date_of_birth="1980-01-01",
                gender="F", address_line1="1 Main St", city="Springfield", state="WA", zip_code="12345",
                phone="(555) 555-0100", email="ada@example.com", ssn="123-45-6789", insurance_id="INS_00000001",
                primary_care_provider="PCP_0001", emergency_contact_name="Bo Stone",
                emergency_contact_phone="(555) 555-0101", source_system="EHR_SYSTEM", effective_date=T0,
                created_at=T0, _ingested_at=T0)
    base.update(kw)
    return base


def frame(spark, records):
    schema = T.StructType(PATIENT_RAW.fields + [T.StructField("_file_name", T.StringType())])
    data = [tuple({**r, "_file_name": r.get("_file_name", "patients/p.csv")}[f.name] for f in schema.fields)
            for r in records]
    return spark.createDataFrame(data, schema)


def born(age_years: int, month: int = 1, day: int = 2) -> str:
    """A birth date giving the wanted raw age (floor of days / 365.25) at AS_OF."""
    return f"{AS_OF.year - age_years - 1}-{month:02d}-{day:02d}" if (month, day) > (4, 15) else \
        f"{AS_OF.year - age_years}-{month:02d}-{day:02d}"


def test_bronze_and_quarantine_partition_the_input(spark):
    recs = [
        patient("PAT_000001"),
        patient("P1", last_name="Testa"),                 # invalid id and TEST name
        patient("PAT_000003", ssn=None),                  # missing SSN
        patient("PAT_000004", ssn=""),                    # empty SSN
        patient("PAT_000005", first_name=None),           # missing name
        patient("PAT_000006", source_system="ehr_system"),
        patient("PAT_000007", effective_date=None),
        patient("PAT_000008", source_system=None, last_name=None),
        patient("PAT_000001"),                            # exact repeat stays
    ]
    raw = frame(spark, recs)
    bronze = P.bronze_patients(raw, CFG)
    quarantine = P.patient_quarantine_rows(raw, CFG)
    assert bronze.count() + quarantine.count() == raw.count()
    reasons = dict(quarantine.select("patient_id", "_quarantine_reason").collect())
    assert reasons["P1"] == "INVALID_PATIENT_ID;TEST_PATIENT;"
    assert reasons["PAT_000003"] == "MISSING_SSN;"
    assert reasons["PAT_000004"] == "MISSING_SSN;"
    assert reasons["PAT_000005"] == "MISSING_NAME;"
    assert reasons["PAT_000006"] == "INVALID_SOURCE_SYSTEM;"
    assert reasons["PAT_000007"] == "MISSING_EFFECTIVE_DATE;"
    assert reasons["PAT_000008"] == "INVALID_SOURCE_SYSTEM;MISSING_NAME;"
    assert "ssn" not in bronze.columns and "ssn" not in quarantine.columns
    assert bronze.filter(F.col("patient_id") == "PAT_000001").count() == 2


def test_bronze_columns_and_flags(spark):
    future = AS_OF + dt.timedelta(days=3)
    recs = [patient("PAT_000001", gender="male", date_of_birth=None, effective_date=future,
                    emergency_contact_phone=None, primary_care_provider=None)]
    row = P.bronze_patients(frame(spark, recs), CFG).first()
    assert row["gender"] == "Male"
    assert row["effective_date"].replace(tzinfo=None) == AS_OF.replace(tzinfo=None)
    assert row["_data_quality_flags"] == "MISSING_DOB;"
    assert row["emergency_contact_complete"] is False and row["has_primary_care_provider"] is False
    import hashlib
    assert row["ssn_hash"] == hashlib.sha256(("123-45-6789" + CFG.salt).encode()).hexdigest()
    assert row["_pipeline_version"] == "v1.0" and row["_pipeline_env"] == "dev"
    assert P.bronze_patients(frame(spark, recs), CFG).columns == P.BRONZE_COLUMNS


# Worked cases: id, raw age, state, contact present, zip -> expected silver values.
WORKED = [
    ("PAT_000010", 18, "WA", True, 18, 27.3, False, 0, 1408.00, "Medicaid", "STANDARD_RISK", "12345"),
    ("PAT_000002", 30, "TX", True, 30, 27.5, False, 2, 2000.00, "HMO", "STANDARD_RISK", "12345"),
    ("PAT_000004", 48, "CA", True, 48, 31.3, True, 2, 5097.60, "PPO", "MODERATE_RISK_LIFESTYLE", "12345"),
    ("PAT_000007", 65, "FL", True, 65, 31.0, False, 3, 3240.00, "Medicare", "MODERATE_RISK_AGE", "12345"),
    ("PAT_000003", 70, "OH", False, 70, 30.5, False, 3, 3696.00, "Medicare", "HIGH_RISK_SOCIAL", "12345"),
    ("PAT_000001", 89, "NY", True, 90, 35.5, False, 3, 4147.20, "Medicare", "HIGH_RISK_AGE", "12300"),
]


@pytest.mark.parametrize("case", WORKED, ids=[c[0] for c in WORKED])
def test_silver_worked_cases(spark, case):
    pid, raw_age, state, contact, age, bmi, smoker, children, charges, plan, risk, zip_code = case
    rec = patient(pid, date_of_birth=born(raw_age), state=state,
                  emergency_contact_name="Kin" if contact else None)
    row = P.silver_patients(P.bronze_patients(frame(spark, [rec]), CFG), CFG).first()
    assert row["age_years"] == age
    assert row["bmi"] == pytest.approx(bmi)
    assert row["smoker"] is smoker and row["children"] == children
    assert row["charges"] == pytest.approx(charges)
    assert row["insurance_plan"] == plan and row["patient_risk_category"] == risk
    assert row["zip_code"] == zip_code


def test_quality_score_is_exact_and_counts_as_high(spark):
    rec = patient("PAT_000021", email=None, emergency_contact_name=None, primary_care_provider=None)
    silver = P.silver_patients(P.bronze_patients(frame(spark, [rec]), CFG), CFG)
    assert silver.first()["data_quality_score"] == 0.8
    metrics = P.silver_quality_metrics(silver).first()
    assert metrics["high_quality_records"] == 1


def test_deidentification_masks_zip_plus_four_and_maps_codes(spark):
    recs = [patient("PAT_000031", date_of_birth=born(92), zip_code="12345-6789", gender="woman", state="ny"),
            patient("PAT_000032", date_of_birth="1990-02-30", gender=None, state="CA")]
    df = P.deidentified_columns(P.bronze_patients(frame(spark, recs), CFG), AS_OF)
    got = {r["patient_id"]: r for r in df.collect()}
    assert got["PAT_000031"]["age_years"] == 90 and got["PAT_000031"]["zip_code"] == "12345-6700"
    assert got["PAT_000031"]["sex"] == "F" and got["PAT_000031"]["region"] == "OTHER"
    assert got["PAT_000032"]["age_years"] is None and got["PAT_000032"]["sex"] == "U"
    assert got["PAT_000032"]["region"] == "SOUTHWEST"


def test_rule_report_counts_every_row(spark, sf001):
    report = P.patient_rule_report(spark, sf001)
    total = spark.read.parquet(f"{sf001}/patient_feed.parquet").count()
    for r in report.collect():
        assert r["passed"] + r["failed"] == total
    assert {r["rule"] for r in report.collect()} >= {"valid_patient_id", "data_freshness", "reasonable_birth_dates"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_split_law_on_landing_tables(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    n = spark.read.parquet(f"{d}/patient_feed.parquet").count()
    assert P.bronze_patients_ingest(spark, d).count() + P.patient_quarantine(spark, d).count() == n
    silver = P.silver_patients_build(spark, d)
    assert silver.filter(F.col("age_years") == 89).count() == 0
    assert silver.columns == P.SILVER_COLUMNS
