"""Fixed raw schemas of the landing entities.

Landing files are never schema-inferred: a row that does not fit is rescued, not allowed to change the
table's shape. Values arrive as text except the audit timestamps.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, TS = T.StringType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PATIENT_RAW = _schema(
    ("patient_id", S), ("mrn", S), ("first_name", S), ("last_name", S), ("date_of_birth", S),
    ("gender", S), ("address_line1", S), ("city", S), ("state", S), ("zip_code", S), ("phone", S),
    ("email", S), ("ssn", S), ("insurance_id", S), ("primary_care_provider", S),
    ("emergency_contact_name", S), ("emergency_contact_phone", S), ("source_system", S),
    ("effective_date", TS), ("created_at", TS), ("_ingested_at", TS),
)

CLAIM_RAW = _schema(
    ("claim_id", S), ("patient_id", S), ("claim_amount", S), ("claim_date", S), ("diagnosis_code", S),
    ("procedure_code", S), ("claim_status", S), ("provider_id", S), ("service_location", S),
    ("source_system", S), ("_ingested_at", TS),
)

MEDICAL_EVENT_RAW = _schema(
    ("event_id", S), ("patient_id", S), ("event_date", S), ("event_type", S), ("medical_provider", S),
    ("event_details", S), ("clinical_results", S), ("source_system", S), ("_ingested_at", TS),
)

IDENTITY_PAYLOAD = _schema(
    ("patient_id", S), ("medical_record_number", S), ("diagnosis_code", S), ("care_provider", S),
    ("clinical_outcome_score", S), ("emergency_visit", S), ("readmission_risk", S),
    ("care_gap_days", S), ("medication_adherence", S),
)

IDENTITY_RECORD = _schema(
    ("identity_resolution_id", S), ("entity_id", S), ("entity_type", S), ("identity_resolution_type", S),
    ("identity_resolution_data", IDENTITY_PAYLOAD), ("confidence_score", T.DoubleType()),
    ("effective_from", TS), ("effective_to", TS), ("source_system", S),
)

# Landing folder name -> raw schema of the CSV files in it.
LANDING_SCHEMAS = {
    "patients": PATIENT_RAW,
    "claims": CLAIM_RAW,
    "medical_events": MEDICAL_EVENT_RAW,
}

FILE_NAME = "_file_name"


def _with_file_name(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(FILE_NAME, S, True)])


IDENTITY_LINK = _schema(("link_id", T.LongType()), ("source_identity_resolution_id", S),
                        ("target_identity_resolution_id", S), ("relationship_type", S))

JOB_RUN = _schema(("update_id", S), ("pipeline_id", S), ("pipeline_name", S), ("state", S),
                  ("execution_time_ms", T.LongType()), ("timestamp", TS))

LANDING_LINE = _schema(("file_name", S), ("line_no", T.IntegerType()), ("line", S))

# Landing table -> its schema, so reads need not infer it from file footers.
TABLE_SCHEMAS = {
    "patient_feed": _with_file_name(PATIENT_RAW),
    "claim_feed": _with_file_name(CLAIM_RAW),
    "medical_event_feed": _with_file_name(MEDICAL_EVENT_RAW),
    "identity_records": IDENTITY_RECORD,
    "identity_links": IDENTITY_LINK,
    "job_runs": JOB_RUN,
    "landing_lines": LANDING_LINE,
}
