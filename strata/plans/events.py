"""Clinical event tables: bronze ingest with quarantine, clinical measurements and safety flags,
silver events and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import DEFAULT_AS_OF, DEFAULT_SALT, PIPELINE_VERSION, RunConfig
from strata.functions.columns import code_list, good_id, non_empty, passes, recode, strict_date, weighted_presence
from strata.operators.dedup import asc_nulls_last, latest_per_key
from strata.operators.rules import DROP, WARN, Rule, expect_or_drop, rule_report
from strata.sources.schemas import MEDICAL_EVENT_RAW
from strata.sources.tables import MEDICAL_EVENT_FEED, read_table

# Event type spellings (compared upper-cased, untrimmed); other values are kept as delivered.
EVENT_TYPES = {
    "admission": ["ADMIT", "ADMISSION", "ADMITTED"],
    "discharge": ["DISCHARGE", "DISCHARGED", "RELEASED"],
    "lab_result": ["LAB", "LAB_RESULT", "LABORATORY"],
    "vital_signs": ["VITALS", "VITAL_SIGNS", "VITAL"],
    "clinical_note": ["NOTE", "CLINICAL_NOTE", "NOTES"],
}
CLINICAL_EVENT_TYPES = list(EVENT_TYPES)

# Urgency by standard event type; anything else is unknown.
EVENT_URGENCY = {"high": ["admission", "discharge"], "medium": ["vital_signs"], "low": ["lab_result", "clinical_note"]}

# Silver category by standard event type; anything else is other.
EVENT_CATEGORY = {"encounter": ["admission", "discharge"], "measurement": ["lab_result", "vital_signs"],
                  "documentation": ["clinical_note"]}

# Provider kind by LIKE pattern over the upper-cased provider, first match wins ('_' is any character).
PROVIDER_TYPES = [("%DR_%", "physician"), ("%NP_%", "nurse_practitioner"),
                  ("%PA_%", "physician_assistant"), ("%RN_%", "registered_nurse")]

# Substrings (upper-cased) that mark vital-sign and lab content in result text.
VITAL_SIGN_MARKERS = ["BP:", "BLOOD PRESSURE", "HR:", "HEART RATE"]
LAB_VALUE_MARKERS = ["GLUCOSE", "CHOLESTEROL", "HEMOGLOBIN", "MG/DL"]

# Blood pressure reading: 'BP:', optional white space, systolic '/' diastolic (case-sensitive).
BLOOD_PRESSURE_PATTERN = r"BP:\s*(\d{2,3})/(\d{2,3})"

VALID_SOURCES = ["ADT_SYSTEM", "LAB_SYSTEM"]
STALE_AFTER_DAYS = 90

EVENT_COLUMNS = [f.name for f in MEDICAL_EVENT_RAW.fields] + ["_file_name"]

MEASUREMENT_COLUMNS = ["has_vital_signs", "has_lab_values", "blood_pressure_systolic",
                       "blood_pressure_diastolic", "bp_within_normal_range", "days_since_event",
                       "clinical_safety_flags"]

BRONZE_COLUMNS = EVENT_COLUMNS + [
    "_pipeline_version", "_pipeline_env", "_data_quality_flags", "event_type_standardized",
    "is_valid_clinical_event", "provider_type", "event_urgency", "source_system_valid",
    "clinical_completeness_score", *MEASUREMENT_COLUMNS,
]

QUARANTINE_COLUMNS = EVENT_COLUMNS + ["_quarantine_reason", "_quarantine_timestamp", "_pipeline_env",
                                      "_clinical_safety_flag"]

SILVER_COLUMNS = ["event_id", "patient_id", "event_date", "event_type", "medical_provider", "event_category",
                  "event_details", "clinical_results", "processed_at"]


def _ts(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp")


def event_day() -> Column:
    return strict_date("event_date")


def standard_type(c: str = "event_type") -> Column:
    return recode(c, EVENT_TYPES)


def provider_type(c: str = "medical_provider") -> Column:
    up = F.upper(F.col(c))
    expr = None
    for pattern, kind in PROVIDER_TYPES:
        expr = (F.when(up.like(pattern), kind) if expr is None else expr.when(up.like(pattern), kind))
    return expr.otherwise("unknown")


def blood_pressure(c: str = "clinical_results") -> tuple[Column, Column]:
    """(systolic, diastolic) of the first reading in the text, NULL without one."""
    def part(i: int) -> Column:
        return F.nullif(F.regexp_extract(F.col(c), BLOOD_PRESSURE_PATTERN, i), F.lit("")).try_cast("int")
    return part(1), part(2)


def measurement_columns(df: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Vital and lab content, blood pressure and its range, event age and safety flags."""
    results = F.upper(F.col("clinical_results"))

    def contains_any(markers: list[str]) -> Column:
        cond = F.lit(False)
        for m in markers:
            cond = cond | results.contains(m)
        return passes(cond)

    systolic, diastolic = blood_pressure()
    df = df.withColumns({
        "has_vital_signs": contains_any(VITAL_SIGN_MARKERS),
        "has_lab_values": contains_any(LAB_VALUE_MARKERS),
        "blood_pressure_systolic": systolic,
        "blood_pressure_diastolic": diastolic,
        "days_since_event": F.datediff(F.lit(as_of.date()), event_day()),
    })
    s, d = F.col("blood_pressure_systolic"), F.col("blood_pressure_diastolic")
    return df.withColumns({
        "bp_within_normal_range": F.when(s.isNotNull() & d.isNotNull(), s.between(90, 180) & d.between(60, 120)),
        "clinical_safety_flags": code_list([
            ("HYPERTENSIVE_CRISIS", (s > 200) | (d > 120)),
            ("HYPOTENSIVE_EMERGENCY", (s < 70) | (d < 40)),
            ("STALE_CLINICAL_DATA", F.col("days_since_event") > STALE_AFTER_DAYS),
        ]),
    })


def not_future(as_of: dt.datetime) -> Column:
    return event_day() <= F.lit(as_of.date())


def bronze_rules(cfg: RunConfig) -> list[Rule]:
    return [
        Rule("valid_event_id", good_id("event_id"), DROP),
        Rule("valid_patient_reference", good_id("patient_id"), DROP),
        Rule("valid_event_date", F.col("event_date").isNotNull(), DROP),
        Rule("valid_event_type", non_empty("event_type"), DROP),
        Rule("valid_source_system", F.col("source_system").isin(*VALID_SOURCES), DROP),
        Rule("no_future_events", not_future(cfg.as_of), DROP),
        Rule("reasonable_event_dates", F.col("event_date") >= "2020-01-01", WARN),
        Rule("valid_event_types", F.col("event_type").isNotNull(), WARN),
        Rule("has_medical_provider", non_empty("medical_provider"), WARN),
        Rule("clinical_data_present", F.col("event_details").isNotNull() | F.col("clinical_results").isNotNull(), WARN),
    ]


def quarantine_reasons(cfg: RunConfig) -> list[tuple[str, Column]]:
    day = event_day()
    return [
        ("INVALID_EVENT_ID", ~good_id("event_id")),
        ("INVALID_PATIENT_ID", ~good_id("patient_id")),
        ("MISSING_EVENT_DATE", F.col("event_date").isNull()),
        ("MISSING_EVENT_TYPE", ~passes(non_empty("event_type"))),
        ("INVALID_SOURCE_SYSTEM", ~passes(F.col("source_system").isin(*VALID_SOURCES))),
        ("FUTURE_EVENT_DATE", day > F.lit(cfg.as_of.date())),
        ("INVALID_EVENT_DATE", F.col("event_date").isNotNull() & day.isNull()),
    ]


def bronze_event_columns(raw: DataFrame, cfg: RunConfig) -> DataFrame:
    flags = code_list([
        ("INVALID_EVENT_ID", ~good_id("event_id")),
        ("INVALID_PATIENT_ID", ~good_id("patient_id")),
        ("MISSING_EVENT_DATE", F.col("event_date").isNull()),
        ("MISSING_EVENT_TYPE", ~passes(non_empty("event_type"))),
    ])
    std = standard_type()
    df = raw.withColumns({
        "_pipeline_version": F.lit(PIPELINE_VERSION),
        "_pipeline_env": F.lit(cfg.env),
        "_data_quality_flags": flags,
        "event_type_standardized": std,
        "is_valid_clinical_event": passes(std.isin(*CLINICAL_EVENT_TYPES)),
        "provider_type": provider_type(),
        "event_urgency": recode(std, {k: v for k, v in EVENT_URGENCY.items()}, upper=False,
                                default=F.lit("unknown")),
        "source_system_valid": passes(F.col("source_system").isin(*VALID_SOURCES)),
        "clinical_completeness_score": weighted_presence([
            (F.col("event_id").isNotNull(), 150), (F.col("patient_id").isNotNull(), 150),
            (F.col("event_date").isNotNull(), 150), (F.col("event_type").isNotNull(), 150),
            (F.col("medical_provider").isNotNull(), 150),
            (F.col("event_details").isNotNull(), 125), (F.col("clinical_results").isNotNull(), 125),
        ], 1000),
    })
    return measurement_columns(df, cfg.as_of)


def bronze_events(raw: DataFrame, cfg: RunConfig, extra_columns: list[str] | None = None) -> DataFrame:
    kept = expect_or_drop(bronze_event_columns(raw, cfg), bronze_rules(cfg))
    return kept.select(*BRONZE_COLUMNS, *(extra_columns or []))


def event_quarantine_rows(raw: DataFrame, cfg: RunConfig, extra_columns: list[str] | None = None) -> DataFrame:
    df = raw.withColumn("_quarantine_reason", code_list(quarantine_reasons(cfg)))
    return (df.filter(F.col("_quarantine_reason") != "")
            .withColumns({"_quarantine_timestamp": _ts(cfg.as_of), "_pipeline_env": F.lit(cfg.env),
                          "_clinical_safety_flag": F.lit("QUARANTINED_FOR_CLINICAL_REVIEW")})
            .select(*QUARANTINE_COLUMNS, *(extra_columns or [])))


def silver_rules(cfg: RunConfig) -> list[Rule]:
    """Warn-only rules of silver events (counted, never dropping rows)."""
    return [
        Rule("valid_event_date", F.col("event_date").isNotNull() & (F.col("event_date") <= F.lit(cfg.as_of.date())), WARN),
        Rule("valid_event_type", F.col("event_type").isin(*CLINICAL_EVENT_TYPES), WARN),
        Rule("provider_assigned", F.col("medical_provider").isNotNull() | (F.col("event_type") == "lab_result"), WARN),
    ]


def trim_whitespace(c: str) -> Column:
    return F.regexp_replace(F.col(c), r"^\s+|\s+$", "")


def silver_events(bronze: DataFrame, silver_patient_ids: DataFrame, cfg: RunConfig) -> DataFrame:
    """Latest delivery per event, typed and categorised, restricted to known patients."""
    shaped = bronze.select(
        "event_id", "patient_id", event_day().alias("event_date"),
        F.col("event_type_standardized").alias("event_type"),
        trim_whitespace("medical_provider").alias("medical_provider"),
        recode("event_type_standardized", EVENT_CATEGORY, upper=False, default=F.lit("other")).alias("event_category"),
        "event_details", "clinical_results", _ts(cfg.as_of).alias("processed_at"),
        "_ingested_at", "_file_name",
    )
    latest = latest_per_key(shaped, ["event_id"], [
        F.col("_ingested_at").desc_nulls_last(), F.col("_file_name").desc_nulls_last(),
        *asc_nulls_last(SILVER_COLUMNS)])
    return latest.join(silver_patient_ids.select("patient_id"), "patient_id", "left_semi").select(*SILVER_COLUMNS)


def bronze_quality_metrics(bronze: DataFrame) -> DataFrame:
    # Distinct counts keep a row of partial results for each id, so events are spread before they are counted:
    # a task then holds the ids of one shuffle partition, not those of a whole part of a file.
    g = bronze.repartition("event_id").groupBy("_pipeline_env", "_file_name", "source_system").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.countDistinct("event_id").alias("unique_events"),
        F.countDistinct("patient_id").alias("unique_patients"),
        F.count_if(F.col("_data_quality_flags") == "").alias("clean_records"),
        F.count_if(F.col("is_valid_clinical_event")).alias("valid_clinical_events"),
        F.count_if(F.col("has_vital_signs")).alias("events_with_vital_signs"),
        F.count_if(F.col("has_lab_values")).alias("events_with_lab_values"),
        F.count_if(F.col("bp_within_normal_range")).alias("normal_blood_pressure_readings"),
        F.count_if(F.col("provider_type") != "unknown").alias("events_with_known_provider"),
        F.count_if(F.col("event_urgency") == "high").alias("high_urgency_events"),
        F.count_if(F.col("clinical_safety_flags") != "").alias("events_with_safety_flags"),
        F.avg("clinical_completeness_score").alias("avg_clinical_completeness"),
        F.avg("days_since_event").alias("avg_event_age_days"),
        F.max("_ingested_at").alias("last_ingestion_time"),
    )
    n = F.col("total_events")
    counts = ["total_events", "unique_events", "unique_patients", "clean_records", "valid_clinical_events",
              "events_with_vital_signs", "events_with_lab_values", "normal_blood_pressure_readings",
              "events_with_known_provider", "high_urgency_events", "events_with_safety_flags"]

    def rate(c: str) -> Column:
        return F.lit(100.0) * F.col(c) / n

    return g.select(
        "_pipeline_env", "_file_name", "source_system", *[F.col(c).cast("bigint").alias(c) for c in counts],
        "avg_clinical_completeness", "avg_event_age_days", "last_ingestion_time",
        rate("clean_records").alias("clinical_data_quality_percentage"),
        rate("valid_clinical_events").alias("clinical_event_validation_rate"),
        rate("events_with_vital_signs").alias("vital_signs_capture_rate"),
        rate("events_with_lab_values").alias("lab_values_capture_rate"),
        rate("events_with_known_provider").alias("provider_assignment_rate"),
        rate("events_with_safety_flags").alias("clinical_safety_alert_rate"),
        rate("high_urgency_events").alias("high_urgency_percentage"),
        (n / F.col("unique_patients")).alias("events_per_patient"),
    )


# ---------------------------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------------------------

def _cfg(as_of, env) -> RunConfig:
    return RunConfig(as_of=as_of, env=env)


def load_bronze_events(spark: SparkSession, data_dir: str, cfg: RunConfig) -> DataFrame:
    from strata.plans.layers import Layers
    return Layers(spark, data_dir, cfg).bronze_events


def load_silver_events(spark: SparkSession, data_dir: str, cfg: RunConfig) -> DataFrame:
    from strata.plans.layers import Layers
    return Layers(spark, data_dir, cfg).silver_events


def bronze_medical_events_ingest(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                                 env: str = "dev") -> DataFrame:
    """Bronze clinical events as a batch backfill over the whole event feed."""
    return load_bronze_events(spark, data_dir, _cfg(as_of, env))


def medical_event_quarantine(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, env: str = "dev") -> DataFrame:
    return event_quarantine_rows(read_table(spark, data_dir, MEDICAL_EVENT_FEED), _cfg(as_of, env))


def medical_event_rule_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rule_report(read_table(spark, data_dir, MEDICAL_EVENT_FEED), bronze_rules(_cfg(as_of, "dev")))


def clinical_measurements(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Measurements and safety flags of every landing clinical event row."""
    df = measurement_columns(read_table(spark, data_dir, MEDICAL_EVENT_FEED), RunConfig(as_of=as_of).as_of)
    return df.select("event_id", "patient_id", *MEASUREMENT_COLUMNS)


def bronze_medical_events_quality_metrics(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                                          env: str = "dev") -> DataFrame:
    return bronze_quality_metrics(load_bronze_events(spark, data_dir, _cfg(as_of, env)))


def silver_medical_events_build(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, env: str = "dev",
                                salt: str = DEFAULT_SALT) -> DataFrame:
    return load_silver_events(spark, data_dir, RunConfig(as_of=as_of, env=env, salt=salt))


def silver_event_rule_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, env: str = "dev",
                             salt: str = DEFAULT_SALT) -> DataFrame:
    """Counts of the silver clinical event warn rules (no row is dropped by them)."""
    cfg = RunConfig(as_of=as_of, env=env, salt=salt)
    return rule_report(load_silver_events(spark, data_dir, cfg), silver_rules(cfg))


def retained_recent_events(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Event deliveries no older than ``days`` before ``as_of`` (a filter pushed into the scan)."""
    from strata.sources.retention import within_retention

    return within_retention(read_table(spark, data_dir, MEDICAL_EVENT_FEED), "_ingested_at", days,
                            RunConfig(as_of=as_of).as_of)
