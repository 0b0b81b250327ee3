"""Gold star schema: the type-2 patient dimension, claim and clinical event facts, point-in-time
views, and the checks that gate publishing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import DEFAULT_AS_OF, DEFAULT_SALT, RunConfig
from strata.operators.history import active_at, join_as_of, scd2
from strata.operators.integrity import enforce_foreign_key
from strata.operators.rules import RuleViolation

# Tracked (versioned) columns of the patient dimension; names and contact details are excluded.
PATIENT_TRACKED = ["mrn", "age_years", "sex", "region", "bmi", "smoker", "children", "charges",
                   "insurance_plan", "coverage_start_date", "patient_risk_category"]

DIMENSION_COLUMNS = ["patient_id", *PATIENT_TRACKED, "effective_from", "effective_to", "is_current"]

CLAIM_FACT_COLUMNS = ["claim_id", "patient_id", "claim_amount", "claim_date", "diagnosis_code", "procedure_code",
                      "claim_status", "claim_category", "provider_id", "service_location", "claim_month", "claim_year"]

EVENT_FACT_COLUMNS = ["event_id", "patient_id", "event_date", "event_type", "medical_provider", "event_category",
                      "event_details", "clinical_results", "event_month", "event_year"]


def patient_dimension(silver_patients: DataFrame) -> DataFrame:
    """Type-2 patient history from silver rows, versions ordered by ``effective_date``."""
    return scd2(silver_patients, "patient_id", "effective_date", PATIENT_TRACKED).select(*DIMENSION_COLUMNS)


def _month_parts(day: Column, prefix: str) -> dict[str, Column]:
    return {f"{prefix}_month": F.date_format(day, "yyyy-MM"), f"{prefix}_year": F.year(day).cast("int")}


def claims_fact(silver_claims: DataFrame, patients: DataFrame | None = None) -> DataFrame:
    """Claims whose patient has a dimension row.

    Silver claims are of silver patients only, and each of these has at least one version. So the check against
    ``patients`` (the dimension) is for claims that come from elsewhere or were stored before.
    """
    kept = silver_claims if patients is None else enforce_foreign_key(silver_claims, patients, "patient_id")
    return kept.withColumns(_month_parts(F.col("claim_date"), "claim")).select(*CLAIM_FACT_COLUMNS)


def events_fact(silver_events: DataFrame, patients: DataFrame | None = None) -> DataFrame:
    """Clinical events whose patient has a dimension row; ``patients`` as in :func:`claims_fact`."""
    kept = silver_events if patients is None else enforce_foreign_key(silver_events, patients, "patient_id")
    return kept.withColumns(_month_parts(F.col("event_date"), "event")).select(*EVENT_FACT_COLUMNS)


def write_fact(df: DataFrame, path: str, year_col: str, month_col: str) -> None:
    """Lay a fact out by year and month, sorted by patient inside each file.

    Rebalancing brings a month together, but adaptive execution splits one that is larger than the
    advisory partition size, so that no month has to pass through one task.
    """
    (df.hint("rebalance", year_col, month_col).sortWithinPartitions(year_col, month_col, "patient_id")
     .write.mode("overwrite").partitionBy(year_col, month_col).parquet(path))


def dimension_violations(dimension: DataFrame) -> DataFrame:
    """``check, v`` of the fail rules of the patient dimension."""
    ill_timed = F.col("effective_from").isNull() | F.coalesce(F.col("effective_to") <= F.col("effective_from"), F.lit(False))
    patients = dimension.agg(
        (F.count_if("is_current") - F.countDistinct(F.when(F.col("is_current"), F.col("patient_id")))).alias("current_patient_unique"),
        F.count_if(ill_timed).alias("interval_valid"),
        F.when(F.count(F.lit(1)) == 0, 1).otherwise(0).cast("bigint").alias("patients_present"))
    return patients.unpivot([], ["current_patient_unique", "interval_valid", "patients_present"], "check", "v")


def _told(violations: DataFrame) -> DataFrame:
    return violations.select("check", F.col("v").cast("bigint").alias("violations"), (F.col("v") == 0).alias("passed"))


def publish_checks(dimension: DataFrame, claims: DataFrame, events: DataFrame, rescued_rows: DataFrame) -> DataFrame:
    """One row per fail-level gold check: ``check, violations, passed``."""
    parts = [
        dimension_violations(dimension),
        claims.agg((F.count(F.lit(1)) - F.countDistinct("claim_id")).alias("v"))
        .select(F.lit("claims_unique").alias("check"), "v"),
        events.agg((F.count(F.lit(1)) - F.countDistinct("event_id")).alias("v"))
        .select(F.lit("events_unique").alias("check"), "v"),
        rescued_rows.agg(F.count(F.lit(1)).alias("v")).select(F.lit("no_rescued_rows").alias("check"), "v"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return _told(out)


def merge_patient_history(stored: DataFrame, silver_patients: DataFrame, delivered: DataFrame) -> DataFrame:
    """The stored dimension after new silver rows have come in, late ones included.

    Only patients in ``delivered`` are worked on: their history is built anew from all their rows in
    ``silver_patients``, as equal versions that a late row parts were stored as one. All other patients
    keep their stored versions.
    """
    touched = delivered.select("patient_id").distinct()
    rebuilt = patient_dimension(silver_patients.join(touched, "patient_id", "left_semi"))
    return stored.join(touched, "patient_id", "left_anti").select(*DIMENSION_COLUMNS).unionByName(rebuilt)


def enforce_dimension(dimension: DataFrame) -> None:
    """Raises :class:`RuleViolation` if a fail rule of the patient dimension is broken."""
    enforce_publish_checks(_told(dimension_violations(dimension)))


def enforce_publish_checks(checks: DataFrame) -> None:
    failed = checks.filter(~F.col("passed")).collect()
    if failed:
        raise RuleViolation("gold publish gate failed: " + ", ".join(f"{r['check']}={r['violations']}" for r in failed))


# ---------------------------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------------------------

def _cfg(as_of, env, salt) -> RunConfig:
    return RunConfig(as_of=as_of, env=env, salt=salt)


def _layers(spark: SparkSession, data_dir: str, cfg: RunConfig):
    from strata.plans.layers import Layers
    return Layers(spark, data_dir, cfg)


def load_dimension(spark: SparkSession, data_dir: str, cfg: RunConfig) -> DataFrame:
    return _layers(spark, data_dir, cfg).dimension


def load_claims_fact(spark: SparkSession, data_dir: str, cfg: RunConfig) -> DataFrame:
    return _layers(spark, data_dir, cfg).claims_fact


def load_events_fact(spark: SparkSession, data_dir: str, cfg: RunConfig) -> DataFrame:
    return _layers(spark, data_dir, cfg).events_fact


def gold_patient_history(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, env: str = "dev",
                         salt: str = DEFAULT_SALT) -> DataFrame:
    """Type-2 patient dimension: de-identified attributes with validity intervals."""
    return load_dimension(spark, data_dir, _cfg(as_of, env, salt))


def patients_active_at(spark: SparkSession, data_dir: str, ts=DEFAULT_AS_OF, as_of=DEFAULT_AS_OF, env: str = "dev",
                       salt: str = DEFAULT_SALT) -> DataFrame:
    """The version of each patient valid at instant ``ts``."""
    instant = F.lit(RunConfig(as_of=ts).as_of).cast("timestamp")
    return active_at(load_dimension(spark, data_dir, _cfg(as_of, env, salt)), instant)


def gold_claims_fact(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, env: str = "dev",
                     salt: str = DEFAULT_SALT) -> DataFrame:
    return load_claims_fact(spark, data_dir, _cfg(as_of, env, salt))


def gold_medical_events_fact(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, env: str = "dev",
                             salt: str = DEFAULT_SALT) -> DataFrame:
    return load_events_fact(spark, data_dir, _cfg(as_of, env, salt))


def claims_with_patient_version(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, env: str = "dev",
                                salt: str = DEFAULT_SALT) -> DataFrame:
    """Each gold claim with the patient version valid at 00:00 UTC of its claim date."""
    layers = _layers(spark, data_dir, _cfg(as_of, env, salt))
    claims = layers.claims_fact
    dim = layers.dimension.select("patient_id", "effective_from", "effective_to",
                                                       "insurance_plan", "region", "patient_risk_category")
    joined = join_as_of(claims, dim, "patient_id", F.to_timestamp(F.col("claim_date")))
    return joined.select("claim_id", "patient_id", "claim_date", "claim_amount",
                         F.col("__h_effective_from").alias("version_from"),
                         F.col("__h_insurance_plan").alias("insurance_plan"),
                         F.col("__h_region").alias("region"),
                         F.col("__h_patient_risk_category").alias("patient_risk_category"))


def gold_publish_gate(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, env: str = "dev",
                      salt: str = DEFAULT_SALT) -> DataFrame:
    """Fail-level checks on the gold tables of this run (the refresh job aborts when any fails)."""
    from strata.plans.landing import rescued_landing_rows

    layers = _layers(spark, data_dir, _cfg(as_of, env, salt))
    rescued = rescued_landing_rows(spark, data_dir).filter(F.col("_rescued_data").isNotNull())
    return publish_checks(layers.dimension, layers.claims_fact, layers.events_fact, rescued)
