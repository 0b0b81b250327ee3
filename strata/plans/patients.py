"""Patient tables: bronze ingest with quarantine, de-identification, placeholder risk profile, silver
patients and their quality reports.

Every transform is a chain of native column expressions over one input, so the bronze and silver
builds are narrow (no shuffle); only the metric reports aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import DEFAULT_AS_OF, DEFAULT_SALT, PIPELINE_VERSION, RunConfig
from strata.functions.columns import code_list, good_id, non_empty, passes, recode, strict_date, weighted_presence
from strata.operators.rules import DROP, WARN, Rule, expect_or_drop, rule_report
from strata.sources.schemas import PATIENT_RAW
from strata.sources.tables import PATIENT_FEED, read_table

# Bronze gender spellings (compared upper-cased, untrimmed); other values are kept as delivered.
BRONZE_GENDER = {"Male": ["M", "MALE"], "Female": ["F", "FEMALE"]}

# Silver sex codes (compared upper-cased, untrimmed); anything else, NULL included, becomes U.
SILVER_SEX = {"M": ["M", "MALE", "MAN"], "F": ["F", "FEMALE", "WOMAN"]}

# US states by region (exact, case-sensitive); unmapped states become OTHER.
REGION_STATES = {
    "NORTHEAST": ["CT", "MA", "ME", "NH", "NJ", "NY", "PA", "RI", "VT"],
    "NORTHWEST": ["AK", "ID", "MT", "OR", "WA", "WY"],
    "SOUTHEAST": ["AL", "FL", "GA", "KY", "LA", "MS", "NC", "SC", "TN", "VA"],
    "SOUTHWEST": ["AZ", "CA", "CO", "NM", "NV", "TX", "UT"],
}

# Raw ages from this value up are reported as HIPAA_CAPPED_AGE.
HIPAA_AGE_CAP_FROM = 89
HIPAA_CAPPED_AGE = 90

PATIENT_COLUMNS = [f.name for f in PATIENT_RAW.fields]

BRONZE_COLUMNS = [c for c in PATIENT_COLUMNS if c != "ssn"] + [
    "_file_name", "ssn_hash", "_data_quality_flags", "emergency_contact_complete",
    "has_primary_care_provider", "has_insurance_info", "_pipeline_version", "_pipeline_env",
]

QUARANTINE_COLUMNS = [c for c in PATIENT_COLUMNS if c != "ssn"] + [
    "_file_name", "ssn_hash", "_quarantine_reason", "_quarantine_timestamp", "_pipeline_env",
]

SILVER_COLUMNS = [
    "patient_id", "mrn", "first_name", "last_name", "age_years", "sex", "region", "bmi", "smoker",
    "children", "charges", "insurance_plan", "coverage_start_date", "zip_code", "phone", "email",
    "ssn_hash", "primary_care_provider", "emergency_contact_name", "emergency_contact_phone",
    "patient_risk_category", "data_quality_score", "effective_date", "processed_at",
]


def _ts(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp")


def _midnight(day: dt.date) -> Column:
    return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)).cast("timestamp")


def ssn_hash(ssn: Column, salt: str) -> Column:
    """Lower-case hex SHA-256 of the SSN followed by the salt; NULL for a null or empty SSN."""
    return F.when(non_empty(ssn), F.sha2(F.concat(ssn, F.lit(salt)), 256))


def _has_test_name() -> Column:
    return (passes(F.upper("first_name").contains("TEST"))
            | passes(F.upper("last_name").contains("TEST")))


# ---------------------------------------------------------------------------------------------
# Bronze
# ---------------------------------------------------------------------------------------------

def bronze_rules(cfg: RunConfig) -> list[Rule]:
    """Row rules of the bronze patient table (evaluated after the bronze column changes)."""
    names_present = F.col("first_name").isNotNull() & F.col("last_name").isNotNull()
    dob = strict_date("date_of_birth")
    return [
        Rule("valid_patient_id", good_id("patient_id"), DROP),
        Rule("no_test_patients", names_present & ~_has_test_name(), DROP),
        Rule("hipaa_compliant_ssn_hashed", F.col("ssn_hash").isNotNull(), DROP),
        Rule("valid_source_system", F.col("source_system") == "EHR_SYSTEM", DROP),
        Rule("valid_effective_date", F.col("effective_date").isNotNull(), DROP),
        Rule("data_freshness",
             F.col("effective_date") >= _midnight(cfg.as_of_date - dt.timedelta(days=365)), WARN),
        Rule("valid_demographics", names_present, WARN),
        Rule("reasonable_birth_dates",
             F.col("date_of_birth").isNull()
             | dob.between(F.lit(dt.date(1900, 1, 1)), F.lit(cfg.as_of_date)), WARN),
    ]


def quarantine_reasons() -> list[tuple[str, Column]]:
    """Ordered reason codes of a rejected landing patient row (over the raw row plus ``ssn_hash``)."""
    return [
        ("INVALID_PATIENT_ID", ~good_id("patient_id")),
        ("TEST_PATIENT", _has_test_name()),
        ("INVALID_SOURCE_SYSTEM", ~passes(F.col("source_system") == "EHR_SYSTEM")),
        ("MISSING_EFFECTIVE_DATE", F.col("effective_date").isNull()),
        ("MISSING_SSN", F.col("ssn_hash").isNull()),
        ("MISSING_NAME", F.col("first_name").isNull() | F.col("last_name").isNull()),
    ]


def with_ssn_hash(raw: DataFrame, salt: str) -> DataFrame:
    """Replace the raw SSN by its salted hash (the raw value never leaves this step)."""
    return raw.withColumn("ssn_hash", ssn_hash(F.col("ssn"), salt)).drop("ssn")


def bronze_patient_columns(hashed: DataFrame, cfg: RunConfig) -> DataFrame:
    """Bronze column changes: gap flags, gender, presence flags, capped effective date, stamps."""
    as_of = _ts(cfg.as_of)
    flags = code_list([
        ("MISSING_PATIENT_ID", F.col("patient_id").isNull()),
        ("MISSING_FIRST_NAME", F.col("first_name").isNull()),
        ("MISSING_LAST_NAME", F.col("last_name").isNull()),
        ("MISSING_DOB", F.col("date_of_birth").isNull()),
    ])
    return hashed.withColumns({
        "gender": recode("gender", BRONZE_GENDER),
        "effective_date": F.when(F.col("effective_date") > as_of, as_of).otherwise(F.col("effective_date")),
        "_data_quality_flags": flags,
        "emergency_contact_complete": F.col("emergency_contact_name").isNotNull()
        & F.col("emergency_contact_phone").isNotNull(),
        "has_primary_care_provider": F.col("primary_care_provider").isNotNull(),
        "has_insurance_info": F.col("insurance_id").isNotNull(),
        "_pipeline_version": F.lit(PIPELINE_VERSION),
        "_pipeline_env": F.lit(cfg.env),
    })


def bronze_patients(raw: DataFrame, cfg: RunConfig, extra_columns: list[str] | None = None) -> DataFrame:
    """Bronze patients from raw landing rows: hash, flag, standardise, cap, then drop failing rows."""
    prepared = bronze_patient_columns(with_ssn_hash(raw, cfg.salt), cfg)
    kept = expect_or_drop(prepared, bronze_rules(cfg))
    return kept.select(*BRONZE_COLUMNS, *(extra_columns or []))


def patient_quarantine_rows(raw: DataFrame, cfg: RunConfig, extra_columns: list[str] | None = None) -> DataFrame:
    """Rejected landing rows with ordered reasons; exactly the rows :func:`bronze_patients` drops."""
    hashed = with_ssn_hash(raw, cfg.salt).withColumn("_quarantine_reason", code_list(quarantine_reasons()))
    return (hashed.filter(F.col("_quarantine_reason") != "")
            .withColumns({"_quarantine_timestamp": _ts(cfg.as_of), "_pipeline_env": F.lit(cfg.env)})
            .select(*QUARANTINE_COLUMNS, *(extra_columns or [])))


def patient_rules_report(raw: DataFrame, cfg: RunConfig) -> DataFrame:
    prepared = bronze_patient_columns(with_ssn_hash(raw, cfg.salt), cfg)
    return rule_report(prepared, bronze_rules(cfg))


# ---------------------------------------------------------------------------------------------
# De-identification, placeholder health profile and silver
# ---------------------------------------------------------------------------------------------

def deidentified_columns(df: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Age from birth date (capped), ZIP masking for capped ages, sex code and region."""
    as_of_date = as_of.astimezone(dt.timezone.utc).date()
    raw_age = F.floor(F.datediff(F.lit(as_of_date), strict_date("date_of_birth")) / F.lit(365.25)).cast("int")
    df = df.withColumn("age_years", F.when(raw_age >= HIPAA_AGE_CAP_FROM, F.lit(HIPAA_CAPPED_AGE))
                       .otherwise(raw_age))
    return df.withColumns({
        "zip_code": F.when(F.col("age_years") == HIPAA_CAPPED_AGE,
                           F.regexp_replace("zip_code", "[0-9]{2}$", "00")).otherwise(F.col("zip_code")),
        "sex": recode("gender", SILVER_SEX, default=F.lit("U")),
        "region": recode("state", REGION_STATES, default=F.lit("OTHER"), upper=False),
    })


def risk_profile_columns(df: DataFrame) -> DataFrame:
    """Placeholder BMI, smoking, children and premium from the capped age, then plan and risk tier.

    These are derived stand-ins, not measurements; operation order is fixed because results meet
    thresholds (BMI over 30, premium under 1500 or over 5000).
    """
    a = F.col("age_years")
    bmi = F.when(a.isNotNull(), F.lit(28.0) + F.lit(0.1) * (a - 45) + F.lit(0.5) * (a % 7))
    smoker = passes(a.between(25, 50) & ((a % 4) == 0))
    children = (F.when(a.isNull(), 1).when(a < 25, 0)
                .when(a <= 40, F.when((a % 3) == 0, 2).otherwise(1))
                .otherwise(F.when((a % 5) == 0, 3).otherwise(2)))
    df = df.withColumns({"bmi": bmi, "smoker": smoker, "children": children.cast("int")})
    last = F.substring("patient_id", -1, 1)
    digit = F.when(last.rlike("^[0-9]$"), last.cast("int"))
    charges = (F.lit(2000.0) * (F.lit(1) + (a - 30) / F.lit(100))
               * F.when(F.col("bmi") > 30, 1.2).otherwise(1.0)
               * F.when(F.col("smoker"), 1.5).otherwise(1.0)
               * F.when(F.col("region") == "NORTHEAST", 1.2).otherwise(1.0)
               * (F.lit(0.8) + F.lit(0.1) * (digit % 5)))
    df = df.withColumn("charges", charges)
    plan = (F.when(a >= 65, "Medicare").when(F.col("charges") < 1500, "Medicaid")
            .when(F.col("charges") > 5000, "PPO").when(F.col("region") == "SOUTHWEST", "HMO")
            .otherwise("PPO"))
    df = df.withColumn("insurance_plan", plan)
    risk = (F.when(a >= 75, "HIGH_RISK_AGE")
            .when((F.col("bmi") > 35) & F.col("smoker"), "HIGH_RISK_LIFESTYLE")
            .when(F.col("emergency_contact_name").isNull(), "HIGH_RISK_SOCIAL")
            .when(a.between(65, 74), "MODERATE_RISK_AGE")
            .when(F.col("bmi") > 30, "MODERATE_RISK_LIFESTYLE")
            .otherwise("STANDARD_RISK"))
    return df.withColumns({
        "coverage_start_date": F.when(F.col("insurance_plan") == "Medicare", F.lit(dt.date(2022, 1, 1)))
        .otherwise(F.lit(dt.date(2023, 1, 1))),
        "patient_risk_category": risk,
    })


def data_quality_score() -> Column:
    """Completeness of the patient record, weights in hundredths summed exactly."""
    return weighted_presence([
        (F.col("patient_id").isNotNull(), 15), (non_empty("first_name"), 15),
        (non_empty("last_name"), 15), (F.col("date_of_birth").isNotNull(), 15),
        (F.col("mrn").isNotNull(), 10), (F.col("phone").isNotNull(), 10), (F.col("email").isNotNull(), 10),
        (F.col("emergency_contact_name").isNotNull(), 5), (F.col("primary_care_provider").isNotNull(), 5),
    ], 100)


def silver_rules() -> list[Rule]:
    a = F.col("age_years")
    return [
        Rule("valid_patient_demographics", F.col("patient_id").isNotNull() & F.col("first_name").isNotNull()
             & F.col("last_name").isNotNull(), DROP),
        Rule("clinical_safety_age", a.between(0, 150), DROP),
        Rule("valid_gender", F.col("sex").isin("M", "F", "U"), DROP),
        Rule("hipaa_age_deidentification", a != HIPAA_AGE_CAP_FROM, DROP),
        Rule("data_quality_threshold", F.col("data_quality_score") >= 0.6, DROP),
        Rule("no_raw_ssn_present", F.col("ssn_hash").isNotNull() | F.col("patient_id").isNotNull(), DROP),
        Rule("reasonable_bmi", F.col("bmi").isNull() | F.col("bmi").between(16, 50), WARN),
        Rule("valid_zip_format", F.col("zip_code").isNull() | (F.length("zip_code") == 5), WARN),
        Rule("emergency_contact_completeness", F.col("emergency_contact_name").isNotNull()
             | (F.col("patient_risk_category") != "HIGH_RISK_SOCIAL"), WARN),
        Rule("insurance_coverage_validation", F.col("insurance_plan").isNotNull(), WARN),
        Rule("clinical_provider_assignment", F.col("primary_care_provider").isNotNull(), WARN),
    ]


def silver_candidates(bronze: DataFrame, cfg: RunConfig) -> DataFrame:
    """All silver columns for every bronze row, before the silver rules."""
    df = risk_profile_columns(deidentified_columns(bronze, cfg.as_of))
    as_of = _ts(cfg.as_of)
    return df.withColumns({
        "data_quality_score": data_quality_score(),
        "effective_date": F.coalesce(F.col("effective_date"), as_of),
        "processed_at": as_of,
    })


def silver_patients(bronze: DataFrame, cfg: RunConfig) -> DataFrame:
    """Silver patients: one row per bronze row passing the silver rules (no deduplication)."""
    return expect_or_drop(silver_candidates(bronze, cfg), silver_rules()).select(*SILVER_COLUMNS)


def silver_quality_metrics(silver: DataFrame) -> DataFrame:
    """Quality, de-identification compliance and risk profile by region and insurance plan."""
    total = F.count(F.lit(1))
    g = silver.groupBy("region", "insurance_plan").agg(
        total.alias("total_patients"),
        F.countDistinct("patient_id").alias("unique_patients"),
        F.count_if(F.col("data_quality_score") >= 0.8).alias("high_quality_records"),
        F.count_if(F.col("age_years") == HIPAA_CAPPED_AGE).alias("hipaa_deidentified_elderly"),
        F.count_if(F.col("age_years") == HIPAA_AGE_CAP_FROM).alias("age_89_violations"),
        F.count_if(F.col("patient_risk_category").startswith("HIGH_RISK_")).alias("high_risk_patients"),
        F.count_if(F.col("smoker")).alias("smokers"),
        F.count_if(F.col("bmi") > 30).alias("obese_patients"),
        F.count("emergency_contact_name").alias("patients_with_emergency_contact"),
        F.count("primary_care_provider").alias("patients_with_pcp"),
        F.avg("data_quality_score").alias("avg_data_quality_score"),
        F.avg("age_years").alias("avg_patient_age"),
        F.avg("bmi").alias("avg_bmi"),
        F.avg("charges").alias("avg_insurance_premium"),
        F.max("processed_at").alias("last_processing_time"),
    )
    n = F.col("total_patients")

    def rate(c: str) -> Column:
        return F.lit(100.0) * F.col(c) / n

    return g.select(
        "region", "insurance_plan",
        *[F.col(c).cast("bigint").alias(c) for c in [
            "total_patients", "unique_patients", "high_quality_records", "hipaa_deidentified_elderly",
            "age_89_violations", "high_risk_patients", "smokers", "obese_patients",
            "patients_with_emergency_contact", "patients_with_pcp"]],
        "avg_data_quality_score", "avg_patient_age", "avg_bmi", "avg_insurance_premium",
        "last_processing_time",
        rate("high_quality_records").alias("data_quality_percentage"),
        F.when(F.col("age_89_violations") == 0, F.lit(100.0))
        .otherwise(F.lit(100.0) * (n - F.col("age_89_violations")) / n).alias("hipaa_compliance_rate"),
        rate("patients_with_emergency_contact").alias("emergency_contact_rate"),
        rate("patients_with_pcp").alias("pcp_assignment_rate"),
        rate("high_risk_patients").alias("high_risk_percentage"),
        rate("smokers").alias("smoking_rate"),
        rate("obese_patients").alias("obesity_rate"),
    )


def bronze_quality_metrics(bronze: DataFrame) -> DataFrame:
    """Ingestion quality of bronze patients per environment and landing file."""
    g = bronze.groupBy("_pipeline_env", "_file_name").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.countDistinct("patient_id").alias("unique_patients"),
        F.count_if(F.col("_data_quality_flags") == "").alias("clean_records"),
        F.count("ssn_hash").alias("records_with_ssn"),
        F.count_if(F.col("emergency_contact_complete")).alias("complete_emergency_contacts"),
        F.count_if(F.col("has_primary_care_provider")).alias("patients_with_pcp"),
        F.count_if(F.col("has_insurance_info")).alias("patients_with_insurance"),
        F.max("_ingested_at").alias("last_ingestion_time"),
    )
    n = F.col("total_records")
    counts = ["total_records", "unique_patients", "clean_records", "records_with_ssn",
              "complete_emergency_contacts", "patients_with_pcp", "patients_with_insurance"]
    return g.select(
        "_pipeline_env", "_file_name", *[F.col(c).cast("bigint").alias(c) for c in counts],
        "last_ingestion_time",
        (F.lit(100.0) * F.col("clean_records") / n).alias("data_quality_percentage"),
        (F.lit(100.0) * F.col("complete_emergency_contacts") / n).alias("emergency_contact_completion_rate"),
        (F.lit(100.0) * F.col("patients_with_pcp") / n).alias("pcp_assignment_rate"),
        (F.lit(100.0) * F.col("patients_with_insurance") / n).alias("insurance_coverage_rate"),
    )


# ---------------------------------------------------------------------------------------------
# Jobs over a data folder: each takes (spark, data_dir) and returns the published DataFrame.
# ---------------------------------------------------------------------------------------------

def _cfg(as_of, env, salt) -> RunConfig:
    return RunConfig(as_of=as_of, env=env, salt=salt)


def load_bronze_patients(spark: SparkSession, data_dir: str, cfg: RunConfig) -> DataFrame:
    from strata.plans.layers import Layers
    return Layers(spark, data_dir, cfg).bronze_patients


def load_silver_patients(spark: SparkSession, data_dir: str, cfg: RunConfig) -> DataFrame:
    from strata.plans.layers import Layers
    return Layers(spark, data_dir, cfg).silver_patients


def bronze_patients_ingest(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, env: str = "dev",
                           salt: str = DEFAULT_SALT) -> DataFrame:
    """Bronze patient table as a batch backfill over the whole patient feed."""
    return load_bronze_patients(spark, data_dir, _cfg(as_of, env, salt))


def patient_quarantine(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, env: str = "dev",
                       salt: str = DEFAULT_SALT) -> DataFrame:
    """Rejected landing patient rows with ordered reason codes."""
    return patient_quarantine_rows(read_table(spark, data_dir, PATIENT_FEED), _cfg(as_of, env, salt))


def patient_rule_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                        salt: str = DEFAULT_SALT) -> DataFrame:
    """Pass/fail counts of every bronze patient rule over the landing rows."""
    return patient_rules_report(read_table(spark, data_dir, PATIENT_FEED), _cfg(as_of, "dev", salt))


def bronze_patients_quality_metrics(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                                    env: str = "dev", salt: str = DEFAULT_SALT) -> DataFrame:
    return bronze_quality_metrics(load_bronze_patients(spark, data_dir, _cfg(as_of, env, salt)))


def patient_deidentification(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, env: str = "dev",
                             salt: str = DEFAULT_SALT) -> DataFrame:
    """De-identified demographics of every bronze patient row."""
    cfg = _cfg(as_of, env, salt)
    df = deidentified_columns(load_bronze_patients(spark, data_dir, cfg), cfg.as_of)
    return df.select("patient_id", "effective_date", "age_years", "zip_code", "sex", "region")


def patient_risk_profile(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, env: str = "dev",
                         salt: str = DEFAULT_SALT) -> DataFrame:
    """Placeholder health profile, premium, plan and risk tier of every de-identified bronze row."""
    cfg = _cfg(as_of, env, salt)
    df = risk_profile_columns(deidentified_columns(load_bronze_patients(spark, data_dir, cfg), cfg.as_of))
    return df.select("patient_id", "effective_date", "bmi", "smoker", "children", "charges",
                     "insurance_plan", "coverage_start_date", "patient_risk_category")


def silver_patients_build(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, env: str = "dev",
                          salt: str = DEFAULT_SALT) -> DataFrame:
    return load_silver_patients(spark, data_dir, _cfg(as_of, env, salt))


def silver_patient_rule_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                               salt: str = DEFAULT_SALT) -> DataFrame:
    """Pass/fail counts of the silver patient rules over the bronze rows."""
    cfg = _cfg(as_of, "dev", salt)
    return rule_report(silver_candidates(load_bronze_patients(spark, data_dir, cfg), cfg), silver_rules())


def silver_patients_quality_metrics(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                                    env: str = "dev", salt: str = DEFAULT_SALT) -> DataFrame:
    """Flagship report over silver patients by region and insurance plan."""
    return silver_quality_metrics(load_silver_patients(spark, data_dir, _cfg(as_of, env, salt)))


def patient_validation_flags(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, env: str = "dev",
                             salt: str = DEFAULT_SALT) -> DataFrame:
    """Silver patients needing clinical review, with the ordered list of review flags."""
    silver = load_silver_patients(spark, data_dir, _cfg(as_of, env, salt))
    flags = code_list([
        ("EXTREME_AGE", F.col("age_years") > 100),
        ("EXTREME_BMI", F.col("bmi") > 45),
        ("LOW_DATA_QUALITY", F.col("data_quality_score") < 0.5),
        ("ELDERLY_NO_EMERGENCY_CONTACT", (F.col("age_years") > 70) & F.col("emergency_contact_name").isNull()),
    ])
    return silver.select("patient_id", "effective_date", flags.alias("clinical_validation_flags"))
