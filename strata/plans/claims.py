"""Claim tables: bronze ingest with quarantine, silver claims, claim status history and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import DEFAULT_AS_OF, DEFAULT_SALT, PIPELINE_VERSION, RunConfig
from strata.functions.columns import code_list, good_id, non_empty, passes, recode, strict_date, weighted_presence
from strata.operators.dedup import asc_nulls_last, latest_per_key, mark_latest
from strata.operators.rules import DROP, WARN, Rule, expect_or_drop, rule_report
from strata.sources.schemas import CLAIM_RAW
from strata.sources.tables import CLAIM_FEED, read_table

# Claim status spellings (compared upper-cased, untrimmed); other values are kept as delivered.
CLAIM_STATUS = {
    "submitted": ["SUBMITTED", "SUBMIT", "NEW"],
    "approved": ["APPROVED", "APPROVE", "ACCEPTED"],
    "denied": ["DENIED", "DENY", "REJECTED"],
    "paid": ["PAID", "PAYMENT", "COMPLETE"],
}

# Statuses accepted in silver.
SILVER_STATUSES = ["submitted", "approved", "denied", "paid", "pending"]

# ICD-10 diagnosis code shape and five-digit procedure code (whole value, case-sensitive).
ICD10_PATTERN = r"^[A-Z][0-9]{2}\.?[0-9A-Z]{0,4}\z"
PROCEDURE_PATTERN = r"^[0-9]{5}\z"

# Claim complexity score -> silver category.
CLAIM_CATEGORY = {0: "basic", 1: "medium_cost", 2: "coded", 3: "high_cost"}

CLAIM_COLUMNS = [f.name for f in CLAIM_RAW.fields] + ["_file_name"]

BRONZE_COLUMNS = CLAIM_COLUMNS + [
    "_pipeline_version", "_pipeline_env", "_data_quality_flags", "_claim_amount_numeric",
    "claim_status_standardized", "diagnosis_code_valid", "procedure_code_valid", "has_provider_info",
    "has_service_location", "claim_complexity_score", "data_completeness_score",
]

QUARANTINE_COLUMNS = CLAIM_COLUMNS + ["_quarantine_reason", "_quarantine_timestamp", "_pipeline_env"]

SILVER_COLUMNS = [
    "claim_id", "patient_id", "claim_amount", "claim_date", "diagnosis_code", "procedure_code",
    "claim_status", "claim_category", "provider_id", "service_location", "processed_at",
]

# A plain decimal number (optional sign, digits with an optional fraction); no exponent, no symbols.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _ts(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp")


def amount_numeric(c: str = "claim_amount") -> Column:
    """Keep only digits and dots, read as a number, 0.0 when that fails ('1e3' reads as 13.0)."""
    return F.coalesce(F.regexp_replace(F.col(c), r"[^0-9.]", "").try_cast("double"), F.lit(0.0))


def plain_decimal(c: str) -> Column:
    """Text read as a plain decimal number (surrounding spaces allowed), else NULL."""
    t = F.trim(F.col(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def standard_status(c: str = "claim_status") -> Column:
    return recode(c, CLAIM_STATUS)


def bronze_rules() -> list[Rule]:
    amount = F.col("claim_amount")
    return [
        Rule("valid_claim_id", good_id("claim_id"), DROP),
        Rule("valid_patient_reference", good_id("patient_id"), DROP),
        Rule("valid_claim_amount", non_empty(amount), DROP),
        Rule("valid_claim_date", F.col("claim_date").isNotNull(), DROP),
        Rule("valid_source_system", F.col("source_system") == "CLAIMS_SYSTEM", DROP),
        Rule("no_negative_amounts", ~amount.startswith("-"), DROP),
        Rule("reasonable_claim_amounts", plain_decimal("claim_amount").between(0, 100000), WARN),
        Rule("recent_claims", F.col("claim_date") >= "2022-01-01", WARN),
        Rule("valid_diagnosis_format", F.col("diagnosis_code").isNull() | (F.length("diagnosis_code") >= 3), WARN),
        Rule("valid_procedure_format", F.col("procedure_code").isNull() | (F.length("procedure_code") == 5), WARN),
    ]


def quarantine_reasons() -> list[tuple[str, Column]]:
    amount = F.col("claim_amount")
    return [
        ("INVALID_CLAIM_ID", ~good_id("claim_id")),
        ("INVALID_PATIENT_ID", ~good_id("patient_id")),
        ("MISSING_CLAIM_AMOUNT", ~passes(non_empty(amount))),
        ("MISSING_CLAIM_DATE", F.col("claim_date").isNull()),
        ("INVALID_SOURCE_SYSTEM", ~passes(F.col("source_system") == "CLAIMS_SYSTEM")),
        ("NEGATIVE_CLAIM_AMOUNT", passes(amount.startswith("-"))),
    ]


def bronze_claim_columns(raw: DataFrame, cfg: RunConfig) -> DataFrame:
    """Parsed amount, standard status, code checks, presence flags, complexity and completeness."""
    flags = code_list([
        ("INVALID_CLAIM_ID", ~good_id("claim_id")),
        ("INVALID_PATIENT_ID", ~good_id("patient_id")),
        ("MISSING_CLAIM_AMOUNT", ~passes(non_empty("claim_amount"))),
        ("MISSING_CLAIM_DATE", F.col("claim_date").isNull()),
    ])
    df = raw.withColumns({
        "_pipeline_version": F.lit(PIPELINE_VERSION),
        "_pipeline_env": F.lit(cfg.env),
        "_data_quality_flags": flags,
        "_claim_amount_numeric": amount_numeric(),
        "claim_status_standardized": standard_status(),
        "diagnosis_code_valid": F.col("diagnosis_code").isNull() | F.col("diagnosis_code").rlike(ICD10_PATTERN),
        "procedure_code_valid": F.col("procedure_code").isNull() | F.col("procedure_code").rlike(PROCEDURE_PATTERN),
        "has_provider_info": passes(non_empty("provider_id")),
        "has_service_location": passes(non_empty("service_location")),
    })
    amount = F.col("_claim_amount_numeric")
    return df.withColumns({
        "claim_complexity_score": F.when(amount > 5000, 3)
        .when(F.col("diagnosis_code").isNotNull() & F.col("procedure_code").isNotNull(), 2)
        .when(amount > 500, 1).otherwise(0).cast("int"),
        "data_completeness_score": weighted_presence([
            (F.col("claim_id").isNotNull(), 1), (F.col("patient_id").isNotNull(), 1),
            (F.col("claim_amount").isNotNull(), 1), (F.col("claim_date").isNotNull(), 1),
            (F.col("diagnosis_code").isNotNull() | F.col("procedure_code").isNotNull(), 1),
        ], 5),
    })


def bronze_claims(raw: DataFrame, cfg: RunConfig, extra_columns: list[str] | None = None) -> DataFrame:
    kept = expect_or_drop(bronze_claim_columns(raw, cfg), bronze_rules())
    return kept.select(*BRONZE_COLUMNS, *(extra_columns or []))


def claim_quarantine_rows(raw: DataFrame, cfg: RunConfig, extra_columns: list[str] | None = None) -> DataFrame:
    df = raw.withColumn("_quarantine_reason", code_list(quarantine_reasons()))
    return (df.filter(F.col("_quarantine_reason") != "")
            .withColumns({"_quarantine_timestamp": _ts(cfg.as_of), "_pipeline_env": F.lit(cfg.env)})
            .select(*QUARANTINE_COLUMNS, *(extra_columns or [])))


def typed_claims(bronze: DataFrame, cfg: RunConfig, extra_columns: list[str] | None = None) -> DataFrame:
    """Every delivery, typed and categorised."""
    return bronze.select(
        "claim_id", "patient_id",
        F.col("_claim_amount_numeric").alias("claim_amount"),
        strict_date("claim_date").alias("claim_date"),
        "diagnosis_code", "procedure_code",
        F.col("claim_status_standardized").alias("claim_status"),
        recode(F.col("claim_complexity_score").cast("string"),
               {v: [str(k)] for k, v in CLAIM_CATEGORY.items()}, upper=False,
               default=F.lit(None).cast("string")).alias("claim_category"),
        "provider_id", "service_location",
        _ts(cfg.as_of).alias("processed_at"),
        "_ingested_at", "_file_name", "diagnosis_code_valid", *(extra_columns or []),
    )


def latest_first() -> list[Column]:
    """The order in which the deliveries of a claim count."""
    return [F.col("_ingested_at").desc_nulls_last(), F.col("_file_name").desc_nulls_last(), *asc_nulls_last(SILVER_COLUMNS)]


def silver_claim_candidates(bronze: DataFrame, cfg: RunConfig) -> DataFrame:
    """The latest delivery of each claim, typed and categorised, before the silver rules."""
    return latest_per_key(typed_claims(bronze, cfg), ["claim_id"], latest_first())


def silver_rules() -> list[Rule]:
    """Drop rules of silver claims (the known-patient rule is a semi join, see :func:`silver_claims`)."""
    return [
        Rule("valid_claim_amount", (F.col("claim_amount") > 0) & (F.col("claim_amount") < 1_000_000), DROP),
        Rule("valid_claim_status", F.col("claim_status").isin(*SILVER_STATUSES), DROP),
        Rule("valid_diagnosis_code", F.col("diagnosis_code_valid"), DROP),
    ]


def silver_claims(bronze: DataFrame, silver_patient_ids: DataFrame, cfg: RunConfig) -> DataFrame:
    """Latest delivery per claim, typed and categorised, passing the rules, for known patients only.

    The patient check is a left-semi join, so repeated patient rows never multiply claims.
    """
    valid = expect_or_drop(silver_claim_candidates(bronze, cfg), silver_rules())
    return valid.join(silver_patient_ids.select("patient_id"), "patient_id", "left_semi").select(*SILVER_COLUMNS)


def silver_rule_counts(bronze: DataFrame, silver_patient_ids: DataFrame, cfg: RunConfig) -> DataFrame:
    """Pass and fail counts of the silver claim rules, the known-patient rule included."""
    known = silver_patient_ids.select("patient_id").distinct().withColumn("__known", F.lit(True))
    flagged = silver_claim_candidates(bronze, cfg).join(known, "patient_id", "left")
    return rule_report(flagged, [*silver_rules(), Rule("known_patient", F.col("__known").isNotNull(), DROP)])


def delivery_outcomes(feed: DataFrame, silver_patient_ids: DataFrame, cfg: RunConfig) -> DataFrame:
    """Every delivery with its ``outcome``: gold, or what kept it from there first.

    That is quarantine (with its ``reasons``), a later delivery of the claim, a silver rule, or an unknown patient.
    """
    told = feed.withColumn("reasons", F.nullif(code_list(quarantine_reasons()), F.lit("")))
    marked = mark_latest(typed_claims(bronze_claim_columns(told, cfg), cfg, ["reasons"]), ["claim_id"],
                         [F.col("reasons").isNotNull().asc(), *latest_first()], "__picked")
    known = silver_patient_ids.select("patient_id").distinct().withColumn("__known", F.lit(True))
    outcome = F.when(F.col("reasons").isNotNull(), "quarantined").when(~F.col("__picked"), "superseded")
    for rule, name in zip(silver_rules(), ["invalid_amount", "invalid_status", "invalid_diagnosis"], strict=True):
        outcome = outcome.when(~rule.passed, name)
    outcome = outcome.when(F.col("__known").isNull(), "unknown_patient").otherwise("gold")
    return marked.join(known, "patient_id", "left").select("claim_id", "_file_name", "_ingested_at", outcome.alias("outcome"), "reasons")


def bronze_quality_metrics(bronze: DataFrame) -> DataFrame:
    g = bronze.groupBy("_pipeline_env", "_file_name").agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.countDistinct("claim_id").alias("unique_claims"),
        F.countDistinct("patient_id").alias("unique_patients"),
        F.count_if(F.col("_data_quality_flags") == "").alias("clean_records"),
        F.count_if(F.col("diagnosis_code_valid")).alias("valid_diagnosis_codes"),
        F.count_if(F.col("procedure_code_valid")).alias("valid_procedure_codes"),
        F.count_if(F.col("has_provider_info")).alias("claims_with_provider"),
        F.count_if(F.col("has_service_location")).alias("claims_with_location"),
        F.avg("_claim_amount_numeric").alias("avg_claim_amount"),
        F.sum("_claim_amount_numeric").alias("total_claim_amount"),
        F.avg("claim_complexity_score").alias("avg_complexity_score"),
        F.avg("data_completeness_score").alias("avg_completeness_score"),
        F.max("_ingested_at").alias("last_ingestion_time"),
    )
    n = F.col("total_claims")
    counts = ["total_claims", "unique_claims", "unique_patients", "clean_records", "valid_diagnosis_codes",
              "valid_procedure_codes", "claims_with_provider", "claims_with_location"]

    def rate(c: str) -> Column:
        return F.lit(100.0) * F.col(c) / n

    return g.select(
        "_pipeline_env", "_file_name", *[F.col(c).cast("bigint").alias(c) for c in counts],
        "avg_claim_amount", "total_claim_amount", "avg_complexity_score", "avg_completeness_score",
        "last_ingestion_time",
        rate("clean_records").alias("data_quality_percentage"),
        rate("valid_diagnosis_codes").alias("diagnosis_coding_rate"),
        rate("valid_procedure_codes").alias("procedure_coding_rate"),
        rate("claims_with_provider").alias("provider_completion_rate"),
        rate("claims_with_location").alias("location_completion_rate"),
        (n / F.col("unique_patients")).alias("claims_per_patient"),
    )


# ---------------------------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------------------------

def _cfg(as_of, env) -> RunConfig:
    return RunConfig(as_of=as_of, env=env)


def load_bronze_claims(spark: SparkSession, data_dir: str, cfg: RunConfig) -> DataFrame:
    from strata.plans.layers import Layers
    return Layers(spark, data_dir, cfg).bronze_claims


def load_silver_claims(spark: SparkSession, data_dir: str, cfg: RunConfig) -> DataFrame:
    from strata.plans.layers import Layers
    return Layers(spark, data_dir, cfg).silver_claims


def bronze_claims_ingest(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, env: str = "dev") -> DataFrame:
    """Bronze claims table as a batch backfill over the whole claim feed."""
    return load_bronze_claims(spark, data_dir, _cfg(as_of, env))


def claim_quarantine(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, env: str = "dev") -> DataFrame:
    return claim_quarantine_rows(read_table(spark, data_dir, CLAIM_FEED), _cfg(as_of, env))


def claim_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_report(read_table(spark, data_dir, CLAIM_FEED), bronze_rules())


def bronze_claims_quality_metrics(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                                  env: str = "dev") -> DataFrame:
    return bronze_quality_metrics(load_bronze_claims(spark, data_dir, _cfg(as_of, env)))


def silver_claims_build(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, env: str = "dev",
                        salt: str = DEFAULT_SALT) -> DataFrame:
    return load_silver_claims(spark, data_dir, RunConfig(as_of=as_of, env=env, salt=salt))


def silver_claim_rule_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, env: str = "dev",
                             salt: str = DEFAULT_SALT) -> DataFrame:
    """Pass and fail counts of every silver claim rule over the latest delivery of each bronze claim."""
    from strata.plans.layers import Layers

    layers = Layers(spark, data_dir, RunConfig(as_of=as_of, env=env, salt=salt))
    return silver_rule_counts(layers.bronze_claims, layers.silver_patients, layers.cfg)


def claim_delivery_outcomes(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What became of every delivered claim row, to explain claims that are missing from gold."""
    from strata.plans.layers import Layers

    layers = Layers(spark, data_dir, RunConfig(as_of=as_of))
    return delivery_outcomes(layers.table(CLAIM_FEED), layers.silver_patients, layers.cfg)


def latest_claim_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per claim: deliveries, first and last delivery time, latest standard status, distinct statuses.

    One aggregation: the latest status is the maximum of a (time, file, status) struct, which Spark
    combines map-side, so a claim delivered very many times never gathers its rows in one place.
    """
    feed = read_table(spark, data_dir, CLAIM_FEED).filter(F.col("claim_id").isNotNull())
    status = standard_status()
    return (feed.groupBy("claim_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("deliveries"),
        F.min("_ingested_at").alias("first_ingested_at"),
        F.max("_ingested_at").alias("last_ingested_at"),
        F.max(F.struct(F.col("_ingested_at"), F.col("_file_name"), status.alias("s"))).alias("__latest"),
        F.countDistinct(status).cast("bigint").alias("distinct_statuses"))
        .select("claim_id", "deliveries", "first_ingested_at", "last_ingested_at",
                F.col("__latest.s").alias("latest_status"), "distinct_statuses"))
