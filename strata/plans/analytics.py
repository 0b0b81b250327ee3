"""Analytics over the gold facts: inpatient stays, vital-sign trends, care pathways, claim and provider
metrics, distribution drift, outliers, approximate monitoring aggregates and the patient 360 view."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.config import DEFAULT_AS_OF, DEFAULT_SALT, RunConfig
from strata.operators.distribution import approx_quantiles, iqr_outliers, window_drift
from strata.operators.sequence import with_neighbours
from strata.plans.events import blood_pressure
from strata.plans.gold import load_claims_fact, load_events_fact
from strata.sources.tables import MEDICAL_EVENT_FEED, read_table

# Claim amount bands (lower bound inclusive), in ascending order; the last band is open.
CLAIM_AMOUNT_BANDS = [(0, "0-100"), (100, "100-250"), (250, "250-500"), (500, "500-1000"),
                      (1000, "1000-2500"), (2500, "2500-5000"), (5000, "5000+")]


def _cfg(as_of, env, salt) -> RunConfig:
    return RunConfig(as_of=as_of, env=env, salt=salt)


# ---------------------------------------------------------------------------------------------
# Sequences per patient
# ---------------------------------------------------------------------------------------------

def stays(events: DataFrame) -> DataFrame:
    """Each admission paired with the discharge directly after it (open when none follows)."""
    enc = (events.filter(F.col("event_type").isin("admission", "discharge") & F.col("event_date").isNotNull())
           .select("patient_id", "event_id", "event_date", "event_type"))
    nxt = with_neighbours(enc, "patient_id", "event_date", "event_id", ["event_type", "event_id", "event_date"], leads=1)
    closed = F.col("event_type_lead1") == "discharge"
    return (nxt.filter(F.col("event_type") == "admission")
            .select("patient_id", F.col("event_id").alias("admission_event_id"),
                    F.col("event_date").alias("admission_date"),
                    F.when(closed, F.col("event_id_lead1")).alias("discharge_event_id"),
                    F.when(closed, F.col("event_date_lead1")).alias("discharge_date"),
                    F.when(closed, F.datediff("event_date_lead1", "event_date")).cast("int").alias("stay_days")))


def pressure_readings(events: DataFrame) -> DataFrame:
    """Dated events with a whole blood pressure reading."""
    systolic, diastolic = blood_pressure()
    return (events.filter(F.col("event_date").isNotNull())
            .select("patient_id", "event_id", "event_date", systolic.alias("systolic"), diastolic.alias("diastolic"))
            .filter(F.col("systolic").isNotNull() & F.col("diastolic").isNotNull()))


def vital_trends(events: DataFrame) -> DataFrame:
    """Blood pressure readings per patient with change from the previous one and a three-reading mean."""
    prev = with_neighbours(pressure_readings(events), "patient_id", "event_date", "event_id", ["systolic", "diastolic"], lags=2)

    def mean3(c: str) -> Column:
        vals = [F.col(c), F.col(f"{c}_lag1"), F.col(f"{c}_lag2")]
        total = vals[0].cast("double") + F.coalesce(vals[1], F.lit(0)) + F.coalesce(vals[2], F.lit(0))
        n = F.lit(1) + F.when(vals[1].isNotNull(), 1).otherwise(0) + F.when(vals[2].isNotNull(), 1).otherwise(0)
        return total / n

    return prev.select("patient_id", "event_id", "event_date", "systolic", "diastolic",
                       (F.col("systolic") - F.col("systolic_lag1")).alias("systolic_change"),
                       (F.col("diastolic") - F.col("diastolic_lag1")).alias("diastolic_change"),
                       mean3("systolic").alias("systolic_avg3"), mean3("diastolic").alias("diastolic_avg3"))


def pathway_transitions(events: DataFrame) -> DataFrame:
    """Counts, patients and mean gap of each consecutive pair of event types."""
    dated = events.filter(F.col("event_date").isNotNull()).select("patient_id", "event_id", "event_date", "event_type")
    nxt = with_neighbours(dated, "patient_id", "event_date", "event_id", ["event_type", "event_date"], leads=1)
    pairs = nxt.filter(F.col("event_date_lead1").isNotNull()).select(
        "patient_id", F.col("event_type").alias("from_type"), F.col("event_type_lead1").alias("to_type"),
        F.datediff("event_date_lead1", "event_date").alias("gap_days"))
    return pairs.groupBy("from_type", "to_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("transitions"),
        F.countDistinct("patient_id").cast("bigint").alias("patients"),
        F.avg("gap_days").alias("mean_gap_days"))


# ---------------------------------------------------------------------------------------------
# Aggregates
# ---------------------------------------------------------------------------------------------

def claim_metrics(claims: DataFrame) -> DataFrame:
    g = claims.groupBy("claim_month", "claim_category").agg(
        F.count(F.lit(1)).cast("bigint").alias("claims"),
        F.countDistinct("patient_id").cast("bigint").alias("patients"),
        F.sum("claim_amount").alias("total_amount"),
        F.avg("claim_amount").alias("mean_amount"),
        F.count_if(F.col("claim_status") == "denied").alias("__denied"))
    return g.select("claim_month", "claim_category", "claims", "patients", "total_amount", "mean_amount",
                    (F.lit(100.0) * F.col("__denied") / F.col("claims")).alias("denial_rate"))


def denial_trends(claims: DataFrame) -> DataFrame:
    """Monthly denial rate per provider and diagnosis family (the code's letter), with the change from
    the previous month that family had claims for that provider.

    One aggregation to (provider, family, month), then a window over those monthly rows only, so a busy
    provider contributes one row per month and family to the window, not its claims.
    """
    family = F.substring(F.col("diagnosis_code"), 1, 1)
    monthly = (claims.filter(F.col("claim_month").isNotNull())
               .groupBy("provider_id", family.alias("diagnosis_family"), "claim_month")
               .agg(F.count(F.lit(1)).cast("bigint").alias("claims"),
                    F.count_if(F.col("claim_status") == "denied").cast("bigint").alias("denied")))
    monthly = monthly.withColumn("denial_rate", F.lit(100.0) * F.col("denied") / F.col("claims"))
    w = Window.partitionBy("provider_id", "diagnosis_family").orderBy("claim_month")
    return monthly.withColumn("denial_rate_change", F.col("denial_rate") - F.lag("denial_rate").over(w))


def provider_metrics(events: DataFrame) -> DataFrame:
    return events.groupBy("medical_provider").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.countDistinct("patient_id").cast("bigint").alias("patients"),
        F.count_if(F.col("event_type") == "admission").cast("bigint").alias("admissions"),
        F.min("event_date").alias("first_event_date"),
        F.max("event_date").alias("last_event_date"))


def amount_band(amount: Column) -> Column:
    expr = None
    for lower, label in reversed(CLAIM_AMOUNT_BANDS):
        expr = F.when(amount >= lower, label) if expr is None else expr.when(amount >= lower, label)
    return expr


def patient_overview(current: DataFrame, claims: DataFrame, events: DataFrame, stay_rows: DataFrame) -> DataFrame:
    """One row per current patient with encounter, stay, claim and blood pressure summaries.

    Every fact is aggregated to one row per patient before it is joined, so the joins are one-to-one.
    """
    systolic, diastolic = blood_pressure()
    read_at = F.when(F.col("event_date").isNotNull() & systolic.isNotNull() & diastolic.isNotNull(), F.struct("event_date", "event_id"))
    ev = events.groupBy("patient_id").agg(F.max("event_date").alias("last_encounter_date"),
                                          F.count_if(F.col("event_type") == "admission").cast("bigint").alias("admissions"),
                                          F.max_by(F.struct(systolic.alias("systolic"), diastolic.alias("diastolic")), read_at).alias("__bp"))
    st = (stay_rows.filter(F.col("stay_days").isNotNull()).groupBy("patient_id")
          .agg(F.avg("stay_days").alias("mean_stay_days")))
    cl = claims.groupBy("patient_id").agg(F.count(F.lit(1)).cast("bigint").alias("claim_count"),
                                          F.sum("claim_amount").alias("claim_total"))
    out = (current.select("patient_id", "region", "insurance_plan", "patient_risk_category")
           .join(ev, "patient_id", "left").join(st, "patient_id", "left")
           .join(cl, "patient_id", "left"))
    return out.select("patient_id", "region", "insurance_plan", "patient_risk_category", "last_encounter_date",
                      "admissions", "mean_stay_days",
                      F.coalesce("claim_count", F.lit(0)).cast("bigint").alias("claim_count"),
                      F.coalesce("claim_total", F.lit(0.0)).alias("claim_total"),
                      F.col("__bp.systolic").alias("latest_systolic"),
                      F.col("__bp.diastolic").alias("latest_diastolic"))


# ---------------------------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------------------------

def length_of_stay(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, env: str = "dev",
                   salt: str = DEFAULT_SALT) -> DataFrame:
    return stays(load_events_fact(spark, data_dir, _cfg(as_of, env, salt)))


def vital_sign_trends(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, env: str = "dev",
                      salt: str = DEFAULT_SALT) -> DataFrame:
    return vital_trends(load_events_fact(spark, data_dir, _cfg(as_of, env, salt)))


def care_pathway_transitions(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, env: str = "dev",
                             salt: str = DEFAULT_SALT) -> DataFrame:
    return pathway_transitions(load_events_fact(spark, data_dir, _cfg(as_of, env, salt)))


def monthly_claim_metrics(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, env: str = "dev",
                          salt: str = DEFAULT_SALT) -> DataFrame:
    return claim_metrics(load_claims_fact(spark, data_dir, _cfg(as_of, env, salt)))


def provider_activity_metrics(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, env: str = "dev",
                              salt: str = DEFAULT_SALT) -> DataFrame:
    return provider_metrics(load_events_fact(spark, data_dir, _cfg(as_of, env, salt)))


def claim_amount_drift(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, env: str = "dev",
                       salt: str = DEFAULT_SALT) -> DataFrame:
    """Claim amount bands in the latest 90 days against the 90 days before."""
    cfg = _cfg(as_of, env, salt)
    day = cfg.as_of_date
    claims = load_claims_fact(spark, data_dir, cfg)
    return window_drift(claims, F.col("claim_date"), amount_band(F.col("claim_amount")),
                        old=(day - dt.timedelta(days=180), day - dt.timedelta(days=90)),
                        new=(day - dt.timedelta(days=90), day), label="band")


def claim_amount_outliers(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, env: str = "dev",
                          salt: str = DEFAULT_SALT) -> DataFrame:
    claims = load_claims_fact(spark, data_dir, _cfg(as_of, env, salt)).select("claim_id", "procedure_code",
                                                                               "claim_amount")
    return iqr_outliers(claims, "claim_amount", ["procedure_code"]).select(
        "claim_id", "procedure_code", "claim_amount", "q1", "q3", "is_outlier")


def approx_claim_amount_quantiles(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, env: str = "dev",
                                  salt: str = DEFAULT_SALT) -> DataFrame:
    claims = load_claims_fact(spark, data_dir, _cfg(as_of, env, salt)).filter(F.col("claim_amount").isNotNull())
    q = approx_quantiles(claims, "claim_amount", ["procedure_code"], [0.25, 0.5, 0.75, 0.95],
                         ["p25", "p50", "p75", "p95"])
    return q.select("procedure_code", F.col("__n").alias("claims"), "p25", "p50", "p75", "p95")


def claim_denial_trends(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, env: str = "dev",
                        salt: str = DEFAULT_SALT) -> DataFrame:
    """Monthly denial rates of gold claims per provider and diagnosis family, with month-over-month change."""
    return denial_trends(load_claims_fact(spark, data_dir, _cfg(as_of, env, salt)))


def approx_unique_patients_by_file(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact events and approximate distinct patients per landing file and source (HyperLogLog++)."""
    feed = read_table(spark, data_dir, MEDICAL_EVENT_FEED)
    return feed.groupBy("_file_name", "source_system").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.approx_count_distinct("patient_id", rsd).cast("bigint").alias("approx_patients"))


def patient_360(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, env: str = "dev",
                salt: str = DEFAULT_SALT) -> DataFrame:
    from strata.plans.layers import Layers

    layers = Layers(spark, data_dir, _cfg(as_of, env, salt))
    events = layers.events_fact
    current = layers.dimension.filter(F.col("is_current"))
    return patient_overview(current, layers.claims_fact, events, stays(events))
