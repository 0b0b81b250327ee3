"""Data sets that leave the platform or feed models: the de-identified research extract and discharge features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.config import DEFAULT_AS_OF, DEFAULT_SALT, RunConfig
from strata.operators.history import join_as_of
from strata.operators.sequence import with_neighbours
from strata.plans.analytics import pressure_readings, stays
from strata.plans.layers import Layers
from strata.session import work_dir

DEMOGRAPHICS = ["age_years", "sex", "region"]


def _salted(*texts: Column) -> Column:
    return F.sha2(F.concat(*texts), 256)


def pseudonymous_facts(claims: DataFrame, events: DataFrame, current: DataFrame, salt: str, k: int) -> DataFrame:
    """Claims and clinical events under salted keys, with all dates of a patient moved back by the same 1 to 365 days.

    Demographics that fewer than ``k`` current patients share are masked.
    """
    groups = current.groupBy(*DEMOGRAPHICS).agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") >= k)
    shared = groups.select(*(F.col(c).alias(f"__{c}") for c in DEMOGRAPHICS))
    same = F.col("age_years").eqNullSafe(F.col("__age_years")) & F.col("sex").eqNullSafe(F.col("__sex")) & F.col("region").eqNullSafe(F.col("__region"))
    patients = current.select("patient_id", *DEMOGRAPHICS).join(shared, same, "left_semi")

    facts = claims.select(F.lit("claim").alias("kind"), F.col("claim_id").alias("id"), "patient_id", F.col("claim_date").alias("day"),
                          F.col("diagnosis_code").alias("code"), F.col("claim_amount").alias("amount")).union(
        events.select(F.lit("event"), "event_id", "patient_id", "event_date", "event_type", F.lit(None).cast("double")))
    key = F.lit(salt)
    shift = F.conv(F.substring(_salted(F.col("patient_id"), key, F.lit("date")), 1, 8), 16, 10).cast("bigint") % 365 + 1
    return facts.join(patients, "patient_id", "left").select(
        "kind", _salted(F.col("id"), key).alias("record_key"), _salted(F.col("patient_id"), key).alias("patient_key"),
        F.date_sub("day", shift.cast("int")).alias("shifted_date"), "code", "amount", *DEMOGRAPHICS)


def discharge_features(stay_rows: DataFrame, history: DataFrame, claims: DataFrame, readings: DataFrame, as_of_date, days: int = 30) -> DataFrame:
    """For each closed stay what was known of the patient on the day of discharge, and whether a readmission followed.

    Admissions, claims and readings are first summed up by patient and day. The year before each day is then a window over
    a patient's days, whose length does not follow the number of records. ``readmitted`` is NULL while it is too early to tell.
    """
    nothing, no_reading = F.lit(0), F.lit(None).cast("struct<event_id:string,systolic:int>")
    seen = stay_rows.select("patient_id", F.col("admission_date").alias("day"), F.lit(1).alias("admissions"), F.lit(0.0).alias("amount"), no_reading.alias("reading"))
    seen = seen.union(stay_rows.filter("discharge_date IS NOT NULL").select("patient_id", "discharge_date", nothing, F.lit(0.0), no_reading))
    seen = seen.union(claims.filter("claim_date IS NOT NULL").select("patient_id", "claim_date", nothing, F.coalesce("claim_amount", F.lit(0.0)), no_reading))
    seen = seen.union(readings.select("patient_id", "event_date", nothing, F.lit(0.0), F.struct("event_id", "systolic")))
    per_day = seen.groupBy("patient_id", "day").agg(F.sum("admissions").alias("admissions"), F.sum("amount").alias("amount"), F.max("reading").alias("reading"))

    by_day = Window.partitionBy("patient_id").orderBy(F.unix_date("day"))
    known = per_day.select("patient_id", "day", F.coalesce(F.sum("admissions").over(by_day.rangeBetween(-365, -1)), nothing).alias("prior_admissions"),
                           F.sum("amount").over(by_day.rangeBetween(-365, 0)).alias("prior_claim_total"),
                           F.last("reading", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, 0))["systolic"].alias("last_systolic"))
    before = known.select("patient_id", F.col("day").alias("admission_date"), "prior_admissions")
    by_then = known.select("patient_id", F.col("day").alias("discharge_date"), "prior_claim_total", "last_systolic")

    following = with_neighbours(stay_rows, "patient_id", "admission_date", "admission_event_id", ["admission_date"], leads=1)
    readmitted = F.when(F.datediff("admission_date_lead1", "discharge_date") <= days, True).when(F.date_add("discharge_date", days) < F.lit(as_of_date), False)
    closed = following.filter("discharge_date IS NOT NULL").withColumn("readmitted", readmitted)
    versions = history.select("patient_id", "effective_from", "effective_to", "insurance_plan", "region")
    told = join_as_of(closed.join(before, ["patient_id", "admission_date"]).join(by_then, ["patient_id", "discharge_date"]),
                      versions, "patient_id", F.to_timestamp("discharge_date"))
    return told.select("admission_event_id", "patient_id", "discharge_date", "stay_days", F.col("__h_insurance_plan").alias("insurance_plan"),
                       F.col("__h_region").alias("region"), F.col("prior_admissions").cast("bigint").alias("prior_admissions"), "prior_claim_total",
                       "last_systolic", "readmitted")


def research_extract(spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT, k: int = 11, as_of=DEFAULT_AS_OF, output_dir: str | None = None) -> DataFrame:
    """Writes the de-identified claims and clinical events to ``<output_dir>/research_extract`` and returns them."""
    layers = Layers(spark, data_dir, RunConfig(as_of=as_of))
    extract = pseudonymous_facts(layers.claims_fact, layers.events_fact, layers.dimension.filter("is_current"), salt, k)
    path = f"{output_dir or work_dir(spark, 'research')}/research_extract"
    extract.write.mode("overwrite").parquet(path)
    return spark.read.schema(extract.schema).parquet(path)


def discharge_risk_features(spark: SparkSession, data_dir: str, days: int = 30, as_of=DEFAULT_AS_OF) -> DataFrame:
    """A row for each hospital discharge, to learn and judge readmission risks."""
    layers = Layers(spark, data_dir, RunConfig(as_of=as_of))
    events = layers.events_fact
    return discharge_features(stays(events), layers.dimension, layers.claims_fact, pressure_readings(events), layers.cfg.as_of_date, days)
