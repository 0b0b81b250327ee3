"""The course of care of patients: episodes with their costs, lab trends, readmissions and the daily census."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.config import DEFAULT_AS_OF, RunConfig
from strata.operators.sequence import with_neighbours
from strata.plans.analytics import stays
from strata.plans.layers import Layers

# Tests that are read from result texts, and the units they are measured in.
LAB_TESTS = {"glucose": "mg/dL", "cholesterol": "mg/dL", "hemoglobin": "g/dL"}

# Place of values without a date: after all others.
_UNDATED = dt.date(9999, 12, 31)


def episodes(events: DataFrame, claims: DataFrame, gap_days: int = 30) -> DataFrame:
    """Clinical events of a patient with no more than ``gap_days`` between them, and the claims dated within.

    Events and claims are first summed up by patient and day. So one pass over a patient's days finds
    both the episodes and the claims in them, and its length does not follow the number of events.
    """
    seen = events.filter(F.col("event_date").isNotNull()).select(
        "patient_id", F.col("event_date").alias("day"), F.lit(1).alias("events"), (F.col("event_type") == "admission").cast("int").alias("admissions"),
        F.lit(0).alias("claims"), F.lit(None).cast("double").alias("amount"))
    billed = claims.filter(F.col("claim_date").isNotNull()).select(
        "patient_id", F.col("claim_date").alias("day"), F.lit(0), F.lit(0), F.lit(1), F.col("claim_amount"))
    days = seen.union(billed).groupBy("patient_id", "day").agg(*(F.sum(c).alias(c) for c in ("events", "admissions", "claims", "amount")))

    by_day = Window.partitionBy("patient_id").orderBy("day")
    event_day = F.when(F.col("events") > 0, F.col("day"))
    told = days.withColumns({
        "event_day": event_day,
        "before": F.last(event_day, ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1)),
        "after": F.first(event_day, ignorenulls=True).over(by_day.rowsBetween(1, Window.unboundedFollowing)),
    })
    starts = F.col("event_day").isNotNull() & (F.col("before").isNull() | (F.datediff("day", "before") > gap_days))
    # A day with claims only belongs to an episode that goes on after it.
    inside = F.col("event_day").isNotNull() | (F.datediff("after", "before") <= gap_days)
    return (told.withColumn("episode", F.sum(starts.cast("int")).over(by_day)).filter(inside).groupBy("patient_id", "episode")
            .agg(F.min("event_day").alias("episode_start"), F.max("event_day").alias("episode_end"), F.sum("events").alias("event_count"),
                 F.sum("admissions").alias("admissions"), F.sum("claims").alias("claim_count"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("claim_total"))
            .drop("episode"))


def lab_values(events: DataFrame) -> DataFrame:
    """``event_id, patient_id, event_date, test, value``: each test whose first value with a unit a result text gives."""
    found = F.array(*(F.struct(F.lit(test).alias("test"), F.expr(
        f"try_cast(regexp_extract(clinical_results, r'(?i){test}[^0-9,;]*([0-9]+(?:\\.[0-9]+)?) *{unit}', 1) AS double)").alias("value"))
        for test, unit in LAB_TESTS.items()))
    results = events.filter((F.col("event_type") == "lab_result") & F.col("clinical_results").isNotNull())
    return results.select("event_id", "patient_id", "event_date", F.explode(found).alias("r")).select("event_id", "patient_id", "event_date", "r.*").filter("value IS NOT NULL")


def lab_trends(events: DataFrame) -> DataFrame:
    """Lab values with the patient's previous value of the same test, by date and then event id; undated ones come last."""
    series = lab_values(events).withColumns({"series": F.struct("patient_id", "test"), "place": F.coalesce("event_date", F.lit(_UNDATED))})
    return with_neighbours(series, "series", "place", "event_id", ["value"], lags=1).select(
        "event_id", "patient_id", "event_date", "test", "value", F.col("value_lag1").alias("previous_value"), (F.col("value") - F.col("value_lag1")).alias("value_change"))


def readmissions(stay_rows: DataFrame, days: int = 30) -> DataFrame:
    """Per month of discharge, the closed stays and how many had the patient's next admission within ``days`` days."""
    following = with_neighbours(stay_rows, "patient_id", "admission_date", "admission_event_id", ["admission_date"], leads=1)
    closed = following.filter(F.col("discharge_date").isNotNull())
    months = closed.groupBy(F.date_format("discharge_date", "yyyy-MM").alias("discharge_month")).agg(
        F.count(F.lit(1)).alias("discharges"), F.count_if(F.datediff("admission_date_lead1", "discharge_date") <= days).alias("readmissions"))
    return months.withColumn("readmission_rate", F.lit(100.0) * F.col("readmissions") / F.col("discharges"))


def inpatient_census(stay_rows: DataFrame, last_day: dt.date) -> DataFrame:
    """Admissions, discharges, patients in hospital and stays without a known end, for each day up to ``last_day``.

    Each stay changes the numbers on its first and last day only. So stays are summed up by day, and the one
    running total goes over a row a day.
    """
    is_open = F.col("discharge_date").isNull()
    start = F.struct(F.col("admission_date").alias("day"), F.lit(1).alias("admitted"), F.lit(0).alias("discharged"),
                     (~is_open).cast("int").alias("inpatients"), is_open.cast("int").alias("unclosed"))
    end = F.struct(F.col("discharge_date").alias("day"), F.lit(0).alias("admitted"), F.lit(1).alias("discharged"),
                   F.lit(-1).alias("inpatients"), F.lit(0).alias("unclosed"))
    names = ["admitted", "discharged", "inpatients", "unclosed"]
    changes = stay_rows.select(F.inline(F.array(start, end))).filter("day IS NOT NULL").groupBy("day").agg(*(F.sum(c).alias(c) for c in names))
    calendar = changes.agg(F.min("day").alias("first")).filter(F.col("first") <= F.lit(last_day)).select(
        F.explode(F.sequence("first", F.lit(last_day))).alias("day"))
    so_far = Window.orderBy("day")
    told = calendar.join(changes, "day", "left").fillna(0, names)
    return told.select("day", "admitted", "discharged", *(F.sum(c).over(so_far).alias(c) for c in ("inpatients", "unclosed")))


def care_episodes(spark: SparkSession, data_dir: str, gap_days: int = 30, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Episodes of care of every patient, parted by more than ``gap_days`` without clinical events."""
    layers = Layers(spark, data_dir, RunConfig(as_of=as_of))
    return episodes(layers.events_fact, layers.claims_fact, gap_days)


def lab_value_trends(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Glucose, cholesterol and hemoglobin values in lab results, and their change from the previous one."""
    return lab_trends(Layers(spark, data_dir, RunConfig(as_of=as_of)).events_fact)


def readmission_rates(spark: SparkSession, data_dir: str, days: int = 30, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of hospital discharges that another admission of the patient followed within ``days`` days, by month."""
    return readmissions(stays(Layers(spark, data_dir, RunConfig(as_of=as_of)).events_fact), days)


def daily_inpatient_census(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Patients admitted, discharged and in hospital on each day since the first admission."""
    cfg = RunConfig(as_of=as_of)
    return inpatient_census(stays(Layers(spark, data_dir, cfg).events_fact), cfg.as_of_date)
