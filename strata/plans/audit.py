"""Whole-table checks and audits: data-set checks, go-live acceptance checks and the patient change feed."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import DEFAULT_AS_OF, DEFAULT_SALT, RunConfig
from strata.operators.change_feed import change_feed
from strata.operators.integrity import orphan_rows
from strata.operators.pii import scan_columns
from strata.plans.reports import PATIENT_FEED_COLUMNS, snapshot_at
from strata.sources.tables import PATIENT_FEED, read_table

# Go-live thresholds.
MIN_PATIENTS = 1000
MAX_REPORTED_AGE = 90
MIN_MEAN_QUALITY = 0.95
CONFIDENT_FROM = 0.85
MIN_MEAN_CONFIDENCE = 0.90
MAX_IDENTITY_AGE = dt.timedelta(hours=4)


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _check(df: DataFrame, name: str, observed: Column, passed, *keys: tuple[str, str]) -> DataFrame:
    """One check row from a one-row aggregate: ``observed`` and ``passed`` as functions of it."""
    row = df.agg(observed.alias("observed"))
    return row.select(*[F.lit(v).alias(k) for k, v in keys], F.lit(name).alias("check"), "observed",
                      passed(F.col("observed")).alias("passed"))


def dataset_check_rows(dimension: DataFrame, resolved: DataFrame) -> DataFrame:
    current = dimension.filter(F.col("is_current"))
    parts = [
        _check(current, "unique_current_key", F.count(F.lit(1)) - F.countDistinct("patient_id"),
               lambda o: o == 0, ("dataset", "gold_patients")),
        _check(dimension, "not_empty", F.count(F.lit(1)), lambda o: o > 0, ("dataset", "gold_patients")),
        _check(resolved, "unique_key", F.count(F.lit(1)) - F.countDistinct("identity_resolution_id"),
               lambda o: o == 0, ("dataset", "resolved_identity")),
        _check(resolved, "min_rows", F.count(F.lit(1)), lambda o: o >= 100, ("dataset", "resolved_identity")),
    ]
    return _stack(parts).select("dataset", "check", F.col("observed").cast("bigint"), "passed")


def acceptance_rows(bronze_patients: DataFrame, silver_patients: DataFrame, silver_claims: DataFrame,
                    silver_events: DataFrame, resolved: DataFrame, as_of: dt.datetime) -> DataFrame:
    stale_before = F.lit(as_of - MAX_IDENTITY_AGE).cast("timestamp")
    no_ssn_column = "ssn" not in bronze_patients.columns
    confident = resolved.filter(F.col("confidence_score") >= CONFIDENT_FROM)
    parts = [
        _check(silver_patients, "patient_volume", F.countDistinct("patient_id"), lambda o: o > MIN_PATIENTS),
        _check(bronze_patients, "ssn_hashed", F.count_if(F.col("ssn_hash").isNull()),
               lambda o: (o == 0) & F.lit(no_ssn_column)),
        _check(silver_patients, "age_capped", F.max("age_years"),
               lambda o: F.coalesce(o <= MAX_REPORTED_AGE, F.lit(True))),
        _check(orphan_rows(silver_claims, silver_patients, "patient_id"), "no_orphan_claims", F.count(F.lit(1)),
               lambda o: o == 0),
        _check(orphan_rows(silver_events, silver_patients, "patient_id"), "no_orphan_events", F.count(F.lit(1)),
               lambda o: o == 0),
        _check(silver_patients, "mean_quality", F.avg("data_quality_score"),
               lambda o: F.coalesce(o >= MIN_MEAN_QUALITY, F.lit(False))),
        _check(confident, "identity_confidence", F.avg("confidence_score"),
               lambda o: F.coalesce(o >= MIN_MEAN_CONFIDENCE, F.lit(False))),
        _check(resolved, "identity_fresh", F.count_if(F.col("effective_from") < stale_before), lambda o: o == 0),
    ]
    return _stack(parts).select("check", F.col("observed").cast("double"), "passed")


# ---------------------------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------------------------

def dataset_checks(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, env: str = "dev",
                   salt: str = DEFAULT_SALT) -> DataFrame:
    """Unique keys, non-empty and minimum-size checks of the patient dimension and resolved identities."""
    from strata.plans.layers import Layers

    layers = Layers(spark, data_dir, RunConfig(as_of=as_of, env=env, salt=salt))
    return dataset_check_rows(layers.dimension, layers.resolved_identity)


def acceptance_audit(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, env: str = "dev",
                     salt: str = DEFAULT_SALT) -> DataFrame:
    """Go-live acceptance checks over bronze, silver and resolved identity tables."""
    from strata.plans.layers import Layers

    cfg = RunConfig(as_of=as_of, env=env, salt=salt)
    layers = Layers(spark, data_dir, cfg)
    return acceptance_rows(layers.bronze_patients, layers.silver_patients, layers.silver_claims,
                           layers.silver_events, layers.resolved_identity, cfg.as_of)


def patient_change_feed(spark: SparkSession, data_dir: str, t1=dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc),
                        t2=DEFAULT_AS_OF) -> DataFrame:
    """Patients inserted, updated or deleted between the feed snapshots at ``t1`` and ``t2``."""
    feed = read_table(spark, data_dir, PATIENT_FEED)
    old, new = snapshot_at(feed, RunConfig(as_of=t1).as_of), snapshot_at(feed, RunConfig(as_of=t2).as_of)
    compare = [c for c in [*PATIENT_FEED_COLUMNS, "versions"] if c not in ("patient_id", "_ingested_at", "_file_name")]
    return change_feed(old, new, ["patient_id"], compare)


def pii_column_scan(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Identifiers left in every text column of the bronze, silver and gold tables, clean columns included."""
    from strata.plans.layers import Layers

    layers = Layers(spark, data_dir, RunConfig(as_of=as_of))
    tables = {
        "bronze_patients_ingest": layers.bronze_patients, "bronze_claims_ingest": layers.bronze_claims, "bronze_medical_events_ingest": layers.bronze_events,
        "silver_patients_build": layers.silver_patients, "silver_claims_build": layers.silver_claims, "silver_medical_events_build": layers.silver_events,
        "gold_patient_history": layers.dimension, "gold_claims_fact": layers.claims_fact, "gold_medical_events_fact": layers.events_fact,
    }
    return reduce(DataFrame.union, [scan_columns(df).select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()])
