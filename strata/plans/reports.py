"""Operational reports over the landing feeds: quarantine summaries, referential integrity, data-set
size, source staleness, export validation, run-log lookups and patient deduplication."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import DEFAULT_AS_OF, DEFAULT_SALT, RunConfig
from strata.functions.columns import passes
from strata.operators.dedup import asc_nulls_last, latest_per_key, with_key_counts
from strata.operators.integrity import orphan_keys, orphan_rows
from strata.sources.schemas import PATIENT_RAW
from strata.sources.tables import CLAIM_FEED, JOB_RUNS, MEDICAL_EVENT_FEED, PATIENT_FEED, read_table

# Freshness target of each source system, in seconds.
SOURCE_FRESHNESS_SECONDS = {"EHR_SYSTEM": 30, "ADT_SYSTEM": 15, "LAB_SYSTEM": 3600}

# Entity name -> landing table.
ENTITY_FEEDS = {"patients": PATIENT_FEED, "claims": CLAIM_FEED, "medical_events": MEDICAL_EVENT_FEED}

# Export checks per entity: (own id column, [(field, required prefix)], [required fields]).
EXPORT_CHECKS = {
    "patients": ("patient_id", [("patient_id", "PAT_")],
                 ["patient_id", "first_name", "last_name", "date_of_birth"]),
    "claims": ("claim_id", [("claim_id", "CLM_"), ("patient_id", "PAT_")],
               ["claim_id", "patient_id", "claim_amount"]),
    "medical_events": ("event_id", [("event_id", "EVT_"), ("patient_id", "PAT_")],
                       ["event_id", "patient_id", "event_date"]),
}

PATIENT_FEED_COLUMNS = [f.name for f in PATIENT_RAW.fields] + ["_file_name"]


def _one_row(counts: dict[str, DataFrame]) -> DataFrame:
    """Combine several one-row, one-column aggregates into a single row without a cartesian join."""
    parts = [df.select(F.lit(name).alias("__name"), F.col(name).cast("bigint").alias("__value"))
             for name, df in counts.items()]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.agg(*[F.max(F.when(F.col("__name") == name, F.col("__value"))).alias(name) for name in counts])


# ---------------------------------------------------------------------------------------------

def quarantine_reason_counts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, env: str = "dev",
                             salt: str = DEFAULT_SALT) -> DataFrame:
    """Rows rejected per reason code and entity, and their share of the entity's landing rows."""
    from strata.plans import claims, events, patients

    cfg = RunConfig(as_of=as_of, env=env, salt=salt)
    feeds = {e: read_table(spark, data_dir, t) for e, t in ENTITY_FEEDS.items()}
    quarantined = {
        "patients": patients.patient_quarantine_rows(feeds["patients"], cfg),
        "claims": claims.claim_quarantine_rows(feeds["claims"], cfg),
        "medical_events": events.event_quarantine_rows(feeds["medical_events"], cfg),
    }
    reasons = None
    totals = None
    for entity, q in quarantined.items():
        r = q.select(F.lit(entity).alias("entity"),
                     F.explode(F.split(F.col("_quarantine_reason"), ";")).alias("reason"))
        t = feeds[entity].agg(F.count(F.lit(1)).alias("landing_rows")).select(F.lit(entity).alias("entity"),
                                                                                "landing_rows")
        reasons = r if reasons is None else reasons.unionByName(r)
        totals = t if totals is None else totals.unionByName(t)
    counts = (reasons.filter(F.col("reason") != "").groupBy("entity", "reason")
              .agg(F.count(F.lit(1)).cast("bigint").alias("rows")))
    return (counts.join(totals, "entity")
            .select("entity", "reason", "rows", (F.lit(100.0) * F.col("rows") / F.col("landing_rows")).alias("share")))


def orphan_claims(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, env: str = "dev",
                  salt: str = DEFAULT_SALT) -> DataFrame:
    """Bronze claims whose patient is unknown to bronze patients."""
    from strata.plans.layers import Layers

    layers = Layers(spark, data_dir, RunConfig(as_of=as_of, env=env, salt=salt))
    return (orphan_rows(layers.bronze_claims, layers.bronze_patients, "patient_id")
            .select("claim_id", "patient_id", "claim_date", "_file_name"))


def orphan_medical_events(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, env: str = "dev",
                          salt: str = DEFAULT_SALT) -> DataFrame:
    """Bronze clinical events whose patient is unknown to bronze patients."""
    from strata.plans.layers import Layers

    layers = Layers(spark, data_dir, RunConfig(as_of=as_of, env=env, salt=salt))
    return (orphan_rows(layers.bronze_events, layers.bronze_patients, "patient_id")
            .select("event_id", "patient_id", "event_date", "_file_name"))


def orphan_patient_key_rows(patients: DataFrame, claims: DataFrame, events: DataFrame) -> DataFrame:
    parent = patients.select("patient_id")
    parts = []
    for source, child in (("claims", claims), ("medical_events", events)):
        parts.append(orphan_keys(child.select("patient_id"), parent, "patient_id")
                     .select("patient_id", F.lit(source).alias("source"), "references"))
    return parts[0].unionByName(parts[1])


def orphan_patient_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient ids referenced by landing claims or events but never delivered as patients."""
    return orphan_patient_key_rows(read_table(spark, data_dir, PATIENT_FEED), read_table(spark, data_dir, CLAIM_FEED),
                                   read_table(spark, data_dir, MEDICAL_EVENT_FEED))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: distinct patients, rows per entity, claims and events per patient."""
    p = read_table(spark, data_dir, PATIENT_FEED)
    row = _one_row({
        "patients": p.agg(F.countDistinct("patient_id").alias("patients")),
        "patient_rows": p.agg(F.count(F.lit(1)).alias("patient_rows")),
        "claim_rows": read_table(spark, data_dir, CLAIM_FEED).agg(F.count(F.lit(1)).alias("claim_rows")),
        "event_rows": read_table(spark, data_dir, MEDICAL_EVENT_FEED).agg(F.count(F.lit(1)).alias("event_rows")),
    })
    patients = F.when(F.col("patients") > 0, F.col("patients"))
    return row.select("patients", "patient_rows", "claim_rows", "event_rows",
                      (F.col("claim_rows") / patients).alias("claims_per_patient"),
                      (F.col("event_rows") / patients).alias("events_per_patient"))


def source_staleness_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Time since the last delivery of each source system, against its freshness target."""
    as_of = RunConfig(as_of=as_of).as_of
    deliveries = None
    for feed, table in ENTITY_FEEDS.items():
        d = read_table(spark, data_dir, table).select(F.lit(feed).alias("feed"), "source_system", "_ingested_at")
        deliveries = d if deliveries is None else deliveries.unionByName(d)
    g = (deliveries.filter(F.col("source_system").isNotNull()).groupBy("feed", "source_system")
         .agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.max("_ingested_at").alias("last_ingested_at")))
    pairs = []
    for system, seconds in SOURCE_FRESHNESS_SECONDS.items():
        pairs += [F.lit(system), F.lit(seconds).cast("bigint")]
    target = F.try_element_at(F.create_map(*pairs), F.col("source_system"))
    micros = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(F.col("last_ingested_at"))
    staleness = F.floor(micros / F.lit(1_000_000.0)).cast("bigint")
    return g.select("feed", "source_system", "rows", "last_ingested_at", staleness.alias("staleness_seconds"),
                    target.alias("target_seconds"),
                    (staleness > target).alias("stale"))


def latest_job_runs(spark: SparkSession, data_dir: str, pattern: str = "%healthcare_medallion%", k: int = 10) -> DataFrame:
    """The ``k`` most recent runs whose pipeline name matches a case-sensitive LIKE pattern."""
    runs = read_table(spark, data_dir, JOB_RUNS)
    return (runs.filter(F.col("pipeline_name").like(pattern))
            .orderBy(F.col("timestamp").desc(), F.col("update_id").desc())
            .limit(k)
            .select("pipeline_id", "update_id", "pipeline_name", "execution_time_ms", "timestamp"))


# ---------------------------------------------------------------------------------------------
# Export validation
# ---------------------------------------------------------------------------------------------

def export_errors(entity: str, df: DataFrame) -> DataFrame:
    """One row per (row, failed check) of an entity, plus ``empty_input`` when it has no rows."""
    id_col, prefixes, required = EXPORT_CHECKS[entity]
    checks: list[Column] = []
    for field, prefix in prefixes:
        checks.append(F.when(~passes(F.col(field).startswith(prefix)),
                             F.struct(F.lit(field).alias("field"), F.lit("invalid_prefix").alias("error"))))
    for field in required:
        checks.append(F.when(~passes(F.length(F.col(field)) > 0),
                             F.struct(F.lit(field).alias("field"), F.lit("missing").alias("error"))))
    errors = (df.select(F.col(id_col).alias("record_id"), F.explode(F.array_compact(F.array(*checks))).alias("e"))
              .select(F.lit(entity).alias("entity"), "record_id", "e.field", "e.error"))
    empty = (df.agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") == 0)
             .select(F.lit(entity).alias("entity"), F.lit(None).cast("string").alias("record_id"),
                     F.lit(None).cast("string").alias("field"), F.lit("empty_input").alias("error")))
    return errors.unionByName(empty)


def export_validation_error_rows(feeds: dict[str, DataFrame]) -> DataFrame:
    out = None
    for entity, df in feeds.items():
        e = export_errors(entity, df)
        out = e if out is None else out.unionByName(e)
    return out


def export_validation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrong id prefixes and missing required fields of every landing row, one error per problem."""
    return export_validation_error_rows({e: read_table(spark, data_dir, t) for e, t in ENTITY_FEEDS.items()})


def first_errors(errors: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` errors in a fixed order and how many more remain.

    The top rows (a per-partition top-k merged once) and a one-row total are stacked, and the total is
    spread over the at most ``k + 1`` stacked rows with a window.
    """
    from pyspark.sql import Window

    order = [F.col("entity").asc(), F.col("record_id").asc_nulls_first(), F.col("field").asc(), F.col("error").asc()]
    top = errors.orderBy(*order).limit(k).withColumn("__total", F.lit(None).cast("bigint"))
    total = errors.agg(F.count(F.lit(1)).alias("__total")).select(
        *[F.lit(None).cast("string").alias(c) for c in ("entity", "record_id", "field", "error")], "__total")
    stacked = top.unionByName(total)
    everything = Window.partitionBy()
    n_total = F.max("__total").over(everything)
    returned = F.count("entity").over(everything)
    return (stacked.select("entity", "record_id", "field", "error", "__total",
                           (n_total - returned).cast("bigint").alias("remaining"))
            .filter(F.col("__total").isNull()).drop("__total"))


def first_export_errors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return first_errors(export_validation_errors(spark, data_dir), k)


# ---------------------------------------------------------------------------------------------
# Patient deduplication
# ---------------------------------------------------------------------------------------------

def latest_patient_rows(feed: DataFrame) -> DataFrame:
    """The latest delivered record of each patient id, with the number of deliveries."""
    keyed = feed.filter(F.col("patient_id").isNotNull())
    latest = latest_per_key(keyed, ["patient_id"], [
        F.col("_ingested_at").desc_nulls_last(), F.col("effective_date").desc_nulls_last(),
        F.col("_file_name").desc_nulls_last(), *asc_nulls_last(PATIENT_FEED_COLUMNS)])
    return with_key_counts(latest, keyed, ["patient_id"], "versions").select(*PATIENT_FEED_COLUMNS, "versions")


def latest_patient_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_patient_rows(read_table(spark, data_dir, PATIENT_FEED))


def snapshot_at(feed: DataFrame, t: dt.datetime) -> DataFrame:
    """The latest record of each patient among deliveries made before ``t``."""
    return latest_patient_rows(feed.filter(F.col("_ingested_at") < F.lit(t).cast("timestamp")))
