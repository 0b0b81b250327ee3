"""Master patient records: the ids that belong to one person as one record, with their claims and events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import DEFAULT_AS_OF, RunConfig
from strata.plans.gold import write_fact
from strata.plans.identity import patient_clusters
from strata.plans.layers import Layers
from strata.session import work_dir
from strata.sources.tables import PATIENT_FEED

# Attributes that survive each by itself, whichever row or id they come from.
ATTRIBUTES = ["first_name", "last_name", "date_of_birth", "gender", "mrn", "insurance_id", "primary_care_provider"]


def _latest_filled(column: str, as_of: Column) -> Column:
    """The latest delivery with a value: effective date (at most ``as_of``), delivery time, then the greatest text."""
    rank = F.struct(F.when(F.col("effective_date").isNotNull(), F.least("effective_date", as_of)).alias("effective"), F.col("_ingested_at").alias("ingested"), F.col(column).alias("value"))
    return F.max(F.when(F.trim(column) != "", rank)).alias(column)


def master_records(feed: DataFrame, master_map: DataFrame, claims: DataFrame, events: DataFrame, as_of: Column) -> DataFrame:
    """One row per master id of ``master_map`` (``patient_id, master_patient_id``).

    All tables are first reduced to a row per patient id, so that a patient with many events meets the
    others as one row.
    """
    known = feed.filter(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(*(_latest_filled(c, as_of) for c in ATTRIBUTES))
    billed = claims.groupBy("patient_id").agg(F.count("*").alias("claim_count"), F.sum("claim_amount").alias("claim_total"))
    seen = events.groupBy("patient_id").agg(F.count("*").alias("event_count"))
    ids = master_map.join(known, "patient_id", "left").join(billed, "patient_id", "left").join(seen, "patient_id", "left")
    return (ids.groupBy("master_patient_id")
            .agg(F.sort_array(F.collect_list("patient_id")).alias("patient_ids"), *(F.max(c)["value"].alias(c) for c in ATTRIBUTES),
                 F.coalesce(F.sum("claim_count"), F.lit(0)).alias("claim_count"), F.coalesce(F.sum("claim_total"), F.lit(0.0)).alias("claim_total"),
                 F.coalesce(F.sum("event_count"), F.lit(0)).alias("event_count")))


def master_patient_records(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, output_dir: str | None = None) -> DataFrame:
    """Merges the patient ids of each person and brings their claims and clinical events under the master id.

    Under ``output_dir`` it stores ``patient_master_map``, the master id of every patient id, and the gold
    facts ``claims`` and ``medical_events`` with their master id.
    """
    cfg = RunConfig(as_of=as_of)
    layers, root = Layers(spark, data_dir, cfg), output_dir or work_dir(spark, "master")
    feed = layers.table(PATIENT_FEED)
    patient_clusters(feed).select("patient_id", F.col("cluster_id").alias("master_patient_id")).write.mode("overwrite").parquet(f"{root}/patient_master_map")
    master_map = spark.read.parquet(f"{root}/patient_master_map")
    facts = {}
    for name, fact, prefix in (("claims", layers.claims_fact, "claim"), ("medical_events", layers.events_fact, "event")):
        owned = fact.join(master_map, "patient_id")
        write_fact(owned, f"{root}/{name}", f"{prefix}_year", f"{prefix}_month")
        facts[name] = spark.read.schema(owned.schema).parquet(f"{root}/{name}")
    return master_records(feed, master_map, facts["claims"], facts["medical_events"], F.lit(cfg.as_of))
