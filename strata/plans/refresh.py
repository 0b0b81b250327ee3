"""The scheduled medallion refresh: landing -> bronze (+ quarantine) -> silver -> gold, identity and
metric tables, gated by the fail rules.

* **Bronze** is incremental: one triggered stream per landing feed takes every unseen input file and
  stops; its checkpoint makes a restart resume without repeating or losing rows, and a run with no new
  landing data adds nothing. The streams append; their output is the bronze table, and is not copied.
* **Silver, gold, identity and metrics** are rebuilt in batch from the bronze tables each run, so a
  rerun over unchanged bronze reproduces the same tables.
* **Gates**: gold and resolved identities are written once, to a new version folder. The fail rules
  check what was written, and only then do the published names move to it. A failure raises
  :class:`~strata.operators.rules.RuleViolation` and leaves every published gold and identity table as it was.
* **Rule counts** of every layer, warn rules included, are published as ``rule_counts``.

Silver and metric tables are Parquet tables under ``<root>/tables/<name>``; the others are views over the
files described above. All are registered in the session catalog with a comment and layer properties.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import DEFAULT_AS_OF, DEFAULT_SALT, RunConfig
from strata.operators.change_feed import change_feed
from strata.operators.rules import rule_report
from strata.plans import claims, events, gold, identity, patients
from strata.session import work_dir
from strata.sources.tables import (
    CLAIM_FEED,
    IDENTITY_LINKS,
    IDENTITY_RECORDS,
    MEDICAL_EVENT_FEED,
    PATIENT_FEED,
    path_exists,
    read_table,
    stream_table,
)
from strata.streaming.ingest import (
    BATCH_ID,
    account_files,
    drain,
    entity_outputs,
    ingest_landing,
    read_output,
    route_stream,
)

# Landing entity -> the table that holds its rows when they don't come as files.
FEEDS = {"patients": PATIENT_FEED, "claims": CLAIM_FEED, "medical_events": MEDICAL_EVENT_FEED}

# Published table -> (layer, comment).
TABLES = {
    "bronze_patients": ("bronze", "Validated landing patients; SSN hashed, gaps flagged"),
    "bronze_patients_quarantine": ("bronze", "Rejected landing patients with ordered reasons"),
    "bronze_claims": ("bronze", "Validated landing claims with parsed amounts and code checks"),
    "bronze_claims_quarantine": ("bronze", "Rejected landing claims with ordered reasons"),
    "bronze_medical_events": ("bronze", "Validated clinical events with measurements and safety flags"),
    "bronze_medical_events_quarantine": ("bronze", "Rejected clinical events held for clinical review"),
    "silver_patients": ("silver", "De-identified patients with placeholder profile, plan, risk and quality"),
    "silver_claims": ("silver", "Latest valid delivery per claim for known patients"),
    "silver_medical_events": ("silver", "Latest delivery per clinical event for known patients"),
    "gold_patients": ("gold", "Type-2 patient dimension"),
    "gold_claims": ("gold", "Claim fact by year and month"),
    "gold_medical_events": ("gold", "Clinical event fact by year and month"),
    "bronze_identity": ("bronze", "Validated identity-resolution records"),
    "resolved_identity": ("silver", "One surviving identity per entity and record type"),
    "enriched_identity": ("silver", "Resolved identities with their link neighbourhood"),
    "gold_identity_metrics": ("gold", "Hourly identity-resolution metrics"),
    "bronze_patients_quality_metrics": ("bronze", "Bronze patient ingestion quality by file"),
    "bronze_claims_quality_metrics": ("bronze", "Bronze claim ingestion quality by file"),
    "bronze_medical_events_quality_metrics": ("bronze", "Bronze clinical event quality by file and source"),
    "silver_patients_quality_metrics": ("silver", "Silver patient quality and risk by region and plan"),
    "rule_counts": ("silver", "Rows that passed and failed each data-quality rule, by table"),
}

# Report name of each published table (the job that defines its rows).
REPORT_NAMES = {
    "bronze_patients": "bronze_patients_ingest", "bronze_patients_quarantine": "patient_quarantine",
    "bronze_claims": "bronze_claims_ingest", "bronze_claims_quarantine": "claim_quarantine",
    "bronze_medical_events": "bronze_medical_events_ingest",
    "bronze_medical_events_quarantine": "medical_event_quarantine",
    "silver_patients": "silver_patients_build", "silver_claims": "silver_claims_build",
    "silver_medical_events": "silver_medical_events_build", "gold_patients": "gold_patient_history",
    "gold_claims": "gold_claims_fact", "gold_medical_events": "gold_medical_events_fact",
    "bronze_identity": "bronze_identity_ingest", "resolved_identity": "resolved_identity_build",
    "enriched_identity": "enriched_identity_build", "gold_identity_metrics": "identity_metrics_build",
    "bronze_patients_quality_metrics": "bronze_patients_quality_metrics",
    "bronze_claims_quality_metrics": "bronze_claims_quality_metrics",
    "bronze_medical_events_quality_metrics": "bronze_medical_events_quality_metrics",
    "silver_patients_quality_metrics": "silver_patients_quality_metrics",
}


class Publisher:
    """Writes tables under a root folder and registers them with comment and layer properties."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark, self.root, self.database = spark, root, database
        location = os.path.join(root, "catalog", f"{database}.db")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")

    def path(self, name: str) -> str:
        return os.path.join(self.root, "tables", name)

    def publish(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        layer, comment = TABLES[name]
        writer = df.write.mode("overwrite").format("parquet").option("path", self.path(name))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        table = f"{self.database}.{name}"
        writer.saveAsTable(table)
        props = f"'layer' = '{layer}', 'comment' = '{comment}'"
        self.spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({props})")
        return self.spark.table(table)

    def register(self, name: str, path: str, columns: list[str]) -> DataFrame:
        """Point a published name at files that are already written."""
        layer, comment = TABLES[name]
        chosen = ", ".join(f"`{c}`" for c in columns)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.database}.{name} COMMENT '{comment}' "
                       f"TBLPROPERTIES ('layer' = '{layer}') AS SELECT {chosen} FROM parquet.`{path}`")
        return self.spark.table(f"{self.database}.{name}")


class Staged:
    """Tables of one run, written to a version folder of their own and not yet published."""

    def __init__(self, publisher: Publisher):
        self.publisher, self.version, self.columns = publisher, uuid.uuid4().hex[:12], {}

    def path(self, name: str) -> str:
        return os.path.join(self.publisher.root, "versions", self.version, name)

    def write(self, name: str, df: DataFrame, month_of: str | None = None) -> DataFrame:
        if month_of:
            gold.write_fact(df, self.path(name), f"{month_of}_year", f"{month_of}_month")
        else:
            df.write.parquet(self.path(name))
        self.columns[name] = df.columns
        written = self.publisher.spark.read.schema(df.schema).parquet(self.path(name)).select(*df.columns)
        if month_of and written.isEmpty():  # no months, no files, and so no columns to read
            df.limit(0).write.mode("overwrite").parquet(self.path(name))
        return written

    def publish(self) -> dict[str, DataFrame]:
        return {name: self.publisher.register(name, self.path(name), cols) for name, cols in self.columns.items()}


def ingest_bronze(spark: SparkSession, data_dir: str, root: str, cfg: RunConfig, landing_root: str | None = None) -> None:
    """Triggered incremental ingest of the landing feeds and the identity records.

    The feeds are CSV files under ``<landing_root>/<entity>`` or, without it, the tables of ``data_dir``.
    """
    bronze_root, ckpt = os.path.join(root, "bronze"), os.path.join(root, "_checkpoints")
    sources = {IDENTITY_RECORDS: {"identity_landing": lambda b: b}}
    queries = {}
    if landing_root:
        queries = ingest_landing(spark, landing_root, bronze_root, ckpt, cfg)
    else:
        sources |= {feed: entity_outputs(entity, cfg, lineage=[]) for entity, feed in FEEDS.items()}
    for table, outputs in sources.items():
        queries[table] = route_stream(stream_table(spark, data_dir, table, cfg.max_files_per_trigger), outputs, bronze_root,
                                      os.path.join(ckpt, table))
    drain(queries)


def judged_batches(spark: SparkSession, root: str) -> dict[str, int]:
    """For each entity the last micro-batch whose misfit lines the publish gate has seen; -1 before the first.

    A run that stops before its gate leaves this as it was, so that the next one still counts its misfits.
    """
    path, seen = os.path.join(root, "gate_runs"), dict.fromkeys(FEEDS, -1)
    if path_exists(spark, path):
        seen |= {r["entity"]: r["batch"] for r in spark.read.parquet(path).groupBy("entity").agg(F.max("batch").alias("batch")).collect()}
    return seen


def rescued_since(spark: SparkSession, bronze_root: str, judged: dict[str, int]) -> DataFrame:
    """``entity, batch, line`` of misfit landing lines in later micro-batches than those in ``judged``."""
    return reduce(DataFrame.union, [
        spark.read.parquet(os.path.join(bronze_root, f"{entity}_rescued")).filter(F.col(BATCH_ID) > judged[entity])
        .select(F.lit(entity).alias("entity"), F.col(BATCH_ID).alias("batch"), "line") for entity in FEEDS])


def rule_counts(spark: SparkSession, bronze_root: str, built: dict[str, DataFrame], cfg: RunConfig) -> DataFrame:
    """``table_name, rule, action, passed, failed`` of the rules of every layer, over all rows so far."""
    reports = {f"bronze_{entity}": read_output(spark, bronze_root, f"bronze_{entity}_rule_counts") for entity in FEEDS} | {
        "silver_patients": rule_report(patients.silver_candidates(built["bronze_patients"], cfg), patients.silver_rules()),
        "silver_claims": claims.silver_rule_counts(built["bronze_claims"], built["silver_patients"], cfg),
        "silver_medical_events": rule_report(built["silver_medical_events"], events.silver_rules(cfg)),
    }
    if "resolved_identity" in built:
        reports["bronze_identity"] = rule_report(read_output(spark, bronze_root, "identity_landing"), identity.bronze_rules(cfg))
        reports["resolved_identity"] = rule_report(built["resolved_identity"], identity.resolved_rules())
    rows = reduce(DataFrame.unionByName, [report.withColumn("table_name", F.lit(name)) for name, report in reports.items()])
    return rows.groupBy("table_name", "rule", "action").agg(F.sum("passed").alias("passed"), F.sum("failed").alias("failed"))


def build_silver(pub: Publisher, bronze_root: str, cfg: RunConfig) -> dict[str, DataFrame]:
    """Registers the bronze tables and rebuilds silver from them."""
    built: dict[str, DataFrame] = {}
    for entity in FEEDS:
        for name in (f"bronze_{entity}", f"bronze_{entity}_quarantine"):
            built[name] = pub.register(name, os.path.join(bronze_root, name), read_output(pub.spark, bronze_root, name).columns)
    built["silver_patients"] = pub.publish("silver_patients", patients.silver_patients(built["bronze_patients"], cfg))
    built["silver_claims"] = pub.publish("silver_claims",
                                         claims.silver_claims(built["bronze_claims"], built["silver_patients"], cfg))
    built["silver_medical_events"] = pub.publish(
        "silver_medical_events", events.silver_events(built["bronze_medical_events"], built["silver_patients"], cfg))
    return built


def stage_gold(staged: Staged, built: dict[str, DataFrame], rescued: DataFrame) -> None:
    """Writes the gold tables and checks them; ``rescued`` are misfit rows that may not be published."""
    dimension = staged.write("gold_patients", gold.patient_dimension(built["silver_patients"]))
    claims_fact = staged.write("gold_claims", gold.claims_fact(built["silver_claims"], dimension), "claim")
    events_fact = staged.write("gold_medical_events", gold.events_fact(built["silver_medical_events"], dimension), "event")
    gold.enforce_publish_checks(gold.publish_checks(dimension, claims_fact, events_fact, rescued))


def refresh_from_files(spark: SparkSession, landing_root: str, cfg: RunConfig, root: str, database: str = "strata") -> DataFrame:
    """One scheduled run from landing files to gold; returns an account of every file ever ingested.

    Takes the unseen CSV and JSON files of ``landing_root``, sets misfit lines aside as raw text, and rebuilds
    silver and gold from bronze. Misfit lines never enter bronze, so they don't keep gold from being
    published; a broken rule of a gold table does. The account has one row per file and is described at
    :func:`~strata.streaming.ingest.account_files`. A restart takes up where the last run stopped.
    """
    bronze_root = os.path.join(root, "bronze")
    drain(ingest_landing(spark, landing_root, bronze_root, os.path.join(root, "_checkpoints"), cfg))
    pub = Publisher(spark, root, database)
    built = build_silver(pub, bronze_root, cfg)
    staged = Staged(pub)
    stage_gold(staged, built, spark.createDataFrame([], "line string"))
    built |= staged.publish()
    pub.publish("rule_counts", rule_counts(spark, bronze_root, built, cfg))
    return account_files(spark, bronze_root)


def run_refresh(spark: SparkSession, data_dir: str, cfg: RunConfig, root: str, database: str = "strata",
                landing_root: str | None = None) -> DataFrame:
    """One scheduled run; returns ``table_name, rows`` for every table it published."""
    bronze_root = os.path.join(root, "bronze")
    ingest_bronze(spark, data_dir, root, cfg, landing_root)
    pub = Publisher(spark, root, database)
    built = build_silver(pub, bronze_root, cfg)

    # Gold and identity: write once, check what was written, then publish all of it.
    staged = Staged(pub)
    bronze_identity = staged.write("bronze_identity",
                                   identity.bronze_identity(read_output(spark, bronze_root, "identity_landing"), cfg))
    resolved = staged.write("resolved_identity", identity.resolved_identity(bronze_identity, cfg))
    identity.check_resolved(resolved)
    if landing_root:
        rescued = rescued_since(spark, bronze_root, judged_batches(spark, root))
        try:
            stage_gold(staged, built, rescued)
        finally:
            rescued.groupBy("entity").agg(F.max("batch").alias("batch")).write.mode("append").parquet(os.path.join(root, "gate_runs"))
    else:
        stage_gold(staged, built, spark.createDataFrame([], "line string"))  # typed tables have no misfit lines
    enriched = staged.write("enriched_identity", identity.enrich_relationships(
        resolved, read_table(spark, data_dir, IDENTITY_LINKS), cfg))
    staged.write("gold_identity_metrics", identity.identity_metric_rows(enriched))
    built |= staged.publish()
    pub.publish("rule_counts", rule_counts(spark, bronze_root, built, cfg))

    built["bronze_patients_quality_metrics"] = pub.publish(
        "bronze_patients_quality_metrics", patients.bronze_quality_metrics(built["bronze_patients"]))
    built["bronze_claims_quality_metrics"] = pub.publish(
        "bronze_claims_quality_metrics", claims.bronze_quality_metrics(built["bronze_claims"]))
    built["bronze_medical_events_quality_metrics"] = pub.publish(
        "bronze_medical_events_quality_metrics", events.bronze_quality_metrics(built["bronze_medical_events"]))
    built["silver_patients_quality_metrics"] = pub.publish(
        "silver_patients_quality_metrics", patients.silver_quality_metrics(built["silver_patients"]))
    # Also published as a named view over the silver table.
    built["silver_patients_quality_metrics"].createOrReplaceTempView("silver_patients_quality_metrics")

    counts = None
    for name, df in built.items():
        c = df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(REPORT_NAMES[name]).alias("table_name"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def medallion_refresh_run(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, env: str = "dev",
                          salt: str = DEFAULT_SALT, output_dir: str | None = None,
                          landing_root: str | None = None) -> DataFrame:
    """Run the whole scheduled job over the landing tables of ``data_dir``, or the CSV files of ``landing_root``."""
    cfg = RunConfig.for_env(env, as_of=as_of, salt=salt)
    root = output_dir or work_dir(spark, "medallion")
    return run_refresh(spark, data_dir, cfg, root, landing_root=landing_root)



def gold_patient_history_merge(spark: SparkSession, data_dir: str, t1="2024-01-01T00:00:00Z", as_of=DEFAULT_AS_OF,
                               output_dir: str | None = None, database: str = "strata_merge") -> DataFrame:
    """Merges the patient rows delivered from ``t1`` on into the dimension of those before, and publishes it.

    Returns one row per version that this changed: ``patient_id, effective_from, _change_type,
    changed_columns, effective_to, is_current``. The merged table equals one built from all rows. A
    broken fail rule raises :class:`~strata.operators.rules.RuleViolation` and publishes nothing.
    """
    cfg, start = RunConfig(as_of=as_of), F.lit(RunConfig(as_of=t1).as_of)
    feed = read_table(spark, data_dir, PATIENT_FEED)
    pub = Publisher(spark, output_dir or work_dir(spark, "history"), database)

    def silver(rows: DataFrame) -> DataFrame:
        return patients.silver_patients(patients.bronze_patients(rows, cfg), cfg)

    stored = Staged(pub).write("gold_patients", gold.patient_dimension(silver(feed.filter(F.col("_ingested_at") < start))))
    delivered = silver(feed.filter(F.col("_ingested_at") >= start))
    staged = Staged(pub)
    merged = staged.write("gold_patients", gold.merge_patient_history(stored, silver(feed), delivered))
    gold.enforce_dimension(merged)
    staged.publish()
    key = ["patient_id", "effective_from"]
    return change_feed(stored, merged, key, [c for c in gold.DIMENSION_COLUMNS if c not in key], values=["effective_to", "is_current"])
