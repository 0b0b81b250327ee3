"""Identity resolution: bronze identity records, survivor selection, MRN canonicalisation, link
neighbourhoods, identity metrics and service-level checks, patient clustering and the link graph."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import DEFAULT_AS_OF, DEFAULT_SALT, RunConfig
from strata.functions.columns import code_list_array, non_empty, passes, strict_date
from strata.operators.dedup import latest_per_key
from strata.operators.graph import connected_components, reachable_within, with_component_size
from strata.operators.rules import DROP, FAIL, WARN, Rule, expect_or_drop, expect_or_fail, rule_report
from strata.operators.similarity import edit_distance_pairs
from strata.operators.timeline import best_in_force
from strata.sources.schemas import IDENTITY_PAYLOAD, IDENTITY_RECORD
from strata.session import work_dir
from strata.sources.tables import IDENTITY_LINKS, IDENTITY_RECORDS, PATIENT_FEED, read_table

# Trust in each source system; any other source (NULL included) gets DEFAULT_TRUST.
SOURCE_TRUST = {"EHR_SYSTEM": 0.9, "ADT_SYSTEM": 0.9, "LAB_SYSTEM": 0.7, "PHARMACY_SYSTEM": 0.7}
DEFAULT_TRUST = 0.5

# Confidence factor applied when an entity id is rewritten to its MRN form.
REWRITE_PENALTY = 0.8

PAYLOAD_FIELDS = [f.name for f in IDENTITY_PAYLOAD.fields]
DATA_COLUMNS = [f"data_{f}" for f in PAYLOAD_FIELDS]
RECORD_COLUMNS = [f.name for f in IDENTITY_RECORD.fields]

BRONZE_COLUMNS = ["identity_resolution_id", "entity_id", "entity_type", "identity_resolution_type", *DATA_COLUMNS,
                  "confidence_score", "effective_from", "effective_to", "source_system", "ingested_at", "version",
                  "identity_resolution_hash", "_pipeline_env"]

RESOLVED_COLUMNS = ["identity_resolution_id", "entity_id", "entity_type", "identity_resolution_type", *DATA_COLUMNS,
                    "confidence_score", "effective_from", "effective_to", "source_system", "resolved_at"]

ENRICHED_COLUMNS = ["identity_resolution_id", "entity_id", "entity_type", "identity_resolution_type", *DATA_COLUMNS,
                    "confidence_score", "effective_from", "effective_to", "related_identity_resolutions",
                    "relationship_count", "avg_related_confidence", "related_types", "centrality_score", "age_hours",
                    "enriched_attributes", "enrichment_timestamp"]

# Payload fields that tell clinical facts about a patient.
CLINICAL_ATTRIBUTES = ["diagnosis_code", "care_provider", "readmission_risk", "care_gap_days", "medication_adherence"]

# Service-level thresholds of resolved identities.
MIN_CONFIDENCE = 0.85
MAX_AGE_HOURS = 4
MAX_CARE_GAP_DAYS = 30
MIN_MEDICATION_ADHERENCE = 0.8


def _ts(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp")


def flatten_payload(df: DataFrame, payload: str = "identity_resolution_data") -> DataFrame:
    """Payload struct as ``data_<field>`` string columns (NULL where the payload or field is NULL)."""
    return df.withColumns({f"data_{f}": F.col(f"{payload}.{f}") for f in PAYLOAD_FIELDS}).drop(payload)


# ---------------------------------------------------------------------------------------------
# Bronze
# ---------------------------------------------------------------------------------------------

def bronze_rules(cfg: RunConfig) -> list[Rule]:
    return [
        Rule("valid_identity_resolution_id", non_empty("identity_resolution_id"), DROP),
        Rule("valid_entity", F.col("entity_id").isNotNull() & F.col("entity_type").isNotNull(), DROP),
        Rule("valid_effective_from", F.col("effective_from") <= _ts(cfg.as_of), DROP),
        Rule("payload_present", F.col("identity_resolution_data").isNotNull(), WARN),
        Rule("valid_confidence", F.col("confidence_score").isNull() | F.col("confidence_score").between(0, 1), WARN),
    ]


def payload_hash(payload: Column) -> Column:
    """Hex SHA-256 of the payload as compact JSON (declared field order, NULL fields omitted)."""
    return F.when(payload.isNotNull(), F.sha2(F.to_json(payload), 256))


def bronze_identity(raw: DataFrame, cfg: RunConfig) -> DataFrame:
    """Validated identity records, exact repeats kept once, stamped and hashed, payload flattened."""
    kept = expect_or_drop(raw.select(*RECORD_COLUMNS), bronze_rules(cfg)).dropDuplicates(RECORD_COLUMNS)
    stamped = kept.withColumns({
        "ingested_at": _ts(cfg.as_of),
        "version": F.col("effective_from"),
        "_pipeline_env": F.lit(cfg.env),
        "identity_resolution_hash": payload_hash(F.col("identity_resolution_data")),
    })
    return flatten_payload(stamped).select(*BRONZE_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Resolution
# ---------------------------------------------------------------------------------------------

def calculated_confidence() -> Column:
    """0.6 x source trust + 0.4 x payload completeness, in exact hundredths."""
    trust_tenths = F.coalesce(
        F.try_element_at(F.create_map(*[x for s, t in SOURCE_TRUST.items() for x in (F.lit(s), F.lit(round(t * 10)))]),
                         F.col("source_system")),
        F.lit(round(DEFAULT_TRUST * 10)))
    present = F.lit(0)
    for f in ("data_patient_id", "data_medical_record_number", "data_diagnosis_code", "data_care_provider"):
        present = present + F.when(F.col(f).isNotNull(), 1).otherwise(0)
    # 0.6 * t/10 + 0.4 * p/4 = (6 t + 10 p) / 100
    return (F.lit(6) * trust_tenths + F.lit(10) * present) / F.lit(100.0)


def resolve_conflicts(df: DataFrame, strategy: str = "recency") -> DataFrame:
    """One survivor per (entity_id, identity_resolution_type); NULL keys group together.

    ``recency``: latest ``effective_from``, then highest ``calc``; ``confidence``: highest ``calc``,
    then latest ``effective_from``. The smallest record id breaks remaining ties.
    """
    recency = [F.col("effective_from").desc_nulls_last(), F.col("calc").desc_nulls_last()]
    order = recency if strategy == "recency" else list(reversed(recency))
    return latest_per_key(df, ["entity_id", "identity_resolution_type"],
                          [*order, F.col("identity_resolution_id").asc_nulls_last()])


def canonical_entity(df: DataFrame) -> DataFrame:
    """Entity id becomes ``MRN_`` + payload MRN when there is one; confidence x 0.8 when that changes it."""
    mrn_id = F.concat(F.lit("MRN_"), F.col("data_medical_record_number"))
    new_id = F.coalesce(mrn_id, F.col("entity_id"))
    changed = passes(new_id != F.col("entity_id"))
    return df.withColumns({
        "confidence_score": F.when(changed, F.col("calc") * F.lit(REWRITE_PENALTY)).otherwise(F.col("calc")),
        "entity_id": new_id,
    })


def resolved_identity(bronze: DataFrame, cfg: RunConfig) -> DataFrame:
    scored = bronze.withColumn("calc", calculated_confidence())
    survivors = canonical_entity(resolve_conflicts(scored, "recency"))
    return survivors.withColumn("resolved_at", _ts(cfg.as_of)).select(*RESOLVED_COLUMNS)


def resolved_rules() -> list[Rule]:
    return [
        Rule("entity_id_present", F.col("entity_id").isNotNull(), FAIL),
        Rule("valid_interval", F.col("effective_to").isNull() | (F.col("effective_from") <= F.col("effective_to")), WARN),
        Rule("high_confidence", F.col("confidence_score") >= MIN_CONFIDENCE, WARN),
    ]


def check_resolved(resolved: DataFrame) -> DataFrame:
    """Fail the run unless record ids are unique and entity ids present; returns the input."""
    dup = resolved.agg((F.count(F.lit(1)) - F.countDistinct("identity_resolution_id")).alias("d")).first()["d"]
    if dup:
        from strata.operators.rules import RuleViolation

        raise RuleViolation(f"resolved identities: {dup} repeated identity_resolution_id values")
    return expect_or_fail(resolved, resolved_rules())


# ---------------------------------------------------------------------------------------------
# Enrichment, metrics and service levels
# ---------------------------------------------------------------------------------------------

def enrich_relationships(records: DataFrame, links: DataFrame, cfg: RunConfig) -> DataFrame:
    """First-degree link neighbourhood of every record (isolated records kept, dangling links ignored)."""
    # Two survivors may share an id; a link leads to the more confident one.
    targets = (records.groupBy(F.col("identity_resolution_id").alias("target_identity_resolution_id"))
               .agg(F.max(F.struct("confidence_score", "identity_resolution_type")).alias("__t"))
               .select("target_identity_resolution_id", F.col("__t.confidence_score").alias("__tconf"),
                       F.col("__t.identity_resolution_type").alias("__ttype")))
    neighbours = (links.select("source_identity_resolution_id", "target_identity_resolution_id")
                  .join(targets, "target_identity_resolution_id")
                  .groupBy(F.col("source_identity_resolution_id").alias("identity_resolution_id"))
                  .agg(F.sort_array(F.collect_list("target_identity_resolution_id")).alias("related_identity_resolutions"),
                       F.count(F.lit(1)).alias("relationship_count"),
                       F.avg("__tconf").alias("avg_related_confidence"),
                       F.sort_array(F.collect_set("__ttype")).alias("related_types")))
    as_of = _ts(cfg.as_of)
    out = records.join(neighbours, "identity_resolution_id", "left").withColumns({
        "related_identity_resolutions": F.coalesce("related_identity_resolutions", F.array().cast("array<string>")),
        "relationship_count": F.coalesce("relationship_count", F.lit(0)).cast("bigint"),
        "related_types": F.coalesce("related_types", F.array().cast("array<string>")),
        "age_hours": (F.unix_micros(as_of) - F.unix_micros(F.col("effective_from"))) / F.lit(3_600_000_000.0),
    })
    out = out.withColumn("centrality_score", F.coalesce(F.col("relationship_count") * F.col("avg_related_confidence"),
                                                        F.lit(0.0)))
    return out.withColumns({
        "enriched_attributes": F.create_map(
            F.lit("relationship_count"), F.col("relationship_count").cast("string"),
            F.lit("centrality_score"), F.col("centrality_score").cast("string"),
            F.lit("age_hours"), F.col("age_hours").cast("string")),
        "enrichment_timestamp": as_of,
    }).select(*ENRICHED_COLUMNS)


def identity_metric_rows(enriched: DataFrame) -> DataFrame:
    """Hourly quality and clinical metrics by entity type and record type."""
    conf = F.col("confidence_score")
    outcome = F.when(F.col("data_clinical_outcome_score").isNull(), F.lit(0.0)) \
        .otherwise(F.col("data_clinical_outcome_score").try_cast("double"))
    # Hours since the epoch are the same in every session time zone.
    hours = F.floor(F.unix_micros("effective_from") / F.lit(3_600_000_000))
    g = enriched.groupBy("entity_type", "identity_resolution_type",
                         F.date_from_unix_date(F.floor(hours / 24).cast("int")).alias("date_partition"),
                         F.pmod(hours, F.lit(24)).cast("int").alias("hour_partition")).agg(
        F.count(F.lit(1)).alias("total_identity_resolutions"),
        F.countDistinct("entity_id").alias("unique_entities"),
        F.avg(conf).alias("avg_confidence"), F.max(conf).alias("max_confidence"), F.min(conf).alias("min_confidence"),
        F.count_if(conf >= 0.90).alias("high_quality_identity_resolutions"),
        F.count_if(F.col("relationship_count") >= 2).alias("connected_identity_resolutions"),
        F.count_if(F.col("age_hours") <= MAX_AGE_HOURS).alias("fresh_identity_resolutions"),
        F.avg("relationship_count").alias("avg_relationships"),
        F.avg(outcome).alias("avg_clinical_outcomes"),
        F.count_if(F.col("data_emergency_visit") == "true").alias("emergency_identity_resolutions"),
        F.countDistinct("data_care_provider").alias("unique_providers"),
        F.count_if(F.col("data_readmission_risk").try_cast("double") > 0.5).alias("high_risk_patients"),
    )
    n = F.col("total_identity_resolutions")
    counts = ["total_identity_resolutions", "unique_entities", "high_quality_identity_resolutions",
              "connected_identity_resolutions", "fresh_identity_resolutions", "emergency_identity_resolutions",
              "unique_providers", "high_risk_patients"]
    return g.select(
        "entity_type", "identity_resolution_type", "date_partition", "hour_partition",
        *[F.col(c).cast("bigint").alias(c) for c in counts[:2]],
        "avg_confidence", "max_confidence", "min_confidence",
        *[F.col(c).cast("bigint").alias(c) for c in counts[2:5]],
        "avg_relationships", "avg_clinical_outcomes",
        *[F.col(c).cast("bigint").alias(c) for c in counts[5:]],
        (F.lit(100.0) * F.col("high_quality_identity_resolutions") / n).alias("quality_score"),
        (F.lit(100.0) * F.col("connected_identity_resolutions") / n).alias("connectivity_score"),
        (F.lit(100.0) * F.col("fresh_identity_resolutions") / n).alias("freshness_score"),
    )


def sla_violation_rows(enriched: DataFrame, cfg: RunConfig) -> DataFrame:
    violations = code_list_array([
        ("low_confidence", F.col("confidence_score") < MIN_CONFIDENCE),
        ("stale_identity_resolution", F.col("age_hours") > MAX_AGE_HOURS),
        ("care_gap_violation", F.col("data_care_gap_days").try_cast("int") > MAX_CARE_GAP_DAYS),
        ("medication_adherence_violation",
         F.col("data_medication_adherence").try_cast("double") < MIN_MEDICATION_ADHERENCE),
        ("isolated_patient", (F.col("relationship_count") == 0)
         & (F.col("identity_resolution_type") == "care_coordination")),
    ])
    return (enriched.withColumn("sla_violations", violations).filter(F.size("sla_violations") > 0)
            .select("identity_resolution_id", "entity_id", "identity_resolution_type", "confidence_score",
                    "sla_violations", _ts(cfg.as_of).alias("quality_check_timestamp")))


def confidence_bucket(score: Column) -> Column:
    """'null', 'invalid' outside 0..1, else the decile floor with one decimal (1.0 joins 0.9)."""
    decile = F.least(F.floor(score * 10), F.lit(9))
    return (F.when(score.isNull(), "null").when((score < 0) | (score > 1), "invalid")
            .otherwise(F.format_string("%.1f", decile / F.lit(10.0))))


# ---------------------------------------------------------------------------------------------
# Patient clustering
# ---------------------------------------------------------------------------------------------

def patient_match_keys(feed: DataFrame) -> DataFrame:
    """``(patient_id, kind, key)`` for every identifying value a patient row carries."""
    rows = feed.filter(F.col("patient_id").isNotNull())
    ssn = F.trim(F.regexp_replace("ssn", "-", ""))
    first, last = F.lower(F.trim("first_name")), F.lower(F.trim("last_name"))
    keys = F.array(
        F.when(passes(non_empty("mrn") & F.col("source_system").isNotNull()),
               F.struct(F.lit("mrn").alias("kind"), F.to_json(F.array("mrn", "source_system")).alias("key"))),
        F.when(passes(F.length(ssn) > 0), F.struct(F.lit("ssn").alias("kind"), ssn.alias("key"))),
        F.when(passes((F.length(first) > 0) & (F.length(last) > 0) & (F.length("date_of_birth") > 0)),
               F.struct(F.lit("name_dob").alias("kind"),
                        F.to_json(F.array(first, last, F.col("date_of_birth"))).alias("key"))),
    )
    return (rows.select("patient_id", F.explode(F.array_compact(keys)).alias("k"))
            .select("patient_id", "k.kind", "k.key").distinct())


def patient_clusters(feed: DataFrame) -> DataFrame:
    """Cluster patient ids linked transitively by shared MRN (per source), SSN, or name and birth date.

    Each shared key links its ids to the key's smallest id (a star per key, never all pairs); the
    clusters are the connected components of those links.
    """
    keys = patient_match_keys(feed)
    per_key = keys.groupBy("kind", "key").agg(F.min("patient_id").alias("__root"),
                                               F.countDistinct("patient_id").alias("__ids"))
    shared = keys.join(per_key.filter(F.col("__ids") > 1), ["kind", "key"])
    edges = shared.select(F.col("patient_id").alias("src"), F.col("__root").alias("dst"))
    nodes = feed.filter(F.col("patient_id").isNotNull()).select(F.col("patient_id").alias("id")).distinct()
    labels = with_component_size(connected_components(edges, nodes), "cluster_size")
    matched = shared.groupBy("patient_id").agg(F.sort_array(F.collect_set("kind")).alias("matched_on"))
    return (labels.select(F.col("id").alias("patient_id"), F.col("component").alias("cluster_id"), "cluster_size")
            .join(matched, "patient_id", "left")
            .select("patient_id", "cluster_id", "cluster_size",
                    F.coalesce("matched_on", F.array().cast("array<string>")).alias("matched_on")))


# ---------------------------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------------------------

def _cfg(as_of, env="dev") -> RunConfig:
    return RunConfig(as_of=as_of, env=env)


def _layers(spark: SparkSession, data_dir: str, cfg: RunConfig):
    from strata.plans.layers import Layers
    return Layers(spark, data_dir, cfg)


def load_bronze_identity(spark: SparkSession, data_dir: str, cfg: RunConfig) -> DataFrame:
    return _layers(spark, data_dir, cfg).bronze_identity


def load_resolved(spark: SparkSession, data_dir: str, cfg: RunConfig) -> DataFrame:
    return _layers(spark, data_dir, cfg).resolved_identity


def load_enriched(spark: SparkSession, data_dir: str, cfg: RunConfig) -> DataFrame:
    return _layers(spark, data_dir, cfg).enriched_identity


def bronze_identity_ingest(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, env: str = "dev") -> DataFrame:
    return load_bronze_identity(spark, data_dir, _cfg(as_of, env))


def identity_rule_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Pass/fail counts of the bronze identity rules over the identity records."""
    return rule_report(read_table(spark, data_dir, IDENTITY_RECORDS), bronze_rules(_cfg(as_of)))


def resolved_identity_build(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, env: str = "dev") -> DataFrame:
    """Resolved identities: scored, one survivor per entity and record type, MRN-canonical ids."""
    return load_resolved(spark, data_dir, _cfg(as_of, env))


def identity_survivors_by_confidence(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    scored = load_bronze_identity(spark, data_dir, _cfg(as_of)).withColumn("calc", calculated_confidence())
    return resolve_conflicts(scored, "confidence").select("entity_id", "identity_resolution_type",
                                                          "identity_resolution_id", "calc", "effective_from")


def identity_record_timeline(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Which identity record is in force for each entity and record type, and when, without overlaps.

    At each instant it is the valid record of highest confidence, then the latest one, then the smallest id.
    """
    scored = load_bronze_identity(spark, data_dir, _cfg(as_of)).withColumn("calc", calculated_confidence())
    return best_in_force(scored, ["entity_id", "identity_resolution_type"], "effective_from", "effective_to", "identity_resolution_id", "calc")


def enriched_identity_build(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return load_enriched(spark, data_dir, _cfg(as_of))


def identity_metrics_build(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return identity_metric_rows(load_enriched(spark, data_dir, _cfg(as_of)))


def identity_sla_violations(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    cfg = _cfg(as_of)
    return sla_violation_rows(load_enriched(spark, data_dir, cfg), cfg)


def identity_coverage(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, env: str = "dev",
                      salt: str = DEFAULT_SALT, target: float = 98.0) -> DataFrame:
    """Share of distinct silver patients with a resolved identity (matched on payload patient id)."""
    layers = _layers(spark, data_dir, RunConfig(as_of=as_of, env=env, salt=salt))
    ids = layers.silver_patients.select("patient_id").distinct()
    resolved = layers.resolved_identity.select(F.col("data_patient_id").alias("patient_id"))
    covered = ids.join(resolved, "patient_id", "left_semi").withColumn("__covered", F.lit(1))
    flagged = ids.join(covered, "patient_id", "left")
    row = flagged.agg(F.count(F.lit(1)).cast("bigint").alias("patients"),
                      F.count("__covered").cast("bigint").alias("covered"))
    rate = F.when(F.col("patients") > 0, F.lit(100.0) * F.col("covered") / F.col("patients"))
    return row.select("patients", "covered", rate.alias("coverage_rate"), F.lit(float(target)).alias("target"),
                      (rate >= F.lit(float(target))).alias("meets_target"))


def identity_confidence_drift(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Confidence distribution of last week against the week before, per bucket and as TVD."""
    from strata.operators.distribution import window_drift

    as_of = RunConfig(as_of=as_of).as_of
    records = read_table(spark, data_dir, IDENTITY_RECORDS)
    return window_drift(records, F.col("effective_from"), confidence_bucket(F.col("confidence_score")),
                        old=(as_of - dt.timedelta(days=14), as_of - dt.timedelta(days=7)),
                        new=(as_of - dt.timedelta(days=7), as_of), label="bucket", as_timestamp=True)


def identity_reachability(spark: SparkSession, data_dir: str, max_hops: int = 3) -> DataFrame:
    links = read_table(spark, data_dir, IDENTITY_LINKS).select(
        F.col("source_identity_resolution_id").alias("src"), F.col("target_identity_resolution_id").alias("dst"))
    return reachable_within(links, max_hops)


def identity_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    links = read_table(spark, data_dir, IDENTITY_LINKS)
    edges = links.select(F.col("source_identity_resolution_id").alias("src"),
                         F.col("target_identity_resolution_id").alias("dst"))
    nodes = (links.select(F.col("source_identity_resolution_id").alias("id"))
             .unionByName(links.select(F.col("target_identity_resolution_id").alias("id"))))
    labels = with_component_size(connected_components(edges, nodes))
    return labels.select(F.col("id").alias("identity_resolution_id"), F.col("component").alias("component_id"),
                         "component_size")


def link_quality(links: DataFrame, records: DataFrame) -> DataFrame:
    """Per relationship type: links, and how many are self-links, have no target, point at no known
    record, or repeat an earlier (source, target) pair under another link id."""
    known = records.select(F.col("identity_resolution_id").alias("target_identity_resolution_id")).distinct() \
        .withColumn("__known", F.lit(True))
    pair_counts = (links.groupBy("source_identity_resolution_id", "target_identity_resolution_id")
                   .agg(F.min("link_id").alias("__first")))
    flagged = (links.join(known, "target_identity_resolution_id", "left")
               .join(pair_counts, ["source_identity_resolution_id", "target_identity_resolution_id"], "left"))
    target = F.col("target_identity_resolution_id")
    return flagged.groupBy("relationship_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("links"),
        F.count_if(target.isNull()).cast("bigint").alias("null_targets"),
        F.count_if(passes(target == F.col("source_identity_resolution_id"))).cast("bigint").alias("self_links"),
        F.count_if(target.isNotNull() & F.col("__known").isNull()).cast("bigint").alias("dangling_targets"),
        F.count_if(target.isNotNull() & (F.col("link_id") > F.col("__first"))).cast("bigint").alias("repeated_pair_links"),
        F.countDistinct("source_identity_resolution_id").cast("bigint").alias("sources"))


def identity_link_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the identity link feed by relationship type (targets checked against all records)."""
    return link_quality(read_table(spark, data_dir, IDENTITY_LINKS), read_table(spark, data_dir, IDENTITY_RECORDS))


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return patient_clusters(read_table(spark, data_dir, PATIENT_FEED))


def fuzzy_duplicate_patients(spark: SparkSession, data_dir: str, max_distance: int = 2) -> DataFrame:
    """Different patients with the same birth date whose full names are within two edits."""
    from strata.plans.reports import latest_patient_records

    latest = latest_patient_records(spark, data_dir)
    named = latest.select(
        "patient_id",
        strict_date("date_of_birth").alias("dob"),
        F.lower(F.trim(F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")))).alias("full_name"))
    pairs = edit_distance_pairs(named, "patient_id", "dob", "full_name", max_distance)
    return pairs.select(F.col("id_a").alias("patient_a"), F.col("id_b").alias("patient_b"),
                        F.col("block").alias("date_of_birth"), F.col("distance").alias("name_distance"))


def clinical_enrichment(current_patients: DataFrame, bronze: DataFrame, cfg: RunConfig) -> DataFrame:
    """Each patient with the most trusted value of every clinical attribute among their identity records in force.

    Attributes are chosen each by itself: the record with the highest calculated confidence that has a value, then the
    latest. All are minima of one aggregation, so a patient's records never meet in one place. Two different values
    of an attribute mean that its smallest and greatest differ.
    """
    in_force = bronze.filter(F.col("effective_to").isNull() | (F.col("effective_to") > _ts(cfg.as_of)))
    age = -F.unix_micros("effective_from")

    def usable(name: str) -> Column:
        return F.when(F.trim(f"data_{name}") != "", F.col(f"data_{name}"))

    best = [F.min(F.when(usable(c).isNotNull(), F.struct((-calculated_confidence()).alias("doubt"), age.alias("age"), "identity_resolution_id", usable(c).alias("value"))))["value"]
            .alias(c) for c in CLINICAL_ATTRIBUTES]
    differ = F.array_compact(F.array(*(F.when(F.min(usable(c)) != F.max(usable(c)), c) for c in sorted(CLINICAL_ATTRIBUTES))))
    told = in_force.filter(F.col("data_patient_id").isNotNull()).groupBy(F.col("data_patient_id").alias("patient_id")).agg(
        F.countDistinct("identity_resolution_id").alias("records"), *best, differ.alias("conflicting_attributes"))
    return current_patients.select("patient_id").join(told, "patient_id", "left").select(
        "patient_id", F.coalesce("records", F.lit(0)).alias("records"), *CLINICAL_ATTRIBUTES,
        F.coalesce("conflicting_attributes", F.array().cast("array<string>")).alias("conflicting_attributes"))


def patient_identity_enrichment(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, output_dir: str | None = None) -> DataFrame:
    """Writes the current patients with their clinical attributes to ``<output_dir>/enriched_patients`` and returns them."""
    from strata.plans.layers import Layers

    layers = Layers(spark, data_dir, RunConfig(as_of=as_of))
    enriched = clinical_enrichment(layers.dimension.filter("is_current"), layers.bronze_identity, layers.cfg)
    path = f"{output_dir or work_dir(spark, 'enriched-patients')}/enriched_patients"
    enriched.write.mode("overwrite").parquet(path)
    return spark.read.schema(enriched.schema).parquet(path)
