"""Keep resolved identities fresh as identity records arrive.

Survivor selection is "best record per (entity_id, record type)" under a total order (latest
``effective_from``, then highest calculated confidence, then smallest record id). That choice is
associative, so the survivor of all records equals the best of the stored survivor and the new
records of the key: each micro-batch only re-resolves the keys it touches.

The maintained state is a Parquet table of the survivors of each micro-batch (original entity id and
calculated confidence kept). A batch writes only its own folder, in proportion to the entities that it
touches, and never changes what an earlier one wrote: a crash loses nothing, and a replay replaces just
the folder of its batch. Every ``MERGE_EVERY``-th batch also takes up the survivors before it, so that reading
the table picks among those of the last few folders only, however long the stream has run. It then applies the
MRN canonicalisation. As no two queries write to one folder, each group of source systems can have its
own query and pace.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.config import DEFAULT_AS_OF, RunConfig
from strata.plans.identity import (
    BRONZE_COLUMNS,
    RESOLVED_COLUMNS,
    bronze_identity,
    calculated_confidence,
    canonical_entity,
    resolve_conflicts,
)
from strata.session import work_dir
from strata.sources.tables import IDENTITY_RECORDS, folder_names, path_exists, stream_table
from strata.streaming.ingest import BATCH_ID, drain, write_batch

STATE_COLUMNS = [c for c in BRONZE_COLUMNS if c not in ("ingested_at", "version", "identity_resolution_hash",
                                                         "_pipeline_env")] + ["calc"]

# Pace of each feed: admissions and health records as they come, laboratory records and others every hour.
FEED_PACE = {"EHR_SYSTEM": "0 seconds", "ADT_SYSTEM": "0 seconds", "other": "1 hour"}

# A batch whose number is one less than a multiple of this holds the survivors of all batches so far.
MERGE_EVERY = 16


def live_folders(spark: SparkSession, feed_path: str, before: int | None = None) -> list[str]:
    """The folders that together hold all survivors of a feed, of batches with numbers under ``before`` if given.

    They are the last finished one that took up all before it, and those after it.
    """
    names = [name for name in folder_names(spark, feed_path) if name.startswith(f"{BATCH_ID}=")]
    batches = sorted(b for b in (int(name.partition("=")[2]) for name in names) if before is None or b < before)
    paths = {b: os.path.join(feed_path, f"{BATCH_ID}={b}") for b in batches}
    merged = next((b for b in reversed(batches) if (b + 1) % MERGE_EVERY == 0 and path_exists(spark, f"{paths[b]}/_SUCCESS")), -1)
    return [paths[b] for b in batches if b >= merged]


def start_identity_refresh(records: DataFrame, state_path: str, checkpoint: str, cfg: RunConfig, *,
                           feed: str = "all", processing_time: str | None = None) -> StreamingQuery:
    """Start the refresh of one feed; ``processing_time`` (e.g. '1 hour') or a triggered run."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        scored = bronze_identity(batch, cfg).withColumn("calc", calculated_confidence()).select(*STATE_COLUMNS)
        feed_path = os.path.join(state_path, f"_feed={feed}")
        if (batch_id + 1) % MERGE_EVERY == 0:
            earlier = live_folders(batch.sparkSession, feed_path, before=batch_id)
            if earlier:
                scored = scored.union(batch.sparkSession.read.parquet(*earlier).select(*STATE_COLUMNS))
        write_batch(resolve_conflicts(scored, "recency"), feed_path, batch_id)

    writer = records.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def start_feeds(records: DataFrame, state_path: str, checkpoint: str, cfg: RunConfig, *,
                continuous: bool = True) -> dict[str, StreamingQuery]:
    """Start one query for each feed of ``FEED_PACE``, or take what is there and stop."""
    source = F.coalesce("source_system", F.lit("other"))
    feed = F.when(source.isin(list(FEED_PACE)), source).otherwise("other")
    return {name: start_identity_refresh(records.filter(feed == name), state_path, os.path.join(checkpoint, name), cfg,
                                         feed=name, processing_time=pace if continuous else None)
            for name, pace in FEED_PACE.items()}


def resolved_view(spark: SparkSession, state_path: str, cfg: RunConfig) -> DataFrame:
    """The published resolved identities: the best survivor among those of all micro-batches."""
    feeds = [os.path.join(state_path, name) for name in folder_names(spark, state_path) if name.startswith("_feed=")]
    folders = [folder for feed in feeds for folder in live_folders(spark, feed)]
    survivors = resolve_conflicts(spark.read.parquet(*folders).select(*STATE_COLUMNS), "recency")
    return canonical_entity(survivors).withColumn("resolved_at", F.lit(cfg.as_of).cast("timestamp")).select(*RESOLVED_COLUMNS)


def identity_refresh_stream(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, output_dir: str | None = None) -> DataFrame:
    """Stream the identity records through the incremental refresh and return the maintained table."""
    cfg = RunConfig(as_of=as_of)
    root = output_dir or work_dir(spark, "identity-refresh")
    state_path = os.path.join(root, "survivors")
    drain(start_feeds(stream_table(spark, data_dir, IDENTITY_RECORDS), state_path, os.path.join(root, "_checkpoint"), cfg,
                      continuous=False))
    return resolved_view(spark, state_path, cfg)
