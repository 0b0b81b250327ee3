"""Landing files and streams: line rescue, JSON exports, CSV round trip, stream-equals-batch and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from strata.config import RunConfig
from strata.plans import events as E
from strata.plans import identity as I
from strata.plans.landing import json_patients
from strata.sources.export import WRITE_OPTIONS, read_entity_csv, write_entity_csv
from strata.streaming import identity_refresh
from strata.streaming.alerts import safety_alerts, start_alert_stream
from strata.streaming.identity_refresh import resolved_view, start_identity_refresh

AS_OF = dt.datetime(2024, 4, 15, tzinfo=dt.timezone.utc)
CFG = RunConfig(as_of=AS_OF)


def lines_frame(spark, files: dict[str, list[str]]):
    return spark.createDataFrame([(name, i + 1, line) for name, ls in files.items() for i, line in enumerate(ls)],
                                 "file_name string, line_no int, line string")
GOOD_CLAIM = 'CLM_0000000001,PAT_000000001,"1,234.50",2024-01-10,I10,99213,paid,PCP_0001,"Office, 2nd ""B""",CLAIMS_SYSTEM,2024-01-11T00:00:00'


def test_json_exports(spark):
    # Made-up patient export lines, one truncated on purpose.
    files = {"ehr_exports/p.json": [
        '{"patient_id": "PAT_000000001", "first_name": "Ada", "ssn": "123-45-6789", "allergies": ["latex"], '
        '"effective_date": "2022-07-18T10:03:00Z"}',
        '{"patient_id": "PAT_000000002", "sex": "F", "ssn": ""}',
        '{"patient_id": "PAT_000000003", "first_na',
        '{"patient_id": "PAT_000000004", "effective_date": "yesterday"}',
        '{"patient_id": "PAT_000000005", "zip_code": 12345}',
    ]}
    got = {r["line_no"]: r for r in json_patients(lines_frame(spark, files), CFG.salt).collect()}
    assert got[1]["first_name"] == "Ada" and got[1]["ssn_hash"] is not None and got[1]["_rescued_data"] is None
    assert got[1]["effective_date"] == dt.datetime(2022, 7, 18, 10, 3)
    assert got[2]["gender"] is None and got[2]["ssn_hash"] is None and got[2]["_rescued_data"] is None
    assert got[3]["patient_id"] is None and got[3]["_rescued_data"].startswith('{"patient_id": "PAT_000000003"')
    assert got[4]["patient_id"] is None and got[4]["_rescued_data"] is not None
    assert got[5]["patient_id"] is None and got[5]["_rescued_data"] is not None  # number for a text field


def test_csv_export_round_trip(spark, scratch):
    # Made-up values exercising quoting, padding, Unicode and null versus empty text.
    values = [None, "", "  leading", "trailing ", 'comma, and "quote"', "zoë 中文", '"', "multi\nline"]
    rows = [(f"CLM_{i:010d}", v, None if i % 2 else "x") for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "claim_id string, patient_id string, claim_amount string")
    path = write_entity_csv(df, scratch, "claims", AS_OF)
    assert path.endswith("claims/claims_240415_0000.csv")
    back = read_entity_csv(spark, path, df.schema)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def _write_landing(spark, frame, root, entity, name):
    """Write one landing CSV file (a folder with one part) under ``root/entity``."""
    path = os.path.join(root, entity, name)
    frame.coalesce(1).write.options(**WRITE_OPTIONS).csv(path)
    return path


def test_alert_stream_matches_batch(spark, sf001, scratch):
    events = spark.read.parquet(f"{sf001}/medical_event_feed.parquet")
    src = os.path.join(scratch, "events")
    for i, part in enumerate(events.randomSplit([0.3, 0.3, 0.4], seed=1)):
        part.write.parquet(os.path.join(src, f"batch={i}"))
    stream = spark.readStream.schema(events.schema).option("maxFilesPerTrigger", "1").parquet(src + "/*")
    alerts, ckpt = os.path.join(scratch, "alerts"), os.path.join(scratch, "ckpt")
    start_alert_stream(stream, CFG, alerts, ckpt).awaitTermination()
    start_alert_stream(stream, CFG, alerts, ckpt).awaitTermination()  # restart emits nothing twice
    got = spark.read.parquet(alerts)
    want = safety_alerts(events, CFG)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.filter(~F.col("clinical_safety_flags").rlike("HYPERTENSIVE_CRISIS|HYPOTENSIVE_EMERGENCY")).count() == 0


def test_identity_refresh_equals_batch_resolution(spark, sf001, scratch):
    records = spark.read.parquet(f"{sf001}/identity_records.parquet")
    src = os.path.join(scratch, "records")
    # Later records first, to check that arrival order does not matter.
    parts = records.randomSplit([0.25, 0.25, 0.5], seed=5)
    for i, part in enumerate(reversed(parts)):
        part.write.parquet(os.path.join(src, f"batch={i}"))
    stream = spark.readStream.schema(records.schema).option("maxFilesPerTrigger", "1").parquet(src + "/*")
    state, ckpt = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt")
    start_identity_refresh(stream, state, ckpt, CFG).awaitTermination()
    got = resolved_view(spark, state, CFG)
    want = I.resolved_identity(I.bronze_identity(records, CFG), CFG)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_identity_refresh_survives_a_crash_in_any_batch(spark, sf001, scratch, monkeypatch):
    records = spark.read.parquet(f"{sf001}/identity_records.parquet")
    src, state, ckpt = (os.path.join(scratch, name) for name in ("records", "state", "ckpt"))
    for i, part in enumerate(records.randomSplit([0.5, 0.5], seed=5)):
        part.coalesce(1).write.parquet(os.path.join(src, f"batch={i}"))
    stream = spark.readStream.schema(records.schema).option("maxFilesPerTrigger", "1").parquet(src + "/*")
    write = identity_refresh.write_batch

    def crash_after_clearing(df, path, batch_id):
        if batch_id == 1:
            write(df.limit(0), path, batch_id)  # the old rows of the folder are gone, the new ones not yet there
            raise OSError("stopped")
        write(df, path, batch_id)

    monkeypatch.setattr(identity_refresh, "write_batch", crash_after_clearing)
    with pytest.raises(StreamingQueryException):
        start_identity_refresh(stream, state, ckpt, CFG).awaitTermination()
    monkeypatch.setattr(identity_refresh, "write_batch", write)
    start_identity_refresh(stream, state, ckpt, CFG).awaitTermination()
    got, want = resolved_view(spark, state, CFG), I.resolved_identity(I.bronze_identity(records, CFG), CFG)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_events_quarantine_law_with_odd_rows(spark, odd):
    feed = spark.read.parquet(f"{odd}/medical_event_feed.parquet")
    assert E.bronze_events(feed, CFG).count() + E.event_quarantine_rows(feed, CFG).count() == feed.count()


def test_json_ingest_stream_equals_batch_and_restarts_cleanly(spark, sf001, scratch):
    from strata.plans.landing import patient_json_ingest
    from strata.sources.tables import stream_table

    out, ckpt = os.path.join(scratch, "json_out"), os.path.join(scratch, "json_ckpt")
    for _ in range(2):  # the second run finds nothing new
        stream = json_patients(stream_table(spark, sf001, "landing_lines"), CFG.salt)
        (stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt)
         .trigger(availableNow=True).start().awaitTermination())
    got = spark.read.parquet(out)
    want = patient_json_ingest(spark, sf001)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert "ssn" not in got.columns


def test_identity_state_is_merged_every_few_batches(spark, sf001, scratch, monkeypatch):
    monkeypatch.setattr(identity_refresh, "MERGE_EVERY", 3)
    records = spark.read.parquet(os.path.join(sf001, "identity_records.parquet"))
    landing, state, ckpt = (os.path.join(scratch, name) for name in ("landing", "state", "ckpt"))
    records.repartition(8).write.parquet(landing)
    stream = spark.readStream.schema(records.schema).option("maxFilesPerTrigger", 1).parquet(landing)
    start_identity_refresh(stream, state, ckpt, CFG).awaitTermination()
    feed = os.path.join(state, os.listdir(state)[0])
    folders = identity_refresh.live_folders(spark, feed)
    assert [f.rpartition("=")[2] for f in folders] == ["5", "6", "7"]
    # A merge that a crash left unfinished is not relied on.
    os.rename(os.path.join(feed, "_batch_id=5", "_SUCCESS"), os.path.join(feed, "_batch_id=5", "_unfinished"))
    assert len(identity_refresh.live_folders(spark, feed)) == 6
    got, want = resolved_view(spark, state, CFG), I.resolved_identity(I.bronze_identity(records, CFG), CFG)
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0 < got.count()
