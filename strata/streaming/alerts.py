"""Real-time clinical alerts: incoming events whose blood pressure signals a crisis or an emergency.

The query is stateless (bronze rules, measurements and a filter per row), so the result does not
depend on batch boundaries or arrival order. Alerts are appended to a Parquet table through Spark's
file sink, whose commit log makes the output exactly-once across restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.config import DEFAULT_AS_OF, RunConfig
from strata.plans.events import bronze_events
from strata.session import work_dir
from strata.sources.tables import MEDICAL_EVENT_FEED, stream_table

ALERT_COLUMNS = ["event_id", "patient_id", "event_date", "medical_provider", "blood_pressure_systolic",
                 "blood_pressure_diastolic", "clinical_safety_flags", "_ingested_at"]

ALERT_FLAGS = ["HYPERTENSIVE_CRISIS", "HYPOTENSIVE_EMERGENCY"]


def safety_alerts(events: DataFrame, cfg: RunConfig) -> DataFrame:
    """Bronze-valid events carrying a blood pressure crisis or emergency flag (batch or stream)."""
    kept = bronze_events(events, cfg)
    alarm = F.lit(False)
    for flag in ALERT_FLAGS:
        alarm = alarm | F.col("clinical_safety_flags").contains(flag)
    return kept.filter(alarm).select(*ALERT_COLUMNS)


def start_alert_stream(events: DataFrame, cfg: RunConfig, alert_path: str, checkpoint: str, *,
                       available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    writer = (safety_alerts(events, cfg).writeStream.format("parquet").outputMode("append")
              .option("path", alert_path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=available_now)
    return writer.start()


def clinical_safety_alert_stream(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                                 output_dir: str | None = None) -> DataFrame:
    """Stream the clinical event feed through the alert query and return the alert table."""
    root = output_dir or work_dir(spark, "clinical-alerts")
    alert_path, checkpoint = os.path.join(root, "alerts"), os.path.join(root, "_checkpoint")
    q = start_alert_stream(stream_table(spark, data_dir, MEDICAL_EVENT_FEED), RunConfig(as_of=as_of), alert_path,
                           checkpoint)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return spark.read.parquet(alert_path).select(*ALERT_COLUMNS)
