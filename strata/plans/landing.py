"""Landing-layer jobs: rescue of misfit CSV rows, EHR JSON export ingest, and validated CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import DEFAULT_AS_OF, DEFAULT_SALT, RunConfig
from strata.operators.rules import RuleViolation
from strata.plans.patients import ssn_hash
from strata.plans.reports import ENTITY_FEEDS, export_errors
from strata.session import work_dir
from strata.sources.export import write_entity_csv
from strata.sources.landing import RESCUE, landing_rescue, parse_json_lines
from strata.sources.schemas import LANDING_SCHEMAS
from strata.sources.tables import LANDING_LINES, read_table

JSON_COLUMNS = ["file_name", "line_no", "patient_id", "mrn", "first_name", "last_name", "date_of_birth", "gender",
                "state", "ssn_hash", "source_system", "effective_date", RESCUE]


def rescued_landing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty CSV data line of the landing files, with its raw text when it does not fit."""
    return landing_rescue(read_table(spark, data_dir, LANDING_LINES))


def json_patients(lines: DataFrame, salt: str) -> DataFrame:
    """EHR JSON export lines as patient rows with the SSN hashed (works on batch or stream input)."""
    parsed = parse_json_lines(lines)
    return parsed.withColumn("ssn_hash", ssn_hash(F.col("ssn"), salt)).drop("ssn").select(*JSON_COLUMNS)


def patient_json_ingest(spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """EHR JSON patient exports read with the fixed patient schema; malformed lines rescued."""
    return json_patients(read_table(spark, data_dir, LANDING_LINES), RunConfig(salt=salt).salt)


def export_landing(feeds: dict[str, DataFrame], root: str, as_of, *, fail_on_reject: bool = True) -> list[dict]:
    """Validate each entity and write the clean ones as landing CSV under ``root``.

    Returns one status record per entity. An entity with any validation error is not written; with
    ``fail_on_reject`` the run then ends with :class:`RuleViolation` after writing the clean ones.
    """
    as_of = RunConfig(as_of=as_of).as_of
    report = []
    for entity, df in feeds.items():
        landing = df.select(*[f.name for f in LANDING_SCHEMAS[entity].fields])
        rows = landing.count()
        errors = export_errors(entity, df).count()
        status = "rejected"
        if errors == 0:
            write_entity_csv(landing, root, entity, as_of)
            status = "written"
        report.append({"entity": entity, "rows": rows, "errors": errors, "status": status})
    if fail_on_reject and any(r["status"] == "rejected" for r in report):
        bad = ", ".join(f"{r['entity']} ({r['errors']} errors)" for r in report if r["status"] == "rejected")
        raise RuleViolation(f"export rejected: {bad}")
    return report


def landing_csv_export(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, output_dir: str | None = None) -> DataFrame:
    """Export the landing feeds as CSV landing files; returns the per-entity status report.

    Rejected entities are reported rather than raised here so the report itself can be published;
    the scheduled job uses :func:`export_landing` with ``fail_on_reject``.
    """
    root = output_dir or work_dir(spark, "landing-export")
    feeds = {e: read_table(spark, data_dir, t) for e, t in ENTITY_FEEDS.items()}
    report = export_landing(feeds, root, as_of, fail_on_reject=False)
    return spark.createDataFrame(report, "entity string, rows bigint, errors bigint, status string")
