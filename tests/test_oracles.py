"""Each job with reference SQL gives the same rows as that SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import importlib
import math
import os

import duckdb
import pandas as pd
import pytest

from strata.plans.oracles import ORACLE_SQL

MODULES = ["strata.plans.patients", "strata.plans.claims", "strata.plans.events", "strata.plans.reports",
           "strata.plans.gold", "strata.plans.identity", "strata.plans.analytics", "strata.plans.audit",
           "strata.plans.landing", "strata.plans.care", "strata.streaming.identity_refresh", "strata.streaming.alerts"]
TABLES = ["patient_feed", "claim_feed", "medical_event_feed", "identity_records", "identity_links", "job_runs",
          "landing_lines"]


def job(name):
    for m in MODULES:
        fn = getattr(importlib.import_module(m), name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


def normalise(value):
    """Comparable form of a cell: NULL-likes to None, instants to naive UTC, dates to midnight, floats to 9 digits."""
    if value is None or value is pd.NaT or (isinstance(value, float) and math.isnan(value)):
        return None
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return dt.datetime(value.year, value.month, value.day)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    return value


def rows_of(records, columns):
    return sorted((tuple(normalise(r[c]) for c in columns) for r in records), key=repr)


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    d = os.path.join(data_root, "sf0.01")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(d, t)}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, duck, data_root, name):
    d = os.path.join(data_root, "sf0.01")
    got_df = job(name)(spark, d)
    columns = got_df.columns
    want = duck.execute(ORACLE_SQL[name]).df()
    assert list(want.columns) == columns
    got = rows_of([r.asDict() for r in got_df.collect()], columns)
    exp = rows_of(want.to_dict("records"), columns)
    assert len(got) == len(exp)
    mismatches = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not mismatches, mismatches[:3]
