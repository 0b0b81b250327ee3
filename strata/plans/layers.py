"""Every layer of one data folder under one run configuration, each built once.

A job that needs several layers (gold facts need silver claims and the patient dimension, both of
which need silver patients) asks one ``Layers`` object for them. Each DataFrame is declared once and
shared, so Spark's driver builds and analyses each plan once, and Spark sees identical sub-plans that it
can reuse within a query instead of recomputing them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from strata.config import RunConfig
from strata.sources.tables import (
    CLAIM_FEED,
    IDENTITY_LINKS,
    IDENTITY_RECORDS,
    MEDICAL_EVENT_FEED,
    PATIENT_FEED,
    read_table,
)


class Layers:
    def __init__(self, spark: SparkSession, data_dir: str, cfg: RunConfig):
        self.spark, self.data_dir, self.cfg = spark, data_dir, cfg
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.data_dir, name)
        return self._tables[name]

    # Bronze ------------------------------------------------------------------------------------
    @cached_property
    def bronze_patients(self) -> DataFrame:
        from strata.plans.patients import bronze_patients
        return bronze_patients(self.table(PATIENT_FEED), self.cfg)

    @cached_property
    def bronze_claims(self) -> DataFrame:
        from strata.plans.claims import bronze_claims
        return bronze_claims(self.table(CLAIM_FEED), self.cfg)

    @cached_property
    def bronze_events(self) -> DataFrame:
        from strata.plans.events import bronze_events
        return bronze_events(self.table(MEDICAL_EVENT_FEED), self.cfg)

    @cached_property
    def bronze_identity(self) -> DataFrame:
        from strata.plans.identity import bronze_identity
        return bronze_identity(self.table(IDENTITY_RECORDS), self.cfg)

    # Silver ------------------------------------------------------------------------------------
    @cached_property
    def silver_patients(self) -> DataFrame:
        from strata.plans.patients import silver_patients
        return silver_patients(self.bronze_patients, self.cfg)

    @cached_property
    def silver_claims(self) -> DataFrame:
        from strata.plans.claims import silver_claims
        return silver_claims(self.bronze_claims, self.silver_patients, self.cfg)

    @cached_property
    def silver_events(self) -> DataFrame:
        from strata.plans.events import silver_events
        return silver_events(self.bronze_events, self.silver_patients, self.cfg)

    @cached_property
    def resolved_identity(self) -> DataFrame:
        from strata.plans.identity import resolved_identity
        return resolved_identity(self.bronze_identity, self.cfg)

    @cached_property
    def enriched_identity(self) -> DataFrame:
        from strata.plans.identity import enrich_relationships
        return enrich_relationships(self.resolved_identity, self.table(IDENTITY_LINKS), self.cfg)

    # Gold --------------------------------------------------------------------------------------
    @cached_property
    def dimension(self) -> DataFrame:
        from strata.plans.gold import patient_dimension
        return patient_dimension(self.silver_patients)

    @cached_property
    def claims_fact(self) -> DataFrame:
        from strata.plans.gold import claims_fact
        return claims_fact(self.silver_claims)

    @cached_property
    def events_fact(self) -> DataFrame:
        from strata.plans.gold import events_fact
        return events_fact(self.silver_events)
