"""strata: layered (bronze / silver / gold) data-quality and analytics jobs on Apache Spark.

The package is split by role:

* ``strata.functions`` - column-expression builders (flag lists, recodes, scores, strict dates).
* ``strata.operators`` - generic ``DataFrame -> DataFrame`` operators (rules and quarantine,
  deduplication, type-2 history, referential integrity, graph clustering, similarity joins,
  distribution drift, change feeds, ordered-neighbour lookups).
* ``strata.sources`` - landing-data readers and writers (CSV / JSON ingest with rescue,
  file lineage, CSV export, retention).
* ``strata.streaming`` - Structured Streaming jobs (incremental ingest into two sinks,
  clinical alerts, identity refresh).
* ``strata.plans`` - the health-insurance layers built from the pieces above, one function
  per published table or report.
"""

from strata.config import DEFAULT_AS_OF, RunConfig

__all__ = ["DEFAULT_AS_OF", "RunConfig"]
