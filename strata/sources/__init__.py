"""Landing-data sources and sinks: table reads, CSV / JSON ingest with rescue, export and retention."""
