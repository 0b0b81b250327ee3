"""The health-insurance layers: bronze, silver and gold tables, identity resolution, reports and
the scheduled refresh, composed from the generic operators."""
