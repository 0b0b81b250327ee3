"""Generic ``DataFrame -> DataFrame`` operators that know nothing of the health-insurance domain."""
