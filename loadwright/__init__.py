"""Data integration on Apache Spark: imports, data quality checks, loads, exports, flows and run history."""

__version__ = "0.1.0"
