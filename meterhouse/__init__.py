"""A taxi-trip warehouse on Spark: incremental loads, KPI tables, reports and checks."""

__version__ = "0.1.0"
