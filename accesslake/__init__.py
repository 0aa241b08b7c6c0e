"""HTTP access-log analytics on Spark: ingestion, metrics, data quality and anomaly detection."""

__version__ = "0.2.0"
