"""Sales analytics on Spark: streaming order ingestion, validation and reporting."""

__version__ = "0.1.0"
