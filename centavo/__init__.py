"""Centavo: payment ingestion, reporting and fraud monitoring on Apache Spark."""

__version__ = "0.1.0"
