"""Spark pipelines for restaurant chain orders: ingestion, validation, masking, reports and models."""

__version__ = "0.1.0"
