"""Retail event analytics on Spark: from broker topics to lake, warehouse, reports and models."""

__version__ = "0.1.0"
