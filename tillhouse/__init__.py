"""Retail sales analytics on Spark: from source files to marts, reports and forecasts."""

__version__ = "0.1.0"
