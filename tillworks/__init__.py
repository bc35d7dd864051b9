"""Spark-based order analytics, bulk table changes and database health reports for a shop."""

__version__ = "0.1.0"
