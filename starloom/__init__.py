"""Starloom: build a tested star schema and reports from raw sales data with Spark."""

__version__ = "0.1.0"
