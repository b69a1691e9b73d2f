"""Spark SQL expression builders and Arrow helpers for executor-side code."""
