"""Batch and streaming reports on shopping baskets, rental listings and flower samples, built on Spark.

Every operator takes and returns DataFrames, so the same code runs on ``local[*]`` or on a
cluster. Column names and thresholds are arguments; nothing is collected to the driver except
small, size-bounded results such as a label dictionary or a one-row summary.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
