"""Structured Streaming versions of the basket, listing and scoring reports.

Sources are folders of Parquet files that land over time (read in arrival order, a fixed
number of files per micro-batch). Every query keeps its progress and state in a checkpoint
folder, so a restarted query resumes where it stopped without counting a line twice.
"""

from tabular_insights.streaming.runner import drain, latest_version, read_landing, read_snapshot

__all__ = ["drain", "latest_version", "read_landing", "read_snapshot"]
