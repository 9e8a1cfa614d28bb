"""Writers for the reports: plain text lines, a captioned count, ranked tuples and CSV."""

from tabular_insights.sinks.csv import read_csv_back, write_csv
from tabular_insights.sinks.text import read_lines_back, write_lines, write_ranked, write_scalar

__all__ = ["read_csv_back", "read_lines_back", "write_csv", "write_lines", "write_ranked", "write_scalar"]
