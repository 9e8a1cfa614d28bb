"""Column expressions that stay inside the JVM (no Python UDFs)."""

from tabular_insights.functions.csv_fields import csv_fields, strip_line_ending, with_csv_fields
from tabular_insights.functions.numbers import plain_decimal
from tabular_insights.functions.text_format import python_tuple_text
from tabular_insights.functions.time import utc_date

__all__ = ["with_csv_fields", "csv_fields", "strip_line_ending", "plain_decimal", "python_tuple_text", "utc_date"]
