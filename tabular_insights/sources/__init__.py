"""Readers: Parquet tables, plain text, ragged basket CSV and typed sample CSV."""

from tabular_insights.sources.baskets import (
    basket_text,
    distinct_baskets,
    parse_basket_lines,
    parsed_items,
    read_baskets,
    read_lines,
)
from tabular_insights.sources.samples import (
    SAMPLE_COLUMNS,
    read_csv,
    read_csv_inferred,
    read_samples,
    sample_rows,
    sample_rows_inferred,
)
from tabular_insights.sources.tables import from_rows, read_parquet

__all__ = [
    "SAMPLE_COLUMNS",
    "basket_text",
    "distinct_baskets",
    "from_rows",
    "parse_basket_lines",
    "parsed_items",
    "read_baskets",
    "read_csv",
    "read_csv_inferred",
    "read_lines",
    "read_parquet",
    "read_samples",
    "sample_rows",
    "sample_rows_inferred",
]
