"""DuckDB SQL building blocks for checking the Spark queries against an independent engine.

Each query module states, beside its Spark code, the SQL that computes the same answer over the
same tables. These helpers write the shared pieces once: the CSV line parser, the number parser
and the two tables of parsed rows.
"""

from __future__ import annotations

# Tokenise "<text>," into raw fields: a closed quoted field with what follows its closing quote,
# a quote that is never closed (runs to the end), or an unquoted field.
_FIELD_RE = r"""'("(?:[^"]|"")*"(?:[^",][^,]*)?|"(?:[^"]|"")*|[^,]*),'"""
_UNQUOTE = (
    """CASE WHEN starts_with(x, '"') THEN replace(regexp_extract(x, '^"((?:[^"]|"")*)', 1), '""', '"') """
    """|| regexp_extract(x, '(?s)^"(?:[^"]|"")*"([^"].*)?$', 1) ELSE x END"""
)


def csv_items_sql(text: str) -> str:
    """SQL expression: the fields of CSV text that has already lost its carriage return."""
    return (
        f"CASE WHEN {text} = '' THEN []::VARCHAR[] ELSE "
        f"list_transform(regexp_extract_all({text} || ',', {_FIELD_RE}, 1), lambda x: {_UNQUOTE}) END"
    )


def strip_cr_sql(col: str) -> str:
    return f"regexp_replace({col}, '\\r$', '')"


def plain_decimal_sql(text: str) -> str:
    return (
        f"CASE WHEN regexp_matches(trim({text}), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
        f"THEN CAST(trim({text}) AS DOUBLE) END"
    )


# One parsed basket per distinct line (copies are equal rows, so DISTINCT removes them).
BASKETS_CTE = f"""baskets AS (
  SELECT line_id, store_code, bought_at, received_at, {csv_items_sql('t')} AS items
  FROM (SELECT DISTINCT line_id, store_code, bought_at, received_at, {strip_cr_sql('line')} AS t FROM basket_lines)
)"""

# Products of distinct baskets, one row per occurrence.
ITEMS_CTE = BASKETS_CTE + """,
items AS (
  SELECT line_id, store_code, bought_at, received_at, generate_subscripts(items, 1) AS position,
    unnest(items) AS product
  FROM baskets
)"""

FREQUENCY_CTE = ITEMS_CTE + """,
frequency AS (SELECT product, CAST(count(*) AS BIGINT) AS n FROM items GROUP BY product)"""

# Typed sample rows read from the CSV lines.
SAMPLES_CTE = f"""fields AS (
  SELECT line_id, {csv_items_sql(strip_cr_sql('line'))} AS f
  FROM sample_lines WHERE {strip_cr_sql('line')} <> ''
),
samples AS (
  SELECT line_id,
    {plain_decimal_sql('f[1]')} AS sepal_length,
    {plain_decimal_sql('f[2]')} AS sepal_width,
    {plain_decimal_sql('f[3]')} AS petal_length,
    {plain_decimal_sql('f[4]')} AS petal_width,
    nullif(f[5], '') AS class
  FROM fields
),
usable AS (
  SELECT * FROM samples
  WHERE sepal_length IS NOT NULL AND sepal_width IS NOT NULL AND petal_length IS NOT NULL
    AND petal_width IS NOT NULL AND class IS NOT NULL
)"""

DISTINCT_LISTINGS_CTE = """distinct_listings AS (SELECT DISTINCT * FROM listings)"""

# Groups of distinct listings by price and rating, with their capacity.
CAPACITY_CTE = """capacity_groups AS (
  SELECT price, review_scores_rating, sum(accommodates) AS capacity
  FROM (SELECT DISTINCT listing_id, price, review_scores_rating, accommodates FROM listings)
  GROUP BY price, review_scores_rating
)"""
