"""Basket queries over a folder of tables: each takes ``(spark, tables_dir)`` and returns a
DataFrame. The SQL constants beside them state the same answers in DuckDB SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.config import fresh_dir, read_table
from tabular_insights.operators import baskets as ops
from tabular_insights.operators import sketches
from tabular_insights.operators.association import association_rules, basket_sets, pack_baskets, suggest_products
from tabular_insights.operators.demand import forecast_demand
from tabular_insights.plans.basket_report import BasketOutputs, basket_report
from tabular_insights.plans.sql_parts import BASKETS_CTE, FREQUENCY_CTE, ITEMS_CTE, strip_cr_sql
from tabular_insights.sinks import read_lines_back, write_lines, write_ranked, write_scalar
from tabular_insights.sources import basket_text, parse_basket_lines


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "basket_lines")


def run_basket_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole basket job; returns the top five (``product``, ``n``)."""
    outputs = BasketOutputs.under(fresh_dir(spark, "basket_report"))
    return basket_report(_lines(spark, tables_dir), outputs)


def product_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products merged over their spellings, to clean the catalogue."""
    return ops.merged_spellings(_lines(spark, tables_dir))


MERGED_SPELLINGS_SQL = f"""WITH {FREQUENCY_CTE}
SELECT arg_min(product, (-n, product)) AS product, list_sort(list(product)) AS spellings, CAST(sum(n) AS BIGINT) AS n
FROM frequency GROUP BY trim(lower(nfc_normalize(product)), ' ')"""


def parsed_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One parsed basket per distinct line."""
    return parse_basket_lines(_lines(spark, tables_dir))


PARSED_BASKETS_SQL = f"WITH {BASKETS_CTE} SELECT line_id, store_code, bought_at, received_at, items FROM baskets"


def basket_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export as plain text lines, copies included."""
    return basket_text(_lines(spark, tables_dir))


BASKET_TEXT_SQL = f"SELECT line_id, {strip_cr_sql('line')} AS value FROM basket_lines"


def count_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct baskets and stored lines."""
    return ops.basket_count(_lines(spark, tables_dir))


BASKET_COUNT_SQL = """SELECT CAST(count(DISTINCT line_id) AS BIGINT) AS n_baskets, CAST(count(*) AS BIGINT) AS n_lines
FROM basket_lines"""


def basket_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product occurrence: ``line_id``, ``position``, ``product``."""
    return ops.explode_items(parsed_baskets(spark, tables_dir))


BASKET_ITEMS_SQL = f"WITH {ITEMS_CTE} SELECT line_id, CAST(position AS INTEGER) AS position, product FROM items"


def list_distinct_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product once."""
    return ops.distinct_products(_lines(spark, tables_dir))


DISTINCT_PRODUCTS_SQL = f"WITH {ITEMS_CTE} SELECT DISTINCT product FROM items"


def count_distinct_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact number of distinct products."""
    return ops.distinct_product_count(_lines(spark, tables_dir))


DISTINCT_PRODUCT_COUNT_SQL = f"WITH {ITEMS_CTE} SELECT CAST(count(DISTINCT product) AS BIGINT) AS n_products FROM items"


def frequency_of_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per product over distinct baskets."""
    return ops.product_frequency(_lines(spark, tables_dir))


PRODUCT_FREQUENCY_SQL = f"WITH {FREQUENCY_CTE} SELECT product, n FROM frequency"


def rank_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All products ranked by frequency."""
    return ops.products_by_frequency(_lines(spark, tables_dir)).select("product", "n", "rank")


PRODUCTS_BY_FREQUENCY_SQL = f"""WITH {FREQUENCY_CTE}
SELECT product, n, CAST(row_number() OVER (ORDER BY n DESC, product ASC) AS INTEGER) AS rank FROM frequency"""


def most_purchased(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most purchased products."""
    return ops.top_products(_lines(spark, tables_dir), 5).select("product", "n", "rank")


TOP_PRODUCTS_SQL = PRODUCTS_BY_FREQUENCY_SQL.replace("FROM frequency", "FROM frequency ORDER BY n DESC, product LIMIT 5")
BASKET_REPORT_SQL = f"WITH {FREQUENCY_CTE} SELECT product, n FROM frequency ORDER BY n DESC, product LIMIT 5"


def most_purchased_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most purchased products of each store."""
    return ops.top_products_by_store(_lines(spark, tables_dir), 5)


TOP_PRODUCTS_BY_STORE_SQL = f"""WITH {ITEMS_CTE},
counts AS (SELECT store_code, product, CAST(count(*) AS BIGINT) AS n FROM items GROUP BY store_code, product),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY store_code ORDER BY n DESC, product) AS INTEGER) AS rank FROM counts)
SELECT store_code, product, n, rank FROM ranked WHERE rank <= 5"""


def store_product_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store: distinct baskets and distinct products."""
    return ops.distinct_products_by_store(_lines(spark, tables_dir))


DISTINCT_PRODUCTS_BY_STORE_SQL = f"""WITH {ITEMS_CTE}
SELECT b.store_code, CAST(count(DISTINCT b.line_id) AS BIGINT) AS n_baskets,
  CAST(coalesce(max(p.n_products), 0) AS BIGINT) AS n_products
FROM baskets b LEFT JOIN (SELECT store_code, count(DISTINCT product) AS n_products FROM items GROUP BY store_code) p
  ON b.store_code = p.store_code
GROUP BY b.store_code"""


def daily_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per purchase day and product."""
    return ops.daily_product_frequency(_lines(spark, tables_dir))


DAILY_PRODUCT_FREQUENCY_SQL = f"""WITH {ITEMS_CTE}
SELECT CAST(timezone('UTC', bought_at) AS DATE) AS day, product, CAST(count(*) AS BIGINT) AS n
FROM items GROUP BY 1, 2"""


def estimate_distinct_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of the distinct product count."""
    return sketches.approx_distinct_product_count(_lines(spark, tables_dir))


def estimate_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Misra-Gries estimate of the five most purchased products."""
    return sketches.approx_top_products(_lines(spark, tables_dir), 5)


def show_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to five parsed baskets."""
    return ops.preview_baskets(_lines(spark, tables_dir), 5)


def product_list_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the distinct products as text lines and read them back."""
    path = fresh_dir(spark, "product_list")
    write_lines(ops.distinct_products(_lines(spark, tables_dir)), "product", path)
    return read_lines_back(spark, path)


PRODUCT_LIST_SQL = f"WITH {ITEMS_CTE} SELECT DISTINCT product AS value FROM items"


def product_count_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the distinct product count as 'Count:' and the number, then read it back."""
    path = fresh_dir(spark, "product_count")
    write_scalar(ops.distinct_product_count(_lines(spark, tables_dir)), "n_products", path)
    return read_lines_back(spark, path, numbered=True)


PRODUCT_COUNT_FILE_SQL = f"""WITH {ITEMS_CTE}
SELECT 1 AS line_no, 'Count:' AS value
UNION ALL SELECT 2, CAST(count(DISTINCT product) AS VARCHAR) FROM items"""


def top_products_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the top five as ('name', n) lines in rank order, then read them back."""
    path = fresh_dir(spark, "top_products")
    top = ops.top_products(_lines(spark, tables_dir), 5)
    write_ranked(top, "product", "n", [F.col("rank")], path)
    return read_lines_back(spark, path, numbered=True).withColumnRenamed("line_no", "rank")


TOP_PRODUCTS_FILE_SQL = f"""WITH {FREQUENCY_CTE},
top AS (SELECT product, n, row_number() OVER (ORDER BY n DESC, product) AS rank FROM frequency ORDER BY n DESC, product LIMIT 5)
SELECT CAST(rank AS INTEGER) AS rank,
  '(' || CASE WHEN contains(product, '''') AND NOT contains(product, '"') THEN '"' || product || '"'
         ELSE '''' || replace(replace(product, '\\', '\\\\'), '''', '\\''') || '''' END
  || ', ' || CAST(n AS VARCHAR) || ')' AS value
FROM top"""


# What the streaming basket reports hold once their stream is drained.
PRODUCT_FIRST_SEEN_SQL = f"WITH {ITEMS_CTE} SELECT product, min(received_at) AS first_seen FROM items GROUP BY product"

DAILY_WINDOW_COUNTS_SQL = f"""WITH {ITEMS_CTE}
SELECT CAST(CAST(timezone('UTC', bought_at) AS DATE) AS TIMESTAMP) AS window_start,
  CAST(CAST(timezone('UTC', bought_at) AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY AS window_end,
  product, CAST(count(*) AS BIGINT) AS n
FROM items WHERE bought_at IS NOT NULL GROUP BY 1, 2, 3"""

STORE_BASKETS_ITEMS_SQL = f"""WITH {BASKETS_CTE}
SELECT store_code, CAST(count(*) AS BIGINT) AS n_baskets, CAST(sum(len(items)) AS BIGINT) AS n_items
FROM baskets GROUP BY store_code"""


def basket_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct baskets per basket size."""
    return ops.basket_size_distribution(_lines(spark, tables_dir))


BASKET_SIZE_DISTRIBUTION_SQL = f"""WITH {BASKETS_CTE}
SELECT CAST(len(items) AS INTEGER) AS n_items, CAST(count(*) AS BIGINT) AS n_baskets FROM baskets GROUP BY 1"""


def store_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct baskets per store and purchase day, with late arrivals."""
    return ops.store_daily_baskets(_lines(spark, tables_dir))


STORE_DAILY_BASKETS_SQL = """SELECT store_code, CAST(timezone('UTC', bought_at) AS DATE) AS day,
  CAST(count(*) AS BIGINT) AS n_baskets,
  CAST(count(*) FILTER (WHERE received_at >= bought_at + INTERVAL 1 DAY) AS BIGINT) AS n_late
FROM (SELECT DISTINCT line_id, store_code, bought_at, received_at FROM basket_lines)
GROUP BY 1, 2"""


def late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store: baskets received a day or more after purchase, and the longest delay."""
    return ops.late_line_report(_lines(spark, tables_dir))


LATE_LINE_REPORT_SQL = """WITH b AS (SELECT DISTINCT line_id, store_code, bought_at, received_at FROM basket_lines),
d AS (SELECT store_code, (epoch_us(received_at) - epoch_us(bought_at)) / 3600000000.0 AS delay FROM b)
SELECT store_code, CAST(count(*) AS BIGINT) AS n_baskets,
  CAST(count(*) FILTER (WHERE delay >= 24) AS BIGINT) AS n_late,
  CAST(count(*) FILTER (WHERE delay >= 24) AS DOUBLE) / count(*) AS late_share,
  max(delay) AS max_delay_hours
FROM d GROUP BY store_code"""


def product_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which products are bought together, as rules."""
    return association_rules(basket_sets(_lines(spark, tables_dir)))


def basket_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one further product that each basket's buyer most likely wants."""
    baskets = pack_baskets(basket_sets(_lines(spark, tables_dir)))
    return suggest_products(baskets, association_rules(baskets))


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every store will sell of each product in the coming week."""
    return forecast_demand(_lines(spark, tables_dir))
