"""Labelled flower samples delivered as headerless CSV lines.

Each line holds ``sepal_length, sepal_width, petal_length, petal_width, class``. Lines may be
blank, carry malformed numbers, miss the class or carry extra fields. Reading follows the
permissive behaviour of a CSV reader with a declared schema: a blank line gives no row, a
field that is not a number becomes null without losing the rest of the line, missing trailing
fields are null and fields past the fifth are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tabular_insights.functions import plain_decimal, strip_line_ending, with_csv_fields
from tabular_insights.functions.numbers import PLAIN_DECIMAL

MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
SAMPLE_COLUMNS = MEASURES + ["class"]
SAMPLE_SCHEMA = StructType(
    [StructField(c, DoubleType(), True) for c in MEASURES] + [StructField("class", StringType(), True)]
)


def read_csv(spark: SparkSession, path: str, schema: StructType = SAMPLE_SCHEMA) -> DataFrame:
    """Read headerless CSV files against a declared schema (permissive: bad values are null)."""
    return spark.read.csv(path, schema=schema, header=False, mode="PERMISSIVE")


def read_csv_inferred(spark: SparkSession, path: str, names: list[str] = SAMPLE_COLUMNS) -> DataFrame:
    """Read headerless CSV files with the given column names and inferred column types."""
    return spark.read.csv(path, header=False, inferSchema=True).toDF(*names)


def read_samples(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless sample CSV files by the rules of :func:`sample_rows`; the rows have no ``line_id``."""
    return sample_rows(spark.read.text(path), "value", keep=[])


def _fields(lines: DataFrame, line_col: str, keep: list[str]) -> DataFrame:
    text = strip_line_ending(F.col(line_col))
    return with_csv_fields(lines.where(text != ""), line_col, "_f", keep=keep)


def sample_rows(lines: DataFrame, line_col: str = "line", keep: list[str] = ["line_id"]) -> DataFrame:
    """Typed samples from CSV lines: the columns ``keep``, four double measures and ``class``.

    A measure that is not a plain decimal number is null; an empty class is null; the class is
    otherwise kept exactly as written.
    """
    fields = _fields(lines, line_col, keep)
    measures = [plain_decimal(F.get(F.col("_f"), i)).alias(c) for i, c in enumerate(MEASURES)]
    label = F.nullif(F.get(F.col("_f"), len(MEASURES)), F.lit("")).alias("class")
    return fields.select(*keep, *measures, label)


def sample_rows_inferred(lines: DataFrame, line_col: str = "line", names: list[str] = SAMPLE_COLUMNS) -> DataFrame:
    """Samples with column types guessed from the data, as a CSV reader with inference does.

    One aggregate pass decides, per column, whether every non-empty value is a plain decimal
    number (then the column is double) or not (then it stays string). Empty fields are null.
    """
    fields = _fields(lines, line_col, ["line_id"])
    raw = fields.select(
        "line_id", *[F.nullif(F.get(F.col("_f"), i), F.lit("")).alias(c) for i, c in enumerate(names)]
    )
    numeric_flags = raw.agg(
        *[F.bool_and(F.col(c).isNull() | F.trim(F.col(c)).rlike(PLAIN_DECIMAL)).alias(c) for c in names]
    ).first()
    typed = [
        (plain_decimal(F.col(c)) if numeric_flags[c] else F.col(c)).alias(c) for c in names
    ]
    return raw.select("line_id", *typed)
