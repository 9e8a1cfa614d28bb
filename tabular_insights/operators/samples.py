"""Preparing labelled samples for training: usable rows, label dictionary, splits, vectors."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabular_insights.sources.samples import MEASURES


def all_present(cols: list[str]) -> F.Column:
    """True when none of ``cols`` is null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def usable(df: DataFrame, features: list[str] = MEASURES, label: str = "class") -> DataFrame:
    """Rows with every measure and the label present: the rows a model can learn from."""
    return df.where(all_present([*features, label]))


def sample_count(df: DataFrame, features: list[str] = MEASURES, label: str = "class") -> DataFrame:
    """``n_rows`` read and ``n_usable`` complete rows, in one pass."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(all_present([*features, label])).alias("n_usable"))


def label_dictionary(df: DataFrame, label: str = "label") -> DataFrame:
    """Distinct labels with their row count ``n`` and ``label_index`` (a double).

    Index 0 is the most frequent label; ties go to the label first in code-point order. The
    ranking window sees one row per distinct label, a handful of rows.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    order = Window.orderBy(F.col("n").desc(), F.col(label).asc())
    return counts.select(
        label, (F.row_number().over(order) - 1).cast("double").alias("label_index"), "n"
    )


def ordered_labels(dictionary: DataFrame, label: str = "label") -> list[str]:
    """The labels in index order: the fitted state of the label indexer, one string per class."""
    return [r[label] for r in dictionary.orderBy("label_index").select(label).collect()]


def keyed_hash(key: str = "line_id", seed: int = 42) -> F.Column:
    """A whole number from 0 for each key: the first 8 hex digits of the MD5 of ``'<seed>:<key>'``.

    Depends only on the key, so it is the same for any row order or partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def keyed_split_flag(key: str = "line_id", seed: int = 42, train_percent: int = 80) -> F.Column:
    """True for training rows: :func:`keyed_hash` mod 100 below the share."""
    return keyed_hash(key, seed) % 100 < train_percent


def keyed_split(df: DataFrame, key: str = "line_id", seed: int = 42, train_percent: int = 80) -> DataFrame:
    """``df`` with ``is_train`` from :func:`keyed_split_flag`."""
    return df.withColumn("is_train", keyed_split_flag(key, seed, train_percent))


def random_split(df: DataFrame, train_weight: float = 0.8, seed: int = 42) -> DataFrame:
    """``df`` with ``is_train`` drawn at random with a seed; unstratified.

    Like ``randomSplit``, the draw depends on the seed, the data and its partitioning.
    """
    return df.withColumn("is_train", F.rand(seed) < F.lit(train_weight))


def split_sizes(flagged: DataFrame) -> DataFrame:
    """``n_train`` and ``n_test`` of a split marked by ``is_train``."""
    return flagged.agg(
        F.count_if(F.col("is_train")).alias("n_train"), F.count_if(~F.col("is_train")).alias("n_test")
    )


def assemble(df: DataFrame, features: list[str] = MEASURES, out: str = "features", handle_invalid: str = "error") -> DataFrame:
    """Pack numeric columns into one vector column, in the given order."""
    return VectorAssembler(inputCols=features, outputCol=out, handleInvalid=handle_invalid).transform(df)


def vector_as_array(col: str = "features") -> F.Column:
    """A vector column as ``array<double>``."""
    return vector_to_array(F.col(col), "float64")
