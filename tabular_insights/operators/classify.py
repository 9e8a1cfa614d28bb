"""The flower classifiers: multinomial logistic regression on the four measures.

Two models are offered:

* the project's model: an L1 penalty of 0.001 on standardised measures, at most 100
  iterations;
* the prototype's model: a nearly unpenalised L2 fit on raw measures. A penalty of
  ``C * sum(loss) + |w|^2 / 2`` equals ``mean(loss) + (lambda / 2) |w|^2`` with
  ``lambda = 1 / (C * n)``, so the penalty follows from ``C`` and the training row count.

Both are fitted by :mod:`tabular_insights.operators.softmax` (a distributed Newton method) and
score rows with plain column expressions, so scoring runs in whole-stage code generation and
works unchanged on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tabular_insights.operators.samples import all_present
from tabular_insights.operators.softmax import SoftmaxModel, fit_softmax
from tabular_insights.sources.samples import MEASURES

L1_REG = 0.001
L1_MAX_ITER = 100
L2_C = 100_000.0


def fit_l1(
    df: DataFrame,
    labels: list[str],
    features: list[str] = MEASURES,
    label: str = "label",
    reg: float = L1_REG,
    max_iter: int = L1_MAX_ITER,
    start: SoftmaxModel | None = None,
) -> SoftmaxModel:
    """Fit the project's L1 model on usable rows; ``labels`` fixes the label indices.

    ``start`` (for example the trial model fitted on the training split) only changes where
    the iterations begin, not the optimum.
    """
    return fit_softmax(df, labels, features, label, l1=reg, max_iter=max_iter, start=start)


def fit_l2(
    df: DataFrame, labels: list[str], features: list[str] = MEASURES, label: str = "label", c: float = L2_C,
    max_iter: int = 100,
) -> SoftmaxModel:
    """Fit the prototype's L2 model with inverse strength ``c`` on usable rows."""
    n_rows = df.count()
    return fit_softmax(df, labels, features, label, l2=1.0 / (c * n_rows), max_iter=max_iter)


COEFFICIENTS_SCHEMA = StructType(
    [
        StructField("label", StringType(), False),
        StructField("label_index", DoubleType(), False),
        StructField("term", StringType(), False),
        StructField("coefficient", DoubleType(), False),
    ]
)


def coefficients(model: SoftmaxModel, spark: SparkSession) -> DataFrame:
    """The fitted weights: one row per label and term (a measure name or ``intercept``)."""
    return spark.createDataFrame(model.coefficient_rows(), COEFFICIENTS_SCHEMA)


def predict(model: SoftmaxModel, df: DataFrame) -> DataFrame:
    """``df`` with ``prediction``, the label index as a double; null when a measure is null."""
    scored = model.transform(df)
    return scored.withColumn("prediction", F.when(all_present(model.features), F.col("prediction")))


def predict_with_probability(model: SoftmaxModel, df: DataFrame, label: str = "label") -> DataFrame:
    """Score labelled rows: ``label_index``, ``probability`` (array, index order), ``prediction``."""
    index = F.create_map(*[x for i, name in enumerate(model.labels) for x in (F.lit(name), F.lit(float(i)))])
    return model.transform(df.withColumn("label_index", index[F.col(label)]), probability=True)


def predict_names(model: SoftmaxModel, df: DataFrame, out: str = "predicted_class") -> DataFrame:
    """``df`` with the predicted label text, mapped back through the label dictionary."""
    indexed = predict(model, df)
    return indexed.withColumn(out, model.label_of(F.col("prediction")))


def class_metrics(scored: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Precision, recall and F1 of every label in ``dictionary``, with the counts behind them.

    ``scored`` holds ``label_index`` and ``prediction`` of test rows. A ratio is null where its
    denominator is zero.
    """
    actual = scored.groupBy("label_index").agg(
        F.count(F.lit(1)).alias("n_test"), F.count_if(F.col("prediction") == F.col("label_index")).alias("n_correct")
    )
    predicted = scored.groupBy(F.col("prediction").alias("label_index")).agg(F.count(F.lit(1)).alias("n_predicted"))
    counts = ["n_test", "n_predicted", "n_correct"]
    rows = dictionary.select("label", "label_index").join(actual, "label_index", "left").join(predicted, "label_index", "left")
    return rows.fillna(0, counts).select(
        "label", "label_index", *counts,
        F.try_divide("n_correct", "n_predicted").alias("precision"),
        F.try_divide("n_correct", "n_test").alias("recall"),
        F.try_divide(2 * F.col("n_correct"), F.col("n_test") + F.col("n_predicted")).alias("f1"),
    )
