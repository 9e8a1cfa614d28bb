"""Sample and classifier queries over a folder of tables: each takes ``(spark, tables_dir)``
and returns a DataFrame. Where the answer is relational, the SQL constant beside the query
states it in DuckDB SQL; model fits are checked by their optimality conditions instead."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.config import fresh_dir, read_table
from tabular_insights.operators import classify, profiling
from tabular_insights.operators import samples as ops
from tabular_insights.operators.closest import closest_known
from tabular_insights.operators.drift import monthly_drift
from tabular_insights.operators.softmax import SoftmaxModel
from tabular_insights.operators.tuning import judge_labels
from tabular_insights.plans.classifier_tuning import tune_classifier
from tabular_insights.plans.flower_classifier import flower_classifier, prototype_classifier
from tabular_insights.plans.sql_parts import SAMPLES_CTE
from tabular_insights.sinks import read_csv_back, write_csv
from tabular_insights.sources.samples import MEASURES, sample_rows, sample_rows_inferred

# The two probe samples the project scores as a check of its model.
PROBE_SAMPLES = [(5.1, 3.5, 1.4, 0.2), (6.2, 3.4, 5.4, 2.3)]


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sample_rows(read_table(spark, tables_dir, "sample_lines"))


def _new_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "new_samples")


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.usable(_samples(spark, tables_dir)).withColumnRenamed("class", "label")


def read_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed sample rows read from the CSV lines."""
    return _samples(spark, tables_dir)


READ_SAMPLE_CSV_SQL = f"WITH {SAMPLES_CTE} SELECT * FROM samples"


def read_samples_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample rows with column types inferred from the data."""
    return sample_rows_inferred(read_table(spark, tables_dir, "sample_lines"))


def count_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read and rows usable for training."""
    return ops.sample_count(_samples(spark, tables_dir))


SAMPLE_COUNT_SQL = f"""WITH {SAMPLES_CTE}
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST((SELECT count(*) FROM usable) AS BIGINT) AS n_usable FROM samples"""


def sample_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per column of the read samples."""
    return profiling.null_counts(_samples(spark, tables_dir).drop("line_id"))


SAMPLE_NULL_PROFILE_SQL = f"WITH {SAMPLES_CTE} SELECT " + ", ".join(
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS {c}" for c in MEASURES + ["class"]
) + " FROM samples"


def show_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to five read samples."""
    return profiling.preview(_samples(spark, tables_dir), 5)


def samples_with_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The read samples with ``class`` renamed ``label``."""
    return _samples(spark, tables_dir).withColumnRenamed("class", "label")


RENAME_CLASS_SQL = f"WITH {SAMPLES_CTE} SELECT line_id, sepal_length, sepal_width, petal_length, petal_width, class AS label FROM samples"


def _assembled(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _samples(spark, tables_dir).withColumnRenamed("class", "label")
    complete = rows.dropna(subset=MEASURES)
    return ops.assemble(complete)


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows with their four measures packed into ``features`` (shown as an array)."""
    return _assembled(spark, tables_dir).select("line_id", "label", ops.vector_as_array().alias("features"))


ASSEMBLE_FEATURES_SQL = f"""WITH {SAMPLES_CTE}
SELECT line_id, class AS label, [sepal_length, sepal_width, petal_length, petal_width] AS features FROM samples
WHERE sepal_length IS NOT NULL AND sepal_width IS NOT NULL AND petal_length IS NOT NULL AND petal_width IS NOT NULL"""


def features_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After assembling, drop the raw measure columns."""
    return _assembled(spark, tables_dir).drop(*MEASURES).select(
        "line_id", "label", ops.vector_as_array().alias("features")
    )


def label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The label dictionary over usable rows."""
    return ops.label_dictionary(_labelled(spark, tables_dir))


INDEX_LABELS_SQL = f"""WITH {SAMPLES_CTE},
counts AS (SELECT class AS label, CAST(count(*) AS BIGINT) AS n FROM usable GROUP BY class)
SELECT label, CAST(row_number() OVER (ORDER BY n DESC, label) - 1 AS DOUBLE) AS label_index, n FROM counts"""


def keyed_split_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable line with its side of the keyed 80/20 split."""
    return ops.keyed_split(_labelled(spark, tables_dir)).select("line_id", "is_train")


KEYED_SPLIT_SQL = f"""WITH {SAMPLES_CTE}
SELECT line_id, ('0x' || substr(md5('42:' || CAST(line_id AS VARCHAR)), 1, 8))::BIGINT % 100 < 80 AS is_train FROM usable"""


def keyed_split_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes of both sides of the keyed split."""
    return ops.split_sizes(ops.keyed_split(_labelled(spark, tables_dir)))


SPLIT_SIZES_SQL = f"""SELECT CAST(count(*) FILTER (WHERE is_train) AS BIGINT) AS n_train,
  CAST(count(*) FILTER (WHERE NOT is_train) AS BIGINT) AS n_test FROM ({KEYED_SPLIT_SQL})"""


def random_split_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable line with its side of a seeded random 80/20 split."""
    return ops.random_split(_labelled(spark, tables_dir)).select("line_id", "is_train")


def _labels(rows: DataFrame) -> list[str]:
    return ops.ordered_labels(ops.label_dictionary(rows))


def fit_sample_model(spark: SparkSession, tables_dir: str, penalty: str = "l1") -> SoftmaxModel:
    """Fit the L1 model (``penalty="l1"``) or the L2 model on all usable sample rows."""
    rows = _labelled(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        labels = _labels(rows)
        model = classify.fit_l1(rows, labels) if penalty == "l1" else classify.fit_l2(rows, labels)
    finally:
        rows.unpersist()
    return model


def l1_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of the L1 model fitted on all usable rows."""
    return classify.coefficients(fit_sample_model(spark, tables_dir, "l1"), spark)


def l2_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of the nearly unpenalised L2 model fitted on all usable rows."""
    return classify.coefficients(fit_sample_model(spark, tables_dir, "l2"), spark)


def holdout_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on the keyed training split, score the test rows with probabilities."""
    rows = _labelled(spark, tables_dir)
    labels = _labels(rows)
    flagged = ops.keyed_split(rows)
    model = classify.fit_l1(flagged.where("is_train"), labels)
    scored = classify.predict_with_probability(model, flagged.where(~F.col("is_train")))
    return scored.select("line_id", "label_index", "probability", "prediction")


def holdout_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the trial model does on the test rows, per class."""
    return classify.class_metrics(holdout_scores(spark, tables_dir), ops.label_dictionary(_labelled(spark, tables_dir)))


def class_index_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New samples with the L1 model's predicted label index."""
    model = fit_sample_model(spark, tables_dir, "l1")
    return classify.predict(model, _new_samples(spark, tables_dir)).select("sample_id", *MEASURES, "prediction")


def class_name_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New samples with the L1 model's predicted label text."""
    model = fit_sample_model(spark, tables_dir, "l1")
    return classify.predict_names(model, _new_samples(spark, tables_dir)).select("sample_id", "predicted_class")


def probe_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two probe samples scored by the L1 model fitted on all usable rows."""
    model = fit_sample_model(spark, tables_dir, "l1")
    probes = spark.createDataFrame(PROBE_SAMPLES, ", ".join(f"{c} double" for c in MEASURES))
    return classify.predict(model, probes).withColumnRenamed("prediction", "Class")


def predictions_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the predicted class indices as one CSV file with the header Class; read it back."""
    path = fresh_dir(spark, "predictions")
    model = fit_sample_model(spark, tables_dir, "l1")
    write_csv(classify.predict(model, _new_samples(spark, tables_dir)).select(F.col("prediction").alias("Class")), path)
    return read_csv_back(spark, path, "Class double")


def run_flower_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole classifier job; returns (``sample_id``, ``Class``)."""
    predictions, _ = flower_classifier(
        _samples(spark, tables_dir), _new_samples(spark, tables_dir), fresh_dir(spark, "flower_classifier")
    )
    return predictions


def run_prototype_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prototype model on the cluster; returns (``sample_id``, ``predicted_class``)."""
    return prototype_classifier(_samples(spark, tables_dir), _new_samples(spark, tables_dir))


def new_sample_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per column of the unlabelled samples."""
    return profiling.null_counts(_new_samples(spark, tables_dir))


NEW_SAMPLE_NULL_PROFILE_SQL = "SELECT " + ", ".join(
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS {c}"
    for c in ["sample_id"] + MEASURES + ["submitted_at"]
) + " FROM new_samples"


def penalty_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each L1 penalty does in five-fold cross-validation; the best one's model is saved."""
    return tune_classifier(_labelled(spark, tables_dir), fresh_dir(spark, "tuned_classifier"))


def doubtful_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each sample's label is to a model that never saw it, and the label it suggests."""
    rows = _labelled(spark, tables_dir)
    return judge_labels(rows, ops.ordered_labels(ops.label_dictionary(rows)))


def sample_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each month's new samples are from the labelled ones, per measure."""
    return monthly_drift(_labelled(spark, tables_dir), _new_samples(spark, tables_dir))


def closest_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How close the most similar labelled samples are to each new one, and what they are."""
    return closest_known(_labelled(spark, tables_dir), _new_samples(spark, tables_dir))


_MEASURE_NAMES = ", ".join(MEASURES)
_SQUARES = " + ".join(f"(n.{c} - k.{c}) * (n.{c} - k.{c})" for c in MEASURES)
CLOSEST_SAMPLES_SQL = f"""WITH {SAMPLES_CTE},
pairs AS (
  SELECT sample_id, class, sqrt({_SQUARES}) AS d FROM new_samples n CROSS JOIN (SELECT DISTINCT {_MEASURE_NAMES}, class FROM usable) k
  WHERE {" AND ".join(f"isfinite(n.{c})" for c in MEASURES)}
),
closest AS (SELECT sample_id, min(d) AS distance FROM pairs GROUP BY sample_id),
found AS (
  SELECT sample_id, any_value(distance) AS distance, list_sort(list(DISTINCT class)) AS labels
  FROM pairs JOIN closest USING (sample_id) WHERE d <= distance + 1e-9 GROUP BY sample_id
)
SELECT sample_id, distance, labels FROM new_samples LEFT JOIN found USING (sample_id)"""
NEW_SAMPLE_DRIFT_SQL = f"""WITH {SAMPLES_CTE},
known AS (UNPIVOT (SELECT {_MEASURE_NAMES} FROM usable) ON {_MEASURE_NAMES} INTO NAME measure VALUE v),
new AS (
  SELECT month, measure, v
  FROM (SELECT CAST(date_trunc('month', timezone('UTC', submitted_at)) AS DATE) AS month, {_MEASURE_NAMES} FROM new_samples)
  UNPIVOT INCLUDE NULLS (v FOR measure IN ({_MEASURE_NAMES}))
),
points AS (SELECT DISTINCT measure, v AS x FROM (SELECT measure, v FROM known UNION ALL SELECT measure, v FROM new) WHERE v IS NOT NULL AND NOT isnan(v)),
known_share AS (SELECT measure, x, avg(CAST(v <= x AS INTEGER)) AS share FROM points JOIN known USING (measure) GROUP BY ALL),
new_share AS (SELECT month, measure, x, avg(CAST(v <= x AS INTEGER)) AS share FROM points JOIN new USING (measure) WHERE v IS NOT NULL GROUP BY ALL),
distances AS (SELECT month, measure, max(abs(k.share - n.share)) AS distance FROM known_share k JOIN new_share n USING (measure, x) GROUP BY ALL)
SELECT month, measure, CAST(count(v) AS BIGINT) AS n_new, any_value(distance) AS distance
FROM new LEFT JOIN distances USING (month, measure) GROUP BY month, measure"""
