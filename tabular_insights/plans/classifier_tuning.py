"""Choose the classifier's penalty, and fit the final model with it."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from tabular_insights.operators.classify import fit_l1
from tabular_insights.operators.samples import label_dictionary, ordered_labels
from tabular_insights.operators.tuning import PENALTIES, cross_validate


def tune_classifier(rows: DataFrame, model_path: str, penalties: tuple[float, ...] = PENALTIES) -> DataFrame:
    """Cross-validate every penalty on usable ``rows``, fit all of them with the best and save that model.

    Returns penalty, accuracy, log_loss and is_best. The best penalty has the lowest log loss,
    or is the largest of several that have it. Without any scored rows there is none, and no model.
    """
    spark = rows.sparkSession
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        labels = ordered_labels(label_dictionary(rows))
        scores = {r["penalty"]: (r["accuracy"], r["log_loss"]) for r in cross_validate(rows, labels, penalties).collect()}
        ranked = sorted((loss, -p) for p, (_, loss) in scores.items() if loss is not None)
        best = -ranked[0][1] if ranked else None
        if best is not None:
            fit_l1(rows, labels, reg=best).save(spark, model_path)
    finally:
        rows.unpersist()
    report = [(p, *scores.get(p, (None, None)), p == best) for p in penalties]
    return spark.createDataFrame(report, "penalty double, accuracy double, log_loss double, is_best boolean")
