"""The classifier jobs.

``flower_classifier`` is the project's job: read labelled samples, index labels on all usable
rows, split 80/20, fit and score a trial model, refit on everything, classify new samples and
write their class index as one CSV file with the header ``Class``.

``prototype_classifier`` recasts the single-machine prototype for the cluster: a nearly
unpenalised logistic regression on raw measures that names the predicted class.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_insights.operators.classify import fit_l1, fit_l2, predict, predict_names, predict_with_probability
from tabular_insights.operators.samples import (
    keyed_split,
    label_dictionary,
    ordered_labels,
    random_split,
    sample_count,
    split_sizes,
    usable,
)
from tabular_insights.sinks import write_csv

log = logging.getLogger(__name__)


@dataclass
class ClassifierRun:
    """What a classifier run reports besides its predictions."""

    n_rows: int = 0
    n_usable: int = 0
    n_train: int = 0
    n_test: int = 0
    test_accuracy: float | None = None
    labels: list[str] = field(default_factory=list)


def _labelled(samples: DataFrame) -> DataFrame:
    return usable(samples).withColumnRenamed("class", "label")


def flower_classifier(
    samples: DataFrame, new_samples: DataFrame, predictions_path: str, seed: int = 42, train_percent: int = 80
) -> tuple[DataFrame, ClassifierRun]:
    """Run the project's classifier job; returns (``sample_id``, ``Class``) and a run report.

    ``samples`` are typed sample rows (see :func:`tabular_insights.sources.sample_rows`). Rows with
    a ``line_id`` are split by it; rows read from plain files have none and are split at random.
    Usable rows feed the label count, the trial fit and the final fit, so they are persisted
    for the length of the job.
    """
    run = ClassifierRun()
    counts = sample_count(samples).first()
    run.n_rows, run.n_usable = counts["n_rows"], counts["n_usable"]
    log.info("samples read: %d, usable: %d, left out: %d", run.n_rows, run.n_usable, run.n_rows - run.n_usable)

    rows = _labelled(samples).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        run.labels = ordered_labels(label_dictionary(rows))
        if "line_id" in rows.columns:
            flagged = keyed_split(rows, seed=seed, train_percent=train_percent)
        else:
            flagged = random_split(rows, train_percent / 100, seed)
        sizes = split_sizes(flagged).first()
        run.n_train, run.n_test = sizes["n_train"], sizes["n_test"]
        log.info("split: %d training rows, %d test rows", run.n_train, run.n_test)

        trial = fit_l1(flagged.where("is_train"), run.labels)
        scored = predict_with_probability(trial, flagged.where(~F.col("is_train")))
        hits = scored.agg(F.avg((F.col("prediction") == F.col("label_index")).cast("double")).alias("acc")).first()
        run.test_accuracy = hits["acc"]
        log.info("trial model accuracy on test rows: %s", run.test_accuracy)

        final = fit_l1(rows, run.labels, start=trial)
        log.info("final model: %d passes (trial model: %d)", final.iterations, trial.iterations)
    finally:
        rows.unpersist()

    predictions = predict(final, new_samples).select("sample_id", F.col("prediction").alias("Class"))
    write_csv(predictions.select("Class"), predictions_path)
    return predictions, run


def prototype_classifier(samples: DataFrame, new_samples: DataFrame) -> DataFrame:
    """Fit the nearly unpenalised L2 model on all usable rows and name the class of new samples."""
    rows = _labelled(samples).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        labels = ordered_labels(label_dictionary(rows))
        model = fit_l2(rows, labels)
    finally:
        rows.unpersist()
    return predict_names(model, new_samples).select("sample_id", "predicted_class")
