"""Cross-validation against models fitted one by one."""

import hashlib

import numpy as np
import pytest

from tabular_insights.operators import samples as ops
from tabular_insights.operators import softmax
from tabular_insights.operators.classify import fit_l1
from tabular_insights.operators.softmax import SoftmaxModel
from tabular_insights.plans.classifier_tuning import tune_classifier
from tabular_insights.operators.tuning import cross_validate, judge_labels
from tabular_insights.sources.samples import MEASURES


@pytest.fixture(scope="module")
def rows(spark):
    """Three overlapping clusters, and one label that a single row has."""
    rng = np.random.default_rng(2)
    own = rng.integers(0, 3, 400)
    x = np.round(rng.normal(size=(400, 4)) + own[:, None], 1)
    data = [(i, *v, f"kind {k}") for i, (v, k) in enumerate(zip(x.tolist(), own.tolist()))] + [(400, 9.0, 9.0, 9.0, 9.0, "rare")]
    return spark.createDataFrame(data, f"line_id bigint, {', '.join(f'{c} double' for c in MEASURES)}, label string")


def test_scores_of_unseen_rows(spark, rows, out_dir, monkeypatch):
    passes = []
    counted = softmax._pass
    monkeypatch.setattr(softmax, "_pass", lambda *args: passes.append(len(args[2])) or counted(*args))
    penalties = (0.001, 0.1)
    report = {r.penalty: r for r in tune_classifier(rows, f"{out_dir}/model", penalties).collect()}
    assert passes[0] == 10 and len(passes) < 60
    labels = ops.ordered_labels(ops.label_dictionary(rows))
    held = rows.toPandas()
    fold = np.array([int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 5 for i in held["line_id"]])
    for penalty in penalties:
        right, losses = 0, []
        for f in range(5):
            seen = spark.createDataFrame(held[fold != f])
            model = fit_l1(seen, labels, reg=penalty)
            z = held[MEASURES][fold == f].to_numpy() @ model.weights.T + model.intercepts
            own = np.array([labels.index(v) for v in held["label"][fold == f]])
            right += (z.argmax(axis=1) == own).sum()
            loss = np.logaddexp.reduce(z, axis=1) - z[np.arange(len(own)), own]
            losses += loss[np.isfinite(loss)].tolist()
        assert len(losses) == 400
        assert report[penalty].accuracy == right / 401 and report[penalty].log_loss == pytest.approx(np.mean(losses), abs=1e-8)
    best = min(report.values(), key=lambda r: r.log_loss)
    assert [r.penalty for r in report.values() if r.is_best] == [best.penalty]
    saved, again = SoftmaxModel.load(spark, f"{out_dir}/model"), fit_l1(rows, labels, reg=best.penalty)
    assert saved.labels == labels and np.allclose(saved.weights, again.weights, atol=1e-8)


def test_labels_judged_by_models_that_never_saw_them(spark, rows):
    labels = ops.ordered_labels(ops.label_dictionary(rows))
    judged = {r.line_id: r for r in judge_labels(rows, labels).collect()}
    held = rows.toPandas()
    fold = np.array([int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 5 for i in held["line_id"]])
    for f in range(5):
        model = fit_l1(spark.createDataFrame(held[fold != f]), labels)
        z = held[MEASURES][fold == f].to_numpy() @ model.weights.T + model.intercepts
        p = np.exp(z - np.logaddexp.reduce(z, axis=1)[:, None])
        for i, name, own in zip(held["line_id"][fold == f], held["label"][fold == f], p):
            assert judged[i].label == name and judged[i].suggested_label == labels[own.argmax()]
            assert judged[i].own_probability == pytest.approx(own[labels.index(name)], abs=1e-7)
    assert len(judged) == 401 and judged[400].own_probability == 0


def test_labels_without_other_rows(rows):
    one = rows.where("line_id = 7")
    assert [(r.own_probability, r.suggested_label) for r in judge_labels(one, ops.ordered_labels(ops.label_dictionary(one))).collect()] == [(None, None)]
    assert judge_labels(rows.limit(0), []).isEmpty()


def test_no_rows(rows, out_dir):
    assert cross_validate(rows.limit(0), []).isEmpty()
    assert [(r.accuracy, r.is_best) for r in tune_classifier(rows.limit(0), out_dir).collect()] == [(None, False)] * 4
