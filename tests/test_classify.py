import os

import numpy as np
import pytest

from tabular_insights.config import read_table
from tabular_insights.operators import classify
from tabular_insights.operators import samples as ops
from tabular_insights.operators.softmax import SoftmaxModel
from tabular_insights.sources import sample_rows
from tabular_insights.sources.samples import MEASURES


@pytest.fixture(scope="module")
def labelled(spark, data_dir):
    rows = ops.usable(sample_rows(read_table(spark, os.path.join(data_dir, "sf0.01"), "sample_lines")))
    rows = rows.withColumnRenamed("class", "label").cache()
    labels = ops.ordered_labels(ops.label_dictionary(rows))
    pdf = rows.toPandas()
    x = pdf[MEASURES].to_numpy(dtype=float)
    y = np.eye(len(labels))[[labels.index(v) for v in pdf["label"]]]
    return rows, labels, x, y


def gradients(model, x, y):
    z = x @ model.weights.T + model.intercepts
    z -= z.max(axis=1, keepdims=True)
    p = np.exp(z)
    p /= p.sum(axis=1, keepdims=True)
    return (p - y).T @ x / len(x), (p - y).mean(axis=0), p


def test_l1_optimality(labelled):
    rows, labels, x, y = labelled
    model = classify.fit_l1(rows, labels)
    assert model.iterations <= 100 and model.converged
    g, gb, _ = gradients(model, x, y)
    gs = g / x.std(axis=0, ddof=1)
    w = model.weights
    assert np.all(np.abs(gs + 0.001 * np.sign(w))[w != 0] <= 1e-6)
    assert np.all(np.abs(gs)[w == 0] <= 0.001 + 1e-6)
    assert np.all(np.abs(gb) <= 1e-6)


def test_l2_optimality(labelled):
    rows, labels, x, y = labelled
    model = classify.fit_l2(rows, labels)
    g, gb, _ = gradients(model, x, y)
    lam = 1.0 / (1e5 * len(x))
    assert np.all(np.abs(g + lam * model.weights) <= 1e-8)
    assert np.all(np.abs(gb) <= 1e-8)
    assert abs(model.intercepts.sum()) < 1e-9


def test_predictions_follow_the_model(spark, labelled):
    rows, labels, x, y = labelled
    model = classify.fit_l1(rows, labels)
    scored = classify.predict_with_probability(model, rows).select("label_index", "probability", "prediction").collect()
    _, _, p = gradients(model, x, y)
    assert [r.prediction for r in scored] == list(p.argmax(axis=1).astype(float))
    assert all(abs(sum(r.probability) - 1) < 1e-9 for r in scored)
    assert np.mean([r.prediction == r.label_index for r in scored]) >= 0.9
    probes = spark.createDataFrame([(5.1, 3.5, 1.4, None), (5.1, 3.5, 1.4, 0.2)], ", ".join(f"{c} double" for c in MEASURES))
    named = classify.predict_names(model, probes).collect()
    assert named[0].prediction is None and named[0].predicted_class is None
    assert named[1].predicted_class == labels[int(named[1].prediction)]


def test_label_without_rows_gets_no_probability(spark, labelled):
    rows, labels, x, y = labelled
    ghost = labels + ["ghost"]
    model = classify.fit_l1(rows, ghost)
    assert model.converged and model.iterations <= 100
    assert model.intercepts[-1] == -np.inf and np.all(model.weights[-1] == 0)
    assert np.all(np.isfinite(model.intercepts[:-1]))
    scored = classify.predict_with_probability(model, rows).select("probability", "prediction").collect()
    assert all(r.probability[-1] == 0.0 for r in scored)
    assert all(r.prediction < len(labels) for r in scored)
    warm = classify.fit_l1(rows, ghost, start=model)
    assert warm.converged and np.allclose(warm.weights[:-1], model.weights[:-1], atol=1e-8)


def test_scoring_five_hundred_labels(spark):
    rng = np.random.default_rng(4)
    model = SoftmaxModel([f"label {i}" for i in range(500)], ["a", "b"], rng.normal(size=(500, 2)), rng.normal(size=500))
    rows = model.transform(spark.createDataFrame([(0.5, 2.0), (-1.0, 0.1)], "a double, b double"), probability=True).collect()
    for r in rows:
        z = np.exp(model.weights @ [r.a, r.b] + model.intercepts)
        assert np.allclose(r.probability, z / z.sum()) and r.prediction == z.argmax()
