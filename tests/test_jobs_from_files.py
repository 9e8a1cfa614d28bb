"""Whole jobs that start from plain files without line ids."""

import pytest

from tabular_insights.plans import sample_queries as sq
from tabular_insights.plans.basket_report import BasketOutputs, basket_report_from_text
from tabular_insights.plans.flower_classifier import flower_classifier
from tabular_insights.sources import read_lines, read_samples


def write(path, text):
    path.write_text(text, encoding="utf-8", newline="")
    return str(path)


def test_basket_report_from_a_ragged_file(spark, tmp_path):
    # Made-up baskets: a repeated line, a blank one, quoted fields and a repeated product.
    path = write(tmp_path / "baskets.csv", 'milk,bread\r\nmilk,bread\n\n"a, b",milk,milk\n,bread,tea,"it""s"\n')
    outputs = BasketOutputs.under(str(tmp_path / "out"))
    top = basket_report_from_text(spark, path, outputs)
    assert sorted((-r.n, r.product) for r in top.collect()) == [(-4, "milk"), (-3, "bread"), (-1, ""), (-1, "a, b"), (-1, 'it"s')]
    assert sorted(r.value for r in read_lines(spark, outputs.products).collect()) == ["", "a, b", "bread", 'it"s', "milk", "tea"]
    assert [r.value for r in read_lines(spark, outputs.count).collect()] == ["Count:", "6"]
    assert [r.value for r in read_lines(spark, outputs.top).collect()][:2] == ["('milk', 4)", "('bread', 3)"]
    with pytest.raises(Exception, match="(?i)exist"):
        basket_report_from_text(spark, path, outputs)


def test_classifier_from_a_headerless_file(spark, tmp_path):
    # Made-up measures of two classes, with lines that are dirty on purpose.
    lines = [f"{i % 9 / 10 + 1},{i % 7 / 10},1.{i % 5},0.2,small" for i in range(120)]
    lines += [f"{i % 9 / 10 + 6},{i % 7 / 10},5.{i % 5},2.2,large" for i in range(80)]
    path = write(tmp_path / "samples.csv", "\n".join([*lines, "", "1e5,1,1,1,small", "1,2,3,4"]) + "\n")
    new = spark.createDataFrame([(1, 1.2, 0.3, 1.1, 0.2), (2, 6.4, 0.3, 5.2, 2.2), (3, None, 0.3, 5.2, 2.2)], "sample_id bigint, sepal_length double, sepal_width double, petal_length double, petal_width double")
    predictions, run = flower_classifier(read_samples(spark, path), new, str(tmp_path / "predictions"))
    assert {r.sample_id: r.Class for r in predictions.collect()} == {1: 0.0, 2: 1.0, 3: None}
    assert (run.n_rows, run.n_usable, run.labels, run.test_accuracy) == (202, 200, ["small", "large"], 1.0)
    assert run.n_train + run.n_test == 200 and 130 <= run.n_train <= 185


def test_metrics_follow_from_the_scores(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    scores = [(r.label_index, r.prediction) for r in sq.holdout_scores(spark, folder).collect()]
    rows = sq.holdout_metrics(spark, folder).collect()
    assert {r.label: r.label_index for r in rows} == {r.label: r.label_index for r in sq.label_index(spark, folder).collect()}
    for r in rows:
        n_test, n_predicted = (sum(s[i] == r.label_index for s in scores) for i in (0, 1))
        n_correct = scores.count((r.label_index, r.label_index))
        assert (r.n_test, r.n_predicted, r.n_correct) == (n_test, n_predicted, n_correct)
        assert r.precision == (n_correct / n_predicted if n_predicted else None)
        assert r.recall == (n_correct / n_test if n_test else None)
        assert r.f1 == (2 * n_correct / (n_test + n_predicted) if n_test + n_predicted else None)
