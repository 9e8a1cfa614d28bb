"""File readers: plain text, ragged CSV, typed CSV, CSV with inferred types, literal rows."""

import os

import numpy as np

from tabular_insights.operators.softmax import SoftmaxModel
from tabular_insights.sources import from_rows, read_baskets, read_csv, read_csv_inferred, read_lines


def write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_read_lines_keeps_blank_lines(spark, tmp_path):
    path = os.path.join(tmp_path, "lines.txt")
    write(path, "a,b\r\nc\n\nd\n")
    assert [r.value for r in read_lines(spark, path).collect()] == ["a,b", "c", "", "d"]


def test_read_baskets_from_a_ragged_file(spark, tmp_path):
    path = os.path.join(tmp_path, "baskets.csv")
    # Made-up basket file: a narrow first row, a wider row, a blank line and quoted fields.
    write(path, 'a,b\r\nc ,d,e,a\n\n"x,y",z\na,,a,\n"q ""r""",s\n')
    got = [r["items"] for r in read_baskets(spark, path).collect()]
    assert got == [["a", "b"], ["c ", "d", "e", "a"], [], ["x,y", "z"], ["a", "", "a", ""], ['q "r"', "s"]]


def test_read_csv_with_a_declared_schema(spark, tmp_path):
    path = os.path.join(tmp_path, "typed.csv")
    write(path, "1.0,a\nbad,b\n2.0\n\n")
    rows = [tuple(r) for r in read_csv(spark, path, "x double, y string").collect()]
    assert rows == [(1.0, "a"), (None, "b"), (2.0, None)]


def test_read_csv_with_inferred_types(spark, tmp_path):
    path = os.path.join(tmp_path, "iris.csv")
    write(path, "5.1,3.5,1.4,0.2,Iris-setosa\n6.2,3.4,5.4,2.3,Iris-virginica\n\n")
    df = read_csv_inferred(spark, path)
    assert df.columns == ["sepal_length", "sepal_width", "petal_length", "petal_width", "class"]
    assert dict(df.dtypes)["sepal_length"] == "double" and dict(df.dtypes)["class"] == "string"
    assert df.count() == 2


def test_literal_rows(spark):
    df = from_rows(spark, [(5.1, 3.5), (6.2, 3.4)], "a double, b double")
    assert [tuple(r) for r in df.collect()] == [(5.1, 3.5), (6.2, 3.4)]


def test_model_round_trip(spark, tmp_path):
    model = SoftmaxModel(["x", "y"], ["a", "b"], np.array([[1.0, -2.0], [-1.0, 2.0]]), np.array([0.5, -0.5]))
    path = os.path.join(tmp_path, "model")
    model.save(spark, path)
    back = SoftmaxModel.load(spark, path)
    assert back.labels == ["x", "y"] and back.features == ["a", "b"]
    assert np.array_equal(back.weights, model.weights) and np.array_equal(back.intercepts, model.intercepts)
    probe = spark.createDataFrame([(1.0, 0.0), (0.0, 1.0)], "a double, b double")
    assert [r.prediction for r in back.transform(probe).collect()] == [0.0, 1.0]
