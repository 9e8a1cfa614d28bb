import json
import os

from tabular_insights.__main__ import main


def test_listing_report_from_the_command_line(spark, data_dir, tmp_path, capsys):
    out = str(tmp_path / "listings")
    main(["listing-report", "--tables", os.path.join(data_dir, "sf0.001"), "--out", out])
    summary = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert set(summary) == {"min_price", "max_price", "row_count", "avg_bathrooms", "avg_bedrooms", "capacity"}
    assert sorted(os.listdir(out)) == ["capacity", "premium_averages", "price_summary"]


def test_flower_classifier_from_the_command_line(spark, data_dir, tmp_path, capsys):
    out = str(tmp_path / "flowers")
    main(["flower-classifier", "--tables", os.path.join(data_dir, "sf0.001"), "--out", out])
    run = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert run["n_usable"] == run["n_train"] + run["n_test"] and run["test_accuracy"] >= 0.9
    part = [f for f in os.listdir(os.path.join(out, "predictions")) if f.startswith("part-")]
    assert len(part) == 1
    with open(os.path.join(out, "predictions", part[0])) as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "Class" and len(lines) == 1 + spark.read.parquet(os.path.join(data_dir, "sf0.001", "new_samples.parquet")).count()


def test_any_batch_query_from_the_command_line(spark, data_dir, tmp_path, capsys):
    out = str(tmp_path / "top")
    main(["query", "top_products", "--tables", os.path.join(data_dir, "sf0.001"), "--out", out])
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert report["rows"] == 5
    assert [r["rank"] for r in spark.read.parquet(out).orderBy("rank").collect()] == [1, 2, 3, 4, 5]
