import os

from tabular_insights.sinks import read_csv_back, write_csv


def test_csv_round_trip_keeps_awkward_text_and_null_rows(spark, tmp_path):
    # Made-up values: commas, quotes, edge spaces, an empty string, a header look-alike, nulls.
    rows = [
        (1, "plain", 1.5),
        (2, "a,b", None),
        (3, 'say "hi"', 2.0),
        (4, " padded ", 1e7),
        (5, "", 0.0),
        (6, "id,name,x", -1.0),
        (None, None, None),
    ]
    df = spark.createDataFrame(rows, "id long, name string, x double")
    path = os.path.join(tmp_path, "out")
    write_csv(df, path)
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    back = read_csv_back(spark, path, "id long, name string, x double").collect()
    assert len(back) == len(rows)
    got = {r.id: (r.name, r.x) for r in back}
    assert got[2] == ("a,b", None) and got[3] == ('say "hi"', 2.0) and got[4] == (" padded ", 1e7)
    assert got[6] == ("id,name,x", -1.0) and got[None] == (None, None)
    assert got[5][1] == 0.0
    with open(os.path.join(path, parts[0]), encoding="utf-8") as fh:
        assert fh.readline() == "id,name,x\n"


def test_csv_without_header_writes_every_row(spark, tmp_path):
    df = spark.createDataFrame([(None,), (2.5,)], "capacity double").repartition(2)
    path = os.path.join(tmp_path, "bare")
    write_csv(df, path, header=False, single_file=False)
    back = sorted((r.capacity for r in read_csv_back(spark, path, "capacity double", header=False).collect()), key=lambda v: (v is None, v))
    assert back == [2.5, None]
