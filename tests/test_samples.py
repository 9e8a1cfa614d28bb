import hashlib

from tabular_insights.operators import samples as ops
from tabular_insights.sources import sample_rows, sample_rows_inferred

# Made-up sample CSV lines covering the dirty forms the reader must handle.
LINES = [
    (1, "5.1,3.5,1.4,0.2,Vexa-lutea"),
    (2, ""),
    (3, "?,3.4,1.6,0.1,Vexa-lutea"),
    (4, " 6.8,2.9,4.6, 2.1,Vexa-purpurea "),
    (5, "4.4,3.3,1.3,0.1"),
    (6, "4.7,3.6,1.7,0.1,Vexa-lutea,extra"),
    (7, "5,5.10,NA,n/a,"),
    (8, "nan,-,5..1,1e5,x"),
    (9, "+1.5,.5,2.,0,vexa-lutea"),
]


def test_read_sample_csv(spark):
    df = sample_rows(spark.createDataFrame(LINES, "line_id long, line string"))
    rows = {r.line_id: tuple(r)[1:] for r in df.collect()}
    assert 2 not in rows and len(rows) == 8
    assert rows[1] == (5.1, 3.5, 1.4, 0.2, "Vexa-lutea")
    assert rows[3] == (None, 3.4, 1.6, 0.1, "Vexa-lutea")
    assert rows[4] == (6.8, 2.9, 4.6, 2.1, "Vexa-purpurea ")
    assert rows[5] == (4.4, 3.3, 1.3, 0.1, None)
    assert rows[6] == (4.7, 3.6, 1.7, 0.1, "Vexa-lutea")
    assert rows[7] == (5.0, 5.1, None, None, None)
    assert rows[8] == (None, None, None, None, "x")
    assert rows[9] == (1.5, 0.5, 2.0, 0.0, "vexa-lutea")
    counts = ops.sample_count(df).first()
    assert (counts.n_rows, counts.n_usable) == (8, 4)


def test_inferred_types(spark):
    df = sample_rows_inferred(spark.createDataFrame(LINES[:2] + LINES[4:6], "line_id long, line string"))
    types = dict(df.dtypes)
    assert types["sepal_length"] == "double" and types["class"] == "string"
    dirty = sample_rows_inferred(spark.createDataFrame(LINES, "line_id long, line string"))
    assert dict(dirty.dtypes)["sepal_length"] == "string"


def test_label_dictionary_ties_by_code_point(spark):
    df = spark.createDataFrame([(x,) for x in ["z", "z", "c", "b", "B"]], "label string")
    rows = ops.label_dictionary(df).orderBy("label_index").collect()
    assert [(r.label, r.label_index, r.n) for r in rows] == [("z", 0.0, 2), ("B", 1.0, 1), ("b", 2.0, 1), ("c", 3.0, 1)]


def test_keyed_split_matches_md5(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "line_id")
    got = {r.line_id: r.is_train for r in ops.keyed_split(df).collect()}
    for key, flag in got.items():
        h = int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16)
        assert flag == (h % 100 < 80)
    again = {r.line_id: r.is_train for r in ops.keyed_split(df.repartition(7)).collect()}
    assert again == got


def test_random_split_is_complete_and_seeded(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "line_id").coalesce(3)
    a = ops.random_split(df).collect()
    b = ops.random_split(df).collect()
    assert len(a) == 5000 and a == b
    share = sum(r.is_train for r in a) / 5000
    assert abs(share - 0.8) <= 4 * (0.16 / 5000) ** 0.5


def test_a_line_break_makes_a_measure_no_number(spark):
    lines = spark.createDataFrame([(1, "5.1\r,3.5,1.4,0.2,x")], "line_id bigint, line string")
    row = sample_rows(lines).first()
    assert row.sepal_length is None and row.sepal_width == 3.5
