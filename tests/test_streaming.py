"""Streaming reports over landing folders built by the tests, including a restart."""

import datetime as dt
import os
import time

import pytest

from tabular_insights.streaming import baskets as sb
from tabular_insights.streaming import listings as sl
from tabular_insights.streaming import latest_version, read_landing, read_snapshot
from tabular_insights.streaming.runner import KEPT_VERSIONS, snapshot_publisher

SCHEMA = "line_id long, store_code string, bought_at timestamp, received_at timestamp, line string"


def ts(day, hour=0):
    return dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc)


# Made-up arrival batches: line 2 is re-delivered in the next batch and line 1 much later;
# line 4 arrives a week after its purchase day.
BATCHES = [
    [(1, "S1", ts(1), ts(1, 1), "a,b"), (2, "S1", ts(1), ts(1, 2), "a,a\r")],
    [(2, "S1", ts(1), ts(1, 2), "a,a\r"), (3, "S2", ts(2), ts(2, 1), '"b,c",')],
    [(4, "S2", ts(1), ts(8), "c"), (5, "S2", None, ts(8, 1), "")],
    [(1, "S1", ts(1), ts(1, 1), "a,b"), (6, "S1", ts(9), ts(9, 1), "d")],
]


def land(spark, folder, batches, start=0):
    for i, rows in enumerate(batches, start):
        path = os.path.join(folder, f"batch-{i:03d}")
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            stamp = time.time() - 1000 + i
            os.utime(os.path.join(path, f), (stamp, stamp))


@pytest.fixture()
def landing(spark, tmp_path):
    folder = str(tmp_path / "landing")
    os.makedirs(folder)
    return folder


def files_stream(spark, folder):
    return read_landing(spark, folder + "/*", spark.createDataFrame([], SCHEMA).schema, files_per_batch=1)


def test_product_frequency_survives_restart(spark, landing, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    land(spark, landing, BATCHES[:2])
    sb.product_frequency(files_stream(spark, landing), out, ckpt)
    assert {r["product"]: r.n for r in read_snapshot(spark, out).collect()} == {"a": 3, "b": 1, "b,c": 1, "": 1}
    land(spark, landing, BATCHES[2:], start=2)
    sb.product_frequency(files_stream(spark, landing), out, ckpt)
    got = {r["product"]: r.n for r in read_snapshot(spark, out).collect()}
    assert got == {"a": 3, "b": 1, "b,c": 1, "": 1, "c": 1, "d": 1}


def test_ingest_writes_each_line_once(spark, landing, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    land(spark, landing, BATCHES)
    sb.ingest_baskets(files_stream(spark, landing), out, ckpt)
    sb.ingest_baskets(files_stream(spark, landing), out, ckpt)
    rows = {r.line_id: r["items"] for r in read_snapshot(spark, out).collect()}
    assert read_snapshot(spark, out).count() == 6
    assert rows[2] == ["a", "a"] and rows[3] == ["b,c", ""] and rows[5] == []


def test_daily_counts_take_late_lines(spark, landing, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    land(spark, landing, BATCHES)
    sb.daily_product_counts(files_stream(spark, landing), out, ckpt)
    got = {(r.window_start.date(), r["product"]): r.n for r in read_snapshot(spark, out).collect()}
    assert got[(dt.date(2026, 1, 1), "c")] == 1 and got[(dt.date(2026, 1, 1), "a")] == 3


def test_top_products_and_stores(spark, landing, tmp_path):
    land(spark, landing, BATCHES)
    sb.top_products(files_stream(spark, landing), str(tmp_path / "top"), str(tmp_path / "c1"), k=2)
    top = read_snapshot(spark, str(tmp_path / "top")).orderBy("rank").collect()
    assert [(r["product"], r.n, r["rank"]) for r in top] == [("a", 3, 1), ("", 1, 2)]
    sb.baskets_by_store(files_stream(spark, landing), str(tmp_path / "st"), str(tmp_path / "c2"))
    stores = {r.store_code: (r.n_baskets, r.n_items) for r in read_snapshot(spark, str(tmp_path / "st")).collect()}
    assert stores == {"S1": (3, 5), "S2": (3, 3)}
    sb.distinct_products(files_stream(spark, landing), str(tmp_path / "dp"), str(tmp_path / "c3"))
    seen = {r["product"]: r.first_seen for r in read_snapshot(spark, str(tmp_path / "dp")).collect()}
    assert set(seen) == {"a", "b", "b,c", "", "c", "d"}
    assert seen["a"] == ts(1, 1).replace(tzinfo=None) or seen["a"].astimezone(dt.timezone.utc) == ts(1, 1)


LISTING_SCHEMA = "listing_id long, price double, review_scores_rating double, accommodates double"


def test_listing_streams(spark, tmp_path):
    folder = str(tmp_path / "listings")
    rows = [[(1, 10.0, 90.0, 2.0), (2, None, 80.0, 3.0)], [(1, 10.0, 90.0, 2.0), (3, 10.0, 90.0, None)]]
    for i, batch in enumerate(rows):
        spark.createDataFrame(batch, LISTING_SCHEMA).coalesce(1).write.parquet(f"{folder}/b{i}")
    schema = spark.createDataFrame([], LISTING_SCHEMA).schema
    sl.price_summary(read_landing(spark, folder + "/*", schema, files_per_batch=1), str(tmp_path / "p"), str(tmp_path / "cp"))
    p = read_snapshot(spark, str(tmp_path / "p")).first()
    assert (p.min_price, p.max_price, p.row_count) == (10.0, 10.0, 2)
    sl.capacity_by_price_rating(read_landing(spark, folder + "/*", schema, files_per_batch=1), str(tmp_path / "g"), str(tmp_path / "cg"))
    groups = {(r.price, r.review_scores_rating): r.capacity for r in read_snapshot(spark, str(tmp_path / "g")).collect()}
    assert groups == {(10.0, 90.0): 2.0, (None, 80.0): 3.0}


def test_copies_are_dropped_in_any_arrival_order(spark, landing, tmp_path):
    # Made-up batches where an original lands long after lines received later than it.
    batches = [
        [(10, "S1", ts(5), ts(5, 1), "x")],
        [(11, "S1", ts(9), ts(9, 1), "y")],
        [(12, "S1", ts(1), ts(1, 1), "z"), (10, "S1", ts(5), ts(5, 1), "x")],
    ]
    land(spark, landing, batches)
    sb.product_frequency(files_stream(spark, landing), str(tmp_path / "exact"), str(tmp_path / "c1"))
    exact = {r["product"]: r.n for r in read_snapshot(spark, str(tmp_path / "exact")).collect()}
    assert exact == {"x": 1, "y": 1, "z": 1}
    sb.product_frequency(files_stream(spark, landing), str(tmp_path / "bounded"), str(tmp_path / "c2"), lateness="1 day")
    bounded = {r["product"]: r.n for r in read_snapshot(spark, str(tmp_path / "bounded")).collect()}
    assert bounded == {"x": 1, "y": 1}


def test_hourly_counts_finalise_behind_the_watermark(spark, landing, tmp_path):
    # Made-up batches. The watermark trails the latest purchase time by two hours; a batch
    # judges lateness by the watermark reached at the end of the batch before it. The hour from
    # 01:00 closes at the end of the third batch, so the 01:40 line in the fourth is dropped.
    def at(h, m):
        return dt.datetime(2026, 1, 3, h, m, tzinfo=dt.timezone.utc)

    batches = [
        [(1, "S1", at(1, 10), at(1, 11), "a"), (2, "S1", at(1, 20), at(1, 21), "b")],
        [(3, "S1", at(5, 30), at(5, 31), "y")],
        [(5, "S1", at(4, 10), at(6, 1), "x")],
        [(4, "S1", at(1, 40), at(6, 5), "a"), (6, "S1", at(9, 0), at(9, 1), "z")],
    ]
    land(spark, landing, batches)
    out = str(tmp_path / "hourly")
    sb.hourly_product_counts(files_stream(spark, landing), out, str(tmp_path / "ckpt"))
    got = {(r.window_start.hour, r["product"]): r.n for r in read_snapshot(spark, out).collect()}
    assert got == {(1, "a"): 1, (1, "b"): 1, (4, "x"): 1, (5, "y"): 1}


def test_stream_basket_report_outputs(spark, landing, tmp_path):
    land(spark, landing, BATCHES)
    out = str(tmp_path / "report")
    sb.basket_report(files_stream(spark, landing), out, str(tmp_path / "ckpt"), k=2)
    out = latest_version(spark, out)
    products = sorted(r.value for r in spark.read.text(f"{out}/products.txt").collect())
    assert products == sorted(["a", "b", "b,c", "", "c", "d"])
    assert [r.value for r in spark.read.text(f"{out}/product_count.txt").collect()] == ["Count:", "6"]
    top = read_snapshot(spark, f"{out}/top_products").orderBy("rank").collect()
    assert [(r["product"], r.n) for r in top] == [("a", 3), ("", 1)]


def test_scoring_stream_scores_each_sample_once_across_restarts(spark, tmp_path):
    import numpy as np

    from tabular_insights.operators.softmax import SoftmaxModel
    from tabular_insights.streaming import samples as ss

    # A made-up two-class model on two measures and made-up submissions, one with a missing measure.
    model = SoftmaxModel(["low", "high"], ["a", "b"], np.array([[-1.0, 0.0], [1.0, 0.0]]), np.array([0.0, 0.0]))
    schema = "sample_id long, a double, b double, submitted_at timestamp"
    folder = str(tmp_path / "samples")
    batches = [[(1, -2.0, 0.0, ts(1)), (2, 3.0, 1.0, ts(1))], [(3, None, 1.0, ts(2))], [(4, 5.0, 0.0, ts(3))]]

    def land_samples(rows, i):
        path = f"{folder}/b{i}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (time.time() - 1000 + i,) * 2)

    stream_schema = spark.createDataFrame([], schema).schema
    out, ckpt = str(tmp_path / "scored"), str(tmp_path / "ckpt")
    for i, rows in enumerate(batches[:2]):
        land_samples(rows, i)
    ss.score_new_samples(model, read_landing(spark, folder + "/*", stream_schema, files_per_batch=1), out, ckpt)
    land_samples(batches[2], 2)
    ss.score_new_samples(model, read_landing(spark, folder + "/*", stream_schema, files_per_batch=1), out, ckpt)
    got = {r.sample_id: r.prediction for r in read_snapshot(spark, out).collect()}
    assert read_snapshot(spark, out).count() == 4
    assert got == {1: 0.0, 2: 1.0, 3: None, 4: 1.0}


def test_listing_summary_resumes_without_recounting(spark, tmp_path):
    # Made-up listing batches; listing 1 is stored again after the restart.
    folder = str(tmp_path / "listings")
    schema = spark.createDataFrame([], LISTING_SCHEMA).schema
    out, ckpt = str(tmp_path / "summary"), str(tmp_path / "ckpt")
    spark.createDataFrame([(1, 10.0, 90.0, 2.0), (2, 30.0, 80.0, 3.0)], LISTING_SCHEMA).coalesce(1).write.parquet(f"{folder}/b0")
    sl.price_summary(read_landing(spark, folder + "/*", schema, files_per_batch=1), out, ckpt)
    spark.createDataFrame([(1, 10.0, 90.0, 2.0), (3, None, 70.0, 1.0)], LISTING_SCHEMA).coalesce(1).write.parquet(f"{folder}/b1")
    sl.price_summary(read_landing(spark, folder + "/*", schema, files_per_batch=1), out, ckpt)
    row = read_snapshot(spark, out).first()
    assert (row.min_price, row.max_price, row.row_count) == (10.0, 30.0, 2)


def test_readers_keep_the_last_report_while_a_new_one_fails(spark, tmp_path):
    out = str(tmp_path / "report")
    publish = snapshot_publisher(out)
    publish(spark.range(3), 0)
    before = read_snapshot(spark, out)
    failing = spark.range(100, numPartitions=4).selectExpr("if(id = 99, raise_error('made up'), id) AS id")
    with pytest.raises(Exception, match="made up"):
        publish(failing, 1)
    # A version that a crash left half written.
    spark.range(9).write.parquet(f"{out}/version-{time.time_ns():020d}")
    assert read_snapshot(spark, out).count() == 3
    for n in range(4, 4 + KEPT_VERSIONS - 1):
        publish(spark.range(n), n)
        assert read_snapshot(spark, out).count() == n
    assert before.count() == 3
    mine = latest_version(spark, out)
    snapshot_publisher(out)(spark.range(1), 0)
    assert read_snapshot(spark, out).count() == 1 and os.path.exists(mine)
    publish(spark.range(2), 9)
    assert len([v for v in os.listdir(out) if os.path.exists(f"{out}/{v}/_PUBLISHED")]) == KEPT_VERSIONS + 1
