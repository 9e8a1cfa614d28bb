"""Tokenizing against the public libraries, and vector search against brute force."""

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabular_insights.config import read_table
from tabular_insights.llm.common import tokenizer_file
from tabular_insights.llm.distinct_word_bpe import SPLIT_PATTERN, decode_documents, encode_documents, rank_encoding
from tabular_insights.llm import projection_forest, voronoi_search
from tabular_insights.llm.projection_forest import nearest_by_cosine
from tabular_insights.llm.token_counts import count_tokens
from tabular_insights.llm.token_files import FrameFile, read_token_files, write_token_files
from tabular_insights.llm.voronoi_search import largest_inner_products
from tabular_insights.llm.word_tokens import WordTokenizer

# Made up to hold every kind of white space, sign, case and letter that tokenizers treat apart.
ODD = [
    None, "", "  \n", "a <|endoftext|>b", "Y's İstanbul ΣΑΣ  don'T 12²3 ", " x　y <", "a\x1cb\x85c ß ẞ é ́a",
    "日本語 ２３, a., b.\n\nc", "a\0b \0\1 c", "x  y \n z\t", "word " * 20_000,
]


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    texts = [r.text for r in read_table(spark, f"{data_dir}/sf0.001", "documents").collect()] + ODD
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("size", F.lit("x"))


def test_word_ids_are_the_librarys(docs):
    path = tokenizer_file("word_bpe_49k.json")
    texts = [r.text or "" for r in docs.collect()]
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in WordTokenizer(path).encode(texts)] == expected


def test_whole_texts_where_white_space_counts():
    path = tokenizer_file("byte_bpe_50k.json")
    texts = [t or "" for t in ODD]
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in WordTokenizer(path).encode(texts)] == expected


def test_byte_bpe_round_trip(docs):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("x", pat_str=SPLIT_PATTERN, mergeable_ranks=rank_encoding(path)._mergeable_ranks, special_tokens={})
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = decode_documents(encode_documents(docs, path), path).collect()
    assert {r.doc_id: r.text for r in rows} == texts
    assert all(np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(texts[r.doc_id]) for r in rows)
    assert encode_documents(docs.limit(0), path).count() == 0


def test_counts_are_cached_by_content(docs, out_dir):
    path, cache = tokenizer_file("word_bpe_49k.json"), f"{out_dir}/counts"
    first = sorted(count_tokens(docs, path, cache).collect())
    library = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert [(r.n_bytes, r.n_tokens) for r in first] == [
        (len(texts[r.doc_id].encode()), len(library.encode(texts[r.doc_id], add_special_tokens=False).ids)) for r in first
    ]
    stored = docs.sparkSession.read.parquet(cache).count()
    again = docs.unionByName(docs.where("doc_id = 1")).withColumn("text", F.concat("text", F.lit(" \n")))
    assert count_tokens(again, path, cache).count() == len(first) + 1
    assert docs.sparkSession.read.parquet(cache).count() == stored


def test_token_files_give_single_documents(docs, out_dir):
    path = tokenizer_file("word_bpe_49k.json")
    manifest = write_token_files(docs, path, out_dir, end_id=2)
    rows = read_token_files(manifest).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == list(range(docs.count()))
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:i]) for i in range(len(rows))]
    part = manifest.orderBy("first_id").first()
    with open(part.path, "rb") as f:
        held = FrameFile(f)
        expected = next(WordTokenizer(path).encode([docs.where(F.col("doc_id") == part.first_id).first().text]))
        assert held.find(part.first_id) == [expected + b"\2\0\0\0"] and held.find(-5) == []


def vectors(spark):
    """Random vectors with copies of one, ties, and rows that can't take part."""
    x = np.random.default_rng(0).normal(size=(900, 8)).astype(float)
    x[100:400] = x[100]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    bad = [None, [], [None] * 8, [float("nan")] * 8, [float("inf")] * 8, [1.0]]
    rows += [(1000 + i, v, 1) for i, v in enumerate(bad)] + [(None, [1.0] * 8, 1), (5, x[5].tolist(), 1)]
    return x, spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, leaf int")


def best(scores, i, k=5):
    scores = scores.astype(float)
    scores[i] = -np.inf
    return np.lexsort((np.arange(len(scores)), -scores))[:k].tolist()


def test_products_are_exact(spark):
    x, table = vectors(spark)
    whole = np.floor(256 * x).astype(int)
    rows = largest_inner_products(table, F.col("vec_id") % 50 == 0, cells=12, query_cells=3).orderBy("query_id", "rank").collect()
    for i in range(0, 900, 50):
        own = [r for r in rows if r.query_id == i]
        assert [r.vec_id for r in own] == best(whole @ whole[i], i)
        assert [r.score for r in own] == [int(whole[r.vec_id] @ whole[i]) for r in own]
    assert largest_inner_products(table.limit(0), F.lit(True)).count() == 0


def test_clustered_queries_skip_most_cells(spark, monkeypatch):
    """Tight clusters whose mean is near zero: queries of one cluster need few cells of the others."""
    compared = []

    def recorded(queries, data, k, needed=voronoi_search.needed_cells):
        pairs = needed(queries, data, k)
        compared.append(sum(int(queries.count[i] * data.count[j]) for i, j in pairs))
        return pairs

    monkeypatch.setattr(voronoi_search, "needed_cells", recorded)
    rng = np.random.default_rng(1)
    centres = np.concatenate([np.eye(8), -np.eye(8)]) * 4
    x = centres[np.arange(800) % 16] + rng.normal(size=(800, 8)) * 0.02
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    rows = largest_inner_products(table, F.col("vec_id") % 25 == 0).orderBy("query_id", "rank").collect()
    whole = np.floor(256 * x).astype(int)
    for i in range(0, 800, 25):
        assert [r.vec_id for r in rows if r.query_id == i] == best(whole @ whole[i], i)
    assert compared[0] < 0.5 * 32 * 800


def test_forest_finds_nine_of_ten(spark):
    x, table = vectors(spark)
    table = table.unionByName(spark.createDataFrame([(2000, [0.0] * 8, 1)], table.schema))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    rows = nearest_by_cosine(table, F.col("vec_id") % 50 == 0).collect()
    scores = {(r.query_id, r["rank"]): r.score for r in rows}
    expected = [np.sort(np.delete(unit @ unit[i], i))[::-1][:5] for i in range(0, 900, 50)]
    hits = [abs(scores[50 * q, k + 1] - s) < 1e-9 for q, own in enumerate(expected) for k, s in enumerate(own)]
    assert len(rows) == 90 and np.mean(hits) >= 0.9
    assert nearest_by_cosine(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("scale", [1, 1e200, 1e-170])
def test_cosines_recompute_only_what_may_be_best(monkeypatch, scale):
    """The best rows get the same scores as by plain sums, also if squares leave the range of numbers."""
    compared = []

    def recorded(q, x, i, j, inner=projection_forest._inner):
        compared.append(np.broadcast(i, j).size)
        return inner(q, x, i, j)

    monkeypatch.setattr(projection_forest, "_inner", recorded)
    x = np.random.default_rng(2).normal(size=(400, 16))
    x[50:54] = x[50]
    x[7] *= scale
    q = x[:60]
    with np.errstate(all="ignore"):
        found = projection_forest.cosines(q, x, 5)
        expected = sum(a[:, None] * b for a, b in zip(q.T, x.T))
        expected /= np.sqrt(sum(a * a for a in q.T))[:, None] * np.sqrt(sum(b * b for b in x.T))
    for own, right in zip(found, expected):
        order = np.lexsort((np.arange(400), -right))[:6]
        assert np.lexsort((np.arange(400), -own))[:6].tolist() == order.tolist()
        assert np.array_equal(own[order], right[order], equal_nan=True)
    assert (sum(compared) < 0.1 * found.size) == (scale == 1)


@pytest.mark.parametrize("budget, k", [(1, 1), (60, 5), (500, 150), (10_000, 5)])
def test_leaves_open_from_the_nearest_on(budget, k):
    """No more leaves than needed, each by the worst split on its way, and none that is empty."""
    x = np.random.default_rng(4).normal(size=(200, 6))
    forest = projection_forest.grow_forest(x, trees=3, depth=4)
    held = np.stack([np.bincount(own, minlength=16) for own in forest.leaves(x[:150]).T])
    tree, leaf = forest.search_order(x[0], held, budget, k)
    margins = forest.direction @ x[0] - forest.threshold

    def cost(t, node):
        above = (node - 1) // 2
        return -np.inf if node == 0 else max(cost(t, above), margins[t, above] if node % 2 else -margins[t, above])

    order = sorted((cost(t, 15 + i), t, i) for t in range(3) for i in range(16) if held[t, i])
    assert [(t, i) for _, t, i in order[: len(tree)]] == list(zip(tree, leaf))

    def enough(n):
        rows = [sum(held[t, i] for t, i in zip(tree[:n], leaf[:n]) if t == own) for own in range(3)]
        return sum(rows) >= budget and max(rows) > k

    assert not enough(len(tree) - 1) and (enough(len(tree)) or len(tree) == len(order))


@pytest.mark.parametrize("n", [2, 3, 5, 6, 8, 10])
def test_forest_answers_in_small_tables(spark, n):
    x = np.random.default_rng(n).normal(size=(n, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>").coalesce(1)
    found = nearest_by_cosine(table, F.lit(True)).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in found} == dict.fromkeys(range(n), min(5, n - 1))
