"""The line index against a plain count of lines, and its filter against a set."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabular_insights.config import read_table
from tabular_insights.llm import line_index
from tabular_insights.llm.line_index import CuckooFilter, add_documents, drop_repeated_lines, remove_documents, repeated_lines
from tabular_insights.llm.queries import document_lines

SPACE = " \t\n\v\f\r"


def expected(docs):
    """Kept text, lines and dropped lines of each document, by the rule itself."""
    def key(line):
        key = re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))
        return key if len(key) >= 10 else None

    holders = {}
    for doc, text in docs.items():
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    out = {}
    for doc, text in docs.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if key(x) is None or min(holders[key(x)]) == doc]
        out[doc] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def found(docs, index):
    return {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(docs, index).collect()}


# Lines made up for the test: repeats, case, white space, short lines and signs of several bytes.
TEXTS = {
    3: "A line of some length\nshort\nonly here, in this one", 1: " a line OF some length\t\nshort", 2: None, 4: "",
    5: "only here, in this one\nonly here, in this one\n\n", 6: "ééééééééé\néééééééééé", 7: "\r\nÉééééééééé\néééééééééé\nééééééééé",
    8: "x" * 300_000 + "\nA LINE OF SOME LENGTH", 9: "x" * 300_000,
}


def table(spark, texts):
    rows = [(i, t, "k", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id bigint, text string, key string, n_docs int")


@pytest.mark.parametrize("common_share", [1e-4, 1.0])
def test_odd_lines(spark, monkeypatch, common_share):
    monkeypatch.setattr(line_index, "COMMON_SHARE", common_share)
    docs = table(spark, TEXTS)
    assert found(docs, add_documents(docs)) == expected(TEXTS)


def test_documents_enter_and_leave(spark, monkeypatch):
    monkeypatch.setattr(line_index, "SHARD_BYTES", 100_000)
    first, second = ({i: t for i, t in TEXTS.items() if i % 3 in own} for own in ([0, 1], [2]))
    before = add_documents(table(spark, first))
    both = add_documents(table(spark, second), before)
    assert found(table(spark, TEXTS), both) == expected(TEXTS)
    after = remove_documents(both, table(spark, second), table(spark, first))
    assert found(table(spark, first), after) == expected(first)
    state = ["shard", "n_references", "keys", "n_docs", "first_docs"]
    assert after.where("n_references > 0").select(state).exceptAll(before.select(state)).isEmpty()
    nothing = remove_documents(after, table(spark, first), table(spark, second).limit(0))
    assert nothing.agg(F.sum("n_references")).first()[0] == 0
    assert not any(any(r["filter"]) for r in nothing.collect())


def test_no_documents(spark):
    none = table(spark, TEXTS).limit(0)
    index = add_documents(none)
    assert index.isEmpty() and repeated_lines(index).isEmpty() and drop_repeated_lines(none, index).isEmpty()
    assert remove_documents(index, none, none).isEmpty()
    unnamed = spark.createDataFrame([(None, "the same line twice")] * 2, "doc_id bigint, text string")
    assert [r.text for r in drop_repeated_lines(unnamed, add_documents(unnamed)).collect()] == ["the same line twice"] * 2


def test_filter_forgets_what_is_removed():
    hashes = np.random.default_rng(3).integers(0, 2**63, 60_000, dtype=np.uint64)
    held = CuckooFilter.of(hashes[:40_000])
    assert held.contains(hashes[:40_000]).all() and held.contains(hashes[40_000:]).mean() < 0.01
    held.remove(hashes[:20_000])
    assert held.contains(hashes[20_000:40_000]).all() and held.contains(hashes[:20_000]).mean() < 0.01
    held.remove(hashes[20_000:40_000])
    assert not held.slots.any()


def test_query_over_stored_documents(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        texts = {r.doc_id: r.text for r in read_table(spark, f"{data_dir}/{folder}", "documents").collect()}
        rows = {r.doc_id: tuple(r)[1:] for r in document_lines(spark, f"{data_dir}/{folder}").collect()}
        assert rows == {i: (n, d, hashlib.sha256(t.encode()).hexdigest()) for i, (t, n, d) in expected(texts).items()}
