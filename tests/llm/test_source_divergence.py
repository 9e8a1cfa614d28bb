"""The audit of sources against the same sums over a plain count of terms."""

import re
from collections import Counter, defaultdict

import pytest

from tabular_insights.config import read_table
from tabular_insights.llm import source_divergence
from tabular_insights.llm.queries import source_audit
from tabular_insights.llm.source_divergence import audit_sources

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"


def expected(docs, min_docs=10):
    """Rows of the audit of (text, lang, source) tuples."""
    counts, n_docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        terms = re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        n_docs[lang or ""].update(set(terms))
    out = set()
    for lang, frequency in n_docs.items():
        kept = [t for t, n in frequency.items() if n >= min_docs]
        own = {s: c for (of, s), c in counts.items() if of == lang}

        def shares(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        p = {s: shares(c) for s, c in own.items()}
        q = shares(sum(own.values(), Counter()))
        for s in own:
            def distance(a, b):
                return (a - b) ** 2 // (a + b)

            pairs = [(o, sum(distance(p[s][t], p[o][t]) for t in kept)) for o in own if o != s]
            terms = [(t, distance(p[s][t], q[t])) for t in kept if own[s][t] and p[s][t] > q[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, 10)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(items[:most], 1)}
    return out


@pytest.mark.parametrize(("folder", "limits"), [("sf0.001", (200_000, 256)), ("odd", (3_000, 4))])
def test_stored_documents(spark, data_dir, monkeypatch, folder, limits):
    monkeypatch.setattr(source_divergence, "PART_COUNTS", limits[0])
    monkeypatch.setattr(source_divergence, "BLOCK_SOURCES", limits[1])
    docs = read_table(spark, f"{data_dir}/{folder}", "documents").select("text", "lang", "source").collect()
    rows = [tuple(r) for r in source_audit(spark, f"{data_dir}/{folder}").collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected([tuple(r) for r in docs])


def test_odd_documents(spark):
    """Made up: terms at the limit of documents, languages without kept terms, nulls and a very long text."""
    docs = [("Été ETE x1y é", "fr", "a"), ("ÉTÉ ete", "fr", "b"), (None, "fr", "c"), ("été\0ete", "fr", None), ("rare", None, "a"), ("", None, "b")]
    docs += [("word " * 200_000 + "été", "fr", "a"), ("日本 word", "fr", "b"), ("日本 word", "fr", "b")]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "text string, lang string, source string, part int, term string")
    assert {tuple(r) for r in audit_sources(table, min_docs=2).collect()} == expected(docs, 2)
    assert audit_sources(table.limit(0)).isEmpty()
