"""Audit how far the vocabularies of a corpus's sources diverge within each language.

For every source and every number of occurrences, a bitmap marks the terms that occur so often
there. Where bitmaps of two sources meet, a count of their common bits tells how many terms have
this pair of counts, so the distance between two counts is worked out once for all of those terms.
Terms that a source lacks are what its bitmaps leave over. All results are exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabular_insights.config import reliable_checkpoint
from tabular_insights.llm.text_runs import mix, piece_hashes, text_runs

#: Everything in ASCII but letters stands between terms.
SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[:128] = True
SEPARATOR[65:91] = SEPARATOR[97:123] = False

#: A part of a language's terms has about this many counts, and a block of sources so many sources.
PART_COUNTS, BLOCK_SOURCES = 200_000, 256
#: Shares are whole billionths.
SCALE = 1_000_000_000
#: This many pairs of bitmap words are compared at once.
_TILE = 1_000_000


def count_terms(docs: DataFrame) -> DataFrame:
    """How often each term occurs in each source of each language, and in how many documents.

    ``docs`` has text, lang and source; nulls count as ''. Terms are runs of letters and of anything
    outside ASCII, with A-Z lower-cased. Every row is a document. Returns lang, source, term, n and n_docs.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers: dict[tuple[str, str], int] = {}
            group = np.array([numbers.setdefault(g, len(numbers)) for g in zip(batch["lang"].to_pylist(), batch["source"].to_pylist())])
            found = []
            for run in text_runs(batch["text"]):
                starts, ends, hashes = piece_hashes(run.data, SEPARATOR)
                doc = run.first + np.searchsorted(run.begins, starts, side="right") - 1
                # Sorted by source and term; documents stay in order.
                keys = mix(hashes ^ mix(group[doc].astype(np.uint64)))
                order = np.argsort(keys, kind="stable")
                keys, doc = keys[order], doc[order]
                at = _changes(keys)
                new_doc = np.zeros(len(keys), dtype=np.int64)
                new_doc[at] = new_doc[_changes(doc)] = 1
                text, one = run.data.tobytes(), order[at]
                terms = pa.array([text[a:b].lower() for a, b in zip(starts[one].tolist(), ends[one].tolist())], pa.large_binary())
                found.append((keys[at], group[doc[at]], np.diff(np.append(at, len(keys))), _sums(new_doc, at), terms))
            keys, of, n, n_docs = (np.concatenate(x) for x in list(zip(*found))[:4])
            order = np.argsort(keys, kind="stable")
            at = _changes(keys[order])
            of, names = pa.array(of[order[at]]), list(numbers)
            yield pa.record_batch({
                "lang": pa.array([lang for lang, _ in names], pa.string()).take(of),
                "source": pa.array([source for _, source in names], pa.string()).take(of),
                "term": pa.concat_arrays([x[4] for x in found]).take(pa.array(order[at])).cast(pa.large_string()).cast(pa.string()),
                "n": pa.array(_sums(n[order], at)), "n_docs": pa.array(_sums(n_docs[order], at)),
            })

    found = _named(docs, "text").mapInArrow(count, "lang string, source string, term string, n bigint, n_docs bigint")
    # Dealt by term alone, so that sums over all sources need no further shuffle.
    return found.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def _changes(values: np.ndarray) -> np.ndarray:
    """Where a new value begins."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))[: len(values)])


def _sums(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, begins) if len(begins) else values


def _named(docs: DataFrame, *more: str) -> DataFrame:
    return docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", *more)])


def count_bitmaps(counts: DataFrame) -> DataFrame:
    """One row per language, part of its terms, source and count: the terms with this count there.

    ``counts`` has lang, part, source, term and n. Terms are numbered within their part, the most frequent first,
    so that those with alike counts share words. ``bits`` holds the words of 64 terms that aren't
    empty, and ``words`` their numbers.
    """

    def mark(rows: pa.Table) -> pa.Table:
        terms = rows["term"].combine_chunks().dictionary_encode()
        code, n = terms.indices.to_numpy(), rows["n"].to_numpy()
        frequency = np.zeros(len(terms.dictionary), dtype=np.int64)
        np.add.at(frequency, code, n)
        number = np.empty(len(frequency), dtype=np.int64)
        number[np.argsort(-frequency, kind="stable")] = np.arange(len(frequency))
        term = number[code]
        sources = rows["source"].combine_chunks().dictionary_encode()
        source = sources.indices.to_numpy()
        order = np.lexsort((term, n, source))
        source, n, word, bit = source[order], n[order], term[order] // 64, np.uint64(1) << (term[order] % 64).astype(np.uint64)
        new_level = np.concatenate(([True], (source[1:] != source[:-1]) | (n[1:] != n[:-1])))
        at = np.flatnonzero(new_level | np.concatenate(([True], word[1:] != word[:-1])))
        bits, words, levels = np.bitwise_or.reduceat(bit, at), word[at], np.flatnonzero(new_level)
        cuts = list(zip(np.searchsorted(at, levels), np.append(np.searchsorted(at, levels), len(at))[1:]))
        same = {c: [rows[c][0].as_py()] * len(levels) for c in ("lang", "part")}
        return pa.table({
            "lang": pa.array(same["lang"], pa.string()), "part": pa.array(same["part"], pa.int32()),
            "source": sources.dictionary.take(pa.array(source[levels])), "n": pa.array(n[levels]),
            "words": pa.array([words[a:b].tobytes() for a, b in cuts], pa.binary()),
            "bits": pa.array([bits[a:b].tobytes() for a, b in cuts], pa.binary()),
            "n_terms": pa.array([len(frequency)] * len(levels), pa.int64()),
        })

    schema = "lang string, part int, source string, n bigint, words binary, bits binary, n_terms bigint"
    return counts.groupBy("lang", "part").applyInArrow(mark, schema)


def share(n: int, total: int) -> int:
    """A smoothed share in billionths; ``total`` counts two more for every term."""
    return 1 + SCALE * (n + 2) // total


def joint_distances(of: np.ndarray, value: np.ndarray, word: np.ndarray, bits: np.ndarray, n_sources: int) -> np.ndarray:
    """Summed distances of all pairs of sources, from words of bitmaps and the share that each stands for."""
    total = np.zeros((n_sources, n_sources), dtype=np.int64)
    order = np.argsort(word, kind="stable")
    of, value, word, bits = of[order], value[order], word[order], bits[order]
    edges = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1], [True]))) if len(word) else []
    for a, b in zip(edges[:-1], edges[1:]):
        step = max(1, _TILE // (b - a))
        for first in range(a, b, step):
            common = bits[first : min(first + step, b), None] & bits[None, a:b]
            i, j = np.nonzero(common)
            common, i, j = np.bitwise_count(common[i, j]).astype(np.int64), i + first, j + a
            p, q = value[i], value[j]
            np.add.at(total, (of[i], of[j]), common * ((p - q) ** 2 // (p + q)))
    return total


def source_distances(bitmaps: DataFrame, groups: DataFrame, parts: int, blocks: int) -> DataFrame:
    """The distance of every two sources of a language: lang, source, item and value.

    ``groups`` has lang, source and ``total``, its occurrences of all terms and two more for each
    term. Sources are dealt to ``blocks``, and each pair of blocks and part of the terms is solved on its own.
    """

    def dealt(rows: DataFrame) -> DataFrame:
        """Each row once for every pair of blocks that its own block is in."""
        other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
        rows = rows.withColumn("own", F.pmod(F.xxhash64("source"), F.lit(blocks)).cast("int")).withColumn("other", other)
        return rows.withColumn("one", F.least("own", "other")).withColumn("two", F.greatest("own", "other"))

    def compare(sources: pa.Table, marked: pa.Table) -> pa.Table:
        names, own = sources["source"].to_pylist(), sources["own"].to_numpy()
        number = {s: i for i, s in enumerate(names)}
        totals = sources["total"].to_pylist()
        n_terms = marked["n_terms"][0].as_py() if len(marked) else 0
        n_words = -(-n_terms // 64)
        # What is left over once all other bitmaps of a source are taken away are terms that it lacks.
        left = np.full((len(names), n_words), ~np.uint64(0))
        if n_terms % 64:
            left[:, -1] = (1 << n_terms % 64) - 1
        found = []
        for source, n, words, bits in zip(*(marked[c].to_pylist() for c in ("source", "n", "words", "bits"))):
            i, words, bits = number[source], np.frombuffer(words, np.int64), np.frombuffer(bits, np.uint64)
            left[i, words] &= ~bits
            found.append((np.full(len(words), i), np.full(len(words), share(n, totals[i])), words, bits))
        i, words = np.nonzero(left)
        absent = np.array([share(0, t) if n_terms else 0 for t in totals], dtype=np.int64)
        found.append((i, absent[i], words, left[i, words]))
        value = joint_distances(*(np.concatenate(x) for x in zip(*found)), len(names))
        # Pairs within one block are solved only where it meets itself.
        a, b = np.nonzero((own[:, None] != own[None, :]) | (sources["one"][0].as_py() == sources["two"][0].as_py()))
        a, b = a[a != b], b[a != b]
        column = pa.array(names, pa.string())
        return pa.table({
            "lang": pa.array([sources["lang"][0].as_py()] * len(a), pa.string()), "source": column.take(pa.array(a)),
            "item": column.take(pa.array(b)), "value": pa.array(value[a, b]),
        })

    spread = groups.select("lang", "source", "total", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("of_part"))
    keys = ["lang", "of_part", "one", "two"]
    found = dealt(spread).groupBy(*keys).cogroup(dealt(bitmaps).groupBy("lang", "part", "one", "two")).applyInArrow(
        compare, "lang string, source string, item string, value bigint"
    )
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """How far each source's terms are from those of its language and of its other sources.

    ``docs`` has text, lang and source. Only terms in at least ``min_docs`` documents of a language
    count. A source's share of a term is smoothed by two occurrences and rounded down to billionths;
    the distance of shares p and q is (p - q)^2 / (p + q), rounded down.

    Returns lang, source, part, item, value and rank. Rows of part ``pair`` give the distance from
    each other source, summed over terms; those of part ``term`` the ``top_terms`` terms that the
    source uses more than its language and the distance of their shares. Nulls count as ''. Sources without terms count too.
    """
    everywhere = Window.partitionBy("lang", "term")
    counts = count_terms(docs).withColumn("lang_n", F.sum("n").over(everywhere)).withColumn("n_docs", F.sum("n_docs").over(everywhere))
    counts = reliable_checkpoint(counts.where(F.col("n_docs") >= min_docs).drop("n_docs"))
    langs = counts.groupBy("lang").agg(F.count_distinct("term").alias("n_terms"), F.sum("n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = _named(docs).distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.fillna(0, ["total", "n_terms", "lang_total"])
    groups = reliable_checkpoint(groups.select(
        "lang", "source", *[(F.col(c) + 2 * F.col("n_terms")).alias(c) for c in ("total", "lang_total")]
    ))

    def billionths(n: str, total: str) -> Column:
        return F.expr(f"1 + (cast({SCALE} as decimal(10,0)) * cast({n} + 2 as decimal(20,0))) div {total}")

    terms = counts.join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), billionths("n", "total").alias("p"), billionths("lang_n", "lang_total").alias("q")
    )
    terms = terms.where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    parts = 1 + counts.count() // PART_COUNTS
    blocks = 1 + (groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 0) // BLOCK_SOURCES
    bitmaps = count_bitmaps(counts.withColumn("part", F.pmod(F.xxhash64("term"), F.lit(parts)).cast("int")))
    pairs = source_distances(reliable_checkpoint(bitmaps), groups, parts, blocks)
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    terms = terms.withColumn("rank", rank).where(F.col("rank") <= top_terms).withColumn("part", F.lit("term"))
    return pairs.withColumn("rank", rank).withColumn("part", F.lit("pair")).select(columns).unionByName(terms.select(columns))
