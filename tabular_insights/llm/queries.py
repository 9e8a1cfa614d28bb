"""Corpus queries over a folder of tables, each with ``(spark, tables_dir)``.

They apply the operators of this package to the whole ``documents`` or ``embeddings`` table and
return ids, counts and digests instead of texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.config import fresh_dir, read_table
from tabular_insights.llm.common import tokenizer_file
from tabular_insights.llm.distinct_word_bpe import encode_documents, join_by_id, token_bytes
from tabular_insights.llm.language_id import fit_languages, identify_languages
from tabular_insights.llm.line_index import add_documents, drop_repeated_lines
from tabular_insights.llm.near_duplicates import near_duplicate_classes
from tabular_insights.llm.private_data import KINDS, TERM, private_spans
from tabular_insights.llm.projection_forest import nearest_by_cosine
from tabular_insights.llm.quality import score_quality
from tabular_insights.llm.source_divergence import audit_sources
from tabular_insights.llm.source_mix import mix_sources
from tabular_insights.llm.token_counts import count_tokens
from tabular_insights.llm.token_files import read_token_files, write_token_files
from tabular_insights.llm.voronoi_search import largest_inner_products


def _fold(folds: int) -> Column:
    """A document's fold, by the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document, and which one of each class to keep."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"))


def document_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data or terms that reveal it, with counts by kind."""
    found = private_spans(read_table(spark, tables_dir, "documents"))
    names = F.array(*[F.lit(k) for k in (*KINDS, TERM)])

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", names[s["kind_no"]], s["start"], s["end"])))

    def bare(spans: str, kind_no) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), kind_no(s).alias("kind_no"), s["end"].alias("end")))

    def count(kind_no: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind_no"] == kind_no)).cast("bigint")

    base = bare("base", lambda s: s["kind_no"])
    terms = bare("terms", lambda s: F.lit(len(KINDS)))
    counts = [count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return found.select(
        "doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat(base, terms))).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors by cosine, for every fiftieth vector."""
    return nearest_by_cosine(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def largest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the largest integer inner product, for every fiftieth vector."""
    return largest_inner_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


@cache
def _decimals(n: int) -> pa.Array:
    return pa.array([b"%d " % i for i in range(n)], pa.binary())


def _token_digests(ranks: str):
    """Turns batches of ids into token counts and digests of the ids and of the bytes decoded from them."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(ranks)
        for batch in batches:
            ids = [np.frombuffer(x, dtype="<u4") for x in batch["ids"].to_pylist()]
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                "ids_sha256": pa.array([hashlib.sha256(join_by_id(x, _decimals(len(table)))[:-1]).hexdigest() for x in ids], pa.string()),
                "decoded_sha256": pa.array([hashlib.sha256(join_by_id(x, table)).hexdigest() for x in ids], pa.string()),
            })

    return digest


def document_byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document by byte-level BPE and decode it again."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return encode_documents(read_table(spark, tables_dir, "documents"), ranks, then=_token_digests(ranks), schema=schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_languages(docs.where(_fold(4) != 2))
    return identify_languages(docs, model).select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 2048) -> DataFrame:
    """Tokens of every document and whether they exceed a context of ``limit``; the cache starts empty."""
    counts = count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), fresh_dir(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to files, each ended by id 2, and read them back."""
    docs = read_table(spark, tables_dir, "documents")
    return read_token_files(write_token_files(docs, tokenizer_file("word_bpe_49k.json"), fresh_dir(spark, "token-files"), end_id=2))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labels."""
    labels = read_table(spark, tables_dir, "labels").where(_fold(5) != 0)
    scored = score_quality(read_table(spark, tables_dir, "documents"), labels)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, with weights 5, 2 and 1 in turn."""
    return mix_sources(read_table(spark, tables_dir, "documents"))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document, how many of them an earlier document holds, and a digest of the others."""
    docs = read_table(spark, tables_dir, "documents")
    kept = drop_repeated_lines(docs, add_documents(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the vocabulary of each source is from its language and from the language's other sources."""
    return audit_sources(read_table(spark, tables_dir, "documents"))
