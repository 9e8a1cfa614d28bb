"""Token counts of documents, with a cache of counts by content.

A stored table keeps one count for each pair of content digest and tokenizer digest. Documents
are joined to it by digest; only contents that it lacks are encoded, each once, and appended.
Where a tokenizer drops white space, contents that differ only in white space share a digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.config import reliable_checkpoint
from tabular_insights.llm.common import whole_text
from tabular_insights.llm.word_tokens import drops_white_space, word_tokenizer

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"


def tokenizer_version(path: str) -> str:
    """Digest of the tokenizer's file, so that counts of another version are never used."""
    with open(path, "rb") as f:
        return hashlib.sha256(f.read()).hexdigest()


def content_digest(text: Column, ignore_white_space: bool) -> Column:
    """Digest of the normalised content."""
    if ignore_white_space:
        text = F.trim(F.regexp_replace(text, r"[\x09-\x0D\x20]+", " "))
    return F.unhex(F.sha2(text, 256))


def cached_counts(spark: SparkSession, cache_dir: str, version: str) -> DataFrame:
    """Counts stored for one tokenizer version; empty if nothing has been stored yet."""
    try:
        cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        cache = spark.createDataFrame([], CACHE_SCHEMA)
    # Two jobs that miss the same content at once both store it.
    return cache.where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer: str, cache_dir: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` for every row of ``docs`` (doc_id, text).

    A null text counts as empty. Repeated rows and rows with a null or repeated doc_id are each
    counted. Other columns are ignored. New counts are appended to the table at ``cache_dir``.
    """
    spark = docs.sparkSession
    version = tokenizer_version(tokenizer)
    digest = content_digest(F.col("text"), drops_white_space(tokenizer))
    docs = docs.select("doc_id", whole_text().alias("text"))
    rows = reliable_checkpoint(docs.select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), digest.alias("digest")))
    known = cached_counts(spark, cache_dir, version)
    # One document stands for all with the same content, so that a text is moved once at most.
    missing = (
        rows.groupBy("digest").agg(F.min(F.coalesce("doc_id", F.lit(-1))).alias("doc_key"))
        .join(known, "digest", "left_anti")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [len(ids) // 4 for ids in word_tokenizer(tokenizer).encode(batch["text"].to_pylist())]
            yield pa.record_batch({"digest": batch["digest"], "n_tokens": pa.array(counts, pa.int64())})

    new = (
        docs.withColumn("doc_key", F.coalesce("doc_id", F.lit(-1)))
        .join(missing, "doc_key")
        .where(digest == F.col("digest"))
        .select("digest", "text")
        .mapInArrow(encode, "digest binary, n_tokens bigint")
    )
    new.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache_dir)
    return rows.join(cached_counts(spark, cache_dir, version), "digest").select("doc_id", "n_bytes", "n_tokens")
