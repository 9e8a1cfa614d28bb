"""Turn the ``documents`` table into tokens for training, stage by stage.

``STAGES`` lists the stages in order. Each takes the documents that the one before it kept, and
all but the last return documents with the same columns. ``run`` writes every stage's result as
Parquet and reads it again for the next one, so that a stage that fails can start from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.config import fresh_dir, read_table
from tabular_insights.llm.common import tokenizer_file
from tabular_insights.llm.distinct_word_bpe import DECODED, decoder, encode_documents
from tabular_insights.llm.language_id import fit_languages, keep_identified
from tabular_insights.llm.near_duplicates import drop_near_duplicates
from tabular_insights.llm.private_data import sanitise
from tabular_insights.llm.source_mix import mix_sources, take_mix

#: Python workers keep much of the memory that they once took. Small blocks leave it to other stages.
BLOCK_CHARS = 4_000_000


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents whose language is clear.

    Null texts and texts without a letter go. Repeated rows are each judged.
    """
    return keep_identified(docs, fit_languages(docs))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Null and empty texts are like no other and stay. Of several rows with one doc_id, one stays;
    rows with a null doc_id all do.
    """
    return drop_near_duplicates(docs)


def remove_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take personal data, and the terms that reveal it, out of the texts.

    Every row stays, and null texts stay null. Rows with a null doc_id lose personal data only.
    """
    clean = sanitise(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents as often as their source's weight asks for.

    Documents without words, and rows with a null doc_id, are never taken. A null source is a source.
    """
    return take_mix(docs, mix_sources(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts by byte-level BPE: doc_id, n_tokens, ids and the text decoded from them.

    Each row gets its own, repeated rows too. Null and empty texts have no ids.
    """
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    return encode_documents(docs, ranks, BLOCK_CHARS, decoder(ranks), DECODED)


STAGES = [
    ("language ID", identify_languages),
    ("near-duplicate removal", remove_near_duplicates),
    ("private data removal", remove_private_data),
    ("source mixing", mix_to_weights),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
