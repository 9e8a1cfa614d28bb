"""The corpus pipeline from documents to tokens, stage by stage."""

from collections import Counter

import tiktoken

import corpus_pipeline
from tabular_insights.config import read_table
from tabular_insights.llm.common import tokenizer_file
from tabular_insights.llm.distinct_word_bpe import SPLIT_PATTERN, rank_encoding
from tabular_insights.llm.near_duplicates import near_duplicate_classes
from tabular_insights.llm.private_data import private_spans


def test_every_stage_does_its_work(spark, data_dir, out_dir):
    docs = read_table(spark, f"{data_dir}/sf0.001", "documents")
    stages, columns = [docs], docs.columns
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        assert stages[-1].columns == columns
        stage(spark, stages[-1], data_dir).write.parquet(f"{out_dir}/{i}")
        stages.append(spark.read.parquet(f"{out_dir}/{i}"))
    texts = [{r.doc_id: r.text for r in s.collect()} for s in stages]
    stored, identified, distinct, clean, mixed, _ = texts

    assert identified.items() <= stored.items() and len(identified) > 0.9 * len(stored)
    assert set(distinct) == {r.doc_id for r in near_duplicate_classes(stages[1]).where("kept").collect()}
    assert distinct.items() <= identified.items() and near_duplicate_classes(stages[2]).where("not kept").isEmpty()

    assert clean.keys() == distinct.keys()
    private = {r.doc_id for r in private_spans(stages[2]).where("size(base) > 0").collect()}
    assert private and all((clean[i] == distinct[i]) != (i in private) for i in clean)
    assert private_spans(stages[3]).where("size(base) > 0").isEmpty()
    assert stages[3].where("n_chars != length(text)").isEmpty()

    taken = Counter(r.doc_id for r in stages[4].select("doc_id").collect())
    assert mixed.items() <= clean.items() and max(taken.values()) <= 3

    ranks = rank_encoding(tokenizer_file("byte_bpe_50k.tiktoken"))._mergeable_ranks
    library = tiktoken.Encoding("x", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokens = stages[5].collect()
    assert stages[5].columns == ["doc_id", "n_tokens", "ids", "text"] and Counter(r.doc_id for r in tokens) == taken
    for r in tokens:
        assert r.text == mixed[r.doc_id] and r.n_tokens == len(library.encode_ordinary(r.text))
