"""Language identification in two steps: the language family, then the language within it.

Both steps use linear support vector machines, one for each pair of classes, over the
frequencies of three-byte letter sequences. Whole texts are read. The machines are fitted on a
bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_insights.llm.common import hashed_share, whole_text
from tabular_insights.llm.text_runs import text_runs

UNKNOWN = "und"
#: Families of languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": "af da de en is nl no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "be bg cs hr mk pl ru sk sl sr uk",
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
#: Letter sequences are hashed to this many features.
FEATURES = 4096
#: Letters as themselves, A-Z in lower case, everything else as one separator.
_LETTER = np.zeros(256, dtype=np.int64)
_LETTER[97:123] = _LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


class PairMachine(NamedTuple):
    """A linear machine that is positive for ``first`` and negative for ``second``."""

    first: str
    second: str
    weights: np.ndarray


class LanguageModel(NamedTuple):
    """Machines between families, and between the languages of each family."""

    languages: list[str]
    machines: list[PairMachine]


def _features(data: np.ndarray) -> np.ndarray:
    """Feature number of the three letters that start at each byte; the last two see spaces."""
    x = np.concatenate((_LETTER[data], [0, 0]))
    return ((x[:-2] * 961 + x[1:-1] * 31 + x[2:]) * 40_503 >> 4) & (FEATURES - 1)


def letter_frequencies(texts: pa.Array) -> np.ndarray:
    """One row per text: the share of each feature."""
    out = np.zeros((len(texts), FEATURES), dtype=np.float32)
    for run in text_runs(texts):
        features = _features(run.data)
        for i, (a, b) in enumerate(zip(run.begins, run.begins[1:])):
            out[run.first + i] = np.bincount(features[a:b], minlength=FEATURES) / (b - a)
    return out


def fit_machine(x: np.ndarray, sign: np.ndarray, cost: float = 1.0, passes: int = 15) -> np.ndarray:
    """Weights of a linear support vector machine, by dual coordinate descent."""
    rng = np.random.default_rng(5)
    alpha, w = np.zeros(len(x)), np.zeros(x.shape[1])
    norms = np.einsum("ij,ij->i", x, x) + 0.5 / cost
    for _ in range(passes):
        for i in rng.permutation(len(x)):
            gradient = sign[i] * (x[i] @ w) - 1 + alpha[i] * 0.5 / cost
            step = max(alpha[i] - gradient / norms[i], 0.0) - alpha[i]
            alpha[i] += step
            w += step * sign[i] * x[i]
    return w


def fit_languages(labelled: DataFrame, per_language: int = 400) -> LanguageModel:
    """Fit on about ``per_language`` documents of each language in ``labelled`` (doc_id, text, lang).

    Rows without a text or language are ignored. Each sampled document reaches the driver as
    ``FEATURES`` numbers, whatever the size of its text or of the table.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], [])
    chosen = F.lit(False)
    for lang, n in counts.items():
        chosen |= (F.col("lang") == lang) & hashed_share(min(1.0, per_language / n), "doc_id")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.tobytes() for row in letter_frequencies(batch["text"])]
            yield pa.record_batch({"lang": batch["lang"], "x": pa.array(rows, pa.binary())})

    rows = labelled.where(chosen).select("lang", "text").mapInArrow(describe, "lang string, x binary").collect()
    lang = np.array([r["lang"] for r in rows])
    x = np.stack([np.frombuffer(r["x"], dtype=np.float32) for r in rows]).astype(np.float64)
    scale = 1 / np.sqrt(np.mean(np.einsum("ij,ij->i", x, x)))
    family = np.array([_family(v) for v in lang])
    machines = []
    for group, within in [(family, family == family), *((lang, family == f) for f in sorted(set(family)))]:
        for first, second in combinations(sorted(set(group[within])), 2):
            mine = within & ((group == first) | (group == second))
            weights = fit_machine(scale * x[mine], np.where(group[mine] == first, 1.0, -1.0))
            machines.append(PairMachine(first, second, scale * weights))
    return LanguageModel(sorted(set(lang)), machines)


def _family(lang: str) -> str:
    return f"family {_FAMILY_OF.get(lang, lang)}"


def _vote(classes: list[str], machines: dict[tuple[str, str], np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text the class that wins most pairs, and its weakest margin against another."""
    wins, margin = np.zeros((len(classes), n)), np.full((len(classes), n), 20.0)
    for i, j in combinations(range(len(classes)), 2):
        m = machines[classes[i], classes[j]]
        wins[i] += (m >= 0) + np.tanh(m) / 1000
        wins[j] += (m < 0) - np.tanh(m) / 1000
        margin[i], margin[j] = np.minimum(margin[i], m), np.minimum(margin[j], -m)
    best = wins.argmax(axis=0)
    return best, margin[best, np.arange(n)]


def predict(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Language and score (0 to 1) of each text."""
    margins = np.zeros((len(model.machines), len(texts)))
    for run in text_runs(texts):
        features, sizes = _features(run.data), np.diff(run.begins)
        for k, machine in enumerate(model.machines):
            margins[k, run.first : run.first + len(sizes)] = np.add.reduceat(machine.weights[features], run.begins[:-1]) / sizes
    machines = {(m.first, m.second): margins[k] for k, m in enumerate(model.machines)}
    families = sorted({_family(v) for v in model.languages})
    family, family_margin = _vote(families, machines, len(texts))
    out, score = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
    for i, name in enumerate(families):
        own = [v for v in model.languages if _family(v) == name]
        best, margin = _vote(own, machines, len(texts))
        mine = family == i
        out[mine] = np.array(own, dtype=object)[best[mine]]
        score[mine] = 1 / (1 + np.exp(-2 * np.minimum(margin, family_margin)[mine]))
    return out, score


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row of ``docs`` (doc_id, text).

    A text that is null or has no letter gets ``und`` and score 0, as does every text under a
    model without languages. Repeated rows are each answered; other columns are ignored.
    """

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, score = np.full(batch.num_rows, UNKNOWN, dtype=object), np.zeros(batch.num_rows)
            if model.languages:
                lang, score = predict(batch["text"], model)
            known = batch["has_letter"].to_numpy(zero_copy_only=False)
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "lang_pred": pa.array(np.where(known, lang, UNKNOWN), pa.string()),
                "score": np.where(known, score, 0.0),
            })

    rows = docs.select("doc_id", whole_text().alias("text"))
    rows = rows.withColumn("has_letter", F.col("text").rlike(r"\p{L}"))
    return rows.mapInArrow(answer, docs.select("doc_id").schema.add("lang_pred", "string").add("score", "double"))


def keep_identified(docs: DataFrame, model: LanguageModel, min_score: float = 0.52) -> DataFrame:
    """The rows of ``docs`` whose language is clear, with all their columns.

    Texts that are null or have no letter go, as do those with a score below ``min_score``, which
    are about equally close to two languages. A model without languages keeps every row with a
    letter.
    """
    schema = docs.schema

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(predict(batch["text"], model)[1] >= min_score))

    docs = docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.mapInArrow(keep, schema) if model.languages else docs
