"""Models judged on rows that they never saw: choosing the penalty, and finding wrong labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_insights.operators.classify import L1_MAX_ITER, L1_REG
from tabular_insights.operators.samples import keyed_hash
from tabular_insights.operators.softmax import Fit, fit_many
from tabular_insights.sources.samples import MEASURES

PENALTIES = (0.0001, 0.001, 0.01, 0.1)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def _score_unseen(
    rows: DataFrame, labels: list[str], penalties: tuple[float, ...], folds: int, features: list[str], label: str, key: str
) -> DataFrame:
    """``rows`` once per penalty, with one score per label from the model that never saw them.

    ``own`` is the index of the row's label, and ``scores`` are in index order. The score of a
    label that the other folds lack is minus infinity.
    """
    fits = [(penalty, fold) for penalty in penalties for fold in range(folds)]
    dealt = rows.withColumn("fold", (keyed_hash(key) % folds).cast("int"))
    models = fit_many(dealt, labels, features, [Fit(l1=p, without_fold=f) for p, f in fits], label, "fold", max_iter=L1_MAX_ITER)
    terms = [
        (p, f, [[float(v) for v in (*w, b)] for w, b in zip(m.weights, m.intercepts)]) for (p, f), m in zip(fits, models)
    ]
    # One row per model: far fewer than rows, whatever their number.
    table = F.broadcast(rows.sparkSession.createDataFrame(terms, "penalty double, fold int, terms array<array<double>>"))
    index = F.create_map(*[x for i, name in enumerate(labels) for x in (F.lit(name), F.lit(i))]).cast("map<string,int>")
    measures = F.array(*[F.col(c).cast("double") for c in features], F.lit(1.0)).alias("measures")
    scored = dealt.select(key, label, "fold", measures, index[F.col(label)].alias("own")).join(table, "fold")
    scores = F.transform("terms", lambda w: _total(F.zip_with(w, "measures", lambda a, b: a * b)))
    return scored.select(key, label, "penalty", "own", scores.alias("scores"))


def cross_validate(
    rows: DataFrame,
    labels: list[str],
    penalties: tuple[float, ...] = PENALTIES,
    folds: int = 5,
    features: list[str] = MEASURES,
    label: str = "label",
    key: str = "line_id",
) -> DataFrame:
    """``penalty``, ``accuracy`` and ``log_loss`` of L1 models on rows that they never saw.

    Usable rows are dealt to folds by a hash of ``key``. Each penalty has one model per fold,
    fitted to the other folds; all of them share their passes over the rows. ``log_loss`` leaves
    out rows whose label the other folds lack; they count as wrong.
    """
    scored = _score_unseen(rows, labels, penalties, folds, features, label, key).select("penalty", "own", "scores")
    top, own = F.array_max("scores"), F.get("scores", F.col("own"))
    loss = top + F.log(_total(F.transform("scores", lambda s: F.exp(s - top)))) - own
    return scored.groupBy("penalty").agg(
        F.avg((F.array_position("scores", top) - 1 == F.col("own")).cast("double")).alias("accuracy"),
        F.avg(F.when(own > float("-inf"), loss)).alias("log_loss"),
    )


def judge_labels(
    rows: DataFrame,
    labels: list[str],
    penalty: float = L1_REG,
    folds: int = 5,
    features: list[str] = MEASURES,
    label: str = "label",
    key: str = "line_id",
) -> DataFrame:
    """What a model that never saw a row thinks of its label, for every usable row.

    Returns the key, the label, ``own_probability`` (of this label; 0 if the other folds lack it)
    and ``suggested_label``, the most probable one. A low probability points to a wrong or
    misspelled label. Both are null if the other folds have no rows.
    """
    scored = _score_unseen(rows, labels, (penalty,), folds, features, label, key)
    top = F.array_max("scores")
    own = F.exp(F.get("scores", F.col("own")) - top) / _total(F.transform("scores", lambda s: F.exp(s - top)))
    names = F.array(*[F.lit(name) for name in labels]).cast("array<string>")
    known = top > float("-inf")
    return scored.select(
        key, label, F.when(known, own).alias("own_probability"),
        F.when(known, F.get(names, F.array_position("scores", top).cast("int") - 1)).alias("suggested_label"),
    )
