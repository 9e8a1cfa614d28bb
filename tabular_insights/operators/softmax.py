"""Multinomial logistic regression fitted by a distributed proximal Newton method.

Each iteration makes one pass over the training rows: every task turns its Arrow batches into
partial sums of the loss, the gradient and the Hessian with NumPy. Only one array of those sums per
task (a few thousand numbers for a handful of classes and measures) reaches the driver, which
solves the small Newton subproblem: in closed form for an L2 penalty, by coordinate descent for
an L1 penalty. Newton steps converge in a handful of passes to the optimality tolerance, where
first-order methods need hundreds. Several models, such as those of a cross-validation, share
their passes.

Measures are standardised inside the solver (means and sample deviations from one aggregate
pass), which leaves the optimum unchanged and keeps the Hessian well conditioned; weights are
reported on the raw scale.
"""

from __future__ import annotations

import logging
from collections.abc import Generator, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


log = logging.getLogger(__name__)

#: The driver receives about this many bytes per pass at most; more is first added up by tasks.
RESULT_BYTES = 64_000_000


@dataclass
class SoftmaxModel:
    """A fitted model: ``weights[k, j]`` and ``intercepts[k]`` on raw measures."""

    labels: list[str]
    features: list[str]
    weights: np.ndarray
    intercepts: np.ndarray
    iterations: int = 0
    converged: bool = False

    def scores(self) -> list[Column]:
        """One linear score per class, as JVM-side expressions."""
        out = []
        for k in range(len(self.labels)):
            s = F.lit(float(self.intercepts[k]))
            for j, c in enumerate(self.features):
                s = s + F.lit(float(self.weights[k, j])) * F.col(c)
            out.append(s)
        return out

    def transform(self, df: DataFrame, probability: bool = False) -> DataFrame:
        """``df`` with ``prediction`` (label index as a double; null if a measure is null) and,
        optionally, ``probability`` as an array in label-index order."""
        # The scores stand in a column of their own, so that no expression repeats them.
        scores = F.col("_class_scores")
        out = df.withColumn("_class_scores", F.array(*self.scores())).withColumn("_top_score", F.array_max(scores))
        out = out.withColumn("prediction", (F.array_position(scores, F.col("_top_score")) - 1).cast("double"))
        if probability:
            out = out.withColumn("_class_scores", F.transform(scores, lambda s: F.exp(s - F.col("_top_score"))))
            out = out.withColumn("_top_score", F.aggregate(scores, F.lit(0.0), lambda a, b: a + b))
            out = out.withColumn("probability", F.transform(scores, lambda s: s / F.col("_top_score")))
        return out.drop("_class_scores", "_top_score")

    def label_of(self, prediction: Column) -> Column:
        """The label text of a predicted index."""
        return F.get(F.array(*[F.lit(x) for x in self.labels]), prediction.cast("int"))

    def coefficient_rows(self) -> list[tuple[str, float, str, float]]:
        """(label, label_index, term, coefficient), term being a measure or ``intercept``."""
        rows = []
        for k, name in enumerate(self.labels):
            rows += [(name, float(k), f, float(self.weights[k, j])) for j, f in enumerate(self.features)]
            rows.append((name, float(k), "intercept", float(self.intercepts[k])))
        return rows

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a small Parquet table of its coefficient rows."""
        schema = "label string, label_index double, term string, coefficient double"
        spark.createDataFrame(self.coefficient_rows(), schema).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SoftmaxModel":
        """Read a model written by :meth:`save`."""
        rows = spark.read.parquet(path).collect()
        labels = [name for _, name in sorted({(r.label_index, r.label) for r in rows})]
        features = list(dict.fromkeys(r.term for r in rows if r.term != "intercept"))
        weights = np.zeros((len(labels), len(features)))
        intercepts = np.zeros(len(labels))
        for r in rows:
            k = int(r.label_index)
            if r.term == "intercept":
                intercepts[k] = r.coefficient
            else:
                weights[k, features.index(r.term)] = r.coefficient
        return cls(labels, features, weights, intercepts, converged=True)


class Fit(NamedTuple):
    """One model to fit: its penalties, the fold of rows that it must not see, and where it starts."""

    l1: float = 0.0
    l2: float = 0.0
    without_fold: int | None = None
    start: SoftmaxModel | None = None


class Moments(NamedTuple):
    """Means, sample deviations and rows per class of the rows that a fit may see."""

    mean: np.ndarray
    std: np.ndarray
    counts: np.ndarray


class Point(NamedTuple):
    """Where a pass works out the sums of one fit: ``theta`` has a row per class with rows."""

    theta: np.ndarray
    classes: np.ndarray
    moments: Moments
    without_fold: int | None


Sums = tuple[float, np.ndarray, np.ndarray]


def _moments(df: DataFrame, features: list[str], n_classes: int, folds: list[int | None]) -> dict[int | None, Moments]:
    """What fits without each of these folds standardise by, in one aggregate."""
    aggs = []
    for i, fold in enumerate(folds):
        seen = F.lit(True) if fold is None else F.col("fold") != fold
        for j, c in enumerate(features):
            aggs += [F.avg(F.when(seen, F.col(c))).alias(f"m{i}_{j}"), F.stddev_samp(F.when(seen, F.col(c))).alias(f"s{i}_{j}")]
        aggs += [F.count_if(seen & (F.col("label_index") == k)).alias(f"c{i}_{k}") for k in range(n_classes)]
    row = df.agg(*aggs).first()
    out = {}
    for i, fold in enumerate(folds):
        mean = np.array([row[f"m{i}_{j}"] or 0.0 for j in range(len(features))])
        std = np.array([row[f"s{i}_{j}"] or 0.0 for j in range(len(features))])
        out[fold] = Moments(mean, np.where(std > 0, std, 1.0), np.array([row[f"c{i}_{k}"] for k in range(n_classes)], dtype=float))
    return out


def _pass(df: DataFrame, features: list[str], points: list[Point]) -> list[Sums]:
    """Mean loss, gradient and Hessian at every point (in standardised space), from one pass."""
    sizes = [p.theta.size for p in points]

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(sum(1 + size + size * size for size in sizes))
        for batch in batches:
            raw, y, fold = batch[features].to_numpy(dtype=float), batch["label_index"].to_numpy(dtype=int), batch["fold"].to_numpy()
            total += np.concatenate([_batch_sums(raw, y, fold, point) for point in points])
        yield pd.DataFrame({"sums": [total.tobytes()]})

    def add(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = [sum(np.frombuffer(x) for x in part["sums"]) for part in parts if len(part)]
        if total:
            yield pd.DataFrame({"sums": [sum(total).tobytes()]})

    sums = df.mapInPandas(partial, "sums binary")
    at_once = max(1, RESULT_BYTES // (8 * sum(size * size for size in sizes)))
    if df.rdd.getNumPartitions() > at_once:
        sums = sums.repartition(at_once).mapInPandas(add, "sums binary")
    rest, out = sum(np.frombuffer(r["sums"]) for r in sums.collect()), []
    for point, size in zip(points, sizes):
        values, rest = np.split(rest, [1 + size + size * size])
        values = values / point.moments.counts.sum()
        out.append((values[0], values[1 : 1 + size], values[1 + size :].reshape(size, size)))
    return out


def _batch_sums(raw: np.ndarray, y: np.ndarray, fold: np.ndarray, point: Point) -> np.ndarray:
    """Loss, gradient and Hessian of some rows in one array."""
    if point.without_fold is not None:
        seen = fold != point.without_fold
        raw, y = raw[seen], y[seen]
    y = np.searchsorted(point.classes, y)
    x = np.hstack([(raw - point.moments.mean) / point.moments.std, np.ones((len(raw), 1))])
    (n_classes, d), size = point.theta.shape, point.theta.size
    z = x @ point.theta.T
    z -= z.max(axis=1, keepdims=True)
    p = np.exp(z)
    total = p.sum(axis=1, keepdims=True)
    p /= total
    rows = np.arange(len(y))
    # log p_y = z_y - log(sum exp z): finite even when p_y underflows to zero.
    loss = -(z[rows, y] - np.log(total[:, 0])).sum()
    r = p.copy()
    r[rows, y] -= 1.0
    # Hessian = sum_i (diag(p_i) - p_i p_i^T) kron (x_i x_i^T): a block diagonal of
    # probability-weighted Gram matrices minus Q^T Q with rows q_i = p_i kron x_i.
    q = (p[:, :, None] * x[:, None, :]).reshape(len(x), size)
    hess = -(q.T @ q)
    for k in range(n_classes):
        hess[k * d : (k + 1) * d, k * d : (k + 1) * d] += (x * p[:, k : k + 1]).T @ x
    return np.concatenate([[loss], (r.T @ x).ravel(), hess.ravel()])


def _l1_step(theta, grad, hess, penalised, l1, sweeps=500, tol=1e-15):
    """Minimise the local quadratic model plus the L1 penalty by coordinate descent.

    Once the sweeps have found which coordinates are zero, a linear system gives the others.
    """
    u = theta.copy()
    delta = np.zeros_like(theta)
    hd = np.zeros_like(theta)
    for sweep in range(1, sweeps + 1):
        if sweep % 10 == 0 and (exact := _on_support(theta, u, grad, hess, penalised, l1)) is not None:
            return exact
        biggest = 0.0
        for j in range(len(theta)):
            h = hess[j, j]
            if h <= 0:
                continue
            s = grad[j] + hd[j] - h * delta[j]
            target = theta[j] - s / h
            if penalised[j]:
                new = np.sign(target) * max(abs(target) - l1 / h, 0.0)
            else:
                new = target
            change = new - u[j]
            if change != 0.0:
                u[j] = new
                delta[j] += change
                hd += hess[:, j] * change
                biggest = max(biggest, abs(change))
        if biggest < tol:
            break
    return delta


def _on_support(theta, u, grad, hess, penalised, l1):
    """The exact minimiser if its zeros and signs are those of ``u``, else None."""
    signs = np.where(penalised, np.sign(u), 0.0)
    zero = penalised & (u == 0)
    delta = np.where(zero, -theta, 0.0)
    right = -(grad + l1 * signs + hess @ delta)[~zero]
    delta[~zero] = np.linalg.lstsq(hess[np.ix_(~zero, ~zero)], right, rcond=None)[0]
    slope = grad + hess @ delta
    kept = np.all(np.where(penalised & ~zero, np.sign(theta + delta), 0.0) == signs)
    return delta if kept and np.all(np.abs(slope[zero]) <= l1 * (1 + 1e-9)) else None


def _start(fit: Fit, labels: list[str], features: list[str], moments: Moments, classes: np.ndarray) -> np.ndarray:
    """Initial standardised parameters: zero weights and class log-priors, or the fit's start."""
    theta = np.zeros((len(classes), len(features) + 1))
    theta[:, -1] = np.log(moments.counts[classes] / moments.counts.sum())
    start = fit.start
    if start is not None and start.labels == list(labels) and start.features == list(features):
        warm = np.hstack([start.weights * moments.std, (start.intercepts + start.weights @ moments.mean)[:, None]])[classes]
        # A start that gave some label no chance at all is far from this optimum; begin afresh.
        if np.all(np.isfinite(warm)):
            theta = warm
    return theta.ravel()


def _residual(theta: np.ndarray, g: np.ndarray, penalised: np.ndarray, l1: float) -> float:
    """Largest violation of the optimality conditions: a zero gradient for smooth coordinates,
    ``g + l1 sign(theta) = 0`` for nonzero penalised ones and ``|g| <= l1`` for zero ones."""
    resid = np.abs(g)
    if l1 > 0:
        nonzero = penalised & (theta != 0)
        zero = penalised & (theta == 0)
        resid = np.where(nonzero, np.abs(g + l1 * np.sign(theta)), resid)
        resid = np.where(zero, np.maximum(np.abs(g) - l1, 0.0), resid)
    return float(resid.max()) if len(resid) else 0.0


def _newton_step(theta, g, h, penalised, l1, damping):
    """Minimiser of the local quadratic model (plus the L1 penalty), with optional damping."""
    h = h + damping * np.eye(len(theta))
    if l1 > 0:
        return _l1_step(theta, g, h, penalised, l1)
    return -np.linalg.lstsq(h, g, rcond=None)[0]


def _newton(theta: np.ndarray, penalised: np.ndarray, l1: float, ridge: np.ndarray, max_iter: int, tol: float) -> Generator[np.ndarray, Sums, tuple]:
    """Minimise from ``theta``: yields points, is sent their sums, and returns theta, passes and success."""

    def objective(loss, theta):
        return loss + l1 * np.abs(theta[penalised]).sum() + 0.5 * (ridge * theta * theta).sum()

    loss, grad, hess = yield theta
    iterations = 0
    while True:
        g = grad + ridge * theta
        resid = _residual(theta, g, penalised, l1)
        current = objective(loss, theta)
        log.debug("pass %d: objective %.15g, optimality residual %.3g", iterations, current, resid)
        if resid < tol or iterations >= max_iter:
            return theta, iterations, resid < tol
        h = hess + np.diag(ridge)
        scale = max(float(np.mean(np.diag(h))), 1e-12)
        damping, step = 0.0, 1.0
        while True:
            delta = _newton_step(theta, g, h, penalised, l1, damping)
            iterations += 1
            trial = theta + step * delta
            sums = yield trial
            accepted = objective(sums[0], trial) <= current + 1e-12 * abs(current)
            if accepted or step < 1e-6 or iterations >= max_iter:
                break
            # Shorten the step by damping the Newton model (towards a proximal gradient
            # step) and, once damping is large, by halving.
            log.debug("step rejected (damping %.3g, step %.3g)", damping, step)
            if damping < 1e3 * scale:
                damping = max(10 * damping, 1e-2 * scale)
            else:
                step /= 2
        theta, (loss, grad, hess) = trial, sums


def fit_many(
    df: DataFrame,
    labels: list[str],
    features: list[str],
    fits: list[Fit],
    label_col: str = "label",
    fold_col: str | None = None,
    max_iter: int = 100,
    tol: float = 1e-10,
) -> list[SoftmaxModel]:
    """Fit several models at once, as :func:`fit_softmax` fits one.

    Each pass over the rows serves every model that isn't done yet, so their number costs no
    further passes. ``fold_col`` holds the integer folds that ``Fit.without_fold`` leaves out.
    """
    index = F.create_map(*[x for i, name in enumerate(labels) for x in (F.lit(name), F.lit(i))]).cast("map<string,int>")
    fold = F.lit(0) if fold_col is None else F.col(fold_col).cast("int")
    rows = df.select(*[F.col(c).cast("double") for c in features], index[F.col(label_col)].alias("label_index"), fold.alias("fold"))
    # The rows are read once per iteration, so spread them over all cores once, then keep them.
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() < parallelism:
        rows = rows.repartition(parallelism)
    rows = rows.persist()
    d = len(features) + 1
    solvers, points, done = [], {}, {}
    try:
        moments = _moments(rows, features, len(labels), list(dict.fromkeys(f.without_fold for f in fits)))
        for i, fit in enumerate(fits):
            own = moments[fit.without_fold]
            # A label without rows here (possible in a training split) has no finite optimum: its
            # probability goes to zero. It gets weights 0 and intercept -inf and stays out of the sums.
            classes = np.flatnonzero(own.counts)
            penalised = np.arange(len(classes) * d) % d < d - 1
            # Raw-scale L2 on W is a per-coordinate ridge of l2 / std^2 on standardised weights.
            ridge = np.tile(np.append(fit.l2 / own.std**2, 0.0), len(classes))
            solvers.append(_newton(_start(fit, labels, features, own, classes), penalised, fit.l1, ridge, max_iter, tol))
            if len(classes):
                points[i] = Point(next(solvers[i]).reshape(-1, d), classes, own, fit.without_fold)
        while points:
            for (i, point), sums in zip(list(points.items()), _pass(rows, features, list(points.values()))):
                try:
                    points[i] = point._replace(theta=solvers[i].send(sums).reshape(-1, d))
                except StopIteration as end:
                    done[i] = (point.classes, *end.value)
                    del points[i]
    finally:
        rows.unpersist()
    return [_model(labels, features, moments[fit.without_fold], *done.get(i, (np.zeros(0, int), np.zeros(0), 0, True))) for i, fit in enumerate(fits)]


def _model(labels, features, moments, classes, theta, iterations, converged) -> SoftmaxModel:
    """The model on raw measures."""
    if not converged:
        log.warning("the fit stopped after %d passes without reaching its tolerance", iterations)
    theta = theta.reshape(len(classes), len(features) + 1)
    weights, intercepts = np.zeros((len(labels), len(features))), np.full(len(labels), -np.inf)
    weights[classes] = theta[:, :-1] / moments.std
    own = theta[:, -1] - weights[classes] @ moments.mean
    # Adding one constant to every intercept changes no probability; report them centred.
    intercepts[classes] = own - own.mean() if len(own) else own
    return SoftmaxModel(list(labels), list(features), weights, intercepts, iterations, converged)


def fit_softmax(
    df: DataFrame,
    labels: list[str],
    features: list[str],
    label_col: str = "label",
    l1: float = 0.0,
    l2: float = 0.0,
    max_iter: int = 100,
    tol: float = 1e-10,
    start: SoftmaxModel | None = None,
) -> SoftmaxModel:
    """Fit ``mean(log loss) + l1 * sum |W std| + (l2 / 2) * sum W^2`` with free intercepts.

    ``l1`` applies to weights on standardised measures (the usual standardised lasso), ``l2``
    to weights on raw measures. ``df`` must hold only usable rows; ``labels`` fixes the class
    order. ``max_iter`` caps the data passes (one per Newton step, plus one per retry when a
    step does not lower the objective and is damped or shortened). ``start``, a model over the same labels and
    measures (such as one fitted on a sample of the rows), is where the iterations begin.
    """
    return fit_many(df, labels, features, [Fit(l1, l2, start=start)], label_col, max_iter=max_iter, tol=tol)[0]
