"""Soft-margin (hinge loss) classifiers, trained until the result is proven close to the best.

The hinge's corner is rounded off over about ``width``, so that Newton's method applies. One pass
over the rows gives the gradient, the curvature and a feasible point of the dual problem,
which no classifier's objective can fall below. Training goes on, with an ever narrower rounding,
until the objective is within ``tolerance`` of that bound; there is no number of steps after
which it would stop short. Large tables start from the weights that suit some of their rows, which
saves most passes over all of them. Between passes only weights and one matrix of sums are kept, whatever
the number of rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

#: Turns rows of features into rows of the space in which the classifier is linear.
FeatureMap = Callable[[np.ndarray], np.ndarray]
#: Tasks that add up the sums of all partitions first, so that the driver receives this many only.
ADDING_TASKS = 4
#: Up to this dimension a partition's sums take under 10 KB and go to the driver directly.
DIRECT_DIMENSION = 32
#: At least so many rows find the first weights, and each further step takes that many times more.
FIRST_ROWS, GROWTH = 10_000, 8


@dataclass(frozen=True)
class MarginModel:
    """``weights`` (the intercept last), the ``objective`` reached and a ``bound`` below the best one."""

    weights: np.ndarray
    objective: float
    bound: float
    feature_map: FeatureMap

    def prediction(self, features: Column) -> Column:
        """1 or 0 for each array of features."""
        w, mapped = self.weights, self.feature_map

        @F.pandas_udf("int")
        def side(x: pd.Series) -> pd.Series:
            return pd.Series((mapped(np.vstack(x.to_numpy())) @ w[:-1] + w[-1] > 0).astype(np.int32))

        return side(features)


def _dual_bound(pull: np.ndarray, c: float) -> float:
    """A value that no classifier's objective is below. The dual values of both labels must have
    equal sums, so those of the label with the larger sum are scaled down."""
    sums = np.abs(pull[:, -1])
    if not sums.all():
        return 0.0
    v = c * (sums.min() / sums) @ pull[:, :-1]
    return 2 * c * sums.min() - 0.5 * v @ v


@dataclass(frozen=True)
class _Sums:
    hinge: float
    rounded: float
    pull: np.ndarray  # sums of dual value x signed row, for label 0 and label 1
    curvature: np.ndarray


def _add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = None
    for batch in batches:
        for part in batch["sums"]:
            part = np.frombuffer(part)
            total = part.copy() if total is None else total + part
    if total is not None:
        yield pd.DataFrame({"sums": [total.tobytes()]})


def _sums(train: DataFrame, w: np.ndarray, width: float, feature_map: FeatureMap) -> _Sums:
    """All sums over the training rows that a step from ``w`` needs, in one pass.

    A row's dual value is near 1 where its margin is missed, near 0 where it is kept, and changes
    between them over about ``width``."""
    k = len(w)

    def of_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(2 + 2 * k + k * k)
        for batch in batches:
            if batch.empty:
                continue
            x, positive = feature_map(np.vstack(batch["x"].to_numpy())), batch["y"].to_numpy() > 0
            signed = np.column_stack([x, np.ones(len(x))]) * np.where(positive, 1.0, -1.0)[:, None]
            short = 1.0 - signed @ w
            dual = 0.5 + 0.5 * np.tanh(short / (2 * width))
            rounded = width * np.logaddexp(0.0, short / width)
            # Further from the corner the curvature is below what a sum in double precision can hold.
            near = np.abs(short) < 50 * width
            bent = signed[near]
            bend = (bent.T * (dual * (1 - dual) / width)[near]) @ bent
            total += np.concatenate([[np.maximum(short, 0).sum(), rounded.sum()], (dual * ~positive) @ signed,
                                     (dual * positive) @ signed, bend.ravel()])
        yield pd.DataFrame({"sums": [total.tobytes()]})

    parts = train.mapInPandas(of_rows, "sums binary")
    if k > DIRECT_DIMENSION:
        parts = parts.repartition(ADDING_TASKS).mapInPandas(_add_up, "sums binary")
    total = sum(np.frombuffer(row.sums) for row in parts.collect())
    return _Sums(total[0], total[1], total[2:2 + 2 * k].reshape(2, k), total[2 + 2 * k:].reshape(k, k))


def _minimise(sums: Callable[[np.ndarray, float], _Sums], w: np.ndarray, width: float, c: float,
              tolerance: float) -> tuple[np.ndarray, float, float, float]:
    """Weights, objective, bound and last width, by damped Newton steps from ``w`` with an ever
    sharper corner."""
    penalty, bound = np.append(np.ones(len(w) - 1), 0.0), 0.0
    step, last = w, np.inf
    while True:
        s = sums(w, width)
        size = 0.5 * (penalty * w) @ w
        objective, rounded = size + c * s.hinge, size + c * s.rounded
        bound = max(bound, _dual_bound(s.pull, c))
        if objective - bound <= tolerance * max(objective, 1e-9 * c):
            return w, objective, bound, width
        if rounded > last * (1 + 1e-9):  # The last step went too far.
            step = step / 3
            w = w - 2 * step
            continue
        slope = penalty * w - c * s.pull.sum(axis=0)
        step = -np.linalg.lstsq(np.diag(penalty) + c * s.curvature, slope, rcond=None)[0]
        # The bound is only close once the steps for this width have all but ended.
        solved = -slope @ step <= 1e-3 * tolerance * tolerance * objective
        w, last = w + step, np.inf if solved else rounded
        width = width / 8 if solved else width


def fit_margin(train: DataFrame, features: Column, label: Column, dimension: int, c: float = 1.0,
               feature_map: FeatureMap = np.asarray, tolerance: float = 1e-3) -> MarginModel:
    """Minimise 0.5 |w|^2 + c * (sum of hinge losses), the intercept free of penalty.

    ``features`` is an array of numbers without nulls, ``label`` is 1 or 0, and ``dimension`` the
    length of a row after ``feature_map``. The result's objective exceeds the least possible one by
    at most ``tolerance`` of itself. Without rows, all weights are 0."""
    rows = train.select(features.alias("x"), label.cast("int").alias("y")).persist()
    try:
        count, w, width = rows.count(), np.zeros(dimension + 1), 1.0
        if not count:
            return MarginModel(w, 0.0, 0.0, feature_map)
        steps = int(math.log(max(count / FIRST_ROWS, 1), GROWTH))
        for every in [GROWTH ** i for i in range(steps, 0, -1)]:
            some = rows.where(F.pmod(F.xxhash64("x"), F.lit(every)) == 0).persist()
            if share := some.count() / count:
                w, _, _, width = _minimise(lambda w, width: _sums(some, w, width, feature_map), w, width, c / share, tolerance)
            some.unpersist()
        w, objective, bound, _ = _minimise(lambda w, width: _sums(rows, w, width, feature_map), w, width, c, tolerance)
        return MarginModel(w, objective, bound, feature_map)
    finally:
        rows.unpersist()
