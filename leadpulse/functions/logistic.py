"""Logistic regressions on parts of the same inputs: a pass over the rows moves every fit.

Each fit takes Newton steps. Its curvature is costly, so it is kept as long as the slope still falls
fast. A task returns only sums: slopes, curvatures and losses of the fits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_PASSES = 100
#: A slope that falls by less than this factor in a step asks for a new curvature.
FAST = 10.0


@dataclass
class Layout:
    """Where inputs lie in a row's vector: first the levels of each code in turn, then the numbers."""

    levels: Sequence[int]
    numbers: int

    @property
    def width(self) -> int:
        return sum(self.levels) + self.numbers

    def vectors(self, codes: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """One row per lead; the last column is 1, for the intercept."""
        out = np.zeros((len(codes), self.width + 1))
        starts = np.cumsum([0, *self.levels[:-1]], dtype=np.int64)
        out[np.arange(len(codes))[:, None], starts + codes] = 1.0
        out[:, sum(self.levels) : -1] = numbers
        out[:, -1] = 1.0
        return out


@dataclass
class Fit:
    """``used``: which inputs take part. ``weights``: one per input (0 if unused), then the intercept."""

    used: np.ndarray
    weights: np.ndarray
    loss: float = np.inf
    slope: float = np.inf
    curvature: np.ndarray | None = None
    step: np.ndarray = field(default_factory=lambda: np.zeros(1))


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def packed(rows: DataFrame, codes: Column, numbers: Column, label: Column, weight: Column) -> DataFrame:
    """Rows in blocks of a few thousand, as bytes that a pass reads without conversion.

    ``codes`` is an array of level numbers (each below 65,536), ``numbers`` one of doubles.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                parts = [_matrix(batch.column(0), np.uint16), _matrix(batch.column(1), np.float64), *(batch.column(i).to_numpy() for i in (2, 3))]
                yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in parts], ["codes", "numbers", "label", "weight"])

    chosen = rows.select(codes.alias("codes"), numbers.alias("numbers"), label.cast("double").alias("label"), weight.cast("double").alias("weight"))
    return chosen.mapInArrow(pack, "codes binary, numbers binary, label binary, weight binary")


def _sums(blocks: DataFrame, layout: Layout, fits: dict[int, tuple[np.ndarray, bool]]) -> dict[int, np.ndarray]:
    """Loss and slope of each fit at its weights and, where asked for, the curvature."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = layout.width + 1
        sums = {i: np.zeros(1 + size + size * size * curved) for i, (_, curved) in fits.items()}
        all_weights = np.column_stack([w for w, _ in fits.values()])
        for batch in batches:
            for codes, numbers, y, weight in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                y, weight = np.frombuffer(y), np.frombuffer(weight)
                x = layout.vectors(np.frombuffer(codes, np.uint16).reshape(len(y), -1), np.frombuffer(numbers).reshape(len(y), -1))
                at = x @ all_weights
                p = 1.0 / (1.0 + np.exp(-at))
                loss = weight @ (np.logaddexp(0.0, at) - y[:, None] * at)
                slopes = x.T @ (weight[:, None] * (p - y[:, None]))
                for k, (i, (_, curved)) in enumerate(fits.items()):
                    sums[i][0] += loss[k]
                    sums[i][1 : size + 1] += slopes[:, k]
                    if curved:
                        sums[i][size + 1 :] += (x.T @ (x * (weight * p[:, k] * (1.0 - p[:, k]))[:, None])).ravel()
        yield pa.RecordBatch.from_pandas(pd.DataFrame({"fit": [*sums], "sums": [s.tolist() for s in sums.values()]}), preserve_index=False)

    def total(found: pa.Table) -> pa.Table:
        sums = _matrix(found.column("sums").combine_chunks(), np.float64).sum(axis=0)
        return pa.table({"fit": found.column("fit")[:1], "sums": pa.array([sums.tolist()], pa.list_(pa.float64()))})

    kinds = "fit long, sums array<double>"
    return {r["fit"]: np.array(r["sums"]) for r in blocks.mapInArrow(add_up, kinds).groupBy("fit").applyInArrow(total, kinds).collect()}


def fit_logistic(blocks: DataFrame, layout: Layout, fits: Sequence[Fit], tol: float = 1e-7) -> Sequence[Fit]:
    """Move each fit to the least sum of weighted log loss and half its squared weights (without
    the intercept), until no weight moves further than ``tol``. ``blocks`` come from ``packed``."""
    penalty = np.r_[np.ones(layout.width), 0.0]
    moving = {i: f for i, f in enumerate(fits) if np.isfinite(f.weights).all()}
    for _ in range(MAX_PASSES):
        if not moving:
            break
        size = layout.width + 1
        for i, sums in _sums(blocks, layout, {i: (f.weights, f.curvature is None) for i, f in moving.items()}).items():
            f, taking_part = moving[i], np.r_[moving[i].used, True]
            loss = sums[0] + 0.5 * (penalty * f.weights**2).sum()
            if len(sums) > size + 1:
                f.curvature = sums[size + 1 :].reshape(size, size) + np.diag(penalty)
            if loss > f.loss * (1 + 1e-12):  # too far: half of the way back
                f.step = f.step / 2
                f.weights, f.curvature = f.weights - f.step, None
                continue
            slopes = (sums[1 : size + 1] + penalty * f.weights)[taking_part]
            f.step = np.zeros(size)
            f.step[taking_part] = -np.linalg.solve(f.curvature[np.ix_(taking_part, taking_part)], slopes)
            slope = np.abs(slopes).max()
            f.weights, f.loss = f.weights + f.step, loss
            if np.abs(f.step).max() <= tol:
                del moving[i]
            elif slope > f.slope / FAST:
                f.curvature = None
            f.slope = slope
    return fits


def fit_parts(blocks: DataFrame, layout: Layout, parts: Sequence[np.ndarray]) -> np.ndarray:
    """Weights of a fit on each part of the inputs, one column each, with the intercept last.

    A fit on all inputs comes first. Its curvature tells about where the others end.
    """
    size = layout.width + 1
    (whole,) = fit_logistic(blocks, layout, [Fit(np.ones(layout.width, bool), np.zeros(size))])
    curvature = _sums(blocks, layout, {0: (whole.weights, True)})[0][size + 1 :].reshape(size, size) + np.diag(np.r_[np.ones(layout.width), 0.0])
    fits = []
    for used in parts:
        on, start = np.r_[used, True], np.zeros(size)
        start[on] = np.linalg.solve(curvature[np.ix_(on, on)], curvature[on] @ whole.weights)
        fits.append(Fit(used, start))
    return np.column_stack([f.weights for f in fit_logistic(blocks, layout, fits)])
