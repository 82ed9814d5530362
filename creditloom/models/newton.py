"""Batched fitting of many small logistic regressions using shared passes over a table.

Variable selection and cross-validation need hundreds of fits, and MLlib would scan the table
dozens of times for each. Newton's method needs about six passes, and all fits share each pass:
each task sums the loss, gradient and Hessian of every fit over its partition, Spark aggregates
the partial sums, and only the totals are collected to the driver.
"""

import logging
import math
import sys
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.frames import cached
from creditloom.functions.inputs import InputExpressions
from creditloom.models.linear import LinearModel
from creditloom.operators.ordering import training_partition_count
from creditloom.schema import CUSTOMER, LABEL

log = logging.getLogger(__name__)

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Hessian size is quadratic in the number of inputs, so wider problems are left to MLlib.
MAX_WIDTH = 256
MAX_PASSES = 200

# A fit converges when its loss is this close to the optimum, or as close as precision allows.
_TOLERANCE = 1e-8
_RELATIVE_TOLERANCE = 1e-12

# Collect partial sums directly up to this many partitions; above it, aggregate in a shuffle first.
_DIRECT_PARTITIONS = 16

# Rows are cached as binary blocks, which transfer from the JVM to NumPy far faster than individual
# values, and are processed in chunks that fit in the CPU cache. An Arrow batch has 10,000 blocks.
_BLOCK_BYTES = 2048
_CHUNK_ROWS = 1024


@dataclass(frozen=True)
class RegressionSpec:
    """A regression on the input indices ``columns``, excluding rows in ``held_out_fold``.

    The objective is the summed log loss plus ``penalty`` times half the squared L2 norm of the
    weights. ``start`` holds initial values for the intercept and weights.
    """

    columns: tuple[int, ...]
    penalty: float = 0.0
    held_out_fold: int | None = None
    start: tuple[float, ...] | None = None


class LossRequest(NamedTuple):
    """A request for the loss, gradient and Hessian at ``coefficients`` (intercept first).

    If ``reach`` is set, the Hessian is that of a quadratic lower bound on the loss, valid for any
    step that changes the log-odds of each row x by at most the norm of ``reach @ x``.
    """

    columns: tuple[int, ...]
    coefficients: np.ndarray
    held_out_fold: int | None = None
    reach: np.ndarray | None = None


class FitState:
    """Optimiser state: the best ``coefficients`` so far (intercept first) and their ``loss``."""

    def __init__(self, regression: RegressionSpec):
        self.regression = regression
        size = len(regression.columns) + 1
        self.trial = np.array(regression.start or [0.0] * size)
        self.coefficients = self.trial
        self.loss = math.inf
        self.is_done = False
        self._last_gain = 0.0

    @property
    def probe(self) -> LossRequest:
        """The loss request to evaluate before the next call to ``advance``."""
        return LossRequest(
            self.regression.columns, self.trial, self.regression.held_out_fold
        )

    @property
    def expected_loss(self) -> float:
        """The estimated loss at convergence, based on the last step's predicted decrease."""
        return self.loss if self.is_done else self.loss - self._last_gain

    def model(self, width: int) -> LinearModel:
        """Return a linear model over ``width`` inputs, with weight 0 for excluded inputs."""
        weights = np.zeros(width)
        weights[list(self.regression.columns)] = self.coefficients[1:]
        return LinearModel(float(self.coefficients[0]), tuple(weights.tolist()))

    def advance(self, sums: np.ndarray) -> None:
        """Take a Newton step or backtrack, given the loss, gradient and Hessian at ``trial``."""
        size = len(self.trial)
        ridge = np.r_[0.0, np.full(size - 1, self.regression.penalty)]
        loss = sums[0] + ridge @ self.trial**2 / 2
        tolerance = max(_TOLERANCE, _RELATIVE_TOLERANCE * loss)
        if loss > self.loss + tolerance:
            self.trial = self.coefficients + (self.trial - self.coefficients) / 4
            return

        gradient = sums[1 : size + 1] + ridge * self.trial
        hessian = sums[size + 1 :].reshape(size, size) + np.diag(ridge)
        # Least squares handles a singular Hessian caused by constant or duplicate inputs.
        step = np.linalg.lstsq(hessian, -gradient, rcond=1e-13)[0]
        self.coefficients, self.loss = self.trial, float(loss)
        self.trial = self.coefficients + step

        # The quadratic model predicts the step's gain (loss decrease). Once convergence is
        # quadratic, its relative error is roughly the ratio of this gain to the previous one.
        gain = -gradient @ step / 2
        estimated_error = (
            gain * gain / self._last_gain if gain < self._last_gain else gain
        )
        self._last_gain = gain
        if estimated_error < tolerance:
            self.coefficients, self.loss, self.is_done = (
                self.trial,
                float(loss - gain),
                True,
            )


class Solver:
    """Fits regressions on one table of ``inputs``, ``label`` and an optional ``fold``."""

    def __init__(self, blocks_df: DataFrame, num_partitions: int):
        self._table = blocks_df
        self._partitions = num_partitions

    def solve(
        self, regressions: Sequence[RegressionSpec], max_passes: int = MAX_PASSES
    ) -> list[FitState]:
        """Fit all ``regressions``. Fits unconverged after ``max_passes`` keep their best result."""
        fits = [FitState(regression) for regression in regressions]
        for _ in range(max_passes):
            active_fits = [fit for fit in fits if not fit.is_done]
            if not active_fits:
                return fits
            for fit, sums in zip(
                active_fits, self.one_pass([fit.probe for fit in active_fits])
            ):
                fit.advance(sums)
        if not all(fit.is_done for fit in fits):
            warn_unconverged(max_passes)
        return fits

    def one_pass(self, probes: Sequence[LossRequest]) -> list[np.ndarray]:
        """Scan the table once and return a flat array of loss, gradient and Hessian per request."""
        sums_df = self._table.mapInArrow(
            partial(_compute_partition_sums, probes), "cell int, amount double"
        )
        if self._partitions > _DIRECT_PARTITIONS:
            sums_df = sums_df.groupBy("cell").agg(F.sum("amount").alias("amount"))
        arrow_table = sums_df.toArrow()
        totals = np.bincount(
            arrow_table["cell"].to_numpy(), arrow_table["amount"].to_numpy()
        )
        return np.split(
            totals, np.cumsum([_cell_count(p.coefficients) for p in probes])[:-1]
        )


def warn_unconverged(iterations: int) -> None:
    """Warn that a fit reached its iteration limit without converging; it is still used."""
    log.warning("A logistic fit did not converge in %d iterations", iterations)


@contextmanager
def solver_for(examples: DataFrame, rows: int) -> Iterator[Solver]:
    """Yield a solver with ``examples`` cached until the context exits. ``rows`` is the row count."""
    fold = F.col("fold") if "fold" in examples.columns else F.lit(0)
    num_partitions = training_partition_count(examples, rows)
    row_array = F.concat(
        InputExpressions(examples).dense, F.array(F.lit(1.0), LABEL, fold)
    ).alias("row")
    rows_df = examples.repartition(num_partitions, CUSTOMER).select(row_array)
    with cached(
        rows_df.mapInArrow(_pack_blocks, "width int, block binary")
    ) as blocks_df:
        yield Solver(blocks_df, num_partitions)


def _cell_count(coefficients: np.ndarray) -> int:
    return 1 + len(coefficients) + len(coefficients) ** 2


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialise rows (inputs, constant 1, label, fold) into binary blocks of doubles."""
    for batch in batches:
        rows = batch["row"].flatten().to_numpy().reshape(batch.num_rows, -1)
        step = _BLOCK_BYTES // rows[0].nbytes + 1
        blocks = [
            rows[start : start + step].tobytes() for start in range(0, len(rows), step)
        ]
        widths = np.full(len(blocks), rows.shape[1], dtype=np.int32)
        yield pa.record_batch({"width": widths, "block": blocks})


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Deserialise ``_pack_blocks`` output into matrices with one column per original row."""
    for batch in batches:
        blocks = batch["block"]
        _, offsets, data_buffer = blocks.buffers()
        begin, end = np.frombuffer(offsets, np.int32)[
            [blocks.offset, blocks.offset + len(blocks)]
        ]
        values = np.frombuffer(data_buffer[begin:end])
        rows = values.reshape(-1, batch["width"][0].as_py())
        for start in range(0, len(rows), _CHUNK_ROWS):
            yield np.ascontiguousarray(rows[start : start + _CHUNK_ROWS].T)


def _compute_partition_sums(
    probes: list, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the concatenated loss, gradient and Hessian of every request for one partition."""
    intercept_idx, label_idx, fold_idx = -3, -2, -1
    input_indices = [np.array([intercept_idx, *probe.columns]) for probe in probes]
    held_out = np.array(
        [[-1 if p.held_out_fold is None else p.held_out_fold] for p in probes]
    )
    sums = [np.zeros(_cell_count(probe.coefficients)) for probe in probes]
    for chunk in _unpack_blocks(batches):
        weights = np.zeros((len(probes), len(chunk)))
        for row, indices, probe in zip(weights, input_indices, probes):
            row[indices] = probe.coefficients
        # Use the odds against the true class to preserve precision for very small losses.
        signs = 1 - 2 * chunk[label_idx]
        train_mask = chunk[fold_idx] != held_out
        neg_margins = weights @ chunk * signs
        odds = np.exp(-np.abs(neg_margins))
        max_probs = train_mask / (1 + odds)
        losses = (train_mask * (np.maximum(neg_margins, 0) + np.log1p(odds))).sum(
            axis=1
        )
        gradients = (
            np.where(neg_margins > 0, max_probs, odds * max_probs) * signs
        ) @ chunk.T
        sqrt_curvatures = np.sqrt(odds) * max_probs
        for i, (total, indices, probe) in enumerate(zip(sums, input_indices, probes)):
            scaled = chunk[indices]
            if probe.reach is not None:
                # For a log-odds change m, scaling the curvature by 2 / (2 + m) gives a lower bound.
                deltas = probe.reach @ scaled
                sqrt_curvatures[i] /= np.sqrt(
                    1 + np.sqrt(np.einsum("ij,ij->j", deltas, deltas)) / 2
                )
            scaled *= sqrt_curvatures[i]
            total[0] += losses[i]
            total[1 : 1 + len(indices)] += gradients[i, indices]
            total[1 + len(indices) :] += (scaled @ scaled.T).ravel()
    flat_sums = np.concatenate(sums)
    yield pa.record_batch(
        {"cell": np.arange(len(flat_sums), dtype=np.int32), "amount": flat_sums}
    )
