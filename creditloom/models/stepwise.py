"""Forward feature selection for logistic regression without fitting every candidate.

All candidates warm-start from the current model, so one gradient and Hessian over all features give
each its first Newton step. The same pass bounds how much each can reduce the loss: a row's
curvature falls by at most a factor of e when its log-odds move by 1 (Bach 2010, arXiv:0910.4627),
so the loss has a known quadratic lower bound inside an ellipsoid. If that quadratic exceeds the
current loss on the whole boundary, the convex loss has its minimum inside the ellipsoid, and that
minimum is no lower than the quadratic's.

A candidate is pruned only if this bound proves it worse than one that was fitted.
"""

import math
from collections.abc import Sequence

import numpy as np

from creditloom.models.newton import (
    MAX_PASSES,
    FitState,
    LossRequest,
    RegressionSpec,
    Solver,
    warn_unconverged,
)

# Ellipsoid radius, in multiples of the last added feature's step. It affects only performance.
_STEPS_ACROSS = 2.5

# Relative tolerance for floating-point error in sums.
_ROUNDING_TOLERANCE = 1e-9


class _LossApproximation:
    """Local quadratic loss over all features, with a lower bound for steps v @ metric @ v <= 1."""

    def __init__(
        self, columns: Sequence[int], coefficients: np.ndarray, metric: np.ndarray
    ):
        self._metric = metric
        self._centre = np.zeros(len(metric))
        self._centre[_coefficient_indices(columns)] = coefficients
        request = LossRequest(tuple(range(len(metric) - 1)), self._centre)
        self.probes = [
            request,
            request._replace(reach=np.linalg.inv(np.linalg.cholesky(metric))),
        ]

    def take_in(self, loss_sums: np.ndarray, bound_sums: np.ndarray) -> None:
        """Store the aggregates computed for the two ``probes``."""
        size = len(self._centre)
        self._loss, self._gradient = loss_sums[0], loss_sums[1 : size + 1]
        self.hessian, self._floor = (
            s[size + 1 :].reshape(size, size) for s in (loss_sums, bound_sums)
        )

    def begin(self, columns: tuple[int, ...]) -> FitState:
        """Start a fit on ``columns``, a superset of the model's, and take its first Newton step."""
        indices = _coefficient_indices(columns)
        fit = FitState(RegressionSpec(columns, start=tuple(self._centre[indices])))
        hessian = self.hessian[np.ix_(indices, indices)]
        fit.advance(np.r_[self._loss, self._gradient[indices], hessian.ravel()])
        return fit

    def least_loss(self, columns: Sequence[int]) -> float:
        """Return a lower bound on the loss of any fit on ``columns``; -inf if none is provable."""
        indices = _coefficient_indices(columns)
        block = np.ix_(indices, indices)
        whitening = np.linalg.inv(np.linalg.cholesky(self._metric[block]))
        eigvals, eigvecs = np.linalg.eigh(whitening @ self._floor[block] @ whitening.T)
        if eigvals[0] <= _ROUNDING_TOLERANCE * eigvals[-1]:
            return -math.inf
        gradient = eigvecs.T @ whitening @ self._gradient[indices]
        gain = gradient**2 @ (1 / eigvals) / 2
        max_distance = np.linalg.norm(gradient / eigvals) + math.sqrt(
            2 * gain / eigvals[0]
        )
        return (
            self._loss * (1 - _ROUNDING_TOLERANCE) - gain
            if max_distance < 1
            else -math.inf
        )


class ForwardSearch:
    """Extends unpenalised fits one feature at a time, from a solver's ``width`` features."""

    def __init__(self, solver: Solver, width: int):
        self._solver, self._width = solver, width
        self._metric = np.eye(width + 1)
        self._outlooks: dict[FitState, _LossApproximation] = {}

    def contenders(self, base: FitState, margin: float) -> list[FitState]:
        """Fit one-feature extensions of ``base``, including all within ``margin`` of the best."""
        selected, approx = base.regression.columns, self._outlooks.get(base)
        if approx is None:
            approx = _LossApproximation(selected, base.coefficients, self._metric)
            approx.take_in(*self._solver.one_pass(approx.probes))
        fits = [
            approx.begin((*selected, i))
            for i in range(self._width)
            if i not in selected
        ]
        bounds = {fit: approx.least_loss(fit.regression.columns) for fit in fits}

        best_fit = min(fits, key=lambda fit: fit.expected_loss)
        ridge = (
            _ROUNDING_TOLERANCE * (1 + approx.hessian.trace()) * np.eye(self._width + 1)
        )
        squared_step = 1 + 2 * (best_fit.loss - best_fit.expected_loss)
        self._metric = (approx.hessian + ridge) / (_STEPS_ACROSS**2 * squared_step)
        self._outlooks = {}

        # Expected loss only sets the fit order. Pruned candidates must be worse than a finished fit.
        finished, best_loss, bounds[best_fit] = [], best_fit.expected_loss, -math.inf
        while pending := [
            f for f in fits if f not in finished and bounds[f] <= best_loss + margin
        ]:
            finished += pending
            self._finish(pending)
            best_loss = min(fit.loss for fit in finished)
        return finished

    def _finish(self, fits: Sequence[FitState]) -> None:
        """Fit to convergence, using the same passes to approximate the likely best fit's loss."""
        for _ in range(MAX_PASSES):
            unfinished = [fit for fit in fits if not fit.is_done]
            if not unfinished:
                return
            requests = [fit.probe for fit in unfinished]
            best_fit = min(fits, key=lambda fit: fit.expected_loss)
            if not best_fit.is_done:
                approx = _LossApproximation(
                    best_fit.regression.columns, best_fit.trial, self._metric
                )
                self._outlooks[best_fit] = approx
                requests += approx.probes
            results = self._solver.one_pass(requests)
            if not best_fit.is_done:
                approx.take_in(*results[len(unfinished) :])
            for fit, sums in zip(unfinished, results):
                fit.advance(sums)
        if not all(fit.is_done for fit in fits):
            warn_unconverged(MAX_PASSES)


def _coefficient_indices(columns: Sequence[int]) -> list[int]:
    """Return the indices of the intercept and of ``columns`` in the full coefficient vector."""
    return [0, *(i + 1 for i in columns)]
