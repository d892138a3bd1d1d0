"""Distributed Newton solver that fits a grid of regularised logistic regressions in shared passes over the data.

MLlib fits one penalty at a time using only gradients, which takes hundreds of passes per fit on hundreds of correlated
features. Here each pass aggregates the loss, gradient and Hessian for all candidates. The sums are shuffled by
candidate, and the receiving task computes that candidate's Newton step (for an L1 penalty, the proximal Newton step of
Lee, Sun and Saunders, 2014). The grid converges in about twenty passes, and only coefficients return to the driver.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Row

from creditloom.columns import LABEL
from creditloom.functions.matrices import to_numpy_matrix
from creditloom.models.examples import Examples
from creditloom.operators.preprocess import FEATURES
from creditloom.operators.sampling import WEIGHT
from creditloom.operators.sums import sum_matrices_by_row, unpack_sums

# The Hessian is quadratic in the number of features. These limits keep each task's partial sums under 70 MB.
MAX_FEATURES = 1024
MAX_CANDIDATES = 16

# On large datasets with more features than this, the Hessian dominates compute and shuffle size. Each row's contribution
# to it is then approximated within the given relative tolerance, and partitions are coalesced to a minimum number of
# rows per feature. The loss and gradient stay exact, so the optimum is unchanged.
_MANY_FEATURES = 100
_HESSIAN_TOLERANCE = 0.2
_TASK_ROWS_PER_FEATURE = 32

_ADMM_ITERATIONS = 300
_OVER_RELAXATION = 1.8


@dataclass
class NewtonSolver:
    """Solver state for minimising one candidate's total weighted log loss plus its penalty.

    The penalty is ``strength`` times the L1 norm of the coefficients if ``is_sparse``, or times half their squared L2
    norm otherwise. ``point`` is the next iterate: the coefficients followed by the unpenalised intercept.
    ``has_converged`` is set once a step's predicted decrease, relative to the objective, is within ``tolerance``.
    """

    strength: float
    is_sparse: bool
    tolerance: float
    passes_left: int
    point: np.ndarray
    has_converged: bool = False
    best_point: np.ndarray | None = None
    best_objective: float = math.inf

    def advance(self, step: Row) -> None:
        """Take the proposed step if the current point improved the objective; otherwise backtrack halfway."""
        self.passes_left -= 1
        self.has_converged = abs(step.gain) <= self.tolerance * step.objective
        if self.has_converged or step.objective <= self.best_objective:
            self.best_point, self.best_objective, self.point = (
                self.point,
                step.objective,
                np.array(step.point),
            )
        else:
            self.point = (self.point + self.best_point) / 2

    def propose(self, sums: np.ndarray) -> dict:
        """Return the objective at ``point``, the minimiser of its quadratic model and the predicted decrease."""
        size = len(self.point)
        loss = sums[0]
        gradient = sums[1 : size + 1]
        hessian = np.zeros((size, size))
        hessian[np.triu_indices(size)] = sums[size + 1 :]
        hessian += np.triu(hessian, 1).T
        is_penalised = np.arange(size) < size - 1
        if self.is_sparse:
            step = (
                self._sparse_minimum(gradient, hessian, is_penalised.astype(float))
                - self.point
            )
        else:
            ridge = self.strength * is_penalised
            step = -np.linalg.solve(
                hessian + np.diag(ridge), gradient + ridge * self.point
            )
        objective = loss + self._penalty(self.point)
        predicted = (
            loss
            + gradient @ step
            + step @ hessian @ step / 2
            + self._penalty(self.point + step)
        )
        return {
            "objective": objective,
            "point": self.point + step,
            "gain": objective - predicted,
        }

    def _penalty(self, point: np.ndarray) -> float:
        return self.strength * (
            np.abs(point[:-1]).sum() if self.is_sparse else point[:-1] @ point[:-1] / 2
        )

    def _sparse_minimum(
        self, gradient: np.ndarray, hessian: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Alternate damped Newton steps with soft thresholding (ADMM), which is robust to collinear features."""
        damped_inverse = np.linalg.inv(hessian / self.strength + np.eye(len(gradient)))
        offset = self.point - damped_inverse @ (gradient / self.strength + self.point)
        primal = self.point
        dual = np.clip(-gradient / self.strength, -thresholds, thresholds)
        for _ in range(_ADMM_ITERATIONS):
            prox_input = (
                primal
                + dual
                + _OVER_RELAXATION
                * (offset + damped_inverse @ (primal - dual) - primal)
            )
            dual = np.clip(prox_input, -thresholds, thresholds)
            primal = prox_input - dual
        return primal


def run_solvers(examples: Examples, solvers: Sequence[NewtonSolver]) -> None:
    """Run all solvers in lockstep until each has converged or reached its pass limit."""
    while active := [
        solver for solver in solvers if solver.passes_left and not solver.has_converged
    ]:
        for step in _compute_newton_steps(examples, active):
            active[step.key].advance(step)


def _compute_newton_steps(
    examples: Examples, solvers: Sequence[NewtonSolver]
) -> list[Row]:
    width, df, slack = len(examples.names), examples.rows, 0.0
    if examples.is_large and width > _MANY_FEATURES:
        df, slack = (
            df.coalesce(math.ceil(examples.n_rows / (_TASK_ROWS_PER_FEATURE * width))),
            _HESSIAN_TOLERANCE,
        )

    def compute_derivatives(batch: pa.RecordBatch) -> np.ndarray:
        design_matrix = np.column_stack(
            [to_numpy_matrix(batch[FEATURES], width), np.ones(len(batch))]
        )
        labels = batch[LABEL].to_numpy()
        weights = batch[WEIGHT].to_numpy()
        losses_and_gradients, hessian_weights = [], []
        for margins in (design_matrix @ solver.point for solver in solvers):
            probabilities = np.exp(-np.logaddexp(0, -margins))
            loss = weights @ (np.logaddexp(0, margins) - labels * margins)
            losses_and_gradients.append(
                np.append(loss, (weights * (probabilities - labels)) @ design_matrix)
            )
            hessian_weights.append(weights * probabilities * (1 - probabilities))
        return np.hstack(
            [
                losses_and_gradients,
                list(_compute_hessians(design_matrix, hessian_weights, slack)),
            ]
        )

    def propose_steps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, sums in zip(batch["key"].to_pylist(), unpack_sums(batch)):
                yield pa.RecordBatch.from_pylist(
                    [{"key": key, **solvers[key].propose(sums)}]
                )

    schema = "key long, objective double, point array<double>, gain double"
    return (
        sum_matrices_by_row(df, compute_derivatives)
        .mapInArrow(propose_steps, schema)
        .collect()
    )


def _compute_hessians(
    design_matrix: np.ndarray, row_weights: Iterable[np.ndarray], slack: float
) -> Iterator[np.ndarray]:
    """Yield the upper triangle of the weighted Gram matrix for each vector of row weights.

    Adjacent candidates give most rows similar weights, so each reuses the previous Hessian and updates it only for
    the rows whose weight differs by more than the relative tolerance ``slack``.
    """
    upper = np.triu_indices(design_matrix.shape[1])
    applied_weights = np.full(len(design_matrix), np.inf)
    for weights in row_weights:
        stale = np.flatnonzero(abs(weights - applied_weights) > slack * weights)
        if 3 * len(stale) > len(design_matrix):
            scaled = design_matrix * np.sqrt(weights)[:, None]
            hessian = scaled.T @ scaled
            applied_weights = weights.copy()
        else:
            stale_rows = design_matrix[stale]
            hessian += stale_rows.T @ (
                stale_rows * (weights - applied_weights)[stale, None]
            )
            applied_weights[stale] = weights[stale]
        yield hessian[upper]
