"""Newton's method for multiple regularised linear objectives that share each pass over the data.

Each pass aggregates the loss, gradient and Hessian of every unconverged objective. Log loss converges
in about six passes and hinge loss in about a dozen, regardless of the number of folds and settings;
fitting them one at a time with a first-order method takes thousands.

On a large table, those passes run on a pilot sample whose solution is used only as a warm start. Two
or three passes over the full data then meet the same convergence criterion as a start from zero.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from loanloom.models.classifier import sigmoid
from loanloom.models.data import (
    Block,
    CachedSubset,
    TrainingData,
    stratified_sample_mask,
)

MAX_PASSES = 1000
STEP_TOLERANCE = 1e-6
HINGE_TOLERANCE = 0.002
_MAX_PILOT_FRACTION = 0.25

logger = logging.getLogger(__name__)


class Objective(NamedTuple):
    """`c_value` times the weighted loss on the training folds, plus a penalty that excludes the intercept.

    `design` maps a feature matrix to a design matrix. Objectives with the same design object share
    its evaluation, and each can select a single column with `term`. If set, `shares` restricts the
    loss to a stratified sample with those per-label sampling fractions.
    """

    held_out: int
    design: Callable[[np.ndarray], np.ndarray]
    class_weights: np.ndarray
    c_value: float
    penalty: str = "l2"
    hinge: bool = False
    term: int | None = None
    shares: np.ndarray | None = None


def _compute_loss_and_derivatives(
    design_matrix: np.ndarray,
    labels: np.ndarray,
    objective: Objective,
    params: np.ndarray,
    temperature: float,
) -> list:
    """Compute the losses, gradient and Hessian at `params`.

    Both losses have the form t * log(1 + exp(slack / t)), where slack is the target margin minus the
    signed margin. Temperature t = 1 with a target of 0 gives the log loss; a target of 1 gives a
    smoothed hinge loss that approaches the exact one as t decreases.
    """
    design_matrix = (
        design_matrix
        if objective.term is None
        else design_matrix[:, [0, 1 + objective.term]]
    )
    weights = objective.class_weights[labels]
    signs = 2.0 * labels - 1
    slack = objective.hinge - signs * (design_matrix @ params)
    loss_slope = sigmoid(slack / temperature)
    hinge_losses = slack.clip(0)
    losses = np.array(
        [
            hinge_losses - temperature * np.log(np.maximum(loss_slope, 1 - loss_slope)),
            hinge_losses,
            loss_slope * slack,
        ]
    )
    weighted_design = (
        design_matrix
        * np.sqrt(weights * loss_slope * (1 - loss_slope) / temperature)[:, None]
    )
    return [
        losses @ weights,
        -(weights * loss_slope * signs) @ design_matrix,
        weighted_design.T @ weighted_design,
    ]


def _compute_block_derivatives(
    block: Block, trials: Sequence[tuple[Objective, np.ndarray, float]]
) -> list:
    """Compute each trial's losses and derivatives on one block, holding one design matrix in memory at a time."""
    indices_by_design = defaultdict(list)
    results = [None] * len(trials)
    for index, (objective, *_) in enumerate(trials):
        indices_by_design[objective.held_out, id(objective.design)].append(index)
    for indices in indices_by_design.values():
        objective = trials[indices[0]][0]
        train_mask = block.folds != objective.held_out
        if objective.shares is not None:
            train_mask &= stratified_sample_mask(block, objective.shares)
        # Use column-major order so later matrix products run along the long axis.
        matrix = block.matrix.T.compress(train_mask, axis=1).T
        design_matrix = np.insert(objective.design(matrix), 0, 1.0, axis=1)
        labels = block.labels[train_mask]
        for index in indices:
            results[index] = _compute_loss_and_derivatives(
                design_matrix, labels, *trials[index]
            )
    return results


def _lasso_step(
    params: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    """Find the step that minimises the local quadratic model plus the L1 penalty, using coordinate descent."""
    new_params = params.copy()
    model_gradient = gradient.copy()
    for _ in range(500):
        previous_params = new_params.copy()
        for j, curvature in enumerate(hessian.diagonal()):
            unpenalised = new_params[j] - model_gradient[j] / curvature
            updated = (
                np.sign(unpenalised) * max(abs(unpenalised) - 1 / curvature, 0)
                if j
                else unpenalised
            )
            model_gradient += hessian[j] * (updated - new_params[j])
            new_params[j] = updated
        if np.abs(new_params - previous_params).max() < STEP_TOLERANCE / 100:
            break
    return new_params - params


class _Descent:
    """Solver state for one objective: the best `point` so far and the `trial` point to evaluate next."""

    def __init__(self, objective: Objective, term_count: int):
        if objective.penalty not in ("l1", "l2") or objective.c_value <= 0:
            raise ValueError(
                f"Need a penalty of 'l1' or 'l2' and C > 0, not {objective.penalty}, {objective.c_value}"
            )
        self.objective = objective
        self.point = self.trial = np.zeros(1 + term_count)
        self.value = np.inf
        self.temperature = 0.5 if objective.hinge else 1.0
        self.finished = self.is_borrowed = False

    def on_sample(self, fractions: np.ndarray) -> "_Descent":
        """Create a solver for a stratified sample, reweighting each class by its inverse sampling fraction."""
        objective = self.objective._replace(
            class_weights=self.objective.class_weights / fractions, shares=fractions
        )
        return _Descent(objective, len(self.point) - 1)

    def start_from(self, pilot: "_Descent") -> None:
        """Warm-start from the pilot's solution. At least one more step is taken before convergence."""
        self.point, self.trial, self.temperature, self.is_borrowed = (
            pilot.point,
            pilot.point,
            pilot.temperature,
            True,
        )

    def advance(
        self, losses: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
    ) -> None:
        """Accept the trial point or backtrack, using its losses and derivatives to choose the next trial."""
        c_value = self.objective.c_value
        is_lasso = self.objective.penalty == "l1"
        coefficients = np.concatenate([[0.0], self.trial[1:]])
        penalty = (
            np.abs(coefficients).sum() if is_lasso else coefficients @ coefficients / 2
        )
        value, hinge_value, dual_value = c_value * losses + penalty
        if value > self.value * (1 + 1e-12):
            self.trial = self.point + (self.trial - self.point) / 3
            return
        self.point, self.value = self.trial, value

        regularised_hessian = c_value * hessian + 1e-9 * np.eye(len(gradient))
        if is_lasso:
            step = _lasso_step(self.point, c_value * gradient, regularised_hessian)
        else:
            regularised_hessian[1:, 1:] += np.eye(len(gradient) - 1)
            step = -np.linalg.solve(
                regularised_hessian, c_value * gradient + coefficients
            )
        self.trial = self.point + step

        if self.is_borrowed:
            self.is_borrowed = False
        elif not self.objective.hinge:
            if not np.abs(step).max() > STEP_TOLERANCE:
                self.point, self.finished = self.trial, True
        elif step @ regularised_hessian @ step < HINGE_TOLERANCE / 4 * hinge_value:
            # At the smoothed optimum, the duality gap bounds the distance from the true minimum.
            self.finished = hinge_value - dual_value < HINGE_TOLERANCE * hinge_value
            if not self.finished:
                self.temperature, self.value = self.temperature / 3, np.inf


def _descend(data: TrainingData | CachedSubset, solvers: Sequence[_Descent]) -> None:
    for _ in range(MAX_PASSES):
        active = [solver for solver in solvers if not solver.finished]
        if not active:
            return
        trials = [
            (solver.objective, solver.trial, solver.temperature) for solver in active
        ]
        for solver, aggregates in zip(
            active,
            data.sum(
                lambda block, trials=trials: _compute_block_derivatives(
                    Block(*block), trials
                )
            ),
        ):
            solver.advance(*aggregates)
    logger.warning("Some linear models did not converge in %d passes", MAX_PASSES)


def minimise(
    data: TrainingData, objectives: Sequence[Objective], pilot_hinges: bool = False
) -> list[np.ndarray]:
    """Minimise each objective and return its parameters: the intercept, then one coefficient per term.

    Hinge loss solutions vary within `HINGE_TOLERANCE` depending on the starting point, so they are
    warm-started from a pilot sample only if `pilot_hinges` is set.
    """
    empty_matrix = np.zeros((0, len(data.features)))
    solvers = []
    pilots = {}
    for objective in objectives:
        solvers.append(
            _Descent(
                objective,
                (
                    objective.design(empty_matrix).shape[1]
                    if objective.term is None
                    else 1
                ),
            )
        )
        fractions = data.pilot_shares(objective.held_out)
        is_large = (
            np.average(fractions, weights=data.label_counts(objective.held_out))
            <= _MAX_PILOT_FRACTION
        )
        if is_large and (pilot_hinges or not objective.hinge):
            pilots[solvers[-1]] = solvers[-1].on_sample(fractions)
    if pilots:
        _descend(data.pilot, list(pilots.values()))
    for solver, pilot in pilots.items():
        if pilot.finished:
            solver.start_from(pilot)
    _descend(data, solvers)
    return [solver.point for solver in solvers]
