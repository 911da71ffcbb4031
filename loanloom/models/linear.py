"""Logistic regression and support vector classifiers with linear or RBF kernels."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache, partial

import numpy as np
from pyspark.sql import DataFrame

from loanloom.functions import arithmetic
from loanloom.functions.sql import literal, quoted, balanced_sum
from loanloom.models.classifier import Classifier, sigmoid, standardise
from loanloom.models.data import TrainingData
from loanloom.models.newton import Objective, minimise
from loanloom.models.settings import KernelSvm, LinearSvm, Logistic
from loanloom.operators.columns import require_columns, with_expressions


def radial_kernel(rows: np.ndarray, landmarks: np.ndarray, gamma: float) -> np.ndarray:
    """Compute the RBF kernel, exp(-gamma * squared distance), between each row and each landmark."""
    kernel = 2 * rows @ landmarks.T
    np.subtract((rows**2).sum(axis=1)[:, None], kernel, out=kernel)
    kernel += (landmarks**2).sum(axis=1)
    np.maximum(kernel, 0, out=kernel)
    kernel *= -gamma
    return np.exp(kernel, out=kernel)


@dataclass(frozen=True)
class LinearClassifier(Classifier):
    """A linear classifier on standardised features. The log-odds are `offset + slope * margin`."""

    features: list[str]
    means: list[float]
    deviations: list[float]
    intercept: float
    coefficients: list[float]
    offset: float = 0.0
    slope: float = 1.0

    def margin(self, matrix: np.ndarray) -> np.ndarray:
        """Return the decision value for each row. Positive values indicate the bad class."""
        return (
            self.intercept
            + standardise(matrix, self.means, self.deviations) @ self.coefficients
        )

    def probability(self, matrix: np.ndarray) -> np.ndarray:
        return sigmoid(self.offset + self.slope * self.margin(matrix))

    def transform(self, df: DataFrame) -> DataFrame:
        terms = [
            f"coalesce(({quoted(name)} - {literal(mean)}) * {literal(coefficient / stddev)}, 0D)"
            for name, mean, stddev, coefficient in zip(
                self.features, self.means, self.deviations, self.coefficients
            )
            if stddev > 0
        ]
        log_odds = f"{literal(self.offset)} + {literal(self.slope)} * {balanced_sum([literal(self.intercept), *terms])}"
        return with_expressions(
            require_columns(df, *self.features),
            {"prob_class_1": arithmetic.sigmoid(log_odds)},
        )


@dataclass(frozen=True)
class KernelClassifier(Classifier):
    """A classifier whose margin is a weighted sum of RBF kernels centred on standardised landmarks."""

    features: list[str]
    means: list[float]
    deviations: list[float]
    gamma: float
    landmarks: list[list[float]]
    intercept: float
    coefficients: list[float]
    offset: float = 0.0
    slope: float = 1.0

    def similarities(self, matrix: np.ndarray) -> np.ndarray:
        """Return the kernel matrix between the standardised rows and the landmarks."""
        return radial_kernel(
            standardise(matrix, self.means, self.deviations),
            np.array(self.landmarks),
            self.gamma,
        )

    def margin(self, matrix: np.ndarray) -> np.ndarray:
        """Return the decision value for each row. Positive values indicate the bad class."""
        return self.intercept + self.similarities(matrix) @ self.coefficients

    def probability(self, matrix: np.ndarray) -> np.ndarray:
        return sigmoid(self.offset + self.slope * self.margin(matrix))


def _compute_margins(
    matrix: np.ndarray, models: Sequence[LinearClassifier | KernelClassifier]
) -> np.ndarray:
    """Return one column of margins per model. The models may differ only in intercept and coefficients."""
    first = models[0]
    is_kernel = isinstance(first, KernelClassifier)
    design_matrix = (
        first.similarities(matrix)
        if is_kernel
        else standardise(matrix, first.means, first.deviations)
    )
    return np.column_stack(
        [model.intercept + design_matrix @ model.coefficients for model in models]
    )


def _calibrate_models(
    data: TrainingData, models: list, objectives: Sequence[Objective]
) -> list:
    """Calibrate SVM probabilities with Platt scaling, fitted on the same training rows (Platt 1999)."""
    indices_by_design = defaultdict(list)
    platt_objectives = {}
    for index, objective in enumerate(objectives):
        if objective.hinge:
            indices_by_design[objective.held_out, id(objective.design)].append(index)
    for (held_out, _), indices in indices_by_design.items():
        design = partial(_compute_margins, models=[models[index] for index in indices])
        for term, index in enumerate(indices):
            platt_objectives[index] = Objective(
                held_out, design, np.ones(2), 1.0, term=term
            )
    platt_params = {
        index: params.tolist()
        for index, params in zip(
            platt_objectives, minimise(data, list(platt_objectives.values()))
        )
    }
    return [
        (
            replace(model, offset=platt_params[index][0], slope=platt_params[index][1])
            if index in platt_params
            else model
        )
        for index, model in enumerate(models)
    ]


def fit_linear(
    data: TrainingData, fits: Sequence[tuple[Logistic | LinearSvm, int]]
) -> list[LinearClassifier]:
    """Fit one model per (setting, held-out fold) pair. Scaling and class weights use only the training folds."""

    @cache
    def build_design(held_out: int) -> partial:
        means, stddevs = data.scaling(held_out)
        return partial(standardise, means=means.tolist(), deviations=stddevs.tolist())

    objectives = [
        Objective(
            held_out,
            build_design(held_out),
            data.class_weights(held_out),
            setting.c_value,
            penalty=setting.penalty if isinstance(setting, Logistic) else "l2",
            hinge=isinstance(setting, LinearSvm),
        )
        for setting, held_out in fits
    ]
    models = [
        LinearClassifier(
            data.features,
            **objective.design.keywords,
            intercept=float(params[0]),
            coefficients=params[1:].tolist(),
        )
        for objective, params in zip(objectives, minimise(data, objectives))
    ]
    return _calibrate_models(data, models, objectives)


def _whitened_similarities(
    matrix: np.ndarray, shell: KernelClassifier, whitening: np.ndarray
) -> np.ndarray:
    return shell.similarities(matrix) @ whitening


def fit_kernel(
    data: TrainingData, fits: Sequence[tuple[KernelSvm, int]]
) -> list[KernelClassifier]:
    """Fit one RBF kernel SVM for each (setting, held-out fold) pair.

    The Nystroem approximation (Williams and Seeger 2001) whitens the landmark similarities by the
    landmarks' own kernel matrix, reducing the problem to a linear SVM. All training rows are used.
    """
    cached_sample = cache(data.sample)

    @cache
    def build_design(held_out: int, gamma: float, landmark_count: int) -> partial:
        means, stddevs = data.scaling(held_out)
        landmarks = standardise(cached_sample(landmark_count, held_out), means, stddevs)
        eigenvalues, eigenvectors = np.linalg.eigh(
            radial_kernel(landmarks, landmarks, gamma)
        )
        is_significant = eigenvalues > 1e-10 * eigenvalues.max()
        template = KernelClassifier(
            data.features,
            means.tolist(),
            stddevs.tolist(),
            gamma,
            landmarks.tolist(),
            0.0,
            [],
        )
        whitening = eigenvectors[:, is_significant] / np.sqrt(
            eigenvalues[is_significant]
        )
        return partial(_whitened_similarities, shell=template, whitening=whitening)

    objectives = [
        Objective(
            held_out,
            build_design(
                held_out,
                setting.gamma or 1 / len(data.features),
                setting.landmark_count,
            ),
            data.class_weights(held_out),
            setting.c_value,
            hinge=True,
        )
        for setting, held_out in fits
    ]
    models = []
    for objective, params in zip(
        objectives, minimise(data, objectives, pilot_hinges=True)
    ):
        template, whitening = objective.design.keywords.values()
        models.append(
            replace(
                template,
                intercept=float(params[0]),
                coefficients=(whitening @ params[1:]).tolist(),
            )
        )
    return _calibrate_models(data, models, objectives)
