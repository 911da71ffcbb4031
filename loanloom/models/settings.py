"""Supported model types, their hyperparameters and default search grids."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product

# Maximum number of binned rows used to grow trees within a single task.
ROWS_PER_TASK = 200_000


@dataclass(frozen=True)
class Logistic:
    """Class-balanced logistic regression on standardised features, with an 'l2' or 'l1' penalty."""

    c_value: float = 1.0
    penalty: str = "l2"


@dataclass(frozen=True)
class LinearSvm:
    """A class-balanced linear support vector classifier on standardised features."""

    c_value: float = 1.0


@dataclass(frozen=True)
class KernelSvm:
    """A class-balanced support vector classifier with an RBF kernel.

    `gamma` defaults to 1 / the number of features. The kernel is approximated from `landmark_count`
    training rows (the Nystroem method), so the full pairwise kernel matrix is never computed.
    """

    c_value: float = 1.0
    gamma: float | None = None
    landmark_count: int = 128


def _check_trees(setting: "Forest | Boosting") -> None:
    if (
        min(setting.tree_count, setting.max_depth) < 1
        or not 2 <= setting.max_bins <= 256
        or setting.max_fit_rows < 2
    ):
        raise ValueError(
            f"Need at least one tree, one level and two rows, and 2 to 256 bins: {setting}"
        )


@dataclass(frozen=True)
class Forest:
    """A random forest. Each tree weights rows by their bootstrap counts.

    Each feature is discretised into at most `max_bins` quantile bins. Above `max_fit_rows` labelled
    rows, training uses a stratified hash sample of that size, which bounds both cost and model size:
    fully grown trees take about 5 bytes per tree per training row.
    """

    tree_count: int = 300
    max_depth: int = 30
    min_leaf_rows: int = 1
    min_split_rows: int = 2
    balanced: bool = True
    max_bins: int = 32
    max_fit_rows: int = ROWS_PER_TASK

    def __post_init__(self):
        _check_trees(self)
        if self.min_leaf_rows < 1:
            raise ValueError("A leaf needs at least one row")


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees with log loss. See `Forest` for `max_bins` and `max_fit_rows`."""

    tree_count: int = 100
    learning_rate: float = 0.1
    max_depth: int = 3
    max_bins: int = 32
    max_fit_rows: int = 10_000_000

    def __post_init__(self):
        _check_trees(self)


ModelSetting = Logistic | LinearSvm | KernelSvm | Forest | Boosting
ParamGrid = Mapping[str, Sequence]

MODEL_KINDS = {
    "logistic": Logistic,
    "random_forest": Forest,
    "gradient_boosting": Boosting,
    "svm": LinearSvm,
    "kernel_svm": KernelSvm,
}

# Default search grids. Values are ordered by increasing model complexity, which is used to break ties.
PARAM_GRIDS: dict[str, ParamGrid] = {
    "logistic": {"c_value": (0.1, 1.0, 10.0), "penalty": ("l1", "l2")},
    "random_forest": {
        "tree_count": (200, 400),
        "max_depth": (8, 12, 30),
        "min_leaf_rows": (1, 2),
    },
    "gradient_boosting": {
        "tree_count": (100, 200, 300),
        "learning_rate": (0.01, 0.1, 0.2),
        "max_depth": (3, 5, 7),
    },
    "svm": {"c_value": (0.1, 1.0, 10.0)},
    "kernel_svm": {"c_value": (0.1, 1.0, 10.0), "gamma": (0.001, 0.01, None)},
}


def build_setting(kind: str, **hyperparameters) -> ModelSetting:
    """Build the setting for a model type, using defaults for unspecified hyperparameters."""
    if kind not in MODEL_KINDS:
        raise ValueError(
            f"Unknown model kind {kind!r}; choose from {', '.join(MODEL_KINDS)}"
        )
    return MODEL_KINDS[kind](**hyperparameters)


def expand_grid(
    base_setting: ModelSetting, param_grid: ParamGrid
) -> list[ModelSetting]:
    """Return a copy of `base_setting` for each grid combination, with the last parameter varying fastest."""
    return [
        replace(base_setting, **dict(zip(param_grid, values)))
        for values in product(*param_grid.values())
    ]
