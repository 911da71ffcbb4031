"""Training, cross-validation and hyperparameter tuning for all model types."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from loanloom.models.boosting import fit_boosting
from loanloom.models.classifier import Classifier
from loanloom.models.data import NO_FOLD, TrainingData
from loanloom.models.forest import fit_forests, held_out_forest_scores
from loanloom.models.linear import fit_kernel, fit_linear
from loanloom.models.settings import (
    Boosting,
    Forest,
    KernelSvm,
    LinearSvm,
    Logistic,
    ModelSetting,
)
from loanloom.operators.metrics import summarise_folds, with_prediction

_LEARNERS = {
    Logistic: fit_linear,
    LinearSvm: fit_linear,
    KernelSvm: fit_kernel,
    Forest: fit_forests,
    Boosting: fit_boosting,
}


@dataclass(frozen=True)
class Trial:
    """A hyperparameter setting with the mean and population standard deviation of its metrics across folds."""

    setting: ModelSetting
    means: dict[str, float]
    deviations: dict[str, float]

    @property
    def score(self) -> float | None:
        """The mean average precision, used for model selection."""
        return self.means.get("average_precision")

    def metrics(self) -> dict[str, float]:
        """Return the cross-validation metrics, keyed by their names in the run ledger."""
        means = {f"cv_{name}_mean": value for name, value in self.means.items()}
        return means | {
            f"cv_{name}_std": value for name, value in self.deviations.items()
        }

    def describe(self) -> dict:
        """Return the hyperparameters and metrics as a JSON-serialisable dict."""
        return {"params": asdict(self.setting), **self.metrics()}


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest score. Ties go to the first trial."""
    return max(trials, key=lambda trial: trial.score or 0.0)


def _fit_all(
    data: TrainingData, fits: Sequence[tuple[ModelSetting, int]]
) -> list[Classifier]:
    learners = {_LEARNERS[type(setting)] for setting, _ in fits}
    if len(learners) > 1:
        raise ValueError(
            "Models that share passes must all be linear, or all of one kind"
        )
    if not data.has_both_labels:
        raise ValueError("Training needs both good and bad loans")
    return learners.pop()(data, fits) if fits else []


def fit_models(
    data: TrainingData, settings: Sequence[ModelSetting]
) -> list[Classifier]:
    """Fit one model per setting on the full training set."""
    return _fit_all(data, [(setting, NO_FOLD) for setting in settings])


def compute_out_of_fold_scores(
    data: TrainingData, settings: Sequence[ModelSetting]
) -> DataFrame:
    """Score every row for each `setting_no`, using a model fitted on the other folds."""
    if all(isinstance(setting, Forest) for setting in settings):
        return held_out_forest_scores(data, settings)
    keys = [
        (setting_no, fold) for setting_no in range(len(settings)) for fold in data.folds
    ]
    models = _fit_all(data, [(settings[setting_no], fold) for setting_no, fold in keys])
    return data.score_held_out(dict(zip(keys, models)))


def summarise_trials(
    scores_df: DataFrame, settings: Sequence[ModelSetting]
) -> list[Trial]:
    """Aggregate the output of `compute_out_of_fold_scores` into one trial per setting."""
    trials = [Trial(setting, {}, {}) for setting in settings]
    for row in sorted(
        summarise_folds(
            with_prediction(scores_df), ["setting_no"], few_groups=True
        ).collect()
    ):
        trials[row.setting_no].means[row.metric_name] = row.mean_score
        trials[row.setting_no].deviations[row.metric_name] = row.std_score
    return trials


def cross_validate(data: TrainingData, settings: Sequence[ModelSetting]) -> list[Trial]:
    """Evaluate each setting with k-fold cross-validation."""
    return summarise_trials(compute_out_of_fold_scores(data, settings), settings)
