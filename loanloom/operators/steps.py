"""Preprocessing steps that combine a small amount of fitted state with a row-wise transformation."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from loanloom.sources.storage import read_json_document, write_json_document


class Step(ABC):
    """Base class for dataclasses that hold fitted state. Steps support both batch and streaming DataFrames."""

    @abstractmethod
    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the fitted transformation to each row independently."""

    def describe(self) -> dict:
        """Return the step as a JSON-serialisable dict."""
        return {
            "step": f"{type(self).__module__}.{type(self).__name__}",
            "state": self._state(),
        }

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the step as a readable JSON file."""
        write_json_document(spark, path, self.describe())

    def saved_copy(self, spark: SparkSession, path: str) -> "Step":
        """Save the step and return a reloaded copy, as a downstream job would see it."""
        self.save(spark, path)
        return load_step(spark, path)

    def _state(self) -> dict:
        return asdict(self)

    @classmethod
    def _from_state(cls, state: dict) -> "Step":
        return cls(**state)


@dataclass(frozen=True)
class Chain(Step):
    """A pipeline of steps applied in order."""

    steps: list[Step]

    def transform(self, df: DataFrame) -> DataFrame:
        for step in self.steps:
            df = step.transform(df)
        return df

    def _state(self) -> dict:
        return {"steps": [step.describe() for step in self.steps]}

    @classmethod
    def _from_state(cls, state: dict) -> "Chain":
        return cls([restore_step(description) for description in state["steps"]])


def restore_step(description: dict) -> Step:
    """Deserialise a step from its `describe` output. Only step classes from this library are allowed."""
    module_name, _, class_name = description["step"].rpartition(".")
    is_allowed_module = module_name.startswith(
        ("loanloom.operators.", "loanloom.models.")
    )
    step_class = (
        getattr(import_module(module_name), class_name, None)
        if is_allowed_module
        else None
    )
    if not (isinstance(step_class, type) and issubclass(step_class, Step)):
        raise ValueError(f"Unknown step {description['step']!r}")
    return step_class._from_state(description["state"])


def load_step(spark: SparkSession, path: str) -> Step:
    """Load a saved step or chain."""
    return restore_step(read_json_document(spark, path))


def save_as_chain(spark: SparkSession, step_paths: Sequence[str], path: str) -> None:
    """Combine saved steps into one saved `Chain` without instantiating potentially large models."""
    steps = [read_json_document(spark, step_path) for step_path in step_paths]
    write_json_document(spark, path, Chain([]).describe() | {"state": {"steps": steps}})
