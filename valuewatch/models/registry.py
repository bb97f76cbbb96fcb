"""File-based model registry that stores training runs and tracks the production model."""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from valuewatch.errors import MissingInputError
from valuewatch.models.evaluation import regression_metrics
from valuewatch.models.ridge import RidgeModel
from valuewatch.models.trees import BoostedTrees
from valuewatch.sources import storage

PriceModel = RidgeModel | BoostedTrees
_MODEL_CLASSES = {model.tag: model for model in (RidgeModel, BoostedTrees)}


@dataclass(frozen=True)
class Run:
    """A fitted model and its test metrics. The error metrics are None if the test set was empty."""

    model: PriceModel
    train_seconds: float
    n_test: int
    mae: float | None
    rmse: float | None
    mape: float | None

    @classmethod
    def train(cls, fit: Callable[[], PriceModel], test_df: DataFrame) -> Run:
        """Time `fit` and evaluate the fitted model on `test_df`."""
        start_time = time.monotonic()
        model = fit()
        train_seconds = time.monotonic() - start_time
        return cls(
            model,
            train_seconds,
            *model.predict(test_df)
            .agg(*regression_metrics("n", "mae", "rmse", "mape"))
            .first(),
        )

    @property
    def test_metrics(self) -> dict[str, float | None]:
        return {
            "mae": self.mae,
            "rmse": self.rmse,
            "mape": self.mape,
            "train_seconds": self.train_seconds,
        }

    @property
    def comparable_mae(self) -> float:
        return _finite_or_inf(self.mae)


def _finite_or_inf(mae: Any) -> float:
    return mae if isinstance(mae, int | float) and math.isfinite(mae) else math.inf


class ModelRegistry:
    """A folder with every run under `model_runs/<stamp>_<tag>` and the one in production named by `production.json`.

    Runs are never changed, and the pointer moves only after a run is completely stored. A job that stops at any
    moment thus leaves the history intact and the production model usable.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._history = f"{folder}/model_runs"
        self._pointer = f"{folder}/production.json"

    def record(self, run: Run, **extra_metadata: Any) -> dict[str, Any]:
        """Save a run's model and metadata, including `extra_metadata`, and return the metadata."""
        tag = run.model.tag
        timestamp = storage.next_available_timestamp(
            self._spark, self._history, [f"{{}}_{name}" for name in _MODEL_CLASSES]
        )
        metadata = {
            "run_dir": f"{timestamp}_{tag}",
            "tag": tag,
            "saved_at_utc": timestamp,
            "parameters": run.model.parameters,
            "test_metrics": run.test_metrics,
            "n_test": run.n_test,
            **extra_metadata,
        }
        folder = f"{self._history}/{metadata['run_dir']}"
        run.model.save(f"{folder}/model")
        storage.write_json(self._spark, f"{folder}/metadata.json", metadata)
        return metadata

    def promote_if_better(self, metadata: dict[str, Any]) -> bool:
        """Promote a recorded run if there is no production run yet or its test MAE is strictly lower."""
        is_first = not storage.exists(self._spark, self._pointer)
        if (
            is_first
            or _finite_or_inf(metadata["test_metrics"]["mae"]) < self._production_mae()
        ):
            storage.write_json(self._spark, self._pointer, metadata)
            return True
        return False

    def production(self) -> dict[str, Any] | None:
        """Return the production run's metadata, or None if it is missing or unreadable."""
        try:
            metadata = storage.read_json(self._spark, self._pointer)
        except (ValueError, Py4JJavaError):
            return None
        return metadata if isinstance(metadata, dict) else None

    def runs(self) -> Iterator[dict[str, Any]]:
        """Yield the metadata of each fully written run, latest first."""
        for run_dir in reversed(storage.list_names(self._spark, self._history)):
            if metadata := storage.read_json(
                self._spark, f"{self._history}/{run_dir}/metadata.json"
            ):
                yield metadata

    def load(self, metadata: dict[str, Any]) -> PriceModel:
        """Load the model of a recorded run."""
        return _MODEL_CLASSES[metadata["tag"]].load(
            self._spark, f"{self._history}/{metadata['run_dir']}/model"
        )

    def load_current(self, tag: str) -> PriceModel:
        """Load the production model for `tag`, or else the latest one. Raises `MissingInputError` if there is none."""
        production = self.production()
        if production and production.get("tag") == tag:
            return self.load(production)
        for metadata in self.runs():
            if metadata["tag"] == tag:
                return self.load(metadata)
        raise MissingInputError(f"There is no {tag} model in {self._history}.")

    def load_production(self) -> PriceModel:
        """Load the production model. Raises `MissingInputError` if there is none."""
        return self.load(self.require_production())

    def require_production(self) -> dict[str, Any]:
        """Return the production run's metadata. Raises `MissingInputError` if there is none."""
        metadata = self.production()
        if metadata is None:
            raise MissingInputError(
                f"There is no production model: {self._pointer} is absent or unreadable."
            )
        return metadata

    def _production_mae(self) -> float:
        metrics = (self.production() or {}).get("test_metrics")
        return _finite_or_inf(metrics.get("mae") if isinstance(metrics, dict) else None)
