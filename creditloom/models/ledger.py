"""Persistent cache of completed fits, so that an interrupted hyperparameter search can resume without refitting."""

import hashlib
import io
import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, Self

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from creditloom import __version__
from creditloom.models.learners import LinearModel, Hyperparameters
from creditloom.models.trees import TreeEnsemble
from creditloom.sources.folders import list_children, is_complete
from creditloom.sources.tables import local_table

_ENTRY_SCHEMA = "settings string, started double, finished double, model binary"


@dataclass(frozen=True)
class FitResult:
    """A fitted model and the start and end times of its fit, in seconds since the epoch."""

    model: LinearModel | TreeEnsemble
    period: tuple[float, float]


@dataclass(frozen=True)
class FitCache:
    """Cache of the models fitted on one dataset, keyed by hyperparameters.

    Callers that derive a new dataset must describe the derivation through :meth:`within`. Different data, folds or
    library versions then map to different folders, and entries are never shared across folders. Each entry is written
    to a unique path and only read once it is complete, so concurrent and interrupted writes are safe.
    """

    spark: SparkSession
    folder: str

    def within(self, *key_parts: Any) -> Self:
        """Return a nested cache for the dataset identified by ``key_parts``, which must be JSON-serialisable."""
        digest = hashlib.sha256(
            json.dumps([__version__, *key_parts], sort_keys=True).encode()
        ).hexdigest()
        return replace(self, folder=f"{self.folder}/{digest[:32]}")

    def recall(
        self, candidates: Sequence[Hyperparameters]
    ) -> dict[Hyperparameters, FitResult]:
        """Return the cached fits for the given candidates, omitting cache misses."""
        paths = [
            path
            for path in list_children(self.spark, f"{self.folder}/entries")
            if is_complete(self.spark, path)
        ]
        if not paths:
            return {}
        by_key = {repr(settings): settings for settings in candidates}
        rows = (
            self.spark.read.schema(_ENTRY_SCHEMA)
            .parquet(*paths)
            .filter(F.col("settings").isin(list(by_key)))
            .collect()
        )
        return {
            by_key[row.settings]: FitResult(
                _deserialize_model(row.model), (row.started, row.finished)
            )
            for row in rows
        }

    def record(self, fits: Mapping[Hyperparameters, FitResult]) -> None:
        """Write the given fits as a new cache entry."""
        rows = [
            (repr(settings), *fit.period, _serialize_model(fit.model))
            for settings, fit in fits.items()
        ]
        local_table(self.spark, rows, _ENTRY_SCHEMA).coalesce(1).write.parquet(
            f"{self.folder}/entries/{uuid.uuid4().hex}"
        )


def compute_active_seconds(intervals: Iterable[tuple[float, float]]) -> float:
    """Return the total length of the union of the intervals, which excludes waiting time and gaps between runs."""
    total, latest_end = 0.0, 0.0
    for start, end in sorted(intervals):
        total += max(end - max(start, latest_end), 0)
        latest_end = max(latest_end, end)
    return total


def _serialize_model(model: LinearModel | TreeEnsemble) -> bytes:
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **vars(model))
    return buffer.getvalue()


def _deserialize_model(data: bytes) -> LinearModel | TreeEnsemble:
    fields = dict(np.load(io.BytesIO(data)))
    if "coefficients" in fields:
        return LinearModel(fields["coefficients"].tolist(), fields["intercept"].item())
    return TreeEnsemble(**fields | {"features": fields["features"].tolist()})
