"""Training data in the formats that the learners require."""

import threading
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from creditloom.models import shards
from creditloom.operators.bins import Bins
from creditloom.operators.preprocess import FEATURES
from creditloom.workspace import checkpointed


class Examples:
    """Materialised ``rows`` with a label, a weight and an array of the features in ``names``. The mean weight is 1."""

    def __init__(self, rows: DataFrame, n_rows: int, names: Sequence[str]) -> None:
        self._rows = rows
        self.n_rows = n_rows
        self.names = list(names)
        self._binned: tuple[Bins, DataFrame] | None = None
        self._shards: shards.ShardedDataset | None = None
        self._binning = threading.Lock()

    @property
    def rows(self) -> DataFrame:
        """The materialised training rows."""
        return self._rows

    @property
    def spark(self) -> SparkSession:
        """The Spark session of the underlying DataFrame."""
        return self._rows.sparkSession

    @property
    def is_large(self) -> bool:
        """Whether the dataset has enough feature values for trees to be trained on :meth:`sharded` data."""
        return self.n_rows * len(self.names) > shards.MIN_VALUES

    def as_vectors(self) -> DataFrame:
        """Return the rows with their features converted to an MLlib vector."""
        return self.rows.withColumn(FEATURES, array_to_vector(FEATURES))

    def binned(self) -> tuple[Bins, DataFrame]:
        """Return the feature bins and the rows with values replaced by bin indices. Both are cached across fits."""
        with self._binning:
            if self._binned is None:
                bins = Bins.learn(self.rows, self.n_rows, len(self.names))
                self._binned = bins, checkpointed(
                    self.rows.withColumn(FEATURES, bins.of(FEATURES, len(self.names)))
                )
            return self._binned

    def sharded(self) -> shards.ShardedDataset:
        """Return the binned rows as shards for training trees on large datasets. They are cached across fits."""
        with self._binning:
            if self._shards is None:
                self._shards = self._pack()
            return self._shards

    def _pack(self) -> shards.ShardedDataset:
        return shards.ShardedDataset.of(self.rows, self.n_rows, len(self.names))
