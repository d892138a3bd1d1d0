"""Model inputs for large datasets, with features computed per batch on the executors from a vectoriser's input columns."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.columns import APPLICANT_ID, LABEL
from creditloom.concurrency import once
from creditloom.operators.encode import Vocabulary
from creditloom.operators.preprocess import Vectoriser
from creditloom.operators.sampling import WEIGHT
from creditloom.operators.subsets import GROUP, Subsets
from creditloom.session import compilable_code
from creditloom.workspace import checkpointed

# Column names for Spark's partitioning hash of the applicant ID, and for the join key used to filter applicants.
HASH, KEY = "_hash", "_key"

FeatureFn = Callable[[pa.RecordBatch], Sequence[np.ndarray]]
# Maps a record batch and its feature arrays (one per feature) to an output batch.
BatchTransform = Callable[[pa.RecordBatch, Sequence[np.ndarray]], pa.RecordBatch]


@dataclass(frozen=True)
class Inputs:
    """``rows`` with the applicant ID, its hash, the label, the weight and the input columns of ``features_of``."""

    rows: DataFrame
    features_of: FeatureFn

    @classmethod
    def of(
        cls,
        labelled_df: DataFrame,
        vectoriser: Vectoriser,
        balance_fn: Callable[[DataFrame], DataFrame],
    ) -> Self:
        """Build model inputs from the rows sampled and weighted by ``balance_fn``."""
        rows = balance_fn(vectoriser.inputs(labelled_df, [APPLICANT_ID, LABEL]))
        return cls(rows.withColumn(HASH, F.hash(APPLICANT_ID)), vectoriser.features_of)

    def map(
        self, transform: BatchTransform, schema: str, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Apply ``transform`` to each batch, optionally filtered to the small set of applicants in ``keys_df``."""
        rows, feature_fn = self.rows, self.features_of
        if keys_df is not None:
            rows = rows.join(
                F.broadcast(keys_df),
                F.col(APPLICANT_ID).eqNullSafe(F.col(KEY)),
                "left_semi",
            )

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                yield transform(batch, feature_fn(batch))

        return rows.mapInArrow(process_partition, schema)


class SharedModelInputs:
    """Model inputs for overlapping training sets, each with its own vectoriser and weights.

    Serialising rows to Python value by value costs far more than computing their features. It is therefore done once
    for all sets, on first use, and the Arrow batches are checkpointed as binary blobs.
    """

    def __init__(
        self,
        subsets: Subsets,
        vectorisers: Sequence[Vectoriser],
        weights: Sequence[Column],
    ) -> None:
        vocabulary = Vocabulary.union([vectoriser.text for vectoriser in vectorisers])
        weight_cols = {
            f"_weight_{index}": F.when(subsets.holds(index), weight)
            for index, weight in enumerate(weights)
        }
        inputs_df = replace(vectorisers[0], text=vocabulary).inputs(
            subsets.rows, [APPLICANT_ID, LABEL, GROUP]
        )
        self._rows = inputs_df.withColumns(weight_cols | {HASH: F.hash(APPLICANT_ID)})
        self._features_of = [
            partial(vectoriser.features_of, placed_by=vocabulary)
            for vectoriser in vectorisers
        ]
        self._subsets, self._blocks = subsets, once(
            partial(_store_as_arrow_batches, self._rows)
        )

    def fitted(self, subset_index: int) -> Inputs:
        """Return the training inputs of a subset: the rows that have a non-null weight in it."""
        in_subset = self._subsets.holds(subset_index)
        weight_col = f"_weight_{subset_index}"
        rows = self._rows.withColumn(WEIGHT, F.col(weight_col)).filter(
            F.col(WEIGHT).isNotNull()
        )
        return _StoredModelInputs(
            rows,
            self._features_of[subset_index],
            self._blocks().filter(in_subset),
            weight_col,
        )

    def left_out(self, subset_index: int, group: int) -> Inputs:
        """Return all rows of a held-out group, unweighted, with features from the given subset's vectoriser."""
        in_group = F.col(GROUP) == group
        return _StoredModelInputs(
            self._rows.filter(in_group),
            self._features_of[subset_index],
            self._blocks().filter(in_group),
        )


@dataclass(frozen=True)
class _StoredModelInputs(Inputs):
    """Inputs read from serialised Arrow ``blocks``. If ``weight`` is set, rows with a null in that column are dropped."""

    blocks: DataFrame
    weight: str | None = None

    def map(
        self, transform: BatchTransform, schema: str, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Apply ``transform`` to each batch, optionally filtered to the small set of applicants in ``keys_df``."""
        feature_fn = self.features_of
        weight_col = self.weight
        keys = None if keys_df is None else keys_df.toArrow()[KEY].combine_chunks()

        def process_partition(
            block_batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            options = pa.ipc.IpcReadOptions(use_threads=False)
            for block in (
                block for block_batch in block_batches for block in block_batch["batch"]
            ):
                batch = pa.ipc.open_stream(
                    block.as_buffer(), options=options
                ).read_next_batch()
                if keys is not None:
                    batch = batch.filter(pc.is_in(batch[APPLICANT_ID], keys))
                if weight_col:
                    batch = batch.append_column(WEIGHT, batch[weight_col])
                    batch = (
                        batch.filter(batch[WEIGHT].is_valid())
                        if batch[WEIGHT].null_count
                        else batch
                    )
                if len(batch):
                    yield transform(batch, feature_fn(batch))

        return self.blocks.mapInArrow(process_partition, schema)


def _store_as_arrow_batches(rows: DataFrame) -> DataFrame:
    """Checkpoint the rows as compressed Arrow batches, each containing a single group."""

    def serialise_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in batches:
            for group in batch[GROUP].unique():
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                    writer.write_batch(batch.filter(pc.equal(batch[GROUP], group)))
                yield pa.record_batch(
                    {GROUP: [group.as_py()], "batch": [sink.getvalue().to_pybytes()]}
                )

    with compilable_code(rows.sparkSession):
        return checkpointed(
            rows.mapInArrow(serialise_batches, f"{GROUP} long, batch binary")
        )
