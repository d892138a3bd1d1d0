"""Columnar shards of binned training data, packed so that each task reads only a few contiguous byte buffers."""

import gc
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.columns import APPLICANT_ID, LABEL
from creditloom.functions.matrices import to_arrays, to_numpy_matrix
from creditloom.models.bundles import BundledBins
from creditloom.models.inputs import HASH, KEY, Inputs
from creditloom.operators.bins import Bins, sample_for_cuts
from creditloom.operators.preprocess import FEATURES
from creditloom.operators.sampling import WEIGHT
from creditloom.workspace import checkpointed

# Sharding pays off for datasets with more feature values than this.
MIN_VALUES = 8_000_000
# A task's aggregate output is the same size whatever its row count. Shards hold up to this many rows until the preferred
# shard count is reached, and then grow up to the byte limit.
SHARD_ROWS = 60_000
_PREFERRED_SHARD_COUNT = 6
_MAX_SHARD_BYTES = 64_000_000
_LABEL_AND_WEIGHT_BYTES = 16
_BLOCK_ROWS = 20_000
# Above the number of objects that a task allocates, but below the number created by importing PySpark, NumPy and Arrow.
_GC_FREEZE_THRESHOLD = 50_000
_BLOCK_SCHEMA = f"bins binary, {LABEL} array<double>, {WEIGHT} array<double>"
_BUNDLED_SCHEMA = "shard long, codes binary, bundle_of binary, bin_of binary, labels_and_weights binary"


@dataclass(frozen=True)
class Shard:
    """The training rows of one task. ``bins`` holds zero-based bin indices, with shape (columns, rows)."""

    number: int
    bins: np.ndarray | BundledBins
    labels: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class ShardedDataset:
    """Checkpointed blocks of ``bundled`` rows, with one :class:`Shard` in each of the ``count`` partitions."""

    bins: Bins
    bundled: DataFrame
    count: int

    @classmethod
    def of(cls, df: DataFrame, n_rows: int, width: int) -> Self:
        """Bin and shard materialised rows. Row placement depends only on the input's partitioning and order."""
        bins = Bins.learn(df, n_rows, width)

        def bin_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                binned_rows = bins.lines(
                    to_numpy_matrix(batch[FEATURES], width).T.copy()
                ).T
                yield _blocks(
                    binned_rows,
                    _extract_label_and_weight(batch),
                    np.array([len(batch)]),
                )

        n_shards = _choose_shard_count(n_rows, width)
        blocks_df = df.mapInArrow(bin_batches, _BLOCK_SCHEMA)
        id_columns = {
            "shard": F.spark_partition_id() % n_shards,
            "block": F.monotonically_increasing_id(),
        }
        sharded_df = (
            blocks_df.withColumns(id_columns)
            .repartitionById(n_shards, "shard")
            .sortWithinPartitions("block")
        )
        return cls(bins, _store_bundled_shards(sharded_df, len(bins.columns)), n_shards)

    @classmethod
    def of_inputs(
        cls, inputs: Inputs, n_rows: int, width: int, n_partitions: int
    ) -> Self:
        """Build the shards :meth:`of` would give for the vectors in ``n_partitions`` hash partitions sorted by applicant.

        Feature vectors are only materialised for the sample used to learn the bin edges. Rows are binned map-side and
        shuffled in blocks, so each value takes one byte instead of eight.
        """
        keys_df = (
            inputs.rows.select(APPLICANT_ID)
            .repartition(n_partitions, APPLICANT_ID)
            .sortWithinPartitions(APPLICANT_ID)
        )
        bins = Bins.from_sample(
            _fetch_feature_vectors(sample_for_cuts(keys_df, n_rows), inputs), width
        )
        n_shards = _choose_shard_count(n_rows, width)
        key_type = keys_df.schema[0].dataType.simpleString()

        def split_by_shard(
            batch: pa.RecordBatch, features: Sequence[np.ndarray]
        ) -> pa.RecordBatch:
            partitions = batch[HASH].to_numpy() % n_partitions
            shards, sizes = np.unique(partitions % n_shards, return_counts=True)
            order = (partitions % n_shards).argsort(kind="stable")
            columns = _extract_label_and_weight(batch) | {
                "partition": pa.array(partitions),
                APPLICANT_ID: batch[APPLICANT_ID],
            }
            columns = {name: values.take(order) for name, values in columns.items()}
            return _blocks(
                bins.lines(features).T.copy()[order], columns, sizes
            ).append_column("shard", pa.array(shards))

        blocks_df = inputs.map(
            split_by_shard,
            f"{_BLOCK_SCHEMA}, partition array<int>, {APPLICANT_ID} array<{key_type}>, shard int",
        )
        sharded_df = blocks_df.repartitionById(n_shards, "shard")
        return cls(
            bins,
            _store_bundled_shards(
                sharded_df, len(bins.columns), ["partition", APPLICANT_ID]
            ),
            n_shards,
        )

    @property
    def pieces(self) -> DataFrame:
        """Row blocks of each ``shard``, with their unbundled column-major ``bins``, labels and weights."""

        def unbundle(shard: Shard) -> Iterator[pa.RecordBatch]:
            for block in _block_slices(len(shard.labels)):
                bin_columns = {
                    "shard": [shard.number],
                    "bins": [shard.bins.whole()[:, block].tobytes()],
                }
                list_columns = {
                    LABEL: to_arrays(shard.labels[None, block]),
                    WEIGHT: to_arrays(shard.weights[None, block]),
                }
                yield pa.record_batch(bin_columns | list_columns)

        return self.map(unbundle, f"shard long, {_BLOCK_SCHEMA}")

    def map(
        self, func: Callable[[Shard], Iterable[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to every shard and return its output as a DataFrame."""

        def map_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            _freeze_worker_gc()
            if shard := _deserialize_shard(batches):
                yield from func(shard)

        return self.bundled.mapInArrow(map_partition, schema)


def _choose_shard_count(n_rows: int, width: int) -> int:
    min_shards = n_rows * (width + _LABEL_AND_WEIGHT_BYTES) / _MAX_SHARD_BYTES
    return math.ceil(max(min_shards, min(n_rows / SHARD_ROWS, _PREFERRED_SHARD_COUNT)))


def _freeze_worker_gc() -> None:
    """Exclude loaded libraries from the garbage collection a Python worker runs after each of a fit's many short tasks."""
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.freeze()


def _block_slices(n_rows: int) -> list[slice]:
    return [
        slice(start, start + _BLOCK_ROWS) for start in range(0, n_rows, _BLOCK_ROWS)
    ]


def _extract_label_and_weight(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    return {
        name: pa.array(batch[name].to_numpy().astype(float)) for name in (LABEL, WEIGHT)
    }


def _blocks(
    binned_rows: np.ndarray, columns: Mapping[str, pa.Array], sizes: np.ndarray
) -> pa.RecordBatch:
    """Pack rows into blocks of the given sizes, each one record of row-major bins plus a list per extra column."""
    offsets = np.append(0, sizes).cumsum(dtype=np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets * binned_rows.shape[1]),
        pa.py_buffer(np.ascontiguousarray(binned_rows)),
    ]
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bins": pa.Array.from_buffers(pa.binary(), len(sizes), buffers)} | list_columns
    )


def _store_bundled_shards(
    sharded_df: DataFrame, width: int, sort_by: Sequence[str] = ()
) -> DataFrame:
    """Merge each partition's :func:`_blocks` into a checkpointed shard, in arrival order or sorted by ``sort_by``."""

    def merge_blocks(batches: Iterable[pa.RecordBatch]) -> Shard | None:
        if not (non_empty := list(filter(len, batches))):
            return None
        blocks = pa.Table.from_batches(non_empty)
        rows = pa.table(
            {
                name: blocks[name].combine_chunks().flatten()
                for name in (LABEL, WEIGHT, *sort_by)
            }
        )
        sort_keys, order = [(name, "ascending") for name in sort_by], np.arange(
            len(rows)
        )
        if sort_keys:
            order = pc.sort_indices(
                rows, sort_keys, null_placement="at_start"
            ).to_numpy()
        row_major = np.concatenate(
            [np.frombuffer(blob.as_buffer(), np.uint8) for blob in blocks["bins"]]
        ).reshape(-1, width)
        column_major = np.empty((width, len(rows)), np.uint8)
        for block in _block_slices(len(rows)):
            column_major[:, block] = row_major[order[block]].T
        return Shard(
            blocks["shard"][0].as_py(),
            column_major,
            *(rows[name].to_numpy()[order] for name in (LABEL, WEIGHT)),
        )

    def serialize_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (shard := merge_blocks(batches)):
            return
        bins = BundledBins.of(shard.bins)
        labels_and_weights = np.array([shard.labels, shard.weights])
        for block in _block_slices(len(shard.labels)):
            arrays = {
                "codes": bins.codes[:, block],
                "bundle_of": bins.bundle_of,
                "bin_of": bins.bin_of,
            }
            fields = {"shard": [shard.number]} | {
                name: [array.tobytes()] for name, array in arrays.items()
            }
            compressed = pa.compress(
                labels_and_weights[:, block].tobytes(), "zstd", asbytes=True
            )
            yield pa.record_batch(fields | {"labels_and_weights": [compressed]})

    return checkpointed(sharded_df.mapInArrow(serialize_shard, _BUNDLED_SCHEMA))


def _deserialize_shard(batches: Iterable[pa.RecordBatch]) -> Shard | None:
    """Read the shard that :func:`_store_bundled_shards` wrote to a partition, or return None if it is empty."""
    if not (blocks := [block for batch in batches for block in batch.to_pylist()]):
        return None
    bundle_of = np.frombuffer(blocks[0]["bundle_of"], int)
    bin_of = np.frombuffer(blocks[0]["bin_of"], np.uint8).reshape(len(bundle_of), -1)
    codes = [
        np.frombuffer(block["codes"], np.uint8).reshape(bundle_of.max() + 1, -1)
        for block in blocks
    ]
    sizes = (_LABEL_AND_WEIGHT_BYTES * block_codes.shape[1] for block_codes in codes)
    buffers = (
        pa.decompress(block["labels_and_weights"], size, "zstd")
        for block, size in zip(blocks, sizes)
    )
    labels, weights = np.hstack(
        [np.frombuffer(buffer).reshape(2, -1) for buffer in buffers]
    )
    return Shard(
        blocks[0]["shard"],
        BundledBins(np.hstack(codes), bundle_of, bin_of),
        labels,
        weights,
    )


def _fetch_feature_vectors(keys_df: DataFrame, inputs: Inputs) -> DataFrame:
    """Return the feature vectors of a small sample of applicants, at most one per occurrence of a key in ``keys_df``."""

    def assemble_vectors(
        batch: pa.RecordBatch, features: Sequence[np.ndarray]
    ) -> pa.RecordBatch:
        return batch.select([APPLICANT_ID]).append_column(
            FEATURES, to_arrays(np.array(features).T)
        )

    key_counts_df = checkpointed(
        keys_df.groupBy(F.col(APPLICANT_ID).alias(KEY)).count()
    )
    vectors_df = inputs.map(
        assemble_vectors,
        f"{keys_df.schema.toDDL()}, {FEATURES} array<double>",
        key_counts_df,
    )
    joined_df = vectors_df.join(
        F.broadcast(key_counts_df), F.col(APPLICANT_ID).eqNullSafe(F.col(KEY))
    )
    row_number = F.row_number().over(
        Window.partitionBy(KEY).orderBy(F.xxhash64(FEATURES))
    )
    return (
        joined_df.withColumn("_copy", row_number)
        .filter("_copy <= count")
        .select(FEATURES)
    )
