"""Running NumPy and Arrow routines inside tasks, on slices of rows small enough to bound a worker's memory."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, pa.Array | np.ndarray | list]
BatchFunction = Callable[[pa.RecordBatch], Columns]

SLICE_BYTES = 8 * 2**20


def with_batch_columns(
    df: DataFrame, routine: BatchFunction, inputs: Sequence[Column | str], schema: str
) -> DataFrame:
    """Add the columns that the routine computes for each row. Only the inputs cross to Python."""
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    @F.arrow_udf(fields)
    def computed(rows: pa.Array) -> pa.Array:
        parts = slice_batches([pa.RecordBatch.from_struct_array(rows)])
        return pa.concat_arrays(
            [
                pa.record_batch(routine(part), arrow_schema).to_struct_array()
                for part in parts
            ]
        )

    result = computed(F.struct(*inputs))
    return df.withColumns({name: result[name] for name in fields.names})


def computed_rows(df: DataFrame, routine: BatchFunction, schema: str) -> DataFrame:
    """The rows that the routine makes of the table's rows, in any number."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(routine(part), arrow_schema)
            for part in slice_batches(batches)
        ),
        schema,
    )


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in order, in slices of at most ``SLICE_BYTES``. A larger row is a slice of its own."""
    for batch in batches:
        if batch.nbytes > SLICE_BYTES and batch.num_rows > 1:
            half = batch.num_rows // 2
            yield from slice_batches([batch.slice(0, half), batch.slice(half)])
        elif batch.num_rows:
            yield batch
            pa.default_memory_pool().release_unused()


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists in a row, and the offsets at which the lists begin and the last one ends."""
    offsets = lists.offsets.to_numpy()
    return lists.flatten().to_numpy(), offsets - offsets[0]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """:func:`unpacked` for the bytes of texts."""
    texts = texts.cast(pa.binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_object_array(texts: pa.Array) -> np.ndarray:
    """Texts or bytes as Python objects, several times faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each start, that many consecutive numbers from it, all in one array."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (counts.cumsum() - counts), counts
    )


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """For each value of consecutive lists with these lengths, the number of its list."""
    return np.repeat(np.arange(len(counts)), counts)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """As ``np.unique``, which hashes first and is several times slower when most values differ."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def index_in_sorted(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The place of each value among sorted keys, or -1 where it is none of them."""
    if not len(keys):
        return np.full(values.shape, -1)
    nearest = np.searchsorted(keys[:-1], values)
    return np.where(keys[nearest] == values, nearest, -1)
