"""Store a corpus as a single array of token ids in binary files, with Elias-Fano encoded document boundaries.

The array is sorted by ascending ``doc_id`` and split into shards at document boundaries. A folder contains:

- ``<shard>.ids``: the raw token ids, little-endian and 2 or 4 bytes wide, suitable for memory mapping;
- ``<shard>.index``: the document boundary offsets, then the document ids relative to the shard's first id, each as an
  :class:`~creditloom.llm.elias_fano.EliasFano` sequence. This takes about two bytes per document instead of sixteen;
- ``shards.parquet``: each shard's name, document id range, token id width, size and offset in the full array.

Each task attempt writes to unique file names, and the shard table is written last, so orphaned files from a lost
executor are never read.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm.batches import SLICE_BYTES, slice_batches, flatten_lists
from creditloom.llm.documents import deduplicate_by_id, select_id_and_text
from creditloom.llm.elias_fano import SAMPLE_INTERVAL, EliasFano
from creditloom.llm.shuffles import materialize
from creditloom.llm.word_encoder import WordEncoder
from creditloom.llm.words import TextChunks, ChunkCache
from creditloom.operators.ordering import with_running_totals
from creditloom.sources.folders import to_qualified_uri
from creditloom.sources.tables import read_table, write_table

SHARD_TABLE = "shards"
MAX_SHARD_DOCUMENTS = 2**20
FULL_ID_RANGE = (-(2**63), 2**63 - 1)

_SHARD_SCHEMA = "name string, first_doc_id long, last_doc_id long, id_bytes long, n_documents long, n_tokens long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

EncodedBatch = tuple[np.ndarray, np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    shard_tokens: int = 2**29,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, write the shard files, and return the shard table.

    ``by_word`` tokenizes each distinct word once, which is several times faster. It produces the same ids for
    tokenizers that always split before a space and between letters and punctuation, and that add no prefix to a text.
    A shard is closed once it reaches ``shard_tokens`` tokens or ``MAX_SHARD_DOCUMENTS`` documents.

    A null or empty text is encoded as ``end_id`` alone. Rows with a null ``doc_id`` are dropped, and the rest are
    deduplicated by ``doc_id``. Empty input produces no shards.
    """
    spark = docs.sparkSession
    encoder = WordEncoder.from_file(tokenizer_path)
    id_dtype = np.dtype("<u2" if max(end_id, encoder.greatest_id) < 2**16 else "<u4")
    encoder_bc = spark.sparkContext.broadcast(encoder)
    cache = ChunkCache(spark)
    uri = to_qualified_uri(spark, folder)

    def tokenize(texts: pa.Array) -> pa.ListArray:
        if not by_word:
            return encoder_bc.value.encode_texts(texts)
        chunks = TextChunks.of(texts, at_punctuation=True)
        return chunks.assemble(
            cache.apply(encoder_bc.value.encode_chunks, chunks.distinct)
        )

    def encode_batch(batch: pa.RecordBatch) -> EncodedBatch:
        ids, offsets = flatten_lists(tokenize(batch["text"]))
        return (
            batch["doc_id"].to_numpy().copy(),
            np.diff(offsets) + 1,
            np.insert(ids, offsets[1:], end_id),
        )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = map(encode_batch, slice_batches(batches))
        for first_batch in encoded:
            yield _write_shard(
                uri, chain([first_batch], encoded), id_dtype, shard_tokens
            )

    sorted_df = (
        select_id_and_text(deduplicate_by_id(docs))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    shards_df = materialize(
        sorted_df.mapInArrow(write_partition, _SHARD_SCHEMA), "token-shards"
    )
    totals_df = with_running_totals(shards_df, F.col("first_doc_id"), ["n_tokens"])
    first_token = (F.col("n_tokens_running") - F.col("n_tokens")).alias("first_token")
    return write_table(
        totals_df.select(*shards_df.columns, first_token), folder, SHARD_TABLE
    )


def read_token_files(
    spark: SparkSession, folder: str, doc_id_range: tuple[int, int] = FULL_ID_RANGE
) -> DataFrame:
    """Read the stored documents, optionally restricted to an inclusive ``doc_id`` range.

    ``start`` is the document's token offset in the full array, ``n_tokens`` includes its end id, and ``ids`` holds its
    tokens as little-endian 32-bit integers. Each shard is read by one task, which skips tokens outside the range.
    """
    uri, (min_id, max_id) = to_qualified_uri(spark, folder), doc_id_range
    shards_df = read_table(spark, folder, SHARD_TABLE)
    pruned_df = shards_df.filter(
        (F.col("last_doc_id") >= min_id) & (F.col("first_doc_id") <= max_id)
    )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_shard(uri, shard, min_id, max_id)

    return pruned_df.repartition(max(pruned_df.count(), 1)).mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )


def _write_shard(
    uri: str, encoded: Iterator[EncodedBatch], id_dtype: np.dtype, shard_tokens: int
) -> pa.RecordBatch:
    """Write encoded batches until the shard is full or the input is exhausted, and return the shard's metadata row."""
    fs, path = _resolve_filesystem(uri)
    fs.create_dir(path)
    name = uuid.uuid4().hex
    doc_id_parts = []
    length_parts = []
    n_documents = 0
    n_tokens = 0
    with fs.open_output_stream(f"{path}/{name}.ids") as stream:
        for doc_ids, lengths, ids in encoded:
            stream.write(ids.astype(id_dtype))
            doc_id_parts.append(doc_ids)
            length_parts.append(lengths)
            n_documents, n_tokens = n_documents + len(doc_ids), n_tokens + len(ids)
            if n_tokens >= shard_tokens or n_documents >= MAX_SHARD_DOCUMENTS:
                break

    doc_ids = np.concatenate(doc_id_parts)
    with fs.open_output_stream(f"{path}/{name}.index") as stream:
        EliasFano.of(np.concatenate([[0], *length_parts]).cumsum()).write(stream)
        EliasFano.of(doc_ids - doc_ids[0]).write(stream)
    metadata = {
        "name": name,
        "first_doc_id": doc_ids[0],
        "last_doc_id": doc_ids[-1],
        "id_bytes": id_dtype.itemsize,
    }
    return pa.RecordBatch.from_pylist(
        [metadata | {"n_documents": n_documents, "n_tokens": n_tokens}]
    )


def _read_shard(
    uri: str, shard: dict, min_id: int, max_id: int
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(uri)
    with fs.open_input_stream(f"{path}/{shard['name']}.index") as stream:
        boundaries = EliasFano.read(stream)
        relative_ids = EliasFano.read(stream)
    doc_ids = (
        relative_ids.select(0, relative_ids.count).astype(np.int64)
        + shard["first_doc_id"]
    )
    start = int(doc_ids.searchsorted(min_id))
    end = int(doc_ids.searchsorted(max_id, "right"))

    id_bytes = shard["id_bytes"]
    with fs.open_input_file(f"{path}/{shard['name']}.ids") as ids_file:
        while start < end:
            offsets = boundaries.select(
                start, min(start + 4 * SAMPLE_INTERVAL, end) + 1
            ).astype(np.int64)
            offsets = offsets[
                : max(2, offsets.searchsorted(offsets[0] + SLICE_BYTES // 4))
            ]
            buffer = ids_file.read_at(
                id_bytes * (offsets[-1] - offsets[0]), id_bytes * offsets[0]
            )
            ids = np.split(
                np.frombuffer(buffer, f"<u{id_bytes}").astype("<u4"),
                offsets[1:-1] - offsets[0],
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start : start + len(ids)],
                    "start": shard["first_token"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": [document.tobytes() for document in ids],
                }
            )
            start += len(ids)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop URI, mapping Hadoop's ``s3a://`` scheme to ``s3://``."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
