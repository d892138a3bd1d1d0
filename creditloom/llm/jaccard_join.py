"""Near-duplicate detection with a Jaccard similarity self-join on sets of word n-grams (shingles).

1. Documents with identical shingle sets are deduplicated, so exact duplicates add no further work.
2. :mod:`~creditloom.llm.chosen_paths` groups potentially similar sets into candidate clusters.
3. Pairs within each cluster are verified exactly on the full sets. A large cluster is split into tiles of bounded
   size, and each task compares two tiles. It returns a count and one edge per document rather than all pairs.
4. The connected components of the verified edges are the similarity classes.

Tile comparison is quadratic, so members of a large cluster are first delta-encoded against its centroid. Two sets
differ exactly where their deltas differ, so only those few shingles are shuffled and compared, and each tile fits many
more members. Sets within half the maximum distance of the centroid form the core. Jaccard distance satisfies the
triangle inequality, so all core members match each other without a comparison. Only non-core members are compared
against every tile.
"""

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.matrices import to_arrays
from creditloom.llm.batches import (
    Columns,
    to_object_array,
    computed_rows,
    parent_indices,
    sorted_unique,
    flatten_lists,
    with_batch_columns,
)
from creditloom.llm.chosen_paths import candidate_edges, minhash_tokens
from creditloom.llm.components import connected_components, find_local_roots
from creditloom.llm.documents import deduplicate_by_id, select_id_and_text
from creditloom.llm.shuffles import salted_join, materialize, with_group_stats
from creditloom.llm.words import HASH_BASE, hash_windows, hash_words
from creditloom.operators.joins import build_bloom_filter

# Upper bounds on the average number of documents and shingles per tile.
TILE_DOCUMENTS = 1024
TILE_SHINGLES = 2**18
# Clusters with more tiles than this are worth the extra pass to compute a centroid. Does not affect the results.
CROWD_TILES = 3

_EPSILON = 1e-9
_SHINGLE_BYTES = 8
_MATRIX_COLUMNS = 2**12
_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, tokens binary"


def similarity_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id``, ``class_id`` and ``n_links`` for each one.

    Two documents are linked if their similarity is at least ``threshold``. ``class_id`` is the smallest id in the
    connected component. There are no false positives, and a pair exactly at the threshold is found with probability
    ``recall``.

    A text shorter than a shingle counts as one shingle. A text that is null or has no words has no links. Rows with a
    null id are dropped and the rest are deduplicated by id.
    """
    return _assign_clusters(
        select_id_and_text(deduplicate_by_id(docs)).withColumn("version", F.lit(0)),
        shingle_words,
        threshold,
        recall,
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
) -> DataFrame:
    """Materialize and return every ``doc_id`` except the smallest in each of the :func:`similarity_classes`."""
    classes = similarity_classes(docs, shingle_words, threshold, recall)
    return materialize(
        classes.filter("class_id != doc_id").select("doc_id"), "near-copies"
    )


def find_near_duplicates_in_versions(
    versions: Sequence[DataFrame],
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
) -> DataFrame:
    """Return the distinct ids that :func:`find_near_duplicates` finds in any version of a corpus, e.g. raw or cleaned.

    All versions share one join, but texts are only linked within the same version. Each version is read once.
    Rows with a null id are dropped, and rows with the same id are treated as multiple texts of one document.
    """
    versioned_dfs = (
        select_id_and_text(docs).withColumn("version", F.lit(version))
        for version, docs in enumerate(versions)
    )
    combined = (
        reduce(DataFrame.union, versioned_dfs)
        .dropna(subset="doc_id")
        .withColumnRenamed("doc_id", "owner")
    )
    texts = materialize(
        combined.withColumn("doc_id", F.monotonically_increasing_id()),
        "versions",
        compression="zstd",
    )
    classes = _assign_clusters(texts.drop("owner"), shingle_words, threshold, recall)
    linked = materialize(
        classes.filter("n_links > 0").join(texts.select("doc_id", "owner"), "doc_id"),
        "linked-versions",
    )
    duplicates = with_group_stats(linked, "class_id", F.col("owner")).filter(
        "owner > group_first"
    )
    return materialize(
        duplicates.select(F.col("owner").alias("doc_id")).distinct(), "near-copies"
    )


def remove_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
) -> DataFrame:
    """Keep the document with the smallest id in each of the :func:`similarity_classes`, with all its columns."""
    duplicate_ids = find_near_duplicates(docs, shingle_words, threshold, recall)
    return deduplicate_by_id(docs).join(
        duplicate_ids.hint("shuffle_hash"), "doc_id", "left_anti"
    )


def _assign_clusters(
    texts: DataFrame, width: int, threshold: float, recall: float
) -> DataFrame:
    if not (width > 0 and 0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "A shingle needs a word, the threshold must lie in (0, 1] and the recall in (0, 1)."
        )
    sketches = materialize(
        computed_rows(texts, partial(_compute_sketches, width=width), _SKETCH_SCHEMA),
        "shingle-sketches",
    )
    min_aggs = (F.min(name).alias(name) for name in ("doc_id", "n_shingles", "tokens"))
    sets = materialize(
        sketches.groupBy("digest").agg(*min_aggs, F.count("*").alias("copies")),
        "distinct-sets",
    )

    candidates = candidate_edges(sets.filter("n_shingles > 0"), threshold, recall)
    members = sets.join(
        connected_components(candidates).toDF("doc_id", "cluster"), "doc_id"
    )
    edges = materialize(_compute_exact_edges(texts, members, width, threshold), "links")
    components = (
        edges.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(connected_components(edges), "node")
    )
    set_classes = sets.join(
        components, F.col("doc_id") == F.col("node"), "left"
    ).select(
        "digest",
        F.coalesce("root", "doc_id").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"),
    )
    # Materializing both sides lets AQE split the skewed partition of a set with many exact duplicates.
    return sketches.join(materialize(set_classes, "set-classes"), "digest").select(
        "doc_id", "class_id", "n_links"
    )


def _compute_sketches(rows: pa.RecordBatch, width: int) -> Columns:
    """Compute each set's size, 128-bit digest and MinHash tokens. Empty sets get unique digests so they never match."""
    sets = _shingle_sets(rows, width)
    doc_ids = rows["doc_id"].to_numpy()
    return {
        "doc_id": doc_ids,
        "n_shingles": [len(shingles) for shingles in sets],
        "digest": [
            xxhash.xxh3_128_digest(shingles if len(shingles) else doc_id.tobytes())
            for shingles, doc_id in zip(sets, doc_ids)
        ],
        "tokens": [minhash_tokens(shingles) for shingles in sets],
    }


def _shingle_sets(rows: pa.RecordBatch, width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each ``text``, salted by ``version`` so that versions share no hashes."""
    words, offsets = flatten_lists(hash_words(rows["text"]))
    lengths = np.diff(offsets)
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    padded = to_arrays(
        np.insert(words, offsets[1:].repeat(padding), 0), lengths + padding
    )
    shingles, offsets = flatten_lists(hash_windows(padded, width))
    salts = (rows["version"].to_numpy().astype(np.uint64) * HASH_BASE).repeat(
        np.diff(offsets)
    )
    return [
        sorted_unique(hashes) for hashes in np.split(shingles + salts, offsets[1:-1])
    ]


def _compute_exact_edges(
    texts: DataFrame, members: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Return rows of ``node``, a ``peer`` in the same component, and a partial ``n_links`` count to sum per node."""

    def compute_shingles(rows: pa.RecordBatch) -> Columns:
        return {
            "shingles": [shingles.tobytes() for shingles in _shingle_sets(rows, width)]
        }

    members = members.select("doc_id", "cluster", "copies", "n_shingles")
    members = materialize(
        _with_tile_count(members, "n_tiles", _tile_weight(F.col("n_shingles"))),
        "cluster-members",
    )
    # Most texts belong to no cluster. The Bloom filter drops them at the scan to avoid shuffling them.
    member_texts = build_bloom_filter(members, "doc_id")(texts).join(
        members.hint("shuffle_hash"), "doc_id"
    )
    shingled = with_batch_columns(
        member_texts, compute_shingles, ["text", "version"], "shingles binary"
    )
    sets = materialize(shingled.drop("text", "version"), "member-sets")
    is_large_cluster = F.col("n_tiles") > CROWD_TILES
    tiled = _assign_tiles(
        sets.filter(~is_large_cluster).withColumn("n_outer", F.col("n_tiles")),
        F.lit(False),
        F.lit(0),
    )
    if members.filter(is_large_cluster).isEmpty():
        return _compared(tiled, threshold)

    deltas = materialize(
        _diff_from_centroid(sets.filter(is_large_cluster)).drop("n_tiles"),
        "crowd-differences",
    )
    in_core = F.col("distance") <= (1 - threshold) / 2 - _EPSILON
    load = _tile_weight(F.length("shingles") / _SHINGLE_BYTES)
    with_counts = _with_tile_count(
        _with_tile_count(deltas, "n_tiles", load), "n_outer", F.when(~in_core, load)
    )
    tiled = tiled.union(
        _assign_tiles(with_counts, in_core, F.col("n_tiles") - F.col("n_outer") + 1)
    )
    core_stats = with_group_stats(
        deltas.filter(in_core), "cluster", F.col("doc_id"), F.col("copies")
    )
    core_edges = core_stats.select(
        "doc_id", "group_first", F.col("group_total") - F.col("copies")
    )
    return _compared(tiled, threshold).union(core_edges)


def _tile_weight(n_shingles: Column) -> Column:
    return n_shingles + TILE_SHINGLES // TILE_DOCUMENTS


def _with_tile_count(members: DataFrame, name: str, load: Column) -> DataFrame:
    """Add the number of tiles needed for each cluster's total ``load``. Clusters with only null loads are dropped."""
    totals = with_group_stats(members, "cluster", F.col("doc_id"), load)
    return totals.select(
        *members.columns, F.ceil(F.col("group_total") / TILE_SHINGLES).alias(name)
    )


def _assign_tiles(
    members: DataFrame, in_core: Column, n_core_tiles: Column
) -> DataFrame:
    """Assign each member a ``tile`` and the ``first`` and ``last`` tile to compare with. Core tiles are negative."""
    id_hash = F.xxhash64("doc_id")
    tile = F.when(in_core, -1 - F.pmod(id_hash, n_core_tiles)).otherwise(
        F.pmod(id_hash, "n_outer")
    )
    tile_columns = {
        "tile": tile,
        "first": F.when(in_core, 0).otherwise(-n_core_tiles),
        "last": F.col("n_outer") - 1,
    }
    return members.withColumns(tile_columns).select(
        "doc_id", "cluster", "copies", "n_shingles", "shingles", *tile_columns
    )


def _diff_from_centroid(members: DataFrame) -> DataFrame:
    """Replace ``shingles`` with the symmetric difference from the cluster centroid and add the Jaccard ``distance``.

    Any set is a valid centroid. The shingles found in the majority of a one-tile sample are a good choice.
    """

    def compute_centroid(rows: pa.Table) -> pa.Table:
        shingles, doc_freqs = np.unique(
            np.concatenate(_unpack_sets(rows["shingles"])), return_counts=True
        )
        return pa.table(
            {
                "cluster": rows["cluster"][:1],
                "centre": [shingles[2 * doc_freqs > len(rows)].tobytes()],
            }
        )

    def compute_deltas(rows: pa.RecordBatch) -> Columns:
        pairs = list(zip(_unpack_sets(rows["shingles"]), _unpack_sets(rows["centre"])))
        deltas = [np.setxor1d(*pair, assume_unique=True) for pair in pairs]
        distances = [
            2 * len(delta) / (len(delta) + sum(map(len, pair)))
            for delta, pair in zip(deltas, pairs)
        ]
        return {
            "shingles": [delta.tobytes() for delta in deltas],
            "distance": distances,
        }

    # Always sample the cluster's root member, so that every cluster gets a centroid.
    sample = members.filter(
        (F.pmod(F.xxhash64("doc_id"), "n_tiles") == 0)
        | (F.col("doc_id") == F.col("cluster"))
    )
    centroids = sample.groupBy("cluster").applyInArrow(
        compute_centroid, "cluster long, centre binary"
    )
    joined = salted_join(members, centroids, "cluster", F.col("doc_id"))
    return with_batch_columns(
        joined,
        compute_deltas,
        ["shingles", "centre"],
        "shingles binary, distance double",
    ).drop("centre")


def _compared(tiled: DataFrame, threshold: float) -> DataFrame:
    """Compare the assigned pairs of tiles and return the resulting edges."""
    tiled = tiled.withColumn("other", F.explode(F.sequence("first", "last"))).drop(
        "first", "last"
    )
    tile_pairs = tiled.withColumns(
        {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
    ).drop("other")
    return tile_pairs.groupBy("cluster", "low", "high").applyInArrow(
        lambda rows: _compare_tiles(rows, threshold),
        "node long, peer long, n_links long",
    )


def _compare_tiles(rows: pa.Table, threshold: float) -> pa.Table:
    """Find the edges between the documents of two tiles, or within a single tile."""
    doc_ids, copies, sizes, tile = (
        rows[name].to_numpy() for name in ("doc_id", "copies", "n_shingles", "tile")
    )
    low, high = (
        np.flatnonzero(tile == rows[side][0].as_py()) for side in ("low", "high")
    )
    distances = _hamming_distances(_unpack_sets(rows["shingles"]), low, high)
    size_sums = sizes[low, None] + sizes[high]
    src, dst = np.nonzero(
        (size_sums - distances) / (size_sums + distances) >= threshold
    )
    src, dst = low[src], high[dst]
    src, dst = (
        endpoints[(tile[src] != tile[dst]) | (src < dst)] for endpoints in (src, dst)
    )
    n_links = np.bincount(
        np.append(src, dst), copies[np.append(dst, src)], len(rows)
    ).astype(np.int64)
    peers = doc_ids[find_local_roots(len(rows), src, dst)]
    return pa.table({"node": doc_ids, "peer": peers, "n_links": n_links}).filter(
        n_links > 0
    )


def _hamming_distances(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute Hamming distances between the ``left`` and ``right`` sets using a binary matrix of shared shingles."""
    sizes = np.array([len(shingles) for shingles in sets])
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs > 1
    row = parent_indices(sizes)[is_shared[shingle_ids]]
    column = (is_shared.cumsum() - 1)[shingle_ids[is_shared[shingle_ids]]]
    distances = np.add.outer(sizes[left], sizes[right], dtype=float)
    for start in range(0, is_shared.sum(), _MATRIX_COLUMNS):
        in_block = (column >= start) & (column < start + _MATRIX_COLUMNS)
        incidence = np.zeros(
            (len(sets), column[in_block].max() - start + 1), np.float32
        )
        incidence[row[in_block], column[in_block] - start] = 1
        distances -= 2 * (incidence[left] @ incidence[right].T)
    return distances


def _unpack_sets(packed: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(buffer, np.uint64) for buffer in to_object_array(packed)]
