"""Set similarity search using the Chosen Path algorithm (Christiani, Pagh and Sivertsen, 2018).

Each set is first reduced to ``N_TOKENS`` MinHash tokens; the fraction that two sets share approximates their Jaccard
similarity. A run starts with all sets in one bucket and splits it recursively: each bucket samples ``1 / threshold``
token positions on average, and sets with the same token go to the same child bucket. A pair at the threshold thus
keeps one common path on average, while less similar pairs are separated. Splitting stops in two cases:

- a small bucket is compared by brute force on its tokens;
- a large bucket with high mean similarity is a dense cluster of near-duplicates. Splitting would replicate it
  without shrinking it, so it is emitted whole.

Runs are repeated until a pair at the threshold is found with the target recall, given the depths actually reached.
"""

import math
from collections import Counter
from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.draws import random_index, uniform
from creditloom.llm.batches import Columns, computed_rows, utf8_bytes
from creditloom.llm.components import EDGE_SCHEMA, to_star_edges
from creditloom.llm.shuffles import materialize, with_group_stats
from creditloom.operators.joins import build_bloom_filter

N_TOKENS = 128
SMALL_BUCKET = 256
# A set's paths depend only on its own tokens, so several splits are applied per shuffle. The first pass
# applies enough of them to separate most sets that only share a common line or passage.
FIRST_SPLITS, FURTHER_SPLITS = 6, 3
# A bucket is dense if the mean similarity of its sets is at least this fraction of the threshold.
DENSE_BUCKET_SIMILARITY = 0.7

_TOKEN_TYPE = np.dtype(np.uint16)
_PERMUTATIONS = (
    np.random.default_rng(0).integers(2**32, size=N_TOKENS, dtype=np.uint32) | 1
)
_SKETCH_BITS = 32
_BLOCK_SIZE = 2048


def minhash_tokens(hashes: np.ndarray) -> bytes:
    """Compute the MinHash tokens of a set of 64-bit hashes."""
    values = (hashes >> 32).astype(np.uint32)
    min_hashes = np.full(N_TOKENS, 2**32 - 1, np.uint32)
    for start in range(0, len(values), _BLOCK_SIZE):
        np.minimum(
            min_hashes,
            (values[start : start + _BLOCK_SIZE, None] * _PERMUTATIONS).min(axis=0),
            out=min_hashes,
        )
    return min_hashes.astype(_TOKEN_TYPE).tobytes()


def candidate_edges(sets_df: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Return candidate (``node``, ``peer``) edges for a materialized DataFrame of ``doc_id`` and ``tokens``.

    Two sets with a similarity of ``threshold`` are connected, possibly transitively, with probability at least
    ``recall``. Each bucket produces fewer edges than it has members.
    """
    min_shared = _min_shared_tokens(threshold, (1 - recall) / 10)
    depths, edge_dfs = [], []
    while _miss_probability(threshold, min_shared, depths) > 1 - recall:
        planned_depths = [*depths]
        while _miss_probability(threshold, min_shared, planned_depths) > 1 - recall:
            planned_depths.append(max([FIRST_SPLITS, *depths]))
        # One extra run compensates for a few runs going deeper than planned.
        leaves_df, reached_depths = _build_leaf_buckets(
            sets_df, range(len(depths), len(planned_depths) + 1), threshold
        )
        depths += reached_depths
        edge_dfs.append(_build_bucket_edges(leaves_df, sets_df, min_shared))
    return materialize(reduce(DataFrame.union, edge_dfs), "candidate-edges")


def _build_leaf_buckets(
    sets_df: DataFrame, runs: range, threshold: float
) -> tuple[DataFrame, list[int]]:
    """Return the leaf bucket members for the given runs, and the maximum split depth of each run."""
    tokens_df = sets_df.select("doc_id", "tokens")
    members_df = tokens_df.withColumn("run", F.explode(F.lit(list(runs)))).withColumn(
        "path", F.col("run")
    )
    leaf_dfs = []
    depths = Counter()
    active_runs = list(runs)
    while active_runs:
        for _ in range(FURTHER_SPLITS if leaf_dfs else FIRST_SPLITS):
            members_df = _split(members_df, threshold)
            depths.update(active_runs)
        buckets_df = _drop_singleton_buckets(members_df.drop("tokens"))
        large_df = buckets_df.filter(F.col("group_total") > SMALL_BUCKET).select(
            "doc_id", "run", "path"
        )
        similarity_df = (
            large_df.join(tokens_df, "doc_id")
            .groupBy("run", "path")
            .agg(_mean_similarity().alias("similarity"))
        )
        to_split_df = materialize(
            similarity_df.filter(
                F.col("similarity") < DENSE_BUCKET_SIMILARITY * threshold
            ),
            "mixed-buckets",
        )
        active_runs = to_split_df.agg(F.collect_set("run")).first()[0]
        leaf_dfs.append(
            buckets_df.join(to_split_df, "path", "left_anti")
            if active_runs
            else buckets_df
        )
        members_df = large_df.join(to_split_df, "path", "left_semi").join(
            tokens_df, "doc_id"
        )
    return reduce(DataFrame.unionByName, leaf_dfs), list(depths.values())


def _drop_singleton_buckets(members_df: DataFrame) -> DataFrame:
    """Keep members that share a path with another, adding their bucket's ``group_first`` id and ``group_total`` size.

    Nearly every path has a single member, so only the path column is shuffled at first. A Bloom filter of the
    repeated paths then selects the few full rows that need to be shuffled.
    """
    shared_paths_df = materialize(
        members_df.groupBy("path").count().filter("count > 1").select("path"),
        "shared-paths",
    )
    filtered_df = materialize(
        build_bloom_filter(shared_paths_df, "path")(members_df), "path-members"
    )
    return materialize(
        with_group_stats(filtered_df, "path", F.col("doc_id"), min_total=2),
        "chosen-paths",
    )


def _split(members_df: DataFrame, threshold: float) -> DataFrame:
    """Branch each path on its sampled positions, extending each branch with the member's token at that position."""
    n_branches = F.floor(uniform("path", 0, "branches") + 1 / threshold)
    branches_df = members_df.withColumn(
        "branch", F.explode(F.sequence(F.lit(1), n_branches))
    )
    branch_hash = F.xxhash64("path", "branch")
    return branches_df.withColumn(
        "path", F.xxhash64(branch_hash, _sampled_token(branch_hash))
    ).drop("branch")


def _mean_similarity() -> Column:
    """Return an aggregate expression that estimates a bucket's mean pairwise similarity without enumerating pairs.

    Each token is hashed to a sign. At a given position, the squared mean sign estimates the fraction of matching pairs.
    """
    tokens = (
        _sampled_token(F.xxhash64("path", F.lit(-bit))) for bit in range(_SKETCH_BITS)
    )
    return (
        sum(F.avg(F.signum(F.xxhash64(token))) ** 2 for token in tokens) / _SKETCH_BITS
    )


def _sampled_token(sampling_key: Column) -> Column:
    position = random_index(sampling_key, N_TOKENS, 0, "token").cast("int")
    return F.substring(
        "tokens", position * _TOKEN_TYPE.itemsize + 1, _TOKEN_TYPE.itemsize
    )


def _build_bucket_edges(
    leaves_df: DataFrame, sets_df: DataFrame, min_shared: int
) -> DataFrame:
    """Build the edges of all leaf buckets.

    Near-duplicates collide on dozens of paths, so small buckets with identical members are deduplicated first.
    """
    is_small = F.col("group_total") <= SMALL_BUCKET
    doc_ids_df = (
        leaves_df.filter(is_small)
        .groupBy("path")
        .agg(F.sort_array(F.collect_list("doc_id")).alias("doc_ids"))
    )
    deduplicated_df = doc_ids_df.groupBy("doc_ids").agg(F.min("path").alias("path"))
    members_df = deduplicated_df.select(
        "path", F.explode("doc_ids").alias("doc_id")
    ).join(sets_df.select("doc_id", "tokens"), "doc_id")
    buckets_df = (
        members_df.groupBy("path")
        .agg(F.collect_list(F.struct("doc_id", "tokens")).alias("members"))
        .drop("path")
    )
    small_bucket_edges_df = computed_rows(
        buckets_df, partial(_brute_force, min_shared=min_shared), EDGE_SCHEMA
    )
    return small_bucket_edges_df.union(
        leaves_df.filter(~is_small).select("doc_id", "group_first")
    )


def _brute_force(rows: pa.RecordBatch, min_shared: int) -> Columns:
    """Compare all pairs in each bucket and return star edges connecting those with ``min_shared`` or more equal tokens."""
    members = rows["members"].flatten()
    bucket_ids = rows["members"].value_parent_indices().to_numpy()
    tokens = (
        utf8_bytes(members.field("tokens"))[0].view(_TOKEN_TYPE).reshape(-1, N_TOKENS)
    )
    doc_ids = members.field("doc_id").to_numpy()
    edges = []
    for offset in range(1, SMALL_BUCKET):
        left_indices = np.flatnonzero(bucket_ids[:-offset] == bucket_ids[offset:])
        if not left_indices.size:
            break
        left_indices = left_indices[
            np.count_nonzero(
                tokens[left_indices] == tokens[left_indices + offset], axis=1
            )
            >= min_shared
        ]
        edges.append([doc_ids[left_indices], doc_ids[left_indices + offset]])
    return to_star_edges(*np.hstack(edges))


def _shared_token_pmf(similarity: float) -> np.ndarray:
    """Return the binomial probabilities that two sets share 0, 1, ... ``N_TOKENS`` tokens."""
    return np.array(
        [
            math.comb(N_TOKENS, n) * similarity**n * (1 - similarity) ** (N_TOKENS - n)
            for n in range(N_TOKENS + 1)
        ]
    )


def _min_shared_tokens(threshold: float, false_negative_rate: float) -> int:
    """Return the highest shared-token cutoff that keeps pairs at the threshold within ``false_negative_rate``."""
    return int(
        np.searchsorted(_shared_token_pmf(threshold).cumsum(), false_negative_rate)
    )


def _miss_probability(
    threshold: float, min_shared: int, depths: Sequence[int]
) -> float:
    """Return the probability that runs of the given depths all miss a pair at the threshold."""
    n_shared = np.arange(N_TOKENS + 1)
    min_branches, p_extra_branch = divmod(1 / threshold, 1)
    p_missed = np.ones(len(n_shared))
    for depth in depths:
        p_separated = np.zeros(len(n_shared))
        for _ in range(depth):
            p_branch_miss = 1 - n_shared / N_TOKENS * (1 - p_separated)
            p_separated = p_branch_miss**min_branches * (
                1 - p_extra_branch + p_extra_branch * p_branch_miss
            )
        p_missed *= p_separated
    return float(
        _shared_token_pmf(threshold) @ np.where(n_shared < min_shared, 1, p_missed)
    )
