"""Local and distributed connected components for graphs with 64-bit node ids."""

from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.batches import Columns
from creditloom.llm.shuffles import materialize

# Approximate number of edges a task contracts at a time.
TASK_EDGES = 1_000_000
EDGE_SCHEMA = "node long, peer long"


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` connected to another node, with the minimum id in its component as ``root``.

    ``edges_df`` is a materialized DataFrame of ``node`` and ``peer``. In each iteration, every task first contracts its
    own edges. Both endpoints of each edge are then linked to the smallest neighbour of either, which roughly halves
    long paths, until only stars remain. Neighbours are partially aggregated before the shuffle. Both sides of the joins
    are materialized, so adaptive query execution can split the skewed partition of a high-degree root.
    """
    while True:
        partitioned_df = edges_df.select("node", "peer").repartition(
            edges_df.count() // TASK_EDGES + 1
        )
        edges_df = materialize(
            partitioned_df.mapInArrow(_contract_edges, EDGE_SCHEMA), "component-stars"
        )
        bidirectional_df = edges_df.union(edges_df.select("peer", "node"))
        peer_bounds_df = bidirectional_df.groupBy("node").agg(
            F.least("node", F.min("peer")).alias("root"), F.max("peer").alias("last")
        )
        nodes_df = materialize(peer_bounds_df, "component-nodes")
        roots_df = nodes_df.drop("last")
        if not nodes_df.filter("root < node AND root < last").count():
            return roots_df
        edge_roots_df = edges_df.join(roots_df, "node").join(
            roots_df.toDF("peer", "peer_root"), "peer"
        )
        nodes_to_relink = F.explode(
            F.array("node", F.greatest("root", "peer_root"))
        ).alias("node")
        edges_df = materialize(
            edge_roots_df.select(
                nodes_to_relink, F.least("root", "peer_root").alias("peer")
            ).distinct(),
            "component-edges",
        )


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> Columns:
    """Return edges with the same connectivity, linking each non-root ``node`` to the minimum id in its component."""
    ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = ids[find_local_roots(len(ids), *np.split(endpoints, 2))]
    return {"node": ids[roots != ids], "peer": roots[roots != ids]}


def find_local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node in each node's component, given edge endpoints as zero-based node indices."""
    root = np.arange(n_nodes)
    while (roots_differ := root[src] != root[dst]).any():
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
    return root


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = filter(len, batches)
    for first_batch in batches:
        edges = pa.Table.from_batches(
            chain([first_batch], islice(batches, TASK_EDGES // len(first_batch)))
        )
        yield pa.record_batch(
            to_star_edges(edges["node"].to_numpy(), edges["peer"].to_numpy())
        )
