"""Build a prefix trie of conversations and compute how many tokens prefix sharing would save.

Subtree sums use the Euler tour technique (Tarjan and Vishkin, 1985). Every node has an entry arc and an exit arc, each
arc points to its predecessor, and :mod:`~creditloom.llm.list_ranking` computes prefix sums over that linked list. A
subtree is the part of the tour between its root's two arcs, so the number of passes does not grow with trie depth.

Texts are read once and never shuffled. Skewed inputs are spread over many tasks: a turn shared by a third of all
conversations, a node with a third of all nodes as its children, or a conversation with a third of all turns.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.llm.batches import to_object_array
from creditloom.llm.documents import WORD_PATTERN, sanitize_text
from creditloom.llm.list_ranking import prefix_sums
from creditloom.llm.shuffles import with_salt, materialize
from creditloom.operators.ordering import with_running_totals

# A path is identified by four sums of 31-bit hashes of its turns and their depths. Sums can be split across partitions.
_HASH_LANE_COLUMNS = [f"lane_{number}" for number in range(4)]
_SUBTREE_SUMS = ("n_nodes", "n_leaves", "saved_tokens")
_DIGESTS_PER_BATCH = 10_000


class PrefixTrie(NamedTuple):
    """A trie's ``nodes``, and its ``endings``, which map each ``conv_id`` to the ``path`` of its terminal node.

    Each node has a unique ``path``, a ``depth`` and ``n_children``. ``n_convs`` counts the conversations that share its
    prefix, and ``conv_id`` is their minimum id; ``parent_conv_id`` is the parent's ``conv_id``, or null at the root.
    ``n_nodes``, ``n_leaves`` and ``saved_tokens`` are summed over the subtree, including the node itself. Each node
    contributes the word count of its last turn times ``n_convs - 1`` to ``saved_tokens``.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None
) -> PrefixTrie:
    """Build a trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``. The root (depth 0) is the empty prefix.

    Turns are sorted ascending, nulls first, with ties broken deterministically by content. Duplicate rows count as
    separate turns. A null role or text is treated as empty, and rows with a null ``conv_id`` are dropped. Ids found
    only in ``conversations`` have no turns and end at the root. If there are no conversations, there is no root.
    """
    prefixes = materialize(_explode_prefixes(turns, conversations), "trie-steps")
    by_path = prefixes.groupBy("path", "parent_path", "depth", "n_words")
    path_counts = by_path.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
    )
    nodes = materialize(
        _link_nodes(
            materialize(
                path_counts.withColumn("node", F.monotonically_increasing_id()),
                "trie-nodes",
            )
        ),
        "trie",
    )

    tour = prefix_sums(_build_euler_tour(nodes), _SUBTREE_SUMS)
    sign = F.col("element") % 2 * 2 - 1
    subtree_aggs = (
        F.sum(sign * F.col(metric)).alias(metric) for metric in _SUBTREE_SUMS
    )
    subtrees = tour.groupBy(F.shiftright("element", 1).alias("node")).agg(*subtree_aggs)
    output_columns = [
        "path",
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        *_SUBTREE_SUMS,
    ]
    return PrefixTrie(
        nodes.join(subtrees, "node").select(output_columns),
        prefixes.filter("is_end").select("conv_id", "path"),
    )


def with_terminal_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the digest of the sorted, comma-separated ids that end at each node.

    The ids of a skewed node are sorted and serialized across many tasks. SHA-256 must consume them in order, so the
    resulting chunks then stream through a single task, which holds one chunk at a time.
    """
    partitioned = trie.endings.repartitionByRange("path", "conv_id").withColumn(
        "slice", F.spark_partition_id()
    )
    serialized_ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    ).cast("binary")
    id_chunks = partitioned.groupBy("path", "slice").agg(serialized_ids.alias("ids"))
    sorted_chunks = id_chunks.repartition("path").sortWithinPartitions("path", "slice")
    digests = sorted_chunks.mapInArrow(
        _compute_digests, "path binary, ends_sha256 string"
    )
    return trie.nodes.join(digests, "path", "left").fillna(
        hashlib.sha256().hexdigest(), "ends_sha256"
    )


def _explode_prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return one row per conversation and prefix, including the empty prefix at the root."""
    conv_id = F.col("conv_id").cast("long")
    role = sanitize_text("role")
    text = sanitize_text()
    content_hash = F.unhex(
        F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    ).alias("content")
    n_words = F.regexp_count(text, F.lit(WORD_PATTERN)).alias("n_words")
    hashed_turns = turns.filter(conv_id.isNotNull()).select(
        conv_id, "turn", content_hash, n_words, F.lit(1).alias("turns")
    )
    turn_counts = with_running_totals(
        materialize(hashed_turns, "turns"),
        F.struct("turn", "content"),
        ["turns"],
        ["conv_id"],
    )

    depth = F.col("turns_running")
    is_end = F.expr("turns_running = turns_total AS is_end")
    lanes = (
        F.shiftrightunsigned(F.xxhash64(F.lit(lane), depth, "content"), 33).alias(lane)
        for lane in _HASH_LANE_COLUMNS
    )
    numbered_turns = materialize(
        turn_counts.select("conv_id", depth.alias("depth"), "n_words", is_end, *lanes),
        "numbered-turns",
    )
    lane_sums = with_running_totals(
        numbered_turns, F.col("depth"), _HASH_LANE_COLUMNS, ["conv_id"]
    )
    path_columns = {
        "path": _path_hash(F.col(f"{lane}_running") for lane in _HASH_LANE_COLUMNS),
        "parent_path": _path_hash(
            F.col(f"{lane}_running") - F.col(lane) for lane in _HASH_LANE_COLUMNS
        ),
    }

    conv_starts = numbered_turns.filter("depth = 1").select(
        "conv_id", F.lit(False).alias("is_end")
    )
    if conversations is not None:
        listed_convs = conversations.filter(conv_id.isNotNull()).select(
            conv_id, F.lit(True).alias("is_end")
        )
        conv_starts = (
            conv_starts.union(listed_convs)
            .groupBy("conv_id")
            .agg(F.min("is_end").alias("is_end"))
        )
    root_rows = conv_starts.withColumns(
        {
            "depth": F.lit(0),
            "n_words": F.lit(0),
            "path": _path_hash(F.lit(0) for _ in _HASH_LANE_COLUMNS),
        }
    )
    return (
        lane_sums.withColumns(path_columns)
        .select(*root_rows.columns, "parent_path")
        .unionByName(root_rows, True)
    )


def _path_hash(lane_sums: Iterable[Column]) -> Column:
    return F.unhex(
        F.md5(F.concat_ws(",", *(total.cast("string") for total in lane_sums)))
    )


def _link_nodes(nodes: DataFrame) -> DataFrame:
    """Add ``parent``, ``elder`` (the previous sibling), ``last_child``, ``parent_conv_id`` and ``n_children``.

    To avoid skew, siblings are split into salted groups and linked within each group. Only one summary row per group
    is needed to link the groups together.
    """
    salted = with_salt(nodes, F.col("node"))
    parents = nodes.selectExpr(
        "path AS parent_path", "node AS parent", "conv_id AS parent_conv_id"
    )
    groups = salted.groupBy("parent_path", "salt").agg(
        F.max("node").alias("youngest"), F.count("*").alias("size")
    )
    prev_group_tail = F.lag("youngest").over(
        Window.partitionBy("parent_path").orderBy("salt")
    )
    groups = materialize(
        groups.join(parents, "parent_path").withColumn("elder", prev_group_tail),
        "sibling-groups",
    )

    child_aggs = F.max_by("youngest", "salt").alias("last_child"), F.sum("size").alias(
        "n_children"
    )
    child_stats = groups.groupBy(F.col("parent").alias("node")).agg(*child_aggs)
    prev_sibling = F.coalesce(
        F.lag("node").over(Window.partitionBy("parent_path", "salt").orderBy("node")),
        "elder",
    )
    siblings = salted.join(
        groups.drop("youngest", "size"), ["parent_path", "salt"], "left"
    ).withColumn("elder", prev_sibling)
    return (
        siblings.drop("parent_path", "salt")
        .join(child_stats, "node", "left")
        .fillna(0, "n_children")
    )


def _build_euler_tour(nodes: DataFrame) -> DataFrame:
    """Build the tour as a linked list. Arc ``2 * node`` enters a node; ``2 * node + 1`` exits it and holds its metrics."""

    def entry_arc_id(node_col: str) -> Column:
        return 2 * F.col(node_col)

    def exit_arc_id(node_col: str) -> Column:
        return 2 * F.col(node_col) + 1

    def build_arc(*values: Column | int) -> Column:
        names = ("element", "previous", *_SUBTREE_SUMS)
        return F.struct(
            *(
                F.lit(value).cast("long").alias(name)
                for name, value in zip(names, values, strict=True)
            )
        )

    node_metrics = (
        1,
        F.col("n_children") == 0,
        (F.col("n_convs") - 1) * F.col("n_words"),
    )
    entry_arc = build_arc(
        entry_arc_id("node"),
        F.coalesce(exit_arc_id("elder"), entry_arc_id("parent")),
        0,
        0,
        0,
    )
    exit_arc = build_arc(
        exit_arc_id("node"),
        F.coalesce(exit_arc_id("last_child"), entry_arc_id("node")),
        *node_metrics,
    )
    # Nodes that belong to a single conversation are consecutive in the tour, so co-locate them.
    colocated = nodes.repartitionByRange("conv_id", "depth").sortWithinPartitions(
        "conv_id", "depth"
    )
    return colocated.select(F.inline(F.array(entry_arc, exit_arc)))


def _compute_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_chunks(chunks: Iterable[tuple[bytes, bytes]]) -> str:
        digest = hashlib.sha256()
        for index, (_, ids) in enumerate(chunks):
            digest.update(b"," + ids if index else ids)
        return digest.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(to_object_array(batch["path"]), to_object_array(batch["ids"]))
    )
    digests = (
        {"path": path, "ends_sha256": hash_chunks(chunks)}
        for path, chunks in groupby(rows, itemgetter(0))
    )
    while records := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(records)
