"""Left joins to tables with unique keys, and a Bloom filter for pruning rows before a join."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.sql_text import sql_array, quoted

MAX_BROADCAST_ROWS = 100_000
N_SALTS = 1024
# This many bits per key keeps the Bloom filter's false positive rate under 1%. The filter reaches its maximum size of
# 512 MiB at 270 million keys, and at a billion keys it still rejects 86% of non-matching keys.
BLOOM_BITS_PER_KEY = 16
MIN_FILTER_BITS, MAX_FILTER_BITS = 2**20, 2**32
_BLOOM_HASH_COUNT = 3
_WORD_BITS, _ROW_WORDS = 64, 8


def attach(parent: DataFrame, blocks: Iterable[DataFrame], key: str) -> DataFrame:
    """Left-join each DataFrame in ``blocks`` to ``parent`` on ``key``. Unmatched parent rows get nulls.

    Blocks scale with the parent, so they use a sort-merge join and are never broadcast. A block that was just
    aggregated by the join key is already partitioned by it and is not shuffled again.
    """
    for block in blocks:
        parent = parent.join(block.hint("merge"), key, "left")
    return parent


def attach_packed(
    parent: DataFrame, blocks: Iterable[DataFrame], key: str
) -> DataFrame:
    """Join like :func:`attach`, optimized for hundreds of columns that will all be read.

    Each side is packed into a single struct, which the join copies as contiguous bytes rather than field by field.
    The trade-off is that Spark can no longer prune unused columns.
    """

    def pack_columns(index: int, df: DataFrame) -> DataFrame:
        fields = ", ".join(quoted(column) for column in df.columns if column != key)
        return df.selectExpr(quoted(key), f"struct({fields}) AS side_{index}")

    packed_parent, *packed_blocks = (
        pack_columns(i, side) for i, side in enumerate([parent, *blocks])
    )
    joined = attach(packed_parent, packed_blocks, key)
    return joined.select(key, *(f"{side}.*" for side in joined.columns[1:]))


def join_lookup_table(
    df: DataFrame,
    table: DataFrame,
    key: list[str],
    spread_by: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    table_size: int | None = None,
) -> DataFrame:
    """Left-join the lookup ``table`` to ``df``, which may be heavily skewed on one join key or on null.

    If ``table`` has at most ``max_broadcast_rows`` rows, it is broadcast. If only ``df`` is that small, the matching
    lookup rows are broadcast, so ``table`` is never shuffled. Otherwise the join key is salted with ``spread_by``,
    a column that varies within a key, and each lookup row is replicated once per salt in use.

    Both sides are read more than once, so they should be materialized or cheap to compute. Pass a known upper
    bound on the row count of ``table`` as ``table_size`` to skip counting it.
    """
    if (table.count() if table_size is None else table_size) <= max_broadcast_rows:
        return df.join(F.broadcast(table), key, "left")
    if df.count() <= max_broadcast_rows:
        matches = table.join(F.broadcast(df.select(key)), key, "left_semi")
        return df.join(F.broadcast(matches), key, "left")

    salted = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(N_SALTS)))
    matches = salted.select(*key, "_salt").distinct().join(table, key)
    return salted.join(matches, [*key, "_salt"], "left").drop("_salt")


def build_bloom_filter(
    keys_df: DataFrame, key: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that keeps rows whose key is in ``keys_df``, plus a few false positives, without a shuffle.

    The Bloom filter is sized from the row count of ``keys_df``, so that DataFrame is read twice. All bits for a key
    are in one word, so a probe takes a single lookup, and each broadcast row holds several words. The key must have
    the same data type on both sides.
    """
    n_bits = min(
        max(BLOOM_BITS_PER_KEY * keys_df.count(), MIN_FILTER_BITS), MAX_FILTER_BITS
    )
    n_words = -(-n_bits // _WORD_BITS)
    key_hash = f"xxhash64({quoted(key)})"
    word_index = f"pmod({key_hash}, {n_words})"
    row_index = F.expr(f"{word_index} DIV {_ROW_WORDS}")
    word_offset = f"int({word_index} % {_ROW_WORDS})"
    # Each bit position comes from the next six high-order bits of the hash.
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {58 - 6 * i}) & 63))"
        for i in range(_BLOOM_HASH_COUNT)
    )
    words = sql_array(
        f"bit_or(if({word_offset} = {offset}, {mask}, 0))"
        for offset in range(_ROW_WORDS)
    )
    bloom_df = F.broadcast(
        keys_df.groupBy(row_index.alias("_row")).agg(words.alias("_words"))
    )
    might_contain = (row_index == F.col("_row")) & F.expr(
        f"(~_words[{word_offset}] & ({mask})) = 0"
    )
    return lambda df: df.join(bloom_df, might_contain, "left_semi")
