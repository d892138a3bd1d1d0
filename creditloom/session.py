"""Spark session creation and default job configuration."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The streams never drop late events, so their state grows without bound and must be stored on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the call site of every expression triples the time it takes to build a wide DataFrame's plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
# The JVM does not JIT-compile methods above this bytecode size, so they are interpreted for every row.
MAX_COMPILED_METHOD_BYTES = "8000"

_method_limit_ref_counts: Counter[SparkSession] = Counter()
_method_limit_lock = threading.Lock()


def create_session(
    app_name: str = "creditloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session, or return the active one. The master and memory settings come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def compilable_code(spark: SparkSession) -> Iterator[None]:
    """Limit whole-stage codegen so that wide tables do not produce methods too large to JIT-compile.

    The limit applies to the whole session until the last overlapping context exits. A user-set limit is left unchanged.
    """
    with _method_limit_lock:
        manages_limit = (
            spark in _method_limit_ref_counts
            or spark.conf.get(HUGE_METHOD_LIMIT_KEY, None) is None
        )
        if manages_limit:
            spark.conf.set(HUGE_METHOD_LIMIT_KEY, MAX_COMPILED_METHOD_BYTES)
            _method_limit_ref_counts[spark] += 1
    try:
        yield
    finally:
        if manages_limit:
            with _method_limit_lock:
                _method_limit_ref_counts[spark] -= 1
                if not _method_limit_ref_counts[spark]:
                    del _method_limit_ref_counts[spark]
                    spark.conf.unset(HUGE_METHOD_LIMIT_KEY)
