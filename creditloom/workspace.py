"""Manage the shared directory where intermediate results are stored to survive executor loss."""

import functools
import logging
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_log = logging.getLogger(__name__)
_setup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, or else the context's checkpoint folder.

    A local session with neither gets a temporary folder. On a cluster one of them is required, because
    executors cannot see each other's disks.
    """
    context = spark.sparkContext
    with _setup_lock:
        shared_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
        )
        if not shared_dir:
            if context.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
                )
            shared_dir = _get_local_temp_dir().name
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(shared_dir)
        return shared_dir


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, name: str
) -> str:
    """Return ``output_dir`` if provided, otherwise a new scratch path in the shared directory."""
    resolved_dir = output_dir or new_scratch_path(spark, name)
    _log.info("Writing %s to %s", name, resolved_dir)
    return resolved_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, preserving partitioning and row order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Materialize the DataFrame as Parquet so later scans benefit from column pruning.

    ``compression`` overrides the session's compression codec.
    """
    path = new_scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="creditloom-", ignore_cleanup_errors=True)
