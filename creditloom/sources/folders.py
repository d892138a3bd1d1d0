"""File and directory utilities for any Hadoop-compatible file system used by Spark."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

COMPLETION_MARKER = "_SUCCESS"
DRAFTS, EARLIER_VERSIONS = "_drafts", "_earlier"


def list_children(spark: SparkSession, path: str, min_bytes: int = 0) -> list[str]:
    """Return the sorted paths of a directory's non-hidden entries. A file lists itself; a missing path gives ``[]``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    statuses = (
        status
        for status in file_system.listStatus(hadoop_path)
        if not min_bytes or status.getLen() >= min_bytes
    )
    entries = (status.getPath().toString() for status in statuses)
    return sorted(
        entry for entry in entries if not base_name(entry).startswith(("_", "."))
    )


def read_first_bytes(spark: SparkSession, path: str, n_bytes: int) -> bytes:
    """Read up to ``n_bytes`` from the start of a file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(n_bytes))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    file_system, marker_path = _resolve_hadoop_path(
        spark, f"{path}/{COMPLETION_MARKER}"
    )
    return file_system.exists(marker_path)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path whose contents replace ``path`` once the ``with`` block succeeds.

    The previous version stays readable until then, and is afterwards archived with a timestamp in the sibling
    ``_earlier`` directory, so neither a failed rerun nor a wrong output path can cause data loss. If ``path`` does not
    exist yet, it is yielded directly.
    """
    file_system, target_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(target_path):
        yield path
        return
    version_name = f"{datetime.now(UTC):%Y%m%d-%H%M%S-%f}-{target_path.getName()}"
    parent_dir = target_path.getParent().toString()
    staging_path, archive_path = (
        _resolve_hadoop_path(spark, f"{parent_dir}/{subdir}/{version_name}")[1]
        for subdir in (DRAFTS, EARLIER_VERSIONS)
    )
    yield staging_path.toString()
    if not (
        file_system.mkdirs(archive_path.getParent())
        and file_system.rename(target_path, archive_path)
    ):
        raise OSError(
            f"The earlier version of {path} could not be kept as {archive_path.toString()}."
        )
    if not file_system.rename(staging_path, target_path):
        file_system.rename(archive_path, target_path)
        raise OSError(
            f"The new version of {path} could not be moved there from {staging_path.toString()}."
        )


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, so that it resolves to the same location on every executor."""
    return _resolve_hadoop_path(spark, path)[1].toUri().toASCIIString()


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return path.rstrip("/").rpartition("/")[2]


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)
