"""Atomic commits on any Hadoop-compatible file system.

Each write goes to a new numbered folder and is committed once its ``_SUCCESS`` marker exists. Readers
ignore partial output from failed jobs. Nothing is overwritten or deleted. Concurrent writers to the
same path are not supported.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

_SUCCESS_MARKER = "_SUCCESS"


class Commit(NamedTuple):
    """A committed write. ``label`` is the idempotency key used to detect completed work after a restart."""

    number: int
    kind: str
    label: str
    path: str


def list_file_statuses(spark: SparkSession, pattern: str) -> list:
    """Return the Hadoop ``FileStatus`` of each path matching a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return list(file_system.globStatus(path) or [])


def make_folder(spark: SparkSession, location: str) -> str:
    """Create a folder if it does not exist and return its fully qualified URI."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)
    return file_system.makeQualified(path).toUri().toASCIIString()


def list_commits(
    spark: SparkSession, path: str, cached: Sequence[Commit] = ()
) -> list[Commit]:
    """List the commits under ``path``, oldest first. Given a ``cached`` listing, look up only newer commits."""

    def glob_commits(number_pattern: str) -> list[Commit]:
        commits = []
        for marker in list_file_statuses(
            spark, f"{path}/{number_pattern}_*_*_*/{_SUCCESS_MARKER}"
        ):
            folder = marker.getPath().getParent().toString()
            number, kind, _, label = folder.rpartition("/")[2].split("_", 3)
            commits.append(Commit(int(number), kind, label, folder))
        return sorted(commits)

    if not cached:
        return glob_commits("[0-9]*")
    commits = list(cached)
    while new_commits := glob_commits(f"{commits[-1].number + 1:08d}"):
        commits += new_commits
    return commits


def next_commit_folder(
    spark: SparkSession,
    path: str,
    kind: str,
    label: str = "",
    cached: Sequence[Commit] = (),
) -> str:
    """Return a unique folder path for the next commit under ``path``."""
    number = (
        max((commit.number for commit in list_commits(spark, path, cached)), default=0)
        + 1
    )
    return f"{path}/{number:08d}_{kind}_{uuid4().hex[:8]}_{label}"


def commit_glob(kind: str) -> str:
    """Return a glob pattern matching all commit folders of the given kind."""
    return f"????????_{kind}_*"


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Create the ``_SUCCESS`` marker for a folder whose writer does not create one."""
    file_system, marker = _resolve_hadoop_path(spark, f"{folder}/{_SUCCESS_MARKER}")
    file_system.create(marker, False).close()


def rename(spark: SparkSession, staging_path: str, target_path: str) -> None:
    """Move a staging folder to its final path."""
    file_system, path = _resolve_hadoop_path(spark, staging_path)
    if not file_system.rename(path, _resolve_hadoop_path(spark, target_path)[1]):
        raise OSError(f"Could not rename {staging_path} to {target_path}")


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
