"""Crash-safe, versioned table storage.

A table is a folder of numbered versions. Each write goes to a new subfolder and is committed by a
completion marker, so a failed write leaves the previous state intact. The subfolders are named like
Hive partitions, so any Parquet or CSV reader can open a table.

Outputs are never deleted. Superseded and uncommitted versions are moved to ``<table>_archive``, so
the table folder holds only current, committed data and can be shared as is.
"""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicgrid.session import overriding, new_scratch_path

COMPLETE_MARKER = "_COMPLETE"
FREE_SHUFFLE_FILES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_stages_in_scope: ContextVar[list[str]] = ContextVar("stages_in_scope")
_stage_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def version_name(number: int) -> str:
    """Return the folder name for a version number."""
    return f"version={number:08d}"


def has_version(spark: SparkSession, path: str, number: int) -> bool:
    """Check whether a table version is committed, without listing any folders."""
    filesystem, marker = _resolve_hadoop_path(
        spark, f"{path}/{version_name(number)}/{COMPLETE_MARKER}"
    )
    return filesystem.exists(marker)


def versions(spark: SparkSession, path: str) -> dict[int, str]:
    """Map each committed version number to its folder, oldest first."""
    committed = (
        number
        for number in _list_versions(spark, path)
        if has_version(spark, path, number)
    )
    return {number: f"{path}/{version_name(number)}" for number in committed}


def count_versions(spark: SparkSession, path: str) -> int:
    """Count committed versions by binary search, without listing. Assumes no gaps from 0."""
    upper_bound = 1
    while has_version(spark, path, upper_bound):
        upper_bound *= 2
    return bisect_left(
        range(upper_bound), True, key=lambda n: not has_version(spark, path, n)
    )


def get_current_version_path(spark: SparkSession, path: str) -> str:
    """Return the folder of the table's latest committed version."""
    committed = versions(spark, path)
    if not committed:
        raise FileNotFoundError(f"{path} holds no complete version.")
    return committed[max(committed)]


@contextmanager
def new_version(
    spark: SparkSession, path: str, number: int | None = None, note: object = None
) -> Iterator[str]:
    """Yield a version folder to write and audit, then commit it if the block succeeds.

    With a ``number`` the version is appended; without one it replaces all existing versions.
    ``note`` is serialised as JSON commit metadata on exit, so it includes changes made in the block.
    """
    superseded_versions = _list_versions(spark, path) if number is None else []
    number = max(superseded_versions, default=-1) + 1 if number is None else number
    folder = f"{path}/{version_name(number)}"
    _archive_version(spark, path, number)
    try:
        yield folder
    except BaseException:
        _archive_version(spark, path, number)
        raise
    filesystem, temp_marker = _resolve_hadoop_path(
        spark, f"{folder}/{COMPLETE_MARKER}.draft"
    )
    with closing(filesystem.create(temp_marker, False)) as stream:
        stream.write(json.dumps(note).encode())
    _rename(spark, temp_marker.toString(), f"{folder}/{COMPLETE_MARKER}")
    for old_version in superseded_versions:
        _archive_version(spark, path, old_version)


def read_version_note(spark: SparkSession, path: str, number: int) -> object:
    """Read the metadata (``note``) stored with a committed version."""
    filesystem, marker = _resolve_hadoop_path(
        spark, f"{path}/{version_name(number)}/{COMPLETE_MARKER}"
    )
    with closing(filesystem.open(marker)) as stream:
        return json.loads(stream.readAllBytes())


def write_parquet(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as Parquet and read them back. ``folder`` must not already exist."""
    rows.write.partitionBy(*partition_by).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def publish_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the table at ``path`` with ``rows`` and read it back."""
    with new_version(rows.sparkSession, path) as folder:
        return write_parquet(rows, folder, partition_by)


def read_published_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version written by :func:`publish_table`."""
    return spark.read.parquet(get_current_version_path(spark, path))


def append_batch(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Idempotently append a batch to the table at ``path`` and return the stored batch."""
    spark = rows.sparkSession
    if has_version(spark, path, batch_id):
        return spark.read.schema(rows.schema).parquet(
            f"{path}/{version_name(batch_id)}"
        )
    with new_version(spark, path, batch_id) as folder:
        return write_parquet(rows, folder)


def read_batches(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read all batches committed by :func:`append_batch`."""
    return spark.read.schema(schema).parquet(*versions(spark, path).values())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a block that writes them to multiple tables."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialise(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back, truncating their lineage.

    The staged copy survives executor loss and gives the planner accurate size statistics, and
    upstream shuffle files are cleaned up. It is deleted by :func:`discard`, when the enclosing
    :func:`temporary_stages` exits, or otherwise when the application ends. ``options`` are passed
    to the writer.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "stage")
    with overriding(spark, FREE_SHUFFLE_FILES):
        rows.write.options(**(options or {})).parquet(folder)
    staged_df = spark.read.schema(rows.schema).parquet(folder)
    filesystem, staging_path = _resolve_hadoop_path(spark, folder)
    filesystem.deleteOnExit(staging_path)
    _stages_in_scope.get([]).append(folder)
    _stage_folders[staged_df] = folder
    return staged_df


def materialise_with_metric(
    rows: DataFrame, metric: Column | None = None
) -> tuple[DataFrame, int]:
    """Like :func:`materialise`, but also return a metric observed on write (default: row count)."""
    observation = Observation()
    metric = F.count("*") if metric is None else metric
    staged_df = materialise(rows.observe(observation, metric.alias("value")))
    return staged_df, observation.get["value"] or 0


def discard(*staged_dfs: DataFrame) -> None:
    """Delete the staged data of :func:`materialise` results, which must not be read again."""
    for staged_df in staged_dfs:
        _remove_staging_dir(staged_df.sparkSession, _stage_folders.pop(staged_df))


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the staging folders that :func:`materialise` created inside the block.

    Yields a function that materialises a result in the outer scope, so it outlives the block.
    """
    outer_dirs = _stages_in_scope.get([])
    staging_dirs = []

    def materialise_in_outer_scope(rows: DataFrame) -> DataFrame:
        staged_df = materialise(rows)
        outer_dirs.append(staging_dirs.pop())
        return staged_df

    token = _stages_in_scope.set(staging_dirs)
    try:
        yield materialise_in_outer_scope
    finally:
        _stages_in_scope.reset(token)
        for folder in staging_dirs:
            _remove_staging_dir(spark, folder)


def _list_versions(spark: SparkSession, path: str) -> list[int]:
    """List the table's version numbers, including uncommitted ones."""
    filesystem, table_path = _resolve_hadoop_path(spark, path)
    entries = filesystem.listStatus(table_path) if filesystem.exists(table_path) else []
    matches = (
        re.fullmatch(r"version=(\d{8})", entry.getPath().getName()) for entry in entries
    )
    return sorted(int(match[1]) for match in matches if match)


def _archive_version(spark: SparkSession, path: str, number: int) -> None:
    name = version_name(number)
    filesystem, folder = _resolve_hadoop_path(spark, f"{path}/{name}")
    if filesystem.exists(folder):
        _rename(
            spark,
            f"{path}/{name}",
            f"{path.rstrip('/')}_archive/{name}-{uuid.uuid4().hex}",
        )


def _rename(spark: SparkSession, old: str, new: str) -> None:
    (filesystem, source), (_, target) = _resolve_hadoop_path(
        spark, old
    ), _resolve_hadoop_path(spark, new)
    if not (
        filesystem.mkdirs(target.getParent()) and filesystem.rename(source, target)
    ):
        raise OSError(f"{old} could not be renamed to {new}.")


def _remove_staging_dir(spark: SparkSession, folder: str) -> None:
    filesystem, staging_path = _resolve_hadoop_path(spark, folder)
    filesystem.delete(staging_path, True)
    filesystem.cancelDeleteOnExit(staging_path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path``, so any storage that Spark supports works."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
