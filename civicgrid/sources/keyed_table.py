"""A merge-on-read table whose upsert cost scales with the size of the change."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicgrid.operators.relational import get_latest_rows, null_safe_join
from civicgrid.sources import store

# Limits the size of the file manifest stored with every version.
MAX_PARTITIONS = 16_384


class _Segment(NamedTuple):
    """The table-relative folder and row count of one version's write to one partition."""

    folder: str
    rows: int


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, partitioned by ``locality``, which must be constant per key.

    Choose ``locality`` so that rows updated together share a partition, for example by week. Each
    version, numbered from 0, writes only its own rows and a manifest of each partition's segments,
    so readers list and open only the partitions they need. Once a partition exceeds ``max_runs``
    segments, its most recent segments of similar size are compacted. A large older segment is not
    rewritten until the newer ones have grown to match its size.

    By default, the row from the latest version is kept for each key. With ``precedence``, the row
    with the greatest values in those columns is kept, regardless of write order. A version may then
    contain duplicate keys and writers need not read the table first: superseded rows are dropped
    on read or during compaction.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    schema: StructType | str
    locality: Column
    max_runs: int = 8
    precedence: Sequence[str] = ()

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        return store.count_versions(self.spark, self.path)

    def upsert(self, df: DataFrame, version: int) -> DataFrame:
        """Upsert ``df`` (one row per key) as ``version``, unless committed, and return its rows."""
        changes_dir = f"{store.version_name(version)}/changes"
        if not store.has_version(self.spark, self.path, version):
            manifest = self._runs(before=version)
            with store.new_version(self.spark, self.path, version, note=manifest):
                for partition, segment in self._write(
                    df.withColumn("_version", F.lit(version)), changes_dir
                ):
                    manifest.setdefault(partition, []).append(segment)
                self._merge_crowded(manifest, f"{store.version_name(version)}/merged")
        return self._scan([changes_dir]).drop("_version")

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one before a version, pruned to ``near``'s partitions."""
        return self._current(self._parts(before, near)).drop("_version")

    def candidates(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows of :meth:`read` plus uncompacted superseded rows, without a shuffle."""
        folders = (
            segment.folder
            for segments in self._parts(before, near)
            for segment in segments
        )
        return self._scan(folders).drop("_version")

    @property
    def _part(self) -> Column:
        return F.pmod(F.xxhash64(self.locality), F.lit(MAX_PARTITIONS)).alias("_part")

    def _runs(self, before: int) -> dict[str, list[_Segment]]:
        manifest = (
            store.read_version_note(self.spark, self.path, before - 1) if before else {}
        )
        return {
            partition: [_Segment(*segment) for segment in segments]
            for partition, segments in manifest.items()
        }

    def _parts(
        self, before: int | None, near: DataFrame | None
    ) -> list[list[_Segment]]:
        manifest = self._runs(self.next_version() if before is None else before)
        if near is not None and manifest:
            target_partitions = {
                str(partition)
                for (partition,) in near.select(self._part).distinct().collect()
            }
            manifest = {
                partition: manifest[partition]
                for partition in target_partitions & manifest.keys()
            }
        return list(manifest.values())

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        fields_ddl = (
            self.schema if isinstance(self.schema, str) else self.schema.toDDL()
        )
        reader = self.spark.read.schema(f"{fields_ddl}, _version int")
        paths = (f"{self.path}/{folder}" for folder in folders)
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _write(self, df: DataFrame, folder: str) -> list[tuple[str, _Segment]]:
        partitioned_df = df.select("*", self._part).hint("rebalance", "_part")
        sorted_df = partitioned_df.sortWithinPartitions("_part", *self.keys)
        sorted_df.write.partitionBy("_part").parquet(f"{self.path}/{folder}")
        counts = self._scan([folder]).groupBy(self._part).count().collect()
        return [
            (str(partition), _Segment(f"{folder}/_part={partition}", count))
            for partition, count in counts
        ]

    def _current(self, partitions: Iterable[Sequence[_Segment]]) -> DataFrame:
        """Merge each partition's base segment (its oldest and largest) with the later deltas.

        With ``precedence``, any segment may hold a key's current row, so deduplicate across all.
        """
        if self.precedence:
            stored_df = self._scan(
                segment.folder for segments in partitions for segment in segments
            )
            return get_latest_rows(stored_df, self.keys, [*self.precedence, "_version"])
        base_df = self._scan(segments[0].folder for segments in partitions)
        delta_dirs = [
            segment.folder for segments in partitions for segment in segments[1:]
        ]
        if not delta_dirs:
            return base_df
        updates_df = get_latest_rows(self._scan(delta_dirs), self.keys, ["_version"])
        return null_safe_join(
            base_df, updates_df.select(*self.keys), self.keys, "left_anti"
        ).unionByName(updates_df)

    def _merge_crowded(self, manifest: dict[str, list[_Segment]], folder: str) -> None:
        compaction_groups = []
        for segments in (
            segments for segments in manifest.values() if len(segments) > self.max_runs
        ):
            group = [segments.pop()]
            while segments and (
                len(group) < 2
                or segments[-1].rows <= sum(segment.rows for segment in group)
            ):
                group.insert(0, segments.pop())
            compaction_groups.append(group)
        for partition, segment in (
            self._write(self._current(compaction_groups), folder)
            if compaction_groups
            else ()
        ):
            manifest[partition].append(segment)
