"""Parquet table storage on any file system that Spark supports.

A folder is treated as a table only once it contains Spark's `_SUCCESS` marker, so readers never see partial output
from an interrupted write. An output is replaced only after its new version is complete, in one of two ways:

- In a folder that has a manifest (see `committing`), the manifest points to the new version. Nothing is renamed.
- Otherwise the old version moves to a sibling `_superseded` folder and the new one is renamed to the output path.
  If the job is interrupted between the two renames, readers find the new version at its draft path.

In both cases, old versions are retained until the folder's owner expires them.
"""

import math
import re
import threading
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from tillwise.errors import MissingInputError
from tillwise.session import exists, resolve_hadoop_path
from tillwise.sources import manifests
from tillwise.sources.manifests import SUPERSEDED_DIR, current

_WRITE_LOCK = threading.Lock()


def is_complete(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{current(spark, path)}/_SUCCESS")


def _move(file_system, source, target) -> None:
    if not file_system.rename(source, target):
        raise OSError(f"cannot move {source} to {target}")


def _move_to_superseded(spark: SparkSession, path: str) -> str | None:
    """Move `path` to `_superseded` and return its new location, or None if it does not exist."""
    file_system, source = resolve_hadoop_path(spark, path)
    if not file_system.exists(source):
        return None
    suffix = manifests.unique_stamp()
    _, target = resolve_hadoop_path(
        spark,
        f"{source.getParent().toString() or '.'}/{SUPERSEDED_DIR}/{source.getName()}-{suffix}",
    )
    file_system.mkdirs(target.getParent())
    _move(file_system, source, target)
    return target.toString()


@contextmanager
def committing(spark: SparkSession, *folders: str) -> Iterator[None]:
    """Atomically commit the block's writes to `folders` on exit. Nothing is committed if the block fails.

    The block reads a snapshot taken on entry, plus its own writes, so a read-only block sees all tables from the same
    run. A replaced output that was still stored at its unversioned path moves to `_superseded` after the commit.
    """
    with manifests.transaction(spark, *folders) as snapshots:
        yield
    for snapshot in snapshots:
        for name in snapshot.changed:
            _move_to_superseded(spark, f"{snapshot.root}/{name}")


def _record(spark: SparkSession, folder: str, name: str, place: str) -> None:
    """Record an output's location in the open transaction, or in a new commit on top of the latest manifest."""
    with _WRITE_LOCK, committing(spark, folder):
        manifests.get_snapshot(spark, folder).put(name, place)


def retire(spark: SparkSession, path: str) -> None:
    """Soft-delete the output at `path`, if any, hiding it from readers without deleting its files."""
    folder, name = manifests.split(spark, path)
    if manifests.get_snapshot(spark, folder):
        _record(spark, folder, name, manifests.WITHDRAWN_PATH)
    else:
        manifests.record_successor(spark, path, None)
        _move_to_superseded(spark, path)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a draft folder to write to. It replaces `path` if the block succeeds; otherwise `path` is unchanged."""
    folder, name = manifests.split(spark, path)
    snapshot = manifests.get_snapshot(spark, folder)
    relative_path = (
        snapshot.new_place(name) if snapshot else f"{name}.draft-{uuid.uuid4().hex}"
    )
    file_system, hadoop_path = resolve_hadoop_path(
        spark, draft_path := f"{folder}/{relative_path}"
    )
    try:
        yield draft_path
    except Exception:
        file_system.delete(hadoop_path, True)
        raise
    if snapshot:
        _record(spark, folder, name, relative_path)
    else:
        manifests.record_successor(spark, path, relative_path)
        _rename_into_place(spark, draft_path, path)


def _rename_into_place(spark: SparkSession, draft: str, path: str) -> None:
    """Rename `draft` to `path`, restoring the previous output if the rename fails."""
    file_system, source = resolve_hadoop_path(spark, draft)
    backup_path, (_, target) = _move_to_superseded(spark, path), resolve_hadoop_path(
        spark, path
    )
    try:
        _move(file_system, source, target)
    except Exception:
        if backup_path and not file_system.exists(target):
            _move(file_system, resolve_hadoop_path(spark, backup_path)[1], target)
        raise


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite the table at `path` and return it read back from storage. `df` may read the table it replaces."""
    spark = df.sparkSession
    with replacing(spark, path) as draft_path:
        df.write.parquet(draft_path, partitionBy=partition_by)
        file_system, partition_glob = resolve_hadoop_path(
            spark, f"{draft_path}/{partition_by}=*"
        )
        if partition_by and not file_system.globStatus(partition_glob):
            # An empty partitioned write produces no data files, so write an empty one to preserve the schema.
            df.limit(0).write.mode("append").parquet(draft_path)
    stored_df = spark.read.schema(df.schema).parquet(current(spark, path))
    return stored_df.select(*df.columns) if partition_by else stored_df


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a table or report section."""
    location = current(spark, path)
    if not exists(spark, f"{location}/_SUCCESS"):
        raise MissingInputError(f"there is no complete table at {path}")
    return spark.read.parquet(location)


def _parse_batch_range(part: str) -> range:
    """Parse a part name such as `7` or `0..7` into a range of batch IDs. Other names give an empty range."""
    match = re.fullmatch(r"(\d+)(?:\.\.(\d+))?", part)
    return range(int(match[1]), int(match[2] or match[1]) + 1) if match else range(0)


def _is_covered_by(part: str, compacted_part: str) -> bool:
    part_range = _parse_batch_range(part)
    compacted_range = _parse_batch_range(compacted_part)
    return (
        0 < len(part_range) < len(compacted_range)
        and part_range[0] in compacted_range
        and part_range[-1] in compacted_range
    )


@dataclass(frozen=True)
class PartLog:
    """An append-only table of named parts. Each part is written once, so replaying a batch is idempotent."""

    MERGED_AT_ONCE: ClassVar[int] = 8

    spark: SparkSession
    path: str
    schema: StructType | str

    def parts(self) -> list[str]:
        """Return the names of the complete parts, excluding those covered by a compacted part."""
        stored_parts = self._stored()
        compacted_parts = [part for part in stored_parts if ".." in part]
        return [
            part
            for part in stored_parts
            if not any(_is_covered_by(part, other) for other in compacted_parts)
        ]

    def compact(self, batch_id: int) -> None:
        """Compact the numbered parts before `batch_id` in tiers of eight. These earlier batches are never replayed.

        The part count grows logarithmically with the number of batches. A compacted part supersedes its inputs as soon
        as it is complete, so a crash neither loses nor duplicates rows. The inputs are retired at the next compaction.
        """
        if batch_id == 0 or batch_id % self.MERGED_AT_ONCE:
            return
        active_parts = self.parts()
        num_batches = self.MERGED_AT_ONCE
        self.retire(set(self._stored()).difference(active_parts))
        while batch_id % (num_batches * self.MERGED_AT_ONCE) == 0:
            num_batches *= self.MERGED_AT_ONCE
        compacted_part = f"{batch_id - num_batches}..{batch_id - 1}"
        self.append(
            compacted_part,
            self.read(
                [part for part in active_parts if _is_covered_by(part, compacted_part)]
            ),
        )

    def retire(self, parts: Iterable[str | int]) -> None:
        for part in parts:
            _move_to_superseded(self.spark, self._folder(part))

    def append(self, part: str | int, df: DataFrame) -> DataFrame:
        """Write a part unless it is already complete, and return it read back from storage."""
        if not exists(self.spark, f"{self._folder(part)}/_SUCCESS"):
            self.overwrite(part, df)
        return self.read([part])

    def overwrite(self, part: str | int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self._folder(part))

    def read(self, parts: list | None = None) -> DataFrame:
        """Read the given parts, or the whole table by default."""
        folders = [
            self._folder(part) for part in (self.parts() if parts is None else parts)
        ]
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read_except(self, part: str | int) -> DataFrame:
        return self.read([name for name in self.parts() if name != str(part)])

    def _stored(self) -> list[str]:
        file_system, marker_glob = resolve_hadoop_path(
            self.spark, f"{self.path}/part=*/_SUCCESS"
        )
        folders = (
            marker.getPath().getParent().getName()
            for marker in file_system.globStatus(marker_glob) or ()
        )
        return sorted(folder.removeprefix("part=") for folder in folders)

    def _folder(self, part: str | int) -> str:
        if not re.fullmatch(r"[\w.-]+", str(part)):
            raise ValueError(
                f"a part's name holds only letters, digits, dots and dashes: {part!r}"
            )
        return f"{self.path}/part={part}"


class VersionedTable:
    """A table replaced by writing a new version, so a crash leaves either the old or the new version intact."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._log = PartLog(spark, path, schema)

    def version(self) -> int:
        """Return the current version, or 0 before the first write."""
        return max(map(int, self._log.parts()), default=0)

    def read(self) -> DataFrame | None:
        version = self.version()
        return self._log.read([version]) if version else None

    def replace(self, df: DataFrame) -> DataFrame:
        return self._log.append(self.version() + 1, df)


class UpsertTable:
    """A merge-on-read table: each batch writes only its changed rows, and reads return the latest row per key.

    Every `SNAPSHOT_EVERY`th batch writes a full snapshot instead, so a read never scans more than that many batches.
    """

    SNAPSHOT_EVERY = 20

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: tuple[str, ...]
    ):
        self._log = PartLog(spark, path, f"{schema}, batch_id bigint")
        self._keys = keys

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch. Replays are rewritten because Spark commits a batch's state only when its rows are read."""
        rows = updates_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        if batch_id and batch_id % self.SNAPSHOT_EVERY == 0:
            rows = self._newest(self._since_snapshot(before=batch_id).unionByName(rows))
            self._log.retire(
                part
                for part in self._log.parts()
                if int(part) < batch_id - self.SNAPSHOT_EVERY
            )
        self._log.overwrite(batch_id, rows)

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the current table, or its state just before the batch ID `before`."""
        return self._newest(self._since_snapshot(before)).drop("batch_id")

    def _since_snapshot(self, before: float) -> DataFrame:
        batch_ids = [
            batch_id for batch_id in map(int, self._log.parts()) if batch_id < before
        ]
        snapshot_id = max(
            (batch_id for batch_id in batch_ids if batch_id % self.SNAPSHOT_EVERY == 0),
            default=0,
        )
        return self._log.read(
            [batch_id for batch_id in batch_ids if batch_id >= snapshot_id]
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        value_struct = struct(
            *(column for column in rows.columns if column not in self._keys)
        )
        latest_df = rows.groupBy(*self._keys).agg(
            max_by(value_struct, "batch_id").alias("newest")
        )
        return latest_df.select(*self._keys, "newest.*")
