"""Distributed file listing and reading, so that no single process holds the full file list.

The tree is traversed breadth-first. Tasks list each level's folders in parallel and the results are staged as a
table, whose subfolders form the next level.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import partial, reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, concat, lit

from tillwise.session import (
    resolve_hadoop_path,
    repartition_for_compute,
    stage,
    get_shuffle_partition_count,
)

# Spark treats files and folders with these prefixes as metadata rather than data.
HIDDEN_PREFIXES = ("_", ".")

_LISTING_ENTRY_TYPE = pa.struct(
    [("path", pa.string()), ("is_folder", pa.bool_()), ("size_bytes", pa.int64())]
)


@dataclass(frozen=True)
class FileTree:
    """A directory tree. `name` is its qualified path in Spark, and `root` is its path on PyArrow's `file_system`."""

    spark: SparkSession
    name: str
    file_system: FileSystem
    root: str

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "FileTree | None":
        """Open a folder, or return None if PyArrow cannot access it as a directory."""
        hadoop_fs, hadoop_path = resolve_hadoop_path(spark, folder)
        hadoop_path = hadoop_fs.makeQualified(hadoop_path)
        try:
            file_system, root = FileSystem.from_uri(
                hadoop_path.toUri().toASCIIString().replace("s3a://", "s3://", 1)
            )
            is_folder = file_system.get_file_info(root).type == FileType.Directory
        except (pa.ArrowException, OSError):
            return None
        return (
            cls(
                spark, hadoop_path.toString().rstrip("/"), file_system, root.rstrip("/")
            )
            if is_folder
            else None
        )

    def files(self, pattern: str = "*") -> DataFrame:
        """Return `file_path`, `size_bytes` and `content` for each file whose name matches `pattern`, even if empty.

        A file is read only if it passes the caller's filters and `content` is used.
        """
        listing_df = self._walk(pattern)
        file_system = self.file_system
        root = self.root

        def read_file(path: str) -> bytes:
            with file_system.open_input_file(root + path) as file:
                return file.read()

        @arrow_udf("binary")
        def read_contents(paths: pa.Array) -> pa.Array:
            return pa.array(
                [read_file(path) for path in paths.to_pylist()], pa.binary()
            )

        repartitioned_df = repartition_for_compute(
            listing_df,
            "path",
            size_bytes=listing_df.agg(F.sum("size_bytes")).first()[0] or 0,
        )
        file_path = concat(lit(self.name), "path").alias("file_path")
        return repartitioned_df.select(
            file_path, "size_bytes", read_contents("path").alias("content")
        )

    def _walk(self, pattern: str) -> DataFrame:
        list_folders = partial(_list_folders, self.file_system, self.root, pattern)
        levels = []
        folders = self.spark.sql("SELECT '' AS path")
        n_folders = 1
        while n_folders:
            repartitioned_df = folders.repartition(
                min(n_folders, get_shuffle_partition_count(self.spark)), "path"
            )
            levels.append(
                stage(
                    repartitioned_df.mapInArrow(
                        list_folders,
                        "path string, is_folder boolean, size_bytes bigint",
                    )
                )
            )
            folders = levels[-1].filter("is_folder").select("path")
            n_folders = folders.count()
        return reduce(DataFrame.union, levels).filter("NOT is_folder")


def _list_folders(
    file_system: FileSystem, root: str, pattern: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for folder in (path for batch in batches for path in batch["path"].to_pylist()):
        entries = [
            (f"{folder}/{entry.base_name}", not entry.is_file, entry.size)
            for entry in file_system.get_file_info(FileSelector(root + folder))
            if not entry.base_name.startswith(HIDDEN_PREFIXES)
            and (
                entry.type == FileType.Directory
                or (entry.is_file and fnmatchcase(entry.base_name, pattern))
            )
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(entries, _LISTING_ENTRY_TYPE))
