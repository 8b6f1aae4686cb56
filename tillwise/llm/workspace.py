"""Intermediate tables that survive executor loss and use disk space only while an operator runs."""

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tillwise.session import apply_defaults, new_scratch_path, resolve_hadoop_path

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_MAX_BUCKETS_KEY = "spark.sql.sources.bucketing.maxBuckets"
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
}


class Workspace:
    """A new folder under `spark.checkpoint.dir`, which is removed on leaving the `with` block.

    Inside the block, Spark also releases a write's shuffle files as soon as the write ends, so the disk that an
    operator needs is that of its largest step. A result that outlives the block is written with `session.stage`.
    """

    def __init__(self, spark: SparkSession):
        self._spark = apply_defaults(spark)
        self._folder = new_scratch_path(spark, "workspace")
        self._tables: list[str] = []
        self._cached: list[DataFrame] = []

    def __enter__(self) -> "Workspace":
        self._setting = self._spark.conf.get(_SHUFFLE_CLEANUP_KEY)
        self._spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
        return self

    def __exit__(self, *error) -> None:
        self._spark.conf.set(_SHUFFLE_CLEANUP_KEY, self._setting)
        for df in self._cached:
            df.unpersist(blocking=True)
        for table in self._tables:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")
        file_system, path = resolve_hadoop_path(self._spark, self._folder)
        file_system.delete(path, True)

    def cache(self, df: DataFrame) -> DataFrame:
        """Persist `df` on executor disks, where long arrays are much cheaper to write and read than in Parquet.

        Spark recomputes a lost executor's partitions, so use this for DataFrames derived directly from stored ones.
        """
        self._cached.append(df)
        return df.persist(StorageLevel.DISK_ONLY)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialise `df` as Parquet and read it back.

        Use this on an aggregate before joining it back to rows with a skewed key. Spark applies its skew join
        optimisation only when both sides of the join come directly from a shuffle.
        """
        path = f"{self._folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def store_bucketed(self, df: DataFrame, *keys: str) -> DataFrame:
        """Write an aggregate bucketed by `keys`, so that later joins on those keys do not shuffle it again."""
        table = f"workspace_{uuid.uuid4().hex}"
        self._tables.append(table)
        partitions, max_buckets = (
            int(self._spark.conf.get(key))
            for key in (_SHUFFLE_PARTITIONS_KEY, _MAX_BUCKETS_KEY)
        )
        output_df = (
            df if partitions <= max_buckets else df.repartition(max_buckets, *keys)
        )
        writer = output_df.write.format("parquet").options(
            path=f"{self._folder}/{table}", **_PARQUET_WRITE_OPTIONS
        )
        writer.bucketBy(min(partitions, max_buckets), *keys).saveAsTable(table)
        return self._spark.table(table)
