"""An append-only table with a persisted key-to-file index, so that a batch lookup skips files that cannot match.

Each partition has its own index: the distinct 64-bit fingerprints of its keys and the files that contain them,
bucketed by fingerprint. A Bloom filter would be smaller, but a batch of a million keys would hit a false positive in
every file. A small batch is broadcast-joined to the index. A large one is repartitioned to match the index's buckets,
so an index that is larger than the batch is never shuffled.
"""

import math
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit, xxhash64

from tillwise.operators import skew
from tillwise.session import run_concurrently, resolve_hadoop_path, stage
from tillwise.sources.storage import PartLog

KEYS_PER_BUCKET = 4_000_000
MAX_BUCKETS = 100_000

_INDEX_ENTRY_SCHEMA = "fingerprint bigint, file string"


@dataclass(frozen=True)
class IndexedLog(PartLog):
    """An append-only table indexed on `keys` (key name to SQL expression). Partitions are indexed on first lookup."""

    keys: Mapping[str, str]

    def matching(
        self, key: str, wanted: DataFrame, without_part: str | int | None = None
    ) -> DataFrame:
        """Return the rows whose key is in the single-column DataFrame `wanted`, with row IDs added.

        The result may include other rows from the same files. `wanted` is read more than once, so materialise it first.
        """
        parts = [
            part
            for part in self.parts()
            if without_part is None or part != str(without_part)
        ]
        if not parts:
            return skew.with_row_id(self.read([]))
        indexes = run_concurrently(
            self.spark, *(partial(self._index, part) for part in parts)
        )
        fingerprints = wanted.select(xxhash64(lit(key), wanted[0]).alias("fingerprint"))
        hits = search_indexes(self.spark, indexes, fingerprints)
        hits_per_file = dict(hits.groupBy("file").count().collect())
        rows = skew.with_row_id(
            self.spark.read.schema(self.schema).parquet(
                *(f"{self.path}/{file}" for file in hits_per_file)
            )
        )
        fingerprinted_df = rows.withColumn("fingerprint", expr(self._fingerprint(key)))
        return skew.prefilter_by_join_keys(
            fingerprinted_df, hits, "fingerprint", sum(hits_per_file.values())
        ).drop("fingerprint")

    def _fingerprint(self, key: str) -> str:
        return f"xxhash64('{key}', {self.keys[key]})"

    def _index(self, part: str) -> str:
        """Return the path of a partition's index, building it if needed.

        The index is stored inside the partition, so the two are removed together.
        """
        file_system, marker_glob = resolve_hadoop_path(
            self.spark, f"{self._folder(part)}/_index/*/_SUCCESS"
        )
        if success_markers := file_system.globStatus(marker_glob):
            return success_markers[0].getPath().getParent().toString()
        rows = self.read([part])
        fingerprints_sql = f"explode(array({', '.join(map(self._fingerprint, self.keys))})) AS fingerprint"
        entries = rows.selectExpr(
            fingerprints_sql, f"'part={part}/' || _metadata.file_name AS file"
        )
        return write_index(entries, f"{self._folder(part)}/_index", rows.count())


def write_index(entries: DataFrame, folder: str, n_keys: int) -> str:
    """Write distinct (`fingerprint`, `file`) pairs to a new subfolder prefixed with the bucket count; return its path."""
    n_buckets = _compute_bucket_count(n_keys)
    path = f"{folder}/{n_buckets}-{uuid.uuid4().hex}"
    with _temporary_table_name(entries.sparkSession) as table:
        writer = (
            entries.distinct()
            .repartition(n_buckets, "fingerprint")
            .write.bucketBy(n_buckets, "fingerprint")
        )
        writer.saveAsTable(table, format="parquet", path=path)
    return path


def search_indexes(
    spark: SparkSession, indexes: list[str], wanted: DataFrame
) -> DataFrame:
    """Return the index entries whose `fingerprint` is in `wanted`.

    A batch too large to broadcast uses a bucketed join, except against smaller indexes, which use a regular join.
    """
    n_lookup_keys = wanted.count()
    can_broadcast = n_lookup_keys <= skew.MAX_BROADCAST_KEYS
    wanted = broadcast(wanted) if can_broadcast else stage(wanted.distinct())
    bucket_join_paths = [
        path
        for path in indexes
        if not can_broadcast
        and _parse_bucket_count(path) >= _compute_bucket_count(n_lookup_keys)
    ]
    other_entries = spark.read.schema(_INDEX_ENTRY_SCHEMA).parquet(
        *(path for path in indexes if path not in bucket_join_paths)
    )
    matched_dfs = [other_entries.join(wanted, "fingerprint", "left_semi")]
    with ExitStack() as stack:
        for path in bucket_join_paths:
            entries = _register_bucketed_table(
                spark, stack.enter_context(_temporary_table_name(spark)), path
            )
            repartitioned_keys = wanted.repartition(
                _parse_bucket_count(path), "fingerprint"
            ).hint("shuffle_hash")
            matched_dfs.append(
                entries.join(repartitioned_keys, "fingerprint", "left_semi")
            )
        return stage(reduce(DataFrame.union, matched_dfs))


def _register_bucketed_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    storage_clause = f"USING parquet CLUSTERED BY (fingerprint) INTO {_parse_bucket_count(path)} BUCKETS"
    spark.sql(
        f"CREATE TABLE {table} ({_INDEX_ENTRY_SCHEMA}) {storage_clause} LOCATION '{escaped_path}'"
    )
    return spark.table(table)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only for catalog tables. The tables are external, so dropping one keeps its files.
    """
    table = f"key_index_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def _parse_bucket_count(index_path: str) -> int:
    return int(index_path.rpartition("/")[2].partition("-")[0])


def _compute_bucket_count(n_keys: int) -> int:
    return min(max(math.ceil(n_keys / KEYS_PER_BUCKET), 1), MAX_BUCKETS)
