"""A key-to-file index over an externally written table, so that a lookup skips files that cannot match.

The table is neither copied nor modified. A file is identified by its path, size and modification time, so new or
rewritten files are indexed at the next lookup, and stale entries for deleted files match nothing. Spark uses filters
on these three metadata fields to prune files before opening any.
"""

import uuid
from collections.abc import Collection
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64

from tillwise.operators import skew
from tillwise.session import stage
from tillwise.sources.indexed_log import search_indexes, write_index
from tillwise.sources.storage import PartLog

_FILE = "_file_version"
_FINGERPRINT = "_fingerprint"


class IndexedTable:
    """Look up rows of `df` by `key`. The index is stored in `folder`, which must be dedicated to this table and key.

    A DataFrame that is not read directly from files is staged first, so every instance re-indexes it.
    """

    def __init__(self, df: DataFrame, key: Column, folder: str):
        self._spark = df.sparkSession
        self._indexes_folder = f"{folder}/indexes"
        self._rows = _with_file_version(df).withColumn(_FINGERPRINT, xxhash64(key))
        self._catalogue = PartLog(
            self._spark, f"{folder}/files", "file string, index string"
        )

    def matching(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the rows whose key is in `lookup_keys`, possibly with other rows from the same files.

        `lookup_keys` must have a single column of the key's type. It is read more than once, so materialise it first.
        """
        hits = search_indexes(
            self._spark,
            self._indexes,
            lookup_keys.select(xxhash64(lookup_keys[0]).alias("fingerprint")),
        )
        hits_per_file = dict(hits.groupBy("file").count().collect())
        fingerprints = hits.select(col("fingerprint").alias(_FINGERPRINT))
        rows = skew.prefilter_by_join_keys(
            self._rows.filter(_is_in_files(hits_per_file)),
            fingerprints,
            _FINGERPRINT,
            sum(hits_per_file.values()),
        )
        return rows.drop(_FILE, _FINGERPRINT)

    @cached_property
    def _indexes(self) -> list[str]:
        """Return all index paths, first building a new index for any unindexed files.

        Files are added to the catalogue only after their index is complete, so none are missed after a crash.
        """
        index_by_file = dict(self._catalogue.read().collect())
        index_names = set(index_by_file.values())
        unindexed_rows = self._rows.filter(~_is_in_files(index_by_file))
        new_files = stage(unindexed_rows.groupBy(col(_FILE).alias("file")).count())
        if n_rows := new_files.agg(F.sum("count")).first()[0]:
            entries = unindexed_rows.select(
                col(_FINGERPRINT).alias("fingerprint"), col(_FILE).alias("file")
            )
            name = write_index(entries, self._indexes_folder, n_rows).rpartition("/")[2]
            self._catalogue.append(
                uuid.uuid4().hex, new_files.select("file", lit(name).alias("index"))
            )
            index_names.add(name)
        return [f"{self._indexes_folder}/{name}" for name in sorted(index_names)]


def _with_file_version(df: DataFrame) -> DataFrame:
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return _with_file_version(stage(df))
    version = xxhash64(
        metadata["file_path"], metadata["file_size"], metadata["file_modification_time"]
    )
    return df.withColumn(_FILE, F.hex(version))


def _is_in_files(file_versions: Collection[str]) -> Column:
    """Build the filter as one SQL `IN` expression, which is far faster than sending Spark a literal per file."""
    return (
        expr(f"{_FILE} IN ({', '.join(map(repr, file_versions))})")
        if file_versions
        else lit(False)
    )
