import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import xxhash

from tests.llm.corpora import assert_same_rows, create_corpus_df, write_corpus
from tillwise.llm import queries
from tillwise.llm.sharding import (
    jump_hash,
    find_moved_documents,
    build_shard_manifest,
    write_shards,
)


def reference_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def spark_hash_key(doc_id):
    """Reproduce Spark's xxhash64, which uses seed 42 and returns the seed for null input."""
    return (
        42
        if doc_id is None
        else xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), 42)
    )


def test_jump_hash_matches_reference_and_is_uniform():
    keys = np.random.default_rng(1).integers(0, 2**64, 20_000, np.uint64)
    for n_shards in (1, 2, 41, 100_000):
        assert jump_hash(keys, n_shards).tolist() == [
            reference_jump_hash(key, n_shards) for key in keys.tolist()
        ]
    assert np.allclose(np.bincount(jump_hash(keys, 40)), 500, atol=90)


def test_shard_manifest_matches_reference(spark, odd_docs, sample_docs, tmp_path):
    docs = odd_docs + sample_docs
    rows = queries.jump_sharding(spark, write_corpus(tmp_path, docs)).collect()
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    assert_same_rows(
        (row[:4] for row in rows),
        [(i, len(data) + 16, zlib.crc32(data), "key") for i, data in encoded_docs],
    )
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) == set(range(40)) and all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )
    for row in rows:
        assert [row.shard, row.grown_shard] == [
            reference_jump_hash(spark_hash_key(row.doc_id), n_shards)
            for n_shards in (40, 41)
        ]
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {40}


def test_adding_shards_moves_minimal_fraction_of_documents(spark):
    moved_rows = find_moved_documents(
        spark.range(10_000).toDF("doc_id"), 8, 10
    ).collect()
    assert {row.new_shard for row in moved_rows} == {8, 9} and 1850 < len(
        moved_rows
    ) < 2150


def test_written_shards_are_in_slot_order(spark, odd_docs, tmp_path):
    docs_df = create_corpus_df(spark, odd_docs)
    write_shards(docs_df, 3, f"{tmp_path}/shards")
    written_rows = []
    for shard in range(3):
        files = sorted((tmp_path / f"shards/shard={shard}").glob("*.parquet"))
        doc_ids = [
            doc_id
            for file in files
            for doc_id in pq.ParquetFile(file).read()["doc_id"].to_pylist()
        ]
        written_rows += [(doc_id, shard, slot) for slot, doc_id in enumerate(doc_ids)]
    assert_same_rows(
        written_rows,
        build_shard_manifest(docs_df, 3).select("doc_id", "shard", "slot").collect(),
    )
