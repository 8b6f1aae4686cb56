"""Log-frequency Bloom filter (Talbot and Osborne, 2007): approximate counts of 64-bit keys in a few bits per key.

Each count is quantised to a *level* on a logarithmic scale. A key at level l is inserted l times, as (key, 1) through
(key, l). A lookup probes successive levels until a probe fails. It never underestimates the level, and overestimates
it about 1% of the time.

The filter stores every key, so it grows with the corpus. It is partitioned by key into *slices* of bounded size, each
built by one task. The slices are broadcast if their total size is within a limit. Otherwise, lookups are shuffled to
the slices, with identical results.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property, partial, reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from tillwise.llm.hashing import random_odd_integers, mix_bits
from tillwise.llm.ragged import (
    build_list_array,
    lengths_to_offsets,
    run_offsets,
    sort_with_indices,
    sum_by_key,
)
from tillwise.llm.workspace import Workspace
from tillwise.session import repartition_for_compute, stage

BITS_PER_ENTRY = 12
KEYS_PER_SLICE = 2**21
MIN_SLICES = 64
MAX_BROADCAST_BYTES = 256 * 2**20
# When lookups are shuffled, keys are deduplicated within blocks of texts of about this size.
BLOCK_BYTES = 4 * 2**20

# Level l covers counts from LEVEL_LOWER_BOUNDS[l] up to the next bound: 0, 1, 2, 3-4, 5-7, 8-11, and so on.
LEVEL_LOWER_BOUNDS = np.array(
    [0, *accumulate(range(100), lambda bound, _: (3 * bound + 1) // 2, initial=1)]
)
# Estimated count for each level: the geometric mean of its lowest and highest counts.
REPRESENTATIVE_COUNTS = np.sqrt(
    LEVEL_LOWER_BOUNDS[:-1] * (LEVEL_LOWER_BOUNDS[1:] - 1.0)
)

_LEVEL_SALTS = random_odd_integers(len(REPRESENTATIVE_COUNTS), seed=12).view(np.uint64)
_TWO_BIT_MASKS = np.array(
    [1 << i | 1 << j for i in range(64) for j in range(64)], np.uint64
)

# A KeyExtractor maps texts to unsigned keys. A LevelLookup maps keys to an array of levels with the same shape.
KeyExtractor = Callable[[pa.Array], np.ndarray]
LevelLookup = Callable[[np.ndarray], np.ndarray]


def quantise_counts(counts: np.ndarray) -> np.ndarray:
    return (np.searchsorted(LEVEL_LOWER_BOUNDS, counts, "right") - 1).astype(np.uint8)


def build_slice_bits(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Build a filter's bit array, as 64-bit words, from distinct keys and their levels."""
    words = np.zeros(math.ceil(int(levels.sum()) * BITS_PER_ENTRY / 64), np.uint64)
    for level in range(1, int(levels.max()) + 1):
        np.bitwise_or.at(words, *_cells(keys, level, len(words)))
        keys = keys[levels > level]
        levels = levels[levels > level]
    return words


def probe_slice(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Count each key's consecutive successful probes. Few keys reach high levels, so those are probed in batches."""
    levels = np.zeros(len(keys), np.uint8)
    active = np.arange(len(keys))
    for start, end in pairwise((1, 2, 3, 5, 9, 17, 33, len(REPRESENTATIVE_COUNTS))):
        word_indices, masks = _cells(
            keys[active], np.arange(start, end)[:, None], len(words)
        )
        hits = words[word_indices] & masks == masks
        for lower, higher in pairwise(hits):
            higher &= lower
        levels[active] = start - 1 + hits.sum(axis=0, dtype=np.uint8)
        if not len(active := active[hits[-1]]):
            break
    return levels


class CountFilter:
    """Approximate counts of the keys that `keys_of` extracts from the non-null `text` column of `texts`.

    `max_keys` is an upper bound on the number of distinct keys and determines the number of slices. The slices are
    counted in `passes` sequential shards; inside a `Workspace`, more passes use less disk space.
    """

    def __init__(
        self,
        texts: DataFrame,
        keys_of: KeyExtractor,
        max_keys: int,
        passes: int = 2,
        most_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        self._keys_of = keys_of
        self._n_slices = max(MIN_SLICES, math.ceil(max_keys / KEYS_PER_SLICE))

        def build_shard(share: int) -> DataFrame:
            count_keys = partial(
                _count_key_shard, keys_of, self._n_slices, share, passes
            )
            partial_counts = texts.select("text").mapInArrow(
                count_keys, "slice long, keys array<long>, counts array<int>"
            )
            by_slice = repartition_for_compute(
                partial_counts, "slice", size_bytes=8 * max_keys // passes
            ).groupBy("slice")
            return stage(
                by_slice.applyInArrow(
                    _build_slice, "slice long, size_bytes long, words binary"
                )
            )

        self._slices = reduce(DataFrame.union, map(build_shard, range(passes)))
        self.size_bytes = self._slices.agg(F.sum("size_bytes")).first()[0] or 0
        self.is_broadcast = self.size_bytes <= most_broadcast_bytes

    def map_batches(
        self,
        rows: DataFrame,
        func: Callable[[pa.RecordBatch, LevelLookup], pa.RecordBatch],
        schema: str,
        workspace: Workspace,
    ) -> DataFrame:
        """Apply `func` to each batch, passing a level lookup for the full set of keys extracted from its `text`."""
        if not self.is_broadcast:
            return self._map_blocks(rows, func, schema, workspace)
        broadcasts = self._broadcasts
        n_slices = self._n_slices

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            slices = {
                slice_id: words
                for broadcast in broadcasts
                for slice_id, words in broadcast.value.items()
            }
            lookup_levels = partial(
                _lookup_deduplicated, partial(_probe_slices, slices, n_slices)
            )
            return (func(batch, lookup_levels) for batch in batches)

        return rows.mapInArrow(map_partition, schema)

    @cached_property
    def _broadcasts(self) -> list[Broadcast]:
        """Broadcast the slices in chunks so that the driver's Python process never holds them all in memory."""
        sc, broadcasts, chunk = self._slices.sparkSession.sparkContext, [], {}
        for row in self._slices.toLocalIterator():
            chunk[row.slice] = np.frombuffer(row.words, np.uint64)
            if (
                sum(words.nbytes for words in chunk.values())
                > MAX_BROADCAST_BYTES // 16
            ):
                broadcasts.append(sc.broadcast(chunk))
                chunk = {}
        return [*broadcasts, sc.broadcast(chunk)]

    def _map_blocks(
        self, rows: DataFrame, func: Callable, schema: str, workspace: Workspace
    ) -> DataFrame:
        """Shuffle each block's distinct keys to their slices, then apply `func` with the levels returned in key order."""
        keys_of, n_slices = self._keys_of, self._n_slices
        input_bytes = rows.agg(F.sum(octet_length("text") + 16)).first()[0] or 1
        block_id = pmod(
            xxhash64(monotonically_increasing_id()),
            math.ceil(input_bytes / BLOCK_BYTES),
        )
        blocks = repartition_for_compute(
            workspace.store(rows.withColumn("block", block_id)),
            "block",
            size_bytes=input_bytes,
        ).groupBy("block")

        def build_requests(block: pa.Table) -> pa.Table:
            keys = _count_distinct_keys(keys_of(block["text"].combine_chunks()))[0]
            slice_ids, offsets = _group_by_slice(keys, n_slices)
            block_ids = np.full(len(slice_ids), block["block"][0].as_py())
            return pa.table(
                {
                    "slice": slice_ids,
                    "block": block_ids,
                    "keys": build_list_array(offsets, keys.view(np.int64)),
                }
            )

        def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            levels = (
                pc.list_flatten(responses.sort_by("slice")["levels"])
                .to_numpy()
                .view(np.uint8)
            )
            (batch,) = block.drop_columns("block").combine_chunks().to_batches()
            return pa.table(
                func(batch, partial(_lookup_deduplicated, lambda _: levels))
            )

        requests = blocks.applyInArrow(
            build_requests, "slice long, block long, keys array<long>"
        )
        combined = requests.unionByName(
            self._slices.drop("size_bytes"), allowMissingColumns=True
        )
        sorted_rows = repartition_for_compute(
            combined, "slice", size_bytes=input_bytes + self.size_bytes
        ).sortWithinPartitions("slice", "block")
        responses = workspace.store(
            sorted_rows.mapInArrow(
                _serve_lookups, "block long, slice long, levels array<tinyint>"
            )
        )
        return blocks.cogroup(responses.groupBy("block")).applyInArrow(
            process_block, schema
        )


def _cells(
    keys: np.ndarray, level: int | np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's word index and six-bit mask. Using a single word limits a probe to one cache miss."""
    hashes = mix_bits(keys + _LEVEL_SALTS[level])
    fields = hashes.view(np.int64)
    masks = (
        _TWO_BIT_MASKS[fields & 4095]
        | _TWO_BIT_MASKS[fields >> 12 & 4095]
        | _TWO_BIT_MASKS[fields >> 24 & 4095]
    )
    return ((hashes >> 36) * n_words >> 28).view(np.int64), masks


def _slice_index(keys: np.ndarray, n_slices: int) -> np.ndarray:
    return ((keys >> 32) * n_slices >> 32).view(np.int64)


def _group_by_slice(
    sorted_keys: np.ndarray, n_slices: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct slice ids of the keys and the offsets of each slice's keys."""
    slice_ids = _slice_index(sorted_keys, n_slices)
    offsets = run_offsets(slice_ids)
    return slice_ids[offsets[:-1]], offsets


def _count_distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their counts."""
    return np.unique(keys, return_counts=True)


def _lookup_deduplicated(levels_of_sorted: LevelLookup, keys: np.ndarray) -> np.ndarray:
    sorted_keys, sort_indices = sort_with_indices(keys.ravel())
    offsets = run_offsets(sorted_keys)
    levels = np.empty(keys.size, np.uint8)
    levels[sort_indices] = np.repeat(
        levels_of_sorted(sorted_keys[offsets[:-1]]), np.diff(offsets)
    )
    return levels.reshape(keys.shape)


def _probe_slices(
    slices: Mapping[int, np.ndarray], n_slices: int, sorted_keys: np.ndarray
) -> np.ndarray:
    levels, (slice_ids, offsets) = np.zeros(
        len(sorted_keys), np.uint8
    ), _group_by_slice(sorted_keys, n_slices)
    for slice_id, (start, end) in zip(slice_ids.tolist(), pairwise(offsets)):
        if slice_id in slices:
            levels[start:end] = probe_slice(slices[slice_id], sorted_keys[start:end])
    return levels


def _count_key_shard(
    keys_of: KeyExtractor,
    n_slices: int,
    share: int,
    shares: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = keys_of(batch["text"])
        keys, counts = _count_distinct_keys(
            keys[_slice_index(keys, n_slices) % shares == share]
        )
        slice_ids, offsets = _group_by_slice(keys, n_slices)
        columns = (
            slice_ids,
            build_list_array(offsets, keys.view(np.int64)),
            build_list_array(offsets, counts.astype(np.int32)),
        )
        yield pa.record_batch(list(columns), ["slice", "keys", "counts"])


def _build_slice(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build one slice. Frequent keys appear in every text batch, so counts are merged whenever the buffer fills."""
    buffer = []
    for batch in batches:
        buffer.append(
            (batch["keys"].flatten().to_numpy(), batch["counts"].flatten().to_numpy())
        )
        if sum(len(keys) for keys, _ in buffer) > 2 * KEYS_PER_SLICE:
            buffer = [sum_by_key(*map(np.concatenate, zip(*buffer)))]
    keys, counts = sum_by_key(*map(np.concatenate, zip(*buffer)))
    words = build_slice_bits(keys.view(np.uint64), quantise_counts(counts))
    yield pa.record_batch(
        {
            "slice": [key[0].as_py()],
            "size_bytes": [words.nbytes],
            "words": [words.tobytes()],
        }
    )


def _serve_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream lookup requests against their slices. Input must be sorted by slice, with each slice's filter row first."""
    loaded_slice_id, words = None, None
    for batch in batches:
        for start, end in pairwise(run_offsets(batch["slice"].to_numpy())):
            rows = batch[start:end]
            slice_id = batch["slice"][start].as_py()
            if rows["words"][0].is_valid:
                loaded_slice_id = slice_id
                words = np.frombuffer(rows["words"][0].as_py(), np.uint64)
                rows = rows[1:]
            keys = rows["keys"].flatten().to_numpy().view(np.uint64)
            levels = (
                probe_slice(words, keys)
                if loaded_slice_id == slice_id
                else np.zeros(len(keys), np.uint8)
            )
            responses = build_list_array(
                lengths_to_offsets(rows["keys"].value_lengths().to_numpy()),
                levels.view(np.int8),
            )
            yield pa.record_batch(
                {"block": rows["block"], "slice": rows["slice"], "levels": responses}
            )
