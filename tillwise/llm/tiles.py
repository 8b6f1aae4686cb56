"""Pairwise row comparison within tiles of bounded size, so that pairs are never materialised as Spark rows.

A group too large for one task is split into blocks. A *tile* holds either one block, whose rows are compared with
each other, or two blocks, where each row is compared with the rows of the other block.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, least, xxhash64

from tillwise.session import repartition_for_compute

PAIRS_PER_BATCH = 200_000


def tile_columns(group: Column, own_block: Column, other_block: Column) -> list[Column]:
    """Return the `tile` key for two blocks of a group and the row's `side`: -1 or 1, or 0 for a single-block tile."""
    tile = xxhash64(
        group, least(own_block, other_block), greatest(own_block, other_block)
    )
    side = (own_block > other_block).cast("int") - (own_block < other_block).cast("int")
    return [tile.alias("tile"), side.alias("side")]


def map_tiles(
    rows: DataFrame, work: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `work` to batches of complete tiles, each sorted by side and digest. Most tiles have two or three rows."""

    def process_complete_tiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_batches = []
        for batch in batches:
            table = pa.Table.from_batches([*pending_batches, batch])
            tile_ids = table["tile"].to_numpy()
            last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
            if last_tile_start:
                yield from work(table.slice(0, last_tile_start)).to_batches()
            pending_batches = table.slice(last_tile_start).to_batches()
        if pending_batches:
            yield from work(pa.Table.from_batches(pending_batches)).to_batches()

    return (
        repartition_for_compute(rows, "tile")
        .sortWithinPartitions("tile", "side", "digest")
        .mapInArrow(process_complete_tiles, schema)
    )


def get_tile_offsets(table: pa.Table) -> np.ndarray:
    """Return the start offset of each tile, followed by the total row count."""
    tile_ids = table["tile"].to_numpy()
    return np.concatenate(
        [[0], np.flatnonzero(tile_ids[1:] != tile_ids[:-1]) + 1, [len(tile_ids)]]
    )


def iter_pair_batches(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the pairs to compare, in order, in batches of about `PAIRS_PER_BATCH`."""
    sides = table["side"].to_numpy()
    tile_offsets = get_tile_offsets(table)
    rows = np.arange(len(table))
    tile_sizes = np.diff(tile_offsets)
    right_side_starts = np.repeat(
        tile_offsets[:-1] + np.add.reduceat(sides < 0, tile_offsets[:-1]), tile_sizes
    )
    candidate_starts = np.where(sides < 0, right_side_starts, rows + 1)
    candidate_counts = np.where(
        sides > 0, 0, np.repeat(tile_offsets[1:], tile_sizes) - candidate_starts
    )
    for chunk in np.split(
        rows,
        np.flatnonzero(np.diff(np.cumsum(candidate_counts) // PAIRS_PER_BATCH)) + 1,
    ):
        counts = candidate_counts[chunk]
        shifts = candidate_starts[chunk] - (np.cumsum(counts) - counts)
        yield np.repeat(chunk, counts), np.repeat(shifts, counts) + np.arange(
            counts.sum()
        )
