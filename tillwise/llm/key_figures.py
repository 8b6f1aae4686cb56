"""Summing corpus-wide figures over the keys that each document holds, such as its words.

The table of figures grows with the corpus. Its commonest keys, up to a fixed number, are broadcast and summed inside
the tasks. Only the rare ones become rows, and those meet the table in a join. The sums are exact either way.
"""

from collections.abc import Callable
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, floor, inline, log2, monotonically_increasing_id

from tillwise.llm.ragged import (
    build_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from tillwise.session import stage

MAX_BROADCAST_KEYS = 2**20

# From the keys of some documents in a row, how often each is held, and how many keys each document has.
SumFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], pa.StructArray]


class KeyMetricsLookup:
    """`table` is stored, and has one row per 64-bit `key` with its `frequency` and the `figures` to sum.

    A key that the table lacks adds nothing.
    """

    def __init__(
        self,
        table: DataFrame,
        figures: list[str],
        most_broadcast: int = MAX_BROADCAST_KEYS,
    ):
        octave = floor(log2("frequency"))
        octaves = sorted(table.groupBy(octave).count().collect(), reverse=True)
        sizes = accumulate(count for _, count in octaves)
        too_many = next(
            (
                number
                for (number, _), size in zip(octaves, sizes)
                if size > most_broadcast
            ),
            -1,
        )
        common = table.where(octave > too_many).select("key", *figures).toArrow()
        columns = pd.Index(common["key"].to_numpy()), [
            common[name].to_numpy() for name in figures
        ]
        self._common = table.sparkSession.sparkContext.broadcast(columns)
        self._rare = table.where(octave <= too_many).select("key", *figures)
        self._figures = figures

    @property
    def partial_type(self) -> str:
        """The type of what `summing` returns."""
        sums = ", ".join(f"{name}: {kind}" for name, kind in self._rare.dtypes[1:])
        return f"struct<{sums}, rare: array<struct<key: bigint, repeats: bigint>>>"

    def summing(self) -> SumFunction:
        """A function for tasks that gives each document's sums over the common keys, and lists its other keys."""
        common, names = self._common, self._figures

        def partial_sums(
            keys: np.ndarray, repeats: np.ndarray, lengths: np.ndarray
        ) -> pa.StructArray:
            index, figures = common.value
            places = index.get_indexer(keys)
            found = np.flatnonzero(places >= 0)
            rare = np.flatnonzero(places < 0)
            owners = lengths_to_parent_indices(lengths)[found]
            sums = [np.zeros(len(lengths), figure.dtype) for figure in figures]
            for total, figure in zip(sums, figures):
                np.add.at(total, owners, figure[places[found]] * repeats[found])
            others = pa.StructArray.from_arrays(
                [keys[rare], repeats[rare]], ["key", "repeats"]
            )
            listed = build_list_array(
                np.searchsorted(rare, lengths_to_offsets(lengths)), others
            )
            return pa.StructArray.from_arrays([*sums, listed], [*names, "rare"])

        return partial_sums

    def complete(self, rows: DataFrame) -> DataFrame:
        """Replace the column `partial`, which `summing` filled, by each figure's sum over all of a row's keys."""
        stored = stage(rows.withColumn("row", monotonically_increasing_id()))
        met = stored.select("row", inline("partial.rare")).join(self._rare, "key")
        further = met.groupBy("row").agg(
            *(expr(f"sum(repeats * {name}) AS {name}") for name in self._figures)
        )
        totals = {
            name: expr(f"partial.{name} + coalesce({name}, 0)")
            for name in self._figures
        }
        return (
            stored.join(further, "row", "left")
            .withColumns(totals)
            .drop("row", "partial")
        )
