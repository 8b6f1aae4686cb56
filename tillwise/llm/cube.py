"""Balanced sampling with the cube method (Deville and Tillé, 2004; fast flight phase from Chauvet and Tillé, 2006).

The *flight phase* moves fractional inclusion probabilities towards 0 or 1 in a random walk that preserves each
stratum's expected size and count. Each unit's probability is preserved in expectation. The chunks of a stratum are
processed independently and their undecided units are merged for the next round, so no task needs a whole stratum.
The *landing phase* then decides the last few units by exhaustive search.
"""

import random
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, pmod

from tillwise.llm.workspace import Workspace

UNITS_PER_CHUNK = 8192
LANDING_UNITS = 12
# Landing-phase penalty for missing the expected count by one unit, as a fraction of the mean unit size.
COUNT_ERROR_COST = 0.02

_DECISION_TOLERANCE = 1e-9


def balanced_sample(
    units: DataFrame, workspace: Workspace, units_per_chunk: int = UNITS_PER_CHUNK
) -> DataFrame:
    """Resolve each unit's `probability` to 0 or 1, balancing on `size` and count within each `stratum`.

    `draw` is a hash that identifies a unit and is the only source of randomness, so the sample is independent of
    partitioning. `stratum_units` is the number of units in the stratum.
    """
    if units_per_chunk < 2 * LANDING_UNITS:
        raise ValueError(
            f"a chunk holds at least {2 * LANDING_UNITS} units: {units_per_chunk}"
        )
    pending = units.withColumn("chunks", ceil(col("stratum_units") / units_per_chunk))
    decided = []
    while True:
        chunked = pending.withColumn("chunk", pmod("draw", "chunks"))
        sampled = workspace.store(
            chunked.groupBy("stratum", "chunk").applyInArrow(
                _sample_chunk, chunked.schema.toNullable()
            )
        )
        decided.append(sampled.filter("probability IN (0, 1)").select(*units.columns))
        pending = sampled.filter("probability > 0 AND probability < 1")
        if pending.isEmpty():
            return reduce(DataFrame.union, decided)
        pending = pending.withColumn(
            "chunks", ceil(col("chunks") * LANDING_UNITS / units_per_chunk)
        )


def _sample_chunk(chunk: pa.Table) -> pa.Table:
    """Run the flight phase on a chunk, then the landing phase if it is the stratum's only remaining chunk.

    Units are processed largest first, so large units are mostly balanced against each other. A few random units are
    reserved to give the landing phase a range of sizes to choose from.
    """
    chunk = chunk.sort_by("draw")
    sizes = chunk["size"].to_pylist()
    probabilities = chunk["probability"].to_pylist()
    fractional = [
        unit for unit, probability in enumerate(probabilities) if 0 < probability < 1
    ]
    reserved = fractional[: LANDING_UNITS - 2]
    flight_units = fractional[LANDING_UNITS - 2 :]
    flight_units.sort(key=lambda unit: -sizes[unit])
    undecided = reserved + run_flight_phase(
        flight_units, sizes, probabilities, random.Random(chunk["draw"][0].as_py())
    )
    if undecided and chunk["chunks"][0].as_py() == 1:
        run_landing_phase(undecided, sizes, probabilities)
    return chunk.set_column(
        chunk.schema.get_field_index("probability"),
        "probability",
        pa.array(probabilities),
    )


def run_flight_phase(
    units: list[int], sizes: list[int], probabilities: list[float], rng: random.Random
) -> list[int]:
    """Decide all but at most two units, updating `probabilities` in place, and return the undecided units.

    Two constraints on three units leave one degree of freedom. Each step follows that direction to the first face of
    the cube, forwards or backwards with odds that preserve the expectation, and decides at least one of the three.
    """
    active = []
    for unit in units:
        active.append(unit)
        if len(active) < 3:
            continue
        a, b, c = (sizes[member] for member in active)
        direction = (1, -1, 0) if a == b == c else (b - c, c - a, a - b)
        slopes = [
            (probabilities[member], slope)
            for member, slope in zip(active, direction)
            if slope
        ]
        step_bounds = [
            (-probability / slope, (1 - probability) / slope)
            for probability, slope in slopes
        ]
        max_step = min(map(max, step_bounds))
        min_step = max(map(min, step_bounds))
        step = (
            max_step if rng.random() * (max_step - min_step) < -min_step else min_step
        )
        for member, slope in zip(active, direction):
            updated = probabilities[member] + step * slope
            probabilities[member] = (
                updated
                if _DECISION_TOLERANCE < updated < 1 - _DECISION_TOLERANCE
                else float(round(updated))
            )
        active = [member for member in active if 0 < probabilities[member] < 1]
    return active


def run_landing_phase(
    units: list[int], sizes: list[int], probabilities: list[float]
) -> None:
    """Set `probabilities` in place to the 0/1 assignment closest to the units' expected size and count."""
    assignments = (np.arange(2 ** len(units))[:, None] >> np.arange(len(units))) & 1
    errors = assignments - [probabilities[unit] for unit in units]
    weights = np.array([sizes[unit] for unit in units])
    costs = np.abs(errors @ weights) + COUNT_ERROR_COST * max(
        weights.mean(), 1
    ) * np.abs(errors.sum(axis=1))
    for unit, selected in zip(units, assignments[costs.argmin()]):
        probabilities[unit] = float(selected)
