"""MinHash signatures and the Bayesian test on them (Satuluri and Parthasarathy, 2012), for use inside tasks."""

import math
from itertools import accumulate

import numpy as np

from tillwise.llm.hashing import random_odd_integers, shingle_hashes

NUM_HASHES = 160
HASHES_PER_STEP = 32
# Bands are as long as they can be while a pair exactly on the threshold shares none with at most this chance.
BAND_MISS_PROBABILITY = 1e-5

_SHINGLE_BATCH_SIZE = 2048


class MinHasher:
    """Signs texts, and decides from two signatures whether the texts can still reach the threshold."""

    def __init__(self, width: int, threshold: float, tolerance: float):
        self._weights = random_odd_integers(width)
        self._multipliers = random_odd_integers(NUM_HASHES, seed=1).astype(np.uint32)[
            :, None
        ]
        lengths = (
            n
            for n in range(1, NUM_HASHES + 1)
            if (1 - threshold**n) ** (NUM_HASHES // n) <= BAND_MISS_PROBABILITY
        )
        self.band_length = max(lengths, default=1)
        self.bands = NUM_HASHES // self.band_length
        steps = range(HASHES_PER_STEP, NUM_HASHES + 1, HASHES_PER_STEP)
        self._needed = {
            compared: min_required_matches(compared, threshold, tolerance)
            for compared in steps
        }

    def shingles(self, text: bytes) -> np.ndarray:
        return shingle_hashes(text, self._weights)

    def signature(self, shingles: np.ndarray) -> bytes:
        """Sixteen bits of the first shingle under each of `HASHES` random orders."""
        values = (shingles >> 32).astype(np.uint32) | np.uint32(1)
        chunks = (
            values[at : at + _SHINGLE_BATCH_SIZE]
            for at in range(0, len(values), _SHINGLE_BATCH_SIZE)
        )
        smallest = np.min(
            [(self._multipliers * chunk).min(axis=1) for chunk in chunks], axis=0
        )
        return (smallest >> 1).astype("<u2").tobytes()

    def first_shared_band(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """For each pair of rows, the first band in which all values agree, or -1."""
        banded = signatures[:, : self.bands * self.band_length].reshape(
            -1, self.bands, self.band_length
        )
        keys = (banded @ random_odd_integers(self.band_length)).T.copy()
        first = np.full(len(left), -1)
        pending = np.arange(len(left))
        for band in range(self.bands):
            if not len(pending):
                break
            agree = keys[band][left[pending]] == keys[band][right[pending]]
            first[pending[agree]] = band
            pending = pending[~agree]
        return first

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare the pairs' values step by step, dropping a pair as soon as it has become too unlikely."""
        matches = np.zeros(len(left), np.int64)
        for compared, needed in self._needed.items():
            step = signatures[:, compared - HASHES_PER_STEP : compared]
            matches += (step[left] == step[right]).sum(axis=1)
            alive = matches >= needed
            left = left[alive]
            right = right[alive]
            matches = matches[alive]
        return left, right


def signature_matrix(signatures: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), "<u2").reshape(-1, NUM_HASHES)


def min_required_matches(compared: int, threshold: float, tolerance: float) -> int:
    """The fewest agreeing values at which the chance of a similarity of `threshold` or more reaches `tolerance`.

    From a uniform prior, m matches among n values give a Beta(m + 1, n - m + 1) posterior. Its mass above t is the
    chance of at most m successes in n + 1 trials that each succeed with chance t.
    """
    trials = compared + 1
    masses = (
        math.comb(trials, m) * threshold**m * (1 - threshold) ** (trials - m)
        for m in range(trials)
    )
    return next(
        (m for m, posterior in enumerate(accumulate(masses)) if posterior >= tolerance),
        compared,
    )
