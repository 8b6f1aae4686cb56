"""Ratcliff-Obershelp similarity scoring for batches of candidate pairs from the similarity join."""

from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Code points are hashed into this many buckets. Collisions can only lengthen a common subsequence.
_NUM_CHAR_CLASSES = 128
_WORD_BITS = 64


def _encode(strings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's dictionary index, and the hashed characters, offsets and lengths of the distinct strings."""
    encoded = strings.dictionary_encode()
    chars = (
        np.frombuffer(
            "".join(encoded.dictionary.to_pylist()).encode("utf-32-le"), np.uint32
        )
        % _NUM_CHAR_CLASSES
    )
    lengths = pc.utf8_length(encoded.dictionary).to_numpy().astype(np.int64)
    return encoded.indices.to_numpy(), chars, np.cumsum(lengths) - lengths, lengths


def _lcs_lengths(names: pa.Array, candidates: pa.Array, mask_dtype: type) -> np.ndarray:
    """Compute longest common subsequence lengths with the bit-parallel algorithm of Crochemore et al. (2001)."""
    name_ids, chars, offsets, lengths = _encode(names)
    char_name_ids = np.repeat(np.arange(len(lengths)), lengths)
    char_masks = np.zeros((len(lengths), _NUM_CHAR_CLASSES), mask_dtype)
    np.bitwise_or.at(
        char_masks,
        (char_name_ids, chars),
        1 << (np.arange(len(chars)) - offsets[char_name_ids]).astype(mask_dtype),
    )
    full_masks = np.bitwise_or.reduce(char_masks, axis=1)[name_ids]

    cand_ids, cand_chars, cand_offsets, cand_lengths = _encode(candidates)
    unmatched = full_masks.copy()
    active = np.arange(len(name_ids))
    for pos in range(cand_lengths.max()):
        active = active[cand_lengths[cand_ids[active]] > pos]
        state = unmatched[active]
        matches = (
            state
            & char_masks[
                name_ids[active], cand_chars[cand_offsets[cand_ids[active]] + pos]
            ]
        )
        unmatched[active] = (state + matches) | (state - matches)
    return lengths[name_ids] - np.bitwise_count(unmatched & full_masks)


def score_upper_bounds(names: pa.Array, candidates: pa.Array) -> np.ndarray:
    """Return an LCS-based upper bound on each pair's score, since matched characters form a common subsequence."""
    lengths = pc.utf8_length(names).to_numpy()
    lcs_lengths = np.zeros(len(names))
    for row_mask, mask_dtype in (
        (lengths <= _WORD_BITS, np.uint64),
        (lengths > _WORD_BITS, object),
    ):
        if row_mask.any():
            lcs_lengths[row_mask] = _lcs_lengths(
                names.filter(row_mask), candidates.filter(row_mask), mask_dtype
            )
    return 2.0 * lcs_lengths / (lengths + pc.utf8_length(candidates).to_numpy())


def best_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the best match for each (pool, name) in each batch, with its exact score.

    Input rows are (pool, name, candidate, score), where `score` is the minimum score for a match.
    """
    for batch in batches:
        upper_bounds = score_upper_bounds(batch["name"], batch["candidate"])
        viable_idx = np.flatnonzero(upper_bounds >= batch["score"].to_numpy())
        viable_idx = viable_idx[np.argsort(-upper_bounds[viable_idx])]
        pairs = zip(
            *(column.to_pylist() for column in batch.take(viable_idx).columns),
            upper_bounds[viable_idx].tolist()
        )
        best_matches = {}
        for pool, name, candidate, min_score, upper_bound in dict.fromkeys(pairs):
            current_best = best_matches.get((pool, name), (min_score, ""))
            if (upper_bound, candidate) > current_best:
                scored = (
                    SequenceMatcher(None, candidate, name, autojunk=False).ratio(),
                    candidate,
                )
                if scored > current_best:
                    best_matches[pool, name] = scored
        if best_matches:
            rows = (
                (pool, name, candidate, score)
                for (pool, name), (score, candidate) in best_matches.items()
            )
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=batch.schema
            )
