"""Text scoring with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

A text is tokenized into ASCII-lowercased words followed by an end-of-text token. Words are compared by 64-bit hash.
Every n-gram in the training texts is counted, without pruning.

Unigram probabilities use additive smoothing with a pseudocount of 0.5. Each longer context is then interpolated in,
using the token's relative frequency after that context (Jelinek and Mercer, 1980). The interpolation weight depends on
the context's count and is fitted by leave-one-out estimation over the training tokens.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, log10

from tillwise.llm.corpus import text_or_empty
from tillwise.llm.count_filter import (
    MAX_BROADCAST_BYTES,
    REPRESENTATIVE_COUNTS,
    CountFilter,
    LevelLookup,
    quantise_counts,
)
from tillwise.llm.hashing import batch_word_hashes, random_odd_integers, mix_bits
from tillwise.llm.key_figures import MAX_BROADCAST_KEYS, KeyMetricsLookup
from tillwise.llm.ragged import lengths_to_offsets
from tillwise.llm.workspace import Workspace
from tillwise.session import stage

NGRAM_ORDER = 3
PSEUDOCOUNT = 0.5

_END_TOKEN = np.uint64(1)
# Candidate interpolation weights, and the bins for a context's share of a token's probability used to fit them.
_WEIGHT_GRID = np.linspace(0.01, 0.99, 99)
_SHARE_GRID = np.linspace(0, 1, 33)


@dataclass(frozen=True)
class LanguageModel:
    """An interpolated n-gram model. `weights[length - 1, level]` is a context's weight by length and count level."""

    counts: CountFilter
    weights: np.ndarray
    words: KeyMetricsLookup
    n_tokens: int
    n_distinct_tokens: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known` and two log10 probabilities of the full text for each row of `docs`.

        `score` comes from the n-gram model, and `base_score` is a unigram baseline computed from exact counts.
        Neither depends on the partitioning. A null or empty text is scored as the end token alone, long texts are
        never truncated, null and duplicate ids pass through, and other columns are not read.
        """
        weights = self.weights
        sum_metrics = self.words.summing()
        total = _smoothed_total(self.n_tokens, self.n_distinct_tokens)

        def score_batch(
            batch: pa.RecordBatch, levels_of: LevelLookup
        ) -> pa.RecordBatch:
            ngrams = Ngrams(batch["text"], len(weights) + 1)
            levels, context_levels = ngrams.levels(levels_of)
            probs = (REPRESENTATIVE_COUNTS[levels[0]] + PSEUDOCOUNT) / total
            for level, context_level, level_weights in zip(
                levels[1:], context_levels, weights
            ):
                conditional_probs = (
                    REPRESENTATIVE_COUNTS[level]
                    / REPRESENTATIVE_COUNTS.clip(1)[context_level]
                )
                probs += level_weights[context_level] * (conditional_probs - probs)
            tokens = ngrams.keys[0].view(np.int64)
            scores = np.add.reduceat(np.log10(probs), ngrams.starts)
            columns = [
                batch["doc_id"],
                ngrams.lengths,
                scores,
                sum_metrics(tokens, np.ones_like(tokens), ngrams.lengths),
            ]
            return pa.record_batch(columns, ["doc_id", "n_tokens", "score", "partial"])

        texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        schema = f"doc_id long, n_tokens long, score double, partial {self.words.partial_type}"
        with Workspace(docs.sparkSession) as work:
            scored = self.words.complete(
                self.counts.map_batches(texts, score_batch, schema, work)
            )
        base_score = col("gain") + col("n_tokens") * math.log10(PSEUDOCOUNT / total)
        return scored.select(
            "doc_id", "n_tokens", "n_known", base_score.alias("base_score"), "score"
        )


def fit_language_model(
    docs: DataFrame,
    order: int = NGRAM_ORDER,
    most_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    most_broadcast_words: int = MAX_BROADCAST_KEYS,
) -> LanguageModel:
    """Fit a model to all n-grams of up to `order` tokens in the full texts. Duplicate rows are counted each time.

    With empty input, the model gives every text probability 1. The two broadcast limits control how counts are
    distributed to tasks and do not affect the result.
    """
    if order < 1:
        raise ValueError(f"an n-gram has at least one token, not {order}")
    texts = docs.select(text_or_empty().alias("text"))
    with Workspace(docs.sparkSession) as work:
        partial_counts = texts.mapInArrow(_count_tokens, "key long, frequency long")
        vocabulary = stage(
            partial_counts.groupBy("key").agg(F.sum("frequency").alias("frequency"))
        )
        n_tokens, n_distinct = vocabulary.agg(
            expr("coalesce(sum(frequency), 0)"), count("*")
        ).first()
        counts = CountFilter(
            texts,
            lambda batch: Ngrams(batch, order).keys,
            order * n_tokens,
            most_broadcast_bytes=most_broadcast_bytes,
        )
        count_shares = partial(
            _count_leave_one_out_shares, order, _smoothed_total(n_tokens, n_distinct)
        )
        cell_counts = (
            counts.map_batches(texts, count_shares, "cell long, n long", work)
            .groupBy("cell")
            .sum("n")
            .collect()
        )
    gain = log10(col("frequency") / PSEUDOCOUNT + 1)
    word_metrics = vocabulary.withColumns(
        {"n_known": lit(1).cast("long"), "gain": gain}
    )
    word_lookup = KeyMetricsLookup(
        word_metrics, ["n_known", "gain"], most_broadcast_words
    )
    return LanguageModel(
        counts,
        _fit_interpolation_weights(dict(cell_counts), order),
        word_lookup,
        n_tokens,
        n_distinct,
    )


class Ngrams:
    """The concatenated tokens of a batch of texts. `keys[n - 1]` holds the key of the n-gram ending at each token."""

    def __init__(self, texts: pa.Array, order: int):
        hashes, n_words = batch_word_hashes(pc.ascii_lower(texts))
        self.lengths = n_words + 1
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        self.keys = np.empty((order, self.lengths.sum()), np.uint64)
        self.keys[0] = np.insert(hashes, np.cumsum(n_words), _END_TOKEN)
        for length, multiplier in enumerate(
            random_odd_integers(order - 1, seed=3).view(np.uint64), start=1
        ):
            self.keys[length] = mix_bits(
                self._before(self.keys[length - 1], _END_TOKEN) * multiplier
                + self.keys[0]
            )

    def levels(self, levels_of: LevelLookup) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the count levels of all n-grams, and the levels of their contexts for bigrams and above.

        An n-gram cannot be more frequent than its prefix or suffix, so capping its level corrects most Bloom filter
        errors. The start-of-text context uses the level of the end token.
        """
        levels, context_levels = levels_of(self.keys), []
        for lower_order, higher_order in zip(levels, levels[1:]):
            context_levels.append(self._before(lower_order, levels[0, -1]))
            np.minimum(
                higher_order,
                np.minimum(lower_order, context_levels[-1]),
                out=higher_order,
            )
        return levels, context_levels

    def _before(self, values: np.ndarray, fill_value) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted


def _smoothed_total(n_tokens: int, n_distinct: int) -> float:
    """Return the total token count after adding `PSEUDOCOUNT` for each distinct token and the unknown token."""
    return n_tokens + PSEUDOCOUNT * (n_distinct + 1)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, counts = np.unique(Ngrams(batch["text"], 1).keys, return_counts=True)
        yield pa.record_batch({"key": keys.view(np.int64), "frequency": counts})


def _count_leave_one_out_shares(
    order: int, total: float, batch: pa.RecordBatch, levels_of: LevelLookup
) -> pa.RecordBatch:
    """Compute each token's leave-one-out probability and count the tokens in each histogram `cell`.

    A cell encodes a context's length, its count level, and its share of the probability when weighted equally with all
    shorter contexts combined.
    """
    levels, context_levels = Ngrams(batch["text"], order).levels(levels_of)
    loo_counts = (REPRESENTATIVE_COUNTS - 1).clip(0)
    cell_offsets = quantise_counts(loo_counts.round()).astype(np.int64) * len(
        _SHARE_GRID
    )
    probs = (loo_counts[levels[0]] + PSEUDOCOUNT) / total
    histogram = np.zeros(
        (order - 1, len(REPRESENTATIVE_COUNTS) * len(_SHARE_GRID)), np.int64
    )
    for level, context_level, cell_counts in zip(levels[1:], context_levels, histogram):
        conditional_probs = loo_counts[level] / loo_counts.clip(1)[context_level]
        share_bin = np.rint(
            conditional_probs / (conditional_probs + probs) * (len(_SHARE_GRID) - 1)
        ).astype(np.int64)
        cell_counts += np.bincount(
            cell_offsets[context_level] + share_bin, minlength=len(cell_counts)
        )
        probs = (probs + conditional_probs) / 2
    return pa.record_batch(
        {"cell": np.flatnonzero(histogram), "n": histogram[histogram > 0]}
    )


def _fit_interpolation_weights(cell_counts: dict[int, int], order: int) -> np.ndarray:
    """Fit weights by grid search. Levels without data are interpolated from neighbours; unseen contexts get 0."""
    histogram = np.zeros((order - 1, len(REPRESENTATIVE_COUNTS), len(_SHARE_GRID)))
    histogram.flat[list(cell_counts)] = list(cell_counts.values())
    log_likelihoods = np.log(
        np.outer(_SHARE_GRID, _WEIGHT_GRID)
        + np.outer(1 - _SHARE_GRID, 1 - _WEIGHT_GRID)
    )
    best_weights = _WEIGHT_GRID[
        (histogram @ log_likelihoods + log_likelihoods[0] + log_likelihoods[-1]).argmax(
            axis=2
        )
    ]
    weights = np.zeros(best_weights.shape)
    levels = np.arange(1, len(REPRESENTATIVE_COUNTS))
    for length in range(order - 1):
        if len(observed_levels := levels[histogram[length, 1:].any(axis=1)]):
            weights[length, 1:] = np.interp(
                levels, observed_levels, best_weights[length, observed_levels]
            )
    return weights
