"""Threshold-based quality rules, compiled into a single projection of built-in expressions.

No shuffle or UDF is needed, and each text is split into words and lines only once.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwise.llm.corpus import let, text_or_empty, words

REPEAT_WINDOW = 8
SYMBOL_PATTERN = "[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^\s*[-*•‣◦▪]\s"
ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*+$"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it not of on or that the this to was with
    als auch auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec ce dans de du elle en est et il la le les pas pour que qui sur un une
    al con del el es las los no para por se su una y
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """Requires `measure`, or the ratio `measure / per`, to be between `low` and `high` inclusive.

    A ratio is checked only when `per` is at least `min_base`, since ratios over very few lines or words are unreliable.
    """

    name: str
    measure: str
    per: str | None = None
    low: float | None = None
    high: float | None = None
    min_base: int = 1

    def broken(self, metrics: Column) -> Column:
        numerator = metrics[self.measure]
        denominator = metrics[self.per] if self.per else lit(1)

        def compare_to(threshold: float) -> Column:
            fraction = Fraction(str(threshold))
            return numerator * fraction.denominator - denominator * fraction.numerator

        too_low = lit(False) if self.low is None else compare_to(self.low) < 0
        too_high = lit(False) if self.high is None else compare_to(self.high) > 0
        return (denominator >= self.min_base) & (too_low | too_high)


RULES = (
    QualityRule("length", "n_words", low=20),
    QualityRule("word_length", "word_chars", "n_words", low=2, high=12),
    QualityRule("symbols", "n_symbols", "n_words", high=0.1),
    QualityRule("letters", "n_letters", "word_chars", low=0.5),
    QualityRule("stop_words", "n_stop_words", "n_words", low=0.02, min_base=50),
    QualityRule("repeated_words", "n_repeat_words", "n_words", high=0.3),
    QualityRule("stutter", "n_echo_words", "n_words", high=0.5),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", high=0.5, min_base=5),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", high=0.9, min_base=5),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", "n_lines", high=0.3, min_base=5),
)


def with_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add a `quality` struct with the text metrics (`measures`) and the names of the failed rules (`broken_rules`).

    Rules depend only on the text, so duplicate rows get the same result and null ids have no effect.
    All metrics are 0 for a null or empty text. Thresholds are inclusive, and texts are never truncated.
    An existing `quality` column is replaced, and empty input produces empty output.
    """
    return docs.withColumn("quality", _evaluate_rules(rules, stop_words))


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass every rule, unchanged. The default rules drop null and empty texts."""
    return docs.filter(
        size(_evaluate_rules(rules, stop_words)["broken_rules"]).eqNullSafe(0)
    )


def _evaluate_rules(
    rules: Sequence[QualityRule], stop_words: Collection[str]
) -> Column:
    def build_result(metrics: Column) -> Column:
        failed_rules = array(
            *(when(rule.broken(metrics), rule.name) for rule in rules)
        ).cast("array<string>")
        return struct(
            metrics.alias("measures"), array_compact(failed_rules).alias("broken_rules")
        )

    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    split_text = struct(words(text).alias("words"), lines.alias("lines"))
    return let(
        let(
            split_text,
            lambda parts: _compute_text_metrics(
                text, parts["words"], parts["lines"], stop_words
            ),
        ),
        build_result,
    )


def _compute_text_metrics(
    text: Column, tokens: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    stop_word_variants = sorted(
        {
            variant
            for word in stop_words
            for variant in (word, word.capitalize(), word.upper())
        }
    )
    metrics = {
        "n_words": size(tokens),
        "word_chars": length(concat_ws("", tokens)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(tokens),
        "n_echo_words": size(
            F.filter(tokens, lambda word, index: word == get(tokens, index - 1))
        ),
        "n_letters": length(regexp_replace(text, r"\P{L}+", "")),
        "n_stop_words": size(
            F.filter(tokens, lambda word: word.isin(stop_word_variants))
        ),
        "n_lines": size(lines),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
        ),
        "n_ellipsis_lines": size(
            F.filter(lines, lambda line: line.rlike(ELLIPSIS_LINE_PATTERN))
        ),
    }
    return struct(
        *(metric.cast("long").alias(name) for name, metric in metrics.items())
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by `REPEAT_WINDOW`-word n-grams that occur more than once in the text."""

    def hash_ngram(start: Column) -> Column:
        return xxhash64(concat_ws(" ", F.slice(tokens, start, REPEAT_WINDOW)))

    def count_from_hashes(hashes: Column) -> Column:
        by_hash = sort_array(
            transform(
                hashes,
                lambda value, index: struct(value.alias("hash"), index.alias("at")),
            )
        )
        has_duplicates = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_duplicates, let(let(by_hash, _find_repeat_starts), _count_covered_words)
        ).otherwise(0)

    hashes = transform(sequence(lit(1), size(tokens) - REPEAT_WINDOW + 1), hash_ngram)
    return when(size(tokens) > REPEAT_WINDOW, let(hashes, count_from_hashes)).otherwise(
        0
    )


def _find_repeat_starts(by_hash: Column) -> Column:
    def is_duplicate(ngram: Column, index: Column) -> Column:
        return ngram["hash"].isin(
            get(by_hash, index - 1)["hash"], get(by_hash, index + 1)["hash"]
        )

    return sort_array(F.filter(by_hash, is_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    increments = transform(
        starts,
        lambda start, index: least(lit(REPEAT_WINDOW), start - get(starts, index - 1)),
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)
