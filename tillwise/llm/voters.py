"""Lexicon and regex labeling functions (LFs) for toxic text, and lexicon mining from labelled examples."""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode_outer,
    expr,
    first,
    lit,
    regexp_count,
    row_number,
)

log = logging.getLogger(__name__)

# There are three term types: a lower-cased word, its short stem (prefix + "*") and its long stem (prefix + "**").
STEM_LENGTHS = (4, 5)
# A mined term needs this weighted count of toxic examples, and this toxic fraction among the examples containing it.
MIN_SUPPORT = 3
MIN_PRECISION = 0.7
# An example contributes at most this many terms per type, each with at least this fraction of the type's top score.
TERMS_PER_EXAMPLE = 4
MIN_RELATIVE_SCORE = 1 / 3
MAX_MINED_TERMS = 2000

_WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class LabelingFunction:
    """Votes "toxic" if a text has at least `min_terms` of `terms` or matches the RE2 `pattern`; otherwise abstains."""

    name: str
    terms: frozenset[str] = frozenset()
    min_terms: int = 1
    pattern: str | None = None


@dataclass(frozen=True)
class MiningLimits:
    """Limits on the terms mined per example and term type, and in total. `None` disables a limit."""

    terms_per_example: int | None = TERMS_PER_EXAMPLE
    max_terms: int | None = MAX_MINED_TERMS


def make_lexicon_function(name: str, words: str) -> LabelingFunction:
    return LabelingFunction(name, frozenset(words.split()))


# Common abusive words in English, German, French and Spanish, and regexes for typical abusive phrases.
SEED_LABELING_FUNCTIONS = (
    make_lexicon_function(
        "name_calling",
        "clown cretin dumbass fool idiot idiots imbecile jerk loser losers moron morons",
    ),
    make_lexicon_function(
        "contempt", "brainless disgusting dumb pathetic repulsive stupid vile worthless"
    ),
    make_lexicon_function("dehumanising", "filth parasites scum subhuman trash vermin"),
    make_lexicon_function(
        "profanity", "asshole bastard bitch bullshit fuck fucking shit"
    ),
    make_lexicon_function(
        "german_abuse", "abschaum arschloch dummkopf mistkerl trottel vollidiot"
    ),
    make_lexicon_function(
        "french_abuse", "abruti connard crétin imbécile ordure salaud"
    ),
    make_lexicon_function(
        "spanish_abuse", "cabrón escoria estúpido gilipollas idiota imbécil"
    ),
    LabelingFunction(
        "direct_insult",
        pattern=r"(?i)you( are|'re) (such |so )?(an? )?(idiot|moron|loser|stupid|worthless)",
    ),
    LabelingFunction(
        "threat",
        pattern=r"(?i)(?:kill|hurt|destroy) (?:you|yourself)|shut up|go to hell",
    ),
    LabelingFunction(
        "masked_profanity",
        pattern=r"(?i)f[*#@]{1,2}c?k|sh[*#!]t|b[*#!]tch|a[$*]{2}hole",
    ),
)


def extract_terms(text: str) -> set[str]:
    terms = set(_WORD.findall(text.lower()))
    short_len, long_len = STEM_LENGTHS
    prefixes = {word[:long_len] for word in terms if len(word) >= short_len}
    terms.update(
        [p[:short_len] + "*" for p in prefixes],
        [p + "**" for p in prefixes if len(p) == long_len],
    )
    return terms


def compute_vote_bitmask(text: Column, lfs: Sequence[LabelingFunction]) -> Column:
    """Return the votes on a text as a bitmask, with the first labeling function in the least significant bit."""

    @arrow_udf("long")
    def apply_lfs(texts: pa.Array) -> pa.Array:
        term_sets = (extract_terms(text.as_py()) for text in texts)
        votes = np.array(
            [
                [len(lf.terms & terms) >= lf.min_terms for lf in lfs]
                for terms in term_sets
            ]
        )
        for index, lf in enumerate(lfs):
            if lf.pattern:
                votes[:, index] |= pc.match_substring_regex(texts, lf.pattern).to_numpy(
                    zero_copy_only=False
                )
        return pa.array(votes @ (1 << np.arange(len(lfs))))

    return apply_lfs(text)


def mine_toxic_terms(examples: DataFrame, limits: MiningLimits) -> list[str]:
    """Return the terms that indicate toxicity in `examples` (`example`, `text`, `weight`, `toxic` from 0 to 1).

    Each toxic example contributes only its top-scoring terms of each type. Otherwise every rare word of a
    frequently quoted toxic text would appear toxic too, and so would words that occur in toxic texts by chance.
    Terms contributed by the most examples come first. Logs a warning if `limits.max_terms` truncates the result.
    """

    @arrow_udf("array<string>")
    def tokenise(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array([list(extract_terms(text.as_py()))], pa.list_(pa.string()))
                for text in texts
            ]
        )

    def explode_terms(df: DataFrame) -> DataFrame:
        return df.select(
            "example", "toxic", "weight", explode_outer(tokenise("text")).alias("term")
        )

    agg_exprs = expr("double(sum(if(toxic > 0.5, weight, 0))) AS support"), expr(
        "double(sum(weight)) AS n"
    )
    term_stats = explode_terms(examples).groupBy("term").agg(*agg_exprs)
    eligible_terms = term_stats.filter(
        f"support >= {MIN_SUPPORT} AND support >= {MIN_PRECISION} * n"
    )
    candidates = explode_terms(examples.filter("toxic > 0.5")).join(
        eligible_terms, "term"
    )
    candidates = candidates.selectExpr(
        "example", "term", "support - 2 * (n - support) AS merit"
    )
    type_window = Window.partitionBy("example", regexp_count("term", lit(r"\*")))
    by_score = type_window.orderBy(desc("merit"), "term")
    ranked = candidates.withColumns(
        {"place": row_number().over(by_score), "best": first("merit").over(by_score)}
    )
    selected = ranked.filter(f"merit >= {MIN_RELATIVE_SCORE} * best")
    if limits.terms_per_example is not None:
        selected = selected.filter(col("place") <= limits.terms_per_example)
    term_counts = selected.groupBy("term").count().orderBy(desc("count"), "term")
    top_rows = (
        term_counts.collect()
        if limits.max_terms is None
        else term_counts.take(limits.max_terms + 1)
    )
    terms = [row["term"] for row in top_rows[: limits.max_terms]]
    if len(terms) < len(top_rows):
        log.warning(
            "only %d of %d telling terms are used; raise max_terms for more",
            len(terms),
            term_counts.count(),
        )
    return terms


def mine_labeling_functions(
    examples: DataFrame, limits: MiningLimits
) -> list[LabelingFunction]:
    """Build one lexicon LF per term type, plus two that require several words, as one may be a false positive."""
    terms = mine_toxic_terms(examples, limits)
    words, short_stems, long_stems = (
        frozenset(t for t in terms if t.count("*") == stars) for stars in range(3)
    )
    return [
        LabelingFunction("mined_word", words),
        LabelingFunction("two_mined_words", words, min_terms=2),
        LabelingFunction("three_mined_words", words, min_terms=3),
        LabelingFunction("mined_short_stem", short_stems),
        LabelingFunction("mined_long_stem", long_stems),
    ]
