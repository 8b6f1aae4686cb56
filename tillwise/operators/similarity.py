"""Similarity join that finds the best candidate for each query name without an all-pairs comparison.

The score is Ratcliff-Obershelp similarity: twice the number of matched characters divided by the sum of both lengths.
Candidates are stored in an inverted index of character n-grams (n = 1, 2, 4 and 8), and a query is compared only with
candidates of a compatible length that share one of its rarest n-grams. The search has up to three steps:

1. A query that is itself a candidate is an exact match and needs no search.
2. Every other query looks up a rare n-gram from its start, middle and end. This usually finds its best candidate.
3. That score becomes the query's threshold (`bar`). A candidate that reaches it can lack at most some number k of
   the query's n-grams, so it must contain one of the k + 1 rarest (prefix filtering; Chaudhuri, Ganti and Kaushik,
   2006). Looking those up has no false negatives. At a low threshold they are common letters found in most candidates,
   so the query traverses the `NameTree` instead, which prunes whole groups of candidates, also with no false negatives.

N-gram lookups therefore produce O(sqrt(N)) comparisons per query for N candidates. Most postings of common n-grams
fall outside that limit, so steps 2 and 3 shuffle only the part of the index that their lookups can match.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from tillwise.kernels.name_scores import best_in_batches
from tillwise.operators.name_tree import (
    MASK_COLUMNS,
    NameTree,
    char_count_filter_sql,
    needed,
    with_masks,
)
from tillwise.operators.skew import skew_join
from tillwise.session import (
    checkpoint,
    run_concurrently,
    repartition_for_compute,
    stage,
)

NGRAM_SIZES = (1, 2, 4, 8)

# Each n-gram's posting list is split by length band and salted into blocks of this size.
BLOCK_SIZE = 512

# An n-gram is rare if it occurs in at most max(sqrt(candidate count), this value) candidates.
MIN_RARE_NGRAM_THRESHOLD = 32
# Approximate cost of one tree search, measured in rare n-gram lookups.
TREE_COST = 4

NAME_KEYS = ["pool", "name"]
LOOKUP_KEYS = ["gram", "band", "salt"]
SEARCH_SCHEMA = "pool string, name string, is_candidate boolean, cutoff double, candidate string, score double"


def find_best_matches(
    names: DataFrame, exact_search_cutoff: float = 0.0, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each query name with its best `candidate` and `score`; both are null if no candidate reaches its cutoff.

    `names` has one row per `pool` and non-empty `name`. `is_candidate` marks names that can be matched against, and a
    positive `cutoff` marks queries. Pools are searched independently in one job. Ties go to the candidate that sorts
    last. The input is read several times, so checkpoint it first.

    A best candidate that scores below `exact_search_cutoff` may be missed, which avoids the most expensive lookups.
    """
    candidates = names.filter("is_candidate").select(*NAME_KEYS)
    queries = names.filter("cutoff > 0")

    def plan_ngram_search() -> tuple[DataFrame, DataFrame]:
        ngram_counts = stage(
            _build_candidate_ngrams(candidates)
            .groupBy("gram")
            .agg(count("*").alias("holders"))
        )
        index = _index(candidates, ngram_counts, block_size)
        rare_threshold = max(math.isqrt(candidates.count()), MIN_RARE_NGRAM_THRESHOLD)
        fuzzy_queries = checkpoint(
            _rank_ngrams_by_rarity(
                queries.filter("NOT is_candidate").select(*NAME_KEYS, "cutoff"),
                ngram_counts,
            )
        )
        seed_lookups = _explode_length_bands(
            _build_seed_lookups(
                _with_length_bounds(fuzzy_queries, "cutoff"), rare_threshold
            )
        )
        seed_index = index.filter(f"salt * {block_size} < {rare_threshold}")
        seed_matches = _select_best_candidate(
            _score_pairs(
                _pairs(_generate_candidate_pairs(seed_lookups, seed_index, block_size))
            )
        )
        bounded_queries = _with_length_bounds(
            fuzzy_queries.join(seed_matches, NAME_KEYS, "left"),
            f"greatest(score, cutoff, {exact_search_cutoff}d)",
        )
        search_plans = _explode_length_bands(bounded_queries).withColumn(
            "grams", expr(_prefix_filter_ngrams_sql(TREE_COST * rare_threshold))
        )
        pruned_index = index.filter(
            f"holders IS NULL OR holders <= {TREE_COST * rare_threshold}"
        )
        return pruned_index, checkpoint(search_plans.drop("by_size"))

    (index, search_plans), tree = run_concurrently(
        names.sparkSession, plan_ngram_search, lambda: NameTree(candidates)
    )
    lookups = search_plans.drop("candidate").selectExpr("*", "inline(grams)")
    tree_queries = search_plans.filter("grams IS NULL")
    scored = _score_pairs(
        _pairs(
            _generate_candidate_pairs(lookups, index, block_size),
            tree.within_reach(tree_queries),
        )
    )
    if exact_search_cutoff:
        scored = scored.union(search_plans.select(*scored.columns))
    default_matches = queries.selectExpr(
        *NAME_KEYS, "if(is_candidate, name, NULL)", "if(is_candidate, 1d, NULL)"
    )
    return _select_best_candidate(scored.union(default_matches))


def update_best_matches(names: DataFrame, previous: DataFrame | None) -> DataFrame:
    """Return `names` with their best matches in `SEARCH_SCHEMA`, reusing this function's `previous` output.

    A previously searched name is compared only with newly added candidates. It gets a full search if its
    match has been removed or its cutoff has decreased.
    """
    if previous is None:
        return names.join(find_best_matches(names), NAME_KEYS, "left")
    candidates = names.filter("is_candidate").select(*NAME_KEYS)
    previous_results = previous.filter("cutoff > 0").selectExpr(
        *NAME_KEYS, "cutoff AS earlier_cutoff", "candidate", "score"
    )
    valid_matches = previous_results.join(
        candidates.toDF("pool", "candidate"), ["pool", "candidate"], "left_semi"
    )
    valid_results = previous_results.filter("candidate IS NULL").unionByName(
        valid_matches
    )
    reusable = checkpoint(
        names.filter("NOT is_candidate")
        .join(valid_results, NAME_KEYS)
        .filter("cutoff >= earlier_cutoff")
    )
    new_candidates = candidates.join(
        previous.filter("is_candidate"), NAME_KEYS, "left_anti"
    )
    pools = (
        names.join(reusable, NAME_KEYS, "left_anti")
        .selectExpr("'all ' || pool AS pool", "name", "is_candidate", "cutoff")
        .union(
            reusable.selectExpr(
                "'new ' || pool", "name", "false", "greatest(cutoff, score)"
            )
        )
        .union(new_candidates.selectExpr("'new ' || pool", "name", "true", "NULL"))
    )
    new_matches = find_best_matches(checkpoint(pools)).withColumn(
        "pool", expr("substr(pool, 5)")
    )
    reused_matches = reusable.filter("score >= cutoff").select(*new_matches.columns)
    return names.join(
        _select_best_candidate(new_matches.union(reused_matches)), NAME_KEYS, "left"
    )


def _select_best_candidate(scored: DataFrame) -> DataFrame:
    best = scored.groupBy(*NAME_KEYS).agg(expr("max(struct(score, candidate)) AS best"))
    return best.select(*NAME_KEYS, "best.candidate", "best.score")


def _explode_ngrams(names: DataFrame) -> DataFrame:
    """Return one row per n-gram of the padded name. Each repeat of a character counts as a distinct, rarer unigram."""
    with_sizes = names.selectExpr("*", f"explode(array{NGRAM_SIZES}) AS size")
    padded = with_sizes.selectExpr(
        "*",
        "concat(space(size - 1), name, space(size - 1)) AS padded",
        "length(name) + size - 1 AS places",
    )
    with_offsets = padded.selectExpr("*", "explode(sequence(1, places)) AS place")
    occurrence = "if(size = 1, place - length(replace(left(padded, place), run)), 1)"
    return with_offsets.selectExpr(
        "*", "substr(padded, place, size) AS run"
    ).selectExpr(
        *names.columns,
        "size",
        "3 * (place - 1) DIV places AS third",
        f"xxhash64(pool, run, {occurrence}) AS gram",
        "size = 1 OR NOT contains(left(padded, place + size - 2), run) AS is_first",
    )


def _build_candidate_ngrams(candidates: DataFrame) -> DataFrame:
    return _explode_ngrams(candidates).filter("is_first")


def _length_band_sql(length: str) -> str:
    """Return SQL for the length band. Band b covers lengths in [b^2 / 9, (b + 1)^2 / 9)."""
    return f"floor(sqrt(9d * {length}))"


def _index(
    candidates: DataFrame, ngram_counts: DataFrame, block_size: int
) -> DataFrame:
    """Build the inverted index: one row per candidate and n-gram, with its frequency (`holders`) if over `block_size`.

    The frequent n-grams are staged so that Spark knows how few there are before it shuffles all rows for the join.
    """
    frequent_ngrams = stage(ngram_counts.filter(f"holders > {block_size}"))
    return skew_join(
        with_masks(candidates),
        frequent_ngrams,
        "gram",
        "left",
        prepare_left=_build_candidate_ngrams,
    ).selectExpr(
        "gram",
        "holders",
        f"{_length_band_sql('length')} AS band",
        f"if(holders IS NULL, 0, pmod(xxhash64(name), ceil(holders / {block_size}))) AS salt",
        "name AS candidate",
        *(f"{column} AS candidate_{column}" for column in ("length", *MASK_COLUMNS)),
    )


def _rank_ngrams_by_rarity(queries: DataFrame, ngram_counts: DataFrame) -> DataFrame:
    """Add each query's `grams`, rarest first, and the same grouped `by_size`. Arrays grow only with name length."""
    grouped = skew_join(
        queries, ngram_counts, "gram", "left", prepare_left=_explode_ngrams
    ).groupBy(*queries.columns)
    ngram_struct = "(coalesce(holders, 0) AS holders, gram, size, third)"
    ranked = grouped.agg(expr(f"sort_array(collect_list({ngram_struct})) AS grams"))
    by_size = ", ".join(f"filter(grams, g -> g.size = {size})" for size in NGRAM_SIZES)
    return with_masks(ranked.selectExpr("*", f"array({by_size}) AS by_size"))


def _build_seed_lookups(queries: DataFrame, rare_threshold: int) -> DataFrame:
    """Select the rarest indexed n-gram in each third of a name, so a rare suffix such as a unit number gets only one.

    Seed lookups only raise the threshold, so a non-rare n-gram is used only if it is the rarest overall, in a few blocks.
    """
    rarest_in_third = f"slice(filter(grams, g -> g.holders > 0 AND g.holders <= {rare_threshold} AND g.third = part), 1, 1)"
    rarest_overall = "slice(filter(grams, g -> g.holders > 0), 1, 1)"
    seed_ngrams = f"array_union(flatten(transform(array(0, 1, 2), part -> {rarest_in_third})), {rarest_overall})"
    return queries.selectExpr("*", f"inline({seed_ngrams})").withColumn(
        "holders", expr(f"least(holders, {rare_threshold})")
    )


def _with_length_bounds(queries: DataFrame, threshold_sql: str) -> DataFrame:
    """Add the score threshold (`bar`) and the `shortest` and `longest` candidate lengths that can reach it."""
    return queries.selectExpr(
        "*",
        f"{threshold_sql} AS bar",
        f"ceil(length * {threshold_sql} / (2 - {threshold_sql}) - 1e-9) AS shortest",
        f"floor(length * (2 - {threshold_sql}) / {threshold_sql} + 1e-9) AS longest",
    )


def _explode_length_bands(queries: DataFrame) -> DataFrame:
    """Split each length range into one row per band; a narrower range needs fewer lookups."""
    bands = queries.selectExpr(
        "*",
        f"explode(sequence({_length_band_sql('shortest')}, {_length_band_sql('longest')})) AS band",
    )
    bounds = {
        "shortest": "greatest(shortest, ceil(band * band / 9))",
        "longest": "least(longest, ceil(pow(band + 1, 2) / 9) - 1)",
    }
    return bands.withColumns({name: expr(bound) for name, bound in bounds.items()})


def _prefix_filter_ngrams_sql(max_cost: int) -> str:
    """Return SQL for the cheapest n-gram set that any in-range candidate must overlap to reach the threshold.

    Each unmatched query character invalidates at most `size` n-grams, and each unmatched candidate character
    `size - 1`. The result is null if no such set has a total frequency of at most `max_cost`.
    """
    max_deletions = f"length - {needed('shortest')}"
    max_insertions = f"longest - {needed('longest')}"
    max_missing = f"int(list[0].size * ({max_deletions}) + (list[0].size - 1) * ({max_insertions}))"
    prefixes = f"transform(filter(by_size, list -> {max_missing} < size(list)), list -> slice(list, 1, {max_missing} + 1))"
    prefix_costs = f"transform({prefixes}, set -> (aggregate(set.holders, 0L, (sum, n) -> sum + n) AS cost, set AS set))"
    return f"array_min(filter({prefix_costs}, offer -> offer.cost <= {max_cost})).set"


def _meetings(lookups: DataFrame, index: DataFrame, block_size: int) -> DataFrame:
    """Join each lookup to every candidate in its length band that contains its n-gram."""
    salt_sql = f"explode(sequence(0L, ceil(holders / {block_size}) - 1)) AS salt"
    salted = lookups.filter("holders > 0").selectExpr("*", salt_sql)
    return repartition_for_compute(salted, *LOOKUP_KEYS).join(
        repartition_for_compute(index.drop("holders"), *LOOKUP_KEYS).hint("merge"),
        LOOKUP_KEYS,
    )


def _generate_candidate_pairs(
    lookups: DataFrame, index: DataFrame, block_size: int
) -> DataFrame:
    """Return the query-candidate pairs whose lengths and character counts allow them to reach the threshold."""
    length_filtered = _meetings(lookups, index, block_size).filter(
        "candidate_length BETWEEN shortest AND longest"
    )
    return length_filtered.filter(char_count_filter_sql("candidate_", "candidate_"))


def _pairs(*pair_dfs: DataFrame) -> DataFrame:
    """Union and deduplicate query-candidate pairs, with the threshold as their initial `score`."""
    pairs = reduce(
        DataFrame.union,
        (df.selectExpr(*NAME_KEYS, "candidate", "bar AS score") for df in pair_dfs),
    )
    return repartition_for_compute(pairs, *NAME_KEYS).distinct()


def _score_pairs(pairs: DataFrame) -> DataFrame:
    # Sorting keeps each query's pairs adjacent, so its best match can prune most others before they are scored.
    sorted_pairs = pairs.sortWithinPartitions(*NAME_KEYS)
    return sorted_pairs.mapInArrow(
        best_in_batches, "pool string, name string, candidate string, score double"
    )
