"""Branch-and-bound candidate search for names that cannot be matched through a rare n-gram.

Candidates of each length are sorted so that those sharing frequent words are adjacent, then grouped into a tree with
a fan-out of four. Each node stores the minimum and maximum count of each character across its members, and the
characters that occur at each position. This gives two upper bounds on how many characters a query name can match in
any member: one from character counts and one from character order. The search runs one join per level and descends
only into nodes whose bounds meet the query's similarity threshold, so there are no false negatives.

The less similar a query is to the candidates, the earlier subtrees are pruned. A query made of the same few syllables
as the candidates reaches the lower levels and is still compared with a fraction of all candidates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, length

from tillwise.operators.ordering import with_position
from tillwise.operators.skew import skew_join
from tillwise.session import repartition_for_compute, stage

FAN_OUT = 4
# Start the search at the level with about this many groups per length, since larger groups are rarely pruned.
TOP_GROUPS = 16
# Broadcast levels with up to this many groups (about 700 bytes each). With so few keys, a shuffle join would be skewed.
MAX_BROADCAST_GROUPS = 20_000
# This many adjacent candidates share a partition, so small groups are fully aggregated within one task.
NEIGHBOUR_GROUP_SIZE = FAN_OUT**3

# Characters are bucketed into this many classes. Collisions can only loosen the upper bounds.
NUM_CHAR_CLASSES = 64
# Bitmasks record which classes occur in a name at least once, at least twice, and so on up to this count.
MASK_DEPTH = 4
MASK_COLUMNS = [f"mask{depth}" for depth in range(MASK_DEPTH)]
# Character order is tracked for this many positions, so that the sum of two bitsets fits in a bigint.
MAX_CHAR_POSITIONS = 62

_CHAR_CODES_SQL = "transform(split(name, ''), letter -> ascii(letter))"
# Digits and punctuation map to the low classes, letters to the high ones.
_CHAR_CLASS_SQL = f"if(code < 64, code - 32, code) & {NUM_CHAR_CLASSES - 1}"
_CHAR_CLASSES_SQL = (
    f"transform({_CHAR_CODES_SQL}, code -> {_CHAR_CLASS_SQL}) AS classes"
)


def with_masks(names: DataFrame) -> DataFrame:
    """Add `length` and the character-count bitmasks in `MASK_COLUMNS`."""
    set_bit_sql = f"(set, code) -> set | shiftleft(1L, {_CHAR_CLASS_SQL})"
    # Make the masks non-nullable so the optimiser does not recompute them in null checks.
    mask_exprs = (
        f"coalesce(aggregate(filter(codes, (code, i) -> code = get(codes, i + {depth})), 0L, {set_bit_sql}), 0L) AS {mask}"
        for depth, mask in enumerate(MASK_COLUMNS)
    )
    with_codes = names.selectExpr("*", f"sort_array({_CHAR_CODES_SQL}) AS codes")
    return with_codes.selectExpr(*names.columns, "length(name) AS length", *mask_exprs)


def needed(candidate_length: str = "candidate_length") -> str:
    """Return SQL for the number of matching characters a candidate of this length needs to meet the threshold `bar`."""
    return f"ceil(bar * (length + {candidate_length}) / 2 - 1e-9)"


def char_count_filter_sql(upper_prefix: str, lower_prefix: str) -> str:
    """Return a SQL predicate checking that enough characters can match after subtracting each side's excess counts.

    The arguments are the prefixes of the mask columns with the upper and lower bounds on the candidate's counts.
    """
    query_excess = " + ".join(
        f"bit_count({mask} & ~{upper_prefix}{mask})" for mask in MASK_COLUMNS
    )
    candidate_excess = " + ".join(
        f"bit_count({lower_prefix}{mask} & ~{mask})" for mask in MASK_COLUMNS
    )
    return f"least(length - ({query_excess}), candidate_length - ({candidate_excess})) >= {needed()}"


class NameTree:
    """Search tree over candidates (`pool`, `name`); `size` is the candidate count. The input is scanned twice."""

    def __init__(self, candidates: DataFrame):
        ordered = with_position(
            _with_common_words_first(candidates),
            "pool",
            length("name"),
            "words",
            "name",
        )
        length_counts = ordered.groupBy("pool", length("name")).count()
        totals = length_counts.agg(F.sum("count"), F.max("count"), count("*")).first()
        self.size, max_per_length, self._n_lengths = (total or 0 for total in totals)
        self._widths = [1]
        while self._widths[0] * TOP_GROUPS < max_per_length:
            self._widths.insert(0, self._widths[0] * FAN_OUT)
        self._groups = stage(_summarise_groups(ordered.drop("words"), self._widths))

    def within_reach(self, queries: DataFrame) -> DataFrame:
        """Pair each query with every `candidate` that is not pruned by the bounds.

        Queries need `pool`, `name`, the `with_masks` columns, a threshold `bar`, and `shortest` and `longest` lengths.
        """
        lengths_sql = (
            "explode(sequence(int(shortest), int(longest))) AS candidate_length"
        )
        with_classes = repartition_for_compute(
            queries.filter("shortest <= longest"), "pool", "name"
        ).selectExpr("*", _CHAR_CLASSES_SQL)
        frontier = with_classes.selectExpr(
            "pool", "name", "bar", "length", *MASK_COLUMNS, "classes", lengths_sql
        )
        columns = frontier.columns
        bounds_filter = (
            f"{char_count_filter_sql('any_', 'all_')} AND {_lcs_filter_sql()}"
        )
        for width in self._widths:
            candidate_pairs = self._meetings(frontier, width).filter(bounds_filter)
            frontier = candidate_pairs.selectExpr(*columns, "node AS parent")
        return candidate_pairs

    def _meetings(self, frontier: DataFrame, width: int) -> DataFrame:
        """Join each query to its current node's children of this width, or to all groups at the top level."""
        groups = self._groups.filter(f"width = {width}").selectExpr(
            "*", f"node DIV {FAN_OUT} AS parent"
        )
        if self.size // width + 2 * self._n_lengths <= MAX_BROADCAST_GROUPS:
            groups = broadcast(groups)
        return frontier.join(
            groups,
            ["pool", "candidate_length", *["parent"] * (width < self._widths[0])],
        )


def _with_common_words_first(candidates: DataFrame) -> DataFrame:
    """Add `words`, most frequent first, so names sharing a chain or trade word sort together in any word order."""

    def explode_words(names: DataFrame) -> DataFrame:
        return names.selectExpr("pool", "name", "explode(split(name, ' ')) AS word")

    word_counts = stage(
        explode_words(candidates).groupBy("word").count().filter("count > 1")
    )
    by_name = skew_join(
        candidates, word_counts, "word", "left", prepare_left=explode_words
    ).groupBy("pool", "name")
    return by_name.agg(
        expr(
            "sort_array(collect_list((-coalesce(count, 1) AS rarity, word))).word AS words"
        )
    )


def _summarise_groups(ordered: DataFrame, widths: list[int]) -> DataFrame:
    """Return one row per group. Bit p of `places[c]` is set if any member has a character of class c at position p.

    Repartitions explicitly because the input is so small in bytes that Spark would run all the work in one task.
    """
    reversed_classes_sql = (
        f"reverse(slice(classes, 1, {MAX_CHAR_POSITIONS})) AS backwards"
    )
    position_mask_sql = (
        "aggregate(backwards, 0L, (bits, found) -> 2 * bits + int(found = class))"
    )
    class_positions_sql = (
        f"class -> if(getbit({MASK_COLUMNS[0]}, class) = 1, {position_mask_sql}, 0L)"
    )
    members = (
        with_masks(
            repartition_for_compute(
                ordered.selectExpr("*", f"position DIV {NEIGHBOUR_GROUP_SIZE} AS run"),
                "run",
            )
        )
        .selectExpr("*", _CHAR_CLASSES_SQL)
        .selectExpr("*", f"inline(array(struct({reversed_classes_sql})))")
        .selectExpr(
            "*",
            f"transform(sequence(0, {NUM_CHAR_CLASSES - 1}), {class_positions_sql}) AS places",
        )
        .selectExpr(
            "*",
            f"explode(array({', '.join(f'{width}L' for width in widths)})) AS width",
        )
    )
    keys = (
        "width",
        "pool",
        col("length").alias("candidate_length"),
        expr("position DIV width AS node"),
    )
    return members.groupBy(*keys, expr("if(width = 1, name, NULL) AS candidate")).agg(
        *(expr(f"bit_or({mask}) AS any_{mask}") for mask in MASK_COLUMNS),
        *(expr(f"bit_and({mask}) AS all_{mask}") for mask in MASK_COLUMNS),
        expr(
            f"array({', '.join(f'bit_or(places[{char_class}])' for char_class in range(NUM_CHAR_CLASSES))}) AS places"
        ),
    )


def _lcs_filter_sql() -> str:
    """Return a SQL predicate that prunes groups by an upper bound on the longest common subsequence (LCS).

    Matched characters form a common subsequence, and no member's LCS exceeds the LCS with the group's `places`.
    Uses the bit-parallel recurrence of Crochemore et al. (2001). Positions beyond `MAX_CHAR_POSITIONS` count as matched.
    """
    full_mask = f"{2**MAX_CHAR_POSITIONS - 1}L"
    step_sql = f"(open, class) -> ((open + (open & places[class])) | (open & ~places[class])) & {full_mask}"
    unmatched_count_sql = f"bit_count(aggregate(classes, {full_mask}, {step_sql}))"
    return f"greatest(candidate_length, {MAX_CHAR_POSITIONS}) - {unmatched_count_sql} >= {needed()}"
