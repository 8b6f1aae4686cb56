"""Line deduplication by an exact set-similarity join.

The join is PPJoin (Xiao, Wang, Lin and Yu, 2008). With each line's words sorted by ascending frequency, two similar
lines must share a word among their first few, their *prefixes*. Lines are joined only on those words, within a length
bucket. A candidate pair is verified only if it passes the length, positional and bitmap filters (Sandes, Teodoro and
Melo, 2017). None of these filters produces false negatives. To handle skew, a `TokenGrid` spreads words that occur in
very many prefixes across many tasks.
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    array_size,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwise.llm import token_grid
from tillwise.llm.corpus import (
    IDENTITY_COLUMNS,
    has_word,
    identity_columns,
    let,
    split_on_whitespace,
    pack_row,
    text_or_empty,
)
from tillwise.llm.line_sketches import (
    HASH_BITS,
    LINE_KEY_COLUMNS,
    min_token_for_count,
    prefix_length,
    sketch_with_spark,
    sketch_with_numpy,
    required_prefix_matches,
    hash_line_words,
)
from tillwise.llm.token_grid import INDEXED, PROBES, TokenGrid, has_role
from tillwise.llm.workspace import Workspace
from tillwise.operators import filter_without_pushdown
from tillwise.session import stage, tuned

# Tuning for the fast path over near-duplicate clusters. Lines that it does not resolve go through the full join.
MIN_CLUSTER_SIZE = 32
CLUSTER_LINES_PER_TASK = 50_000
MAX_NEIGHBOURS = 48

# Ratio between the lower bounds of consecutive length buckets.
LENGTH_BUCKET_RATIO = 1.7

# Bit flag in a posting's `roles` that marks a known duplicate of an earlier line.
FOLLOWS = 4

# Columns that describe each side of a candidate pair.
END = [*LINE_KEY_COLUMNS, "size"]
OTHER_END_COLUMNS = [f"other_{name}" for name in END]
# A line is verified against batches of candidates with roughly this many words in total.
WORDS_PER_TRIAL = 5000

# Hashes are incompressible, so cache compression only wastes time.
_UNCOMPRESSED_CACHE_CONF = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}


def remove_similar_lines(
    docs: DataFrame, threshold: float = 0.8, passes: int = 2, native: bool = True
) -> DataFrame:
    """Remove each line whose word set has a Jaccard similarity of at least `threshold` with an earlier line's.

    Returns every row, with the remaining lines in `text`, plus `n_lines` and `n_removed_lines`. Lines are split on line
    feeds and ordered by `doc_id`, then by position. An earlier line counts as a match even if it is itself removed.

    Lines without words are always kept, and null text stays null. A null id sorts as the largest possible id.
    Different texts with the same id are ordered by hash. Rows with the same id and text are treated as one document
    and get the same result. Long lines are never truncated. Existing `n_lines` and `n_removed_lines` columns are
    overwritten, all other columns are preserved, and empty input gives empty output.

    The join splits the vocabulary into `passes` shards and processes them sequentially. More passes use less disk.
    Only built-in Spark functions are used unless `native` is false, in which case NumPy counts and sorts the words.
    That is faster and gives the same result.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"the threshold must be above 0 and at most 1: {threshold}")
    bar = Fraction(threshold).limit_denominator(10_000)
    with Workspace(docs.sparkSession) as work:
        texts = work.store_bucketed(_get_first_occurrences(docs), *LINE_KEY_COLUMNS)
        lines = _build_line_sketches(docs, texts, bar, native, work)
        known_duplicates = work.store(
            _later_of_matches(_pairs_in_crowds(lines, bar, work), texts, bar)
        )
        flagged_lines = lines.join(
            known_duplicates.withColumn("settled", lit(True)).hint("shuffle_hash"),
            LINE_KEY_COLUMNS,
            "left",
        )
        grid = _build_token_grid(flagged_lines)
        shard_pairs = [
            work.store(
                _prefix_pairs(
                    *_build_postings(flagged_lines, grid, bar, shard, passes), bar
                )
            )
            for shard in range(passes)
        ]
        candidates = (
            reduce(DataFrame.union, shard_pairs)
            .groupBy(*shard_pairs[0].columns)
            .count()
            .filter("count >= needed")
        )
        duplicates = known_duplicates.union(
            _later_of_matches(_orient_pairs(candidates), texts, bar)
        )
        retained_lines = (
            lines.join(duplicates, LINE_KEY_COLUMNS, "left_anti")
            .select("place.*")
            .repartition(*IDENTITY_COLUMNS)
        )
        retained_by_doc = stage(
            retained_lines.groupBy(*IDENTITY_COLUMNS).agg(
                collect_list("line_no").alias("kept")
            )
        )
    return _filter_doc_lines(docs, retained_by_doc)


def _build_line_sketches(
    docs: DataFrame, texts: DataFrame, bar: Fraction, native: bool, work: Workspace
) -> DataFrame:
    """Build and store a sketch of each distinct line. Word hashes are cached only until the sketches are stored."""
    with Workspace(docs.sparkSession) as temp_work, tuned(
        docs.sparkSession, _UNCOMPRESSED_CACHE_CONF
    ):
        if native:
            sketches = sketch_with_spark(temp_work.cache(hash_line_words(texts)), bar)
        else:
            sketches = (
                sketch_with_numpy(docs, texts, bar)
                .drop("line")
                .repartition(*LINE_KEY_COLUMNS)
            )
        return work.store_bucketed(_with_blocking_key(sketches, bar), *LINE_KEY_COLUMNS)


def _get_first_occurrences(docs: DataFrame) -> DataFrame:
    """Return each distinct non-blank line with its first position, `place`. Duplicates are combined map-side."""
    numbered_lines = posexplode(split(text_or_empty(), "\n")).alias("line_no", "line")
    lines = (
        docs.select(*identity_columns(), "text")
        .select(*IDENTITY_COLUMNS, numbered_lines)
        .filter(has_word(col("line")))
    )
    position = struct(*IDENTITY_COLUMNS, "line_no").alias("place")
    occurrences = lines.select(
        xxhash64("line").alias("key"), F.hash("line").alias("tag"), position, "line"
    )
    row_number = F.row_number().over(
        Window.partitionBy(*LINE_KEY_COLUMNS).orderBy("place")
    )
    return occurrences.withColumn("copy", row_number).filter("copy = 1").drop("copy")


def _with_blocking_key(sketches: DataFrame, bar: Fraction) -> DataFrame:
    """Add a blocking key that near-duplicates usually share: two tokens from the start of the prefix's last level.

    The words that near-duplicates share have similar frequencies and sort after each line's `own_words`. The second
    token may be the extra one after the prefix, which is dropped here. A single token would group unrelated lines.
    """
    prefix = F.slice("tokens", 1, prefix_length(col("size"), bar))
    truncated = sketches.withColumnRenamed("prefix", "tokens").withColumn(
        "prefix", prefix
    )
    last_level = f"element_at(prefix, -1) & {-(2**HASH_BITS)}"
    last_level_start = (
        f"array_position(sort_array(prefix || array({last_level})), {last_level})"
    )
    with_own_words = truncated.selectExpr("*", f"{last_level_start} - 1 AS own_words")
    return with_own_words.selectExpr(
        "*", "xxhash64(slice(tokens, own_words + 1, 2)) AS crowd"
    ).drop("tokens")


def _passes_pair_filters(bar: Fraction) -> Column:
    """Return a predicate that applies the length and bitmap filters to lines `a` and `b` at Jaccard threshold `bar`.

    Each word flips one bit, so the Hamming distance between two bitmaps is at most the number of differing words.
    """
    numerator = bar.numerator
    denominator = bar.denominator
    distance_bound = f"(a.size + b.size) * {denominator - numerator}"
    folded_xor = "a.bits ^ b.bits"
    upper_xor = "a.upper_bits ^ b.upper_bits"
    return expr(
        f"""bit_count({folded_xor}) * {denominator + numerator} <= {distance_bound}
        AND least(a.size, b.size) * {denominator} >= greatest(a.size, b.size) * {numerator}
        AND coalesce(bit_count({upper_xor}) + bit_count({folded_xor} ^ {upper_xor}), 0) * {denominator + numerator} <= {distance_bound}"""
    )


def _select_pair_columns(joined: DataFrame, *further: Column) -> DataFrame:
    other_cols = (
        col(f"b.{name}").alias(alias) for name, alias in zip(END, OTHER_END_COLUMNS)
    )
    return joined.select(*(f"a.{name}" for name in END), *other_cols, *further)


def _pairs_in_crowds(lines: DataFrame, bar: Fraction, work: Workspace) -> DataFrame:
    """Pair each line in a cluster with two earlier lines: its nearest recent neighbour and the least edited line.

    One earlier match is enough to mark a duplicate, and the full join never compares known duplicates with each other.
    """
    sketch = struct("place", *LINE_KEY_COLUMNS, "size", "bits", "upper_bits")
    keyed_lines = lines.select("crowd", "own_words", sketch.alias("a"))
    clusters = work.store(
        keyed_lines.groupBy("crowd").count().filter(col("count") >= MIN_CLUSTER_SIZE)
    )
    salted_window = Window.partitionBy(
        "crowd", pmod("a.key", ceil(col("count") / CLUSTER_LINES_PER_TASK))
    ).orderBy("a.place")
    neighbours = collect_list("a").over(salted_window.rowsBetween(-MAX_NEIGHBOURS, -1))
    representative = F.min(struct("own_words", "a.size", "a")).over(
        salted_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    members = keyed_lines.join(clusters, "crowd").select(
        "a", neighbours.alias("before"), representative.alias("central")
    )
    nearest = "array_min(transform(before, b -> (bit_count(a.bits ^ b.bits) AS distance, b AS b))).b"
    candidates = members.selectExpr(
        "a", f"explode(array_distinct(array({nearest}, central.a))) AS b"
    )
    return _select_pair_columns(candidates.filter(_passes_pair_filters(bar)))


def _build_token_grid(flagged_lines: DataFrame) -> TokenGrid:
    """Fit the grid to prefix tokens, skipping words too rare in the corpus to be frequent in prefixes."""
    postings = flagged_lines.select(
        col("settled").isNull().alias("probes"), explode("prefix").alias("token")
    )
    return TokenGrid.fitted_to(
        postings.filter(col("token") >= min_token_for_count(token_grid.LINES_PER_BAND))
    )


def _build_postings(
    flagged_lines: DataFrame, grid: TokenGrid, bar: Fraction, shard: int, n_shards: int
) -> tuple[DataFrame, ...]:
    """Return the probe-side and index-side postings, with a row per line and prefix token in one vocabulary shard.

    Most indexed postings also probe, so both sides reuse one shuffle. The join key includes the length bucket, so
    lines of very different lengths are never joined. A known duplicate appears only on the index side, and carries its
    `order` so that it is paired only with lines that may come after it.
    """
    tokens = posexplode(F.slice("prefix", 1, greatest("n_probing", "n_indexed"))).alias(
        "position", "token"
    )
    postings = (
        _explode_length_buckets(flagged_lines, bar)
        .select("*", "place.order", tokens)
        .filter(pmod("token", n_shards) == shard)
    )
    roles = f"if(n_probing > 0, {PROBES}, 0) | if(position < n_indexed, {INDEXED}, 0) | if(settled, {FOLLOWS}, 0)"
    tiled = grid.tiled(postings.withColumn("roles", expr(roles)))
    partitioned = _repartition_by_token(
        tiled.withColumn("token", F.hash("token", "length_class"))
    )
    flags = {
        "probes": has_role(PROBES),
        "indexed": has_role(INDEXED),
        "follows": has_role(FOLLOWS),
    }
    # Ordinary filters would be pushed below the exchange, resulting in two shuffles.
    return tuple(
        filter_without_pushdown(partitioned.withColumns(flags), side)
        for side in ("probes", "indexed")
    )


def _repartition_by_token(postings: DataFrame) -> DataFrame:
    """Repartition postings by token. Each shuffled column takes eight bytes, so narrow columns are bit-packed."""
    wide_cols = "key", "order", "bits", "upper_bits"
    packed = postings.selectExpr(
        *wide_cols,
        "shiftleft(bigint(token), 32) | size AS token_size",
        "shiftleft(bigint(tag), 32) | position * 8L | roles AS tag_position_roles",
    )
    token = shiftright("token_size", 32)
    unpacked_cols = {
        "token": token,
        "size": expr(f"token_size & {2**32 - 1}"),
        "tag": expr("int(shiftright(tag_position_roles, 32))"),
        "position": expr(f"shiftright(tag_position_roles & {2**32 - 1}, 3)"),
        "roles": expr("tag_position_roles & 7"),
    }
    return (
        packed.repartition(token)
        .withColumns(unpacked_cols)
        .select(*wide_cols, *unpacked_cols)
    )


def _length_bucket(size: Column) -> Column:
    return floor(log(LENGTH_BUCKET_RATIO, size))


def _explode_length_buckets(flagged_lines: DataFrame, bar: Fraction) -> DataFrame:
    """Return a row for each length bucket a line could match in, with its probe and index prefix lengths there.

    A line probes only in its own bucket. When neither line is a known duplicate, the shorter one is indexed. The longer
    the other line, the larger the required overlap and the fewer tokens can pass the positional filter.
    """
    size = col("size")
    is_duplicate = col("settled")
    numerator = bar.numerator
    denominator = bar.denominator
    min_size = when(is_duplicate, ceil(size * numerator / denominator)).otherwise(size)
    buckets = sequence(
        _length_bucket(min_size), _length_bucket(floor(size * denominator / numerator))
    )
    exploded = flagged_lines.select(
        "*", posexplode(buckets).alias("classes_up", "length_class")
    )
    other_size = greatest(min_size, floor(F.pow(LENGTH_BUCKET_RATIO, "length_class")))
    n_indexed = (
        size
        - ceil((size + other_size) * numerator / (numerator + denominator))
        + required_prefix_matches(size)
    )
    n_probing = when(
        is_duplicate.isNull() & (col("classes_up") == 0), F.size("prefix")
    ).otherwise(0)
    return exploded.withColumns(
        {"n_probing": n_probing, "n_indexed": n_indexed.cast("int")}
    )


def _prefix_pairs(probes: DataFrame, index: DataFrame, bar: Fraction) -> DataFrame:
    """Return pairs of a probe line `a` and an indexed line `b` that pass all filters, one row per matching token."""
    ordering_filter = expr(
        "if(b.follows, b.order <= a.order, b.size < a.size OR b.size = a.size AND b.key < a.key)"
    )
    required_matches = required_prefix_matches(least("a.size", "b.size"))
    max_overlap = (
        expr("least(a.size - a.position, b.size - b.position)") + required_matches - 1
    )
    positional_filter = (
        max_overlap * (bar.numerator + bar.denominator)
        >= expr("a.size + b.size") * bar.numerator
    )
    join_condition = (
        expr("a.token = b.token")
        & _passes_pair_filters(bar)
        & ordering_filter
        & positional_filter
    )
    min_matches = least(required_matches, floor(col("a.size") * float(bar))).alias(
        "needed"
    )
    removable_flags = expr("a.order >= b.order AS may_go"), expr(
        "b.order >= a.order AND NOT b.follows AS other_may_go"
    )
    return _select_pair_columns(
        probes.alias("a").join(index.alias("b"), join_condition),
        min_matches,
        *removable_flags,
    )


def _orient_pairs(pairs: DataFrame) -> DataFrame:
    """Orient each pair so the line that a match would remove comes first. For equal ids, that may be either line."""
    left_cols = ", ".join(END)
    right_cols = ", ".join(OTHER_END_COLUMNS)
    stack_expr = f"stack(2, may_go, {left_cols}, {right_cols}, other_may_go, {right_cols}, {left_cols}) AS (may_go, {left_cols}, {right_cols})"
    return pairs.selectExpr(stack_expr).filter("may_go").drop("may_go")


def _build_verification_batches(pairs: DataFrame) -> DataFrame:
    """Split pairs into batches keyed by `trial`: one row for the line to verify, plus a bounded set of candidates."""
    cumulative_window = (
        Window.partitionBy(*LINE_KEY_COLUMNS)
        .orderBy(*OTHER_END_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    batch_id = f"words DIV {WORDS_PER_TRIAL}"
    is_batch_start = (
        f"words = other_size OR (words - other_size) DIV {WORDS_PER_TRIAL} < {batch_id}"
    )
    target = struct(*END)
    candidate = struct(
        *(col(name).alias(alias) for name, alias in zip(OTHER_END_COLUMNS, END))
    )
    batch_lines = when(expr(is_batch_start), array(target, candidate)).otherwise(
        array(candidate)
    )
    with_running_total = pairs.withColumn(
        "words", F.sum("other_size").over(cumulative_window)
    )
    return with_running_total.select(
        struct(*LINE_KEY_COLUMNS, expr(batch_id).alias("batch")).alias("trial"),
        inline(batch_lines),
    )


def _later_of_matches(pairs: DataFrame, texts: DataFrame, bar: Fraction) -> DataFrame:
    """Verify pairs by exact Jaccard similarity, and return the key of each left line that matches an earlier line.

    One match is enough, so each batch short-circuits on its first match.
    """
    with_text = (
        _build_verification_batches(pairs)
        .hint("shuffle_hash")
        .join(texts, LINE_KEY_COLUMNS)
        .repartition("trial")
    )
    line_struct = struct("place", "size", "line")
    is_target = expr("key = trial.key AND tag = trial.tag")
    batches = with_text.groupBy("trial").agg(
        collect_list(when(is_target, line_struct))[0].alias("tried"),
        collect_list(when(~is_target, line_struct)).alias("others"),
    )

    def is_earlier_match(target_words: Column, candidate: Column) -> Column:
        union_size = F.size(
            array_remove(
                array_union(target_words, split_on_whitespace(candidate.line)), ""
            )
        ).cast("long")
        total_size = col("tried.size") + candidate.size
        is_similar = (
            union_size * (bar.numerator + bar.denominator)
            <= total_size * bar.denominator
        )
        return (candidate.place < col("tried.place")) & is_similar

    is_duplicate = let(
        split_on_whitespace(col("tried.line")),
        lambda words: exists(
            "others", lambda candidate: is_earlier_match(words, candidate)
        ),
    )
    return batches.filter(is_duplicate).select("trial.key", "trial.tag").distinct()


def _filter_doc_lines(docs: DataFrame, retained_by_doc: DataFrame) -> DataFrame:
    rows = docs.select(pack_row(), *identity_columns()).join(
        retained_by_doc.hint("shuffle_hash"), IDENTITY_COLUMNS, "left"
    )
    rows = rows.select(
        "row", "kept", split(col("row.text").cast("string"), "\n").alias("lines")
    )
    blank_line_nos = array_compact(
        transform("lines", lambda line, line_no: when(~has_word(line), line_no))
    )
    rows = rows.withColumn(
        "kept", sort_array(concat(coalesce("kept", array()), blank_line_nos))
    )
    text = array_join(transform("kept", lambda line_no: col("lines")[line_no]), "\n")
    n_lines, n_retained = (
        coalesce(array_size(name), lit(0)).cast("long") for name in ("lines", "kept")
    )
    row = col("row").withField("text", text).withField("n_lines", n_lines)
    return rows.select(
        row.withField("n_removed_lines", n_lines - n_retained).alias("row")
    ).select("row.*")
