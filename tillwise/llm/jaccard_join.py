"""Near-duplicate detection: a Jaccard similarity join on word shingles with Bayesian candidate pruning.

1. Deduplicate identical texts, keeping one MinHash signature each. Texts that match in an LSH band are candidates.
2. Compare each candidate pair's signatures a few values at a time. Prune the pair once the posterior probability
   that it meets the threshold falls below the tolerance.
3. Fetch only the texts in surviving pairs and verify them by intersecting their shingle sets.

Pairs are generated only within tiles. Each tile emits a count and one edge per text, so a large near-duplicate
cluster is spread across many tasks and its pairs are never materialised. Texts in a cluster's core are verified
against its centroid instead of each other, so their cost is linear in the size of the core.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from tillwise.llm.components import connected_components
from tillwise.llm.corpus import text_digest, doc_sort_key, pack_row, text_or_empty
from tillwise.llm.crowd_cores import find_cluster_cores, compute_intra_core_links
from tillwise.llm.minhash import MinHasher, signature_matrix
from tillwise.llm.tiles import (
    map_tiles,
    iter_pair_batches,
    get_tile_offsets,
    tile_columns,
)
from tillwise.llm.workspace import Workspace
from tillwise.session import stage

TEXTS_PER_BLOCK = 256
SHINGLES_PER_BLOCK = 400_000
# Minimum blocks in a candidate group (`family`) to search for a core. Below this, comparing all blocks is cheaper.
LARGE_BUCKET_BLOCKS = 3

_COLUMN_BATCH_SIZE = 8192


def similarity_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    tolerance: float = 1e-6,
    texts_per_block: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Cluster documents by linking those whose `width`-word shingle sets have Jaccard similarity >= `threshold`.

    Returns one row per input row: `doc_id`, `class_id` (the smallest id in its connected component), `n_links` (the
    number of other rows linked to it), `is_first` (whether its id and text match the cluster's first document), and
    the text's `digest`. Every link is verified. The false negative rate is about 1 in 100,000 for pairs exactly at
    the threshold, and much lower for more similar pairs.

    A text with fewer than `width` words is a single shingle, so null texts and texts without words link only to each
    other. Duplicate rows are linked to each other. Null ids sort last, so `class_id` is null only if every id in the
    cluster is null. Ties between different texts with the same id are broken by the smallest digest. Texts are never
    truncated, other columns are not read, and empty input produces
    empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"the threshold must be above 0 and at most 1: {threshold}")
    hasher = MinHasher(width, threshold, tolerance)
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    text = text_or_empty().cast("binary")
    keyed_docs = docs.select(
        "doc_id", text_digest(text).alias("digest"), text.alias("text")
    )
    with Workspace(docs.sparkSession) as workspace:
        rows = workspace.store(_compute_signatures(keyed_docs, hasher))
        texts = workspace.store(_distinct_texts(rows))
        candidates = workspace.store(_find_lsh_candidates(texts, hasher, workspace))
        candidate_texts = workspace.store(_get_candidate_texts(keyed_docs, candidates))
        large_clusters = _assign_blocks(candidates, texts_per_block, workspace).filter(
            col("blocks") >= LARGE_BUCKET_BLOCKS
        )
        cores = workspace.store(
            find_cluster_cores(
                large_clusters.join(candidate_texts, "digest"), hasher, exact_threshold
            )
        )
        candidates = workspace.store(
            _assign_blocks(_with_cores(candidates, cores), texts_per_block, workspace)
        )
        partner_blocks = workspace.store(
            _find_partner_blocks(candidates, hasher, 4 * texts_per_block, workspace)
        )
        verified_links = _compute_verified_links(
            partner_blocks, candidates, candidate_texts, hasher, exact_threshold
        )
        links = workspace.store(
            verified_links.union(compute_intra_core_links(cores, workspace))
        )
        roots = connected_components(
            links.filter("root < digest").selectExpr("digest AS node", "root"),
            workspace,
        )
        return stage(
            _label_rows(
                rows, workspace.store(_label_texts(texts, links, roots)), workspace
            )
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the row with the smallest id in each `similarity_classes` cluster, unchanged. Duplicates are kept once."""
    representatives = (
        similarity_classes(docs, **options)
        .filter("is_first")
        .select(*_doc_order_columns(), "digest")
        .distinct()
    )
    rows = docs.select(
        pack_row(), *_doc_order_columns(), text_digest(text_or_empty()).alias("digest")
    ).dropDuplicates(representatives.columns)
    return rows.join(representatives, representatives.columns, "left_semi").select(
        "row.*"
    )


def _doc_order_columns() -> list[Column]:
    return [doc_sort_key(), col("doc_id").isNull().alias("no_id")]


def _compute_signatures(keyed_docs: DataFrame, hasher: MinHasher) -> DataFrame:
    @arrow_udf("shingles long, signature binary")
    def compute_minhash(texts: pa.Array) -> pa.Array:
        shingle_sets = (hasher.shingles(text.as_py()) for text in texts)
        records = [
            (len(shingles), hasher.signature(shingles)) for shingles in shingle_sets
        ]
        return pa.array(
            records, pa.struct({"shingles": pa.int64(), "signature": pa.binary()})
        )

    return keyed_docs.withColumn("signed", compute_minhash("text")).select(
        "doc_id", "digest", "signed.*"
    )


def _distinct_texts(rows: DataFrame) -> DataFrame:
    first_doc = F.min(struct(*_doc_order_columns(), "digest", "doc_id")).alias("first")
    signature_columns = (
        any_value(name).alias(name) for name in ("shingles", "signature")
    )
    texts = rows.groupBy("digest").agg(
        count("*").alias("copies"), first_doc, *signature_columns
    )
    return texts.withColumn("number", xxhash64("digest"))


def _find_lsh_candidates(
    texts: DataFrame, hasher: MinHasher, workspace: Workspace
) -> DataFrame:
    """Return texts that share an LSH bucket, with their shared `buckets` and the lowest `number` in them as `family`."""
    band_bytes = 2 * hasher.band_length
    bucket_keys = (
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(hasher.bands)
    )
    entries = texts.select(
        "number", posexplode(array(*bucket_keys)).alias("band", "bucket")
    )
    bucket_stats = entries.groupBy("bucket").agg(
        count("*").alias("size"), F.min("number").alias("lowest")
    )
    collisions = entries.join(
        workspace.store(bucket_stats.filter("size > 1")), "bucket"
    )
    buckets = collect_list(struct("band", "bucket", "size")).alias("buckets")
    return texts.join(
        collisions.groupBy("number").agg(buckets, F.min("lowest").alias("family")),
        "number",
    )


def _get_candidate_texts(keyed_docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the `text` of each candidate. Duplicates are combined map-side, before the shuffle."""
    return (
        keyed_docs.groupBy("digest")
        .agg(any_value("text").alias("text"))
        .join(candidates, "digest", "left_semi")
    )


def _with_cores(candidates: DataFrame, cores: DataFrame) -> DataFrame:
    """Add each text's `core`, if any. Each core becomes its own `family`, so the remaining texts span few blocks."""
    joined = candidates.join(cores.select("digest", "core"), "digest", "left")
    return joined.withColumn("family", coalesce("core", "family"))


def _assign_blocks(
    candidates: DataFrame, texts_per_block: int, workspace: Workspace
) -> DataFrame:
    """Hash-partition each `family` into bounded blocks. Near-duplicates share a family, so few block pairs have links."""
    n_blocks = ceil(
        greatest(count("*") / texts_per_block, F.sum("shingles") / SHINGLES_PER_BLOCK)
    )
    with_block_count = candidates.join(
        workspace.store(candidates.groupBy("family").agg(n_blocks.alias("blocks"))),
        "family",
    )
    with_block_no = with_block_count.withColumn("block_no", pmod("number", "blocks"))
    return with_block_no.withColumn("block", xxhash64("family", "block_no"))


def _find_partner_blocks(
    candidates: DataFrame, hasher: MinHasher, part_size: int, workspace: Workspace
) -> DataFrame:
    """Prune pairs by signature only, and return the blocks where each text has a surviving match outside its core.

    The largest core in a large bucket is split into *inner* parts, compared only with the other texts' *outer* parts.
    """
    entries = candidates.select(
        "digest", "number", "block", "core", "signature", inline("buckets")
    )
    core_sizes = (
        entries.filter(f"core IS NOT NULL AND size > {part_size}")
        .groupBy("bucket", "core")
        .count()
    )
    largest_cores = workspace.store(
        core_sizes.groupBy("bucket").agg(
            F.max(struct("count", "core")).alias("largest")
        )
    )
    is_inner = expr("core <=> largest.core AND core IS NOT NULL")
    n_inner = expr("coalesce(largest.count, 0)")
    n_inner_parts = ceil(n_inner / part_size)
    n_outer_parts = ceil((col("size") - n_inner) / part_size)
    own_part = when(is_inner, n_outer_parts).otherwise(0) + pmod(
        "number", when(is_inner, n_inner_parts).otherwise(n_outer_parts)
    )
    other_parts = sequence(
        lit(0), n_outer_parts + when(is_inner, 0).otherwise(n_inner_parts) - 1
    )
    replicated = (
        entries.join(largest_cores, "bucket", "left")
        .filter(n_outer_parts > 0)
        .withColumn("other", explode(other_parts))
    )
    tile_cols = tile_columns(col("bucket"), own_part, col("other"))
    tiles = replicated.select(
        *tile_cols, "digest", "band", "block", "core", "signature"
    )
    return map_tiles(
        tiles, partial(_prune_by_signature, hasher), "digest binary, partner_block long"
    ).distinct()


def _iter_cross_core_pairs(tiles: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of pairs, excluding pairs in the same core. A text without a core is treated as a singleton core."""
    cores = pc.coalesce(tiles["core"], pa.array(np.arange(len(tiles)))).to_numpy()
    for left, right in iter_pair_batches(tiles):
        is_cross_core = cores[left] != cores[right]
        yield left[is_cross_core], right[is_cross_core]


def _prune_by_signature(hasher: MinHasher, tiles: pa.Table) -> pa.Table:
    signatures = signature_matrix(tiles["signature"].to_pylist())
    bands = tiles["band"].to_numpy()
    blocks, block_indices = np.unique(tiles["block"].to_numpy(), return_inverse=True)
    encoded_pairs = []
    for left, right in _iter_cross_core_pairs(tiles):
        is_first_band = hasher.first_shared_band(signatures, left, right) == bands[left]
        left, right = hasher.survivors(
            signatures, left[is_first_band], right[is_first_band]
        )
        encoded_pairs.append(
            np.union1d(
                left * len(blocks) + block_indices[right],
                right * len(blocks) + block_indices[left],
            )
        )
    row_indices, partner_indices = np.divmod(
        np.unique(np.concatenate(encoded_pairs)), len(blocks)
    )
    return pa.table(
        {
            "digest": tiles["digest"].take(row_indices),
            "partner_block": blocks[partner_indices],
        }
    )


def _compute_verified_links(
    partner_blocks: DataFrame,
    candidates: DataFrame,
    candidate_texts: DataFrame,
    hasher: MinHasher,
    bar: Fraction,
) -> DataFrame:
    """For each text and tile, return the number of linked rows and the smallest digest in its connected component."""
    to_verify = partner_blocks.join(candidates, "digest").join(
        candidate_texts, "digest"
    )
    tile_cols = tile_columns(lit(0), col("block"), col("partner_block"))
    tiles = to_verify.select(
        *tile_cols, "digest", "copies", "core", "signature", "text"
    )
    return map_tiles(
        tiles,
        partial(_verify_tiles, hasher, bar),
        "digest binary, links long, root binary",
    )


def _verify_tiles(hasher: MinHasher, bar: Fraction, tiles: pa.Table) -> pa.Table:
    link_counts = np.zeros(len(tiles), np.int64)
    roots = np.arange(len(tiles))
    for start, end in pairwise(get_tile_offsets(tiles)):
        tile = tiles.slice(start, end - start)
        adjacency = _build_adjacency_matrix(hasher, bar, tile)
        link_counts[start:end] = adjacency @ tile["copies"].to_numpy()
        roots[start:end] = start + _find_component_roots(
            adjacency, tile["digest"].to_pylist()
        )
    return pa.table(
        {
            "digest": tiles["digest"],
            "links": link_counts,
            "root": tiles["digest"].take(roots),
        }
    ).filter(link_counts > 0)


def _build_adjacency_matrix(
    hasher: MinHasher, bar: Fraction, tile: pa.Table
) -> np.ndarray:
    """Build a tile's adjacency matrix. Recomputing the surviving pairs is cheaper than shuffling them."""
    signatures = signature_matrix(tile["signature"].to_pylist())
    is_candidate = np.zeros((len(tile), len(tile)), bool)
    for left, right in _iter_cross_core_pairs(tile):
        is_candidate[hasher.survivors(signatures, left, right)] = True
    shingle_sets = [hasher.shingles(text.as_py()) for text in tile["text"]]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    intersections = _intersection_sizes(shingle_sets)
    return (is_candidate | is_candidate.T) & (
        intersections * bar.denominator
        >= (sizes[:, None] + sizes - intersections) * bar.numerator
    )


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes. Only elements in multiple sets are counted, so ignore the diagonal."""
    set_indices = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    _, element_indices, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    columns = np.where(is_shared, np.cumsum(is_shared) - 1, -1)[element_indices]
    n_columns = int(is_shared.sum())
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, n_columns, _COLUMN_BATCH_SIZE):
        in_batch = (columns >= start) & (columns < start + _COLUMN_BATCH_SIZE)
        incidence = np.zeros(
            (len(sets), min(_COLUMN_BATCH_SIZE, n_columns - start)), np.float32
        )
        incidence[set_indices[in_batch], columns[in_batch] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def _find_component_roots(adjacency: np.ndarray, digests: list[bytes]) -> np.ndarray:
    """For each row, return the index of the row with the smallest digest in its connected component."""
    roots = np.full(len(digests), -1)
    for root in sorted(range(len(digests)), key=digests.__getitem__):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _label_texts(texts: DataFrame, links: DataFrame, roots: DataFrame) -> DataFrame:
    link_counts = links.groupBy("digest").agg(F.sum("links").alias("links"))
    joined = texts.join(link_counts, "digest", "left").join(
        roots.withColumnRenamed("node", "digest"), "digest", "left"
    )
    links = "coalesce(links, 0) + copies - 1 AS links"
    return joined.selectExpr("digest", "first", "coalesce(root, digest) AS root", links)


def _label_rows(rows: DataFrame, texts: DataFrame, workspace: Workspace) -> DataFrame:
    representatives = workspace.store(
        texts.groupBy("root").agg(F.min("first").alias("first"))
    )
    return (
        rows.join(texts.drop("first"), "digest")
        .join(representatives, "root")
        .selectExpr(
            "doc_id",
            "first.doc_id AS class_id",
            "links AS n_links",
            "first.doc_id <=> doc_id AND first.digest = digest AS is_first",
            "digest",
        )
    )
