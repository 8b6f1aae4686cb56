"""Exact top-k search by inner product, with the threshold algorithm (Fagin, Lotem and Naor, 2001).

Candidates and queries are partitioned into blocks of bounded size, and each pair of query block and candidate block
is processed in one call, which sorts the candidates once per dimension. A query scans these lists, descending where
its component is positive and ascending where it is negative, and scores each candidate it visits. The values at the
current depth bound the score of all unseen candidates, so the scan stops once that bound cannot beat the k-th result.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    forall,
    least,
    lit,
    pmod,
    rint,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from tillwise.functions.numbers import is_finite
from tillwise.session import repartition_for_compute, stage

CANDIDATES_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 512
# The first iteration reads this many entries of each sorted list, and every further iteration doubles the depth.
INITIAL_SEARCH_DEPTH = 8

_MAX_LONG = 2**63 - 1


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Convert `vec_id` and `embedding` to `vec_id` and a `vector` of floor(scale * x), integers stored as doubles.

    Rows are dropped if the id, the embedding or a component is null, or if a component is not finite.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    valid_df = embeddings.filter(
        col("vec_id").isNotNull() & forall(scaled, lambda x: is_finite(x))
    )
    vector = transform(scaled, lambda x: rint(x) - (rint(x) > x).cast("double"))
    return valid_df.select(col("vec_id").cast("long"), vector.alias("vector"))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    candidates_per_block: int = CANDIDATES_PER_BLOCK,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's `k` candidates with the highest inner product, or all of them if there are fewer.

    Both inputs are outputs of `quantise`. The result has `query_id`, a 1-based `rank`, `vec_id` and `score`. Ties
    go to the smaller id, and candidates with the query's own id are excluded. Shorter vectors are zero-padded.
    Duplicate candidates are ranked separately. Duplicate queries are deduplicated, but different vectors with the
    same query id each get a ranking. Scores are exact; an error is raised if a returned score overflows 64 bits.
    """
    queries = stage(queries.select("vec_id", "vector").distinct())
    candidates = stage(candidates.select("vec_id", "vector"))
    num_query_blocks = max(1, math.ceil(queries.count() / queries_per_block))
    # At most k duplicates of a row can be ranked, so cap their count to keep them within a block.
    deduped = candidates.groupBy("vec_id", "vector").agg(
        least(count("*"), lit(k)).cast("int").alias("copies")
    )
    num_candidate_blocks = max(1, math.ceil(candidates.count() / candidates_per_block))
    left = _replicate_to_blocks(
        queries,
        "query_block",
        num_query_blocks,
        "candidate_block",
        num_candidate_blocks,
    )
    right = _replicate_to_blocks(
        deduped,
        "candidate_block",
        num_candidate_blocks,
        "query_block",
        num_query_blocks,
    )
    schema = "query_id long, query_key long, vec_id long, score long"
    block_results = left.cogroup(right).applyInArrow(
        lambda lhs, rhs: _search_block(k, lhs, rhs), schema
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "query_key").orderBy(desc("score"), "vec_id")
    )
    top_k = block_results.withColumn("rank", rank).filter(col("rank") <= k)
    overflow = "raise_error(format_string('the score of %d for query %d does not fit 64 bits', vec_id, query_id))"
    score = f"if(abs(score) < {_MAX_LONG}, score, {overflow}) AS score"
    return top_k.selectExpr("query_id", "rank", "vec_id", score)


class SortedLists:
    """A block of candidates, sorted along each dimension in both directions."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        ascending = np.argsort(vectors.T, axis=1).astype(np.int32)
        self._lists = np.stack([ascending, ascending[:, ::-1]])

    def search(
        self, query: np.ndarray, own_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the row indices and scores of the top `k` candidates, and the depth at which the search stopped."""
        dimensions = np.flatnonzero(query) if query.any() else np.array([0])
        weights = query[dimensions].tolist()
        direction = (query[dimensions] > 0).astype(int)
        seen = self._ids == own_id
        rows = scores = np.empty(0, np.int64)
        depth = 0
        while depth < len(self._ids):
            scanned = self._lists[
                direction, dimensions, depth : max(2 * depth, INITIAL_SEARCH_DEPTH)
            ]
            depth += scanned.shape[1]
            previously_seen = seen.copy()
            seen[scanned] = True
            new_rows = np.flatnonzero(seen != previously_seen)
            rows, scores = self._best(
                np.append(rows, new_rows),
                np.append(scores, self._vectors[new_rows] @ query),
                k,
            )
            upper_bound = sum(
                map(
                    int.__mul__,
                    weights,
                    self._vectors[scanned[:, -1], dimensions].tolist(),
                )
            )
            # The comparison is strict because an unseen candidate with an equal score could win the tie-break on id.
            if (len(rows) == k and int(scores[-1]) > upper_bound) or seen.all():
                break
        return rows, scores, depth

    def _best(
        self, rows: np.ndarray, scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        if len(rows) > k:
            top_mask = scores >= np.partition(scores, -k)[-k]
            rows, scores = rows[top_mask], scores[top_mask]
        order = np.lexsort((self._ids[rows], -scores))[:k]
        return rows[order], scores[order]


def _replicate_to_blocks(
    df: DataFrame, block_col: str, n_blocks: int, other_col: str, n_other: int
) -> GroupedData:
    """Hash each row into one of `n_blocks` blocks, and replicate it to all `n_other` blocks of the other side."""
    keyed = df.withColumn("key", xxhash64("vec_id", "vector"))
    keyed = keyed.withColumn(block_col, pmod("key", n_blocks).cast("int"))
    exploded = keyed.withColumn(other_col, explode(sequence(lit(0), lit(n_other - 1))))
    return repartition_for_compute(exploded, "query_block", "candidate_block").groupBy(
        "query_block", "candidate_block"
    )


def _search_block(k: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    results = [np.empty((4, 0), np.int64)]
    if len(queries) and len(candidates):
        width = max(
            1,
            *(
                pc.max(pc.list_value_length(table["vector"])).as_py()
                for table in (queries, candidates)
            ),
        )
        candidates = candidates.take(
            np.repeat(np.arange(len(candidates)), candidates["copies"].to_numpy())
        )
        ids = candidates["vec_id"].to_numpy()
        query_matrix, candidate_matrix = _to_integer_arrays(
            _to_matrix(queries["vector"], width),
            _to_matrix(candidates["vector"], width),
        )
        sorted_lists = SortedLists(ids, candidate_matrix)
        for query_id, key, query in zip(
            queries["vec_id"].to_pylist(), queries["key"].to_pylist(), query_matrix
        ):
            rows, scores, _ = sorted_lists.search(query, query_id, k)
            scores = scores.clip(-_MAX_LONG, _MAX_LONG).astype(np.int64)
            results.append(
                np.stack(
                    [
                        np.full(len(rows), query_id),
                        np.full(len(rows), key),
                        ids[rows],
                        scores,
                    ]
                )
            )
    return pa.table(
        list(np.hstack(results)), names=["query_id", "query_key", "vec_id", "score"]
    )


def _to_integer_arrays(queries: np.ndarray, candidates: np.ndarray) -> list[np.ndarray]:
    """Cast both matrices to int64, or to slower Python integers if an inner product might overflow."""
    max_product = math.prod(
        int(np.abs(matrix).max()) + 1 for matrix in (queries, candidates)
    )
    if queries.shape[1] * max_product < _MAX_LONG:
        return [matrix.astype(np.int64) for matrix in (queries, candidates)]
    return [np.frompyfunc(int, 1, 1)(matrix) for matrix in (queries, candidates)]


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
