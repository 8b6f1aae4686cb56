"""Cores of large near-duplicate clusters: texts known to be mutually linked without pairwise comparison.

Jaccard distance is a metric, so by the triangle inequality two texts are linked if both are within half the maximum
distance of the same shingle set, the cluster's *centroid*. The centroid contains the shingles found in most texts of
one block, so a member differs from it only by its own edits. A poor centroid shrinks the core but never loses a link.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from tillwise.llm.minhash import MinHasher
from tillwise.llm.workspace import Workspace
from tillwise.session import repartition_for_compute


def find_cluster_cores(
    clusters: DataFrame, hasher: MinHasher, threshold: Fraction
) -> DataFrame:
    """Return the `digest`, `copies` and `core` id of each text close to its cluster's centroid.

    `clusters` must also contain `text`, `family`, `blocks` (the family's block count) and `block_no`.
    Each text is compared once, in a task that holds one block and the centroid.
    """
    core_threshold = (1 + threshold) / 2

    def compute_centroid(block: pa.Table) -> pa.Table:
        all_shingles = np.concatenate(
            [hasher.shingles(text.as_py()) for text in block["text"]]
        )
        shingles, doc_freqs = np.unique(all_shingles, return_counts=True)
        centroid = pa.array([shingles[2 * doc_freqs > len(block)].tobytes()])
        return (
            block.select(["family", "blocks"])
            .slice(0, 1)
            .append_column("centre", centroid)
        )

    def filter_core_members(block: pa.Table, centroids: pa.Table) -> pa.Table:
        centroid = np.frombuffer(b"".join(centroids["centre"].to_pylist()), np.int64)
        is_member = [
            _jaccard_similarity(hasher.shingles(text.as_py()), centroid)
            >= core_threshold
            for text in block["text"]
        ]
        return block.select(["digest", "copies", "family"]).filter(
            pa.array(is_member, pa.bool_())
        )

    first_blocks = (
        clusters.filter("block_no = 0")
        .select("family", "blocks", "text")
        .groupBy("family")
    )
    centroids = first_blocks.applyInArrow(
        compute_centroid, "family long, blocks long, centre binary"
    )
    block_centroids = centroids.selectExpr(
        "family", "explode(sequence(0, blocks - 1)) AS block_no", "centre"
    )
    block_keys = "family", "block_no"
    blocks = repartition_for_compute(
        clusters.select(*block_keys, "digest", "copies", "text"), *block_keys
    ).groupBy(*block_keys)
    members = blocks.cogroup(block_centroids.groupBy(*block_keys)).applyInArrow(
        filter_core_members, "digest binary, copies long, family long"
    )
    return members.select("digest", "copies", xxhash64("family").alias("core"))


def compute_intra_core_links(cores: DataFrame, workspace: Workspace) -> DataFrame:
    """For each text in the materialised `cores`, count the other members' rows and use the minimum digest as `root`."""
    totals = workspace.store(
        cores.groupBy("core").agg(
            F.sum("copies").alias("total"), F.min("digest").alias("root")
        )
    )
    return cores.join(totals, "core").selectExpr(
        "digest", "total - copies AS links", "root"
    )


def _jaccard_similarity(shingles: np.ndarray, centroid: np.ndarray) -> Fraction:
    intersection_size = len(np.intersect1d(shingles, centroid, assume_unique=True))
    return Fraction(
        intersection_size, len(shingles) + len(centroid) - intersection_size
    )
