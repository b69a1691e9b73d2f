"""Exact near-duplicate search over embeddings, using tiled int8 dot products to prune candidate pairs.

A unit vector u is quantised as ``scale * codes + r`` with int8 codes and a known ``error = |r|``. For any two,

    |u.v - scale_u * scale_v * (codes_u . codes_v)| <= error_u + error_v + error_u * error_v

by the Cauchy-Schwarz inequality. Only pairs whose upper bound reaches the threshold are recomputed in double
precision, so there are no false negatives or false positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, pmod, size, xxhash64

from hazeline.llm.arrays import local_connected_components
from hazeline.llm.components import connected_components, with_component
from hazeline.session import get_cpu_bound_partition_count
from hazeline.sources.workspace import broadcast_if_small, materialize, scratch_tables

# Vectors per tile side, chosen so that a tile's dot products fit in the CPU cache.
_TILE = 512

# Maximum vector dimension for which float32 represents dot products of int8 codes exactly.
_EXACT_IN_FLOAT32 = 2**24 // 127**2

# Tolerance for rounding error in the few float32 operations that apply the scales and bounds.
_ROUNDING = 1e-5

# To bound disk usage, block pairs are processed in batches that shuffle at most twice this many copies of each vector.
_PARTNERS_PER_WAVE = 16


@dataclass(frozen=True)
class Quantised:
    """Double-precision vectors with the int8 codes, scales and quantisation error bounds of their unit vectors."""

    values: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantised":
        """Quantise finite, non-zero vectors."""
        # Scaling by a power of two preserves cosine similarity and prevents overflow or underflow when squaring.
        values = np.ldexp(
            vectors.astype(np.float64),
            -np.frexp(np.abs(vectors).max(1, keepdims=True))[1],
        )
        norms = np.linalg.norm(values, axis=1)
        unit_vectors = values / norms[:, None]
        scales = (np.abs(unit_vectors).max(1) / 127).astype(np.float32)
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        errors = np.linalg.norm(
            unit_vectors - codes * scales[:, None].astype(np.float64), axis=1
        )
        return cls(values, norms, codes, scales, errors.astype(np.float32))


def possible_links(
    left: Quantised, right: Quantised, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs in a tile whose cosine similarity upper bound is at least ``threshold``."""
    # NumPy has no fast integer matrix multiplication, so cast the codes to a float type that keeps the result exact.
    exact_dtype = np.float32 if left.codes.shape[1] <= _EXACT_IN_FLOAT32 else np.float64
    products = left.codes.astype(exact_dtype) @ right.codes.astype(exact_dtype).T
    products *= right.scales
    cutoffs = threshold - _ROUNDING - left.errors
    rows = np.flatnonzero(
        products.max(1) * left.scales + (1 + left.errors) * right.errors.max()
        >= cutoffs
    )
    upper_bounds = products[rows] * left.scales[rows, None] + np.outer(
        1 + left.errors[rows], right.errors
    )
    matched_rows, columns = np.nonzero(upper_bounds >= cutoffs[rows, None])
    return rows[matched_rows], columns


def _find_tile_edges(
    left: Quantised, right: Quantised, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    rows, columns = possible_links(left, right, threshold)
    if left is right:
        rows, columns = rows[rows < columns], columns[rows < columns]
    is_match = np.zeros(len(rows), bool)
    for start in range(0, len(rows), _TILE):
        i = rows[start : start + _TILE]
        j = columns[start : start + _TILE]
        cosines = np.einsum("ij,ij->i", left.values[i], right.values[j]) / (
            left.norms[i] * right.norms[j]
        )
        is_match[start : start + _TILE] = cosines >= threshold
    return rows[is_match], columns[is_match]


def _iter_tiles(
    vectors: np.ndarray, rows: np.ndarray
) -> Iterator[tuple[np.ndarray, Quantised]]:
    for start in range(0, len(rows), _TILE):
        yield rows[start : start + _TILE], Quantised.of(
            vectors[rows[start : start + _TILE]]
        )


def _compare_blocks(block_pair: pa.Table, threshold: float) -> pa.Table:
    """Compare two blocks, or one with itself; return each matched vector's match count and local cluster root id."""
    ids = block_pair["vec_id"].to_numpy()
    copies = block_pair["copies"].to_numpy()
    vectors = (
        block_pair["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    )
    order = np.argsort(ids)
    is_right_block = block_pair["is_guest"].to_numpy()[order]
    left_tiles = list(_iter_tiles(vectors, order[~is_right_block]))
    if block_pair["distance"][0].as_py():
        tile_pairs = product(left_tiles, _iter_tiles(vectors, order[is_right_block]))
    else:
        tile_pairs = (
            (first, second)
            for index, first in enumerate(left_tiles)
            for second in left_tiles[index:]
        )
    n_links = np.zeros(len(ids), np.int64)
    cluster = np.argsort(order)
    for (left_rows, left), (right_rows, right) in tile_pairs:
        rows, columns = _find_tile_edges(left, right, threshold)
        a, b = left_rows[rows], right_rows[columns]
        np.add.at(n_links, a, copies[b])
        np.add.at(n_links, b, copies[a])
        if (cluster[a] != cluster[b]).any():
            cluster = local_connected_components(len(ids), cluster[a], cluster[b])[
                cluster
            ]
    return pa.table(
        {"vec_id": ids, "n_links": n_links, "root": ids[order[cluster]]}
    ).filter(n_links > 0)


def _build_block_pairs(blocks: DataFrame, min_dist: int, max_dist: int) -> DataFrame:
    """Replicate rows to pair each block with those at ring distance ``min_dist`` to ``max_dist`` in both directions."""
    rows = blocks.selectExpr(
        "*", f"explode(sequence({min_dist}, {max_dist})) AS distance"
    ).filter("2 * distance <= n_blocks")
    rows = rows.selectExpr(
        "*", "explode(if(distance = 0, array(false), array(false, true))) AS is_guest"
    )
    rows = rows.withColumn(
        "host", expr("pmod(block - if(is_guest, distance, 0), n_blocks)")
    )
    return rows.filter("2 * distance < n_blocks OR host < distance").drop(
        "block", "n_blocks"
    )


def _is_valid_vector(vector_col: str) -> str:
    is_finite = f"forall({vector_col}, x -> coalesce(abs(x) < double('inf'), false))"
    return f"{is_finite} AND exists({vector_col}, x -> x != 0)"


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    vector_col: str = "embedding",
    block_values: int = 1 << 19,
) -> DataFrame:
    """Match vectors with cosine similarity of at least ``threshold``; return ``vec_id, n_links, component_id, kept``.

    ``n_links`` counts a vector's direct matches, ``component_id`` is the smallest ``vec_id`` in its connected
    component, and ``kept`` flags the vector with that id. Vectors that are null, empty, zero or contain a null or
    non-finite value match nothing, and vectors of different dimensions never match. Rows with a null ``vec_id`` are
    dropped, rows are deduplicated by ``vec_id`` (keeping the greatest vector), and other columns are ignored.

    Exact duplicates are merged first. The distinct vectors are hashed into blocks of up to ``block_values`` elements,
    and a task compares two blocks at a time, which bounds its memory. Matching pairs are never shuffled, regardless
    of cluster size. As in any exact search, compute cost is quadratic in the number of distinct vectors.
    """
    if not -1 <= threshold < 1:
        raise ValueError("the threshold must be at least -1 and below 1")
    spark = vectors.sparkSession
    with scratch_tables(spark) as checkpoint:
        rows = vectors.filter("vec_id IS NOT NULL").select(
            col("vec_id").cast("long"), col(vector_col).alias("vector")
        )
        rows = rows.groupBy("vec_id").agg(F.max("vector").alias("vector"))
        digest = f"if({_is_valid_vector('vector')}, unhex(sha2(to_json(vector), 256)), NULL) AS digest"
        rows = checkpoint(rows.selectExpr("*", digest))
        dedup_aggs = (
            F.min("vec_id").alias("vec_id"),
            count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
        distinct = rows.filter("digest IS NOT NULL").groupBy("digest").agg(*dedup_aggs)
        distinct = checkpoint(distinct.withColumn("width", size("vector")))
        blocks_for_memory = f"count(*) * greatest(width, 32) / {block_values}"
        blocks_for_parallelism = f"least(count(*) / {_TILE}, sqrt({2 * get_cpu_bound_partition_count(spark)}))"
        n_blocks = expr(
            f"ceil(greatest({blocks_for_memory}, {blocks_for_parallelism})) AS n_blocks"
        )
        block_counts = checkpoint(distinct.groupBy("width").agg(n_blocks))
        max_blocks, total_blocks = (
            n or 1
            for n in block_counts.agg(F.max("n_blocks"), F.sum("n_blocks")).first()
        )
        blocks = distinct.drop("digest").join(broadcast_if_small(block_counts), "width")
        blocks = blocks.withColumn("block", pmod(xxhash64("vec_id"), "n_blocks"))

        def compare(block_pair: pa.Table) -> pa.Table:
            return _compare_blocks(block_pair, threshold)

        matches, pair_key = None, ("width", "host", "distance")
        for min_dist in range(0, max_blocks // 2 + 1, _PARTNERS_PER_WAVE):
            pairs = _build_block_pairs(
                blocks,
                min_dist,
                min(min_dist + _PARTNERS_PER_WAVE - 1, max_blocks // 2),
            )
            grouped = pairs.repartition(
                max(get_cpu_bound_partition_count(spark), total_blocks), *pair_key
            ).groupBy(*pair_key)
            batch_matches = grouped.applyInArrow(
                compare, "vec_id long, n_links long, root long"
            )
            batch_matches = (
                batch_matches if matches is None else batch_matches.unionByName(matches)
            )
            matches = checkpoint(
                batch_matches.groupBy("vec_id", "root").agg(
                    F.sum("n_links").alias("n_links")
                )
            )

        match_counts = matches.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
        digest_stats = distinct.select("digest", "vec_id", "copies").join(
            match_counts, "vec_id", "left"
        )
        digest_stats = with_component(
            digest_stats,
            connected_components(matches.select("vec_id", "root")),
            "vec_id",
            "root",
        )
        digest_stats = digest_stats.selectExpr(
            "digest", "coalesce(n_links, 0) + copies - 1 AS n_links", "root"
        )
        labelled = rows.select("vec_id", "digest").join(
            checkpoint(digest_stats.filter("n_links > 0")), "digest", "left"
        )
        result = labelled.selectExpr(
            "vec_id",
            "coalesce(n_links, 0) n_links",
            "coalesce(root, vec_id) component_id",
        )
        return materialize(result.withColumn("kept", expr("vec_id = component_id")))
