"""Tests that quantised candidate filtering retains every near-duplicate pair found by brute force."""

import numpy as np
import pytest

from hazeline.llm import embedding_dedup, queries, queries_sql
from hazeline.llm.embedding_dedup import (
    Quantised,
    find_near_duplicate_vectors,
    possible_links,
)
from tests.llm.corpus import (
    run_sql,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows


def make_vectors_at_cosine(vectors: np.ndarray, cosines: np.ndarray, rng) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(1, keepdims=True) * unit_vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return (
        cosines[:, None] * unit_vectors
        + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal
    )


@pytest.mark.parametrize("width", [2, 64, 1500])
def test_candidates_include_all_pairs_at_threshold_and_none_far_below(width):
    rng = np.random.default_rng(width)
    left = rng.standard_t(3, (200, width))
    right = make_vectors_at_cosine(left, np.full(200, 0.9), rng)
    rows, columns = possible_links(
        Quantised.of(left * 1e-200), Quantised.of(right * 1e200), 0.9
    )
    assert (rows == columns).sum() == 200
    assert (
        (left[rows] * right[columns]).sum(1) / np.linalg.norm(left[rows], axis=1)
    ).min() > 0.8


def test_neighbour_counts_and_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_TILE", 64)
    monkeypatch.setattr(embedding_dedup, "_PARTNERS_PER_WAVE", 2)
    rng = np.random.default_rng(5)
    base = rng.normal(size=(200, 32))
    dense_cluster = make_vectors_at_cosine(
        np.tile(base[0], (300, 1)), rng.uniform(0.9, 1, 300), rng
    )
    near_threshold = make_vectors_at_cosine(base, 0.9 + rng.normal(0, 1e-6, 200), rng)
    valid = np.vstack(
        [base, dense_cluster, 40 * near_threshold, np.tile(base[1], (30, 1))]
    ).astype(np.float32)
    valid = dict(zip(rng.permutation(len(valid)).tolist(), valid.astype(float)))
    invalid = [None, [], [0.0] * 32, [0.0] * 32, [1.0, 2.0]]
    invalid += [[value] + [1.0] * 31 for value in (None, np.nan, np.inf) * 2]
    rows = [(i, vector.tolist()) for i, vector in valid.items()] + list(
        enumerate(invalid, -len(invalid))
    )
    df = create_df(
        spark,
        [*rows, rows[0], (None, rows[0][1])],
        "vec_id long, embedding array<float>",
    )

    ids = list(valid)
    unit_vectors = np.array(
        [vector / np.linalg.norm(vector) for vector in valid.values()]
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(ids), dtype=bool)
    cluster_ids = find_connected_components(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    )
    expected = [
        (i, n, cluster_ids[i], cluster_ids[i] == i)
        for i, n in zip(ids, adjacency.sum(1))
    ]
    expected += [(i, 0, i, True) for i in range(-len(invalid), 0)]
    assert collect_sorted_rows(
        find_near_duplicate_vectors(with_conflicting_columns(df), block_values=120 * 32)
    ) == sorted(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(
            create_df(spark, [], "vec_id long, embedding array<double>")
        ).collect()
        == []
    )


def test_job_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(queries_sql.EMBEDDING_DUPLICATES, corpus_dir, "embeddings")
    assert_same_rows(queries.embedding_duplicates(spark, corpus_dir), expected)
