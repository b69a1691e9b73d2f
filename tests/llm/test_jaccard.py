"""Test the partition-based Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazeline.llm import jaccard, queries, queries_sql, segments, verification
from hazeline.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from hazeline.llm.segments import SegmentPartition, JaccardSimilarity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    run_sql,
    build_shingles,
    find_connected_components,
)
from tests.support import assert_same_rows, collect_sorted_rows


def brute_force_pairs(
    texts: dict, width: int = 5, count_links: bool = False
) -> list[tuple]:
    sets = {
        doc_id: set(map(hash, build_shingles(text, width)))
        for doc_id, text in texts.items()
    }
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2))
    links = [
        (a, b)
        for a, b, n in overlaps
        if n and 5 * n >= 4 * (len(sets[a]) + len(sets[b]) - n)
    ]
    rows = sorted(
        (doc_id, len(sets[doc_id]), component_id)
        for doc_id, component_id in find_connected_components(sets, links).items()
    )
    n_links = Counter(node for link in links for node in link)
    return [(*row, n_links[row[0]]) for row in rows] if count_links else rows


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_borderline_pairs(rng: random.Random) -> list[str]:
    """Generate texts across many size bands, each followed by a prefix with exactly or just under 80% of its shingles."""
    texts = []
    for n_shingles in [*range(5, 100, 5), 160, 315, 320, 640]:
        for n_missing in (0, 1):
            words = prose(rng, n_shingles + 4).split()
            texts += [
                " ".join(words),
                " ".join(words[: n_shingles * 4 // 5 + 4 - n_missing]),
            ]
    return texts


@settings(max_examples=80, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("aAbé \n\x00", max_size=40) | st.sampled_from(EDGE_CASE_TEXTS[1:9])
    ),
    st.integers(1, 6),
)
def test_hashed_and_exact_set_sizes_match_reference(texts, width):
    similarity = JaccardSimilarity(Fraction(4, 5), width)
    batch = pa.array(texts, pa.string())
    for sets in (similarity.hashed_sets(batch), similarity.exact_sets(batch)):
        assert np.diff(sets.bounds).tolist() == [
            len(build_shingles(text, width)) for text in texts
        ]


def test_deletion_signature_matches_smaller_subset_signature():
    words = [f"w{n}" for n in range(60)]
    similarity = JaccardSimilarity(Fraction(4, 5), 1)
    partition = SegmentPartition(
        similarity.hashed_sets(pa.array([" ".join(words), " ".join(words[1:])])),
        similarity,
    )
    subsets, (deletions, subset_indices) = partition.subset_signatures(
        50
    ), partition.deletion_signatures(50)
    (changed,) = set(subsets[partition.visit == 1]) - set(subsets[partition.visit == 0])
    assert changed in deletions[partition.visit[subset_indices] == 0]


def test_clusters_and_link_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(verification, "TILE_BYTES", 20_000)
    rng = random.Random(6)
    base = prose(rng, 130)
    shared_prefix = prose(rng, 60)
    chain = [prose(rng, 200)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *make_borderline_pairs(rng),
        *chain,
        "ONE",
        "tie  tie tie\ttie",
        EDGE_CASE_TEXTS[-1] + " more",
    ]
    texts += [base] * 40 + [
        apply_random_edits(rng, base, rng.randint(1, 5)) for _ in range(200)
    ]
    texts += [f"{shared_prefix} {prose(rng, rng.randrange(1, 40))}" for _ in range(120)]
    texts = dict(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    docs = documents(spark, texts.values(), texts)
    assert collect_sorted_rows(
        cluster_near_duplicates(docs, count_links=True)
    ) == brute_force_pairs(texts, count_links=True)


def test_allocation_alone_finds_all_links_with_too_few_segments(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_FIRST_SUBSETS", 0)
    monkeypatch.setattr(segments, "_MIN_SEGMENT_BITS", 0)
    rng, texts = random.Random(7), []
    for n_words in [*range(2, 24)] * 12:
        words = [f"w{rng.randrange(400)}" for _ in range(n_words)]
        texts += [
            " ".join(rng.sample(words, n_words - rng.randint(0, n_words // 4)))
            for _ in range(3)
        ]
    similarity = JaccardSimilarity(Fraction(4, 5), 1)
    assert (
        SegmentPartition(similarity.hashed_sets(pa.array(texts)), similarity)
        .spare_units()
        .min()
        <= 0
    )
    clusters = cluster_near_duplicates(
        documents(spark, texts), width=1, count_links=True
    )
    assert collect_sorted_rows(clusters) == brute_force_pairs(
        dict(enumerate(texts)), width=1, count_links=True
    )


def test_counts_exact_duplicates_when_there_are_no_near_duplicates(spark):
    docs = documents(spark, [prose(random.Random(8), 200)] * 3 + [None, ""])
    clusters = cluster_near_duplicates(docs, count_links=True).select(
        "doc_id", "component_id", "n_links"
    )
    assert collect_sorted_rows(clusters) == [
        (0, 0, 2),
        (1, 0, 2),
        (2, 0, 2),
        (3, 3, 0),
        (4, 4, 0),
    ]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs = documents(
        spark, ["a b", "a b", "c", "c", None, "", "lost"], [5, 3, 7, 7, 8, 9, None]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated.select("doc_id", "text")) == [
        (3, "a b"),
        (7, "c"),
        (8, None),
        (9, ""),
    ]
    assert drop_near_duplicates(docs.limit(0)).collect() == []


def test_rejects_threshold_below_half(spark):
    with pytest.raises(ValueError, match="threshold"):
        cluster_near_duplicates(documents(spark, []), threshold=0.3)


def test_near_duplicates_job_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(queries_sql.NEAR_DUPLICATES, corpus_dir, "documents")
    assert_same_rows(queries.near_duplicates(spark, corpus_dir), expected)
