"""Test source mixing against iterative reference implementations of apportionment and target redistribution."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from hazeline.llm import queries
from hazeline.llm.mixing import (
    cyclic_weights,
    mix_sources,
    resample_documents,
    apportion_sainte_lague,
    word_count,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_table_rows, split_words
from tests.support import create_df, collect_sorted_rows, to_pandas


def allocate_by_highest_quotient(votes: list[float], total_seats: int) -> list[int]:
    seats = [0] * len(votes)
    for _ in range(total_seats if any(votes) else 0):
        seats[
            max(
                range(len(votes)),
                key=lambda party: votes[party] / (2 * seats[party] + 1),
            )
        ] += 1
    return seats


def compute_redistributed_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + index % 3 for index, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source for source in weights if scale * weights[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_sainte_lague_allocates_by_highest_quotient(spark):
    rng = random.Random(2)
    cases = [
        ([rng.choice([0, 1, 3, 5, 15, 999]) for _ in range(rng.randint(1, 9))], total)
        for total in range(0, 400, 3)
    ]
    rows = [
        (case_id, party, n, total)
        for case_id, (votes, total) in enumerate(cases)
        for party, n in enumerate(votes)
    ]
    seats = apportion_sainte_lague(
        create_df(spark, rows, "poll int, party int, votes long, house long"),
        ["poll"],
        "party",
    )
    assert [row[-1] for row in collect_sorted_rows(seats)] == [
        n for case in cases for n in allocate_by_highest_quotient(*case)
    ]


def test_shards_skewed_source_and_meets_all_quotas(spark):
    rng = random.Random(3)
    sources = ["hot"] * 3_000 + ["é", "Z", ""] * 500 + [None] * 30 + ["rare"]
    rows = [(i, source, rng.randrange(400)) for i, source in enumerate(sources)] + [
        (-1, "void", None)
    ]
    docs = create_df(spark, rows, "doc_id long, source string, n long")
    mix = mix_sources(docs, col("n"), cyclic_weights([1, 2, 3]), shard_docs=200)
    mixed_rows = mix.collect()
    sizes = Counter()
    sampled_sizes = Counter()
    for row in mixed_rows:
        sizes[row.source] += row.n or 0
        sampled_sizes[row.source] += row.taken
        assert (
            0 <= row.taken <= 3 * row.size
            and abs(row.copies * row.size - row.taken) <= row.size / 2
        )
    targets = compute_redistributed_targets(sizes)
    assert len(mixed_rows) == len(rows) and {
        row.source: row.target for row in mixed_rows
    } == pytest.approx(targets)
    assert (
        sampled_sizes == pytest.approx(targets, rel=0.005)
        and targets["rare"] == 3 * sizes["rare"]
    )
    hot_shards = to_pandas(mix.where("source = 'hot'")).groupby("shard")
    assert (
        hot_shards.ngroups == 15
        and (
            hot_shards.taken.sum()
            == hot_shards.shard_blocks.first() * hot_shards.block_size.first()
        ).all()
    )
    repartitioned_mix = mix_sources(
        docs.repartition(7), col("n"), cyclic_weights([1, 2, 3]), shard_docs=200
    )
    assert collect_sorted_rows(repartitioned_mix) == collect_sorted_rows(mix)


def test_allocates_blocks_hierarchically_by_highest_quotient(spark):
    rng = random.Random(4)
    docs = create_df(
        spark,
        [(i, None, rng.randrange(900)) for i in range(1_000)],
        "doc_id long, source string, n long",
    )
    mix = to_pandas(
        mix_sources(
            docs, col("n"), {None: 1}, budget=0.7, shard_docs=50, district_shards=6
        )
    )
    shards = mix.groupby("shard").agg(
        votes=("size", "sum"), seats=("shard_blocks", "first")
    )
    shard_groups = [group for _, group in shards.groupby(shards.index // 6)]
    total_blocks = round(mix.target[0] / mix.block_size[0])
    assert (
        len(shard_groups) == 4 and mix.taken.sum() == total_blocks * mix.block_size[0]
    )
    for group, n_blocks in zip(
        shard_groups,
        allocate_by_highest_quotient(
            [g.votes.sum() for g in shard_groups], total_blocks
        ),
    ):
        assert group.seats.tolist() == allocate_by_highest_quotient(
            group.votes.tolist(), n_blocks
        )


def test_resampling_returns_unmodified_copies_of_edge_case_rows(spark):
    docs = documents(
        spark, EDGE_CASE_TEXTS * 2, [None, *range(1, len(EDGE_CASE_TEXTS))] * 2
    )
    resampled = resample_documents(
        docs, word_count("text"), {None: 1, "absent": 5}, budget=2
    )
    assert resampled.columns == docs.columns
    assert Counter(row.text for row in resampled.collect()) == {
        text: 4 for text in EDGE_CASE_TEXTS if split_words(text)
    }


def test_handles_empty_table_and_empty_texts(spark):
    docs = documents(spark, [None, ""])
    assert mix_sources(docs.limit(0), word_count("text"), {}).collect() == []
    mix = mix_sources(docs, word_count("text"), cyclic_weights([1]))
    assert (
        collect_sorted_rows(mix.select("size", "source_size", "target", "taken"))
        == [(0, 0, 0.0, 0)] * 2
    )


def test_source_mix_job_meets_all_targets(spark, corpus_dir):
    docs = read_table_rows(corpus_dir, "documents")
    sizes = Counter()
    sampled_sizes = Counter()
    rows_by_id = {
        row.doc_id: row for row in queries.source_mix(spark, corpus_dir).collect()
    }
    for doc in docs:
        assert rows_by_id[doc["doc_id"]].size == len(split_words(doc["text"]))
        sizes[doc["source"]] += rows_by_id[doc["doc_id"]].size
        sampled_sizes[doc["source"]] += rows_by_id[doc["doc_id"]].taken
    assert {row.source: row.source_size for row in rows_by_id.values()} == sizes
    assert sampled_sizes == pytest.approx(
        compute_redistributed_targets(sizes), rel=0.005
    )
