"""Test that packing includes each token exactly once and respects the token, segment and loss-token limits."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from hazeline.llm import queries
from hazeline.llm.packing import SequenceLimits, pack_examples, place
from hazeline.llm.sequences import assemble_sequences
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, read_table_rows
from tests.support import create_df, collect_sorted_rows


def group_by_sequence(chunks, limits: SequenceLimits) -> dict:
    """Group chunks by sequence, asserting that each sequence is contiguous and within the limits."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(
            previous.length for previous in sequences[chunk.sequence_id]
        )
        sequences[chunk.sequence_id].append(chunk)
    for sequence in sequences.values():
        assert (
            sum(chunk.length for chunk in sequence) <= limits.tokens
            and len(sequence) <= limits.segments
        )
        assert sum(chunk.loss_tokens for chunk in sequence) <= limits.loss_tokens
    return sequences


def reassemble_examples(chunks) -> dict:
    examples = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == len(examples[chunk.doc_id, chunk.copy])
        examples[chunk.doc_id, chunk.copy] += np.frombuffer(chunk.ids, "<u4").tolist()
    return examples


def test_packs_chunks_with_complementary_loss_token_counts_together():
    # Packing by length alone would need one sequence per loss-heavy chunk, plus five for the remaining chunks.
    tokens = np.array([50] * 20)
    loss_tokens = np.array([45] * 10 + [5] * 10)
    sequence_ids, _ = place(
        tokens,
        loss_tokens,
        np.arange(20),
        SequenceLimits(tokens=100, segments=4, loss_tokens=50),
    )
    assert np.bincount(sequence_ids, loss_tokens).tolist() == [50] * 10


def test_separates_document_copies_when_other_documents_fit():
    sequence_ids, _ = place(
        np.full(6, 50),
        np.full(6, 50),
        np.array([0, 0, 0, 1, 1, 1]),
        SequenceLimits(100, 8, 100),
    )
    assert sorted(sequence_ids[:3]) == sorted(sequence_ids[3:]) == [0, 1, 2]


def test_rejects_zero_limit():
    with pytest.raises(ValueError):
        SequenceLimits(segments=0)


def test_instruction_examples_round_trip_within_all_limits(spark, encoder, library_ids):
    rng = random.Random(1)
    limits = SequenceLimits(tokens=256, segments=5, loss_tokens=120)
    rows = [
        (i, prose(rng, rng.randrange(90)) or None, prose(rng, rng.randrange(60)))
        for i in range(300)
    ]
    examples = create_df(spark, rows, "doc_id long, question string, answer string")
    packed = pack_examples(
        examples,
        encoder,
        7,
        limits,
        text="answer",
        prompt="question",
        shard_bytes=150_000,
    )
    chunks = packed.collect()
    assert reassemble_examples(chunks) == {
        (i, 0): library_ids(prompt) + library_ids(text) + [7]
        for i, prompt, text in rows
    }
    assert sum(chunk.loss_tokens for chunk in chunks) == sum(
        len(library_ids(text)) + 1 for *_, text in rows
    )
    sequences = group_by_sequence(chunks, limits)
    # Lower bound: one sequence per chunk that reaches a limit, plus what the rest need under their tightest limit.
    utilization = np.array(
        [
            (chunk.length / limits.tokens, chunk.loss_tokens / limits.loss_tokens)
            for chunk in chunks
        ]
    )
    at_limit = utilization.max(1) == 1
    assert len(sequences) < 1.1 * (at_limit.sum() + utilization[~at_limit].sum(0).max())
    for row in assemble_sequences(packed).collect():
        assert row.ids == b"".join(chunk.ids for chunk in sequences[row.sequence_id])
    repacked = pack_examples(
        examples.repartition(5),
        encoder,
        7,
        limits,
        "answer",
        "question",
        shard_bytes=150_000,
    )
    assert collect_sorted_rows(repacked) == sorted(map(tuple, chunks))


def test_handles_edge_case_rows_and_many_duplicates(spark, encoder, library_ids):
    ids = [*range(len(EDGE_CASE_TEXTS)), None, None, *[-5] * 400]
    texts = [*EDGE_CASE_TEXTS, "a", "a", *["again"] * 400]
    docs = documents(spark, texts, ids)
    chunks = pack_examples(docs, encoder, 1, shard_bytes=40_000).collect()
    group_by_sequence(chunks, SequenceLimits())
    expected = {
        (doc_id, ids[:i].count(doc_id)): library_ids(text) + [1]
        for i, (doc_id, text) in enumerate(zip(ids, texts))
    }
    assert reassemble_examples(chunks) == expected
    assert pack_examples(docs.limit(0), encoder, 1).collect() == []


def test_packing_plan_job_packs_all_documents_with_high_utilization(
    spark, corpus_dir, library_ids
):
    token_ids = {
        row["doc_id"]: library_ids(row["text"]) + [1]
        for row in read_table_rows(corpus_dir, "documents")
    }
    chunks = queries.packing_plan(spark, corpus_dir).collect()
    for chunk in chunks:
        expected_ids = np.array(
            token_ids[chunk.doc_id][chunk.start : chunk.start + chunk.length], "<u4"
        )
        assert (chunk.ids_crc32, chunk.doc_tokens) == (
            zlib.crc32(expected_ids.tobytes()),
            len(token_ids[chunk.doc_id]),
        )
    n_tokens = sum(chunk.length for chunk in chunks)
    assert (
        n_tokens
        == sum(map(len, token_ids.values()))
        > 0.99 * 2048 * len(group_by_sequence(chunks, SequenceLimits()))
    )
