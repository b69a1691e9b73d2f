"""Pack examples into training sequences using vector bin packing with three capacity constraints.

Each chunk of an example consumes tokens, one segment and loss tokens. The current sequence is filled greedily:
of the chunks that fit, it takes the one whose demand has the largest weighted dot product with the remaining
capacity. This pairs long prompts with long responses, so that no limit is reached far ahead of the others.
"""

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from hazeline.functions.arrow import build_output_schemas, iter_sorted_groups
from hazeline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    byte_lengths,
    dictionary_encode,
    concat_ranges,
    run_offsets,
    slice_by_size,
)
from hazeline.llm.frames import sanitize_text
from hazeline.llm.tokens import ENCODE_BYTES, BytePairEncoder

_PIECE_SCHEMA = "copy long, start long, length long, doc_tokens long, loss_tokens long, sequence_id long, offset long, ids binary"

# Per-row overhead in bytes, which bounds a shard's row count even when texts are empty.
_ROW_BYTES = 512


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single packed sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


def _split_examples(
    n_tokens: np.ndarray, n_prompt: np.ndarray, limits: SequenceLimits
) -> np.ndarray:
    """Split examples into the longest chunks that fit, returning their example index, start, length and loss tokens."""
    chunks = []
    for example_idx, (total_length, prompt_length) in enumerate(
        zip(n_tokens.tolist(), n_prompt.tolist())
    ):
        start = 0
        while start < total_length:
            remaining_prompt = max(prompt_length - start, 0)
            length = min(
                total_length - start,
                limits.tokens,
                remaining_prompt + limits.loss_tokens,
            )
            chunks.append(
                (example_idx, start, length, max(length - remaining_prompt, 0))
            )
            start += length
    return np.array(chunks, np.int64).T


def place(
    lengths: np.ndarray,
    loss_tokens: np.ndarray,
    group_ids: np.ndarray,
    limits: SequenceLimits,
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each chunk a sequence and offset. Chunks in the same group share a sequence only if nothing else fits."""
    sequence_idx, offset = np.zeros((2, len(lengths)), np.int64)
    is_full_length = lengths == limits.tokens
    n_sequences = int(is_full_length.sum())
    sequence_idx[is_full_length] = np.arange(n_sequences)

    order = np.argsort(lengths, kind="stable")[: len(lengths) - n_sequences]
    lengths = lengths[order]
    loss_tokens = loss_tokens[order]
    group_ids = group_ids[order]
    capacity = np.array(astuple(limits))
    demand = np.column_stack([lengths, np.ones_like(lengths), loss_tokens])
    normalized_demand = demand / capacity
    # Weight each constraint by the number of sequences it would require on its own.
    weighted_demand = normalized_demand * normalized_demand.sum(0) / capacity
    unassigned = np.ones(len(order), bool)
    while unassigned.any():
        remaining = capacity.copy()
        priority = unassigned.astype(float)
        while remaining[1] and (cutoff := lengths.searchsorted(remaining[0], "right")):
            score = (
                (weighted_demand[:cutoff] @ remaining.astype(float))
                * priority[:cutoff]
                * (loss_tokens[:cutoff] <= remaining[2])
            )
            best = score.argmax()
            if not score[best]:
                break
            sequence_idx[order[best]], offset[order[best]] = (
                n_sequences,
                limits.tokens - remaining[0],
            )
            remaining -= demand[best]
            priority[(group_ids == group_ids[best]) & unassigned] = 1e-12
            priority[best], unassigned[best] = 0, False
        n_sequences += 1
    return sequence_idx, offset


def _rebatch(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup a shard into size-bounded batches. Only shards with many duplicate ids need more than one."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        sizes = batch["n_bytes"].to_numpy()
        for rows in slice_by_size(sizes, max_bytes):
            if buffer and buffered_bytes + sizes[rows].sum() > max_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(batch[rows])
            buffered_bytes += sizes[rows].sum()
    yield pa.concat_batches(buffer)


def _encode(
    batch: pa.RecordBatch, encoder: BytePairEncoder, eos_id: int
) -> list[np.ndarray]:
    """Return the concatenated prompt, text and EOS token ids, plus each example's total and prompt lengths."""
    parts = []
    for rows in slice_by_size(
        byte_lengths(batch["prompt"]) + byte_lengths(batch["text"]), ENCODE_BYTES
    ):
        prompt_ids, prompt_offsets = encoder.encode(batch["prompt"][rows])
        text_ids, text_offsets = encoder.encode(batch["text"][rows])
        n_prompt = np.diff(prompt_offsets)
        n_text = np.diff(text_offsets) + 1
        ids = np.insert(text_ids, text_offsets[1:], eos_id)
        ids = np.insert(
            ids, np.repeat(lengths_to_offsets(n_text)[:-1], n_prompt), prompt_ids
        )
        parts.append((ids.astype("<u4"), n_prompt + n_text, n_prompt))
    return [np.concatenate(arrays) for arrays in zip(*parts)]


def _pack_shard(
    batches: Iterable[pa.RecordBatch],
    encoder: BytePairEncoder,
    eos_id: int,
    limits: SequenceLimits,
) -> Iterator[list]:
    """Pack each batch of a shard and yield its output columns. The shard must be sorted by ``doc_id``."""
    n_sequences, last_doc_id, n_copies = 0, None, 0
    for batch in batches:
        ids, n_tokens, n_prompt = _encode(batch, encoder, eos_id)
        example_idx, start, length, loss_tokens = _split_examples(
            n_tokens, n_prompt, limits
        )
        group_ids, _ = dictionary_encode(
            batch["doc_id"].cast(pa.string()).fill_null("")
        )
        copy_idx = concat_ranges(0, np.diff(run_offsets(group_ids)))
        if batch["doc_id"][0].as_py() == last_doc_id:
            copy_idx[group_ids == 0] += n_copies
        sequence_idx, offset = place(
            length, loss_tokens, group_ids[example_idx], limits
        )
        sequence_id = (batch["shard"][0].as_py() << 32) + n_sequences + sequence_idx
        metadata = (
            copy_idx[example_idx],
            start,
            length,
            n_tokens[example_idx],
            loss_tokens,
            sequence_id,
            offset,
        )
        yield [
            batch["doc_id"].take(example_idx),
            *metadata,
            to_binary_array(ids, lengths_to_offsets(length)),
        ]
        n_sequences = n_sequences + sequence_idx.max() + 1
        last_doc_id = batch["doc_id"][-1].as_py()
        n_copies = copy_idx[-1] + 1


def pack_examples(
    examples: DataFrame,
    encoder: BytePairEncoder,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
    text: str = "text",
    prompt: str | None = None,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize examples and pack them into sequences, returning one row per chunk.

    An example consists of an optional ``prompt``, which is excluded from the loss, followed by ``text`` and ``eos_id``.
    It is split only if it cannot fit in one sequence. Each chunk has a ``doc_id``, a ``start`` and ``length`` within
    the example's ``doc_tokens`` tokens, a ``sequence_id`` and ``offset``, and its token ``ids`` as little-endian 32-bit
    integers, of which the last ``loss_tokens`` contribute to the loss.

    Examples are hash-partitioned by ``doc_id`` into shards of about ``shard_bytes``, each packed by one task. Text is
    shuffled once, token ids are never shuffled, and the result does not depend on the input partitioning.

    Null texts and prompts are treated as empty, so every example has at least one token. Rows with the same
    ``doc_id``, including null, are all packed and numbered by ``copy``. Other columns are ignored, and empty input
    yields no rows.
    """
    df = examples.select(
        "doc_id",
        sanitize_text(prompt or lit("")).alias("prompt"),
        sanitize_text(text).alias("text"),
    )
    df = df.withColumn(
        "n_bytes",
        octet_length("prompt").cast("long") + octet_length("text") + _ROW_BYTES,
    )
    n_shards = ceil((df.agg(F.sum("n_bytes")).first()[0] or 1) / shard_bytes)
    schema, arrow_schema = build_output_schemas(df, ["doc_id"], _PIECE_SCHEMA)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_sorted_groups(batches, ["shard"]):
            for columns in _pack_shard(
                _rebatch(shard, 2 * shard_bytes), encoder, eos_id, limits
            ):
                yield pa.record_batch(columns, schema=arrow_schema)

    sharded_df = df.withColumn(
        "shard", pmod(xxhash64("doc_id"), lit(n_shards)).cast("int")
    )
    sorted_df = sharded_df.repartitionById(n_shards, "shard").sortWithinPartitions(
        "shard", "doc_id", "prompt", "text"
    )
    return sorted_df.mapInArrow(pack_partition, schema)
