"""Assemble the pieces packed by :mod:`hazeline.llm.packing` into training sequences."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_sort, collect_list, struct

from hazeline.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    text_bytes,
)

_PADDED_SCHEMA = "sequence_id long, n_tokens long, input_ids array<int>, position_ids array<int>, loss_mask array<boolean>"

# Target number of tokens, including padding, in each batch built by a task.
_TOKENS_PER_BATCH = 1 << 20


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its unpadded ``ids`` and per-piece ``segment_lengths`` and ``loss_tokens``."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "length", "loss_tokens", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, CAST('' AS binary), (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.length AS segment_lengths",
            "pieces.loss_tokens AS loss_tokens",
        )
    )


def _padded(
    sequences: pa.RecordBatch, length: int, pad_id: int, keep_powers_of_two: bool
) -> pa.RecordBatch:
    data, byte_offsets = text_bytes(sequences["ids"])
    n_tokens = np.diff(byte_offsets).astype(np.int64) // 4
    if n_tokens.max() > length:
        raise ValueError(
            f"a sequence of {n_tokens.max()} tokens cannot be padded to {length}"
        )
    offsets = lengths_to_offsets(
        np.where(
            keep_powers_of_two & (np.bitwise_count(n_tokens) == 1), n_tokens, length
        )
    )
    token_indices = concat_ranges(offsets[:-1], n_tokens)

    def pad_values(values: np.ndarray, fill_value: np.generic) -> pa.Array:
        padded = np.full(offsets[-1], fill_value)
        padded[token_indices] = values
        return to_list_array(padded, offsets)

    lengths, loss_tokens = (
        sequences[name].flatten().to_numpy()
        for name in ("segment_lengths", "loss_tokens")
    )
    positions = concat_ranges(0, lengths)
    return pa.record_batch(
        {
            "sequence_id": sequences["sequence_id"],
            "n_tokens": n_tokens,
            "input_ids": pad_values(
                np.frombuffer(data.tobytes(), "<u4"), np.int32(pad_id)
            ),
            "position_ids": pad_values(positions, np.int32(0)),
            "loss_mask": pad_values(
                positions >= np.repeat(lengths - loss_tokens, lengths), np.False_
            ),
        }
    )


def padded_sequences(
    pieces: DataFrame, length: int, pad_id: int, keep_powers_of_two: bool = False
) -> DataFrame:
    """Return one row per sequence, with its ``n_tokens`` ids in ``input_ids``, padded to ``length`` with ``pad_id``.

    ``position_ids`` restart at 0 for each piece to mark example boundaries for attention, and ``loss_mask`` is false
    for prompts and padding. With ``keep_powers_of_two``, sequences of power-of-two length are left unpadded, for
    trainers that batch by length. A sequence longer than ``length`` raises an error. Empty input yields no rows.
    """
    rows_per_batch = max(_TOKENS_PER_BATCH // length, 1)

    def pad_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), rows_per_batch):
                yield _padded(
                    batch.slice(start, rows_per_batch),
                    length,
                    pad_id,
                    keep_powers_of_two,
                )

    return assemble_sequences(pieces).mapInArrow(pad_batches, _PADDED_SCHEMA)
