"""Distributed inverted index of segment signatures, and probe selection for each shingle set.

The index has roughly one entry per corpus word, too many to store as individual rows. Entries are shuffled as
packed arrays, one per signature bucket and text batch, and are expanded to rows only where signatures collide.
"""

from collections.abc import Iterable, Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hazeline.functions.sql import exprs, over, stack, with_columns
from hazeline.llm.arrays import (
    to_binary_array,
    parent_indices,
    per_row,
    concat_ranges,
    run_offsets,
    mix64,
    text_bytes,
)
from hazeline.llm.frames import iter_text_chunks
from hazeline.llm.segments import SegmentPartition, JaccardSimilarity
from hazeline.session import get_cpu_bound_partition_count

# A packed entry is 32 bits: the signature bits not encoded in the bucket id, followed by three flags.
_FLAG_BITS, _STORED_BITS = 3, 29
_DELETION, _GUEST, _DELETABLE = 1, 2, 4

_ENTRIES_PER_BUCKET = 1 << 20
_MIN_BUCKETS = 128

# Maximum entries per signature that one batch sends to the unsalted bucket. Signatures with more count as frequent.
_FREQUENT_SIGNATURE_LIMIT = 8

_COLLISION_SCHEMA = (
    "signature long, doc_id long, flags long, n_subsets long, n_deletions long"
)


def _signature_bits(docs: DataFrame, n_entries: int) -> int:
    """Return a signature width in bits that keeps buckets small and gives more buckets than tasks."""
    n_buckets = max(
        n_entries / _ENTRIES_PER_BUCKET,
        2 * get_cpu_bound_partition_count(docs.sparkSession),
        _MIN_BUCKETS,
    )
    return ceil(log2(n_buckets)) + _STORED_BITS


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return stable sort indices for keys below 2**32. Sorting packed (key, index) pairs is much faster than argsort."""
    packed = keys.astype(np.uint64) << np.uint64(32) | np.arange(
        len(keys), dtype=np.uint64
    )
    packed.sort()
    return packed.astype(np.uint32).astype(np.int64)


def _pack_buckets(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per bucket, with each column's values packed into a byte string."""
    order = _stable_argsort(bucket)
    offsets = run_offsets(bucket[order])
    packed = {
        name: to_binary_array(values[order], offsets).cast(pa.binary())
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": bucket[order[offsets[:-1]]], **packed})


def _unpack_column(bucket: pa.Table, name: str, dtype) -> np.ndarray:
    return np.frombuffer(text_bytes(bucket[name].combine_chunks())[0].tobytes(), dtype)


def _overflow_mask(signatures: np.ndarray, limit: int) -> np.ndarray:
    """Return a mask of the entries after the first ``limit`` occurrences of each signature."""
    ordered = np.sort(signatures)
    frequent = np.unique(
        ordered[limit:][ordered[limit:] == ordered[: max(len(ordered) - limit, 0)]]
    )
    bloom_filter = np.zeros(1 << 20, bool)
    bloom_filter[mix64(frequent) >> np.uint64(44)] = True
    candidates = np.flatnonzero(bloom_filter[mix64(signatures) >> np.uint64(44)])
    candidates = candidates[np.argsort(signatures[candidates], kind="stable")]
    is_overflow = np.zeros(len(signatures), bool)
    is_overflow[candidates] = (
        concat_ranges(0, np.diff(run_offsets(signatures[candidates]))) >= limit
    )
    return is_overflow


def private_subsets(
    docs: DataFrame, similarity: JaccardSimilarity, n_shingles: int
) -> DataFrame:
    """Count the subsets unique to each ``doc_id``, as ``private_home`` and ``private_guest``."""
    n_bits = _signature_bits(docs, n_shingles * 2 // 3)

    def bucket_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            partition = SegmentPartition(
                similarity.hashed_sets(chunk["text"]), similarity, finer=True
            )
            signatures = partition.subset_signatures(n_bits)
            # Two entries prove that a signature is shared; drop the rest so frequent signatures don't skew buckets.
            retained = np.flatnonzero(~_overflow_mask(signatures, 2))
            signatures = signatures[retained]
            visits = partition.visit[retained]
            entries = (
                signatures << _FLAG_BITS | partition.is_guest[visits] * _GUEST
            ).astype(np.uint32)
            doc_ids = chunk["doc_id"].to_numpy()[partition.set[visits]]
            yield _pack_buckets(
                signatures >> _STORED_BITS, entries=entries, ids=doc_ids
            )

    def count_unique_in_bucket(bucket: pa.Table) -> pa.Table:
        entries = _unpack_column(bucket, "entries", np.uint32)
        doc_ids = _unpack_column(bucket, "ids", np.int64)
        order = _stable_argsort(entries >> _FLAG_BITS)
        posting_offsets = run_offsets(entries[order] >> _FLAG_BITS)
        is_unique = np.zeros(len(entries), bool)
        is_unique[order[posting_offsets[:-1][np.diff(posting_offsets) == 1]]] = True
        doc_offsets = run_offsets(doc_ids)
        is_guest = entries & _GUEST > 0
        counts = {
            "home": per_row(is_unique & ~is_guest, doc_offsets),
            "guest": per_row(is_unique & is_guest, doc_offsets),
        }
        return pa.table({"doc_id": doc_ids[doc_offsets[:-1]], **counts})

    buckets = docs.mapInArrow(
        bucket_signatures, "bucket long, entries binary, ids binary"
    ).groupBy("bucket")
    counts = buckets.applyInArrow(
        count_unique_in_bucket, "doc_id long, home long, guest long"
    )
    return counts.groupBy("doc_id").agg(
        *exprs("sum(home) AS private_home", "sum(guest) AS private_guest")
    )


def _build_index_entries(
    chunk: pa.RecordBatch, similarity: JaccardSimilarity, n_bits: int
) -> Iterator[pa.RecordBatch]:
    """Pack the subset and deletion signatures of a text batch. Frequent signatures overflow into salted buckets."""
    partition = SegmentPartition(similarity.hashed_sets(chunk["text"]), similarity)
    deletions, parent_subsets = partition.deletion_signatures(n_bits)
    visits = np.concatenate([partition.visit, partition.visit[parent_subsets]])
    flags = np.concatenate(
        [(partition.sizes > 1) * _DELETABLE, np.full(len(deletions), _DELETION)]
    )
    order = np.argsort(visits, kind="stable")
    signatures, visits = (
        np.concatenate([partition.subset_signatures(n_bits), deletions])[order],
        visits[order],
    )
    entries = (
        signatures << _FLAG_BITS | flags[order] | partition.is_guest[visits] * _GUEST
    )
    doc_ids, class_ids = (
        chunk[name].to_numpy()[partition.set[visits]] for name in ("doc_id", "class_id")
    )
    is_overflow = _overflow_mask(entries, _FREQUENT_SIGNATURE_LIMIT)
    for salt, mask in (
        (0, ~is_overflow),
        (int(mix64(doc_ids[:1]).sum() >> 2) + 1, is_overflow),
    ):
        columns = {
            "entries": entries[mask].astype(np.uint32),
            "ids": doc_ids[mask],
            "classes": class_ids[mask],
        }
        packed = _pack_buckets(signatures[mask] >> _STORED_BITS, **columns)
        yield packed.append_column("salt", pa.array(np.full(len(packed), salt)))


def _find_bucket_collisions(bucket: pa.Table) -> pa.Table:
    """Return the bucket's entries that may match another class, with the lengths of the matching posting lists."""
    entries = _unpack_column(bucket, "entries", np.uint32)
    class_ids = _unpack_column(bucket, "classes", np.int64)
    order = _stable_argsort(entries >> _FLAG_BITS)
    offsets = run_offsets(entries[order] >> _FLAG_BITS)
    # A posting list this long may have overflowed, so it cannot be pruned here and its cost is only an estimate.
    maybe_partial = (np.diff(offsets) >= _FREQUENT_SIGNATURE_LIMIT) | (
        bucket["salt"][0].as_py() > 0
    )
    spans_classes = per_row(class_ids[order], offsets, np.minimum) != per_row(
        class_ids[order], offsets, np.maximum
    )
    is_candidate = (maybe_partial | spans_classes)[parent_indices(offsets)]
    order, maybe_partial = (
        order[is_candidate],
        maybe_partial[parent_indices(offsets)][is_candidate],
    )
    order = order[np.lexsort([class_ids[order], entries[order] >> _FLAG_BITS])]
    signatures, flags = np.divmod(entries[order].astype(np.int64), 1 << _FLAG_BITS)
    offsets = run_offsets(signatures)
    class_offsets = np.union1d(offsets, run_offsets(class_ids[order]))

    def count_in_other_classes(mask: np.ndarray) -> np.ndarray:
        return (
            per_row(mask, offsets)[parent_indices(offsets)]
            - per_row(mask, class_offsets)[parent_indices(class_offsets)]
            + maybe_partial
        )

    entry_type = flags & (_DELETION | _GUEST)
    collisions = {
        "signature": bucket["bucket"][0].as_py() << _STORED_BITS | signatures,
        "doc_id": _unpack_column(bucket, "ids", np.int64)[order],
        "flags": flags,
        "n_subsets": count_in_other_classes(entry_type == 0),
        "n_deletions": count_in_other_classes(entry_type == _DELETION),
    }
    is_subset = flags & _DELETION == 0
    return pa.table(collisions).filter(
        is_subset | (count_in_other_classes(is_subset) > 0)
    )


def find_signature_collisions(
    docs: DataFrame, similarity: JaccardSimilarity, n_shingles: int
) -> DataFrame:
    """Index all subsets and one-deletion neighbourhoods, and return entries that collide with another ``class_id``."""
    n_bits = _signature_bits(docs, 3 * n_shingles)

    def bucket_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield from _build_index_entries(chunk, similarity, n_bits)

    packed = docs.select("doc_id", "class_id", "text").mapInArrow(
        bucket_signatures,
        "bucket long, entries binary, ids binary, classes binary, salt long",
    )
    return packed.groupBy("bucket", "salt").applyInArrow(
        _find_bucket_collisions, _COLLISION_SCHEMA
    )


def postings(collisions: DataFrame, set_stats: DataFrame) -> DataFrame:
    """Build ``(key, doc_id)`` posting lists for subsets and deletions, plus one list per band with all its sets."""
    postings = collisions.filter(f"flags & {_GUEST} = 0").selectExpr(
        f"2 * signature + (flags & {_DELETION}) AS key", "doc_id"
    )
    return postings.union(set_stats.selectExpr("-1L - band", "doc_id"))


def probes(collisions: DataFrame, set_stats: DataFrame) -> DataFrame:
    """Select the cheapest probe units for each set and return the posting lists to read as ``(key, doc_id)``.

    A segment's first unit probes its subset's posting list. The second also probes deletions equal to the subset and
    subsets equal to its deletions. A unit's cost is the total length of those lists, so most cost zero and never
    appear here. Of the rest, a set skips the most expensive, up to its number of spare units. In the very rare case
    that a set's shingles fall into too few segments, it falls back to scanning its whole band.
    """
    is_guest = f"flags & {_GUEST} > 0"
    is_subset = f"flags & {_DELETION} = 0"
    costs = collisions.join(set_stats, "doc_id").selectExpr(
        "doc_id",
        "signature",
        f"{is_guest} AS is_guest",
        f"{is_subset} AS is_subset",
        f"flags & {_DELETION | _DELETABLE} > 0 AS has_second",
        f"signature % shiftleft(1L, if({is_guest}, bits_guest, bits_home)) AS segment",
        f"if({is_guest}, spare_guest, spare_home) AS spare",
        f"if({is_subset}, n_subsets, 0) AS first",
        f"if({is_subset}, if(flags & {_DELETABLE} > 0, n_deletions, 0), n_subsets) AS second",
    )
    segment_window = over(["doc_id", "is_guest", "segment"])
    costs = costs.filter("first + second > 0").repartition("doc_id")
    costs = with_columns(
        costs,
        first_cost=f"sum(first) {segment_window}",
        second_cost=f"sum(second) {segment_window}",
    )
    # The second unit depends on the first, so it is never ranked as cheaper and is skipped first.
    levels = [
        ("1", "first > 0", "first_cost", "first", "2 * signature"),
        (
            "2",
            "has_second",
            "greatest(first_cost, second_cost)",
            "second",
            "2 * signature + int(is_subset)",
        ),
    ]
    units = costs.selectExpr(
        "*", stack(["level", "is_unit", "cost", "n", "key"], levels)
    ).filter("is_unit")
    rank = (
        f"dense_rank() {over(['doc_id', 'is_guest'], 'cost DESC, level DESC, segment')}"
    )
    probes = (
        with_columns(units, rank=rank)
        .filter("rank > spare AND n > 0")
        .select("key", "doc_id")
    )
    bands = stack(
        ["key", "spare"], [("-1L - band", "spare_home"), ("0L - band", "spare_guest")]
    )
    return probes.union(
        set_stats.selectExpr(bands, "doc_id")
        .filter("spare < 0")
        .select("key", "doc_id")
    )
