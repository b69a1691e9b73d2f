"""Exact verification of Jaccard join candidates, one tile of indexed sets at a time.

A tile's *members* are indexed sets with the keys of their posting lists. Its *probes* are query sets with the keys
they look up. Candidate pairs exist only within a task, which returns either enough edges to connect the similar
pairs or the edge count of each set.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, spark_partition_id

from hazeline.functions.sql import exprs, over
from hazeline.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    per_row,
    concat_ranges,
)
from hazeline.llm.frames import broadcast_ids
from hazeline.llm.segments import JaccardSimilarity
from hazeline.llm.words import Words
from hazeline.session import get_cpu_bound_partition_count

# Target text size in bytes for a tile's members, and separately for the probes that one task compares with them.
TILE_BYTES = 1 << 20

# A posting list's tile ids are split into ranges of this size, one row each, to bound the row size.
_TILES_PER_ROW = 4096


class _TileShingleSets:
    """Exact shingle sets of one task's members and probes, indexed by position in ``ids``."""

    def __init__(self, rows: pa.Table, similarity: JaccardSimilarity):
        self._rows, self._similarity = rows, similarity
        self.ids, self._first_rows, self._set_of_row, _ = np.unique_all(
            rows["doc_id"].to_numpy()
        )
        self._sets = similarity.exact_sets(
            rows["text"].take(self._first_rows).combine_chunks()
        )
        self.sizes, self._marks = np.diff(self._sets.bounds), np.zeros(
            int(self._sets.values.max()) + 1, bool
        )

    def per_set(self, column: str) -> np.ndarray:
        """Return the value of ``column`` for each set."""
        return self._rows[column].to_numpy()[self._first_rows]

    def candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each probe with the members that share a key with it and pass the size filter."""
        is_member = self._rows["is_member"].to_numpy()
        keys = self._rows["keys"].combine_chunks()
        key_values = keys.flatten().to_numpy()
        key_offsets = lengths_to_offsets(keys.value_lengths().to_numpy())
        key_rows = parent_indices(key_offsets)
        posting_idx = np.flatnonzero(is_member[key_rows])
        posting_idx = posting_idx[np.argsort(key_values[posting_idx])]
        posting_sets = self._set_of_row[key_rows[posting_idx]]
        starts, stops = (
            np.searchsorted(key_values[posting_idx], key_values, side)
            for side in ("left", "right")
        )
        for row in np.flatnonzero(~is_member):
            probe = self._set_of_row[row]
            key_slice = slice(key_offsets[row], key_offsets[row + 1])
            matches = np.flatnonzero(
                np.bincount(
                    posting_sets[
                        concat_ranges(
                            starts[key_slice], stops[key_slice] - starts[key_slice]
                        )
                    ]
                )
            )
            probe_size = self.sizes[probe]
            match_sizes = self.sizes[matches]
            yield probe, matches[
                np.abs(match_sizes - probe_size)
                <= self._similarity.max_distance(probe_size, match_sizes)
            ]

    def similar(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose similarity to ``probe`` meets the threshold."""
        shingles = self._sets.values
        offsets = self._sets.bounds
        sizes = self.sizes[candidates]
        probe_shingles = shingles[offsets[probe] : offsets[probe + 1]]
        self._marks[probe_shingles] = True
        overlap = per_row(
            self._marks[shingles[concat_ranges(offsets[candidates], sizes)]],
            lengths_to_offsets(sizes),
        )
        self._marks[probe_shingles] = False
        return candidates[
            len(probe_shingles) + sizes - 2 * overlap
            <= self._similarity.max_distance(len(probe_shingles), sizes)
        ]


def _verify_tile_edges(tile_sets: _TileShingleSets) -> pa.Table:
    """Return enough verified edges to connect every similar probe-member pair that shares a key."""
    class_ids = tile_sets.per_set("class_id")
    edges = []
    for probe, candidates in tile_sets.candidates():
        # Start with small batches: one edge to a class makes its remaining candidates redundant.
        batch_size = 16
        while len(candidates := candidates[class_ids[candidates] != class_ids[probe]]):
            for member in tile_sets.similar(probe, candidates[:batch_size]):
                if class_ids[member] != class_ids[probe]:
                    edges.append((tile_sets.ids[probe], tile_sets.ids[member]))
                    class_ids[class_ids == class_ids[probe]] = class_ids[member]
            candidates = candidates[batch_size:]
            batch_size = 8 * batch_size
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])


def _count_tile_edges(tile_sets: _TileShingleSets) -> pa.Table:
    """Count the documents similar to each set in this task; each set represents ``n_texts`` identical texts."""
    n_texts = tile_sets.per_set("n_texts")
    n_edges = np.zeros(len(tile_sets.ids), np.int64)
    # The larger set always probes the smaller, so count each pair only in that direction; ties go to the higher id.
    rank = np.argsort(np.lexsort([tile_sets.ids, tile_sets.sizes]))
    for probe, candidates in tile_sets.candidates():
        matches = tile_sets.similar(probe, candidates[rank[candidates] < rank[probe]])
        n_edges[probe] += n_texts[matches].sum()
        n_edges[matches] += n_texts[probe]
    return pa.table({"doc_id": tile_sets.ids, "n_links": n_edges}).filter(n_edges > 0)


def _cells(seats: DataFrame, texts: DataFrame, store: Callable) -> GroupedData:
    """Hash-partition each tile's probes into tasks sized by bytes, replicating the tile's members to each task."""
    seats = store(seats)
    n_tasks = ceil(F.sum("n_bytes") / TILE_BYTES).alias("n_tasks")
    seats = seats.join(
        broadcast_ids(
            store(seats.filter("NOT is_member").groupBy("tile").agg(n_tasks))
        ),
        "tile",
    )
    task_expr = "explode(if(is_member, sequence(0L, n_tasks - 1), array(pmod(xxhash64(doc_id), n_tasks)))) AS task"
    task_rows = seats.join(texts, "doc_id").selectExpr("*", task_expr)
    return task_rows.repartition(
        get_cpu_bound_partition_count(texts.sparkSession), "tile", "task"
    ).groupBy("tile", "task")


def verify_edges(
    seats: DataFrame, texts: DataFrame, similarity: JaccardSimilarity, store: Callable
) -> DataFrame:
    """Return verified edges ``(a, b)`` for the tile assignments in ``seats``.

    ``seats`` has the columns ``tile, is_member, doc_id, class_id, n_bytes, keys``.
    """

    def verify(rows: pa.Table) -> pa.Table:
        return _verify_tile_edges(_TileShingleSets(rows, similarity))

    return store(_cells(seats, texts, store).applyInArrow(verify, "a long, b long"))


def count_edges(
    seats: DataFrame, texts: DataFrame, similarity: JaccardSimilarity, store: Callable
) -> DataFrame:
    """Return partial counts ``(doc_id, n_links)`` over all similar pairs in the tile assignments ``seats``.

    ``texts`` must include an ``n_texts`` column.
    """

    def count(rows: pa.Table) -> pa.Table:
        return _count_tile_edges(_TileShingleSets(rows, similarity))

    return _cells(seats, texts, store).applyInArrow(count, "doc_id long, n_links long")


def _with_tiles(
    members: DataFrame, sort_cols: Sequence[str], store: Callable
) -> DataFrame:
    """Sort the members and split them into tiles of about ``TILE_BYTES``, regardless of partition boundaries."""

    def add_offsets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cumulative_bytes = 0
        for batch in batches:
            offsets = cumulative_bytes + lengths_to_offsets(batch["n_bytes"].to_numpy())
            yield batch.append_column("offset", pa.array(offsets[:-1]))
            cumulative_bytes = offsets[-1]

    members = members.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    members = members.mapInArrow(
        add_offsets, members.withColumn("offset", col("n_bytes")).schema
    )
    members = store(members.withColumn("run", spark_partition_id()))
    partition_sizes = members.groupBy("run").agg(F.sum("n_bytes").alias("length"))
    partition_offsets = store(
        partition_sizes.selectExpr(
            "run", f"sum(length) {over([], 'run')} - length AS start"
        )
    )
    return members.join(broadcast_ids(partition_offsets), "run").withColumn(
        "tile", expr(f"(start + offset) DIV {TILE_BYTES}")
    )


def assign_candidates_to_tiles(
    probes: DataFrame,
    postings: DataFrame,
    sets: DataFrame,
    similarity: JaccardSimilarity,
    store: Callable,
) -> DataFrame:
    """Assign the sets in each probed posting list to tiles, and route each probe to the tiles containing its lists.

    Posting lists are filtered to sets whose size and class make them a candidate for some probe. Sets are sorted by
    the lowest ``doc_id`` that probes them and then by class, so each probe's candidates span few tiles.
    A probe skips tiles where its posting list contains only its own class.
    """
    doc_cols = ("doc_id", "class_id", "n_bytes")
    sets = sets.select("doc_id", "class_id", "n_bytes", "n_shingles")
    probes = store(probes.join(sets, "doc_id"))
    only_class = "if(min(class_id) = max(class_id), min(class_id), NULL) AS only_class"
    numerator, denominator = similarity.threshold.as_integer_ratio()
    size_bounds = (
        f"(min(n_shingles) * {numerator} + {denominator - 1}) DIV {denominator} AS smallest",
        "max(n_shingles) AS largest",
    )
    probe_stats = store(
        probes.groupBy("key").agg(
            *exprs("min(doc_id) AS anchor", only_class, *size_bounds)
        )
    )
    is_candidate = (
        "NOT only_class <=> class_id AND n_shingles BETWEEN smallest AND largest"
    )
    candidates = (
        postings.join(broadcast_ids(probe_stats), "key")
        .join(sets, "doc_id")
        .filter(is_candidate)
    )
    members = candidates.groupBy(*doc_cols).agg(
        *exprs("min(anchor) AS anchor", "collect_set(key) AS keys")
    )
    members = _with_tiles(members, ("anchor", "class_id", "doc_id"), store)

    tile_index = (
        members.selectExpr("explode(keys) key", "tile", "class_id")
        .groupBy("key", "tile")
        .agg(expr(only_class))
    )
    tile_index = tile_index.groupBy(
        "key", "only_class", expr(f"tile DIV {_TILES_PER_ROW} AS stretch")
    )
    tile_index = store(tile_index.agg(expr("sort_array(collect_list(tile)) AS tiles")))
    probe_tiles = (
        probes.join(tile_index.hint("merge"), "key")
        .filter("NOT only_class <=> class_id")
        .groupBy(*doc_cols, "stretch")
    )
    probe_tiles = probe_tiles.agg(
        *exprs(
            "array_distinct(flatten(collect_set(tiles))) AS tiles",
            "collect_set(key) AS keys",
        )
    )
    member_tiles = members.selectExpr("tile", "true AS is_member", *doc_cols, "keys")
    return member_tiles.union(
        probe_tiles.selectExpr("explode(tiles)", "false", *doc_cols, "keys")
    )
