"""Exact near-duplicate classes of texts under Jaccard similarity of word shingles, by a universe partition.

:mod:`hazeline.llm.segments` explains the pigeonhole argument. The join applies it in four steps, each of which
leaves less for the next and loses no link:

1. Equal texts are represented by one of them.
2. A set with enough segment subsets of its own can have no partner, and is done. That is most of a corpus.
3. Each remaining set is verified against the first holders of a few of its subsets. This connects a group of near
   copies with work in proportion to its size.
4. All subsets and their one-deletion neighbourhoods are indexed. Each set spends its units on the segments whose
   lists hold the fewest sets of other classes, and every candidate that turns up is verified.

Counting each document's links repeats step 4 with every set in a class of its own.
"""

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, max_by, struct

from hazeline.functions.sql import exprs
from hazeline.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    local_connected_components,
)
from hazeline.llm.components import connected_components, with_component
from hazeline.llm.frames import broadcast_ids, map_texts, sanitize_text
from hazeline.llm.segment_index import (
    find_signature_collisions,
    postings,
    private_subsets,
    probes,
)
from hazeline.llm.segments import SegmentPartition, JaccardSimilarity
from hazeline.llm.verification import (
    TILE_BYTES,
    count_edges,
    assign_candidates_to_tiles,
    verify_edges,
)
from hazeline.sources.workspace import materialize, scratch_tables

# Subsets of each set that are tried in step 3.
_FIRST_SUBSETS = 6

_PER_VISIT = [
    f"{figure}_{role}"
    for figure in ("bits", "spare", "clearing")
    for role in ("home", "guest")
]
_PROFILE = f"n_shingles long, band long, {', '.join(f'{name} long' for name in _PER_VISIT)}, first_keys array<long>"


def _shingle_profile(similarity: JaccardSimilarity) -> Column:
    """The size of each text's set, the figures of its two visits (0 where it makes none) and its first subsets."""

    def profile(texts: pa.Array) -> pa.Array:
        sets = similarity.hashed_sets(texts)
        parts = SegmentPartition(sets, similarity)
        figures = np.zeros((5, 2, len(texts)), np.int64)
        n_subsets = np.bincount(parts.visit, minlength=len(parts.set))
        per_visit = (
            parts.band,
            n_subsets,
            parts.bits,
            parts.spare_units(),
            parts.clearing_counts(),
        )
        figures[:, parts.is_guest.astype(int), parts.set] = per_visit
        n_first = np.minimum(figures[1, 0], _FIRST_SUBSETS)
        first_keys = parts.subset_signatures(
            63, concat_ranges(lengths_to_offsets(figures[1, 0])[:-1], n_first)
        )
        columns = np.diff(sets.bounds), figures[0, 0], *figures[2:].reshape(6, -1)
        names = ["n_shingles", "band", *_PER_VISIT, "first_keys"]
        return pa.StructArray.from_arrays(
            [*columns, to_list_array(first_keys, lengths_to_offsets(n_first))], names
        )

    return map_texts("text", profile, _PROFILE)


def _cluster_edges(links: DataFrame, links_per_task: int = 1 << 20) -> DataFrame:
    """Connected components of stored links; each task first folds its share into stars, which saves most rounds."""

    def fold(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        nodes, ends = np.unique_inverse(
            [column.to_numpy() for column in pa.concat_batches(held).columns]
        )
        return pa.record_batch(
            [nodes, nodes[local_connected_components(len(nodes), *ends)]], ["a", "b"]
        )

    def fold_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= links_per_task:
                yield fold(held)
                held = []
        if held:
            yield fold(held)

    shares = links.coalesce(max(1, ceil(links.count() / links_per_task)))
    return connected_components(shares.mapInArrow(fold_all, "a long, b long"))


def _with_min_doc_id(rows: DataFrame, key: str, store: Callable) -> DataFrame:
    """The rows that share their ``key`` with another, each with the smallest ``doc_id`` among them as ``holder``.

    The holders are stored first. Joined straight from their aggregation, a hot key could not be split.
    """
    holders = (
        rows.groupBy(key)
        .agg(*exprs("min(doc_id) AS holder", "count(*) AS n"))
        .filter("n > 1")
        .drop("n")
    )
    return rows.join(broadcast_ids(store(holders)), key)


def _assign_initial_tiles(sets: DataFrame, n_tiles: int, store: Callable) -> DataFrame:
    """Seat each set with the smallest document that shares one of its first subsets."""
    keyed = sets.selectExpr(
        "explode(first_keys) AS key", "doc_id", "doc_id AS class_id", "n_bytes"
    )
    seats = _with_min_doc_id(keyed, "key", store)
    seat = exprs(
        f"pmod(xxhash64(holder), {n_tiles}) AS tile",
        "doc_id = holder AS is_member",
        *keyed.columns[1:],
    )
    return seats.groupBy(*seat).agg(collect_set("key").alias("keys"))


class _SimilaritySearch:
    """Steps 2 to 4, for the ``docs`` with their profiled ``sets``, less the ``copies`` that have a ``holder``."""

    def __init__(
        self,
        docs: DataFrame,
        sets: DataFrame,
        copies: DataFrame,
        similarity: JaccardSimilarity,
        store: Callable,
    ):
        self._copies = copies
        self._similarity = similarity
        self._store = store
        copy_ids = broadcast_ids(copies.select("doc_id"))
        distinct, sets = (
            table.join(copy_ids, "doc_id", "left_anti") for table in (docs, sets)
        )
        private = private_subsets(
            distinct, similarity, sets.agg(F.sum("n_shingles")).first()[0] or 0
        )
        is_cleared = "private_home >= clearing_home AND private_guest >= clearing_guest"
        self._sets = store(
            sets.join(private, "doc_id", "left").filter(
                f"n_shingles > 0 AND ({is_cleared}) IS NOT TRUE"
            )
        )
        self._n_shingles, self._n_bytes = self._sets.agg(
            F.sum("n_shingles"), F.sum("n_bytes")
        ).first()
        self._texts = store(
            docs.join(broadcast_ids(self._sets.select("doc_id")), "doc_id", "left_semi")
        )

    def _seats_across(self, classed: DataFrame) -> DataFrame:
        """Step 4: seat every set with its candidates of another ``class_id``."""
        sets = broadcast_ids(self._store(classed.drop("first_keys")))
        met = self._store(
            find_signature_collisions(
                self._texts.join(sets, "doc_id"), self._similarity, self._n_shingles
            )
        )
        return assign_candidates_to_tiles(
            probes(met, sets), postings(met, sets), sets, self._similarity, self._store
        )

    def links(self) -> DataFrame:
        """Verified links ``(a, b)`` that connect exactly what all similar pairs would."""
        to_holders = self._copies.toDF("a", "b")
        if not self._n_shingles:
            return to_holders
        seats = _assign_initial_tiles(
            self._sets, ceil(self._n_bytes / TILE_BYTES), self._store
        )
        first_links = verify_edges(seats, self._texts, self._similarity, self._store)
        seats = self._seats_across(
            with_component(
                self._sets, _cluster_edges(first_links), "doc_id", "class_id"
            )
        )
        return first_links.union(
            verify_edges(seats, self._texts, self._similarity, self._store)
        ).union(to_holders)

    def link_counts(self) -> DataFrame:
        """``(doc_id, n_links)`` of every document that is similar to another."""
        parts = self._store(
            self._copies.groupBy("holder").count().toDF("doc_id", "n_links")
        )
        if self._n_shingles:
            texts = self._texts.join(broadcast_ids(parts), "doc_id", "left")
            texts = texts.selectExpr(
                "doc_id", "text", "1 + coalesce(n_links, 0) AS n_texts"
            )
            seats = self._seats_across(self._sets.withColumn("class_id", col("doc_id")))
            parts = parts.union(
                count_edges(seats, texts, self._similarity, self._store)
            )
        totals = self._store(
            parts.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
        )
        of_copies = self._copies.join(
            broadcast_ids(totals).toDF("holder", "n_links"), "holder"
        )
        return totals.unionByName(of_copies.drop("holder"))


def _deduplicate_by_id(docs: DataFrame, store: Callable) -> DataFrame:
    """The documents as they are if their ids are unique, which a pass over that column alone shows."""
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    return store(docs.groupBy("doc_id").agg(F.max("text").alias("text")))


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    text: str = "text",
    count_links: bool = False,
) -> DataFrame:
    """Per document: ``doc_id``, its ``n_shingles``, and the smallest id that links reach as ``component_id``.

    A text's set is its distinct windows of ``width`` words, with A to Z in lower case; a shorter text is one
    shingle. Two texts link when the Jaccard similarity of their sets is at least ``threshold``, compared in whole
    numbers. Null and blank texts have an empty set and link with nothing, not even each other.

    ``count_links`` adds ``n_links``, the number of other documents that each links with directly. No pair leaves a
    task for that and equal texts cost nothing, but all pairs among different near copies must then be compared.

    Rows without a ``doc_id`` are left out, rows that share one count once (with the greatest text), and other
    columns are ignored. A text of any length is handled whole, with memory in proportion to that one text.
    """
    similarity = JaccardSimilarity(Fraction(threshold).limit_denominator(10_000), width)
    docs = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), sanitize_text(text).alias("text")
    )
    with scratch_tables(docs.sparkSession) as store:
        docs = _deduplicate_by_id(docs, store)
        digest, n_bytes = exprs(
            "unhex(sha2(text, 256)) AS digest", "octet_length(text) + 64L AS n_bytes"
        )
        sets = docs.select(
            "doc_id", digest, n_bytes, _shingle_profile(similarity).alias("profile")
        )
        sets = store(sets.select("doc_id", "digest", "n_bytes", "profile.*"))
        copies = _with_min_doc_id(sets.filter("n_shingles > 0"), "digest", store)
        copies = store(copies.filter("doc_id != holder").select("doc_id", "holder"))
        search = _SimilaritySearch(docs, sets.drop("digest"), copies, similarity, store)
        sizes = sets.select("doc_id", "n_shingles")
        classes = with_component(
            sizes, _cluster_edges(search.links()), "doc_id", "component_id"
        )
        if count_links:
            classes = classes.join(search.link_counts(), "doc_id", "left").fillna(
                0, ["n_links"]
            )
        return materialize(classes)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, text: str = "text"
) -> DataFrame:
    """Keep one row of each of the :func:`similarity_classes`: that with the smallest id, with all its columns."""
    classes = cluster_near_duplicates(docs, threshold, width, text)
    dropped = broadcast_ids(classes.filter("doc_id != component_id").select("doc_id"))
    kept = docs.filter("doc_id IS NOT NULL").join(
        dropped, docs["doc_id"] == dropped["doc_id"], "left_anti"
    )
    if classes.count() == docs.filter("doc_id IS NOT NULL").count():
        return kept
    return (
        kept.groupBy("doc_id")
        .agg(max_by(struct("*"), sanitize_text(text)).alias("row"))
        .select("row.*")
    )
