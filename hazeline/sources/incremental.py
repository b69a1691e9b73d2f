"""Crash-safe Parquet tables that are written incrementally in batches.

Each batch is one Spark write to its own ``batch=<id>`` directory and is committed only once its ``_SUCCESS``
marker exists. Rewriting a batch ID overwrites that batch, so replaying a micro-batch is idempotent.
Earlier batches are immutable.
"""

import re
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from hazeline.functions.sql import is_in, over, with_columns
from hazeline.functions.weeks import (
    N_FOLDED,
    count_hours,
    fold_weeks,
    gather_weeks,
    unfold_weeks,
)
from hazeline.sources.filesystem import Folder
from hazeline.sources.tables import (
    declare_table,
    parquet_writer,
    scan_parquet,
    get_table_schema,
)
from hazeline.sources.workspace import (
    MAX_BROADCAST_ROWS,
    cached,
    collect_metadata,
    scratch_tables,
)


class BatchTable:
    """An append-only table.

    Data is partitioned by ``partition_by`` and sorted within each file by ``cluster_by``. Lookups on these columns
    benefit from partition pruning and Parquet row group skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = str(path)
        self.partition_by = tuple(partition_by)
        self.cluster_by = tuple(cluster_by)
        self._folder = Folder(spark, self.path)
        self._complete: list[int] = []

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order.

        Earlier batches are immutable, so the cached directory listing is reused if it covers every ID below
        ``before``. A stream therefore lists its tables only once, however long it runs.
        """
        if before is None or not self._complete or self._complete[-1] < before - 1:
            markers = self._folder.glob("batch=*/_SUCCESS")
            self._complete = sorted(
                int(re.search(r"batch=(\d+)/_SUCCESS$", marker)[1])
                for marker in markers
            )
        return self._complete[
            : None if before is None else bisect_left(self._complete, before)
        ]

    def next_batch(self) -> int:
        """Return the ID after the last committed batch, so that a partially written batch gets overwritten."""
        return max(self.batches(), default=-1) + 1

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as the given batch."""
        prior_ids = self.batches(before=batch_id)
        if self._complete and batch_id < self._complete[-1]:
            raise ValueError(
                f"{self.path} is already past batch {batch_id}; was the stream's checkpoint lost?"
            )
        declare_table(self.spark, self.path, df.schema, self.partition_by)
        self._complete = prior_ids
        parquet_writer(df, self.partition_by, sort_by=self.cluster_by).save(
            f"{self.path}/batch={batch_id}"
        )
        self._complete = [*prior_ids, batch_id]

    def read_with_batch(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), with each row's batch ID in the ``batch`` column."""
        paths = (
            f"{self.path}/batch={batch_id}"
            for batch_id in (self.batches() if batch_ids is None else batch_ids)
        )
        return scan_parquet(
            self.spark,
            get_table_schema(self.spark, self.path).add("batch", "long"),
            *paths,
            basePath=self.path,
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table, optionally as a snapshot from before the given batch."""
        return self.read_with_batch(self.batches(before)).drop("batch")


class CompactingTable(BatchTable):
    """An append-only table that compacts its batches to keep frequent reads cheap.

    Every 16th batch compacts the preceding 15, every 256th the preceding 255, and so on. A reader opens at most
    15 batches per compaction level (power of 16), and a row is rewritten once per level.
    """

    FAN_IN = 16

    def _first_absorbed(self, batch_id: int) -> int:
        span = 1
        while (batch_id + 1) % (span * self.FAN_IN) == 0:
            span *= self.FAN_IN
        return batch_id + 1 - span

    def _live_batches(self, before: int | None) -> list[int]:
        batch_ids, live_ids = self.batches(before), []
        while n_remaining := (
            bisect_left(batch_ids, self._first_absorbed(live_ids[0]))
            if live_ids
            else len(batch_ids)
        ):
            live_ids.insert(0, batch_ids[n_remaining - 1])
        return live_ids

    def _current(self, versions_df: DataFrame, batch_ids: Sequence[int]) -> DataFrame:
        return versions_df.drop("batch")

    def superseded(self) -> list[str]:
        """Return the directories that are safe to expire: no reader or replay of the last batch needs them."""
        last_id = self.next_batch() - 1
        live_ids = self._live_batches(before=last_id)
        return [
            f"{self.path}/batch={old_id}"
            for old_id in self.batches(before=last_id)
            if old_id not in live_ids
        ]

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows; filters on key columns are pushed down to the scan."""
        batch_ids = self._live_batches(before)
        return self._current(self.read_with_batch(batch_ids), batch_ids)

    def lookup(self, keys_df: DataFrame, keys: Sequence[str], before: int) -> DataFrame:
        """Return a superset of the current rows that match ``keys_df`` on ``keys``.

        ``keys_df`` must also contain the partition and cluster columns.
        """
        layout_cols = (*self.partition_by, *self.cluster_by)
        batch_ids = self._live_batches(before)
        df = self.read_with_batch(batch_ids)
        if batch_ids:
            group_counts = collect_metadata(keys_df.groupBy(*layout_cols).count())
            for column in layout_cols:
                df = df.filter(
                    is_in(column, sorted({row[column] for row in group_counts}))
                )
            if sum(row["count"] for row in group_counts) <= MAX_BROADCAST_ROWS:
                df = df.join(
                    keys_df.select(*keys).hint("broadcast"), list(keys), "left_semi"
                )
        return self._current(df, batch_ids)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as the given batch, together with any earlier batches that are due for compaction."""
        if ids_to_compact := [
            i
            for i in self._live_batches(batch_id)
            if i >= self._first_absorbed(batch_id)
        ]:
            versions_df = df.selectExpr("*", f"{batch_id}L AS batch").unionByName(
                self.read_with_batch(ids_to_compact)
            )
            df = self._current(versions_df, [*ids_to_compact, batch_id]).hint(
                "rebalance", *self.cluster_by
            )
        super().write(df, batch_id)


class UpsertTable(CompactingTable):
    """A merge-on-read table in which a batch's rows for a key replace all earlier rows with that key.

    A batch stores only the changed keys, so write cost does not grow with table size. Key columns must be
    non-null, and they must determine the partition and cluster columns.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], **layout):
        super().__init__(spark, path, **layout)
        self.keys = list(keys)

    def _current(self, versions_df: DataFrame, batch_ids: Sequence[int]) -> DataFrame:
        if len(batch_ids) > 1:
            versions_df = versions_df.selectExpr(
                "*", f"batch = max(batch) {over(self.keys)} AS _latest"
            ).filter("_latest")
        return versions_df.drop("batch", "_latest")

    def merge(
        self,
        df: DataFrame,
        batch_id: int,
        update: Mapping[str, str] | None = None,
        when: str = "true",
        derive: Mapping[str, str] | None = None,
    ) -> None:
        """Upsert ``df``, which must have one row per key, like SQL's ``MERGE``.

        A matched row is updated only if the ``when`` condition holds, and takes the source values except for the
        columns in ``update``. Both can reference the source columns and the existing row as the struct ``stored``.
        The columns in ``derive`` are then computed from each merged row.
        """
        if not self.batches(before=batch_id):
            self.write(with_columns(df, **derive or {}), batch_id)
            return
        update_exprs = {
            column: f"IF(stored IS NULL, {column}, {expr})"
            for column, expr in (update or {}).items()
        }
        with cached(df) as source_df:
            existing_df = self.lookup(source_df, self.keys, before=batch_id)
            target_df = existing_df.selectExpr(*self.keys, "struct(*) AS stored").hint(
                "merge"
            )
            upserts_df = source_df.join(target_df, self.keys, "left").filter(
                f"stored IS NULL OR ({when})"
            )
            merged_df = with_columns(upserts_df, **update_exprs).selectExpr(*df.columns)
            self.write(with_columns(merged_df, **derive or {}), batch_id)


class HourlyUpsertTable(CompactingTable):
    """Like an :class:`UpsertTable` with one row per key, but with hourly rows packed into weekly arrays for shuffles.

    The keys include ``local_ts`` and an enclosing period, such as the week or year. A ``folded`` table is also
    stored packed by week, which avoids repacking on every merge and allows predicate pushdown on key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        folded: bool = False,
        **layout,
    ):
        super().__init__(spark, path, **layout)
        self.keys, self.folded = list(keys), folded
        self._periods = [column for column in keys if column != "local_ts"]

    def _as_weeks(self, df: DataFrame) -> DataFrame:
        return (
            df if N_FOLDED in df.columns else fold_weeks(df, [*self._periods, "batch"])
        )

    def _as_stored(self, hourly_df: DataFrame) -> DataFrame:
        return self._as_weeks(hourly_df) if self.folded else hourly_df

    def _gathered(self, weekly_df: DataFrame, n_rows: int) -> DataFrame:
        """Add each week's latest batch ID (``_last``) and a ``_plain`` flag: one packed row, no duplicate hours."""
        window = over([*self._periods, "_start"])
        is_unique = (
            f"count(*) {window} = 1 AND size(array_distinct(_offset)) = {N_FOLDED}"
        )
        return with_columns(
            gather_weeks(weekly_df, self._periods, n_rows),
            _last=f"max(batch) {window}",
            _plain=is_unique,
        )

    def _latest_hours(
        self, versions_df: DataFrame, batch_ids: Sequence[int]
    ) -> DataFrame:
        if len(batch_ids) < 2:
            return (unfold_weeks(versions_df) if self.folded else versions_df).drop(
                "batch"
            )
        df = unfold_weeks(
            self._gathered(self._as_weeks(versions_df), _count_total_hours(versions_df))
        )
        conflicts_df = df.filter("NOT _plain").selectExpr(
            "*", f"batch = max(batch) {over(self.keys)} AS _latest"
        )
        return (
            df.filter("_plain")
            .union(conflicts_df.filter("_latest").drop("_latest"))
            .drop("batch", "_last", "_plain")
        )

    def _current(self, versions_df: DataFrame, batch_ids: Sequence[int]) -> DataFrame:
        return self._as_stored(self._latest_hours(versions_df, batch_ids))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest row for each key."""
        batch_ids = self._live_batches(before)
        return self._latest_hours(self.read_with_batch(batch_ids), batch_ids)

    def merge(
        self,
        df: DataFrame,
        batch_id: int,
        resolve_conflicts: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert ``df``, which may contain duplicate keys, in a single shuffle.

        ``resolve_conflicts`` receives the source rows and all stored versions of the affected weeks, each with its
        ``batch``, and returns the new row for every changed key. It can group by the keys without another shuffle.
        In a ``folded`` table, new weeks without duplicate hours skip conflict resolution and are written as is.
        """
        layout_cols = (*self.partition_by, *self.cluster_by)
        batch_ids = self._live_batches(batch_id)
        with scratch_tables(self.spark) as materialize:
            weekly_df = materialize(self._as_weeks(df)).selectExpr(
                "*", f"{batch_id}L AS batch"
            )
            group_counts = collect_metadata(
                weekly_df.groupBy(*layout_cols).sum(N_FOLDED)
            )
            n_rows = sum(row[-1] for row in group_counts)
            if batch_ids:
                existing_df = self.read_with_batch(batch_ids)
                if self.folded != (N_FOLDED in existing_df.columns):
                    raise ValueError(f"{self.path} is stored in another layout")
                for column in layout_cols:
                    existing_df = existing_df.filter(
                        is_in(column, sorted({row[column] for row in group_counts}))
                    )
                weekly_df = weekly_df.unionByName(
                    self._as_weeks(existing_df), allowMissingColumns=True
                )
                n_rows += _count_total_hours(existing_df)
            changed_df = self._gathered(weekly_df, n_rows).filter(f"_last = {batch_id}")
            conflicts_df = (
                changed_df.filter("NOT _plain") if self.folded else changed_df
            )
            merged_df = self._as_stored(
                resolve_conflicts(unfold_weeks(conflicts_df.select(*weekly_df.columns)))
            )
            self.write(
                (
                    merged_df.union(
                        changed_df.filter("_plain").select(*merged_df.columns)
                    )
                    if self.folded
                    else merged_df
                ),
                batch_id,
            )


def _count_total_hours(df: DataFrame) -> int:
    return df.selectExpr(count_hours(df)).first()[0]
