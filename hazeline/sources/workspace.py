"""Utilities for materializing intermediate results to shared storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, Row, SparkSession

from hazeline.sources.filesystem import Folder
from hazeline.sources.tables import (
    parquet_writer,
    scan_parquet,
    with_partition_metadata,
)

# Maximum number of metadata rows (partition values or pivot columns) to collect to the driver.
MAX_METADATA_ROWS = 100_000

# Maximum row count for broadcasting a narrow table (keys and a few numeric columns).
MAX_BROADCAST_ROWS = 100_000

_scratch_roots: dict[str, str] = {}
_scratch_lock = Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(
        Folder(spark, f"file://{tempfile.gettempdir()}").create_temporary("hazeline")
    )
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a unique output path under the shared directory."""
    return (
        str(out_dir).rstrip("/")
        if out_dir
        else f"{get_shared_dir(spark)}/output-{uuid.uuid4().hex}"
    )


def _get_scratch_root(spark: SparkSession) -> str:
    shared_dir = get_shared_dir(spark)
    with _scratch_lock:
        if shared_dir not in _scratch_roots:
            _scratch_roots[shared_dir] = Folder(spark, shared_dir).create_temporary(
                "scratch"
            )
    return _scratch_roots[shared_dir]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared scratch directory, which is deleted when the application exits."""
    return f"{_get_scratch_root(spark)}/{uuid.uuid4().hex}"


def _write_and_reload(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    parquet_writer(df, partition_by).mode("errorifexists").save(path)
    return scan_parquet(
        df.sparkSession, with_partition_metadata(df.schema, partition_by), path
    )


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Compute ``df`` once and truncate its lineage by writing it to an application-scoped scratch table."""
    return _write_and_reload(df, new_scratch_path(df.sparkSession), partition_by)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a :func:`materialize` variant for iterative algorithms; its tables are deleted when the block exits."""
    with Folder(spark, _get_scratch_root(spark)).borrowed_subfolder() as temp_dir:
        yield lambda df, partition_by=(): _write_and_reload(
            df, f"{temp_dir}/{uuid.uuid4().hex}", partition_by
        )


def broadcast_if_small(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow table if it is small. Triggers a count unless ``n_rows`` gives an upper bound.

    Larger tables use a sort-merge join, where adaptive query execution handles skewed keys.
    """
    n_rows = df.count() if n_rows is None else n_rows
    return df.hint("broadcast" if n_rows <= MAX_BROADCAST_ROWS else "merge")


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the context. Lineage is preserved, so lost partitions can be recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def collect_metadata(df: DataFrame) -> list[Row]:
    """Collect partition values or column names, raising instead of truncating above ``MAX_METADATA_ROWS``."""
    rows = df.limit(MAX_METADATA_ROWS + 1).collect()
    if len(rows) > MAX_METADATA_ROWS:
        raise ValueError(
            f"more than {MAX_METADATA_ROWS} distinct values of {df.columns}"
        )
    return rows
