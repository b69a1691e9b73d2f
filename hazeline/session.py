"""SparkSession configuration and concurrent execution of independent Spark actions."""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    # Hourly readings compress to a few bytes per row, so even a small file or shuffle is worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches are grouped by dataset, year and parameter; a few hundred groups need no sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "512",
    # Let AQE scale a cached micro-batch's partition count, and thus its output file count, to its size.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The same stage runs for each of a dozen datasets; a shared class name lets codegen compile it only once.
    "spark.sql.codegen.useIdInClassName": "false",
}

MAX_CONCURRENT_ACTIONS = 8

# Feature rows sorted per task: about 30 MB, or 100 MB including a forest model fitted on them.
SORTED_ROWS = 125_000

_conf_override_lock = Lock()
_conf_override_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; under ``spark-submit``, leave ``master`` unset."""
    builder = SparkSession.builder.appName("hazeline").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply :data:`SQL_DEFAULTS` without overriding values already set on the session."""
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def borrowed_setting(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    """Temporarily set a Spark config unless the user has set it; unset it when the last context using it exits."""
    with _conf_override_lock:
        if (
            is_overridden := (spark, key) in _conf_override_ref_counts
            or spark.conf.get(key, None) is None
        ):
            spark.conf.set(key, value)
            _conf_override_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        if is_overridden:
            with _conf_override_lock:
                _conf_override_ref_counts[spark, key] -= 1
                if not _conf_override_ref_counts[spark, key]:
                    del _conf_override_ref_counts[spark, key]
                    spark.conf.unset(key)


def limit_arrow_batches_by_rows(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches by row count only, which is sufficient when all rows are small.

    With any lower byte limit, Spark recomputes the size of every column after each row, at several times the cost
    of the conversion itself.
    """
    return borrowed_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", 2**31 - 1
    )


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks that the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_cpu_bound_partition_count(spark: SparkSession) -> int:
    """Return the partition count for CPU-bound work on small inputs, which AQE would coalesce too aggressively."""
    return max(
        get_task_slots(spark), int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    )


def get_sort_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return enough partitions to bound the rows sorted per task, at least :func:`get_cpu_bound_partition_count`."""
    return max(get_cpu_bound_partition_count(spark), math.ceil(n_rows / SORTED_ROWS))


def fits_one_wave(spark: SparkSession, n_rows: int) -> bool:
    """Return whether ``n_rows`` rows can be sorted with one task per slot."""
    return n_rows <= get_task_slots(spark) * SORTED_ROWS


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent actions concurrently in the caller's job group and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
