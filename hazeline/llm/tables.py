"""Schemas and loaders for the corpus tables. Files may have narrower integer types and extra columns."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.session import get_task_slots
from hazeline.sources.inputs import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "pages": "page_id bigint, url string, html string",
}

# Tables in this size range are often a single row group read by one task, but are large enough to be worth repartitioning.
_REPARTITION_BYTE_RANGE = range(2 << 20, 128 << 20)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from :data:`SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``vec_id`` and ``embedding`` from ``embeddings``, preserving the stored precision (float or double)."""
    return spark.read.parquet(table_path(data_dir, "embeddings")).select(
        "vec_id", "embedding"
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small table with few files across all cores before expensive per-row work; otherwise a no-op."""
    slots = get_task_slots(df.sparkSession)
    n_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    needs_repartition = (
        n_bytes in _REPARTITION_BYTE_RANGE and 2 * len(df.inputFiles()) <= slots
    )
    return df.repartition(slots, df[0]) if needs_repartition else df
