"""Output tables: Snappy-compressed Parquet directories with sidecar schema files.

The stored schema keeps a partition column such as ``pollutant`` a string even if its values look numeric,
and makes empty tables readable. It also marks the directory as managed by this module: any other directory
must be empty before it is written to. Store nothing else in a table's directory, as it is overwritten entirely.
"""

import json
import posixpath
from collections.abc import Sequence
from contextlib import AbstractContextManager
from threading import Lock

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from hazeline.functions.sql import is_in, with_columns
from hazeline.session import borrowed_setting
from hazeline.sources.filesystem import Folder

# Spark reads these partition values as null. They are escaped with a "~" prefix, as are values that look escaped.
_NULL_PARTITION_VALUES = ("", "__HIVE_DEFAULT_PARTITION__")

# Consecutive hourly timestamps take almost no space with delta encoding, but dominate table size otherwise.
_DELTA_ENCODING_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#local_ts": False,
}

_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_CONCURRENT_WRITERS = 32

_declaration_lock = Lock()


def encode_partition_value(value: str) -> str:
    """Escape a string partition value so that Spark does not read it back as null."""
    return f"~{value}" if value.lstrip("~") in _NULL_PARTITION_VALUES else value


def _transform_partition_values(
    df: DataFrame, schema: StructType, expr_template: str
) -> DataFrame:
    partition_keys = [
        field.name for field in schema if field.metadata.get("names_folders")
    ]
    is_reserved = {
        key: is_in(f"trim(LEADING '~' FROM {key})", _NULL_PARTITION_VALUES)
        for key in partition_keys
    }
    exprs = {
        key: f"IF({is_reserved[key]}, {expr_template.format(key)}, {key})"
        for key in partition_keys
    }
    return with_columns(df, **exprs) if partition_keys else df


def with_partition_metadata(
    schema: StructType, partition_by: Sequence[str]
) -> StructType:
    """Return the schema with its string partition columns tagged in the field metadata."""

    def tag_field(field: StructField) -> StructField:
        is_string_key = field.name in partition_by and field.dataType == StringType()
        return (
            StructField(field.name, field.dataType, True, {"names_folders": True})
            if is_string_key
            else field
        )

    return StructType(list(map(tag_field, schema)))


class _SchemaHistory:
    """A table's schema versions, stored in ``_schemas/<table>`` next to the table directory."""

    def __init__(self, spark: SparkSession, path: str):
        parent, self._table = posixpath.split(str(path).rstrip("/"))
        self._parent = Folder(spark, parent or ".")
        self._count = len(self._parent.glob(f"_schemas/{self._table}/*.json"))

    def _file(self, version: int) -> str:
        return f"_schemas/{self._table}/{version}.json"

    def current(self) -> str | None:
        return self._parent.read_text(self._file(self._count)) if self._count else None

    def declare(self, schema: StructType) -> None:
        if not self._count:
            if self._parent.is_occupied(self._table):
                raise FileExistsError(
                    f"{self._parent.qualified()}/{self._table} holds other files"
                )
            self._parent.create(self._table)
        if self.current() != schema.json():
            self._parent.publish_text(self._file(self._count + 1), schema.json())


def declare_table(
    spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str] = ()
) -> StructType:
    """Register a table's schema before writing; raise if a new table would overwrite existing files."""
    declared_schema = with_partition_metadata(schema.toNullable(), partition_by)
    with _declaration_lock:
        _SchemaHistory(spark, path).declare(declared_schema)
    return declared_schema


def get_table_schema(spark: SparkSession, path: str) -> StructType:
    """Return the declared schema of a table."""
    schema_json = _SchemaHistory(spark, path).current()
    if schema_json is None:
        raise FileNotFoundError(f"no table at {path}")
    return StructType.fromJson(json.loads(schema_json))


def parquet_writer(
    df: DataFrame,
    partition_by: Sequence[str] = (),
    keep_others: bool = False,
    sort_by: Sequence[str] = (),
    rebalance: bool = True,
) -> DataFrameWriter:
    """Build a Parquet writer in overwrite mode; ``keep_others`` enables dynamic partition overwrite.

    Partitioning by year creates so many partitions that each task would write many small files. The data is
    therefore rebalanced first, which coalesces small partitions and splits skewed ones across tasks. Disable
    ``rebalance`` if it is already distributed by year. Other partition layouts need no shuffle.
    """
    df = _transform_partition_values(
        df, with_partition_metadata(df.schema, partition_by), "concat('~', {})"
    )
    if rebalance and "year" in partition_by:
        df = df.hint("rebalance", *partition_by)
    if sort_by:
        df = df.sortWithinPartitions(*partition_by, *sort_by)
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    options = {
        "compression": "snappy",
        "partitionOverwriteMode": "dynamic" if keep_others else "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
        **(_DELTA_ENCODING_OPTIONS if "local_ts" in df.columns else {}),
    }
    return writer.format("parquet").mode("overwrite").options(**options)


def use_concurrent_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Let tasks keep one file open per output partition, avoiding a sort by partition that would likely spill.

    Intended for writes to a few partitions directly from a scan, where the rows per task are unbounded. A task that
    exceeds the writer limit falls back to sorting its remaining rows. A user-configured limit is left unchanged.
    """
    return borrowed_setting(spark, _CONCURRENT_WRITERS_KEY, _MAX_CONCURRENT_WRITERS)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimiser prunes from any query plan."""
    return spark.read.schema(schema).parquet().limit(0)


def scan_parquet(
    spark: SparkSession, schema: StructType, *paths: str, **options: str
) -> DataFrame:
    """Read the output of :func:`parquet_writer`, using a schema tagged by :func:`with_partition_metadata`."""
    df = _transform_partition_values(
        spark.read.schema(schema).options(**options).parquet(*map(str, paths)),
        schema,
        "substr({}, 2)",
    )
    return df if df.columns == schema.names else df.selectExpr(*schema.names)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Create or overwrite an entire table and return it, read back from storage."""
    schema = declare_table(df.sparkSession, path, df.schema, partition_by)
    parquet_writer(df, partition_by).save(str(path))
    return scan_parquet(df.sparkSession, schema, path)


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and return the entire table."""
    schema = declare_table(df.sparkSession, path, df.schema, partition_by)
    parquet_writer(df, partition_by, keep_others=True).save(str(path))
    return scan_parquet(df.sparkSession, schema, path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table with its declared schema."""
    return scan_parquet(spark, get_table_schema(spark, path), path)
