"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct

from hazeline.llm.arrays import byte_lengths, slice_by_size

# Bytes of text a task processes at a time. Intermediate arrays need tens of times as much memory.
CHUNK_BYTES = 2 << 20

# Broadcast threshold, in cells, for a table of ids and counts: about 100 MB as a hash table.
MAX_BROADCAST_CELLS = 2_000_000


def sanitize_text(column: str | Column) -> Column:
    """Coerce a text column to valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(column, lit("")))


def map_texts(
    column: str | Column,
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply a vectorized function to whole texts in chunks of about ``chunk_bytes``, treating nulls as empty."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                function(texts[rows])
                for rows in slice_by_size(byte_lengths(texts), chunk_bytes)
            ]
        )

    return arrow_udf(apply, return_type)(sanitize_text(column))


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks that hold about ``CHUNK_BYTES`` of ``text``, or a single oversized text."""
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_size(byte_lengths(batch["text"]), CHUNK_BYTES)
    )


def nest(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``temp_columns``."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_columns.items()),
    )


def unnest(df: DataFrame, added_columns: Sequence[str]) -> DataFrame:
    """Undo :func:`nest`, keeping ``added_columns``, which replace any input columns of the same name."""
    input_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_columns
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in input_columns), *added_columns
    )


def broadcast_ids(df: DataFrame) -> DataFrame:
    """Count a materialized table of fixed-width columns and add a broadcast hint if it is small.

    Larger tables get a sort-merge join hint, which lets adaptive query execution split skewed partitions.
    """
    return df.hint(
        "broadcast" if df.count() * len(df.columns) <= MAX_BROADCAST_CELLS else "merge"
    )
