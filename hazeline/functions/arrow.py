"""Helpers for processing Spark's Arrow batches with NumPy on executors."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def build_output_schemas(
    df: DataFrame, input_cols: Sequence[str], added_ddl: str
) -> tuple[StructType, pa.Schema]:
    """Build Spark and Arrow output schemas from ``input_cols`` plus the columns defined in ``added_ddl``."""
    schema = StructType(
        [*(df.schema[name] for name in input_cols), *StructType.fromDDL(added_ddl)]
    ).toNullable()
    return schema, to_arrow_schema(schema)


def pack_columns(
    df: DataFrame, exclude_cols: Sequence[str]
) -> tuple[DataFrame, Callable[[pa.Table], pa.Table]]:
    """Pack same-typed columns, except ``exclude_cols``, into arrays; also return an executor-side unpack function.

    Spark recomputes the size of every column in an Arrow batch after each row, so a few arrays transfer much faster.
    """
    cols_by_type = defaultdict(list)
    for field in df.schema:
        if field.name not in exclude_cols:
            cols_by_type[field.dataType].append(field.name)
    packed_cols = {
        f"_pack_{index}": names
        for index, names in enumerate(cols_by_type.values())
        if len(names) > 1
    }
    other_cols = [
        name
        for name in df.columns
        if not any(name in names for names in packed_cols.values())
    ]

    def unpack(table: pa.Table) -> pa.Table:
        columns = {name: table[name] for name in other_cols}
        for alias, names in packed_cols.items():
            columns |= {
                name: pc.list_element(table[alias], index)
                for index, name in enumerate(names)
            }
        return pa.table(columns)

    return (
        df.selectExpr(
            *other_cols,
            *(
                f"array({', '.join(names)}) AS {alias}"
                for alias, names in packed_cols.items()
            ),
        ),
        unpack,
    )


def map_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    func: Callable[[pa.Table], Iterable[dict]],
    added_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each group and prepend the group key to its output rows. Groups must be of bounded size."""
    schema, arrow_schema = build_output_schemas(df, group_cols, added_ddl)

    def apply(group: pa.Table) -> pa.Table:
        key = {name: group[name][0].as_py() for name in group_cols}
        return pa.Table.from_pylist([key | row for row in func(group)], arrow_schema)

    return df.groupBy(*group_cols).applyInArrow(apply, schema)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], group_cols: Sequence[str]
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Regroup the batches of a sorted partition by key, without holding a whole group in memory."""

    def iter_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in filter(len, batches):
            changed = [
                pc.not_equal(batch[name][1:], batch[name][:-1]).to_numpy(
                    zero_copy_only=False
                )
                for name in group_cols
            ]
            for start, stop in pairwise(
                [0, *(np.flatnonzero(np.any(changed, axis=0)) + 1), len(batch)]
            ):
                yield tuple(batch[name][start].as_py() for name in group_cols), batch[
                    start:stop
                ]

    return (
        map(itemgetter(1), group)
        for _, group in groupby(iter_slices(), key=itemgetter(0))
    )


def list_column_to_numpy(column: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert an Arrow list column to one NumPy array per row."""
    return [row.values.to_numpy() for row in column]
