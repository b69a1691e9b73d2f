"""Helpers for running DuckDB on the input tables and for comparing results."""

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from hazeline.sources.inputs import SCHEMAS

SERIES_KEYS = ["pollutant", "site_code"]
SERIES_HOUR_KEYS = [*SERIES_KEYS, "local_ts"]
WEATHER = ["wind_dir", "wind_speed", "temperature", "pressure", "rel_hum"]


def parametrize_jobs(*jobs):
    """Run a test once per job, with the job's result as the ``run`` fixture."""
    return pytest.mark.parametrize(
        "run", jobs, indirect=True, ids=[job.__name__ for job in jobs]
    )


def run_sql(sql: str, data_dir) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if name in sql:
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
                )
        return pa.table(connection.sql(sql))


def create_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a Spark DataFrame from tuples, or from a pandas DataFrame by matching column names."""
    struct = StructType.fromDDL(schema)
    records = (
        rows.to_dict("records")
        if isinstance(rows, pd.DataFrame)
        else [dict(zip(struct.names, r)) for r in rows]
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def write_tables(output_dir, **tables: list[dict]) -> None:
    """Write rows as Parquet input tables, filling missing columns with nulls."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), f"{output_dir}/{name}.parquet"
        )


def to_pandas(table) -> pd.DataFrame:
    """Convert a Spark DataFrame or Arrow table to pandas; return pandas input unchanged."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return (
        table.to_pandas(coerce_temporal_nanoseconds=True)
        if isinstance(table, pa.Table)
        else table
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def _column_types(table: pa.Table) -> str:
    return from_arrow_schema(table.schema, prefer_timestamp_ntz=True).simpleString()


def assert_same_rows(actual, expected, rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Assert equal columns and rows, ignoring row order. Rows are aligned on non-float scalar columns first."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert _column_types(actual) == _column_types(expected)
        assert [column.null_count for column in actual.columns] == [
            column.null_count for column in expected.columns
        ]
    actual, expected = to_pandas(actual), to_pandas(expected)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    float_cols = [
        name
        for name in actual
        if "f" in (actual[name].dtype.kind, expected[name].dtype.kind)
    ]
    array_cols = [
        name
        for name in actual
        if len(actual) and isinstance(actual[name].iloc[0], (list, np.ndarray))
    ]
    sort_cols = [
        name for name in actual if name not in float_cols + array_cols
    ] + float_cols
    actual, expected = (
        table.sort_values(sort_cols).reset_index(drop=True)
        for table in (actual, expected)
    )
    for name in actual:
        if name in float_cols:
            actual_col = actual[name].astype(float)
            expected_col = expected[name].astype(float)
            np.testing.assert_allclose(
                actual_col, expected_col, rtol, atol, err_msg=name
            )
        else:
            actual_col, expected_col = (
                table[name].map(tuple) if name in array_cols else table[name]
                for table in (actual, expected)
            )
            mismatches = (actual_col != expected_col) & ~(
                actual_col.isna() & expected_col.isna()
            )
            assert (
                not mismatches.any()
            ), f"{name}:\n{actual[mismatches].head()}\n{expected[mismatches].head()}"
