"""Upserts duplicate, late-arriving and revised records into a table of current readings."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.functions.clock import YEAR
from hazeline.operators.ranking import distinct_rows
from hazeline.operators.readings import filter_usable_readings
from hazeline.sources.incremental import HourlyUpsertTable

_KEY = ("local_ts", "site_code", "dataset", "parameter_name", "instrument", "year")

# Sentinel outside the range of real IDs; readings with a null instrument ID are treated as a single instrument.
_NULL_INSTRUMENT_ID = 2**32


class CurrentReadings:
    """Stores the latest reading per dataset, site, hour, parameter and instrument.

    Deduplication keeps the latest ``date_of_last_change`` (nulls last), breaking ties by highest value. This is a
    total order, so merges are idempotent and independent of arrival order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = HourlyUpsertTable(
            spark, path, _KEY, folded=True, partition_by=("dataset", "year")
        )

    def merge(self, raw_df: DataFrame) -> None:
        """Upsert raw readings, scanning only affected dataset/year partitions and writing only new or updated rows."""
        readings = filter_usable_readings(raw_df).selectExpr(
            "dataset",
            f"{YEAR} AS year",
            "site_code",
            "local_ts",
            "parameter_name",
            f"coalesce(poc, {_NULL_INSTRUMENT_ID}) AS instrument",
            "date_of_last_change",
            "sample_measurement",
        )
        batch_id = self.table.next_batch()

        def select_upserts(versions: DataFrame) -> DataFrame:
            # Ties resolve to the stored version, so a replay writes nothing.
            order_by = (
                "date_of_last_change DESC NULLS LAST, sample_measurement DESC, batch"
            )
            return (
                distinct_rows(versions, _KEY, order_by)
                .filter(f"batch = {batch_id}")
                .drop("batch")
            )

        self.table.merge(readings, batch_id, select_upserts)

    def read(self) -> DataFrame:
        """Return the current readings."""
        columns = (
            "dataset",
            "year",
            "site_code",
            "local_ts",
            "parameter_name",
            "date_of_last_change",
        )
        poc_expr = f"int(nullif(instrument, {_NULL_INSTRUMENT_ID})) AS poc"
        return self.table.read().selectExpr(*columns, "sample_measurement", poc_expr)
