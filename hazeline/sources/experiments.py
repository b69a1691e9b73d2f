"""Storage for experiment artifacts: results, predictions, data splits and fitted models."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from hazeline.functions.sql import literal
from hazeline.operators.series import slice_series
from hazeline.sources.filesystem import Folder, sanitize_name, sanitize_name_expr
from hazeline.sources.incremental import UpsertTable
from hazeline.sources.tables import (
    declare_table,
    parquet_writer,
    read_table,
    overwrite_partitions,
)
from hazeline.vocabulary import SERIES_KEYS


class ExperimentStore:
    """One table per artifact, such as ``results`` or ``predictions``, partitioned by model and pollutant."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)

    def save(self, df: DataFrame, artifact: str, model: str) -> None:
        """Overwrite all of a model's partitions of an artifact, including pollutants absent from ``df``."""
        artifact_df = df.drop("model").selectExpr(f"{literal(model)} AS model", "*")
        schema = artifact_df.selectExpr("*", "model AS model_key").schema
        declare_table(
            self.spark, f"{self.root}/{artifact}", schema, ["model_key", "pollutant"]
        )
        parquet_writer(artifact_df, ["pollutant"]).save(
            f"{self.root}/{artifact}/model_key={sanitize_name(model)}"
        )

    def save_all(self, df: DataFrame, artifact: str) -> None:
        """Overwrite only the (``model``, ``pollutant``) partitions of an artifact that are present in ``df``."""
        artifact_df = df.selectExpr(
            "model", "* EXCEPT (model)", f"{sanitize_name_expr('model')} AS model_key"
        )
        overwrite_partitions(
            artifact_df, f"{self.root}/{artifact}", ["model_key", "pollutant"]
        )

    def load(
        self,
        artifact: str,
        model: str | None = None,
        pollutant: str | None = None,
        site: str | None = None,
    ) -> DataFrame:
        """Load an artifact, optionally filtered by model, pollutant or site; other partitions are pruned."""
        df = read_table(self.spark, f"{self.root}/{artifact}")
        if model is not None:
            df = df.filter(f"model_key = {literal(sanitize_name(model))}")
        return slice_series(df.drop("model_key"), pollutant, site)

    def all_predictions(self, model: str | None = None) -> DataFrame:
        """Return the union of the test predictions and any stored holdout predictions."""
        holdout = (
            ["holdout_predictions"]
            if Folder(self.spark, self.root).has("holdout_predictions")
            else []
        )
        return reduce(
            DataFrame.unionByName,
            (self.load(name, model) for name in ("predictions", *holdout)),
        )


class ModelStore:
    """Storage for fitted models of one type. Models are plain tables, so loading them executes no stored code."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = UpsertTable(spark, root, SERIES_KEYS)

    def save(self, models_df: DataFrame) -> DataFrame:
        """Upsert models by series key and return the written batch, read back from storage."""
        batch_id = self._table.next_batch()
        self._table.write(models_df, batch_id)
        return self._table.read_with_batch([batch_id]).drop("batch")

    def load(self, pollutant: str | None = None, site: str | None = None) -> DataFrame:
        """Load the models, optionally filtered by pollutant or site."""
        return slice_series(self._table.read(), pollutant, site)

    def load_for(self, df: DataFrame) -> DataFrame:
        """Load only the models whose series keys are present in ``df``."""
        keys_df = df.select(*SERIES_KEYS).distinct()
        return self._table.lookup(keys_df, SERIES_KEYS, self._table.next_batch()).join(
            keys_df, list(SERIES_KEYS), "left_semi"
        )

    def is_empty(self) -> bool:
        """Return whether the store has no committed batches."""
        return not self._table.batches()
