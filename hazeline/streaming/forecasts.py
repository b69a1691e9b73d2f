"""Streaming jobs for hourly model scoring and forecast error monitoring."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.functions.clock import MONTH, YEAR, in_months
from hazeline.functions.sql import exprs
from hazeline.models.linear import predict_linear
from hazeline.operators.metrics import ERROR, RELATIVE_ERROR
from hazeline.sources.experiments import ModelStore
from hazeline.sources.incremental import BatchTable, UpsertTable
from hazeline.sources.workspace import broadcast_if_small, collect_metadata
from hazeline.streaming.job import StreamJob
from hazeline.vocabulary import SERIES_KEYS, SERIES_HOUR_KEYS


class HourlyScorer(StreamJob):
    """Scores hourly records with the stored linear model for their series, skipping the training period.

    ``fitted_until`` is a model's last training timestamp. Rows of a series without a model get a null prediction.
    """

    def __init__(self, spark: SparkSession, out_dir: str, models: ModelStore):
        super().__init__(spark, out_dir)
        self.models = models
        self.predictions = BatchTable(spark, f"{out_dir}/predictions")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        scored = predict_linear(
            self.models.load_for(batch_df), batch_df, carry=["fitted_until"]
        )
        out_of_sample = scored.filter("fitted_until IS NULL OR local_ts > fitted_until")
        self.predictions.write(
            out_of_sample.selectExpr(*SERIES_HOUR_KEYS, "target AS y_true", "y_pred"),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.predictions.read()


class ErrorMonitor(StreamJob):
    """Maintains monthly error metrics per model, pollutant and site against a static table of hourly observations."""

    _KEY = ("model", *SERIES_KEYS, "year", "month")
    _TOTALS = {
        "n": "count(*)",
        "error_sum": f"sum({ERROR})",
        "absolute_sum": f"sum(abs({ERROR}))",
        "squared_sum": f"sum({ERROR} * {ERROR})",
        "n_positive": f"count({RELATIVE_ERROR})",
        "relative_sum": f"coalesce(sum({RELATIVE_ERROR}), 0)",
    }
    _METRICS = {
        "bias": "error_sum / n",
        "mae": "absolute_sum / n",
        "mse": "squared_sum / n",
        "mape": "try_divide(relative_sum, n_positive)",
    }

    def __init__(self, spark: SparkSession, out_dir: str, observed: DataFrame):
        super().__init__(spark, out_dir)
        self.observed = observed.selectExpr(*SERIES_HOUR_KEYS, "target AS y_true")
        self.scorecard = UpsertTable(
            spark, f"{out_dir}/scorecard", self._KEY, cluster_by=["year", "month"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        month_counts = collect_metadata(batch_df.groupBy(*exprs(YEAR, MONTH)).count())
        observed = self.observed.filter(
            in_months((year, month) for year, month, _ in month_counts)
        )
        batch_totals = (
            broadcast_if_small(
                batch_df.filter("y_pred IS NOT NULL"),
                sum(n_rows for *_, n_rows in month_counts),
            )
            .join(observed, ["local_ts", *SERIES_KEYS])
            .groupBy(
                "model", *SERIES_KEYS, *exprs(f"{YEAR} AS year", f"{MONTH} AS month")
            )
            .agg(
                *exprs(
                    *(
                        f"{agg_expr} AS {name}"
                        for name, agg_expr in self._TOTALS.items()
                    )
                )
            )
        )
        update_exprs = {name: f"{name} + stored.{name}" for name in self._TOTALS}
        self.scorecard.merge(batch_totals, batch_id, update_exprs, derive=self._METRICS)

    def result(self) -> DataFrame:
        return self.scorecard.read().select(*self._KEY, "n", *self._METRICS)
