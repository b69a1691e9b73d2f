"""Streaming jobs for hourly weather and pollutant concentrations."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hazeline.functions.clock import WEEK, YEAR
from hazeline.functions.sql import exprs, stack
from hazeline.operators.cleaning import clean_weather
from hazeline.operators.features import daily_stats
from hazeline.operators.jumps import temperature_changes
from hazeline.operators.panels import union_years
from hazeline.session import run_concurrently
from hazeline.sources.incremental import BatchTable, UpsertTable, CompactingTable
from hazeline.sources.workspace import cached
from hazeline.streaming.job import StreamJob
from hazeline.vocabulary import SERIES_KEYS, SERIES_HOUR_KEYS, SITE_HOUR_KEYS, WEATHER


class DailyStats(StreamJob):
    """Incrementally updates daily statistics per pollutant, site and parameter."""

    _KEY = (*SERIES_KEYS, "parameter_name", "local_date")

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self.days = UpsertTable(
            spark, f"{out_dir}/days", self._KEY, cluster_by=["week"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_stats = daily_stats(batch_df, "concentration", self._KEY[:-1])
        n_total = "(n + stored.n)"
        # Merge variances using the difference of the means to avoid catastrophic cancellation between large squares.
        ss_within = "n * pow(day_std, 2) + stored.n * pow(stored.day_std, 2)"
        ss_between = f"pow(day_mean - stored.day_mean, 2) * n * stored.n / {n_total}"
        min_expr = "least(day_min, stored.day_min)"
        max_expr = "greatest(day_max, stored.day_max)"
        update_exprs = {
            "n": n_total,
            "day_mean": f"(day_sum + stored.day_sum) / {n_total}",
            "day_sum": "day_sum + stored.day_sum",
            "day_min": min_expr,
            "day_max": max_expr,
            "day_std": f"IF({min_expr} < {max_expr}, sqrt(({ss_within} + {ss_between}) / {n_total}), 0)",
        }
        self.days.merge(
            batch_stats.selectExpr("*", "unix_date(local_date) DIV 7 AS week"),
            batch_id,
            update_exprs,
        )

    def result(self) -> DataFrame:
        return self.days.read().select(
            *self._KEY, "n", "day_mean", "day_sum", "day_min", "day_max", "day_std"
        )


class WeatherJoin(StreamJob):
    """Joins concentrations with cleaned weather on site and hour, regardless of arrival order.

    Without a watermark, a stream-stream join would accumulate unbounded executor state. Instead, both inputs are
    stored by year and week, and each joined row is appended by the batch in which its second side arrives.
    """

    def __init__(self, spark: SparkSession, out_dir: str, excluded_months: DataFrame):
        super().__init__(spark, out_dir)
        self.excluded_months = excluded_months
        self.weather = CompactingTable(
            spark, f"{out_dir}/weather_seen", partition_by=["year"], cluster_by=["week"]
        )
        self.pollutants = CompactingTable(
            spark,
            f"{out_dir}/pollutants_seen",
            partition_by=["year"],
            cluster_by=["week"],
        )
        self.joined = BatchTable(spark, f"{out_dir}/joined")

    @staticmethod
    def combine(pollutants: DataFrame, weather: DataFrame) -> DataFrame:
        """Union both streams into this job's input; weather rows have a null ``pollutant``."""
        return union_years(pollutants, weather)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        pollutant_cols = (*SERIES_HOUR_KEYS, "parameter_name", "concentration")
        layout_exprs = (f"{YEAR} AS year", f"{WEEK} AS week")
        valid_weather = clean_weather(
            batch_df.filter("pollutant IS NULL"), self.excluded_months
        )

        def join_with_stored(
            new_rows: DataFrame, other_table: CompactingTable, before: int
        ) -> DataFrame:
            stored_rows = other_table.lookup(new_rows, SITE_HOUR_KEYS, before).hint(
                "merge"
            )
            return new_rows.join(stored_rows, ["local_ts", "site_code"]).select(
                *pollutant_cols, *WEATHER
            )

        with (
            cached(
                valid_weather.selectExpr(*SITE_HOUR_KEYS, *WEATHER, *layout_exprs)
            ) as weather,
            cached(
                batch_df.filter("concentration IS NOT NULL").selectExpr(
                    *pollutant_cols, *layout_exprs
                )
            ) as pollutants,
        ):
            writes = partial(self.weather.write, weather, batch_id), partial(
                self.pollutants.write, pollutants, batch_id
            )
            run_concurrently(self.spark, writes)
            joins = (
                partial(
                    join_with_stored, pollutants, self.weather, before=batch_id + 1
                ),
                partial(join_with_stored, weather, self.pollutants, before=batch_id),
            )
            self.joined.write(
                union_years(*run_concurrently(self.spark, joins)), batch_id
            )

    def result(self) -> DataFrame:
        return self.joined.read()


class TemperatureAlerts(StreamJob):
    """Emits an alert per temperature jump, and updates or retracts it when a late reading fills the gap.

    A reading affects only its own alert and that of the next reading. Adjacent readings are either in the same year
    or first or last in another, so a batch reads only the affected site-years and two readings per other year.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self.history = CompactingTable(
            spark, f"{out_dir}/history", partition_by=["year"]
        )
        self.edges = UpsertTable(spark, f"{out_dir}/year_edges", ["site_code", "year"])
        self.alerts = UpsertTable(
            spark, f"{out_dir}/alerts", ["local_ts", "site_code"], cluster_by=["week"]
        )

    def _neighbourhood(self, readings: DataFrame, batch_id: int) -> DataFrame:
        """Union the batch's readings, flagged ``is_new``, with all stored readings that could be adjacent to them."""
        columns = (*SITE_HOUR_KEYS, "temperature")
        site_year_keys = self.edges.keys
        new_rows = readings.selectExpr(*columns, "true AS is_new")
        if not self.history.batches(before=batch_id):
            return new_rows
        affected = readings.select(*site_year_keys).distinct()
        same_years = self.history.lookup(affected, site_year_keys, batch_id).join(
            affected, site_year_keys, "left_semi"
        )
        year_bounds = self.edges.lookup(affected, ["site_code"], batch_id).join(
            affected, "site_code", "left_semi"
        )
        unpivot_expr = stack(
            ("local_ts", "temperature"),
            [("first_ts", "first_value"), ("last_ts", "last_value")],
        )
        other_years = year_bounds.join(
            affected, site_year_keys, "left_anti"
        ).selectExpr("site_code", unpivot_expr)
        return new_rows.union(
            union_years(same_years, other_years).selectExpr(*columns, "false")
        )

    def _update_edges(self, readings: DataFrame, batch_id: int) -> None:
        year_bounds = readings.groupBy(*self.edges.keys).agg(
            *exprs(
                "min(local_ts) AS first_ts",
                "min_by(temperature, local_ts) AS first_value",
                "max(local_ts) AS last_ts",
                "max_by(temperature, local_ts) AS last_value",
            )
        )
        update_exprs = {
            name: f"IF({bound}_ts {operator} stored.{bound}_ts, {name}, stored.{name})"
            for bound, operator in (("first", "<"), ("last", ">"))
            for name in (f"{bound}_ts", f"{bound}_value")
        }
        self.edges.merge(year_bounds, batch_id, update_exprs)

    def _update_alerts(self, readings: DataFrame, batch_id: int) -> None:
        changes = temperature_changes(
            self._neighbourhood(readings, batch_id), carry=["is_new"]
        )
        # Include a stored reading that follows a new one even if it is not a jump: it may have an alert to retract.
        affected = changes.filter("IF(is_new, is_jump, previous_is_new)").selectExpr(
            *SITE_HOUR_KEYS,
            "previous_ts",
            "jump_c",
            "severe",
            "is_jump AS active",
            f"{WEEK} AS week",
        )
        if not self.alerts.batches(before=batch_id):
            self.alerts.write(affected, batch_id)
            return
        with cached(affected) as alert_updates:
            inactive = alert_updates.filter("NOT active")
            retractions = inactive.join(
                self.alerts.lookup(inactive, SITE_HOUR_KEYS, batch_id),
                list(SITE_HOUR_KEYS),
                "left_semi",
            )
            self.alerts.write(
                alert_updates.filter("active").unionByName(retractions), batch_id
            )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        non_null = batch_df.filter("temperature IS NOT NULL").selectExpr(
            *SITE_HOUR_KEYS, "temperature", f"{YEAR} AS year"
        )
        with cached(non_null) as readings:
            self.history.write(readings, batch_id)
            updates = (
                partial(update, readings, batch_id)
                for update in (self._update_edges, self._update_alerts)
            )
            run_concurrently(self.spark, updates)

    def result(self) -> DataFrame:
        return self.alerts.read().filter("active").drop("active", "week")
