"""Week-ahead forecasts of daily departures per station.

The baseline is the station's trailing four-week mean. A single ridge regression across all
stations learns how much to adjust the baseline towards each of four alternative estimates:

- the same mean, adjusted for system-wide day-of-week seasonality;
- the previous week's demand, with the same adjustment;
- the station's share of the last quarter, scaled to current system volume;
- the station's own day-of-week profile for that quarter, scaled to the same volume.

Training uses the full history and downweights older days and surges. Surges count in full towards
the four-week mean, but the estimates use ``ordinary`` demand so that a single outlier day does not
skew a whole quarter of forecasts.

Weeks are indexed relative to the last date with trips: week 0 ends on it, and week 1 follows it.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    weekday,
    zeroifnull,
)

from spokeline.functions.measures import row_count, surge_weighting
from spokeline.operators.frames import WriteMetrics, fill_date_gaps, spread_by
from spokeline.scratch import materialize
from spokeline.sources.files import FileSystem
from spokeline.sources.journal import Journal

RECENT_WEEKS = 4
QUARTER_WEEKS = 13
# Half-life of the exponential decay applied to the regression's sample weights.
HALF_LIFE_WEEKS = 104
ESTIMATES = ("by_system_weekday", "by_last_week", "by_quarter_share", "by_own_weekday")

# The standard normal quantile for a 95% interval.
_Z_SCORE = 1.96
# Upper bound on one day's distance from the seven-day mean, in standard deviations.
_MAX_DEVIATION = 6**0.5
# The prior is the four-week mean with this dispersion, weighted like a few low-demand days.
_PRIOR_DISPERSION = 0.25
_PRIOR_STRENGTH = 5.0


@dataclass(frozen=True)
class DemandHistory:
    """Daily ``demand`` per station, with estimates derived from the preceding weeks."""

    rows: DataFrame
    first_date: date
    last_date: date

    @classmethod
    def of(cls, trips: DataFrame) -> DemandHistory | None:
        """Build the demand history from trips, or return None if no trip has a start time."""
        # Trips with a null station are excluded from demand but still count towards the date range.
        daily_df = (
            trips.selectExpr(
                "start_station_id AS station_id", "to_date(started_at) AS demand_date"
            )
            .groupBy("station_id", "demand_date")
            .agg(row_count("demand"))
        )
        date_range = WriteMetrics(first=F.min("demand_date"), last=F.max("demand_date"))
        daily_df = materialize(date_range.watch(daily_df), "daily-demand").dropna()
        if date_range["last"] is None:
            return None
        history_df = materialize(
            _compute_estimates(daily_df, date_range["last"]), "demand-history"
        )
        return cls(history_df, date_range["first"], date_range["last"])

    def before(self, week: int) -> DataFrame:
        """Return the training rows before ``week``, with a sample ``weight`` column.

        The first four weeks have no baseline and only serve as lookback for later weeks. Count
        variance grows with the mean, so busy stations are downweighted to avoid dominating the fit.
        """
        full_weeks = ((self.last_date - self.first_date).days + 1) // 7
        train_df = self.rows.filter(
            col("week").between(1 - full_weeks + RECENT_WEEKS, week - 1)
        )
        decay = F.pow(0.5, (week - col("week")) / HALF_LIFE_WEEKS)
        return train_df.withColumn(
            "weight", decay * col("trust") / (1 + col("baseline"))
        )

    def grid(self, stations: DataFrame, week: int) -> DataFrame:
        """Return a row per registered station and date in ``week``; missing history is zero."""
        day_offsets = explode(sequence(lit(7 * week - 6), lit(7 * week))).alias("day")
        grid_df = stations.select("station_id", day_offsets).select(
            "station_id", date_add(lit(self.last_date), "day").alias("forecast_date")
        )
        history_df = self.rows.filter(col("week") == week)
        return grid_df.join(history_df, ["station_id", "forecast_date"], "left").fillna(
            0
        )


@dataclass(frozen=True)
class DemandModel:
    """Regression weights per estimate, and ``dispersion`` d in variance = mean + d * mean ** 2."""

    weights: tuple[float, ...]
    dispersion: float

    @classmethod
    def fit(cls, examples: DataFrame) -> DemandModel:
        """Fit on :meth:`DemandHistory.before` rows, summing the normal equations in one pass."""
        terms = (*ESTIMATES, "(demand - baseline)")
        sums = (
            f"zeroifnull(sum(weight * {a} * {b}))" for a in ESTIMATES for b in terms
        )
        equations = np.reshape(
            examples.selectExpr(*sums).first(), (len(ESTIMATES), len(terms))
        )
        ridge = _PRIOR_STRENGTH * np.eye(len(ESTIMATES))
        weights = tuple(
            np.linalg.solve(equations[:, :-1] + ridge, equations[:, -1]).tolist()
        )

        mean = cls(weights, 0.0).mean()
        weight = col("weight")
        excess_variance, scale = examples.agg(
            zeroifnull(F.sum(weight * ((col("demand") - mean) ** 2 - mean))),
            zeroifnull(F.sum(weight * mean**2)),
        ).first()
        excess_variance = max(excess_variance, 0) + _PRIOR_STRENGTH * _PRIOR_DISPERSION
        return cls(weights, excess_variance / (scale + _PRIOR_STRENGTH))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> DemandModel:
        """Load a model written to ``folder`` by :meth:`save`."""
        params = json.loads(FileSystem(spark).read_text(f"{folder}/model.json"))
        return cls(tuple(params["weights"]), params["dispersion"])

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to ``folder``, overwriting any existing model."""
        fs = FileSystem(spark)
        payload = json.dumps({"estimates": ESTIMATES, **asdict(self)})
        with Journal(fs, folder).change() as transaction:
            fs.write_text(f"{transaction.staging}/model.json", payload)
            transaction.outdated.add("model.json")

    def mean(self) -> Column:
        """Return the expected demand for a history row, excluding surges.

        The adjustment is clipped by the recent standard deviation, so stable stations get none.
        """
        delta = sum(weight * col(name) for weight, name in zip(self.weights, ESTIMATES))
        scale = least(
            try_divide(_MAX_DEVIATION * col("scatter"), F.abs(delta)), lit(1.0)
        )
        return greatest(col("baseline") + scale * delta, lit(0.0))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the predicted demand and the bounds of its 95% prediction interval."""
        mean = col("predicted_demand")
        # Add a continuity correction of 0.5 on each side, since demand is an integer count.
        margin = _Z_SCORE * sqrt(mean + self.dispersion * mean * mean) + 0.5
        return (
            df.withColumn("predicted_demand", self.mean() + col("recent_surges"))
            .withColumn("confidence_lower", greatest(mean - margin, lit(0.0)))
            .withColumn("confidence_upper", mean + margin)
        )


def _compute_estimates(daily_df: DataFrame, last_date: date) -> DataFrame:
    """Compute demand, ``baseline`` and each estimate's offset from it, per station and date."""
    surge_cols = surge_weighting(
        "demand", Window.partitionBy("station_id").orderBy("demand_date")
    )
    series_df = fill_date_gaps(
        spread_by(daily_df, "station_id").withColumns(surge_cols),
        "demand_date",
        {"demand": 0, "ordinary": 0, "trust": 1},
        ["station_id"],
        until=lit(last_date + timedelta(weeks=1)),
        # After a longer gap every estimate is zero, so further rows would not affect any sum.
        at_most=7 * (QUARTER_WEEKS + 1),
    ).withColumn("week", ceil(datediff("demand_date", lit(last_date)) / 7))

    def trailing_sum(
        column: Column | str, weeks: int, *partition_keys: Column
    ) -> Column:
        """Sum the preceding weeks using running totals, which are cheaper than a sliding frame."""
        window = Window.partitionBy("station_id", *partition_keys).orderBy("week")
        end_total, start_total = (
            zeroifnull(
                F.sum(column).over(window.rangeBetween(Window.unboundedPreceding, end))
            )
            for end in (-1, -1 - weeks)
        )
        return end_total - start_total

    def share_of_system_quarter(column: str) -> Column:
        window = Window.partitionBy("demand_date")
        return zeroifnull(
            try_divide(F.sum(column).over(window), F.sum("quarter").over(window))
        )

    trailing_sums = {
        "last_week": trailing_sum("ordinary", 1),
        "recent": trailing_sum("ordinary", RECENT_WEEKS),
        "recent_demand": trailing_sum("demand", RECENT_WEEKS),
        "recent_squares": trailing_sum(col("demand") ** 2, RECENT_WEEKS),
        "quarter": trailing_sum("ordinary", QUARTER_WEEKS),
        "same_weekday": trailing_sum("ordinary", QUARTER_WEEKS, weekday("demand_date")),
    }
    days = 7 * RECENT_WEEKS
    stats = {
        "baseline": col("recent") / days,
        "scatter": expr(
            f"sqrt(abs({days} * recent_squares - pow(recent_demand, 2))) / {days}"
        ),
        "shape": share_of_system_quarter("same_weekday"),
        "pace": share_of_system_quarter("recent") / RECENT_WEEKS,
    }
    return (
        series_df.withColumns(trailing_sums)
        .withColumns(stats)
        .selectExpr(
            "station_id",
            "week",
            "demand_date AS forecast_date",
            "demand",
            "trust",
            "baseline",
            "scatter",
            f"(recent_demand - recent) / {days} AS recent_surges",
            f"recent / {RECENT_WEEKS} * shape - baseline AS by_system_weekday",
            "last_week * shape - baseline AS by_last_week",
            "quarter * pace * shape - baseline AS by_quarter_share",
            "same_weekday * pace - baseline AS by_own_weekday",
        )
    )
