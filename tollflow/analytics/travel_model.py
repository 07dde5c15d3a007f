"""Travel-time prediction for all transits, trained on those with transponder data."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, percentile, when

from tollflow.functions.clock import hour_of_day
from tollflow.functions.days import date_literal, is_weekend
from tollflow.functions.scopes import ROUTE
from tollflow.functions.transits import (
    MAX_TRIP_SECONDS,
    is_eligible,
    all_not_null,
    travel_seconds,
)
from tollflow.operators.joins import lookup_join
from tollflow.operators.quantiles import histogram_quantiles
from tollflow.session import materialize

# Grouping keys from coarse to fine, each mapped to its prior weight: the trip count at which a
# group's median has the same weight as the estimate from the coarser levels.
_LEVELS = {
    ("station", "origin"): 0.1,
    ("station", *ROUTE): 5.0,
    ("station", *ROUTE, "weekend", "hour_of_day"): 10.0,
}
_FEATURES = list(_LEVELS)[-1]
# Fallback prediction when the training set is empty.
_DEFAULT_TRAVEL_SECONDS = 600.0


@dataclass(frozen=True)
class TravelModel:
    """Hierarchical median model, robust to outliers from mid-trip stops and entry clock skew.

    The prediction is the median of the finest group seen in training, shrunk towards the coarser
    levels when that group has few trips. A transit that matches no group gets the global median.
    """

    overall_seconds: float
    medians: dict[tuple[str, ...], DataFrame]

    @classmethod
    def fit(cls, log: DataFrame) -> "TravelModel":
        """Fit the model to the trips with plausible travel times, scanning ``log`` once."""
        trips = _build_examples(log).where(all_not_null("actual_seconds"))
        histogram = materialize(trips.groupBy(*_FEATURES, "actual_seconds").count())

        def aggregate_histogram(*keys: str) -> DataFrame:
            return histogram.groupBy(*keys, "actual_seconds").agg(
                F.sum("count").alias("count")
            )

        (global_median,) = (
            aggregate_histogram()
            .agg(percentile("actual_seconds", 0.5, col("count")))
            .first()
        )
        medians = {
            keys: materialize(
                histogram_quantiles(
                    aggregate_histogram(*keys), keys, "actual_seconds", median=50
                )
            )
            for keys in _LEVELS
        }
        return cls(global_median or _DEFAULT_TRAVEL_SECONDS, medians)

    def predict(self, log: DataFrame) -> DataFrame:
        """Return ``predicted_seconds`` for each transit, with ``actual_seconds`` where known."""
        predictions = _build_examples(log).withColumn(
            "predicted_seconds", lit(self.overall_seconds)
        )
        trip_count = col("count")
        prior = col("predicted_seconds")
        for keys, prior_weight in _LEVELS.items():
            smoothed = (trip_count * col("median") + prior_weight * prior) / (
                trip_count + prior_weight
            )
            predictions = (
                lookup_join(predictions, self.medians[keys], keys, "left")
                .withColumn("predicted_seconds", coalesce(smoothed, prior))
                .drop("count", "median")
            )
        return predictions.select("source_index", "actual_seconds", "predicted_seconds")


def backtest_travel(log: DataFrame, split_date: date) -> DataFrame:
    """Train on the days before ``split_date`` and predict every transit on or after it."""
    is_training = col("transit_date") < date_literal(split_date)
    return TravelModel.fit(log.where(is_training)).predict(log.where(~is_training))


def _build_examples(log: DataFrame) -> DataFrame:
    seconds = travel_seconds()
    return log.where(
        is_eligible(None) & all_not_null(*ROUTE, "transit_date", "transit_secs")
    ).select(
        "source_index",
        "station",
        *ROUTE,
        is_weekend("transit_date").alias("weekend"),
        hour_of_day("transit_secs").alias("hour_of_day"),
        when(seconds.between(1, MAX_TRIP_SECONDS), seconds).alias("actual_seconds"),
    )
