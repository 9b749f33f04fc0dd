"""Forecast each artist's play count for the next two weeks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinmart.functions.events import is_play
from spinmart.models import backtest
from spinmart.models.backtest import HORIZON_DAYS
from spinmart.sources.scratch import materialize

# L2 penalty that shrinks forecasts toward the long-run rate, weighted like about one training artist.
RIDGE_PENALTY = 1.0


def predict(events: DataFrame, cutoff_ms: int) -> DataFrame:
    """Return `recent_plays` and `forecast_plays` for each artist played before the cutoff.

    Two-week play counts are noisy for most artists. A log-scale ridge regression, trained on the
    last two weeks before the cutoff, weights them against the long-run rate. It fits the residual
    from that rate, so forecasts stay close to it when training data is sparse.
    """
    daily_plays = materialize(
        events.filter(is_play("artist") & (F.col("ts") < cutoff_ms))
        .groupBy("artist", backtest.day_from(cutoff_ms))
        .count(),
        "artist-days",
    )
    # Count only days with plays, so that an outlier date does not inflate the history length.
    active_days = daily_plays.select("day").distinct()
    in_training_history = F.col("day") < -HORIZON_DAYS
    total_days, training_days = active_days.agg(
        F.count("*"), F.count_if(in_training_history)
    ).first()
    history_days = F.when(F.col("training"), max(training_days, 1)).otherwise(
        max(total_days, 1)
    )

    def sum_plays(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    age = F.col("age")
    long_run_rate = F.col("all_plays") * HORIZON_DAYS / history_days
    examples = materialize(
        backtest.with_both_origins(daily_plays)
        .groupBy("artist", "training")
        .agg(
            sum_plays(age.between(1, HORIZON_DAYS)).alias("recent_plays"),
            sum_plays(age > 0).alias("all_plays"),
            F.log1p(sum_plays(age <= 0)).alias("label"),
        )
        .filter(F.col("all_plays") > 0),
        "forecast-cases",
    )
    features = [F.lit(1.0), F.log1p("recent_plays"), F.log1p(long_run_rate)]
    weights = _fit_ridge(
        examples.filter(F.col("training")), features, F.col("label") - features[-1]
    )
    log_forecast = features[-1] + sum(
        feature * weight for feature, weight in zip(features, weights)
    )
    forecast = F.greatest(F.expm1(log_forecast), F.lit(0.0)).alias("forecast_plays")
    return examples.filter(~F.col("training")).select(
        "artist", "recent_plays", forecast
    )


def _fit_ridge(rows: DataFrame, features: list[Column], target: Column) -> list[float]:
    """Fit a ridge regression by solving the normal equations, aggregated in a single pass."""
    products = (F.sum(a * b) for a in features for b in (*features, target))
    sums = np.reshape(
        rows.agg(*map(F.zeroifnull, products)).first(), (len(features), -1)
    )
    return np.linalg.solve(
        sums[:, :-1] + RIDGE_PENALTY * np.eye(len(features)), sums[:, -1]
    ).tolist()


def score(forecasts: DataFrame, holdout_events: DataFrame, cutoff_ms: int) -> DataFrame:
    """Compute the mean squared log error, with a baseline that repeats the last two weeks."""
    holdout_plays = holdout_events.filter(
        is_play() & backtest.within_horizon(cutoff_ms)
    )
    actuals = holdout_plays.groupBy("artist").count()

    def compute_msle(prediction_col: str) -> Column:
        return F.avg(
            (F.log1p(prediction_col) - F.log1p(F.coalesce("count", F.lit(0)))) ** 2
        )

    return forecasts.join(actuals, "artist", "left").agg(
        F.lit("mean_squared_log_error").alias("metric"),
        F.count("*").alias("cases"),
        compute_msle("forecast_plays").alias("score"),
        compute_msle("recent_plays").alias("baseline_score"),
    )
