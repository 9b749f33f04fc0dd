"""Predict the probability that each user lapses (is inactive for the next two weeks)."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinmart.functions.events import clock_is_set, all_not_null
from spinmart.models import backtest
from spinmart.sources.scratch import materialize

# Active-day counts decay at two rates to separate recent changes from long-term activity.
HALF_LIVES_DAYS = (7, 28)


def predict(events: DataFrame, cutoff_ms: int) -> DataFrame:
    """Return the `lapse_probability` of each user seen before the cutoff.

    A logistic regression is trained to predict inactivity in the last two weeks before the
    cutoff, using recency and frequency features from earlier activity.

    Events with an unset clock do not contribute to the features. Users with only such events fall
    back to the smoothed lapse rate, as do all users if the training data has only one class.
    """
    day = F.when(clock_is_set(), backtest.day_from(cutoff_ms)).alias("day")
    active_days = (
        events.filter(all_not_null("userid") & (F.col("ts") < cutoff_ms))
        .groupBy(F.col("userid").alias("user_id"), day)
        .agg(F.max("ts").alias("last_ts"))
    )
    days_ago = F.when(F.col("age") > 0, F.col("age"))
    recency = F.min(days_ago)
    decayed_counts = (
        F.sum(F.pow(0.5, days_ago / half_life)) for half_life in HALF_LIVES_DAYS
    )
    examples = materialize(
        backtest.with_both_origins(active_days)
        .groupBy("user_id", "training")
        .agg(
            F.array(*map(F.log1p, (recency, *decayed_counts))).alias("features"),
            (F.min("age") > 0).cast("double").alias("label"),
            F.max("age").alias("known_for"),
            F.max("last_ts").alias("last_ts"),
        ),
        "lapse-cases",
    )
    has_history = F.zeroifnull("known_for") > 0
    vectorized = examples.filter(has_history).withColumn(
        "features", array_to_vector(F.col("features"))
    )
    training = vectorized.filter(F.col("training"))
    inference = examples.filter(~F.col("training"))

    num_examples, num_lapses = training.agg(
        F.count("*"), F.count_if(F.col("label") > 0)
    ).first()
    predictions = inference.withColumn(
        "lapse_probability", F.lit((num_lapses + 1) / (num_examples + 2))
    )
    if 0 < num_lapses < num_examples:
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training)
        lapse_probability = vector_to_array(F.col("probability"))[1].alias(
            "lapse_probability"
        )
        scored = model.transform(vectorized.filter(~F.col("training")))
        model_output = scored.select("user_id", "last_ts", lapse_probability)
        predictions = predictions.filter(~has_history).unionByName(
            model_output, allowMissingColumns=True
        )
    return predictions.select("user_id", "last_ts", "lapse_probability")


def score(
    predictions: DataFrame, holdout_events: DataFrame, cutoff_ms: int
) -> DataFrame:
    """Compute the mean squared error, with a baseline that always predicts the true lapse rate."""
    retained = holdout_events.filter(backtest.within_horizon(cutoff_ms)).select(
        F.col("userid").alias("user_id"), F.lit(0.0).alias("lapsed")
    )
    outcomes = predictions.join(retained.distinct(), "user_id", "left").fillna(
        {"lapsed": 1.0}
    )
    return outcomes.agg(
        F.lit("mean_squared_error").alias("metric"),
        F.count("*").alias("cases"),
        F.avg((F.col("lapse_probability") - F.col("lapsed")) ** 2).alias("score"),
        F.var_pop("lapsed").alias("baseline_score"),
    )
