"""Estimates the lowest ticket price of events with no listed price.

A single-pass linear regression predicts log price from artist popularity and weekday. Offsets are
then fitted to its residuals, first per genre and then per venue, and stored in a table. The model
therefore scales to any number of genres and venues without collecting them to the driver.
"""

from functools import reduce

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expm1,
    greatest,
    ifnull,
    isnull,
    lit,
    log1p,
    percentile_approx,
    weekday,
    when,
    zeroifnull,
)

from gigsheet.models.training import (
    MAX_ITERATIONS,
    TEST_FROM,
    is_in_training_period,
    ticket_venue,
    train,
    with_headliner,
)
from gigsheet.operators.joins import lookup
from gigsheet.plans.artists.answers import read_act_artists
from gigsheet.plans.tickets.events import music_events, read_events
from gigsheet.sources.commits import publish_table
from gigsheet.sources.scratch import materialize, resolve_output_folder

# Shrinkage prior: each genre or venue gets this many pseudo-events with a residual of zero.
PRIOR_EVENTS = 1.0
# Grouping keys for the offsets. Each is fitted to the residuals left by the preceding keys.
OFFSET_KEYS = ("genre_key", "venue_key")


def build_price_features(
    events: DataFrame, artists: DataFrame, test_from: str
) -> DataFrame:
    """Return each event's ``split``, price, offset keys and ``features``."""
    split = (
        when(isnull("low_price"), "unpriced")
        .when(is_in_training_period("date", test_from), "training")
        .otherwise("test")
    )
    popularity = col("popularity")
    scaled_popularity = when(popularity.between(0, 100), popularity / 100).otherwise(0)
    flags = [isnull(popularity), *(weekday("date").eqNullSafe(day) for day in range(7))]
    return with_headliner(events, artists).select(
        "event_id",
        split.alias("split"),
        "low_price",
        ifnull("genre", lit("")).alias("genre_key"),
        ticket_venue().alias("venue_key"),
        array_to_vector(
            array(scaled_popularity, *(flag.cast("double") for flag in flags))
        ).alias("features"),
    )


def _apply_offsets(scored: DataFrame, offsets: DataFrame, key: str) -> DataFrame:
    """Add the offset for each row's ``key`` to its ``prediction``, defaulting to zero."""
    key_offsets = offsets.filter(col("kind") == key).select(
        col("key").alias(key), "offset"
    )
    adjusted = col("prediction") + zeroifnull("offset")
    return (
        lookup(scored, key_offsets, key)
        .withColumn("prediction", adjusted)
        .drop("offset")
    )


def fit_price_offsets(model: Model, train_df: DataFrame) -> DataFrame:
    """Return ``(kind, key, offset)``: the smoothed mean log-price residual per genre and venue."""
    residual = col("log_price") - col("prediction")
    offset = (F.sum(residual) / (count("*") + PRIOR_EVENTS)).alias("offset")
    scored, offset_dfs = model.transform(train_df), []
    for key in OFFSET_KEYS:
        offset_dfs.append(
            scored.groupBy(lit(key).alias("kind"), col(key).alias("key")).agg(offset)
        )
        scored = _apply_offsets(scored, offset_dfs[-1], key)
    return reduce(DataFrame.union, offset_dfs)


def predict_prices(model: Model, offsets: DataFrame, features: DataFrame) -> DataFrame:
    """Add ``predicted_price``; unknown artists, genres and venues get the average effect."""
    scored = model.transform(features)
    for key in OFFSET_KEYS:
        scored = _apply_offsets(scored, offsets, key)
    return scored.withColumn("predicted_price", greatest(expm1("prediction"), lit(0.0)))


def ticket_price_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_from: str = TEST_FROM,
) -> DataFrame:
    """Predict prices for unpriced music events and for priced events in the test period.

    The report compares the mean absolute test error against a training-median baseline.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/ticket_price_model"
    events = music_events(read_events(spark, data_dir))
    features = materialize(
        build_price_features(events, read_act_artists(spark, data_dir), test_from)
    )
    price = col("low_price")
    is_training = col("split") == "training"
    is_valid_price = (price >= 0) & (price < float("inf"))
    train_df = features.filter(is_training & is_valid_price).withColumn(
        "log_price", log1p(price)
    )

    scored = features.filter(~is_training).withColumn("predicted_price", lit(0.0))
    regression = LinearRegression(
        labelCol="log_price", regParam=1e-3, maxIter=MAX_ITERATIONS
    )
    if model := train(regression, train_df, f"{path}/model"):
        offsets = publish_table(fit_price_offsets(model, train_df), f"{path}/offsets")
        scored = predict_prices(model, offsets, scored)

    median = train_df.agg(percentile_approx(price, 0.5)).scalar()
    report = scored.filter(col("split") == "test").agg(
        count("*").alias("n_test"),
        avg(F.abs(col("predicted_price") - price)).alias("mean_absolute_error"),
        avg(F.abs(median - price)).alias("baseline_error"),
    )
    publish_table(report, f"{path}/report")
    return scored.select("event_id", "split", "low_price", "predicted_price")
