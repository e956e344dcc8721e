"""Classifies ticketed events that have no genre, using naive Bayes on artist tags and venue.

The model is a table of counts per token and genre, so it scales to any number of venues.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exp,
    explode,
    inline_outer,
    lit,
    log,
    log1p,
    map_from_entries,
    max_by,
    min_by,
    size,
    struct,
    when,
    zeroifnull,
)

from gigsheet.functions.genres import genre_set
from gigsheet.models.training import (
    TEST_FROM,
    is_in_training_period,
    ticket_venue,
    with_headliner,
)
from gigsheet.operators.joins import lookup
from gigsheet.plans.artists.answers import read_act_artists
from gigsheet.plans.tickets.events import music_events, read_events
from gigsheet.sources.commits import publish_table
from gigsheet.sources.scratch import materialize, resolve_output_folder

# The ticket service's placeholder for an unknown genre.
NO_GENRE = "Undefined"

# Additive smoothing: the pseudocount added to every (token, genre) pair.
SMOOTHING = 0.05


def build_genre_features(
    events: DataFrame, artists: DataFrame, test_from: str
) -> DataFrame:
    """Return each event's ``split``, genre label and feature ``tokens``."""
    split = (
        when(coalesce("genre", lit(NO_GENRE)) == NO_GENRE, "unlabelled")
        .when(is_in_training_period("date", test_from), "training")
        .otherwise("test")
    )
    tokens = array_append(genre_set(col("genres")), concat(lit("at "), ticket_venue()))
    return with_headliner(events, artists).select(
        "event_id", split.alias("split"), "genre", tokens.alias("tokens")
    )


def count_tokens(train_df: DataFrame) -> DataFrame:
    """Count the occurrences of each ``token`` per ``genre``."""
    tokens = train_df.select("genre", explode("tokens").alias("token"))
    return tokens.groupBy("token", "genre").agg(count("*").alias("n"))


def count_genres(train_df: DataFrame) -> DataFrame:
    """Count the events and tokens per genre."""
    n_tokens = F.sum(size("tokens")).alias("n_tokens")
    return train_df.groupBy("genre").agg(count("*").alias("n_events"), n_tokens)


def predict_genres(
    token_counts: DataFrame, genres: DataFrame, features: DataFrame
) -> DataFrame:
    """Add ``predicted_genre`` and its ``confidence``. Out-of-vocabulary tokens are ignored."""
    gain = struct("genre", log1p(col("n") / SMOOTHING))
    token_gains = token_counts.groupBy("token").agg(
        map_from_entries(collect_list(gain)).alias("gains")
    )
    event_tokens = features.select("event_id", explode("tokens").alias("token"))
    matched_gains = collect_list("gains").alias("gains")
    candidates = (
        lookup(event_tokens, token_gains, "token")
        .groupBy("event_id")
        .agg(matched_gains)
        .withColumn("genres", genres.agg(collect_list(struct("*"))).scalar())
        .select("event_id", "gains", inline_outer("genres"))
    )
    # Score every token as unseen for the genre, then add the gain of each token seen with it.
    unseen_log_prob = log(
        SMOOTHING / (col("n_tokens") + SMOOTHING * token_gains.count())
    )
    base_score = log("n_events") + size("gains") * unseen_log_prob
    score = aggregate(
        "gains", base_score, lambda acc, gains: acc + zeroifnull(gains[col("genre")])
    )
    scored = candidates.select("event_id", "genre", F.round(score, 9).alias("score"))
    best = scored.groupBy("event_id").agg(
        max_by("genre", struct("score", "genre")).alias("predicted_genre"),
        F.max("score").alias("best"),
        collect_list("score").alias("scores"),
    )
    normalizer = aggregate(
        "scores", lit(0.0), lambda acc, x: acc + exp(x - col("best"))
    )
    predictions = best.select(
        "event_id", "predicted_genre", (1 / normalizer).alias("confidence")
    )
    return features.join(predictions, "event_id")


def event_genre_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_from: str = TEST_FROM,
) -> DataFrame:
    """Predict genres for unlabelled music events and for labelled events in the test period.

    The report compares the test accuracy against a majority-class baseline.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/event_genre_model"
    events = music_events(read_events(spark, data_dir))
    features = materialize(
        build_genre_features(events, read_act_artists(spark, data_dir), test_from)
    )
    is_training = col("split") == "training"
    train_df = features.filter(is_training)
    inference_df = features.filter(~is_training)

    token_counts = publish_table(count_tokens(train_df), f"{path}/token_counts")
    genres = publish_table(count_genres(train_df), f"{path}/genres")
    majority_genre = genres.agg(
        min_by("genre", struct(-col("n_events"), "genre"))
    ).first()[0]
    if majority_genre is not None:
        scored = materialize(predict_genres(token_counts, genres, inference_df))
    else:
        scored = inference_df.withColumns(
            {"predicted_genre": lit(NO_GENRE), "confidence": lit(0.0)}
        )

    genre = col("genre")
    report = scored.filter(col("split") == "test").agg(
        count("*").alias("n_test"),
        avg((genre == col("predicted_genre")).cast("int")).alias("accuracy"),
        avg((genre == majority_genre).cast("int")).alias("baseline_accuracy"),
    )
    publish_table(report, f"{path}/report")
    return scored.select("event_id", "split", "genre", "predicted_genre", "confidence")
