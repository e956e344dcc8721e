"""Predicts whether a show will sell out, using logistic regression on its first sighting."""

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    dayname,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log1p,
    max_by,
    min_by,
    when,
)

from gigsheet.models.training import (
    MAX_ITERATIONS,
    TEST_FROM,
    is_in_training_period,
    train,
)
from gigsheet.operators.joins import lookup
from gigsheet.plans.artists.answers import read_act_artists
from gigsheet.plans.catalog.sightings import SHOW_KEY, read_sightings
from gigsheet.sources.commits import publish_table
from gigsheet.sources.scratch import materialize, resolve_output_folder


def _clip_and_scale(value: Column, upper_bound: int) -> Column:
    """Clip to ``[0, upper_bound]`` and scale to ``[0, 1]``, treating null as 0."""
    return least(greatest(value, lit(0)), lit(upper_bound)) / upper_bound


def build_sell_out_features(sightings: DataFrame, artists: DataFrame) -> DataFrame:
    """Build the label and ``features`` for each show that was on sale at its first sighting.

    Features use only what was known at that sighting.
    """
    first_sighting_cols = {
        "price": col("price"),
        "on_sale": isnotnull("cost_text"),
        "listed_on": col("captured_at").cast("date"),
    }
    shows = sightings.groupBy(*SHOW_KEY).agg(
        *(
            min_by(value, "capture_id").alias(name)
            for name, value in first_sighting_cols.items()
        ),
        max_by(isnull("cost_text"), "capture_id").alias("sold_out"),
    )
    price = col("price")
    lead_days = datediff("show_date", "listed_on")
    feature_cols = [
        _clip_and_scale(col("popularity"), 100),
        isnull("popularity"),
        when((price >= 0) & (price < float("inf")), log1p(price)).otherwise(0),
        isnull("price"),
        dayname("show_date").isin("Fri", "Sat"),
        # A short lead time leaves little opportunity to observe a sell-out.
        _clip_and_scale(lead_days, 14),
        _clip_and_scale(lead_days, 60),
    ]
    features = array_to_vector(
        array(*(column.cast("double") for column in feature_cols))
    )
    return lookup(
        shows.filter("on_sale"), artists.select("act", "popularity"), "act"
    ).select(
        *SHOW_KEY,
        "sold_out",
        col("sold_out").cast("double").alias("label"),
        features.alias("features"),
    )


def predict_sell_outs(model: Model, features: DataFrame) -> DataFrame:
    """Add the ``probability`` of selling out."""
    probability = vector_to_array(col("probability"))[1]
    return model.transform(features).withColumn("probability", probability)


def sell_out_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_from: str = TEST_FROM,
) -> DataFrame:
    """Predict sell-out probabilities for test-period shows at tiered venues, so fans can buy early.

    The report gives the area under the ROC curve for those shows.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/sell_out_model"
    sightings = read_sightings(spark, data_dir, "tiered")
    features = materialize(
        build_sell_out_features(sightings, read_act_artists(spark, data_dir))
    )
    is_training = is_in_training_period("show_date", test_from)
    test_df = features.filter(~is_training)

    regression = LogisticRegression(
        family="binomial", regParam=1e-3, maxIter=MAX_ITERATIONS
    )
    if model := train(regression, features.filter(is_training), f"{path}/model"):
        scored = predict_sell_outs(model, test_df)
    else:
        scored = test_df.withColumn("probability", lit(0.5))

    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(scored)
    has_both_classes = F.min("sold_out") != F.max("sold_out")
    report = test_df.agg(
        count("*").alias("n_test"), when(has_both_classes, auc).alias("area_under_roc")
    )
    publish_table(report, f"{path}/report")
    return scored.select(*SHOW_KEY, "sold_out", "probability")
