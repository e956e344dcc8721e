"""Counts successful, empty and failed responses from the artist and ticket APIs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, isnotnull, isnull, lit, when

from gigsheet.functions.answers import read_body
from gigsheet.sources.commits import publish_quarantine
from gigsheet.sources.scratch import materialize, resolve_output_folder
from gigsheet.sources.tables import read_captures

# Path to the results array in each source's response body.
LIST_PATHS = {
    "artist_search": "artists.items",
    "artist_related": "artists",
    "ticket_responses": "_embedded.events",
}
FAILURE_OUTCOMES = ("no_body", "malformed", "error")


def _build_minimal_schema(list_path: str) -> str:
    """Build a schema with only the error field and enough of the results array to count it."""
    root_field, *nested_fields = list_path.split(".")
    field_type = "array<struct<id: string>>"
    for name in reversed(nested_fields):
        field_type = f"struct<{name}: {field_type}>"
    return f"struct<error: string, {root_field}: {field_type}>"


def classify_responses(responses: DataFrame, source: str) -> DataFrame:
    """Deduplicate responses and add ``outcome`` and ``n_items``. Only failures keep their body."""
    body, outcome = col("body"), col("outcome")
    outcome_expr = (
        when(body.isNull(), "no_body")
        .when(isnull("parsed"), "malformed")
        .when(isnotnull("parsed.error"), "error")
        .when(col("length") > 0, "ok")
        .otherwise("empty")
    )
    return (
        responses.withColumn(
            "parsed", read_body(_build_minimal_schema(LIST_PATHS[source]), ("error",))
        )
        .withColumn("length", array_size(f"parsed.{LIST_PATHS[source]}"))
        .withColumn("outcome", outcome_expr)
        .select(
            lit(source).alias("source"),
            "response_id",
            "captured_at",
            "outcome",
            when(outcome == "ok", col("length")).otherwise(0).alias("n_items"),
            when(outcome.isin(*FAILURE_OUTCOMES), body).alias("body"),
        )
        .dropDuplicates(["response_id"])
    )


def api_response_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count API responses by source, day and outcome. Writes failures to ``failed_answers``."""
    source_dfs = [
        classify_responses(read_captures(spark, data_dir, name), name)
        for name in LIST_PATHS
    ]
    classified = materialize(reduce(DataFrame.union, source_dfs))
    failed = classified.filter(col("outcome").isin(*FAILURE_OUTCOMES)).drop("n_items")
    publish_quarantine(
        failed, f"{resolve_output_folder(spark, output_dir)}/failed_answers"
    )
    day = col("captured_at").cast("date").alias("day")
    return classified.groupBy("source", day, "outcome").agg(
        count("*").alias("n_responses"), F.sum("n_items").alias("n_items")
    )
