"""Joins captured pages to the venue registry to determine which layout to parse each with."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from gigsheet.operators.grouping import earliest_per_key
from gigsheet.operators.joins import lookup
from gigsheet.plans.pages.layouts import LAYOUTS
from gigsheet.sources.commits import publish, publish_table
from gigsheet.sources.scratch import materialize, resolve_output_folder
from gigsheet.sources.tables import read_table

ROUTE_COLUMNS = ("page_id", "url", "venue_id", "venue", "layout", "status")


def route_pages(pages: DataFrame, venues: DataFrame) -> DataFrame:
    """Join pages to venues on the exact URL and add ``status``: 'ok' or the rejection reason.

    The HTML is dropped before the join, so extract anything needed from it first.
    """
    status = (
        when(col("venue_id").isNull(), "unknown_url")
        .when(~col("layout").isin(*LAYOUTS), "unsupported_layout")
        .when(col("has_html"), "ok")
        .otherwise("no_html")
    )
    # Deduplicate the registry by URL so that the join cannot duplicate pages.
    registry = earliest_per_key(
        venues.select("url", "venue_id", "venue", "layout"), ["url"], "venue_id"
    )
    without_html = pages.withColumn("has_html", col("html") != "").drop("html")
    return (
        lookup(without_html, registry, "url")
        .withColumn("status", status)
        .drop("has_html")
    )


def refused_pages(routed: DataFrame) -> DataFrame:
    """Return the distinct pages that no extractor can parse, with the rejection reason."""
    return (
        routed.filter(col("status") != "ok")
        .select(*ROUTE_COLUMNS, "captured_at")
        .distinct()
    )


def venue_route(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every captured page with its venue, layout and status.

    Writes ``accepted_pages``, partitioned by layout and capture day so that later runs can prune
    partitions, and ``refused_pages``.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    pages = read_table(spark, data_dir, "listing_pages")
    routed = materialize(
        route_pages(pages, read_table(spark, data_dir, "venues")).distinct()
    )
    # A single range shuffle co-locates each page with its duplicates and its route, splits skewed
    # days and limits the number of output partitions each task writes to.
    routes = routed.filter(col("status") == "ok")
    combined = routes.unionByName(pages, allowMissingColumns=True)
    n_partitions = max(
        pages.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
    )
    accepted = (
        combined.withColumn("capture_day", col("captured_at").cast("date"))
        .repartitionByRange(n_partitions, "capture_day", "page_id")
        .groupBy("capture_day", "page_id")
        .agg(
            *(F.max(name).alias(name) for name in combined.columns if name != "page_id")
        )
        .filter(isnotnull("status"))
    )
    writer = accepted.write.partitionBy("layout", "capture_day")
    publish(spark, f"{output_dir}/accepted_pages", writer.parquet)
    publish_table(refused_pages(routed), f"{output_dir}/refused_pages")
    return routed.select(*ROUTE_COLUMNS)
