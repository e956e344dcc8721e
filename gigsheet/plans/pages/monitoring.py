"""Crawler monitoring: reports sites that stopped yielding shows, and the fetch backlog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    explode,
    isnotnull,
    lit,
    lower,
    try_divide,
    when,
    zeroifnull,
)

from gigsheet.operators.ordered import OrderedGroups, last_before
from gigsheet.plans.artists.answers import artist_top_hits, read_related
from gigsheet.plans.pages.layouts import LAYOUTS
from gigsheet.plans.pages.shows import (
    extract_complete_shows,
    explode_cards,
    is_complete,
    build_page_cards,
    read_parsed_pages,
)
from gigsheet.plans.pages.ticket_prices import is_priced_link
from gigsheet.plans.scrapes.filters import drop_sold_out
from gigsheet.sources.commits import publish_table
from gigsheet.sources.scratch import materialize, resolve_output_folder
from gigsheet.sources.tables import read_table

BASELINE_PAGES = 3
MIN_BASELINE = 4
DRIFT_THRESHOLD = 0.5


def compute_page_yields(parsed: DataFrame) -> DataFrame:
    """Count the shows and rejected cards on each distinct page with a supported layout."""
    supported = parsed.filter(col("layout").isin(*LAYOUTS))
    return (
        explode_cards(supported.dropDuplicates(["page_id"]))
        .groupBy("page_id", "venue_id", "layout")
        .agg(
            count_if(is_complete()).alias("n_shows"),
            count_if(~is_complete()).alias("n_rejected"),
        )
    )


def flag_drift(page_yields: DataFrame) -> DataFrame:
    """Add the mean show count of the venue's preceding pages, and flag pages far below it."""
    pages = materialize(page_yields)
    venue_groups = OrderedGroups(pages, ["venue_id"], ["page_id"])
    lags = [f"lag_{n}" for n in range(1, BASELINE_PAGES + 1)]
    for lag, source in zip(lags, ["n_shows", *lags]):
        pages = venue_groups.scan(pages, **{lag: last_before(col(source))})
    baseline = try_divide(
        sum(zeroifnull(lag) for lag in lags),
        sum(isnotnull(lag).cast("int") for lag in lags),
    )
    drifted = (baseline >= MIN_BASELINE) & (col("n_shows") < DRIFT_THRESHOLD * baseline)
    return pages.select(
        *page_yields.columns,
        baseline.alias("baseline"),
        drifted.eqNullSafe(True).alias("drifted"),
    )


def find_missing_lookups(
    shows: DataFrame, ticket_pages: DataFrame, hits: DataFrame, related: DataFrame
) -> DataFrame:
    """Return the distinct ticket pages, searches and related-artist requests not yet fetched."""
    link, name = col("ticket_url"), col("name")
    keys = create_map(
        *(lit("ticket_page"), when(is_priced_link(link), link)),
        *(lit("artist_search"), when(name != "", lower(name))),
    )
    lookups = materialize(
        shows.select("page_id", explode(keys).alias("kind", "lookup_key"))
        .filter(isnotnull("lookup_key"))
        .groupBy("kind", "lookup_key")
        .agg(count("*").alias("n_shows"), F.max("page_id").alias("last_page_id"))
    )
    fetched = ticket_pages.select(col("url").alias("lookup_key")).distinct()
    missing_pages = lookups.filter(col("kind") == "ticket_page").join(
        fetched, "lookup_key", "anti"
    )

    search_results = materialize(
        hits.select(col("query_key").alias("lookup_key"), "artist_id", "is_match")
    )
    searches = lookups.filter(col("kind") == "artist_search")
    missing_searches = searches.join(search_results, "lookup_key", "anti")
    missing_related = (
        searches.join(
            search_results.filter(col("is_match") & isnotnull("artist_id")),
            "lookup_key",
        )
        .groupBy("artist_id")
        .agg(
            F.sum("n_shows").alias("n_shows"),
            F.max("last_page_id").alias("last_page_id"),
        )
        .join(related, "artist_id", "anti")
        .withColumnRenamed("artist_id", "lookup_key")
        .withColumn("kind", lit("artist_related"))
    )
    return (
        missing_pages.unionByName(missing_searches)
        .unionByName(missing_related)
        .select(*lookups.columns)
    )


def layout_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's show count, flagging sudden drops that suggest a redesign or outage."""
    return flag_drift(compute_page_yields(read_parsed_pages(spark, data_dir)))


def lookup_backlog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the lookups still to be fetched for the shows on sale. Writes ``fetch_backlog``."""
    backlog = find_missing_lookups(
        drop_sold_out(
            extract_complete_shows(build_page_cards(read_parsed_pages(spark, data_dir)))
        ),
        read_table(spark, data_dir, "ticket_pages"),
        artist_top_hits(spark, data_dir),
        read_related(spark, data_dir),
    )
    return publish_table(
        backlog, f"{resolve_output_folder(spark, output_dir)}/fetch_backlog"
    )
