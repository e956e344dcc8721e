"""Analyses of the directed graph in which each artist has an edge to its related artists."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
    min_by,
    size,
    sort_array,
    struct,
)

from gigsheet.functions.genres import genre_set
from gigsheet.operators.components import connected_components
from gigsheet.operators.grouping import top_k
from gigsheet.operators.joins import lookup
from gigsheet.operators.neighbourhoods import (
    embed_nodes,
    label_communities,
    build_neighbour_pairs,
)
from gigsheet.operators.pagerank import pagerank
from gigsheet.plans.artists.answers import (
    artist_top_hits,
    deduplicate_artists,
    read_related,
    build_related_links,
)
from gigsheet.sources.commits import publish_table
from gigsheet.sources.scratch import LoopState, materialize, resolve_output_folder

NUM_TOP_GENRES = 3


def _read_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_related_links(read_related(spark, data_dir))


def _read_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(artist_id, genres)`` for the artists that have any."""
    artists = deduplicate_artists(artist_top_hits(spark, data_dir))
    artist_genres = artists.select(
        "artist_id", genre_set(col("genres")).alias("genres")
    )
    return artist_genres.filter(size("genres") > 0)


def _summarise_groups(members: DataFrame, prefix: str) -> DataFrame:
    """Return the id and size of each ``label`` group, using its minimum artist id as the id."""
    return members.groupBy("label").agg(
        F.min("artist_id").alias(f"{prefix}_id"), F.count("*").alias(f"{prefix}_size")
    )


def find_scenes(edges: DataFrame) -> DataFrame:
    """Assign each artist to a scene: its connected component over reciprocal edges."""
    pairs = materialize(build_neighbour_pairs(edges))
    reciprocal_pairs = pairs.filter(
        (col("n_links") == 2) & (col("node") < col("neighbour"))
    )
    components = connected_components(
        reciprocal_pairs.select("node", "neighbour").toDF("a", "b")
    )
    members = (
        pairs.select("node")
        .distinct()
        .join(components, "node", "left")
        .select(
            col("node").alias("artist_id"), coalesce("component", "node").alias("label")
        )
    )
    return lookup(members, _summarise_groups(members, "scene"), "label").drop("label")


def propagate_genres(edges: DataFrame, artist_genres: DataFrame) -> DataFrame:
    """Assign each untagged artist the most common genre among its out-neighbours.

    An artist is labelled as soon as any out-neighbour has a genre. Only artists labelled in one
    round can therefore vote in the next, and each round reads only the edges from artists that
    are still unlabelled.
    """
    edges = materialize(edges)
    artist_genres = materialize(artist_genres)
    artists = edges.select(explode(array("src", "dst")).alias("artist_id")).distinct()
    pending_edges = lookup(
        edges.toDF("artist_id", "voter"), artist_genres, "artist_id", "anti"
    )
    voters = artist_genres.select(
        col("artist_id").alias("voter"), explode("genres").alias("genre")
    )
    round_results, state = [], LoopState()
    for round_number in count(1):
        votes = (
            lookup(pending_edges, voters, "voter", "inner")
            .groupBy("artist_id", "genre")
            .count()
        )
        top_genre = min_by("genre", struct(-col("count"), "genre"))
        newly_labelled = materialize(
            votes.groupBy("artist_id").agg(
                top_genre.alias("genre"),
                lit(round_number).alias("round"),
                F.max("count").cast("int").alias("votes"),
            )
        )
        round_results.append(newly_labelled)
        if newly_labelled.isEmpty():
            break
        pending_edges = state.save(
            lookup(pending_edges, newly_labelled, "artist_id", "anti")
        )
        voters = newly_labelled.select(col("artist_id").alias("voter"), "genre")
    untagged = artists.join(artist_genres, "artist_id", "anti")
    return untagged.join(reduce(DataFrame.union, round_results), "artist_id", "left")


def communities(edges: DataFrame, artist_genres: DataFrame) -> DataFrame:
    """Return each artist's community, its top genres, and the fraction of neighbours inside it."""
    pairs = materialize(build_neighbour_pairs(edges))
    members = label_communities(pairs).toDF("artist_id", "label")
    genres = members.join(artist_genres, "artist_id").select(
        "label", explode("genres").alias("genre")
    )
    top_genres = top_k(
        genres.groupBy("label", "genre").count(),
        ["label"],
        [desc("count"), "genre"],
        NUM_TOP_GENRES,
    )
    community_genres = top_genres.groupBy("label").agg(
        sort_array(collect_list(struct("rank", "genre")))["genre"].alias("genres")
    )
    summaries = _summarise_groups(members, "community").join(
        community_genres, "label", "left"
    )

    labelled_pairs = lookup(
        pairs, members.toDF("neighbour", "neighbour_label"), "neighbour"
    )
    is_same_community = (col("label") == col("neighbour_label")).cast("int")
    member_stats = (
        lookup(
            labelled_pairs.withColumnRenamed("node", "artist_id"), members, "artist_id"
        )
        .groupBy("artist_id", "label")
        .agg(avg(is_same_community).alias("inside_share"))
    )
    return lookup(member_stats, summaries, "label").select(
        "artist_id",
        "community_id",
        "community_size",
        coalesce("genres", array()).alias("typical_genres"),
        "inside_share",
    )


def artist_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artists into scenes, the connected components of reciprocal related-artist edges."""
    return find_scenes(_read_links(spark, data_dir))


def artist_influence(
    spark: SparkSession, data_dir: str, *, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each artist's PageRank in the related-artist graph, to rank shows by prominence."""
    scores = pagerank(_read_links(spark, data_dir), tolerance=tolerance)
    return scores.withColumnRenamed("node", "artist_id")


def genre_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a genre for each untagged artist, so that genre filters include its shows."""
    return propagate_genres(_read_links(spark, data_dir), _read_genres(spark, data_dir))


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster artists into dense communities for browsing, each labelled with its top genres."""
    return communities(_read_links(spark, data_dir), _read_genres(spark, data_dir))


def artist_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    dimensions: int = 32,
) -> DataFrame:
    """Embed artists as unit vectors, with related artists close together. Writes ``artist_vectors``."""
    pairs = materialize(build_neighbour_pairs(_read_links(spark, data_dir)))
    vectors = embed_nodes(pairs, dimensions).withColumnRenamed("node", "artist_id")
    return publish_table(
        vectors, f"{resolve_output_folder(spark, output_dir)}/artist_vectors"
    )
