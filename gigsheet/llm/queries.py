"""Queries that run each operator on its full input table with production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower

from gigsheet.llm.capture_index import build_capture_index
from gigsheet.llm.centroids import (
    assign_clusters,
    centroid_digest,
    fit_centroids,
    with_inertia,
)
from gigsheet.llm.class_model import fit_class_model, score_documents
from gigsheet.llm.corpus import read_corpus
from gigsheet.llm.fingerprints import fit_lexicon, with_fingerprints
from gigsheet.llm.impact_search import quantise, top_inner_products
from gigsheet.llm.jaccard_join import near_duplicate_classes
from gigsheet.llm.packing import pack_documents
from gigsheet.llm.passages import remove_passages
from gigsheet.llm.piece_coding import encode_documents
from gigsheet.llm.quality import score_quality
from gigsheet.llm.url_rules import classify_urls, parse_rules
from gigsheet.llm.vector_codes import (
    codebooks_digest,
    encode_vectors,
    fit_codebooks,
    with_group_error,
)
from gigsheet.llm.vectors import to_integer_vectors
from gigsheet.llm.warc import read_warc, write_warc
from gigsheet.sources.scratch import resolve_output_folder

URL_RULES = (
    "allow com/",
    "block example.com/en/",
    "allow www.example.com/en/",
    "block net/es/",
    "block net/fr/",
)


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read those back, and return their capture index."""
    archives = write_warc(
        read_corpus(spark, data_dir, "pages"), resolve_output_folder(spark, output_dir)
    )
    return build_capture_index(read_warc(archives)).drop("archive", "offset")


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return remove_passages(read_corpus(spark, data_dir, "documents"))


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they round-trip to its text."""
    return encode_documents(read_corpus(spark, data_dir, "documents"))


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a class model trained with one seventh of them held out."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    scores = score_documents(docs, fit_class_model(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning each chunk with a checksum of its ids."""
    packed_df = pack_documents(read_corpus(spark, data_dir, "documents"))
    checksum = crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five inner-product matches for each vector whose id is divisible by 50."""
    vectors = quantise(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return top_inner_products(vectors, vectors.filter(col("vec_id") % 50 == 0), 5)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by 3-word shingle Jaccard similarity >= 0.9."""
    return near_duplicate_classes(
        read_corpus(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def rate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, probability of being good, and keep flag."""
    return score_quality(read_corpus(spark, data_dir, "documents"))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked according to ``URL_RULES``."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return classify_urls(pages, parse_rules(spark, URL_RULES))


def fingerprint_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document using a lexicon fitted on the full corpus."""
    docs = read_corpus(spark, data_dir, "documents")
    return with_fingerprints(docs, fit_lexicon(docs)).select("doc_id", "fingerprint")


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise each vector to a four-byte code and report the per-vector and per-label error."""
    vectors = to_integer_vectors(
        read_corpus(spark, data_dir, "embeddings"), 1024, "label"
    )
    codebooks = fit_codebooks(vectors, n_parts=4, rounds=4)
    return with_group_error(
        encode_vectors(vectors, codebooks), "label", "label_error"
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks_digest(codebooks)).alias("codebooks_sha256"),
    )


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each 64-dimensional vector to one of 16 clusters and report the total inertia."""
    vectors = to_integer_vectors(read_corpus(spark, data_dir, "embeddings"), 64)
    centroids = fit_centroids(vectors, 16, dimensions=64, rounds=3)
    clustered_df = with_inertia(assign_clusters(vectors, centroids))
    return clustered_df.withColumn(
        "centroid_sha256", centroid_digest(col("cluster"), centroids)
    )
