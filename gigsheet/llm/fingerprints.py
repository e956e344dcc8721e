"""I-Match fingerprints (Chowdhury et al., 2002) with randomised lexicons (Kołcz et al., 2004).

The lexicon contains the terms whose inverse document frequency (IDF) is within a given range, which
excludes both stop words and very rare terms, such as typos and serial numbers. A signature hashes a
text's sorted distinct terms within one random subset of the lexicon, so an edit changes only the
signatures whose subsets contain an edited term. Subsets come in several sizes: large ones
distinguish short texts, and small ones keep some signatures of long texts stable under many edits.

Everything is a native Spark expression. Counting terms shuffles each task's partial counts, and
fingerprinting needs no shuffle as long as the lexicon size is within ``MAX_BROADCAST_TERMS``.
"""

import math
from bisect import bisect_left
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    col,
    collect_list,
    concat,
    explode_outer,
    expr,
    get,
    greatest,
    ifnull,
    isnotnull,
    lit,
    log,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    sha2,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from gigsheet.operators.joins import lookup
from gigsheet.sources.scratch import materialize

MAX_BROADCAST_TERMS = 1 << 20
# For each sparsity n, there are SUBSETS_PER_SIZE subsets that each sample 1/n of the terms.
SUBSET_SPARSITIES = (16, 64, 256, 1024)
SUBSETS_PER_SIZE = 16

_SIGNATURE_LENGTH = 8
_EMPTY_SIGNATURE = "-" * _SIGNATURE_LENGTH
_TERM_SEPARATOR = r"[\s\p{P}\p{Z}]+"
_BITS_PER_SPARSITY = 12


class Lexicon(NamedTuple):
    """A materialized table of term hashes (column ``term``) and its row count."""

    terms: DataFrame
    size: int


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if lambdas reference it."""
    return transform(array(value), lambda x: func(x))[0]


def _hash_terms(text: Column) -> Column:
    """Lowercase the text, split it on whitespace and punctuation, and hash the distinct terms."""
    words = array_remove(split(lower(ifnull(text, lit(""))), _TERM_SEPARATOR), "")
    return array_distinct(transform(words, lambda word: xxhash64(word)))


def fit_lexicon(
    docs: DataFrame, *, min_idf: float = math.log(5), max_idf: float = math.log(10_000)
) -> Lexicon:
    """Build a lexicon of the terms in the ``text`` column with ``min_idf <= IDF <= max_idf``.

    IDF is ``ln(rows / rows with the term)``. The defaults keep terms that occur in 0.01% to 20% of
    the rows. Regardless of corpus size, the lexicon has at most ``exp(max_idf)`` times as many
    terms as an average text. Null texts and duplicate rows count towards the row total, and empty
    input produces an empty lexicon.
    """
    terms = docs.select(
        explode_outer(_hash_terms(col("text").cast("string"))).alias("term")
    )
    idf = log(lit(docs.count()) / col("count"))
    # The tolerance keeps rounding errors from excluding terms exactly on a range boundary.
    in_idf_range = isnotnull("term") & idf.between(min_idf - 1e-12, max_idf + 1e-12)
    lexicon_df = materialize(
        terms.groupBy("term").count().filter(in_idf_range).select("term")
    )
    return Lexicon(lexicon_df, lexicon_df.count())


def _signature(subset: Column) -> Column:
    hex_hash = lower(
        lpad(F.hex(shiftrightunsigned(xxhash64(subset), 32)), _SIGNATURE_LENGTH, "0")
    )
    return when(F.size(subset) > 0, hex_hash).otherwise(_EMPTY_SIGNATURE)


def _signatures(terms: Column, level: int) -> Column:
    """Concatenate the signatures of one sparsity level. Each level samples by different hash bits."""

    def get_subset_id(term: Column) -> Column:
        bits = shiftrightunsigned(term, level * _BITS_PER_SPARSITY)
        return bits.bitwiseAND(SUBSET_SPARSITIES[level] - 1)

    def split_into_subsets(sampled: Column) -> Column:
        subset_ids = expr(f"sequence(0L, {SUBSETS_PER_SIZE - 1}L)")
        return transform(
            subset_ids,
            lambda i: F.filter(sampled, lambda term: get_subset_id(term) == i),
        )

    sampled = F.filter(terms, lambda term: get_subset_id(term) < SUBSETS_PER_SIZE)
    return array_join(
        transform(_evaluate_once(sampled, split_into_subsets), _signature), ""
    )


def _fingerprint(terms: Column, lexicon_terms: Column, min_terms: int) -> Column:
    def concat_signatures(selected: Column) -> Column:
        return concat(
            *(_signatures(selected, level) for level in range(len(SUBSET_SPARSITIES)))
        )

    selected = _evaluate_once(
        lexicon_terms, lambda x: when(F.size(x) >= min_terms, x).otherwise(terms)
    )
    return _evaluate_once(sort_array(selected), concat_signatures)


def _fingerprint_by_hash_table(
    rows: DataFrame, lexicon: Lexicon, min_terms: int
) -> DataFrame:
    """Fingerprint rows using an array of hash buckets, sent to every task as a scalar subquery."""
    n_buckets = lexicon.size // 2 + 1
    bucket_ids = rows.sparkSession.range(n_buckets).toDF("bucket")
    buckets = (
        lexicon.terms.withColumn("bucket", pmod("term", n_buckets))
        .unionByName(bucket_ids, allowMissingColumns=True)
        .groupBy("bucket")
        .agg(collect_list("term").alias("terms"))
    )
    hash_table = buckets.agg(
        sort_array(collect_list(struct("bucket", "terms")))["terms"]
    )

    def is_in_lexicon(term: Column) -> Column:
        return array_contains(get("table", pmod(term, n_buckets).cast("int")), term)

    def compute_fingerprint(terms: Column) -> Column:
        return _fingerprint(terms, F.filter(terms, is_in_lexicon), min_terms)

    with_table = rows.withColumn("table", hash_table.scalar())
    return with_table.select(
        "row",
        _evaluate_once(_hash_terms(col("text")), compute_fingerprint).alias(
            "fingerprint"
        ),
    )


def _fingerprint_by_join(
    rows: DataFrame, lexicon: Lexicon, min_terms: int
) -> DataFrame:
    """Fingerprint rows by joining each distinct text's terms to the lexicon and regrouping them."""
    rows = rows.withColumn("digest", unhex(sha2(ifnull("text", lit("")), 256)))
    distinct_texts = rows.select(
        "digest", _hash_terms(col("text")).alias("terms")
    ).distinct()
    terms = distinct_texts.select("digest", explode_outer("terms").alias("term"))
    terms_by_text = (
        lookup(terms, lexicon.terms.withColumn("listed", col("term")), "term")
        .groupBy("digest")
        .agg(
            collect_list("term").alias("terms"), collect_list("listed").alias("listed")
        )
    )
    fingerprint = _fingerprint(col("terms"), col("listed"), min_terms).alias(
        "fingerprint"
    )
    return lookup(
        rows.drop("text"), terms_by_text.select("digest", fingerprint), "digest"
    )


def with_fingerprints(
    docs: DataFrame,
    lexicon: Lexicon,
    *,
    text: str = "text",
    name: str = "fingerprint",
    min_terms: int = 5,
    max_shipped_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Add a column ``name`` with the fingerprint of each full text (eight characters per subset).

    The fingerprint depends only on the text and the lexicon, so identical texts have identical
    fingerprints. A text with fewer than ``min_terms`` lexicon terms is fingerprinted using all its
    terms, to avoid false matches. A null text is treated as empty, so its signatures are all dashes.

    All rows and columns are preserved, whatever their contents, except that an existing ``name``
    column is replaced. Empty input produces an empty result. A lexicon larger than
    ``max_shipped_terms`` is joined instead of broadcast, with the same result.
    """
    rows = docs.select(struct("*").alias("row"), col(text).cast("string").alias("text"))
    strategy = (
        _fingerprint_by_hash_table
        if lexicon.size <= max_shipped_terms
        else _fingerprint_by_join
    )
    output_row = col("row").withField(name, col("fingerprint")).alias("row")
    return strategy(rows, lexicon, min_terms).select(output_row).select("row.*")


def _compare_signatures(fingerprint: Column, other: Column) -> Column:
    """Return one signature equality flag per subset that is non-empty in either text."""
    signature_pattern = lit("." * _SIGNATURE_LENGTH)
    signatures = (
        regexp_extract_all(side, signature_pattern, 0) for side in (fingerprint, other)
    )
    matches = zip_with(
        *signatures, lambda a, b: when(greatest(a, b) != _EMPTY_SIGNATURE, a == b)
    )
    return array_compact(matches)


def likeness(fingerprint: Column, other: Column) -> Column:
    """Return the fraction of matching signatures among subsets that are non-empty in either text.

    The result ranges from 0 to 1. Two texts with no terms score 1; a null fingerprint gives null.
    """

    def compute_match_ratio(matches: Column) -> Column:
        n_equal = F.size(array_remove(matches, False))
        return when(F.size(matches) == 0, 1.0).otherwise(n_equal / array_size(matches))

    return _evaluate_once(_compare_signatures(fingerprint, other), compute_match_ratio)


def _expected_term_counts() -> list[float]:
    """Return the number of random terms expected to occupy 0, 1, 2, ... subsets.

    Expected occupancy never reaches all subsets, so the last entry targets half a subset fewer.
    """

    def expected_occupancy(term_hundredths: int) -> float:
        empty_probs = (
            (1 - 1 / sparsity) ** (term_hundredths / 100)
            for sparsity in SUBSET_SPARSITIES
        )
        return sum(SUBSETS_PER_SIZE * (1 - prob) for prob in empty_probs)

    n_subsets = SUBSETS_PER_SIZE * len(SUBSET_SPARSITIES)
    targets = [*range(n_subsets), n_subsets - 0.5]
    return [
        bisect_left(range(1 << 30), target, key=expected_occupancy) / 100
        for target in targets
    ]


def term_overlap(fingerprint: Column, other: Column) -> Column:
    """Estimate the Jaccard similarity of the term sets behind two fingerprints.

    Uses linear counting (Whang et al., 1990): subsets that are non-empty in either text estimate
    the size of the union, and those with different signatures estimate the symmetric difference.
    Unlike with :func:`likeness`, a threshold therefore means the same for short and long texts.
    Above roughly 4,000 fingerprinted terms the subsets saturate and the estimate is too low.

    The result ranges from 0 (no common signature) to 1 (equal fingerprints). Null input gives null.
    """
    term_counts = lit(_expected_term_counts())

    def estimate_jaccard(matches: Column) -> Column:
        union_size = get(term_counts, array_size(matches))
        diff_size = get(term_counts, array_size(array_remove(matches, True)))
        return when(union_size == 0, 1.0).otherwise(1 - diff_size / union_size)

    return _evaluate_once(_compare_signatures(fingerprint, other), estimate_jaccard)
