"""Allows or blocks URLs by host and path rules, using a Bloom filter cascade.

Each URL generates a few candidate rule keys. The cascade's universe is the set of candidate keys
across the corpus, so membership tests are exact and pages are classified without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    left,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
)

from gigsheet.llm import bloom_cascade
from gigsheet.operators.joins import lookup
from gigsheet.sources.scratch import materialize

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_VERDICTS = ("allow", "block")
_VERDICT_LENGTH = 5


def _lower_ascii(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def parse_rules(spark: SparkSession, lines: Sequence[str]) -> DataFrame:
    """``(verdict, host, path)`` from lines such as ``block example.com/en/``."""
    line = explode(lit(list(lines)).cast("array<string>")).alias("line")
    fields = (
        regexp_extract("line", r"^(\S+) +([^/]*)(.*)", group) for group in (1, 2, 3)
    )
    return (
        spark.range(0, 1, 1, 1)
        .select(line)
        .select(*fields)
        .toDF("verdict", "host", "path")
    )


def _prepare_rules(rules: DataFrame) -> DataFrame:
    """Normalize and deduplicate valid rules, concatenating verdict, host and path into ``key``."""
    path = regexp_replace(coalesce("path", lit("")), "^(?=[^/])", "/")
    return (
        rules.select(
            "verdict", _lower_ascii(col("host")).alias("host"), path.alias("path")
        )
        .filter(col("verdict").isin(*_VERDICTS) & (col("host") != ""))
        .withColumn("key", concat("verdict", "host", "path"))
        .distinct()
    )


def _candidate_keys(rules: DataFrame) -> Column:
    """Build the keys of all possible rules that would match a row's ``host`` and ``path``.

    Only the host label counts and path lengths that occur in ``rules`` are considered.
    """
    distinct_sizes = rules.agg(
        collect_set(size(split("host", r"\."))), collect_set(F.length("path"))
    ).first()
    host_depths, path_lengths = (
        lit(sorted(sizes)).cast("array<int>") for sizes in distinct_sizes
    )
    domains = transform(
        host_depths,
        lambda depth: call_function("substring_index", col("host"), lit("."), -depth),
    )
    path_prefixes = transform(path_lengths, lambda length: left("path", length))

    def cross_concat(prefixes: Column, suffixes: Column) -> Column:
        return flatten(
            transform(suffixes, lambda b: transform(prefixes, lambda a: concat(a, b)))
        )

    host_paths = cross_concat(array_distinct(domains), array_distinct(path_prefixes))
    return cross_concat(lit(list(_VERDICTS)), host_paths)


def _precedence(key: Column) -> Column:
    host_length = F.length(substring_index(key, "/", 1))
    return struct(
        F.length(key).alias("length"), host_length.alias("host"), key.alias("key")
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, *, default: str = "allow"
) -> DataFrame:
    """Apply ``(verdict, host, path)`` rules and return ``(page_id, host, path, rule, verdict)``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. The path follows it, up to ``?`` or ``#``. Both are empty if the URL is null or has
    no ``://``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest match wins; ties go to the longer host, then to ``block``. If no rule matches, ``rule``
    is null and the verdict is ``default``. Rules without a host or a known verdict are ignored, and
    a null path matches every path. Duplicate pages are preserved and other columns are ignored.
    Long URLs are not truncated, and an empty input gives an empty result.

    If the rule count exceeds the cascade's size limit, a join is used instead, with the same result.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    urls = pages.select(
        "page_id",
        _lower_ascii(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    valid_rules = materialize(_prepare_rules(rules))
    candidate_keys = _candidate_keys(valid_rules)
    universe = urls.select("host", "path", explode(candidate_keys).alias("key"))

    if valid_rules.count() <= bloom_cascade.MAX_LISTED_KEYS:
        cascade = bloom_cascade.build_cascade(valid_rules.select("key"), universe)
        matches = F.filter(
            candidate_keys, lambda key: bloom_cascade.is_listed(cascade, key)
        )
        classified = urls.withColumn("best", array_max(transform(matches, _precedence)))
    else:
        matches = lookup(universe, valid_rules.select("key"), "key", "inner")
        best_matches = matches.groupBy("host", "path").agg(
            F.max(_precedence(col("key"))).alias("best")
        )
        classified = lookup(urls, best_matches, ["host", "path"])

    key = col("best.key")
    return classified.select(
        "page_id",
        "host",
        "path",
        substr(key, lit(_VERDICT_LENGTH + 1)).alias("rule"),
        coalesce(left(key, lit(_VERDICT_LENGTH)), lit(default)).alias("verdict"),
    )
