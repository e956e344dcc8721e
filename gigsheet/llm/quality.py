"""Judges documents by weak supervision: simple rules vote, and a learned model weighs the votes.

No single rule can reject a document that the others speak for. Everything that touches the
documents is a built-in expression, and no text is shuffled to measure it.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    contains,
    expr,
    get,
    least,
    length,
    lit,
    regexp_count,
    right,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from gigsheet.llm.corpus import with_row_key, row_key
from gigsheet.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from gigsheet.operators.sieve import prefiltered_lookup
from gigsheet.sources.scratch import materialize, materialized

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
# The patterns of votes are counted on the submitting machine; there are at most 3 ** MAX_RULES.
MAX_RULES = 12

_WHITESPACE_CHARS = r"\x20\x09-\x0D"


class Rule(NamedTuple):
    """Votes good if a measure lies in ``usual``, bad if it lies outside ``tolerable``.

    The measure is SQL over the columns of :func:`text_measures`. Null is an abstention.
    """

    name: str
    measure: str
    usual: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        """The vote as an expression."""
        value = expr(self.measure)
        good_or_bad = when(value.between(*self.usual), GOOD)
        return good_or_bad.when(~value.between(*self.tolerable), BAD).otherwise(ABSTAIN)


RULES = (
    Rule("word_length", "try_divide(word_chars, n_words)", (3, 7), (2, 12)),
    Rule("symbols", "try_divide(n_symbols, n_words)", (0, 0.03), (0, 0.1)),
    Rule(
        "letterless_words",
        "try_divide(n_letterless_words, n_words)",
        (0, 0.1),
        (0, 0.2),
    ),
    Rule("letters", "try_divide(n_other_chars, word_chars)", (0, 0.1), (0, 0.25)),
    Rule("capitals", "try_divide(n_capitals, word_chars)", (0, 0.12), (0, 0.3)),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", (0, 0.1), (0, 0.35)),
    Rule("repeated_phrases", "try_divide(n_repeat_words, n_words)", (0, 0.1), (0, 0.3)),
    Rule(
        "vocabulary",
        "try_divide(ln(n_distinct_words), ln(n_words))",
        (0.91, 1),
        (0.75, 1),
    ),
    Rule("finished_lines", "try_divide(n_finished_lines, n_lines)", (0.9, 1), (0.3, 1)),
)


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in windows that occur twice or more."""
    n_windows = size(words) - REPEAT_WINDOW + 1
    first_words = F.slice(words, 1, n_windows)

    def sketch(first_word: Column, start: Column) -> Column:
        later = (get(words, start + step) for step in (1, 3, 5, REPEAT_WINDOW - 1))
        return xxhash64(first_word, *later)

    def window(_: Column, start: Column) -> Column:
        text = array_join(F.slice(words, start + 1, REPEAT_WINDOW), " ")
        return struct(text.alias("text"), start.alias("start"))

    def repeated_starts(windows: Column) -> Column:
        def has_twin(this: Column, i: Column) -> Column:
            return this["text"].isin(
                get(windows, i - 1)["text"], get(windows, i + 1)["text"]
            )

        return sort_array(F.filter(windows, has_twin)["start"])

    def covered(starts: Column) -> Column:
        def new_words(start: Column, i: Column) -> Column:
            return least(start - get(starts, i - 1), lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, new_words), lit(0), lambda total, n: total + n
        )

    # Passing through a one-element array names a value, so that it is computed only once.
    windows = array(sort_array(transform(first_words, window)))
    exact = transform(transform(windows, repeated_starts), covered)[0]
    # Equal windows have equal sketches, so most texts need no sorting.
    all_differ = size(array_distinct(transform(first_words, sketch))) == n_windows
    return when(n_windows < 2, 0).when(all_differ, 0).otherwise(exact)


def compute_text_measures(docs: DataFrame) -> DataFrame:
    """Each row's ``key`` and the counts that the rules read. A null text is empty."""
    text = col("text")
    words = col("words")
    lines = col("lines")
    plain = docs.select(row_key(), coalesce(text.cast("string"), lit("")).alias("text"))
    parts = plain.withColumns(
        {
            "words": array_remove(split(text, f"[{_WHITESPACE_CHARS}]"), ""),
            "lines": F.filter(
                split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
            ),
        }
    )

    def matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def is_finished(line: Column) -> Column:
        last = right(rtrim(line, lit(" \t\v\f\r")), lit(1))
        return contains(lit(".!?:;\"')»”’。！？।؟"), last)

    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": matches("[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_finished_lines": size(F.filter(lines, is_finished)),
        "n_distinct_words": size(array_distinct(words)),
        "n_capitals": matches(r"\p{Lu}"),
        "n_other_chars": matches(rf"[^\p{{L}}{_WHITESPACE_CHARS}\p{{M}}]"),
        "n_letterless_words": regexp_count(
            concat(lit(" "), text),
            lit(rf"[{_WHITESPACE_CHARS}][^\p{{L}}{_WHITESPACE_CHARS}]++(?!\p{{L}})"),
        ),
    }
    return parts.select(
        "key", *(n.cast("long").alias(name) for name, n in counts.items())
    )


def fit_rules(measures: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate the rules' accuracies from their votes on all rows of :func:`text_measures`."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"at most {MAX_RULES} rules can vote")
    patterns = measures.groupBy(
        *(rule.vote().alias(rule.name) for rule in rules)
    ).count()
    return fit_label_model(
        {tuple(votes): n for *votes, n in patterns.collect()}, len(rules)
    )


def _apply_quality_rules(
    measures: DataFrame, rules: Sequence[Rule], min_quality: float
) -> DataFrame:
    model = fit_rules(measures, rules)
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    failed = (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEAT_PERCENT * n_words)
    votes = struct(*(rule.vote().alias(rule.name) for rule in rules))
    return (
        measures.withColumns({"base_failed": failed, "votes": votes})
        .withColumn(
            "quality", model.posterior([col("votes")[rule.name] for rule in rules])
        )
        .withColumn("kept", ~col("base_failed") & (col("quality") >= min_quality))
    )


def score_quality(
    docs: DataFrame, *, rules: Sequence[Rule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Every row's counts, its posterior probability of being good, and whether to keep it.

    ``base_failed`` marks texts of under 20 words, null and empty ones included, and those with
    over 30% of their words in 8-word windows that occur twice. Any other text is ``kept`` if its
    ``quality`` is at least ``min_quality``. ``objections`` names the rules that voted against it.

    Texts are measured whole. Rows with null or repeated ids are judged like any other, other
    columns are ignored, and an empty table gives an empty result.
    """
    verdicts = _apply_quality_rules(
        materialize(compute_text_measures(docs)), rules, min_quality
    )
    objections = (when(col("votes")[rule.name] == BAD, rule.name) for rule in rules)
    return verdicts.select(
        "key.doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "quality"),
        concat_ws(",", *objections).alias("objections"),
    )


def drop_low_quality(
    docs: DataFrame, *, rules: Sequence[Rule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """The rows that :func:`judge_quality` keeps, unchanged and with all their columns."""
    with materialized(compute_text_measures(docs)) as measures:
        verdicts = _apply_quality_rules(measures, rules, min_quality)
        rejected = materialize(
            verdicts.filter("NOT kept").select("key", "kept").distinct()
        )
    return (
        prefiltered_lookup(with_row_key(docs), rejected, "key")
        .filter("kept IS NULL")
        .select("row.*")
    )
