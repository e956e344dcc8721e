import math
import re
from collections import Counter
from statistics import mean

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from gigsheet.llm.fingerprints import (
    fit_lexicon,
    likeness,
    term_overlap,
    with_fingerprints,
)
from tests.llm.samples import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    make_paragraphs,
    make_words,
)
from tests.support.compare import assert_same_rows, get_final_plan, collect_sorted_rows

ROWS = [
    *((i, make_paragraphs(i % 30, 40 + 9 * i)) for i in range(40)),
    *((100 + i, f"The one, and THE other: {i}!") for i in range(3)),
    *make_edge_case_rows(),
]


def hash_terms(text):
    words = re.findall(r"[^ \t-\r\xa0 .,:!']+", (text or "").lower())
    return {xxhash.xxh64_intdigest(word.encode(), 42) for word in words}


def signature(terms):
    digest = 42
    for term in sorted(terms, key=lambda term: term ^ 1 << 63):
        digest = xxhash.xxh64_intdigest(term.to_bytes(8, "little"), digest)
    return f"{digest >> 32:08x}" if terms else "--------"


def brute_force(rows, min_doc_freq, max_doc_freq):
    doc_freqs = Counter(term for _, text in rows for term in hash_terms(text))
    for doc_id, text in rows:
        lexicon_terms = {
            term
            for term in hash_terms(text)
            if min_doc_freq <= doc_freqs[term] <= max_doc_freq
        }
        selected_terms = lexicon_terms if len(lexicon_terms) >= 5 else hash_terms(text)
        subsets = (
            [
                term
                for term in selected_terms
                if (term >> 12 * level) % n_buckets == bucket
            ]
            for level, n_buckets in enumerate((16, 64, 256, 1024))
            for bucket in range(16)
        )
        yield doc_id, "".join(map(signature, subsets))


@pytest.mark.parametrize("max_shipped_terms", [0, 1 << 20])
def test_fingerprints_match_brute_force(spark, max_shipped_terms):
    docs = documents(spark, ROWS)
    lexicon = fit_lexicon(
        docs, min_idf=math.log(len(ROWS) / 9), max_idf=math.log(len(ROWS) / 2)
    )
    fingerprinted = with_fingerprints(
        docs, lexicon, max_shipped_terms=max_shipped_terms
    )
    assert fingerprinted.columns == docs.columns
    assert_same_rows(
        collect_sorted_rows(fingerprinted, "doc_id", "fingerprint"),
        brute_force(ROWS, 2, 9),
    )
    assert_same_rows(
        fingerprinted.drop("fingerprint").collect(), docs.drop("fingerprint").collect()
    )


def compute_similarities(spark, lexicon, pairs, measure=likeness):
    df = spark.createDataFrame(pairs, "a string, b string")
    for column in "ab":
        df = with_fingerprints(df, lexicon, text=column, name=column)
    return [row[0] for row in df.select(measure(col("a"), col("b"))).collect()]


def test_similarity_decreases_with_fraction_of_changed_terms(spark):
    texts = [make_words(f"text{i}", 100 * (1 + i)) for i in range(30)]
    lexicon = fit_lexicon(documents(spark, enumerate(map(" ".join, texts))))

    def score_edited_texts(edit):
        edited_texts = (
            " ".join(edit(words, texts[i - 1])) for i, words in enumerate(texts)
        )
        return compute_similarities(
            spark, lexicon, list(zip(map(" ".join, texts), edited_texts))
        )

    assert set(
        score_edited_texts(lambda words, _: [*reversed(words), "THE", "never-seen"])
    ) == {1.0}
    minor_edit_scores = score_edited_texts(
        lambda words, _: apply_random_edits(words, 0, 3)
    )
    half_replaced_scores = score_edited_texts(
        lambda words, other: words[: len(words) // 2] + other[: len(words) // 2]
    )
    assert (
        min(minor_edit_scores) > 0.8 > 0.3 > max(half_replaced_scores)
        and mean(half_replaced_scores) > 0.04
    )
    assert max(score_edited_texts(lambda _, other: other)) < 0.03


def test_term_overlap_approximates_jaccard_across_text_lengths(spark):
    n_trials = 25
    cases = [
        (n_terms, shared_ratio)
        for n_terms in (20, 200, 2000)
        for shared_ratio in (0, 0.5, 0.9, 1)
    ]

    def make_pair(n_terms, shared_ratio, trial):
        original = [f"t{trial}x{i}" for i in range(n_terms)]
        edited = [
            term if i < shared_ratio * n_terms else f"{term}y"
            for i, term in enumerate(original)
        ]
        return " ".join(original), " ".join(edited)

    pairs = [make_pair(*case, trial) for case in cases for trial in range(n_trials)]
    similarities = compute_similarities(
        spark, fit_lexicon(documents(spark, [])), pairs, term_overlap
    )
    for i, (_, shared_ratio) in enumerate(cases):
        estimates, jaccard = similarities[
            i * n_trials : (i + 1) * n_trials
        ], shared_ratio / (2 - shared_ratio)
        assert mean(estimates) == pytest.approx(
            jaccard, abs=0.06 if 0 < shared_ratio < 1 else 0
        )
        assert all(0 <= estimate <= 1 for estimate in estimates)


@pytest.mark.parametrize("measure", [likeness, term_overlap])
def test_similarity_handles_null_empty_and_short_texts(spark, measure):
    lexicon = fit_lexicon(documents(spark, []))
    pairs = [(None, ""), ("", " ... "), ("", "word"), ("yes", "no"), ("Yes!", "yes")]
    assert lexicon.size == 0 and compute_similarities(
        spark, lexicon, pairs, measure
    ) == [1, 1, 0, 0, 1]
    assert with_fingerprints(documents(spark, []), lexicon).collect() == []
    null_fingerprint = lit(None).cast("string")
    assert collect_sorted_rows(
        spark.range(1).select(measure(null_fingerprint, lit("-" * 512)))
    ) == [(None,)]


def test_plan_tokenizes_once_without_joins_or_python_udfs(spark):
    docs = documents(spark, ROWS[:5]).select("text")
    plan = get_final_plan(with_fingerprints(docs, fit_lexicon(docs)))
    assert plan.count("split(") == 1
    assert not any(name in plan for name in ("Join", "Python", "Arrow", "AS table"))
