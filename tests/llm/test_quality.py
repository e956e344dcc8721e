import random
from collections import Counter

import pytest

from gigsheet.llm.corpus import read_corpus
from gigsheet.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from gigsheet.llm.quality import drop_low_quality, score_quality, compute_text_measures
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    make_paragraphs,
    make_words,
    split_words,
)
from tests.support.compare import assert_same_rows, get_final_plan, collect_sorted_rows

CLEAN_ROWS = [(i, make_paragraphs(i, 30 + 7 * i)) for i in range(60)]
# Synthetic low-quality text: navigation menus, all caps with symbols, and numeric tables.
JUNK_ROWS = [
    *((100 + i, " | ".join(make_words(i, 60))) for i in range(4)),
    *((110 + i, "$$$ ".join(make_words(i, 60)).upper()) for i in range(4)),
    *((120 + i, " ".join(str(n * i) for n in range(900, 960))) for i in range(1, 5)),
]


def expected_counts(text):
    words = split_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    fragments, weights = ["a ", "b ", "A\n", "#é\r\n", "\n \n"], [12, 12, 1, 1, 1]
    rows = [
        (i, "".join(rng.choices(fragments, weights, k=i))) for i in range(150)
    ] + make_edge_case_rows()
    scored_rows = score_quality(documents(spark, rows)).collect()
    assert_same_rows(
        [row[:7] for row in scored_rows],
        [(i, *expected_counts(text)) for i, text in rows],
    )
    assert not any(row.kept for row in scored_rows if row.base_failed)


def test_drops_low_quality_but_keeps_document_failing_one_rule(spark):
    unpunctuated_row = (200, make_paragraphs("unfinished", 200).replace(".", ""))
    valid_rows = [
        *CLEAN_ROWS,
        CLEAN_ROWS[0],
        (None, CLEAN_ROWS[1][1]),
        unpunctuated_row,
    ]
    docs = documents(spark, [*valid_rows, *JUNK_ROWS, (0, None), (None, "too short")])
    assert collect_sorted_rows(
        score_quality(docs).filter("doc_id = 200"), "objections"
    ) == [("finished_lines",)]
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df.collect(), documents(spark, valid_rows).collect())


@pytest.mark.parametrize(
    ("rows", "n_kept"), [(CLEAN_ROWS, len(CLEAN_ROWS)), (JUNK_ROWS, 0), ([], 0)]
)
def test_single_class_corpus_is_entirely_kept_or_dropped(spark, rows, n_kept):
    assert drop_low_quality(documents(spark, rows)).count() == n_kept


def test_predictions_match_held_out_labels(spark, sample_dir):
    labels = dict(
        collect_sorted_rows(
            read_corpus(spark, sample_dir, "labels"), "doc_id", "quality"
        )
    )
    scored_df = score_quality(read_corpus(spark, sample_dir, "documents")).filter(
        "NOT base_failed"
    )
    is_correct = [
        row.kept == labels[row.doc_id]
        for row in scored_df.collect()
        if row.doc_id in labels
    ]
    assert sum(is_correct) > 0.99 * len(is_correct)


def test_label_model_recovers_rule_accuracies_without_labels():
    rng = random.Random(0)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]
    counts = Counter()
    for _ in range(20_000):
        true_label = GOOD if rng.random() < 0.7 else BAD
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        counts[tuple(vote if rng.random() < 0.8 else ABSTAIN for vote in votes)] += 1
    model = fit_label_model(counts, 5)
    assert [model.accuracy(rule) for rule in range(5)] == pytest.approx(
        accuracies, abs=0.03
    )
    assert model.good_share == pytest.approx(0.7, abs=0.03)


def test_text_measures_use_no_shuffle_or_python_udf(spark, tiny_dir):
    plan = get_final_plan(
        compute_text_measures(read_corpus(spark, tiny_dir, "documents"))
    )
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))
