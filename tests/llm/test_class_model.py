import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from gigsheet.llm.bigrams import decode_entries, pair_rows
from gigsheet.llm.class_model import END_TOKEN, fit_class_model, score_documents
from gigsheet.llm.corpus import read_corpus
from gigsheet.llm.queries import score_language
from gigsheet.llm.word_classes import compute_exchange_gains, log_likelihood
from tests.llm.samples import documents, make_edge_case_rows, split_words
from tests.support.compare import assert_same_rows, collect_sorted_rows

# A synthetic language that cycles through these word classes in order.
WORD_CLASSES = [
    [f"{prefix}{i}" for i in range(6)] for prefix in ("the", "red", "fox", "sees")
]


def make_sentences(seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(words) for words in WORD_CLASSES * rng.randint(3, 9))


def tokens(text):
    return [*split_words(text), END_TOKEN]


def get_unit_ids(model, words):
    return model.lexicon.look_up(pa.array(words))[0]


def get_word_classes(model, words):
    tail_classes = dict(
        collect_sorted_rows(model.vocabulary.dropna(), "word", "word_class")
    )
    return np.array(
        [*map(tail_classes.get, words, model.classes[get_unit_ids(model, words)])]
    )


def count_transitions(classes, n_classes):
    flat_indices = np.roll(classes, 1) * n_classes + classes
    return np.bincount(flat_indices, minlength=n_classes**2).reshape(
        n_classes, n_classes
    )


def expected_base_columns(counts, text):
    doc_tokens, total = tokens(text), counts.total()
    score = sum(
        math.log10((counts[token] + 1) / (total + len(counts) + 1))
        for token in doc_tokens
    )
    return (
        len(doc_tokens),
        sum(token in counts for token in doc_tokens),
        total,
        round(score, 4),
    )


TRAINING_ROWS = [(i, make_sentences(i)) for i in range(200)] + [
    (None, None),
    (7, "Rare WORDS here"),
] * 2


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, TRAINING_ROWS)
    return fit_class_model(
        docs, n_classes=7, n_endings=3, max_broadcast_words=25, tolerance=1e-9
    )


@pytest.fixture(scope="module")
def joined_model(spark):
    """Fit a model that broadcasts only some of the frequent words."""
    docs = documents(spark, TRAINING_ROWS)
    model = fit_class_model(docs, n_classes=7, n_endings=3, max_broadcast_words=12)
    assert 1 < model.lexicon.n_own == len(model.lexicon.words) <= 13
    return model


def test_separates_classes_of_non_broadcast_words(joined_model):
    class_sets = [set(get_word_classes(joined_model, words)) for words in WORD_CLASSES]
    assert sum(map(len, class_sets)) == len(set().union(*class_sets))


def test_exchange_gains_match_log_likelihood_deltas():
    rng = np.random.default_rng(0)
    units = rng.zipf(1.5, 400) % 20
    classes = rng.integers(0, 5, 20)
    bigram_counts = count_transitions(units, 20)
    membership = np.eye(5)[classes]
    off_diagonal = bigram_counts - np.diag(bigram_counts.diagonal())
    before = count_transitions(classes[units], 5)
    gains = compute_exchange_gains(
        before,
        classes,
        off_diagonal @ membership,
        off_diagonal.T @ membership,
        bigram_counts.diagonal(),
    )
    for (unit, target_class), gain in np.ndenumerate(gains):
        after = count_transitions(
            np.where(units == unit, target_class, classes[units]), 5
        )
        assert gain / 400 == pytest.approx(
            log_likelihood(after) - log_likelihood(before)
        )


def test_raises_when_classes_do_not_converge(spark):
    with pytest.raises(RuntimeError, match="still changing"):
        fit_class_model(documents(spark, TRAINING_ROWS), n_classes=7, max_sweeps=1)


def test_counts_beyond_32_bits_stay_exact():
    n = (1 << 50) + 777
    pairs = {"first": [-5], "second": [3], "first_as": [9], "second_as": [3], "n": [n]}
    [batch] = pair_rows(iter([pa.record_batch(pairs)] * 3))
    row_indices, successors, counts = decode_entries(batch["successors"])
    assert (set(row_indices), set(successors), int(counts.sum())) == ({0}, {3}, 3 * n)


def test_exchange_separates_word_classes_and_reaches_local_optimum(model):
    class_sets = [
        set(model.classes[get_unit_ids(model, words)]) for words in WORD_CLASSES
    ]
    assert sum(map(len, class_sets)) == len(set().union(*class_sets))

    units = get_unit_ids(
        model, [token for _, text in TRAINING_ROWS for token in tokens(text)]
    )

    def score_assignment(classes):
        return log_likelihood(count_transitions(classes[units], 7))

    for unit in range(len(model.classes)):
        for target_class in range(7):
            reassigned = np.where(
                np.arange(len(model.classes)) == unit, target_class, model.classes
            )
            assert (
                score_assignment(reassigned) <= score_assignment(model.classes) + 1e-9
            )


@pytest.mark.parametrize("fitted", ["model", "joined_model"])
def test_next_token_probabilities_sum_to_one(request, fitted):
    model = request.getfixturevalue(fitted)
    counts = Counter(token for _, text in TRAINING_ROWS for token in tokens(text))
    classes = np.append(get_word_classes(model, list(counts)), model.classes[-3:])
    emissions = (
        np.array([*(n + 1 for n in counts.values()), 1, 1, 1])
        / model.class_masses[classes]
    )
    assert model.transitions[:, classes] @ emissions == pytest.approx(np.ones(7))


@pytest.mark.parametrize("fitted", ["model", "joined_model"])
def test_scores_match_brute_force(spark, request, fitted):
    model = request.getfixturevalue(fitted)
    counts = Counter(token for _, text in TRAINING_ROWS for token in tokens(text))
    rows = [
        (1, make_sentences("new")),
        (2, "rare words RARE unseen"),
        *make_edge_case_rows(),
    ]
    expected = []
    for doc_id, text in rows:
        classes = get_word_classes(model, [END_TOKEN, *tokens(text)])
        score = sum(
            math.log10(
                model.transitions[a, b] * (counts[token] + 1) / model.class_masses[b]
            )
            for token, (a, b) in zip(tokens(text), pairwise(classes))
        )
        expected.append((doc_id, *expected_base_columns(counts, text), round(score, 4)))
    scores = score_documents(documents(spark, rows), model).collect()
    actual = [
        (*row[:4], round(row.base_score, 4), round(row.score, 4)) for row in scores
    ]
    assert_same_rows(actual, expected)
    assert {row.doc_id: row.perplexity for row in scores}[1] < 8


def test_outperforms_unigram_baseline_on_held_out_documents(spark, tiny_dir):
    rows = collect_sorted_rows(
        read_corpus(spark, tiny_dir, "documents"), "doc_id", "text"
    )
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token for i, text in rows if i not in held_out_ids for token in tokens(text)
    )
    scores = score_language(spark, tiny_dir).collect()
    expected = [
        (i, i in held_out_ids, *expected_base_columns(counts, text)) for i, text in rows
    ]
    assert_same_rows([(*row[:5], round(row.base_score, 4)) for row in scores], expected)
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0


def test_large_vocabulary_clusters_each_frequent_word_individually(spark):
    words = [f"word{i}" for i in range(66_000)]
    rows = [(i, " ".join(words[i : i + 100] * 20)) for i in range(0, len(words), 100)]
    model = fit_class_model(documents(spark, rows), n_classes=4, max_broadcast_words=25)
    assert_same_rows(collect_sorted_rows(model.vocabulary.dropna(), "word"), zip(words))
    assert len(model.lexicon.words) <= 26 and len(model.classes) <= 26 + 1024

    transition_counts = count_transitions(
        get_word_classes(model, [t for _, text in rows for t in tokens(text)]), 4
    )
    smoothed = transition_counts + 4 * model.class_masses / model.class_masses.sum()
    assert model.transitions == pytest.approx(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )


def test_handles_empty_corpus(spark):
    model = fit_class_model(documents(spark, []))
    assert score_documents(documents(spark, []), model).collect() == []
    row = score_documents(documents(spark, [(1, "never seen")]), model).first()
    assert row[:5] == (1, 3, 0, 0, 0.0) and -20 < row.score < 0
