import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gigsheet.llm.chaining import (
    GAP_COST,
    align_chain,
    find_collinear_chains,
    merge_matches,
)
from gigsheet.llm.passages import (
    PassageSearch,
    find_candidate_chains,
    remove_passages,
    drop_repeated_passages,
    find_passages,
)
from tests.llm.samples import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    make_words,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows


def embed_passage(seed, passage):
    return " ".join(
        [*make_words(f"before{seed}", 70), *passage, *make_words(f"after{seed}", 70)]
    )


def find_verbatim_repeats(rows, min_words):
    """Find each document's word positions in n-grams seen in earlier documents, by brute force."""
    seen, covered = set(), defaultdict(set)
    for doc_id, text in sorted(rows):
        words = split_words(text)
        ngrams = [
            tuple(words[i : i + min_words]) for i in range(len(words) - min_words + 1)
        ]
        for start in (i for i, ngram in enumerate(ngrams) if ngram in seen):
            covered[doc_id].update(range(start, start + min_words))
        seen.update(ngrams)
    return covered


def get_covered_words(passages):
    covered = defaultdict(set)
    for row in passages:
        covered[row.doc_id].update(range(row.start, row.end))
    return covered


def test_verbatim_search_matches_brute_force_on_overlapping_partial_copies(spark):
    rng, pools = random.Random(1), [make_words(f"pool{i}", 130) for i in range(40)]
    pools += [["la"] * 130, ["tick", "tock", "tack"] * 45]
    rows = []
    for doc_id in range(150):
        starts = [
            (rng.choice(pools), rng.randrange(60)) for _ in range(rng.randint(1, 2))
        ]
        excerpts = [pool[start : start + rng.randint(35, 75)] for pool, start in starts]
        rows.append((doc_id, embed_passage(doc_id, sum(excerpts, []))))
    docs = documents(spark, rows)
    expected = find_verbatim_repeats(rows, 50)
    assert len(expected) > 20
    assert (
        get_covered_words(find_passages(docs, PassageSearch(min_identity=1)).collect())
        == expected
    )
    fuzzy_coverage = get_covered_words(find_passages(docs).collect())
    assert all(
        positions <= fuzzy_coverage[doc_id] for doc_id, positions in expected.items()
    )


def test_finds_edited_passages_and_ignores_short_or_reordered_ones(spark):
    sources = [make_words(f"source{i}", 120) for i in range(30)]
    rows = [(i, embed_passage(i, passage)) for i, passage in enumerate(sources)]
    rows += [
        (100 + i, embed_passage(100 + i, apply_random_edits(passage, i, 7)))
        for i, passage in enumerate(sources)
    ]
    rows += [
        (200 + i, embed_passage(200 + i, passage[:40]))
        for i, passage in enumerate(sources)
    ]
    rows += [
        (300 + i, embed_passage(300 + i, sorted(passage)))
        for i, passage in enumerate(sources[:3])
    ]
    passages = find_passages(documents(spark, rows)).collect()

    assert {(row.doc_id, row.source_id) for row in passages} == {
        (100 + i, i) for i in range(30)
    }
    assert all(0.8 <= row.identity < 1 for row in passages)
    for positions in get_covered_words(passages).values():
        assert len(positions) > 105 and positions <= set(range(62, 203))


def changed(words, positions):
    """Replace the words at the given positions with placeholders."""
    return [f"changed{i}" if i in positions else word for i, word in enumerate(words)]


def find_aligned_words(text, source_text):
    """Find the word positions in matching passages by aligning from every shared bigram."""
    words = split_words(text)
    source = split_words(source_text)
    positions = defaultdict(list)
    for j, bigram in enumerate(pairwise(source)):
        positions[bigram].append(j)
    matches = merge_matches(
        (i, j, 2) for i, bigram in enumerate(pairwise(words)) for j in positions[bigram]
    )
    passages = (
        p for match in matches for p in align_chain(words, source, [match], 50, 0.8)
    )
    return {position for start, end, *_ in passages for position in range(start, end)}


def test_short_heavily_edited_passages_match_brute_force(spark):
    rng, pairs = random.Random(2), []
    for i in range(60):
        source = make_words(f"even{i}", 60)
        pairs.append((source, changed(source, range(4, 57, 5 + i % 6))))
    # This copy has only one unedited run of at least four words, which is 11 words long.
    pairs.append(
        (source := make_words("one run", 50), changed(source, range(2, 39, 4)))
    )
    for i in range(400):
        source = make_words(f"uneven{i}", rng.randint(50, 60))
        pairs.append(
            (
                source,
                apply_random_edits(source, i, int(len(source) * rng.uniform(0.1, 0.2))),
            )
        )
    texts = [embed_passage(i, passage) for i, passage in enumerate(sum(pairs, ()))]
    expected = {
        i: find_aligned_words(texts[i], texts[i - 1]) for i in range(1, len(texts), 2)
    }
    actual = get_covered_words(
        find_passages(documents(spark, enumerate(texts))).collect()
    )

    assert set(actual) == {i for i, positions in expected.items() if positions}
    assert set(actual) > set(range(1, 122, 2)) and len(actual) > 350
    assert all(len(positions & expected[i]) >= 50 for i, positions in actual.items())


def test_finds_edited_copy_despite_partial_copies_before_and_after_source(spark):
    texts, expected = [], {}
    for i in range(40):
        source = make_words(f"quoted{i}", 80)
        excerpts = [
            part
            for n in range(1 + i % 5)
            for part in (source[: 45 - n], source[35 + n :])
        ]
        copy = changed(source, [40] if i < 20 else range(4, 77, 5 + i % 7))
        for passage in [*excerpts, source, *excerpts * (i % 2), copy]:
            texts.append(embed_passage(len(texts), passage))
        expected[len(texts) - 1] = len(texts) - 2 - len(excerpts) * (i % 2)
    passages = find_passages(documents(spark, enumerate(texts))).collect()

    assert {row.doc_id: row.source_id for row in passages} == expected
    for doc_id, positions in get_covered_words(passages).items():
        assert positions >= set(range(70, 150))
        assert positions <= find_aligned_words(texts[doc_id], texts[expected[doc_id]])


def contains_passage(words, source):
    """Check exhaustively for an alignment of 50+ words with at least four matches per edit."""
    i, j = np.nonzero(np.equal.outer(np.array(words, object), source))
    scores = np.where(np.eye(len(i)), 1, -np.inf)
    for end in range(len(i)):
        [predecessors] = np.nonzero((i < i[end]) & (j < j[end]))
        edits = np.maximum(i[end] - i[predecessors], j[end] - j[predecessors]) - 1
        scores[:end, end] = (scores[:end, predecessors] + 1 - 4 * edits).max(
            1, initial=-np.inf
        )
    return ((scores >= 0) & (i - i[:, None] >= 49)).any()


def short_copy(source, rng):
    return [source[:50]], changed(source[:50], rng.sample(range(1, 49), 8))


def copy_at_the_limit(source, rng):
    return [source[:55]], apply_random_edits(source[:55], rng.random(), 10)


def copy_with_quoted_seeds_only(source, rng):
    quotes = [source[:40]] * rng.choice([1, 1, 12])
    return [*quotes, source, *quotes], changed(source, range(36, 80, 4))


def copy_with_no_word_pair_beyond_a_quote(source, rng):
    return [source[:44], source, source[:44]], changed(source[:56], range(40, 56, 2))


def copy_of_a_source_quoted_in_snippets(source, rng):
    size = rng.choice([4, 6, 9, 20])
    snippets = [source[i : i + size] for i in range(0, 60, size - 3)]
    copy = rng.choice(
        [changed(source, range(4, 60, 5)), apply_random_edits(source, 0, 9)]
    )
    return [*snippets, source], copy[:59]


def test_recall_against_exhaustive_aligner(spark, record_property):
    scenarios = [short_copy, copy_at_the_limit, copy_with_quoted_seeds_only]
    scenarios += [
        copy_with_no_word_pair_beyond_a_quote,
        copy_of_a_source_quoted_in_snippets,
    ]
    rng, passages, expected = random.Random(5), [], defaultdict(set)
    for scenario in scenarios:
        for i in range(200):
            source = make_words(f"{scenario.__name__}{i}", 80)
            earlier_passages, copy = scenario(source, rng)
            passages += [*earlier_passages, copy]
            if contains_passage(copy, source):
                expected[scenario.__name__].add(len(passages) - 1)
    docs = documents(
        spark, [(i, embed_passage(i, passage)) for i, passage in enumerate(passages)]
    )
    actual = find_passages(docs).collect()

    assert all(row.end - row.start >= 50 and row.identity >= 0.8 for row in actual)
    recalled = {
        name: len(ids & {row.doc_id for row in actual})
        for name, ids in expected.items()
    }
    record_property(
        "recall", {name: (n, len(expected[name])) for name, n in recalled.items()}
    )
    assert len(expected) == len(scenarios) and min(map(len, expected.values())) > 150
    assert all(
        recalled[name] >= 0.95 * len(ids) for name, ids in expected.items()
    ), recalled


def test_recall_with_frequent_quote_and_zipf_distributed_words(spark, record_property):
    rng = np.random.default_rng(7)

    def sample_zipf_words(n_words):
        return [f"w{rank}" for rank in (100_000 ** rng.random(n_words)).astype(int)]

    quote = sample_zipf_words(40)
    sources = [quote + sample_zipf_words(40) for _ in range(200)]
    copies = [changed(source, range(36, 80, 4)) for source in sources]
    copies = [
        [word.replace("ged", f"ged{i}x") for word in passage]
        for i, passage in enumerate(copies)
    ]
    texts = (
        sample_zipf_words(60) + passage + sample_zipf_words(60)
        for passage in [*[quote] * 2000, *sources, *copies]
    )
    actual = find_passages(documents(spark, enumerate(map(" ".join, texts)))).collect()
    recalled = {
        row.doc_id for row in actual if row.doc_id == row.source_id + 200 >= 2200
    }
    record_property(
        "recall", (len(recalled), len({row.doc_id for row in actual} - recalled))
    )
    assert len(recalled) >= 180


def test_template_below_min_passage_length_yields_few_chains_per_document(
    spark, record_property
):
    template = make_words("template", 46)
    rng = random.Random(6)

    def fill_template(i):
        slots = rng.sample(range(46), 3)
        return embed_passage(
            i, [f"slot{i}x{j}" if j in slots else template[j] for j in range(46)]
        )

    rows = [(i, fill_template(i)) for i in range(1600)]
    sizes = (100, 1600)
    corpora = (documents(spark, rows[:size]).select("doc_id", "text") for size in sizes)
    n_chains_small, n_chains_large = (
        find_candidate_chains(docs, PassageSearch()).count() for docs in corpora
    )
    record_property("chains", {100: n_chains_small, 1600: n_chains_large})
    assert n_chains_large < 1.25 * 16 * n_chains_small and n_chains_large < 8 * 1600


def test_finds_repeated_word_runs_regardless_of_edit_positions(spark):
    copies = [
        changed(["la"] * 200, range(offset, 200, 23)) for offset in range(0, 23, 4)
    ]
    rows = [
        (i, embed_passage(i, words)) for i, words in enumerate([["la"] * 200, *copies])
    ]
    actual = get_covered_words(find_passages(documents(spark, rows)).collect())
    assert (
        set(actual) == set(range(1, len(rows)))
        and min(map(len, actual.values())) >= 150
    )


def test_widely_shared_passage_yields_one_match_per_copy(spark):
    shared = make_words("shared", 60)
    rows = [(i, " ".join([f"before{i}", *shared, f"after{i}"])) for i in range(400)]
    rows += [(i, rows[7][1].upper()) for i in range(400, 700)]
    actual = collect_sorted_rows(
        find_passages(documents(spark, rows)), "doc_id", "source_id"
    )
    assert_same_rows(actual, [(i, 0 if i < 400 else 7) for i in range(1, 700)])


def test_removes_passages_only_from_later_copies(spark):
    passage = " ".join(make_words("passage", 55))
    unchanged = [
        (1, f"Début\t{passage} fin"),
        (None, passage),
        (5, passage),
        (5, "other"),
    ]
    unchanged += make_edge_case_rows()
    docs = documents(
        spark, [*unchanged, *[(2, f" né  à {passage}\n où ça ")] * 2, (3, passage)]
    )
    shortened = [(2, " né  à\noù ça ")] * 2

    expected = [(*row, 0) for row in unchanged] + [
        (*row, 55) for row in [*shortened, (3, "")]
    ]
    assert_same_rows(
        collect_sorted_rows(remove_passages(docs), "doc_id", "text", "removed_words"),
        expected,
    )
    deduplicated_df = drop_repeated_passages(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.collect(), documents(spark, unchanged + shortened).collect()
    )


def test_empty_input(spark):
    assert remove_passages(documents(spark, [])).collect() == []


@given(
    st.lists(
        st.tuples(st.integers(0, 90), st.integers(0, 90), st.integers(1, 9)), min_size=1
    )
)
def test_first_chain_has_highest_score(matches):
    def gap_penalty(a, b):
        skipped = (b[0] - a[0] - a[2], b[1] - a[1] - a[2])
        return GAP_COST * sum(skipped) if min(skipped) >= 0 else float("inf")

    matches, best_scores = merge_matches(matches), {}
    for match in matches:
        best_scores[match] = match[2] + max(
            [
                0,
                *(
                    best_scores[other] - gap_penalty(other, match)
                    for other in best_scores
                ),
            ]
        )
    chains = list(find_collinear_chains(matches))
    score = sum(match[2] for match in chains[0]) - sum(
        gap_penalty(*pair) for pair in pairwise(chains[0])
    )
    assert score == pytest.approx(max(best_scores.values()))
    assert sorted(sum(chains, [])) == matches


def test_alignment_counts_edits_and_ignores_false_positive_seed():
    source = list(range(100))
    words = [-1, -2, *source[10:30], -3, *source[31:50], *source[52:80], -4]
    assert align_chain(words, source, [(5, 13, 6)], 50, 0.8) == [
        (2, 70, 10, 80, 67 / 70)
    ]
    assert align_chain(words, list(range(200, 300)), [(5, 13, 60)], 50, 0.8) == []
