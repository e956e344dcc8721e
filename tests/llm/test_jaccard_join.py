from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from gigsheet.llm import jaccard_join
from gigsheet.llm.jaccard_join import (
    drop_near_duplicates,
    count_links,
    near_duplicate_classes,
    find_similar_pairs,
)
from tests.llm.samples import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    make_words,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows


def shingles(text, width):
    words = split_words(text)
    starts = range(max(1, len(words) - width + 1)) if words else ()
    return frozenset(tuple(words[i : i + width]) for i in starts)


def links(shingle_sets, threshold):
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (n := len(a & b)) and Fraction(n, len(a) + len(b) - n) >= Fraction(
            str(threshold)
        ):
            yield i, j, n / (len(a) + len(b) - n)


def brute_force(rows, width, threshold):
    shingle_sets = [shingles(text, width) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for i, j, _ in links(shingle_sets, threshold):
        for member in (merged := components[i] | components[j]):
            components[member] = merged
    for (doc_id, _), shingle_set, component in zip(rows, shingle_sets, components):
        ids = [rows[i][0] for i in component if rows[i][0] is not None]
        yield doc_id, len(shingle_set), min(ids, default=None), len(component)


def make_near_duplicate_rows():
    """Build near-threshold duplicates, clusters with and without their source, and a long chain."""
    texts = [
        apply_random_edits(make_words(f, 40 + 9 * f), f"{f}.{i}", i)
        for f in range(20)
        for i in range(5)
    ]
    texts += [
        make_words("crowd", 150),
        *(apply_random_edits(make_words("crowd", 150), i, i % 4) for i in range(120)),
    ]
    texts += [
        apply_random_edits(make_words("orphans", 150), i, 2 + i % 2) for i in range(80)
    ]
    texts += [make_words("chain", 300)[i : i + 100] for i in range(0, 200, 4)]
    numbers = [str(i) for i in range(22)]
    texts += [numbers, numbers[:20], numbers[:19], ["One"], ["two", "WORDS"], [], []]
    return [
        (len(texts) - i, " ".join(words)) for i, words in enumerate(texts)
    ] + make_edge_case_rows()


@pytest.mark.parametrize(("width", "threshold", "n_orders"), [(3, 0.9, 3), (5, 0.8, 1)])
def test_near_duplicate_classes_match_brute_force(spark, width, threshold, n_orders):
    docs = documents(spark, make_near_duplicate_rows())
    result_df = near_duplicate_classes(
        docs, width=width, threshold=threshold, n_orders=n_orders
    )
    assert_same_rows(
        result_df.collect(), brute_force(make_near_duplicate_rows(), width, threshold)
    )


def test_similar_pairs_match_brute_force(spark):
    rows = [row for row in make_near_duplicate_rows() if row[0] is not None]
    canonical_ids = {
        shingles(text, 5): i for i, text in sorted(rows, key=lambda row: -row[0])
    }
    ids = list(canonical_ids.values())
    expected = [
        (*sorted((ids[i], ids[j])), similarity)
        for i, j, similarity in links(list(canonical_ids), 0.8)
    ]
    assert_same_rows(find_similar_pairs(documents(spark, rows)).collect(), expected)


def test_link_counts_match_brute_force(spark):
    ids, shingle_sets = zip(
        *((doc_id, shingles(text, 5)) for doc_id, text in make_near_duplicate_rows())
    )
    n_links = Counter(node for i, j, _ in links(shingle_sets, 0.8) for node in (i, j))

    def get_canonical_id(shingle_set):
        matching_ids = (
            i
            for i, other in zip(ids, shingle_sets)
            if other == shingle_set and i is not None
        )
        return min(matching_ids, default=None)

    expected = [
        (ids[i], get_canonical_id(s) if s else ids[i], n_links[i])
        for i, s in enumerate(shingle_sets)
    ]
    assert_same_rows(
        count_links(documents(spark, make_near_duplicate_rows())).collect(), expected
    )


def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    pair_counts = []
    original_overlaps = jaccard_join._overlaps

    def spy_overlaps(pairs, width):
        pair_counts.append(pairs.count())
        return original_overlaps(pairs, width)

    monkeypatch.setattr(jaccard_join, "_overlaps", spy_overlaps)
    rows = [
        (i, " ".join(apply_random_edits(make_words("crowd", 200), i, i % 2)))
        for i in range(2000)
    ]
    result_df = near_duplicate_classes(documents(spark, rows))
    assert collect_sorted_rows(
        result_df.select("component_id", "component_size").distinct()
    ) == [(0, 2000)]
    assert sum(pair_counts) < 10 * len(rows)


def test_deduplication_keeps_one_row_per_component(spark):
    words = make_words("text", 100)
    unique_rows = [
        (3, " ".join(words)),
        (4, None),
        (5, ""),
        (6, ""),
        (None, "alone"),
        (8, "x"),
        (8, "y"),
    ]
    duplicate_rows = [
        (None, unique_rows[0][1]),
        (9, " ".join(apply_random_edits(words, 0, 1))),
        unique_rows[0],
        unique_rows[1],
        (8, "x"),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, duplicate_rows + unique_rows)
    )
    assert deduplicated_df.columns == documents(spark, []).columns
    assert_same_rows(deduplicated_df.collect(), documents(spark, unique_rows).collect())


def test_empty_input(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []
    assert count_links(documents(spark, [])).collect() == []
