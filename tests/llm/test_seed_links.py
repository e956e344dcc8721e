from collections import defaultdict
from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gigsheet.llm import buckets, seed_links
from gigsheet.llm.seed_links import LINK_DTYPE, link_seeds
from gigsheet.llm.seeding import PassageSearch, text_seeds
from tests.llm.samples import documents, make_words
from tests.support.compare import assert_same_rows, get_final_plan

# About 40% of seeds share one hot key, which does not occur in the first document.
TEXTS = [make_words(i % 250, 30) + ["la" if i else "do"] * 24 for i in range(600)]


def build_seed_links(spark):
    docs = documents(spark, reversed([*enumerate(map(" ".join, TEXTS))])).select(
        "doc_id", "text"
    )
    return link_seeds(docs, partial(text_seeds, PassageSearch()))


def brute_force():
    seed_index = defaultdict(list)
    for doc_id, words in enumerate(TEXTS):
        for start in range(len(words) - 3):
            seed_index[tuple(words[start : start + 4])].append((doc_id, start))
    for postings in (
        postings for postings in seed_index.values() if postings[0][0] < postings[-1][0]
    ):
        is_pair = len(postings) == 2
        yield from (
            (*posting, 4, *postings[0], is_pair) for posting in postings[is_pair:]
        )


@pytest.mark.parametrize(
    ("hot_keys", "fan_out", "n_shuffles"), [(1, 99, 2), (99, 2, 6)]
)
def test_links_are_independent_of_shuffle_strategy(
    spark, monkeypatch, hot_keys, fan_out, n_shuffles
):
    monkeypatch.setattr(seed_links, "MAX_HOT_KEYS", hot_keys)
    monkeypatch.setattr(buckets, "MAX_FAN_OUT", fan_out)
    blocks_df = build_seed_links(spark)
    assert get_final_plan(blocks_df).count("Exchange") == n_shuffles
    batch = pa.RecordBatch.from_pylist([row.asDict() for row in blocks_df.collect()])
    bucket_links = list(buckets.unpack_buckets([batch], LINK_DTYPE))
    assert_same_rows(
        (link for links in bucket_links for link in links.tolist()), brute_force()
    )
    assert sum(len(set(links["doc_id"])) for links in bucket_links) == len(TEXTS)


def test_hot_key_is_distributed_across_all_buckets(spark, monkeypatch):
    bucketed_dfs = []

    def spy_into_buckets(*args):
        bucketed_dfs.append(buckets.into_buckets(*args))
        return bucketed_dfs[-1]

    monkeypatch.setattr(seed_links, "into_buckets", spy_into_buckets)
    build_seed_links(spark)
    sizes = [
        size
        for _, size in bucketed_dfs[0]
        .groupBy("bucket")
        .agg(F.sum("n_records"))
        .collect()
    ]
    assert len(sizes) == 8 and max(sizes) < 0.16 * sum(sizes)
