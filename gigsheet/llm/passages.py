"""Finds and removes passages that are exact or near duplicates of text in an earlier document.

1. Use every word k-mer as a seed, with k small enough that some survive a passage's edits.
2. Link each seed to its first occurrence in the corpus, which represents all its occurrences.
3. Chain the matches between each pair of documents. A chain alone may guarantee a passage.
4. Where a text has enough shared seeds for a passage but none is guaranteed, the first occurrences
   may be partial copies that mask the full copy. Reseed those regions with keys that the partial
   copies lack, and repeat steps 2 and 3 on them.
5. Align the chains word by word.

Each seed produces one link, so every step scales linearly with the corpus, regardless of how many
documents share a line or a template.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    sort_array,
    struct,
    substring,
    when,
    zeroifnull,
)

from gigsheet.llm.arrays import (
    SMALL_CHUNK_BYTES,
    Batches,
    to_binary_array,
    get_bytes_and_offsets,
    chunks,
)
from gigsheet.llm.chaining import align_chain
from gigsheet.llm.corpus import select_texts
from gigsheet.llm.leads import CANDIDATE_SCHEMA, SPAN_COLUMNS, region_leads, text_leads
from gigsheet.llm.seed_links import link_seeds
from gigsheet.llm.seeding import WORD_DTYPE, PassageSearch, region_seeds, text_seeds
from gigsheet.llm.words import TokenizedTexts
from gigsheet.operators.joins import lookup
from gigsheet.operators.sieve import sieve
from gigsheet.sources.scratch import materialize, passing_shuffles, scratch_tables

_PASSAGE_SCHEMA = ", ".join(
    [*(f"{name} long" for name in SPAN_COLUMNS), "identity double"]
)

Materializer = Callable[[DataFrame], DataFrame]


def _hash_texts(batches: Batches) -> Batches:
    for chunk in chunks(batches, size=SMALL_CHUNK_BYTES):
        words = TokenizedTexts(chunk["text"])
        hashes_per_text = np.split(words.hashes(), words.bounds[1:-1])
        digests = [
            hashlib.blake2b(hashes, digest_size=16).digest()
            for hashes in hashes_per_text
        ]
        columns = {
            "doc_id": chunk["doc_id"],
            "n_words": np.diff(words.bounds),
            "digest": digests,
        }
        yield pa.record_batch(columns)


def _split_exact_duplicates(
    docs: DataFrame, min_words: int, checkpoint: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated documents to search, and a full-text passage per exact duplicate."""
    doc_stats = checkpoint(
        docs.mapInArrow(_hash_texts, "doc_id long, n_words long, digest binary")
        .groupBy("doc_id")
        .agg(
            F.min("digest").alias("digest"),
            F.min("n_words").alias("n_words"),
            (F.min("digest") != F.max("digest")).alias("is_ambiguous"),
            count("*").alias("n_rows"),
        )
    )
    eligible = doc_stats.where(~col("is_ambiguous") & (col("n_words") >= min_words))
    canonical = eligible.groupBy("digest").agg(
        F.min("doc_id").alias("source_id"), count("*").alias("n")
    )
    duplicates = lookup(eligible, canonical.where("n > 1"), "digest", "inner").where(
        "doc_id > source_id"
    )
    duplicate_spans = duplicates.selectExpr(
        "doc_id", "source_id", "0L", "n_words", "0L", "n_words", "1D"
    )
    duplicate_spans = checkpoint(duplicate_spans.toDF(*SPAN_COLUMNS, "identity"))

    flagged_ids = doc_stats.where("n_rows > 1").selectExpr(
        "doc_id", "is_ambiguous AS is_skipped"
    )
    flagged_ids = flagged_ids.union(duplicate_spans.selectExpr("doc_id", "true"))
    flagged_ids = checkpoint(
        flagged_ids.groupBy("doc_id").agg(F.max("is_skipped").alias("is_skipped"))
    )
    maybe_flagged, unflagged = sieve(docs, flagged_ids, "doc_id")
    retained = lookup(maybe_flagged, flagged_ids, "doc_id").where(
        "is_skipped IS NOT TRUE"
    )
    return (
        unflagged.union(checkpoint(retained.select("doc_id", "text").distinct())),
        duplicate_spans,
    )


def _hash_words(batches: Batches) -> Batches:
    for chunk in chunks(batches, size=SMALL_CHUNK_BYTES):
        words = TokenizedTexts(chunk["text"])
        hashes = to_binary_array(words.hashes().astype(WORD_DTYPE), words.bounds)
        yield pa.record_batch({"doc_id": chunk["doc_id"], "words": hashes})


def _with_words(ranges: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the hashed ``words`` of ``doc_id`` from ``start`` to ``end`` to materialized ranges."""
    prefiltered_docs, _ = sieve(docs, ranges, "doc_id")
    hashed = prefiltered_docs.mapInArrow(_hash_words, "doc_id long, words binary")
    start, end = (col(name) * WORD_DTYPE.itemsize for name in ("start", "end"))
    joined = lookup(ranges, hashed, "doc_id", "inner")
    return joined.withColumn("words", substring("words", start + 1, end - start))


def find_candidate_chains(
    docs: DataFrame, search: PassageSearch, checkpoint: Materializer = materialize
) -> DataFrame:
    """Return the chains to align, with their context ranges. ``doc_id`` must be unique."""
    links = link_seeds(docs, partial(text_seeds, search))
    candidates = checkpoint(
        links.mapInArrow(partial(text_leads, search), CANDIDATE_SCHEMA)
    )
    regions = candidates.where("source_id IS NULL")[
        "doc_id", "start", "end", "anchors", "is_settled"
    ]
    links = link_seeds(
        checkpoint(_with_words(regions, docs)), partial(region_seeds, search)
    )
    region_chains = checkpoint(
        links.mapInArrow(partial(region_leads, search), CANDIDATE_SCHEMA)
    )
    return (
        candidates.where("source_id IS NOT NULL")
        .union(region_chains)
        .select(*SPAN_COLUMNS, "matches")
    )


def _count_shared_bigrams(batch: pa.RecordBatch) -> np.ndarray:
    """Count, for each row, the bigrams in ``words`` that also occur in ``source``."""

    def get_bigrams(column: str) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = get_bytes_and_offsets(batch[column])
        words = data.view(WORD_DTYPE).astype(np.int64)
        rows = np.repeat(
            np.arange(len(batch)), np.diff(offsets) // WORD_DTYPE.itemsize
        )[:-1]
        return (words[:-1] << 32 | words[1:]) + rows, rows

    (doc_bigrams, rows), (source_bigrams, _) = get_bigrams("words"), get_bigrams(
        "source"
    )
    return np.bincount(rows, pd.Index(doc_bigrams).isin(source_bigrams), len(batch))


def _align_batches(search: PassageSearch, batches: Batches) -> Batches:
    min_bigrams = search.min_shared(2)

    def align_row(row: dict) -> Iterator[dict]:
        words, source = (
            np.frombuffer(row[name], WORD_DTYPE) for name in ("words", "source")
        )
        chain = np.frombuffer(row["matches"], np.int32).reshape(-1, 3).tolist()
        base_offsets = (
            row["start"],
            row["start"],
            row["source_start"],
            row["source_start"],
        )
        for *positions, identity in align_chain(words, source, chain, *search):
            span = (
                row["doc_id"],
                row["source_id"],
                *map(sum, zip(base_offsets, positions)),
            )
            yield dict(zip(SPAN_COLUMNS, span), identity=identity)

    for chunk in chunks(batches, "words", SMALL_CHUNK_BYTES):
        # Prefilter: most short chains are one shared line, with too few bigrams to be a passage.
        candidates = chunk.filter(_count_shared_bigrams(chunk) >= min_bigrams)
        if rows := [
            passage for row in candidates.to_pylist() for passage in align_row(row)
        ]:
            yield pa.RecordBatch.from_pylist(rows)


def _align_candidates(
    chains: DataFrame, docs: DataFrame, search: PassageSearch
) -> DataFrame:
    """Align materialized chains into passages, fetching the words of both sides in one join."""
    sides = chains.selectExpr(
        "struct(*) AS chain",
        "stack(2, doc_id, start, end, source_id, source_start, source_end) AS (doc_id, start, end)",
    )
    is_doc_side = col("doc_id") == col("chain.doc_id")
    chains_with_words = (
        _with_words(sides, docs)
        # Repartition first: a chain's two sides are rarely in the same task, so sorting them before
        # the shuffle would be wasted work.
        .repartition("chain")
        .groupBy("chain")
        .agg(
            F.max(when(is_doc_side, col("words"))).alias("words"),
            F.max(when(~is_doc_side, col("words"))).alias("source"),
        )
        .select("chain.*", "words", "source")
    )
    return chains_with_words.mapInArrow(
        partial(_align_batches, search), _PASSAGE_SCHEMA
    )


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages contained in another. For identical spans, keep the earliest source."""
    order = (
        "start",
        desc("end"),
        "source_id",
        "source_start",
        "source_end",
        desc("identity"),
    )
    preceding = (
        Window.partitionBy("doc_id")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_max_end = passages.withColumn("reached", F.max("end").over(preceding))
    return with_max_end.where(col("end") > zeroifnull("reached")).drop("reached")


def find_passages(
    docs: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Find passages that duplicate text in an earlier document.

    Returns ``(doc_id, source_id, start, end, source_start, source_end, identity)`` per passage.
    Positions are zero-based word offsets with exclusive ends, and words are compared after ASCII
    lowercasing. The source always has a smaller id, so neither a passage's first occurrence nor
    repeats within one document are reported. Every verbatim run of ``min_words`` words that occurs
    in an earlier document is covered by the reported passages, which may overlap.

    An edited passage retains some seeds wherever its edits fall, and is aligned with the document
    where those seeds first occur. If the first occurrences are partial copies, the source is found
    through the words they lack. This is likely but not guaranteed to succeed: it requires two such
    words close together that no even earlier document has at about the same position.

    Null, empty and short texts have no passages, and long texts are searched in full. Duplicate
    rows count as one document. Rows with a null id, or whose id maps to conflicting texts, are
    excluded. Other columns are ignored, and an empty input returns an empty result.
    """
    if search.seed_words < 2:
        raise ValueError("every passage must keep an unedited run of two or more words")
    docs = select_texts(docs).where("doc_id IS NOT NULL")
    with passing_shuffles(docs.sparkSession), scratch_tables() as checkpoint:
        unique_docs, duplicate_spans = _split_exact_duplicates(
            docs, search.min_words, checkpoint
        )
        passages = _align_candidates(
            find_candidate_chains(unique_docs, search, checkpoint), unique_docs, search
        )
        return materialize(_drop_nested_passages(passages).unionByName(duplicate_spans))


def _remove_spans(originals: pa.Array, passages: pa.Array) -> pa.Array:
    words, results = TokenizedTexts(originals), []
    for row, text in enumerate(originals.cast(pa.large_binary()).to_pylist()):
        parts = []
        n_removed = 0
        next_word = 0
        next_byte = 0
        for passage in passages[row].as_py() or ():
            start = max(passage["start"], next_word)
            end = passage["end"]
            if start < end:
                start_byte, end_byte = words.byte_range(row, start, end)
                part = text[next_byte:start_byte]
                parts.append(part.strip() if parts else part.rstrip())
                n_removed = n_removed + end - start
                next_word = end
                next_byte = end_byte
        if parts:
            text = b"\n".join(filter(None, [*parts, text[next_byte:].lstrip()]))
        results.append({"text": text, "n_removed": n_removed})
    return pa.array(results, pa.struct({"text": pa.binary(), "n_removed": pa.int64()}))


def _remove_passages_from_rows(docs: DataFrame, search: PassageSearch) -> DataFrame:
    """Return ``(row, text, removed_words, passages)``; ``row`` is a struct of all input columns."""
    passage = struct(
        "start", "end", "source_id", "source_start", "source_end", "identity"
    )
    passages = find_passages(docs, search)
    per_doc = passages.groupBy("doc_id").agg(
        sort_array(collect_list(passage)).alias("passages")
    )
    rows = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
    maybe_matched, unmatched = sieve(rows, passages, "doc_id")
    text = col("row.text").cast("string")
    result = arrow_udf(_remove_spans, "text binary, n_removed long")(text, "passages")
    cleaned = lookup(maybe_matched, per_doc, "doc_id").select(
        "row",
        result["text"].cast("string").alias("text"),
        result["n_removed"].alias("removed_words"),
        coalesce("passages", array()).alias("passages"),
    )
    return cleaned.union(unmatched.select("row", text, lit(0), array()))


def remove_passages(
    docs: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Remove the passages reported by :func:`find_passages` from each text.

    Returns ``(doc_id, text, removed_words, passages)`` for every row. The text on either side of a
    removed passage is joined with a newline. Texts without passages, nulls included, are unchanged.
    """
    return _remove_passages_from_rows(docs, search).select(
        "row.doc_id", "text", "removed_words", "passages"
    )


def drop_repeated_passages(
    docs: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Clean ``text`` as in :func:`remove_passages`, preserving all input columns.

    A row is dropped only if removing its passages leaves the text empty.
    """
    retained = _remove_passages_from_rows(docs, search).where(
        "removed_words = 0 OR text != ''"
    )
    updated_row = col("row").withField("text", col("text"))
    return retained.withColumn("row", updated_row).select("row.*")
