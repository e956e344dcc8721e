"""Score documents with a class-based bigram model (Brown et al., 1992).

    P(word | previous word) = P(word's class | previous class) * P(word | word's class)

Each frequent word is its own clustering unit. All other words, including unseen ones, are hashed
into suffix buckets, with one unit per bucket. Exact counts are kept for every word. The counts and
classes of a bounded number of the most frequent words are broadcast; the long tail has no hot keys
and is looked up with a join.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    inline,
    isnotnull,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from gigsheet.llm import bigrams
from gigsheet.llm.arrays import (
    CHUNK_BYTES,
    Batches,
    to_binary_array,
    get_bytes_and_offsets,
    chunks,
    to_list_array,
    mix64,
)
from gigsheet.llm.corpus import select_texts
from gigsheet.llm.shipping import broadcast_with_code
from gigsheet.llm.word_classes import WordClasses
from gigsheet.llm.words import TokenizedTexts, lowercase_texts
from gigsheet.operators.joins import lookup
from gigsheet.sources.scratch import (
    ScratchFolder,
    materialize,
    passing_shuffles,
    scratch_scope,
)

# End-of-text token. It cannot collide with a word because words are never empty.
END_TOKEN = ""

_SUFFIX_BYTES = 3
_CHUNK_BYTES = 8 << 20
_BYTES_PER_MERGE = 32 << 20
_CLASS_DTYPE = np.dtype("<u2")
# Caps the membership bitmap for tail words at 16 MB.
_MAX_BITMAP_WORDS = 1 << 21


class Lexicon(NamedTuple):
    """The most frequent words, starting with ``END_TOKEN``.

    The first ``n_own`` words each have a dedicated clustering unit.
    """

    words: pa.Array
    counts: np.ndarray
    n_own: int
    n_endings: int

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit ID and its index in the lexicon (-1 if absent)."""
        indices = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        has_own_unit = (indices >= 0) & (indices < self.n_own)
        return (
            np.where(
                has_own_unit,
                indices,
                self.n_own + _hash_suffixes(words, self.n_endings),
            ),
            indices,
        )


class ClassModel(NamedTuple):
    """A fitted class-based bigram model. Emission probabilities are ``(count + 1) / class mass``.

    ``classes`` maps the lexicon's units to classes. ``vocabulary`` holds ``(word, n, word_class)``
    for all words outside the lexicon, with a null class for words clustered by suffix.
    """

    vocabulary: DataFrame
    n_tokens: int
    n_types: int
    lexicon: Lexicon
    classes: np.ndarray
    class_masses: np.ndarray
    transitions: np.ndarray


def _tokenize(chunk: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the token dictionary, each token's dictionary index, and the text offsets."""
    # Splitting on the appended space terminates every text with END_TOKEN.
    token_lists = pc.ascii_split_whitespace(
        pc.ascii_ltrim_whitespace(lowercase_texts(chunk["text"], " "))
    )
    encoded = token_lists.values.dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        token_lists.offsets.to_numpy(),
    )


def _hash_suffixes(words: pa.Array, n_endings: int) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(words)
    data = np.append(data, np.uint8(0))
    codes = np.zeros(len(words), np.uint64)
    for offset_from_end in range(1, _SUFFIX_BYTES + 1):
        positions = offsets[1:] - offset_from_end
        codes = (
            codes << np.uint64(8)
            | data[np.where(positions >= offsets[:-1], positions, -1)]
        )
    return (mix64(codes) % np.uint64(n_endings)).astype(np.int32)


def _count_words(n_endings: int, batches: Batches) -> Batches:
    tokenized = map(_tokenize, chunks(batches, size=_CHUNK_BYTES))
    chunk_counts = (
        (words, np.bincount(token_ids)) for words, token_ids, _ in tokenized
    )
    while partial_counts := list(
        islice(chunk_counts, _BYTES_PER_MERGE // _CHUNK_BYTES)
    ):
        words, counts = zip(*partial_counts)
        merged = pa.concat_arrays(words).dictionary_encode()
        totals = np.bincount(merged.indices.to_numpy(), np.concatenate(counts)).astype(
            np.int64
        )
        suffix_buckets = _hash_suffixes(merged.dictionary, n_endings)
        yield pa.record_batch(
            {"word": merged.dictionary, "n": totals, "ending": suffix_buckets}
        )


def _tail_unit_ids(
    hashes: np.ndarray, suffix_buckets: np.ndarray, n_endings: int
) -> np.ndarray:
    """Encode each word's hash and suffix bucket as a negative unit ID."""
    mixed_hashes = (mix64(hashes) >> np.uint64(2)).view(np.int64)
    return ~(mixed_hashes - mixed_hashes % n_endings + suffix_buckets)


def _with_tail_units(word_counts: DataFrame, n_endings: int) -> DataFrame:
    def compute_unit_ids(words: pa.Array, suffix_buckets: pa.Array) -> pa.Array:
        return pa.array(
            _tail_unit_ids(
                TokenizedTexts(words).hashes(), suffix_buckets.to_numpy(), n_endings
            )
        )

    return word_counts.withColumn(
        "unit", arrow_udf(compute_unit_ids, "long")("word", "ending")
    )


def _iter_unit_streams(shared: Broadcast, batches: Batches) -> Iterator[np.ndarray]:
    """Yield the unit IDs of each chunk's tokens.

    Words that pass the bitmap filter are treated as tail units and may be false positives.
    """
    head_hashes, n_endings, bitmap = shared.value
    for chunk in chunks(batches):
        words = TokenizedTexts(chunk["text"])
        units = head_hashes.get_indexer(hashes := words.hashes()) + 1
        [unmatched] = np.nonzero(units == 0)
        suffix_buckets = _hash_suffixes(words.take(unmatched), n_endings)
        units[unmatched] = len(head_hashes) + 1 + suffix_buckets
        if len(bitmap):
            tail_ids = _tail_unit_ids(hashes[unmatched], suffix_buckets, n_endings)
            is_candidate = (
                bitmap[(tail_ids >> 22) % len(bitmap)] >> (tail_ids >> 16 & 63) & 1 == 1
            )
            units[unmatched[is_candidate]] = tail_ids[is_candidate]
        yield np.insert(units, words.bounds[1:], 0)


def _count_head_bigrams(shared: Broadcast, batches: Batches) -> Batches:
    streams = (
        np.maximum(units, -1).astype(np.int32)
        for units in _iter_unit_streams(shared, batches)
    )
    while parts := list(islice(streams, _BYTES_PER_MERGE // CHUNK_BYTES)):
        first_units = np.roll(second_units := np.concatenate(parts), 1)
        is_head_bigram = (first_units >= 0) & (second_units >= 0)
        first_units = first_units[is_head_bigram]
        second_units = second_units[is_head_bigram]
        yield bigrams.build_head_rows(first_units, second_units)


def _list_tail_bigrams(shared: Broadcast, batches: Batches) -> Batches:
    for units in _iter_unit_streams(shared, batches):
        [positions] = np.nonzero((units < 0) | np.roll(units < 0, 1))
        yield pa.record_batch(
            {"first": units[positions - 1], "second": units[positions]}
        )


def _build_tail_bitmap(tail_words: DataFrame) -> np.ndarray:
    bitmap = np.zeros(min(tail_words.count(), _MAX_BITMAP_WORDS), np.int64)
    if len(bitmap):
        slot = pmod(shiftright("unit", 22), len(bitmap))
        bits = expr("bit_or(shiftleft(1L, int(shiftright(unit, 16) & 63)))")
        np.put(
            bitmap,
            *map(np.asarray, tail_words.groupBy(slot).agg(bits).toArrow().columns),
        )
    return bitmap


def _count_bigrams(
    corpus: DataFrame, lexicon: Lexicon, tail_words: DataFrame
) -> list[DataFrame]:
    """Materialize the counts of head-only and remaining bigrams as input to :class:`WordClasses`."""
    bitmap = _build_tail_bitmap(tail_words)
    head_hashes = pd.Index(TokenizedTexts(lexicon.words[: lexicon.n_own]).hashes())
    shared = corpus.sparkSession.sparkContext.broadcast(
        (head_hashes, lexicon.n_endings, bitmap)
    )
    head_bigrams = corpus.mapInArrow(
        partial(_count_head_bigrams, shared), bigrams.NEIGHBOURS_SCHEMA
    )
    pairs = corpus.mapInArrow(
        partial(_list_tail_bigrams, shared), "first long, second long"
    )
    pairs = pairs.where(lit(len(bitmap) > 0))
    tail_units = tail_words.select("unit", col("unit").alias("confirmed")).distinct()
    for side in ("first", "second"):
        suffix_unit = when(
            col(side) < 0, lexicon.n_own + bitwise_not(side) % lexicon.n_endings
        )
        pairs = lookup(pairs, tail_units.toDF(side, "confirmed"), side)
        pairs = pairs.withColumn(side, coalesce("confirmed", suffix_unit, side)).drop(
            "confirmed"
        )
    pairs = pairs.groupBy("first", "second").agg(count("*").alias("n"))
    return [materialize(bigrams.sum_neighbours(head_bigrams)), materialize(pairs)]


def _is_among_most_frequent(word_counts: DataFrame, limit: int) -> Column:
    """Return a predicate matching ``END_TOKEN`` and at most ``limit`` of the most frequent words.

    The frequency cutoff is taken from a log-scale histogram of the counts.
    """
    count_bin = floor(16 * log2("n"))
    min_bin, n_words = math.inf, 0
    for bin_id, n in sorted(
        word_counts.groupBy(count_bin).count().collect(), reverse=True
    ):
        if (n_words := n_words + n) > limit:
            break
        min_bin = bin_id
    return (count_bin >= min_bin) | (col("word") == END_TOKEN)


def _build_lexicon(top_words: DataFrame, min_own_count: int, n_endings: int) -> Lexicon:
    table = top_words.toArrow()
    n_end_tokens = pc.sum(
        table.filter(pc.field("word") == END_TOKEN)["n"], min_count=0
    ).as_py()
    table = table.filter(pc.field("word") != END_TOKEN)
    table = table.sort_by([("n", "descending"), ("word", "ascending")])
    words = pa.concat_arrays(
        [pa.array([END_TOKEN]), *table["word"].cast(pa.string()).chunks]
    )
    counts = np.concatenate([[n_end_tokens], table["n"].to_numpy()])
    return Lexicon(
        words, counts, 1 + int(np.count_nonzero(counts[1:] >= min_own_count)), n_endings
    )


def _smoothed_group_counts(
    word_counts: DataFrame, group_col: str, n_groups: int
) -> np.ndarray:
    """Sum the add-one smoothed word counts per group."""
    totals = word_counts.groupBy(group_col).agg(F.sum(col("n") + 1)).toArrow()
    return np.bincount(*map(np.asarray, totals.columns), n_groups)


def fit_class_model(
    docs: DataFrame,
    *,
    n_classes: int = 64,
    min_own_count: int = 20,
    n_endings: int = 1024,
    max_broadcast_words: int = 1 << 18,
    tolerance: float = 0.005,
    max_sweeps: int = 200,
) -> ClassModel:
    """Fit the model on all tokens. Null text counts as empty, and no rows yield a uniform model.

    Tokens are the ASCII-lowercased words plus one ``END_TOKEN`` per text. Words that occur at least
    ``min_own_count`` times are clustered individually, and the rest in ``n_endings`` suffix
    buckets. Each bucket also reserves mass for one unseen word. The counts and classes of at most
    ``max_broadcast_words`` words are collected to the driver. Raises an error if the classes have
    not converged after ``max_sweeps``.
    """
    if max_broadcast_words + n_endings + n_classes >= bigrams.MAX_HEAD_UNITS:
        raise ValueError("too many broadcast words, endings and classes")
    spark = docs.sparkSession
    corpus = select_texts(docs).select("text")
    outer_scratch = ScratchFolder(spark)
    with passing_shuffles(spark), scratch_scope():
        word_counts = materialize(
            corpus.mapInArrow(
                partial(_count_words, n_endings), "word string, n long, ending int"
            )
            .groupBy("word", "ending")
            .agg(F.sum("n").alias("n"))
        )
        in_lexicon = _is_among_most_frequent(word_counts, max_broadcast_words)
        lexicon = _build_lexicon(
            word_counts.where(in_lexicon), min_own_count, n_endings
        )
        has_own_unit = (col("n") >= min_own_count) | (col("word") == END_TOKEN)
        tail_words = materialize(
            _with_tail_units(word_counts.where(has_own_unit & ~in_lexicon), n_endings)
        )

        n_head = lexicon.n_own + n_endings
        classes = WordClasses(
            *_count_bigrams(corpus, lexicon, tail_words), tail_words, n_head, n_classes
        )
        classes.exchange(tolerance, max_sweeps)
        vocabulary = outer_scratch.hold(
            tail_words.join(classes.tail_classes, "unit")
            .unionByName(
                word_counts.where(~has_own_unit & ~in_lexicon), allowMissingColumns=True
            )
            .select("word", "n", "word_class")
        )
        suffix_counts = _smoothed_group_counts(
            word_counts.where(~has_own_unit), "ending", n_endings
        )
        totals = word_counts.agg(zeroifnull(F.sum("n")), count("*")).first()

    head_masses = np.append(lexicon.counts[: lexicon.n_own], suffix_counts) + 1
    masses = np.bincount(classes.head_classes, head_masses, n_classes)
    masses += _smoothed_group_counts(
        vocabulary.where(isnotnull("word_class")), "word_class", n_classes
    )
    smoothed = classes.transitions + n_classes * masses / masses.sum()
    transitions = smoothed / smoothed.sum(axis=1, keepdims=True)
    return ClassModel(
        vocabulary, *totals, lexicon, classes.head_classes, masses, transitions
    )


def _look_up_words(shared: Broadcast, batches: Batches) -> Batches:
    """Look up the counts and classes of each text's tokens in the broadcast lexicon.

    Words outside the lexicon get their suffix bucket's class and are emitted for a later join.
    """
    model = shared.value
    for chunk in chunks(batches, size=_CHUNK_BYTES):
        words, token_ids, offsets = _tokenize(chunk)
        units, lexicon_indices = model.lexicon.look_up(words)
        counts = np.where(
            lexicon_indices >= 0, model.lexicon.counts[lexicon_indices], 0
        )
        [rare_indices] = np.nonzero((lexicon_indices < 0)[token_ids])
        rare_offsets = np.searchsorted(rare_indices, offsets)
        positions = rare_indices - np.repeat(offsets[:-1], np.diff(rare_offsets))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": np.diff(offsets).astype(np.int64),
                "n_known": np.add.reduceat(
                    (counts > 0)[token_ids], offsets[:-1], dtype=np.int64
                ),
                "log_counts": np.add.reduceat(
                    np.log10(counts + 1)[token_ids], offsets[:-1]
                ),
                "classes": to_binary_array(
                    model.classes.astype(_CLASS_DTYPE)[units][token_ids], offsets
                ),
                "rare": to_list_array(
                    words.take(token_ids[rare_indices]), rare_offsets
                ),
                "positions": to_list_array(positions.astype(np.int32), rare_offsets),
            }
        )


def _sum_transition_log_probs(
    log_probs: np.ndarray, sequences: pa.Array, corrections: pa.Array
) -> pa.Array:
    """Sum each text's class transition log probabilities after correcting tail words' classes."""
    data, offsets = get_bytes_and_offsets(sequences)
    classes = data.view(_CLASS_DTYPE).astype(np.int32)
    starts = offsets[:-1] // _CLASS_DTYPE.itemsize
    positions, tail_classes = map(np.asarray, corrections.flatten().flatten())
    classes[np.repeat(starts, corrections.value_lengths().fill_null(0)) + positions] = (
        tail_classes
    )
    return pa.array(
        np.add.reduceat(
            log_probs.take(np.roll(classes, 1) * len(log_probs) + classes), starts
        )
    )


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Compute each row's ``score`` (the log10 probability of its full text) and ``perplexity``.

    ``n_tokens`` includes ``END_TOKEN``, so it is 1 for null or empty text. ``n_known`` counts the
    tokens seen in training, and ``train_tokens`` is the size of the training corpus. ``base_score``
    is an add-one smoothed unigram baseline. Rows with null or duplicate IDs are scored normally,
    extra columns are ignored, and empty input produces an empty result.
    """
    shared = broadcast_with_code(docs.sparkSession, model._replace(vocabulary=None))
    schema = """doc_id long, n_tokens long, n_known long, log_counts double, classes binary,
        rare array<string>, positions array<int>"""
    doc_stats = select_texts(docs).mapInArrow(partial(_look_up_words, shared), schema)
    doc_stats = materialize(doc_stats.withColumn("row", monotonically_increasing_id()))
    correction = when(isnotnull("word_class"), struct("position", "word_class"))
    rare_stats = (
        doc_stats.select(
            "row", inline(arrays_zip("rare", "positions")).alias("word", "position")
        )
        .join(model.vocabulary, "word")
        # collect_list is slow, so pre-aggregate the many words that need no class correction.
        .groupBy("row", correction.alias("correction"))
        .agg(count("*").alias("n_rare"), F.sum(log10(col("n") + 1)).alias("log_rare"))
        .groupBy("row")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_rare", "log_rare")),
            collect_list("correction").alias("corrections"),
        )
    )
    with np.errstate(divide="ignore"):
        log_probs = np.log10(model.transitions / np.maximum(model.class_masses, 1))
    transition_score_udf = arrow_udf(
        lambda *columns: _sum_transition_log_probs(log_probs, *columns), "double"
    )
    n_tokens = col("n_tokens")
    log_counts = col("log_counts") + zeroifnull("log_rare")
    base_score = log_counts - n_tokens * math.log10(model.n_tokens + model.n_types + 1)
    score = log_counts + transition_score_udf("classes", "corrections")
    return doc_stats.join(rare_stats, "row", "left").select(
        "doc_id",
        n_tokens,
        (col("n_known") + zeroifnull("n_rare")).alias("n_known"),
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(lit(10.0), -score / n_tokens).alias("perplexity"),
    )
