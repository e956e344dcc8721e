"""Test documents and vectors. All texts are synthetic, and some are intentionally malformed."""

import math
import random
import re
import string

from pyspark.sql.functions import lit

_COMMON_WORDS = ["the", "of", "and", "to", "in", "is"]
_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
COLLIDING_COLUMNS = """
    key row node size words lines n ids digest payload capture host path rule verdict kept quality
    passages start length seed vector score shard position url_key _word _bits _route _slice
    term terms table fingerprint code error cell cluster distance nearest inertia
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two\twords\n",
    "ÉCOLE école \u00a0 no\u00a0break \u2003 \x85 \x1c nul\x00 nul 🎸🎸 漢字かな交じり文",
    "<|endoftext|> <s> ▁marked▁ ▁ it's   they'll\n\n\nx",
    "a" * 3000,
    "la " * 400,
]


def make_words(seed, n_words):
    """Generate random words mixed with common stop words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        )
        for _ in range(n_words)
    ]


def make_paragraphs(seed, n_words):
    """Generate lines of random words, each ending in a full stop."""
    words = make_words(seed, n_words)
    return "\n".join(
        " ".join(words[i : i + 25]).capitalize() + "." for i in range(0, n_words, 25)
    )


def apply_random_edits(words, seed, n_edits):
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    rng, words = random.Random(seed), list(words)
    for i in range(n_edits):
        index = rng.randrange(len(words))
        new_word = f"edit{seed}x{i}"
        words[index : index + 1] = rng.choice(
            [[new_word], [], [new_word, words[index]]]
        )
    return words


def split_words(text, lower=True):
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.translate(_LOWER_ASCII) if lower else text
    )


def with_colliding_columns(df):
    return df.withColumns(
        {name: lit("x") for name in COLLIDING_COLUMNS if name not in df.columns}
    )


def documents(spark, rows):
    """Create a ``(doc_id, text)`` DataFrame with extra columns that collide with internal names."""
    return with_colliding_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string")
    )


def make_edge_case_rows(first_id=9000):
    """Return edge-case and very long texts, a duplicate row, a null ID and an ID with two texts."""
    return [
        *enumerate([*EDGE_CASE_TEXTS, make_paragraphs("long", 30_000)], first_id),
        *[(first_id + 100, make_paragraphs("twice", 80))] * 2,
        (None, make_paragraphs("nameless", 80)),
        (first_id + 101, make_paragraphs("this", 80)),
        (first_id + 101, make_paragraphs("that", 80)),
    ]


def make_embedding_rows(n_rows, dimensions):
    """Generate ``(vec_id, embedding, label)`` rows: identical, Gaussian, grid and edge cases."""
    rng = random.Random(n_rows)

    def make_vector(i):
        return [
            (0.25, rng.gauss(0, 0.2), rng.randint(-1, 1) / 2)[i % 3]
            for _ in range(dimensions)
        ]

    rows = [(i, make_vector(i), rng.choice([None, 0, 0, 1, i])) for i in range(n_rows)]
    malformed = [
        [value, *make_vector(1)[1:]] for value in (None, math.nan, -math.inf)
    ] + [None, [], [0.5]]
    rows += [(-1 - i, embedding, 1) for i, embedding in enumerate(malformed)]
    rows += [
        (2, make_vector(1), 0),
        (None, make_vector(1), 0),
        (5, [*make_vector(1), 1.0], 0),
    ]
    return [*rows, rows[1], rows[1]]


def write_embeddings(spark, data_dir, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    with_colliding_columns(df).write.parquet(f"{data_dir}/embeddings.parquet")


def quantise_valid_vectors(rows, scale):
    return [
        (vec_id, [math.floor(scale * x) for x in embedding], label)
        for vec_id, embedding, label in rows
        if embedding is not None
        and all(x is not None and math.isfinite(x) for x in embedding)
    ]
