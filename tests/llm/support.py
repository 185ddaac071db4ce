"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq

from daybook.operators.frames import create_local_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "digest",
    "row",
    "key",
    "hits",
    "spans",
    "shard",
    "slot",
    "path",
    "position",
    "ids",
    "word",
    "kept",
    "rare",
    "node",
    "class_id",
    "n_words",
    "score",
    "doc",
    "unwanted",
    "clean",
    "chains",
    "source_id",
    "a.b",
)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "Twice the Same row, née 😀"),
    (4, "Twice the Same row, née 😀"),
    (5, "one id"),
    (5, "two texts"),
    (None, "a text without an id"),
    (None, None),
]


def make_documents_df(spark, records, clashing=False):
    """Create a DataFrame from (doc_id, text) pairs, adding ``CONFLICTING_COLUMNS`` if ``clashing`` is set."""
    df = create_local_dataframe(spark, records, "doc_id bigint, text string")
    return (
        df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))
        if clashing
        else df
    )


def random_words(seed, count, vocab_size=5_000):
    """Generate ``count`` random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def random_sentences(seed, count):
    """Generate ``count`` English-like sentences, one per line."""
    rng = random.Random(seed)

    def random_word():
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(4, 8)))

    return "\n".join(
        f"The {random_word()} {random_word()} of the {random_word()} is {random_word()} and {random_word()}."
        for _ in range(count)
    )


def replace_words(words, positions, seed=0):
    """Return a copy of ``words`` with a new word at each of the given positions."""
    return [
        f"new{seed}x{position}" if position in positions else word
        for position, word in enumerate(words)
    ]


def split(text):
    """Tokenize text on ASCII whitespace, lowercasing only A-Z."""
    return (text or "").encode().lower().split()


def load_sample_texts(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
