"""Small synthetic test corpora, generated from random syllables."""

import random
import re

from pyspark.sql.functions import lit

from tests.support import table

DOCS_SCHEMA = "doc_id long, text string"

_SYLLABLES = [
    "an",
    "Be",
    "ción",
    "der",
    "é",
    "ing",
    "ka",
    "lo",
    "ñu",
    "ß",
    "the",
    "ü",
    "zu",
    "日本",
]

# Null, empty and blank texts, every kind of whitespace, unusual characters, and duplicate or null ids.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "one"),
    (9004, "one"),
    (9004, "same id, other text"),
    (None, "no id at all"),
    (None, None),
    (-5, "  padded\twith\r\nwhite   space \n"),
    (
        9005,
        "no break em\u0085next\x1cfile zero\x00byte İstanbul ΟΔΟΣ é 🙂🙂 it's 1234567",
    ),
    (9006, "recent letters \u0c5c's \U000323b0't and digits 1\U00011de0's"),
    (2**62, "<|endoftext|> is ordinary text"),
]


def generate_words(num_words, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(num_words, seed):
    return " ".join(generate_words(num_words, seed))


def generate_corpus_rows():
    """Return rows with typical documents, a very long document, a very long word, and the edge cases."""
    typical_rows = [
        (doc_id, generate_text(doc_id * 7 % 300, doc_id)) for doc_id in range(60)
    ]
    return [
        *typical_rows,
        (100, generate_text(60_000, 100)),
        (101, "ab" * 15_000),
        *EDGE_CASE_ROWS,
    ]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, rows, schema=DOCS_SCHEMA):
    return table(spark, rows, schema).repartition(3)


def with_colliding_columns(df, *col_names):
    """Add string columns whose names collide with an operator's own columns, plus one whose name needs quoting."""
    return df.withColumns(
        {name: lit("mine") for name in (*col_names, "given", "count", "a.b")}
    )


def assert_colliding_columns_unchanged(df, *col_names):
    """Assert that the columns added by ``with_colliding_columns`` still hold their original values."""
    result = df.toArrow()
    assert {
        value
        for name in (*col_names, "given", "count", "a.b")
        for value in result[name].to_pylist()
    } == {"mine"}
