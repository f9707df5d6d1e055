"""Quality metrics computed independently for each text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, lit, regexp_count, size, split

from tallymark.llm.arrays import lengths_to_offsets, iter_text_blocks
from tallymark.llm.documents import WORD_PATTERN, nondeterministic_arrow_udf
from tallymark.llm.words import (
    dictionary_encode_words,
    split_words,
    find_canonical_windows,
    sliding_windows,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8


def word_metrics(text: Column) -> Column:
    """Return a struct of ``n_words``, ``word_chars`` (in code points) and ``n_repeat_words`` for a non-null text.

    A word counts as repeated if it is part of an eight-word window that occurs at least twice in the text.
    """

    def compute_metrics(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_word_metrics(block) for block in iter_text_blocks(texts)]
        )

    return nondeterministic_arrow_udf(
        compute_metrics, "n_words long, word_chars long, n_repeat_words long"
    )(text)


def symbol_count(text: Column) -> Column:
    """Count the symbol characters that are typical of markup and spam."""
    return regexp_count(text, lit(SYMBOL_PATTERN)).cast("bigint")


def duplicate_line_count(text: Column) -> Column:
    """Count the lines that duplicate an earlier line, ignoring lines without words."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return (size(lines) - size(array_distinct(lines))).cast("bigint")


def _compute_word_metrics(texts: pa.Array) -> pa.StructArray:
    words = dictionary_encode_words(split_words(texts))
    row_indices, starts = sliding_windows(words, REPEAT_WINDOW)
    canonical_indices = find_canonical_windows(
        words, starts, REPEAT_WINDOW, scopes=row_indices
    )
    repeat_starts = starts[np.bincount(canonical_indices)[canonical_indices] > 1]
    is_repeat_word = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeat_word[repeat_starts + offset] = True

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(word_values)[words.bounds])

    word_chars = sum_per_text(pc.utf8_length(words.vocabulary).to_numpy()[words.codes])
    metrics = {
        "n_words": np.diff(words.bounds),
        "word_chars": word_chars,
        "n_repeat_words": sum_per_text(is_repeat_word),
    }
    return pa.record_batch(metrics).to_struct_array()
