"""Cross-document quality rules that treat lines shared by many documents of a host as boilerplate.

Only line hashes are shuffled, and counts are partially aggregated before every shuffle, so the job tolerates any skew
by host or line. Exact duplicates count as one document, as do near-duplicates that differ by edits within lines.
Their lines are not boilerplate, and deduplication decides which copy to keep. Documents that add unique lines to a
template are counted separately, however little they add.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    call_function,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    signum,
    size,
    split,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from tallymark.functions.columns import column
from tallymark.llm.documents import (
    WORD_PATTERN,
    pack_columns,
    given,
    text_key,
    unpack_columns,
    sanitize_text,
)
from tallymark.llm.text_signals import duplicate_line_count, symbol_count, word_metrics
from tallymark.operators.lookup import Master
from tallymark.runtime.scratch import materialize

_DOCUMENT_KEYS = ["host", "text_key"]
_LINE_KEYS = ["host", "line_key"]

# Lines are variants of each other if they share a prefix or suffix of half their words, clamped to these bounds.
_MIN_END_WORDS, _MAX_END_WORDS = 4, 8

# Fixed-point weight of one document. Near-duplicates split it into integers, so sums do not depend on row order.
_FIXED_POINT_SCALE = 2**30


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for removing boilerplate lines and rejecting documents.

    A line is removed if it occurs in more than ``line_documents`` distinct documents of its host, regardless of host
    size. A document needs ``min_words`` before and after removal, may have up to ``max_repeat_percent`` of its words
    in repeated windows, and must retain ``min_percent_left`` of its words.

    A ``line_share`` above 0 also exempts lines that occur in at most this fraction of a host's documents, so large
    hosts retain more lines.
    """

    line_documents: int = 4
    line_share: float = 0.0
    min_words: int = 20
    max_repeat_percent: int = 30
    min_percent_left: int = 30


def evaluate_quality(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return every row of ``docs`` with boilerplate removed from ``text``, plus quality metrics and pass/fail flags.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` describe the original text, and
    ``base_failed`` flags it as too short or repetitive. ``n_lines_removed`` and ``n_words_left`` describe the removal.
    ``kept`` is false if the base rules failed or too few words remain. Existing columns with these names are
    overwritten.

    Lines are compared in lowercase, with runs of whitespace and digits normalized. A null text gets the metrics of an
    empty one, stays null and is rejected. Null hosts are grouped as one host. Duplicate rows get the same result.
    """
    packed_df = pack_columns(docs, host=column(host), text=sanitize_text()).withColumn(
        "text_key", text_key(col("text"))
    )
    removals = Master(
        _find_lines_to_remove(packed_df.select(*_DOCUMENT_KEYS, "text"), limits),
        _DOCUMENT_KEYS,
    )

    text = col("text")
    signals = {
        "words": word_metrics(text),
        "n_symbols": symbol_count(text),
        "n_dup_lines": duplicate_line_count(text),
    }
    metrics_df = removals.lookup(
        packed_df.withColumns(signals).drop("text"), sample_from=packed_df
    )

    n_words = col("words.n_words")
    n_repeat_words = col("words.n_repeat_words")
    n_words_left = n_words - zeroifnull("removed_words")
    base_failed = (n_words < limits.min_words) | (
        100 * n_repeat_words > limits.max_repeat_percent * n_words
    )
    too_few_words_left = (n_words_left < limits.min_words) | (
        100 * n_words_left < limits.min_percent_left * n_words
    )
    output_columns = {
        "text": _remove_lines(given("text"), col("removed_lines")),
        "n_words": n_words,
        "word_chars": col("words.word_chars"),
        "n_symbols": col("n_symbols"),
        "n_dup_lines": col("n_dup_lines"),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & ~too_few_words_left,
        "n_lines_removed": zeroifnull(array_size("removed_lines")).cast("bigint"),
        "n_words_left": n_words_left,
    }
    return unpack_columns(metrics_df, output_columns)


def _find_lines_to_remove(texts_df: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return the boilerplate line numbers and their total word count for each distinct document that has any."""
    lines_df = materialize(_explode_and_hash_lines(texts_df).distinct())
    boilerplate_df = _find_boilerplate_lines(lines_df, limits.line_documents)
    if limits.line_share:
        host_sizes = _find_frequent_keys(lines_df, ["host"], "host_documents")
        exceeds_line_share = col("documents") > limits.line_share * col(
            "host_documents"
        )
        boilerplate_df = host_sizes.lookup(boilerplate_df, sample_from=lines_df).filter(
            exceeds_line_share
        )
    boilerplate_df = materialize(boilerplate_df.select(_LINE_KEYS))

    removed_df = (
        Master(boilerplate_df, _LINE_KEYS)
        .lookup(lines_df, matched_as="is_removed")
        .filter("is_removed")
    )
    aggregations = collect_list("line_no").alias("removed_lines"), F.sum("words").alias(
        "removed_words"
    )
    return materialize(removed_df.groupBy(_DOCUMENT_KEYS).agg(*aggregations))


def _find_boilerplate_lines(lines_df: DataFrame, limit: int) -> DataFrame:
    """Return the lines that occur in more than ``limit`` distinct texts, with that count as ``documents``.

    A line is exempt as near-duplicate content if more of its texts edit shared lines than add unique ones, and their
    total weight is at most ``limit`` documents. Each of n texts that share most of their words has weight 1/n.
    """
    counts_df = lines_df
    for part in ("line", "head", "tail"):
        counts_df = _find_frequent_keys(
            lines_df, ["host", f"{part}_key"], f"{part}_texts", limit
        ).lookup(counts_df, sample_from=lines_df)
    is_common = col("line_texts").isNotNull()
    variant_count = greatest("head_texts", "tail_texts")

    def sum_words_if(condition: Column) -> Column:
        return F.sum(when(condition, col("words")).otherwise(0))

    unshared_words = sum_words_if(variant_count.isNull())
    edited_words = sum_words_if(variant_count.isNotNull() & ~is_common)
    near_duplicate_count = when(
        2 * unshared_words < F.sum("words"), F.min(variant_count)
    ).otherwise(1)
    doc_stats_df = counts_df.groupBy(_DOCUMENT_KEYS).agg(
        collect_set(when(is_common, col("line_key"))).alias("common"),
        call_function("div", lit(_FIXED_POINT_SCALE), near_duplicate_count).alias(
            "weight"
        ),
        signum(edited_words - unshared_words).alias("edits"),
    )
    return (
        doc_stats_df.withColumn("line_key", explode("common"))
        .groupBy(_LINE_KEYS)
        .agg(
            count("*").alias("documents"),
            F.sum("weight").alias("weight"),
            F.sum("edits").alias("edits"),
        )
        .filter((col("edits") <= 0) | (col("weight") > limit * _FIXED_POINT_SCALE))
    )


def _find_frequent_keys(
    lines_df: DataFrame, keys: list[str], count_col: str, threshold: int = 0
) -> Master:
    """Build a lookup of the ``keys`` found in more than ``threshold`` distinct texts, counted in ``count_col``."""
    counts_df = lines_df.groupBy(keys).agg(count_distinct("text_key").alias(count_col))
    return Master(materialize(counts_df.filter(col(count_col) > threshold)), keys)


def _explode_and_hash_lines(texts_df: DataFrame) -> DataFrame:
    line = col("line")
    single_spaced = trim(regexp_replace(line, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))
    space_count = octet_length(line) - octet_length(replace(line, lit(" ")))
    end_words = least(
        greatest((col("words") / 2).cast("int"), lit(_MIN_END_WORDS)),
        lit(_MAX_END_WORDS),
    )
    hash_columns = {
        "line_key": xxhash64(line),
        "head_key": xxhash64(
            call_function("substring_index", line, lit(" "), end_words)
        ),
        "tail_key": xxhash64(
            call_function("substring_index", line, lit(" "), -end_words)
        ),
    }
    return (
        texts_df.select(
            *_DOCUMENT_KEYS, posexplode(split("text", "\n")).alias("line_no", "line")
        )
        .filter(line.rlike(WORD_PATTERN))
        .withColumn("line", regexp_replace(lower(single_spaced), "[0-9]+", "0"))
        .withColumn("words", space_count + 1)
        .withColumns(hash_columns)
        .drop("line")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    # Wrap in a single-element array so the text is split once rather than once per remaining line.
    return when(line_numbers.isNull(), text).otherwise(
        transform(array(split(text, "\n")), join_remaining_lines)[0]
    )
