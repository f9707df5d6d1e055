"""Build training sequences from raw documents: quality filtering, near-duplicate and substring deduplication, packing.

    python corpus_pipeline.py DATA_DIR OUTPUT

Each stage consumes the full output of the previous one. All but the last preserve their input columns, regardless of
name, and keep ``n_chars`` in sync with the text. Input text is never truncated, and all four stages accept an empty
table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit

from tallymark import build_session, write_parquet
from tallymark.llm.documents import WORD_PATTERN, pack_columns, unpack_columns
from tallymark.llm.jaccard_join import JaccardJoin
from tallymark.llm.line_quality import evaluate_quality
from tallymark.llm.queries import packed_pieces, read_table
from tallymark.llm.substring_dedup import remove_repeated_passages
from tallymark.runtime.scratch import scratch_scope
from tallymark.sources.tables import resolve_output_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines, and drop documents that are short, repetitive or lose too much text.

    Null and empty texts count as short. Null sources form one group, and duplicate rows are kept or dropped together.
    """
    evaluated_df = evaluate_quality(_pack_passthrough_columns(docs, "text", "source"))
    return _unpack_with_updated_text(evaluated_df.filter("kept"), docs.columns)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Duplicate rows are reduced to one, and null ids sort last. Texts without words are not clustered and are all kept.
    """
    return JaccardJoin(docs).one_per_component()


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document; drop documents that lose all their words.

    Null and empty texts are unchanged. Rows sharing an id are not deduplicated against each other; null ids sort last.
    """
    deduped_df = remove_repeated_passages(
        _pack_passthrough_columns(docs, "text", "doc_id")
    )
    return _unpack_with_updated_text(
        deduped_df.filter((col("n_removed") == 0) | col("text").rlike(WORD_PATTERN)),
        docs.columns,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return each chunk with its token ``ids`` and position in a 4,096-token sequence.

    A null or empty text yields one single-token chunk. Duplicate rows and null ids are packed like any other row.
    """
    return packed_pieces(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in a data folder and return the final result.

    Each stage's result is written to its own subfolder of ``output``, or of scratch space, and then read back.
    """
    docs = read_table(spark, sf_dir)
    output = resolve_output_folder(spark, sf_dir, output)
    for name, stage in STAGES:
        with scratch_scope():
            docs = write_parquet(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs


def _pack_passthrough_columns(docs: DataFrame, *column_names: str) -> DataFrame:
    """Select the named columns and pack the rest into a struct so they cannot collide with an operator's output.

    The struct's text field is blanked to avoid storing the text twice.
    """
    packed_df = pack_columns(docs, **{name: col(name) for name in column_names})
    struct_col = packed_df.columns[0]
    return packed_df.withColumn(struct_col, col(struct_col).withField("text", lit("")))


def _unpack_with_updated_text(
    packed_df: DataFrame, column_names: list[str]
) -> DataFrame:
    length_update = (
        {"n_chars": length("text").cast("bigint")} if "n_chars" in column_names else {}
    )
    return unpack_columns(packed_df, {"text": col("text"), **length_update})


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder for the results of all stages")
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.output)
