"""Queries that run each operator with its standard parameters on a full table, returning digests for large values."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
)
from tokenizers import Tokenizer

from tallymark.errors import ConfigError
from tallymark.llm import byte_bpe
from tallymark.llm.documents import select_id_and_text, sanitize_text, split_words
from tallymark.llm.jaccard_join import JaccardJoin
from tallymark.llm.licenses import scan_licenses
from tallymark.llm.line_quality import evaluate_quality
from tallymark.llm.neighbours import find_nearest_neighbours
from tallymark.llm.packing import tokenize_into_pieces, assign_pieces_to_sequences
from tallymark.llm.page_diff import extract_main_text
from tallymark.llm.sharding import assign_shards
from tallymark.llm.substring_dedup import remove_repeated_passages
from tallymark.llm.token_counts import count_tokens, read_sentencepiece
from tallymark.runtime.scratch import materialize
from tallymark.sources.parquet import read_parquet
from tallymark.sources.tables import get_table_path

END_OF_DOCUMENT = 1
SHARDS = 40
QUERY_ID_MODULUS = 100

# Storage overhead per document, excluding its text.
RECORD_BYTES = 16


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return read_parquet(spark, get_table_path(data_dir, name))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ConfigError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document; return its token count and digests of the token ids and decoded bytes."""
    vocabulary = byte_bpe.read_ranks(
        resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    return byte_bpe.decode(
        byte_bpe.encode(read_table(spark, data_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words and unigram tokens in each document."""
    model = read_sentencepiece(
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    return count_tokens(read_table(spark, data_dir), model)


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the position of each piece of ``docs`` in 4,096-token sequences, with a checksum instead of its ids."""
    return assign_pieces_to_sequences(
        _tokenize_with_checksums(docs, tokenizer_dir).drop("ids")
    )


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the ``packing_layout`` of ``docs`` with each piece's token ``ids``, as input to ``assemble_sequences``."""
    # Sequence assignment materializes its rows twice, so drop the ids and join them back afterwards.
    # The join uses a surrogate key because ``doc_id`` may not be unique.
    pieces = materialize(
        _tokenize_with_checksums(docs, tokenizer_dir).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    return (
        assign_pieces_to_sequences(pieces.drop("ids"))
        .join(pieces.select("row", "ids").hint("merge"), "row")
        .drop("row")
    )


def _tokenize_with_checksums(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    )
    return tokenize_into_pieces(docs, tokenizer, END_OF_DOCUMENT).withColumn(
        "ids_crc32", crc32("ids")
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the ``packing_layout`` of all documents."""
    return packing_layout(read_table(spark, data_dir), tokenizer_dir)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages; return each document's total and removed word counts and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(
        select_id_and_text(read_table(spark, data_dir))
    )
    return deduplicated.withColumn("kept", split_words(col("text"))).select(
        "doc_id",
        (F.size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle set size and the minimum id in its connected component of near duplicates."""
    return (
        JaccardJoin(select_id_and_text(read_table(spark, data_dir)))
        .components()
        .drop("text")
    )


def line_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the filter, using ``source`` as the host."""
    return evaluate_quality(
        read_table(spark, data_dir).select("doc_id", "text", "source")
    ).drop("text", "source")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document."""
    return scan_licenses(select_id_and_text(read_table(spark, data_dir))).drop("text")


def hilbert_shards(
    spark: SparkSession, data_dir: str, n_shards: int = SHARDS
) -> DataFrame:
    """Assign documents to shards with balanced row counts, clustered by language, source and size."""
    text = sanitize_text()
    size = (octet_length(text).cast("bigint") + RECORD_BYTES).alias("size")
    checksum = crc32(text.cast("binary")).alias("text_crc32")
    # Sharding scans its input three times, so materialize a narrow projection to read the text only once.
    metadata = materialize(
        read_table(spark, data_dir).select("doc_id", "lang", "source", size, checksum)
    )
    return assign_shards(metadata, ["lang", "source", "size"], n_shards).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    n_chars = length("text").cast("bigint").alias("n_chars")
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", n_chars, "neighbour_path", "n_shared_lines"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    )
