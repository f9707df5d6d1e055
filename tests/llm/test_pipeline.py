"""Tests that each corpus pipeline stage passes its output to the next stage."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallymark.llm.packing import CAPACITY, assemble_sequences
from tallymark.llm.queries import END_OF_DOCUMENT, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_unchanged,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import to_multiset, collect_tuples, get_physical_plan

INPUT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
COLLIDING_COLUMNS = ["kept", "n_removed", "text_key", "length"]


def write_documents(spark, rows, data_dir):
    docs_df = documents(
        spark,
        [(doc_id, text, None, "site", None) for doc_id, text in rows],
        INPUT_SCHEMA,
    )
    with_colliding_columns(docs_df, *COLLIDING_COLUMNS).write.parquet(
        str(data_dir / "documents.parquet")
    )
    return str(data_dir)


def test_pipeline_cleans_deduplicates_and_packs(spark, tmp_path):
    unique_texts = {doc_id: generate_text(200, doc_id) for doc_id in range(8)} | {
        8: generate_text(20_000, 8)
    }
    passage = " ".join(unique_texts[0].split()[:60])
    rows = [(doc_id, f"{unique_texts[doc_id]}\nSubscribe today") for doc_id in range(6)]
    rows += [
        (6, f"{passage} {unique_texts[6]}"),
        (7, unique_texts[7]),
        (7, unique_texts[7]),
        (8, unique_texts[8]),
        (9, unique_texts[1]),
        (10, f"{unique_texts[2]} more"),
    ]
    rows += [(11, "spam " * 100), (12, passage), *EDGE_CASE_ROWS]
    data_dir = write_documents(spark, rows, tmp_path / "data")
    packed_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))

    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:3]
    ]
    assert [
        sorted(doc_id for doc_id, in collect_tuples(stage_df.select("doc_id")))
        for stage_df in stage_dfs
    ] == [
        [0, 1, 2, 3, 4, 5, 6, 7, 7, 8, 9, 10, 12],
        [0, 1, 2, 3, 4, 5, 6, 7, 8, 12],
        [0, 1, 2, 3, 4, 5, 6, 7, 8],
    ]
    for stage_df in stage_dfs:
        assert (
            stage_df.dtypes
            == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        )
        assert_colliding_columns_unchanged(stage_df, *COLLIDING_COLUMNS)
    cleaned_rows = sorted(
        collect_tuples(stage_dfs[-1].select("doc_id", "text", "n_chars"))
    )
    assert cleaned_rows == [
        (doc_id, text, len(text)) for doc_id, text in unique_texts.items()
    ]
    assert {doc_id for doc_id, in collect_tuples(packed_df.select("doc_id"))} == set(
        unique_texts
    )


def test_downstream_stages_handle_edge_cases_in_isolation(spark, tmp_path):
    docs_df = spark.read.parquet(
        f"{write_documents(spark, EDGE_CASE_ROWS, tmp_path)}/documents.parquet"
    )
    assert to_multiset(
        corpus_pipeline.drop_near_duplicates(spark, docs_df, "").select(
            "doc_id", "text"
        )
    ) == to_multiset(set(EDGE_CASE_ROWS))
    deduped_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, "").select(
        "doc_id", "text", "n_chars"
    )
    assert to_multiset(deduped_df) == to_multiset(
        (doc_id, text, None if text is None else len(text))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert to_multiset(
        corpus_pipeline.pack_sequences(spark, docs_df, "").select("doc_id")
    ) == to_multiset(row[:1] for row in EDGE_CASE_ROWS)


def test_packed_sequences_contain_all_tokens(spark):
    rows = [
        (1, generate_text(3_000, 1)),
        (2, "twice"),
        (2, "twice"),
        (2, "other text"),
        (None, "no id"),
        (3, None),
    ]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [
                *tokenizer.encode(text or "", add_special_tokens=False).ids,
                END_OF_DOCUMENT,
            ],
            "<u4",
        )
        expected += [
            (doc_id, start, ids[start : start + CAPACITY].tobytes())
            for start in range(0, len(ids), CAPACITY)
        ]
    packed_df = corpus_pipeline.pack_sequences(spark, documents(spark, rows), "")
    assert to_multiset(packed_df.select("doc_id", "start", "ids")) == to_multiset(
        expected
    )

    sequences = dict(
        collect_tuples(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    for sequence_id, offset, ids in collect_tuples(
        packed_df.select("sequence_id", "offset", "ids")
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        collect_tuples(corpus_pipeline.run(spark, write_documents(spark, [], tmp_path)))
        == []
    )


@pytest.mark.parametrize(
    "stage",
    [corpus_pipeline.apply_quality_rules, corpus_pipeline.cut_repeated_passages],
)
def test_stage_filter_does_not_reevaluate_python_udf(spark, stage):
    docs_df = documents(
        spark, [(1, generate_text(60, 1), "en", "site", 0)], INPUT_SCHEMA
    )
    assert get_physical_plan(stage(spark, docs_df, "")).count("ArrowEvalPython") == 1
