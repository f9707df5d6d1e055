"""Tests that compare queries on the sample corpus with their SQL definitions or Python reference implementations."""

import html
import re
import zlib

import pytest

from tallymark.catalog import sql_definition
from tallymark.llm import queries
from tests.support import assert_equals_sql, to_multiset, collect_tuples


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_components,
        queries.repeated_passage_removal,
        queries.line_quality_verdicts,
    ],
)
def test_query_matches_sql_definition(spark, small_dir, query):
    assert_equals_sql(
        query(spark, small_dir), small_dir, sql_definition(query, shared_rules=False)
    )


def test_shard_metadata_covers_all_documents(spark, small_dir):
    rows = collect_tuples(queries.read_table(spark, small_dir).select("doc_id", "text"))
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in rows
    ]
    shards_df = queries.hilbert_shards(spark, small_dir)
    assert to_multiset(
        shards_df.select("doc_id", "size", "text_crc32", "law", "grown_shard")
    ) == to_multiset(expected)
    assert set(collect_tuples(shards_df.select("shard"))) == {
        (shard,) for shard in range(40)
    }


def test_main_text_of_sample_pages_matches_article_element(spark, medium_dir):
    expected = []
    for page_id, url, page_html in collect_tuples(
        queries.read_table(spark, medium_dir, "pages")
    ):
        article = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert to_multiset(
        queries.page_main_texts(spark, medium_dir).select(
            "page_id", "url", "text", "n_chars"
        )
    ) == to_multiset(expected)


def test_detects_all_license_notices_in_sample_corpus(spark, medium_dir):
    rows = collect_tuples(
        queries.read_table(spark, medium_dir).select("doc_id", "text")
    )
    expected = {
        (doc_id,)
        for doc_id, text in rows
        if re.search("[Ll]icense|rights reserved", text)
    }
    licensed_df = queries.document_licenses(spark, medium_dir).filter(
        "size(licenses) > 0"
    )
    assert expected and set(collect_tuples(licensed_df.select("doc_id"))) == expected
