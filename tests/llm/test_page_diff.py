"""Tests for boilerplate removal by markup and by diffing against the nearest URL. All pages are synthetic."""

from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymark.llm.html_lines import FURNITURE, extract_page_lines
from tallymark.llm.page_diff import find_lcs_indices, extract_main_text
from tallymark.llm.queries import page_main_texts
from tests.llm.corpora import (
    assert_colliding_columns_unchanged,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import to_multiset, configured, collect_tuples

PAGES_SCHEMA = "page_id long, url string, html string"


def build_non_semantic_page(section, *paragraphs):
    body = "".join(f"<div>{paragraph}</div>" for paragraph in paragraphs)
    return f"<html><body><div>Welcome</div><div>All about {section}</div>{body}<div>Write to us</div></body></html>"


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        (
            "<title>t</title><style>p{}</style><script>var t='</p>';</script><!-- <p>x --><p>a",
            ["a"],
        ),
        (
            "<p>a &amp;amp; &lt;b&gt;\n\t<b>bo</b>ld&#33; 1 < 2",
            ["a &amp; <b> bold! 1 < 2"],
        ),
        ("first<br>next<p title='>'>last", ["first", "next", "last"]),
        (
            "<nav>n</nav><header>h</header><p>a</p><aside>s</aside><form>f</form><footer>f",
            ["a"],
        ),
        (
            "<p class=ad>buy<p>a <button>share</button> b<div id='user-comments'><div>x</div>y</div>c",
            ["a b", "c"],
        ),
        (
            "<div>out</div><article><header><h1>T</h1></header><p><b>a<p>b</article><div>out</div>",
            ["T", "a", "b"],
        ),
        (
            "<form><div class='has-sidebar'><main><p>a</p><div hidden>h</div></main></div></form>",
            ["a"],
        ),
        (
            "<ul><li><a href=/>Home</a> | <a href=/b>More</a></ul><p>see <a href=/c>this</a>",
            ["see this"],
        ),
        (
            "<div class='download shadow'>a</div></span></p><p>b<a href='never closed",
            ["a", "b"],
        ),
        ("<div>" * 20_000 + "deep" + "<a " * 20_000, ["deep"]),
    ],
    ids=range(10),
)
def test_extracts_non_boilerplate_lines(html, lines):
    assert [
        text for text, kind in extract_page_lines(html) if kind != FURNITURE
    ] == lines


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 4), max_size=14), st.lists(st.integers(0, 4), max_size=14)
)
def test_alignment_is_a_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        return (
            1 + lcs_length(i + 1, j + 1)
            if left[i] == right[j]
            else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        )

    indices = find_lcs_indices(left, right)
    right_iter = iter(right)
    assert len(indices) == lcs_length(0, 0)
    assert indices == sorted(set(indices)) and all(
        left[idx] in right_iter for idx in indices
    )


def test_removes_non_semantic_template_by_diffing_within_each_section(
    spark, either_route
):
    rows, expected = [], []
    for page_id in range(40):
        section = ("cats", "dogs")[page_id % 2]
        article = [generate_text(12, page_id), generate_text(9, -page_id - 1)]
        rows.append(
            (
                page_id,
                f"https://Pets.example/{section}/{page_id}#top",
                build_non_semantic_page(section, *article),
            )
        )
        expected.append((page_id, " ".join(article), 3))
    result_df = extract_main_text(
        with_colliding_columns(
            documents(spark, rows, PAGES_SCHEMA), "host", "path", "lines", "text"
        )
    )
    assert to_multiset(
        result_df.select("page_id", "text", "n_shared_lines")
    ) == to_multiset(expected)
    assert_colliding_columns_unchanged(result_df, "host", "path", "lines")


def test_handles_duplicates_shared_paragraphs_and_edge_cases(spark):
    article = generate_text(30, 1)
    other_article = generate_text(30, 2)
    many_lines = [f"line {n}" for n in range(30_000)]
    full_text = f"Welcome All about x {article} Write to us"
    cases = [
        (
            (1, "http://a.example/1", build_non_semantic_page("x", other_article)),
            other_article,
        ),
        ((2, "http://a.example/2", build_non_semantic_page("x", article)), article),
        ((2, "http://a.example/2", build_non_semantic_page("x", article)), article),
        (
            (
                3,
                "https://a.example:443/2?utm_source=feed",
                build_non_semantic_page("x", article),
            ),
            article,
        ),
        (
            (4, "http://a.example/2/print", build_non_semantic_page("x", article)),
            full_text,
        ),
        (
            (5, "http://alone.example/", build_non_semantic_page("x", article)),
            full_text,
        ),
        ((None, None, build_non_semantic_page("x", article)), full_text),
        (
            (
                6,
                "http://b.example/1",
                "<article><p>One<p>Quoted by both<div>Like this</div>",
            ),
            "One Quoted by both",
        ),
        ((7, "http://b.example/15", None), ""),
        (
            (
                8,
                "http://b.example/2",
                "<article><p>Two<p>Quoted by both<div>Like this</div>",
            ),
            "Two Quoted by both",
        ),
        ((9, "not a url", ""), ""),
        (
            (10, "http://c.example/1", build_non_semantic_page("x", *many_lines)),
            " ".join(many_lines),
        ),
        ((11, "http://c.example/2", build_non_semantic_page("x", article)), article),
    ]
    result_df = extract_main_text(
        documents(spark, [row for row, _ in cases], PAGES_SCHEMA)
    )
    assert to_multiset(result_df.select("page_id", "text")) == to_multiset(
        (row[0], text) for row, text in cases
    )


def test_unused_html_column_is_pruned_before_shuffle(spark, small_dir):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_node = (
            page_main_texts(spark, small_dir)._jdf.queryExecution().optimizedPlan()
        )
    while plan_node.nodeName() != "Join":
        plan_node = plan_node.child()
    assert "html" not in plan_node.schema().catalogString()


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(extract_main_text(documents(spark, [], PAGES_SCHEMA))) == []
