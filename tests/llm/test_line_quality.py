"""Tests for boilerplate line removal, rejection of documents left with too little text, and quality metrics."""

from collections import Counter

from tallymark.catalog import sql_definition
from tallymark.llm.line_quality import QualityThresholds, evaluate_quality
from tallymark.llm.queries import line_quality_verdicts
from tests.llm.corpora import (
    assert_colliding_columns_unchanged,
    documents,
    generate_text,
    generate_corpus_rows,
    with_colliding_columns,
    words,
)
from tests.support import (
    assert_equals_sql,
    to_multiset,
    configured,
    collect_tuples,
    get_physical_plan,
)

SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"
MEASURES = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_measures(text):
    tokens = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols = sum(char in "#*$%&|<>" for char in text)
    failed = len(tokens) < 20 or 100 * num_repeated_words > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def generate_distinct_words(prefix, num_words):
    return " ".join(f"{prefix}{chr(0x4E00 + index)}" for index in range(num_words))


def generate_near_duplicates(prefix, num_docs):
    """Return a six-line text followed by near-duplicates that each have one word replaced."""
    text = "\n".join(
        generate_distinct_words(prefix + letter, 20) for letter in "abcdef"
    )
    return [
        text,
        *(
            text.replace(words(text)[n * 7 % 120], f"edit{chr(0x4E00 + n)}")
            for n in range(1, num_docs)
        ),
    ]


def test_measures_match_reference_implementation(spark):
    eight_words = generate_distinct_words("e", 8)
    fifteen_words = generate_distinct_words("f", 15)
    rows = [
        *generate_corpus_rows(),
        (200, f"{eight_words}\n\n \n \n{eight_words}\n{eight_words} \n#a*$ %&|<>"),
        (201, eight_words),
        (202, "x " * 9),
        (203, f"{fifteen_words} {generate_distinct_words('g', 70)} {fifteen_words}"),
        (204, f"{fifteen_words} {generate_distinct_words('g', 69)} {fifteen_words}"),
        (205, generate_distinct_words("h", 19)),
        (206, generate_distinct_words("h", 20)),
    ]
    docs_df = documents(spark, [(*row, None) for row in rows], SOURCE_DOCS_SCHEMA)
    result_df = evaluate_quality(
        with_colliding_columns(docs_df, "host", "words", "line", "kept")
    )
    assert to_multiset(result_df.select("doc_id", *MEASURES)) == to_multiset(
        (doc_id, *compute_expected_measures(text or "")) for doc_id, text in rows
    )
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(rows)
    assert all(
        kept != failed
        for kept, failed in collect_tuples(result_df.select("kept", "base_failed"))
    )
    assert_colliding_columns_unchanged(result_df, "host", "words", "line")


def test_removes_boilerplate_lines_per_host(spark, either_route):
    bodies = [generate_text(25, seed) for seed in range(20)]
    banner = generate_distinct_words("b", 70)
    rows = [
        (n, f"{bodies[n]}\n\n  Page {n * 99}\tOF  the site\nend{chr(97 + n)}", "a")
        for n in range(5)
    ]
    rows += [
        (n, f"{bodies[n]}\npage 1 of the site\npage 2 of the site", "b")
        for n in range(5, 9)
    ]
    rows += [
        (10 + n, f"{banner}\n{generate_distinct_words(chr(97 + n), num_words)}", None)
        for n, num_words in enumerate([0, 19, 29, 30, 90])
    ]
    rows += [(20 + n, bodies[19], "a") for n in range(9)]
    result_df = evaluate_quality(documents(spark, rows, SOURCE_DOCS_SCHEMA)).select(
        "doc_id", "text", "n_lines_removed", "kept"
    )

    expected = [(n, f"{bodies[n]}\n\nend{chr(97 + n)}", 1, True) for n in range(5)]
    expected += [
        (doc_id, text.removeprefix(f"{banner}\n"), 1, doc_id >= 13)
        for doc_id, text, _ in rows[9:14]
    ]
    expected += [(doc_id, text, 0, True) for doc_id, text, _ in rows[5:9] + rows[14:]]
    assert to_multiset(result_df) == to_multiset(expected)


def test_group_verdict_is_independent_of_host_size(spark):
    templated_texts = [
        f"{generate_distinct_words('t', 200)}\n{generate_distinct_words(prefix, 10)}"
        for prefix in "uvwxy"
    ]
    near_duplicates = generate_near_duplicates("c", 6)
    rows = [
        (n, text, host)
        for host in ("small", "large")
        for n, text in enumerate(templated_texts + near_duplicates)
    ]
    rows += [(n, generate_text(25, n), "large") for n in range(100, 4100)]
    result_df = evaluate_quality(documents(spark, rows, SOURCE_DOCS_SCHEMA)).filter(
        "doc_id < 100"
    )
    expected = [(n, 1, False) for n in range(5)] + [(n, 0, True) for n in range(5, 11)]
    assert to_multiset(
        result_df.select("doc_id", "n_lines_removed", "kept")
    ) == to_multiset(expected * 2)


def test_near_duplicates_count_as_one_document(spark, either_route, tmp_path):
    footer = "\nSubscribe today"
    cases = [(text, text, "one group") for text in generate_near_duplicates("g", 300)]
    cases += [
        (text + footer, text + footer, "three groups")
        for prefix in "ghi"
        for text in generate_near_duplicates(prefix, 8)
    ]
    cases += [
        (text + footer, text, "five groups")
        for prefix in "ghijk"
        for text in generate_near_duplicates(prefix, 8)
    ]
    cases += [
        (text + footer, text, None)
        for text in generate_near_duplicates("g", 30)
        + [generate_distinct_words(prefix, 30) for prefix in "wxyz"]
    ]
    docs_df = documents(
        spark,
        [(n, text, host) for n, (text, _, host) in enumerate(cases)],
        SOURCE_DOCS_SCHEMA,
    )
    expected = [(n, cleaned, True) for n, (_, cleaned, _) in enumerate(cases)]
    assert to_multiset(
        evaluate_quality(docs_df).select("doc_id", "text", "kept")
    ) == to_multiset(expected)

    docs_df.coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    reference_sql = sql_definition(line_quality_verdicts, shared_rules=False)
    assert_equals_sql(
        line_quality_verdicts(spark, str(tmp_path)), str(tmp_path), reference_sql
    )


def test_boilerplate_line_must_exceed_host_share_threshold(spark):
    rows = [
        (
            n,
            f"{generate_text(30, n)}\n{'often' if n < 6 else 'seldom' if n < 11 else ''}",
            "a",
        )
        for n in range(20)
    ]
    result_df = evaluate_quality(
        documents(spark, rows, SOURCE_DOCS_SCHEMA),
        limits=QualityThresholds(line_share=0.25),
    )
    assert sorted(
        collect_tuples(result_df.filter("n_lines_removed > 0").select("doc_id"))
    ) == [(n,) for n in range(6)]


def test_verdicts_query_does_not_shuffle_text_column(spark, small_dir):
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        verdicts_df = line_quality_verdicts(spark, small_dir)
        assert "SortMergeJoin" in get_physical_plan(verdicts_df)
        join_node = verdicts_df._jdf.queryExecution().optimizedPlan().child()
        assert "text:" not in join_node.schema().catalogString()


def test_handles_empty_table(spark):
    assert (
        collect_tuples(evaluate_quality(documents(spark, [], SOURCE_DOCS_SCHEMA))) == []
    )
