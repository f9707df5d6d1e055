"""Extract the main text of web pages by diffing each against the page with the nearest URL.

Pages of a site that are adjacent in URL order share a template. Each page is paired with such a neighbour, their
lines are aligned by longest common subsequence (LCS), and the matching lines are removed.

Diffing alone fails in two ways: ads and menus that vary between pages are not shared, and two articles may share a
paragraph. Markup-based line classification therefore takes precedence where it is available.

URLs are ranked using range partitioning rather than per host, so the job tolerates any skew by host.
"""

import os
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    arrow_udf,
    col,
    collect_list,
    explode,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    struct,
)

from tallymark.functions.ordering import ascending
from tallymark.llm.documents import pack_columns, unpack_columns, sanitize_text
from tallymark.llm.html_lines import FURNITURE, PROSE, extract_page_lines
from tallymark.operators.lookup import Master
from tallymark.operators.ranking import RANK, rank_rows
from tallymark.runtime.scratch import materialize

_PAGE_KEYS = ["host", "path"]
_URL_PATTERN = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)[^/?#]*([^#]*)"
_TRACKING_PARAM_PATTERN = r"[?&](?:utm_[a-z]+|fbclid|gclid)=[^&]*"

# A neighbour is a duplicate if it contains the page's longest line and less than this fraction of the text is unique.
_MIN_UNIQUE_FRACTION = 0.05

# ``outline`` holds a checksum of every line, and ``texts`` holds an empty string for lines marked up as boilerplate.
_LINES_SCHEMA = "outline array<int>, texts array<string>, is_prose array<boolean>"
_LINES_ARROW_TYPE = pa.struct(
    {
        "outline": pa.list_(pa.int32()),
        "texts": pa.list_(pa.string()),
        "is_prose": pa.list_(pa.bool_()),
    }
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the main ``text``, its lines joined by spaces, to every row of ``pages``. Requires ``url`` and ``html``.

    ``neighbour_path`` identifies the page used for the diff, and ``n_shared_lines`` counts the matching lines. All
    three overwrite existing columns of the same name. Of the previous and next URLs on the same host, the neighbour
    is the one with the longer common prefix, or the earlier on a tie; if it is a duplicate page, the other is used.

    Null HTML yields empty text. A page with a null URL, or the only page of its host, has no neighbour and is cleaned
    using markup alone. Rows with the same URL are not compared with each other.
    """
    url = sanitize_text("url")
    parsed_df = pack_columns(
        pages,
        host=lower(regexp_extract(url, _URL_PATTERN, 1)),
        path=regexp_replace(
            regexp_extract(url, _URL_PATTERN, 2), _TRACKING_PARAM_PATTERN, ""
        ),
        lines=arrow_udf(_parse, _LINES_SCHEMA)(sanitize_text("html")),
    )
    paired_df = Master(_find_adjacent_pages(parsed_df), _PAGE_KEYS).lookup(parsed_df)
    diff_udf = arrow_udf(_diff_pages, "path string, is_shared array<boolean>")
    diff_df = paired_df.withColumn(
        "difference", diff_udf("path", "lines", "neighbours")
    )
    is_shared = col("difference.is_shared")

    def should_keep_line(line: Column, index: Column) -> Column:
        return (line != "") & (~is_shared[index] | col("lines.is_prose")[index])

    output_columns = {
        "text": array_join(F.filter("lines.texts", should_keep_line), " "),
        "neighbour_path": col("difference.path"),
        "n_shared_lines": size(array_remove(is_shared, False)).cast("bigint"),
    }
    return unpack_columns(diff_df, output_columns)


def find_lcs_indices(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence with ``right``."""
    common = set(left) & set(right)
    indices = [i for i, value in enumerate(left) if value in common]
    left_common = [left[i] for i in indices]
    right_common = [value for value in right if value in common]
    if left_common == right_common:
        return indices
    return [
        indices[i]
        for i in _hirschberg(np.array(left_common), np.array(right_common), 0)
    ]


def _find_adjacent_pages(parsed_df: DataFrame) -> DataFrame:
    """For each URL, return the paths and line checksums of the previous and next URLs on the same host."""
    outlines_df = (
        parsed_df.filter(col("host") != "")
        .groupBy(_PAGE_KEYS)
        .agg(F.max("lines.outline").alias("outline"))
    )
    ranked_df = rank_rows(
        materialize(outlines_df.filter(size("outline") > 0)), ascending(*_PAGE_KEYS)
    )
    candidate = struct("path", "outline").alias("offer")
    candidates_df = ranked_df.select(
        "host", candidate, explode(array(col(RANK) - 1, col(RANK) + 1)).alias(RANK)
    )
    neighbours_df = candidates_df.groupBy("host", RANK).agg(
        sort_array(collect_list("offer")).alias("neighbours")
    )
    return materialize(
        ranked_df.join(neighbours_df, ["host", RANK]).select(*_PAGE_KEYS, "neighbours")
    )


def _parse(htmls: pa.Array) -> pa.Array:
    def to_row(lines: list[tuple[str, int]]) -> tuple[list[int], list[str], list[bool]]:
        checksums = [crc32(text.encode()) - 2**31 for text, _ in lines]
        texts = ["" if kind == FURNITURE else text for text, kind in lines]
        return checksums, texts, [kind == PROSE for _, kind in lines]

    return pa.array(
        (to_row(extract_page_lines(html.as_py())) for html in htmls),
        _LINES_ARROW_TYPE,
        size=len(htmls),
    )


def _diff_pages(paths: pa.Array, lines: pa.Array, neighbours: pa.Array) -> pa.Array:
    rows = (
        _diff_against_nearest_neighbour(*(value.as_py() for value in page))
        for page in zip(paths, lines, neighbours)
    )
    return pa.array(
        rows,
        pa.struct({"path": pa.string(), "is_shared": pa.list_(pa.bool_())}),
        size=len(paths),
    )


def _diff_against_nearest_neighbour(
    path: str, lines: dict, neighbours: list[dict] | None
) -> tuple[str | None, list[bool]]:
    """Return the path of the nearest non-duplicate neighbour and a mask of the lines shared with it."""
    lengths = list(map(len, lines["texts"]))
    for neighbour in sorted(
        neighbours or [],
        key=lambda other: -len(os.path.commonprefix([path, other["path"]])),
    ):
        shared_indices = set(find_lcs_indices(lines["outline"], neighbour["outline"]))
        unshared_lengths = [
            length for i, length in enumerate(lengths) if i not in shared_indices
        ]
        if max(unshared_lengths, default=0) == max(lengths, default=0) or sum(
            unshared_lengths
        ) >= _MIN_UNIQUE_FRACTION * sum(lengths):
            return neighbour["path"], [i in shared_indices for i in range(len(lengths))]
    return None, [False] * len(lengths)


def _hirschberg(left: np.ndarray, right: np.ndarray, offset: int) -> Iterator[int]:
    """Yield LCS indices using Hirschberg's divide-and-conquer algorithm, which needs only linear memory."""
    if len(left) == 1 or not len(right) or np.array_equal(left, right):
        yield from offset + np.flatnonzero(np.isin(left, right))
        return
    mid = len(left) // 2
    split = np.argmax(
        _compute_lcs_lengths(left[:mid], right)
        + _compute_lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
    )
    yield from _hirschberg(left[:mid], right[:split], offset)
    yield from _hirschberg(left[mid:], right[split:], offset + mid)


def _compute_lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` with each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for value in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == value))
        )
    return lengths
