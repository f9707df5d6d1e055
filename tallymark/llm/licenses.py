"""Detect licences by sentence matching, using only DataFrame functions and no shuffle.

Text is split into sentences. Candidate legal sentences are normalised and mapped to known licence sentence
identifiers, and ordered rules then resolve identifier sequences to licences (German, Manabe and Inoue, "A
sentence-matching method for automatic license identification of source code files", 2010).
"""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    trim,
    when,
)

from tallymark.llm import license_rules as known
from tallymark.llm.documents import pack_columns, unpack_columns, sanitize_text

UNKNOWN = "unknown"
NONE = "none"

# Terminal punctuation followed by whitespace (except in common abbreviations), or a line with no letters or digits.
_SENTENCE_END = r"[.!?](?<!\bv\.|\bver\.|\binc\.|\bltd\.|\bco\.)[\"')]?(?:\s|$)|\n[^\p{L}\p{N}\n]{0,80}\n"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Scan each row's full ``text`` for licences, adding or replacing three columns.

    ``license_sentences`` lists the identifiers of the legal sentences in order, with ``unknown`` for unrecognised ones.
    ``licenses`` lists the distinct declared licences, by SPDX name where available. ``license_kind`` is the most
    restrictive kind among them. If no licence is found, it is ``unknown`` when there are legal sentences and ``none``
    otherwise, including for null or empty text. Rows are processed independently, so duplicates and ids have no effect.
    """
    lowered = col("lowered")
    candidates = F.filter(split(lowered, _SENTENCE_END), _has_cue)
    identifiers = flatten(
        transform(transform(candidates, _normalise_sentence), _extract_identifiers)
    )
    sentences = col("sentences")
    declared = col("declared")
    scanned_df = (
        pack_columns(docs, lowered=lower(sanitize_text()))
        .withColumn(
            "sentences", when(_has_cue(lowered), identifiers).otherwise(array())
        )
        .withColumn(
            "declared",
            when(size(sentences) > 0, _apply_license_rules(sentences)).otherwise(""),
        )
    )
    max_kind_index = array_max(regexp_extract_all(declared, lit(r"<(\d+)="))).cast(
        "int"
    )
    fallback_kind = when(size(sentences) > 0, UNKNOWN).otherwise(NONE)
    result_cols = {
        "licenses": array_distinct(regexp_extract_all(declared, lit("=([^>]+)>"))),
        "license_kind": coalesce(
            get(lit(list(known.KINDS)), max_kind_index), fallback_kind
        ),
        "license_sentences": sentences,
    }
    return unpack_columns(scanned_df, result_cols)


def _has_cue(lowered: Column) -> Column:
    return reduce(or_, map(lowered.contains, known.CUES))


def _has_legal_term(sentence: Column) -> Column:
    return reduce(or_, map(sentence.contains, known.LEGAL_TERMS))


def _normalise_sentence(sentence: Column) -> Column:
    standardised = regexp_replace(
        regexp_replace(sentence, "licenc", "licens"), "©", " copyright "
    )
    dots_removed = regexp_replace(standardised, r"\.(?!(?<=\d\.)\d)", " ")
    return trim(regexp_replace(dots_removed, r"[^\p{L}\p{N}.]+", " "))


def _extract_identifiers(sentence: Column) -> Column:
    """Return a normalised sentence's identifiers: usually one, or more if it has several licence names or clauses.

    An unrecognised sentence with no legal term yields an empty array.
    """
    matches = sentence.rlike
    names = [
        when(matches(pattern), _build_versioned_identifier(sentence, name, pattern))
        for name, pattern in known.NAME_PATTERNS.items()
    ]
    clauses = [when(matches(pattern), name) for name, pattern in known.CLAUSES.items()]
    matched_ids = concat_ws(
        " ", when(matches(known.GRANT_PATTERN), array(*names)), *clauses
    )
    ids_or_unknown = regexp_replace(
        matched_ids, lit("^$"), when(_has_legal_term(sentence), UNKNOWN).otherwise("")
    )
    identifiers = regexp_replace(
        ids_or_unknown,
        lit(".+"),
        when(matches(known.NEGATION_PATTERN), "denial").otherwise("$0"),
    )
    return array_remove(split(identifiers, " "), "")


def _build_versioned_identifier(sentence: Column, name: str, pattern: str) -> Column:
    version = regexp_replace(
        regexp_extract(sentence, f"(?:{pattern}){known.VERSION_PATTERN}", 1),
        r"^\d$",
        "$0.0",
    )
    suffix_template = when(sentence.rlike(known.OR_LATER_PATTERN), ":$0+").otherwise(
        ":$0"
    )
    return concat(lit(name), regexp_replace(version, lit(".+"), suffix_template))


def _apply_license_rules(identifiers: Column) -> Column:
    """Concatenate the identifiers and replace each sequence that matches a rule with ``<kind_index=licence>``."""
    sequence = concat(lit(" "), array_join(identifiers, " "), lit(" "))
    opening_pattern = _rule_to_regex(known.OPENING_CLAUSES)
    for license_name, kind, rule in known.RULES:
        replacement = f"<{known.KINDS.index(kind)}={license_name.replace('#', '$1')}> "
        sequence = regexp_replace(
            sequence, f"(?<= )(?:{opening_pattern})?{_rule_to_regex(rule)}", replacement
        )
    return sequence


def _rule_to_regex(rule: str) -> str:
    def identifier_to_regex(identifier: str) -> str:
        pattern = (
            re.escape(identifier.rstrip("?")).replace(r"\#", r"(\d\.\d)") + r"\+? "
        )
        return f"(?:{pattern})?" if identifier.endswith("?") else pattern

    return "".join(map(identifier_to_regex, rule.split()))
