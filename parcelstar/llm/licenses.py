"""Sentence-based license detection for documents (German et al., 2010).

Sentences containing a legal keyword are normalized and mapped to the IDs of the known patterns they
match. Ordered rules then match the resulting ID sequence to licenses. Everything runs as Spark SQL
expressions in a single scan.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    try_element_at,
    when,
)

from parcelstar.functions.columns import nested_literal
from parcelstar.llm import license_rules as known
from parcelstar.llm.keys import unique_column_name
from parcelstar.llm.license_rules import LicenseRule

# A sentence ends at terminal punctuation (excluding abbreviations) or at a line that is blank apart
# from comment markers. Other line breaks are treated as line wrapping.
_SENTENCE_END = r"[.!?](?<!\bv\.|\bver\.|\binc\.|\bltd\.)\s|\n[ \t\r*#/;-]*\n"

# Regex replacements that normalize a lowercase sentence, applied in order.
_NORMALIZATION_RULES = (
    (r"©|\(c\)", " copyright "),
    (r"licenc", "licens"),
    (r"(?<=\d)\+", " or later"),
    (r"[^\p{L}\d.]|\.(?!\d)|(?<!\d)\.", " "),
    (r" +", " "),
    (
        r"(?:(?<=gpl)v?|(?<=gpl|license|apache) | version | ver | v ?)(\d)(?![.\d]| clause)",
        " $1.0",
    ),
    (r"(?:(?<=gpl)v?| version | ver | v ?)(?=\d\.\d)", " "),
    (r"^ | $", ""),
)

# Maximum number of consecutive unrecognized legal sentences (e.g. a list heading) a rule may skip.
MAX_UNKNOWN_BETWEEN = 2


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = known.SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = known.RULES,
) -> DataFrame:
    """Return `doc_id`, `licenses`, the most restrictive `usage`, and `sentence_ids` for each row.

    Licenses use SPDX identifiers where available and are listed once each, in order of appearance.
    Text with no license, including null or empty text, gets the usage `none`.
    """
    sequences = docs.select(
        "doc_id",
        _build_sentence_sequence(col("text"), sentence_patterns).alias("sequence"),
    )
    findings_df = sequences.withColumn(
        "findings", _apply_license_rules(col("sequence"), rules)
    )
    return findings_df.select(
        "doc_id",
        array_distinct(_extract_all("findings", r"\[(\S+) ")).alias("licenses"),
        _most_restrictive_usage("findings").alias("usage"),
        _extract_all("sequence", r"<([^?>]+)>").alias("sentence_ids"),
    )


def filter_by_license_usage(docs: DataFrame, usages: Collection[str]) -> DataFrame:
    """Return the rows whose usage, as determined by `scan_licenses`, is in `usages`."""
    findings_col = unique_column_name(docs, "findings")
    findings = _apply_license_rules(
        _build_sentence_sequence(col("text"), known.SENTENCE_PATTERNS), known.RULES
    )
    return (
        docs.withColumn(findings_col, findings)
        .filter(_most_restrictive_usage(findings_col).isin(*usages))
        .drop(findings_col)
    )


def _build_sentence_sequence(
    text: Column, sentence_patterns: Mapping[str, str]
) -> Column:
    """Concatenate the IDs of a text's legal sentences, e.g. `<copyright><?><gpl:3.0><or-later>`."""

    def extract_sentence_ids(lowered: Column) -> Column:
        legal_sentences = F.filter(split(lowered, _SENTENCE_END), _has_keyword)
        normalized = transform(legal_sentences, _normalised)
        return transform(
            normalized, lambda sentence: _identify_sentence(sentence, sentence_patterns)
        )

    # Most texts contain no keyword, so filter first to avoid splitting them.
    texts = F.filter(array(lower(text)), _has_keyword)
    return array_join(flatten(transform(texts, extract_sentence_ids)), "")


def _has_keyword(lowered: Column) -> Column:
    return reduce(or_, map(lowered.contains, known.KEYWORDS))


def _normalised(sentence: Column) -> Column:
    return reduce(
        lambda text, rule: regexp_replace(text, *rule), _NORMALIZATION_RULES, sentence
    )


def _identify_sentence(
    sentence: Column, sentence_patterns: Mapping[str, str]
) -> Column:
    """Return the IDs of all matching patterns, since a sentence may name multiple licenses."""

    def match_pattern(name: str, pattern: str) -> Column:
        pattern = rf"\b(?:{pattern})\b"
        has_version = re.compile(pattern).groups > 0
        version = regexp_extract(sentence, pattern, 1) if has_version else lit("")
        versioned_id = concat_ws(":", lit(name), when(version != "", version))
        return when(sentence.rlike(pattern), concat(lit("<"), versioned_id, lit(">")))

    matches = concat_ws(
        "", *(match_pattern(*entry) for entry in sentence_patterns.items())
    )
    unknown_grant = when(
        sentence.rlike(rf"\b{known.GRANT_PATTERN} .{{0,80}}license"), "<other-grant>"
    )
    sentence_ids = regexp_replace(matches, lit("^$"), unknown_grant.otherwise("<?>"))
    return when(sentence.rlike(known.NEGATED_GRANT_PATTERN), "<denial>").otherwise(
        sentence_ids
    )


def _apply_license_rules(sequence: Column, rules: Sequence[LicenseRule]) -> Column:
    """Replace each run of sentence IDs that matches a rule with `[license usage]`."""
    gap_pattern = rf"(?:<\?>){{0,{MAX_UNKNOWN_BETWEEN}}}"
    for rule in (*rules, *known.FALLBACK_RULES):
        pattern = gap_pattern.join(
            f"<{name}>".format(r"(\d\.\d)") for name in rule.sentences.split()
        )
        if rule in known.FALLBACK_RULES:
            pattern = rf"^(?!.*\[).*{pattern}"
        finding = f"[{rule.license} {rule.usage}]".format("$1")
        sequence = regexp_replace(sequence, pattern, finding)
    return sequence


def _most_restrictive_usage(findings_col: str) -> Column:
    usages = nested_literal(known.USAGE_CATEGORIES, "array<string>")
    matched_usages = array_intersect(usages, _extract_all(findings_col, r" (\S+?)\]"))
    return coalesce(try_element_at(matched_usages, lit(-1)), lit("none"))


def _extract_all(text_col: str, pattern: str) -> Column:
    return regexp_extract_all(text_col, lit(pattern))
