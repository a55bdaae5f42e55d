"""Document quality filtering with two fixed base rules, followed by rules learned from labels."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod, struct, when, xxhash64

from parcelstar.llm.decision_list import Rule, first_matching_rule, learn_rules
from parcelstar.llm.keys import unique_column_name
from parcelstar.llm.workers import map_texts
from parcelstar.session import materialize_to_parquet

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_TRAINING_ROWS = 50_000

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_capitals",
    "n_digits",
    "n_punctuation",
)
COUNTS_TYPE = f"struct<{', '.join(f'{name}: long' for name in COUNT_COLUMNS)}>"

_SPACES = list(b" \t\n\v\f\r")
_SYMBOLS = list(b"#*$%&|<>")
_PUNCTUATION = list(b".,;:!?")


def text_counts(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the `COUNT_COLUMNS` for each row's full text (all 0 if null or empty).

    Words are split on ASCII whitespace, and `word_chars` counts their code points. Only non-blank
    lines are counted, and a line is a duplicate if it equals an earlier one. `n_repeat_words`
    counts words covered by a word trigram that occurs more than once in the text. Symbols are
    `#*$%&|<>`, punctuation is `.,;:!?`, and capitals and digits are ASCII only.
    """
    return docs.select("doc_id", _compute_text_counts("text").alias("counts")).select(
        "doc_id", "counts.*"
    )


def learn_quality_rules(
    counts: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> list[Rule]:
    """Learn rejection rules from `text_counts` and `labels` (`doc_id`, `quality`; 0 means bad).

    Trains on a hash-based sample of at most `max_rows` labeled documents that pass the base rules.
    Null labels, null IDs and IDs with conflicting labels are excluded, and rows are deduplicated.
    Returns no rules unless there are both good and bad examples.
    """
    consistent_labels = (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("worst"), F.max("quality").alias("best"))
        .where(col("worst") == col("best"))
        .select("doc_id", (col("best").cast("int") == 0).alias("is_bad"))
    )
    counts_struct = struct(*COUNT_COLUMNS)
    eligible_df = (
        counts.where(~_fails_base_rules(counts_struct))
        .select("doc_id", *COUNT_COLUMNS)
        .distinct()
    )
    examples = eligible_df.join(consistent_labels, "doc_id").select(
        (pmod(xxhash64("doc_id", counts_struct), lit(2**53)) / 2**53).alias("draw"),
        "is_bad",
        *(value.alias(name) for name, value in _rule_features(counts_struct).items()),
    )
    examples = materialize_to_parquet(examples, "examples")
    # Downsample first so the total number of rows sent to the driver stays close to `max_rows`.
    downsampled_df = examples.where(col("draw") * examples.count() < 1.1 * max_rows)
    sample = (
        downsampled_df.orderBy("draw")
        .limit(max_rows)
        .drop("draw")
        .toArrow()
        .to_pandas()
    )
    return learn_rules(sample.drop(columns="is_bad"), sample["is_bad"])


def evaluate_quality(counts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `base_failed`, `kept`, and the first matching learned `rule` to the `text_counts` output.

    A text fails the base rules if it has fewer than 50 words (including null or empty text) or if
    over half of its words are in repeated trigrams. Learned rules apply only to the remaining rows.
    """
    counts_struct = struct(*COUNT_COLUMNS)
    matched_rule = when(
        ~_fails_base_rules(counts_struct),
        first_matching_rule(rules, _rule_features(counts_struct)),
    )
    return counts.select(
        "doc_id",
        *COUNT_COLUMNS,
        _fails_base_rules(counts_struct).alias("base_failed"),
        (~_fails_base_rules(counts_struct) & matched_rule.isNull()).alias("kept"),
        matched_rule.alias("rule"),
    )


def filter_by_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that `evaluate_quality` would mark as `kept`, without a shuffle."""
    counts_col = unique_column_name(docs, "counts")
    passes_rules = (
        ~_fails_base_rules(col(counts_col))
        & first_matching_rule(rules, _rule_features(col(counts_col))).isNull()
    )
    return (
        docs.withColumn(counts_col, _compute_text_counts("text"))
        .where(passes_rules)
        .drop(counts_col)
    )


def _fails_base_rules(counts: Column) -> Column:
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
    )


def _rule_features(counts: Column) -> dict[str, Column]:
    """Return the feature columns available to learned rules, keyed by name."""

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / greatest(counts[denominator], lit(1))

    return {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "punctuation_per_word": ratio("n_punctuation", "n_words"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "words": counts["n_words"].cast("double"),
    }


def _compute_text_counts(text: str) -> Column:
    return map_texts(lambda texts: list(map(_count, texts)), COUNTS_TYPE, text)


def _count(text: bytes) -> dict[str, int]:
    words = pa.array(text.split(), pa.binary()).dictionary_encode()
    lines = [line for line in text.split(b"\n") if line.strip()]
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return {
        "n_words": len(words),
        "word_chars": len(text)
        - byte_counts[_SPACES].sum()
        - byte_counts[0x80:0xC0].sum(),
        "n_symbols": byte_counts[_SYMBOLS].sum(),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_words(
            words.indices.to_numpy().astype(np.int64)
        ),
        "n_lines": len(lines),
        "n_distinct_words": len(words.dictionary),
        "n_capitals": byte_counts[ord("A") : ord("Z") + 1].sum(),
        "n_digits": byte_counts[ord("0") : ord("9") + 1].sum(),
        "n_punctuation": byte_counts[_PUNCTUATION].sum(),
    }


def _count_repeated_words(word_ids: np.ndarray) -> int:
    """Count words in repeated trigrams, dictionary-encoding n-grams to avoid hash collisions."""
    if len(word_ids) < 4:
        return 0
    ngram_ids = word_ids
    for offset in (1, 2):
        ngram_keys = pa.array(ngram_ids[:-1].astype(np.int64) << 32 | word_ids[offset:])
        ngram_ids = ngram_keys.dictionary_encode().indices.to_numpy()
    return np.count_nonzero(
        np.convolve(np.bincount(ngram_ids)[ngram_ids] > 1, [1, 1, 1])
    )
