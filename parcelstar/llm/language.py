"""Language identification for documents and for spans within mixed-language documents."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    inline,
    isnotnull,
    lit,
    pmod,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from parcelstar.functions.columns import as_column, is_true
from parcelstar.llm.keys import unique_column_name
from parcelstar.llm.language_model import PREDICTION_TYPE, UNDETERMINED, LanguageCRF
from parcelstar.llm.workers import map_texts
from parcelstar.operators.relational import collect_at_most, create_small_dataframe

MAX_PASSAGES = 20_000
# Limits the broadcast size, since the model uses about 0.5 MB per language.
MAX_LANGUAGES = 256
MIN_PASSAGES_PER_DOCUMENT = 4
MIN_SCORE = 0.4

# Match up to 120 characters, breaking at whitespace where possible.
_PASSAGE_PATTERN = r"(?s).{1,120}(?:\s|\z)|.{1,120}"


def train_language_model(
    labelled_df: DataFrame, max_passages: int = MAX_PASSAGES
) -> LanguageCRF:
    """Train a model on at most `max_passages` 120-character passages of `text`, labelled by `lang`.

    Sampling is stratified, with an equal quota per language where enough data exists. Documents,
    and passages from anywhere within them, are sampled by text hash, so the model is independent of
    partitioning and row order. Rows with no language or no letters are ignored. If no rows remain,
    the model has no languages and predicts undetermined for every text.
    """
    valid_df = labelled_df.filter(isnotnull("lang") & _has_letter("text")).select(
        "lang", "text"
    )
    counts = collect_at_most(
        valid_df.groupBy("lang").count(), MAX_LANGUAGES, "languages"
    )
    passage_quota = max(max_passages // max(len(counts), 1), 1)
    doc_quota = max(passage_quota // MIN_PASSAGES_PER_DOCUMENT, 1)
    sampling_plan = [
        (lang, doc_quota / count, passage_quota // min(doc_quota, count))
        for lang, count in counts
    ]
    sampling_plan = create_small_dataframe(
        labelled_df.sparkSession, sampling_plan, "lang string, share double, each int"
    )

    hash_fraction = pmod(xxhash64("text"), lit(2**53)) / 2**53
    passages = F.filter(
        regexp_extract_all("text", lit(_PASSAGE_PATTERN), 0), _has_letter
    )
    ranked_passages = transform(
        passages, lambda p: struct(xxhash64(p).alias("rank"), p.alias("text"))
    )
    sample = (
        valid_df.join(broadcast(sampling_plan), "lang")
        .filter(hash_fraction < col("share"))
        .select("lang", inline(F.slice(sort_array(ranked_passages), 1, col("each"))))
        .distinct()
        .orderBy("rank", "lang")
        .limit(max_passages)
        .select(col("text").cast("binary"), "lang")
        .toArrow()
    )
    return LanguageCRF.fit(sample["text"].to_pylist(), sample["lang"].to_pylist())


def predict_language(text: Column | str, model: LanguageCRF) -> Column:
    """Return a struct of `lang_pred`, `score` and `spans`, predicted from all words in the text.

    The score is the expected fraction of words in the predicted language. Spans label each run of
    words with its language. Null text or text with no letters gets `und`, score 0 and no spans.
    """
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)
    valid_text = when(_has_letter(text), as_column(text))
    return map_texts(
        lambda texts: broadcast_model.value.predict(texts), PREDICTION_TYPE, valid_text
    )


def identify_languages(docs: DataFrame, model: LanguageCRF) -> DataFrame:
    """Return `doc_id` and the `predict_language` fields for each row, without a shuffle."""
    prediction = predict_language("text", model).alias("found")
    return docs.select("doc_id", prediction).select("doc_id", "found.*")


def filter_identified_documents(
    docs: DataFrame,
    model: LanguageCRF,
    min_score: float = MIN_SCORE,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language scores at least `min_score` and is in `languages`, if given.

    Rows with null text or no letters are always dropped. A model with no languages cannot classify
    the remaining rows, so they are all kept.
    """
    if not model.languages:
        return docs.filter(_has_letter("text"))
    prediction_col = unique_column_name(docs, "found")
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    return (
        docs.withColumn(prediction_col, predict_language("text", model))
        .filter(
            col(prediction_col)["lang_pred"].isin(allowed_languages)
            & (col(prediction_col)["score"] >= min_score)
        )
        .drop(prediction_col)
    )


def _has_letter(text: Column | str) -> Column:
    return is_true(as_column(text).rlike(r"\p{L}"))
