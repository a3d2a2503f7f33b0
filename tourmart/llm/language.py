"""Language identification with one Kneser-Ney character model per language.

Each text is assigned the language whose model gives the lowest cross-entropy (bits per character).
It is rejected if that cross-entropy is higher than that of nearly all held-out labelled texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    percentile,
    when,
)

from tourmart.llm.batches import (
    apply_arrow_udf,
    limit_arrow_batch_size,
    to_struct_array,
    iter_batch_slices,
)
from tourmart.llm.columns import hash_uniform, unique_column_name, whole_text
from tourmart.llm.kneser_ney import (
    Grams,
    Model,
    estimate,
    surprisal,
    build_word_character_mask,
)
from tourmart.operators.ranking import top_per_group
from tourmart.operators.sizing import repartition_small_input
from tourmart.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000

_CALIBRATION_FRACTION = 0.2
_MIN_CALIBRATION_TEXTS = 20
# Always accept texts within this margin of the language's median, even if labelled data is uniform.
_MIN_MARGIN_BITS = 1.0


@dataclass(frozen=True)
class LanguageModels:
    """Broadcast per-language models and their cross-entropy rejection thresholds."""

    order: int
    in_word: Broadcast
    models: Broadcast
    limits: dict[str, float]


def fit_languages(
    labelled_docs: DataFrame,
    order: int = 4,
    texts_per_language: int = 5_000,
    max_ngrams: int = 2_000_000,
    false_rejection_rate: float = 0.005,
) -> LanguageModels:
    """Fit language models on the ``text`` and ``lang`` of labelled rows that contain a letter.

    About ``texts_per_language`` full texts per language are sampled by hash and deduplicated. To
    bound the broadcast size, a budget of ``max_ngrams`` highest-order n-grams is split evenly
    across the models, each keeping its most frequent. Thresholds are calibrated to reject about
    ``false_rejection_rate`` of the labelled texts; none are set below roughly a hundred texts.
    """
    sc = labelled_docs.sparkSession.sparkContext
    word_char_mask = sc.broadcast(build_word_character_mask())
    labelled_texts = labelled_docs.filter(col("lang").isNotNull()).select(
        "lang", whole_text().alias("text")
    )
    language_counts = materialize(labelled_texts.groupBy("lang").count(), "languages")
    num_languages = language_counts.count()
    if num_languages > MAX_LANGUAGES:
        raise ValueError(
            f"lang has {num_languages} values; at most {MAX_LANGUAGES} can be learned"
        )

    is_sampled = hash_uniform("text") * col("count") < texts_per_language
    sampled_texts = labelled_texts.join(broadcast(language_counts), "lang").filter(
        is_sampled & _has_letter()
    )
    is_holdout = hash_uniform("text", "lang") < _CALIBRATION_FRACTION
    sample = (
        sampled_texts.select("lang", "text")
        .distinct()
        .withColumn("withheld", is_holdout)
    )
    sample = repartition_small_input(materialize(sample, "language-sample"))

    counts = _count_ngrams(sample, order, word_char_mask)
    frequency_order = [desc("total"), asc("gram")]
    counts = top_per_group(
        counts, ["lang"], frequency_order, max_ngrams // max(num_languages, 1)
    ).toArrow()
    calibration_models = LanguageModels(
        order, word_char_mask, sc.broadcast(_fit_models(counts, "fitted", order)), {}
    )
    thresholds = _calibrate_thresholds(
        sample.filter("withheld"), calibration_models, false_rejection_rate
    )
    return LanguageModels(
        order,
        word_char_mask,
        sc.broadcast(_fit_models(counts, "total", order)),
        thresholds,
    )


def identify_languages(docs: DataFrame, language_models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected``, based only on ``text``.

    ``score`` is the predicted language's confidence from 0 to 1, normalized over all languages.
    Ties go to the language that sorts first. Texts that are null or have no letters are labelled
    ``und`` with score 0 and rejected. If no models were fitted, all other texts are also ``und``
    but not rejected. Rows are scored independently, so null ids and duplicate rows are safe.
    """
    temp_col = unique_column_name(docs, "best")
    prediction = col(temp_col)
    has_letter = _has_letter()
    scored = repartition_small_input(docs).withColumn(
        temp_col, _predict_language(language_models)
    )
    return scored.withColumns(
        {
            "lang_pred": when(has_letter, prediction["lang"]).otherwise(UNDETERMINED),
            "score": when(has_letter, prediction["score"]).otherwise(0.0),
            "cross_entropy": when(has_letter, prediction["bits"]),
            "rejected": ~has_letter | prediction["rejected"],
        }
    ).drop(temp_col)


def drop_unidentified(docs: DataFrame, language_models: LanguageModels) -> DataFrame:
    """Filter out rows that ``identify_languages`` would reject, leaving the rest unchanged."""
    return (
        repartition_small_input(docs)
        .filter(_has_letter())
        .filter(~_predict_language(language_models)["rejected"])
    )


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def _count_ngrams(
    sample: DataFrame, order: int, word_char_mask: Broadcast
) -> DataFrame:
    """Count n-grams per language, in all texts (``total``) and without the holdout (``fitted``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = (
                pa.table(batch)
                .group_by(["lang", "withheld"])
                .aggregate([("text", "list")])
            )
            for lang, is_holdout, texts in zip(
                *groups.select(["lang", "withheld", "text_list"])
            ):
                for (chunk,) in iter_batch_slices([texts.values]):
                    ngrams = Grams.of(chunk, order, word_char_mask.value)
                    num_rows = len(ngrams.distinct)
                    columns = {
                        "lang": pa.repeat(lang, num_rows),
                        "withheld": pa.repeat(is_holdout, num_rows),
                        "gram": pa.array(
                            [ngram.tobytes() for ngram in ngrams.distinct], pa.binary()
                        ),
                        "n": np.bincount(ngrams.codes, minlength=num_rows),
                    }
                    yield pa.record_batch(columns)

    limit_arrow_batch_size(sample.sparkSession)
    partial_counts = sample.mapInArrow(
        count_partition, "lang string, withheld boolean, gram binary, n bigint"
    )
    training_count = when(col("withheld"), 0).otherwise(col("n"))
    return partial_counts.groupBy("lang", "gram").agg(
        F.sum("n").alias("total"), F.sum(training_count).alias("fitted")
    )


def _fit_models(counts: pa.Table, count_col: str, order: int) -> dict[str, Model]:
    counts = counts.filter(pc.field(count_col) > 0)
    models = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.field("lang") == lang)
        ngrams = np.frombuffer(
            b"".join(lang_counts["gram"].to_pylist()), "<u4"
        ).reshape(-1, order)
        models[lang] = estimate(ngrams, lang_counts[count_col].to_numpy())
    return models


def _calibrate_thresholds(
    holdout: DataFrame, language_models: LanguageModels, rejection_rate: float
) -> dict[str, float]:
    """Return each language's median cross-entropy plus a shared margin for ``rejection_rate``."""
    scored = holdout.select(_predict_language(language_models).alias("best")).select(
        "best.lang", "best.bits"
    )
    scored = materialize(scored.dropna(), "calibration")
    if scored.count() < _MIN_CALIBRATION_TEXTS:
        return {}
    medians = scored.groupBy("lang").agg(F.median("bits").alias("median"))
    residual_quantile = percentile(col("bits") - col("median"), 1 - rejection_rate)
    margin = max(
        scored.join(medians, "lang").agg(residual_quantile).first()[0], _MIN_MARGIN_BITS
    )
    return {lang: median + margin for lang, median in medians.collect()}


def _predict_language(language_models: LanguageModels) -> Column:
    def predict_batch(texts: pa.Array) -> pa.Array | list:
        models = language_models.models.value
        if not models:
            return [(UNDETERMINED, 0.0, None, False)] * len(texts)
        ngrams = Grams.of(texts, language_models.order, language_models.in_word.value)
        cross_entropy = np.array(
            [
                ngrams.mean_per_text(surprisal(model, ngrams.distinct))
                for model in models.values()
            ]
        )
        best_indices = cross_entropy.argmin(axis=0)
        min_cross_entropy = cross_entropy.min(axis=0)
        # Adjacent characters are highly correlated, so scale by sqrt(length) rather than length.
        odds = np.exp2((min_cross_entropy - cross_entropy) * np.sqrt(ngrams.lengths))
        thresholds = np.array(
            [language_models.limits.get(lang, math.inf) for lang in models]
        )
        return to_struct_array(
            lang=pa.array(list(models)).take(best_indices),
            score=1 / odds.sum(axis=0),
            bits=min_cross_entropy,
            rejected=min_cross_entropy > thresholds[best_indices],
        )

    return apply_arrow_udf(
        predict_batch,
        "lang string, score double, bits double, rejected boolean",
        whole_text(),
    )
