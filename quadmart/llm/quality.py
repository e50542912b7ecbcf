"""Classify document quality by perplexity under two language models trained on trusted text.

The word model covers the full trusted vocabulary and scores out-of-vocabulary words by spelling, so
it detects text made of unusual words. The shape model reduces rarer words to their word shapes, so
it detects all-caps text, symbol runs and repetition.
"""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from quadmart.llm.frames import join_results, workspace
from quadmart.llm.kneser_ney import TrigramModel
from quadmart.llm.word_model import WordModel
from quadmart.runtime.scratch import materialize
from quadmart.runtime.session import session_settings

_FOLDS = 5
_BINS_PER_BIT = 256
_SCORE_COLUMNS = ("perplexity", "word_perplexity")
_TEXT_COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}


@dataclass(frozen=True)
class TextModel:
    """A model of frequent words and word shapes, and a full-vocabulary model of the same corpus."""

    shapes: TrigramModel
    words: WordModel

    @classmethod
    def fit(cls, documents: DataFrame, words_per_language: int) -> "TextModel":
        shape_model = TrigramModel.fit(documents, words_per_language)
        return cls(shape_model, WordModel.fit(documents, shape_model))

    def perplexities(self, documents: DataFrame, key: Column) -> DataFrame:
        """Return ``perplexity`` (shape model) and ``word_perplexity`` for each ``key``."""
        with workspace(documents.sparkSession):
            shape_scores = self.shapes.perplexities(documents, key)
            return materialize(
                shape_scores.join(self.words.perplexities(documents, key), "key")
            )


@dataclass(frozen=True)
class QualityClassifier:
    """A text model with per-language maximum thresholds for both perplexity scores."""

    model: TextModel
    thresholds: dict[str, float]
    word_thresholds: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        trusted_df: DataFrame,
        *,
        quantile: float = 0.99,
        tolerance: float = 2.0,
        words_per_language: int = 8_000,
    ) -> "QualityClassifier":
        """Fit on ``text`` and ``lang`` of ``trusted_df``, treating null as a separate language.

        Perplexity is biased low on training data, so the model is trained on 80% of the texts. Each
        language's threshold is ``tolerance`` times the ``quantile`` of the held-out perplexities.
        Duplicate texts land in the same split. ``words_per_language`` caps the vocabulary of the
        shape model; the word model's vocabulary is unbounded.
        """
        with workspace(trusted_df.sparkSession) as scratch:
            fold = pmod(xxhash64("text"), lit(_FOLDS)).alias("fold")
            key = monotonically_increasing_id().alias("key")
            with session_settings(trusted_df.sparkSession, _TEXT_COMPRESSION_SETTINGS):
                texts = scratch.keep(
                    trusted_df.select(key, fold, _language().alias("lang"), "text")
                )
            model = TextModel.fit(texts.filter("fold > 0"), words_per_language)
            held_out = texts.filter("fold = 0")
            scores = model.perplexities(held_out, col("key"))
            scores = scores.join(held_out.select("key", "lang"), "key")
            quantiles = [
                _approx_quantiles(scores, score_col, quantile)
                for score_col in _SCORE_COLUMNS
            ]
        return cls(
            model,
            *(
                {lang: tolerance * value for lang, value in by_lang.items()}
                for by_lang in quantiles
            ),
        )

    def judge(self, documents: DataFrame) -> DataFrame:
        """Add both perplexities, their thresholds and a ``keep`` flag to each row of ``documents``.

        A text is rejected if its ``perplexity`` exceeds ``threshold`` or its ``word_perplexity``
        exceeds ``word_threshold``.

        Texts are scored in full, and thresholds are inclusive. Text that is null or has no words
        gets a null perplexity and is rejected. Languages that lack the trusted text for a threshold
        skip the threshold check. Each row is scored on its own text, even if its ``doc_id`` is null
        or duplicated, so duplicate rows get equal scores. Other columns pass through unless they
        collide with one of the five output columns. Empty input produces empty output.
        """
        key = _scoring_key(documents)
        texts = documents.select("doc_id", _language().alias("lang"), "text")
        scores = self.model.perplexities(texts, key)
        thresholds = [
            _threshold_by_language(self.thresholds),
            _threshold_by_language(self.word_thresholds),
        ]
        has_words = coalesce(col("text").rlike(r"\S"), lit(False))
        scored = join_results(documents.withColumn("keep", has_words), key, scores)
        keep = col("keep")
        for score_col, threshold in zip(_SCORE_COLUMNS, thresholds):
            keep &= coalesce(col(score_col) <= threshold, lit(True))
        return scored.withColumns(
            {"threshold": thresholds[0], "word_threshold": thresholds[1], "keep": keep}
        )


def _threshold_by_language(thresholds: dict[str, float]) -> Column:
    cases = [
        when(_language() == lang, threshold) for lang, threshold in thresholds.items()
    ]
    return coalesce(*cases, lit(None).cast("double"))


def _language() -> Column:
    return coalesce("lang", lit(""))


def _scoring_key(documents: DataFrame) -> Column:
    """Return an integer join key: ``doc_id`` if it is unique and non-null, otherwise a row hash.

    The key is shuffled with every trigram, and ids compress far better than hashes.
    """
    doc_id = col("doc_id").cast("long")
    (is_unique,) = documents.agg(count_distinct(doc_id) == count("*")).first()
    return doc_id if is_unique else xxhash64(doc_id, _language(), "text")


def _approx_quantiles(
    scores: DataFrame, score_col: str, quantile: float
) -> dict[str, float]:
    """Estimate each language's quantile from a bounded histogram, rounding up by less than 0.3%."""
    log_bucket = (ceil(log2(score_col) * _BINS_PER_BIT) / _BINS_PER_BIT).alias("level")
    lang_window = Window.partitionBy("lang")
    cdf = F.sum("count").over(lang_window.orderBy("level")) / F.sum("count").over(
        lang_window
    )
    histogram = scores.groupBy("lang", log_bucket).count().withColumn("share", cdf)
    upper_tail = histogram.filter(col("share") >= quantile).groupBy("lang")
    return dict(upper_tail.agg(F.pow(lit(2), F.min("level"))).collect())
