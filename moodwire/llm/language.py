"""Language identification with calibrated rejection.

The classifier is trained on a bounded sample of the labelled documents. A fifth of that sample is
held out for calibration: predicted probabilities are scaled to match the observed accuracy, and
the rejection thresholds are derived from the scores of the held-out documents.
"""

from dataclasses import dataclass, replace
from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, row_number, shiftrightunsigned, xxhash64

from moodwire import storage
from moodwire.llm import subwords
from moodwire.llm.columns import make_arrow_udf, to_valid_utf8
from moodwire.operators.joins import broadcast_if_small

UNDETERMINED = "und"
CALIBRATION_STRIDE = 5
# Caps the calibrated threshold: a score this high is never rejected for low confidence.
CONFIDENCE_THRESHOLD = 0.7
# A text is out of distribution if its subword coverage is below this fraction of the calibration
# set's low-quantile coverage.
COVERAGE_MARGIN = 0.5
CALIBRATION_SCALES = 2.0 ** np.arange(-2, 4.25, 0.25)
HALF_SATURATION_COUNTS = (0, 4, 16, 64, 256)


@dataclass(frozen=True)
class LanguageModel:
    """Subword embeddings, softmax weights and calibration parameters (about 17 MB).

    Logits are multiplied by ``scale * n / (n + half_evidence)`` for a text of ``n`` subwords,
    because an average over few subwords is less reliable.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    scale: float = 1.0
    half_evidence: float = 0.0
    min_score: float = 0.0
    min_familiarity: float = 0.0

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the most likely ``lang``, its probability ``score`` and ``rejected``.

        A text is rejected if its score or subword coverage is too low, but it still gets its most
        likely language. A null text or one without letters is ``und``, scores 0 and is rejected.
        A model without languages also returns ``und`` for all other texts, without rejecting them.
        Ties are broken by language name. Long texts are not truncated. This is a column expression
        with no shuffle, so duplicate rows, empty tables and other columns pass through.
        """
        predict = partial(self._judge, subwords.build_letter_table())
        predict_udf = make_arrow_udf(
            predict, "struct<lang: string, score: double, rejected: boolean>"
        )
        return predict_udf(to_valid_utf8(text))

    def _judge(self, is_letter: np.ndarray, text: str) -> tuple[str, float, bool]:
        logits, count, coverage = self._evidence(is_letter, text)
        if not count or not self.languages:
            return UNDETERMINED, 0.0, not count
        scores = subwords.softmax(
            logits * self.scale * count / (count + self.half_evidence)
        )
        best = scores.argmax()
        rejected = scores[best] < self.min_score or coverage < self.min_familiarity
        return self.languages[best], scores[best], bool(rejected)

    def _evidence(
        self, is_letter: np.ndarray, text: str
    ) -> tuple[np.ndarray, int, float]:
        """Return a text's raw logits, subword count and coverage (fraction of known subwords)."""
        embedding_sum, count, known_count = subwords.sum_embeddings(
            text, self.embeddings, is_letter
        )
        return (
            embedding_sum @ self.output / max(count, 1),
            count,
            known_count / max(count, 1),
        )

    def calibrated(
        self, holdout_df: DataFrame, false_rejection_rate: float
    ) -> "LanguageModel":
        """Return the model calibrated on a bounded holdout set of ``text`` and ``lang`` rows."""
        logits_udf = make_arrow_udf(
            partial(self._evidence, subwords.build_letter_table()),
            "struct<logits: array<double>, count: bigint, familiarity: double>",
        )
        scored = holdout_df.select("lang", logits_udf("text").alias("seen")).select(
            "lang", "seen.*"
        )
        scored = scored.toArrow()
        if not len(scored):
            return self
        logits = np.array(scored["logits"].to_pylist())
        counts = scored["count"].to_numpy()[:, None]
        # Platt-style label smoothing keeps the scale finite when every prediction is correct.
        one_hot = np.array(scored["lang"].to_pylist())[:, None] == np.array(
            self.languages
        )
        targets = (one_hot * len(scored) + 1 / len(self.languages)) / (len(scored) + 1)

        def compute_scores(scale: float, half_saturation: float) -> np.ndarray:
            return subwords.softmax(
                logits * scale * counts / (counts + half_saturation)
            )

        def compute_loss(params: tuple[float, float]) -> float:
            return -(
                targets * np.log(compute_scores(*params) + np.finfo(float).tiny)
            ).sum()

        scale, half_saturation = min(
            product(CALIBRATION_SCALES, HALF_SATURATION_COUNTS), key=compute_loss
        )
        low_quantile = partial(np.quantile, q=false_rejection_rate, method="lower")
        return replace(
            self,
            scale=float(scale),
            half_evidence=half_saturation,
            min_score=min(
                float(low_quantile(compute_scores(scale, half_saturation).max(axis=1))),
                CONFIDENCE_THRESHOLD,
            ),
            min_familiarity=float(low_quantile(scored["familiarity"].to_numpy()))
            * COVERAGE_MARGIN,
        )


def train(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_examples: int = 10_000,
    subwords_per_example: int = 256,
    false_rejection_rate: float = 0.002,
    seed: int = 0,
) -> LanguageModel:
    """Fit and calibrate a model on at most ``max_examples`` rows, roughly balanced by language.

    Executors sample ``subwords_per_example`` subwords from across each text, so the data collected
    to the driver is bounded regardless of text length. About ``false_rejection_rate`` of
    in-distribution texts will be rejected.

    Rows with a null language or without letters are ignored, and duplicate texts count once.
    If there are no usable rows, the model has no languages.
    """
    labelled = docs.select(
        to_valid_utf8(text_col).alias("text"),
        col(lang_col).cast("string").alias("lang"),
    ).filter(col("lang").isNotNull())
    sample = storage.materialize(_sample_examples(labelled, max_examples, seed))
    sampler = partial(
        _sample_subwords, subwords_per_example, subwords.build_letter_table()
    )
    examples = (
        sample.filter(~col("held_back"))
        .select(
            "lang",
            "draw",
            make_arrow_udf(sampler, "array<int>")("text", "draw").alias("buckets"),
        )
        .toArrow()
        .sort_by([("lang", "ascending"), ("draw", "ascending")])
    )
    if not len(examples):
        zero_embeddings = np.zeros(
            (1 << subwords.BUCKET_BITS, subwords.DIMENSION), np.float32
        )
        return LanguageModel((), zero_embeddings, np.zeros((subwords.DIMENSION, 0)))
    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    buckets = np.stack(examples["buckets"].to_numpy())
    weights = subwords.fit_sgd(buckets, labels, len(languages), seed)
    model = LanguageModel(tuple(languages), *weights)
    return model.calibrated(sample.filter("held_back"), false_rejection_rate)


def _sample_examples(labelled: DataFrame, max_examples: int, seed: int) -> DataFrame:
    """Sample rows by text hash, so the result is independent of partitioning and row order."""
    lang_counts = storage.materialize(labelled.groupBy("lang").count())
    quota = max_examples / max(lang_counts.count(), 1)
    text_hash = shiftrightunsigned(xxhash64(lit(seed), "text"), 1)
    # Filtering on the approximate rank within each language preserves rare languages.
    approx_rank = col("draw") / 2.0**63 * col("count")
    candidates = labelled.withColumn("draw", text_hash).join(
        broadcast_if_small(lang_counts), "lang"
    )
    candidates = candidates.filter((approx_rank < quota) & col("text").rlike(r"\p{L}"))
    deduplicated = candidates.dropDuplicates(["lang", "draw"])
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranked = deduplicated.withColumn("rank", rank).filter(col("rank") <= quota)
    is_holdout = col("rank") % CALIBRATION_STRIDE == 0
    return ranked.select("text", "lang", "draw", is_holdout.alias("held_back"))


def _sample_subwords(
    count: int, is_letter: np.ndarray, text: str, seed: int
) -> np.ndarray:
    all_buckets = np.concatenate(list(subwords.buckets(text, is_letter)))
    return np.random.default_rng(seed).choice(all_buckets, count).astype(np.int32)
