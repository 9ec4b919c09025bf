"""Multi-model scoring and per-language model routing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, least, lower, when

from moodwire.functions.analyzer import Analyzer, StopLists
from moodwire.functions.reuse import evaluate_once
from moodwire.model.classifier import SentimentModel, with_prediction
from moodwire.model.training import fit_concurrently, train
from moodwire.operators.evaluation import label_counts

MIN_EXAMPLES_PER_LABEL = 50

# Keyed by lowercase language. ``None`` maps to the fallback for languages without their own model.
LanguageModels = dict[str | None, SentimentModel]


def score_routed(
    df: DataFrame,
    routes: Sequence[tuple[Column, SentimentModel]],
    text_col: str = "title",
) -> DataFrame:
    """Score each row with the first model whose condition it meets, in a single scan.

    Only that model is evaluated for the row. A row that meets no condition gets null scores.
    """
    route_cases = [
        when(condition, index) for index, (condition, _) in enumerate(routes)
    ]
    # Evaluating the route separately lets the optimizer inline each model into its own branch below.
    routed = df.withColumn("_route", evaluate_once(coalesce(*route_cases)))
    branches = []
    for index, (_, model) in enumerate(routes):
        routed = model.with_margin(routed, text_col, f"_margin_{index}")
        branches.append(when(col("_route") == index, col(f"_margin_{index}")))
    margin = coalesce(*branches).alias("_margin")
    return with_prediction(routed.select(*df.columns, margin), "_margin")


def train_language_models(
    examples: DataFrame,
    stop_lists: StopLists,
    min_per_label: int = MIN_EXAMPLES_PER_LABEL,
) -> LanguageModels:
    """Train a model for each language with enough examples of both labels, plus a fallback model."""
    lang = lower("lang")
    counts = (
        examples.filter(lang.isNotNull())
        .groupBy(lang.alias("lang"))
        .agg(*label_counts())
    )
    eligible = counts.filter(least("positives", "negatives") >= min_per_label)
    languages = sorted(row["lang"] for row in eligible.collect())

    def fit(language: str | None) -> SentimentModel:
        if language is None:
            return train(examples, Analyzer.standard(stop_lists))
        return train(
            examples.filter(lang == language),
            Analyzer.for_language(stop_lists, language),
        )

    return fit_concurrently(examples.sparkSession, [None, *languages], fit)


def score_by_language(headlines: DataFrame, models: LanguageModels) -> DataFrame:
    """Score each headline with its language's model and add ``model_lang`` (null for the fallback)."""
    lang = lower("lang")
    model_langs = [language for language in models if language is not None]
    routes = [
        (col("model_lang").eqNullSafe(language), model)
        for language, model in models.items()
    ]
    return score_routed(
        headlines.withColumn("model_lang", when(lang.isin(model_langs), lang)), routes
    )
