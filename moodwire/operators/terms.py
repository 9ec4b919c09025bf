"""Headline tokenization and term-level reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    lit,
    lower,
    try_divide,
    unix_date,
    when,
)

from moodwire import storage
from moodwire.functions.analyzer import DEFAULT_LANG, Analyzer, StopLists
from moodwire.functions.sentiment import positive_share, sentiment_counts
from moodwire.functions.text import null_to_empty, remove_stop_words
from moodwire.functions.times import utc_day
from moodwire.operators.joins import broadcast_or_salted_join
from moodwire.operators.ranking import top_per_group
from moodwire.operators.titles import with_title_key

TRENDING_TERMS_PER_DAY = 20


def with_terms(headlines: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Add each title's ``tokens`` and ``terms`` (the tokens with stop words removed)."""
    tokenized = headlines.withColumn("tokens", analyzer.tokens("title"))
    return tokenized.withColumn(
        "terms", remove_stop_words(col("tokens"), analyzer.stop_words)
    )


def with_language_terms(headlines: DataFrame, stop_lists: StopLists) -> DataFrame:
    """Add ``terms`` using a language-specific analyzer, and the language used as ``stop_lang``."""
    lang = lower("lang")
    stop_lang = when(lang.isin(*stop_lists), lang).otherwise(DEFAULT_LANG)
    branches = [
        when(
            col("stop_lang") == code,
            Analyzer.for_language(stop_lists, code).terms("title"),
        )
        for code in stop_lists
    ]
    return headlines.withColumn("stop_lang", stop_lang).withColumn(
        "terms", coalesce(*branches)
    )


def sentiment_by_term(predictions: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Aggregate sentiment and count distinct sources over the titles containing each term."""
    term = explode(array_distinct(analyzer.terms("title"))).alias("term")
    return (
        predictions.select("source", "prediction", term)
        .groupBy("term", "source")
        .agg(*sentiment_counts())
        .groupBy("term")
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            count_if(col("source") != "").alias("sources"),
        )
        .select("*", positive_share())
    )


def find_trending_terms(
    headlines: DataFrame, analyzer: Analyzer, top_n: int = TRENDING_TERMS_PER_DAY
) -> DataFrame:
    """Return each day's ``top_n`` terms by day-over-day growth in distinct title count."""
    term = explode(array_distinct(analyzer.terms("title_key"))).alias("term")
    daily_counts = (
        with_title_key(headlines.filter(col("ingested_at").isNotNull()))
        .select(utc_day("ingested_at"), "title_key")
        .distinct()
        .select("utc_day", term)
        .groupBy("utc_day", "term")
        .agg(count("*").alias("titles"))
    )
    previous_day = (
        Window.partitionBy("term").orderBy(unix_date("utc_day")).rangeBetween(-1, -1)
    )
    daily_growth = daily_counts.withColumn(
        "titles_before", coalesce(F.sum("titles").over(previous_day), lit(0))
    ).withColumn("growth", (col("titles") + 1) / (col("titles_before") + 1))
    order = [desc("growth"), desc("titles"), "term"]
    return top_per_group(daily_growth, "utc_day", order, top_n, "trend_rank").select(
        "utc_day", "trend_rank", "term", "titles", "titles_before", "growth"
    )


def compute_vocabulary_coverage(
    headlines: DataFrame, examples: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """Count out-of-vocabulary terms and headlines with no known terms, by day and language."""
    vocabulary = storage.materialize(
        examples.select(explode(analyzer.terms("text")).alias("term")).distinct()
    )
    occurrences = headlines.filter(col("ingested_at").isNotNull()).select(
        "seq",
        utc_day("ingested_at"),
        null_to_empty("lang").alias("lang"),
        explode_outer(analyzer.terms("title")).alias("term"),
    )
    known_terms = vocabulary.withColumn("known", lit(True))
    headline_counts = (
        broadcast_or_salted_join(occurrences, known_terms, "term", "left")
        .groupBy("seq", "utc_day", "lang")
        .agg(count("term").alias("terms"), count("known").alias("known"))
    )
    unknown_count = F.sum(col("terms") - col("known"))
    return headline_counts.groupBy("utc_day", "lang").agg(
        count("*").alias("headlines"),
        F.sum("terms").alias("n_terms"),
        unknown_count.alias("unknown_terms"),
        try_divide(unknown_count, F.sum("terms")).alias("unknown_share"),
        count_if(col("known") == 0).alias("blind_headlines"),
    )
