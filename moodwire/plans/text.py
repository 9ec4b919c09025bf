"""Jobs for headline tokenization, feature extraction and term statistics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, size

from moodwire.model import features
from moodwire.operators import sketches, terms
from moodwire.plans import inputs
from moodwire.sources.datasets import QUEUE


def headline_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's tokens and the terms remaining after stop word removal."""
    queue = QUEUE.read_spread(spark, data_dir)
    return terms.with_terms(queue, inputs.analyzer(spark, data_dir)).select(
        "seq",
        _join_words("tokens"),
        _join_words("terms"),
        _count_words("tokens"),
        _count_words("terms"),
    )


def language_aware_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each title into Unicode words and remove language-specific stop words."""
    stop_lists = inputs.read_stop_lists(spark, data_dir)
    terms_df = terms.with_language_terms(QUEUE.read_spread(spark, data_dir), stop_lists)
    return terms_df.select(
        "seq", "stop_lang", _join_words("terms"), _count_words("terms")
    )


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each title's terms per hash bucket."""
    queue = QUEUE.read_spread(spark, data_dir)
    counts = features.term_counts(queue, inputs.analyzer(spark, data_dir))
    return counts.select("seq", "bucket", "term_count")


def bucket_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each bucket's inverse document frequency on the labelled corpus."""
    return features.idf_table(
        inputs.examples(spark, data_dir), inputs.analyzer(spark, data_dir)
    )


def headline_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the classifier's TF-IDF features for queued titles, fitting IDF on the corpus."""
    queue = QUEUE.read_spread(spark, data_dir)
    examples = inputs.examples(spark, data_dir)
    tfidf_df = features.tfidf(queue, examples, inputs.analyzer(spark, data_dir))
    return tfidf_df.select("seq", "bucket", "tfidf")


def bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hash collisions, where distinct training terms share a bucket and its weight."""
    return features.find_hash_collisions(
        inputs.examples(spark, data_dir), inputs.analyzer(spark, data_dir)
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the out-of-vocabulary rate of incoming titles by day and language."""
    queue = QUEUE.read_spread(spark, data_dir)
    examples = inputs.examples(spark, data_dir)
    return terms.compute_vocabulary_coverage(
        queue, examples, inputs.analyzer(spark, data_dir)
    )


def term_sentiment(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Aggregate sentiment per term over the headlines that contain it."""
    predictions = inputs.read_predictions(spark, data_dir, table)
    return terms.sentiment_by_term(predictions, inputs.analyzer(spark, data_dir))


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 20 terms by day-over-day growth."""
    return terms.find_trending_terms(
        QUEUE.read(spark, data_dir), inputs.analyzer(spark, data_dir)
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent terms with a sketch to identify stop word candidates."""
    queue = QUEUE.read_spread(spark, data_dir)
    return sketches.estimate_frequent_terms(queue, inputs.analyzer(spark, data_dir))


def _join_words(words: str) -> Column:
    return array_join(words, " ").alias(words)


def _count_words(words: str) -> Column:
    return size(words).alias(f"n_{words}")
