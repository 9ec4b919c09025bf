"""A fitted classifier: scoring, explaining, saving and loading."""

import dataclasses
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import SparseVector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, col, count, exp, explode, lit

from moodwire import storage
from moodwire.functions.analyzer import Analyzer
from moodwire.functions.sentiment import LABELS, predicted_class
from moodwire.model import features

BUCKET_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "doc_freq": pa.int64(),
        "idf": pa.float64(),
        "weight": pa.float64(),
    }
)
ANALYZER_TYPE = pa.struct(
    {
        "stop_words": pa.list_(pa.string()),
        "pattern": pa.string(),
        "word_order": pa.bool_(),
    }
)
SAVED_SCHEMA = pa.schema(
    {
        "labels": pa.list_(pa.string()),
        "n_buckets": pa.int32(),
        "analyzer": ANALYZER_TYPE,
        "n_docs": pa.int64(),
        "intercept": pa.float64(),
        "buckets": pa.list_(pa.struct(BUCKET_SCHEMA)),
    }
)


@dataclass(frozen=True)
class SentimentModel:
    """The fitted state needed for scoring. Its size is independent of the corpus size.

    ``buckets`` follows ``BUCKET_SCHEMA`` and has one row per bucket seen in training, in ascending
    order. Each ``weight`` applies to the bucket's term count times its ``idf``.
    """

    analyzer: Analyzer
    n_docs: int
    intercept: float
    buckets: pa.Table

    def score(self, df: DataFrame, text_col: str = "title") -> DataFrame:
        """Add ``prob`` and ``prediction``, in batch or streaming. Null text is scored as empty."""
        return with_prediction(self.with_margin(df, text_col, "_margin"), "_margin")

    def with_margin(self, df: DataFrame, text_col: str, output_col: str) -> DataFrame:
        """Add the log odds of the positive class, without a shuffle and without leaving the JVM."""
        term_weights = (
            self.buckets["idf"].to_numpy() * self.buckets["weight"].to_numpy()
        )
        scaler = ElementwiseProduct(
            scalingVec=SparseVector(
                features.NUM_BUCKETS, self.buckets["bucket"].to_numpy(), term_weights
            ),
            inputCol="_counts",
            outputCol="_parts",
        )
        vectorized = features.with_count_vector(
            df, self.analyzer.terms(text_col), "_counts"
        )
        _, contributions = features.entries("_parts")
        margin = aggregate(contributions, lit(self.intercept), lambda acc, x: acc + x)
        return (
            scaler.transform(vectorized)
            .withColumn(output_col, margin)
            .drop("_counts", "_parts")
        )

    def explain(self, headlines: DataFrame) -> DataFrame:
        """Return the lexicographically first term and score contribution per ``seq`` and bucket.

        Headlines are repartitioned once, before they are split into terms, so the aggregation and
        the window need no further shuffle.
        """
        term = explode(self.analyzer.terms("title")).alias("term")
        terms = headlines.select("seq", "title").repartition("seq").select("seq", term)
        counts = (
            features.with_bucket(terms)
            .groupBy("seq", "bucket")
            .agg(F.min("term").alias("term"), count("*").alias("term_count"))
        )
        margin = col("intercept") + F.sum("contribution").over(
            Window.partitionBy("seq")
        )
        return (
            features.with_tfidf(
                counts, self.bucket_table(headlines.sparkSession), self.n_docs
            )
            .select("seq", "bucket", "term", "tfidf", "weight")
            .fillna(0.0, "weight")
            .withColumn("contribution", col("tfidf") * col("weight"))
            .withColumn("intercept", lit(self.intercept))
            .withColumn("p_positive", _logistic(margin))
        )

    def named_weights(self, examples: DataFrame) -> DataFrame:
        """Return each bucket's weight and lexicographically first training term.

        Bucket -1 holds the intercept.
        """
        spark = examples.sparkSession
        vocabulary = features.build_vocabulary(examples, self.analyzer)
        bucket_terms = vocabulary.groupBy("bucket").agg(F.min("term").alias("term"))
        weights = bucket_terms.join(self.bucket_table(spark), "bucket").select(
            "bucket", "term", "weight"
        )
        intercept = spark.range(1).select(lit(-1), lit(None), lit(self.intercept))
        return weights.union(intercept)

    def bucket_table(self, spark: SparkSession) -> DataFrame:
        """Return ``buckets`` as a DataFrame."""
        return spark.createDataFrame(self.buckets)

    def save(self, spark: SparkSession, folder: str, **metadata: Column) -> None:
        """Write the model as a new version in ``folder``: one Parquet row plus ``metadata`` columns."""
        row = {
            "labels": LABELS,
            "n_buckets": features.NUM_BUCKETS,
            "analyzer": dataclasses.asdict(self.analyzer),
            "n_docs": self.n_docs,
            "intercept": self.intercept,
            "buckets": self.buckets.to_pylist(),
        }
        model_df = spark.createDataFrame(pa.Table.from_pylist([row], SAVED_SCHEMA))
        storage.write_new_parquet(
            model_df.withColumns(metadata), storage.next_version_path(spark, folder)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SentimentModel":
        """Load the latest complete version. Raise if its labels or bucket count are incompatible."""
        version = storage.get_latest_version(spark, folder)
        if version is None:
            raise FileNotFoundError(f"{folder} holds no finished model")
        (row,) = spark.read.parquet(version).toArrow().to_pylist()
        if (tuple(row["labels"]), row["n_buckets"]) != (LABELS, features.NUM_BUCKETS):
            raise ValueError(
                f"the model in {folder} has other labels or buckets than this version"
            )
        settings = {
            **row["analyzer"],
            "stop_words": tuple(row["analyzer"]["stop_words"]),
        }
        buckets = pa.Table.from_pylist(row["buckets"], BUCKET_SCHEMA)
        return cls(Analyzer(**settings), row["n_docs"], row["intercept"], buckets)


def load_or_train(
    spark: SparkSession, folder: str, train_fn: Callable[[], SentimentModel]
) -> SentimentModel:
    """Load the model saved in ``folder``. If there is none, call ``train_fn`` and save its result."""
    if storage.get_latest_version(spark, folder):
        return SentimentModel.load(spark, folder)
    model = train_fn()
    model.save(spark, folder)
    return model


def with_prediction(df: DataFrame, margin_col: str) -> DataFrame:
    """Replace the log odds in ``margin_col`` with ``prob`` and ``prediction``."""
    score = col(margin_col)
    columns = {"prob": array(1 - score, score), "prediction": predicted_class(score)}
    return (
        df.withColumn(margin_col, _logistic(score))
        .withColumns(columns)
        .drop(margin_col)
    )


def _logistic(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))
