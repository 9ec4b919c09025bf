"""The input tables and their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Dataset:
    """An input dataset that can be read as a batch table or a file stream."""

    name: str
    schema: str
    arrival_order: tuple[str, ...] = ()
    key_scope: tuple[str, ...] = ()

    @property
    def key(self) -> tuple[str, ...]:
        """The columns that form the deduplication key."""
        return (*self.key_scope, *self.arrival_order)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the Parquet file or directory at ``<data_dir>/<name>.parquet``."""
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")

    def read_spread(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with enough partitions for expensive per-row work like parsing or scoring.

        Repartition to the default parallelism if the scan would use fewer than half the cores.
        Larger tables are returned without a shuffle.
        """
        df = self.read(spark, data_dir)
        parallelism = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() * 2 >= parallelism:
            return df
        return df.repartition(parallelism, *self.arrival_order)

    def watch(
        self,
        spark: SparkSession,
        inbox: str,
        file_format: str = "parquet",
        **options: str,
    ) -> DataFrame:
        """Stream files arriving in ``inbox`` and its subdirectories.

        ``options`` are passed to Spark's file source, e.g. ``maxFilesPerTrigger``.
        """
        reader = spark.readStream.schema(self.schema).options(
            recursiveFileLookup=True, **options
        )
        return reader.format(file_format).load(inbox)


QUEUE = Dataset(
    "queued_headlines",
    "seq bigint, title string, description string, source string, url string, "
    "published_raw string, ingested_at timestamp, lang string",
    arrival_order=("seq",),
)
RESPONSES = Dataset(
    "feed_responses",
    "response_id bigint, feed_id bigint, provider string, lang string, fetched_at timestamp, "
    "http_status int, body string",
    arrival_order=("response_id",),
)
MESSAGES = Dataset(
    "topic_messages",
    "msg_offset bigint, topic string, msg_partition int, broker_ts timestamp, "
    "msg_key binary, msg_value binary",
    arrival_order=("broker_ts", "msg_partition", "msg_offset"),
    key_scope=("topic",),
)
LABELLED = Dataset(
    "labelled_headlines",
    "example_id bigint, text string, label_str string, lang string, labelled_at timestamp",
    arrival_order=("example_id",),
)
PREDICTIONS = Dataset(
    "stored_predictions",
    "seq bigint, title string, source string, url string, prob array<double>, prediction int, "
    "published_at timestamp, ingested_at timestamp",
    arrival_order=("seq",),
)
SEARCHES = Dataset("poll_feeds", "feed_id bigint, search_terms string, lang string")
STOP_WORDS = Dataset("stop_words", "word string, lang string")
