"""Convert raw documents to token ids: filter by language, deduplicate, mix sources and tokenize.

Every stage takes ``(spark, docs, sf_dir)`` and processes all of ``docs`` as its only input. Stages
identify rows by all their columns, so null or duplicate ids are safe: deduplication keeps the
smallest id (nulls last) and only one of any fully identical rows. Extra columns of any name pass
through every stage except the last. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from moodwire import storage
from moodwire.llm import exact, identity, language, mixing, simhash
from moodwire.llm.columns import use_small_batches
from moodwire.llm.queries import DOCUMENTS, load_tokenizer


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language model on labelled documents and drop rejects, e.g. null or letterless text."""
    use_small_batches(spark)
    return docs.filter(~language.train(docs).identify("text")["rejected"])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences. Null text counts as empty."""
    keyed_df = identity.with_row_key(docs)
    retained_df = exact.find_exact_duplicates(keyed_df, "key", "row.text").filter(
        "kept"
    )
    return identity.join_original_rows(retained_df, keyed_df).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per SimHash cluster. Null, empty and blank texts share one cluster."""
    use_small_batches(spark)
    keyed_df = identity.with_row_key(docs)
    clusters_df = simhash.near_duplicates(
        keyed_df, "key", "row.text", shingle_words=4, max_distance=4
    )
    retained_df = clusters_df.select(col("component_id").alias("key")).distinct()
    return identity.join_original_rows(retained_df, keyed_df).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, downsampling large ones to their damped weight.

    Null is treated as its own source, and duplicate rows are counted separately.
    """
    keyed_df = identity.with_row_key(docs)
    positions_df = mixing.mix_sources(
        keyed_df, mixing.compute_damped_weights(docs), "key", "row.source"
    )
    selected_df = storage.materialize(
        positions_df.filter("selected").select("key", "position")
    )
    return (
        identity.join_original_rows(selected_df, keyed_df)
        .orderBy("position")
        .select("row.*")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether its ids decode to its text. Null text has no tokens."""
    use_small_batches(spark)
    original_bytes = coalesce("text", lit("")).cast("binary")
    return docs.withColumn("tokens", load_tokenizer().round_trip("text")).select(
        "doc_id",
        "lang",
        "source",
        "tokens.ids",
        size("tokens.ids").cast("bigint").alias("n_tokens"),
        (col("tokens.decoded") == original_bytes).alias("round_trip"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = DOCUMENTS.read_spread(spark, sf_dir)
    for _, stage in STAGES:
        docs = storage.materialize(stage(spark, docs, sf_dir))
    return docs
