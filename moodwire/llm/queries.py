"""Queries that apply the corpus operators to full stored tables with production parameters."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
    xxhash64,
)

from moodwire.llm import (
    bpe,
    embeddings,
    exact,
    extraction,
    identifiers,
    language,
    mixing,
    privacy,
    sharding,
    simhash,
    urls,
)
from moodwire.llm.columns import use_small_batches
from moodwire.sources.datasets import Dataset

DOCUMENTS = Dataset(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
    arrival_order=("doc_id",),
)
EMBEDDINGS = Dataset(
    "embeddings",
    "vec_id bigint, embedding array<float>, label int",
    arrival_order=("vec_id",),
)
PAGES = Dataset(
    "pages", "page_id bigint, url string, html string", arrival_order=("page_id",)
)

NUM_SHARDS = 8
FOLDS, HELD_OUT_FOLD = 4, 2
RANKS_FILE = "byte_bpe_50k.tiktoken"
# Each rule is (host, path, verdict).
URL_RULES = (
    ("com", "/", urls.ALLOW),
    ("example.com", "/en/", urls.BLOCK),
    ("www.example.com", "/en/", urls.ALLOW),
    ("net", "/es/", urls.BLOCK),
    ("net", "/fr/", urls.BLOCK),
)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and group (Hamming distance at most 4)."""
    docs = _read_texts(spark, data_dir)
    groups = simhash.near_duplicates(docs, shingle_words=4, max_distance=4)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy kept by exact deduplication of whitespace-normalised text."""
    return exact.find_exact_duplicates(DOCUMENTS.read(spark, data_dir))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and group within its label, at cosine similarity >= 0.93."""
    vectors = EMBEDDINGS.read(spark, data_dir)
    groups = embeddings.find_near_duplicates(
        vectors, label_col="label", min_cosine=0.93
    )
    return groups.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = _read_texts(spark, data_dir, PAGES)
    texts = pages.select(
        "page_id", "url", extraction.extract_main_text("html").alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of each document's identifiers and of the terms that could disclose them."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span.kind == kind)).cast("bigint")

    identifier_spans = F.filter("spans", lambda span: span.kind != privacy.TERM)
    return privacy.redact_pii(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in identifiers.DETECTORS),
        sha2(format_spans(identifier_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards whose row counts differ by at most one.

    The text is the shard key, so identical texts are co-located as far as capacity allows.
    """
    content = coalesce("text", lit("")).cast("binary")
    summaries = DOCUMENTS.read(spark, data_dir).select(
        "doc_id",
        (length(content).cast("bigint") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        xxhash64(content).alias("text_hash"),
    )
    return sharding.assign_shards(summaries, NUM_SHARDS, key_col="text_hash").select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three of four folds.

    Documents with a null id are never held out.
    """
    is_holdout = (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)
    docs = _read_texts(spark, data_dir)
    model = language.train(docs.filter(~is_holdout))
    return docs.withColumn("verdict", model.identify("text")).select(
        "doc_id",
        is_holdout.alias("held_out"),
        col("verdict.lang").alias("lang_pred"),
        "verdict.score",
        "verdict.rejected",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, and the matching rule from ``URL_RULES``."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.apply_url_rules(PAGES.read(spark, data_dir), rules)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mixture that downweights large sources."""
    docs = DOCUMENTS.read(spark, data_dir)
    return mixing.mix_sources(docs, mixing.compute_damped_weights(docs))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    tokens = load_tokenizer(tokenizer_dir).round_trip("text")
    encoded = (
        _read_texts(spark, data_dir)
        .withColumn("tokens", tokens)
        .select("doc_id", "tokens.*")
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def load_tokenizer(tokenizer_dir: str | None = None) -> bpe.ByteBpe:
    """Load the production tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    ranks_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.ByteBpe.from_ranks(os.path.join(ranks_dir, RANKS_FILE))


def _read_texts(
    spark: SparkSession, data_dir: str, dataset: Dataset = DOCUMENTS
) -> DataFrame:
    """Read a table for text processing in Python workers, enabling small batches."""
    use_small_batches(spark)
    return dataset.read_spread(spark, data_dir)
