"""Ingestion jobs that turn provider responses, topic messages and the queue into clean headlines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodwire import storage, tables
from moodwire.functions.times import utc_day
from moodwire.operators import health, outlets, polling, search, stories, titles
from moodwire.plans import inputs
from moodwire.sources import messages, responses
from moodwire.sources.datasets import MESSAGES, QUEUE, RESPONSES, SEARCHES
from moodwire.sources.queued import with_published_at
from moodwire.sources.responses import RESULTS_PAGE_SIZE

ARTICLE = ("title", "description", "source", "url", "published_at")


def response_articles(
    spark: SparkSession, data_dir: str, page_size: int = RESULTS_PAGE_SIZE
) -> DataFrame:
    """Flatten parseable responses from both provider schemas into one table of articles."""
    articles = responses.articles(RESPONSES.read_spread(spark, data_dir), page_size)
    return articles.select("response_id", "article_pos", *ARTICLE, "lang", "fetched_at")


def ingest_polled_headlines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    page_size: int = RESULTS_PAGE_SIZE,
) -> DataFrame:
    """Write the earliest fetched article for each title to the ``headlines`` table.

    ``ingested_at`` is the poll time, so the output does not depend on wall-clock time. Failed and
    malformed responses are written to ``failed_responses`` with the failure reason. A rerun writes
    only the day partitions changed by new or late-arriving responses.
    """
    out_dir = inputs.resolve_output_dir(spark, out_dir)
    raw_responses = RESPONSES.read_spread(spark, data_dir)
    parsed = storage.materialize(responses.parse_responses(raw_responses, page_size))
    failed = parsed.filter(col("failure").isNotNull()).drop("page")
    tables.sync_day_partitions(
        failed.select("*", utc_day("fetched_at")), f"{out_dir}/failed_responses"
    )
    pages = parsed.select("response_id", "lang", "fetched_at", "page")
    headlines = titles.deduplicate_articles(responses.explode_articles(pages)).select(
        "title_key",
        *ARTICLE,
        col("fetched_at").alias("ingested_at"),
        "lang",
        "response_id",
        "article_pos",
        utc_day("fetched_at"),
    )
    return tables.sync_day_partitions(headlines, f"{out_dir}/headlines").drop(
        tables.DAY_COLUMN
    )


def decode_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and decode the headline topic's messages, flagging corrupt ones."""
    decoded = messages.deduplicate_messages(MESSAGES.read_spread(spark, data_dir))
    return decoded.select(*messages.POSITION, *ARTICLE, "ingested_at", "corrupt")


def publish_headline_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write queued headlines as topic messages to ``outbox``, usable as a file stream source."""
    outbox_path = f"{inputs.resolve_output_dir(spark, out_dir)}/outbox"
    encoded = messages.encode(QUEUE.read_spread(spark, data_dir))
    published = tables.append_missing(encoded, outbox_path, "seq")
    return published.select(
        "seq", "topic", col("msg_value").cast("string").alias("message")
    )


def first_seen_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate queued headlines by title, keeping the earliest row and an occurrence count."""
    return titles.get_first_occurrences(
        QUEUE.read(spark, data_dir).drop("published_raw")
    )


def keyword_language_search(
    spark: SparkSession, data_dir: str, terms: str = "technology", lang: str = "en"
) -> DataFrame:
    """Return the queued headlines in the given language that contain every search term."""
    matches = search.search(QUEUE.read(spark, data_dir), terms, lang)
    return matches.select("seq", "title", "source", "url", "ingested_at", "in_title")


def newest_search_page(
    spark: SparkSession,
    data_dir: str,
    terms: str = "technology",
    lang: str = "en",
    page_size: int = search.PAGE_SIZE,
) -> DataFrame:
    """Return a page of the most recently published matches for a search, as a provider would."""
    matches = with_published_at(search.search(QUEUE.read(spark, data_dir), terms, lang))
    return search.get_latest_page(matches, page_size).select("seq", *ARTICLE)


def feed_newest_pages(
    spark: SparkSession, data_dir: str, page_size: int = search.PAGE_SIZE
) -> DataFrame:
    """Return a page of the most recently published matches for each saved search."""
    headlines = with_published_at(QUEUE.read_spread(spark, data_dir))
    pages = search.get_latest_page_per_search(
        headlines, SEARCHES.read(spark, data_dir), page_size
    )
    return pages.select("feed_id", "page_pos", "seq", "title", "source", "published_at")


def channel_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile per-title row counts across the responses, topic and queue to detect data loss."""
    return titles.count_rows_per_channel(
        {
            "poll": responses.articles(RESPONSES.read_spread(spark, data_dir)),
            "topic": messages.deduplicate_messages(MESSAGES.read(spark, data_dir)),
            "queue": QUEUE.read(spark, data_dir),
        }
    )


def poll_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed polls and blank, new and duplicate articles per feed and day."""
    return health.compute_poll_stats(RESPONSES.read_spread(spark, data_dir))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed's outages (consecutive failed polls) and when it recovered."""
    return health.find_outages(RESPONSES.read_spread(spark, data_dir))


def page_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pages with no title overlap with the previous page, a sign of possibly missed headlines."""
    return health.compute_page_overlap(RESPONSES.read_spread(spark, data_dir))


def polling_tradeoffs(
    spark: SparkSession,
    data_dir: str,
    page_sizes: tuple[int, ...] = polling.PAGE_SIZES,
    intervals: tuple[int, ...] = polling.POLL_INTERVALS_SECONDS,
) -> DataFrame:
    """Simulate title loss and delay per feed for smaller page sizes or longer poll intervals."""
    return polling.simulate_polling_settings(
        RESPONSES.read_spread(spark, data_dir), page_sizes, intervals
    )


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure redelivery, corruption and lateness for each topic partition."""
    return health.compute_partition_health(MESSAGES.read_spread(spark, data_dir))


def source_aliases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map outlet names and IDs to a canonical name in the ``source_aliases`` table for reports."""
    path = f"{inputs.resolve_output_dir(spark, out_dir)}/source_aliases"
    return tables.replace(
        outlets.resolve_source_aliases(QUEUE.read(spark, data_dir)), path
    )


def source_first_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each source reported a shared title first, and compute its mean lag."""
    return stories.first_reports(QUEUE.read(spark, data_dir))


def headline_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the title history of every article that was edited."""
    return stories.build_revision_history(QUEUE.read(spark, data_dir))


def story_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group titles linked by edits or syndication into stories."""
    return stories.group_titles_by_story(QUEUE.read(spark, data_dir))
