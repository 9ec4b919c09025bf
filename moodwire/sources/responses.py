"""Normalize stored provider responses in either JSON schema into one table of articles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    posexplode_outer,
    struct,
    to_json,
    transform,
    when,
)

from moodwire.functions.json import parse_object
from moodwire.functions.reuse import evaluate_once
from moodwire.functions.text import null_to_empty
from moodwire.functions.times import parse_time

# Maps the array field of each response format to its element schema.
ARTICLE_SCHEMAS = {
    "articles": "title string, description string, source struct<name string>, url string, "
    "publishedAt string",
    "results": "title string, description string, source_id string, link string, pubDate string",
}
# This provider returns ``results``, which we truncate to one page; all others return ``articles``.
RESULTS_PROVIDER = "newsdata"
RESULTS_PAGE_SIZE = 50

FIRST_ERROR_STATUS = 400


def parse_responses(
    responses: DataFrame, page_size: int = RESULTS_PAGE_SIZE
) -> DataFrame:
    """Parse responses into ``page`` and ``failure`` columns, exactly one of which is null.

    ``page`` holds the response's articles in a common schema. ``failure`` holds the failure reason:
    ``no_answer``, ``http_error`` or ``unreadable_body``. ``body`` is retained only on failure.
    A ``results`` array is truncated to its first ``page_size`` elements.
    """
    status = col("http_status")
    content = when(status < FIRST_ERROR_STATUS, _parse_body(col("body")))
    failure_reason = (
        when(status.isNull(), "no_answer")
        .when(status >= FIRST_ERROR_STATUS, "http_error")
        .when(col("content").isNull(), "unreadable_body")
    )
    columns = {
        "failure": failure_reason,
        "page": _normalize_page(col("content"), page_size),
        "body": when(col("content").isNull(), col("body")),
    }
    parsed_df = responses.withColumn("content", evaluate_once(content))
    return parsed_df.withColumns(columns).drop("content")


def explode_articles(parsed_df: DataFrame, keep_failed: bool = False) -> DataFrame:
    """Explode parsed responses into one row per article, preserving the other response columns.

    A missing publication time defaults to ``fetched_at``. With ``keep_failed``, each failed
    response is retained as a single row with null article columns.
    """
    passthrough_cols = [name for name in parsed_df.columns if name != "page"]
    exploded_df = parsed_df.select(
        *passthrough_cols, posexplode_outer("page").alias("article_pos", "article")
    )
    row_filter = col("article_pos").isNotNull()
    if keep_failed:
        row_filter |= col("failure").isNotNull()
    published_raw = col("article.time")
    published_at = when(published_raw == "", col("fetched_at")).otherwise(
        parse_time(published_raw)
    )
    return exploded_df.filter(row_filter).select(
        *passthrough_cols,
        "article_pos",
        "article.title",
        "article.description",
        "article.source",
        "article.url",
        published_at.alias("published_at"),
    )


def articles(responses: DataFrame, page_size: int = RESULTS_PAGE_SIZE) -> DataFrame:
    """Return one row per article from the responses that parse successfully."""
    return explode_articles(
        parse_responses(responses, page_size).drop("body", "failure")
    )


def _parse_body(body: Column) -> Column:
    """Parse both article arrays from ``body``, or return null if it is not a valid JSON object.

    Nearly all bodies match the declared schema and are parsed in a single pass. The rest fall back
    to per-element parsing, so one mistyped field does not invalidate the whole page.
    """
    typed_schema = ", ".join(
        f"{name} array<struct<{fields}>>" for name, fields in ARTICLE_SCHEMAS.items()
    )
    string_schema = ", ".join(f"{name} string" for name in ARTICLE_SCHEMAS)
    article_arrays = struct(
        *(_parse_elements(body, name).alias(name) for name in ARTICLE_SCHEMAS)
    )
    fallback = when(parse_object(body, string_schema).isNotNull(), article_arrays)
    return coalesce(parse_object(body, typed_schema), fallback)


def _parse_elements(body: Column, field_name: str) -> Column:
    """Parse array elements individually, via VARIANT so JSON-like strings remain strings."""
    elements = from_json(body, f"{field_name} array<variant>")[field_name]
    return transform(
        elements,
        lambda element: from_json(to_json(element), ARTICLE_SCHEMAS[field_name]),
    )


def _normalize_page(content: Column, page_size: int) -> Column:
    from_results = transform(
        F.slice(content["results"], 1, page_size),
        lambda item: _normalize_article(
            item, item["source_id"], item["link"], item["pubDate"]
        ),
    )
    from_articles = transform(
        content["articles"],
        lambda item: _normalize_article(
            item, item["source"]["name"], item["url"], item["publishedAt"]
        ),
    )
    page = when(col("provider") == RESULTS_PROVIDER, from_results).otherwise(
        from_articles
    )
    return when(content.isNotNull(), coalesce(page, array()))


def _normalize_article(
    item: Column, source: Column, url: Column, published_raw: Column
) -> Column:
    fields = {
        "title": item["title"],
        "description": item["description"],
        "source": source,
        "url": url,
        "time": published_raw,
    }
    return struct(*(null_to_empty(value).alias(name) for name, value in fields.items()))
