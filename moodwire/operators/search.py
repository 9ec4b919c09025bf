"""Keyword search. A headline matches if it contains every query token, in any order."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_max,
    col,
    concat,
    concat_ws,
    desc,
    desc_nulls_last,
    explode,
    explode_outer,
    length,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
)

from moodwire.functions.text import ASCII_TOKEN_PATTERN, has_token, tokens
from moodwire.operators.joins import broadcast_if_small
from moodwire.operators.ranking import top_per_group

PAGE_SIZE = 50
# A search with no tokens is replicated across this many salted join keys; each headline probes one.
WILDCARD_SALT_BUCKETS = 256


def matches_search(terms: str | None = None, lang: str | None = None) -> Column:
    """Check that a headline is in ``lang`` and has each of ``terms`` in its title or description.

    Either condition is skipped if its argument is ``None``.
    """
    condition = lit(True) if lang is None else col("lang") == lang
    for token in _tokenize_query(terms):
        condition &= has_token("title", token) | has_token("description", token)
    return condition


def search(
    headlines: DataFrame, terms: str | None = None, lang: str | None = None
) -> DataFrame:
    """Filter headlines by ``matches_search``. ``in_title`` flags matches on the title alone."""
    in_title = lit(True)
    for token in _tokenize_query(terms):
        in_title &= has_token("title", token)
    return headlines.filter(matches_search(terms, lang)).withColumn(
        "in_title", in_title
    )


def get_latest_page(headlines: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return the most recently published headlines."""
    return headlines.orderBy(*_newest_first()).limit(page_size)


def get_latest_page_per_search(
    headlines: DataFrame, searches: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the most recently published matches for each saved search, ranked by ``page_pos``."""
    matched = match_saved_searches(headlines, searches)
    return top_per_group(matched, "feed_id", _newest_first(), page_size, "page_pos")


def match_saved_searches(
    headlines: DataFrame, searches: DataFrame, exempt: Column | None = None
) -> DataFrame:
    """Return one row per headline and matching saved search (``feed_id``). Supports streaming.

    Rows where ``exempt`` is true bypass matching and are emitted once with a null ``feed_id``.
    """
    queries = searches.select(
        "feed_id",
        col("lang").alias("feed_lang"),
        tokens("search_terms").alias("needed"),
    )
    wildcard = _wildcard_token(
        pmod(F.hash("title", "ingested_at"), lit(WILDCARD_SALT_BUCKETS))
    )
    probe_keys = array_append(col("held"), wildcard)
    matched = _join_searches(
        headlines, concat_ws(" ", "title", "description"), probe_keys, queries, exempt
    )
    lang_matches = col("feed_lang").isNull() | (col("feed_lang") == col("lang"))
    return matched.filter(lang_matches).drop("feed_lang")


def match_searches_by_title(headlines: DataFrame, searches: DataFrame) -> DataFrame:
    """Return one row per headline and saved search (``feed_id``) whose tokens are all in the title.

    Language is ignored, and a search with no tokens matches nothing. Supports streaming.
    """
    queries = searches.select("feed_id", tokens("search_terms").alias("needed"))
    queries = queries.filter(size("needed") > 0)
    return _join_searches(headlines, col("title"), col("held"), queries)


def _join_searches(
    headlines: DataFrame,
    text: Column,
    probe_keys: Column,
    searches: DataFrame,
    exempt: Column | None = None,
) -> DataFrame:
    """Join headlines to the searches whose ``needed`` tokens all occur in ``text``.

    Each search is indexed by its longest token, usually the most selective. Joining on
    ``probe_keys`` compares each headline only with searches it could match. ``probe_keys`` may
    reference ``held``, the distinct tokens of ``text``.
    """
    by_length = transform(
        "needed", lambda token: struct(length(token), token.alias("token"))
    )
    index_keys = when(
        size("needed") > 0, array(array_max(by_length)["token"])
    ).otherwise(
        transform(sequence(lit(0), lit(WILDCARD_SALT_BUCKETS - 1)), _wildcard_token)
    )
    search_index = broadcast_if_small(
        searches.withColumn("anchor", explode(index_keys))
    )
    is_match = size(array_except("needed", "held")) == 0
    if exempt is not None:
        probe_keys = when(exempt, array(lit(""))).otherwise(probe_keys)
        is_match = is_match | exempt
    return (
        headlines.withColumn("held", array_distinct(tokens(text)))
        .withColumn("anchor", explode_outer(probe_keys))
        .join(search_index, "anchor", "inner" if exempt is None else "left")
        .filter(is_match)
        .drop("anchor", "held", "needed")
    )


def _wildcard_token(number: Column) -> Column:
    return concat(lit("*"), number.cast("string"))


def _tokenize_query(terms: str | None) -> list[str]:
    return re.findall(ASCII_TOKEN_PATTERN, (terms or "").lower(), re.ASCII)


def _newest_first() -> list[Column]:
    return [desc_nulls_last("published_at"), desc("seq")]
