"""Text expressions for title normalization, tokenization and term extraction."""

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    btrim,
    call_function,
    coalesce,
    concat,
    exists,
    expr,
    get,
    least,
    lit,
    lower,
    regexp_extract_all,
    transform,
    when,
)

from moodwire.functions.reuse import bind_once

# The 29 Unicode whitespace characters; the highest code point is the ideographic space.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3000 + 1))))

# In Spark regexes, a word character is an ASCII letter, digit or underscore.
ASCII_TOKEN_PATTERN = r"\w+"
UNICODE_TOKEN_PATTERN = r"[\p{L}\p{M}\p{Nd}_]+"


def stripped(text: Column | str) -> Column:
    """Strip leading and trailing whitespace. Spark's ``trim`` removes only plain spaces."""
    return btrim(text, lit(WHITESPACE))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def is_blank(text: Column | str) -> Column:
    """Return whether ``text`` is null, empty or whitespace-only. The result is never null."""
    return stripped(null_to_empty(text)) == ""


def tokens(text: Column | str, pattern: str = ASCII_TOKEN_PATTERN) -> Column:
    """Extract matches of ``pattern`` from the lowercased text, in order. Null yields no tokens."""
    return regexp_extract_all(lower(null_to_empty(text)), lit(pattern), 0)


def has_token(text: Column | str, token: str) -> Column:
    """Return whether ``token`` is one of the text's ASCII tokens. Much cheaper than tokenizing."""
    lowercased = lower(null_to_empty(text))
    return lowercased.contains(token) & lowercased.rlike(
        rf"(?<!\w){re.escape(token)}(?!\w)"
    )


def remove_stop_words(words: Column, stop_words: Collection[str]) -> Column:
    """Remove stop words from ``words``. Unlike ``array_except``, this preserves duplicates."""
    if not stop_words:
        return words
    # A SQL string sends the list to the JVM in one call instead of several calls per word.
    stop_words_sql = ", ".join(map(_to_sql_literal, stop_words))
    return call_function(
        "filter", words, expr(f"word -> word NOT IN ({stop_words_sql})")
    )


def mark_negated(words: Column, negators: Collection[str], window_size: int) -> Column:
    """Add a ``!`` prefix to each word that follows a negator within ``window_size`` positions."""

    def mark_words(all_words: Column) -> Column:
        def mark_word(word: Column, index: Column) -> Column:
            length = least(index, lit(window_size))
            preceding_words = F.slice(all_words, index - length + 1, length)
            is_negated = exists(preceding_words, lambda x: x.isin(*negators))
            return when(is_negated, concat(lit("!"), word)).otherwise(word)

        return transform(all_words, mark_word)

    return bind_once(words, mark_words)


def append_bigrams(words: Column) -> Column:
    """Return ``words`` followed by their space-joined bigrams."""

    def concat_bigrams(unigrams: Column) -> Column:
        bigrams = transform(
            unigrams,
            lambda word, index: concat(word, lit(" "), get(unigrams, index + 1)),
        )
        return concat(unigrams, array_compact(bigrams))

    return bind_once(words, concat_bigrams)


def _to_sql_literal(word: str) -> str:
    """Quote ``word`` as a SQL literal. Escaping braces keeps Spark from expanding ``${...}``."""
    escaped = re.sub(r"(['\\{])", r"\\\1", word)
    return f"'{escaped}'"
