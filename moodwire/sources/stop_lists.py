"""Stop word lists: text analysis configuration whose size is independent of data volume."""

from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from moodwire.functions.analyzer import DEFAULT_LANG, StopLists


def load_stop_lists(
    stop_words: DataFrame, languages: Collection[str] | None = None
) -> StopLists:
    """Collect sorted stop words for ``languages`` (all if None), plus the default language."""
    if languages is not None:
        stop_words = stop_words.filter(col("lang").isin(DEFAULT_LANG, *languages))
    words_by_lang = defaultdict(set, {DEFAULT_LANG: set()})
    for lang, word in stop_words.select("lang", "word").collect():
        words_by_lang[lang].add(word)
    return {lang: tuple(sorted(words_by_lang[lang])) for lang in sorted(words_by_lang)}
