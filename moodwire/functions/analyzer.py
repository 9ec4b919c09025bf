"""Convert text into the terms used as model features."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column

from moodwire.functions import text as words

# Stop words keyed by language. Always includes the default language.
StopLists = Mapping[str, tuple[str, ...]]
DEFAULT_LANG = "en"

# Negation words in English, German, Spanish and French. "t" is the last token of contractions
# such as "didn't".
NEGATORS = ("not", "no", "never", "t", "nicht", "kein", "keine", "nunca", "ne", "pas")
NEGATION_WINDOW = 2


@dataclass(frozen=True)
class Analyzer:
    """Tokenizes text and removes stop words. A model keeps the analyzer it was trained with.

    If ``word_order`` is set, it also marks negated words and adds bigrams.
    """

    stop_words: tuple[str, ...] = ()
    pattern: str = words.ASCII_TOKEN_PATTERN
    word_order: bool = False

    @classmethod
    def standard(cls, stop_lists: StopLists) -> "Analyzer":
        """Create an ASCII analyzer that uses English stop words regardless of the text's language."""
        return cls(stop_lists[DEFAULT_LANG])

    @classmethod
    def for_language(cls, stop_lists: StopLists, lang: str) -> "Analyzer":
        """Create a Unicode analyzer with the stop words for ``lang``, falling back to English."""
        return cls(
            stop_lists.get(lang, stop_lists[DEFAULT_LANG]), words.UNICODE_TOKEN_PATTERN
        )

    def tokens(self, text: Column | str) -> Column:
        """Return all tokens of ``text`` in order."""
        return words.tokens(text, self.pattern)

    def terms(self, text: Column | str) -> Column:
        """Return the terms of ``text``, preserving order and duplicates."""
        terms = words.remove_stop_words(self.tokens(text), self.stop_words)
        if self.word_order:
            return words.append_bigrams(
                words.mark_negated(terms, NEGATORS, NEGATION_WINDOW)
            )
        return terms
