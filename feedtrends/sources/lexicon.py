"""Stop-word lexicons.

The lexicon table holds ``(lang, lang_name, word)`` rows for many languages.
Words are cleaned on load: byte-order marks removed, white space stripped at
both ends, lower-cased, empty entries dropped. Phrases stay one entry.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtrends.functions.text import clean_word

LexiconFilter = Callable[[DataFrame], DataFrame]

# Extra stop word of the trend boards: the retweet marker.
RETWEET_MARKER = "rt"


class UnknownLanguage(ValueError):
    """A requested language is neither a code nor a name in the lexicon."""


class LexiconFilters:
    """User filters over a word list: per-language filters first, then global ones.

    A filter is a ``DataFrame -> DataFrame`` function over ``(lang, word)``
    rows. Filters can be added and removed; the order of addition is kept.
    """

    def __init__(self) -> None:
        self._by_language: dict[str | None, list[LexiconFilter]] = {}

    def add(self, func: LexiconFilter, language: str | None = None) -> None:
        self._by_language.setdefault(language, []).append(func)

    def remove(self, func: LexiconFilter, language: str | None = None) -> bool:
        funcs = self._by_language.get(language, [])
        if func in funcs:
            funcs.remove(func)
            return True
        return False

    def apply(self, words: DataFrame) -> DataFrame:
        for language, funcs in self._by_language.items():
            if language is None or not funcs:
                continue
            mine = words.filter(F.col("lang") == language)
            for func in funcs:
                mine = func(mine)
            words = words.filter(F.col("lang") != language).unionByName(mine)
        for func in self._by_language.get(None, []):
            words = func(words)
        return words


def resolve_languages(lexicon: DataFrame, languages: list[str], safe: bool = False) -> list[str]:
    """Map requested codes or names (any case) to language codes.

    Unknown languages raise ``UnknownLanguage``, or are skipped when ``safe``.
    The lexicon's language list is a few dozen rows, read once.
    """
    pairs = lexicon.select("lang", "lang_name").distinct().collect()
    index: dict[str, str] = {}
    for row in pairs:
        index[row["lang"].lower()] = row["lang"]
        if row["lang_name"]:
            index[row["lang_name"].lower()] = row["lang"]
    codes = []
    for requested in languages:
        code = index.get(requested.lower())
        if code is None:
            if safe:
                continue
            raise UnknownLanguage(requested)
        if code not in codes:
            codes.append(code)
    return codes


def stop_words(lexicon: DataFrame, languages: list[str], safe: bool = False,
               filters: LexiconFilters | None = None) -> DataFrame:
    """Distinct cleaned ``(lang, word)`` rows of the requested languages."""
    codes = resolve_languages(lexicon, languages, safe)
    words = (lexicon.filter(F.col("lang").isin(codes) if codes else F.lit(False))
             .select("lang", clean_word(F.col("word")).alias("word"))
             .filter(F.col("word").isNotNull())
             .distinct())
    return filters.apply(words) if filters else words


def trend_stop_words(lexicon: DataFrame, langs: tuple[str, ...] = ("en", "es")) -> DataFrame:
    """The single-column stop list of the word boards: the given language codes plus ``rt``."""
    words = (lexicon.filter(F.col("lang").isin(list(langs)))
             .select(clean_word(F.col("word")).alias("word"))
             .filter(F.col("word").isNotNull()))
    marker = lexicon.sparkSession.range(1).select(F.lit(RETWEET_MARKER).alias("word"))
    return words.unionByName(marker).distinct()
