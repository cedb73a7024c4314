"""Expressions for cleaning and tokenising text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    transform,
    upper,
    when,
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# A word is a maximal run of Unicode letters and numbers. The leading a-z is only a fast path.
WORD_PATTERN = r"[a-z\p{L}\p{N}]+"


def trim_space(text: Column) -> Column:
    """Trim Unicode whitespace; Spark's ``trim`` leaves tabs and non-breaking spaces."""
    return btrim(text.cast("string"), lit(WHITE_SPACE))


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null, leaving whitespace-only strings unchanged."""
    return when(text != "", text)


def base_name(path: Column) -> Column:
    """Return the part of a path after its last slash."""
    return substring_index(path, "/", -1)


def country_key(country: Column) -> Column:
    """Normalize a country to a key by uppercasing it and replacing whitespace runs with ``_``."""
    return regexp_replace(upper(country), r"\p{IsWhite_Space}+", "_")


def search_text(title: Column, abstract: Column) -> Column:
    """Concatenate a project's title and abstract for embedding and search."""
    return trim_space(concat_ws(" ", title, abstract))


def words(text: Column) -> Column:
    """Split text into words, preserving order and case."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def tokens(text: Column) -> Column:
    """Split text into lowercase tokens, preserving order.

    The text is split first because lowercasing can add combining marks that would split a word.
    """
    return transform(words(text), lambda word: lower(word))
