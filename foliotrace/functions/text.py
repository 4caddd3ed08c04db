"""Helpers for matching words, numbers and phrases in text. Null text is treated as empty unless stated otherwise."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    concat,
    length,
    lit,
    lower,
    md5,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    transform,
    when,
)

from foliotrace.functions.columns import any_of

WORD_PATTERN = r"[\p{L}\p{N}]++"
NUMBER_PATTERN = r"[0-9]++(?:,[0-9]{3})*+(?:\.[0-9]++)?"
CLIENT_ID_PATTERN = "^C[0-9]+$"


def coalesce_text(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Tokenize the text into maximal runs of Unicode letters or digits, preserving order and case."""
    return regexp_extract_all(coalesce_text(text), lit(WORD_PATTERN), 0)


def lower_words(text: Column | str) -> Column:
    """Return the lowercased words. Tokenize first because lowercasing can add combining marks that split words."""
    return transform(words(text), lambda word: lower(word))


def has_words(text: Column | str) -> Column:
    """Check whether the text contains any letter or digit."""
    return coalesce_text(text).rlike(WORD_PATTERN)


def is_client_id(word: Column) -> Column:
    """Check whether the word is a ``C`` followed by digits."""
    return word.startswith("C") & word.rlike(CLIENT_ID_PATTERN)


def client_ids(text: Column | str) -> Column:
    """Extract the distinct client ids from the text, in order of first occurrence."""
    return array_distinct(F.filter(words(text), is_client_id))


def extract_numbers(text: Column | str) -> Column:
    """Extract the distinct unsigned numbers, normalized so that ``1,250.50`` equals ``1250.5``.

    Numbers remain strings so comparisons are exact at any precision. Zero is normalized to ``.``.
    """

    def normalize(number: Column) -> Column:
        with_decimal_point = when(number.contains("."), number).otherwise(
            concat(number, lit("."))
        )
        return btrim(replace(with_decimal_point, lit(",")), lit("0"))

    return array_distinct(
        transform(
            regexp_extract_all(coalesce_text(text), lit(NUMBER_PATTERN), 0), normalize
        )
    )


def contains_any(lowercase_text: Column, phrases: Iterable[str]) -> Column:
    """Check whether already lowercased text contains any of the phrases as a literal substring."""
    return any_of(lowercase_text.contains(phrase.lower()) for phrase in phrases)


def preview(text: Column, max_len: int = 200) -> Column:
    """Truncate the text to ``max_len`` code points for display, appending ``...`` if it was longer."""
    return when(
        length(text) > max_len, concat(substring(text, 1, max_len), lit("..."))
    ).otherwise(text)


def safe_folder_name(name: Column) -> Column:
    """Build a readable directory name with a hash suffix to avoid collisions, even on case-insensitive file systems."""
    slug = substring(regexp_replace(name, "[^A-Za-z0-9]+", "_"), 1, 60)
    return concat(slug, lit("-"), md5(name))
