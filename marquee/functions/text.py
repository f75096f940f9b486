"""Strict numeric parsing and text feature extraction for titles and tags."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    greatest,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    substring_index,
    transform,
    trim,
    when,
)

# Stricter than Spark's casts, which also accept 'NaN', '4f', hexadecimal and control characters.
_INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"^ *[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_TRAILING_YEAR_PATTERN = r"\(([0-9]{4})\)\z"


def parse_id(text: Column) -> Column:
    """Parse a signed 64-bit integer, returning null for invalid input."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number as a double, returning null for invalid input."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_clamped_int(
    text: Column, default: int, min_value: int, max_value: int
) -> Column:
    """Parse an integer of any length, using `default` if invalid, and clamp it to a range."""
    number = when(text.rlike(_INTEGER_PATTERN), text.try_cast("double")).otherwise(
        default
    )
    return greatest(lit(min_value), least(number, lit(max_value))).cast("int")


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's `trim` only removes U+0020."""
    return regexp_replace(text, r"(?U)^\s+|(?<!\s)\s+\z", "")


def search_title(title: Column) -> Column:
    """Return the search term for the movie metadata service: the title before the first '('."""
    return strip(substring_index(title, "(", 1))


def release_year(title: Column) -> Column:
    """Extract the parenthesized year at the very end of a title, or null if there is none."""
    return regexp_extract(title, _TRAILING_YEAR_PATTERN, 1).try_cast("int")


def display_title(title: Column) -> Column:
    """Remove the trailing year from a title. Titles without one are returned unchanged."""
    without_year = strip(regexp_replace(title, _TRAILING_YEAR_PATTERN, ""))
    return when(title.rlike(_TRAILING_YEAR_PATTERN), without_year).otherwise(title)


def tokenize_title(title: Column) -> Column:
    """Split a title into a sorted set of lowercase alphabetic tokens."""
    words = regexp_extract_all(coalesce(title, lit("")), lit(r"\p{L}+"), 0)
    return sort_array(array_distinct(transform(words, lambda word: lower(word))))


def normalize_tag(tag_text: Column) -> Column:
    """Trim and lowercase a free-text tag."""
    return lower(trim(tag_text))
