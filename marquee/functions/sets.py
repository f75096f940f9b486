"""Set operations on genres, words and tags, represented as sorted arrays of distinct strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    collect_set,
    flatten,
    greatest,
    lit,
    size,
    sort_array,
    split,
)

GENRE_SEPARATOR = "|"


def coalesce_array(values: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(values, array())


def to_sorted_set(values: Column | str) -> Column:
    """Return the distinct, non-null, non-empty strings of an array, sorted by code point."""
    blanks = array(lit(""), lit(None))
    return sort_array(array_except(coalesce_array(values), blanks))


def genre_list(genres: Column | str) -> Column:
    """Split a genres string into non-empty values, preserving order, whitespace and duplicates."""
    return array_remove(coalesce_array(split(genres, rf"\{GENRE_SEPARATOR}")), "")


def parse_genres(genres: Column | str) -> Column:
    """Parse a genres string into a sorted set. Case and whitespace are significant."""
    return sort_array(array_distinct(genre_list(genres)))


def format_genres(genres: Column | str) -> Column:
    """Join an array of genres into the catalog's pipe-delimited format."""
    return array_join(genres, GENRE_SEPARATOR)


def collect_union(sets: Column | str) -> Column:
    """Aggregate a group's sets into their union. Each distinct set is buffered only once."""
    return sort_array(array_distinct(flatten(collect_set(sets))))


def intersection_size(left: Column, right: Column) -> Column:
    """Count the elements common to both sets."""
    return size(array_intersect(left, right))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return intersection size divided by union size, or 0 if either set is empty."""
    n_shared = intersection_size(left, right)
    return n_shared / greatest(size(left) + size(right) - n_shared, lit(1))
