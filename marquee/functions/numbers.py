"""Percentages, sums and vector arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, sqrt, try_divide

# Long sums are parenthesized in groups of this size to keep the expression tree shallow.
_TERMS_PER_GROUP = 32
# Sums with at most this many terms are included in whole-stage code generation.
_MAX_FUSED_TERMS = 16


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is zero."""
    return try_divide(100.0 * part, total)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning zero instead of null for empty input."""
    return coalesce(F.sum(value), lit(0))


def dot_product(left: str, right: str, length: int, start: int = 0) -> Column:
    """Return the dot product of two vector columns over `length` factors; null if either is null.

    The sum is unrolled because Spark interprets higher-order functions, which is three times
    slower. Long sums still start with a no-op `aggregate` to opt out of whole-stage code
    generation, which would produce a single method too large for the JVM to compile.
    """
    zero = (
        "0d" if length <= _MAX_FUSED_TERMS else "aggregate(array(0d), 0d, (a, b) -> a)"
    )
    terms = [
        f"double(`{left}`[{i}]) * `{right}`[{i}]" for i in range(start, start + length)
    ]
    groups = [
        " + ".join(terms[i : i + _TERMS_PER_GROUP])
        for i in range(0, length, _TERMS_PER_GROUP)
    ]
    return expr(" + ".join(f"({group})" for group in [zero, *groups]))


def norm(vector: str, length: int) -> Column:
    """Return the L2 norm of a vector column."""
    return sqrt(dot_product(vector, vector, length))
