"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark copies an array on every append, so long arrays are built in chunks of this many elements.
_CHUNK_SIZE = 512


def text_or_empty(col_name: str) -> Column:
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z. ``lower`` is several times faster than ``translate``, but only safe for ASCII text."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def total(numbers: Column) -> Column:
    """Return the sum of an array as a double."""
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def running_totals(numbers: Column) -> Column:
    """Return the inclusive prefix sums of a non-empty integer array."""

    def compute_prefix_sums(numbers: Column) -> Column:
        def append_chunk(totals: Column, chunk_start: Column) -> Column:
            chunk_totals = F.aggregate(
                F.slice(numbers, chunk_start, _CHUNK_SIZE),
                F.slice(totals, -1, 1),
                lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)),
            )
            return F.concat(totals, F.slice(chunk_totals, 2, _CHUNK_SIZE))

        chunk_starts = F.sequence(F.lit(1), F.size(numbers), F.lit(_CHUNK_SIZE))
        return F.slice(
            F.aggregate(chunk_starts, F.array(F.lit(0)), append_chunk),
            2,
            F.size(numbers),
        )

    return bind(numbers, compute_prefix_sums)


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
