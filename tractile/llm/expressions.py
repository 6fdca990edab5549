"""Column expressions shared across operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    flatten,
    lit,
    sequence,
    size,
    transform,
    when,
)

WORD = r"[^\x20\x09-\x0D]+"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate it at every reference, including once per array element inside a lambda.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def window_starts(items: Column, width: int) -> Column:
    """Return the zero-based start index of every sliding window of ``width`` array elements."""
    last_start = size(items) - width
    return when(last_start >= 0, sequence(lit(0), last_start)).otherwise(
        array().cast("array<int>")
    )


def window_at(items: Column, start: Column, width: int) -> list[Column]:
    """Return one window's elements. Avoids ``slice``, which copies the whole array per window inside a lambda."""
    return [items[start + offset] for offset in range(width)]


def covered_positions(starts: Column, width: int) -> Column:
    """Return the distinct positions covered by windows of size ``width`` beginning at ``starts``."""
    return array_distinct(
        flatten(transform(starts, lambda start: sequence(start, start + (width - 1))))
    )
