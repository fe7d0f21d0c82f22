"""String and array column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from operator import add
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.names import make_unique_name

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def empty_if_null(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def find_all(text: Column | str, pattern: str) -> Column:
    """Return all non-overlapping regex matches from left to right, or an empty array for null text."""
    return F.regexp_extract_all(empty_if_null(text), F.lit(pattern), 0)


def split_lowercase_words(text: Column | str) -> Column:
    """Split text on ASCII whitespace and lowercase A to Z. Non-ASCII letters are left unchanged."""
    return find_all(F.translate(text, ascii_uppercase, ascii_lowercase), WORD_PATTERN)


def to_hex(number: Column | str, width: int) -> Column:
    """Format a number's bits as lowercase hexadecimal, zero-padded to ``width``."""
    return F.lower(F.lpad(F.hex(number), width, "0"))


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression inside a higher-order function's lambda for every element, and the optimizer
    also inlines columns from an earlier ``select`` there. Binding the value to a lambda variable avoids this.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Return the cumulative sums of an array, or its inclusive scan under another associative ``combine``.

    Doubles the stride on each pass (Hillis-Steele scan), which is O(n log n), whereas appending would be O(n^2).
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return bind_once(
        values,
        lambda bound: F.aggregate(_powers_of_two(F.size(bound)), bound, scan_step),
    )


def count_less_than(sorted_values: Column, bound: Column) -> Column:
    """Count the elements of an ascending array that are less than ``bound``, using binary search.

    Both arguments must be cheap to evaluate.
    """

    def search_step(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_values, count + step - 1) < bound, count + step
        ).otherwise(count)

    return F.aggregate(
        F.reverse(_powers_of_two(F.size(sorted_values))), F.lit(0), search_step
    )


def make_temp_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with the columns of ``df``."""
    return [make_unique_name(f"_{name}", df.columns) for name in base_names]


def _powers_of_two(limit: Column) -> Column:
    """Return the array 1, 2, 4, ... up to and including ``limit``."""
    return F.transform(
        F.sequence(F.lit(0), F.length(F.bin(limit)) - 1),
        lambda exponent: F.pow(2, exponent).cast("int"),
    )
