"""Column expressions for strings and arrays, using only built-in Spark SQL functions."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column | str) -> Column:
    """Normalize input text for all operators: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    column = F.col(text) if isinstance(text, str) else text
    return F.make_valid_utf8(F.coalesce(column.cast("string"), F.lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    A named column does not guarantee this: the optimizer may inline its expression into a filter, or into
    a lambda that runs once per array element.
    """
    return F.get(F.transform(F.array(value), lambda x: body(x)), 0)


def constant_array(values: Iterable[int]) -> Column:
    """Build a non-empty integer lookup array that the optimizer constant-folds into a single literal."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def total(values: Column, term: Callable[[Column], Column] = lambda x: x) -> Column:
    """Sum the integer expression ``term`` over an array, returning 0 for an empty array."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + term(x))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative integers.

    Each pass doubles the stride (Hillis-Steele scan), so the cost is O(n log n), whereas
    appending to an accumulator would be O(n^2).
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    exponents = F.sequence(F.lit(0), F.length(F.bin(F.size(values))) - 1)
    strides = F.transform(
        exponents, lambda exponent: F.pow(F.lit(2), exponent).cast("int")
    )
    return F.aggregate(strides, values.cast("array<long>"), scan_step)


def match_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Return the leftmost non-overlapping matches as an array of (start, end, value), with code point offsets.

    ``start`` and ``end`` span the whole match, and ``value`` is the text captured by ``group``. The pattern
    must not match the empty string.
    """

    def compute_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = let(
            segment_lengths, lambda lengths: prefix_scan(lengths, lambda a, b: a + b)
        )
        values = F.regexp_extract_all(text, F.lit(pattern), group) if group else matches
        found = F.zip_with(
            matches,
            values,
            lambda match, value: F.struct(match.alias("match"), value.alias("value")),
        )
        return F.when(
            F.size(matches) > 0, F.zip_with(ends, found, _build_span)
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), compute_spans)


def _build_span(end: Column, found: Column) -> Column:
    return F.struct(
        (end - F.length(found["match"])).alias("start"),
        end.alias("end"),
        found["value"].alias("value"),
    )
