"""Locating and replacing regular-expression matches with built-in functions only.

A span is a struct with ``start`` and ``end``: code points from 0, the end exclusive. Nothing here walks a
text once per match, so a long text with many matches stays cheap.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_PREFIX_SUM_BLOCK_SIZE = 64
_UTF32_WIDTH = 4
_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"

# Gives the part of a text between a start and an end.
Slicer = Callable[[Column, Column], Column]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often and in whatever lambda it is used."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _running_totals(values: Column, initial: Column) -> Column:
    """``initial`` and the total after each value. Quadratic, so for short arrays."""
    return F.aggregate(
        values,
        F.array(initial),
        lambda totals, value: F.array_append(totals, F.element_at(totals, -1) + value),
    )


def _cumulative_sums(values: Column) -> Column:
    """The total after each value of a non-empty int array, block by block."""
    firsts = F.sequence(F.lit(1), F.size(values), F.lit(_PREFIX_SUM_BLOCK_SIZE))
    blocks = F.transform(
        firsts, lambda first: F.slice(values, first, _PREFIX_SUM_BLOCK_SIZE)
    )
    block_sums = F.transform(
        blocks,
        lambda block: F.aggregate(block, F.lit(0), lambda total, value: total + value),
    )

    def totals_after(bases: Column) -> Column:
        return F.transform(
            blocks,
            lambda block, i: F.slice(
                _running_totals(block, bases[i]), 2, _PREFIX_SUM_BLOCK_SIZE
            ),
        )

    return F.flatten(let(_running_totals(block_sums, F.lit(0)), totals_after))


def find_matches(text: Column, pattern: str, hint: str = "") -> Column:
    """The leftmost non-overlapping matches of a pattern that cannot match the empty string.

    Each has ``start``, ``end`` and its ``value``. A null text has none. ``hint`` is a cheap pattern that every
    match contains or adjoins; texts without it are not searched.
    """

    def located(values: Column, gaps: Column) -> Column:
        def described(end: Column, i: Column) -> Column:
            return F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
            )

        steps = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(let(steps, _cumulative_sums), described)

    def if_any(values: Column) -> Column:
        found = let(F.split(text, pattern), lambda gaps: located(values, gaps))
        return F.when(F.size(values) > 0, found).otherwise(F.array())

    matched = F.regexp_extract_all(text, F.lit(pattern), 0)
    return let(F.when(text.rlike(hint), matched) if hint else matched, if_any)


def with_slicer(text: Column, body: Callable[[Slicer], Column]) -> Column:
    """``body(between)``, where ``between`` cuts any part out of ``text`` without reading what precedes it."""

    def bound(wide: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            piece = F.substring(
                wide, start * _UTF32_WIDTH + 1, (end - start) * _UTF32_WIDTH
            )
            return F.decode(F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), piece), "UTF-32")

        return body(between)

    # A fixed-width encoding is cut in constant time, whereas UTF-8 is walked from its beginning.
    return let(F.encode(text, "UTF-32"), bound)


def redact(text: Column, spans: Column) -> Column:
    """Replace ``spans``, sorted by start, with ``[KIND]``. Spans that overlap or touch become one, of the first kind.

    A text without spans, null included, stays as it is.
    """

    def rebuilt(between: Slicer, ends: Column) -> Column:
        def up_to(span: Column, i: Column) -> Column:
            # With starts and ends sorted apart, no span is open here if the i-th end lies before this start.
            marked = F.concat(
                between(ends[i], span["start"]),
                F.lit("["),
                F.upper(span["kind"]),
                F.lit("]"),
            )
            return F.when((i == 0) | (span["start"] > ends[i]), marked)

        rest = between(F.element_at(ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, up_to), ""), rest)

    sorted_ends = F.array_prepend(F.sort_array(spans["end"]), 0)
    redacted = with_slicer(
        text, lambda between: let(sorted_ends, lambda ends: rebuilt(between, ends))
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)
