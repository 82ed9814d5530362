"""Finding and replacing spans of a text with built-in functions.

All of it works inside one row, in time near linear in the text however many spans it has.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_PAGE_CHARS = 1024


def evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once even if ``body`` uses it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """The running totals, or other ``combine``, of an array of non-negative integers.

    Each step doubles the stretch that an element covers; appending to a result one element at a
    time would copy it for each of them.
    """

    def widen(totals: Column, step: Column) -> Column:
        stretch = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            totals,
            lambda own, no: combine(
                own, F.coalesce(F.get(totals, no - stretch), F.lit(0))
            ),
        )

    def steps(array: Column) -> Column:
        return F.sequence(F.lit(0), F.length(F.bin(F.size(array))) - 1)

    return evaluate_once(values, lambda array: F.aggregate(steps(array), array, widen))


def find_matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches of a Java ``pattern`` that never matches empty text.

    Each has its ``start``, ``end`` and ``value``, and the text ``before`` and ``after`` it as far
    as the neighbouring matches.
    """

    def locate(found: Column, gaps: Column) -> Column:
        def describe(end: Column, no: Column) -> Column:
            return F.struct(
                (end - F.length(found[no])).alias("start"),
                end.alias("end"),
                found[no].alias("value"),
                gaps[no].alias("before"),
                gaps[no + 1].alias("after"),
            )

        strides = F.transform(
            found, lambda value, no: F.length(gaps[no]) + F.length(value)
        )
        return F.transform(prefix_scan(strides), describe)

    def with_gaps(found: Column) -> Column:
        gaps = F.when(F.size(found) > 0, F.split(text, pattern))
        return evaluate_once(gaps, lambda bound: locate(found, bound))

    return evaluate_once(F.regexp_extract_all(text, F.lit(pattern), 0), with_gaps)


def find_valid_spans(
    text: Column, kind: str, pattern: str, is_valid: Callable[[Column], Column]
) -> Column:
    """The ``start``, ``end`` and ``kind`` of those ``matches`` whose text passes ``is_valid``."""
    return F.transform(
        F.filter(find_matches(text, pattern), lambda match: is_valid(match["value"])),
        lambda match: F.struct(
            match["start"].alias("start"),
            match["end"].alias("end"),
            F.lit(kind).alias("kind"),
        ),
    )


def pages(text: Column, chars: int) -> Column:
    """``text`` cut after every ``chars`` code points."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{chars}}}+"), 0)


def _paged_substring(paged: Column, start: Column, end: Column) -> Column:
    # Finding a code point means counting from a string's start, so only a few pages are joined.
    first, last = (F.floor(at / _PAGE_CHARS).cast("int") for at in (start, end))
    joined = F.array_join(F.slice(paged, first + 1, last - first + 1), "")
    return F.substring(joined, start % _PAGE_CHARS + 1, end - start)


def extract_excerpts(text: Column, spans: Column, chars: int) -> Column:
    """``spans`` in the form of ``matches``, with up to ``chars`` code points before and after."""

    def describe(paged: Column, span: Column) -> Column:
        start, end = span["start"], span["end"]
        return F.struct(
            start.alias("start"),
            end.alias("end"),
            _paged_substring(paged, start, end).alias("value"),
            _paged_substring(paged, F.greatest(start - chars, F.lit(0)), start).alias(
                "before"
            ),
            _paged_substring(paged, end, end + chars).alias("after"),
        )

    paged = F.when(F.size(spans) > 0, pages(text, _PAGE_CHARS))
    return evaluate_once(
        paged, lambda bound: F.transform(spans, lambda span: describe(bound, span))
    )


def replace_spans(
    text: Column, spans: Column, filler: Callable[[Column], Column]
) -> Column:
    """``text`` with ``filler(span)`` in place of each of ``spans``, which are sorted by start.

    Spans that overlap are replaced as one, by the filler of the first.
    """

    def rebuild(found: Column, paged: Column, reach: Column) -> Column:
        def up_to_end_of(span: Column, no: Column) -> Column:
            done = F.coalesce(F.get(reach, no - 1), F.lit(0))
            piece = F.concat(_paged_substring(paged, done, span["start"]), filler(span))
            return F.when(span["start"] >= done, piece)

        rest = F.substr(text, F.element_at(reach, -1) + 1)
        return F.concat(F.array_join(F.transform(found, up_to_end_of), ""), rest)

    def replace(found: Column) -> Column:
        rebuilt = evaluate_once(
            prefix_scan(found["end"], F.greatest),
            lambda reach: evaluate_once(
                pages(text, _PAGE_CHARS), lambda paged: rebuild(found, paged, reach)
            ),
        )
        return F.when(F.size(found) > 0, rebuilt).otherwise(text)

    return evaluate_once(spans, replace)
