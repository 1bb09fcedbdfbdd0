"""Positions of matches in a text, and edits at positions, as built-in expressions.

Positions are 0-based code points with an exclusive end. The cost stays close to linear in the
length of the text, however many matches it has.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    concat_ws,
    element_at,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

_BLOCK_CHARS = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, even where ``body`` uses it in a loop over an array."""
    return transform(array(value), lambda bound: body(bound))[0]


def find_matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping, non-empty matches of ``pattern``: structs of ``start``, ``end`` and ``value``."""

    def locate(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        steps = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        ends = _prefix_scan(steps, size(values), operator.add)
        return zip_with(
            values,
            when(size(values) > 0, ends).otherwise(array()),
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate)


def split_into_blocks(text: Column) -> Column:
    """The text in blocks of equal length. A substring of the text itself would cost a walk from its start."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)


def substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """The part of a text from ``start`` to ``end``, given its ``blocks_of``."""
    first, last = (floor(edge / _BLOCK_CHARS).cast("int") for edge in (start, end))
    return concat_ws("", F.slice(blocks, first + 1, last - first + 1)).substr(
        start % _BLOCK_CHARS + 1, end - start
    )


def sort_spans(spans: Column) -> Column:
    """``spans`` by ``start``, and the longest first among those that start together."""
    keyed = transform(
        spans,
        lambda span: struct(
            span.start, (-span.end).alias("reverse"), span.alias("span")
        ),
    )
    return sort_array(keyed).span


def drop_nested_spans(spans: Column, may_go: Callable[[Column], Column]) -> Column:
    """Ordered ``spans``, less those that ``may_go`` and lie wholly inside an earlier one."""

    def sift(ordered: Column, reached: Column) -> Column:
        return F.filter(
            ordered,
            lambda span, at: (at == 0)
            | ~may_go(span)
            | (span.end > get(reached, at - 1)),
        )

    return let(
        spans,
        lambda ordered: let(
            _running_max_end(ordered), lambda reached: sift(ordered, reached)
        ),
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """The text with each of ``spans``, which are sorted by ``start``, replaced by its ``replacement``.

    Spans that overlap are removed together, and the first of them supplies the replacement.
    """

    def rewrite(parts: Column) -> Column:
        def lead_in(span: Column, at: Column) -> Column:
            done = coalesce(get(parts.reached, at - 1), lit(0))
            return when(
                span.start >= done,
                concat(
                    substring_from_blocks(parts.blocks, done, span.start),
                    span.replacement,
                ),
            )

        rest = text.substr(element_at(parts.reached, -1) + 1, length(text))
        return concat_ws("", transform(spans, lead_in), rest)

    rewritten = let(
        struct(
            split_into_blocks(text).alias("blocks"),
            _running_max_end(spans).alias("reached"),
        ),
        rewrite,
    )
    return when(size(spans) > 0, rewritten).otherwise(text)


def _running_max_end(spans: Column) -> Column:
    """For each span, the furthest end so far."""
    return _prefix_scan(spans.end, size(spans), greatest)


def _prefix_scan(
    numbers: Column, count: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Each of ``count`` numbers combined with all before it, in doubling steps (Hillis and Steele, 1986)."""

    def step(partial: Column, power: Column) -> Column:
        distance = F.pow(2, power).cast("int")
        return transform(
            partial,
            lambda own, at: when(
                at >= distance, combine(own, partial[at - distance])
            ).otherwise(own),
        )

    return aggregate(sequence(lit(0), floor(log2(count))), numbers, step)
