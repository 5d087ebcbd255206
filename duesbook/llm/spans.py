"""Matches of regular expressions with their places in the text, in built-in functions.

Places count code points from 0, and ends are exclusive.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from duesbook.llm.expressions import bind, running_totals


def find_matches(text: Column, pattern: str, context: int = 0) -> Column:
    """The leftmost non-overlapping matches of a Java ``pattern`` that never matches the empty string.

    Each is a struct of ``start``, ``end``, ``value``, and up to ``context`` characters ``before`` and ``after`` it,
    neighbouring matches included. The places follow from the lengths of the matches and of the gaps between
    them, so a text is searched twice however many matches it has, and once if it has none.
    """
    width = F.lit(context)

    def place(values: Column, gaps: Column) -> Column:
        ends = running_totals(
            F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value))
        )
        # Cutting the context out of the text would walk the text anew for each match. It is joined from pieces that
        # each reach over one neighbour. No match is empty, so ``context`` pieces are enough.
        pieces = F.struct(
            F.transform(
                values,
                lambda _, i: F.right(
                    _concat_pieces(F.get(values, i - 1), gaps[i]), width
                ),
            ).alias("before"),
            F.transform(
                values,
                lambda _, i: F.left(
                    _concat_pieces(gaps[i + 1], F.get(values, i + 1)), width
                ),
            ).alias("after"),
        )

        def match(pieces: Column, end: Column, i: Column) -> Column:
            reach = F.least(i + 1, width)
            return F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(
                    _concat_pieces(F.slice(pieces["before"], i + 2 - reach, reach)),
                    width,
                ).alias("before"),
                F.left(
                    _concat_pieces(F.slice(pieces["after"], i + 1, width)), width
                ).alias("after"),
            )

        return bind(
            pieces,
            lambda pieces: F.transform(ends, lambda end, i: match(pieces, end, i)),
        )

    def place_any(values: Column) -> Column:
        placed = bind(F.split(text, pattern), lambda gaps: place(values, gaps))
        return F.when(F.size(values) > 0, placed).otherwise(F.array())

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), place_any)


def sort_spans(*span_arrays: Column) -> Column:
    """All the spans by ``start``. The sort is stable, so those that start together keep the order of the arguments."""
    return F.array_sort(F.concat(*span_arrays), lambda a, b: a["start"] - b["start"])


def format_spans(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )


def _concat_pieces(*pieces: Column) -> Column:
    return F.concat_ws("", *pieces)
