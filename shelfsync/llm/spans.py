"""Places of all matches of a pattern in a text, with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,rank:int,end:int,kind:string,found:string>"
_STEP = 500


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def find_spans(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """Leftmost matches that don't overlap, as an array of SPAN; code points, end exclusive.

    Matches and the pieces between them alternate, so the running sum of their lengths gives the
    places. The sum is taken in steps, or its cost would grow with the square of the matches.
    """
    def placed(matches: Column) -> Column:
        pieces = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(matches)), matches,
                            lambda gap, found: F.struct(F.char_length(gap).alias("gap"), found.alias("found")))
        return let(pieces, in_steps)

    def in_steps(pieces: Column) -> Column:
        start = F.struct(F.lit(0).alias("end"), F.array().cast(f"array<array<{SPAN}>>").alias("done"))

        def step(sofar: Column, at: Column) -> Column:
            added = F.aggregate(F.slice(pieces, at, F.lit(_STEP)), no_spans(), lambda spans, piece: F.concat(
                spans, F.array(span(F.coalesce(F.try_element_at(spans, F.lit(-1))["end"], sofar["end"]), piece))))
            return let(added, lambda spans: F.struct(
                F.element_at(spans, -1)["end"].alias("end"),
                F.concat(sofar["done"], F.array(spans)).alias("done")))
        return F.aggregate(F.sequence(F.lit(1), F.size(pieces), F.lit(_STEP)), start, step,
                           lambda sofar: F.flatten(sofar["done"]))

    def span(before: Column, piece: Column) -> Column:
        begin = before + piece["gap"]
        return F.struct(begin.alias("start"), F.lit(rank).alias("rank"),
                        (begin + F.char_length(piece["found"])).alias("end"), F.lit(kind).alias("kind"),
                        piece["found"].alias("found"))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
               lambda matches: F.when(F.size(matches) > 0, placed(matches)).otherwise(no_spans()))


def only(spans: Column, holds: Callable[[Column], Column]) -> Column:
    """The spans for whose matched text ``holds`` is true."""
    return F.filter(spans, lambda span: holds(span["found"]))


def in_order(*spans: Column) -> Column:
    """All spans by start, then by the rank of their kind."""
    return F.array_sort(F.flatten(F.array(*spans)))


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
