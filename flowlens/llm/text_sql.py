"""Column expressions over texts that are shared by the native operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words end at ASCII white space.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The text's words as an array; empty for null, empty or blank texts."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, f"{SPACE}+"))


def word_count(text: Column) -> Column:
    """How many words the text has (bigint; 0 for null)."""
    return F.size(words(text)).cast("bigint")


def window_hashes(tokens: Column, width: int) -> Column:
    """A hash of every ``width`` consecutive words; empty for fewer words.

    Hashes of short runs are combined into hashes of longer ones, so the cost
    per word grows with the logarithm of the width.
    """
    def joined(left: Column, right: Column, shift: int) -> Column:
        rest = F.slice(right, F.lit(shift + 1), F.size(right))
        return F.zip_with(left, rest, lambda a, b: F.xxhash64(a, b))

    def grow(runs: Column, length: int, single: Column) -> Column:
        if length == width:
            return F.slice(runs, F.lit(1), F.greatest(F.size(runs) - (width - 1), F.lit(0)))
        if 2 * length <= width:
            return let(joined(runs, runs, length), lambda r: grow(r, 2 * length, single))
        return let(joined(runs, single, length), lambda r: grow(r, length + 1, single))

    return let(F.transform(tokens, lambda w: F.xxhash64(w)), lambda h: grow(h, 1, h))
