"""Column expressions over the words of a text, evaluated by Spark itself.

Arrays that a higher-order function looks into must come from an earlier
``select``: the optimiser then computes them once a row, not once an element.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Characters beyond ASCII that have another lower case.
_OTHER_CAPITALS = r"[\x{80}-\x{10FFFF}&&[\p{Lu}\p{Lt}\p{Nl}\p{So}]]"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other characters as they are.

    ``lower`` is many times as fast as ``translate`` and does the same where
    there are no other capitals.
    """
    return F.when(text.rlike(_OTHER_CAPITALS), F.translate(text, UPPER, LOWER)).otherwise(F.lower(text))


def split_words(text: Column, separator: str) -> Column:
    """The words between matches of ``separator``, none of them empty."""
    return F.array_remove(F.split(text, separator), "")


def window_keys(hashes: Column, n: int) -> Column:
    """A 64-bit key for each run of ``n`` neighbouring elements of an array of hashes."""
    starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - (n - 1), F.lit(0)))
    return F.transform(starts, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, n)]))
