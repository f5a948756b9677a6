"""Map delivered batches, whatever their names and types, onto one layout.

Each delivery is read with its own schema.  Conforming is one ``select``:
every target column is the matching raw column cast to the target type, or
a typed NULL when the delivery lacks it; other columns are dropped.  Names
match ignoring case, so ``Airport_fee`` and ``airport_fee`` both land in
the same column; two raw columns that differ only in case are rejected.
Casts use ``try_cast``: a NaN or out-of-range value becomes NULL instead of
failing the job, and doubles narrow to ints by truncation toward zero.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.schema import RAW_COLUMNS, SILVER_MAPPING


class AmbiguousColumnError(ValueError):
    """Two columns of a delivery match one target name ignoring case."""


def resolve_columns(df: DataFrame, wanted: Iterable[str]) -> dict[str, str | None]:
    """For each wanted name, the delivery column matching it ignoring case, or None."""
    by_lower: dict[str, list[str]] = {}
    for name in df.columns:
        by_lower.setdefault(name.lower(), []).append(name)
    resolved: dict[str, str | None] = {}
    for want in wanted:
        found = by_lower.get(want.lower(), [])
        if len(found) > 1:
            raise AmbiguousColumnError(
                f"columns {found} all match {want!r} ignoring case"
            )
        resolved[want] = found[0] if found else None
    return resolved


def _typed(df: DataFrame, source: str | None, kind: str) -> Column:
    if source is None:
        return F.lit(None).cast(kind)
    current = df.schema[source].dataType.simpleString()
    if current == kind:
        return F.col(source)
    return F.col(source).try_cast(kind)


def conform(
    df: DataFrame,
    mapping: Sequence[tuple[str, str, str]],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Project ``df`` onto ``mapping`` = [(raw name, output name, type), ...].

    Columns named in ``keep`` are carried after the mapped ones unchanged.
    """
    resolved = resolve_columns(df, [raw for raw, _, _ in mapping])
    exprs = [_typed(df, resolved[raw], kind).alias(out) for raw, out, kind in mapping]
    exprs += [F.col(name) for name in keep]
    return df.select(*exprs)


def conform_silver(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The 19 silver columns: snake_case names, 32-bit ids, doubles for money."""
    return conform(df, SILVER_MAPPING, keep)


def conform_bronze(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The 19 raw columns under their raw names with the bronze types."""
    return conform(df, [(name, name, kind) for name, kind in RAW_COLUMNS], keep)


def union_positional(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union of frames that share one layout, matched by position."""
    if not frames:
        raise ValueError("nothing to union")
    return reduce(DataFrame.union, frames)


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union matched by column name; a column one frame lacks is NULL there."""
    if not frames:
        raise ValueError("nothing to union")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
