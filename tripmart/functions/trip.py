"""Trip-level column expressions.

Times are wall-clock values; the session time zone is pinned to UTC, so
``unix_timestamp`` differences are exact whole-second durations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def timestamp_text(col: Column | str) -> Column:
    """A timestamp as 'yyyy-MM-dd HH:mm:ss' text, fractions cut; NULL stays NULL."""
    return F.date_format(F.col(col) if isinstance(col, str) else col, TIMESTAMP_TEXT_FORMAT)


def trip_duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Minutes between two times, each cut to whole seconds first; unrounded."""
    return (F.unix_timestamp(end) - F.unix_timestamp(start)) / F.lit(60.0)


def trip_speed_mph(distance: Column | str, minutes: Column | str) -> Column:
    """Miles per hour, or NULL for trips of half a minute or less. Not capped."""
    minutes = F.col(minutes) if isinstance(minutes, str) else minutes
    distance = F.col(distance) if isinstance(distance, str) else distance
    return F.when(minutes > 0.5, distance / (minutes / F.lit(60.0))).otherwise(
        F.lit(None).cast("double")
    )


def tip_percent(tip: Column | str, fare: Column | str) -> Column:
    """Tip as a percent of the fare to 2 decimals (half away from zero); 0 without a positive fare."""
    tip = F.col(tip) if isinstance(tip, str) else tip
    fare = F.col(fare) if isinstance(fare, str) else fare
    return F.when(fare > 0, F.round(tip / fare * F.lit(100.0), 2)).otherwise(F.lit(0.0))


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Hour 0-23, weekday 1 (Sunday) to 7 (Saturday) and month 1-12 of a time."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return {
        "pickup_hour": F.hour(ts),
        "pickup_dayofweek": F.dayofweek(ts),
        "pickup_month": F.month(ts),
    }


def airport_flag(ratecode: Column | str, codes: Sequence[int]) -> Column:
    """1 when the rate code is one of ``codes``, 0 otherwise, NULL for a NULL code."""
    ratecode = F.col(ratecode) if isinstance(ratecode, str) else ratecode
    return ratecode.isin(list(codes)).cast("int")


def _key_text(df: DataFrame, name: str) -> Column:
    kind = df.schema[name].dataType
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return timestamp_text(name)
    return F.col(name).cast("string")


def row_fingerprint(df: DataFrame, columns: Sequence[str]) -> Column:
    """Lower-case hex MD5 of the columns' texts joined by '|', NULL parts skipped.

    Times print as 'yyyy-MM-dd HH:mm:ss'; doubles as Spark prints them
    (shortest round-trip text, e.g. 12.5, 70.0, 1.0E7).
    """
    return F.md5(F.concat_ws("|", *[_key_text(df, name) for name in columns]))
