"""Column expressions used by the trip operators.

All are built from ``pyspark.sql.functions`` so they run inside the JVM's
generated code, never in Python.
"""

from tripmart.functions.trip import (
    airport_flag,
    calendar_parts,
    row_fingerprint,
    timestamp_text,
    tip_percent,
    trip_duration_minutes,
    trip_speed_mph,
)

__all__ = [
    "airport_flag",
    "calendar_parts",
    "row_fingerprint",
    "timestamp_text",
    "tip_percent",
    "trip_duration_minutes",
    "trip_speed_mph",
]
