"""Column layouts of the trip tables.

The raw (bronze) layout keeps the delivery's column names with wide types;
the silver layout renames them to snake_case with 32-bit ids.  Both are
plain data so the conform operators work on any table given a layout.
"""

from __future__ import annotations

# Raw trip columns in delivery order, with the types bronze validation uses.
RAW_COLUMNS: list[tuple[str, str]] = [
    ("VendorID", "bigint"),
    ("tpep_pickup_datetime", "timestamp"),
    ("tpep_dropoff_datetime", "timestamp"),
    ("passenger_count", "double"),
    ("trip_distance", "double"),
    ("RatecodeID", "double"),
    ("store_and_fwd_flag", "string"),
    ("PULocationID", "bigint"),
    ("DOLocationID", "bigint"),
    ("payment_type", "bigint"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
    ("Airport_fee", "double"),
]

# Raw name -> (silver name, silver type), in silver column order.
SILVER_MAPPING: list[tuple[str, str, str]] = [
    ("VendorID", "vendor_id", "int"),
    ("tpep_pickup_datetime", "pickup_datetime", "timestamp"),
    ("tpep_dropoff_datetime", "dropoff_datetime", "timestamp"),
    ("passenger_count", "passenger_count", "int"),
    ("trip_distance", "trip_distance", "double"),
    ("RatecodeID", "ratecode_id", "int"),
    ("store_and_fwd_flag", "store_and_fwd_flag", "string"),
    ("PULocationID", "pu_location_id", "int"),
    ("DOLocationID", "do_location_id", "int"),
    ("payment_type", "payment_type", "int"),
    ("fare_amount", "fare_amount", "double"),
    ("extra", "extra", "double"),
    ("mta_tax", "mta_tax", "double"),
    ("tip_amount", "tip_amount", "double"),
    ("tolls_amount", "tolls_amount", "double"),
    ("improvement_surcharge", "improvement_surcharge", "double"),
    ("total_amount", "total_amount", "double"),
    ("congestion_surcharge", "congestion_surcharge", "double"),
    ("Airport_fee", "airport_fee", "double"),
]

CONFORMED_COLUMNS: list[str] = [silver for _, silver, _ in SILVER_MAPPING]

# Columns added by the feature step, in order, with their types.
FEATURE_COLUMNS: list[tuple[str, str]] = [
    ("trip_duration_minutes", "double"),
    ("speed_mph", "double"),
    ("tip_pct", "double"),
    ("pickup_hour", "int"),
    ("pickup_dayofweek", "int"),
    ("pickup_month", "int"),
    ("is_airport_trip", "int"),
    ("row_id", "string"),
    ("silver_loaded_utc", "string"),
]

SILVER_COLUMNS: list[str] = CONFORMED_COLUMNS + [name for name, _ in FEATURE_COLUMNS]

SILVER_TYPES: list[tuple[str, str]] = [
    (silver, kind) for _, silver, kind in SILVER_MAPPING
] + FEATURE_COLUMNS

# Columns that identify a delivered monthly batch inside a delivery table.
BATCH_COLUMNS: list[str] = ["batch_year", "batch_month"]

# The ten money and count columns the batch profile summarises.
PROFILED_NUMERIC_COLUMNS: list[str] = [
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
]

# Rate codes that mark an airport trip: 2 airport flat fare, 3 outer airport.
AIRPORT_RATE_CODES: list[int] = [2, 3]

# Zone ids that mean "unknown" (264) and "outside the area" (265).
UNKNOWN_ZONE_IDS: list[int] = [264, 265]

# Columns joined by '|' into the silver row key, in order.
ROW_KEY_COLUMNS: list[str] = [
    "pickup_datetime",
    "dropoff_datetime",
    "pu_location_id",
    "do_location_id",
    "fare_amount",
]
