"""Session settings and shared storage locations.

Every job pins the session time zone to UTC: trip times are wall-clock
values without a zone, and durations, calendar parts and row keys must not
move with the cluster's local zone.

Jobs that write tables (silver, gold, reports, models, streaming state)
write below the shared folder that the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting
gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import sys
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Runtime re-planning: coalesce small shuffles, split skewed join keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Timestamps written with min/max statistics so year filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Row keys, most of a stored trip, are hexadecimal text: only a codec with entropy coding halves them.
    "spark.sql.parquet.compression.codec": "zstd",
    # Trips go to the files of their months as they come; sorting them by month first takes a third of the write.
    "spark.sql.maxConcurrentOutputFileWriters": "24",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on and return the session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


#: Folder made for each local application that names none, by application id.
_local_dirs: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for tables, reports, models and stream state.

    Read from ``spark.checkpoint.dir``.  A local-mode session without it
    gets a new folder under the system temporary directory, the same one
    for as long as the application runs.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder that "
                "every executor can reach"
            )
        if context.applicationId not in _local_dirs:
            _local_dirs[context.applicationId] = tempfile.mkdtemp(prefix="tripmart-")
        path = _local_dirs[context.applicationId]
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder name below the shared folder for one run of ``job``."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(shared_dir(spark), "tripmart", f"{job}-{stamp}-{uuid.uuid4().hex[:8]}")


def utc_now_iso() -> str:
    """One ISO-8601 UTC text, taken once per run on the driver."""
    return datetime.now(timezone.utc).replace(tzinfo=None).isoformat()


def report(what: str, value: object) -> None:
    """Tell whoever runs a job what it found, at any log level."""
    print(f"{what}: {value}", file=sys.stderr, flush=True)
