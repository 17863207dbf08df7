"""A SparkSession configured for these jobs, for command-line and local use.

On a cluster the caller usually owns the session; these settings are the
ones the jobs rely on: UTC session time (dates of timestamps are UTC dates),
adaptive execution (partition coalescing, skew splitting, and broadcast of a
join side only once its size has been measured at run time) and ANSI mode,
which Spark enables by default.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Broadcast only what adaptive execution has measured at run time.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove the reliable checkpoints of merged partitions once they are no
    # longer referenced, so long-running streams do not accumulate them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def get_session(master: str | None = None, app_name: str = "epitrends", **conf: str) -> SparkSession:
    """Build or reuse a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
