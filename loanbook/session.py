"""A Spark session configured for the loan-book jobs.

The settings matter at scale: adaptive execution re-plans joins from runtime
sizes (a small side becomes a broadcast only once its real size is known),
splits skewed join partitions (one loan or property can hold a large share of
the child rows), even where the split costs one more shuffle before a later
aggregate or join on the same key, and coalesces small shuffle partitions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``shuffle_partitions`` should be sized so one partition fits an executor
    core's memory at the data's scale (around 128-256 MB of shuffle data per
    partition); adaptive execution coalesces it down for small inputs.
    """
    builder = SparkSession.builder.appName("loanbook")
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
