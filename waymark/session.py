"""Session settings the jobs are designed for.

Adaptive execution re-plans joins from measured sizes, splits skewed join
partitions (a person or delivery holding a large share of the rows) and merges
small shuffle partitions. Timestamps are read and shown in UTC. The library's own
results do not depend on the session time zone; the setting only makes displayed
values match the stored instants.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
}


def configure(builder: SparkSession.Builder, **overrides: str) -> SparkSession.Builder:
    """Apply the recommended settings to a session builder; ``overrides`` win."""
    for key, value in {**RECOMMENDED, **overrides}.items():
        builder = builder.config(key, value)
    return builder
