"""Recommended Spark settings for the registry's jobs.

The plans rely on adaptive execution: partition coalescing keeps small
shuffles cheap, skew-join splitting handles hot keys (a manufacturer or a
postal code holding a large share of rows) on the join side, and
broadcast joins are left to Spark's size threshold, with sort-merge joins
beyond it. Size `shuffle_partitions` so that one partition holds roughly
128-256 MB of shuffled data at the largest stage (about 20,000 for a
multi-terabyte appliance table); adaptive execution coalesces the rest.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(shuffle_partitions: int) -> dict[str, str]:
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.session.timeZone": "UTC",
    }


def configure(builder: SparkSession.Builder, shuffle_partitions: int) -> SparkSession.Builder:
    """Apply the recommended settings to a session builder (the checkpoint folder stays the cluster's)."""
    for key, value in recommended_conf(shuffle_partitions).items():
        builder = builder.config(key, value)
    return builder
