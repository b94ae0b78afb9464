"""Spark session helpers shared by jobs and tests."""

from __future__ import annotations

from pyspark.sql import SparkSession


def session_defaults() -> dict[str, str]:
    """Settings every job relies on: UTC timestamps and adaptive execution."""
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Set the runtime options the jobs depend on, on an existing session."""
    for key, value in session_defaults().items():
        spark.conf.set(key, value)
    return spark


# Most bytes of rows that go to a Python worker at once; a longer row goes alone.
PYTHON_BATCH = "4m"


def small_python_batches(spark: SparkSession) -> None:
    """Pass rows to Python in batches of at most ``PYTHON_BATCH`` unless the session sets a size of its own.

    Spark fills batches up to 64 MB, and a worker holds a batch several times
    over while it works on it. Steps that pass long texts call this, so that
    a worker needs the same memory however many texts its task reads.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if key not in spark.conf.getAll:
        spark.conf.set(key, PYTHON_BATCH)
