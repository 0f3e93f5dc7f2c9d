"""Spark settings that the library relies on, and a session builder with sensible defaults."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Keep the last value of a duplicate JSON key instead of failing to parse the document.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Schemaless records may have keys that differ only in case, which cannot be shredded into Parquet columns.
    "spark.sql.variant.inferShreddingSchema": "false",
    # Split skewed join partitions even if doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # A single migration exceeds Spark's default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ARROW_MAX_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session. Readers and entry points call this automatically."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def arrow_batch_bytes(spark: SparkSession, size: int) -> Iterator[None]:
    """Limit Arrow batches sent to Python workers to about ``size`` bytes for actions run in this context."""
    previous_size = spark.conf.get(_ARROW_MAX_BYTES_KEY, None)
    spark.conf.set(_ARROW_MAX_BYTES_KEY, str(size))
    try:
        yield
    finally:
        if previous_size is None:
            spark.conf.unset(_ARROW_MAX_BYTES_KEY)
        else:
            spark.conf.set(_ARROW_MAX_BYTES_KEY, previous_size)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("recordlift").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())
