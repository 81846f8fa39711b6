"""Session settings the library is designed for.

Results do not depend on the session time zone (time arithmetic goes through ``unix_micros``),
but UTC keeps displayed timestamps equal to the stored ones. Timestamps are written as Parquet
INT64 microseconds, readable by any Parquet reader, instead of the legacy INT96. Adaptive query
execution re-plans joins and shuffles from runtime sizes, coalesces small shuffle partitions and
splits skewed ones.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure_session(spark: SparkSession, overrides: dict[str, str] | None = None) -> None:
    """Apply the recommended settings (and any overrides) to a session."""
    for key, value in {**RECOMMENDED, **(overrides or {})}.items():
        spark.conf.set(key, value)
