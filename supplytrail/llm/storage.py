"""Results of intermediate steps, kept in the shared folder of the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame

from supplytrail.jobs.common import run_folder

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a step's result and read it back.

    Later steps do not repeat the work if executors are lost, and the shuffle files of the step are
    freed at once instead of when the driver next collects its garbage.
    """
    spark = df.sparkSession
    folder = run_folder(spark, purpose)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(folder)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(folder)
