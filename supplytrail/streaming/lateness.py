"""Streaming monthly dispensed quantity with a lateness bound on the business date.

A month is closed once the newest business date seen lies more than the bound past its last day.
Only current versions count: an update withdraws the version it replaces, also when it moves the
row to another month. A closed month is final: a change that would add to it or withdraw from it
is dropped. A version is judged by the dates that earlier loads reached, where its load is told by
``_ingested_at``, so a row of the very load that closes its month still counts. The stream only
stores the versions, and they are judged when the months are read: files arrive in any order and
number per micro-batch, and the totals do not depend on it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from supplytrail import specs
from supplytrail.functions.columns import exact, month_start
from supplytrail.plans.gap_store import VERSION_SCHEMA, stage_versions
from supplytrail.sources.tables import read_parquet
from supplytrail.sources.warehouse import Warehouse


def fold_dispensings(warehouse: Warehouse, name: str, dispensings: DataFrame) -> None:
    """Store one batch of raw dispensing versions; one stored again after a restart counts once."""
    versions = stage_versions({specs.ENTREGAS.name: dispensings})
    versions.write.mode("append").parquet(warehouse.path("streams", name, "versions"))


def start_monthly_dispensing(
    spark: SparkSession, warehouse: Warehouse, dispensings: DataFrame, name: str
) -> StreamingQuery:
    """Collect the dispensing versions of a stream, from which ``closed_months`` adds up."""
    return (
        dispensings.writeStream.foreachBatch(
            lambda rows, epoch: fold_dispensings(warehouse, name, rows)
        )
        .option("checkpointLocation", warehouse.path("streams", name, "checkpoint"))
        .trigger(availableNow=True)
        .queryName(name)
        .start()
    )


def accepted_versions(versions: DataFrame, loads: DataFrame) -> DataFrame:
    """The version of every id that counts after all loads, taken one after the other.

    ``loads`` has the first month still open (``opened``) for each ``_ingested_at``. Of several
    versions in one load only the newest is looked at.
    """
    version = F.struct("updated_at", "fecha", "insumo_codigo", "cantidad")
    per_load = versions.groupBy("id", "_ingested_at").agg(F.max(version).alias("version"))
    step = F.struct("_ingested_at", "version", "opened")
    steps = per_load.join(F.broadcast(loads), "_ingested_at", "left").groupBy("id").agg(
        F.array_sort(F.collect_list(step)).alias("steps")
    )
    nothing = F.lit(None).cast(steps.schema["steps"].dataType.elementType)

    def after(held: Column, new: Column) -> Column:
        def age(of: Column) -> Column:
            return F.struct(of["version"]["updated_at"], of["_ingested_at"])

        opened = new["opened"]
        is_open = opened.isNull() | (
            (new["version"]["fecha"] >= opened)
            & (held.isNull() | (held["version"]["fecha"] >= opened))
        )
        return F.when((held.isNull() | (age(new) > age(held))) & is_open, new).otherwise(held)

    return steps.select(F.aggregate("steps", nothing, after).alias("held")).select("held.version.*")


def closed_months(
    spark: SparkSession, warehouse: Warehouse, name: str, lateness_days: int = 7
) -> DataFrame:
    """Per item and closed month: the number of current dispensing lines and their quantity."""
    path = warehouse.path("streams", name, "versions")
    versions = read_parquet(spark, path, VERSION_SCHEMA, missing_ok=True)

    def first_open_month(newest: Column) -> Column:
        return month_start(F.date_sub(newest, lateness_days))

    # One row for each load.
    newest = versions.groupBy("_ingested_at").agg(F.max("fecha").alias("newest"))
    earlier = Window.orderBy("_ingested_at").rowsBetween(Window.unboundedPreceding, -1)
    loads = newest.select(
        "_ingested_at", first_open_month(F.max("newest").over(earlier)).alias("opened")
    )
    opened = newest.agg(first_open_month(F.max("newest"))).first()[0]
    return (
        accepted_versions(versions, loads)
        .withColumn("periodo", month_start("fecha"))
        .where(F.col("periodo") < F.lit(opened or date.min))
        .groupBy("insumo_codigo", "periodo")
        .agg(F.count("*").alias("lines"), F.sum(exact("cantidad")).cast("double").alias("cantidad"))
    )
