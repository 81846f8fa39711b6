"""Merging the many small files that daily loads leave in the raw history.

Every load adds files of its own to each month it touches, so a month ends up in hundreds of files
that each mart rebuild has to open. Merged, a month is one file, or several of about a gigabyte.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplytrail import specs
from supplytrail.functions.columns import month_start
from supplytrail.sources.warehouse import Warehouse
from supplytrail.specs import TableSpec

FILE_BYTES = 1 << 30


def files_to_merge(spark: SparkSession, warehouse: Warehouse, spec: TableSpec) -> dict[str, dict[str, int]]:
    """Files and their sizes, by month folder, of the months that loads added files to since their
    last merge. A month in a single file is left as it is, since loads write their files in order."""
    files = warehouse.raw_files(spark, spec)
    if not files:
        return {}
    # Only names and sizes are asked for, so no file is opened.
    sizes = spark.read.format("binaryFile").load(files).select("path", "length").collect()
    months: dict[str, dict[str, int]] = defaultdict(dict)
    merged = set()
    for path, size in sizes:
        month = next(part for part in path.split("/") if part.startswith(f"{warehouse.month_column}="))
        months[month][path] = size
        if path.split("/")[-2] == month:
            merged.add(path)
    return {month: found for month, found in months.items() if len(found) > 1 and not merged.issuperset(found)}


def merge_raw_files(
    spark: SparkSession, warehouse: Warehouse, spec: TableSpec, file_bytes: int = FILE_BYTES
) -> int:
    """Merge the appended raw rows of a table month by month; returns the number of months merged.

    The rows of a month are ordered by id, then load time. No row changes, exact copies included, and
    loads can append before, during and after a merge. Months below ``file_bytes`` are merged in one
    job, a task and a file each; a larger one is dealt over several tasks by ranges of that order. A
    stopped merge can be started again: months it finished stay merged, the others stay as they were.
    Run one merge of a table at a time. A batch that is loaded once more after its merge is stored
    twice, which readers of the newest versions count once.
    """
    months = files_to_merge(spark, warehouse, spec)
    order = [specs.KEY, specs.INGESTED_AT]

    def rows(files: list[str]) -> DataFrame:
        found = warehouse.read_raw_files(spark, spec, files)
        return found.withColumn(warehouse.month_column, warehouse.month_of_row())

    small = [path for files in months.values() if sum(files.values()) < file_bytes for path in files]
    if small:
        together = rows(small).repartition(warehouse.month_column)
        ordered = together.sortWithinPartitions(warehouse.month_column, *order)
        warehouse.replace_raw_files(ordered, spec, small)
    for files in months.values():
        if sum(files.values()) >= file_bytes:
            parts = -(-sum(files.values()) // file_bytes)
            # The change time divides an id that has very many versions of one load.
            ranges = rows(list(files)).repartitionByRange(parts, *order, specs.CURSOR)
            ordered = ranges.sortWithinPartitions(warehouse.month_column, *order)
            warehouse.replace_raw_files(ordered, spec, files)
    return len(months)


def files_by_month(raw: DataFrame) -> DataFrame:
    """``periodo, row_count, batches, files``: rows, load batches and data files of every month."""
    file = F.col("_metadata.file_path").alias("file")
    return (
        raw.select(month_start("fecha").alias("periodo"), specs.BATCH_ID, file)
        .groupBy("periodo", specs.BATCH_ID, "file")
        .agg(F.count(F.lit(1)).alias("rows"))
        .groupBy("periodo")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count_distinct(specs.BATCH_ID).alias("batches"),
            F.count_distinct("file").alias("files"),
        )
    )


def compact_raw_history(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Merge the small files of all raw tables, so that mart rebuilds don't slow down with every load.

    Returns ``table_name, periodo, row_count, batches, files_before, files_after`` for every month of
    business dates; rows and batches are counted after the merge. Archive and load log are not touched.
    """
    reports = []
    for spec in specs.SOURCE_TABLES:
        # The replaced files stay, so their report can be worked out with that of the new ones.
        before = warehouse.appended_raw(spark, spec)
        merge_raw_files(spark, warehouse, spec)
        after = warehouse.appended_raw(spark, spec)
        if not after.inputFiles():
            continue
        old = files_by_month(before).select("periodo", F.col("files").alias("files_before"))
        new = files_by_month(after).withColumnRenamed("files", "files_after")
        reports.append(
            new.join(old, "periodo").select(
                F.lit(spec.name).alias("table_name"), "periodo", "row_count", "batches", "files_before", "files_after"
            )
        )
    if not reports:
        columns = "table_name string, periodo date, row_count long, batches long, files_before long, files_after long"
        return spark.createDataFrame([], columns)
    return reduce(DataFrame.unionByName, reports)
