"""Reading tables with declared schemas.

A *table set* is a folder holding one Parquet file or directory per table, named
``<table>.parquet``: the four source snapshots, their ``raw_`` histories, the load log, the
source count log and the item catalog. Every read declares its schema, so nothing is inferred
and a renamed or retyped column fails loudly instead of silently changing results.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplytrail import specs
from supplytrail.specs import TableSpec


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_parquet(
    spark: SparkSession, path: str, schema: T.StructType, *, missing_ok: bool = False
) -> DataFrame:
    """Read Parquet with a declared schema; a missing path reads as an empty table when allowed."""
    try:
        df = spark.read.schema(schema).parquet(path)
        if missing_ok:
            # Listing happens lazily for some paths; touch the file index now so a missing
            # directory is reported here rather than at the first action.
            df.inputFiles()
        return df.select(*schema.fieldNames())
    except AnalysisException as exc:
        if missing_ok and "PATH_NOT_FOUND" in str(exc):
            return empty_frame(spark, schema)
        raise


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# Files a stream takes up in one micro-batch.
FILES_PER_BATCH = 1000


def table_stream(
    spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """A table as a stream of its files, whether it is one file or a folder of part files."""
    # Streams take a single file only as the match of a pattern, so the last letter becomes one.
    path = path if path.endswith("*") else f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


class TableSet:
    """The tables of one folder, read with their declared schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def path(self, name: str) -> str:
        return table_path(self.dir, name)

    def read(self, name: str, schema: T.StructType, *, missing_ok: bool = False) -> DataFrame:
        """A table's declared columns; one that the stored files lack is an error, not null."""
        path = self.path(name)
        found = read_parquet(self.spark, path, schema, missing_ok=missing_ok)
        if found.inputFiles():
            stored = {column.lower() for column in self.spark.read.parquet(path).columns}
            absent = [column for column in schema.fieldNames() if column.lower() not in stored]
            if absent:
                raise ValueError(f"{path} has no column {', '.join(absent)}")
        return found

    def source(self, spec: TableSpec) -> DataFrame:
        """A source table. Its quantity keeps the stored type, so that validation finds a value
        too large for the declared one, where the read would fail as a whole."""
        stored = self.spark.read.parquet(self.path(spec.name)).schema
        quantity = next((f.dataType for f in stored if f.name.lower() == "cantidad"), None)
        fields = [
            T.StructField(f.name, quantity) if f.name == "cantidad" and quantity else f
            for f in spec.source_schema.fields
        ]
        return self.read(spec.name, T.StructType(fields))

    def raw(self, spec: TableSpec) -> DataFrame:
        return self.read(spec.raw_name, spec.raw_schema)

    def raws(self) -> dict[str, DataFrame]:
        return {t.name: self.raw(t) for t in specs.SOURCE_TABLES}

    def ingest_state(self) -> DataFrame:
        return self.read("ingest_state", specs.INGEST_STATE_SCHEMA, missing_ok=True)

    def source_row_counts(self) -> DataFrame:
        return self.read("source_row_counts", specs.SOURCE_COUNTS_SCHEMA, missing_ok=True)

    def catalog(self) -> DataFrame:
        return self.read("insumos", specs.CATALOG_SCHEMA)

    def count_rows(self, name: str) -> int | None:
        """Rows of a table, or None when the table does not exist."""
        try:
            return self.spark.read.parquet(self.path(name)).count()
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return None
            raise


# Rows fetched per round trip from a database; keeps executor memory bounded per partition.
JDBC_FETCH_SIZE = 50_000


def source_scan(
    spark: SparkSession, source: str | Mapping[str, str], spec: TableSpec
) -> DataFrame:
    """A source table's declared columns, from a folder of Parquet tables or from a database.

    ``source`` is either a folder holding ``<table>.parquet`` or a mapping of JDBC options (at
    least ``url``; add ``partitionColumn``, ``lowerBound``, ``upperBound`` and ``numPartitions``
    for a parallel read). Columns are cast to their declared types; a cursor filter applied
    afterwards reaches the database query as a pushed filter.
    """
    if isinstance(source, str):
        return TableSet(spark, source).source(spec)
    options = {"dbtable": spec.name, "fetchsize": str(JDBC_FETCH_SIZE), **source}
    raw = spark.read.format("jdbc").options(**options).load()
    return raw.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.source_schema.fields]
    )
