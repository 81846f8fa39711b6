"""Warehouse storage on plain Parquet in a shared folder.

Layout under ``root``::

    raw/<table>/_load_month=yyyymm/_batch=<id>/   append-only history of every extracted version
    merged/<table>/<run>/_load_month=yyyymm/      its small files, merged
    merged/<table>/_merges/                       which files each merge wrote and replaced
    state/ingest_state/                     append-only load log, one row per stored batch
    state/source_row_counts/                append-only source size log
    quarantine/<table>/                     rejected source rows with table, reason and load time
    archive/source/<table>/yyyy/mm/<yyyy-mm-dd>_<batch>/   one zstd Parquet set per batch
    marts/<name>/<version>/                 every built version of a mart
    marts/<name>/_published/                append-only publish log; the newest row is current

A warehouse may *attach* existing tables read-only (for example the history kept by a previous
system). Reads then return the attached rows followed by everything this warehouse appended, and
writes never touch the attached files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplytrail import specs
from supplytrail.functions.columns import month_bucket, utc_date
from supplytrail.sources.tables import empty_frame, read_parquet
from supplytrail.specs import TableSpec

LOAD_MONTH = "_load_month"
BUSINESS_MONTH = "_fecha_month"
BATCH_PARTITION = "_batch"
QUARANTINE_SCHEMA_EXTRA = (
    T.StructField("_table_name", T.StringType(), True),
    T.StructField("_reason", T.StringType(), True),
    T.StructField("_quarantined_at", T.TimestampType(), True),
)
PUBLISH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("mart", T.StringType(), True),
        T.StructField("version", T.StringType(), True),
        T.StructField("paths", T.ArrayType(T.StringType()), True),
        T.StructField("row_count", T.LongType(), True),
        T.StructField("published_at", T.TimestampType(), True),
    ]
)
MERGE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("written", T.ArrayType(T.StringType()), True),
        T.StructField("replaced", T.ArrayType(T.StringType()), True),
    ]
)
# Files are capped in rows so a batch or mart version lands as several evenly sized files.
MAX_RECORDS_PER_FILE = 2_000_000


def quarantine_schema(spec: TableSpec) -> T.StructType:
    """Source columns with the quantity as text, since it may fit no declared type, then why and
    when the row was rejected."""
    source = [
        T.StructField(f.name, T.StringType(), True) if f.name == "cantidad" else f
        for f in spec.source_schema.fields
    ]
    return T.StructType(source + list(QUARANTINE_SCHEMA_EXTRA))


def utc_micros(moment: datetime) -> int:
    """Microseconds since the epoch of an aware datetime."""
    if moment.tzinfo is None:
        raise ValueError("timestamps must be timezone-aware (UTC)")
    delta = moment - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def from_micros(micros: int) -> datetime:
    return datetime.fromtimestamp(micros // 1_000_000, tz=timezone.utc).replace(
        microsecond=micros % 1_000_000
    )


def ts_lit(moment: datetime):
    """A timestamp literal that means the same instant in any session time zone."""
    return F.timestamp_micros(F.lit(utc_micros(moment)))


def file_name(path: str) -> str:
    """The last three parts of a raw file's path, which tell it from all others of its table."""
    return "/".join(path.split("/")[-3:])


def archive_dir(table: str, batch_id: str, ingested_at: datetime) -> str:
    """Relative archive location of a batch: ``source/<table>/yyyy/mm/yyyy-mm-dd_<batch>``."""
    day = ingested_at.astimezone(timezone.utc).date()
    return f"source/{table}/{day:%Y}/{day:%m}/{day:%Y-%m-%d}_{batch_id}"


@dataclass(frozen=True)
class Warehouse:
    """A warehouse rooted at a shared folder, optionally over attached read-only history.

    ``fresh`` marks a warehouse made in a new folder in this process: it then knows which of its
    own tables it has written and reads only those, instead of probing folders that cannot exist.
    ``by_business_month`` files raw rows by the month of ``fecha`` instead of the month of their load;
    it must stay the same for the life of a warehouse.
    """

    root: str
    attached: Mapping[str, str] = field(default_factory=dict)
    fresh: bool = False
    by_business_month: bool = False
    _written: set = field(default_factory=set, compare=False, repr=False)

    def holds(self, key: str) -> bool:
        return not self.fresh or key in self._written

    def mark_written(self, key: str) -> None:
        self._written.add(key)

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def month_column(self) -> str:
        return BUSINESS_MONTH if self.by_business_month else LOAD_MONTH

    def month_of_row(self) -> Column:
        """The month, as yyyymm, that a raw row is filed under."""
        return month_bucket("fecha" if self.by_business_month else utc_date(specs.INGESTED_AT))

    def ensure_tables(self, spark: SparkSession, marts: bool = False) -> Warehouse:
        """Create the warehouse's own tables empty where they do not exist yet.

        Readers then always find a table, never a missing folder. Appending an empty frame
        leaves an existing table's rows as they are, so this is safe on every start. Publish
        logs are created by the first publish, or here with ``marts``.
        """
        for spec in specs.SOURCE_TABLES:
            empty_frame(spark, spec.raw_schema).withColumn(self.month_column, F.lit(0)).withColumn(
                BATCH_PARTITION, F.lit("")
            ).write.mode("append").partitionBy(self.month_column, BATCH_PARTITION).parquet(
                self.path("raw", spec.name)
            )
            self.mark_written(self.path("raw", spec.name))
            empty_frame(spark, quarantine_schema(spec)).withColumn(BATCH_PARTITION, F.lit("")).write.mode(
                "append"
            ).partitionBy(BATCH_PARTITION).parquet(self.path("quarantine", spec.name))
            self.mark_written(self.path("quarantine", spec.name))
        for name, schema in (
            ("ingest_state", specs.INGEST_STATE_SCHEMA),
            ("source_row_counts", specs.SOURCE_COUNTS_SCHEMA),
        ):
            empty_frame(spark, schema).write.mode("append").parquet(self.path("state", name))
            self.mark_written(self.path("state", name))
        for mart in (specs.MART_EVENTS, specs.MART_GAP, specs.MART_INDICATORS) if marts else ():
            empty_frame(spark, PUBLISH_LOG_SCHEMA).write.mode("append").parquet(
                self.path("marts", mart, "_published")
            )
            self.mark_published(mart)
        return self

    # -- reading -------------------------------------------------------------------------------
    def _read(
        self, spark: SparkSession, name: str, own: str, schema: T.StructType
    ) -> DataFrame:
        frames = []
        if name in self.attached:
            frames.append(read_parquet(spark, self.attached[name], schema))
        if self.holds(own):
            frames.append(read_parquet(spark, own, schema, missing_ok=True))
        if not frames:
            return empty_frame(spark, schema)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def raw(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        if spec.raw_name not in self.attached:
            return self.appended_raw(spark, spec)
        attached = read_parquet(spark, self.attached[spec.raw_name], spec.raw_schema)
        if not self.holds(self.path("raw", spec.name)):
            return attached
        return attached.unionByName(self.appended_raw(spark, spec))

    def appended_raw(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        """Raw rows this warehouse appended itself; attached history is left out."""
        path = self.path("raw", spec.name)
        if not self.holds(path):
            return empty_frame(spark, spec.raw_schema)
        merges = self._merges(spark, spec)
        if not merges:
            return read_parquet(spark, path, spec.raw_schema, missing_ok=True)
        return self.read_raw_files(spark, spec, self._files_after(spark, spec, merges))

    def _merges(self, spark: SparkSession, spec: TableSpec) -> list:
        log = self.path("merged", spec.name, "_merges")
        return read_parquet(spark, log, MERGE_LOG_SCHEMA, missing_ok=True).collect() if self.holds(log) else []

    def _files_after(self, spark: SparkSession, spec: TableSpec, merges: list) -> list[str]:
        stored = read_parquet(spark, self.path("raw", spec.name), spec.raw_schema, missing_ok=True)
        replaced = {name for merge in merges for name in merge["replaced"]}
        written = [self.path("merged", spec.name, name) for merge in merges for name in merge["written"]]
        return [f for f in [*map(unquote, stored.inputFiles()), *written] if file_name(f) not in replaced]

    def raw_files(self, spark: SparkSession, spec: TableSpec) -> list[str]:
        """The files that readers of the appended raw rows use now."""
        if not self.holds(self.path("raw", spec.name)):
            return []
        return self._files_after(spark, spec, self._merges(spark, spec))

    def read_raw_files(self, spark: SparkSession, spec: TableSpec, files: Iterable[str]) -> DataFrame:
        return spark.read.schema(spec.raw_schema).parquet(*files)

    def replace_raw_files(self, rows: DataFrame, spec: TableSpec, replaced: Iterable[str]) -> None:
        """Store rows in new files, one for each month of a partition, in place of the given files.

        Readers switch with the one log row written last. The replaced files stay on disk for readers
        that still use them; a run stopped earlier leaves files that nobody reads.
        """
        spark = rows.sparkSession
        run = self.path("merged", spec.name, uuid.uuid4().hex)
        rows.write.option("compression", "zstd").partitionBy(self.month_column).parquet(run)
        written = [file_name(unquote(f)) for f in read_parquet(spark, run, spec.raw_schema).inputFiles()]
        log = self.path("merged", spec.name, "_merges")
        merge = spark.createDataFrame([(written, [file_name(f) for f in replaced])], MERGE_LOG_SCHEMA)
        merge.coalesce(1).write.mode("append").parquet(log)
        self.mark_written(log)

    def ingest_state(self, spark: SparkSession) -> DataFrame:
        return self._read(
            spark, "ingest_state", self.path("state", "ingest_state"), specs.INGEST_STATE_SCHEMA
        )

    def source_row_counts(self, spark: SparkSession) -> DataFrame:
        return self._read(
            spark,
            "source_row_counts",
            self.path("state", "source_row_counts"),
            specs.SOURCE_COUNTS_SCHEMA,
        )

    def quarantine(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        schema = quarantine_schema(spec)
        path = self.path("quarantine", spec.name)
        if not self.holds(path):
            return empty_frame(spark, schema)
        return read_parquet(spark, path, schema, missing_ok=True)

    def has_batch(self, spark: SparkSession, spec: TableSpec, batch_id: str) -> bool:
        """Whether a batch of a table is logged or has raw rows; reads its own partition only."""
        logged = self.ingest_state(spark).where(
            (F.col("table_name") == spec.name) & (F.col("last_batch_id") == batch_id)
        )
        if not logged.isEmpty():
            return True
        path = self.path("raw", spec.name)
        if not self.holds(path):
            return False
        partition = T.StructType([T.StructField(BATCH_PARTITION, T.StringType())])
        rows = read_parquet(spark, path, partition, missing_ok=True)
        return not rows.where(F.col(BATCH_PARTITION) == batch_id).isEmpty()

    # -- appending -------------------------------------------------------------------------------
    def append_raw(self, batch: DataFrame, spec: TableSpec) -> None:
        """Append versions to the raw history; rows are never updated or deleted.

        Each batch lands in its own partition folder and the write replaces only the partitions
        it carries, so retrying a batch after a lost executor or a crash rewrites the same rows
        instead of storing them twice.
        """
        (
            batch.select(*spec.raw_columns)
            .withColumn(self.month_column, self.month_of_row())
            .withColumn(BATCH_PARTITION, F.col(specs.BATCH_ID))
            .sortWithinPartitions(specs.KEY, specs.INGESTED_AT)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "zstd")
            .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
            .partitionBy(self.month_column, BATCH_PARTITION)
            .parquet(self.path("raw", spec.name))
        )
        self.mark_written(self.path("raw", spec.name))

    def append_state(self, rows: DataFrame) -> None:
        rows.select(*specs.INGEST_STATE_SCHEMA.fieldNames()).coalesce(1).write.mode(
            "append"
        ).parquet(self.path("state", "ingest_state"))
        self.mark_written(self.path("state", "ingest_state"))

    def append_source_counts(self, rows: DataFrame) -> None:
        rows.select(*specs.SOURCE_COUNTS_SCHEMA.fieldNames()).coalesce(1).write.mode(
            "append"
        ).parquet(self.path("state", "source_row_counts"))
        self.mark_written(self.path("state", "source_row_counts"))

    def append_quarantine(self, rejected: DataFrame, spec: TableSpec, batch_id: str) -> None:
        """Add rejected rows in full, filed under the load's batch."""
        (
            rejected.select(*quarantine_schema(spec).fieldNames())
            .withColumn(BATCH_PARTITION, F.lit(batch_id))
            .write.mode("append")
            .option("compression", "zstd")
            .partitionBy(BATCH_PARTITION)
            .parquet(self.path("quarantine", spec.name))
        )
        self.mark_written(self.path("quarantine", spec.name))

    def write_archive(
        self,
        batch: DataFrame,
        spec: TableSpec,
        batch_id: str,
        ingested_at: datetime,
        replace: bool = False,
    ) -> str:
        """Write one batch as zstd Parquet at its own path.

        An existing batch path is an error, unless ``replace`` is set for the replay of the very
        same batch (a streaming micro-batch re-run after a restart carries the same rows).
        """
        target = self.path("archive", archive_dir(spec.name, batch_id, ingested_at))
        (
            batch.select(*spec.raw_columns)
            .sortWithinPartitions(specs.CURSOR, specs.KEY)
            .write.mode("overwrite" if replace else "errorifexists")
            .option("compression", "zstd")
            .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
            .parquet(target)
        )
        self.mark_written(self.path("archive", "source", spec.name))
        return target

    def read_archive(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        """Every archived row of a table, whatever the file names below its folder."""
        path = self.path("archive", "source", spec.name)
        if not self.holds(path):
            return empty_frame(spark, spec.raw_schema)
        return read_archive_tree(spark, path, spec)

    # -- marts --------------------------------------------------------------------------------
    def publish_log(self, spark: SparkSession, mart: str) -> DataFrame:
        path = self.path("marts", mart, "_published")
        if not self.holds(path):
            return empty_frame(spark, PUBLISH_LOG_SCHEMA)
        return read_parquet(spark, path, PUBLISH_LOG_SCHEMA, missing_ok=True)

    def mark_published(self, mart: str) -> None:
        self.mark_written(self.path("marts", mart, "_published"))

    def current_mart_paths(self, spark: SparkSession, mart: str) -> list[str] | None:
        """Folders of the current published version of a mart (None before the first publish)."""
        row = (
            self.publish_log(spark, mart)
            .orderBy(F.desc("published_at"), F.desc("version"))
            .select("paths")
            .first()
        )
        return None if row is None else list(row["paths"])

    def read_mart(self, spark: SparkSession, mart: str, schema: T.StructType) -> DataFrame:
        """The current published version of a mart, or an empty table before the first publish."""
        paths = self.current_mart_paths(spark, mart)
        if paths is None:
            return empty_frame(spark, schema)
        if not paths:
            return empty_frame(spark, schema)
        return spark.read.schema(schema).parquet(*paths).select(*schema.fieldNames())

    def scan(self, spark: SparkSession, name: str) -> DataFrame:
        """A raw history (``raw_<table>``) or the current version of a mart, by name."""
        for spec in specs.SOURCE_TABLES:
            if name == spec.raw_name:
                return self.raw(spark, spec)
        marts = {
            specs.MART_EVENTS: specs.EVENT_SCHEMA,
            specs.MART_GAP: specs.GAP_SCHEMA,
            specs.MART_INDICATORS: specs.INDICATOR_SCHEMA,
        }
        if name in marts:
            return self.read_mart(spark, name, marts[name])
        raise KeyError(f"unknown warehouse table {name!r}")

    def register_views(self, spark: SparkSession) -> list[str]:
        """Register the raw histories and the current marts as temporary views for SQL users.

        Views resolve the current mart version when registered; register again after a publish.
        """
        names = [t.raw_name for t in specs.SOURCE_TABLES]
        names += [specs.MART_EVENTS, specs.MART_GAP, specs.MART_INDICATORS]
        for name in names:
            self.scan(spark, name).createOrReplaceTempView(name)
        return names

    def new_version(self, mart: str, at: datetime) -> tuple[str, str]:
        version = f"v{utc_micros(at):016d}_{uuid.uuid4().hex[:8]}"
        return version, self.path("marts", mart, version)


def read_archive_tree(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read every Parquet file below ``folder`` recursively; missing folder reads as empty."""
    try:
        df = (
            spark.read.schema(spec.raw_schema)
            .option("recursiveFileLookup", "true")
            .parquet(folder)
        )
        df.inputFiles()
        return df.select(*spec.raw_columns)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return empty_frame(spark, spec.raw_schema)
        raise
