"""Shared pieces of the job entry points: default clocks, table access and scratch space.

Every job takes ``(spark, tables_dir)``: a session and a folder of ``<table>.parquet`` tables.
Jobs that write (loads, archives, published marts) write into a fresh run folder below the shared
folder the session names in ``spark.checkpoint.dir``, never into ``tables_dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from supplytrail import specs
from supplytrail.sources.tables import TableSet
from supplytrail.sources.warehouse import Warehouse

UTC = timezone.utc
# The moment the given tables describe: the source snapshot was taken then, so it is the default
# run, build and load time of the jobs.
SNAPSHOT_TIME = datetime(2027, 1, 1, 6, 0, tzinfo=UTC)
# The moment an earlier report is reproduced at, and the cut between two compared mart versions.
REPORT_MOMENT = datetime(2026, 11, 1, 0, 0, tzinfo=UTC)
PREVIOUS_RUN_MOMENT = datetime(2026, 12, 1, 0, 0, tzinfo=UTC)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def tables(spark: SparkSession, tables_dir: str) -> TableSet:
    return TableSet(spark, tables_dir)


def raws(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The four raw histories keyed by source table name."""
    return tables(spark, tables_dir).raws()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master without one, a private folder is made and registered, as tests do; on a
    cluster the setting is required, since a machine-local folder is not visible to executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="supplytrail-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one job run below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/supplytrail-runs/{purpose}-{uuid.uuid4().hex[:12]}"


def attached_warehouse(spark: SparkSession, tables_dir: str, purpose: str) -> Warehouse:
    """A new warehouse that reads the given raw histories and logs as its existing history.

    The given tables are attached read-only; everything the job appends goes to a fresh run
    folder, so the job can be repeated and the input is never modified.
    """
    ts = tables(spark, tables_dir)
    attached = {t.raw_name: ts.path(t.raw_name) for t in specs.SOURCE_TABLES}
    attached["ingest_state"] = ts.path("ingest_state")
    attached["source_row_counts"] = ts.path("source_row_counts")
    return Warehouse(run_folder(spark, purpose), attached, fresh=True)


def empty_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """A new, empty warehouse in a fresh run folder."""
    return Warehouse(run_folder(spark, purpose), fresh=True)


def batch_id_for(table: str, at: datetime) -> str:
    """A repeatable 32-hex batch id for a table and load time."""
    return uuid.uuid5(uuid.NAMESPACE_URL, f"supplytrail:{table}:{at.isoformat()}").hex
