"""Diagnostics of landed raw files against the manifest and the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import landing
from tidemark.operators.audit import FAILED
from tidemark.operators.specs import DATASET_ORDER
from tidemark.plans.loads import Loads
from tidemark.session import ensure_checkpoint_dir, work_dir
from tidemark.sources.catalog import read_register, register_new_loads
from tidemark.sources.layers import empty_layer, stored_dates, write_gate_failures


def late_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Files that landed on a later day than their load date."""
    return landing.late_landed_files(Loads(spark, root).landed_files)


def header_drift(spark: SparkSession, root: str) -> DataFrame:
    """Files whose header differs from the declared one, and how."""
    return landing.header_drift(Loads(spark, root).landed_files)


def files_missing_required_columns(spark: SparkSession, root: str) -> DataFrame:
    """Files lacking a required column, with the gate's message."""
    return landing.files_missing_columns(Loads(spark, root).landed_files)


def empty_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Listed files that hold no raw rows (header-only or zero-byte)."""
    loads = Loads(spark, root)
    with_rows = landing.files_with_rows({ds: loads.raw(ds) for ds in DATASET_ORDER})
    return landing.empty_files(loads.landed_files, with_rows)


def _per_dataset(loads: Loads, build) -> DataFrame:
    frames = [build(loads.raw(ds)).select(F.lit(ds).alias("dataset"), "*") for ds in DATASET_ORDER]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def rows_per_load(loads: Loads) -> DataFrame:
    """(dataset, load_date, rows) over the raw tables."""
    return _per_dataset(
        loads, lambda raw: raw.groupBy("load_date").agg(F.count(F.lit(1)).alias("rows"))
    )


def rows_per_file(loads: Loads) -> DataFrame:
    """(dataset, source_file, rows) over the raw tables."""
    return _per_dataset(
        loads, lambda raw: raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    )


def daily_gate_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Gate status and message of each landed load taken alone.

    Loads that fail get their FAILED audit record under ``out`` (default: a fresh
    work folder). Nothing is staged or rejected for them. Loads that pass get
    their record from the run that validates them.
    """
    loads = Loads(spark, root)
    ensure_checkpoint_dir(spark)
    gates = landing.load_gates(loads.landed_files, rows_per_load(loads)).checkpoint()
    write_gate_failures(gates, out or work_dir(spark, "gates"))
    return gates


def failed_daily_runs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Runs that fail because, at the end of their load date, files are missing, lack a column or are empty.

    All runs are judged in one pass, each by its own load's files that had landed
    by then. Each failed run gets its FAILED audit record under ``out`` (default:
    a fresh work folder), and rows that an earlier run of its date staged or
    rejected there go.
    """
    loads, out = Loads(spark, root), out or work_dir(spark, "failed-runs")
    ensure_checkpoint_dir(spark)
    gates = landing.day_end_gates(loads.landed_files, rows_per_file(loads)).checkpoint()
    write_gate_failures(gates, out)
    failed = gates.where(F.col("status") == FAILED)
    for layer in ("staging", "rejected"):
        for dataset in DATASET_ORDER:
            stored = stored_dates(spark, out, layer, dataset)
            if stored:
                again = failed.where((F.col("dataset") == dataset) & F.col("load_date").cast("string").isin(stored))
                for row in again.select("load_date").collect():
                    empty_layer(spark, out, layer, dataset, str(row["load_date"]))
    return failed.select("dataset", "load_date", "status", "total_rows", "error_message")


def registered_partitions(
    spark: SparkSession, root: str, location: str | None = None, database: str = "default"
) -> DataFrame:
    """Register newly landed loads as partitions of one table per dataset, and list all registered loads.

    The tables ``<database>.landed_<dataset>`` lie under ``location``, each load in
    its own ``load_date=`` folder. A call adds the load dates that are not
    registered yet, empty loads too, and leaves earlier ones as they are. Without a
    ``location`` the tables begin anew in a fresh work folder. A call that stops
    halfway is made good by the next one.
    """
    loads = Loads(spark, root)
    fresh, location = location is None, location or work_dir(spark, "landed")
    for dataset in DATASET_ORDER:
        table = f"{database}.landed_{dataset}"
        if fresh:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
        manifest = loads.landed_files.where(F.col("dataset") == dataset)
        register_new_loads(spark, table, location, dataset, manifest, loads.raw(dataset))
    return read_register(spark, location)
