"""Storage layers written by the validation jobs and the star-schema tables.

Layout under a storage root ``R`` for dataset ``ds`` and run date ``D``:

* ``R/staging/ds/load_date=D/``  valid rows, typed (Parquet)
* ``R/rejected/ds/load_date=D/`` rejected rows with ``error_reason`` (Parquet)
* ``R/audit/ds/load_date=D/``    one JSON audit record

Each write replaces only its own ``load_date=D`` directory (a leaf overwrite),
so other dates stay and a rerun with fewer rows leaves nothing stale. Dynamic
partition overwrite is not used: it would keep old rejects after a clean rerun.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.audit import AUDIT_SCHEMA, FAILED, Run
from tidemark.operators.specs import SPECS
from tidemark.operators.star import STAGING_SCHEMAS, staging_table

SAVE_MODES = {
    "replace": "overwrite",
    "overwrite": "overwrite",
    "error-if-exists": "errorifexists",
    "errorifexists": "errorifexists",
    "error": "errorifexists",
    "append": "append",
    "ignore": "ignore",
}


def layer_dir(root: str, layer: str, dataset: str, run_date: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{dataset}/load_date={run_date}"


def write_layer(df: DataFrame, root: str, layer: str, dataset: str, run_date: str) -> str:
    """Replace ``layer/dataset/load_date=run_date`` with ``df`` (written even with no rows)."""
    path = layer_dir(root, layer, dataset, run_date)
    df.write.mode("overwrite").parquet(path)
    return path


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing was ever written there."""
    return error.getCondition() == "PATH_NOT_FOUND"


def empty_layer(spark: SparkSession, root: str, layer: str, dataset: str, run_date: str) -> None:
    """Replace an earlier output of ``run_date``, if there is one, by a table without rows."""
    try:
        schema = read_layer(spark, root, layer, dataset, run_date).schema
    except AnalysisException as exc:
        if not is_missing(exc):
            raise
        return
    write_layer(spark.createDataFrame([], schema), root, layer, dataset, run_date)


def stored_dates(spark: SparkSession, root: str, layer: str, dataset: str) -> list[str]:
    """Run dates that have a folder in the layer, as yyyy-MM-dd; one per run, so the list is short."""
    folders = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{layer}/{dataset}")
    files = folders.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(folders)] if files.exists(folders) else []
    return sorted(n.removeprefix("load_date=") for n in names if n.startswith("load_date="))


def read_layer(
    spark: SparkSession,
    root: str,
    layer: str,
    dataset: str,
    run_date: str,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read one leaf directory; its rows keep the ``load_date`` stored in the files."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(layer_dir(root, layer, dataset, run_date))


def write_audit(record: DataFrame, root: str, dataset: str, run_date: str) -> str:
    """Replace the run date's audit record with ``record`` as a single JSON file."""
    path = layer_dir(root, "audit", dataset, run_date)
    record.coalesce(1).write.mode("overwrite").json(path)
    return path


def write_gate_failures(gates: DataFrame, root: str) -> None:
    """Write the audit record of every FAILED load in ``gates`` (dataset, load_date, status, error_message).

    Each record replaces the one of its own dataset and load date. The records
    are written as lines of JSON, since a partition column leaves the files.
    """
    day = F.col("load_date").cast("string")
    for dataset, spec in SPECS.items():
        staging, rejected = (
            F.concat(F.lit(f"{root.rstrip('/')}/{layer}/{dataset}/load_date="), day, F.lit("/"))
            for layer in ("staging", "rejected")
        )
        values = {
            "job_name": F.lit(spec.job_name),
            "dataset": F.lit(dataset),
            "load_date": day,
            "run_timestamp": F.concat(day, F.lit("T00:00:00")),
            "source_path": F.lit(Run(root, "", "").source_path(dataset)),
            "staging_path": staging,
            "rejected_path": rejected,
            "total_rows": F.lit(0),
            "valid_rows": F.lit(0),
            "invalid_rows": F.lit(0),
            "invalid_reason_summary": F.lit(""),
            "status": F.col("status"),
            "error_message": F.col("error_message"),
        }
        record = F.to_json(F.struct(*[values[c].alias(c) for c in AUDIT_SCHEMA.names])).alias("value")
        failed = gates.where((F.col("dataset") == dataset) & (F.col("status") == FAILED)).select("load_date", record)
        writer = failed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("load_date").text(f"{root.rstrip('/')}/audit/{dataset}")


def read_audit(spark: SparkSession, root: str, dataset: str, run_date: str) -> DataFrame:
    """Read an audit record with the fixed 13-field schema; an absent message is NULL."""
    return spark.read.schema(AUDIT_SCHEMA).json(layer_dir(root, "audit", dataset, run_date))


def staging_schema(dataset: str) -> T.StructType:
    return T.StructType(
        [T.StructField(n, T._parse_datatype_string(t)) for n, t in STAGING_SCHEMAS[dataset]]
    )


def declare_staging_table(
    spark: SparkSession, root: str, dataset: str, run_date: str, name: str | None = None
) -> DataFrame:
    """Expose one run date's staging directory under the declared table schema.

    Columns are selected by name, so extra staged columns are ignored and a
    declared column the files lack reads as NULL. The table is registered as a
    temporary view ``staging_<dataset>`` (or ``name``).
    """
    staged = spark.read.parquet(layer_dir(root, "staging", dataset, run_date))
    table = staging_table(staged, dataset)
    table.createOrReplaceTempView(name or f"staging_{dataset}")
    return table


def materialize(df: DataFrame, name: str, path: str, mode: str = "replace") -> DataFrame:
    """Store ``df`` as the named Parquet table ``name`` at ``path``; returns the table.

    ``mode`` is ``replace`` or ``error-if-exists`` (Spark save mode names work too).
    With ``error-if-exists`` an existing table makes the call fail and stays unchanged.
    """
    save_mode = SAVE_MODES[mode]
    df.write.format("parquet").mode(save_mode).option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def replace_tables(tables: dict[str, DataFrame], location: str) -> None:
    """Store all ``tables`` under the new folder ``location``, then point their names there.

    Names change only once every table is written, so a build that fails halfway
    leaves the earlier tables as they were. Their files stay for running readers.
    """
    for name, df in tables.items():
        df.write.parquet(f"{location}/{name}")
    for name, df in tables.items():
        spark, path = df.sparkSession, f"{location}/{name}"
        if spark.catalog.tableExists(name) and spark.table(name).dtypes == df.dtypes:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
        else:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
            spark.catalog.createTable(name, path, "parquet")


def register_loads(
    spark: SparkSession, table: str, dataset_root: str, columns: list[str] | tuple[str, ...]
) -> DataFrame:
    """Register every ``load_date=`` directory under ``dataset_root`` as a table partition.

    Creates the CSV table if needed, then recovers partitions from the folder
    listing, so loads landed since the last call become queryable by name.
    Returns the registered partitions (one ``load_date`` per row).
    """
    cols = ", ".join(f"`{c}` STRING" for c in columns)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({cols}, load_date DATE) USING csv "
        f"OPTIONS (header 'true', path '{dataset_root}') PARTITIONED BY (load_date)"
    )
    spark.catalog.recoverPartitions(table)
    parts = spark.sql(f"SHOW PARTITIONS {table}")
    return parts.select(
        F.regexp_extract("partition", r"load_date=(.*)", 1).cast("date").alias("load_date")
    )
