"""Checks on the manifest of landed raw files: headers, emptiness and lateness.

Headers are compared as comma-separated names, exactly (case and spaces
matter). The per-dataset name lists are small literals, applied with map
lookups rather than joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.specs import DATASET_ORDER, SPECS


def _name_map(attr: str) -> Column:
    pairs = []
    for ds in DATASET_ORDER:
        pairs += [F.lit(ds), F.array(*[F.lit(n) for n in getattr(SPECS[ds], attr)])]
    return F.create_map(*pairs)


def declared_header(dataset: Column | str = "dataset") -> Column:
    """The declared header names of the row's dataset."""
    ds = F.col(dataset) if isinstance(dataset, str) else dataset
    return F.element_at(_name_map("header"), ds)


def required_names(dataset: Column | str = "dataset") -> Column:
    """The required names of the row's dataset, key first."""
    ds = F.col(dataset) if isinstance(dataset, str) else dataset
    return F.element_at(_name_map("required"), ds)


def header_names(header: Column | str = "header") -> Column:
    """Names of a header line split on commas; an absent header has no names."""
    h = F.col(header) if isinstance(header, str) else header
    return F.coalesce(F.split(h, ","), F.array().cast("array<string>"))


def missing_from(names: Column, expected: Column) -> Column:
    """Names of ``expected`` (in its order) absent from ``names``."""
    return F.filter(expected, lambda n: ~F.array_contains(names, n))


def missing_message(missing: Column) -> Column:
    """``Missing required columns: ['a', 'b']``, the gate's failure message."""
    quoted = F.transform(missing, lambda n: F.concat(F.lit("'"), n, F.lit("'")))
    return F.concat(F.lit("Missing required columns: ["), F.array_join(quoted, ", "), F.lit("]"))


def late_landed_files(files: DataFrame) -> DataFrame:
    """Files that landed on a calendar day after their load date, with days late."""
    landed_day = F.to_date("landed_at")
    return files.where(landed_day > F.col("load_date")).select(
        "source_file",
        "dataset",
        "load_date",
        "landed_at",
        F.datediff(landed_day, F.col("load_date")).cast("int").alias("days_late"),
    )


def header_drift(files: DataFrame) -> DataFrame:
    """Files whose header is not exactly the declared one: missing, unexpected, reordered."""
    names = header_names("header")
    declared = declared_header("dataset")
    in_header_order = F.filter(names, lambda n: F.array_contains(declared, n))
    in_declared_order = F.filter(declared, lambda n: F.array_contains(names, n))
    declared_text = F.array_join(declared, ",")
    return files.where(~F.col("header").eqNullSafe(declared_text)).select(
        "source_file",
        "dataset",
        "header",
        missing_from(names, declared).alias("missing"),
        F.filter(names, lambda n: ~F.array_contains(declared, n)).alias("unexpected"),
        (in_header_order != in_declared_order).alias("reordered"),
    )


def files_missing_columns(files: DataFrame) -> DataFrame:
    """Files whose header lacks a required name, with the gate's exact message."""
    missing = missing_from(header_names("header"), required_names("dataset"))
    return (
        files.select("source_file", "dataset", missing.alias("missing"))
        .where(F.size("missing") > 0)
        .select("source_file", "dataset", missing_message(F.col("missing")).alias("error_message"))
    )


def files_with_rows(raw_by_dataset: dict[str, DataFrame]) -> DataFrame:
    """Distinct (dataset, source_file) named by at least one raw row."""
    frames = [
        df.select(F.lit(ds).alias("dataset"), "source_file").distinct()
        for ds, df in raw_by_dataset.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def empty_files(files: DataFrame, with_rows: DataFrame) -> DataFrame:
    """Listed files with no raw rows: header-only or zero-byte."""
    return files.join(with_rows, ["dataset", "source_file"], "left_anti").select(
        "source_file",
        "dataset",
        "load_date",
        "size_bytes",
        F.when(F.col("size_bytes") == 0, F.lit("zero-byte")).otherwise(F.lit("header only")).alias("kind"),
    )


def load_gates(files: DataFrame, rows_per_load: DataFrame) -> DataFrame:
    """Gate outcome per (dataset, load_date): missing names first, then emptiness.

    A name is missing when any file of the load lacks it. Names are checked one
    row per (file, required name) and reduced per load, so a load's result never
    depends on gathering its files in one place. ``rows_per_load`` has
    (dataset, load_date, rows).
    """
    per_name = files.select(
        "dataset",
        "load_date",
        F.posexplode(required_names("dataset")).alias("pos", "name"),
        header_names("header").alias("names"),
    ).select(
        "dataset", "load_date", "pos", "name", (~F.array_contains("names", F.col("name"))).alias("lacks")
    )
    lacking = per_name.groupBy("dataset", "load_date", "pos", "name").agg(F.max("lacks").alias("lacks"))
    per_load = lacking.groupBy("dataset", "load_date").agg(
        F.array_sort(F.collect_list(F.when(F.col("lacks"), F.struct("pos", "name")))).alias("m")
    )
    missing = F.transform("m", lambda e: e["name"])
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    joined = per_load.join(rows_per_load, ["dataset", "load_date"], "left")
    status = F.when((F.size("m") > 0) | (rows == 0), F.lit("FAILED")).otherwise(F.lit("SUCCESS"))
    message = F.when(F.size("m") > 0, missing_message(missing)).when(
        rows == 0, F.lit("Source file is empty")
    )
    return joined.select(
        "dataset",
        "load_date",
        status.alias("status"),
        message.alias("error_message"),
        F.when(status == "SUCCESS", rows).otherwise(F.lit(0).cast("long")).alias("total_rows"),
    )


def day_end_gates(files: DataFrame, rows_per_file: DataFrame) -> DataFrame:
    """:func:`load_gates` of runs that each see only what has landed by the end of their load date.

    A run whose files all land later fails because its folder is missing.
    ``rows_per_file`` has (dataset, source_file, rows).
    """
    seen = files.where(F.to_date("landed_at") <= F.col("load_date"))
    rows = seen.join(rows_per_file, ["dataset", "source_file"]).groupBy("dataset", "load_date").agg(F.sum("rows").alias("rows"))
    late = files.select("dataset", "load_date").distinct().join(seen, ["dataset", "load_date"], "left_anti")
    folder = F.concat(F.lit("raw/"), F.col("dataset"), F.lit("/load_date="), F.col("load_date").cast("string"))
    missing = late.select(
        "dataset",
        "load_date",
        F.lit("FAILED").alias("status"),
        F.concat(F.lit("Path does not exist: "), folder).alias("error_message"),
        F.lit(0).cast("long").alias("total_rows"),
    )
    return load_gates(seen, rows).unionByName(missing)


def registered_loads(files: DataFrame, rows_per_file: DataFrame) -> DataFrame:
    """Per (dataset, load_date) of the manifest: listed files and their raw rows.

    ``rows_per_file`` has (dataset, source_file, rows).
    """
    return (
        files.select("dataset", "load_date", "source_file")
        .join(rows_per_file, ["dataset", "source_file"], "left")
        .groupBy("dataset", "load_date")
        .agg(
            F.count(F.lit(1)).alias("file_count"),
            F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("row_count"),
        )
    )
