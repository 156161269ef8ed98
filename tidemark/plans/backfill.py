"""Audit counts every past daily run would have recorded, computed in one pass.

A run on date D checks the rows loaded on or before D, with parents limited
the same way. Arrival order starts with the load date, so a row's first
occurrence never changes with D, and the row-local checks never do. Only the
parent checks change: a reference passes from the first load date on which
its parent key appears. So every row has a ``valid_from`` date (its own load
date or its parents' first dates, whichever is latest; never if another check
fails or a parent key never appears) and the counts of run D are cumulative
sums over a per-date histogram, one row per date and dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import not_blank
from tidemark.operators.rules import REFERENCE
from tidemark.operators.specs import DATASET_ORDER, SPECS
from tidemark.operators.skew import salted_join
from tidemark.operators.validate import valid_rows
from tidemark.plans.loads import Loads


def _parent_first_dates(parent: DataFrame, key: str, alias: str) -> DataFrame:
    return (
        parent.where(not_blank(key))
        .groupBy(F.col(key).alias(f"{alias}_key"))
        .agg(F.min("load_date").alias(alias))
    )


def valid_from(loads: Loads, dataset: str) -> DataFrame:
    """(valid_from) of every raw row that is ever valid."""
    spec = SPECS[dataset]
    hot = loads.hot(dataset)
    out = valid_rows(loads.raw(dataset), spec, hot=hot)
    starts = []
    for i, rule in enumerate(r for r in spec.rules if r.kind == REFERENCE):
        alias = f"__tm_from_{i}"
        firsts = _parent_first_dates(loads.raw(rule.parent), rule.parent_key, alias)
        out = salted_join(out, firsts, rule.column, f"{alias}_key", "inner", hot.get(rule.column, {}), F.col(spec.key))
        starts.append(F.col(alias))
    return out.select((F.greatest("load_date", *starts) if starts else F.col("load_date")).alias("valid_from"))


def backfill_counts(loads: Loads, dataset: str) -> DataFrame:
    """(run_date, total_rows, valid_rows, invalid_rows) for every load date of ``dataset``."""
    arrivals = loads.raw(dataset).select(F.col("load_date").alias("date"), F.lit(1).alias("t"), F.lit(0).alias("v"))
    validity = valid_from(loads, dataset).select(
        F.col("valid_from").alias("date"), F.lit(0).alias("t"), F.lit(1).alias("v")
    )
    per_date = arrivals.unionByName(validity).groupBy("date").agg(
        F.sum("t").alias("t"), F.sum("v").alias("v"), F.max("t").alias("is_load")
    )
    upto = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    running = per_date.select(
        "date",
        "is_load",
        F.sum("t").over(upto).cast("long").alias("total_rows"),
        F.sum("v").over(upto).cast("long").alias("valid_rows"),
    )
    return running.where(F.col("is_load") > 0).select(
        F.lit(dataset).alias("dataset"),
        F.col("date").alias("run_date"),
        "total_rows",
        "valid_rows",
        (F.col("total_rows") - F.col("valid_rows")).alias("invalid_rows"),
    )


def backfill_daily_audits(spark: SparkSession, root: str) -> DataFrame:
    """Counts each dataset's daily run would have recorded on every one of its load dates.

    The running sums are windows over one row per calendar date, so their size
    is bounded by the number of days, not by the data.
    """
    loads = Loads(spark, root)
    frames = [backfill_counts(loads, ds) for ds in DATASET_ORDER]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
