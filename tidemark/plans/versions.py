"""Later versions of rows and runs: what reruns and re-sent rows changed.

Staging keeps the first version of a key and rejects later ones, so these
queries show what the reports miss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import not_blank
from tidemark.operators.audit import SUCCESS
from tidemark.operators.rules import parsed_col
from tidemark.operators.sequence import in_sequence
from tidemark.operators.specs import ARRIVAL_COLUMNS
from tidemark.operators.validate import REASON, passes_local, with_parsed
from tidemark.plans.loads import Loads
from tidemark.session import ensure_checkpoint_dir
from tidemark.sources.tables import read_table

VERSIONED = ("customer_name", "city", "state", "signup_date")


def audit_history(spark: SparkSession, root: str) -> DataFrame:
    """Every stored audit record with its run number and the change in rejected rows.

    The change is from the dataset's successful run before; failed runs have none.
    """
    records = read_table(spark, root, "audit_records").select(
        "audit_file", "dataset", "load_date", "run_timestamp", "status",
        "total_rows", "valid_rows", "invalid_rows", "error_message",
    )
    order = ["run_timestamp", "audit_file"]
    succeeded = in_sequence(records.where(F.col("status") == SUCCESS), ["dataset"], "load_date", order, ["invalid_rows"])
    changes = succeeded.select("audit_file", (F.col("invalid_rows") - F.col("before.invalid_rows")).alias("invalid_change"))
    runs = records.groupBy("dataset", "load_date").agg(F.max(F.struct(*order)).alias("latest"))
    numbered = in_sequence(records, ["dataset", "load_date"], "run_timestamp", ["audit_file"], ["audit_file"])
    return (
        numbered.join(runs, ["dataset", "load_date"])
        .join(changes, "audit_file", "left")
        .select(
            *records.columns,
            F.col("number").alias("run_no"),
            (F.col("audit_file") == F.col("latest.audit_file")).alias("is_current"),
            "invalid_change",
        )
    )


def staged_customer_versions(spark: SparkSession, root: str) -> DataFrame:
    """Each staged customer and the later raw rows of its id, with the columns that each changed."""
    checked = Loads(spark, root).checked("customers")
    duplicate = F.col(REASON) == "duplicate customer_id"
    rows = checked.where(F.col(REASON).isNull() | duplicate).select(
        "customer_id", "load_date", "source_file", "line_no", "customer_name", "city", "state",
        F.col(parsed_col("signup_date")).alias("signup_date"), F.col(REASON).isNull().alias("staged"),
    )
    ensure_checkpoint_dir(spark)
    rows = rows.checkpoint()
    # A key whose first row was rejected has no staged row, and so no versions.
    staged = rows.where("staged").select("customer_id")
    rows = in_sequence(rows.drop("staged"), ["customer_id"], "load_date", ["source_file", "line_no"], list(VERSIONED))

    def text(column: str) -> F.Column:
        return F.coalesce(F.col(column).cast("string"), F.lit(""))

    differing = [F.when(text(c) != text(f"before.{c}"), F.lit(c)) for c in VERSIONED]
    changed = F.when(F.col("number") == 1, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differing)))
    return rows.join(staged, "customer_id", "left_semi").select(
        "customer_id", F.col("number").alias("version"), "source_file", "line_no", "load_date", *VERSIONED, changed.alias("changed")
    )


def missed_item_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Reported items whose last re-sent version has another quantity or price, and what it would change."""
    loads = Loads(spark, root)
    spec = loads.spec("order_items")
    arrival = F.struct(*ARRIVAL_COLUMNS)
    version = F.struct(
        "load_date", F.col(parsed_col("quantity")).alias("quantity"), F.col(parsed_col("unit_price")).alias("unit_price")
    )
    rows = with_parsed(loads.raw("order_items").where(not_blank(spec.key)), spec)
    passes = passes_local(spec)
    # The first row of a key is staged or rejected for itself; all later ones that pass the rules before are duplicates.
    first = F.struct(
        arrival.alias("arrival"), passes.alias("passes"), "order_id", "product_id",
        F.col(parsed_col("quantity")).alias("quantity"), F.col(parsed_col("unit_price")).alias("unit_price"),
    )
    last = F.max(F.when(passes, F.struct(arrival.alias("arrival"), version.alias("version"))))
    items = rows.groupBy(spec.key).agg(F.min(first).alias("first"), last.alias("last"))
    ensure_checkpoint_dir(spark)
    resent = items.where(F.col("first.passes") & (F.col("last.arrival") > F.col("first.arrival"))).checkpoint()
    fact = loads.fact_of(
        resent.select(spec.key, "first.order_id", "first.product_id", "first.quantity", "first.unit_price", "first.arrival.load_date")
    )
    latest = resent.select(spec.key, F.col("last.version").alias("latest"))
    same = (F.col("quantity") == F.col("latest.quantity")) & (F.col("unit_price") == F.col("latest.unit_price"))
    change = F.col("latest.quantity") * F.col("latest.unit_price") - F.col("sales_amount")
    return fact.join(latest, "order_item_id").where(~same).select(
        "order_item_id",
        F.col("latest.load_date").alias("load_date"),
        F.col("quantity").alias("staged_quantity"),
        F.col("latest.quantity").alias("latest_quantity"),
        F.col("unit_price").alias("staged_unit_price"),
        F.col("latest.unit_price").alias("latest_unit_price"),
        change.cast("double").alias("sales_change"),
    )
