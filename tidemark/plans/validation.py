"""Row validation of the five datasets and the single rules, over all raw loads.

Every query reads whole raw tables. Outcome queries give one row per raw row,
keyed by ``(source_file, line_no)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parse import parse_date, parse_double, parse_int
from tidemark.functions.text import is_blank, not_blank
from tidemark.operators import audit
from tidemark.operators.ordering import with_position
from tidemark.operators.specs import ARRIVAL_COLUMNS, ORDERS, SPECS
from tidemark.operators.rules import duplicate_col
from tidemark.operators.skew import hot_keys, salted_join
from tidemark.operators.validate import (
    REASON,
    check,
    first_arrivals,
    mark_duplicates,
    parent_keys,
    with_arrival,
)
from tidemark.plans.jobs import GateFailure, record_run
from tidemark.plans.loads import Loads
from tidemark.session import work_dir
from tidemark.sources.layers import read_layer

OUTCOME_COLUMNS = ("source_file", "line_no", REASON)


def validated(
    spark: SparkSession, root: str, dataset: str, out: str | None = None, run_date: str | None = None
) -> DataFrame:
    """Validate ``dataset``, write the run's outputs, and give the outcome of every raw row from them.

    Staged rows, rejected rows and the audit record replace those of ``run_date``
    (default: the dataset's newest load date) under ``out`` (default: a fresh
    work folder). Without a required column, or without rows, the record says
    FAILED and the run raises :class:`~tidemark.plans.jobs.GateFailure`.
    """
    loads, spec = Loads(spark, root), SPECS[dataset]
    raw = loads.raw(dataset)
    run_date = run_date or str(raw.agg(F.max("load_date")).first()[0] or dt.date.today())
    run = audit.Run(out or work_dir(spark, "validation"), run_date, f"{run_date}T00:00:00")

    def checked() -> DataFrame:
        missing = [c for c in spec.required if c not in raw.columns]
        if missing:
            raise GateFailure(f"Missing required columns: {missing}")
        if raw.isEmpty():
            raise GateFailure(audit.EMPTY_SOURCE)
        return loads.checked(dataset)

    record_run(spark, spec, run, checked)
    staged = read_layer(spark, run.root, "staging", dataset, run_date).withColumn(REASON, F.lit(None).cast("string"))
    rejected = read_layer(spark, run.root, "rejected", dataset, run_date)
    return staged.select(*OUTCOME_COLUMNS).union(rejected.select(*OUTCOME_COLUMNS))


def validate_customers(
    spark: SparkSession, root: str, out: str | None = None, run_date: str | None = None
) -> DataFrame:
    """Customer rows checked by: three not-blank checks, the signup date format, unique key."""
    return validated(spark, root, "customers", out, run_date)


def validate_products(
    spark: SparkSession, root: str, out: str | None = None, run_date: str | None = None
) -> DataFrame:
    """Product rows checked by: three not-blank checks, price type and sign, unique key."""
    return validated(spark, root, "products", out, run_date)


def validate_stores(
    spark: SparkSession, root: str, out: str | None = None, run_date: str | None = None
) -> DataFrame:
    """Store rows checked by: three not-blank checks and a unique key."""
    return validated(spark, root, "stores", out, run_date)


def validate_orders(
    spark: SparkSession, root: str, out: str | None = None, run_date: str | None = None
) -> DataFrame:
    """Order rows checked by: four not-blank checks, date format, unique key, raw customer and store."""
    return validated(spark, root, "orders", out, run_date)


def validate_order_items(
    spark: SparkSession, root: str, out: str | None = None, run_date: str | None = None
) -> DataFrame:
    """Item rows checked by: five not-blank checks, quantity and price type and sign,
    unique key, raw order and product."""
    return validated(spark, root, "order_items", out, run_date)


def order_first_failures(spark: SparkSession, root: str) -> DataFrame:
    """First failing row-local order rule (blanks, then date format); no duplicate or parent check."""
    raw = Loads(spark, root).raw("orders")
    local = tuple(r for r in ORDERS.rules if r.row_local)
    return check(raw, ORDERS, rules=local).select(*OUTCOME_COLUMNS)


def order_arrival_positions(spark: SparkSession, root: str) -> DataFrame:
    """1-based position of every raw order row by load date, file and line; no gaps or ties."""
    raw = Loads(spark, root).raw("orders").select(*ARRIVAL_COLUMNS)
    ranked = with_position(raw, list(ARRIVAL_COLUMNS), name="position")
    return ranked.select("source_file", "line_no", "position")


def blank_customer_names(spark: SparkSession, root: str) -> DataFrame:
    """Customer rows whose name is NULL, empty or only U+0020 spaces."""
    raw = Loads(spark, root).raw("customers")
    return raw.where(is_blank("customer_name")).select("source_file", "line_no", "customer_name")


def invalid_order_dates(spark: SparkSession, root: str) -> DataFrame:
    """Order rows whose non-blank date text is not an exact, real yyyy-MM-dd date."""
    raw = Loads(spark, root).raw("orders")
    bad = not_blank("order_date") & parse_date("order_date").isNull()
    return raw.where(bad).select("source_file", "line_no", "order_date")


def parsed_quantities(spark: SparkSession, root: str) -> DataFrame:
    """Every non-blank item quantity with its 32-bit parse (NULL when it fails)."""
    raw = Loads(spark, root).raw("order_items")
    return raw.where(not_blank("quantity")).select(
        "source_file", "line_no", "quantity", parse_int("quantity").alias("parsed")
    )


def parsed_prices(spark: SparkSession, root: str) -> DataFrame:
    """Every non-blank product price with its double parse (NULL when it fails)."""
    raw = Loads(spark, root).raw("products")
    return raw.where(not_blank("price")).select(
        "source_file", "line_no", "price", parse_double("price").alias("parsed")
    )


def non_positive_unit_prices(spark: SparkSession, root: str) -> DataFrame:
    """Item rows whose unit price parses and is zero or negative (-0.0 and -Infinity too)."""
    raw = Loads(spark, root).raw("order_items")
    return raw.where(parse_double("unit_price") <= F.lit(0)).select(
        "source_file", "line_no", "unit_price"
    )


def repeated_order_ids(spark: SparkSession, root: str) -> DataFrame:
    """Order rows after the first of their exact non-blank id, with that first row's position."""
    raw = with_arrival(Loads(spark, root).raw("orders"))
    firsts = first_arrivals(raw, "order_id").select(
        F.col("order_id").alias("__tm_key"), F.col("first")
    )
    hot = hot_keys(raw, "order_id")
    later = mark_duplicates(raw, "order_id", hot).where(F.col(duplicate_col("order_id")))
    return later.join(firsts, F.col("order_id") == F.col("__tm_key")).select(
        "source_file",
        "line_no",
        "order_id",
        F.col("first.source_file").alias("first_source_file"),
        F.col("first.line_no").alias("first_line_no"),
    )


def customer_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-blank customer ids of all raw customer rows, exactly as stored."""
    return parent_keys(Loads(spark, root).raw("customers"), "customer_id")


def unknown_item_products(spark: SparkSession, root: str) -> DataFrame:
    """Item rows whose non-blank product id equals no non-blank raw product id."""
    loads = Loads(spark, root)
    keys = parent_keys(loads.raw("products"), "product_id").withColumnRenamed("product_id", "known_id")
    items = loads.raw("order_items").where(not_blank("product_id")).select("source_file", "line_no", "product_id")
    spread = F.struct("source_file", "line_no")
    return salted_join(items, keys, "product_id", "known_id", "left_anti", hot_keys(items, "product_id"), spread)


def staged_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Valid item rows with parsed quantity and unit price, ready for staging."""
    return Loads(spark, root).staged("order_items")


def rejected_customers(spark: SparkSession, root: str) -> DataFrame:
    """Rejected customer rows as original text plus their reason."""
    return Loads(spark, root).rejected("customers")
