"""The five retail datasets as declarative specs.

Each spec lists the required columns (key first), the declared file header,
the row rules in evaluation order with their exact reason texts, the columns
parsed for the rules and the parsed columns that replace their text in staging.
"""

from __future__ import annotations

from dataclasses import dataclass

from tidemark.operators.rules import (
    Rule,
    date_rule,
    double_rule,
    int_rule,
    not_blank_rule,
    positive_rule,
    reference_rule,
    unique_rule,
    DATE,
    DOUBLE,
    INT,
)

# Columns every raw row carries besides its header fields.
ARRIVAL_COLUMNS = ("load_date", "source_file", "line_no")


@dataclass(frozen=True)
class DatasetSpec:
    name: str
    key: str
    required: tuple[str, ...]
    header: tuple[str, ...]
    rules: tuple[Rule, ...]
    parsers: tuple[tuple[str, str], ...] = ()
    converts: tuple[str, ...] = ()

    @property
    def job_name(self) -> str:
        return f"{self.name}_validation"

    @property
    def parents(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys(r.parent for r in self.rules if r.parent))

    def parser(self, column: str) -> str | None:
        return dict(self.parsers).get(column)


CUSTOMERS = DatasetSpec(
    name="customers",
    key="customer_id",
    required=("customer_id", "customer_name", "city", "state", "signup_date"),
    header=("customer_id", "customer_name", "city", "state", "signup_date"),
    rules=(
        not_blank_rule("customer_id"),
        not_blank_rule("customer_name"),
        not_blank_rule("signup_date"),
        date_rule("signup_date", "signup_date format invalid, expected yyyy-MM-dd"),
        unique_rule("customer_id", "duplicate customer_id"),
    ),
    parsers=(("signup_date", DATE),),
    converts=("signup_date",),
)

# Products word their blank reasons as '<column> is null'; price stays text.
PRODUCTS = DatasetSpec(
    name="products",
    key="product_id",
    required=("product_id", "product_name", "category", "price"),
    header=("product_id", "product_name", "category", "price"),
    rules=(
        not_blank_rule("product_id", "product_id is null"),
        not_blank_rule("product_name", "product_name is null"),
        not_blank_rule("price", "price is null"),
        double_rule("price", "invalid price data type"),
        positive_rule("price", "price must be > 0"),
        unique_rule("product_id", "duplicate product_id"),
    ),
    parsers=(("price", DOUBLE),),
    converts=(),
)

STORES = DatasetSpec(
    name="stores",
    key="store_id",
    required=("store_id", "store_name", "city", "state", "region"),
    header=("store_id", "store_name", "city", "state", "region"),
    rules=(
        not_blank_rule("store_id"),
        not_blank_rule("store_name"),
        not_blank_rule("region"),
        unique_rule("store_id", "duplicate store_id"),
    ),
)

ORDERS = DatasetSpec(
    name="orders",
    key="order_id",
    required=("order_id", "customer_id", "store_id", "order_date"),
    header=("order_id", "customer_id", "store_id", "order_date", "status"),
    rules=(
        not_blank_rule("order_id"),
        not_blank_rule("customer_id"),
        not_blank_rule("store_id"),
        not_blank_rule("order_date"),
        date_rule("order_date", "order_date format invalid, expected yyyy-MM-dd"),
        unique_rule("order_id", "duplicate order_id"),
        reference_rule("customer_id", "customers", "customer_id", "invalid customer_id foreign key"),
        reference_rule("store_id", "stores", "store_id", "invalid store_id foreign key"),
    ),
    parsers=(("order_date", DATE),),
    converts=("order_date",),
)

ORDER_ITEMS = DatasetSpec(
    name="order_items",
    key="order_item_id",
    required=("order_item_id", "order_id", "product_id", "quantity", "unit_price"),
    header=("order_item_id", "order_id", "product_id", "quantity", "unit_price"),
    rules=(
        not_blank_rule("order_item_id"),
        not_blank_rule("order_id"),
        not_blank_rule("product_id"),
        not_blank_rule("quantity"),
        not_blank_rule("unit_price"),
        int_rule("quantity", "invalid quantity data type"),
        positive_rule("quantity", "quantity must be greater than 0"),
        double_rule("unit_price", "invalid unit_price data type"),
        positive_rule("unit_price", "unit_price must be greater than 0"),
        unique_rule("order_item_id", "duplicate order_item_id"),
        reference_rule("order_id", "orders", "order_id", "invalid order_id foreign key"),
        reference_rule("product_id", "products", "product_id", "invalid product_id foreign key"),
    ),
    parsers=(("quantity", INT), ("unit_price", DOUBLE)),
    converts=("quantity", "unit_price"),
)

SPECS: dict[str, DatasetSpec] = {
    s.name: s for s in (CUSTOMERS, PRODUCTS, STORES, ORDERS, ORDER_ITEMS)
}

# Validation order that lets each job see its parents' raw rows; parents are
# checked raw, so any order gives the same counts.
DATASET_ORDER = ("customers", "products", "stores", "orders", "order_items")
