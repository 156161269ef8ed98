"""Raw loads under one root and everything derived from them, built once per plan."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import star
from tidemark.operators.rules import REFERENCE, UNIQUE
from tidemark.operators.skew import hot_keys_by_column
from tidemark.operators.specs import SPECS, DatasetSpec
from tidemark.operators.validate import check, split_rejected, valid_rows
from tidemark.sources.tables import read_landed_files, read_raw


class Loads:
    """Validation of the five raw datasets under ``root``.

    ``until`` keeps only rows with ``load_date <= until`` in every dataset and
    parent, which is what a run on that date would have seen. The same frame
    objects are reused, so a plan that needs a dataset twice refers to one
    subtree and Spark can reuse its exchanges.
    """

    def __init__(self, spark: SparkSession, root: str, until: dt.date | str | None = None):
        self.spark = spark
        self.root = root
        self.until = until
        self._raw: dict[str, DataFrame] = {}
        self._checked: dict[str, DataFrame] = {}
        self._staged: dict[str, DataFrame] = {}
        self._hot: dict[str, dict] = {}

    def spec(self, dataset: str) -> DatasetSpec:
        return SPECS[dataset]

    def raw(self, dataset: str) -> DataFrame:
        if dataset not in self._raw:
            df = read_raw(self.spark, self.root, dataset)
            if self.until is not None:
                df = df.where(F.col("load_date") <= F.lit(self.until).cast("date"))
            self._raw[dataset] = df
        return self._raw[dataset]

    def hot(self, dataset: str) -> dict[str, dict]:
        """Hot values of the dataset's joined columns (keys and references), sampled once."""
        if dataset not in self._hot:
            columns = list(dict.fromkeys(r.column for r in SPECS[dataset].rules if r.kind in (UNIQUE, REFERENCE)))
            self._hot[dataset] = hot_keys_by_column(self.raw(dataset), columns)
        return self._hot[dataset]

    def checked(self, dataset: str) -> DataFrame:
        if dataset not in self._checked:
            spec = self.spec(dataset)
            parents = {p: self.raw(p) for p in spec.parents}
            self._checked[dataset] = check(self.raw(dataset), spec, parents, hot=self.hot(dataset))
        return self._checked[dataset]

    def staged(self, dataset: str) -> DataFrame:
        if dataset not in self._staged:
            spec = self.spec(dataset)
            parents = {p: self.raw(p) for p in spec.parents}
            self._staged[dataset] = valid_rows(self.raw(dataset), spec, parents, self.hot(dataset))
        return self._staged[dataset]

    def rejected(self, dataset: str) -> DataFrame:
        return split_rejected(self.checked(dataset))

    def staging(self, dataset: str) -> DataFrame:
        return star.staging_table(self.staged(dataset), dataset)

    @cached_property
    def fact(self) -> DataFrame:
        return self.fact_with()

    def fact_with(self, *keep: str) -> DataFrame:
        """The sales fact with further columns of its orders."""
        return self.fact_of(valid_rows(self.raw("order_items"), self.spec("order_items"), hot=self.hot("order_items")), keep)

    def fact_of(self, items: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """The sales fact of ``items``, which pass all rules but the references, with ``keep`` of their orders.

        Every staged parent is a raw parent, so the fact's own joins decide the
        references of items and orders too.
        """
        orders = valid_rows(self.raw("orders"), self.spec("orders"), hot=self.hot("orders"))
        return star.fact_sales(
            star.staging_table(items, "order_items"),
            star.staging_table(orders, "orders", keep),
            self.staging("products"),
            self.staging("customers"),
            self.staging("stores"),
            {**self.hot("orders"), **self.hot("order_items")},
            keep,
        )

    @cached_property
    def landed_files(self) -> DataFrame:
        return read_landed_files(self.spark, self.root)
