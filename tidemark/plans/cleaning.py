"""What cleaning stray white space and key case would change in the validation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import not_blank
from tidemark.operators.rules import REFERENCE, UNIQUE, Rule
from tidemark.operators.skew import salted_join
from tidemark.operators.specs import ARRIVAL_COLUMNS, DATASET_ORDER, SPECS, DatasetSpec
from tidemark.operators.validate import COPY, REASON, check, first_position, with_parsed
from tidemark.plans.loads import Loads

WHITE_SPACE = " \t\n\r"
LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BEFORE, AFTER = "reason_before", "reason_after"
_GROUP = "__tm_group"


def _cleaned(name: str) -> Column:
    text = F.btrim(F.col(name), F.lit(WHITE_SPACE))
    return F.translate(text, LOWER, UPPER) if name.endswith("_id") else text


def clean(raw: DataFrame, dataset: str) -> DataFrame:
    """``raw`` without white space around its header's fields, and with the letters a to z of keys as capitals.

    Cleaning again changes nothing. Other columns stay.
    """

    return raw.withColumns({c: _cleaned(c) for c in SPECS[dataset].header if c in raw.columns})


class CleanedLoads(Loads):
    """The loads under a root as if every field had arrived clean."""

    def raw(self, dataset: str) -> DataFrame:
        if dataset not in self._raw:
            self._raw[dataset] = clean(super().raw(dataset), dataset)
        return self._raw[dataset]


def _original(column: str) -> str:
    """Name of the column that keeps a key's text where cleaning changes it."""
    return f"__tm_original_{column}"


def _with_groups(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Replace keys by their cleaned text, or by their own where nothing is left of it.

    Keys that are equal before or after cleaning have equal values then.
    """
    for c in columns:
        group = F.when(not_blank(_cleaned(c)), _cleaned(c)).otherwise(F.col(c))
        rows = rows.withColumn(_GROUP, group).withColumn(_original(c), F.when(F.col(c) != F.col(_GROUP), F.col(c)))
        rows = rows.drop(c).withColumnRenamed(_GROUP, c)
    return rows


def _fails_at(position: int, before: Column, after: Column) -> dict[str, Column]:
    """The first failed positions when the rule at ``position`` fails too, before or after cleaning."""
    return {c: F.least(F.col(c), F.when(fails, F.lit(position))) for c, fails in ((BEFORE, before), (AFTER, after))}


def _mark_repeats(rows: DataFrame, key: str, position: int) -> DataFrame:
    """Rows after the first of their key, as sent and cleaned, from one shuffle by the cleaned key."""
    spread = F.concat(F.lit("\u0000"), F.col(COPY).cast("string"))
    rows = rows.withColumn(_GROUP, F.when(not_blank(key), F.col(key)).otherwise(spread))
    arrived = [*ARRIVAL_COLUMNS, COPY]
    rows = rows.withColumn("__tm_after", F.row_number().over(Window.partitionBy(_GROUP).orderBy(*arrived)))
    rows = rows.withColumn("__tm_before", F.row_number().over(Window.partitionBy(_GROUP, _original(key)).orderBy(*arrived)))
    repeated = _fails_at(position, F.col("__tm_before") > 1, (F.col("__tm_after") > 1) & not_blank(_cleaned(key)))
    return rows.withColumns(repeated).drop(_GROUP, "__tm_after", "__tm_before", key, _original(key))


def _mark_unknown(rows: DataFrame, rule: Rule, parent: DataFrame, position: int, hot: dict) -> DataFrame:
    """Rows whose reference equals no parent key, as both were sent and as both are cleaned, from one join."""
    column, original = rule.column, _original(rule.column)
    keys = _with_groups(parent.select(rule.parent_key).where(not_blank(rule.parent_key)), [rule.parent_key])
    changed = F.col(_original(rule.parent_key))
    keys = keys.groupBy(F.col(rule.parent_key).alias(_GROUP)).agg(
        F.bool_or(changed.isNull()).alias("__tm_same"), F.collect_set(changed).alias("__tm_changed")
    )
    joined = salted_join(rows, keys, column, _GROUP, "left", hot, F.col(COPY))
    known = F.when(F.col(original).isNull(), F.col("__tm_same")).otherwise(F.array_contains("__tm_changed", F.col(original)))
    before = not_blank(column) & ~F.coalesce(known, F.lit(False))
    after = not_blank(_cleaned(column)) & F.col(_GROUP).isNull()
    return joined.withColumns(_fails_at(position, before, after)).drop(_GROUP, "__tm_same", "__tm_changed", column, original)


def judged_before_and_after(raw: DataFrame, spec: DatasetSpec, parents: dict[str, DataFrame], hot: dict[str, dict]) -> DataFrame:
    """Every row's file and line with its first failed rule as sent and as cleaned.

    Both validations share their shuffles, one for the key and one per reference.
    """
    rules, local = spec.rules, [r for r in spec.rules if r.row_local]
    joined = [r for r in rules if r.kind in (UNIQUE, REFERENCE)]
    columns = [r.column for r in joined]
    before = with_parsed(raw.withColumn(COPY, F.monotonically_increasing_id()), spec)
    before = before.withColumn(BEFORE, first_position(rules, local)).withColumns({_original(c): F.col(c) for c in columns})
    after = with_parsed(clean(before, spec.name), spec).withColumn(AFTER, first_position(rules, local))
    rows = after.select(*ARRIVAL_COLUMNS, COPY, BEFORE, AFTER, *[F.col(_original(c)).alias(c) for c in columns])
    rows = _with_groups(rows, columns)
    for rule in joined:
        if rule.kind == UNIQUE:
            rows = _mark_repeats(rows, rule.column, rules.index(rule))
        else:
            rows = _mark_unknown(rows, rule, parents[rule.parent], rules.index(rule), hot.get(rule.column, {}))
    reasons = F.array(*[F.lit(r.reason) for r in rules])
    return rows.select("source_file", "line_no", *[F.get(reasons, F.col(c)).alias(c) for c in (BEFORE, AFTER)])


def _judged_twice(loads: Loads, cleaned: CleanedLoads, dataset: str) -> DataFrame:
    """:func:`judged_before_and_after` by two full checks, which split the rows of a hot key."""
    spec = SPECS[dataset]
    first = loads.checked(dataset).select(*spec.header, *ARRIVAL_COLUMNS, F.col(REASON).alias(BEFORE))
    parents = {p: cleaned.raw(p) for p in spec.parents}
    second = check(clean(first, dataset), spec, parents, hot=cleaned.hot(dataset))
    return second.select("source_file", "line_no", BEFORE, F.col(REASON).alias(AFTER))


def revalidated_cleaned_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows whose first failed rule changes when all datasets are cleaned; a NULL reason means valid.

    Rows can get worse: keys that become equal are duplicates, and a key of tabs
    becomes blank.
    """
    loads, cleaned = Loads(spark, root), CleanedLoads(spark, root)
    found = []
    for dataset in DATASET_ORDER:
        spec, hot = SPECS[dataset], cleaned.hot(dataset)
        if hot.get(spec.key):
            judged = _judged_twice(loads, cleaned, dataset)
        else:
            judged = judged_before_and_after(loads.raw(dataset), spec, {p: loads.raw(p) for p in spec.parents}, hot)
        changed = judged.where(~F.col(BEFORE).eqNullSafe(F.col(AFTER)))
        found.append(changed.select(F.lit(dataset).alias("dataset"), "source_file", "line_no", BEFORE, AFTER))
    return reduce(DataFrame.unionByName, found)
