"""The generic validator: one spec in, one checked DataFrame out.

``check`` adds, in one lineage:

* an arrival struct (load date, file, line, then a per-row tie-break for exact
  copies) that defines "first occurrence";
* the parsed value of every column a rule parses;
* for each uniqueness rule, the first arrival of the row's key, found with a
  partially aggregated ``min`` per key and joined back. A hot key is reduced
  map-side before the shuffle, and in the join back its rows are salted over
  several tasks (the per-key side is repeated per salt), because the join
  reuses the aggregate's partitioning and leaves nothing for adaptive
  execution to split;
* for each reference rule, a marker from a left join to the parent's distinct
  non-blank keys, so repeated parent keys cannot multiply child rows;
* ``error_reason``: the first failing rule in declared order, else NULL.

``split_valid`` and ``split_rejected`` derive the staged and rejected rows.
Where only valid rows matter, ``valid_rows`` finds them with less data moved.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.parse import parse_date, parse_double, parse_int
from tidemark.functions.text import not_blank
from tidemark.operators.rules import (
    DATE,
    DOUBLE,
    HELPER_PREFIX,
    INT,
    REFERENCE,
    UNIQUE,
    Rule,
    duplicate_col,
    parsed_col,
    reference_col,
)
from tidemark.operators.skew import DEFAULT_ROWS_PER_TASK, hot_keys_by_column, salted_join
from tidemark.operators.specs import ARRIVAL_COLUMNS, DatasetSpec

REASON = "error_reason"
ARRIVAL = f"{HELPER_PREFIX}arrival"
COPY = f"{HELPER_PREFIX}copy"
_FIRST = f"{HELPER_PREFIX}first"
_FIRST_COPY = f"{HELPER_PREFIX}first_copy"
_COPIES = f"{HELPER_PREFIX}copies"
_FIRST_KEY = f"{HELPER_PREFIX}first_key"
_PARENT_KEY = f"{HELPER_PREFIX}parent_key"
_PARENT_HIT = f"{HELPER_PREFIX}parent_hit"
_LOCAL = f"{HELPER_PREFIX}local"
PASSES = f"{HELPER_PREFIX}passes"
_NUMBER = f"{HELPER_PREFIX}number"

PARSERS = {DATE: parse_date, INT: parse_int, DOUBLE: parse_double}


def with_arrival(df: DataFrame, order_by: tuple[str, ...] = ARRIVAL_COLUMNS) -> DataFrame:
    """Add the arrival struct that orders rows, and a copy id for exact copies.

    ``order_by`` names the columns that give arrival order (by default load
    date, source file and line). Rows equal in all of them are exact copies;
    the copy id, generated at the scan, only decides which copy counts first.
    """
    return df.withColumn(ARRIVAL, F.struct(*[F.col(c) for c in order_by])).withColumn(
        COPY, F.monotonically_increasing_id()
    )


def first_arrivals(df: DataFrame, key: str) -> DataFrame:
    """Per exact non-blank key: ``first`` (earliest arrival struct), ``first_copy`` and
    ``copies`` (TRUE when several rows share that earliest arrival).

    Both are plain ``min`` aggregates, computed partially before the shuffle, so
    however many rows share a key only one value per key and task moves. The
    second ``min`` over the negated copy id detects copies of the first row in
    the same pass.
    """
    if ARRIVAL not in df.columns:
        df = with_arrival(df)
    lo = F.min(F.struct(F.col(ARRIVAL).alias("a"), F.col(COPY).alias("c")))
    hi = F.min(F.struct(F.col(ARRIVAL).alias("a"), (-F.col(COPY)).alias("c")))
    return (
        df.where(not_blank(key))
        .groupBy(key)
        .agg(lo.alias("lo"), hi.alias("hi"))
        .select(
            key,
            F.col("lo.a").alias("first"),
            F.col("lo.c").alias("first_copy"),
            (F.col("lo.c") != -F.col("hi.c")).alias("copies"),
        )
    )


def mark_duplicates(df: DataFrame, key: str, hot: dict | None = None) -> DataFrame:
    """Add ``duplicate_col(key)``: TRUE for rows after the first of their non-blank key.

    A row is after the first when it arrived later, or when it is an exact copy
    of the first row other than the one copy that counts. Copy ids are only
    compared when copies exist, so rows without copies get the same outcome
    however often the input is recomputed.
    """
    firsts = first_arrivals(df, key).select(
        F.col(key).alias(_FIRST_KEY),
        F.col("first").alias(_FIRST),
        F.col("first_copy").alias(_FIRST_COPY),
        F.col("copies").alias(_COPIES),
    )
    joined = salted_join(df, firsts, key, _FIRST_KEY, "left", hot or {}, F.col(COPY))
    later = F.col(ARRIVAL) > F.col(_FIRST)
    extra_copy = (F.col(ARRIVAL) == F.col(_FIRST)) & F.col(_COPIES) & (F.col(COPY) != F.col(_FIRST_COPY))
    dup = F.when(F.col(_FIRST).isNotNull(), later | extra_copy)
    return joined.withColumn(duplicate_col(key), dup).drop(_FIRST_KEY, _FIRST, _FIRST_COPY, _COPIES)


def parent_keys(parent: DataFrame, key: str) -> DataFrame:
    """Distinct non-blank values of ``key`` exactly as stored, rejected rows included."""
    return parent.where(not_blank(key)).select(key).distinct()


def mark_references(
    df: DataFrame, column: str, keys: DataFrame, key: str, hot: dict | None = None
) -> DataFrame:
    """Add ``reference_col(column)``: TRUE when ``column`` equals one of ``keys``.

    A left join keeps every child row; the keys are distinct, so no row repeats.
    Whether the key set is broadcast is left to the planner's size estimate and
    to adaptive execution's runtime size check; ``hot`` values are split
    across several tasks (see :mod:`tidemark.operators.skew`).
    """
    hits = keys.select(F.col(key).alias(_PARENT_KEY)).withColumn(_PARENT_HIT, F.lit(True))
    joined = salted_join(df, hits, column, _PARENT_KEY, "left", hot or {}, F.col(COPY))
    return joined.withColumn(reference_col(column), F.col(_PARENT_HIT)).drop(
        _PARENT_KEY, _PARENT_HIT
    )


def with_parsed(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Add the parsed helper column for every column a rule of ``spec`` parses."""
    for column, kind in spec.parsers:
        df = df.withColumn(parsed_col(column), PARSERS[kind](column))
    return df


def first_failure(rules: tuple[Rule, ...] | list[Rule]) -> Column:
    """Reason of the first failing rule in order, else NULL."""
    return F.coalesce(*[F.when(r.fails(), F.lit(r.reason)) for r in rules])


def first_position(rules: tuple[Rule, ...], some: list[Rule]) -> Column:
    """Position in ``rules`` of the first of ``some`` that the row fails, else NULL."""
    return F.coalesce(F.lit(None).cast("int"), *[F.when(r.fails(), F.lit(rules.index(r))) for r in some])


def check(
    df: DataFrame,
    spec: DatasetSpec,
    parents: Mapping[str, DataFrame] | None = None,
    rules: tuple[Rule, ...] | None = None,
    order_by: tuple[str, ...] = ARRIVAL_COLUMNS,
    rows_per_task: int | None = DEFAULT_ROWS_PER_TASK,
    hot: dict[str, dict] | None = None,
) -> DataFrame:
    """Check every row of ``df`` by ``spec``'s rules; adds helpers and ``error_reason``.

    ``parents`` maps a parent dataset name to its raw rows. ``rules`` defaults
    to all of the spec's rules; pass a subset to stop earlier. ``order_by``
    names the columns giving arrival order (inputs not read from files supply
    their own). Keys and references holding more than ``rows_per_task`` rows
    are split across tasks; ``None`` turns the hot-key sampling off. ``hot``
    gives the hot values per column directly instead of sampling.
    """
    rules = spec.rules if rules is None else rules
    out = with_parsed(with_arrival(df, order_by), spec)
    # Found before the joins, which then needn't carry the texts that only these rules read.
    out = out.withColumn(_LOCAL, first_position(rules, [r for r in rules if r.row_local]))
    joined_columns = [r.column for r in rules if r.kind in (UNIQUE, REFERENCE)]
    if hot is not None:
        hot_by_column = hot
    elif rows_per_task:
        hot_by_column = hot_keys_by_column(df, joined_columns, rows_per_task)
    else:
        hot_by_column = {}

    def hot_values(column: str) -> dict:
        return hot_by_column.get(column, {})

    for rule in rules:
        if rule.kind == UNIQUE:
            out = mark_duplicates(out, rule.column, hot_values(rule.column))
        elif rule.kind == REFERENCE:
            if not parents or rule.parent not in parents:
                raise ValueError(f"{spec.name}: parent {rule.parent!r} is required")
            keys = parent_keys(parents[rule.parent], rule.parent_key)
            out = mark_references(out, rule.column, keys, rule.parent_key, hot_values(rule.column))
    first = F.least(F.col(_LOCAL), first_position(rules, [r for r in rules if not r.row_local]))
    return out.withColumn(REASON, F.get(F.array(*[F.lit(r.reason) for r in rules]), first)).drop(_LOCAL)


def passes_local(spec: DatasetSpec) -> Column:
    """TRUE when the row passes every rule that looks at no other row."""
    return first_failure([r for r in spec.rules if r.row_local]).isNull()


def _typed_columns(df: DataFrame, spec: DatasetSpec) -> list[Column]:
    return [F.col(parsed_col(c)).alias(c) if c in spec.converts else F.col(c) for c in original_columns(df)]


def first_rows(df: DataFrame, spec: DatasetSpec, hot: dict[str, dict] | None = None) -> DataFrame:
    """The first row of each non-blank key, typed, with whether it passes the rules that look at no other row.

    Rows are sorted only once they are spread by key, since tasks that read the
    input hold far more rows than fit in memory. Each row still moves once. Of
    keys in ``hot``, every task keeps only its first row before any moves.
    """
    rows = with_parsed(df.where(not_blank(spec.key)), spec)
    rows = rows.select(*_typed_columns(rows, spec), passes_local(spec).alias(PASSES))
    in_arrival_order = Window.partitionBy(spec.key).orderBy(*ARRIVAL_COLUMNS)

    def firsts(some: DataFrame) -> DataFrame:
        return some.withColumn(_NUMBER, F.row_number().over(in_arrival_order)).where(F.col(_NUMBER) == 1).drop(_NUMBER)

    hot_values = list((hot or {}).get(spec.key, {}))
    if not hot_values:
        return firsts(rows.repartition(spec.key))
    is_hot = F.col(spec.key).isin(hot_values)
    return firsts(rows.where(~is_hot).repartition(spec.key)).union(firsts(rows.where(is_hot)))


def valid_rows(
    df: DataFrame, spec: DatasetSpec, parents: Mapping[str, DataFrame] | None = None, hot: dict[str, dict] | None = None
) -> DataFrame:
    """The rows of ``split_valid(check(...))``, for specs that reject blank keys.

    Only the first row of a key can be valid. ``parents`` None leaves the
    references to the caller, for rows that are joined to valid parents anyway.
    """
    rows = first_rows(df, spec, hot).where(PASSES).drop(PASSES)
    if parents is None:
        return rows
    references = [r for r in spec.rules if r.kind == REFERENCE]
    columns = rows.columns
    rows = rows.withColumn(COPY, F.col(spec.key))
    for rule in references:
        keys = parent_keys(parents[rule.parent], rule.parent_key)
        rows = mark_references(rows, rule.column, keys, rule.parent_key, (hot or {}).get(rule.column))
    return rows.where(first_failure(references).isNull() if references else F.lit(True)).select(*columns)


def helper_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith(HELPER_PREFIX)]


def original_columns(df: DataFrame) -> list[str]:
    """Input columns in input order, without helpers or the reason."""
    return [c for c in df.columns if not c.startswith(HELPER_PREFIX) and c != REASON]


def split_valid(checked: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Rows without a reason, parsed values swapped in, extra columns kept, helpers dropped."""
    return checked.where(F.col(REASON).isNull()).select(*_typed_columns(checked, spec))


def split_rejected(checked: DataFrame) -> DataFrame:
    """Rows with a reason, as their original text plus ``error_reason``."""
    return checked.where(F.col(REASON).isNotNull()).select(
        *original_columns(checked), REASON
    )


def failure_flags(spec: DatasetSpec) -> list[tuple[int, Rule, Column]]:
    """(check number, rule, predicate) for every rule, each taken on its own."""
    return [(i, r, r.fails()) for i, r in enumerate(spec.rules, start=1)]
