"""Splitting hot keys in joins whose right side has one row per key.

The duplicate and reference checks join every row to a per-key table (first
arrivals, or a parent's distinct keys). That table is an aggregate on the join
key, so the join reuses its partitioning and adaptive execution has no shuffle
it could split: every row of a key that holds a third of the data would meet in
one task. Here hot keys are found from a seeded sample, their rows are spread
over several salts, and their one right-side row is repeated once per salt, so
each task gets at most about ``rows_per_task`` rows of any key.

The list of hot keys is collected to the driver; it holds at most
``sample size / (rows_per_task * fraction)`` entries, so its size is bounded.
Salting never changes a result: every repeat of a right-side row is the same.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import not_blank

DEFAULT_ROWS_PER_TASK = 2_000_000
# Expected sampled rows of a key at the hot threshold.
_SAMPLED_AT_THRESHOLD = 200

_SALT = "__tm_salt"
_SALTS = "__tm_salts"
_HOT_KEY = "__tm_hot_key"


def hot_keys(df: DataFrame, key: str, rows_per_task: int = DEFAULT_ROWS_PER_TASK, seed: int = 17) -> dict:
    """Values of ``key`` estimated to hold more than ``rows_per_task`` rows, with their salt counts.

    Keys and counts come from a fixed-seed Bernoulli sample, so only sampled
    rows are grouped; a key well above the threshold is found with near certainty.
    """
    fraction = min(1.0, _SAMPLED_AT_THRESHOLD / rows_per_task)
    sampled = (
        df.select(key)
        .where(F.col(key).isNotNull())
        .sample(fraction=fraction, seed=seed)
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > F.lit(_SAMPLED_AT_THRESHOLD))
        .collect()
    )
    return {r[key]: math.ceil(r["n"] / fraction / rows_per_task) for r in sampled}


def hot_keys_by_column(
    df: DataFrame, columns: list[str], rows_per_task: int = DEFAULT_ROWS_PER_TASK, seed: int = 17
) -> dict[str, dict]:
    """:func:`hot_keys` for several columns from one sample: one job, however many columns."""
    if not columns:
        return {}
    fraction = min(1.0, _SAMPLED_AT_THRESHOLD / rows_per_task)
    pairs = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in columns])
    sampled = (
        df.sample(fraction=fraction, seed=seed)
        .select(F.inline(pairs))
        .where(F.col("v").isNotNull())
        .groupBy("c", "v")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > F.lit(_SAMPLED_AT_THRESHOLD))
        .collect()
    )
    out: dict[str, dict] = {c: {} for c in columns}
    for r in sampled:
        out[r["c"]][r["v"]] = math.ceil(r["n"] / fraction / rows_per_task)
    return out


def _salt_table(df: DataFrame, hot: dict) -> DataFrame:
    return df.sparkSession.createDataFrame(list(hot.items()), f"{_HOT_KEY} string, {_SALTS} int")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str,
    hot: dict,
    spread: Column,
) -> DataFrame:
    """``left`` joined to ``right`` (one row per ``right_key``) on equal keys, hot keys split.

    ``spread`` is a per-row value of ``left`` used to pick a row's salt. Without
    hot keys this is a plain equi-join. The right side has no NULL or blank key.
    A join that keeps all left rows gives each NULL or blank left key a value of
    its own, so that these rows don't meet in one task.
    """
    key = F.col(left_key)
    if how.startswith("left"):
        unmatched = F.concat(F.lit("\u0000"), F.xxhash64(spread).cast("string"))
        key = F.when(not_blank(left_key), key).otherwise(unmatched)
    cond = key == F.col(right_key)
    if not hot:
        return left.join(right, cond, how)
    salts = F.broadcast(_salt_table(left, hot))
    salted_left = (
        left.join(salts, F.col(left_key) == F.col(_HOT_KEY), "left")
        .withColumn(_SALT, F.coalesce(F.pmod(F.xxhash64(spread), F.col(_SALTS)), F.lit(0)).cast("int"))
        .drop(_HOT_KEY, _SALTS)
    )
    right_salt = f"{_SALT}_r"
    repeated_right = (
        right.join(salts, F.col(right_key) == F.col(_HOT_KEY), "left")
        .withColumn(
            right_salt,
            F.explode(
                F.when(F.col(_SALTS).isNull(), F.array(F.lit(0))).otherwise(
                    F.sequence(F.lit(0), F.col(_SALTS) - 1)
                )
            ),
        )
        .drop(_HOT_KEY, _SALTS)
    )
    joined = salted_left.join(repeated_right, cond & (F.col(_SALT) == F.col(right_salt)), how)
    return joined.drop(_SALT, right_salt)


def salted_equi_join(
    left: DataFrame, right: DataFrame, on: str, how: str, hot: dict, spread: Column
) -> DataFrame:
    """:func:`salted_join` on a key column named ``on`` on both sides; keeps one ``on`` column."""
    other = f"{on}__tm_r"
    joined = salted_join(left, right.withColumnRenamed(on, other), on, other, how, hot, spread)
    return joined.drop(other)


_LEFT_JOIN_KEY = "__tm_join_key"
_RIGHT_JOIN_KEY = "__tm_join_key_r"


def _joinable(columns: list[str]) -> Column:
    # NUL-separated text of the key columns; NULL when any key is NULL, so it
    # matches exactly when every key matches.
    parts = []
    for c in columns:
        parts += [F.col(c).cast("string"), F.lit("\u0000")]
    return F.concat(*parts)


def splittable_join(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``on`` planned with a fresh shuffle on both sides.

    Joining on an injective text form of the keys means no existing
    partitioning of either side (for example an aggregate on the same key)
    satisfies the join, so both sides are shuffled for it and adaptive
    execution can split a skewed partition. The right side's key columns are
    dropped, as with ``join(right, on)``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    lhs = left.withColumn(_LEFT_JOIN_KEY, _joinable(keys))
    rhs = right.withColumn(_RIGHT_JOIN_KEY, _joinable(keys)).drop(*keys)
    joined = lhs.join(rhs, F.col(_LEFT_JOIN_KEY) == F.col(_RIGHT_JOIN_KEY), how)
    return joined.drop(_LEFT_JOIN_KEY, _RIGHT_JOIN_KEY)
