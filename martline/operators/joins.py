"""Integration joins: the sales star view, batch-versus-dimension comparisons."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def new_keys(batch: DataFrame, dimension_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows whose key has no row in the dimension; a NULL key never matches."""
    known = dimension_keys.select(*keys).where(
        reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])).distinct()
    return batch.join(known, list(keys), "left_anti")


def keys_in_both(batch: DataFrame, dimension_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct keys present in the batch and in the dimension."""
    b = batch.select(*keys).distinct()
    return b.join(dimension_keys.select(*keys).distinct(), list(keys), "left_semi")


def changed_rows(staged: DataFrame, current: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """Staged rows differing null-safely from the current version in a tracked column.

    Adds ``changed_columns``: the names of the differing columns in ``tracked`` order.
    """
    cur = current.select(F.col(key).alias("_k"), *[F.col(c).alias(f"_cur_{c}") for c in tracked])
    joined = staged.join(cur, F.col(key) == F.col("_k"))
    diffs = [F.when(~F.col(c).eqNullSafe(F.col(f"_cur_{c}")), F.lit(c)) for c in tracked]
    out = joined.withColumn("changed_columns", F.array_compact(F.array(*diffs)))
    return out.where(F.size("changed_columns") > 0).drop("_k", *[f"_cur_{c}" for c in tracked])


def attach(rows: DataFrame, lookup: DataFrame, key: str, columns: dict[str, str], broadcast: bool = False) -> DataFrame:
    """Left-join ``columns`` (source name → output name) of ``lookup`` on ``key``; unknown keys give NULLs."""
    side = lookup.select(F.col(key).alias("_lk"), *[F.col(src).alias(dst) for src, dst in columns.items()])
    if broadcast:
        side = F.broadcast(side)
    return rows.join(side, F.col(key) == F.col("_lk"), "left").drop("_lk")
