"""Keep one row per key.

``latest_per_key`` filters ``row_number() == 1`` over the key. Spark plans this
as a window group limit that also runs before the shuffle, so every map task
keeps one row per key: a key or a group of copies holding a large share of the
table is cut down map-side and never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _top(df: DataFrame, keys: Sequence[str], ordering: list[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_pick_rank", F.row_number().over(w)).where(F.col("_pick_rank") == 1).drop("_pick_rank")


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Row with the greatest ``order_by`` values per key; NULL loses to any value.

    Later ``order_by`` columns break ties; rows still tied must be copies.
    """
    return _top(df, keys, [F.col(c).desc_nulls_last() for c in order_by])


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Row with the smallest ``order_by`` values per key; NULL loses to any value."""
    return _top(df, keys, [F.col(c).asc_nulls_last() for c in order_by])


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """One row per distinct row, comparing every column with NULLs equal."""
    return df.distinct()
