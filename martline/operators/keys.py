"""Dense, deterministic surrogate keys without a single-task global sort.

Rows are spread over hash buckets of their ordering key. Each bucket is numbered
on its own (one task per bucket) and shifted by the sizes of the buckets before
it, which a tiny aggregate of per-bucket counts provides. The result is a
permutation of ``base+1 .. base+n`` that depends only on the input rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Fixed, so that keys don't depend on the session's settings.
BUCKETS = 4096


def number_rows(df: DataFrame, order_cols: Sequence[str], key_name: str, base: int = 0,
                leading: Sequence[str] = (), buckets: int = BUCKETS) -> DataFrame:
    """Add ``key_name`` = base + 1..n over the rows of ``df``.

    ``order_cols`` must identify rows uniquely; it fixes the numbering inside a
    bucket. ``leading`` columns partition the key range: all rows of a smaller
    ``leading`` value get smaller keys (e.g. old ids before new ids).
    """
    order_cols, leading = list(order_cols), list(leading)
    tagged = df.withColumn("_bucket", F.pmod(F.xxhash64(*order_cols), F.lit(buckets)).cast("int"))
    slot = leading + ["_bucket"]
    counts = tagged.groupBy(*slot).agg(F.count(F.lit(1)).alias("_n"))
    # One row per (leading, bucket): at most a few thousand rows, numbered in one task.
    before = Window.orderBy(*slot).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*slot, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*slot).orderBy(*order_cols)
    numbered = tagged.withColumn("_rn", F.row_number().over(inside))
    return (
        numbered.join(F.broadcast(offsets), slot)
        .withColumn(key_name, (F.lit(base) + F.col("_offset") + F.col("_rn")).cast("bigint"))
        .drop("_bucket", "_offset", "_rn")
    )


def deal_to_buckets(df: DataFrame, columns: Sequence[str], buckets: int = BUCKETS) -> DataFrame:
    """Deal the rows out by ``_bucket``, a hash of ``columns``."""
    return df.withColumn("_bucket", F.pmod(F.xxhash64(*columns), F.lit(buckets)).cast("int")).repartition("_bucket")


def number_in_buckets(dealt: DataFrame, order_cols: Sequence[str], key_name: str, buckets: int = BUCKETS) -> DataFrame:
    """Give the rows of ``deal_to_buckets`` unique numbers from 1 on, with gaps, without moving or counting them first."""
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_cols)).cast("bigint")
    return dealt.withColumn(key_name, (place - 1) * buckets + F.col("_bucket") + 1).drop("_bucket")


def number_written(rows: DataFrame, written_id: str, key_name: str, base: int = 0) -> DataFrame:
    """Turn the ``monotonically_increasing_id`` that stored ``rows`` were written with into base, base + 1, ...

    That id holds a row's partition and its place there; partitions follow each other. No row moves.
    Rows left out since then leave gaps.
    """
    part, place = F.shiftright(written_id, 33), F.col(written_id).bitwiseAND((1 << 33) - 1)
    sizes = rows.groupBy(part.alias("_part")).agg((F.max(place) + 1).alias("_n"))
    # One row per partition.
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    number = F.lit(base) + F.col("_before") + place
    return rows.join(F.broadcast(sizes), part == F.col("_part")).withColumn(key_name, number).drop(
        written_id, "_part", "_before")


def extend_keys(existing: DataFrame, incoming: DataFrame, id_col: str, key_col: str) -> DataFrame:
    """Keep the keys of known ids and number new ids after the current maximum.

    ``existing`` holds (id, key); ``incoming`` holds ids. Returns (id, key) for the
    union. The maximum is one scalar; new ids are numbered by ``number_rows``.
    """
    current_max = existing.agg(F.coalesce(F.max(key_col), F.lit(0))).first()[0]
    new_ids = (
        incoming.select(id_col).where(F.col(id_col).isNotNull()).distinct()
        .join(existing.select(id_col), id_col, "left_anti")
    )
    return existing.select(id_col, key_col).unionByName(number_rows(new_ids, [id_col], key_col, base=current_max))
