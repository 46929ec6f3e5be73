"""Key-based merge (upsert) of a source into a target table state."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """The merge source holds a key more than once."""


def merge_by_key(target: DataFrame, source: DataFrame, keys: Sequence[str],
                 update_columns: Sequence[str] | None = None, check_duplicates: bool = True) -> DataFrame:
    """Next state of ``target`` after merging ``source`` on ``keys``.

    Matched rows take ``update_columns`` (default: every non-key column) from the
    source, NULLs included; unmatched source rows are inserted whole; target rows
    without a match are kept; nothing is deleted. A NULL key never matches.
    Duplicate source keys raise ``DuplicateKeyError`` (checked with one aggregate).
    """
    keys = list(keys)
    if check_duplicates:
        dup = source.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])).groupBy(*keys).count()
        if dup.where(F.col("count") > 1).limit(1).count() > 0:
            raise DuplicateKeyError(f"merge source holds duplicate keys on {keys}")
    columns = target.columns
    updated = list(update_columns) if update_columns is not None else [c for c in columns if c not in keys]
    t = target.withColumn("_in_t", F.lit(True))
    s = source.select(*[F.col(c).alias(f"_s_{c}") for c in columns]).withColumn("_in_s", F.lit(True))
    cond = reduce(lambda a, b: a & b, [F.col(k) == F.col(f"_s_{k}") for k in keys])
    j = t.join(s, cond, "full_outer")
    matched = F.col("_in_t").isNotNull() & F.col("_in_s").isNotNull()
    source_only = F.col("_in_t").isNull()

    def pick(c: str):
        if c in updated:
            return F.when(matched | source_only, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c)
        return F.when(source_only, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c)

    return j.select(*[pick(c) for c in columns])
