"""High-water-mark extracts: rows changed after the last mark, and the next mark.

Marks are datetimes in UTC without a zone, whatever zone the program runs in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martline.functions.dates import timestamp_literal

EPOCH = dt.datetime(1970, 1, 1)


def changed_since(df: DataFrame, column: str, last_mark: dt.datetime | None) -> DataFrame:
    """Rows strictly after ``last_mark`` (all rows when it is None); pushed down to the scan."""
    if last_mark is None:
        return df
    return df.where(F.col(column) > timestamp_literal(last_mark))


def extract_increment(df: DataFrame, column: str, last_mark: dt.datetime | None
                      ) -> tuple[DataFrame, dt.datetime | None]:
    """Rows changed after ``last_mark`` and the new mark.

    The mark is one aggregate. The returned rows are bounded by it as well, so a
    source that grows while the DataFrame is re-read lazily never returns a row
    the next extract would return again. An empty increment keeps ``last_mark``.
    """
    changed = changed_since(df, column, last_mark)
    micros = changed.agg(F.unix_micros(F.max(column))).first()[0]
    if micros is None:
        return changed.limit(0), last_mark
    mark = EPOCH + dt.timedelta(microseconds=micros)
    return changed.where(F.col(column) <= timestamp_literal(mark)), mark


def preview(rows: DataFrame, column: str, ties: list[str], n: int = 5) -> DataFrame:
    """First ``n`` rows in cursor order (``column`` then ``ties``); Spark plans a top-n, not a full sort."""
    return rows.orderBy(column, *ties).limit(n)


def load_increment(df: DataFrame, target_path: str, column: str, last_mark: dt.datetime | None
                   ) -> tuple[int, dt.datetime | None]:
    """Append the rows changed after ``last_mark`` to the target; returns (rows appended, new mark)."""
    from pyspark.sql import Observation

    rows, mark = extract_increment(df, column, last_mark)
    if mark == last_mark:
        return 0, last_mark
    obs = Observation("increment")
    rows.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(target_path)
    return int((obs.get or {}).get("rows", 0) or 0), mark
