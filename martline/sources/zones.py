"""Raw and curated zones: dated Parquet folders.

A landing writes Snappy Parquet into the folder of its ``ingest_date`` and
``source_system``, so rerunning a day replaces that folder and leaves every other
day untouched. A day without rows leaves a file without rows, which still carries
the columns. Each zone holds the extracts of one table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.functions.dates import timestamp_literal


def _folder(zone_path: str, ingest_date: dt.date, source_system: str) -> str:
    return f"{zone_path}/ingest_date={ingest_date}/source_system={source_system}"


def land(df: DataFrame, zone_path: str, ingest_date: dt.date, source_system: str) -> str:
    """Write one run's extract from ``source_system`` as that day's rows."""
    own = df.drop("source_system", "ingest_date")
    own.write.mode("overwrite").option("compression", "snappy").parquet(_folder(zone_path, ingest_date, source_system))
    return zone_path


def read_day(spark: SparkSession, zone_path: str, ingest_date: dt.date, source_system: str) -> DataFrame:
    """One day of a zone; only its folder is read."""
    rows = spark.read.parquet(_folder(zone_path, ingest_date, source_system))
    return rows.withColumns({"source_system": F.lit(source_system), "ingest_date": F.lit(ingest_date)})


def arrivals_on(df: DataFrame, day: dt.date, column: str = "updated_at") -> DataFrame:
    """Rows whose change time falls on ``day`` (UTC), as a range predicate the scan can push down."""
    start = dt.datetime.combine(day, dt.time())
    ts = F.col(column)
    return df.where((ts >= timestamp_literal(start)) & (ts < timestamp_literal(start + dt.timedelta(days=1))))
