"""Data-quality checks that report in the quality log's shape.

Each check counts violating rows with ``count_if`` and every check of one table
is computed in a single aggregate, so a table is scanned once however many
rules run on it. Results come back as rows of
``(table_name, check_name, check_type, expected_value, actual_value, status)``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martline.functions import dates

# Pattern of a well-formed e-mail address, matched against the whole value.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\z"

RESULT_COLUMNS = ["table_name", "check_name", "check_type", "expected_value", "actual_value", "status"]


def zero_passes(actual: Column, failing: str = "FAILED") -> Column:
    return F.when(actual == 0, "PASSED").otherwise(failing)


@dataclass(frozen=True)
class Check:
    """One rule: rows where ``violation`` is true are counted; NULL counts as no violation."""

    table: str
    name: str
    type: str
    violation: Column | None = None
    expected: int = 0
    status: Callable[[Column], Column] = field(default=zero_passes)
    measure: Column | None = None  # an aggregate to report instead of a violation count


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Evaluate all checks over ``df`` in one aggregate and return one result row per check."""
    if not checks:
        return df.sparkSession.createDataFrame([], _schema())
    aggs = []
    for i, c in enumerate(checks):
        m = c.measure if c.measure is not None else F.count_if(F.coalesce(c.violation, F.lit(False)))
        aggs.append(m.cast("bigint").alias(f"_c{i}"))
    one = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c.table).alias("table_name"), F.lit(c.name).alias("check_name"), F.lit(c.type).alias("check_type"),
            F.lit(c.expected).cast("bigint").alias("expected_value"), F.col(f"_c{i}").alias("actual_value"),
            c.status(F.col(f"_c{i}")).alias("status"),
        )
        for i, c in enumerate(checks)
    ]
    return one.select(F.inline(F.array(*rows)))


def _schema() -> str:
    return ("table_name string, check_name string, check_type string, expected_value bigint, "
            "actual_value bigint, status string")


def union_results(results: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), results)


# Rule builders -----------------------------------------------------------------------------------------------


def pattern_check(table: str, column: str, pattern: str = EMAIL_PATTERN, name: str = "email_format") -> Check:
    """Non-NULL values not matching ``pattern`` fail."""
    c = F.col(column)
    return Check(table, name, "PATTERN", c.isNotNull() & ~c.rlike(pattern))


def non_negative_checks(df: DataFrame, table: str, columns: Sequence[str]) -> list[Check]:
    """Values below zero fail; zero and NULL pass; columns the table lacks are skipped."""
    return [Check(table, f"positive_values:{c}", "RANGE", F.col(c) < 0) for c in columns if c in df.columns]


def date_range_check(df: DataFrame, table: str, column: str, low: dt.date, high: dt.date) -> Check:
    """Days outside ``[low, high]`` are only a warning; NULL days are not counted."""
    kind = dict(df.dtypes)[column]
    d = dates.date_from_key(column) if kind in ("int", "bigint") else F.col(column)
    return Check(table, f"date_range:{column}", "RANGE", (d < F.lit(low)) | (d > F.lit(high)),
                 status=lambda a: zero_passes(a, "WARNING"))


def validate_rules(df: DataFrame, table: str, rules: dict) -> DataFrame:
    """Run ``email_format``, ``positive_values`` and ``date_range`` rules in one pass; rows are not removed."""
    checks: list[Check] = []
    if "email_format" in rules:
        r = rules["email_format"]
        if r["column"] in df.columns:
            checks.append(pattern_check(table, r["column"], r.get("pattern", EMAIL_PATTERN)))
    if "positive_values" in rules:
        checks += non_negative_checks(df, table, rules["positive_values"])
    if "date_range" in rules:
        r = rules["date_range"]
        if r["column"] in df.columns:
            checks.append(date_range_check(df, table, r["column"], r["min"], r["max"]))
    return run_checks(df, checks)


def row_count_check(df: DataFrame, table: str, expected: int | Column) -> DataFrame:
    """Whole-table count against an expected count; PASSED only when equal."""
    exp = expected if isinstance(expected, Column) else F.lit(expected)
    return df.agg(F.count(F.lit(1)).alias("actual_count")).select(
        F.lit(table).alias("table_name"), exp.cast("bigint").alias("expected_count"), "actual_count",
        F.abs(F.col("actual_count") - exp).cast("bigint").alias("difference"),
        F.when(F.col("actual_count") == exp, "PASSED").otherwise("FAILED").alias("status"),
    )


def null_profile(df: DataFrame, table: str) -> DataFrame:
    """NULL count of every column, in table order, from one aggregate; an empty table gives no rows."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(F.col(c).isNull()).alias(f"_n{i}")
                                                  for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(f"_n{i}").cast("bigint").alias("null_count"), F.lit(i).alias("_pos"))
            for i, c in enumerate(df.columns)]
    return one.where(F.col("_rows") > 0).select(F.inline(F.array(*rows))).orderBy("_pos").drop("_pos")


def column_profile(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Long-form ``(table_name, column_name, total_records, null_count)`` for chosen columns."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(F.col(c).isNull()).alias(f"_n{i}")
                                                  for i, c in enumerate(columns)]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col("_rows").cast("bigint").alias("total_records"),
                     F.col(f"_n{i}").cast("bigint").alias("null_count"))
            for i, c in enumerate(columns)]
    return one.select(F.inline(F.array(*rows)))


def unique_key_check(df: DataFrame, table: str, keys: Sequence[str], name: str | None = None) -> DataFrame:
    """Number of key values held by more than one row; rows with a NULL key part are ignored."""
    keys = list(keys)
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    repeated = df.where(not_null).groupBy(*keys).count().where(F.col("count") > 1)
    check = Check(table, name or f"{table}.{'+'.join(keys)}", "UNIQUE", measure=F.count(F.lit(1)))
    return run_checks(repeated, [check])


def gate(results: DataFrame, run_col: str = "run_id") -> DataFrame:
    """Per run: checks, failures, warnings and whether marts may refresh (no FAILED check)."""
    return results.groupBy(run_col).agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.count_if(F.col("status") == "WARNING").alias("warnings"),
    ).withColumn("gate_open", F.col("failed") == 0)


def score(results: DataFrame, target: float = 0.95) -> DataFrame:
    """Share of checks PASSED per run and table against a target."""
    return results.groupBy("run_id", "table_name").agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(F.col("status") == "PASSED").alias("passed"),
    ).withColumn("score", F.col("passed") / F.col("checks")).withColumn("meets_target", F.col("score") >= target)
