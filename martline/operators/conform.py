"""Conform rows to a declared table definition: types, defaults and length limits.

Parquet enforces no NOT NULL, DEFAULT or VARCHAR(n); a table definition states
them as data and this operator applies them: declared types, defaults for
columns the input lacks (an explicit NULL stays NULL), and a list of columns
whose text is longer than declared. Values are never truncated.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Column:
    name: str
    type: str
    max_length: int | None = None
    default: object = None
    not_null: bool = False


@dataclass(frozen=True)
class TableDefinition:
    name: str
    columns: tuple[Column, ...] = field(default_factory=tuple)

    def lengths(self) -> list[tuple[str, int]]:
        return [(c.name, c.max_length) for c in self.columns if c.max_length]


# Declared customer dimension (column, type, maximum characters, default).
CUSTOMER_DIMENSION = TableDefinition("dim_customer", (
    Column("customer_key", "bigint"),
    Column("customer_id", "string", 50, not_null=True),
    Column("customer_name", "string", 200, not_null=True),
    Column("email", "string", 200),
    Column("phone", "string", 20),
    Column("gender", "string", 10),
    Column("birth_date", "date"),
    Column("age_group", "string", 20),
    Column("address", "string", 500),
    Column("city", "string", 100),
    Column("state_province", "string", 100),
    Column("country", "string", 100, default="Vietnam"),
    Column("postal_code", "string", 20),
    Column("region_key", "bigint"),
    Column("segment", "string", 50),
    Column("customer_type", "string", 50),
    Column("loyalty_tier", "string", 50),
    Column("is_active", "string", default="Y"),
    Column("effective_date", "date", not_null=True),
    Column("expiry_date", "date", default=dt.date(9999, 12, 31)),
    Column("is_current", "string", default="Y"),
))


def conform(df: DataFrame, table: TableDefinition, length_columns: list[str] | None = None) -> DataFrame:
    """Cast present columns, add absent columns with defaults, flag over-long text in ``violations``.

    ``length_columns`` limits (and orders) the length checks; by default every
    declared length is checked in declaration order.
    """
    present = set(df.columns)
    casts = {c.name: F.col(c.name).try_cast(c.type) for c in table.columns if c.name in present}
    out = df.withColumns(casts)
    absent = {c.name: F.lit(c.default).cast(c.type) for c in table.columns
              if c.name not in present and c.default is not None}
    out = out.withColumns(absent)
    limits = dict(table.lengths())
    checked = length_columns if length_columns is not None else [n for n, _ in table.lengths()]
    flags = [F.when(F.char_length(F.col(n)) > limits[n], F.lit(n)) for n in checked if n in present and n in limits]
    return out.withColumn("violations", F.array_compact(F.array(*flags)) if flags else F.array().cast("array<string>"))
