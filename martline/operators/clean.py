"""Rule-driven cleaning: drop NULLs, fill defaults, drop duplicate keys, trim text.

Rules always apply in that order, whatever order the mapping lists them in, so
two keys that differ only in padding both survive the duplicate step.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DateType, NumericType, StringType, TimestampType

from martline.functions.text import trim_spaces


def drop_nulls(df: DataFrame, columns) -> DataFrame:
    return df.dropna(how="any", subset=list(columns))


def _fits(value: object, column_type: DataType) -> bool:
    """Whether a default is of the column's kind; a truth value is not a number."""
    kinds = {BooleanType: bool, StringType: str, NumericType: (int, float, Decimal), TimestampType: dt.datetime,
             DateType: dt.date}
    found = next((kind for t, kind in kinds.items() if isinstance(column_type, t)), object)
    return isinstance(value, found) and not (isinstance(value, bool) and isinstance(column_type, NumericType))


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill NULLs column by column; a default of another kind than its column is ignored."""
    types = {f.name: f.dataType for f in df.schema.fields}
    fitting = {c: v for c, v in defaults.items() if c in types and _fits(v, types[c])}
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(types[c])) for c, v in fitting.items()})


def drop_duplicate_keys(df: DataFrame, keys) -> DataFrame:
    """One row per key; which one survives is not defined (use ``latest_per_key`` when it matters)."""
    return df.dropDuplicates(list(keys))


def trim_columns(df: DataFrame, columns) -> DataFrame:
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: trim_spaces(c) for c in present})


def clean_rules(df: DataFrame, rules: Mapping[str, object]) -> DataFrame:
    """Apply ``remove_nulls``, ``fill_nulls``, ``remove_duplicates`` and ``trim_columns`` rules.

    Unknown rule names are ignored.
    """
    if rules.get("remove_nulls"):
        df = drop_nulls(df, rules["remove_nulls"])
    if rules.get("fill_nulls"):
        df = fill_nulls(df, rules["fill_nulls"])
    if rules.get("remove_duplicates"):
        df = drop_duplicate_keys(df, rules["remove_duplicates"])
    if rules.get("trim_columns"):
        df = trim_columns(df, rules["trim_columns"])
    return df
