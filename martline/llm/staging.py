"""Intermediate tables that a job reads more than once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martline.session import fresh_path

#: White space as the text operators see it: blank, tab, line feed, vertical tab, form feed, return.
BLANKS = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then start from files every executor can reach, so a lost executor
    costs only its running tasks.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once per row, however often, and inside whatever loop, it is used."""
    return F.transform(F.array(value), use).getItem(0)


def text_key(text) -> F.Column:
    """Tells apart rows that share an id but not their text; NULL counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def extended(df: DataFrame, new: dict[str, T.DataType]) -> tuple[list[int], T.StructType]:
    """Places of the columns of ``df`` that stay beside the ``new`` ones, and the schema of both.

    Columns called like a new one, in upper or lower case, give way to it.
    """
    taken = {name.lower() for name in new}
    kept = [i for i, name in enumerate(df.columns) if name.lower() not in taken]
    return kept, T.StructType([df.schema[i] for i in kept] + [T.StructField(n, t) for n, t in new.items()])


def with_arrays(batch: pa.RecordBatch, kept: list[int], new: dict[str, pa.Array]) -> pa.RecordBatch:
    """The ``kept`` columns of a batch, followed by the ``new`` ones."""
    return pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), *new.values()],
                                      [*(batch.schema.names[i] for i in kept), *new])


def carrying(docs: DataFrame, used: Sequence[str], step: Callable[[DataFrame], DataFrame],
             new: Sequence[str] = ()) -> DataFrame:
    """``step`` applied to the ``used`` columns, all others coming along as they are.

    Whatever names ``step`` gives to columns of its own, none of ``docs`` is lost or changed by
    them. Of these only the ``new`` ones are returned, in place of columns of the same name.
    """
    others = [c for c in docs.columns if c not in used]
    found = step(docs.select(*(c for c in docs.columns if c in used), *([F.struct(*others).alias("carried")] if others else [])))
    return found.select(*(F.col("carried").getField(c).alias(c) if c in others and c not in new else F.col(c)
                          for c in dict.fromkeys([*docs.columns, *new])))
