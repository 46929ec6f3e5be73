"""Versioned (type 2) dimensions and lookups of the version valid on a day.

A version is a half-open validity range ``[effective_date, expiry_date)``; the
open end is 9999-12-31 and the last version carries ``is_current = 'Y'``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martline.functions.dates import OPEN_END, utc_date
from martline.operators.keys import number_rows


def _differs(cols: Sequence[str], w: Window) -> Column:
    """True when any column differs (null-safely) from the previous row of the window."""
    return reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.lag(c).over(w)) for c in cols])


def build_versions(changes: DataFrame, key: str, order_col: str, tracked: Sequence[str],
                   attributes: Sequence[str], surrogate: str | None = None) -> DataFrame:
    """Fold a change log into versions.

    Per ``key``, rows are taken in ``order_col`` order. The first row opens a
    version; a later row opens a new one only when a ``tracked`` column differs
    from the row before it (which always equals the open version, since rows that
    change nothing tracked open nothing). Rows with equal (key, order_col) count
    once. ``effective_date`` is the UTC date of the opening row; of several
    versions opened on one day the last wins. Attributes come from the opening row.
    """
    # Rows equal in (key, order_col) are copies: a plain distinct removes them with a
    # map-side combine, so even a large group of copies never reaches one task whole.
    rows = changes.select(*dict.fromkeys([key, order_col, *tracked, *attributes])).distinct()
    by_time = Window.partitionBy(key).orderBy(order_col)
    first = F.lag(order_col).over(by_time).isNull()
    opening = (
        rows.withColumn("_opens", first | _differs(tracked, by_time))
        .where("_opens")
        .withColumn("effective_date", utc_date(order_col))
    )
    # Of the versions opened on one day only the last survives.
    last_of_day = opening.withColumn(
        "_last", F.coalesce(F.lead("effective_date").over(by_time) != F.col("effective_date"), F.lit(True))
    ).where("_last")
    by_day = Window.partitionBy(key).orderBy("effective_date")
    following = F.lead("effective_date").over(by_day)
    versions = last_of_day.select(
        key, *[c for c in attributes if c != key], "effective_date",
        F.coalesce(following, F.lit(OPEN_END)).alias("expiry_date"),
        F.when(following.isNull(), "Y").otherwise("N").alias("is_current"),
    )
    if surrogate:
        versions = number_rows(versions, [key, "effective_date"], surrogate)
        versions = versions.select(surrogate, *[c for c in versions.columns if c != surrogate])
    return versions


def compare_versions(stored: DataFrame, versions: DataFrame, key: str, surrogate: str, last_key: int) -> DataFrame:
    """Every version of ``stored`` or ``versions``, with what becomes of it in ``change``.

    A version is known by ``key`` and ``effective_date``: 'opened' if it is new, 'removed' if it
    is gone (its stored values are shown), 'updated' if another column differs, else 'kept'.
    Stored versions keep their ``surrogate``; new ones are numbered after ``last_key``.
    """
    shown = [c for c in stored.columns if c not in (key, "effective_date", surrogate)]
    old = stored.select(F.col(key).alias("_key"), F.col("effective_date").alias("_day"), surrogate,
                        F.struct(*shown).alias("_old"))
    new = versions.select(key, "effective_date", F.struct(*shown).alias("_new"))
    both = new.join(old, F.col(key).eqNullSafe(F.col("_key")) & (F.col("effective_date") == F.col("_day")), "full_outer")
    gone = F.col("_new").isNull()
    change = (F.when(F.col("_old").isNull(), "opened").when(gone, "removed")
              .when(F.col("_old").eqNullSafe(F.col("_new")), "kept").otherwise("updated"))
    rows = both.select(surrogate, F.when(gone, F.col("_key")).otherwise(F.col(key)).alias(key),
                       F.coalesce("effective_date", "_day").alias("effective_date"), change.alias("change"),
                       F.coalesce("_new", "_old").alias("_shown")).select("*", "_shown.*").drop("_shown")
    opened = number_rows(rows.where(F.col("change") == "opened").drop(surrogate), [key, "effective_date"], surrogate,
                         base=last_key)
    return rows.where(F.col("change") != "opened").unionByName(opened).select(*stored.columns, "change")


def apply_changes(stored: DataFrame, feed: DataFrame, build: Callable[[DataFrame, bool], DataFrame], key: str,
                  surrogate: str, arrived: DataFrame | None = None) -> DataFrame:
    """Bring a stored dimension up to its whole change log ``feed``; see ``compare_versions``.

    ``build`` folds a change log into versions. Only keys that occur in ``arrived``, the rows
    that came since the last call, are built anew (all keys without it), so late changes take
    their place in the history and other keys cost nothing but a copy.
    """
    last_key = stored.agg(F.coalesce(F.max(surrogate), F.lit(0))).first()[0]
    if arrived is None:
        return compare_versions(stored, build(feed, False), key, surrogate, last_key)
    touched = arrived.select(F.col(key).alias("_touched")).distinct()
    hit = F.col(key).eqNullSafe(F.col("_touched"))
    renewed = compare_versions(stored.join(touched, hit, "left_semi"),
                               build(feed.join(touched, hit, "left_semi"), False), key, surrogate, last_key)
    return renewed.unionByName(stored.join(touched, hit, "left_anti").withColumn("change", F.lit("kept")))


def current_versions(versions: DataFrame) -> DataFrame:
    return versions.where(F.col("is_current") == "Y")


def version_on(rows: DataFrame, versions: DataFrame, key: str, day: str, columns: Sequence[str],
               how: str = "left", prefix: str = "") -> DataFrame:
    """Attach the version of ``key`` valid on ``day`` (effective <= day < expiry).

    An equi-join on the business key with the validity range as a residual
    filter, so Spark shuffles (or broadcasts) on the key alone.
    """
    v = versions.select(
        F.col(key).alias("_vkey"), F.col("effective_date").alias("_veff"), F.col("expiry_date").alias("_vexp"),
        *[F.col(c).alias(prefix + c) for c in columns],
    )
    cond = (F.col(key) == F.col("_vkey")) & (F.col("_veff") <= F.col(day)) & (F.col(day) < F.col("_vexp"))
    return rows.join(v, cond, how).drop("_vkey", "_veff", "_vexp")
