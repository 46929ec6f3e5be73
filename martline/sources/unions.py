"""Stack extracts of one entity from several sources."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame


def union_sources(extracts: Sequence[DataFrame]) -> DataFrame:
    """Rows of every extract, matched by column name; a column an extract lacks is NULL.

    Provenance columns travel with their rows; nothing is deduplicated.
    """
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), extracts)
