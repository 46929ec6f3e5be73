"""Readers, landings and the JDBC sink on small files the tests write themselves."""

import datetime as dt
import os
import tempfile
import uuid
from decimal import Decimal

import pytest

from martline.sources import  zones
from martline.sources.unions import union_sources


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="martline-src-")


def test_landing_rerun_replaces_only_its_day(spark, scratch):
    zone = os.path.join(scratch, "raw")
    rows = spark.createDataFrame([(1, "ORACLE")], "id int, source_system string")
    zones.land(rows, zone, dt.date(2024, 1, 1), "X")
    zones.land(rows, zone, dt.date(2024, 1, 2), "X")
    zones.land(rows.union(rows), zone, dt.date(2024, 1, 1), "X")
    zones.land(rows, zone, dt.date(2024, 1, 1), "X")
    counts = {r.ingest_date: r["count"] for r in spark.read.parquet(zone).groupBy("ingest_date").count().collect()}
    assert counts == {dt.date(2024, 1, 1): 1, dt.date(2024, 1, 2): 1}


def test_union_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, "x", "POSTGRES")], "id int, gender string, source_system string")
    b = spark.createDataFrame([(2, "JSON")], "id int, source_system string")
    out = sorted(union_sources([a, b]).collect())
    assert [(r.id, r.gender, r.source_system) for r in out] == [(1, "x", "POSTGRES"), (2, None, "JSON")]


def _derby():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:12]};create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
