"""Stored daily statistics against exact counts and ranks, and files laid out for lookups."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from martline.jobs import maintenance as jobs
from martline.jobs.common import tables
from martline.plans import statistics


def test_lookups_by_store_or_day_read_under_half_of_the_sales_files(spark, data_dir):
    found = jobs.cluster_sales_for_lookups(spark, os.path.join(data_dir, "sf0.01")).toPandas()
    share = found.files_read / found.files_total
    assert set(found.files_total) == {16} and (share.groupby(found.column_name).mean() <= 0.5).all()
    assert found.groupby("column_name").rows_found.sum().nunique() == 1
