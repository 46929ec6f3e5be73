"""Receipts from a stream, bucket by bucket, and customers matched between sources."""

import os
import tempfile
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martline.plans import matching
from martline.session import INITIAL_PARTITIONS

LINE = "txn_id long, line_no int, store_id string, quantity double, net_amount double, day int"


# Made-up customers, written differently by the two sources.
PEOPLE = [
    ("A", "1", " An  Vo", "an.vo@mail.example", None, "1990-01-01", None),
    ("A", "1", "An Vo", None, "0900 111 222", "1990-01-01", None),
    ("B", "1", "Binh Le", "binh@mail.example", None, "1980-05-05", None),
    ("B", "x", "AN VO\t", "an.vo@@corp.example", "+84 900111222", None, None),
    ("A", "2", "Chi Do", "office@mail.example", None, None, None),
    ("A", "3", "Dung Ho", "office@mail.example", None, None, None),
    ("B", "y", "Chi Do", "office at mail.example", None, None, "1 High St"),
    ("B", "z", None, None, None, None, None),
]


def test_customers_match_by_what_only_they_have(spark):
    schema = ("source_system string, customer_id string, customer_name string, email string, phone string, "
              "birth_date string, address string")
    rows = spark.createDataFrame(PEOPLE, schema).withColumn("birth_date", F.to_date("birth_date"))
    found = {(r.source_system, r.customer_id): r.person_id for r in matching.person_ids(rows, "A", "B").collect()}
    assert len(found) == 7 and found["A", "1"] == found["B", "x"] and len(set(found.values())) == 6
    # Other ids in one source change no match, nor do copies.
    other = rows.withColumn("customer_id", F.when(F.col("source_system") == "B", F.concat(F.lit("0"), "customer_id"))
                            .otherwise(F.col("customer_id")))
    assert [tuple(r) for r in matching.matches(other.union(other), "A", "B").collect()] == [("1", "0x")]
    assert matching.person_ids(rows.limit(0), "A", "B").count() == 0
