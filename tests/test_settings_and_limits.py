"""Results that must not depend on session settings or on earlier runs. The rows are made up for the tests."""

from pyspark.sql import functions as F

from martline import session
from martline.jobs.common import tables
from martline.jobs.extract import incremental_sales_extract
from martline.operators.keys import number_rows, number_written
from martline.operators.quality import EMAIL_PATTERN


def test_keys_do_not_follow_the_shuffle_setting(spark):
    ids = spark.range(80)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    found = []
    try:
        for partitions in ("4", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found.append({r.id: r.key for r in number_rows(ids, ["id"], "key").collect()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] and sorted(found[0].values()) == list(range(1, 81))


def test_an_address_may_not_end_in_a_line_break(spark):
    rows = spark.createDataFrame([("a@example.com",), ("a@example.com\n",)], "email string")
    assert [r[0] for r in rows.select(rows.email.rlike(EMAIL_PATTERN)).collect()] == [True, False]


def test_a_second_increment_returns_only_its_own_rows(spark, sf001, tmp_path):
    import datetime as dt

    target = str(tmp_path / "sales")
    first = incremental_sales_extract(spark, sf001, dt.datetime(2025, 6, 1), target)
    count = first.count()
    later = dt.datetime(2025, 7, 1)
    second = incremental_sales_extract(spark, sf001, later, target)
    assert 0 < second.count() < count
    assert second.where(second.updated_at <= later).isEmpty()


def test_a_larger_table_is_dealt_to_more_partitions(spark, tmp_path, monkeypatch):
    spark.range(1000).write.parquet(str(tmp_path / "sales_txn.parquet"))
    tables(spark, str(tmp_path))
    assert session.shuffle_partitions(spark) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(session, "DEALT_BYTES", 100)
    tables(spark, str(tmp_path))
    try:
        assert session.shuffle_partitions(spark) > 40
    finally:
        spark.conf.unset(session.INITIAL_PARTITIONS)


def test_rows_left_out_after_writing_leave_gaps_not_repeats(spark):
    rows = spark.range(0, 40, 1, 4).select("id", F.monotonically_increasing_id().alias("at"))
    rows = spark.createDataFrame(rows.collect(), rows.schema).where("id % 3 > 0")
    assert len({r.key for r in number_written(rows, "at", "key", 1).collect()}) == rows.count()
