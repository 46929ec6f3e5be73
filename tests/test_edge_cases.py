"""Hand-built rows for the rules the shared tables exercise only rarely."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martline.operators import clean, derive, quality
from martline.operators.dedupe import first_per_key, latest_per_key
from martline.operators.keys import number_rows
from martline.operators.scd import build_versions, version_on
from martline.operators.upsert import DuplicateKeyError, merge_by_key
from martline.plans import dimensions
from martline.sources import incremental

D = Decimal


def test_clean_rules_dedupe_before_trim(spark):
    df = spark.createDataFrame(
        [("a", "x", None), (" a", "y", None), ("b", None, "VN"), (None, "z", None)],
        "id string, name string, country string")
    out = clean.clean_rules(df, {"trim_columns": ["id"], "remove_duplicates": ["id"],
                                 "fill_nulls": {"country": "Vietnam"}, "remove_nulls": ["id", "name"]})
    rows = sorted(out.collect())
    assert [r.id for r in rows] == ["a", "a"]
    assert {r.country for r in rows} == {"Vietnam"}


def test_trim_keeps_tabs(spark):
    df = spark.createDataFrame([(" \tx \t ",)], "s string")
    assert clean.trim_columns(df, ["s"]).first().s == "\tx \t"


def test_discount_of_100_gives_zero_net_and_no_margin(spark):
    df = spark.createDataFrame([(D("2.00"), D("10.00"), D("4.00"), D("100.00"))],
                               "quantity decimal(10,2), unit_price decimal(10,2), cost_price decimal(10,2), "
                               "discount_rate decimal(5,2)")
    r = derive.derive_sales(df).first()
    assert (r.gross_amount, r.discount_amount, r.net_amount, r.profit_amount) == (
        D("20.00"), D("20.00"), D("0.00"), D("-8.00"))
    assert r.profit_margin is None


def test_half_away_from_zero(spark):
    df = spark.createDataFrame([(D("1.00"), D("0.05"), D("0.00"), D("50.00"))],
                               "quantity decimal(10,2), unit_price decimal(10,2), cost_price decimal(10,2), "
                               "discount_rate decimal(5,2)")
    r = derive.derive_sales(df).first()
    assert r.discount_amount == D("0.03")  # 0.025 rounds away from zero
    assert r.net_amount == D("0.02")


def test_age_bands(spark):
    # Made-up birth dates around each band boundary.
    born = [dt.date(2015, 1, 1), dt.date(2001, 12, 31), dt.date(2000, 1, 1), dt.date(1971, 6, 1),
            dt.date(1970, 6, 1), None]
    df = spark.createDataFrame([(b,) for b in born], "birth_date date")
    out = derive.derive_customer_age(df, dt.date(2025, 7, 1)).collect()
    assert [r.age_group for r in out] == ["18-24", "18-24", "25-34", "45-54", "55+", "55+"]


def test_contacts(spark):
    # Made-up contact fields, including deliberately malformed e-mails and phones.
    df = spark.createDataFrame([(None, None, "x", "(09) 12-3", "  Đường A\t "), ("An", None, "a@b@c", None, None),
                                (None, "Bo", "x@@y", "abc", None)],
                               "first_name string, last_name string, email string, phone string, address string")
    out = derive.derive_customer_contact(df).collect()
    assert [r.full_name for r in out] == ["", "An", "Bo"]
    assert [r.email_domain for r in out] == [None, "b", ""]
    assert [r.phone_normalized for r in out] == ["09123", None, ""]
    assert out[0].address_normalized == "đường a\t"


def test_price_tiers_and_markup(spark):
    rows = [(D("99.99"), D("50.00")), (D("100.00"), D("0.00")), (D("500.00"), D("600.00")), (D("1000.00"), None),
            (None, D("1.00"))]
    df = spark.createDataFrame([("p", "n", *r) for r in rows],
                               "product_id string, product_name string, unit_price decimal(10,2), "
                               "cost_price decimal(10,2)")
    out = derive.derive_product(df).collect()
    assert [r.price_tier for r in out] == ["Low", "Medium", "High", "Premium", "Premium"]
    assert out[1].markup_percentage is None and out[1].profit_margin == D("100.00")
    assert out[2].profit_margin == D("-20.00")
    assert out[0].profit_margin == D("49.99")  # 49.994999... rounds down


def test_date_dimension_weeks_and_fiscal(spark):
    dim = dimensions.date_dimension(spark, dt.date(2023, 1, 1), dt.date(2024, 12, 31))
    pick = {r.full_date: r for r in dim.where(F.col("full_date").isin(
        dt.date(2023, 1, 1), dt.date(2024, 9, 30), dt.date(2024, 10, 1), dt.date(2024, 12, 31))).collect()}
    assert [pick[d].week_of_year for d in sorted(pick)] == [1, 40, 40, 53]
    assert [(pick[d].fiscal_year, pick[d].fiscal_quarter) for d in sorted(pick)] == [
        (2023, 2), (2024, 4), (2025, 1), (2025, 1)]
    assert pick[dt.date(2023, 1, 1)].day_of_week == 1 and pick[dt.date(2023, 1, 1)].is_weekend == "Y"
    assert dim.count() == 731
    with pytest.raises(ValueError):
        dimensions.date_dimension(spark, dt.date(2024, 1, 2), dt.date(2024, 1, 1))


def test_latest_and_first_per_key_nulls_lose(spark):
    df = spark.createDataFrame([(1, None, "a"), (1, 5, "b"), (1, 3, "c"), (2, None, "d")],
                               "k int, t int, v string")
    assert {r.k: r.v for r in latest_per_key(df, ["k"], ["t"]).collect()} == {1: "b", 2: "d"}
    assert {r.k: r.v for r in first_per_key(df, ["k"], ["t"]).collect()} == {1: "c", 2: "d"}


def test_increment_excludes_mark_and_keeps_mark_when_empty(spark):
    t0 = dt.datetime(2024, 1, 1, 12)
    df = spark.createDataFrame([(1, t0), (2, t0 + dt.timedelta(seconds=1))], "id int, updated_at timestamp")
    rows, mark = incremental.extract_increment(df, "updated_at", t0)
    assert [r.id for r in rows.collect()] == [2] and mark == t0 + dt.timedelta(seconds=1)
    rows, mark2 = incremental.extract_increment(df, "updated_at", mark)
    assert rows.count() == 0 and mark2 == mark


def _changes(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, updated_at timestamp, email string, city string")


def test_versions_same_day_replace_and_untracked_change(spark):
    d = dt.datetime
    rows = [("c", d(2024, 1, 1, 9), None, "A"),
            ("c", d(2024, 1, 2, 9), "e@x.vn", "A"),      # NULL -> value: new version
            ("c", d(2024, 1, 2, 10), "f@x.vn", "A"),     # second change that day replaces it
            ("c", d(2024, 1, 3, 9), "f@x.vn", "B"),      # only an untracked column: nothing
            ("c", d(2024, 1, 3, 9), "f@x.vn", "B")]      # exact copy
    v = build_versions(_changes(spark, rows), "customer_id", "updated_at", ["email"],
                       ["customer_id", "email", "city"], surrogate="k").orderBy("effective_date").collect()
    assert [(r.email, r.effective_date, r.expiry_date, r.is_current) for r in v] == [
        (None, dt.date(2024, 1, 1), dt.date(2024, 1, 2), "N"),
        ("f@x.vn", dt.date(2024, 1, 2), dt.date(9999, 12, 31), "Y")]
    assert sorted(r.k for r in v) == [1, 2]


def test_version_on_change_day_resolves_to_new_version(spark):
    d = dt.datetime
    v = build_versions(_changes(spark, [("c", d(2024, 1, 1), "a", "X"), ("c", d(2024, 2, 1), "b", "X")]),
                       "customer_id", "updated_at", ["email"], ["customer_id", "email"])
    sales = spark.createDataFrame([("c", dt.date(2024, 2, 1)), ("c", dt.date(2024, 1, 31)), ("c", dt.date(2023, 1, 1))],
                                  "customer_id string, day date")
    got = {r.day: r.email for r in version_on(sales, v, "customer_id", "day", ["email"]).collect()}
    assert got == {dt.date(2024, 2, 1): "b", dt.date(2024, 1, 31): "a", dt.date(2023, 1, 1): None}


def test_merge_takes_nulls_and_rejects_duplicate_keys(spark):
    schema = "id string, price int, name string"
    target = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y"), (None, 3, "z")], schema)
    source = spark.createDataFrame([("a", None, "x2"), ("c", 5, "w"), (None, 9, "q")], schema)
    out = {(r.id, r.price, r.name) for r in merge_by_key(target, source, ["id"]).collect()}
    assert out == {("a", None, "x2"), ("b", 2, "y"), ("c", 5, "w"), (None, 3, "z"), (None, 9, "q")}
    dup = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y")], schema)
    with pytest.raises(DuplicateKeyError):
        merge_by_key(target, dup, ["id"])


def test_number_rows_is_a_dense_permutation(spark):
    df = spark.range(1000).selectExpr("cast(id as string) as k", "cast(id % 3 = 0 as int) as lead")
    out = number_rows(df, ["k"], "key", base=10, leading=["lead"], buckets=7)
    rows = out.collect()
    assert sorted(r.key for r in rows) == list(range(11, 1011))
    assert max(r.key for r in rows if r.lead == 0) < min(r.key for r in rows if r.lead == 1)
    again = {r.k: r.key for r in number_rows(df, ["k"], "key", base=10, leading=["lead"], buckets=7).collect()}
    assert again == {r.k: r.key for r in rows}


def test_quality_zero_passes_range_but_not_row_check(spark):
    df = spark.createDataFrame([(D("0.00"),), (None,), (D("-1.00"),)], "quantity decimal(10,2)")
    rng = quality.run_checks(df, quality.non_negative_checks(df, "t", ["quantity", "missing"])).collect()
    assert [(r.check_name, r.actual_value, r.status) for r in rng] == [("positive_values:quantity", 1, "FAILED")]
    strict = quality.run_checks(df, [quality.Check("t", "q", "CHECK", ~(F.col("quantity") > 0))]).first()
    assert strict.actual_value == 2  # zero and negative; NULL passes


def test_date_range_bounds_are_inclusive_and_only_warn(spark):
    df = spark.createDataFrame([(20200101,), (20251231,), (20260101,), (None,), (20241301,)], "date_key int")
    r = quality.run_checks(df, [quality.date_range_check(df, "t", "date_key", dt.date(2020, 1, 1),
                                                         dt.date(2025, 12, 31))]).first()
    assert (r.actual_value, r.status) == (1, "WARNING")


def test_gate_ignores_warnings(spark):
    df = spark.createDataFrame([(1, "WARNING"), (1, "PASSED"), (2, "FAILED")], "run_id int, status string")
    assert {r.run_id: r.gate_open for r in quality.gate(df).collect()} == {1: True, 2: False}
