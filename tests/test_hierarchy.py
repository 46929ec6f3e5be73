"""Parent walks and closures on small hand-built trees."""

from pyspark.sql import functions as F

from martline.operators.hierarchy import transitive_closure, walk_to_root
from martline.operators.keys import extend_keys
from martline.plans.dimensions import category_dimension


def _tree(spark, rows):
    return spark.createDataFrame(rows, "category_id string, parent_category_id string, category_name string")


def test_walk_stops_at_missing_parent_and_depth_limit(spark):
    chain = [(f"c{i}", f"c{i - 1}" if i > 1 else None, f"n{i} ") for i in range(1, 12)]
    rows = chain + [("orphan", "ghost", "o"), ("kid", "orphan", "k")]
    got = {r.category_id: r for r in walk_to_root(_tree(spark, rows), "category_id", "parent_category_id",
                                                  "category_name", max_depth=9).collect()}
    assert (got["c9"].depth, got["c9"].root_id, got["c9"].broken) == (9, "c1", "N")
    assert got["c3"].path == "n1  > n2  > n3 "
    assert (got["c10"].depth, got["c10"].path, got["c10"].broken) == (None, None, "Y")
    assert (got["kid"].root_id, got["kid"].depth, got["kid"].broken) == ("orphan", 2, "Y")


def test_closure_shortest_distance_and_cycles(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("a", "c"), ("c", "d"), ("x", "y"), ("y", "x")],
                                  "src string, dst string")
    got = {(r.src, r.dst): r.distance for r in transitive_closure(edges).collect()}
    assert got[("a", "c")] == 1 and got[("a", "d")] == 2 and got[("b", "d")] == 2
    assert got[("x", "x")] == 2 and ("a", "a") not in got


def test_category_keys_survive_a_reload(spark):
    tree = spark.createDataFrame([("c1", "A", None, 1, "Y"), ("c2", "B", "c1", 2, "Y"), ("c3", "C", "zz", None, "N")],
                                 "category_id string, category_name string, parent_category_id string, "
                                 "category_level int, is_active string")
    first = category_dimension(tree)
    keys = {r.category_id: r.category_key for r in first.collect()}
    assert sorted(keys.values()) == [1, 2, 3]
    parents = {r.category_id: r.parent_category_key for r in first.collect()}
    assert parents == {"c1": None, "c2": keys["c1"], "c3": None}
    grown = tree.unionByName(spark.createDataFrame([("c4", "D", "c2", 3, "Y")], tree.schema))
    second = {r.category_id: r.category_key for r in category_dimension(grown, existing=first).collect()}
    assert {k: second[k] for k in keys} == keys and second["c4"] == 4
    assert first.where(F.col("category_level").isNull()).count() == 0


def test_extend_keys_numbers_only_new_ids(spark):
    existing = spark.createDataFrame([("a", 1), ("b", 2)], "id string, key bigint")
    incoming = spark.createDataFrame([("b",), ("c",), ("d",), (None,)], "id string")
    got = {r.id: r.key for r in extend_keys(existing, incoming, "id", "key").collect()}
    assert got["a"] == 1 and got["b"] == 2 and sorted([got["c"], got["d"]]) == [3, 4] and None not in got
