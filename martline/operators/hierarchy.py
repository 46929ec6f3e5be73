"""Parent-link hierarchies and table-level graphs.

``walk_to_root`` unrolls a bounded number of parent lookups as joins against
the (fixed-size) node list. ``transitive_closure`` repeats a join of the known
paths with the edges until no new pair appears; each round checkpoints its
result, so the plan stays short however deep the graph is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martline.session import ensure_checkpoint_dir


def walk_to_root(nodes: DataFrame, id_col: str, parent_col: str, name_col: str, max_depth: int = 9,
                 separator: str = " > ") -> DataFrame:
    """Root, depth and name path of every node, walking parent links up to ``max_depth`` levels.

    A missing parent stops the walk at the last existing node (``broken`` = 'Y');
    a node more than ``max_depth`` levels deep gets NULL root, depth and path.
    """
    lookup = F.broadcast(nodes.select(F.col(id_col).alias("_pid"), F.col(name_col).alias("_pname"),
                                      F.col(parent_col).alias("_pparent")))
    cur = nodes.select(
        F.col(id_col).alias("node"), F.col(id_col).alias("_top"), F.col(parent_col).alias("_next"),
        F.col(name_col).cast("string").alias("_path"), F.lit(1).alias("_depth"),
        F.lit(None).cast("string").alias("_end"),
    )
    for _ in range(max_depth):
        j = cur.join(lookup, F.col("_next") == F.col("_pid"), "left")
        open_ = F.col("_end").isNull()
        at_root = open_ & F.col("_next").isNull()
        missing = open_ & F.col("_next").isNotNull() & F.col("_pid").isNull()
        found = open_ & F.col("_pid").isNotNull()
        too_deep = found & (F.col("_depth") >= max_depth)
        step = found & (F.col("_depth") < max_depth)
        cur = j.select(
            "node",
            F.when(step, F.col("_pid")).otherwise(F.col("_top")).alias("_top"),
            F.when(step, F.col("_pparent")).otherwise(F.col("_next")).alias("_next"),
            F.when(step, F.concat(F.col("_pname"), F.lit(separator), F.col("_path"))).otherwise(F.col("_path"))
            .alias("_path"),
            F.when(step, F.col("_depth") + 1).otherwise(F.col("_depth")).alias("_depth"),
            F.when(at_root, F.lit("root")).when(missing, F.lit("missing")).when(too_deep, F.lit("too_deep"))
            .otherwise(F.col("_end")).alias("_end"),
        )
    done = cur
    ok = F.col("_end") != "too_deep"
    return done.select(
        F.col("node").alias(id_col),
        F.when(ok, F.col("_top")).alias("root_id"),
        F.when(ok, F.col("_depth")).cast("int").alias("depth"),
        F.when(ok, F.col("_path")).alias("path"),
        F.when(F.col("_end") == "root", "N").otherwise("Y").alias("broken"),
    )


def transitive_closure(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """All (src, dst) pairs joined by a path of one or more edges, with the shortest distance.

    ``edges`` holds direct (src, dst) links. Rounds stop when a round finds no new pair.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = edges.select(F.col(src).alias("_s"), F.col(dst).alias("_d")).where(
        F.col("_s").isNotNull() & F.col("_d").isNotNull()).distinct().checkpoint()
    known = e.select(F.col("_s").alias(src), F.col("_d").alias(dst), F.lit(1).alias("distance")).checkpoint()
    frontier = known
    while True:
        step = frontier.join(e, F.col(dst) == F.col("_s")).select(
            F.col(src), F.col("_d").alias(dst), (F.col("distance") + 1).alias("distance"))
        new = step.join(known, [src, dst], "left_anti").groupBy(src, dst).agg(F.min("distance").alias("distance"))
        new = new.checkpoint()
        if new.isEmpty():
            return known
        known = known.unionByName(new).checkpoint()
        frontier = new
