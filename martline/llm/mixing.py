"""Mixing the sources of a corpus to target weights.

The mix is built of blocks of equally many words. Sainte-Laguë apportionment gives the
blocks to sources, and each source's blocks to its shards: every further block goes to the
one with the highest quotient votes / (2 * blocks + 1). In a shard, a source's documents
lie in a seeded order on a closed tape; its blocks are cut from the tape one after the
other, from a seeded place on, and go round again where the mix repeats the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martline.llm.staging import WORD, carrying, staged, text_key

BLANK = r"[\x20\x09-\x0D]"
BLOCK_WORDS = 16
#: Words of a shard at most, on average; each source has as many shards as its own size needs.
SHARD_WORDS = 1 << 20
#: A source is repeated this many times at most.
MAX_REPEATS = 3


def apportion(votes: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Sainte-Laguë: adds ``blocks``, the share of each row in its group's ``seats``.

    ``votes`` has ``votes`` (double) and ``seats`` (long, equal within a group). Rows with
    equal quotients are served by ``order``. However the seats fall, a row's number lies
    within bounds around its exact share, so only about four quotients a row are ranked.
    """
    whole = Window.partitionBy(*group)
    spread = F.when(F.col("seats") > 0, F.count("*").over(whole) / (2 * F.col("seats"))).otherwise(0)
    exact = F.coalesce(F.try_divide(F.col("votes") * F.col("seats"), F.sum("votes").over(whole)), F.lit(0.0))
    bounded = votes.withColumns({"exact": exact, "spread": spread}).withColumns({
        "sure": F.greatest(F.lit(0), F.floor(F.col("exact") * (1 - F.col("spread")) - 1)),
        "most": F.when(F.col("exact") > 0, F.ceil(F.col("exact") * (1 + F.col("spread")) + 1)).otherwise(0)})
    open_seats = F.col("seats") - F.sum("sure").over(whole)
    bounded = bounded.withColumn("open", open_seats)
    # The first entry, without a quotient, keeps rows that have nothing to win.
    ranked = bounded.withColumn("seat", F.explode(F.expr("sequence(sure, greatest(sure, most))"))).withColumn(
        "quotient", F.when(F.col("seat") > F.col("sure"), F.col("votes") / (2 * F.col("seat") - 1)))
    by_quotient = whole.orderBy(F.col("quotient").desc_nulls_last(), *order, "seat")
    ranked = ranked.withColumn("won", (F.row_number().over(by_quotient) <= F.col("open"))
                               & F.col("quotient").isNotNull())
    return ranked.groupBy(*votes.columns, "sure").agg(F.count_if("won").alias("won")).select(
        *votes.columns, (F.col("sure") + F.col("won")).alias("blocks"))


def targets(sources: DataFrame, total: int) -> DataFrame:
    """Adds ``target``: words of each source in a mix of ``total`` words.

    ``sources`` has ``source``, ``source_size`` and ``weight``. Words are shared by weight; a
    source stops at ``MAX_REPEATS`` times its size and the rest is shared again. Taken by
    rising size per weight, the sources that stop come first, so one pass finds the level.
    """
    most = F.col("source_size") * MAX_REPEATS
    before = Window.orderBy(most / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    rest = F.lit(float(total)) - F.coalesce(F.sum(most).over(before), F.lit(0))
    weight = F.sum("weight").over(Window.partitionBy()) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = sources.withColumn("level", rest / weight)
    level = F.max(F.when(F.col("level") <= most / F.col("weight"), F.col("level"))).over(Window.partitionBy())
    return levels.withColumn("target", F.least(most.cast("double"), F.coalesce(level * F.col("weight"), most))).drop(
        "level")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """Adds ``weight``: ``weights`` in turn over the sources by code point, a NULL source last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*(F.lit(float(w)) for w in weights))
    return sources.withColumn("weight", F.get(values, place % len(weights)))


def word_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``text_key`` and ``size`` in words of every row."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", text_key(F.col("text")).alias("text_key"), size.alias("size"))


def mix(docs: DataFrame, weigh=cyclic_weights, seed: int = 17) -> DataFrame:
    """What a mix as large as the corpus takes of every row of ``docs``.

    ``weigh`` adds a positive ``weight`` to a DataFrame with one row per ``source``. Columns:
    ``doc_id``, ``source``, ``text_key``, ``size`` (words; NULL text: 0), ``source_size``,
    ``target``, ``taken`` (words, repeats counted), ``repeats`` (whole copies) and ``pieces``
    (further stretches of words: first, and behind the last). Equal input gives the equal
    mix, in any order of rows. An empty table gives no rows; a source without words takes none.
    """
    sizes = staged(word_sizes(docs), "document-sizes")
    owners = staged(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    total = owners.agg(F.sum("source_size")).first()[0] or 0
    # Shards of a source by its own size: with those of the corpus, a small source would lie
    # in cells of a few words, which whole blocks do not fill.
    shards = owners.select(F.col("source").alias("owner"), F.greatest(
        F.ceil(F.col("source_size") / SHARD_WORDS), F.lit(1)).alias("shards"))
    shard = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text_key"), F.col("shards"))
    rows = sizes.join(F.broadcast(shards), F.col("source").eqNullSafe(F.col("owner"))).withColumn(
        "shard", shard).drop("owner", "shards")
    cells = staged(rows.groupBy("source", "shard").agg(F.sum("size").alias("cell_size")), "mixing-cells")

    sources = weigh(owners)
    seats = F.lit(total // BLOCK_WORDS)
    most = (F.col("source_size") * MAX_REPEATS / BLOCK_WORDS).cast("long")
    shared = apportion(targets(sources, total).select(
        "source", "source_size", "target", F.col("target").alias("votes"), seats.alias("seats"), F.lit(0).alias("all")),
        ["all"], ["source"]).select("source", "source_size", "target", F.least("blocks", most).alias("seats"))
    of_source = shared.withColumnRenamed("source", "owner")
    quotas = cells.join(of_source, F.col("source").eqNullSafe(F.col("owner"))).drop("owner")
    # A source at its stop is taken whole, without the rounding to blocks.
    most = F.col("cell_size") * MAX_REPEATS
    stopped = F.col("target") >= F.col("source_size") * MAX_REPEATS
    quotas = apportion(quotas.withColumn("votes", F.col("cell_size").cast("double")), ["source"], ["shard"]).select(
        F.col("source").alias("owner"), F.col("shard").alias("part"), "cell_size", "source_size", "target",
        F.when(stopped, most).otherwise(F.least(F.col("blocks") * BLOCK_WORDS, most)).alias("quota"))

    order = Window.partitionBy("source", "shard").orderBy(
        F.xxhash64(F.lit(seed + 1), "doc_id", "text_key"), "doc_id", "text_key")
    start = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = rows.withColumn("start", start).join(
        quotas, F.col("source").eqNullSafe(F.col("owner")) & (F.col("shard") == F.col("part")))
    around = F.greatest("cell_size", F.lit(1))
    placed = placed.withColumns({
        "repeats": F.floor(F.col("quota") / around), "rest": F.col("quota") % around,
        "offset": F.pmod(F.xxhash64(F.lit(seed + 2), "source", "shard"), around)})
    # The last, partial round is one stretch of the closed tape: up to two on the open one.
    pieces = F.expr("""filter(transform(array(offset - cell_size, offset), o -> named_struct(
        'first', greatest(o - start, 0L), 'behind', least(o + rest - start, size))), p -> p.behind > p.first)""")
    taken = F.expr("size * repeats + aggregate(pieces, 0L, (n, p) -> n + p.behind - p.first)")
    return placed.withColumn("pieces", pieces).withColumn("taken", taken).select(
        "doc_id", "source", "text_key", "size", "source_size", "target", "taken", "repeats", "pieces")


def mixed_documents(docs: DataFrame, weigh=cyclic_weights, seed: int = 17) -> DataFrame:
    """The rows of ``docs`` as the mix takes them, with the columns of ``docs``.

    A row comes once for each whole copy, and once for each further stretch of its words,
    whose text is cut to that stretch with its white space. Texts without words stay once.
    """
    row = ["row_id", "row_unnamed", "row_text"]

    def keyed(df, key):
        name = F.col("doc_id").cast("string")
        return df.withColumns({"row_id": F.coalesce(name, F.lit("")), "row_unnamed": name.isNull(), "row_text": key})

    copies = F.expr("""concat(array_repeat(named_struct('first', 0L, 'behind', size),
        cast(if(size = 0, 1, repeats) as int)), pieces)""")
    # Repeated rows have equal keys but places of their own in the mix: the n-th takes the n-th.
    plan = keyed(mix(docs, weigh, seed), F.col("text_key")).withColumn("copies", copies)
    plan = plan.groupBy(*row).agg(F.sort_array(F.collect_list(F.struct("taken", "size", "copies"))).alias("row_plans"))
    nth = F.row_number().over(Window.partitionBy(*row).orderBy(F.lit(0)))
    words = F.expr(f"""array_join(slice(regexp_extract_all(text, r'{BLANK}*{WORD}', 0),
        cast(row_copy.first + 1 as int), cast(row_copy.behind - row_copy.first as int)), '')""")
    whole = (F.col("row_copy.behind") - F.col("row_copy.first")) == F.col("row_plan.size")

    def taken(rows):
        rows = keyed(rows, text_key(F.col("text"))).withColumn("row_nth", nth).join(plan, row)
        rows = rows.withColumn("row_plan", F.get("row_plans", F.col("row_nth") - 1)).drop("row_plans")
        rows = rows.withColumn("row_copy", F.explode("row_plan.copies"))
        return rows.withColumn("text", F.when(whole, F.col("text")).otherwise(words))

    return carrying(docs, ["doc_id", "text"], taken)
