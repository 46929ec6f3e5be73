"""Sales and revenue facts.

A sales line becomes a fact when it passes the load rules and its
(date_key, product_id, customer_id, store_id) key was not loaded by an earlier
batch. Processing batches one after another is equivalent to one declarative
rule: a line is inserted exactly when its batch is the first batch holding an
accepted line with that key. That is a minimum over the key, so a whole history
loads in one job, and reloading any batch adds nothing.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martline.functions import dates, money
from martline.operators.dedupe import latest_per_key
from martline.operators.keys import deal_to_buckets, number_in_buckets

LINE_KEY = ["txn_id", "line_no"]
FACT_KEY = ["date_key", "product_id", "customer_id", "store_id"]

# Load rules, in the order their names are reported.
LOAD_RULES = [
    "customer_missing",
    "product_unknown",
    "store_unknown",
    "date_invalid",
    "quantity_not_positive",
    "price_not_positive",
    "cost_missing",
    "net_not_positive",
]

FACT_COLUMNS = [
    "txn_id", "line_no", "batch_id", "date_key", "store_id", "customer_id", "product_id", "promotion_key",
    "channel_id", "source_id", "tax_rate", "quantity_sold", "unit_price", "cost_price", "discount_rate",
    "gross_amount", "discount_amount", "net_amount", "cost_amount", "profit_amount", "updated_at",
]


def _known(ids: DataFrame, entity: str, versions: DataFrame | None = None) -> DataFrame:
    """One row per id, with all of its ``versions`` if they are given: one join then serves both lookups."""
    key = f"{entity}_id"
    known = ids.select(key).where(F.col(key).isNotNull()).distinct().withColumn(f"_{entity}", F.lit(True))
    if versions is None:
        return known
    spans = versions.groupBy(key).agg(F.collect_list(F.struct(
        "effective_date", "expiry_date", F.col(f"{entity}_key").alias("key"))).alias(f"_{entity}_spans"))
    return known.join(spans, key, "left")


def _look_up(lines: DataFrame, sources: dict[str, DataFrame], dimensions: tuple[DataFrame, ...] | None,
             how: str = "left") -> DataFrame:
    """Mark the lines whose customer, product and store are known, as ``_customer`` and so on.

    With ``dimensions``, also add the key and the effective date of the versions valid on the sale day. The
    store list has a fixed, small size and is broadcast; the others are left to adaptive execution.
    """
    if dimensions:
        lines = lines.withColumn("_day", dates.date_from_key("date_key"))
    for i, (entity, ids) in enumerate(sources.items()):
        known = _known(ids, entity, dimensions and dimensions[i])
        lines = lines.join(F.broadcast(known) if entity == "store" else known, f"{entity}_id", how)
        if dimensions:
            valid = F.filter(f"_{entity}_spans", lambda v: (v.effective_date <= F.col("_day")) & (F.col("_day") < v.expiry_date))
            lines = lines.withColumn("_valid", F.get(valid, F.lit(0))).withColumns({
                f"{entity}_key": F.col("_valid.key"), f"{entity}_version": F.col("_valid.effective_date"),
            }).drop("_valid", f"_{entity}_spans")
    return lines.drop("_day")


def reasons_array(conditions: list[tuple[str, Column]]) -> Column:
    """Names of the broken rules, in the listed order; empty when all pass."""
    return F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in conditions]))


def line_rule_conditions(customer_known: Column | None = None, product_known: Column | None = None,
                         store_known: Column | None = None) -> list[tuple[str, Column]]:
    """Broken-rule conditions of a sales line; lookups are optional flags."""
    net = F.col("net_amount")
    rules = []
    if customer_known is not None:
        rules.append(("customer_missing", F.col("customer_id").isNull() | customer_known.isNull()))
    if product_known is not None:
        rules.append(("product_unknown", F.col("product_id").isNull() | product_known.isNull()))
    if store_known is not None:
        rules.append(("store_unknown", F.col("store_id").isNull() | store_known.isNull()))
    rules += [
        ("date_invalid", ~dates.valid_sale_day("date_key")),
        ("quantity_not_positive", F.coalesce(F.col("quantity") <= 0, F.lit(True))),
        ("price_not_positive", F.coalesce(F.col("unit_price") <= 0, F.lit(True))),
        ("cost_missing", F.col("cost_price").isNull()),
        # A net amount that doesn't fit its type is NULL.
        ("net_not_positive", F.coalesce(net <= 0, F.lit(True))),
    ]
    return rules


def judge_sales_lines(lines: DataFrame, customers: DataFrame, products: DataFrame, stores: DataFrame,
                      dimensions: tuple[DataFrame, DataFrame, DataFrame] | None = None) -> DataFrame:
    """Add the derived amounts, ``reasons`` (broken load rules) and ``accepted``.

    With ``dimensions`` (customer, product, store versions), lines also get the keys that ``resolve_fact_keys`` gives.
    """
    judged = _look_up(lines.withColumns(money.sales_amounts()),
                      {"customer": customers, "product": products, "store": stores}, dimensions)
    reasons = reasons_array(line_rule_conditions(F.col("_customer"), F.col("_product"), F.col("_store")))
    return (
        judged.withColumn("reasons", reasons)
        .withColumn("accepted", F.size("reasons") == 0)
        .drop("_customer", "_product", "_store")
    )


def first_batches(accepted: DataFrame, dealt_by: tuple[str, ...] = ()) -> DataFrame:
    """Of the accepted lines with one fact key, those of the first batch that holds any.

    Rows already dealt out by ``dealt_by``, columns that follow from the fact key, stay where they are.
    Others are dealt out by the whole key: after a join they lie by product or customer, and one of
    these can hold a quarter of all lines.
    """
    if not dealt_by:
        accepted = accepted.repartition(*FACT_KEY)
    first = F.min("batch_id").over(Window.partitionBy(*FACT_KEY, *dealt_by))
    return accepted.withColumn("_first", first).where(F.col("batch_id") == F.col("_first")).drop("_first")


def load_sales_facts(sales: DataFrame, customers: DataFrame, products: DataFrame, stores: DataFrame,
                     with_sales_key: bool = True,
                     dimensions: tuple[DataFrame, DataFrame, DataFrame] | None = None) -> DataFrame:
    """Fact rows produced by loading every batch of ``sales`` in ascending ``batch_id``.

    Within a batch the latest version of each line (greatest ``updated_at``) is
    considered; rejected lines are left out (see ``quarantine``). Amounts use
    exact decimals rounded half away from zero. With ``dimensions``, facts get the keys that
    ``resolve_fact_keys`` gives.
    """
    wanted = [
        "txn_id", "line_no", "batch_id", "date_key", "store_id", "customer_id", "product_id", "promotion_key",
        "channel_id", "source_id", "quantity", "unit_price", "cost_price", "discount_rate", "tax_rate", "updated_at",
    ]
    # Lines without a batch belong to no load.
    lines = sales.select(*wanted).where(F.col("batch_id").isNotNull())
    per_batch = latest_per_key(lines, ["batch_id", *LINE_KEY], ["updated_at"]).withColumns(money.sales_amounts())
    # A line's own values are checked before the lookups, so these see good lines only.
    good = per_batch.where(~reduce(or_, (broken for _, broken in line_rule_conditions())))
    columns = FACT_COLUMNS
    if dimensions:
        sources = {"customer": customers, "product": products, "store": stores}
        accepted = _look_up(good, sources, dimensions, "inner").drop("_customer", "_product", "_store")
        columns = columns + [f"{entity}_{part}" for entity in sources for part in ("key", "version")]
    else:
        # Without a distinct before the join, adaptive execution can split a frequent customer or product.
        accepted = (good.join(customers.select("customer_id"), "customer_id", "left_semi")
                    .join(products.select("product_id"), "product_id", "left_semi")
                    .join(F.broadcast(stores.select("store_id").distinct()), "store_id", "left_semi"))
    if not with_sales_key:
        return first_batches(accepted).withColumnRenamed("quantity", "quantity_sold").select(*columns)
    # Dealt out once, for the choice of the first batch and for the numbers.
    dealt = deal_to_buckets(accepted, FACT_KEY)
    facts = number_in_buckets(first_batches(dealt, ("_bucket",)), LINE_KEY + ["batch_id"], "sales_key")
    return facts.withColumnRenamed("quantity", "quantity_sold").select("sales_key", *columns)


def quarantine(lines: DataFrame, customers: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Every line with ``accepted`` and the ordered list of broken rules."""
    return judge_sales_lines(lines, customers, products, stores)


def revenue_facts(facts: DataFrame, channels: DataFrame, sources: DataFrame) -> DataFrame:
    """Finance revenue facts: one per sales fact whose channel and source are known.

    Channel and source lists have a fixed size, so both lookups are broadcast.
    """
    ch = F.broadcast(channels.select("channel_id").distinct())
    src = F.broadcast(sources.select("source_id").distinct())
    return (
        facts.join(ch, "channel_id", "left_semi")
        .join(src, "source_id", "left_semi")
        .select(
            "txn_id", "line_no", "date_key", "product_id", "customer_id", "store_id", "channel_id", "source_id",
            "batch_id",
            F.col("net_amount").alias("revenue_amount"),
            "cost_amount", "profit_amount",
            money.tax_amount(F.col("net_amount")).alias("tax_amount"),
            F.col("discount_amount").try_cast("decimal(10,2)").alias("discount_amount"),
        )
    )


def resolve_fact_keys(facts: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                      dim_store: DataFrame) -> DataFrame:
    """Surrogate keys of the customer, product and store versions valid on the sale day.

    ``customer_version`` and so on are the days these versions took effect. The store list
    has a fixed, small size and is broadcast.
    """
    from martline.operators.scd import version_on

    day = facts.withColumn("_sale_day", dates.date_from_key("date_key"))
    for entity, versions in {"customer": dim_customer, "product": dim_product, "store": dim_store}.items():
        versions = versions.withColumn(f"{entity}_version", F.col("effective_date"))
        day = version_on(day, F.broadcast(versions) if entity == "store" else versions, f"{entity}_id", "_sale_day",
                         [f"{entity}_key", f"{entity}_version"])
    return day.drop("_sale_day")


def stamp_load_audit(facts: DataFrame, loaded_at, source_system: str = "SPARK") -> DataFrame:
    """Audit columns of a load: source system and one load timestamp for the run."""
    ts = dates.timestamp_literal(loaded_at)
    return facts.withColumns({"source_system": F.lit(source_system), "created_at": ts, "updated_at_load": ts})


def append_partition(lines: DataFrame, fact_path: str, batch_id: int, loaded_at,
                     partition_value: int | None = None, source_system: str = "SPARK") -> int:
    """Append one day partition (all days without ``partition_value``) with audit stamps.

    Appending is not idempotent: running it twice leaves two copies, which is
    why the checked load skips already loaded keys instead. Returns the rows written,
    counted by an observation on the write itself.
    """
    from pyspark.sql import Observation

    if partition_value is not None:
        lines = lines.where(F.col("date_key") == partition_value)
    out = stamp_load_audit(lines, loaded_at, source_system).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    obs = Observation("fact_append")
    out.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").partitionBy("date_key").parquet(fact_path)
    return int((obs.get or {}).get("rows", 0) or 0)
