"""Customers that two sources know under ids of their own, matched by what describes them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martline.functions import text
from martline.operators.keys import number_rows

CUSTOMER = ["source_system", "customer_id"]


def _squeezed(c: str) -> Column:
    """Lower case, with single blanks between words; NULL if nothing is left."""
    found = F.lower(F.trim(F.regexp_replace(c, r"\s+", " ")))
    return F.when(found != "", found)


def identifying_keys() -> dict[str, Column]:
    """What tells customers apart, in a form that doesn't depend on how a source writes it.

    The mailbox is the part of an e-mail address before the '@', which people keep when they
    change provider. Phones count without country code or leading zero.
    """
    name, address = _squeezed("customer_name"), _squeezed("address")
    mailbox = F.split(F.regexp_replace(F.regexp_replace(F.lower("email"), " at ", "@"), r"\s", ""), "@")[0]
    phone = F.regexp_replace(text.digits_only("phone"), "^(0|84)", "")
    return {
        "mailbox": F.when(mailbox != "", mailbox),
        "phone": F.when(phone != "", phone),
        "name and birth": F.concat(name, F.lit("|"), F.col("birth_date").cast("string")),
        "name and address": F.concat(name, F.lit("|"), address),
    }


def matches(rows: DataFrame, left: str, right: str) -> DataFrame:
    """Pairs of customers (``left_id``, ``right_id``) of the sources ``left`` and ``right`` that are one person.

    A key links two customers if nobody else in either source has it. A customer is matched with
    the one that most keys link, if both prefer each other; a tie matches nobody. However many
    rows share a key, only its least and greatest id per source are looked at.
    """
    entries = F.explode(F.array(*(F.struct(F.lit(kind).alias("kind"), key.alias("value"))
                                  for kind, key in identifying_keys().items())))
    keys = rows.where(F.col("customer_id").isNotNull()).select(*CUSTOMER, entries.alias("key")).where("key.value IS NOT NULL")
    ids = {side: F.when(F.col("source_system") == source, F.col("customer_id"))
           for side, source in (("left_id", left), ("right_id", right))}
    held = keys.groupBy("key").agg(*(c for side, found in ids.items()
                                     for c in (F.min(found).alias(side), F.max(found).alias(f"last_{side}"))))
    links = held.where("left_id = last_left_id AND right_id = last_right_id").groupBy("left_id", "right_id").agg(
        F.count("*").alias("keys"))
    for side in ids:
        order = Window.partitionBy(side).orderBy(F.desc("keys"))
        clear = (F.row_number().over(order) == 1) & (F.coalesce(F.lead("keys").over(order), F.lit(0)) < F.col("keys"))
        links = links.withColumn(f"best_of_{side}", clear)
    return links.where("best_of_left_id AND best_of_right_id").select("left_id", "right_id")


def person_ids(rows: DataFrame, left: str, right: str) -> DataFrame:
    """One ``person_id`` per customer of either source, shared by those that ``matches`` pairs."""
    pairs = matches(rows, left, right)
    customers = rows.where(F.col("customer_id").isNotNull()).select(*CUSTOMER).distinct()
    found = customers.join(pairs, (F.col("source_system") == right) & (F.col("customer_id") == F.col("right_id")), "left")
    # A person is named by the customer of the left source, if there is one.
    named = found.select(*CUSTOMER, F.when(F.col("left_id").isNull(), F.col("source_system")).otherwise(left).alias("of"),
                         F.coalesce("left_id", "customer_id").alias("named"))
    persons = number_rows(named.select("of", "named").distinct(), ["of", "named"], "person_id")
    return named.join(persons, ["of", "named"]).select(*CUSTOMER, "person_id")
