"""Customers who hold several accounts, found by names and addresses that are alike but not equal.

Two accounts are taken for one person if their names differ by at most two letters and their
addresses by at most one, where either address may go on after the other ends.  Accounts meet
under keys of their first or last two letters of the name and the address without one of its words,
so that a slip in one word leaves other keys equal.  Under each key only neighbours in the order of
their names are compared: the work grows with the accounts, not with their pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.components import connected_components
from cartwheel.session import written


def customer_accounts(customers: DataFrame) -> DataFrame:
    """One row per ``CustomerID`` with its smallest known ``Name`` and ``Address``."""
    return customers.groupBy("CustomerID").agg(F.min("Name").alias("Name"), F.min("Address").alias("Address"))


def _flat(text: str) -> Column:
    """Lower case without white space; null if nothing is left."""
    return F.nullif(F.regexp_replace(F.lower(text), r"(?U)\s+", F.lit("")), F.lit(""))


def _without_one_word(address: Column) -> Column:
    """The words and numbers of an address, joined, with each of them left out in turn."""
    words = F.regexp_extract_all(F.lower(address), F.lit(r"(?U)(\d+|[^\W\d]+)"), F.lit(1))
    return F.transform(words, lambda _, left_out: F.concat_ws(" ", F.filter(words, lambda _, i: i != left_out)))


def _alike(a: str, b: str) -> Column:
    """Whether two rows ``(name, address)`` can be one person's."""
    names = F.levenshtein(f"{a}.name", f"{b}.name")
    shorter = F.least(F.length(f"{a}.address"), F.length(f"{b}.address"))
    start = [F.substring(F.col(f"{x}.address"), F.lit(1), shorter + 1) for x in (a, b)]
    return (names <= F.when(F.length(f"{a}.name") > 5, 2).otherwise(1)) & (F.levenshtein(*start) <= 1)


def same_person(accounts: DataFrame) -> DataFrame:
    """``CustomerID, person`` for every row of ``accounts(CustomerID, Name, Address)``.

    ``person`` is the smallest CustomerID among the accounts taken for one person.  Case and white
    space don't matter.  An account whose name or address is null or blank stays alone.
    """
    flat = written(accounts.select("CustomerID", _flat("Name").alias("name"), _flat("Address").alias("address"), F.trim("Address").alias("words")), "accounts")
    known = flat.where("name is not null and address is not null")
    people = written(known.groupBy("name", "address").agg(F.min("CustomerID").alias("first"), F.min("words").alias("words")), "accounts")

    shortened = F.regexp_replace("words", r"(?U)\s+\S+$", F.lit(""))
    keys = F.array_distinct(F.concat(_without_one_word(F.col("words")), _without_one_word(shortened)))
    ends = F.array(
        F.struct(F.lit(0).alias("end"), F.substring("name", 1, 2).alias("letters"), F.col("name").alias("place")),
        F.struct(F.lit(1).alias("end"), F.substring("name", -2, 2).alias("letters"), F.reverse("name").alias("place")),
    )
    keyed = people.select(F.struct("first", "name", "address").alias("one"), F.explode(keys).alias("key"), ends.alias("ends"))
    keyed = keyed.where("key != ''").select("one", "key", F.explode("ends").alias("by"))
    met = keyed.select(
        "one", F.lag("one").over(
            Window.partitionBy(F.xxhash64("key", "by.end", "by.letters")).orderBy("by.place", "one.address")
        ).alias("other"),
    )
    links = met.where(_alike("one", "other")).select(F.col("one.first").alias("a"), F.col("other.first").alias("b"))
    groups = connected_components(links, "accounts").withColumnRenamed("node", "first")
    found = people.join(groups, "first", "left").select("name", "address", F.coalesce("component", "first").alias("person"))
    return flat.join(found, ["name", "address"], "left").select("CustomerID", F.coalesce("person", "CustomerID").alias("person"))
