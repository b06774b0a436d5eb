"""Which user ids belong to one person, as told by shared e-mail addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fileintake.functions.components import connect


def user_identities(addresses: DataFrame) -> DataFrame:
    """Per user id: the smallest id of the same person, and how many ids and addresses that person has.

    ``addresses`` are stored rows (user_id, address) of ``user_addresses``.  Every user is tied to the first
    user of each of its addresses, so an address that very many share gives one edge for each of them.
    """
    firsts = addresses.filter(F.col("address").isNotNull()).groupBy("address").agg(F.min("user_id").alias("first"))
    edges = addresses.join(firsts, "address").select(F.col("user_id").alias("a"), F.col("first").alias("b"))
    roots = connect(edges).select(F.col("node").alias("user_id"), F.col("root").alias("person_id"))
    users = addresses.select("user_id").distinct().join(roots, "user_id", "left").select(
        "user_id", F.coalesce("person_id", "user_id").alias("person_id"))
    # All users of an address are one person, so each address counts where its first user belongs.
    owned = firsts.groupBy(F.col("first").alias("user_id")).agg(F.count(F.lit(1)).alias("_n"))
    persons = users.join(owned, "user_id", "left").groupBy("person_id").agg(
        F.count(F.lit(1)).alias("user_ids"), F.coalesce(F.sum("_n"), F.lit(0)).alias("emails"))
    return users.join(persons, "person_id").select("user_id", "person_id", "user_ids", "emails")
