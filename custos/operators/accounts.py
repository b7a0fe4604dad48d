"""Accounts that belong to one person, found through the addresses they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linked_accounts(uses: DataFrame) -> DataFrame:
    """``(reviewer_id, person_id, accounts, emails)``, one row per account.

    ``uses`` has ``reviewer_id`` and ``email``, null where an account shows no valid
    address. Accounts that share an address, directly or through others, get the
    smallest reviewer_id among them as ``person_id``; ``accounts`` and ``emails`` count
    what the group holds.

    Each round hands the smallest id on from accounts to addresses and back, and then
    lets every account take over what the account it points to has found. The rounds
    grow with the logarithm of a usual chain's length. They are cut with
    ``checkpoint()``, so a lost executor repeats one round only.
    """
    uses = uses.distinct().checkpoint()
    links = uses.where("email is not null")
    people = uses.select("reviewer_id").distinct().withColumn("person_id", F.col("reviewer_id")).checkpoint()
    while True:
        shared = links.join(people, "reviewer_id").groupBy("email").agg(F.min("person_id").alias("found"))
        nearest = links.join(shared, "email").groupBy("reviewer_id").agg(F.min("found").alias("found"))
        closer = people.join(nearest, "reviewer_id", "left").select("reviewer_id", "person_id", F.coalesce("found", "person_id").alias("found"))
        onward = closer.select(F.col("reviewer_id").alias("found"), F.col("found").alias("further"))
        moved = closer.join(onward, "found").select("reviewer_id", F.least("found", "further").alias("new"), "person_id").checkpoint()
        people = moved.select("reviewer_id", F.col("new").alias("person_id"))
        if moved.where("new <> person_id").isEmpty():
            break
    groups = uses.join(people, "reviewer_id").groupBy("person_id").agg(
        F.count_distinct("reviewer_id").alias("accounts"), F.count_distinct("email").alias("emails")
    )
    return people.join(groups, "person_id").select("reviewer_id", "person_id", "accounts", "emails")
