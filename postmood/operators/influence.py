"""Which accounts matter in the network of mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmood.operators.relations import mentioned_names
from postmood.sources.storage import stored

# The share of its influence that an account passes on to those it mentions.
PASSED_ON = 0.85
# Rounds end when no account changes by more than this share. What all later
# rounds would still change is then at most 6 times as much.
TOLERANCE = 5e-5
# Rounds between two stored tables.
ROUNDS_AT_ONCE = 4


def mention_links(raw: DataFrame) -> DataFrame:
    """``source, target``: every account and each other account that its posts mention."""
    return (
        raw.select(F.col("user").alias("source"), F.explode_outer(mentioned_names("text")).alias("target"))
        .where("source != target")
        .distinct()
    )


def influential_accounts(raw: DataFrame) -> DataFrame:
    """``user, mentioned_by, influence`` for every account that mentions or is mentioned.

    An account's influence is a small equal share plus what the accounts that
    mention it pass on, each in equal parts to all it mentions. Accounts that
    mention nobody pass theirs on to all. The influences add up to 1.

    What everybody gets alike only scales the solution, so the rounds start
    with 1 for each account, add what is passed on by links, and the sum is
    scaled to 1 at the end.
    """
    links = mention_links(raw)
    shares = links.groupBy("source").agg((PASSED_ON / F.count("*")).alias("share"))
    links = stored(links.join(shares, "source"), "mention-links")
    nodes = links.select(F.col("source").alias("user")).union(links.select("target")).distinct()
    mentioned = links.groupBy(F.col("target").alias("user")).agg(F.count("*").alias("mentioned_by"))
    accounts = stored(
        nodes.join(mentioned, "user", "left").select("user", F.coalesce("mentioned_by", F.lit(0)).alias("mentioned_by")),
        "accounts",
    )
    # Accounts that nobody mentions stay at 1, so only the others take part in the rounds.
    ranks = accounts.where("mentioned_by > 0").select("user", F.lit(1.0).alias("rank"), F.lit(1.0).alias("before"))
    largest_change = 1.0
    while largest_change > TOLERANCE:
        for _ in range(ROUNDS_AT_ONCE):
            given = links.join(ranks.select(F.col("user").alias("source"), "rank"), "source", "left")
            got = given.groupBy(F.col("target").alias("user")).agg(
                (1 + F.sum(F.coalesce("rank", F.lit(1.0)) * F.col("share"))).alias("now")
            )
            ranks = ranks.join(got, "user").select("user", F.col("now").alias("rank"), F.col("rank").alias("before"))
        ranks = stored(ranks, "influence")
        change = ranks.agg(F.max(F.abs(F.col("rank") / F.col("before") - 1)).alias("change")).first()["change"]
        largest_change = change or 0.0
    ranked = accounts.join(ranks.select("user", "rank"), "user", "left").withColumn("rank", F.coalesce("rank", F.lit(1.0)))
    # One row, so the broadcast has a fixed size.
    total = F.broadcast(ranked.agg(F.sum("rank").alias("total")))
    return ranked.join(total).select("user", "mentioned_by", (F.col("rank") / F.col("total")).alias("influence"))
