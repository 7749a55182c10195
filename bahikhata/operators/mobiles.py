"""Mobile numbers that only one customer of a shop may hold, asked for in order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def taken_mobiles(requests: DataFrame, holders: DataFrame) -> DataFrame:
    """``tenant_id, turn`` of the ``requests`` whose mobile another customer of the shop holds when it is their turn.

    ``requests`` (``tenant_id, turn, target, mobile``; turns are unique in a
    shop) give customers a mobile, or none, in place of the one that they hold;
    a refused request changes nothing. ``holders`` (``tenant_id, target,
    mobile``) hold mobiles at first.

    Requests are decided in passes over all shops. One can be decided when no
    undecided request before it is about the same customer, its old mobile or
    its new one. One can be refused earlier: when a holder of its mobile has no
    undecided request before it. So many requests for one mobile take two
    passes, and only customers that pass mobiles on to each other take more.
    """
    checkpoint_root(requests.sparkSession)
    held = holders.where(F.col("mobile").isNotNull()).select("tenant_id", "target", "mobile").distinct().checkpoint()
    waiting, refused = requests.select("tenant_id", "turn", "target", "mobile").checkpoint(), []
    while True:
        state = waiting.join(held.withColumnRenamed("mobile", "old"), ["tenant_id", "target"], "left")
        first = state.groupBy("tenant_id", "target").agg(F.min("turn").alias("first"))
        about = (state.select("tenant_id", "turn", F.explode(F.array("mobile", "old")).alias("mobile")).where(F.col("mobile").isNotNull())
                 .groupBy("tenant_id", "mobile").agg(F.min("turn").alias("first_about")))
        others = held.join(first, ["tenant_id", "target"], "left").select(
            "tenant_id", "mobile", F.col("target").alias("holder"), F.col("first").alias("moves"))
        met = (state.join(others, ["tenant_id", "mobile"]).where(F.col("holder") != F.col("target")).groupBy("tenant_id", "turn")
               .agg(F.bool_or(F.col("moves").isNull() | (F.col("moves") > F.col("turn"))).alias("stays")))
        joined = (state.join(first, ["tenant_id", "target"]).join(about, ["tenant_id", "mobile"], "left")
                  .join(about.toDF("tenant_id", "old", "first_old"), ["tenant_id", "old"], "left").join(met, ["tenant_id", "turn"], "left"))
        ready = (F.col("turn") == F.col("first")) & F.coalesce(F.col("turn") == F.col("first_about"), F.lit(True)) & F.coalesce(
            F.col("turn") == F.col("first_old"), F.lit(True))
        taken = F.when(F.col("stays"), True).when(ready, F.col("stays").isNotNull())
        decided = joined.select("tenant_id", "turn", "target", "mobile", taken.alias("taken")).checkpoint()
        refused.append(decided.where("taken").select("tenant_id", "turn"))
        waiting = decided.where("taken is null").drop("taken")
        if waiting.isEmpty():
            return reduce(DataFrame.unionByName, refused)
        given = decided.where("not taken").select("tenant_id", "target", "mobile")
        held = held.join(given, ["tenant_id", "target"], "left_anti").unionByName(given.where(F.col("mobile").isNotNull())).checkpoint()
