"""Items that share most of their users, for recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Items of one user that meet in one place; users with more have their items split.
CHUNK = 500


def most_shared(uses: DataFrame, item: str, user: str, n: int, chunk: int = CHUNK) -> DataFrame:
    """For each item the ``n`` others whose users overlap most with its own.

    ``uses`` has a row per use; repeated ones count once, and those without an item or a user
    don't count. The similarity of two items is the number of users of both over that of users of
    either. Order: similarity, then common users, both descending, then the item.
    Returns ``item``, ``rank`` from 1, ``similar``, ``common`` and ``similarity``.

    Pairs are counted where a user's items meet, so only counts of pairs are shuffled after. A
    user with very many items has them dealt into chunks that meet two by two, each meeting in
    a task of its own; no user is left out.
    """
    pairs = uses.select(F.col(item).alias("item"), F.col(user).alias("user")).dropna().distinct()
    sizes = pairs.groupBy("item").agg(F.count(F.lit(1)).alias("users"))
    chunks = pairs.groupBy("user").agg(F.ceil(F.count(F.lit(1)) / F.lit(chunk)).cast("int").alias("chunks"))
    own = F.pmod(F.xxhash64("item"), F.col("chunks")).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1),
                           lambda other: F.struct(F.least("own", other).alias("i"), F.greatest("own", other).alias("j")))
    dealt = (pairs.join(chunks, "user").withColumn("own", own)
             .select("user", "item", "own", F.explode(meetings).alias("meeting"))
             .select("user", "item", "own", "meeting.i", "meeting.j"))
    first, second = dealt.alias("a"), dealt.alias("b")
    # Two items of the same chunk meet only where that chunk meets itself.
    met = first.join(second, (F.col("a.user") == F.col("b.user")) & (F.col("a.i") == F.col("b.i")) & (F.col("a.j") == F.col("b.j"))
                     & (F.col("a.item") < F.col("b.item")) & ((F.col("a.own") != F.col("b.own")) | (F.col("a.i") == F.col("a.j"))))
    common = (met.groupBy(F.col("a.item").alias("item"), F.col("b.item").alias("similar"))
              .agg(F.count(F.lit(1)).alias("common")))
    either = F.col("users") + F.col("similar_users") - F.col("common")
    scored = (common.join(sizes, "item").join(sizes.select(F.col("item").alias("similar"), F.col("users").alias("similar_users")), "similar")
              .select("item", "similar", "common", (F.col("common") / either).alias("similarity")))
    both = scored.unionByName(scored.select(F.col("similar").alias("item"), F.col("item").alias("similar"), "common", "similarity"))
    order = Window.partitionBy("item").orderBy(F.desc("similarity"), F.desc("common"), "similar")
    ranked = both.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
    return ranked.select(F.col("item").alias(item), "rank", "similar", "common", "similarity")
