"""Connecting similar items that share a list, without comparing all pairs.

Two items that others already connect aren't compared again, so a list of items that are all alike costs
little more than one comparison an item.

Lists that are too large for one task are cut into parts. Each part also gets some hubs of its list, which
connect nearly all that belongs together. Only what isn't in a list's largest component then meets the
other parts.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.llm.components import connected_components, join_uneven, likely_in

#: Members of a list in parts that all parts get, about.
HUBS = 32
#: Which of some items are similar to one.
Compare = Callable[[int, np.ndarray], np.ndarray]


class _Forest:
    """Which of some numbered items are connected."""

    def __init__(self, root: np.ndarray) -> None:
        self.root = root.copy()
        order = np.argsort(root, kind="stable")
        cuts = np.flatnonzero(np.diff(root[order])) + 1
        self._members = {int(root[g[0]]): g for g in np.split(order, cuts) if len(g)}

    def connect(self, items: np.ndarray) -> None:
        roots = sorted(set(self.root[items].tolist()), key=lambda r: -len(self._members[r]))
        for other in roots[1:]:
            self.root[self._members[other]] = roots[0]
        self._members[roots[0]] = np.concatenate([self._members.pop(r) for r in roots])


def merge_lists(lists: np.ndarray, items: np.ndarray, asks: np.ndarray, forest: _Forest, similar: Compare) -> None:
    """Connect all similar items that share a list.

    ``lists`` and ``items`` are the rows of the lists. At least one of two items must be of a row that
    ``asks``. Items that are connected already are skipped.
    """
    order = np.lexsort((~asks, lists))
    for group in np.split(order, np.flatnonzero(np.diff(lists[order])) + 1):
        members = items[group]
        for at in range(min(int(asks[group].sum()), len(members) - 1)):
            rest = members[at + 1:]
            rest = rest[forest.root[rest] != forest.root[members[at]]]
            if len(rest):
                near = rest[similar(members[at], rest)]
                if len(near):
                    forest.connect(np.append(near, members[at]))
            elif (forest.root[members] == forest.root[members[at]]).all():
                break


def link_similar(members: DataFrame, load: DataFrame, most: int, comparer: Callable[[pd.DataFrame], Compare]) -> DataFrame:
    """Links ``a`` - ``b`` that connect all similar keys within the groups of ``members``.

    ``members`` has ``group``, ``key`` and ``weight``; ``load`` has for each ``key`` what is compared. One
    task compares a weight of about ``most``. ``comparer`` makes the comparison of a task from the rows of its
    distinct keys.
    """
    sizes = members.groupBy("group").agg(F.count("*").alias("n"), F.sum("weight").alias("weight"))
    total = sizes.agg(F.sum("n").alias("n"), F.sum("weight").alias("weight"), F.max("weight").alias("largest")).first()
    bins = max(1, math.ceil((total.weight or 0) / most))
    parts = F.ceil(F.col("weight") / most).cast("int")
    fits = (total.largest or 0) <= most
    # Where every group fits a task, none is in parts and their sizes needn't be joined.
    rows = (members.select("group", "key", F.lit(1).alias("n"), F.lit(1).alias("parts")) if fits else join_uneven(
        members.select("group", "key"), sizes.select("group", "n", parts.alias("parts")), "group", total.n))
    part = F.pmod(F.xxhash64("key"), F.col("parts")).cast("int")
    everywhere = F.sequence(F.lit(0), F.col("parts") - 1)

    def run(task: pd.DataFrame) -> pd.DataFrame:
        keys, first, items = np.unique(task["key"].to_numpy(), return_index=True, return_inverse=True)
        _, one, known = np.unique(task["known"].to_numpy()[first], return_index=True, return_inverse=True)
        forest = _Forest(one[known])
        merge_lists(task["group"].to_numpy(), items, task["asks"].to_numpy(), forest, comparer(task.iloc[first]))
        return pd.DataFrame({"a": keys, "b": keys[forest.root]}).query("a != b")

    def compare(spread: DataFrame, load: DataFrame) -> DataFrame:
        return (spread.join(load, "key").groupBy("bin").applyInPandas(run, "a long, b long").distinct().checkpoint())

    hub = F.pmod(F.xxhash64("key", F.lit(1)), F.ceil(F.col("n") / HUBS)) == 0
    spread = rows.withColumn("part", F.explode(F.when(hub, everywhere).otherwise(F.array(part)))).select(
        "group", "key", F.col("key").alias("known"), F.lit(True).alias("asks"),
        F.when(F.col("parts") == 1, F.pmod(F.xxhash64("group"), F.lit(bins))).otherwise(F.xxhash64("group", "part")).alias("bin"))
    links = compare(spread, load)
    if fits:
        return links
    # What isn't in the largest component of a group in parts meets all parts.
    named = connected_components(links)
    large = (rows.where("parts > 1").join(named, F.col("key") == F.col("node"), "left")
             .select("group", "key", "parts", "n", F.coalesce("component", "key").alias("known")).checkpoint())
    main = large.groupBy("group", "known").count().groupBy("group").agg(
        F.max_by("known", F.struct("count", "known")).alias("main"), F.sum("count").alias("n"), F.max("count").alias("held"))
    apart = F.col("known") != F.col("main")
    shares = F.greatest(F.lit(1), F.ceil((F.col("n") - F.col("held")) * F.col("parts") / F.col("n"))).cast("int")
    # A group that its largest component holds whole is done.
    large = join_uneven(large.drop("n"), main, "group", total.n).where("n > held").withColumn("apart", apart).withColumn("shares", shares).checkpoint()
    if large.isEmpty():
        return links
    share = F.pmod(F.xxhash64("key", F.lit(2)), F.col("shares")).cast("int")
    asking = large.where("apart").select("group", "key", "known", F.lit(True).alias("asks"), share.alias("share"), F.explode(everywhere).alias("part"))
    asked = large.select("group", "key", "known", F.lit(False).alias("asks"), part.alias("part"),
                         F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"))
    both = asking.unionByName(asked).select("group", "key", "known", "asks", F.xxhash64("group", "part", "share").alias("bin"))
    return links.unionByName(compare(both, likely_in(load, large, ["key"])))
