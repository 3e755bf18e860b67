"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.session import checkpoint_base

#: Bits that mark the keys of a table; with many more keys than this, few rows are told apart.
MARKS = 2**24


def join_uneven(rows: DataFrame, table: DataFrame, key: str, total: int) -> DataFrame:
    """Left join to a table with one row a ``key`` whose column ``n`` counts the key's ``rows``.

    Keys with over a thousandth of all ``total`` rows, fewer than a thousand keys, are broadcast;
    the others are too small to make an uneven shuffle.
    """
    heavy = F.broadcast(table.where(F.col("n") * 1000 > total))
    few = rows.join(heavy, key)
    many = rows.join(heavy.select(key), key, "left_anti").join(table, key, "left")
    return few.unionByName(many)


def likely_in(rows: DataFrame, table: DataFrame, keys: list[str], how: str = "left_semi") -> DataFrame:
    """The ``rows`` whose ``keys``, all numbers, may be in ``table``, found without a shuffle of them.

    Few others are among them. With ``left_anti`` it gives the remaining rows, whose keys surely aren't
    there. A shuffle of long rows that only concerns some keys can thus leave out most rows. Keys are marked
    in a map of ``MARKS`` bits, so what is broadcast stays small however many there are.
    """
    def place(of: DataFrame) -> Column:
        return F.pmod(F.xxhash64(*(of[k].cast("long") for k in keys)), F.lit(MARKS))

    marks = F.broadcast(table.select(place(table).alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(place % 64 AS INT)))").alias("bits")))
    return rows.join(marks, (F.shiftright(place(rows), 6) == marks["word"]) & (F.getbit(marks["bits"], (place(rows) % 64).cast("int")) == 1), how)


def _toward_least(edges: DataFrame) -> DataFrame:
    """For every node, link it and all its neighbours to the least of them."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"), F.count("*").alias("n"))
    linked = join_uneven(both, least, "a", 2 * edges.count())
    return (linked.select("least", F.explode(F.array("a", "b")).alias("b")).where("b > least")
            .select(F.col("least").alias("a"), "b").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) of every node of the edges ``a`` - ``b``.

    Neighbourhoods are linked to their least node again and again until every node hangs on one
    other node only, which takes a few rounds. Each round is checkpointed in the shared folder.
    """
    checkpoint_base(edges.sparkSession)
    edges = edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    edges = edges.checkpoint()
    while True:
        # Finished when no node has two parents and no parent has one of its own.
        state = edges.select(F.col("b").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
            edges.select(F.col("a").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
        open_nodes = (state.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
                      .where("up > 1 OR (up = 1 AND down = 1)"))
        if open_nodes.isEmpty():
            break
        edges = _toward_least(edges).checkpoint()
    return (edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
            .unionByName(edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()))
