"""Exact n-gram Jaccard join of documents with PartEnum signatures.

Two documents link when the Jaccard similarity of their sets of word shingles is at least
``percent`` hundredths. Sets are dealt into bands of like size, so that linked sets lie in the same
band or in neighbouring ones. For each band the similarity bounds the number k of shingles that one
set holds and the other lacks. The domain of shingles is partitioned by hash into more than k parts;
two sets that differ in k shingles agree in at least one part, so what a set holds in one part is a
signature that linked sets share.

A part that holds next to nothing says little, so the domain has parts to spare and every set leaves
out as many: those that hold least. Linked sets agree in more parts than are spare, and the fullest
of these is left out by neither, so no link is lost.

Sets that share signatures of a band are gathered into clusters, and all sets of a cluster are
compared exactly, in blocks of bounded size. Equal sets are compared once, whatever their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plinth.llm import textbatch
from plinth.llm.components import connected_components, join_uneven, likely_in
from plinth.llm.list_merging import Compare, link_similar
from plinth.session import checkpoint_base

#: Sets of a cluster that are held together; larger clusters are compared block by block.
BLOCK = 1000
#: Spare parts for each shingle by which linked sets may differ.
SPARE = 1.0
#: Sketches, or shingles, that one task compares when only groups are asked for.
MOST_SKETCHES, MOST_SHINGLES = 20_000, 500_000
_NO_ID = 2**63 - 1


class Bands:
    """Size bands, and the number of parts of the domain for each of them."""

    def __init__(self, percent: int, largest: int) -> None:
        low, highs = 1, []
        while low <= largest * 2:
            highs.append(low * 100 // percent)
            low = highs[-1] + 1
        self.high = np.array(highs, np.int64)
        self.differing = 2 * self.high * (100 - percent) // (100 + percent)
        self.spare = (self.differing * SPARE).astype(np.int64)
        self.parts = self.differing + 1 + self.spare

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.high, sizes)


def distinct_shingles(part: textbatch.TextSlice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles, as 48-bit hashes, of each text of a slice, and the text of each."""
    runs, bounds = textbatch.shingles(*part.words(), size)
    text = np.repeat(np.arange(part.rows, dtype=np.uint64), np.diff(bounds))
    both = np.sort((text << np.uint64(48)) | (runs >> np.uint64(16)))
    first = np.ones(len(both), bool)
    first[1:] = both[1:] != both[:-1]
    both = both[first]
    return both & np.uint64(2**48 - 1), (both >> np.uint64(48)).astype(np.int64)


def set_keys(runs: np.ndarray, text: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit key of each text's set, and the set's size."""
    sizes = np.bincount(text, minlength=rows)
    keys = sizes.astype(np.uint64)
    full = np.flatnonzero(sizes)
    if len(full):
        keys[full] += np.add.reduceat(textbatch.mix(runs + np.uint64(977)), (np.cumsum(sizes) - sizes)[full])
    return textbatch.mix(keys).view(np.int64), sizes


def signatures(runs: np.ndarray, text: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, ...]:
    """PartEnum signatures of sets for their own band and for the next, with the text and band of each."""
    if not len(runs):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)
    bands = Bands(percent, int(sizes.max()))
    found, of, bands_of = [], [], []
    for step in (0, 1):
        band = bands.of(sizes) + step
        parts = np.where(sizes > 0, bands.parts[band], 0)
        begin = np.concatenate([[0], np.cumsum(parts)])
        seed = band.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        hashed = textbatch.mix(runs ^ seed[text])
        place = begin[text] + ((hashed >> np.uint64(32)) * parts[text].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        held = np.bincount(place, minlength=begin[-1])
        # Sums of the hashes a part holds, kept in halves so that they stay exact.
        hashed = textbatch.mix(hashed)
        content = np.zeros(begin[-1], np.uint64)
        for half in (hashed & np.uint64(2**26 - 1), hashed >> np.uint64(38)):
            content = textbatch.mix(content + np.bincount(place, half, begin[-1]).astype(np.uint64))
        owner = np.repeat(np.arange(len(sizes)), parts)
        number = (np.arange(begin[-1]) - begin[owner]).astype(np.uint64)
        # Leave out as many parts as are spare: those that hold least, equal ones by number.
        ranked = np.sort((owner << 40) | (np.minimum(held, 2**16 - 1) << 24) | (number.astype(np.int64) % 2**24))
        keep = np.zeros(len(owner), bool)
        kept = ranked[np.arange(len(owner)) - begin[owner] >= bands.spare[band][owner]]
        keep[begin[kept >> 40] + (kept & (2**24 - 1))] = True
        found.append(textbatch.mix(content + textbatch.mix(seed[owner] + number + np.uint64(1)))[keep])
        of.append(owner[keep])
        bands_of.append(band[owner[keep]].astype(np.int32))
    return np.concatenate(found).view(np.int64), np.concatenate(of), np.concatenate(bands_of)


def _set_table(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, the key of its set (null if empty) and the set's size."""
    @textbatch.returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textbatch.slices(batch.column("text")):
                keys, sizes = set_keys(*distinct_shingles(part, size), part.rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(part.first, part.rows), pa.array(keys, mask=sizes == 0),
                     pa.array(sizes, pa.int64())], ["doc_id", "key", "n_shingles"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, key long, n_shingles long")


def keyed_texts(docs: DataFrame, size: int) -> DataFrame:
    """``text`` of every document with the ``key`` of its set."""
    @textbatch.returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textbatch.slices(batch.column("text")):
                keys, sizes = set_keys(*distinct_shingles(part, size), part.rows)
                yield pa.RecordBatch.from_arrays([pa.array(keys, mask=sizes == 0), batch.column("text").slice(part.first, part.rows)], ["key", "text"])
    return docs.select("text").mapInArrow(run, "key long, text string")


def _signature_table(docs: DataFrame, size: int, percent: int, heavy: dict[int, int]) -> DataFrame:
    """``signature``, ``key`` and ``band`` of all signatures; very common sets give theirs once."""
    @textbatch.returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = np.array(sorted(heavy), np.int64)
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for part in textbatch.slices(batch.column("text")):
                runs, text = distinct_shingles(part, size)
                keys, sizes = set_keys(runs, text, part.rows)
                _, first = np.unique(keys, return_index=True)
                use = np.zeros(part.rows, bool)
                use[first] = True
                for i in np.flatnonzero(np.isin(keys, common) & (sizes > 0)):
                    use[i] = heavy[int(keys[i])] == ids[part.first + i]
                found, of, band = signatures(runs[use[text]], text[use[text]], np.where(use, sizes, 0), percent)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(keys[of]), pa.array(band)],
                                                 ["signature", "key", "band"])
    return docs.select("doc_id", "text").mapInArrow(run, "signature long, key long, band int")


def compare_sets(texts: pa.Array, keys: np.ndarray, cluster: np.ndarray, band: np.ndarray, side: np.ndarray,
                 copies: np.ndarray, size: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare the sets of texts of the same cluster, and on other sides unless the side is -1.

    The larger set of a pair lies in the cluster's band, so each pair is compared in one band.

    Returns for each text the first text of its component and the number of rows it links to.
    Texts whose set doesn't have the expected key are passed over, as are repeated ones.
    """
    runs, text, found = [], [], []
    for part in textbatch.slices(texts):
        some, of = distinct_shingles(part, size)
        runs.append(some)
        text.append(of + part.first)
        found.append(set_keys(some, of, part.rows)[0])
    named = pd.DataFrame({"key": keys, "cluster": cluster})
    cluster = np.where((np.concatenate(found) == keys) & ~named.duplicated(), cluster, -1)
    codes = np.unique(np.concatenate(runs), return_inverse=True)[1]
    sizes = np.bincount(np.concatenate(text), minlength=len(texts))
    begin = np.cumsum(sizes) - sizes
    root, links = np.arange(len(texts)), np.zeros(len(texts), np.int64)
    mark = np.zeros(codes.max() + 1, np.int32)
    high = Bands(percent, int(sizes.max())).high
    order = np.lexsort((sizes, cluster))
    own = cluster[order]
    for group in np.split(order, np.flatnonzero(own[1:] != own[:-1]) + 1):
        if len(group) < 2 or cluster[group[0]] < 0:
            continue
        n = sizes[group]
        held = np.concatenate([codes[begin[i]:begin[i] + sizes[i]] for i in group])
        at = np.cumsum(n) - n
        last = np.searchsorted(n, n * 100 // percent, side="right")
        in_band = np.searchsorted(n, high[band[group[0]] - 1], side="right") if band[group[0]] else 0
        for i in range(len(group) - 1):
            j = slice(max(i + 1, in_band), last[i])
            if j.start >= j.stop:
                continue
            mark[held[at[i]:at[i] + n[i]]] = 1
            shared = np.add.reduceat(mark[held[at[j.start]:at[j.stop - 1] + n[j.stop - 1]]], at[j] - at[j.start])
            mark[held[at[i]:at[i] + n[i]]] = 0
            near = 100 * shared >= percent * (n[i] + n[j] - shared)
            near &= (side[group[j]] != side[group[i]]) | (side[group[i]] == -1)
            linked = group[j][near]
            if len(linked):
                links[group[i]] += copies[linked].sum()
                links[linked] += copies[group[i]]
                roots = np.unique(root[np.append(linked, group[i])])
                if len(roots) > 1:
                    mine = root[group]
                    mine[np.isin(mine, roots)] = roots[0]
                    root[group] = mine
    return root, links


def similar_documents(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` of every row of ``docs``.

    A document's set holds its distinct runs of ``size`` words, or its whole word sequence if that
    is shorter. ``component_id`` is the least ``doc_id`` that links lead to and ``n_links`` the
    number of other rows it links to. A text that is null or has no words has an empty set and
    links with nothing. Rows that repeat a ``doc_id`` are rows of their own; a null id counts as
    the largest.
    """
    spark = docs.sparkSession
    checkpoint_base(spark)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), "text")
    sets = _set_table(docs, size).checkpoint()
    total = sets.count()
    groups = (sets.where("key IS NOT NULL").groupBy("key")
              .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).checkpoint())
    heavy = {r.key: r.first_id for r in groups.where(F.col("n") * 1000 > total).collect()}

    shared = (_signature_table(docs, size, percent, heavy)
              .withColumn("least", F.expr("min(key) OVER (PARTITION BY signature ORDER BY key)"))
              .where("key <> least").select("key", "least", "band").distinct().checkpoint())
    compared = _compare(docs, _members(shared, groups), size, percent).checkpoint()
    linked = compared.where("links > 0")
    parts = connected_components(linked.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = linked.groupBy("node").agg(F.sum("links").alias("links"))
    first = groups.select("key", "first_id")
    named = (parts.join(first, F.col("node") == F.col("key")).groupBy("component")
             .agg(F.min("first_id").alias("component_id")).join(parts, "component").join(links, "node")
             .select(F.col("node").alias("key"), "component_id", "links"))
    known = groups.join(named, "key", "left").select(
        "key", "n", F.coalesce("component_id", "first_id").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"))
    return join_uneven(sets, known, "key", total).select(
        F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "n_shingles",
        F.nullif(F.coalesce("component_id", "doc_id"), F.lit(_NO_ID)).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def _members(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """The sets of each cluster, with the first document and number of copies of each set.

    A set may be in a cluster of its own band and in one of the next. Clusters of more than
    ``BLOCK`` sets have several blocks.
    """
    clusters = connected_components(shared.select(F.xxhash64("least", "band").alias("a"),
                                                  F.xxhash64("key", "band").alias("b")))
    counts = clusters.groupBy("component").agg(F.count("*").alias("n"))
    sized = join_uneven(clusters, counts, "component", clusters.count()).select(
        "node", "component", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    sets = shared.select("key", "band").unionByName(shared.select(F.col("least").alias("key"), "band")).distinct()
    return (sets.withColumn("node", F.xxhash64("key", "band")).join(sized, "node").drop("node")
            .join(groups, "key").checkpoint())


def _compare(docs: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Compare all sets of each cluster; rows ``node``, ``root`` (both keys) and ``links``.

    The blocks of a large cluster meet in pairs; small clusters share groups of about a block.
    """
    bins = max(1, math.ceil(members.count() / BLOCK))
    texts = docs.select(F.col("doc_id").alias("first_id"), "text").join(members, "first_id")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least("block", other).alias("i"), F.greatest("block", other).alias("j")))
    spread = (texts.withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
              .withColumn("pair", F.explode(pairs))
              .withColumn("bin", F.when(F.col("blocks") > 1, F.xxhash64("component", "pair"))
                          .otherwise(F.pmod(F.xxhash64("component"), F.lit(bins)))))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        cluster = group.groupby(["component", "i", "j"]).ngroup().to_numpy()
        side = np.where(group["i"] == group["j"], -1, group["block"])
        keys = group["key"].to_numpy()
        root, links = compare_sets(pa.array(group["text"], pa.large_string()), keys, cluster, group["band"].to_numpy(),
                                   side, group["n"].to_numpy(), size, percent)
        return pd.DataFrame({"node": keys, "root": keys[root], "links": links})

    return (spread.select("bin", "key", "text", "component", "band", "block", "n", "pair.i", "pair.j")
            .groupBy("bin").applyInPandas(run, "node long, root long, links long"))


def set_comparer(texts: pa.Array, size: int, percent: int) -> Compare:
    """The exact comparison of the set of one text with those of others."""
    runs, text = [], []
    for part in textbatch.slices(texts):
        some, of = distinct_shingles(part, size)
        runs.append(some)
        text.append(of + part.first)
    codes = np.unique(np.concatenate(runs), return_inverse=True)[1]
    sizes = np.bincount(np.concatenate(text), minlength=len(texts))
    begin = np.cumsum(sizes) - sizes
    mark = np.zeros(len(codes) + 1, np.int32)

    def similar(one: int, others: np.ndarray) -> np.ndarray:
        near = 100 * np.minimum(sizes[others], sizes[one]) >= percent * np.maximum(sizes[others], sizes[one])
        some = others[near]
        if len(some):
            own = codes[begin[one]:begin[one] + sizes[one]]
            mark[own] = 1
            held = mark[codes[textbatch.spans(begin[some], sizes[some])]]
            mark[own] = 0
            shared = np.add.reduceat(held, np.cumsum(sizes[some]) - sizes[some])
            near[near] = 100 * shared >= percent * (sizes[one] + sizes[some] - shared)
        return near

    return similar


def _sketch_table(docs: DataFrame, size: int) -> DataFrame:
    """Add ``key``, ``n_shingles`` and ``sketch`` of its set to every document; an empty set has no key.

    A sketch counts the shingles of each of 256 shares of the domain, up to 255.
    """
    @textbatch.returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textbatch.slices(batch.column("text")):
                runs, text = distinct_shingles(part, size)
                keys, sizes = set_keys(runs, text, part.rows)
                held = np.bincount(text << 8 | (runs & np.uint64(255)).astype(np.int64), minlength=part.rows << 8)
                held = np.minimum(held, 255).astype(np.uint8).reshape(-1, 256)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(part.first, part.rows) for c in ("doc_id", "hash")), pa.array(keys, mask=sizes == 0),
                     pa.array(sizes, pa.int64()), pa.array([row.tobytes() for row in held], pa.binary())],
                    ["doc_id", "hash", "key", "n_shingles", "sketch"])
    return docs.mapInArrow(run, "doc_id long, hash long, key long, n_shingles long, sketch binary")


def sketch_comparer(sketches: list[bytes], sizes: np.ndarray, percent: int) -> Compare:
    """Which sets may be similar to one: the sketches bound the shingles that two sets share from above."""
    held = np.frombuffer(b"".join(sketches), np.uint8).reshape(-1, 256).astype(np.int16)
    # A full count may stand for any number.
    held[held == 255] = 2**15 - 1

    def similar(one: int, others: np.ndarray) -> np.ndarray:
        shared = np.minimum(held[others], held[one]).sum(axis=1, dtype=np.int64)
        return (100 + percent) * shared >= percent * (sizes[others] + sizes[one])

    return similar


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id`` and ``component_id`` of every row of ``docs``, as :func:`similar_documents` has them.

    Without numbers of links, sets that others connect needn't be compared, and sets that share a signature
    only through a common passage are told apart by small sketches before whole texts meet.
    """
    checkpoint_base(docs.sparkSession)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.xxhash64("text").alias("hash"), "text")
    sets = _sketch_table(docs, size).checkpoint()
    total = sets.count()
    groups = sets.where("key IS NOT NULL").groupBy("key").agg(
        F.min("doc_id").alias("first_id"), F.min(F.struct("doc_id", "hash")).alias("first"), F.count("*").alias("n"),
        F.first("n_shingles").alias("weight"), F.first("sketch").alias("sketch")).checkpoint()
    heavy = {r.key: r.first_id for r in groups.where(F.col("n") * 1000 > total).select("key", "first_id").collect()}
    signed = _signature_table(docs.select("doc_id", "text"), size, percent, heavy).select("signature", "key")
    # Signatures take several times the room of the texts' sets, so they are shuffled once only. Near copies share
    # hundreds of them; lists that begin with the same set are one, so that such copies meet once.
    least = F.min("key").over(Window.partitionBy("signature").orderBy("key"))
    lists = (signed.withColumn("group", least).where(F.col("key") != F.col("group"))
             .select("group", F.explode(F.array("group", "key")).alias("key"), F.lit(1).alias("weight")).distinct().checkpoint())
    clusters = connected_components(link_similar(
        lists, groups.select("key", "weight", "sketch").withColumnRenamed("weight", "size"), MOST_SKETCHES,
        lambda task: sketch_comparer(task["sketch"].tolist(), task["size"].to_numpy(), percent)))
    members = clusters.join(groups, F.col("node") == F.col("key")).select(
        F.col("component").alias("group"), "key", "weight", "first.doc_id", "first.hash").checkpoint()
    texts = keyed_texts(likely_in(docs, members, ["doc_id", "hash"]), size)
    named = connected_components(link_similar(
        members, texts, MOST_SHINGLES, lambda task: set_comparer(pa.array(task["text"], pa.large_string()), size, percent)))
    linked = named.join(groups.select("key", "first_id"), F.col("node") == F.col("key"))
    linked = linked.join(linked.groupBy("component").agg(F.min("first_id").alias("component_id")), "component")
    known = groups.select("key", "n", "first_id").join(linked.select("key", "component_id"), "key", "left").select(
        "key", "n", F.coalesce("component_id", "first_id").alias("component_id"))
    return join_uneven(sets.select("doc_id", "key"), known, "key", total).select(
        F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"),
        F.nullif(F.coalesce("component_id", "doc_id"), F.lit(_NO_ID)).alias("component_id"))


def keep_first(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The document with the least ``doc_id`` of each group of similar ``docs``, with all its columns.

    Of rows that repeat this id one stays. Documents without words, or without an id, have no
    group and all stay, but for repeated ids.
    """
    found = similar_groups(docs, size, percent).where("doc_id IS NOT NULL")
    unsure = found.groupBy("doc_id").agg(F.count("*").alias("n"), F.max(F.col("doc_id") != F.col("component_id")).alias("drop")).where(
        "n > 1 OR drop").checkpoint()
    named = docs.where("doc_id IS NOT NULL")
    # Most documents have an id of their own and no earlier copy; these stay where they are.
    return (likely_in(named, unsure, ["doc_id"]).join(unsure.where("drop").select("doc_id"), "doc_id", "left_anti").dropDuplicates(["doc_id"])
            .select(docs.columns).unionByName(likely_in(named, unsure, ["doc_id"], "left_anti"))
            .unionByName(docs.where("doc_id IS NULL")))
