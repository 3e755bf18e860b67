"""Near-duplicate documents by an inverted join of MinHash signatures.

A document's set holds its distinct runs of words, and its signature the least value of the set under
``COORDINATES`` hash functions. Two signatures agree in each coordinate with the probability of the
sets' Jaccard similarity, so similar sets agree in at least ``least_matches`` coordinates: six standard
deviations under the mean, which about one pair in ten million misses.

Signatures are posted under each pair of coordinate and value. What two signatures of t common postings
share can't all lie among the t - 1 most common postings of either, so only the others, a signature's
prefix, are posted: common passages make long lists, but hardly ever reach a prefix. Lists are merged
with skips: two sets that others already connect aren't compared again, so a list of near copies costs
little more than one comparison a set. Sets that agree in enough coordinates make up clusters, and in
these the full sets are compared, with the same skips.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.llm import textbatch
from plinth.llm.components import connected_components, join_uneven, likely_in
from plinth.llm.list_merging import Compare, link_similar
from plinth.llm.shingle_join import distinct_shingles, keyed_texts, set_comparer, set_keys
from plinth.session import checkpoint_base

COORDINATES = 64
#: Signatures, or shingles, that one task compares.
MOST_SIGNATURES, MOST_SHINGLES = 20_000, 500_000
_NO_ID = 2**63 - 1
_FACTORS, _TERMS = np.random.default_rng(13).integers(0, 2**32, (2, COORDINATES), np.uint32)
_FACTORS |= np.uint32(1)


def least_matches(percent: int) -> int:
    """Coordinates in which sets of a similarity of ``percent`` hundredths agree at least."""
    share = percent / 100
    return max(1, math.floor(COORDINATES * share - 6 * math.sqrt(COORDINATES * share * (1 - share))))


def minhashes(runs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A row with the signature of each set; ``runs`` holds the sets one after another, none empty."""
    out = np.zeros((len(sizes), COORDINATES), np.uint32)
    if len(sizes):
        values, begin = (textbatch.mix(runs) >> np.uint64(32)).astype(np.uint32), np.cumsum(sizes) - sizes
        for i in range(COORDINATES):
            out[:, i] = np.minimum.reduceat(values * _FACTORS[i] + _TERMS[i], begin)
    return out


def _set_table(docs: DataFrame, size: int) -> DataFrame:
    """Add ``key``, ``n_shingles`` and ``signature`` of its set to every document; an empty set has no key."""
    @textbatch.returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textbatch.slices(batch.column("text")):
                runs, text = distinct_shingles(part, size)
                keys, sizes = set_keys(runs, text, part.rows)
                found = np.zeros((part.rows, COORDINATES), np.uint32)
                found[sizes > 0] = minhashes(runs, sizes[sizes > 0])
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(part.first, part.rows) for c in ("doc_id", "hash")), pa.array(keys, mask=sizes == 0), pa.array(sizes, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(np.arange(part.rows + 1) * COORDINATES, pa.int32()), pa.array(found.view(np.int32).ravel()))],
                    ["doc_id", "hash", "key", "n_shingles", "signature"])
    return docs.mapInArrow(run, "doc_id long, hash long, key long, n_shingles long, signature array<int>")


def _postings(groups: DataFrame, percent: int) -> DataFrame:
    """``group`` (a coordinate with its value) and ``key`` of all prefixes, but for lists of one set."""
    posted = groups.select("key", F.posexplode("signature").alias("at", "value")).select(
        "key", (F.col("at").cast("long") * 2**32 + F.col("value")).alias("group"))
    shared = posted.groupBy("group").agg(F.count("*").alias("n")).where("n > 1")
    prefix = COORDINATES - least_matches(percent) + 1
    # Postings that no other set has are the least common ones and come first.
    own = (join_uneven(posted, shared, "group", COORDINATES * groups.count()).where("n IS NOT NULL")
           .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("n", "group"))).alias("shared")))
    return own.select("key", F.explode(F.slice("shared", 1, F.greatest(
        F.lit(0), prefix - COORDINATES + F.size("shared")))).alias("p")).select("p.group", "key")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    A document's set holds its distinct runs of ``size`` words, or its whole word sequence if that is
    shorter. Documents link when the Jaccard similarity of their sets is at least ``percent`` hundredths,
    and ``component_id`` is the least ``doc_id`` that links lead to. A text that is null or has no words
    has an empty set and links with nothing. Rows that repeat a ``doc_id`` are rows of their own; a null id
    counts as the largest. Other columns are ignored.
    """
    checkpoint_base(docs.sparkSession)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.xxhash64("text").alias("hash"), "text")
    sets = _set_table(docs, size).checkpoint()
    groups = sets.where("key IS NOT NULL").groupBy("key").agg(
        F.min("doc_id").alias("first_id"), F.min(F.struct("doc_id", "hash")).alias("first"), F.count("*").alias("n"), F.first("n_shingles").alias("weight"),
        F.first("signature").alias("signature")).checkpoint()
    matches = least_matches(percent)

    def by_signature(task: pd.DataFrame) -> Compare:
        found = np.stack(task["signature"].to_numpy())
        return lambda one, others: (found[others] == found[one]).sum(axis=1) >= matches

    def by_set(task: pd.DataFrame) -> Compare:
        return set_comparer(pa.array(task["text"], pa.large_string()), size, percent)

    posted = _postings(groups, percent).withColumn("weight", F.lit(1)).checkpoint()
    clusters = connected_components(link_similar(posted, groups.select("key", "signature"), MOST_SIGNATURES, by_signature))
    members = clusters.join(groups, F.col("node") == F.col("key")).select(
        F.col("component").alias("group"), "key", "weight", "first.doc_id", "first.hash").checkpoint()
    texts = keyed_texts(likely_in(docs, members, ["doc_id", "hash"]), size)
    named = connected_components(link_similar(members, texts, MOST_SHINGLES, by_set))

    linked = named.join(groups.select("key", "first_id"), F.col("node") == F.col("key"))
    linked = linked.join(linked.groupBy("component").agg(F.min("first_id").alias("component_id")), "component")
    known = groups.select("key", "n", "first_id").join(linked.select("key", "component_id"), "key", "left").select(
        "key", "n", F.coalesce("component_id", "first_id").alias("component_id"))
    return join_uneven(sets.drop("signature"), known, "key", sets.count()).select(
        F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "n_shingles",
        F.nullif(F.coalesce("component_id", "doc_id"), F.lit(_NO_ID)).alias("component_id"))
