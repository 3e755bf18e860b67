"""The nearest places on the globe, however near or remote they are."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.session import scratch_path

EARTH_RADIUS_M = 6_371_000
# Width of the first search's tiles in metres, and how much wider each next search's are.
FIRST_TILE_M, WIDER = 1600, 4
# Items of a tile that one task holds, and places that it compares with the same items.
MOST_ITEMS, BLOCK = 200_000, 64


def on_globe(latitude: str, longitude: str) -> Column:
    """Whether coordinates are present and real."""
    return F.coalesce(F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180), F.lit(False))


def centimetres(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Great-circle distances between rows of latitude and longitude, rounded to whole centimetres."""
    (lat1, lon1), (lat2, lon2) = np.radians(one).T, np.radians(other).T
    a = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return np.floor(200 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(a, 1))) + 0.5).astype(np.int64)


def _in_space(degrees: np.ndarray) -> np.ndarray:
    """Metres from the earth's centre along three axes."""
    lat, lon = np.radians(degrees).T
    return EARTH_RADIUS_M * np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)


def nearest_items(places: np.ndarray, items: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
    """The ``n`` items nearest to each place: numbers of place and item, and centimetres, in order.

    ``places`` are distinct; equal distances go by id. Places are halved until few are left. If a box
    around some holds ``n`` items, nothing farther away than its diagonal can be among their nearest.
    """
    found = [(np.zeros(0, np.int64),) * 3]
    where, at = _in_space(places), _in_space(items)
    stack = [(np.arange(len(places)), np.arange(len(items)))] if len(places) and len(items) else []
    while stack:
        some, near = stack.pop()
        low, high = where[some].min(axis=0), where[some].max(axis=0)
        if ((at[near] >= low) & (at[near] <= high)).all(axis=1).sum() >= n:
            reach = np.linalg.norm(high - low) + 0.05
            near = near[((at[near] >= low - reach) & (at[near] <= high + reach)).all(axis=1)]
        if len(some) > BLOCK and (high > low).any():
            along = where[some, np.argmax(high - low)]
            left = along < np.median(along) if np.median(along) > along.min() else along == along.min()
            stack += [(some[left], near), (some[~left], near)]
            continue
        step = max(1, 2_000_000 // len(near))
        for part in (some[i:i + step] for i in range(0, len(some), step)):
            apart = np.sqrt(sum((where[part, None, axis] - at[None, near, axis]) ** 2 for axis in range(3)))
            # Two centimetres more, as rounded distances may be equal.
            last = np.partition(apart, n - 1, axis=1)[:, n - 1:n] + 0.02 if len(near) > n else np.inf
            row, column = np.nonzero(apart <= last)
            item = near[column]
            cm = centimetres(places[part[row]], items[item])
            order = np.lexsort((ids[item], cm, row))
            order = order[np.arange(len(row)) - np.searchsorted(row, row) < n]
            found.append((part[row[order]], item[order], cm[order]))
    place, item, cm = (np.concatenate(c) for c in zip(*found))
    order = np.argsort(place, kind="stable")
    return place[order], item[order], cm[order]


def _nearest_others(n: int, width: float):
    """The search in one tile: for each row that asks, the ``n`` nearest other rows that are items."""
    def run(rows: pa.Table) -> pa.Table:
        asks = rows["asks"].to_numpy()
        ids, degrees = rows["id"].fill_null(0).to_numpy(), np.stack([rows["latitude"].to_numpy(), rows["longitude"].to_numpy()], axis=1)
        # Of items at the same coordinates only those with the least ids can be among anyone's nearest.
        items = np.flatnonzero(~asks)
        items = items[np.lexsort((ids[items], *degrees[items].T))]
        new = np.append(True, (degrees[items][1:] != degrees[items][:-1]).any(axis=1))[:len(items)]
        items = items[np.arange(len(items)) - np.maximum.accumulate(np.where(new, np.arange(len(items)), 0)) <= n]
        asking = np.flatnonzero(asks)
        places, own = np.unique(degrees[asking], axis=0, return_inverse=True)
        # A listing may be among the nearest to its own place, hence one more.
        place, item, cm = nearest_items(places, degrees[items], ids[items], n + 1)
        first, size = np.searchsorted(place, own.ravel()), np.bincount(place, minlength=len(places))[own.ravel()]
        asker = np.repeat(np.arange(len(asking)), size)
        row = np.arange(len(asker)) - np.repeat(np.cumsum(size) - size, size) + first[asker]
        other = ids[items[item[row]]] != ids[asking[asker]]
        asker, row = asker[other], row[other]
        kept = np.arange(len(asker)) - np.searchsorted(asker, asker) < n
        asker, row = asker[kept], row[kept]
        # Whatever lies outside the tile and its margin is farther away than this.
        corner = np.stack([rows[axis].to_numpy()[asking] for axis in "xyz"], axis=1) * width
        inside = _in_space(degrees[asking]) - corner
        free = np.minimum(inside, width - inside).min(axis=1) + width / 8
        near = pa.StructArray.from_arrays([pa.array(cm[row]), pa.array(ids[items[item[row]]]), rows["value"].combine_chunks().take(pa.array(items[item[row]]))],
                                          ["cm", "id", "value"])
        ends = np.append(0, np.cumsum(np.bincount(asker, minlength=len(asking)))).astype(np.int32)
        asked = rows.select(["id", "group", "latitude", "longitude", "value"]).take(pa.array(asking))
        return asked.append_column("free", pa.array(free * 100 - 2)).append_column("near", pa.ListArray.from_arrays(pa.array(ends), near))
    return run


def comparable_prices(listings: DataFrame, n: int) -> DataFrame:
    """For every listing, the median price of the ``n`` nearest others of its room type.

    Repeated rows of an id count once; listings without real coordinates are left out, and those
    without a positive price are no comparables. A listing without an id has none and is none.

    Space is cut into tiles, and a task searches one tile with a margin around it. Listings whose nearest
    others may lie farther away search again in wider tiles, so only remote ones search far. Pairs of
    listings never become rows, so a dense town takes no more room than its listings do.
    """
    spark, path = listings.sparkSession, scratch_path(listings.sparkSession, "nearest")
    columns = ["id", "group", "latitude", "longitude", "value"]
    (listings.filter(on_globe("latitude", "longitude"))
     .select("id", F.when(F.col("id").isNotNull(), F.col("room_type")).alias("group"), "latitude", "longitude", F.col("price").cast("long").alias("value"))
     .dropDuplicates(["id"]).write.parquet(f"{path}/placed"))
    left = placed = spark.read.parquet(f"{path}/placed")
    items = placed.filter("value > 0 AND group IS NOT NULL")
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = dict(zip("xyz", (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))))
    tile = ["group", *axes]
    prices, count = F.array_sort(F.transform("near", lambda item: item["value"])), F.size("near")
    middle = [F.get("prices", F.floor(c / 2).cast("int")) for c in (count - 1, count)]
    width, searches = float(FIRST_TILE_M), []
    while True:
        everywhere = width > 16 * EARTH_RADIUS_M
        asking = left.select(*columns, *(F.floor(a * (EARTH_RADIUS_M / width)).alias(axis) for axis, a in axes.items()))
        around = items.select(*columns)
        for axis, a in axes.items():
            ends = (F.floor(a * (EARTH_RADIUS_M / width) + side) for side in (-0.125, 0.125))
            around = around.withColumn(axis, F.explode(F.sequence(*ends)))
        if searches:
            around = around.join(asking.select(*tile).distinct(), tile, "left_semi")
        large = around.groupBy(*tile).count().filter(F.col("count") > MOST_ITEMS).withColumn("parts", F.ceil(F.col("count") / MOST_ITEMS).cast("int")).drop("count")
        split = not large.isEmpty()
        if split:
            # A large tile's items are dealt to several tasks, and each of these gets all that ask.
            large = F.broadcast(large)
            around = around.join(large, tile, "left").withColumn("part", F.coalesce(F.pmod(F.xxhash64("id"), F.col("parts")), F.lit(0)).cast("int")).drop("parts")
            asking = asking.join(large, tile, "left").withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))).drop("parts")
        else:
            around, asking = (rows.withColumn("part", F.lit(0)) for rows in (around, asking))
        found = (around.withColumn("asks", F.lit(False)).unionByName(asking.withColumn("asks", F.lit(True))).groupBy(*tile, "part")
                 .applyInArrow(_nearest_others(n, width), "id long, group string, latitude double, longitude double, value long, "
                               "free double, near array<struct<cm: long, id: long, value: long>>"))
        if split:
            found = found.groupBy(*columns).agg(F.min("free").alias("free"), F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, n).alias("near"))
        whole = F.lit(everywhere) | ((count == n) & (F.element_at("near", -1)["cm"] < F.col("free")))
        searches.append(f"{path}/{len(searches)}")
        (found.withColumn("prices", prices)
         .select(*columns, F.coalesce(whole, F.lit(False)).alias("whole"), count.alias("comparables"),
                 F.when(count > 0, (middle[0] + middle[1]) / 2).alias("comparable_price"),
                 F.when(count > 0, F.element_at("near", -1)["cm"] / 100).alias("farthest_m"))
         .write.parquet(searches[-1]))
        left = spark.read.parquet(searches[-1]).filter("NOT whole")
        if everywhere or left.isEmpty():
            break
        width *= WIDER
    return (spark.read.parquet(*searches).filter("whole")
            .select("id", F.col("value").alias("price"), "comparables", "comparable_price", "farthest_m"))
