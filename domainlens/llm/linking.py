"""Connected groups of similar items from hash buckets, without listing all pairs of a bucket."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domainlens.operators.common import broadcast_if_small, ensure_checkpoint_dir

# Items on either side of one block of comparisons.
BLOCK = 512
# Buckets of at most this many items are compared several to a batch, since handing over each one costs time.
SHARED = 64
# Groups of at least this part of all rows are joined by broadcast; there can't be more of them than this.
LARGE_GROUPS = 1000
# Up to so many links, the ends of links meet by broadcast (at most about 10 MB), which saves most shuffles of a pass.
FEW_LINKS = 100_000

# Tells which items of one short array match which of another, as a matrix.
Matcher = Callable[[np.ndarray, np.ndarray], np.ndarray]


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``; a component is named by its smallest id.

    Alternates two rewrites of the links until they form stars: each id's
    larger neighbours are hung on its smallest neighbour, then its smaller ones
    are. Both keep the components; a long chain shrinks by half or more each
    time. Every pass is checkpointed, so a lost executor repeats one pass.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    count = links.count()
    while True:
        few = count <= FEW_LINKS
        both = links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")).withColumnRenamed("a", "b")
        large = links.join(broadcast_if_small(lowest, small=few), "b").select("a", F.col("low").alias("b"))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(broadcast_if_small(lowest, small=few), "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")
        )
        links = small.select("e.a", "e.b").where("a <> b").distinct().checkpoint()
        ends = links.select(F.inline(F.array(*[F.struct(F.col(end).alias("id"), F.lit(up).alias("up"), F.lit(1 - up).alias("down")) for end, up in (("a", 1), ("b", 0))])))
        ends = ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        # Every link goes up from one end, so these add up to the number of links.
        unsettled, count = ends.agg(F.count_if(F.expr("up > 1 or up = 1 and down = 1")), F.coalesce(F.sum("up"), F.lit(0))).first()
        if not unsettled:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def _blocks(rows: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places of the asking and of the other items of each block, and which of them are in different components."""
    keys = [rows[name].to_numpy() for name in ("part", "asking_part", "key")]
    order = np.lexsort(keys)
    new = np.any([np.diff(key[order]) != 0 for key in keys], axis=0)
    asks, component = rows["asks"].to_numpy(), rows["component"].to_numpy()
    for block in np.split(order, np.flatnonzero(new) + 1):
        asking, other = block[asks[block]], block[~asks[block]]
        if len(asking) and len(other):
            yield asking, other, component[asking][:, None] != component[other]


def _block_survivors(near: Matcher):
    """Rows of blocks without their payload: those that may be linked to an item of another component."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        payload, survives = rows["payload"].to_numpy(), np.zeros(len(rows), dtype=bool)
        for asking, other, apart in _blocks(rows):
            pairs = apart & near(payload[asking], payload[other])
            survives[asking[pairs.any(axis=1)]] = True
            survives[other[pairs.any(axis=0)]] = True
        return rows.loc[survives].drop(columns="payload")

    return run


def _block_links(linked: Matcher):
    """Links found in some blocks of buckets: for each asking item, one to every component it touches."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        ids, component, payload = (rows[name].to_numpy() for name in ("id", "component", "payload"))
        found = [np.zeros((2, 0), dtype=np.int64)]
        for asking, other, apart in _blocks(rows):
            one, two = np.nonzero(apart & linked(payload[asking], payload[other]))
            if len(one):
                _, firsts = np.unique([one, component[other[two]]], axis=1, return_index=True)
                found.append(np.stack([ids[asking[one[firsts]]], ids[other[two[firsts]]]]))
        a, b = np.concatenate(found, axis=1)
        return pd.DataFrame({"a": a, "b": b}).drop_duplicates()

    return run


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Left join of ``rows`` with the one row that ``groups`` has for each key; ``size`` holds how many rows have it.

    Groups of a thousandth of all rows or more, of which there are a thousand at
    most, are broadcast, so that a key that many rows share isn't sent to one task.
    """
    large = F.col(size) * LARGE_GROUPS >= rows.count()
    found = rows.join(F.broadcast(groups.where(large).withColumn("_large", F.lit(True))), keys, "left")
    added = [c for c in groups.columns if c not in keys]
    rest = found.where("_large is null").drop("_large", *added).join(groups.where(~large), keys, "left")
    return found.where("_large").drop("_large").unionByName(rest)


def linked_groups(
    buckets: DataFrame,
    confirm: Callable[[DataFrame], DataFrame],
    payloads: Callable[[DataFrame], DataFrame],
    linked: Matcher,
    sketches: Callable[[DataFrame], DataFrame] | None = None,
    near: Matcher | None = None,
) -> DataFrame:
    """``(id, component)`` of items joined by links between items that share a bucket.

    ``buckets(key, id)`` holds candidates. ``confirm`` takes pairs ``(a, b)``
    and returns those that are links. ``payloads`` takes ids and returns
    ``(id, payload)``, from which ``linked`` tells the links between all items
    of two short arrays at once. Where payloads are large, ``sketches`` gives
    short ones instead, from which ``near`` tells what may be linked.

    Items are first compared with one member of each of their buckets, drawn
    anew for every bucket, which joins most of a large group in linear work.
    Then the items that are still apart from their bucket's main component are
    compared with all others of the bucket, in blocks of about ``BLOCK`` by
    ``BLOCK`` items; with sketches, only items that these leave in question send
    their payload. A block is handed over by itself, and only small buckets
    share a batch, so what is in memory at once doesn't grow with a bucket.
    Only links leave a block, at most one from an item to each component, so no
    group is listed pair by pair and none that could join two components is
    missed.
    """
    ensure_checkpoint_dir(buckets.sparkSession)
    # The smallest id after an exclusive-or with the bucket's own key is a different member in each bucket.
    drawn = F.min(F.col("id").bitwiseXOR(F.col("key"))).bitwiseXOR(F.col("key"))
    centres = buckets.groupBy("key").agg(F.count("*").alias("n"), drawn.alias("centre")).where("n > 1")
    shared = buckets.join(centres, "key").checkpoint()
    stars = shared.where("id <> centre").select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b"))
    found = components(confirm(stars.distinct()))

    placed = shared.where("n > 2").join(found, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    parts = placed.groupBy("key", "component").agg(F.count("*").alias("n"))
    mains = parts.groupBy("key").agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("main")).where("n > main.n")
    sides = mains.select("key", F.col("main.component").alias("main"), F.ceil((F.col("n") - F.col("main.n")) / BLOCK).alias("asking_parts"), F.ceil(F.col("n") / BLOCK).alias("parts"), (F.col("n") <= SHARED).alias("small"))
    open_ = placed.join(sides, "key").checkpoint()
    if open_.isEmpty():
        return found
    hashed = F.xxhash64("id")
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(parts) - 1))
    own = open_.join((sketches or payloads)(open_.select("id").distinct()), "id")
    columns = ["key", "small", "asking_part", "part", "asks", "id", "component", "payload"]
    asking = own.where("component <> main").withColumns({"asks": F.lit(True), "asking_part": F.pmod(hashed, "asking_parts"), "part": every("parts")})
    others = own.withColumns({"asks": F.lit(False), "part": F.pmod(hashed, "parts"), "asking_part": every("asking_parts")})
    batches = -(-open_.where("small").count() // BLOCK) or 1
    block = F.xxhash64("key", "asking_part", "part")
    blocks = asking.select(columns).union(others.select(columns)).withColumn("batch", F.when(F.col("small"), F.pmod(block, F.lit(batches))).otherwise(block))
    blocks = blocks.drop("small")
    if sketches:
        schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in blocks.drop("payload").schema)
        left = blocks.groupBy("batch").applyInPandas(_block_survivors(near), schema).distinct().checkpoint()
        blocks = left.join(payloads(left.select("id").distinct()), "id")
    more = blocks.groupBy("batch").applyInPandas(_block_links(linked), "a bigint, b bigint")
    return components(found.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))
