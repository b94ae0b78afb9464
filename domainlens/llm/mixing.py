"""Mixing sources to target weights: a min-cost flow over membership patterns, then seeded documents."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from domainlens.operators.common import broadcast_if_small, ensure_checkpoint_dir

# A document may be taken this many times; each further time costs more than the one before.
REPEAT_COSTS = (0, 1, 3)
# Documents of one pattern are dealt into buckets of about this many, at most MAX_BUCKETS.
BUCKET, MAX_BUCKETS = 256, 4096


def capped_shares(sizes: dict[str | None, int], weights: dict[str | None, float], total: int, limit: int = len(REPEAT_COSTS)) -> dict[str | None, float]:
    """Share ``total`` words by weight, with no source above ``limit`` times its size; what is over goes to the rest by weight."""
    shares: dict[str | None, float] = {}
    left, open_ = float(total), {s for s in sizes if weights.get(s, 0) > 0}
    while open_:
        unit = left / sum(weights[s] for s in open_)
        over = {s for s in open_ if weights[s] * unit > limit * sizes[s]}
        for s in over or open_:
            shares[s] = float(limit * sizes[s]) if over else weights[s] * unit
        if not over:
            break
        left -= sum(shares[s] for s in over)
        open_ -= over
    return {s: shares.get(s, 0.0) for s in sizes}


def overlapping(patterns: dict[tuple, float]) -> list[dict[tuple, float]]:
    """The patterns in groups that have no source in common."""
    leader: dict[str | None, str | None] = {}

    def lead(source: str | None) -> str | None:
        while leader.setdefault(source, source) != source:
            leader[source] = source = leader[leader[source]]
        return source

    for first, *others in filter(None, patterns):
        for source in others:
            leader[lead(source)] = lead(first)
    groups: dict[str | None, dict[tuple, float]] = {}
    for pattern, words in patterns.items():
        if pattern:
            groups.setdefault(lead(pattern[0]), {})[pattern] = words
    return list(groups.values())


def route(patterns: dict[tuple, float], quotas: dict[str | None, float], costs: tuple[float, ...] = REPEAT_COSTS) -> dict[tuple, float]:
    """Words to take from each membership pattern so that quotas fill at the least cost of repetition.

    ``patterns`` maps the sources that share some documents to those
    documents' words. Taking them once is free and every repeat costs more, so
    the flow uses fresh documents first, wherever they are. Sources that share
    no documents can't affect each other, so each group of overlapping ones has
    a flow of its own, and many separate sources take linear time.
    """
    taken = dict.fromkeys(patterns, 0.0)
    for group in overlapping(patterns):
        taken |= _cheapest_flow(group, {s: quotas[s] for p in group for s in p}, costs)
    return taken


def _cheapest_flow(patterns: dict[tuple, float], quotas: dict[str | None, float], costs: tuple[float, ...]) -> dict[tuple, float]:
    """Flow along paths of least cost on the residual graph, until no quota can be filled further."""
    edges: list[list] = []  # from, to, capacity, cost; the reverse edge follows
    leaving: dict = {}

    def edge(a, b, capacity: float, cost: float) -> int:
        for x in ([a, b, capacity, cost], [b, a, 0.0, -cost]):
            leaving.setdefault(x[0], []).append(len(edges))
            edges.append(x)
        return len(edges) - 2

    supply = {p: [edge("in", ("p", p), float(words), c) for c in costs] for p, words in patterns.items()}
    for p in patterns:
        for s in p:
            edge(("p", p), ("s", s), float("inf"), 0)
    for s, quota in quotas.items():
        edge(("s", s), "out", quota, 0)
    while True:
        cost, via, queue, queued = {"in": 0.0}, {}, deque(["in"]), {"in"}
        while queue:
            node = queue.popleft()
            queued.discard(node)
            for e in leaving.get(node, ()):
                _, to, capacity, price = edges[e]
                if capacity > 1e-6 and cost[node] + price < cost.get(to, float("inf")) - 1e-9:
                    cost[to], via[to] = cost[node] + price, e
                    if to not in queued:
                        queue.append(to)
                        queued.add(to)
        if "out" not in via:
            return {p: sum(edges[e + 1][2] for e in es) for p, es in supply.items()}
        path, node = [], "out"
        while node != "in":
            path.append(via[node])
            node = edges[via[node]][0]
        amount = min(edges[e][2] for e in path)
        for e in path:
            edges[e][2] -= amount
            edges[e ^ 1][2] += amount


def _first_fit(rows: pd.DataFrame) -> pd.DataFrame:
    """Take the documents of one bucket, in seeded order, that still fit what is wanted."""
    rows = rows.sort_values(["place", "id", "size"], ignore_index=True)
    left, extra = rows["rest"][0] - rows["before"][0], []
    for size in rows["size"]:
        extra.append(int(size <= left))
        left -= size if size <= left else 0
    return rows[["id", "size", "key", "passes"]].assign(extra=extra)


def mix_sources(
    docs: DataFrame,
    size: Column,
    weigh: Callable[[list[str | None]], dict[str | None, float]],
    id_col: str = "doc_id",
    sources_col: str = "sources",
    seed: int = 7,
) -> tuple[DataFrame, dict[str | None, int], dict[str | None, float]]:
    """Choose how often each document goes into a mix whose sources have target weights.

    ``sources_col`` is an array: a document may belong to several sources and
    then serves any of them. ``weigh`` gets the sources in code-point order,
    null last, and returns their weights.

    Returns the documents (one row per input row: id, ``size``, ``key`` with its
    sources as JSON, ``taken``), the
    sources' sizes and their targets. ``taken`` is the size times the number of
    passes, at most one pass per repeat cost. A pattern's last, partial pass
    takes documents in an order fixed by ``seed`` and falls short of its share
    by less than the smallest document left out (or, for a very large pattern,
    than one of its 4,096 buckets). One row per membership pattern goes through
    the driver. Documents without a source, or of size 0, are taken 0 times.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    members = F.array_sort(F.array_distinct(F.col(sources_col)))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(size, F.lit(0)).cast("bigint").alias("size"), members.alias("sources"))
    rows = rows.withColumn("key", F.coalesce(F.to_json("sources"), F.lit("[]"))).checkpoint()
    found = rows.groupBy("key").agg(F.first("sources").alias("sources"), F.sum("size").alias("words"), F.count("*").alias("n")).collect()
    words = {tuple(r.sources or ()): r.words for r in found}
    names = sorted({s for p in words for s in p}, key=lambda s: (s is None, s or ""))
    sizes = {s: sum(w for p, w in words.items() if s in p) for s in names}
    targets = capped_shares(sizes, weigh(names), sum(words.values()))
    flow = route(words, targets)

    plan = []
    for r in found:
        wanted = flow[tuple(r.sources or ())]
        passes = min(int((wanted + 1e-6) // r.words), len(REPEAT_COSTS)) if r.words else 0
        plan.append((r.key, passes, wanted - passes * r.words, max(1, min(r.n // BUCKET, MAX_BUCKETS))))
    planned = docs.sparkSession.createDataFrame(plan, "key string, passes bigint, rest double, buckets bigint")
    place = F.xxhash64(F.lit(seed), "id")
    placed = rows.drop("sources").join(broadcast_if_small(planned), "key").withColumn("place", place).withColumn("bucket", F.pmod("place", "buckets"))
    sums = placed.groupBy("key", "bucket").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    dealt = placed.join(sums, ["key", "bucket"])
    split = (F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") > F.col("rest"))
    whole = dealt.where(~split).select("id", "size", "key", "passes", (F.col("before") + F.col("words") <= F.col("rest")).cast("bigint").alias("extra"))
    partly = dealt.where(split).groupBy("key", "bucket").applyInPandas(_first_fit, "id bigint, size bigint, key string, passes bigint, extra bigint")
    taken = F.col("size") * F.least(F.col("passes") + F.col("extra"), F.lit(len(REPEAT_COSTS)))
    return whole.union(partly).select(F.col("id").alias(id_col), "size", "key", taken.alias("taken")), sizes, targets
