"""Near-duplicate documents: banded MinHash candidates, odd-sketch filter, exact check on full shingle sets."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domainlens.llm.linking import join_groups, linked_groups
from domainlens.llm.shingles import Shingler, mix64
from domainlens.operators.common import ensure_checkpoint_dir, fits_broadcast

# 30 bands of 5 samples miss a pair at similarity 0.8 about once in 150,000 pairs.
BANDS, ROWS = 30, 5
SKETCH_BITS = 512
# Most document ids sent to every executor to pick their texts (about 16 MB); more go through a shuffle join.
PICKED_MAX = 1_000_000


class Signer:
    """MinHash samples of a shingle set, as one key per band and an odd sketch.

    The odd sketch is a bitmap in which every sample flips one bit. Two sketches
    differ in few bits when most samples agree, which tells high similarities
    apart better than the samples' band keys do.
    """

    def __init__(self) -> None:
        count = BANDS * ROWS
        seeds = mix64(np.arange(1, 2 * count + 1, dtype=np.uint64))
        self.factors = (seeds[:count] >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)
        self.offsets = (seeds[count:] >> np.uint64(32)).astype(np.uint32)[:, None]
        self.salts = mix64(np.arange(count, dtype=np.uint64) + np.uint64(7919))

    def __call__(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        lows = np.full(len(self.salts), np.iinfo(np.uint32).max, dtype=np.uint32)
        for at in range(0, len(short), 4096):
            lows = np.minimum(lows, (self.factors * short[at : at + 4096] + self.offsets).min(axis=1))
        samples = mix64(self.salts ^ lows)
        keys = mix64(samples.reshape(BANDS, ROWS).sum(axis=1, dtype=np.uint64))
        flips = np.bincount((samples % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
        return keys.view(np.int64), np.packbits(flips.astype(np.uint8)).view(np.int64)


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, signer = Shingler(width), Signer()
        for batch in batches:
            sizes, tags, keys, sketches = [], [], [], []
            for raw in batch.column(1).cast(pa.binary()).to_pylist():
                shingles = shingler(raw)
                sizes.append(len(shingles))
                # Two independent sums name the set, so that equal sets are grouped before any comparison.
                tags.append((shingles.sum(dtype=np.uint64), mix64(shingles + np.uint64(1)).sum(dtype=np.uint64)))
                bands, sketch = signer(shingles) if len(shingles) else (np.zeros(0, np.int64), np.zeros(0, np.int64))
                keys.append(bands)
                sketches.append(sketch)
            tag = np.array(tags, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(tag[:, 0]), pa.array(tag[:, 1])]
            columns += [pa.array(x, pa.list_(pa.int64())) for x in (keys, sketches)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_shingles", "tag_1", "tag_2", "bands", "sketch"])

    return run


def _shingle_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(width)
        for batch in batches:
            sets = [shingler(raw).view(np.int64) for raw in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["id", "payload"])

    return run


def _sets_linked(similarity_pct: int):
    """Which sets of one array are similar to which of another, by counting their common shingles."""

    def run(one: np.ndarray, other: np.ndarray) -> np.ndarray:
        sizes = np.array([len(s) for s in other])
        held = np.concatenate(list(other))
        order = np.argsort(held, kind="stable")
        held, holder = held[order], np.repeat(np.arange(len(sizes)), sizes)[order]
        rows = []
        for shingles in one:
            first, last = np.searchsorted(held, shingles, "left"), np.searchsorted(held, shingles, "right")
            counts = last - first
            places = np.arange(counts.sum()) + np.repeat(first - (np.cumsum(counts) - counts), counts)
            both = np.bincount(holder[places], minlength=len(sizes))
            rows.append(100 * both >= similarity_pct * (len(shingles) + sizes - both))
        return np.array(rows)

    return run


def most_unlike_bits(similarity: float) -> int:
    """How many bits the odd sketches of a pair at ``similarity`` can differ in.

    A pair at similarity J disagrees in a binomial number of samples around
    (1 - J) of them; each disagreement flips two bits, some of which cancel.
    The bound allows five standard deviations, so that links are not lost here.
    """
    samples = BANDS * ROWS
    unlike = samples * (1 - similarity) + 5 * math.sqrt(samples * similarity * (1 - similarity))
    return int(SKETCH_BITS / 2 * (1 - math.exp(-4 * unlike / SKETCH_BITS)) + 10)


def sketches_near(one: Column, other: Column, similarity: float) -> Column:
    """Whether a pair with these odd sketches may be similar."""
    words = [F.bit_count(F.get(one, F.lit(i)).bitwiseXOR(F.get(other, F.lit(i)))) for i in range(SKETCH_BITS // 64)]
    return sum(words[1:], words[0]) <= most_unlike_bits(similarity)


def _sketches_matched(similarity: float):
    """Which odd sketches of one array may belong to a set similar to which of another."""
    most = most_unlike_bits(similarity)

    def run(one: np.ndarray, other: np.ndarray) -> np.ndarray:
        one, other = np.stack(one), np.stack(other)
        unlike = np.zeros((len(one), len(other)), dtype=np.uint16)
        for word in range(one.shape[1]):
            unlike += np.bitwise_count((one[:, None, word] ^ other[None, :, word]).view(np.uint64))
        return unlike <= most

    return run


def near_duplicates(docs: DataFrame, similarity_pct: int = 80, width: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of ``similarity_pct`` % or more.

    Returns one row per input row: the id, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id reachable over links, itself included) and
    ``kept`` (whether it is that document). Texts that are null or hold no word
    have an empty set and link with nothing. Rows that repeat an id count as
    one document that has all their texts; a row with a null id stays alone
    with a null component and is kept. Other columns are ignored.

    Equal sets are grouped first, whatever their number. One document of each
    goes on to the banded MinHash buckets (see ``linked_groups``); pairs whose
    odd sketches are near are confirmed on their full sets, whole texts always.
    Ids are whole numbers.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    signed = docs.mapInArrow(_signatures(width), "id bigint, n_shingles bigint, tag_1 bigint, tag_2 bigint, bands array<bigint>, sketch array<bigint>").checkpoint()
    filled = signed.where("n_shingles > 0 and id is not null")
    sets = filled.groupBy("tag_1", "tag_2").agg(F.min("id").alias("first"), F.count("*").alias("copies")).checkpoint()
    alone = signed.where("n_shingles = 0 or id is null")
    members = join_groups(filled, sets, ["tag_1", "tag_2"], "copies").unionByName(alone, allowMissingColumns=True).drop("bands", "sketch").checkpoint()
    firsts = members.where("id = first").select("id", "tag_1", "tag_2").distinct()
    # Read by every step below, so it is made once.
    chosen = filled.join(firsts, ["id", "tag_1", "tag_2"], "left_semi").select("id", "bands", "sketch").checkpoint()
    buckets = chosen.select(F.explode("bands").alias("key"), "id")

    def shingles_of(ids: DataFrame) -> DataFrame:
        ids = F.broadcast(ids) if fits_broadcast(ids, PICKED_MAX) else ids
        return docs.join(ids, "id", "left_semi").mapInArrow(_shingle_sets(width), "id bigint, payload array<bigint>")

    def confirm(pairs: DataFrame) -> DataFrame:
        left, right = (chosen.select(F.col("id").alias(side), F.col("sketch").alias(f"_{side}")) for side in "ab")
        near = pairs.join(left, "a").join(right, "b").where(sketches_near(F.col("_a"), F.col("_b"), similarity_pct / 100)).select("a", "b").checkpoint()
        full = shingles_of(near.select(F.col("a").alias("id")).union(near.select("b")).distinct())
        left, right = (full.select(F.col("id").alias(side), F.col("payload").alias(f"_{side}")) for side in "ab")
        both = F.size(F.array_intersect("_a", "_b"))
        return near.join(left, "a").join(right, "b").where(100 * both >= similarity_pct * (F.size("_a") + F.size("_b") - both)).select("a", "b")

    sketches_of = lambda ids: chosen.join(ids, "id", "left_semi").select("id", F.col("sketch").alias("payload"))
    groups = linked_groups(buckets, confirm, shingles_of, _sets_linked(similarity_pct), sketches_of, _sketches_matched(similarity_pct / 100))
    groups = groups.withColumnRenamed("id", "first")
    component = F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.coalesce("component", "first")).otherwise(F.col("id"))
    return (
        members.join(groups, "first", "left")
        .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )
