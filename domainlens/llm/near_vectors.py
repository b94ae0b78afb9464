"""Near-duplicate vectors: E8 lattice hashing with neighbouring cells, and exact cosines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domainlens.llm.linking import join_groups, linked_groups
from domainlens.llm.shingles import mix64
from domainlens.operators.common import ensure_checkpoint_dir

# Each table hashes a vector by two lattice points, of 8 random projections each.
TABLES, POINTS = 16, 2
# Spread of each projected coordinate, in units of the lattice; a smaller one makes cells larger: more is found, at more cost.
SCALE = 0.42
# Vectors compared with each other by one task.
BLOCK = 1024


def decode_d8(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest points of D8 (integers with an even sum) to the rows of ``x``, the second nearest found, and the squared distance."""
    near = np.rint(x)
    error = x - near
    order = np.argsort(-np.abs(error), axis=1)
    rows = np.arange(len(x))
    step = np.where(error >= 0, 1.0, -1.0)
    odd = near.sum(axis=1) % 2 != 0
    first, second = near.copy(), near.copy()
    one, two = order[:, 0], order[:, 1]
    first[rows[odd], one[odd]] += step[rows[odd], one[odd]]
    # An odd sum is mended at the worst coordinate, next best at the second worst; an even one stays, next best changes both.
    second[rows, two] += step[rows, two]
    second[rows[~odd], one[~odd]] += step[rows[~odd], one[~odd]]
    return first, second, ((x - first) ** 2).sum(axis=1)


def decode_e8(x: np.ndarray) -> np.ndarray:
    """The nearest E8 point to each row and three neighbouring ones, doubled to integers; shape (rows, 4, 8).

    E8 is D8 together with D8 moved by one half in every coordinate.
    """
    whole, whole_next, near_whole = decode_d8(x)
    half, half_next, near_half = decode_d8(x - 0.5)
    points = np.stack([whole, half + 0.5, whole_next, half_next + 0.5], axis=1) * 2
    swap = near_half < near_whole
    points[swap] = points[swap][:, [1, 0, 3, 2]]
    return points.astype(np.int64)


class LatticeHasher:
    """Cell keys of unit vectors: for every table the own cell and the cells next to it at either lattice point."""

    def __init__(self, dimensions: int, seed: int = 7):
        random = np.random.default_rng(seed)
        self.planes = random.standard_normal((dimensions, TABLES * POINTS * 8)) * SCALE
        self.mixers = mix64(np.arange(1, 9, dtype=np.uint64)) | np.uint64(1)

    def __call__(self, unit: np.ndarray, labels: np.ndarray) -> np.ndarray:
        points = decode_e8((unit @ self.planes).reshape(-1, 8)).view(np.uint64)
        cells = mix64((points * self.mixers).sum(axis=2, dtype=np.uint64)).reshape(len(unit), TABLES, POINTS, 4)
        tables = mix64(np.arange(TABLES, dtype=np.uint64) + np.uint64(1000))[None, :, None] + mix64(labels.astype(np.uint64))[:, None, None]
        first, second = cells[:, :, 0], cells[:, :, 1] * np.uint64(3)
        keys = np.concatenate([first[:, :, :2] + second[:, :, :1], first[:, :, :1] + second[:, :, 1:2]], axis=2)
        return mix64(keys + tables).reshape(len(unit), -1).view(np.int64)


def _matrix(column: pa.Array) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashers: dict[int, LatticeHasher] = {}
    for batch in batches:
        lengths = batch.column(2).value_lengths().to_numpy(zero_copy_only=False)
        for size in np.unique(lengths):
            rows = batch.filter(pa.array(lengths == size))
            hasher = hashers.setdefault(int(size), LatticeHasher(int(size)))
            keys = hasher(_matrix(rows.column(2)), rows.column(1).to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(list(keys), pa.list_(pa.int64()))], names=["id", "keys"])


def _cosines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            cosine = np.einsum("ij,ij->i", _matrix(batch.column(2)), _matrix(batch.column(3)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(cosine)], names=["a", "b", "cosine"])


def near_vectors(vectors: DataFrame, cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine, in double precision, is ``cosine`` or more.

    Returns one row per input row: the id, ``n_links`` (other vectors linked to
    it directly), ``component_id`` (smallest id reachable, itself included) and
    ``kept`` (whether it is that one). Rows with a null label, and vectors that
    are null, empty, zero or hold a null or non-finite component, link with
    nothing; only vectors of equal length are compared. Rows that repeat an id
    count as one item that has the links of all of them. Ids are whole numbers.

    Equal vectors are merged first and counted by their number. Cells of the
    lattice give candidates, of which linked groups are built; the links inside
    a group are then counted in blocks, and never written out.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    doubles = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"), doubles.alias("raw"))
    # Scaling by the largest component first keeps the norm of huge and tiny vectors finite.
    top = F.array_max(F.transform("raw", lambda x: F.abs(x)))
    finite = F.coalesce(~F.exists("raw", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & (top > 0), F.lit(False))
    rows = rows.withColumn("raw", F.when(finite & F.col("label").isNotNull() & F.col("id").isNotNull(), F.transform("raw", lambda x: x / top)))
    norm = F.sqrt(F.aggregate("raw", F.lit(0.0), lambda total, x: total + x * x))
    rows = rows.withColumn("norm", norm).withColumn("unit", F.transform("raw", lambda x: x / F.col("norm")))
    rows = rows.withColumns({"tag_1": F.xxhash64("label", "unit"), "tag_2": F.xxhash64("unit", "label")}).drop("raw", "norm").checkpoint()
    usable = rows.where("unit is not null")
    firsts = usable.groupBy("tag_1", "tag_2").agg(F.min("id").alias("first"), F.count("*").alias("copies")).checkpoint()
    alone = rows.where("unit is null").select("id", F.lit(False).alias("usable"))
    members = join_groups(usable.select("id", "tag_1", "tag_2", F.lit(True).alias("usable")), firsts, ["tag_1", "tag_2"], "copies")
    members = members.unionByName(alone, allowMissingColumns=True).checkpoint()
    chosen = usable.join(firsts, ["tag_1", "tag_2"]).where("id = first").dropDuplicates(["tag_1", "tag_2"]).select("id", "label", "unit", "copies").checkpoint()
    buckets = chosen.select("id", "label", "unit").mapInArrow(_cells, "id bigint, keys array<bigint>").select(F.explode("keys").alias("key"), "id").distinct()

    def confirm(pairs: DataFrame) -> DataFrame:
        left = chosen.select(F.col("id").alias("a"), F.col("unit").alias("_l"))
        right = chosen.select(F.col("id").alias("b"), F.col("unit").alias("_r"))
        both = pairs.join(left, "a").join(right, "b").where(F.size("_l") == F.size("_r")).select("a", "b", "_l", "_r")
        return both.mapInArrow(_cosines, "a bigint, b bigint, cosine double").where(F.col("cosine") >= cosine).select("a", "b")

    def linked(one: np.ndarray, other: np.ndarray) -> np.ndarray:
        if len({*map(len, one), *map(len, other)}) == 1:
            return np.stack(one) @ np.stack(other).T >= cosine
        return np.array([[len(x) == len(y) and x @ y >= cosine for y in other] for x in one])

    units = lambda ids: chosen.join(ids, "id", "left_semi").select("id", F.col("unit").alias("payload"))
    groups = linked_groups(buckets, confirm, units, linked).checkpoint()

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        unit, copies, part = np.stack(rows["unit"]), rows["copies"].to_numpy(), rows["part"].to_numpy()
        linked = unit @ unit.T >= cosine
        if rows["one"][0] != rows["other"][0]:
            linked &= part[:, None] != part[None]
        else:
            np.fill_diagonal(linked, False)
        return pd.DataFrame({"id": rows["id"], "n": linked @ copies})

    parts = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    dealt = groups.join(parts, "component").join(chosen, "id").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    dealt = dealt.withColumn("with", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    dealt = dealt.withColumns({"one": F.least("part", "with"), "other": F.greatest("part", "with")}).select("component", "one", "other", "part", "id", "unit", "copies")
    links = dealt.groupBy("component", "one", "other").applyInPandas(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))

    links = groups.join(links, "id", "left").select(F.col("id").alias("first"), "component", "n")
    n_links = F.when(F.col("usable"), F.coalesce("n", F.lit(0)) + F.col("copies") - 1).otherwise(0)
    return (
        members.join(links, "first", "left")
        .select(F.col("id").alias(id_col), n_links.cast("bigint").alias("n_links"), F.coalesce("component", "first", "id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )
