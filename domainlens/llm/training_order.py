"""Token sequences written in training order: fixed-stride binary shards under a keyed permutation."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from domainlens.llm.shingles import mix64
from domainlens.llm.token_ids import PieceTokenizer
from domainlens.operators.common import ensure_checkpoint_dir

ROUNDS = 4
TEXTS_AT_ONCE = 256


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Slots of ``index`` under a permutation of 0 to ``size`` - 1 that ``key`` fixes.

    A Feistel network permutes the smallest even number of bits that holds
    ``size``; a result beyond it is permuted again until it falls within.
    """
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = mix64(np.arange(1, ROUNDS + 1, dtype=np.uint64) + mix64(np.array([key], dtype=np.uint64)))

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> shift, x & mask
        for k in keys:
            left, right = right, left ^ (mix64(right + k) & mask)
        return (left << shift) | right

    slots = once(np.asarray(index, dtype=np.uint64))
    while len(beyond := np.flatnonzero(slots >= np.uint64(size))):
        slots[beyond] = once(slots[beyond])
    return slots.astype(np.int64)


def _filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name below the cluster's shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid4().hex}"


def _sequences(tokenizer_path: str, length: int):
    """Cut a task's documents, each closed by id 0, into sequences of ``length`` ids; the last is filled up with 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize, task = PieceTokenizer(tokenizer_path, "<u2"), TaskContext.get().partitionId()
        stride, made, rest, holders = 2 * length, 0, b"", []

        def batch_of(rows: list[tuple[bytes, list[int]]]) -> pa.RecordBatch:
            nonlocal made
            numbers = range(made, made + len(rows))
            made += len(rows)
            columns = [pa.array([task] * len(rows), pa.int64()), pa.array(numbers, pa.int64()), pa.array([zlib.compress(r[0], 1) for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.list_(pa.int64()))]
            return pa.RecordBatch.from_arrays(columns, names=["task", "number", "ids", "doc_ids"])

        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                part, rows = whole.slice(at, TEXTS_AT_ONCE), []
                for doc, ids in zip(part.column(0).to_pylist(), tokenize(part.column(1).to_pylist())):
                    rest += ids + b"\0\0"
                    holders.append(doc)
                    cut = len(rest) - len(rest) % stride
                    for start in range(0, cut, stride):
                        rows.append((rest[start : start + stride], holders))
                        holders = [doc]
                    rest = rest[cut:]
                    holders = holders if rest else []
                yield batch_of(rows)
        if rest:
            yield batch_of([(rest.ljust(stride, b"\0"), holders)])

    return run


def write_training_order(docs: DataFrame, tokenizer_path: str, output_dir: str, length: int = 2048, per_shard: int = 8192, key: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write all documents as sequences of ``length`` 16-bit token ids, in an order that ``key`` fixes.

    Shard ``n`` (``shard-00000n.bin``) holds slots ``n * per_shard`` onwards,
    ``2 * length`` bytes each, so a reader finds any slot by arithmetic and can
    resume anywhere. Returns the manifest: ``slot``, ``shard``, ``offset`` in
    bytes, ``ids_crc32`` and ``doc_ids`` (documents with tokens there, in order).

    Sequences are first stored, compressed, in the shared folder: their number
    must be known before they get slots, and a repeated task must find the same
    ones. A shard is written under a name of its own and then renamed, so a
    repeated or doubled task leaves one whole file. Null and empty texts add a
    single closing id; an empty table writes nothing.
    """
    spark = docs.sparkSession
    staged = shared_folder(spark, "sequences")
    fed = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    fed.mapInArrow(_sequences(tokenizer_path, length), "task bigint, number bigint, ids binary, doc_ids array<bigint>").write.parquet(staged)
    sequences = spark.read.parquet(staged)
    tasks = sequences.groupBy("task").agg(F.count("*").alias("n")).checkpoint()
    total = tasks.agg(F.sum("n")).first()[0] or 0
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.select("task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))

    @F.pandas_udf("bigint")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(permuted(index.to_numpy(), total, key))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _filesystem(output_dir)
        store.create_dir(folder, recursive=True)
        shard, out, name, temporary = None, None, "", ""

        def finish() -> None:
            if out is not None:
                out.close()
                store.move(temporary, name)

        for batch in batches:
            sums = []
            for at, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if at // per_shard != shard:
                    finish()
                    shard = at // per_shard
                    name = f"{folder}/shard-{shard:06d}.bin"
                    temporary = f"{name}.{TaskContext.get().taskAttemptId()}"
                    out = store.open_output_stream(temporary)
                ids = zlib.decompress(packed)
                out.write(ids)
                sums.append(zlib.crc32(ids))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sums, pa.int64()), batch.column(2)], names=["slot", "ids_crc32", "doc_ids"])
        finish()

    placed = sequences.join(F.broadcast(tasks), "task").withColumn("slot", slot(F.col("first") + F.col("number")))
    shards = max(1, -(-total // per_shard))
    ordered = placed.withColumn("shard", F.floor(F.col("slot") / per_shard)).repartitionByRange(shards, "shard").sortWithinPartitions("slot")
    manifest = ordered.select("slot", "ids", "doc_ids").mapInArrow(write, "slot bigint, ids_crc32 bigint, doc_ids array<bigint>")
    return manifest.select("slot", F.floor(F.col("slot") / per_shard).alias("shard"), (F.col("slot") % per_shard * 2 * length).alias("offset"), "ids_crc32", "doc_ids").checkpoint()


def read_slots(output_dir: str, start: int, stop: int, length: int = 2048, per_shard: int = 8192) -> Iterator[np.ndarray]:
    """Sequences of slots ``start`` to ``stop`` - 1, read in order from the shards."""
    store, folder = _filesystem(output_dir)
    while start < stop:
        shard, at = divmod(start, per_shard)
        with store.open_input_file(f"{folder}/shard-{shard:06d}.bin") as file:
            file.seek(at * 2 * length)
            for _ in range(min(stop - start, per_shard - at)):
                yield np.frombuffer(file.read(2 * length), dtype="<u2")
                start += 1
