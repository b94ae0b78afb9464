"""Packing token sequences: best fit, then a local search that empties bins by moves and exchanges."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domainlens.llm.token_ids import PieceTokenizer
from domainlens.operators.common import ensure_checkpoint_dir
from domainlens.session import small_python_batches

# Pieces packed together by one task.
GROUP = 10_000
# Texts tokenized at a time, so that a batch of long texts stays small in memory.
TEXTS_AT_ONCE = 256


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token pieces of every whole text: its ids and a closing id 0, cut only beyond ``capacity``.

    Returns id, ``piece``, ``start``, ``length`` and ``ids_crc32``. A null or
    empty text is one piece that holds the closing id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = PieceTokenizer(tokenizer_path)
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                out: list[tuple] = []
                for key, ids in zip(batch.column(0).to_pylist(), tokenize(batch.column(1).to_pylist())):
                    ids += b"\0\0\0\0"
                    for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                        part = ids[4 * start : 4 * (start + capacity)]
                        out.append((key, piece, start, len(part) // 4, zlib.crc32(part)))
                columns = list(zip(*out)) if out else [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), *[pa.int64()] * 3))], names=["id", "piece", "start", "length", "ids_crc32"])

    small_python_batches(docs.sparkSession)
    fed = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return fed.mapInArrow(run, "id bigint, piece int, start bigint, length bigint, ids_crc32 bigint").withColumnRenamed("id", id_col)


class Search:
    """Local search that empties bins: each change passes tokens from one bin to a fuller one.

    An item moves, or changes places with one or two smaller ones that together
    leave enough room. Partners are looked for in all bins at once, by arrays of
    the sizes of all single items and of all pairs within a bin.
    """

    def __init__(self, bins: list[list[int]], sizes: list[int], capacity: int):
        self.bins, self.sizes = bins, sizes
        self.free = np.array([capacity - sum(sizes[i] for i in items) for items in bins], dtype=np.int32)
        self.capacity = capacity
        parts = [self._partners(b) for b in range(len(bins))]
        self.size, self.bin, self.first, self.second = (np.concatenate(columns) for columns in zip(*parts))

    def _partners(self, b: int) -> list[np.ndarray]:
        """What bin ``b`` can give back: total size, bin, item and second item of nothing (for a move), each item and each pair."""
        items = np.array(self.bins[b] if self.free[b] else [], dtype=np.int32)
        own = np.array([self.sizes[i] for i in items], dtype=np.int32)
        left, right = np.triu_indices(len(items), 1)
        none, nothing = np.full(len(items), -1, dtype=np.int32), np.zeros(min(len(items), 1), dtype=np.int32)
        size = np.concatenate([nothing, own, own[left] + own[right]])
        return [size, np.full(len(size), b, dtype=np.int32), np.concatenate([nothing - 1, items, items[left]]), np.concatenate([nothing - 1, none, items[right]])]

    def relieve(self, source: int) -> bool:
        """Make the change that takes most tokens out of ``source``, if there is any."""
        room = np.where(self.free <= self.free[source], self.free, -1)
        room[source] = -1
        limit = self.size + room[self.bin]
        best = (0, -1, -1)
        for size, item in {self.sizes[i]: i for i in self.bins[source]}.items():
            gain = np.where(limit >= size, size - self.size, 0)
            at = int(gain.argmax()) if len(gain) else -1
            if at >= 0 and gain[at] > best[0]:
                best = (int(gain[at]), item, at)
        gain, item, at = best
        if not gain:
            return False
        target, swapped = int(self.bin[at]), [int(i) for i in (self.first[at], self.second[at]) if i >= 0]
        self.bins[source] = [i for i in self.bins[source] if i != item] + swapped
        self.bins[target] = [i for i in self.bins[target] if i not in swapped] + [item]
        self.free[source] += gain
        self.free[target] -= gain
        kept = (self.bin != source) & (self.bin != target)
        new = zip((self.size, self.bin, self.first, self.second), self._partners(source), self._partners(target))
        self.size, self.bin, self.first, self.second = (np.concatenate([old[kept], *parts]) for old, *parts in new)
        return True

    def run(self, changes: int) -> None:
        """Relieve bins, emptiest first, until the total needs every bin left or no bin can be relieved, at most ``changes`` times."""
        spare = np.count_nonzero(self.free < self.capacity) + sum(self.sizes) // -self.capacity
        changed = True
        while changed:
            changed = False
            for source in np.argsort(-self.free, kind="stable").tolist():
                while spare and changes and self.bins[source] and self.relieve(source):
                    changed, changes = True, changes - 1
                    spare -= not self.bins[source]
                if not spare or not changes:
                    return


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Items in falling size, each in the fullest bin that still takes it, else in a new one."""
    bins: list[list[int]] = []
    at: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by free space
    some = 0  # bit f is set when a bin has f free
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size = sizes[item]
        if fits := some >> size:
            free = size + (fits & -fits).bit_length() - 1
            b = at[free].pop()
            if not at[free]:
                some &= ~(1 << free)
        else:
            b, free = len(bins), capacity
            bins.append([])
        bins[b].append(item)
        at[free - size].append(b)
        some |= 1 << free - size
    return bins


def pack(sizes: list[int], capacity: int) -> list[list[int]]:
    """Items of each bin, in as few bins as best fit and local search reach.

    The search ends when the total needs every bin left, when no bin can pass
    tokens to a fuller one, or after as many changes as there are items.
    """
    bins = best_fit(sizes, capacity)
    if len(bins) > -(-sum(sizes) // capacity):
        Search(bins, sizes, capacity).run(len(sizes))
    return [items for items in bins if items]


def pack_pieces(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens; sequences have no gaps.

    Pieces are dealt at random into groups of about ``GROUP``, each packed by
    one task, which costs at most about one open sequence per group. Full
    pieces are sequences of their own. The input is checkpointed, since its
    rows are counted before they are packed.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    names = pieces.columns
    pieces = pieces.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    groups = -(-pieces.where(F.col(length_col) < capacity).count() // GROUP) or 1
    full = pieces.where(F.col(length_col) == capacity).withColumns({"sequence_id": -1 - F.col("_row"), "offset": F.lit(0).cast("bigint")})
    rest = pieces.where(F.col(length_col) < capacity).withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_row", ignore_index=True)
        sizes = rows[length_col].tolist()
        sequence, offset = [0] * len(sizes), [0] * len(sizes)
        for b, items in enumerate(pack(sizes, capacity)):
            at = 0
            for i in items:
                sequence[i], offset[i] = (int(rows["_group"][0]) << 32) + b, at
                at += sizes[i]
        return rows.drop(columns=["_group", "_row"]).assign(sequence_id=sequence, offset=offset)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name != "_row")
    packed = rest.groupBy("_group").applyInPandas(run, f"{fields}, sequence_id bigint, offset bigint")
    return full.select(*names, "sequence_id", "offset").union(packed.select(*names, "sequence_id", "offset"))
