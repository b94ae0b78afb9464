"""Phrases whose words occur together far more often than apart, mined from stripes.

A stripe belongs to a prefix (no, one, two or three words) and counts the
words that follow it. It is kept as rows ``(lang, prefix, next, count)``: two
stripes merge by adding equal rows, which Spark does before and after its
shuffle, and the stripe of a very common prefix never has to fit into one
row. One table of stripes gives everything the scores need: a row is the
count of a phrase, the stripe of no words adds up to all words, and the
largest rows around a phrase say whether a longer phrase subsumes it.

Few phrases are frequent, and only those need their words. So phrases are first
counted by short hashes, level by level: a phrase can only be frequent if the
phrases inside it are. What may be frequent is sent to the tasks as a bit table
of fixed size, and one last pass counts just these phrases exactly, as stripes.
Phrases that share a hash or a bit with a frequent one are counted in vain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from domainlens.llm.shingles import mix64
from domainlens.operators.common import broadcast_if_small, ensure_checkpoint_dir

MAX_WORDS = 4
# Bits of the table of phrases that may be frequent (8 MB).
TABLE_BITS = 1 << 26
# Values of a phrase's hash: few enough to be short, many enough that frequent phrases hardly ever share one.
HASHES = 1 << 40
# Bytes of text that a task counts at a time; a longer text is counted alone.
SLICE_BYTES = 2 << 20

# What a byte does to words: 1 separates words, 2 also ends a piece of text.
_ROLE = np.zeros(256, dtype=np.uint8)
_ROLE[list(b" \t")] = 1
_ROLE[list(b".,;:!?\n\v\f\r")] = 2


def _phrase_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each place on, given the words' hashes."""
    count = max(0, len(words) - length + 1)
    total = np.full(count, length, dtype=np.uint64)
    for i in range(length):
        total = mix64(total + words[i : i + count])
    return (total & np.uint64(HASHES - 1)).astype(np.int64)


def _listed(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set."""
    bits = hashes & (TABLE_BITS - 1)
    return (table[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(bool)


def _word_hashes(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(np.asarray(words.to_pylist(), dtype=object), categorize=False)


def _split(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """All words of the texts in order, with the number of the piece and of the text that each stands in."""
    lowered = pc.cast(pc.ascii_lower(pc.fill_null(texts, "")), pa.large_binary())
    _, offsets, data = lowered.buffers()
    begins = np.frombuffer(offsets, dtype=np.int64)[lowered.offset : lowered.offset + len(lowered) + 1]
    first, last = int(begins[0]), int(begins[-1])
    chars = np.frombuffer(data, dtype=np.uint8)[first:last] if last > first else np.zeros(0, dtype=np.uint8)
    begins = begins - first
    role = _ROLE[chars]
    inside = role == 0
    # Whether a word may go on from one byte to the next.
    joined = inside[:-1] & inside[1:]
    edges = begins[(begins > 0) & (begins < len(chars))]
    joined[edges - 1] = False
    ends = inside.copy()
    ends[:-1] &= ~joined
    inside[1:] &= ~joined
    starts, ends = np.flatnonzero(inside), np.flatnonzero(ends)
    owner = np.searchsorted(begins, starts, side="right") - 1
    pieces = np.searchsorted(np.flatnonzero(role == 2), starts) + owner
    places = np.zeros(len(starts) + 1, dtype=np.int64)
    np.cumsum(ends - starts + 1, out=places[1:])
    kept = chars[role == 0]
    words = pa.Array.from_buffers(pa.large_utf8(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(kept)])
    return words.dictionary_encode(), pieces, owner


class Words:
    """The words of some texts, with the places where a phrase may begin."""

    def __init__(self, texts: pa.Array):
        words, self.pieces, self.owner = _split(texts)
        self.vocabulary = words.dictionary
        self.codes = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        self.hashes = _word_hashes(self.vocabulary)[self.codes] if len(words) else np.zeros(0, dtype=np.uint64)

    def places(self, length: int) -> np.ndarray:
        """Where ``length`` words follow each other within a piece."""
        count = max(0, len(self.codes) - length + 1)
        return np.flatnonzero(self.pieces[:count] == self.pieces[length - 1 :])

    def hashed(self, length: int, table: np.ndarray | None) -> pa.RecordBatch:
        """How often each hash of ``length`` words occurs whose first and last ``length - 1`` words are in ``table``."""
        at = self.places(length)
        if table is not None:
            may = _listed(table, _phrase_hashes(self.hashes, length - 1))
            at = at[may[at] & may[at + 1]]
        hashes, counts = np.unique(_phrase_hashes(self.hashes, length)[at], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(counts.astype(np.int64))], ["hash", "count"])

    def stripes(self, langs: pa.Array, length: int, table: np.ndarray) -> pa.RecordBatch:
        """The stripes of prefixes of ``length - 1`` words, of those phrases that are in ``table``."""
        at = self.places(length)
        at = at[_listed(table, _phrase_hashes(self.hashes, length))[at]]
        langs = langs.dictionary_encode()
        codes = langs.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        keys = codes[self.owner[at]]
        for i in range(length):
            # Renumbered at each step, so that keys of any length stay exact.
            keys = np.unique(keys, return_inverse=True)[1] * len(self.vocabulary) + self.codes[at + i]
        _, firsts, counts = np.unique(keys, return_index=True, return_counts=True)
        at = at[firsts]
        parts = [pc.cast(self.vocabulary.take(pa.array(self.codes[at + i])), pa.string()) for i in range(length)]
        prefix = pc.binary_join_element_wise(*parts[:-1], " ") if length > 1 else pa.array([""] * len(at), pa.string())
        lang = langs.dictionary.take(pa.array(codes[self.owner[at]]))
        return _rows(lang, prefix, parts[-1], counts)

    def totals(self, langs: pa.Array) -> pa.RecordBatch:
        """All words of each language, as a row without words."""
        counted = langs.take(pa.array(self.owner)).value_counts()
        none = pa.array([""] * len(counted), pa.string())
        return _rows(counted.field("values"), none, none, counted.field("counts").to_numpy())


def _rows(lang: pa.Array, prefix: pa.Array, following: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([lang, prefix, following, pa.array(counts.astype(np.int64))], ["lang", "prefix", "next", "count"])


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        done = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, done + SLICE_BYTES, side="right")))
        yield batch.slice(start, end - start)
        start = end


def count_hashes(texts: DataFrame, length: int, table: np.ndarray | None) -> DataFrame:
    """``hash`` and ``count`` of all phrases of ``length`` words made of shorter ones in ``table``."""
    shared = texts.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                yield Words(part.column("text")).hashed(length, shared.value)

    return texts.select("text").mapInArrow(run, "hash bigint, count bigint").groupBy("hash").agg(F.sum("count").alias("count"))


def bit_table(hashes: DataFrame) -> np.ndarray:
    """Packed bits that say which hashes there are, of the same size whatever their number."""
    bit = F.col("hash").bitwiseAND(F.lit(TABLE_BITS - 1))
    bits = hashes.select(F.shiftright(bit, 5).alias("block"), F.expr("shiftleft(1L, int(hash & 31))").alias("bits"))
    blocks = bits.groupBy("block").agg(F.bit_or("bits").alias("bits")).toPandas()
    table = np.zeros(TABLE_BITS // 32, dtype="<u4")
    table[blocks["block"].to_numpy(dtype=np.int64)] = blocks["bits"].to_numpy(dtype=np.int64)
    return table.view(np.uint8)


def count_stripes(texts: DataFrame, tables: list[np.ndarray]) -> DataFrame:
    """Stripes of the phrases in ``tables``, one table for each length: ``lang``, ``prefix``, ``next``, ``count``.

    A row without words counts all words of its language.
    """
    shared = texts.sparkSession.sparkContext.broadcast(tables)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                words = Words(part.column("text"))
                yield words.totals(part.column("lang"))
                for length, table in enumerate(shared.value, 1):
                    yield words.stripes(part.column("lang"), length, table)

    counted = texts.select("lang", "text").mapInArrow(run, "lang string, prefix string, next string, count bigint")
    return counted.groupBy("lang", "prefix", "next").agg(F.sum("count").alias("count"))


def phrase():
    """The words of a stripe row, joined by spaces."""
    return F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next"))


def _exact(column: str):
    return F.col(column).cast("decimal(20,0)")


def collocations(docs: DataFrame, min_count: int = 30, subsumed_percent: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of two to four words per language, best first.

    ``docs`` needs ``text`` and ``lang``; further columns are ignored. A-Z
    counts as a-z. Phrases lie within pieces of text, which end at ``.,;:!?``
    and line ends. A phrase counts with ``min_count`` occurrences, overlapping
    ones included. Its score is ``floor(2000000 * a / (l + r))`` for ``a`` of
    the phrase and ``l`` and ``r`` of its two parts, at the cut that gives the
    lowest score (of equal ones the first). A phrase inside a longer frequent
    one that has ``subsumed_percent`` of its occurrences or more is left out.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n``
    (all words of the language) and ``score``. Ties go to the higher ``a``,
    then to the phrase that comes first by its bytes. A null language is
    ``und``; null and empty texts have no words; repeated rows count each time;
    an empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    tables: list[np.ndarray] = []
    for length in range(1, MAX_WORDS + 1):
        tables.append(bit_table(count_hashes(texts, length, tables[-1] if tables else None).where(F.col("count") >= min_count)))
    stripes = count_stripes(texts, tables).where((F.col("count") >= min_count) | (F.col("next") == "")).checkpoint()
    totals = stripes.where("next = ''").select("lang", F.col("count").alias("n"))
    stripes = stripes.where("next <> ''")
    counted = stripes.select("lang", phrase().alias("phrase"), "prefix", F.col("count").alias("a"))
    frequent = counted.drop("prefix")
    long = counted.where("prefix <> ''")
    # Every longer phrase around a phrase also holds one with a single further word, which is as frequent at least.
    rest = F.expr("substr(phrase, instr(phrase, ' ') + 1)")
    around = long.select("lang", F.explode(F.array("prefix", rest)).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longest"))
    around = around.where(F.instr("phrase", " ") > 0)
    free = long.drop("prefix").join(around, ["lang", "phrase"], "left")
    free = free.where(F.col("longest").isNull() | (_exact("longest") * 100 < _exact("a") * subsumed_percent)).drop("longest")
    cuts = free.withColumn("words", F.split("phrase", " ")).withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.withColumns({"first": F.array_join(F.slice("words", F.lit(1), F.col("cut")), " "), "last": F.array_join(F.expr("slice(words, cut + 1, size(words))"), " ")})
    known = broadcast_if_small(frequent)
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("last"), F.col("a").alias("r")), ["lang", "last"])
    scored = cuts.withColumn("score", F.expr("(cast(a as decimal(20,0)) * 2000000) div (cast(l as decimal(20,0)) + r)"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("low")).select("lang", "phrase", "a", "low.l", "low.r", "low.score")
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
    named = ranked.join(broadcast_if_small(totals), "lang")
    return named.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("bigint").alias("score"))
