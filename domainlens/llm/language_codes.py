"""Language identification with error-correcting output codes over byte n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domainlens.operators.common import unused_names

FEATURES = 2048
# Most labelled texts that the classifiers are fitted on, over all languages together.
MAX_FIT_TEXTS = 1200
RIDGE = 0.1
# A text is ambiguous when the two nearest codewords are this close in mean loss.
MIN_MARGIN = 0.05
# A text is in none of the languages when even the nearest codeword has a higher mean loss; votes of zero lose 1.
MAX_LOSS = 0.9
UNKNOWN = "und"


class Grams:
    """Hashed counts of the two- and three-byte runs of a text's letters, as a unit vector."""

    def __init__(self) -> None:
        # ASCII other than letters becomes a space; bytes of other scripts and accents stay.
        self.table = np.array([c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256)], dtype=np.uint32)

    def __call__(self, raw: bytes | None) -> np.ndarray:
        chars = self.table[np.frombuffer(b" " + (raw or b"").decode("utf-8", "replace").lower().encode() + b" ", dtype=np.uint8)]
        chars = chars[np.concatenate(([True], (chars[1:] != 32) | (chars[:-1] != 32)))]
        pairs = chars[:-1] * np.uint32(0x9E3779B1) + chars[1:] * np.uint32(0x85EBCA77)
        triples = pairs[:-1] + chars[2:] * np.uint32(0xC2B2AE3D) + np.uint32(0x27D4EB2F)
        mixed = np.concatenate((pairs, triples))
        mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        counts = np.sqrt(np.bincount(mixed >> np.uint32(21), minlength=FEATURES)).astype(np.float32)
        return counts / max(float(np.linalg.norm(counts)), 1e-9)


@dataclass
class LanguageModel:
    """Languages, their codewords (one row of +1 and -1 each), and one linear classifier per bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Nearest codeword, its score, whether the choice is ambiguous, and whether no codeword is near, for each feature row."""
        votes = np.clip(rows @ self.weights, -1.5, 1.5)
        losses = (np.exp(-votes[:, None, :] * self.codes[None]) * self.trust).sum(axis=2)
        best = losses.argmin(axis=1)
        odds = np.exp(-8 * (losses - losses.min(axis=1, keepdims=True)))
        ranked = np.sort(losses, axis=1)
        close = ranked[:, 1] - ranked[:, 0] < MIN_MARGIN if losses.shape[1] > 1 else np.zeros(len(rows), bool)
        return best, 1 / odds.sum(axis=1), close, ranked[:, 0] > MAX_LOSS


def codewords(count: int) -> np.ndarray:
    """Rows 1 to ``count`` of a Hadamard matrix without its constant columns: any two differ in half their bits."""
    size = 8
    while size <= count:
        size *= 2
    parity = np.array([[bin(i & j).count("1") & 1 for j in range(1, size)] for i in range(1, count + 1)], dtype=int).reshape(count, -1)
    signs = 1 - 2 * parity
    varied = np.ptp(signs, axis=0) > 0 if count > 1 else np.ones(signs.shape[1], bool)
    return signs[:, varied].astype(np.float32)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    grams = Grams()
    for batch in batches:
        rows = [grams(raw).tobytes() for raw in batch.column(2).cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(rows, pa.binary())], names=["lang", "place", "grams"])


def fit_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", max_texts: int = MAX_FIT_TEXTS) -> LanguageModel | None:
    """Fit on at most ``max_texts`` whole labelled texts, as many of each language, drawn by a hash of the id.

    Rows without a language or a letter are left out; with none left there is no
    model. Only the gram counts of drawn texts reach the driver.
    """
    counts = {r[0]: r[1] for r in labelled.where(F.col(lang_col).isNotNull()).groupBy(lang_col).count().collect()}
    if not counts:
        return None
    each = max(1, max_texts // len(counts))
    place = F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(1 << 40))
    # About half as many again as wanted, so that the exact cut below has enough without sorting a language.
    limits = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, int(min(1.0, (1.5 * each + 50) / n) * (1 << 40)))])
    drawn = labelled.where((place < limits[F.col(lang_col)]) & F.col(text_col).rlike(r"\p{L}"))
    rows = drawn.select(F.col(lang_col).alias("lang"), place.alias("place"), F.col(text_col).alias("text"))
    table = rows.mapInArrow(_features, "lang string, place bigint, grams binary").toPandas()
    table = table.sort_values(["lang", "place", "grams"]).groupby("lang").head(each)
    if table.empty:
        return None
    x = np.frombuffer(b"".join(table["grams"]), dtype=np.float32).reshape(len(table), FEATURES).astype(np.float64)
    languages = sorted(set(table["lang"]))
    codes = codewords(len(languages))
    targets = codes[table["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy()]
    kernel = x @ x.T
    kernel[np.diag_indices_from(kernel)] += RIDGE
    weights = x.T @ np.linalg.solve(kernel, targets)
    trust = np.maximum(((x @ weights) * targets > 0).mean(axis=0) - 0.5, 0.01)
    return LanguageModel(languages, codes, weights.astype(np.float32), (trust / trust.sum()).astype(np.float32))


def detect_languages(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1), ``ambiguous`` and ``rejected`` to every row, from its whole text alone.

    A text that is null or has no letter gets ``und`` with score 0, as does
    every text when there is no model. ``rejected`` tells texts without a letter
    and texts unlike all languages of the model; without a model only the
    former. Existing columns of those names are replaced.
    """
    names = [c for c in docs.columns if c not in ("lang_pred", "score", "ambiguous", "rejected")]
    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    if model is None:
        return docs.select(*names, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"), (~has_letter).alias("rejected"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = Grams()
        for batch in batches:
            lettered = np.array(batch.column(1), dtype=bool)
            texts = batch.column(0).cast(pa.binary()).to_pylist()
            best, score, close, far = model.decode(np.array([grams(raw) for raw in texts], dtype=np.float32).reshape(len(texts), FEATURES))
            names_ = [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)]
            columns = [pa.array(names_, pa.string()), pa.array(np.where(lettered, score, 0.0).astype(np.float64)), pa.array(close | ~lettered), pa.array(far | ~lettered)]
            kept = [batch.column(i) for i in range(2, batch.num_columns)]
            yield pa.RecordBatch.from_arrays([*kept, *columns], names=[*names, "lang_pred", "score", "ambiguous", "rejected"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*names).schema)
    whole, lettered = unused_names(docs, "whole", "lettered")
    fed = docs.select(F.col(text_col).alias(whole), has_letter.alias(lettered), *names)
    return fed.mapInArrow(run, f"{fields}, lang_pred string, score double, ambiguous boolean, rejected boolean")
