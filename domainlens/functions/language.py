"""Language identification from visible text by character n-grams.

``language_samples.tsv`` has, for each language, a declaration that exists in
all of them and their commonest words. From these few lines a model is made:
how likely each run of one to three characters is in each language. A text's
score for a language is the sum over its characters, so the scores of several
texts add up to those of all of them together.

Characters of large alphabets (Chinese, Korean, both Japanese syllabaries)
stand for their script, since a sample cannot show them all.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domainlens.session import small_python_batches

DEFAULT_LANGUAGE = "en"
# First and last character of the scripts whose characters count as one.
LARGE_ALPHABETS = ("ぁゟ", "゠ヿ", "㐀鿿", "가힣", "豈﫿")
SPACE = ord(" ")
# Weight of what no sample shows, in occurrences.
UNSEEN = 0.1


# The table of ``_folding`` once made. A plain dictionary travels to workers, a caching decorator doesn't.
_MADE: dict[str, np.ndarray] = {}


def _folding() -> np.ndarray:
    """What each character counts as: its lower case, its script's first character, or a space if it is no letter."""
    if "table" in _MADE:
        return _MADE["table"]
    table = np.full(0x10000, SPACE, dtype=np.int64)
    for code in range(0x10000):
        if unicodedata.category(chr(code))[0] in "LM":
            low = chr(code).lower()
            table[code] = ord(low) if len(low) == 1 else code
    for first, last in LARGE_ALPHABETS:
        table[ord(first) : ord(last) + 1] = ord(first)
    _MADE["table"] = table
    return table


def _ngrams(text: str, size: int) -> np.ndarray:
    """Runs of ``size`` characters as numbers, with single spaces around words and none of spaces alone."""
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), dtype="<u4")
    folded = _folding()[np.minimum(codes, 0xFFFF)]
    letters = folded[np.append(True, (folded[1:] != SPACE) | (folded[:-1] != SPACE))]
    count = len(letters) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.int64)
    runs = np.full(count, size, dtype=np.int64)
    for i in range(size):
        runs = (runs << 17) + letters[i : i + count]
    return runs[letters[:count] != SPACE] if size == 1 else runs


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a row for each of the sorted ``runs`` and, last, one for any other run of each size."""

    languages: tuple[str, ...]
    runs: np.ndarray
    weights: np.ndarray

    def scores(self, text: str | None) -> np.ndarray:
        """One score per language; all zero for a text without letters."""
        times = np.zeros(len(self.weights))
        for size in (1, 2, 3) if text else ():
            found = _ngrams(text, size)
            at = np.minimum(np.searchsorted(self.runs, found), len(self.runs) - 1)
            times += np.bincount(np.where(self.runs[at] == found, at, len(self.runs) + size - 1), minlength=len(times))
        return times @ self.weights


def language_model(languages: tuple[str, ...] | None = None) -> LanguageModel:
    """A model of the given languages, or of all that have a sample; languages without one are left out."""
    lines = (Path(__file__).parent / "language_samples.tsv").read_text(encoding="utf-8").splitlines()
    samples = {code: text for code, text in (line.split("\t") for line in lines) if languages is None or code in languages}
    names = tuple(sorted(samples or {DEFAULT_LANGUAGE: ""}))
    keys, tables, others = [], [], []
    for size in (1, 2, 3):
        found = [np.unique(_ngrams(samples.get(name, ""), size), return_counts=True) for name in names]
        runs = np.unique(np.concatenate([f[0] for f in found]))
        counts = np.zeros((len(runs), len(names)))
        for i, (own, n) in enumerate(found):
            counts[np.searchsorted(runs, own), i] = n
        sums = counts.sum(axis=0) + UNSEEN * (len(runs) + 1)
        keys.append(runs)
        tables.append(np.log((counts + UNSEEN) / sums))
        others.append(np.log(UNSEEN / sums))
    keys, table = np.concatenate(keys), np.concatenate(tables)
    order = np.argsort(keys)
    weights = np.vstack([table[order], *others])
    # Only differences between languages count; a run that says nothing weighs nothing.
    return LanguageModel(names, keys[order], weights - weights.mean(axis=1, keepdims=True))


def language_scores(text: Column | str, model: LanguageModel) -> Column:
    """Scores of a text, one for each of ``model.languages``."""

    @F.pandas_udf("array<double>")
    def scores(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: model.scores(t)).map(list)

    return scores(text)


def best_language(scores: Column | str, model: LanguageModel, default: str = DEFAULT_LANGUAGE) -> Column:
    """The language with the highest score, the first by alphabet of several; ``default`` without any evidence."""
    scores = F.col(scores) if isinstance(scores, str) else scores
    place = F.array_position(scores, F.array_max(scores)).cast("int")
    best = F.element_at(F.array(*map(F.lit, model.languages)), place)
    return F.when(F.exists(scores, lambda s: s != 0), best).otherwise(F.lit(default))


def detect_language(text: Column | str, model: LanguageModel | None = None) -> Column:
    """Two-letter code of the language of a text; ``en`` when there is no evidence."""
    model = model or language_model()

    @F.pandas_udf("string")
    def best(texts: pd.Series) -> pd.Series:
        scores = (model.scores(t) for t in texts)
        return pd.Series([model.languages[int(s.argmax())] if s.any() else DEFAULT_LANGUAGE for s in scores], dtype=object)

    return best(text)


def with_language(df: DataFrame, text: str, out: str = "lang") -> DataFrame:
    """Add the detected language of column ``text`` as ``out``."""
    small_python_batches(df.sparkSession)
    return df.withColumn(out, detect_language(text))
