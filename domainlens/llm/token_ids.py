"""Token ids of whole texts, with a per-task memory of white-space separated pieces."""

from __future__ import annotations

import os
import struct
from string import punctuation
from unicodedata import is_normalized

import numpy as np

# Pieces remembered per task; about 150 MB when full.
MEMORY = 600_000
# Pieces sent to the tokenizer in one call.
BATCH = 512
_MARK = "\x00"


class PieceTokenizer:
    """Ids of texts under a tokenizer that drops white space and never joins text across it.

    Texts are cut at spaces and line ends. The ids of each piece are looked up.
    Words in Latin letters not seen before go straight to the tokenizer's merge
    model, lower-cased, which skips normalising and splitting them; this is used
    only where it gives the same ids. Other new pieces are encoded many at a
    time, with a marker between them. The result equals encoding the whole text
    at once. Ids are returned as little-endian bytes of ``dtype``.
    """

    def __init__(self, path: str, dtype: str = "<u4"):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.dtype = dtype
        self.mark = self._encode(_MARK)
        if len(self.mark) != 1 or len(self._encode("a b")) != len(self._encode("a\nb")):
            raise ValueError(f"{path} does not drop white space")
        self._forget()
        self.pack = {n: struct.Struct(f"<{n}{'H' if dtype == '<u2' else 'I'}").pack for n in range(1, 64)}
        # Byte-level models write each byte as a letter: printable ones as themselves, others from U+0100 on, in order.
        shifted = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
        self.bytes = {b: 256 + i for i, b in enumerate(shifted)}
        samples = ("a", "Sample", "sample,", "INTERNATIONALISATION.", "sample.)", "a***", "\u00c9t\u00e9", "stra\u00dfe,", "\u0160koda")
        if any(self._plain(s) != self._encode(s).tobytes() for s in samples):
            self._plain = lambda piece: None

    def _forget(self) -> None:
        """Start with an empty memory."""
        self.known: dict[str, bytes] = {"": b""}
        self.cores: dict[str, bytes] = {}
        self.ends: dict[str, bytes] = {}

    def _plain(self, piece: str) -> bytes | None:
        """Ids of a word in Latin letters with any ASCII punctuation after it; None for other pieces."""
        word = piece.rstrip(punctuation)
        end, core = piece[len(word) :], word.lower()
        if (ids := self.cores.get(core)) is None:
            if not core.isalpha() or len(core) > 30:
                return None
            if not core.isascii():
                if max(core) >= "\u0250" or "\u0130" in piece or not is_normalized("NFC", piece):
                    return None
                word = core.encode().decode("latin-1").translate(self.bytes)
            else:
                word = core
            found = [t.id for t in self.merge(word)]
            ids = self.cores[core] = self.pack[len(found)](*found)
        if end and end not in self.ends:
            self.ends[end] = self._encode(end).tobytes()
        return ids + self.ends[end] if end else ids

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=self.dtype)

    def _learn(self, pieces: list[str]) -> None:
        plain = [p for p in pieces if _MARK not in p]
        for at in range(0, len(plain), BATCH):
            some = plain[at : at + BATCH]
            (joined,) = self.tokenizer.encode_batch_fast([f" {_MARK} ".join(some)], add_special_tokens=False)
            ids = np.array(joined.ids, dtype=self.dtype)
            cuts = np.flatnonzero(ids == self.mark[0])
            if len(cuts) != len(some) - 1:
                plain_ids = [self._encode(p) for p in some]
            else:
                edges = [-1, *cuts.tolist(), len(ids)]
                plain_ids = [ids[a + 1 : b] for a, b in zip(edges, edges[1:])]
            self.known.update(zip(some, (x.tobytes() for x in plain_ids)))
        self.known.update((p, self._encode(p).tobytes()) for p in pieces if _MARK in p)

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        if len(self.known) > MEMORY:
            self._forget()
        known, plain, out = self.known, self._plain, []
        waiting: list[tuple[int, list[str]]] = []
        for text in texts:
            pieces = (text or "").replace("\n", " ").split(" ")
            ids = list(map(known.get, pieces))
            if None in ids:
                for place in [i for i, x in enumerate(ids) if x is None]:
                    ids[place] = new = plain(pieces[place])
                    if new is not None:
                        known[pieces[place]] = new
                if None in ids:
                    waiting.append((len(out), pieces))
                    ids = []
            out.append(b"".join(ids))
        self._learn(list({piece for _, pieces in waiting for piece in pieces if piece not in known}))
        for at, pieces in waiting:
            out[at] = b"".join(map(known.__getitem__, pieces))
        return out
