"""Token ids of whole texts by a `tokenizers` vocabulary file.

Byte-level BPE never merges across the words of its split pattern, and a space
before other text opens such a word. What stands between two such spaces thus
has the same ids everywhere. Each Python worker keeps the ids of the words
that it has met and hands only new ones to the library.
"""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

_KEPT = 500_000  # words kept at most; then the store starts afresh
_JOINED = 64  # new words encoded in one call


def tokenizer_json(path: str | None = None) -> str:
    """The content of a tokenizer file, by default the one of byte-level BPE in
    the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids. Strings of special
    tokens inside a text are ordinary text."""

    _last: tuple[str, Encoder] | None = None

    def __init__(self, json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores
        self._tokenizer = Tokenizer.from_str(json)
        self._tokenizer.encode_special_tokens = True
        vocabulary = self._tokenizer.get_vocab()
        self._opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self._opens[[k for word, k in vocabulary.items() if word.startswith("Ġ")]] = True
        self.size = len(self._opens)
        self._words: dict[str, bytes | None] = {}

    @classmethod
    def shared(cls, json: str) -> Encoder:
        """One encoder a Python worker."""
        if cls._last is None or cls._last[0] != json:
            cls._last = json, cls(json)
        return cls._last[1]

    def _plain(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes()
                for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encode words after one space each, many at a time: an id that holds
        a space opens the next. A space before white space or nothing may
        belong to its neighbours, so such words get no ids of their own."""
        own = [w for w in words if w and not w[0].isspace()]
        self._words.update(dict.fromkeys(set(words).difference(own)))
        joined = [" " + " ".join(own[k: k + _JOINED]) for k in range(0, len(own), _JOINED)]
        found = []
        for e in self._tokenizer.encode_batch_fast(joined, add_special_tokens=False):
            ids = np.array(e.ids, "<u4")
            at = [*(4 * np.flatnonzero(self._opens[ids])).tolist(), 4 * len(ids)]
            data = ids.tobytes()
            found += [data[a:b] for a, b in zip(at, at[1:])]
        self._words.update(zip(own, found, strict=True))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        split = [(t or "").split(" ") for t in texts]
        heads = self._plain([s.pop(0) for s in split])  # no space before it
        met = set().union(*split)
        if len(self._words) > _KEPT:
            self._words = {}
        self._learn([w for w in met if w not in self._words])
        words, out = self._words, []
        for t, head, rest in zip(texts, heads, split):
            try:
                out.append(head + b"".join([words[w] for w in rest]))
            except TypeError:  # a word without ids of its own
                out += self._plain([t])
        return out
