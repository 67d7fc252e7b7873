"""Fast exact encoding with a byte-level BPE tokenizer.

Such a tokenizer splits a text into words, each with the space before it, and
encodes them one by one.  Texts repeat their words, so each distinct word is
encoded once and remembered.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np

#: Words remembered before the memory is cleared, at about 160 bytes each.  Texts bring new words for long, and
#: encoding one again takes far longer than looking it up.
_REMEMBERED = 1_500_000
#: A space inside a longer run of white space, where words can't be told apart by spaces alone.
_RUN = re.compile(r"\s \s|\s \Z")
#: How byte-level vocabularies write a space.
_SPACE = "\u0120"


class Encoder:
    """Token ids of whole texts, equal to those of the tokenizer itself, without special tokens added."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._starts_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._starts_word[[i for token, i in vocabulary.items() if token.startswith(_SPACE)]] = True
        self._known: dict[str, bytes] = {}
        #: The same for words at the start of a text, without a space.
        self._first: dict[str, bytes] = {"": b""}
        #: Known words that are empty or begin with white space.
        self._spaced: set[str] = set()

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype=np.uint32).tobytes() for e in found]

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of ``words``, each after a space.

        Most are encoded as one text and told apart by their spaces.  A word with
        white space at an end could run into its neighbour and is encoded alone.
        """
        self._spaced.update(w for w in words if not w or w[0].isspace())
        alone = [w for w in words if not w or w[0].isspace() or w[-1].isspace()]
        if alone:
            self._known.update(zip(alone, self._encode([f" {w}" for w in alone])))
        rest = list(words.difference(alone))
        if rest:
            ids = self._encode([" " + " ".join(rest)])[0]
            starts = np.flatnonzero(self._starts_word[np.frombuffer(ids, dtype=np.uint32)]) * 4
            ends = [*starts[1:].tolist(), len(ids)]
            self._known.update(zip(rest, (ids[a:b] for a, b in zip(starts.tolist(), ends, strict=True)), strict=True))

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of ``text``; a null or empty text has none."""
        if not text:
            return np.empty(0, dtype=np.uint32)
        first, *words = text.split(" ")
        distinct = set(words)
        new = distinct.difference(self._known)
        if len(self._known) + len(new) > _REMEMBERED:
            self._known.clear()
            self._spaced.clear()
            self._first = {"": b""}
            new = distinct
        if new:
            self._learn(new)
        if not distinct.isdisjoint(self._spaced) and _RUN.search(text):
            return np.frombuffer(self._encode([text])[0], dtype=np.uint32)
        ids = b"".join(map(self._known.__getitem__, words))
        if first not in self._first:
            self._first[first] = self._encode([first])[0]
        return np.frombuffer(self._first[first] + ids, dtype=np.uint32)


@functools.lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """The process's encoder for a tokenizer's JSON definition."""
    return Encoder(definition)
