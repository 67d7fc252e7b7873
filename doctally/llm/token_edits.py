"""Token counts that follow edits without encoding whole documents again.

A document is cut into segments of a few hundred characters at places where the
tokenizer always starts a new word.  The segments are the leaves of a tree whose
nodes hold the characters and tokens below them.  An edit finds its segments by
going down the tree, encodes only these again, and updates the sums above them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from doctally.llm.tokenizing import encoder

#: Characters of a segment at least; the last one may have fewer.
SEGMENT_CHARS = 400
#: A tokenizer starts a word at the white space after any other character, whatever follows.
_START = re.compile(r"(?<=\S)(?=\s)")

EDIT = "struct<start: bigint, end: bigint, replacement: string>"


def segments(text: str) -> list[str]:
    """``text`` cut before runs of white space; joined they give it again."""
    out, at = [], 0
    while at < len(text):
        cut = _START.search(text, at + SEGMENT_CHARS)
        end = cut.start() if cut else len(text)
        out.append(text[at:end])
        at = end
    return out


@dataclass
class CountTree:
    """Segments with the sums of characters and tokens over them.

    ``chars`` and ``tokens`` are complete binary trees: node i has the children
    2i and 2i+1, and the leaves follow the inner nodes.
    """

    leaves: list[str]
    chars: np.ndarray
    tokens: np.ndarray
    encoded: int = 0

    @classmethod
    def of(cls, text: str | None, encode) -> CountTree:
        leaves = segments(text or "")
        width = 1 << max(0, len(leaves) - 1).bit_length()
        leaves += [""] * (width - len(leaves))
        tree = cls(leaves, np.zeros(2 * width, dtype=np.int64), np.zeros(2 * width, dtype=np.int64))
        tree.chars[width:] = [len(s) for s in leaves]
        tree.tokens[width:] = [len(encode(s)) for s in leaves]
        for sums in (tree.chars, tree.tokens):
            for i in range(width - 1, 0, -1):
                sums[i] = sums[2 * i] + sums[2 * i + 1]
        return tree

    @property
    def n_tokens(self) -> int:
        return int(self.tokens[1])

    @property
    def text(self) -> str:
        return "".join(self.leaves)

    def _leaf(self, place: int) -> tuple[int, int]:
        """The segment that holds character ``place``, and its place there; the end belongs to the last one."""
        node, width = 1, len(self.leaves)
        place = min(place, int(self.chars[1]))
        while node < width:
            node *= 2
            if place >= self.chars[node] and self.chars[node + 1]:
                place -= int(self.chars[node])
                node += 1
        return node - width, place

    def _set(self, leaf: int, text: str, n_tokens: int) -> None:
        self.leaves[leaf] = text
        node = leaf + len(self.leaves)
        chars, tokens = len(text) - self.chars[node], n_tokens - self.tokens[node]
        while node:
            self.chars[node] += chars
            self.tokens[node] += tokens
            node //= 2

    def _beside(self, leaf: int, step: int) -> int | None:
        """The next segment with text in one direction."""
        leaf += step
        while 0 <= leaf < len(self.leaves) and not self.leaves[leaf]:
            leaf += step
        return leaf if 0 <= leaf < len(self.leaves) else None

    def replace(self, start: int, end: int, replacement: str, encode) -> None:
        """Put ``replacement`` in place of the characters from ``start`` up to ``end``.

        Segments beside the edit are encoded again only when their border is no
        longer a place where the tokenizer always starts a word.
        """
        length = int(self.chars[1])
        start = min(max(start, 0), length)
        end = min(max(end, start), length)
        first, offset = self._leaf(start)
        last, rest = self._leaf(end)
        text = self.leaves[first][:offset] + replacement + self.leaves[last][rest:]
        before, after = self._beside(first, -1), self._beside(last, 1)
        while before is not None and not (text[:1].isspace() and not self.leaves[before][-1].isspace()):
            text, first = self.leaves[before] + text, before
            before = self._beside(first, -1)
        while after is not None and not (text and not text[-1].isspace() and self.leaves[after][0].isspace()):
            text, last = text + self.leaves[after], after
            after = self._beside(last, 1)
        for leaf in range(first + 1, last + 1):
            if self.leaves[leaf]:
                self._set(leaf, "", 0)
        self._set(first, text, len(encode(text)))
        self.encoded += len(text)


def count_edited(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text", edits_col: str = "edits") -> DataFrame:
    """Token counts of each document before and after its edits, one row per row of ``docs``.

    ``edits_col`` is an array of (start, end, replacement) in characters, applied
    in order, each to the text that the ones before it left.  Places outside
    the text are moved to its nearest end, and a null place or replacement
    counts as 0 or empty.  A null text is empty, null edits are none, and null
    or repeated ids stay as they are.  Returns ``id_col``, ``n_before``,
    ``n_after``, ``n_chars`` (of the edited text) and ``encoded_chars``, the
    characters encoded again for the edits.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string"), F.col(edits_col).cast(f"array<{EDIT}>"))
    names = ["id", "n_before", "n_after", "n_chars", "encoded_chars"]
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), *(T.StructField(n, T.LongType()) for n in names[1:])])

    def count(batches):
        encode = encoder(shared.value).encode
        for batch in batches:
            found = []
            for text, edits in zip(batch.column(1), batch.column(2)):
                tree = CountTree.of(text.as_py(), encode)
                before = tree.n_tokens
                for edit in edits.as_py() or []:
                    if edit:
                        tree.replace(edit["start"] or 0, edit["end"] or 0, edit["replacement"] or "", encode)
                found.append((before, tree.n_tokens, int(tree.chars[1]), tree.encoded))
            columns = np.array(found, dtype=np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(np.ascontiguousarray(c)) for c in columns)], names)

    return rows.mapInArrow(count, schema).withColumnRenamed("id", id_col)
