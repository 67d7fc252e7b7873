"""Benchmark passages in training documents, found through suffix arrays.

The training texts are cut into shards, the Arrow batches that Spark hands to
a task.  Each shard builds a suffix array over its words and binary-searches
every suffix of every benchmark text in it.  Runs of matching suffixes join to
the longest verbatim matches, which are reported with their locations.

Only suffixes that start with two words found together in a benchmark text are
put into the array.  No other suffix can match, so results are the same.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doctally.llm.hashing import ALPHANUMERIC, lowered, mix, word_hashes

#: Benchmark text sent to every task at a time; larger benchmarks are searched in several blocks.
BLOCK_BYTES = 16 << 20

_MATCH = "struct<item: string, item_word: bigint, doc_word: bigint, n_words: bigint>"
_FOUND = f"struct<n_words: bigint, matches: array<{_MATCH}>>"


@dataclass
class Suffixes:
    """The benchmark's suffixes: ``length[i]`` words from ``start[i]`` on must match."""

    words: np.ndarray
    start: np.ndarray
    length: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    item_ids: list[str]
    pairs: np.ndarray
    singles: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[str, str | None]], least_words: int) -> Suffixes:
        texts = [word_hashes(lowered(text), ALPHANUMERIC) for _, text in rows]
        starts = np.cumsum([0, *(len(t) for t in texts)])
        start, length, item, offset = [], [], [], []
        for i, words in enumerate(texts):
            size = min(least_words, len(words))
            n = len(words) - size + 1 if size else 0
            start.append(starts[i] + np.arange(n))
            offset.append(np.arange(n))
            length.append(np.full(n, size))
            item.append(np.full(n, i))
        start, length, item, offset = (np.concatenate(x or [[]]).astype(np.int64) for x in (start, length, item, offset))
        words = np.concatenate([*texts, np.zeros(least_words, dtype=np.uint64)])
        long = length > 1
        return cls(
            words, start, length, item, offset, [i for i, _ in rows],
            np.unique(_pairs(words)[start[long]]), np.unique(words[start[~long]]),
        )


def _pairs(words: np.ndarray) -> np.ndarray:
    """A hash of each word and the next."""
    return mix(words[:-1] * np.uint64(3) + words[1:])


def _among(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    if not len(table):
        return np.zeros(len(values), dtype=bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def suffix_array(words: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` in the order of the ``depth`` words from each on."""
    return starts[np.lexsort([words[starts + k] for k in reversed(range(depth))])]


def search(array: np.ndarray, words: np.ndarray, tests: Suffixes, depth: int, after: bool) -> np.ndarray:
    """For each test suffix, how many suffixes in ``array`` sort before it, or before or equal to it if ``after``."""
    low = np.zeros(len(tests.start), dtype=np.int64)
    high = np.full(len(tests.start), len(array))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        before = np.full(len(open_), after)
        undecided = np.ones(len(open_), dtype=bool)
        for k in range(depth):
            undecided &= tests.length[open_] > k
            own = words[array[middle] + k]
            other = tests.words[tests.start[open_] + k]
            before = np.where(undecided & (own != other), own < other, before)
            undecided &= own == other
        low[open_] = np.where(before, middle + 1, low[open_])
        high[open_] = np.where(before, high[open_], middle)
    return low


def longest_matches(texts: list[str | None], tests: Suffixes, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Word counts of ``texts``, and their longest matches.

    A match is a row (text, item, first word in the item, first word in the
    text, words), sorted by text and first word.
    """
    shard = [word_hashes(lowered(t), ALPHANUMERIC) for t in texts]
    counts = np.array([len(w) for w in shard], dtype=np.int64)
    #: Zeros part the texts, so that no match runs over an end.
    parted = [x for w in shard for x in (w, np.zeros(1, dtype=np.uint64))]
    words = np.concatenate([*parted, np.zeros(depth, dtype=np.uint64)])
    first = np.cumsum(counts + 1) - counts - 1
    keep = np.flatnonzero(_among(_pairs(words[: len(words) - depth + 1]), tests.pairs) | _among(words[: len(words) - depth], tests.singles))
    array = suffix_array(words, keep, depth)
    low, high = search(array, words, tests, depth, False), search(array, words, tests, depth, True)
    n = high - low
    test = np.repeat(np.arange(len(n)), n)
    at = array[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
    item, offset, size = tests.item[test], tests.offset[test], tests.length[test]
    # Neighbouring suffixes that match on one diagonal are one longer match.
    order = np.lexsort((at, at - offset, item))
    item, offset, size, at = item[order], offset[order], size[order], at[order]
    opens = np.ones(len(at), dtype=bool)
    opens[1:] = (item[1:] != item[:-1]) | (at[1:] != at[:-1] + 1) | (offset[1:] != offset[:-1] + 1)
    begins = np.flatnonzero(opens)
    ends = np.append(begins[1:], len(at)) - 1 if len(begins) else begins
    length = at[ends] + size[ends] - at[begins]
    text = np.searchsorted(first, at[begins], "right") - 1
    found = np.stack([text, item[begins], offset[begins], at[begins] - first[text], length], axis=1)
    return counts, found[np.lexsort((found[:, 1], found[:, 3], found[:, 0]))]


def _finder(tests, depth: int):
    """A column function from texts to their word count and longest matches."""

    @F.arrow_udf(_FOUND)
    def find(texts: pa.Array) -> pa.Array:
        counts, found = longest_matches(texts.to_pylist(), tests.value, depth)
        offsets = np.searchsorted(found[:, 0], np.arange(len(texts) + 1)).astype(np.int32)
        items = pa.array(tests.value.item_ids, pa.string()).take(pa.array(found[:, 1]))
        rows = pa.StructArray.from_arrays(
            [items, *(pa.array(np.ascontiguousarray(found[:, k])) for k in (2, 3, 4))],
            ["item", "item_word", "doc_word", "n_words"],
        )
        return pa.StructArray.from_arrays(
            [pa.array(counts), pa.ListArray.from_arrays(pa.array(offsets), rows)], ["n_words", "matches"]
        )

    return find.asNondeterministic()


def match_column(
    text: Column, benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text", least_words: int = 10
) -> Column:
    """A struct of the text's ``n_words`` and its longest ``matches`` with benchmark texts.

    Words are runs of ASCII digits and letters, A-Z as a-z, and of all
    characters beyond ASCII.  A match has ``least_words`` words at least; a
    benchmark text of fewer words, but not none, matches as a whole.  Null and
    blank texts have no words and no matches, on either side.  Benchmark rows
    with a null id are searched under the id ``null``; repeated rows give
    repeated matches.  An empty benchmark matches nothing.
    """
    spark = benchmark.sparkSession
    items = benchmark.select(
        F.coalesce(F.col(item_col).cast("string"), F.lit("null")).alias("item"), F.col(text_col).cast("string").alias("text")
    )
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    columns = []
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        tests = Suffixes.of([(r["item"], r["text"]) for r in part.collect()], least_words)
        columns.append(_finder(spark.sparkContext.broadcast(tests), least_words)(text))
    if blocks == 1:
        return columns[0]
    matches = F.concat(*[c["matches"] for c in columns])
    return F.struct(columns[0]["n_words"].alias("n_words"), matches.alias("matches"))


def words_hit(matches: Column) -> Column:
    """How many words of a text lie inside any of its ``matches``."""
    start = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("n"))

    def add(seen: Column, m: Column) -> Column:
        end = F.greatest(seen["end"], m["doc_word"] + m["n_words"])
        return F.struct(end.alias("end"), (seen["n"] + end - F.greatest(seen["end"], m["doc_word"])).alias("n"))

    in_order = F.array_sort(matches, lambda x, y: (x["doc_word"] - y["doc_word"]).cast("int"))
    return F.aggregate(in_order, start, add, lambda seen: seen["n"])


def without_matches(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` without those that hold a benchmark passage; all columns stay as they are."""
    return docs.filter(F.size(match_column(F.col(text_col), benchmark, **options)["matches"]) == 0)
