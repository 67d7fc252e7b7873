"""Near-duplicate documents by an exact Jaccard join on word shingles.

Two documents link when the Jaccard similarity of their sets of five-word
shingles reaches a threshold.  The join never compares all pairs:

* Shingles are ordered by how rare their rarest word is.  A linked pair must
  share a shingle among the first few of both documents, so only those *prefix*
  shingles are joined.
* Pairs whose set sizes, or whose positions of the shared shingle, already
  exclude the threshold are dropped inside the join.
* A 512-bit parity sketch of each set bounds the difference of two sets from
  below.  It takes the place of a recursive suffix filter, with the same
  guarantee: no linked pair is lost.  Large sets fill 512 bits and look alike,
  so they have a second sketch that grows with the set.
* What is left is verified once per pair on the full sets.

Documents with equal sets are one class from the start.  Within a shared
shingle, all documents are first compared with its smallest and largest
document only.  The second pass then joins just the documents that are still
in different components, so a group of near copies costs a number of pairs in
proportion to its size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from doctally.llm.components import connected_components
from doctally.llm.hashing import lowered, mix, windows, word_hashes
from doctally.llm.workspace import Workspace

#: Words whose corpus counts every task gets (at most 12 bytes each).
COMMON_WORDS = 1 << 18
#: Document ids sent to every task at most; beyond it the texts are shuffled to the ids.
BROADCAST_IDS = 1 << 20
_SKETCH = [f"s{i}" for i in range(8)]
#: Sets of more shingles have a long sketch too.
_SKETCHED = 512


def similar_components(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles`` and ``component``.

    ``component`` is the smallest id reachable by links, the document's own
    included.  Words are separated by ASCII white space, A-Z counts as a-z, and
    a text of fewer words than a shingle has one shingle of them all.

    A null or blank text has no shingles and links with nothing.  A row with a
    null id takes part in no link and has a null component.  Rows that repeat
    an id are answered one by one, each by its own text.  An empty table gives
    no rows.  Other columns are ignored.
    """
    spark = docs.sparkSession
    space = Workspace(spark, "shingle-join")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType

    common = spark.sparkContext.broadcast(_common_words(texts, space))
    fields = [("id", id_type), ("n", T.LongType()), ("sig_a", T.LongType()), ("sig_b", T.LongType())]
    fields += [(c, T.LongType()) for c in _SKETCH] + [("long_sketch", T.BinaryType()), ("keys", T.ArrayType(T.LongType()))]
    profiles = space.keep(
        texts.mapInArrow(
            lambda batches: _profiles(batches, shingle_words, percent, common.value),
            T.StructType([T.StructField(*f) for f in fields]),
        ),
        "profiles",
    )

    classes = profiles.filter("n > 0 and id is not null").groupBy("sig_a", "sig_b").agg(F.min("id").alias("class"))
    classes = space.keep(classes, "classes")
    chosen = classes.select(F.col("class").alias("id"), "sig_a", "sig_b")
    postings = profiles.join(chosen, ["id", "sig_a", "sig_b"], "left_semi").select("id", F.posexplode("keys").alias("pos", "key"))
    # A window finds both ends of a key where its rows already are, so they cross the network once.
    holders = Window.partitionBy("key")
    ends = {"low": F.min("id").over(holders), "high": F.max("id").over(holders)}
    shared = space.keep(postings.withColumns(ends).filter("low <> high"), "shared")

    sketches = profiles.join(chosen, ["id", "sig_a", "sig_b"], "left_semi").select("id", "n", *_SKETCH, "long_sketch")
    sketches = space.keep(sketches.join(shared.select("id").distinct(), "id", "left_semi"), "sketches")
    sizes = sketches.drop("long_sketch")
    to_ends = shared.select("id", F.explode(F.array("low", "high")).alias("end")).filter("id <> end")
    to_ends = to_ends.groupBy(F.least("id", "end").alias("x"), F.greatest("id", "end").alias("y")).agg(F.max("end").alias("a"))
    to_ends = to_ends.select("a", F.when(F.col("a") == F.col("x"), F.col("y")).otherwise(F.col("x")).alias("b"))
    left, right = (sizes.select(*[F.col(c).alias(f"{c}_{side}") for c in sizes.columns]) for side in "ab")
    near = (
        to_ends.join(left, F.col("a") == F.col("id_a")).join(right, F.col("b") == F.col("id_b"))
        .filter(_sizes_allow(percent) & _sketches_allow(percent))
        .select("a", "b")
    )
    near = _long_sketches_allow(space.keep(near, "pairs"), sketches, percent, space)
    links = _verified(near, texts, shingle_words, percent, space)
    found = connected_components(links, space)

    rest = shared.filter("id <> low and id <> high").join(found, F.col("id") == F.col("node"), "left")
    rest = space.keep(rest.select("key", "id", "pos", F.coalesce("component", "id").alias("part")), "rest")
    split = rest.groupBy("key").agg(F.min("part").alias("p"), F.max("part").alias("q")).filter("p <> q").select("key")
    rest = rest.join(split, "key", "left_semi").join(sizes, "id")
    rest = space.keep(rest, "rest-sketched")
    left, right = (rest.select(*[F.col(c).alias(f"{c}_{side}") for c in rest.columns]) for side in "ab")
    remaining = F.least(F.col("n_a") - F.col("pos_a"), F.col("n_b") - F.col("pos_b"))
    positions_allow = remaining * (100 + percent) >= percent * (F.col("n_a") + F.col("n_b"))
    near = (
        left.join(
            right,
            (F.col("key_a") == F.col("key_b")) & (F.col("id_a") < F.col("id_b")) & (F.col("part_a") != F.col("part_b"))
            & _sizes_allow(percent) & positions_allow & _sketches_allow(percent),
        )
        .select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
        .distinct()
    )
    near = _long_sketches_allow(space.keep(near, "pairs"), sketches, percent, space)
    more = _verified(near, texts, shingle_words, percent, space)
    found = connected_components(links.union(more), space)

    classes = classes.join(found, F.col("class") == F.col("node"), "left")
    classes = classes.select("sig_a", "sig_b", F.coalesce("component", "class").alias("component"))
    answer = profiles.select("id", "n", "sig_a", "sig_b").join(classes, ["sig_a", "sig_b"], "left")
    answer = answer.select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component"),
    )
    answer = space.keep(answer, "result")
    space.drop()
    common.unpersist()
    return answer


def _sizes_allow(percent: int) -> Column:
    return F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent


def _sketches_allow(percent: int) -> Column:
    """Whether the bits that differ, each of them a shingle in one set only, leave the threshold in reach."""
    differing = sum((F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in _SKETCH[1:]),
                    F.bit_count(F.col("s0_a").bitwiseXOR(F.col("s0_b"))))
    return differing * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)


def _long_sketch(mixed: np.ndarray) -> bytes | None:
    """Parities of a large set's spread hashes, in at least as many bits as it has members."""
    if len(mixed) <= _SKETCHED:
        return None
    size = 1 << (len(mixed) - 1).bit_length()
    odd = np.bincount((mixed & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _least_difference(x: bytes | None, y: bytes | None) -> int:
    """How many members two sets with these long sketches have at least that the other lacks."""
    if x is None or y is None:
        return 0
    x, y = sorted((np.frombuffer(x, dtype=np.uint8), np.frombuffer(y, dtype=np.uint8)), key=len)
    # The parts of the longer sketch add up to the one it would be at the other's length.
    return int(np.bitwise_count(x ^ np.bitwise_xor.reduce(y.reshape(-1, len(x)))).sum())


def _long_sketches_allow(pairs: DataFrame, sketches: DataFrame, percent: int, space: Workspace) -> DataFrame:
    """The pairs whose long sketches leave the threshold in reach."""

    @F.arrow_udf("long")
    def differing(x: pa.Array, y: pa.Array) -> pa.Array:
        return pa.array([_least_difference(a, b) for a, b in zip(x.to_pylist(), y.to_pylist())], pa.int64())

    ids = space.keep(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "pair-ids")
    wanted = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    found = space.keep(sketches.select("id", "n", "long_sketch").join(wanted, "id", "left_semi"), "long-sketches")
    left, right = (found.select(F.col("id").alias(s), F.col("n").alias(f"n_{s}"), F.col("long_sketch").alias(f"sketch_{s}")) for s in "ab")
    within = differing("sketch_a", "sketch_b") * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)
    return space.keep(pairs.join(left, "a").join(right, "b").filter(within).select("a", "b"), "pairs")


def _common_words(texts: DataFrame, space: Workspace) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the most frequent words of the corpus, sorted, with their counts.

    Every word of every text is counted.  The cut is the smallest count class
    that leaves at most ``COMMON_WORDS`` words; rarer words count as 0.
    """
    counts = texts.select("text").mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = space.keep(counts.withColumn("size_class", F.floor(F.log2("n") * 4).cast("int")), "words")
    total, cut = 0, None
    for row in counts.groupBy("size_class").count().orderBy(F.desc("size_class")).collect():
        total += row["count"]
        if total > COMMON_WORDS:
            break
        cut = row["size_class"]
    if cut is None:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    table = counts.filter(F.col("size_class") >= cut).select("word", "n").toArrow()
    words, n = table["word"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.argsort(words)
    return words[order], n[order]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [word_hashes(lowered(t)) for t in batch.column(0).to_pylist()]
        word, n = np.unique(np.concatenate(words or [np.empty(0, np.uint64)]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n.astype(np.int64))], ["word", "n"])


def _profiles(batches: Iterator[pa.RecordBatch], size: int, percent: int, common) -> Iterator[pa.RecordBatch]:
    table, counts = common
    for batch in batches:
        rows, keys, sketches = [], [], []
        for text in batch.column(1).to_pylist():
            words = word_hashes(lowered(text))
            shingles, first = np.unique(windows(words, size), return_index=True)
            n = len(shingles)
            if len(table) and n:
                at = np.minimum(np.searchsorted(table, words), len(table) - 1)
                counted = np.where(table[at] == words, counts[at], 0)
                span = min(size, len(words))
                rarest = np.lib.stride_tricks.sliding_window_view(counted, span).min(axis=1)[first]
            else:
                rarest = np.zeros(n, dtype=np.int64)
            prefix = n + 1 + (-percent * n) // 100 if n else 0
            keys.append(shingles[np.lexsort((shingles, rarest))[:prefix]])
            mixed = mix(shingles)
            bits = np.packbits((np.bincount((mixed >> np.uint64(55)).astype(np.int64), minlength=512) & 1).astype(np.uint8))
            sketches.append(_long_sketch(mixed))
            signature = np.frombuffer(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(), dtype=np.int64)
            rows.append(np.concatenate([[n], signature, bits.view(np.int64)]))
        columns = np.array(rows, dtype=np.int64).reshape(-1, 11)
        offsets = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
        values = np.concatenate(keys or [np.empty(0, np.uint64)]).view(np.int64)
        arrays = [batch.column(0), *(pa.array(np.ascontiguousarray(c)) for c in columns.T)]
        arrays += [pa.array(sketches, pa.binary()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))]
        yield pa.RecordBatch.from_arrays(arrays, ["id", "n", "sig_a", "sig_b", *_SKETCH, "long_sketch", "keys"])


def _verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int, space: Workspace) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold.

    The set of each ``b`` travels to its ``a``.  Many pairs share one ``a``, whose own set is sent once.
    """
    ids = space.keep(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "pair-ids")
    wanted = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    fields = [T.StructField("id", ids.schema["id"].dataType), T.StructField("shingles", T.ArrayType(T.LongType()))]
    sets = texts.join(wanted, "id", "left_semi").mapInArrow(lambda batches: _sets(batches, size), T.StructType(fields))
    sets = space.keep(sets, "sets")
    partners = F.broadcast(pairs) if pairs.count() <= BROADCAST_IDS else pairs
    centres = pairs.select("a").distinct()
    centres = F.broadcast(centres) if centres.count() <= BROADCAST_IDS else centres
    overlap = F.size(F.array_intersect("x", "y"))
    return space.keep(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")).join(partners, "b")
        .join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")).join(centres, "a", "left_semi"), "a")
        .filter(overlap * (100 + percent) >= percent * (F.size("x") + F.size("y")))
        .select("a", "b"),
        "verified",
    )


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [np.unique(windows(word_hashes(lowered(t)), size)).view(np.int64) for t in batch.column(1).to_pylist()]
        offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
        values = np.concatenate(sets or [np.empty(0, np.int64)])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))], ["id", "shingles"]
        )


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with the smallest id of each group of near duplicates; all columns stay as they are.

    Of rows that repeat an id one stays, and of rows with a null id one for each text.
    """
    found = similar_components(docs, id_col, text_col, **options)
    later = found.filter(F.col(id_col) != F.col("component")).select(F.col(id_col).alias("later")).distinct()
    # Each row is one value, so its columns can have any name.
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    row = F.col("row")
    kept = rows.join(later, row[id_col] == F.col("later"), "left_anti")
    kept = kept.withColumns({"id": row[id_col], "copy": F.when(row[id_col].isNull(), F.xxhash64(row[text_col]))})
    return kept.dropDuplicates(["id", "copy"]).select(*(row[c].alias(c) for c in docs.columns))
