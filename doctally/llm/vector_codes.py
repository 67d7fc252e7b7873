"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

The nearest entry is found by intersecting slices.  In every dimension the entries are
sorted by their coordinate, and a mask for each place in that order says which entries come
before it.  The distance to any one entry is a first radius: the nearest entry lies within it
in every dimension.  So a range of places for each dimension, taken from two masks, and the
AND over all dimensions leave few entries, which are then measured.  All arithmetic is on
whole numbers, so codes don't depend on how the rows are dealt out.

The codebooks are fitted to all vectors.  Tasks send one sum for each entry, so what the
driver gets depends on the size of the codebooks alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doctally.llm.workspace import Workspace

#: Scaled components beyond this could overflow a squared distance.
LARGEST = 1 << 28


class Codebook:
    """Up to 64 entries for one part of the vectors, and their nearest-entry search."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self._sorted = np.take_along_axis(entries, order, axis=0)
        bits = np.uint64(1) << order.astype(np.uint64)
        self._before = np.zeros((len(entries) + 1, entries.shape[1]), dtype=np.uint64)
        np.bitwise_or.accumulate(bits, axis=0, out=self._before[1:])

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every row of ``x``, the first of the nearest entries and the squared distance to it."""
        guess = np.minimum(np.searchsorted(self._sorted[:, 0], x[:, 0]), len(self.entries) - 1)
        guess = np.log2(self._before[guess + 1, 0] ^ self._before[guess, 0]).astype(np.int64)
        radius = np.sqrt(((x - self.entries[guess]) ** 2).sum(axis=1).astype(np.float64)).astype(np.int64) + 1
        left = np.full(len(x), ~np.uint64(0))
        for d in range(x.shape[1]):
            low = np.searchsorted(self._sorted[:, d], x[:, d] - radius, "left")
            high = np.searchsorted(self._sorted[:, d], x[:, d] + radius, "right")
            left &= self._before[high, d] ^ self._before[low, d]
        entry, least = np.zeros(len(x), dtype=np.int64), np.full(len(x), np.iinfo(np.int64).max)
        for e, coordinates in enumerate(self.entries):
            rows = np.flatnonzero(left & (np.uint64(1) << np.uint64(e)))
            distance = ((x[rows] - coordinates) ** 2).sum(axis=1)
            nearer = distance < least[rows]
            entry[rows[nearer]], least[rows[nearer]] = e, distance[nearer]
        return entry, least


def compress(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str = "label",
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
) -> tuple[DataFrame, np.ndarray]:
    """Rows ``id_col, code, error, group_error``, and the codebooks by part, entry and position.

    A component ``x`` counts as ``floor(scale * x)``.  ``code`` has two hex digits for each of
    ``parts`` equal parts, ``error`` is the squared distance that the code loses, and
    ``group_error`` its sum over all vectors of the group, null being a group too.  Codebooks
    start from the vectors with the smallest ids and are moved ``rounds`` times to the mean,
    rounded down, of the parts nearest to them; of equally near entries the first counts, and
    an entry without parts stays.

    Left out are vectors that are null, hold a null or non-finite component, can't be cut
    into equal parts, hold a component that is too large for exact distances (``LARGEST`` once
    scaled), or differ in length from the vector with the smallest id.  Rows that repeat an id
    are coded one by one.  Fewer vectors than ``entries`` give shorter codebooks, and an empty
    table gives no rows and empty codebooks.
    """
    if not 1 <= entries <= 64:
        raise ValueError("a codebook has 1 to 64 entries")
    space = Workspace(vectors.sparkSession, "vector-codes")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(group_col).alias("group"), F.col(vector_col).cast("array<double>").alias("v"))
    fits = F.forall("v", lambda x: F.coalesce(F.abs(x) < LARGEST / scale, F.lit(False)))
    rows = space.keep(rows.filter((F.size("v") > 0) & (F.size("v") % parts == 0) & fits), "rows")
    first = rows.orderBy("id", "v").limit(entries).select("v").toArrow()["v"].to_pylist()
    width = len(first[0]) if first else parts
    rows = rows.filter(F.size("v") == width)
    start = np.floor(np.array([v for v in first if len(v) == width]).reshape(-1, width) * scale).astype(np.int64)
    books = np.ascontiguousarray(start.reshape(-1, parts, width // parts).transpose(1, 0, 2))

    for _ in range(rounds if first else 0):
        sums = rows.select("v").mapInArrow(_summing(books, scale), "part int, entry int, place int, total decimal(38,0), n long")
        for r in sums.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
            books[r.part, r.entry, r.place] = int(r.total) // r.n

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    coded = rows.mapInArrow(_coding(books, scale), f"id {kinds['id']}, group {kinds['group']}, code string, error long")
    coded = space.keep(coded, "coded")
    totals = coded.groupBy("group").agg(F.sum("error").alias("group_error"))
    answer = coded.join(totals, coded["group"].eqNullSafe(totals["group"]))
    answer = space.keep(answer.select(F.col("id").alias(id_col), "code", "error", "group_error"), "result")
    space.drop()
    return answer, books


def _parts_of(column: pa.Array, parts: int, scale: int) -> np.ndarray:
    """The scaled parts of a column of vectors: an array by part, row and position."""
    flat = np.floor(column.flatten().to_numpy(zero_copy_only=False) * scale).astype(np.int64)
    return flat.reshape(len(column), parts, -1).transpose(1, 0, 2)


def _summing(books: np.ndarray, scale: int):
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [Codebook(b) for b in books]
        total, n = np.zeros(books.shape, dtype=object), np.zeros(books.shape[:2], dtype=np.int64)
        for batch in batches:
            for p, x in enumerate(_parts_of(batch.column(0), len(books), scale)):
                entry, _ = searches[p].nearest(x)
                here = np.zeros(books.shape[1:], dtype=np.int64)
                np.add.at(here, entry, x)
                total[p] += here
                n[p] += np.bincount(entry, minlength=books.shape[1])
        part, entry, place = np.nonzero(np.broadcast_to(n[:, :, None], books.shape))
        columns = [part.astype(np.int32), entry.astype(np.int32), place.astype(np.int32)]
        totals = pa.array([int(t) for t in total[part, entry, place]], pa.decimal128(38, 0))
        columns = [*map(pa.array, columns), totals, pa.array(n[part, entry])]
        yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "place", "total", "n"])

    return sums


def _coding(books: np.ndarray, scale: int):
    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [Codebook(b) for b in books]
        for batch in batches:
            found = [s.nearest(x) for s, x in zip(searches, _parts_of(batch.column(2), len(books), scale), strict=True)]
            digits = np.stack([e for e, _ in found], axis=1).astype(np.uint8)
            error = np.sum([d for _, d in found], axis=0, dtype=np.int64)
            code = pa.array([row.tobytes().hex() for row in digits], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), code, pa.array(error)], ["id", "group", "code", "error"])

    return codes
