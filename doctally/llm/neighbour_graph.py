"""Near-duplicate vectors, found by refining a graph of near neighbours.

1. *Balls.*  Many near copies of one vector would fill any neighbour list.  So vectors are
   first gathered around centres, at an angle of at most half the threshold's: any two
   vectors of a ball are then linked for certain, without being compared.
2. *First lists.*  Centres are sorted by several random hash codes, and each block of
   adjacent ones is compared.  Every centre keeps its nearest neighbours, and all that are
   close enough to matter, so a list grows where many are.
3. *Refinement.*  The neighbours of one centre, and those that list it, are compared with
   each other and enter each other's lists where they are nearer (NN-descent).
4. *Audit.*  A sample of centres is compared with all others.  While lists lack too many of
   the close pairs found so, steps 2 and 3 are repeated with new hash codes.
5. *Links.*  Two close balls are linked as a whole where the angles of centres and members
   settle it.  All other pairs of close balls are compared exactly, block by block.

Lists are searched on vectors rounded to one byte a component; links are decided on the
vectors themselves.  Tasks get bounded blocks and pass on counts, never the pairs of a group.
Groups of copies that lie further apart than a ball is wide cost as many comparisons as they
have pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doctally.llm.components import connected_components
from doctally.llm.runs import whole_runs
from doctally.llm.workspace import Workspace

#: Neighbours that a centre keeps at least, and codes that sort the centres for one round.
LISTED, TABLES = 10, 10
#: Adjacent centres that are compared, and members of a ball in one block.
BLOCK, MEMBERS = 32, 1024
#: Centres compared with all others, the share of close pairs that lists must hold, and rounds at most.
AUDITED, LEAST_RECALL, MOST_ROUNDS = 2048, 0.98, 6
#: Tables of codes that propose centres of balls.
CENTRE_TABLES = 8
#: Degrees by which rounding to bytes may move an angle.
_SLACK = 1.5


def linked_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least_cosine: float = 0.9) -> DataFrame:
    """Rows ``id_col, n_links, component``: how many other vectors are linked with each one directly, and its group.

    Vectors link at a cosine of ``least_cosine`` (above 0) or more; ``component`` is the smallest id
    reachable by links.  Links of pairs that the search doesn't find are missing (see the audit);
    no link is reported below the threshold.

    A vector that is null, zero or empty, or holds a null or non-finite component, links with
    nothing; so does one whose length isn't the most frequent one.  Rows that repeat an id count
    as vectors of their own.  A row with a null id can be linked with, but never names a group.
    An empty table gives no rows.
    """
    space = Workspace(vectors.sparkSession, "neighbour-graph")
    v = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).alias("id"), v.alias("v"))
    usable = F.forall("v", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))) & F.exists("v", lambda x: x != 0)
    rows = rows.select("id", F.when(usable, F.col("v")).alias("v"), F.monotonically_increasing_id().alias("n"))
    # The mixed number is unique and in no order, so the smallest of any set is a random member.
    rows = space.keep(rows.select("id", "v", _mixed("n").alias("row")), "rows")
    length = rows.filter("v is not null").groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").first()
    dims = length["d"] if length else 1
    units = rows.filter(F.size("v") == dims).select("row", "v").mapInArrow(_units, "row long, unit binary")
    units = space.keep(units, "units")

    half = math.degrees(math.acos(least_cosine)) / 2 - 1e-6
    balls = space.keep(_balls(units, half, space), "balls")
    radius = balls.groupBy(F.col("centre").alias("row")).agg(F.max("angle").alias("radius"), F.count("*").alias("members"))
    centres = space.keep(units.join(radius, "row").mapInArrow(_rounded, "row long, radius double, members long, code binary"), "centres")

    close = space.keep(_close_pairs(centres, 2 * half, space), "close")
    counts, joined = _links(close, centres, balls, units, least_cosine, 2 * half, space)

    parts = connected_components(joined, space)
    named = balls.join(parts, F.col("centre") == F.col("node"), "left")
    named = named.select("row", "centre", F.coalesce("component", "centre").alias("part"))
    named = space.keep(named.join(rows.select("row", "id"), "row"), "named")
    least = named.groupBy("part").agg(F.min("id").alias("component"))
    counted = balls.groupBy("centre").agg(F.count("*").alias("members"))
    found = named.join(least, "part").join(counted, "centre").join(counts, "row", "left")
    found = found.select("row", "component", (F.col("members") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"))
    answer = rows.select("row", "id").join(found, "row", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component")
    )
    answer = space.keep(answer, "result")
    space.drop()
    return answer


def _mixed(n: str):
    """Different numbers for different ``n``: each step can be undone."""
    mask, x = F.lit((1 << 62) - 1), F.col(n)
    for factor in (0x2545F491, 0x1B873593):  # odd, and small enough not to overflow once split
        low, high = x.bitwiseAND(F.lit((1 << 31) - 1)), F.shiftright(x, 31)
        high = high.bitwiseXOR((low * factor).bitwiseAND(F.lit((1 << 31) - 1)))
        x = F.shiftleft(low, 31).bitwiseOR(high).bitwiseAND(mask)
    return x


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    """Packed vectors of one length as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(len(column), -1)


def _packed(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        v = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
        v = v / np.abs(v).max(axis=1, keepdims=True)
        yield pa.RecordBatch.from_arrays([batch.column(0), _packed(v / np.linalg.norm(v, axis=1, keepdims=True))], ["row", "unit"])


def _rounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        unit = _matrix(batch.column("unit"), np.float64)
        code = np.rint(unit * (127 / np.abs(unit).max(axis=1, keepdims=True))).astype(np.int8)
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("row", "radius", "members")), _packed(code)], ["row", "radius", "members", "code"])


def _directions(codes: np.ndarray) -> np.ndarray:
    codes = codes.astype(np.float32)
    return codes / np.linalg.norm(codes, axis=1, keepdims=True)


def _hashes(x: np.ndarray, table: int, depth: int) -> np.ndarray:
    """For every row, the ``depth`` nearest axes of turned coordinate systems, as one number."""
    draw, out = np.random.default_rng(table), np.zeros(len(x), dtype=np.int64)
    for _ in range(depth):
        turned = x @ draw.normal(size=(x.shape[1], 64)).astype(np.float32)
        axis = np.abs(turned).argmax(axis=1)
        out = out * 128 + axis * 2 + (turned[np.arange(len(x)), axis] > 0)
    return out


def _balls(units: DataFrame, half: float, space: Workspace) -> DataFrame:
    """``row, centre, angle``: every vector with the centre of its ball; most are alone in one.

    Of the vectors with one code, that with the smallest number is a candidate.  A vector takes
    the smallest candidate that it meets in two tables, if that is no member of a ball itself.
    """
    depth = max(1, round(math.log(max(units.count(), 1) / 8 + 1, 128)))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), np.float64).astype(np.float32)
            for t in range(CENTRE_TABLES):
                key = _hashes(x, t, depth)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.full(len(x), t)), pa.array(key)], ["row", "t", "key"])

    keyed = space.keep(units.mapInArrow(keys, "row long, t long, key long"), "keys")
    met = keyed.join(keyed.groupBy("t", "key").agg(F.min("row").alias("centre")), ["t", "key"]).filter("row <> centre")
    met = met.groupBy("row", "centre").count().filter("count > 1").groupBy("row").agg(F.min("centre").alias("centre"))
    met = space.keep(met, "met")
    # A candidate that has one itself passes its vectors on, so that a large group gets one centre.
    onward = met.select(F.col("row").alias("centre"), F.col("centre").alias("next"))
    for _ in range(2):
        met = met.join(onward, "centre", "left").select("row", F.coalesce("next", "centre").alias("centre"))
    met = met.join(onward, "centre", "left_anti")
    pairs = met.join(units, "row").join(units.select(F.col("row").alias("centre"), F.col("unit").alias("middle")), "centre")

    def angles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosine = (_matrix(batch.column("unit"), np.float64) * _matrix(batch.column("middle"), np.float64)).sum(axis=1)
            angle = np.degrees(np.arccos(np.clip(cosine, -1, 1)))
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("centre"), pa.array(angle)], ["row", "centre", "angle"])

    members = pairs.mapInArrow(angles, "row long, centre long, angle double").filter(F.col("angle") <= half)
    members = space.keep(members, "members")
    alone = units.join(members, "row", "left_anti").select("row", F.col("row").alias("centre"), F.lit(0.0).alias("angle"))
    return members.unionByName(alone)


def _close_pairs(centres: DataFrame, limit: float, space: Workspace) -> DataFrame:
    """``a, b``: the pairs of balls that may hold a link, ``a`` smaller than ``b``.

    Balls are close when the angle of their centres is at most ``limit`` and both radii.
    """
    sample = centres.orderBy("row").limit(AUDITED)
    audited = space.keep(_against_all(sample, centres, limit), "audited")
    wanted = audited.count()
    lists = None
    for n in range(MOST_ROUNDS):
        edges = _adjacent(centres, range(100 + n * TABLES, 100 + (n + 1) * TABLES), limit)
        lists = space.keep(_nearest(edges if lists is None else edges.unionByName(lists)), "lists")
        for _ in range(2):
            lists = space.keep(_nearest(_refined(lists, centres, limit).unionByName(lists)), "lists")
        missing = audited.join(lists, ["a", "b"], "left_anti").count()
        if missing <= (1 - LEAST_RECALL) * wanted:
            break
    found = lists.filter("close").select("a", "b").union(audited.select("a", "b"))
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _pairs_of(rows: np.ndarray, radius: np.ndarray, x: np.ndarray, limit: float, keep: int) -> list[np.ndarray]:
    """The pairs of a block, in both directions, that are close or among the ``keep`` nearest of ``a``: a, b, cosine, close."""
    cosine = x @ x.T
    np.fill_diagonal(cosine, -2)
    angle = np.degrees(np.arccos(np.clip(cosine, -1, 1)))
    close = (angle <= limit + radius[:, None] + radius[None] + _SLACK) & (rows[:, None] != rows[None])
    least = np.partition(cosine, -keep, axis=1)[:, -keep, None] if len(rows) > keep else -1
    i, j = np.nonzero((close | (cosine >= least)) & (rows[:, None] != rows[None]))
    return [rows[i], rows[j], cosine[i, j].astype(np.float64), close[i, j]]


_EDGES = "a long, b long, cosine double, close boolean"


def _edges(found: list[list[np.ndarray]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["a", "b", "cosine", "close"])


def _adjacent(centres: DataFrame, tables: range, limit: float) -> DataFrame:
    """Pairs of centres that stand side by side when all are sorted by a code."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _directions(_matrix(batch.column("code"), np.int8))
            for t in tables:
                key = pa.array(_hashes(x, t, 4))
                columns = [pa.array(np.full(len(x), t)), key, *(batch.column(c) for c in ("row", "radius", "code"))]
                yield pa.RecordBatch.from_arrays(columns, ["t", "key", "row", "radius", "code"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, radius = batch.column("row").to_numpy(), batch.column("radius").to_numpy()
            x = _directions(_matrix(batch.column("code"), np.int8))
            blocks = [slice(i, i + BLOCK) for i in range(0, len(rows), BLOCK)]
            yield _edges([_pairs_of(rows[s], radius[s], x[s], limit, 3) for s in blocks])

    keys = centres.mapInArrow(coded, "t long, key long, row long, radius double, code binary")
    return keys.repartitionByRange("t", "key", "row").sortWithinPartitions("t", "key", "row").mapInArrow(compared, _EDGES)


def _nearest(edges: DataFrame) -> DataFrame:
    """Each centre's nearest neighbours, and all close ones."""
    once = edges.repartition("a").groupBy("a", "b").agg(F.max("cosine").alias("cosine"), F.max("close").alias("close"))
    place = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("cosine"), "b"))
    return once.withColumn("place", place).filter((F.col("place") <= LISTED) | F.col("close")).drop("place")


def _refined(lists: DataFrame, centres: DataFrame, limit: float) -> DataFrame:
    """Pairs of centres that share a neighbour, or where one is a neighbour's neighbour of the other."""
    place = F.row_number().over(Window.partitionBy("v").orderBy(F.desc("cosine"), "row"))
    forward = lists.select(F.col("a").alias("v"), F.col("b").alias("row"), "cosine")
    back = lists.select(F.col("b").alias("v"), F.col("a").alias("row"), "cosine")
    # Close neighbours beyond the nearest ones meet in blocks of their own.
    around = [df.withColumn("part", F.floor((place - 1) / LISTED)) for df in (forward, back)]
    own = centres.select(F.col("row").alias("v"), "row", F.lit(2.0).alias("cosine"), F.lit(0).cast("long").alias("part"))
    around = around[0].union(around[1]).union(own).select("v", "part", "row").distinct()
    around = around.join(centres.select("row", "radius", "code"), "row")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, runs in whole_runs(batches, "v", "part"):
            rows, radius = batch.column("row").to_numpy(), batch.column("radius").to_numpy()
            x = _directions(_matrix(batch.column("code"), np.int8))
            yield _edges([_pairs_of(rows[s], radius[s], x[s], limit, 3) for s in runs])

    return around.repartition("v", "part").sortWithinPartitions("v", "part").mapInArrow(compared, _EDGES)


def _against_all(sample: DataFrame, centres: DataFrame, limit: float) -> DataFrame:
    """The close pairs of a bounded sample of centres with all others."""
    taken = sample.select("row", "radius", "code").toArrow().combine_chunks()
    if not len(taken):
        return centres.sparkSession.createDataFrame([], _EDGES)
    rows, radius = taken["row"].to_numpy(), taken["radius"].to_numpy()
    x = _directions(_matrix(taken["code"], np.int8))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                others, width = part.column("row").to_numpy(), part.column("radius").to_numpy()
                cosine = x @ _directions(_matrix(part.column("code"), np.int8)).T
                angle = np.degrees(np.arccos(np.clip(cosine, -1, 1)))
                close = (angle <= limit + radius[:, None] + width[None] + _SLACK) & (rows[:, None] != others[None])
                i, j = close.nonzero()
                yield _edges([[rows[i], others[j], cosine[i, j].astype(np.float64), close[i, j]]])

    return centres.mapInArrow(compared, _EDGES)


def _links(
    close: DataFrame, centres: DataFrame, balls: DataFrame, units: DataFrame, least: float, limit: float, space: Workspace
) -> tuple[DataFrame, DataFrame]:
    """How many vectors of other balls each one links with (``row, linked``), and the balls that links join (``a, b``)."""
    middles = centres.select("row", "radius", "members").join(units, "row")
    sides = [middles.select(F.col("row").alias(c), *(F.col(x).alias(f"{x}_{c}") for x in ("radius", "members", "unit"))) for c in "ab"]

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosine = (_matrix(batch.column("unit_a"), np.float64) * _matrix(batch.column("unit_b"), np.float64)).sum(axis=1)
            angle, width = np.degrees(np.arccos(np.clip(cosine, -1, 1))), batch.column("radius_a").to_numpy() + batch.column("radius_b").to_numpy()
            all_linked = np.where(width > 0, angle + width < limit - 1e-6, cosine >= least)
            unsure = ~all_linked & (width > 0) & (angle - width < limit + 1e-6)
            columns = [*(batch.column(c) for c in ("a", "b", "members_a", "members_b")), pa.array(all_linked), pa.array(unsure)]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "members_a", "members_b", "all_linked", "unsure"])

    kinds = "a long, b long, members_a long, members_b long, all_linked boolean, unsure boolean"
    pairs = space.keep(close.join(sides[0], "a").join(sides[1], "b").mapInArrow(judged, kinds), "judged")

    whole = pairs.filter("all_linked").select(F.inline(F.array(
        F.struct(F.col("a").alias("centre"), F.col("members_b").alias("linked")), F.struct(F.col("b").alias("centre"), F.col("members_a").alias("linked"))
    )))
    whole = balls.join(whole.groupBy("centre").agg(F.sum("linked").alias("linked")), "centre").select("row", "linked")

    blocks = {c: F.ceil(F.col(f"members_{c}") / MEMBERS) for c in "ab"}
    split = pairs.filter("unsure").withColumns({f"blocks_{c}": n for c, n in blocks.items()})
    for c in "ab":
        split = split.withColumn(f"block_{c}", F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"blocks_{c}") - 1)))
    split = split.withColumn("pair", F.monotonically_increasing_id()).drop("members_a", "members_b")
    split = space.keep(split, "split")
    members = balls.join(units, "row")
    sides = [
        split.select("pair", "a", "b", F.col(c).alias("centre"), F.col(f"blocks_{c}").alias("n"), F.col(f"block_{c}").alias("block"))
        .join(members, "centre").filter(F.pmod("row", "n") == F.col("block")).select("pair", F.lit(k).alias("side"), "a", "b", "row", "unit")
        for k, c in enumerate("ab")
    ]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, runs in whole_runs(batches, "pair"):
            x, side = _matrix(batch.column("unit"), np.float64), batch.column("side").to_numpy()
            linked = np.zeros(len(x), dtype=np.int64)
            for run in runs:
                middle = run.start + int(np.searchsorted(side[run], 1))
                both = x[run.start : middle] @ x[middle : run.stop].T >= least
                linked[run.start : middle], linked[middle : run.stop] = both.sum(axis=1), both.sum(axis=0)
            columns = [*(batch.column(c) for c in ("row", "a", "b")), pa.array(linked)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "a", "b", "linked"])

    met = sides[0].union(sides[1]).repartition("pair").sortWithinPartitions("pair", "side")
    met = space.keep(met.mapInArrow(counted, "row long, a long, b long, linked long").filter("linked > 0"), "met")
    counts = whole.union(met.select("row", "linked")).groupBy("row").agg(F.sum("linked").alias("linked"))
    joined = pairs.filter("all_linked").select("a", "b").union(met.select("a", "b").distinct())
    return counts, joined
