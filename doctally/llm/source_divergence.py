"""How the words of each source differ from those of the other sources in its language.

The counts of a source's terms are stored as bitmaps: one for each (source, count),
with a bit for each term that occurs so often there.  For two sources, ANDing two
bitmaps and counting the bits gives the number of terms that have one count here and
another there.  All terms of such a cell differ by the same amount, so the divergence
of a pair is a sum over cells, not over terms.  Terms that one of the sources lacks have
no bitmap; their cells follow from the totals.

Bitmaps are cut into words of 64 terms.  Spark brings the bitmaps of a word together, so a
task compares a few at a time, whatever the size of the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doctally.llm.hashing import ALPHABETIC, hashes_at, lowered, word_places
from doctally.llm.runs import whole_runs
from doctally.llm.workspace import Workspace

#: A share of all occurrences is given in billionths.
SHARES = 1_000_000_000
#: Terms numbered by one task; words of rare terms have few bitmaps, so terms are numbered by frequency.
NUMBERED_TOGETHER = 1 << 14
#: Bytes of text counted at a time, unless one text is longer; counting takes about 20 times as much memory.
_TEXT_BYTES = 1 << 22
#: Bitmaps of one word that are compared with as many others at a time.
_MAPS = 1024


def source_divergence(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    least_documents: int = 3,
    top_terms: int = 200,
) -> DataFrame:
    """Rows ``lang, source, part, item, value, rank``: what sets a source apart, largest first.

    A language's terms are those found in ``least_documents`` of its documents.  A source
    gives a term the share ``p`` of its occurrences, after adding one to each count; ``q``
    is the share that it is compared with, and the term's value is ``(p - q)² / q``.
    In part ``pair``, ``item`` is another source of the language and ``value`` the sum over
    all terms.  In part ``term``, ``item`` is a term that the source uses more than its
    language does; only the first ``top_terms`` are listed.  Ties are ranked by item.

    Null texts, languages and sources count as empty.  A source without terms is compared
    like any other; in a language without terms every pair has the value 0.  A row that
    repeats another counts as a document of its own.  An empty table gives no rows.
    """
    space = Workspace(docs.sparkSession, "source-divergence")
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (lang_col, source_col, text_col)))
    counts = texts.mapInArrow(_term_counts, "lang string, source string, term string, n long, docs long")
    counts = counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    counts = space.keep(counts, "counts")
    terms = counts.filter("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"))
    terms = space.keep(terms.filter(F.col("docs") >= least_documents).drop("docs"), "terms")

    parts = terms.count() // NUMBERED_TOGETHER + 1
    terms = terms.withColumn("part", F.pmod(F.xxhash64("term"), F.lit(parts)))
    numbered = Window.partitionBy("lang", "part").orderBy(F.desc("total"), "term")
    terms = space.keep(terms.withColumn("place", F.row_number().over(numbered) - 1), "numbered")
    used = space.keep(counts.drop("docs").join(terms, ["lang", "term"]), "used")

    sizes = terms.groupBy("lang").agg(F.count("*").alias("v"), F.sum("total").alias("lang_n"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("group_n"))
    groups = counts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = space.keep(groups.na.fill(0), "groups")

    listed = _terms_apart(used, groups, top_terms)
    pairs = _pairs(used, groups, space)
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("rank", F.row_number().over(ranked))
    answer = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", "rank").unionByName(listed)
    answer = space.keep(answer, "result")
    space.drop()
    return answer


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term by source, and a row without a term for each source."""
    for batch in _pieces(batches):
        groups: dict[tuple[str, str], int] = {}
        group, texts, found, at = [], [], [], 0
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            data = lowered(text)
            starts, ends = word_places(data, ALPHABETIC)
            term, first, n = np.unique(hashes_at(data, starts, ends), return_index=True, return_counts=True)
            found.append((term, starts[first] + at, ends[first] - starts[first], n))
            group.append(np.full(len(term), groups.setdefault((lang, source), len(groups))))
            texts.append(data)
            at += len(data)
        term, start, size, n = (np.concatenate(c) for c in zip(*found, strict=True))
        group = np.concatenate(group)
        order = np.lexsort((term, group))
        term, group = term[order], group[order]
        new = np.flatnonzero(np.concatenate([[True], (term[1:] != term[:-1]) | (group[1:] != group[:-1])])[: len(term)])
        docs = np.diff(np.append(new, len(term)))
        n = np.add.reduceat(n[order], new) if len(new) else n
        words = _strings(np.concatenate(texts), start[order][new], size[order][new])
        names = [pa.array(c, pa.string()).take(pa.array(np.append(group[new], np.arange(len(groups))))) for c in zip(*groups, strict=True)]
        none = len(groups)
        columns = [*names, pa.concat_arrays([words, pa.nulls(none, pa.string())])]
        columns += [pa.array(np.append(c, np.zeros(none, dtype=np.int64))) for c in (n, docs)]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in smaller batches, cut where their texts, the last column, exceed ``_TEXT_BYTES`` together."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(batch.num_columns - 1)).to_numpy(), dtype=np.int64)
        at = 0
        while at < len(batch):
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + _TEXT_BYTES, "right")))
            yield batch.slice(at, end - at)
            at = end


def _strings(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> pa.Array:
    """The pieces of a text of given starts and sizes in bytes."""
    ends = np.cumsum(size)
    taken = data[np.repeat(start - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)]
    offsets = pa.py_buffer(np.append(0, ends).astype(np.int64))
    return pa.LargeStringArray.from_buffers(len(size), offsets, pa.py_buffer(taken)).cast(pa.string())


def _share(n: str, total: str) -> Column:
    """The share of a term with ``n`` occurrences, in billionths; null in a language without terms."""
    with_one = (F.col(n).cast("decimal(20,0)") + 1) * SHARES
    whole = F.nullif((F.col(total) + F.col("v")).cast("decimal(20,0)"), F.lit(0))
    return 1 + F.call_function("div", with_one, whole)


def _value(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _terms_apart(used: DataFrame, groups: DataFrame, top_terms: int) -> DataFrame:
    """The terms that a source uses more than its language does."""
    shares = used.join(groups, ["lang", "source"]).withColumns({"p": _share("n", "group_n"), "q": _share("total", "lang_n")})
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    found = shares.filter("p > q").withColumns({"value": _value(F.col("p"), F.col("q")), "item": F.col("term")})
    found = found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= top_terms)
    return found.select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank")


def _pairs(used: DataFrame, groups: DataFrame, space: Workspace) -> DataFrame:
    """The divergence of every source from every other one of its language."""
    groups = groups.withColumn("none", F.lit(0)).withColumn("p_none", _share("none", "group_n"))
    word = ["lang", "part", F.floor(F.col("place") / 64).alias("word")]
    bit = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("place") % 64).cast("int")))
    maps = used.groupBy(*word, "source", "n").agg(bit.alias("bits"))
    maps = space.keep(maps.join(groups, ["lang", "source"]).withColumn("p", _share("n", "group_n")), "bitmaps")
    place = ["lang", "part", "word"]
    shared = maps.select(*place, "source", "bits", "p", "p_none").repartition(*place).sortWithinPartitions(*place, "source")
    shared = shared.mapInArrow(_shared_terms, "lang string, source string, item string, value long")

    # As if no term were shared: a term of one source has no occurrence in the other, and the rest has none in both.
    there = groups.select("lang", F.col("source").alias("item"), F.col("p_none").alias("q_none"))
    pairs = space.keep(groups.join(there, "lang").filter("source <> item"), "pairs")
    wide = "decimal(20,0)"
    levels = maps.groupBy("lang", "source", "p").agg(F.sum(F.bit_count("bits")).cast(wide).alias("terms"))
    both = _value(F.col("p_none"), F.col("q_none"))
    keys = ["lang", "source", "item"]
    here = pairs.join(levels, ["lang", "source"])
    here = here.select(*keys, (F.col("terms") * (_value(F.col("p"), F.col("q_none")) - both)).alias("value"))
    there = pairs.join(levels.withColumnsRenamed({"source": "item", "p": "q"}), ["lang", "item"])
    there = there.select(*keys, (F.col("terms") * (_value(F.col("p_none"), F.col("q")) - both)).alias("value"))
    rest = pairs.select(*keys, F.coalesce(F.col("v").cast(wide) * both, F.lit(0)).alias("value"))
    parts = here.union(there).union(rest).union(shared.withColumn("value", F.col("value").cast(wide)))
    return parts.groupBy(*keys).agg(F.sum("value").cast("long").alias("value"))


def _shared_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """By how much the terms that two sources share change their divergence, from the joint cells of their bitmaps."""

    def apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p[:, None] - q[None]) ** 2 // q[None]

    for batch, runs in whole_runs(batches, "lang", "part", "word"):
        langs, sources = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
        lang, source = (c.indices.to_numpy().astype(np.int64) for c in (langs, sources))
        bits = batch.column("bits").to_numpy().view(np.uint64)
        p, none = batch.column("p").to_numpy(), batch.column("p_none").to_numpy()
        keys, values = [], []
        for run in runs:
            for i in range(run.start, run.stop, _MAPS):
                a = slice(i, min(i + _MAPS, run.stop))
                for j in range(run.start, run.stop, _MAPS):
                    b = slice(j, min(j + _MAPS, run.stop))
                    terms = np.bitwise_count(bits[a, None] & bits[None, b]).astype(np.int64)
                    change = terms * (apart(p[a], p[b]) - apart(p[a], none[b]) - apart(none[a], p[b]) + apart(none[a], none[b]))
                    first, second = (np.flatnonzero(np.diff(source[x], prepend=-1)) for x in (a, b))
                    change = np.add.reduceat(np.add.reduceat(change, first, axis=0), second, axis=1)
                    pair = source[a][first][:, None] * len(sources.dictionary) + source[b][second][None]
                    keys.append((pair + lang[run.start] * len(sources.dictionary) ** 2)[change != 0])
                    values.append(change[change != 0])
        keys, where = np.unique(np.concatenate(keys), return_inverse=True)
        value = np.zeros(len(keys), dtype=np.int64)
        np.add.at(value, where, np.concatenate(values))
        pair, n = keys % len(sources.dictionary) ** 2, len(sources.dictionary)
        columns = [langs.dictionary.take(pa.array(keys // n**2)), *(sources.dictionary.take(pa.array(k)) for k in (pair // n, pair % n))]
        different = pa.array(pair // n != pair % n)
        yield pa.RecordBatch.from_arrays([*columns, pa.array(value)], ["lang", "source", "item", "value"]).filter(different)
