"""Quality rules on whole documents and on lines that many documents of a host share.

A document fails at once when it is short or mostly repeats itself.  After that,
every line is counted over the documents of its host.  A line found in more than
``HOST_DOCUMENTS`` of them is boilerplate, however large the host is, and is
removed, except from the first document that has it.  A document that keeps too
small a part of its words is rejected as depleted.

Exact copies count as one document.  So a text that was merely copied is not
taken for boilerplate; removing copies is the work of a near-duplicate step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doctally.llm.workspace import Workspace

_SPACE = r"\x20\x09-\x0D"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: A line is boilerplate in more documents of a host than this.
HOST_DOCUMENTS = 20
#: Part of its words that a document must keep.
LEAST_KEPT = 0.25


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"[^{_SPACE}]+"), F.lit(0))


def repeated_window_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more in ``words``.

    Windows are sorted by hash, so equal ones become neighbours and no window is
    compared with all others.
    """

    def of_hashes(h: Column) -> Column:
        last = F.greatest(F.size(h) - 3, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(
            F.xxhash64(F.get(h, i), F.get(h, i + 1), F.get(h, i + 2)).alias("h"), i.alias("i")))

    def repeated(w: Column) -> Column:
        found = F.filter(w, lambda x, j: (F.get(w, j - 1)["h"] == x["h"]) | (F.get(w, j + 1)["h"] == x["h"]))
        return F.sort_array(F.transform(found, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        reach = F.transform(at, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - p, F.lit(3))))
        return F.aggregate(reach, F.lit(0), lambda a, b: a + b)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return _let(F.sort_array(_let(hashes, of_hashes)), lambda w: _let(repeated(w), covered)).cast("bigint")


def text_counts(text: Column) -> Column:
    """A struct of the counts that the rules on single documents use; all are 0 for a null text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.regexp_replace(text, f"[{_SPACE}]+", "")).cast("bigint").alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("bigint").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
            repeated_window_words(words).alias("n_repeat_words"),
        )

    return _let(_words(text), counts)


def _line_key(line: Column) -> Column:
    """Hash of a line in lower case, with its white space squeezed."""
    return F.xxhash64(F.trim(F.regexp_replace(F.lower(line), f"[{_SPACE}]+", " ")))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``boilerplate_words``, ``boilerplate`` and ``kept``.

    ``boilerplate`` holds the keys of the lines to remove.  A null host is a host
    of its own.  A null or blank text has no words and fails.  A null id is an
    id like others.  Rows that repeat an id share the lines to remove.  An empty
    table gives no rows, and other columns are ignored.
    """
    space = Workspace(docs.sparkSession, "line-quality")
    texts = docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), F.col(text_col).alias("text"))
    lines = F.transform(F.split("text", "\n"), lambda line: F.struct(_line_key(line).alias("line"), F.size(_words(line)).alias("n")))
    lines = texts.select("id", "host", F.xxhash64("text").alias("copy"), F.explode(lines).alias("x")).filter("x.n > 0")
    lines = space.keep(lines.groupBy("id", "host", "copy", "x.line").agg(F.sum("x.n").alias("n")), "lines")

    spread = lines.groupBy("host", "line", "copy").agg(F.min("id").alias("first"))
    spread = spread.groupBy("host", "line").agg(F.count("*").alias("n_docs"), F.min("first").alias("first"))
    frequent = spread.filter(F.col("n_docs") > HOST_DOCUMENTS)
    found = lines.alias("l").join(frequent.alias("f"), F.col("l.host").eqNullSafe(F.col("f.host")) & (F.col("l.line") == F.col("f.line")))
    found = found.filter(~F.col("id").eqNullSafe(F.col("first")))
    found = found.groupBy("l.id", "l.host", "copy").agg(F.sum("n").alias("boilerplate_words"), F.collect_set("l.line").alias("boilerplate"))

    counted = texts.select("id", "host", F.xxhash64("text").alias("copy"), text_counts(F.col("text")).alias("counts"))
    same = F.col("d.id").eqNullSafe(F.col("f.id")) & F.col("d.host").eqNullSafe(F.col("f.host")) & (F.col("d.copy") == F.col("f.copy"))
    judged = counted.alias("d").join(found.alias("f"), same, "left").select(
        F.col("d.id").alias(id_col), F.col("d.host").alias(host_col), F.col("d.copy").alias("text_key"), "counts.*",
        F.coalesce("boilerplate_words", F.lit(0)).cast("bigint").alias("boilerplate_words"), "boilerplate",
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    depleted = F.col("n_words") - F.col("boilerplate_words") < LEAST_KEPT * F.col("n_words")
    return judged.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & ~depleted)


def clean(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The documents that pass, without their boilerplate lines; all other columns stay as they are."""
    verdicts = judge(docs, id_col, text_col, host_col).filter("kept")
    verdicts = verdicts.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), F.col("text_key").alias("key"), F.col("boilerplate").alias("lines"))
    verdicts = verdicts.dropDuplicates(["id", "host", "key"])
    # Each row is one value, so its columns can have any name.
    rows = docs.select(F.struct(*map(_quoted, docs.columns)).alias("row"))
    row, text = F.col("row"), F.col("row")[text_col]
    same = row[id_col].eqNullSafe(F.col("id")) & row[host_col].eqNullSafe(F.col("host")) & (F.xxhash64(text) == F.col("key"))
    left = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains("lines", _line_key(line)))
    cleaned = F.when(F.col("lines").isNull(), text).otherwise(F.array_join(left, "\n"))
    return rows.join(verdicts, same).select(*((cleaned if c == text_col else row[c]).alias(c) for c in docs.columns))


def _quoted(name: str) -> Column:
    return F.col(f"`{name}`")
