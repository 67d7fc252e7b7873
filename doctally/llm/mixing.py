"""A training mix that takes equal blocks of words from each source by highest quotients.

Each source is dealt into shards by a seeded hash.  The documents of a shard
stand in seeded order and its words are cut into blocks of equal length.  The
blocks of the whole mix go to the sources by the Sainte-Laguë rule, which gives
each next block to the highest quotient of votes and odd divisors.  A source's
blocks go to its shards by the same rule.  A shard first gives whole passes over
its words, then a seeded run of blocks.

The number of shards grows with the square root of a source's size, so neither a
shard's documents nor a source's shards become too many for one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doctally.llm.workspace import Workspace

WORDS = r"[^\x20\x09-\x0D]+"
#: Words in a block, to the nearest block that divides a shard evenly.
BLOCK_WORDS = 64
_SHARD_SCALE = 16


def highest_quotients(parties: DataFrame, votes: str, seats: str, key: str, group: list[str]) -> DataFrame:
    """``parties`` with ``quota``, the seats of each party within its ``group``.

    ``seats`` has the group's seats on each of its rows.  All quotients but the
    last few are certain to win or to lose, so only about two for each party
    are ranked, whatever the number of seats.
    """
    whole = Window.partitionBy(*group)
    total, n = F.sum(votes).over(whole), F.count("*").over(whole)
    bounds = parties.withColumns({
        "_sure": F.floor(F.greatest(F.lit(0.0), (F.col(seats) - n / 2) / total * F.col(votes)) + 0.5),
        "_most": F.floor((F.col(seats) + n / 2) / total * F.col(votes) + 0.5) + 1,
    }).withColumn("_open", F.col(seats) - F.sum("_sure").over(whole))
    quotients = bounds.filter("_most > _sure").withColumn("_j", F.explode(F.sequence("_sure", F.col("_most") - 1)))
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc(F.col(votes) / (2 * F.col("_j") + 1)), key, "_j"))
    won = quotients.withColumn("_rank", rank).filter("_rank <= _open").groupBy(*group, key).agg(F.count("*").alias("_won"))
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"w.{c}")) for c in [*group, key]]
    joined = bounds.alias("p").join(won.alias("w"), same, "left")
    quota = (F.coalesce("_sure", F.lit(0)) + F.coalesce("_won", F.lit(0))).cast("bigint").alias("quota")
    return joined.select(*[F.col(f"p.{c}") for c in parties.columns], quota)


def source_targets(sources: DataFrame, share: float, most_repeats: int) -> DataFrame:
    """``sources`` (source, weight, source_size) with ``target``, the words to take from each.

    All targets sum to ``share`` times all words.  A target stops at
    ``most_repeats`` times its source, and what exceeds it goes to the other
    sources by weight.
    """
    most = F.col("source_size") * most_repeats
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("full_at"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    ranked = sources.withColumn("full_at", most / F.col("weight")).withColumns({
        "left": F.sum("source_size").over(everything) * share - (F.sum(most).over(order) - most),
        "weights": F.sum("weight").over(everything) - (F.sum("weight").over(order) - F.col("weight")),
    })
    # Sources fill up in the order of full_at; the first that does not fill sets the level of all later ones.
    level = F.min(F.when(F.col("left") / F.col("weights") < F.col("full_at"), F.struct("full_at", (F.col("left") / F.col("weights")).alias("level")))).over(everything)
    target = F.least(most.cast("double"), F.coalesce(level["level"] * F.col("weight"), most.cast("double")))
    return ranked.select("source", "weight", "source_size", target.alias("target"))


def plan_mix(
    docs: DataFrame, weigh, share: float, most_repeats: int = 2, seed: int = 11,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """What the mix takes of each document: one row per row of ``docs``.

    ``weigh`` turns the table of sources (source, source_size) into one that
    also has a positive ``weight``.  ``passes`` is how often a document is taken
    whole; once more its words from ``first_word`` up to ``end_word`` are taken.
    ``taken`` is the number of words in all, repeats counted.  The result
    depends only on the rows and ``seed``.

    A null source is a source of its own.  A null or blank text has size 0 and
    nothing is taken of it.  Rows that repeat an id or are equal are documents
    of their own; a null id is an id like others.  An empty table gives no rows.
    """
    space = Workspace(docs.sparkSession, "mix")
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORDS)), F.lit(0)).cast("bigint")
    sizes = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.xxhash64(text_col).alias("text_key"), size.alias("size"))
    sizes = space.keep(sizes, "sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = space.keep(source_targets(weigh(sources), share, most_repeats), "targets")

    of_source = F.col("d.source").eqNullSafe(F.col("t.source"))
    shard = F.pmod(F.xxhash64("id", F.lit(seed)), F.ceil(F.sqrt("source_size") / _SHARD_SCALE) + 1)
    dealt = sizes.alias("d").join(targets.alias("t"), of_source).select("d.*", "source_size", "target", shard.alias("shard"))
    dealt = space.keep(dealt, "dealt")
    shards = dealt.filter("size > 0").groupBy("source", "shard", "source_size", "target").agg(F.sum("size").alias("words"))
    shards = shards.withColumn("blocks", F.greatest(F.lit(1), F.round(F.col("words") / BLOCK_WORDS)).cast("bigint"))

    wanted = shards.groupBy("source").agg((F.sum("blocks") * F.first("target") / F.first("source_size")).alias("votes"))
    wanted = wanted.withColumns({"all": F.lit(0), "seats": F.round(F.sum("votes").over(Window.partitionBy(F.lit(0)))).cast("bigint")})
    wanted = highest_quotients(wanted.filter("votes > 0"), "votes", "seats", "source", ["all"])
    of_source = F.col("s.source").eqNullSafe(F.col("q.source"))
    shards = shards.alias("s").join(wanted.alias("q"), of_source).select("s.*", F.col("q.quota").alias("seats"))
    shards = highest_quotients(shards, "blocks", "seats", "shard", ["source"])
    quota = F.least("quota", F.col("blocks") * most_repeats)
    shards = shards.withColumns({"passes": F.floor(quota / F.col("blocks")), "rest": F.pmod(quota, "blocks")})
    skipped = F.pmod(F.xxhash64("source", "shard", F.lit(seed)), F.col("blocks") - F.col("rest") + 1)
    shards = shards.select(
        F.col("source").alias("of"), F.col("shard").alias("at"), "passes",
        F.floor(skipped * F.col("words") / F.col("blocks")).alias("from"),
        F.floor((skipped + F.col("rest")) * F.col("words") / F.col("blocks")).alias("to"),
    )

    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64("id", F.lit(seed + 1)), "id", "text_key", "size")
    before = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = dealt.withColumn("before", before)
    placed = placed.join(shards, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("at")), "left")

    def inside(edge: str) -> Column:
        """A place in the shard as a word of the document, or its nearest end."""
        return F.coalesce(F.least(F.greatest(F.col(edge) - F.col("before"), F.lit(0)), "size"), F.lit(0)).cast("bigint")

    plan = placed.withColumns({"first_word": inside("from"), "end_word": inside("to"), "passes": F.coalesce("passes", F.lit(0))})
    taken = F.col("passes") * F.col("size") + F.col("end_word") - F.col("first_word")
    plan = plan.select(
        F.col("id").alias(id_col), "text_key", "size", "source_size", "target", taken.cast("bigint").alias("taken"),
        "passes", "first_word", "end_word",
    )
    plan = space.keep(plan, "result")
    space.drop()
    return plan


def mixed_documents(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents of a mix, each as often as ``plan`` takes it, with the columns of ``docs``.

    A part of a document has the text of its words with the white space before
    each.  Rows with the same id and text are taken as one of them.
    """
    whole = F.filter(F.sequence(F.lit(0), "passes"), lambda i: i > 0)
    ranges = F.concat(
        F.transform(whole, lambda i: F.struct(F.lit(0).cast("bigint").alias("a"), F.col("size").alias("b"))),
        F.when(F.col("end_word") > F.col("first_word"), F.array(F.struct(F.col("first_word").alias("a"), F.col("end_word").alias("b"))))
        .otherwise(F.array().cast("array<struct<a: bigint, b: bigint>>")),
    )
    plan = plan.filter("taken > 0").select(F.col(id_col).alias("id"), F.col("text_key").alias("key"), "size", F.explode(ranges).alias("part"))
    plan = plan.groupBy("id", "key", "size").agg(F.collect_list("part").alias("parts"))
    # Each row is one value, so its columns can have any name.
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(id_col).alias("of"), F.xxhash64(text_col).alias("text_key"))
    row, text = F.col("row"), F.col("row")[text_col]
    joined = rows.dropDuplicates(["of", "text_key"]).join(plan, F.col("of").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")))
    joined = joined.withColumn("part", F.explode("parts"))
    words = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*" + WORDS), F.lit(0))
    part = F.array_join(F.slice(words, (F.col("part.a") + 1).cast("int"), (F.col("part.b") - F.col("part.a")).cast("int")), "")
    taken = F.when((F.col("part.a") == 0) & (F.col("part.b") == F.col("size")), text).otherwise(part)
    return joined.select(*((taken if c == text_col else row[c]).alias(c) for c in docs.columns))
