"""The operators over the tables of a data folder, one function per job."""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doctally.llm.archive import read_archive, write_archive
from doctally.llm.line_quality import judge
from doctally.llm.mixing import plan_mix
from doctally.llm.neighbour_graph import linked_vectors
from doctally.llm.secrets import PATTERNS, secrets_column
from doctally.llm.shingle_join import similar_components
from doctally.llm.source_divergence import source_divergence
from doctally.llm.suffix_match import match_column, words_hit
from doctally.llm.token_shards import read_documents, write_shards
from doctally.llm.toxicity import fit, score_column
from doctally.llm.vector_codes import compress
from doctally.llm.workspace import Workspace
from doctally.sources import read_table

#: The id that ends each document in token files.
END_ID = 2


def tokenizer_definition(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """JSON text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token shards and read back each one's place, length and checksum."""
    path = f"{Workspace(spark, 'token-shards').root}/shards"
    write_shards(read_table(spark, sf_dir, "documents"), path, tokenizer_definition(), END_ID)
    return read_documents(spark, path, with_tokens=False).withColumnRenamed("id", "doc_id")


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages and read back each record's payload size, digest and type."""
    path = f"{Workspace(spark, 'archive').root}/pages"
    pages = read_table(spark, sf_dir, "pages")
    write_archive(pages, path)
    return read_archive(spark, path, with_payload=False).select(
        F.col("id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(pages.schema["page_id"].dataType).alias("refers_to"),
    )


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words."""
    found = match_column(F.col("text"), read_table(spark, sf_dir, "benchmark"))
    docs = read_table(spark, sf_dir, "documents").select("doc_id", found.alias("found"))
    items = F.array_sort(F.array_distinct("found.matches.item"))
    hit = words_hit(F.col("found.matches"))
    return docs.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        hit.alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("found.matches") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, learning from four fifths of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit(docs.filter(~held_out), read_table(spark, sf_dir, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), score_column(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _is_kind(*kinds: str):
    return lambda span: span["kind"].isin(*kinds)


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count and locate the secrets in every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", secrets_column(F.col("text")).alias("spans"))
    base = {k: F.filter("spans", _is_kind(k)) for k in PATTERNS}

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return docs.select(
        "doc_id",
        *(F.size(spans).cast("bigint").alias(f"n_{k}") for k, spans in base.items()),
        F.sha2(listed(F.filter("spans", _is_kind(*PATTERNS))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    found = similar_components(read_table(spark, sf_dir, "documents"))
    return found.withColumnRenamed("component", "component_id")


def weigh_in_turn(sources: DataFrame) -> DataFrame:
    """Weights of 3, 1 and 2, repeating, for the sources by name; a null source is the last."""
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, (3, 1, 2))), (place - 1) % 3 + 1))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix all sources to weights of 3, 1 and 2 in turn, half as many words again as there are."""
    plan = plan_mix(read_table(spark, sf_dir, "documents"), weigh_in_turn, share=1.5)
    return plan.drop("text_key")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every document by its own counts and by the lines it shares with others of its source."""
    return judge(read_table(spark, sf_dir, "documents")).drop("source", "text_key", "boilerplate")


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many near duplicates every embedding has, its group, and whether it is the one that stays."""
    found = linked_vectors(read_table(spark, sf_dir, "embeddings"))
    return found.withColumnRenamed("component", "component_id").withColumn("kept", F.col("vec_id") == F.col("component_id"))


def source_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that set each source apart."""
    return source_divergence(read_table(spark, sf_dir, "documents"))


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding as eight codebook entries, with the error of its code and of its label's codes."""
    coded, books = compress(read_table(spark, sf_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.withColumnRenamed("group_error", "label_error").withColumn("codebooks_sha256", F.lit(digest))
