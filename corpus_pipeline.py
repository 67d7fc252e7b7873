"""From raw documents to token files: clean, deduplicate, decontaminate, mix and tokenize.

Each stage takes what the one before it kept.  ``run`` writes every stage's
result as Parquet to the shared folder and reads it back, so a lost executor
costs at most one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doctally.llm.line_quality import clean
from doctally.llm.mixing import mixed_documents, plan_mix
from doctally.llm.queries import END_ID, tokenizer_definition, weigh_in_turn
from doctally.llm.shingle_join import without_near_duplicates
from doctally.llm.suffix_match import without_matches
from doctally.llm.token_shards import read_documents, write_shards
from doctally.llm.workspace import Workspace
from doctally.sources import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject short, repetitive and depleted documents, and remove boilerplate lines from the others."""
    return _with_lengths(clean(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold a passage of a benchmark item."""
    return without_matches(docs, read_table(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as the weights of their sources ask for."""
    return _with_lengths(mixed_documents(docs, plan_mix(docs, weigh_in_turn, share=1.5)))


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the mix as token shards; returns each document's place, length and checksum in them."""
    path = f"{Workspace(spark, 'token-shards').root}/shards"
    write_shards(docs, path, tokenizer_definition(), END_ID)
    return read_documents(spark, path, with_tokens=False).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mix", source_mix),
    ("token files", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    space = Workspace(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = space.keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


def _with_lengths(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` counted again, where there is such a column."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.selectExpr(*[f"cast(length(text) as {kind}) as n_chars" if c == "n_chars" else f"`{c}`" for c, kind in docs.dtypes])
