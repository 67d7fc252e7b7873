"""Toxicity scores for whole collections, from a subword classifier fitted on labelled rows."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doctally.llm.subword_classifier import Model, train


def fit(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", rows_per_label: int = 1500
) -> Model:
    """Train on the texts of at most ``rows_per_label`` documents of each label, chosen by a hash of their ids.

    Documents are chosen before any text is read, so only the chosen texts move.
    The share of label 1 is counted over all labelled documents.  Null labels and
    ids are left out; a null text counts as empty.  Of rows that repeat an id one
    is taken.  Without documents of both labels every text scores the share of
    label 1, or 0.5 when there is none at all.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).filter("label in (0, 1)")
    known = known.join(docs.select(F.col(id_col).alias("id")), "id", "left_semi")
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    picked = [known.filter(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(rows_per_label) for label in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.join(F.broadcast(picked[0].union(picked[1])), "id").groupBy("id", "label").agg(F.min("text").alias("text"))
    chosen = sorted(texts.collect(), key=lambda r: (r.label, r.id))
    return train([(r.text, r.label) for r in chosen], prior=counts.get(1, 0) / sum(counts.values()) if counts else 0.5)


def score_column(spark: SparkSession, model: Model, text: Column) -> Column:
    """Probability that a text is toxic; null and empty texts get the model's bias alone."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t.as_py()) for t in texts], pa.float64())

    return score.asNondeterministic()(text)
