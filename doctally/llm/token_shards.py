"""Token ids of documents in searchable shard files.

Documents are tokenized in ascending order of their ids, an end id after each.
Every shard row of the Parquet files holds the ids and lengths of its documents
and a wavelet matrix of all their tokens.  A reader can fetch one token, count a
token or look up its occurrences in the stored bytes without decoding a shard.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from doctally.llm.tokenizing import encoder
from doctally.llm.wavelet_matrix import WaveletMatrix

#: Tokens in a shard at least; the last one of a task has fewer.
SHARD_TOKENS = 1 << 20


def write_shards(docs: DataFrame, path: str, definition: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenize ``docs`` and write shard files to the new folder ``path``.

    ``definition`` is the JSON text of a byte-level BPE tokenizer.  A null or
    empty text gives the end id alone.  Null ids come first, and rows that
    repeat an id stay separate documents.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    kind = T.ArrayType(texts.schema["id"].dataType)
    fields = [("part", T.IntegerType()), ("shard", T.IntegerType()), ("ids", kind), ("lengths", T.ArrayType(T.LongType())),
              ("n_tokens", T.LongType()), ("tokens", T.BinaryType())]
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))
    ordered = ordered.select(F.spark_partition_id().alias("part"), "id", "text")
    shards = ordered.mapInArrow(lambda batches: _shards(batches, shared.value, end_id), T.StructType([T.StructField(*f) for f in fields]))
    shards.write.option("compression", "zstd").parquet(path)


def _shards(batches: Iterator[pa.RecordBatch], definition: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encode = encoder(definition).encode
    end = np.array([end_id], dtype=np.uint32)
    ids, tokens, size, shard, part = [], [], 0, 0, None

    def row() -> pa.RecordBatch:
        lengths = [len(t) + 1 for t in tokens]
        all_tokens = np.concatenate([x for t in tokens for x in (t, end)])
        columns = [[part], [shard], pa.concat_arrays(ids), lengths, [size], [WaveletMatrix.of(all_tokens).to_bytes()]]
        columns[2] = pa.ListArray.from_arrays(pa.array([0, len(columns[2])], pa.int32()), columns[2])
        kinds = [pa.int32(), pa.int32(), None, pa.list_(pa.int64()), pa.int64(), pa.binary()]
        columns = [c if k is None else pa.array([c] if k == pa.list_(pa.int64()) else c, k) for c, k in zip(columns, kinds)]
        return pa.RecordBatch.from_arrays(columns, ["part", "shard", "ids", "lengths", "n_tokens", "tokens"])

    for batch in batches:
        for i, text in enumerate(batch.column(2)):
            part = batch.column(0)[i].as_py()
            ids.append(batch.column(1).slice(i, 1))
            tokens.append(encode(text.as_py()))
            size += len(tokens[-1]) + 1
            if size >= SHARD_TOKENS:
                yield row()
                ids, tokens, size, shard = [], [], 0, shard + 1
    if ids:
        yield row()


def _placed(shards: DataFrame) -> DataFrame:
    """``shards`` with ``before``, the number of tokens in all earlier ones.

    The places, one small row for each shard, are sent to the tokens, which stay where they are.
    """
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("in_part"))
    earlier = F.sum("in_part").over(Window.orderBy("part")) - F.col("in_part")
    parts = parts.select("part", earlier.alias("before_part"))
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_tokens")
    starts = shards.select("part", "shard", "n_tokens").withColumn("within", within).join(parts, "part")
    starts = starts.select("part", "shard", (F.col("before_part") + F.col("within")).alias("before"))
    return shards.join(F.broadcast(starts), ["part", "shard"])


def read_documents(spark: SparkSession, path: str, with_tokens: bool = True) -> DataFrame:
    """One row per document, decoded from the shard files under ``path``.

    ``start`` is the number of tokens before the document in all files,
    ``n_tokens`` its own number with the end id, and ``ids_crc32`` a checksum of
    its ids as little-endian 32-bit integers.  ``tokens`` are the ids.
    """
    shards = spark.read.parquet(path)
    fields = [("id", shards.schema["ids"].dataType.elementType), ("start", T.LongType()), ("n_tokens", T.LongType()), ("ids_crc32", T.LongType())]
    fields += [("tokens", T.ArrayType(T.IntegerType()))] if with_tokens else []
    rows = _placed(shards).select("before", "ids", "lengths", "tokens")
    return rows.mapInArrow(lambda batches: _documents(batches, with_tokens), T.StructType([T.StructField(*f) for f in fields]))


def _documents(batches: Iterator[pa.RecordBatch], with_tokens: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            before, ids, lengths, data = (c[i] for c in batch.columns)
            tokens = WaveletMatrix.from_bytes(data.as_py()).values().astype("<u4")
            ends = np.cumsum(lengths.values.to_numpy())
            starts = ends - lengths.values.to_numpy()
            checks = [zlib.crc32(tokens[a:b]) for a, b in zip(starts, ends)]
            columns = [ids.values, pa.array(starts + before.as_py()), pa.array(ends - starts), pa.array(checks, pa.int64())]
            if with_tokens:
                offsets = pa.array(np.append(starts, ends[-1]).astype(np.int32))
                columns.append(pa.ListArray.from_arrays(offsets, pa.array(tokens.astype(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, ["id", "start", "n_tokens", "ids_crc32", "tokens"][: len(columns)])


def count_token(spark: SparkSession, path: str, token: int) -> int:
    """How often ``token`` occurs in all files, counted on the stored bit planes."""

    @F.arrow_udf("bigint")
    def count(shards: pa.Array) -> pa.Array:
        return pa.array([WaveletMatrix.from_bytes(s.as_py()).count(token) for s in shards], pa.int64())

    return spark.read.parquet(path).select(count("tokens").alias("n")).agg(F.sum("n")).first()[0] or 0
