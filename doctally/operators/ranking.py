"""Ranks and positions over a whole table without funnelling it into one task.

A global ``Window.orderBy`` moves every row into a single partition.  These
operators range-partition by the ordering instead, rank inside each partition,
and add the number of rows in the partitions before it.  Equal keys always land
in the same range partition, so ties share a rank across the table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from doctally.session import stable

_PID = "_range_pid"
_LOCAL = "_local_rank"


def _local_ranks(key_names: list[str], dense_rows: bool):
    def ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        rank = 0
        last = None
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            positions = pa.array(np.arange(seen + 1, seen + n + 1))
            if dense_rows:
                out = positions
            else:
                # A row starts a new tie group when any key differs from the previous row.
                starts = None
                for name in key_names:
                    col = batch.column(name)
                    prev = pa.concat_arrays([pa.array([last[name] if last else None], col.type), col.slice(0, n - 1)])
                    same = pc.or_kleene(
                        pc.and_kleene(pc.is_null(col), pc.is_null(prev)),
                        pc.fill_null(pc.equal(col, prev), False),
                    )
                    diff = pc.invert(pc.fill_null(same, False))
                    starts = diff if starts is None else pc.or_(starts, diff)
                if last is None:
                    starts = pa.concat_arrays([pa.array([True]), starts.slice(1)])
                group_start = pc.if_else(starts, positions, pa.scalar(None, pa.int64()))
                filled = pc.fill_null_forward(
                    pa.concat_arrays([pa.array([rank], pa.int64()), group_start])
                ).slice(1)
                out = filled
                rank = out[-1].as_py()
            last = {name: batch.column(name)[n - 1].as_py() for name in key_names}
            seen += n
            yield batch.append_column(_LOCAL, out)

    return ranks


def global_rank(
    df: DataFrame,
    keys: Sequence[Column],
    name: str,
    ties: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 1 plus the number of rows whose key is strictly smaller.

    ``keys`` are compared in order, ascending, nulls first; callers negate a
    measure to rank it descending.  With ``ties`` false, rows get consecutive
    positions instead (for keys known to be unique).  The work is spread over
    ``partitions`` range partitions (default: the session's shuffle
    partitions); the per-partition row counts form a table of one row per
    partition, small by construction, which is broadcast.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_names = [f"_k{i}" for i in range(len(keys))]
    order = [F.col(k).asc_nulls_first() for k in key_names]
    keyed = stable(df.select("*", *[k.alias(n_) for k, n_ in zip(keys, key_names)]))
    ranged = keyed.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ranged = ranged.withColumn(_PID, F.spark_partition_id())
    schema = T.StructType(ranged.schema.fields + [T.StructField(_LOCAL, T.LongType(), False)])
    local = stable(ranged.mapInArrow(_local_ranks(key_names, not ties), schema))
    sizes = local.groupBy(_PID).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PID, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    ranked = local.join(F.broadcast(offsets), _PID)
    out = ranked.withColumn(name, F.col("_offset") + F.col(_LOCAL))
    return out.drop(_PID, _LOCAL, "_offset", *key_names)


def rank_by_count(df: DataFrame, count_col: str, name: str = "rank") -> DataFrame:
    """Add ``name``: 1 plus the number of rows with a larger ``count_col``; ties share a rank.

    The ranks are computed on the histogram of counts.  A table whose counts
    sum to N has at most sqrt(2N) distinct counts, so the histogram stays small
    however many rows are ranked, and it is joined back on the count.
    """
    hist = df.groupBy(count_col).agg(F.count(F.lit(1)).alias("_n"))
    larger = F.sum("_n").over(
        Window.orderBy(F.col(count_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = hist.select(count_col, (F.coalesce(larger, F.lit(0)) + 1).cast("int").alias(name))
    return df.join(ranks, count_col)
