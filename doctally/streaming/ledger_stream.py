"""Fold uploads into the ledger as they arrive, and keep running workload counts.

Upload records (the ``sheet_files`` schema) land as Parquet files in a landing
folder, in upload order; the rows of each upload are in the sheet-rows table.
A Structured Streaming query reads the landing folder and, per micro-batch,
folds the batch's uploads into the current ledger version:

* every readable list-layout upload with rows takes part; within a batch the
  latest upload of a key wins, then its lowest row number, and any batch row
  beats the state;
* the new state is written as ledger version ``batch_id + 1`` (version 0 is
  the stored ledger, cleaned), so every finished state stays readable.  A
  key's received month never changes, so only the months the batch touches
  are merged and written, as a delta version; the other months are read from
  earlier versions;
* counts per (received month, staff, department) are updated by adding the
  new survivors of the keys the batch touched and retracting their previous
  survivors.

The streaming checkpoint records which batches finished.  After a stop the
query resumes with the next batch; a batch that was interrupted is replayed,
and because its outputs are named by the batch id and finished outputs are
kept, nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doctally.layout import MERGE_KEY, MERGED_COLUMNS
from doctally.operators.merge import is_complete, ledger_only
from doctally.plans import stats
from doctally.sinks import LedgerStore
from doctally.sinks.ledger_store import MONTH
from doctally.sources import normalize_ledger_rows
from doctally.sources.uploads import normalize_batch_cells, upload_layout

COUNT_KEYS = ("received_month", "staff", "department")


def _counts(df: DataFrame) -> DataFrame:
    month = F.date_format("received_date", "yyyy-MM").alias("received_month")
    return df.groupBy(month, "staff", "department").agg(F.count(F.lit(1)).alias("doc_count"))


class LedgerStream:
    """A streaming fold of uploads into a versioned ledger under ``store_root``."""

    def __init__(
        self, spark: SparkSession, sheet_rows_path: str, ledger_rows_path: str, store_root: str,
        compact_every: int = 50,
    ):
        self.spark = spark
        self.sheet_rows_path = sheet_rows_path
        self.ledger_rows_path = ledger_rows_path
        self.store = LedgerStore(spark, store_root)
        # Every this many batches the state is also written in full, so reads
        # never overlay more than this many deltas.
        self.compact_every = compact_every

    # State ----------------------------------------------------------------
    def counts_path(self, version: int) -> str:
        return f"{self.store.root}/counts/v={version:06d}"

    def _counts_finished(self, version: int) -> bool:
        return self.store._exists(f"{self.counts_path(version)}/_SUCCESS")

    def initialize(self) -> None:
        """Write version 0: the stored ledger, normalised and deduplicated, and its counts."""
        if not self.store.is_finished(0):
            stored = normalize_ledger_rows(self.spark.read.parquet(self.ledger_rows_path))
            cleaned = ledger_only(stored).withColumns({
                "origin": F.lit("ledger"),
                "source_file": F.lit(None).cast("string"),
                "row_no": F.lit(None).cast("int"),
            })
            self.store.write(cleaned, stats.ledger_sort_keys(cleaned), version=0)
        if not self._counts_finished(0):
            _counts(self.store.read(0)).write.mode("overwrite").parquet(self.counts_path(0))

    def state(self, version: int | None = None) -> DataFrame:
        return self.store.read(version).select(*MERGED_COLUMNS)

    def counts(self, version: int | None = None) -> DataFrame:
        version = self.store.latest() if version is None else version
        return self.spark.read.parquet(self.counts_path(version))

    # One fold ---------------------------------------------------------------
    def fold(self, uploads: DataFrame, batch_id: int) -> None:
        """Fold one micro-batch of upload records into version ``batch_id``, giving ``batch_id + 1``."""
        target = batch_id + 1
        if self.store.is_finished(target, "deltas") and self._counts_finished(target):
            return
        previous = self.store.read(batch_id)
        self._log_rejected(uploads, target)
        usable = uploads.where(upload_layout() == F.lit("list")).select(
            "source_file", F.col("uploaded_at").alias("_up_at"), F.col("upload_id").alias("_up_id")
        )
        # A micro-batch holds a few uploads; their paths reach the scan as a filter.
        paths = [r[0] for r in usable.select("source_file").distinct().collect()]
        rows = self.spark.read.parquet(self.sheet_rows_path).where(F.col("source_file").isin(paths))
        batch = normalize_batch_cells(rows).where(is_complete()).join(usable, "source_file")
        batch = batch.withColumns({"origin": F.lit("batch"), "ledger_row": F.lit(None).cast("bigint"), "_p": F.lit(0)})
        month = F.date_format("received_date", "yyyy-MM")
        # One text for each month; they select the partitions to read.
        months = [r[0] for r in batch.select(month).distinct().collect()]
        in_months = F.col(MONTH).isin([m for m in months if m is not None])
        if None in months:
            in_months = in_months | F.col(MONTH).isNull()
        previous = previous.where(in_months)
        carried = previous.withColumns({
            "_p": F.lit(1), "_up_at": F.lit(None).cast("timestamp"), "_up_id": F.lit(None).cast("bigint"),
        })
        order = [
            F.col("_p").asc(), F.col("_up_at").desc_nulls_last(), F.col("_up_id").desc_nulls_last(),
            F.col("row_no").asc_nulls_first(), F.col("ledger_row").asc_nulls_first(),
        ]
        both = batch.select(*MERGED_COLUMNS, "_p", "_up_at", "_up_id").unionByName(
            carried.select(*MERGED_COLUMNS, "_p", "_up_at", "_up_id")
        )
        w = Window.partitionBy(*MERGE_KEY).orderBy(*order)
        new_months = both.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(*MERGED_COLUMNS)
        self.store.write_delta(new_months, stats.ledger_sort_keys(new_months), version=target)

        # Retract the previous survivors of the touched keys and add the new ones.
        touched = batch.select(*MERGE_KEY).distinct()
        key_match = [previous[k].eqNullSafe(touched[k]) for k in MERGE_KEY]
        old = previous.join(touched, key_match, "left_semi")
        written = self.store.read(target).where(in_months)
        key_match_new = [written[k].eqNullSafe(touched[k]) for k in MERGE_KEY]
        new = written.join(touched, key_match_new, "left_semi")
        delta = _counts(new).unionByName(_counts(old).withColumn("doc_count", -F.col("doc_count")))
        merged = self.counts(batch_id).unionByName(delta).groupBy(*COUNT_KEYS).agg(
            F.sum("doc_count").alias("doc_count")
        )
        merged.where(F.col("doc_count") != 0).select(
            *COUNT_KEYS, F.col("doc_count").cast("bigint")
        ).write.mode("overwrite").parquet(self.counts_path(target))
        if self.compact_every and target % self.compact_every == 0:
            self.store.compact(target, stats.ledger_sort_keys(self.store.read(target)))

    def _log_rejected(self, uploads: DataFrame, version: int) -> None:
        """Keep the uploads that version ``version`` leaves out, with the reason, beside it."""
        layout = upload_layout()
        paths = [r[0] for r in uploads.where(layout == F.lit("list")).select("source_file").distinct().collect()]
        rows = self.spark.read.parquet(self.sheet_rows_path).where(F.col("source_file").isin(paths))
        with_rows = rows.select("source_file", F.lit(True).alias("_rows")).distinct()
        listed = uploads.join(with_rows, "source_file", "left").withColumn("reason", layout)
        reason = F.when(F.col("reason") == F.lit("list"), F.lit("empty")).otherwise(F.col("reason"))
        rejected = listed.where((F.col("reason") != F.lit("list")) | F.col("_rows").isNull())
        self.store.write_log(version, "quarantine", rejected.select("upload_id", "source_file", "uploaded_at", reason.alias("reason")))

    # The query --------------------------------------------------------------
    def start(self, landing_dir: str, checkpoint: str, upload_schema, files_per_batch: int = 1, available_now: bool = True):
        """Start the streaming query over ``landing_dir``; returns the ``StreamingQuery``."""
        self.initialize()
        uploads = (
            self.spark.readStream.schema(upload_schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir)
        )
        writer = uploads.writeStream.foreachBatch(self.fold).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()
