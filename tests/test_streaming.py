"""The streaming fold reaches the closed-form final ledger, also across a restart."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from doctally.layout import MERGED_COLUMNS
from doctally.plans import history, inputs
from doctally.sources.tables import table_path
from doctally.streaming import LedgerStream
from tests.frames import data_dir, normalize_rows


def land(spark, base, landing, parts, only=None):
    """Write the upload log as ``parts`` files in upload order; returns its schema."""
    files = inputs.sheet_files(spark, base)
    ordered = files.withColumn("_i", F.row_number().over(Window.orderBy("uploaded_at", "upload_id")))
    total = files.count()
    for p in range(parts):
        if only is not None and p not in only:
            continue
        lo, hi = p * total // parts, (p + 1) * total // parts
        chunk = ordered.where((F.col("_i") > lo) & (F.col("_i") <= hi)).drop("_i")
        chunk.coalesce(1).write.parquet(os.path.join(landing, f"part-{p:03d}"))
    return files.schema


def run(spark, stream, landing, checkpoint, schema):
    query = stream.start(landing + "/*", checkpoint, schema, files_per_batch=1)
    query.awaitTermination()


def test_stream_equals_closed_form_and_survives_restart(spark, scratch):
    base = data_dir("sf0.001")
    landing = os.path.join(scratch, "landing")
    checkpoint = os.path.join(scratch, "stream-checkpoint")
    stream = LedgerStream(spark, table_path(base, "sheet_rows"), table_path(base, "ledger_rows"), os.path.join(scratch, "ledger"))
    schema = land(spark, base, landing, 3, only={0, 1})
    run(spark, stream, landing, checkpoint, schema)
    first = stream.store.latest()
    assert first == 2
    # A stop, then the last part of the log arrives and the query restarts.
    land(spark, base, landing, 3, only={2})
    run(spark, stream, landing, checkpoint, schema)
    assert stream.store.latest() == 3
    final = normalize_rows(stream.state().select(*MERGED_COLUMNS).collect())
    assert final == normalize_rows(history.merge_ledger_stream(spark, base).collect())
    counts = normalize_rows(stream.counts().select("received_month", "staff", "department", "doc_count").collect())
    assert counts == normalize_rows(history.live_workload_counts(spark, base).collect())
    # Every finished state stays readable.
    assert stream.store.versions() == [0, 1, 2, 3]


def test_replayed_batch_changes_nothing(spark, scratch):
    base = data_dir("sf0.001")
    stream = LedgerStream(spark, table_path(base, "sheet_rows"), table_path(base, "ledger_rows"), os.path.join(scratch, "ledger"))
    stream.initialize()
    uploads = inputs.sheet_files(spark, base)
    stream.fold(uploads, 0)
    state = normalize_rows(stream.state(1).collect())
    counts = normalize_rows(stream.counts(1).collect())
    # A batch interrupted after its outputs were written is replayed on restart.
    stream.fold(uploads, 0)
    assert normalize_rows(stream.state(1).collect()) == state
    assert normalize_rows(stream.counts(1).collect()) == counts
    # One batch holding every upload reaches the same final ledger as one upload at a time.
    assert state == normalize_rows(history.merge_ledger_stream(spark, base).collect())


def test_compaction_keeps_every_state(spark, scratch):
    base = data_dir("sf0.001")
    landing = os.path.join(scratch, "landing")
    stream = LedgerStream(
        spark, table_path(base, "sheet_rows"), table_path(base, "ledger_rows"), os.path.join(scratch, "ledger"),
        compact_every=2,
    )
    schema = land(spark, base, landing, 3)
    run(spark, stream, landing, os.path.join(scratch, "stream-checkpoint"), schema)
    # Version 2 was also written in full; versions 1 and 3 are deltas over earlier states.
    assert stream.store.is_finished(2) and not stream.store.is_finished(3)
    final = normalize_rows(stream.state().select(*MERGED_COLUMNS).collect())
    assert final == normalize_rows(history.merge_ledger_stream(spark, base).collect())
