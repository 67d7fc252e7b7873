"""A ledger kept as numbered Parquet versions, each partitioned by received month.

Overwriting a Parquet folder that the same plan reads fails and can leave it
empty, so every merge writes a new version folder and readers take the newest
version whose write finished (Spark's ``_SUCCESS`` marker).  A failed or
interrupted write leaves an unfinished folder that readers ignore; the
previous version stays readable, and a rerun writes the same rows under the
next number.  A writer first claims its number by creating a file that must not
exist yet, so two writers never share one; the store's file system has to make
that step atomic, as HDFS does.

A streaming fold changes only the months its batch touches, so it writes a
*delta* version: just those month partitions.  Reading version N takes the
newest full version up to N and replaces each month that a later delta (up
to N) rewrote by that delta's copy; months are never dropped by a fold.

Layout under the store root::

    versions/v=000001/received_month=2024-05/part-....parquet
    deltas/v=000002/received_month=2024-05/part-....parquet
    backups/v=000001/...
    logs/v=000001/<name>/part-....parquet
    claims/v=000001
    parts/<group>/turn=1/part-....parquet
"""

from __future__ import annotations

import threading

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doctally.layout import MERGED_COLUMNS

MONTH = "received_month"

# Folder name Spark gives the partition of a null month.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Stored ledger schema; the partition column is read as text.
LEDGER_SCHEMA = (
    "received_date date, received_raw string, patient_id string, document_name string, staff string, "
    "department string, doctor string, remarks string, request_date date, request_raw string, memo string, "
    "origin string, source_file string, row_no int, ledger_row bigint, received_month string"
)


# Local file systems test for a file and create it in two steps.
_CLAIMING = threading.Lock()


class LedgerStore:
    """Versions, backups and run logs of one ledger under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # Paths and listing through the Hadoop file system, so any cluster store works.
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return p.getFileSystem(conf), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    def _numbers(self, folder: str, finished: bool) -> list[int]:
        fs, p = self._fs_path(f"{self.root}/{folder}")
        if not fs.exists(p):
            return []
        out = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if not name.startswith("v="):
                continue
            if finished and not fs.exists(status.getPath().suffix("/_SUCCESS")):
                continue
            out.append(int(name[2:]))
        return sorted(out)

    def version_path(self, version: int, folder: str = "versions") -> str:
        return f"{self.root}/{folder}/v={version:06d}"

    def versions(self) -> list[int]:
        """Finished versions, full or delta, oldest first."""
        return sorted(set(self._numbers("versions", finished=True)) | set(self._numbers("deltas", finished=True)))

    def latest(self) -> int | None:
        done = self.versions()
        return done[-1] if done else None

    def _months(self, path: str) -> dict[str | None, str]:
        fs, p = self._fs_path(path)
        out = {}
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(f"{MONTH}="):
                value = name.split("=", 1)[1]
                out[None if value == NULL_PARTITION else value] = status.getPath().toString()
        return out

    def read(self, version: int | None = None, folder: str = "versions") -> DataFrame:
        """One finished version (default: the newest) with its ``received_month`` column."""
        version = self.latest() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no finished ledger version under {self.root}")
        if folder != "versions":
            return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.version_path(version, folder))
        full = [v for v in self._numbers("versions", finished=True) if v <= version]
        if not full:
            raise FileNotFoundError(f"no full ledger version at or before {version} under {self.root}")
        base = full[-1]
        overrides: dict[str | None, str] = {}
        for d in self._numbers("deltas", finished=True):
            if base < d <= version:
                overrides.update(self._months(self.version_path(d, "deltas")))
        ledger = self.spark.read.schema(LEDGER_SCHEMA).parquet(self.version_path(base))
        if not overrides:
            return ledger
        named = [m for m in overrides if m is not None]
        kept = ~F.col(MONTH).isin(named) if named else F.lit(True)
        kept = kept & F.col(MONTH).isNotNull() if None in overrides else kept | F.col(MONTH).isNull()
        out = ledger.where(kept)
        payload = LEDGER_SCHEMA.rsplit(",", 1)[0]
        for month, path in overrides.items():
            part = self.spark.read.schema(payload).parquet(path).withColumn(MONTH, F.lit(month).cast("string"))
            out = out.unionByName(part)
        return out

    def read_period(self, start, end, version: int | None = None) -> DataFrame:
        """Rows received from ``start`` to ``end`` (dates, inclusive), reading only those months.

        The month predicate is stated on the partition column, so only the
        period's month folders are listed and scanned; the date predicate then
        trims the first and last month.
        """
        lo, hi = start.strftime("%Y-%m"), end.strftime("%Y-%m")
        ledger = self.read(version)
        return ledger.where(F.col(MONTH).between(lo, hi) & F.col("received_date").between(F.lit(start), F.lit(end)))

    def read_log(self, version: int, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/logs/v={version:06d}/{name}")

    def is_finished(self, version: int, folder: str = "versions") -> bool:
        return self._exists(f"{self.version_path(version, folder)}/_SUCCESS")

    def _sorted(self, df: DataFrame, sort_keys: list | None) -> DataFrame:
        """``df`` range-partitioned and sorted by month and sort key."""
        if not sort_keys:
            return df
        names = [f"_s{i}" for i in range(len(sort_keys))]
        keyed = df.select("*", *[k.alias(name) for k, name in zip(sort_keys, names)])
        order = [F.col(c).asc_nulls_first() for c in [MONTH, *names]]
        n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return keyed.repartitionByRange(n, *order).sortWithinPartitions(*order).drop(*names)

    def claim(self) -> int:
        """The next free version number, taken for the caller alone."""
        while True:
            taken = [n for folder in ("versions", "deltas", "claims") for n in self._numbers(folder, finished=False)]
            version = max(taken, default=0) + 1
            fs, path = self._fs_path(self.version_path(version, "claims"))
            try:
                with _CLAIMING:
                    fs.create(path, False).close()
                return version
            except Py4JJavaError as failure:
                if not self._exists(self.version_path(version, "claims")):
                    raise failure

    def keep_part(self, group: str, turn: int, rows: DataFrame) -> None:
        """Keep what one of several simultaneous merges brings in; a finished part is left as it is."""
        path = f"{self.root}/parts/{group}/turn={turn}"
        if not self._exists(f"{path}/_SUCCESS"):
            rows.write.mode("overwrite").parquet(path)

    def parts(self, group: str, turns: int) -> DataFrame | None:
        """The finished parts of a group of merges, with their ``turn``."""
        paths = {t: f"{self.root}/parts/{group}/turn={t}" for t in range(1, turns + 1)}
        found = [self.spark.read.parquet(p).withColumn("turn", F.lit(t)) for t, p in paths.items() if self._exists(f"{p}/_SUCCESS")]
        out = found[0] if found else None
        for part in found[1:]:
            out = out.unionByName(part)
        return out

    def write(self, ledger: DataFrame, sort_keys: list | None = None, version: int | None = None) -> int:
        """Write ``ledger`` as the next version (or as ``version``) and return its number.

        Rows are range-partitioned by month and sort key, so a busy month is
        split over several tasks, and each file holds a sorted run of its month.
        An explicit ``version`` that is already finished is left as it is, so a
        replayed write is a no-op; an unfinished one is rewritten.
        """
        if version is None:
            version = self.claim()
        elif self.is_finished(version):
            return version
        mode = "errorifexists" if not self._exists(self.version_path(version)) else "overwrite"
        df = ledger.select(*MERGED_COLUMNS).withColumn(MONTH, F.date_format("received_date", "yyyy-MM"))
        df = self._sorted(df, sort_keys)
        df.write.mode(mode).partitionBy(MONTH).parquet(self.version_path(version))
        return version

    def write_delta(self, months: DataFrame, sort_keys: list | None, version: int) -> int:
        """Write the complete rows of the months ``months`` covers as delta ``version``.

        Every month present in ``months`` must hold all of that month's rows in
        the new state; other months are left to earlier versions.  A finished
        delta is left as it is, so a replayed write is a no-op.
        """
        path = self.version_path(version, "deltas")
        if self._exists(f"{path}/_SUCCESS"):
            return version
        df = months.select(*MERGED_COLUMNS).withColumn(MONTH, F.date_format("received_date", "yyyy-MM"))
        df = self._sorted(df, sort_keys)
        df.write.mode("overwrite").partitionBy(MONTH).parquet(path)
        return version

    def compact(self, version: int | None = None, sort_keys: list | None = None) -> int:
        """Write ``version`` (default: the newest) in full under its own number.

        Reads of it and of later deltas then start from this copy instead of
        overlaying every earlier delta.  A finished full copy is kept as it is.
        """
        version = self.latest() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no finished ledger version under {self.root}")
        if not self.is_finished(version):
            state = self._sorted(self.read(version), sort_keys)
            state.write.mode("overwrite").partitionBy(MONTH).parquet(self.version_path(version))
        return version

    def backup(self, version: int) -> str:
        """Copy a finished version into ``backups``; an existing finished backup is kept."""
        target = self.version_path(version, "backups")
        if self._exists(f"{target}/_SUCCESS"):
            return target
        self.read(version).write.mode("overwrite").partitionBy(MONTH).parquet(target)
        return target

    def log_path(self, version: int, name: str) -> str:
        return f"{self.root}/logs/v={version:06d}/{name}"

    def write_log(self, version: int, name: str, df: DataFrame) -> str:
        """Keep a run log (counts, change log, quarantine) beside the version it belongs to."""
        path = f"{self.root}/logs/v={version:06d}/{name}"
        df.write.mode("overwrite").parquet(path)
        return path
