"""Intermediate tables of a job, written once to the cluster's shared folder.

A plan that several later steps read is written as Parquet under
``spark.checkpoint.dir`` and read back.  That cuts its lineage, keeps it when
executors are lost, and lets later steps read only the columns they need.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from doctally.session import checkpoint_dir


class Workspace:
    """A fresh folder for one run; ``drop`` removes only tables written through it."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark)}/{job}-{uuid.uuid4().hex}"
        self._written: dict[str, str] = {}
        self._steps = 0

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written as table ``name`` and read back."""
        self._steps += 1
        path = f"{self.root}/{name}-{self._steps}"
        df.write.option("compression", "zstd").parquet(path)
        self._written[path] = name
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove the tables of these names that this run wrote; all but ``result`` when none is given."""
        jvm = self.spark._jvm
        conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        for path in [p for p, name in self._written.items() if (name in names if names else name != "result")]:
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(conf).delete(target, True)
            del self._written[path]
