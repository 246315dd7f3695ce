"""Where a run keeps its intermediate tables.

Hub tables of the weekly job (staged registry, repository roll-ups, scores)
are written once as Parquet under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) and read back.  That cuts the lineage, so a lost
executor costs a re-read instead of a recomputation of the whole job, keeps
later plans small, and gives the planner real file sizes for its join
choices.  Only a local session may leave the folder unset; it then gets a
temporary one.  On a cluster the executors would each write to their own
disk, so that is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fraglens-"))
        current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/")


class RunStore:
    """Materialises a job's intermediate tables under one folder per run."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.folder = f"{root or shared_folder(spark)}/fraglens-run-{uuid.uuid4().hex}"

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
