"""Keep each source's latest telemetry status current as health lines arrive.

The health log is read as an append stream.  A streaming aggregation keeps,
per (week, source), the parsed line with the greatest seq in the state
store, so a late line with a lower seq never replaces a newer one.  Each
micro-batch writes only the sources that it brought lines of, into a folder
of its own; a reader merges these by taking each source's greatest seq.  So a
batch costs what it changes, not what is known, and one that is repeated after
a failure replaces its own folder.  The checkpoint location makes a restarted
query resume after the last processed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraglens.operators.health import parse_health_lines
from fraglens.sources.tables import TABLE_SCHEMAS

RESULT_COLUMNS = ("week", "source_name", "status", "seq", "failure_count", "row_count")


def latest_status_per_week(lines: DataFrame) -> DataFrame:
    """Per (week, source): the trusted line with the greatest seq."""
    return (
        lines.groupBy("week", "source_name")
        .agg(F.max_by(F.struct("status", "seq", "failure_count", "row_count"), "seq").alias("s"))
        .select("week", "source_name", "s.status", "s.seq", "s.failure_count", "s.row_count")
    )


def write_changes(batch: DataFrame, path: str) -> None:
    """Write a batch's few rows as one file, which keeps the folder quick to read.

    The rows are shuffled into it.  With ``coalesce`` one task would hold the state and the sorts of all partitions.
    """
    batch.repartition(1).write.mode("overwrite").parquet(path)


def run_source_status_stream(spark: SparkSession, log_path: str, state_folder: str,
                             max_files_per_trigger: int = 1) -> DataFrame:
    """Process every line available under ``log_path`` and return the current status table.

    ``state_folder`` holds the streaming checkpoint and the changes of each
    batch; it must be on shared storage so that a restart on another machine resumes.
    """
    stream = (
        spark.readStream.schema(TABLE_SCHEMAS["health_log"])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(log_path)
    )
    status = latest_status_per_week(parse_health_lines(stream))
    changes = f"{state_folder}/changes"

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch.select(*RESULT_COLUMNS), f"{changes}/batch={batch_id}")

    query = (
        status.writeStream.outputMode("update")
        .option("checkpointLocation", f"{state_folder}/changes-checkpoint")
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_status_per_week(spark.read.schema(status.schema).parquet(changes))
