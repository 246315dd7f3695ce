"""The streamed source status: late and broken lines, a restart, and a replaced log (all lines made up)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark import TaskContext

from fraglens.plans import queries
from fraglens.sources.tables import TABLE_SCHEMAS
from fraglens.streaming import source_status
from fraglens.streaming.source_status import run_source_status_stream

T = dt.date(2026, 4, 20)


def _write(spark, path, rows):
    lines = [(seq, T, text if isinstance(text, str) else json.dumps(text)) for seq, text in rows]
    spark.createDataFrame(lines, TABLE_SCHEMAS["health_log"]).coalesce(1).write.mode("overwrite").parquet(str(path))


def _status(spark, folder):
    return {r.source_name: (r.seq, r.status) for r in queries.source_status_stream(spark, str(folder)).collect()}


def test_stream_keeps_the_newest_trusted_line(spark, tmp_path):
    line = lambda name, status: {"source_name": name, "status": status}
    _write(spark, tmp_path / "health_log.parquet", [
        (5, line("osv", "ok")), (7, line("osv", "OK")), (8, '{"source_name": "osv"'), (9, ""), (2, line("deps_dev", "failed"))])
    assert _status(spark, tmp_path) == {"osv": (5, "ok"), "deps_dev": (2, "failed")}
    # a restart goes on with the appended file; its late line doesn't replace a newer one
    _write(spark, tmp_path / "health_log_2.parquet", [(3, line("osv", "failed")), (6, line("deps_dev", "ok"))])
    assert _status(spark, tmp_path) == {"osv": (5, "ok"), "deps_dev": (6, "ok")}
    assert _status(spark, tmp_path) == {"osv": (5, "ok"), "deps_dev": (6, "ok")}
    _write(spark, tmp_path / "health_log.parquet", [(1, line("osv", "degraded"))])
    assert _status(spark, tmp_path) == {"osv": (3, "failed"), "deps_dev": (6, "ok")}


def test_a_batch_writes_only_the_sources_it_changes(spark, tmp_path):
    log, state = tmp_path / "log", tmp_path / "state"
    _write(spark, log / "one", [(i, {"source_name": f"source-{i}", "status": "ok"}) for i in range(20)])
    assert run_source_status_stream(spark, f"{log}/*", str(state)).count() == 20
    _write(spark, log / "two", [(30, {"source_name": "source-3", "status": "failed"})])
    got = {r.source_name: r.status for r in run_source_status_stream(spark, f"{log}/*", str(state)).collect()}
    assert len(got) == 20 and {name for name, status in got.items() if status == "failed"} == {"source-3"}
    written = spark.read.parquet(f"{state}/changes").groupBy("batch").count().collect()
    assert sorted(r["count"] for r in written) == [1, 20]


def test_a_file_added_to_the_log_folder_resumes_the_stream(spark, tmp_path):
    line = lambda status: {"source_name": "osv", "status": status}
    _write(spark, tmp_path / "health_log.parquet", [(1, line("ok"))])
    assert _status(spark, tmp_path) == {"osv": (1, "ok")}
    lines = spark.createDataFrame([(2, T, json.dumps(line("failed")))], TABLE_SCHEMAS["health_log"])
    lines.coalesce(1).write.mode("append").parquet(str(tmp_path / "health_log.parquet"))
    assert _status(spark, tmp_path) == {"osv": (2, "failed")}


def test_changes_are_made_in_many_tasks_and_kept_in_one_file(spark, tmp_path):
    def task(batches):
        for batch in batches:
            yield batch.assign(id=TaskContext.get().taskAttemptId())

    source_status.write_changes(spark.range(0, 8, 1, 8).mapInPandas(task, "id long"), f"{tmp_path}/changes")
    assert spark.read.parquet(f"{tmp_path}/changes").distinct().count() == 8
    assert len(list(tmp_path.glob("changes/*.parquet"))) == 1
