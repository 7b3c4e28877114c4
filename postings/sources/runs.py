"""Runs that write several outputs, each of them once.

A run is recorded before its first output and ends with its line in the run log. A run that stopped in
between is taken up again: outputs that committed stay as they are, and the rest follow. Each output is
a table of its own run, so nothing of earlier runs is rewritten. One run at a time may use a folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import files, versions


@dataclass(frozen=True)
class Run:
    spark: SparkSession
    folder: str
    run_id: int
    started: str

    def output(self, name: str, write: Callable[[str], None]) -> str:
        """The path of this run's output ``name``; ``write(path)`` is called if it isn't there yet."""
        table = f"{self.folder}/{name}/run={self.run_id}"
        if versions.current_version(self.spark, table) is None:
            write(versions.next_path(self.spark, table))
        return versions.version_path(table, versions.current_version(self.spark, table))

    def earlier(self, name: str) -> list[str]:
        """Paths of the output ``name`` of all earlier runs."""
        paths = versions.current_paths(self.spark, f"{self.folder}/{name}", "run")
        return [path for run_id, path in sorted(paths.items()) if run_id < self.run_id]

    def finish(self, summary: DataFrame) -> None:
        """Append the one-row ``summary`` to the run log, with this run's id, time and duration."""
        seconds = (dt.datetime.now(dt.timezone.utc) - dt.datetime.fromisoformat(self.started)).total_seconds()
        files.append_run_log(summary.coalesce(1).withColumns({
            "run_id": F.lit(self.run_id), "timestamp": F.lit(self.started), "duration_sec": F.lit(int(seconds))}),
            f"{self.folder}/run_log")


def finished_runs(spark: SparkSession, folder: str) -> DataFrame | None:
    """The run log of ``folder``; None before the first run has finished."""
    return files.read_run_log(spark, f"{folder}/run_log") if versions.exists(spark, f"{folder}/run_log") else None


def open_run(spark: SparkSession, folder: str) -> Run:
    """The last run of ``folder`` if it stopped before its end, else a new one."""
    last = versions.read_current(spark, f"{folder}/runs", "run_id BIGINT, started STRING", "json")
    last = None if last is None else last.first()
    log = finished_runs(spark, folder)
    if last is not None and (log is None or log.where(F.col("run_id") == last.run_id).isEmpty()):
        return Run(spark, folder, last.run_id, last.started)
    now = dt.datetime.now(dt.timezone.utc)
    run_id = max(int(now.timestamp() * 1000), 0 if last is None else last.run_id + 1)
    run = Run(spark, folder, run_id, now.isoformat(timespec="seconds"))
    record = spark.range(1).select(F.lit(run.run_id).alias("run_id"), F.lit(run.started).alias("started"))
    versions.write_version(record, f"{folder}/runs", "json")
    return run
