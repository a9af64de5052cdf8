"""A table kept as one Parquet folder per run.

A full run writes every row of the table, a later one only the rows that it replaces
or adds. Rows stay where Spark writes them. Readers take the newest full run and the
changes after it, and only from folders whose write has ended, which Spark marks with
a file of its own: they see the table before or after a run, never half of it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.operators.cdc import latest_per_key, replace_rows
from lakesync.sources import fs

FULL, CHANGES = "full", "changes"
RUN_ID = "%Y%m%dT%H%M%S"
"""Runs are named by their time (UTC), so their names sort by time."""


def complete_runs(spark: SparkSession, root: str) -> dict[str, tuple[str, str]]:
    """Kind and folder name of every run whose write has ended, by run id in order."""
    runs = {}
    for folder in fs.list_names(spark, root):
        run, kind, _ = folder.removeprefix("run=").split("~")
        if run not in runs and fs.exists(spark, f"{root}/{folder}/_SUCCESS"):
            runs[run] = (kind, folder)
    return runs


def write_run(rows: DataFrame, root: str, run: str, kind: str) -> None:
    """Write the rows of a run. Every attempt has a folder of its own, so what a stopped one left is never read."""
    rows.write.parquet(f"{root}/run={run}~{kind}~{uuid.uuid4().hex[:12]}")


def read_runs(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame | None:
    """The table after its last complete run, or None before the first full one.

    Only the changed rows are ranked by run; the full rows stay in place where
    Spark can send the changed keys to them.
    """
    full, changes = None, []
    for kind, folder in complete_runs(spark, root).values():
        if kind == FULL:
            full, changes = f"{root}/{folder}", []
        else:
            changes.append(f"{root}/{folder}")
    if full is None:
        return None
    base = spark.read.parquet(full)
    if not changes:
        return base
    later = spark.read.schema(base.schema).parquet(*changes).withColumn("_run", F.col("_metadata.file_path"))
    return replace_rows(base, latest_per_key(later, keys, [F.col("_run").desc()]).drop("_run"), keys)
