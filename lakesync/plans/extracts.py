"""Incremental extracts of a source table by a change-marking column, and copies that they keep current.

Instead of a full extract on every run, each run reads only the rows whose
marker (a last-modified timestamp or a growing version number) has reached the
high-water mark of the last committed run. The run's rows and its new mark are
published together as one version, so a run that fails leaves the previous
mark in place and is simply repeated. On a JDBC source the marker filter and
the column list are pushed into the database query.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.operators.contract import Contract
from lakesync.plans.positions import positions_contract
from lakesync.plans.tables import read_table
from lakesync.sinks import runs
from lakesync.sinks.versioned import VersionedTable
from lakesync.sources import fs
from lakesync.sources.jdbc import extract_by_contract
from lakesync.sources.landing import utc_timestamp


def last_mark(table: VersionedTable) -> str | None:
    return table.note().get("mark")


def incremental_extract_run(source: DataFrame, contract: Contract, marker: str, state: VersionedTable) -> DataFrame:
    """Extract the contract's columns (and the marker) of rows changed since the last run.

    Rows without a marker value are never extracted, since nothing tells when
    they changed. The new mark is the largest marker written; a run that finds
    nothing keeps the old mark. Rows at the mark itself are extracted again,
    since others with the same marker may have been committed after the last
    run; merging by key makes the repeats harmless.
    """
    since = last_mark(state)
    changed = source.where(F.col(marker).isNotNull())
    if since is not None:
        changed = changed.where(F.col(marker) >= F.lit(since).cast(source.schema[marker].dataType))
    projected = extract_by_contract(changed, contract)
    rows = projected if marker in projected.columns else changed.select(*projected.columns, marker)

    def new_mark(written: DataFrame) -> dict:
        return {"mark": written.agg(F.max(marker).cast("string")).first()[0] or since}

    state.publish(rows, note=new_mark)
    return state.read()


def incremental_source_extract(spark: SparkSession, data_dir: str, marker: str = "sys_commit_timestamp",
                               state_root: str | None = None) -> DataFrame:
    """One incremental run over the positions source table, projected to the positions contract.

    The full-load table stands in for the source table; with a fresh state
    the first run extracts every row that has a marker, and later runs only
    what changed after it.
    """
    contract = positions_contract(spark, data_dir)
    source = read_table(spark, data_dir, "position_snapshot")
    state = VersionedTable(spark, state_root or fs.new_work_dir(spark, "incremental"))
    return incremental_extract_run(source, contract, marker, state)


SUNDAY = 6


def refresh_source_copy(spark: SparkSession, read_source: Callable[[dt.datetime], DataFrame], times: Sequence[dt.datetime],
                        keys: Sequence[str], marker: str, overlap: dt.timedelta = dt.timedelta(days=2),
                        root: str | None = None) -> DataFrame:
    """Keep a copy of a source table current by one run at each of ``times`` (UTC), and return it.

    The first run and those on a Sunday take the whole table, so rows deleted at the
    source disappear from the copy within a week. The others take the rows whose
    ``marker`` is null or at most ``overlap`` older than the run before. The overlap
    catches rows that were marked when their edit began and became readable later.
    ``read_source`` gives the table as it can be read at a time, with one row per key;
    over JDBC the marker filter runs in the database. Runs that the copy under ``root``
    already holds are not repeated.
    """
    root = root or fs.new_work_dir(spark, "source-copy")
    done = list(runs.complete_runs(spark, root))
    for now in sorted(times):
        run = now.strftime(runs.RUN_ID)
        if run in done:
            continue
        source = read_source(now)
        before = max((r for r in done if r < run), default=None)
        full = before is None or now.weekday() == SUNDAY
        if not full:
            since = utc_timestamp(dt.datetime.strptime(before, runs.RUN_ID) - overlap)
            source = source.where(F.col(marker).isNull() | (F.col(marker) >= since))
        runs.write_run(source, root, run, runs.FULL if full else runs.CHANGES)
        done.append(run)
    return runs.read_runs(spark, root, keys)
