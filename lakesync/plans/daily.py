"""Day-by-day jobs over the raw change log and the published trusted table.

The raw log is Parquet partitioned by ``sys_file_date``. The trusted table
is a ``MergedTable``: each run adds the rows that its batch changed as a new
version and records the day it applied, so a stopped replay resumes after the
last published day and readers never see a half-merged state.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesync.functions.text import day_folder, landing_day
from lakesync.operators.frames import union_by_name
from lakesync.plans.positions import (
    FULL_LOAD_RUN_DAY,
    TABLE_FOLDER,
    _inputs,
    change_rows,
    first_load,
    initial_state,
    merged_state,
    to_trusted,
)
from lakesync.sinks.versioned import MergedTable, VersionedTable
from lakesync.sources import fs
from lakesync.sources.landing import (
    LANDING_FILE,
    OP,
    day_start,
    landed_on,
    overwrite_raw_day,
    previous_day,
    scan_landing_changes,
    scan_landing_full,
    scan_raw_log,
    scan_raw_partition,
    stamp_changes,
    stamp_full_load,
    utc_timestamp,
    write_raw_append,
)

FIRST_CHANGE_DAY = "2024-03-01"
LAST_CHANGE_DAY = "2024-04-30"
LANDED = "_landed"  # the landing day of a change
DAYS_AT_ONCE = 10  # days that a replay merges together; a stopped one repeats these at most


def days_between(start: str, end: str) -> list[str]:
    """Every day from ``start`` to ``end`` inclusive; a reversed range is an error."""
    a, b = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    if a > b:
        raise ValueError(f"start {start} is after end {end}")
    return [(a + dt.timedelta(days=i)).isoformat() for i in range((b - a).days + 1)]


def stretches(days: list[str], length: int = DAYS_AT_ONCE) -> list[list[str]]:
    """The days in order, ``length`` at a time."""
    return [days[i:i + length] for i in range(0, len(days), length)]


# ---------------------------------------------------------------- raw zone


def land_full_to_raw(spark: SparkSession, data_dir: str, run_day: str = FULL_LOAD_RUN_DAY,
                     clock: str = f"{FULL_LOAD_RUN_DAY} 00:00:00", raw_root: str | None = None) -> DataFrame:
    """Stamp the full-load extract and append it to the raw partition of the day before ``run_day``."""
    _, snapshot, _ = _inputs(spark, data_dir)
    raw_root = raw_root or fs.new_work_dir(spark, "raw-positions")
    file_date = previous_day(run_day)
    write_raw_append(stamp_full_load(snapshot, utc_timestamp(clock), file_date), raw_root)
    return scan_raw_partition(spark, raw_root, file_date)


def stamped_day(changes: DataFrame, day: str, clock: str) -> DataFrame:
    return stamp_changes(landed_on(changes, day, TABLE_FOLDER), utc_timestamp(clock), day)


def land_changes_to_raw(spark: SparkSession, data_dir: str, day: str = "2024-03-15",
                        clock: str | None = None, raw_root: str | None = None) -> DataFrame:
    """Stamp one landing day of changes and append them to that day's raw partition.

    Rows belong to the day their file landed, whatever their commit time.
    """
    _, _, changes = _inputs(spark, data_dir)
    raw_root = raw_root or fs.new_work_dir(spark, "raw-positions")
    write_raw_append(stamped_day(changes, day, clock or f"{day} 00:00:00"), raw_root)
    if not fs.exists(spark, f"{raw_root}/sys_file_date={day}"):
        return stamped_day(changes, day, clock or f"{day} 00:00:00").limit(0)
    return scan_raw_partition(spark, raw_root, day)


def rerun_raw_partition(spark: SparkSession, data_dir: str, day: str = "2024-03-15",
                        clock: str | None = None, files: int = 10) -> DataFrame:
    """Land one day twice, as after a stopped or repeated run; the partition keeps each row once.

    A neighbouring day is landed first to show that only the day's own
    partition is replaced.
    """
    _, _, changes = _inputs(spark, data_dir)
    raw_root = fs.new_work_dir(spark, "raw-positions")
    other = previous_day(day)
    write_raw_append(stamped_day(changes, other, f"{other} 00:00:00"), raw_root)
    first_clock = (dt.datetime.fromisoformat(clock or f"{day} 00:00:00") - dt.timedelta(hours=1)).isoformat(" ")
    overwrite_raw_day(stamped_day(changes, day, first_clock), raw_root, day, files)
    overwrite_raw_day(stamped_day(changes, day, clock or f"{day} 00:00:00"), raw_root, day, files)
    return scan_raw_partition(spark, raw_root, day)


def land_table_folder(spark: SparkSession, root: str, table: str = TABLE_FOLDER, run_day: str = FULL_LOAD_RUN_DAY,
                      clock: str | None = None, raw_root: str | None = None) -> DataFrame:
    """Land everything that a table's landing folder holds, and return the whole raw log.

    The files directly in ``<root>/<table>`` are the full load, filed under the day
    before ``run_day``. Those in its ``yyyy/MM/dd`` folders are changes, filed under
    the day of their folder whatever their commit times. Files may differ in their
    columns. All rows are stamped with ``clock`` (``run_day`` midnight UTC by default)
    and appended in one write, so a failed run leaves no half-landed log.
    """
    stamp = utc_timestamp(clock or f"{run_day} 00:00:00")
    full, changes = scan_landing_full(spark, root, table), scan_landing_changes(spark, root, table)
    parts = [] if full is None else [stamp_full_load(full, stamp, previous_day(run_day))]
    if changes is not None:
        parts.append(stamp_changes(changes, stamp))
    if not parts:
        raise FileNotFoundError(f"{root}/{table} holds no landing files")
    rows = reduce(union_by_name, parts)
    first, last = ["sys_operation", "sys_commit_time", "sys_file_name"], ["sys_commit_timestamp", "sys_file_date"]
    rows = rows.select(*first, *[F.col(f"`{c}`") for c in rows.columns if c not in first + last], *[c for c in last if c in rows.columns])
    raw_root = raw_root or fs.new_work_dir(spark, f"raw-{table.replace('/', '-')}")
    write_raw_append(rows, raw_root)
    return scan_raw_log(spark, raw_root)


def build_raw_log(spark: SparkSession, data_dir: str, raw_root: str) -> None:
    """The raw log of the full load and of every landing day, in two parallel writes.

    Each change row is filed under its landing day and stamped at that day's
    start, exactly as one landing run per day would file it.
    """
    _, snapshot, changes = _inputs(spark, data_dir)
    file_date = previous_day(FULL_LOAD_RUN_DAY)
    write_raw_append(stamp_full_load(snapshot, utc_timestamp(f"{FULL_LOAD_RUN_DAY} 00:00:00"), file_date), raw_root)
    day = landing_day(F.col("landing_file"))
    write_raw_append(stamp_changes(changes.where(day.isNotNull()), day_start(day)), raw_root)


# ------------------------------------------------------------ trusted zone


def last_applied_day(table: MergedTable) -> str | None:
    return table.note().get("applied_day")


def split_by_day(changes: DataFrame, days: list[str]) -> DataFrame:
    """The changes that landed on ``days``, stored in a folder per day, with their day in ``LANDED``."""
    spark = changes.sparkSession
    root = fs.new_work_dir(spark, "changes-by-day")
    folder = F.substring(LANDING_FILE, 1, len(f"{TABLE_FOLDER}/yyyy/MM/dd/"))
    day = F.replace(F.substring(LANDING_FILE, len(f"{TABLE_FOLDER}/") + 1, len("yyyy/MM/dd")), F.lit("/"), F.lit("-"))
    landed = changes.where(folder.isin([f"{TABLE_FOLDER}/{day_folder(day)}/" for day in days]))
    # Rows are sorted by folder for the write, which is much faster by a date than by its text.
    landed.withColumn(LANDED, day.cast("date")).write.partitionBy(LANDED).parquet(root)
    return spark.read.schema(T.StructType([*changes.schema, T.StructField(LANDED, T.DateType())])).parquet(root)


def replay_days(spark: SparkSession, data_dir: str, table: MergedTable, days: list[str],
                tombstones: bool = False) -> MergedTable:
    """Apply each landing day's batch in order, publishing the state after every day.

    Days up to the last one published are skipped, so a stopped replay picks
    up where it left off. The changes are dealt out by landing day first, so
    that each stretch of days reads its own rows only.
    """
    contract, snapshot, changes = _inputs(spark, data_dir)
    if table.current_version() is None:
        first_load(table, snapshot, contract)
    done = last_applied_day(table) or ""
    days = [day for day in days if day > done]
    if not days:
        return table
    used = {c.lower() for c in [*contract.target_columns, OP, LANDING_FILE]}
    by_day = split_by_day(changes.select(*[F.col(f"`{c}`") for c in changes.columns if c.lower() in used]), days)
    for some in stretches(days):
        batches = change_rows(by_day.where(F.col(LANDED).isin(some)), contract, day=F.col(LANDED).cast("string"))
        table.merge_in_turn(batches, contract.keys, "sys_file_date", {day: {"applied_day": day} for day in some}, tombstones)
    return table


def replay_change_log(spark: SparkSession, data_dir: str, start: str = FIRST_CHANGE_DAY,
                      end: str = LAST_CHANGE_DAY, table_root: str | None = None) -> DataFrame:
    """Rebuild the trusted table by applying every landing day in order, as the daily job does.

    Deletes are not remembered: a later-landing row older than a delete brings
    the key back.
    """
    table = MergedTable(spark, table_root or fs.new_work_dir(spark, "positions-replay"))
    return replay_days(spark, data_dir, table, days_between(start, end)).read()


def merge_with_tombstones(spark: SparkSession, data_dir: str, start: str = FIRST_CHANGE_DAY,
                          end: str = LAST_CHANGE_DAY, table_root: str | None = None) -> DataFrame:
    """Daily replay that remembers deletes as tombstones stored beside the table.

    A late row older than a remembered delete loses to it; readers see only
    the live rows.
    """
    table = MergedTable(spark, table_root or fs.new_work_dir(spark, "positions-tombstones"))
    return replay_days(spark, data_dir, table, days_between(start, end), tombstones=True).read()


def publish_trusted_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the published first load with the fully merged state.

    The new rows are written beside the old ones; one small commit file then
    makes them current. A failure before that leaves the old state current.
    """
    contract, snapshot, changes = _inputs(spark, data_dir)
    table = VersionedTable(spark, fs.new_work_dir(spark, "positions-publish"))
    table.publish(initial_state(snapshot, contract))
    table.publish(merged_state(snapshot, changes, contract))
    return table.read()


RUN_SCHEMA = T.StructType([
    T.StructField("run_day", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("batch_rows", T.LongType()),
    T.StructField("target_rows", T.LongType()),
])


def raw_to_trusted_run(spark: SparkSession, raw_root: str, table: MergedTable, contract, day: str,
                       target_rows: int | None = None) -> tuple:
    """The daily run of one day; see ``raw_to_trusted_runs``."""
    return raw_to_trusted_runs(spark, raw_root, table, contract, [day], target_rows)[0]


def raw_to_trusted_runs(spark: SparkSession, raw_root: str, table: MergedTable, contract, days: list[str],
                        target_rows: int | None = None) -> list[tuple]:
    """One run per day, in order: read the day's raw partition, skip or first-load or merge, publish.

    Returns (day, status, batch rows, target rows after the run) of each run and
    records them with the published version. Pass the previous run's target
    size to save counting the table again.
    """
    landed = [day for day in days if fs.exists(spark, f"{raw_root}/sys_file_date={day}")]
    raw = scan_raw_log(spark, raw_root).where(F.col("sys_file_date").isin(landed)) if landed else None
    batch_rows = dict(raw.groupBy("sys_file_date").count().collect()) if landed else {}
    if target_rows is None:
        current = table.read()
        target_rows = current.count() if current is not None else 0
    filled = [day for day in days if batch_rows.get(day)]
    sizes = {}
    if filled and contract.keys:
        notes = {day: {"applied_day": day, "batch_rows": batch_rows[day], "rows_before": None} for day in filled}
        notes[filled[0]]["rows_before"] = target_rows
        last = table.merge_in_turn(to_trusted(raw, contract), contract.keys, "sys_file_date", notes)
        sizes = {day: table.note(last - n)["row_count"] for n, day in enumerate(reversed(filled))}

    runs = []
    for day in days:
        if day not in sizes:
            status = "skipped_no_key" if day in filled else "skipped_empty"
        else:
            status = "merged" if target_rows else "first_load"
            target_rows = sizes[day]
        runs.append((day, status, batch_rows.get(day, 0), target_rows))
    return runs


def run_days(spark: SparkSession, data_dir: str, days: list[str]) -> tuple[MergedTable, list[tuple]]:
    """Build the raw log, run the daily job for each day from an empty target; the table and one status per run."""
    contract, _, _ = _inputs(spark, data_dir)
    raw_root = fs.new_work_dir(spark, "raw-positions")
    build_raw_log(spark, data_dir, raw_root)
    table = MergedTable(spark, fs.new_work_dir(spark, "positions-trusted"))
    runs, size = [], 0
    for some in stretches(days):
        runs += raw_to_trusted_runs(spark, raw_root, table, contract, some, size)
        size = runs[-1][3]
    return table, runs


def raw_to_trusted_daily(spark: SparkSession, data_dir: str, start: str = "2024-02-29",
                         end: str = LAST_CHANGE_DAY) -> DataFrame:
    """Run the daily raw-to-trusted job for every day of a range, one status row per run.

    The raw log is built first from the full load and every landing day; the
    target starts empty, so the full-load partition becomes the first load.
    """
    _, runs = run_days(spark, data_dir, days_between(start, end))
    return spark.createDataFrame(runs, RUN_SCHEMA)


# The full-load extract stamped for the raw zone on run day 2024-03-01 (clock at its midnight UTC).
LAND_FULL_TO_RAW_SQL = """
SELECT 'R' AS sys_operation, TIMESTAMPTZ '2024-03-01 00:00:00+00' AS sys_commit_time, landing_file AS sys_file_name,
       position_id, fund_id, asset_code, asset_class, CAST(position_date AS VARCHAR) AS position_date,
       CAST(processing_date AS VARCHAR) AS processing_date, quantity, unit_price, net_value, accrued_fee, issuer,
       description, CAST(maturity_date AS VARCHAR) AS maturity_date, rating, sys_commit_timestamp,
       '2024-02-29' AS sys_file_date
FROM position_snapshot
"""

# The 2024-03-15 landing day stamped for the raw zone (clock at its midnight UTC).
LAND_MARCH_15_TO_RAW_SQL = """
SELECT TIMESTAMPTZ '2024-03-15 00:00:00+00' AS sys_commit_time, landing_file AS sys_file_name, position_id,
       Op AS sys_operation, sys_commit_timestamp, fund_id, asset_code, asset_class,
       CAST(position_date AS VARCHAR) AS position_date, CAST(processing_date AS VARCHAR) AS processing_date,
       quantity, unit_price, net_value, accrued_fee, issuer, description,
       CAST(maturity_date AS VARCHAR) AS maturity_date, cost_center, transact_id, '2024-03-15' AS sys_file_date
FROM position_changes
WHERE starts_with(landing_file, 'positions/2024/03/15/')
"""
