"""Landing zone to raw change log.

Landing data arrives as Parquet: a full-load extract directly under the table
folder and change files under dated ``yyyy/MM/dd`` folders, each change row
carrying the capture tool's ``Op`` code. The raw change log is the same rows
stamped with lineage columns and stored as Parquet partitioned by
``sys_file_date``.

Frames handled here carry the landing file of each row in ``landing_file``.
Reading from disk fills it from Spark's file metadata; frames built from a
landing table already have it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesync.functions.text import day_folder, landing_day
from lakesync.sources import fs

LANDING_FILE = "landing_file"
OP = "Op"
TEMPORAL_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)


def utc_timestamp(value: str | dt.datetime) -> Column:
    """A literal instant given as 'yyyy-MM-dd[ HH:mm:ss[.ffffff]]' in UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def day_start(day: str | Column) -> Column:
    """Midnight UTC at the start of a 'yyyy-MM-dd' day."""
    d = F.lit(day) if isinstance(day, str) else day
    return F.timestamp_seconds(F.unix_date(d.cast("date")).cast("bigint") * F.lit(86400))


def previous_day(day: str) -> str:
    return (dt.date.fromisoformat(day) - dt.timedelta(days=1)).isoformat()


DATED = "[0-9][0-9][0-9][0-9]/[0-9][0-9]/[0-9][0-9]"


def scan_landing_full(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """The full-load extract of a table: the Parquet files directly in ``<root>/<table>``, none from its subfolders."""
    return _scan_files(spark, root, f"{table}/*.parquet", 1 + table.count("/") + 1)


def scan_landing_changes(spark: SparkSession, root: str, table: str, day: str | None = None) -> DataFrame | None:
    """The change files of a table, from its dated ``yyyy/MM/dd`` folders: those of one day, or all."""
    return _scan_files(spark, root, f"{table}/{day_folder(day) if day else DATED}/*.parquet", 4 + table.count("/") + 1)


def _scan_files(spark: SparkSession, root: str, files: str, depth: int) -> DataFrame | None:
    """Rows of all matching files with their path below ``root``, or None without files.

    A column is taken if any file has it, and is null for the files that lack it.
    """
    pattern = f"{root.rstrip('/')}/{files}"
    if not fs.any_match(spark, pattern):
        return None
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    below_root = F.element_at(F.regexp_extract_all(path, F.lit(f"(?:[^/]+/){{{depth - 1}}}[^/]+$"), 0), 1)
    return spark.read.option("mergeSchema", "true").parquet(pattern).withColumn(LANDING_FILE, below_root)


def landed_on(df: DataFrame, day: str, table_folder: str = "") -> DataFrame:
    """Rows of a landing table whose file lies in the folder of ``day``.

    The test is a prefix match on the file path, which Parquet scans push
    down as a string-prefix filter.
    """
    prefix = f"{table_folder.rstrip('/')}/" if table_folder else ""
    path = F.col(LANDING_FILE)
    if prefix:
        return df.where(path.startswith(f"{prefix}{day_folder(day)}/"))
    return df.where(path.contains(f"/{day_folder(day)}/") | path.startswith(f"{day_folder(day)}/"))


def normalize_temporal(df: DataFrame, keep_as_timestamp: str = "sys_commit_time") -> DataFrame:
    """Dates and timestamps become 'yyyy-MM-dd' style text, except columns whose
    name contains ``keep_as_timestamp``, which become timestamps."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if keep_as_timestamp in f.name.lower():
            out.append(c.cast("timestamp").alias(f.name))
        elif isinstance(f.dataType, TEMPORAL_TYPES):
            out.append(c.cast("string").alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def stamp_full_load(df: DataFrame, clock: Column, file_date: str) -> DataFrame:
    """Raw rows of a full load: operation 'R', stamping time and source file first,
    then the landing columns, then the partition day."""
    body = [F.col(f"`{c}`") for c in df.columns if c != LANDING_FILE]
    stamped = df.select(
        F.lit("R").alias("sys_operation"),
        clock.alias("sys_commit_time"),
        F.col(LANDING_FILE).alias("sys_file_name"),
        *body,
    )
    return normalize_temporal(stamped).withColumn("sys_file_date", F.lit(file_date))


def stamp_changes(df: DataFrame, clock: Column, file_date: str | Column | None = None) -> DataFrame:
    """Raw rows of a change batch: ``Op`` renamed in place to sys_operation, stamping
    time and source file first, the partition day (the landing day) last."""
    body = [
        F.col(f"`{c}`").alias("sys_operation") if c == OP else F.col(f"`{c}`")
        for c in df.columns
        if c != LANDING_FILE
    ]
    stamped = df.select(clock.alias("sys_commit_time"), F.col(LANDING_FILE).alias("sys_file_name"), *body)
    if file_date is None:
        day = landing_day(F.col("sys_file_name"))
    else:
        day = F.lit(file_date) if isinstance(file_date, str) else file_date
    return normalize_temporal(stamped).withColumn("sys_file_date", day)


def write_raw_append(df: DataFrame, root: str) -> None:
    """Append raw rows to the log, one folder per ``sys_file_date``."""
    df.write.mode("append").partitionBy("sys_file_date").parquet(root)


def overwrite_raw_day(df: DataFrame, root: str, day: str, files: int = 10) -> None:
    """Replace one day of the raw log with ``df``, in about ``files`` files.

    Other days stay untouched, so a rerun of a day (or of a half-written day)
    leaves each landing row there once, and a day landed again without rows
    is emptied.
    """
    df.drop("sys_file_date").repartition(files).write.mode("overwrite").parquet(f"{root}/sys_file_date={day}")


def scan_raw_log(spark: SparkSession, root: str) -> DataFrame:
    """The raw log with the partition day as text. A column that only some days have is null for the others."""
    df = spark.read.option("mergeSchema", "true").parquet(root)
    return df.withColumn("sys_file_date", F.col("sys_file_date").cast("string"))


def scan_raw_partition(spark: SparkSession, root: str, day: str) -> DataFrame:
    """One ``sys_file_date`` partition of the raw log, the day kept as text.

    The filter on the partition column prunes the scan to that one folder.
    """
    df = spark.read.parquet(root).where(F.col("sys_file_date") == F.lit(day).cast("date"))
    return df.withColumn("sys_file_date", F.col("sys_file_date").cast("string"))
