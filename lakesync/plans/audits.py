"""Reports on the daily merges, read from the versions that the trusted table keeps.

Each daily run stores only the rows that its batch changed, and with each whether
readers saw its key before. That tells what the run did, so a whole range of days
is reported by one pass over the changed rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesync.functions.text import landing_day
from lakesync.operators.cdc import is_live
from lakesync.plans.daily import FIRST_CHANGE_DAY, LAST_CHANGE_DAY, days_between, replay_days, run_days
from lakesync.plans.positions import _inputs, merged_state
from lakesync.sinks.versioned import RUN, WAS_LIVE, MergedTable
from lakesync.sources import fs


def _replayed(spark: SparkSession, data_dir: str, days: list[str]) -> MergedTable:
    return replay_days(spark, data_dir, MergedTable(spark, fs.new_work_dir(spark, "positions-audit")), days)


def run_log(table: MergedTable) -> DataFrame:
    """One row per published version with the day it applied and, where recorded, its row counts."""
    notes = [(v, table.note(v)) for v in table.versions()]
    rows = [(v, n.get("applied_day"), n.get("batch_rows"), n.get("row_count"), v == notes[-1][0]) for v, n in notes]
    return table.spark.createDataFrame(
        rows, "version bigint, applied_day string, batch_rows bigint, row_count bigint, is_current boolean")


def key_changes(table: MergedTable) -> DataFrame:
    """Every row that a run changed, with ``live`` and ``was_live``: whether readers saw the key after and before it."""
    changed = table.history().where(F.col(RUN) > 0).withColumn("live", is_live()).withColumnRenamed(WAS_LIVE, "was_live")
    days = run_log(table).select(F.col("version").alias(RUN), "applied_day")
    return changed.join(days, RUN)


def daily_merge_audit(spark: SparkSession, data_dir: str, start: str = FIRST_CHANGE_DAY,
                      end: str = LAST_CHANGE_DAY) -> DataFrame:
    """What each day's merge did to the positions in its batch, one row per landing day.

    Every distinct position of a batch counts once as inserted, updated,
    deleted, stale (the stored row is newer) or absent (unknown before and
    after). ``target_rows`` is the size of the table after the run.
    """
    contract, _, changes = _inputs(spark, data_dir)
    days = days_between(start, end)
    table = _replayed(spark, data_dir, days)

    def number(condition: Column) -> Column:
        return F.count(F.when(condition, 1))

    live, was_live = F.col("live"), F.col("was_live")
    applied = key_changes(table).groupBy(F.col("applied_day").alias("landing_day")).agg(
        number(live & ~was_live).alias("inserted"), number(live & was_live).alias("updated"),
        number(~live & was_live).alias("deleted"), number(~live & ~was_live).alias("absent"))
    landed = changes.groupBy(landing_day(F.col("landing_file")).alias("landing_day"), *contract.keys).count()
    landed = landed.groupBy("landing_day").agg(F.sum("count").alias("batch_rows"), F.count("*").alias("touched"))
    calendar = spark.createDataFrame([(d,) for d in days], "landing_day string")
    counts = calendar.join(landed, "landing_day", "left").join(applied, "landing_day", "left").na.fill(0)
    first_size = table.read(1).count()
    so_far = Window.orderBy("landing_day")  # one row per day
    return counts.select(
        "landing_day", "batch_rows", "inserted", "updated", "deleted",
        (F.col("touched") - F.col("inserted") - F.col("updated") - F.col("deleted") - F.col("absent")).alias("stale"),
        "absent", (F.lit(first_size) + F.sum(F.col("inserted") - F.col("deleted")).over(so_far)).alias("target_rows"))


def revived_after_delete(spark: SparkSession, data_dir: str, start: str = FIRST_CHANGE_DAY,
                         end: str = LAST_CHANGE_DAY) -> DataFrame:
    """Positions that a late row brought back although a newer delete had landed before it.

    ``in_excess`` marks those still in the final table that remembering deletes
    would have kept out. A key inserted again after its delete is no revival.
    """
    contract, snapshot, changes = _inputs(spark, data_dir)
    days = days_between(start, end)
    table = _replayed(spark, data_dir, days)
    back = key_changes(table).where("live and not was_live").select(
        "position_id", F.col("applied_day").alias("revived_on"), F.col("sys_commit_timestamp").alias("late_time"),
        F.col("sys_file_name").alias("late_file"))
    day = landing_day(F.col("landing_file"))
    deletes = changes.where(~is_live("Op")).where(day.isin(days)).groupBy("position_id", day.alias("deleted_on")).agg(
        F.max("sys_commit_timestamp").alias("delete_time"))
    revived = back.join(deletes, "position_id").where("deleted_on < revived_on").groupBy(*back.columns).agg(
        F.max("delete_time").alias("delete_time")).where("late_time is null and delete_time is not null or delete_time > late_time")
    found = fs.new_work_dir(spark, "revived-positions")
    revived.write.parquet(found)
    revived = spark.read.schema(revived.schema).parquet(found)

    telling = ["position_id", "Op", "sys_commit_timestamp", "landing_file"]  # what decides whether a key is live

    def of_revived(rows: DataFrame) -> DataFrame:
        rows = rows.select(*[c for c in telling if c in rows.columns])
        return rows.join(revived.select("position_id"), "position_id", "left_semi")

    remembering = merged_state(of_revived(snapshot), of_revived(changes.where(day.isin(days))), contract)
    excess = of_revived(table.read()).join(remembering.select("position_id"), "position_id", "left_anti")
    return revived.join(excess.withColumn("in_excess", F.lit(True)), "position_id", "left").select(
        "position_id", "revived_on", "delete_time", "late_time", "late_file",
        F.coalesce("in_excess", F.lit(False)).alias("in_excess"))


def trusted_table_versions(spark: SparkSession, data_dir: str, start: str = "2024-02-29",
                           end: str = LAST_CHANGE_DAY) -> DataFrame:
    """The versions that the daily runs published, each with its day, batch size and row count."""
    table, _ = run_days(spark, data_dir, days_between(start, end))
    return run_log(table)
