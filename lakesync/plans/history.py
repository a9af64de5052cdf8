"""What positions and funds were worth at the end of each day.

The full load and the change log hold every version of a position with its commit
time. The newest version committed before a midnight (UTC) is what counts for the day
that ends there, whenever it landed. So a position needs one row for each day on which
it changed, however often it did, and keeps that value until its next such day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesync.functions.text import landing_day
from lakesync.operators.cdc import is_live
from lakesync.plans.drops import load_drop_rows
from lakesync.plans.tables import read_table

EXACT = "decimal(38,18)"
"""Sums in this type don't depend on the order of the rows, and what was added can be taken off again."""

TOLERANCE = 0.005
"""Delivered values are rounded to cents."""


def end_of_day_versions(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """``position_id``, ``day`` and ``version`` (``live``, ``fund_id``, ``net_value``) for each day on which a position changed.

    Among versions of one commit time a change beats the full load, then the later
    landing day wins, then a delete, then the highest value. Rows without a commit
    time never count. Each task keeps one version per position and day before the
    shuffle.
    """
    columns = ["position_id", "sys_commit_timestamp", "fund_id", "net_value"]
    loaded = snapshot.select(*columns, F.lit(0).alias("side"), F.lit(None).cast("string").alias("landed"), F.lit(True).alias("live"))
    changed = changes.select(*columns, F.lit(1).alias("side"), landing_day("landing_file").alias("landed"), is_live("Op").alias("live"))
    rows = loaded.unionByName(changed).where(F.col("sys_commit_timestamp").isNotNull())
    day = F.date_from_unix_date(F.floor(F.unix_micros("sys_commit_timestamp") / F.lit(86_400_000_000)).cast("int"))
    order = F.struct("sys_commit_timestamp", "side", "landed", (~F.col("live")).alias("removed"), "net_value", "fund_id")
    newest = rows.groupBy("position_id", day.alias("day")).agg(F.max(order).alias("top"))
    version = F.struct((~F.col("top.removed")).alias("live"), F.col("top.fund_id").alias("fund_id"), F.col("top.net_value").alias("net_value"))
    return newest.select("position_id", "day", version.alias("version"))


def fund_value_by_day(spark: SparkSession, data_dir: str, start: str = "2024-03-01", end: str = "2024-04-30") -> DataFrame:
    """Live positions and their total net value for every registered fund at the end of each day.

    A version adds to its fund on the day it becomes current and is taken off on the
    day the next one does. Running sums over these changes give each day's total, so
    no position is repeated for the days on which it stays the same.
    """
    versions = end_of_day_versions(read_table(spark, data_dir, "position_snapshot"), read_table(spark, data_dir, "position_changes"))
    until = F.lead("day").over(Window.partitionBy("position_id").orderBy("day"))
    held = versions.withColumn("until", until).where("version.live").select("version.*", "day", "until")
    value = F.col("net_value").try_cast(EXACT)
    valued = value.isNotNull().cast("long")
    added = F.struct(F.col("day"), F.lit(1).cast("long").alias("positions"), valued.alias("valued"), value.alias("value"))
    removed = F.struct(F.col("until").alias("day"), F.lit(-1).cast("long").alias("positions"), (-valued).alias("valued"), (-value).cast(EXACT).alias("value"))
    moves = held.select("fund_id", F.inline(F.array(added, removed))).where(F.col("day") <= F.lit(end).cast("date"))
    first = F.greatest("day", F.lit(start).cast("date")).alias("day")
    sums = ("positions", "valued", "value")
    per_day = moves.groupBy("fund_id", first).agg(*(F.sum(c).alias(c) for c in sums))

    funds = read_table(spark, data_dir, "funds").select("fund_id")
    days = F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("day")
    so_far = Window.partitionBy("fund_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = funds.distinct().select("fund_id", days).join(per_day, ["fund_id", "day"], "left").select(
        "fund_id", "day", *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in sums))
    return funds.join(totals, "fund_id").select(
        "fund_id", F.col("day").cast("string").alias("day"), "positions",
        F.when(F.col("valued") > 0, F.col("value").cast("double")).alias("net_value_sum"))


def values_on_days(versions: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (``position_id``, ``day`` and more) with the ``version`` that was current at the end of the day, or null.

    Both sides are sorted together by position and day, and the last version seen is
    carried on: no version meets more than the days that follow it directly.
    """
    asked = wanted.withColumns({"version": F.lit(None).cast(versions.schema["version"].dataType), "asked": F.lit(True)})
    both = versions.withColumn("asked", F.lit(False)).unionByName(asked, allowMissingColumns=True)
    so_far = Window.partitionBy("position_id").orderBy("day", "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("version", F.last("version", ignorenulls=True).over(so_far))
    return found.where("asked").select(*wanted.columns, "version")


def reconcile_drop_positions(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Compare the position values in the drop files under ``root`` with the lake's own at the end of the same day.

    One row per delivered position and date. ``status`` is ``match`` if every delivered
    value is within half a cent of the lake's, ``not_in_lake`` if the position
    didn't exist that day, else ``differs``, also when a value is missing.
    """
    lines = load_drop_rows(spark, root).where("position_id IS NOT NULL AND position_date IS NOT NULL")
    delivered = lines.groupBy("position_id", F.col("position_date").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.count("net_value").alias("valued"),
        F.min("net_value").alias("delivered_min"), F.max("net_value").alias("delivered_max"))
    versions = end_of_day_versions(read_table(spark, data_dir, "position_snapshot"), read_table(spark, data_dir, "position_changes"))
    found = values_on_days(versions, delivered)
    live = F.coalesce("version.live", F.lit(False))
    lake = F.when(live, F.col("version.net_value"))
    near = (F.abs(F.col("delivered_min") - lake) < TOLERANCE) & (F.abs(F.col("delivered_max") - lake) < TOLERANCE)
    status = F.when(~live, "not_in_lake").when((F.col("valued") == F.col("lines")) & near, "match").otherwise("differs")
    return found.select("position_id", F.col("day").alias("position_date"), "lines", "delivered_min", "delivered_max",
                        lake.alias("lake_value"), status.alias("status"))


# Each position's version at each day's end, looked up day by day.
FUND_VALUE_BY_DAY_SQL = """
WITH versions AS (
  SELECT position_id, sys_commit_timestamp AS t, fund_id, net_value, 0 AS side, '' AS landed, false AS removed FROM position_snapshot
  UNION ALL
  SELECT position_id, sys_commit_timestamp, fund_id, net_value, 1, landing_file[11:20], coalesce(Op = 'D', true) FROM position_changes
), days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2024-03-01', DATE '2024-04-30', INTERVAL 1 DAY) s(d)),
current AS (
  SELECT d.day, v.* FROM days d JOIN versions v ON v.t < CAST(strftime(d.day + 1, '%Y-%m-%d 00:00:00+00') AS TIMESTAMPTZ)
  QUALIFY row_number() OVER (PARTITION BY d.day, position_id
    ORDER BY t DESC, side DESC, landed DESC, removed DESC, net_value DESC NULLS LAST, fund_id DESC NULLS LAST) = 1
), totals AS (
  SELECT fund_id, day, count(*) AS positions, CAST(sum(CAST(net_value AS DECIMAL(38, 6))) AS DOUBLE) AS total
  FROM current WHERE NOT removed GROUP BY ALL
)
SELECT f.fund_id, strftime(d.day, '%Y-%m-%d') AS day, coalesce(t.positions, 0) AS positions, t.total AS net_value_sum
FROM funds f CROSS JOIN days d LEFT JOIN totals t ON t.fund_id = f.fund_id AND t.day = d.day
"""
