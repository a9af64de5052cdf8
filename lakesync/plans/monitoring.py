"""Monitoring and data-quality jobs over the landing change log.

All of them are aggregations or filters that Spark evaluates with partial
(map-side) aggregation, so a hot key or a busy day costs one pre-aggregated
row per task in the shuffle, not all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesync.functions.text import (
    digits_only,
    file_base_name,
    landing_day,
    split_compact_date as compact_parts,
    strip_delimiters as strip_delimiter_chars,
    utc_date,
)
from lakesync.operators.cdc import spread_row_number
from lakesync.operators.frames import backfill_date_range as per_day_range
from lakesync.operators.frames import row_digest
from lakesync.plans.tables import read_table
from lakesync.sinks.versioned import VersionedTable
from lakesync.sources import fs

VALID_OPERATIONS = ("I", "U", "D")


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "position_changes")


def change_volume_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed change rows and distinct positions per landing day and operation code."""
    df = _changes(spark, data_dir)
    return df.groupBy(landing_day("landing_file").alias("landing_day"), F.col("Op").alias("op")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("position_id").alias("positions")
    )


CHANGE_VOLUME_BY_DAY_SQL = r"""
SELECT concat_ws('-', regexp_extract(landing_file, '(\d{4})/(\d{2})/(\d{2})/', 1),
                      regexp_extract(landing_file, '(\d{4})/(\d{2})/(\d{2})/', 2),
                      regexp_extract(landing_file, '(\d{4})/(\d{2})/(\d{2})/', 3)) AS landing_day,
       Op AS op, count(*) AS rows, count(DISTINCT position_id) AS positions
FROM position_changes GROUP BY 1, 2
"""


def top_changed_positions(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` positions with the most change rows and their share of all rows.

    Counts are pre-aggregated per task; only the top ``k`` per task reach the
    final ordering (Spark's take-ordered plan).
    """
    df = _changes(spark, data_dir)
    total = df.count()
    counts = df.groupBy("position_id").agg(F.count(F.lit(1)).alias("changes"))
    top = counts.orderBy(F.col("changes").desc(), F.col("position_id").asc()).limit(k)
    w = Window.orderBy(F.col("changes").desc(), F.col("position_id").asc())
    return top.select(
        F.row_number().over(w).alias("rank"),
        "position_id",
        "changes",
        (F.col("changes") / F.lit(float(total))).alias("share"),
    )


TOP_CHANGED_POSITIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY changes DESC, position_id) AS INTEGER) AS rank,
       position_id, changes, changes / (SELECT count(*) FROM position_changes)::DOUBLE AS share
FROM (SELECT position_id, count(*) AS changes FROM position_changes GROUP BY 1
      ORDER BY changes DESC, position_id LIMIT 20)
"""


def late_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day: rows, rows landing after their UTC commit day, the largest lag
    in days and the distinct positions among late rows."""
    df = _changes(spark, data_dir)
    day = F.to_date(landing_day("landing_file"))
    lag = F.datediff(day, utc_date("sys_commit_timestamp"))
    late = lag > 0
    return (
        df.select(day.alias("day"), lag.alias("lag"), late.alias("late"), "position_id")
        .groupBy(F.col("day").cast("string").alias("landing_day"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("late"), 1)).alias("late_rows"),
            F.coalesce(F.max(F.when(F.col("late"), F.col("lag"))), F.lit(0)).cast("int").alias("max_lag_days"),
            F.countDistinct(F.when(F.col("late"), F.col("position_id"))).alias("late_positions"),
        )
    )


LATE_CHANGE_REPORT_SQL = r"""
WITH r AS (
  SELECT CAST(concat_ws('-', regexp_extract(landing_file, '(\d{4})/(\d{2})/(\d{2})/', 1),
                             regexp_extract(landing_file, '(\d{4})/(\d{2})/(\d{2})/', 2),
                             regexp_extract(landing_file, '(\d{4})/(\d{2})/(\d{2})/', 3)) AS DATE) AS day,
         CAST(sys_commit_timestamp AT TIME ZONE 'UTC' AS DATE) AS cday, position_id
  FROM position_changes)
SELECT CAST(day AS VARCHAR) AS landing_day, count(*) AS rows,
       count(*) FILTER (WHERE cday < day) AS late_rows,
       CAST(coalesce(max(day - cday) FILTER (WHERE cday < day), 0) AS INTEGER) AS max_lag_days,
       count(DISTINCT position_id) FILTER (WHERE cday < day) AS late_positions
FROM r GROUP BY day
"""


def backfill_date_range(spark: SparkSession, data_dir: str, start: str = "2024-02-25",
                        end: str = "2024-05-05") -> DataFrame:
    """A per-day change summary for every day of an inclusive range, in one job.

    Days are independent, so all of them are aggregated at once and joined
    to the generated calendar; a day without changes gets zeros. A reversed
    range is rejected.
    """
    def summary(rows: DataFrame) -> DataFrame:
        return rows.groupBy("day").agg(
            F.count(F.lit(1)).alias("changes"),
            F.count(F.when(F.col("Op") == "D", 1)).alias("deletes"),
            F.countDistinct("position_id").alias("positions"),
        )

    df = _changes(spark, data_dir).where(F.col("sys_commit_timestamp").isNotNull())
    out = per_day_range(df, utc_date("sys_commit_timestamp"), start, end, summary)
    return out.select(
        F.col("day").cast("string").alias("day"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("changes", "deletes", "positions")],
    )


BACKFILL_DATE_RANGE_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2024-02-25', DATE '2024-05-05', INTERVAL 1 DAY) t(d)),
c AS (SELECT CAST(sys_commit_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS changes,
             count(*) FILTER (WHERE Op = 'D') AS deletes, count(DISTINCT position_id) AS positions
      FROM position_changes WHERE sys_commit_timestamp IS NOT NULL GROUP BY 1)
SELECT CAST(days.day AS VARCHAR) AS day, coalesce(changes, 0) AS changes, coalesce(deletes, 0) AS deletes,
       coalesce(positions, 0) AS positions
FROM days LEFT JOIN c ON days.day = c.day
"""


def change_rejections(df: DataFrame) -> DataFrame:
    """Each change row with the first check it fails, or NULL when it passes."""
    op = F.col("Op")
    commit_day = utc_date("sys_commit_timestamp")
    land_day = F.to_date(landing_day("landing_file"))
    reason = (
        F.when(F.col("sys_commit_timestamp").isNull(), F.lit("null_commit_time"))
        .when(op.isNull() | ~op.isin(*VALID_OPERATIONS), F.lit("bad_operation"))
        .when(commit_day > land_day, F.lit("future_commit"))
    )
    return df.withColumn("reason", reason)


def split_change_batch(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that pass every check, unchanged; failing rows with their reason)."""
    checked = change_rejections(df)
    good = checked.where(F.col("reason").isNull()).drop("reason")
    bad = checked.where(F.col("reason").isNotNull())
    return good, bad


def validate_change_batch(spark: SparkSession, data_dir: str, quarantine_root: str | None = None) -> DataFrame:
    """Quarantine change rows that cannot be applied, with the first failing reason.

    Failing rows are published as the table ``quarantine`` and returned as
    read back; the rows that pass are published unchanged as the table
    ``accepted``. A repeated run replaces both.
    """
    good, bad = split_change_batch(_changes(spark, data_dir))
    root = quarantine_root or fs.new_work_dir(spark, "validated")
    VersionedTable(spark, f"{root}/accepted").publish(good)
    quarantine = VersionedTable(spark, f"{root}/quarantine")
    quarantine.publish(bad.select("position_id", "Op", "sys_commit_timestamp", "landing_file", "reason"))
    return quarantine.read()


VALIDATE_CHANGE_BATCH_SQL = r"""
SELECT * FROM (
  SELECT position_id, Op, sys_commit_timestamp, landing_file,
    CASE WHEN sys_commit_timestamp IS NULL THEN 'null_commit_time'
         WHEN Op IS NULL OR Op NOT IN ('I', 'U', 'D') THEN 'bad_operation'
         WHEN CAST(sys_commit_timestamp AT TIME ZONE 'UTC' AS DATE) >
              CAST(concat_ws('-', regexp_extract(landing_file, '(\d{4})/(\d{2})/(\d{2})/', 1),
                                  regexp_extract(landing_file, '(\d{4})/(\d{2})/(\d{2})/', 2),
                                  regexp_extract(landing_file, '(\d{4})/(\d{2})/(\d{2})/', 3)) AS DATE)
           THEN 'future_commit' END AS reason
  FROM position_changes) WHERE reason IS NOT NULL
"""


def redelivered_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows delivered more than once, identical in every column (NULLs equal)."""
    df = _changes(spark, data_dir)
    shown = ["position_id", "Op", "sys_commit_timestamp", "landing_file"]
    copies = df.groupBy(*shown, row_digest(df.columns).alias("_row")).agg(F.count(F.lit(1)).alias("copies"))
    return copies.where(F.col("copies") > 1).drop("_row")


REDELIVERED_CHANGES_SQL = """
SELECT position_id, Op, sys_commit_timestamp, landing_file, copies FROM (
  SELECT *, count(*) AS copies FROM position_changes GROUP BY ALL) WHERE copies > 1
"""


def conflicting_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys with two or more different change rows at the same commit instant."""
    df = _changes(spark, data_dir).where(F.col("sys_commit_timestamp").isNotNull())
    distinct_rows = df.groupBy("position_id", "sys_commit_timestamp", row_digest(df.columns).alias("_row")).agg(F.count(F.lit(1)).alias("copies"))
    return (
        distinct_rows.groupBy("position_id", "sys_commit_timestamp")
        .agg(F.count(F.lit(1)).alias("distinct_rows"), F.sum("copies").cast("bigint").alias("rows"))
        .where(F.col("distinct_rows") >= 2)
    )


CONFLICTING_TIES_SQL = """
SELECT position_id, sys_commit_timestamp, count(*) AS distinct_rows, CAST(sum(copies) AS BIGINT) AS rows
FROM (SELECT *, count(*) AS copies FROM position_changes WHERE sys_commit_timestamp IS NOT NULL GROUP BY ALL)
GROUP BY 1, 2 HAVING count(*) >= 2
"""


def rank_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number every change row of each (position, position date) key, newest first.

    The numbering is spread over tasks (``spread_row_number``), so a key with
    a large share of all rows is not ranked by one task.
    """
    df = _changes(spark, data_dir).select(
        "position_id", "position_date", "sys_commit_timestamp", "landing_file", "Op", "net_value")
    order = [
        F.col("sys_commit_timestamp").desc_nulls_last(),
        F.col("landing_file").desc_nulls_last(),
        F.col("Op").asc_nulls_first(),
        F.col("net_value").asc_nulls_first(),
    ]
    return spread_row_number(df, ["position_id", "position_date"], order)


RANK_VERSIONS_SQL = """
SELECT position_id, position_date, sys_commit_timestamp, landing_file, Op, net_value,
       CAST(row_number() OVER (PARTITION BY position_id, position_date
            ORDER BY sys_commit_timestamp DESC NULLS LAST, landing_file DESC NULLS LAST,
                     Op ASC NULLS FIRST, net_value ASC NULLS FIRST) AS INTEGER) AS rn
FROM position_changes
"""


def preview_rows(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` full-load rows with the smallest position_id, ranked 1..n."""
    df = read_table(spark, data_dir, "position_snapshot")
    top = df.select("position_id", "fund_id", "asset_code", "net_value").orderBy("position_id").limit(n)
    return top.select(F.row_number().over(Window.orderBy("position_id")).alias("rank"), "*")


PREVIEW_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY position_id) AS INTEGER) AS rank, position_id, fund_id, asset_code, net_value
FROM (SELECT * FROM position_snapshot ORDER BY position_id LIMIT 100)
"""


def exclude_code(spark: SparkSession, data_dir: str, code: str = "CC") -> DataFrame:
    """Normalise asset_class (upper case, outer spaces trimmed) and drop rows of ``code`` or NULL."""
    df = _changes(spark, data_dir)
    norm = F.trim(F.upper("asset_class"))
    return df.select("position_id", "sys_commit_timestamp", "landing_file", norm.alias("asset_class")).where(
        F.col("asset_class") != F.lit(code)
    )


EXCLUDE_CODE_SQL = """
SELECT position_id, sys_commit_timestamp, landing_file, trim(upper(asset_class)) AS asset_class
FROM position_changes WHERE trim(upper(asset_class)) <> 'CC'
"""


def strip_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-load descriptions with pipes, CR and LF deleted and outer spaces trimmed."""
    df = read_table(spark, data_dir, "position_snapshot")
    return df.select("position_id", strip_delimiter_chars("description").alias("description_clean"))


STRIP_DELIMITERS_SQL = r"""
SELECT position_id, trim(regexp_replace(description, '[|\r\n]', '', 'g')) AS description_clean
FROM position_snapshot
"""


def fund_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fund's tax registration number reduced to its digits."""
    df = read_table(spark, data_dir, "funds")
    return df.select("fund_id", digits_only("tax_id").alias("tax_digits"))


FUND_TAX_IDS_SQL = """
SELECT fund_id, regexp_replace(tax_id, '[^0-9]', '', 'g') AS tax_digits FROM funds
"""


def split_compact_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month and day text of the compact date leading each landing file name."""
    files = _changes(spark, data_dir).select("landing_file").distinct()
    compact = F.substring(file_base_name("landing_file"), 1, 8)
    parts = compact_parts(compact)
    return files.select("landing_file", compact.alias("compact"), parts["year"].alias("year"),
                        parts["month"].alias("month"), parts["day"].alias("day"))


SPLIT_COMPACT_DATE_SQL = """
SELECT landing_file, c AS compact, substr(c, 1, 4) AS year, substr(c, 5, 2) AS month, substr(c, 7, 2) AS day
FROM (SELECT DISTINCT landing_file, substr(regexp_extract(landing_file, '[^/]*$', 0), 1, 8) AS c FROM position_changes)
"""


def profile_columns(spark: SparkSession, data_dir: str, table: str = "position_changes") -> DataFrame:
    """Name, type and non-null count of every column of a table, in table order.

    One aggregation computes every count; the single result row is turned
    into one row per column on the executors.
    """
    df = read_table(spark, data_dir, table)
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)],
    )
    entries = F.array(*[
        F.struct(
            F.lit(i + 1).alias("ordinal"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_c{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ])
    return counts.select(F.inline(entries), F.col("_rows").alias("rows"))


def position_history_intervals(spark: SparkSession, data_dir: str, bucket_seconds: int = 3600) -> DataFrame:
    """Validity interval of every version of every position.

    Versions are the full-load rows (operation 'R') and the distinct change
    rows, without NULL commit times. A version is valid from its commit time
    to the next version's. To keep a hot position from landing in one task,
    the ordering window runs per (position, time bucket); the last version of
    a bucket takes the first commit time of the position's next non-empty
    bucket, found from a per-bucket aggregate.
    """
    snap = read_table(spark, data_dir, "position_snapshot").select(
        "position_id", F.lit("R").alias("operation"), F.col("sys_commit_timestamp").alias("valid_from"),
        "landing_file", "net_value")
    chg = _changes(spark, data_dir)
    chg = chg.select(
        "position_id", F.col("Op").alias("operation"), F.col("sys_commit_timestamp").alias("valid_from"),
        "landing_file", "net_value", row_digest(chg.columns).alias("_row")).distinct().drop("_row")
    versions = snap.unionByName(chg).where(F.col("valid_from").isNotNull())
    bucket = F.floor(F.unix_micros("valid_from") / F.lit(bucket_seconds * 1_000_000))
    versions = versions.withColumn("_bucket", bucket)
    order = [F.col("valid_from"), F.col("landing_file"), F.col("operation").asc_nulls_first(),
             F.col("net_value").asc_nulls_first()]
    local = versions.withColumn(
        "_next", F.lead("valid_from").over(Window.partitionBy("position_id", "_bucket").orderBy(*order)))
    # Aggregating the windowed rows reuses their (position, bucket) partitioning: no new shuffle.
    firsts = local.groupBy("position_id", "_bucket").agg(F.min("valid_from").alias("_first"))
    nexts = firsts.select(
        "position_id", "_bucket",
        F.lead("_first").over(Window.partitionBy("position_id").orderBy("_bucket")).alias("_next_bucket"))
    joined = local.join(nexts, ["position_id", "_bucket"], "left")
    valid_to = F.coalesce(F.col("_next"), F.col("_next_bucket"))
    is_current = valid_to.isNull() & F.coalesce(F.col("operation") != F.lit("D"), F.lit(True))
    return joined.select("position_id", "operation", "valid_from", valid_to.alias("valid_to"),
                         is_current.alias("is_current"), "net_value")


POSITION_HISTORY_INTERVALS_SQL = """
WITH v AS (
  SELECT position_id, 'R' AS operation, sys_commit_timestamp AS valid_from, landing_file, net_value FROM position_snapshot
  UNION ALL
  SELECT position_id, Op, sys_commit_timestamp, landing_file, net_value FROM (SELECT DISTINCT * FROM position_changes)
), w AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY position_id ORDER BY valid_from, landing_file,
            operation ASC NULLS FIRST, net_value ASC NULLS FIRST) AS valid_to
  FROM v WHERE valid_from IS NOT NULL)
SELECT position_id, operation, valid_from, valid_to,
       valid_to IS NULL AND coalesce(operation <> 'D', true) AS is_current, net_value
FROM w
"""


def fund_master_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fund's ultimate master, found by pointer doubling over feeder-to-master links.

    Every round joins the link table with itself, so a fund's pointer jumps
    twice as far as in the round before; after log2(#funds) + 1 rounds every
    chain has either reached a fund without master ('ok'), hit a link to an
    unknown fund ('dangling'), or must be going round a cycle ('cycle').
    """
    funds = read_table(spark, data_dir, "funds").select("fund_id", "master_fund_id")
    n = funds.count()
    known = funds.select(F.col("fund_id").alias("_known"))
    links = funds.join(known, funds.master_fund_id == known._known, "left")
    state = links.select(
        "fund_id",
        F.when(F.col("master_fund_id").isNull(), F.col("fund_id"))
        .when(F.col("_known").isNotNull(), F.col("master_fund_id")).alias("target"),
        F.when(F.col("master_fund_id").isNull(), F.lit(0))
        .when(F.col("_known").isNotNull(), F.lit(1)).alias("depth"),
        F.when(F.col("master_fund_id").isNull(), F.lit("ok"))
        .when(F.col("_known").isNull(), F.lit("dangling")).alias("status"),
    )
    rounds = max(1, (max(n, 1) - 1).bit_length() + 1)
    fs.work_root(spark)
    for _ in range(rounds):
        # Each round reads the state twice; checkpointing keeps the plan from doubling.
        state = state.checkpoint()
        nxt = state.select(
            F.col("fund_id").alias("_t"), F.col("target").alias("_t_target"),
            F.col("depth").alias("_t_depth"), F.col("status").alias("_t_status"))
        j = state.join(nxt, state.target == nxt._t, "left")
        open_ = F.col("status").isNull()
        state = j.select(
            "fund_id",
            F.when(open_, F.col("_t_target")).otherwise(F.col("target")).alias("target"),
            F.when(open_, F.col("depth") + F.col("_t_depth")).otherwise(F.col("depth")).alias("depth"),
            F.when(open_, F.col("_t_status")).otherwise(F.col("status")).alias("status"),
        )
    status = F.coalesce(F.col("status"), F.lit("cycle"))
    ok = status == "ok"
    return state.select(
        "fund_id",
        F.when(ok, F.col("target")).cast("bigint").alias("root_fund_id"),
        F.when(ok, F.col("depth")).cast("int").alias("depth"),
        status.alias("status"),
    )


FUND_MASTER_RESOLUTION_SQL = """
WITH RECURSIVE walk(start, cur, depth, path, done) AS (
  SELECT fund_id, fund_id, 0, [fund_id], false FROM funds
  UNION ALL
  SELECT w.start, f.master_fund_id, w.depth + 1, list_append(w.path, f.master_fund_id),
         list_contains(w.path, f.master_fund_id) OR f.master_fund_id NOT IN (SELECT fund_id FROM funds)
  FROM walk w JOIN funds f ON f.fund_id = w.cur
  WHERE NOT w.done AND f.master_fund_id IS NOT NULL
), last AS (
  SELECT start, arg_max(cur, depth) AS cur, max(depth) AS depth, arg_max(done, depth) AS done,
         arg_max(list_contains(path[1:-2], cur), depth) AS repeated
  FROM walk GROUP BY start
)
SELECT start AS fund_id,
       CASE WHEN NOT done THEN cur END AS root_fund_id,
       CAST(CASE WHEN NOT done THEN depth END AS INTEGER) AS depth,
       CASE WHEN NOT done THEN 'ok' WHEN repeated THEN 'cycle' ELSE 'dangling' END AS status
FROM last
"""


def approx_distinct_positions_per_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct positions per landing day from a HyperLogLog++ sketch per task."""
    df = _changes(spark, data_dir)
    return df.groupBy(landing_day("landing_file").alias("landing_day")).agg(
        F.approx_count_distinct("position_id", rsd).alias("positions_estimate"))


def frequent_items(df: DataFrame, column: str, share: float, k: int, tracked: int = 20_000) -> DataFrame:
    """The ``k`` most frequent values estimated to hold ``share`` of all rows or more: item, count.

    One pass with a sketch of at most ``tracked`` items per task. An estimate is never
    below the true count and exceeds it by less than 3.5 / ``tracked`` of all rows.
    """
    found = df.agg(F.count("*").alias("n"), F.expr(f"approx_top_k(`{column}`, {k + 1}, {tracked})").alias("top"))
    frequent = found.select("n", F.inline("top")).where(F.col("item").isNotNull() & (F.col("count") >= F.col("n") * share))
    return frequent.orderBy(F.col("count").desc(), "item").limit(k).select("item", "count")


def approx_top_changed_positions(spark: SparkSession, data_dir: str, k: int = 20, share: float = 0.0075) -> DataFrame:
    """The positions changed most often, with estimated numbers of changes."""
    return frequent_items(_changes(spark, data_dir), "position_id", share, k).toDF("position_id", "changes_estimate")


def sample_changes_for_audit(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                             seed: int = 20240301) -> DataFrame:
    """A repeatable sample of change rows: each is kept with probability ``fraction``.

    A hash of the seed and the row's place in its file decides, so the sample does
    not depend on how many tasks read the table.
    """
    df = _changes(spark, data_dir)
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    return df.where(F.pmod(place, F.lit(1 << 31)) < fraction * (1 << 31)).select(*df.columns)


# Name, type and non-null count of each column of the change table, in table order.
PROFILE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS ordinal, '{name}' AS column_name, '{kind}' AS data_type, count({name}) AS non_null, "
    f"count(*) AS rows FROM position_changes"
    for i, (name, kind) in enumerate([
        ("position_id", "bigint"), ("Op", "string"), ("sys_commit_timestamp", "timestamp"), ("fund_id", "bigint"),
        ("asset_code", "string"), ("asset_class", "string"), ("position_date", "date"),
        ("processing_date", "date"), ("quantity", "double"), ("unit_price", "double"), ("net_value", "double"),
        ("accrued_fee", "decimal(19,4)"), ("issuer", "string"), ("description", "string"),
        ("maturity_date", "date"), ("cost_center", "string"), ("transact_id", "string"),
        ("landing_file", "string")]))
