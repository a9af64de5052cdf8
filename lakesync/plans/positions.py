"""Trusted positions table: first load, merges of the change log, and views of the state.

Inputs in the data folder:

* ``position_snapshot`` - the full-load landing extract of the source table;
* ``position_changes`` - change-capture landing rows with ``Op`` and the file
  (``positions/yyyy/MM/dd/...``) each row landed in;
* ``contract_docs`` - table contracts; the positions contract drives casts and the key.

Rows are turned into the trusted layout exactly as the raw zone would stamp
them (``lakesync.sources.landing``) and then cast by the contract, so these
jobs and the on-disk raw-to-trusted run share one code path.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesync.functions.text import landing_day
from lakesync.operators.cdc import merge_changes
from lakesync.operators.contract import (
    Contract,
    align_to_columns,
    cast_by_contract,
    load_contract,
    spark_type_for,
)
from lakesync.plans.tables import read_table
from lakesync.sinks.versioned import MergedTable
from lakesync.sources import fs
from lakesync.sources.landing import (
    LANDING_FILE,
    day_start,
    landed_on,
    previous_day,
    stamp_changes,
    stamp_full_load,
)

POSITIONS_CONTRACT = "contracts/ledger/positions.json"
TABLE_FOLDER = "positions"
# The full load was taken before the change log starts; its run day files it
# under the raw partition of the day before.
FULL_LOAD_RUN_DAY = "2024-03-01"

# The current state of every position as one DuckDB statement over the landing
# tables: what merge_change_log returns, written independently for tests.
CURRENT_POSITIONS_SQL = (Path(__file__).parent / "current_positions.sql").read_text()

# Money sums are taken in this fixed-point type and returned as double, so a
# sum does not depend on the order a distributed aggregation adds rows in.
EXACT_SUM_TYPE = "decimal(38,6)"


def exact_sum(column: str) -> Column:
    return F.sum(F.col(column).cast(EXACT_SUM_TYPE)).cast("double")


SYSTEM_TYPES = {
    "sys_commit_time": T.TimestampType(),
    "sys_file_date": T.StringType(),
    "sys_file_name": T.StringType(),
    "sys_operation": T.StringType(),
    "sys_commit_timestamp": T.TimestampType(),
}


def positions_contract(spark: SparkSession, data_dir: str, path: str = POSITIONS_CONTRACT) -> Contract:
    return load_contract(read_table(spark, data_dir, "contract_docs"), path)


def trusted_types(contract: Contract) -> dict[str, T.DataType]:
    types = {c.name: spark_type_for(c) for c in contract.columns}
    types.update(SYSTEM_TYPES)
    return types


def to_trusted(raw: DataFrame, contract: Contract) -> DataFrame:
    """Raw-layout rows in the trusted layout: contract columns cast and cleaned,
    then the system columns. Columns are matched without regard to case; the
    contract's columns missing from ``raw`` are NULL, extra columns are dropped."""
    types = trusted_types(contract)
    aligned = align_to_columns(raw, contract.target_columns, types)
    cleaned = cast_by_contract(aligned, contract)
    return cleaned.select(
        *[F.col(f"`{c}`") for c in contract.names],
        *[F.col(c).cast(t).alias(c) for c, t in SYSTEM_TYPES.items()],
    )


def snapshot_rows(snapshot: DataFrame, contract: Contract, run_day: str = FULL_LOAD_RUN_DAY,
                  clock: Column | None = None) -> DataFrame:
    """Full-load landing rows as trusted versions (operation 'R', filed the day before ``run_day``)."""
    file_date = previous_day(run_day)
    stamp = clock if clock is not None else day_start(file_date)
    return to_trusted(stamp_full_load(snapshot, stamp, file_date), contract)


def change_rows(changes: DataFrame, contract: Contract, clock: Column | None = None,
                day: Column | None = None) -> DataFrame:
    """Change landing rows as trusted versions, filed under their landing day.

    ``day`` gives the landing day as text where the rows carry it; otherwise it is read from their file's path.
    """
    stamp = clock if clock is not None else day_start(landing_day(F.col(LANDING_FILE)) if day is None else day)
    return to_trusted(stamp_changes(changes, stamp, day), contract)


def _inputs(spark: SparkSession, data_dir: str):
    contract = positions_contract(spark, data_dir)
    snapshot = read_table(spark, data_dir, "position_snapshot")
    changes = read_table(spark, data_dir, "position_changes")
    return contract, snapshot, changes


def _require_keys(contract: Contract) -> list[str]:
    if not contract.keys:
        raise ValueError(f"contract of {contract.table!r} has no key; the table cannot be merged")
    return contract.keys


def initial_state(snapshot: DataFrame, contract: Contract, run_day: str = FULL_LOAD_RUN_DAY) -> DataFrame:
    """First trusted state: newest full-load row per key (NULL times last)."""
    return merge_changes(None, snapshot_rows(snapshot, contract, run_day), _require_keys(contract))


def merged_state(snapshot: DataFrame, changes: DataFrame, contract: Contract) -> DataFrame:
    """State after one merge of the full load with every change row.

    Full-load rows enter the ranking as stored rows and change rows as the
    batch, so the whole merge is a single shuffle on the key.
    """
    keys = _require_keys(contract)
    return merge_changes(snapshot_rows(snapshot, contract), change_rows(changes, contract), keys)


def first_load(table: MergedTable, snapshot: DataFrame, contract: Contract) -> str:
    """Publish the full load as the first version of ``table`` and return the run's status.

    An empty extract ('skipped_empty') or a contract without a key
    ('skipped_no_key') leaves the table as it is.
    """
    if snapshot.isEmpty():
        return "skipped_empty"
    if not contract.keys:
        return "skipped_no_key"
    table.merge(snapshot_rows(snapshot, contract), contract.keys, note={"applied_day": previous_day(FULL_LOAD_RUN_DAY)})
    return "first_load"


def initial_trusted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load of the trusted positions table from the full-load extract.

    One row per position (newest commit wins), cast and cleaned by the
    positions contract, published as the first version of the table and
    returned as read back. A skipped load (see ``first_load``) gives no rows.
    """
    contract, snapshot, _ = _inputs(spark, data_dir)
    table = MergedTable(spark, fs.new_work_dir(spark, "positions-initial"))
    if first_load(table, snapshot, contract) != "first_load":
        return snapshot_rows(snapshot, contract).limit(0)
    return table.read()


def merge_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every position after merging the whole change log into the full load."""
    contract, snapshot, changes = _inputs(spark, data_dir)
    return merged_state(snapshot, changes, contract)


def merge_daily_changes(spark: SparkSession, data_dir: str, day: str = "2024-03-15") -> DataFrame:
    """Daily upsert of one landing day into the published trusted state.

    The first load is published, then the day's batch (rows landed in the
    day's folder) is merged into the table and published as the next version,
    so readers see the old or the new state. Only the batch's winning rows are
    written; the stored rows stay where they are.
    """
    contract, snapshot, changes = _inputs(spark, data_dir)
    keys = _require_keys(contract)
    table = MergedTable(spark, fs.new_work_dir(spark, "positions-daily"))
    first_load(table, snapshot, contract)
    table.merge(change_rows(landed_on(changes, day, TABLE_FOLDER), contract), keys, note={"applied_day": day})
    return table.read()


def point_in_time_positions(spark: SparkSession, data_dir: str, as_of: str = "2024-04-01 00:00:00") -> DataFrame:
    """The trusted positions table as it stood at ``as_of`` (UTC).

    Only versions committed at or before ``as_of`` count, whatever day they
    landed; change rows without a commit time never count.
    """
    from lakesync.sources.landing import utc_timestamp

    contract, snapshot, changes = _inputs(spark, data_dir)
    cutoff = utc_timestamp(as_of)
    ts = F.col("sys_commit_timestamp")
    snapshot = snapshot.where(ts <= cutoff)
    changes = changes.where(ts.isNotNull() & (ts <= cutoff))
    return merged_state(snapshot, changes, contract)


def fund_positions_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live positions and their net value and accrued fees per registered fund.

    The state is aggregated per fund first (partial aggregation absorbs a fund
    holding a large share of positions), then joined to the fund register;
    funds without positions get 0 and NULL sums. Sums are exact (fixed point).
    """
    contract, snapshot, changes = _inputs(spark, data_dir)
    state = merged_state(snapshot, changes, contract)
    per_fund = state.groupBy(F.col("fund_id").cast("bigint").alias("fund_id")).agg(
        F.count(F.lit(1)).alias("positions"),
        exact_sum("net_value").alias("net_value_sum"),
        exact_sum("accrued_fee").alias("accrued_fee_sum"),
    )
    funds = read_table(spark, data_dir, "funds").select("fund_id", F.trim("fund_name").alias("fund_name"))
    out = funds.join(per_fund, "fund_id", "left")
    return out.select(
        "fund_id",
        "fund_name",
        F.coalesce("positions", F.lit(0)).cast("bigint").alias("positions"),
        F.col("net_value_sum").cast("double"),
        F.col("accrued_fee_sum").cast("double"),
    )


def reconcile_with_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys the change log added, removed or changed relative to the cleaned full load.

    Contract columns are compared NULL-safely; system columns are ignored.
    """
    contract, snapshot, changes = _inputs(spark, data_dir)
    keys = _require_keys(contract)
    values = [c for c in contract.names if c not in keys]
    old = initial_state(snapshot, contract).select(*keys, *[F.col(c).alias(f"o_{c}") for c in values],
                                                   F.lit(True).alias("_old"))
    new = merged_state(snapshot, changes, contract).select(*keys, *[F.col(c).alias(f"n_{c}") for c in values],
                                                           F.lit(True).alias("_new"))
    both = old.join(new, keys, "full")
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
    status = (
        F.when(F.col("_old").isNull(), F.lit("added"))
        .when(F.col("_new").isNull(), F.lit("removed"))
        .when(~same, F.lit("changed"))
    )
    return both.select(*keys, status.alias("status")).where(F.col("status").isNotNull())


def approx_net_value_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of current net value per fund.

    ``percentile_approx`` keeps a bounded quantile summary per task and
    merges them, returning actual values whose rank is within n/accuracy of
    the exact rank.
    """
    contract, snapshot, changes = _inputs(spark, data_dir)
    state = merged_state(snapshot, changes, contract).where(F.col("net_value").isNotNull())
    q = F.percentile_approx("net_value", [0.5, 0.9, 0.99], accuracy)
    return state.groupBy("fund_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "fund_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def current_rows_by_landing_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many current positions (and how much net value) each landing file supplied.

    Every current row keeps the file its winning version landed in, so this
    shows which deliveries a reload or a reprocessing would touch. One
    aggregation over the merged state, combined map-side. The sum is taken
    in fixed point, so it does not depend on the order rows are added in.
    """
    contract, snapshot, changes = _inputs(spark, data_dir)
    state = merged_state(snapshot, changes, contract)
    return state.groupBy(F.col("sys_file_name").alias("landing_file"),
                         F.col("sys_file_date").alias("landing_day")).agg(
        F.count(F.lit(1)).alias("positions"), exact_sum("net_value").alias("net_value_sum"))


CURRENT_ROWS_BY_LANDING_FILE_SQL = f"""
SELECT sys_file_name AS landing_file, sys_file_date AS landing_day, count(*) AS positions,
       CAST(sum(CAST(net_value AS DECIMAL(38, 6))) AS DOUBLE) AS net_value_sum
FROM (
{CURRENT_POSITIONS_SQL}
) current_positions
GROUP BY 1, 2
"""


def positions_sql(full_load_rows: str = "TRUE", change_rows_where: str = "TRUE") -> str:
    """The current-positions statement over a subset of the versions (DuckDB conditions)."""
    return (CURRENT_POSITIONS_SQL
            .replace("WHERE TRUE /* full-load rows */", f"WHERE {full_load_rows}")
            .replace("WHERE TRUE /* change rows */", f"WHERE {change_rows_where}"))


# The first load: the full-load extract alone.
INITIAL_POSITIONS_SQL = positions_sql(change_rows_where="FALSE")
# The state after merging the 2024-03-15 landing day into the first load.
POSITIONS_AFTER_MARCH_15_SQL = positions_sql(change_rows_where="starts_with(landing_file, 'positions/2024/03/15/')")
# The state as it stood at 2024-04-01 00:00:00 UTC.
POSITIONS_AT_APRIL_1_SQL = positions_sql(
    full_load_rows="sys_commit_timestamp <= TIMESTAMPTZ '2024-04-01 00:00:00+00'",
    change_rows_where="sys_commit_timestamp IS NOT NULL AND sys_commit_timestamp <= TIMESTAMPTZ '2024-04-01 00:00:00+00'")

# Keys the change log added, removed or changed relative to the first load.
RECONCILE_WITH_FULL_LOAD_SQL = f"""
WITH old AS ({INITIAL_POSITIONS_SQL}), new AS ({CURRENT_POSITIONS_SQL})
SELECT coalesce(new.position_id, old.position_id) AS position_id,
       CASE WHEN old.position_id IS NULL THEN 'added' WHEN new.position_id IS NULL THEN 'removed'
            ELSE 'changed' END AS status
FROM old FULL OUTER JOIN new ON old.position_id = new.position_id
WHERE old.position_id IS NULL OR new.position_id IS NULL
   OR old.fund_id IS DISTINCT FROM new.fund_id OR old.asset_code IS DISTINCT FROM new.asset_code
   OR old.asset_class IS DISTINCT FROM new.asset_class OR old.position_date IS DISTINCT FROM new.position_date
   OR old.processing_date IS DISTINCT FROM new.processing_date OR old.quantity IS DISTINCT FROM new.quantity
   OR old.unit_price IS DISTINCT FROM new.unit_price OR old.net_value IS DISTINCT FROM new.net_value
   OR old.accrued_fee IS DISTINCT FROM new.accrued_fee OR old.issuer IS DISTINCT FROM new.issuer
   OR old.description IS DISTINCT FROM new.description OR old.maturity_date IS DISTINCT FROM new.maturity_date
   OR old.rating IS DISTINCT FROM new.rating
"""


# Live positions and their value per registered fund.
FUND_POSITIONS_CURRENT_SQL = f"""
WITH cur AS ({CURRENT_POSITIONS_SQL}),
per AS (SELECT CAST(fund_id AS BIGINT) AS fund_id, count(*) AS positions,
               CAST(sum(CAST(net_value AS DECIMAL(38, 6))) AS DOUBLE) AS net_value_sum,
               CAST(sum(CAST(accrued_fee AS DECIMAL(38, 6))) AS DOUBLE) AS accrued_fee_sum
        FROM cur GROUP BY 1)
SELECT f.fund_id, trim(f.fund_name) AS fund_name, coalesce(per.positions, 0) AS positions,
       per.net_value_sum, per.accrued_fee_sum
FROM funds f LEFT JOIN per ON per.fund_id = f.fund_id
"""
