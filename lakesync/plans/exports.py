"""Exports of the trusted positions table: delimited text for bulk loaders and change events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesync.functions.text import epoch_seconds
from lakesync.plans.positions import _inputs, merged_state
from lakesync.plans.tables import read_table
from lakesync.sources import fs
from lakesync.sources.delimited import read_delimited, write_delimited

# Snapshot time stamped on every exported change event (2024-03-01 00:00:00 UTC).
DEFAULT_EVENT_TS_MS = 1_709_251_200_000
DEFAULT_SOURCE = {
    "version": "1.0",
    "connector": "sqlserver",
    "name": "ledger",
    "ts_ms": DEFAULT_EVENT_TS_MS,
    "snapshot": "true",
    "db": "ledger",
    "sequence": None,
    "schema": "dbo",
    "table": "positions",
    "txId": None,
    "lsn": None,
    "xmin": None,
}


def export_trusted_delimited(spark: SparkSession, data_dir: str, export_dir: str | None = None) -> DataFrame:
    """Export the merged trusted table as pipe-delimited text with a header, then read it back.

    The export folder is replaced as a whole by the write. The options keep
    the round trip exact: NULL and '' stay apart, quotes and line breaks
    survive, and timestamps keep their fraction.
    """
    contract, snapshot, changes = _inputs(spark, data_dir)
    state = merged_state(snapshot, changes, contract)
    out = export_dir or fs.new_work_dir(spark, "export")
    write_delimited(state, out)
    return read_delimited(spark, out, state.schema)


def change_events(df: DataFrame, source: dict, ts_ms: int) -> DataFrame:
    """One create event (JSON text in ``value``) per row."""
    fields = sorted(df.columns)
    after = df.select(*[
        (epoch_seconds(f"`{f.name}`") if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))
         else F.col(f"`{f.name}`").cast("string") if isinstance(f.dataType, T.DateType)
         else F.col(f"`{f.name}`")).alias(f.name)
        for f in df.schema.fields
    ])
    source_struct = F.struct(*[F.lit(v).alias(k) for k, v in source.items()])
    event = F.struct(
        F.lit(None).cast("string").alias("before"),
        F.struct(*[F.col(f"`{c}`") for c in fields]).alias("after"),
        source_struct.alias("source"),
        F.lit("c").alias("op"),
        F.lit(ts_ms).cast("bigint").alias("ts_ms"),
        F.lit(None).cast("string").alias("transaction"),
    )
    return after.select(F.to_json(event, {"ignoreNullFields": "false"}).alias("value"))


def export_change_events(spark: SparkSession, data_dir: str, ts_ms: int = DEFAULT_EVENT_TS_MS,
                         source: dict | None = None, out_dir: str | None = None) -> DataFrame:
    """Write the full-load extract as create change events in JSON Lines and read them back flattened."""
    snapshot = read_table(spark, data_dir, "position_snapshot").drop("landing_file")
    out = out_dir or fs.new_work_dir(spark, "events")
    change_events(snapshot, source or DEFAULT_SOURCE, ts_ms).write.mode("overwrite").text(out)
    after_fields = []
    for f in snapshot.schema.fields:
        t = T.LongType() if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)) else f.dataType
        after_fields.append(T.StructField(f.name, t))
    schema = T.StructType([
        T.StructField("before", T.StringType()),
        T.StructField("after", T.StructType(after_fields)),
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
    ])
    events = spark.read.schema(schema).json(out)
    return events.select(
        *[F.col(f"after.`{f.name}`").alias(f.name) for f in snapshot.schema.fields],
        "op", "ts_ms", F.col("before").isNull().alias("before_is_null"))


EXPORT_CHANGE_EVENTS_SQL = """
SELECT position_id, fund_id, asset_code, asset_class, position_date, processing_date, quantity, unit_price,
       net_value, accrued_fee, issuer, description, maturity_date, rating,
       CAST(floor(epoch_us(sys_commit_timestamp) / 1000000) AS BIGINT) AS sys_commit_timestamp,
       'c' AS op, CAST(1709251200000 AS BIGINT) AS ts_ms, true AS before_is_null
FROM position_snapshot
"""
