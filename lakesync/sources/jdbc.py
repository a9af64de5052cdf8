"""Source-database reads and warehouse loads over JDBC.

Reads are split into parallel range partitions on a numeric key, so a big
table is extracted by many tasks at once; projections and filters written on
the DataFrame are pushed into the remote query by Spark. Loads truncate the
stage table and insert by column list in batches from every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.operators.contract import Contract


def _reader(spark: SparkSession, url: str, properties: dict | None):
    r = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    return r


def key_bounds(spark: SparkSession, url: str, table: str, column: str,
               properties: dict | None = None) -> tuple[int, int] | None:
    """(min, max) of a numeric column, computed by the database."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b"
    row = _reader(spark, url, properties).option("dbtable", q).load().first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def scan_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    partition_column: str | None = None, num_partitions: int = 8,
                    bounds: tuple[int, int] | None = None) -> DataFrame:
    """A whole table, read by ``num_partitions`` tasks over key ranges.

    Spark's range split puts rows below the lower bound in the first
    partition and rows above the upper bound in the last, so no row is lost
    or read twice whatever bounds are used.
    """
    r = _reader(spark, url, properties).option("dbtable", table)
    if partition_column:
        bounds = bounds or key_bounds(spark, url, table, partition_column, properties)
        if bounds is not None:
            lo, hi = bounds
            r = (r.option("partitionColumn", partition_column).option("lowerBound", lo)
                 .option("upperBound", max(hi, lo + 1)).option("numPartitions", num_partitions))
    return r.load()


def scan_jdbc_query(spark: SparkSession, url: str, sql: str, properties: dict | None = None) -> DataFrame:
    """The result of a query the database runs (for summaries computed at the source)."""
    return _reader(spark, url, properties).option("dbtable", f"({sql}) q").load()


def extract_by_contract(source: DataFrame, contract: Contract) -> DataFrame:
    """Exactly the contract's columns, in contract order, values as stored.

    On a JDBC source Spark prunes the remote select list to these columns.
    """
    by_lower = {c.lower(): c for c in source.columns}
    missing = [c for c in contract.names if c.lower() not in by_lower]
    if missing:
        raise ValueError(f"source lacks contract columns {missing}")
    return source.select(*[F.col(f"`{by_lower[c.lower()]}`").alias(c) for c in contract.names])


def incremental_extract(source: DataFrame, contract: Contract, marker_column: str, since) -> DataFrame:
    """Rows changed after ``since`` by a change-marking column, projected to the contract.

    The filter reaches the database as a WHERE clause, so only changed rows travel.
    """
    return extract_by_contract(source.where(F.col(marker_column) > F.lit(since)), contract)


def load_stage(df: DataFrame, url: str, stage_table: str, properties: dict | None = None,
               batch_size: int = 10000) -> None:
    """Empty the stage table and insert ``df`` by column list, in batches from every task."""
    w = (df.write.format("jdbc").option("url", url).option("dbtable", stage_table)
         .option("truncate", "true").option("batchsize", batch_size))
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.mode("overwrite").save()
