import random

from pyspark.sql import functions as F

from data_paths import sf_dir
from lakesync.operators.cdc import rank_versions, spread_row_number
from lakesync.plans import monitoring


def test_spread_row_number_equals_window_numbering(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(3000):
        key = 7 if rnd.random() < 0.4 else rnd.choice([None, 1, 2, 3, 4, 5])
        rows.append((key, rnd.choice([None, "a", "b"]), rnd.randrange(50), rnd.choice([None, 1.0, 2.0])))
    df = spark.createDataFrame(rows, "k long, g string, ts int, v double").repartition(6)
    order = [F.col("ts").desc_nulls_last(), F.col("v").asc_nulls_first()]
    got = spread_row_number(df, ["k", "g"], order).collect()
    want = rank_versions(df, ["k", "g"], order).collect()
    assert sorted(map(tuple, got), key=null_safe) == sorted(map(tuple, want), key=null_safe)


def null_safe(row):
    return tuple((x is None, x if x is not None else 0) for x in row)


def test_audit_sample_does_not_depend_on_the_number_of_tasks(spark):
    name, samples = "spark.sql.files.maxPartitionBytes", []
    before = spark.conf.get(name)
    for size in ("200k", "128m"):
        spark.conf.set(name, size)
        rows = monitoring.sample_changes_for_audit(spark, sf_dir("0.01"), fraction=0.05)
        samples.append(sorted(map(str, rows.collect())))
    spark.conf.set(name, before)
    n = spark.read.parquet(f"{sf_dir('0.01')}/position_changes.parquet").count()
    assert samples[0] == samples[1]
    assert abs(len(samples[0]) - n * 0.05) < 5 * (n * 0.05 * 0.95) ** 0.5 + 1
