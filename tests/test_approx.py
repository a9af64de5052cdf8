"""Approximate jobs against exact answers computed in plain Python."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from lakesync.functions.text import landing_day
from lakesync.plans import monitoring, positions
from data_paths import sf_dir

DATA = sf_dir("0.01")


def test_quantiles_are_actual_values_near_the_exact_rank(spark):
    got = {r["fund_id"]: r for r in positions.approx_net_value_quantiles(spark, DATA).collect()}
    values = defaultdict(list)
    for r in positions.merge_change_log(spark, DATA).select("fund_id", "net_value").collect():
        if r["net_value"] is not None:
            values[r["fund_id"]].append(r["net_value"])
    assert set(got) == set(values)
    for fund, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[fund]["n"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[fund][name]
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (fund, name, v)
            assert min(abs(r - exact) for r in ranks) <= slack, (fund, name)


def test_distinct_estimates_within_five_percent(spark):
    got = {r["landing_day"]: r["positions_estimate"]
           for r in monitoring.approx_distinct_positions_per_day(spark, DATA).collect()}
    df = spark.read.parquet(f"{DATA}/position_changes.parquet")
    exact = {r["d"]: r["n"] for r in df.groupBy(landing_day("landing_file").alias("d"))
             .agg(F.countDistinct("position_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n or (n == 1 and got[day] == 1), day


def test_heavy_hitters_bounds(spark):
    rows = [r["position_id"] for r in spark.read.parquet(f"{DATA}/position_changes.parquet").select(
        "position_id").collect()]
    counts, total = Counter(rows), len(rows)
    got = {r["position_id"]: r["changes_estimate"]
           for r in monitoring.approx_top_changed_positions(spark, DATA).collect()}
    assert len(got) <= 20
    for pid, c in counts.items():
        if c >= 0.01 * total:
            assert pid in got
    for pid, est in got.items():
        assert counts[pid] <= est <= counts[pid] + 0.001 * total
        assert counts[pid] >= 0.005 * total


def test_frequent_items_of_a_skewed_made_up_stream(spark):
    import random

    rnd = random.Random(3)
    items = [7] * 3000 + [8] * 500 + [rnd.randrange(1000, 50000) for _ in range(6500)]
    rnd.shuffle(items)
    df = spark.createDataFrame([(i,) for i in items], "x long").repartition(4)
    n = len(items)
    got = {r["item"]: r["count"] for r in monitoring.frequent_items(df, "x", 0.04, 10, tracked=200).collect()}
    counts = Counter(items)
    assert 7 in got and 8 in got
    for item, est in got.items():
        assert counts[item] <= est <= counts[item] + n * 3.5 / 200
        assert counts[item] >= 0.02 * n
