import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lakesync.operators.cdc import merge_changes, merge_keeping_tombstones
from lakesync.operators.contract import Contract, ContractColumn
from lakesync.plans.positions import to_trusted

T1 = dt.datetime(2024, 3, 1, 10, 0, 0, 1, tzinfo=dt.timezone.utc)
T2 = T1 + dt.timedelta(hours=1)
T3 = T2 + dt.timedelta(hours=1)
CONTRACT = Contract("t", (ContractColumn("id", "bigint", True), ContractColumn("a", "varchar"),
                          ContractColumn("b", "int")))
RAW = "id long, a string, b string, sys_operation string, sys_commit_timestamp timestamp, " \
      "sys_file_date string, sys_file_name string, sys_commit_time timestamp"


def rows(spark, data, day="2024-03-02"):
    full = [(i, a, b, op, ts, day, f"positions/{day.replace('-', '/')}/f.parquet", T1) for i, a, b, op, ts in data]
    return to_trusted(spark.createDataFrame(full, RAW), CONTRACT)


def state(df):
    rows = [(r["id"], r["a"], r["b"], r["sys_operation"]) for r in df.collect()]
    return sorted(rows, key=lambda t: tuple((x is None, x if x is not None else 0) for x in t))


def merge(spark, stored, batch):
    s = rows(spark, stored, "2024-03-01") if stored else None
    return state(merge_changes(s, rows(spark, batch), ["id"]))


@pytest.mark.parametrize("stored,batch,want", [
    ([], [(1, "x", "1", "I", T1)], [(1, "x", 1, "I")]),
    ([(1, "x", "1", "R", T1)], [(1, "y", "2", "U", T2), (1, None, None, "U", T3)], [(1, None, None, "U")]),
    ([(1, "x", "1", "R", T1)], [(1, None, None, "D", T2)], []),
    ([], [(9, None, None, "D", T1)], []),
    ([(1, "x", "1", "R", T1)], [(1, None, None, "D", T2), (1, "new", "3", "I", T3)], [(1, "new", 3, "I")]),
    ([(1, "kept", "1", "U", T3)], [(1, "old", "2", "U", T2)], [(1, "kept", 1, "U")]),
    ([(1, "kept", "1", "U", T3)], [(1, None, None, "D", T2)], [(1, "kept", 1, "U")]),
    ([(1, "stored", "1", "U", T1)], [(1, "batch", "2", "U", T1)], [(1, "batch", 2, "U")]),
    ([(1, "stored", "1", "U", T1)], [(1, "late", "2", "U", None)], [(1, "stored", 1, "U")]),
    ([(1, "stored", "1", "U", T1)], [(1, "noop", "2", None, T2)], []),
    ([(1, "stored", "1", "U", T1)], [(1, "lower", "2", "d", T2)], [(1, "lower", 2, "d")]),
    ([], [(3_000_000_000, "big", "1", "I", T1)], [(3_000_000_000, "big", 1, "I")]),
], ids=["insert", "update", "delete", "unknown-delete", "delete-insert", "stale-update", "stale-delete",
        "tie", "null-time", "null-op", "lower-d", "large-key"])
def test_merge_cases(spark, stored, batch, want):
    assert merge(spark, stored, batch) == want


def test_composite_key(spark):
    contract = Contract("t", (ContractColumn("k1", "int", True), ContractColumn("k2", "int", True),
                              ContractColumn("v", "varchar")))
    schema = "k1 int, k2 int, v string, sys_operation string, sys_commit_timestamp timestamp"
    stored = to_trusted(spark.createDataFrame([(1, 2, "a", "R", T1), (1, 3, "b", "R", T1)], schema), contract)
    batch = to_trusted(spark.createDataFrame([(1, 2, None, "D", T2)], schema), contract)
    got = [(r["k1"], r["k2"]) for r in merge_changes(stored, batch, ["k1", "k2"]).collect()]
    assert got == [(1, 3)]


def test_drift_aligns_batch_columns(spark):
    stored = rows(spark, [(1, "x", "5", "R", T1)], "2024-03-01")
    batch_raw = spark.createDataFrame([(1, "y", "extra", "U", T2, "2024-03-02", "f", T1)],
                                      "ID long, a string, c string, sys_operation string, "
                                      "sys_commit_timestamp timestamp, sys_file_date string, sys_file_name string, "
                                      "sys_commit_time timestamp")
    out = merge_changes(stored, to_trusted(batch_raw, CONTRACT), ["id"])
    assert out.columns[:3] == ["id", "a", "b"]
    assert [(r["id"], r["a"], r["b"]) for r in out.collect()] == [(1, "y", None)]


def test_late_update_after_delete_revives_without_tombstones(spark):
    day1 = rows(spark, [(1, "x", "1", "R", T1)], "2024-03-01")
    delete = rows(spark, [(1, None, None, "D", T3)], "2024-03-02")
    late = rows(spark, [(1, "late", "2", "U", T2)], "2024-03-03")
    plain = merge_changes(merge_changes(day1, delete, ["id"]), late, ["id"])
    assert state(plain) == [(1, "late", 2, "U")]
    live, dead = merge_keeping_tombstones(day1, None, delete, ["id"])
    live, dead = merge_keeping_tombstones(live, dead, late, ["id"])
    assert state(live) == [] and dead.count() == 1


def random_log(seed, n=300, keys=12):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    used = set()
    out = []
    for _ in range(n):
        k = rnd.randrange(keys)
        while True:
            ts = base + dt.timedelta(seconds=rnd.randrange(10_000_000))
            if ts not in used:
                used.add(ts)
                break
        op = rnd.choice(["I", "U", "U", "D", "u", "d", None])
        day = f"2024-03-{1 + rnd.randrange(9):02d}"
        out.append((k, rnd.choice(["p", "q", None]), str(rnd.randrange(100)), op, ts, day))
    return out


def log_rows(spark, log):
    data = [(k, a, b, op, ts, day, f"positions/{day.replace('-', '/')}/f.parquet", T1)
            for k, a, b, op, ts, day in log]
    return to_trusted(spark.createDataFrame(data, RAW), CONTRACT)


def test_merge_properties(spark):
    log = random_log(7)
    batch = log_rows(spark, log)
    once = merge_changes(None, batch, ["id"])
    assert once.count() == once.select("id").distinct().count()
    twice = merge_changes(once, batch, ["id"])
    assert state(twice) == state(once)
    shuffled = log_rows(spark, random.Random(1).sample(log, len(log))).repartition(5)
    assert state(merge_changes(None, shuffled, ["id"])) == state(once)


def test_daily_merges_with_tombstones_equal_one_merge(spark):
    log = random_log(11)
    one = merge_changes(None, log_rows(spark, log), ["id"])
    live, dead = None, None
    for day in sorted({r[5] for r in log}):
        part = [r for r in log if r[5] == day]
        live, dead = merge_keeping_tombstones(live, dead, log_rows(spark, part), ["id"])
        live, dead = live.cache(), dead.cache()
    assert state(live) == state(one)


def test_merge_plan_is_one_shuffle_with_partial_top1(spark):
    log = log_rows(spark, random_log(3, n=50))
    plan = merge_changes(log.limit(10), log, ["id"])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "Python" not in plan
    merged = merge_changes(None, log, ["id"])
    text = merged._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange hashpartitioning") == 1


def test_keys_with_null_form_one_group(spark):
    data = [(None, "a", "1", "U", T1), (None, "b", "2", "U", T2)]
    got = merge(spark, [], data)
    assert got == [(None, "b", 2, "U")]


def test_truncation_happens_after_ranking(spark):
    a = T1.replace(microsecond=123400)
    b = T1.replace(microsecond=123900)
    out = merge_changes(None, rows(spark, [(1, "first", "1", "U", a), (1, "second", "2", "U", b)]), ["id"])
    r = out.first()
    assert r["a"] == "second" and r["sys_commit_timestamp"].microsecond == 123000
    assert out.select(F.col("sys_commit_timestamp")).count() == 1


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_merge_into_equals_full_merge(spark, broadcast_bytes):
    from lakesync.operators.cdc import merge_into, merge_into_keeping_tombstones

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    try:
        log = random_log(21, n=400, keys=40)
        early = [r for r in log if r[5] < "2024-03-05"]
        late = [r for r in log if r[5] >= "2024-03-05" and r[0] % 3 == 0] + [(None, "n", "1", "U", T1, "2024-03-06")]
        stored = merge_changes(None, log_rows(spark, early), ["id"])
        batch = log_rows(spark, late)
        assert state(merge_into(stored, batch, ["id"])) == state(merge_changes(stored, batch, ["id"]))
        live, dead = merge_keeping_tombstones(None, None, log_rows(spark, early), ["id"])
        a_live, a_dead = merge_into_keeping_tombstones(live, dead, batch, ["id"])
        b_live, b_dead = merge_keeping_tombstones(live, dead, batch, ["id"])
        assert state(a_live) == state(b_live) and state(a_dead) == state(b_dead)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
