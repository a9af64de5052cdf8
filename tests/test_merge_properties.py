"""Merge properties over generated change logs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakesync.operators.cdc import merge_changes, merge_into, merge_keeping_tombstones
from lakesync.operators.contract import Contract, ContractColumn
from lakesync.plans.positions import to_trusted

CONTRACT = Contract("t", (ContractColumn("id", "bigint", True), ContractColumn("a", "varchar")))
RAW = "id long, a string, sys_operation string, sys_commit_timestamp timestamp, sys_file_date string, " \
      "sys_file_name string"
BASE = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)

entries = st.lists(
    st.tuples(st.integers(0, 5), st.sampled_from(["x", "y", None]), st.sampled_from(["I", "U", "D", "d", None]),
              st.integers(1, 9)),
    min_size=1, max_size=25)


def frame(spark, log, offset=0):
    rows = [(k, a, op, BASE + dt.timedelta(seconds=offset + i), f"2024-03-0{day}", f"f{day}")
            for i, (k, a, op, day) in enumerate(log)]
    return to_trusted(spark.createDataFrame(rows, RAW), CONTRACT)


def state(df):
    return sorted(((r["id"], r["a"] or "", r["sys_operation"] or "") for r in df.collect()))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(log=entries, cut=st.integers(0, 25))
def test_split_merges_equal_one_merge(spark, log, cut):
    first, second = log[:cut], log[cut:]
    whole = merge_changes(None, frame(spark, log), ["id"])
    live, dead = (None, None)
    if first:
        live, dead = merge_keeping_tombstones(None, None, frame(spark, first), ["id"])
    if second:
        live, dead = merge_keeping_tombstones(live, dead, frame(spark, second, offset=len(first)), ["id"])
    assert state(live) == state(whole)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stored_log=entries, batch_log=entries)
def test_broadcast_key_merge_equals_full_merge(spark, stored_log, batch_log):
    stored = merge_changes(None, frame(spark, stored_log), ["id"])
    batch = frame(spark, batch_log, offset=100)
    assert state(merge_into(stored, batch, ["id"])) == state(merge_changes(stored, batch, ["id"]))
