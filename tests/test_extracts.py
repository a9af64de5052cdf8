import datetime as dt

from lakesync.operators.contract import Contract, ContractColumn
from lakesync.plans.extracts import incremental_extract_run, last_mark
from lakesync.sinks.versioned import VersionedTable
from lakesync.sources import fs

CONTRACT = Contract("t", (ContractColumn("id", "bigint", True), ContractColumn("v", "varchar")))
T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def source(spark, rows):
    return spark.createDataFrame(rows, "id long, v string, extra string, changed_at timestamp")


def test_runs_extract_only_new_changes(spark):
    state = VersionedTable(spark, fs.new_work_dir(spark, "incr"))
    first = [(1, "a", "x", T0), (2, "b", "x", T0 + dt.timedelta(hours=1)), (3, "c", "x", None)]
    out1 = incremental_extract_run(source(spark, first), CONTRACT, "changed_at", state)
    assert out1.columns == ["id", "v", "changed_at"]
    assert sorted(r["id"] for r in out1.collect()) == [1, 2]
    assert last_mark(state).startswith("2024-03-01")
    second = first + [(2, "b2", "x", T0 + dt.timedelta(hours=2)), (4, "d", "x", T0 + dt.timedelta(hours=3))]
    out2 = incremental_extract_run(source(spark, second), CONTRACT, "changed_at", state)
    assert sorted((r["id"], r["v"]) for r in out2.collect()) == [(2, "b"), (2, "b2"), (4, "d")]
    mark = last_mark(state)
    third = second + [(5, "same time", "x", T0 + dt.timedelta(hours=3))]
    out3 = incremental_extract_run(source(spark, third), CONTRACT, "changed_at", state)
    assert sorted(r["id"] for r in out3.collect()) == [4, 5] and last_mark(state) == mark
    assert incremental_extract_run(source(spark, []), CONTRACT, "changed_at", state).count() == 0
    assert last_mark(state) == mark
