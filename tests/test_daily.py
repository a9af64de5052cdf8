"""Day-by-day trusted runs over the smallest test tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakesync.operators.contract import Contract
from lakesync.plans import daily, positions
from lakesync.sinks.versioned import MergedTable, VersionedTable
from lakesync.sources import fs
from data_paths import sf_dir

DATA = sf_dir("0.001")


def rows_of(df):
    cols = [c for c in df.columns if c != "sys_commit_time"]
    return sorted(tuple(r) for r in df.select(*cols).fillna("~").fillna(-1).collect())


def test_replay_restarts_after_the_last_published_day(spark):
    days = daily.days_between("2024-03-01", "2024-03-04")
    stopped = MergedTable(spark, fs.new_work_dir(spark, "replay-stop"))
    daily.replay_days(spark, DATA, stopped, days[:2])
    assert daily.last_applied_day(stopped) == "2024-03-02"
    daily.replay_days(spark, DATA, stopped, days)
    straight = MergedTable(spark, fs.new_work_dir(spark, "replay-straight"))
    daily.replay_days(spark, DATA, straight, days)
    assert rows_of(stopped.read()) == rows_of(straight.read())
    assert len(stopped.versions()) == len(straight.versions()) == 5


def test_tombstone_replay_equals_one_merge_except_ties(spark):
    out = daily.merge_with_tombstones(spark, DATA)
    full = positions.merge_change_log(spark, DATA)
    changes = spark.read.parquet(f"{DATA}/position_changes.parquet")
    newest = changes.groupBy("position_id").agg(F.max("sys_commit_timestamp").alias("ts"))
    tied = (changes.join(newest, "position_id").where(F.col("sys_commit_timestamp") == F.col("ts"))
            .dropDuplicates().groupBy("position_id").count().where("count > 1").select("position_id"))
    a = out.join(tied, "position_id", "left_anti")
    b = full.join(tied, "position_id", "left_anti")
    assert rows_of(a) == rows_of(b)


def test_raw_to_trusted_statuses(spark):
    contract, _, _ = positions._inputs(spark, DATA)
    raw_root = fs.new_work_dir(spark, "raw")
    daily.build_raw_log(spark, DATA, raw_root)
    table = MergedTable(spark, fs.new_work_dir(spark, "trusted"))
    runs = [daily.raw_to_trusted_run(spark, raw_root, table, contract, d)
            for d in ["2024-02-28", "2024-02-29", "2024-03-01"]]
    assert [r[1] for r in runs] == ["skipped_empty", "first_load", "merged"]
    assert runs[1][2] == spark.read.parquet(f"{DATA}/position_snapshot.parquet").count()
    before = rows_of(table.read())
    again = daily.raw_to_trusted_run(spark, raw_root, table, contract, "2024-03-01")
    assert again[1] == "merged" and rows_of(table.read()) == before
    keyless = Contract(contract.table, tuple(c.__class__(c.name, c.data_type, False) for c in contract.columns))
    skipped = daily.raw_to_trusted_run(spark, raw_root, table, keyless, "2024-03-02")
    assert skipped[1] == "skipped_no_key" and skipped[3] == runs[2][3]
    table.publish(table.read().limit(0))
    assert daily.raw_to_trusted_run(spark, raw_root, table, contract, "2024-03-01")[1] == "first_load"


def test_one_of_two_publishers_of_a_version_fails(spark):
    root = fs.new_work_dir(spark, "race")
    slow, fast = VersionedTable(spark, root), VersionedTable(spark, root)

    def overtake(rows):
        fast.publish(spark.range(5))
        return {}

    with pytest.raises(RuntimeError, match="another run"):
        slow.publish(spark.range(3), note=overtake)
    assert slow.read().count() == 5


def test_failed_publish_keeps_the_previous_state(spark):
    table = VersionedTable(spark, fs.new_work_dir(spark, "atomic"))
    table.publish(spark.range(3))
    bad = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("boom"))).otherwise(F.col("id"))
                                .alias("id"))
    with pytest.raises(Exception):
        table.publish(bad)
    assert table.versions() == [1]
    assert sorted(r["id"] for r in table.read().collect()) == [0, 1, 2]


def test_reversed_range_is_rejected():
    with pytest.raises(ValueError):
        daily.days_between("2024-03-02", "2024-03-01")


def test_a_day_landed_again_without_rows_is_emptied(spark):
    from lakesync.sources.landing import overwrite_raw_day, scan_raw_partition

    raw_root = fs.new_work_dir(spark, "raw-emptied")
    for day in ("2024-03-02", "2024-03-03"):
        daily.land_changes_to_raw(spark, DATA, day, raw_root=raw_root)
    kept = scan_raw_partition(spark, raw_root, "2024-03-03").count()
    overwrite_raw_day(scan_raw_partition(spark, raw_root, "2024-03-03").limit(0), raw_root, "2024-03-02")
    assert scan_raw_partition(spark, raw_root, "2024-03-02").count() == 0
    assert scan_raw_partition(spark, raw_root, "2024-03-03").count() == kept > 0


def test_a_second_validation_replaces_the_first(spark):
    from lakesync.plans.monitoring import validate_change_batch

    root = fs.new_work_dir(spark, "validated")
    failing = validate_change_batch(spark, DATA, root).count()
    assert validate_change_batch(spark, DATA, root).count() == failing > 0
    accepted = VersionedTable(spark, f"{root}/accepted").read()
    assert accepted.count() + failing == spark.read.parquet(f"{DATA}/position_changes.parquet").count()


def test_raw_partition_scan_prunes_to_one_folder(spark):
    from lakesync.sources.landing import scan_raw_partition

    raw_root = fs.new_work_dir(spark, "raw-prune")
    daily.land_changes_to_raw(spark, DATA, "2024-03-02", raw_root=raw_root)
    daily.land_changes_to_raw(spark, DATA, "2024-03-03", raw_root=raw_root)
    df = scan_raw_partition(spark, raw_root, "2024-03-03")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(sys_file_date" in plan
    assert {r["sys_file_date"] for r in df.select("sys_file_date").distinct().collect()} == {"2024-03-03"}


LOG = "id long, v string, sys_operation string, sys_commit_timestamp timestamp, sys_file_date string, " \
      "sys_file_name string"
NOON = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)


def micros(n):
    return NOON + dt.timedelta(microseconds=n)


def test_a_merge_writes_only_the_rows_it_changes(spark):
    table = MergedTable(spark, fs.new_work_dir(spark, "small-merge"))
    table.merge(spark.range(5000).selectExpr("id", "'a' v", "'R' sys_operation", "timestamp'2024-03-01' sys_commit_timestamp",
                                             "'2024-03-01' sys_file_date", "'f' sys_file_name"), ["id"])
    day = [(1, "b", "U", micros(0), "2024-03-02", "g"), (2, None, "D", micros(0), "2024-03-02", "g"),
           (3, "old", "U", NOON - dt.timedelta(days=9), "2024-03-02", "g"), (9000, "n", "I", micros(0), "2024-03-02", "g")]
    table.merge(spark.createDataFrame(day, LOG), ["id"])
    assert table.history().where("_run = 2").count() == 3
    for _ in range(2):
        rows = {r["id"]: r["v"] for r in table.read().collect()}
        assert len(rows) == 5000 and 2 not in rows and (rows[1], rows[3], rows[9000]) == ("b", "a", "n")
        table.rewrite()
    assert table.read(1).count() == 5000 and table.history().where("_run > 0").count() == 0


def test_an_older_update_in_the_same_millisecond_does_not_revive_a_deleted_key(spark):
    table = MergedTable(spark, fs.new_work_dir(spark, "same-milli"))
    for day, (op, n) in enumerate([("I", 100), ("D", 700), ("U", 600)], start=1):
        batch = spark.createDataFrame([(1, "a", op, micros(n), f"2024-03-0{day}", "f")], LOG)
        table.merge(batch, ["id"], remember_deletes=True)
    assert table.read().count() == 0


def test_a_merge_overtaken_by_another_fails_and_loses_no_row(spark):
    root = fs.new_work_dir(spark, "merge-race")
    slow, fast = MergedTable(spark, root), MergedTable(spark, root)

    def batch(key):
        return spark.createDataFrame([(key, "a", "I", micros(0), "2024-03-01", "f")], LOG)

    def overtake(_):
        fast.merge(batch(2), ["id"])
        return {}

    slow.merge(batch(1), ["id"])
    with pytest.raises(RuntimeError, match="another run"):
        slow.merge(batch(3), ["id"], note=overtake)
    slow.merge(batch(3), ["id"])
    assert sorted(r["id"] for r in slow.read().collect()) == [1, 2, 3]


def test_first_load_skips_with_a_status(spark):
    contract, snapshot, _ = positions._inputs(spark, DATA)
    table = MergedTable(spark, fs.new_work_dir(spark, "skipped"))
    assert positions.first_load(table, snapshot.limit(0), contract) == "skipped_empty"
    assert positions.first_load(table, snapshot, Contract(contract.table, ())) == "skipped_no_key"
    assert table.read() is None


def python_replay(snapshot, changes, remember_deletes=False):
    """The daily job, one landing day at a time, in plain Python; keys with exact ties are reported apart."""
    state, tied = {}, set()
    for r in snapshot:
        state[r["position_id"]] = ("R", r["sys_commit_timestamp"], 0, "2024-02-29", r["landing_file"],
                                   r["net_value"])
    days = sorted({"-".join(r["landing_file"].split("/")[1:4]) for r in changes})
    for day in days:
        batch = {}
        for r in changes:
            if "-".join(r["landing_file"].split("/")[1:4]) == day:
                batch.setdefault(r["position_id"], []).append(
                    (r["Op"], r["sys_commit_timestamp"], 1, day, r["landing_file"], r["net_value"]))
        for key, rows in batch.items():
            cands = rows + ([state[key]] if key in state else [])

            def order(v):
                return (v[1] is not None, v[1].timestamp() if v[1] else 0, v[2], v[3], v[4])

            cands.sort(key=order, reverse=True)
            if len(cands) > 1 and order(cands[0]) == order(cands[1]):
                tied.add(key)
            win = cands[0]
            if win[0] is None or win[0] == "D":
                if remember_deletes:
                    state[key] = (win[0], win[1], 0, win[3], win[4], win[5])
                else:
                    state.pop(key, None)
            else:
                state[key] = (win[0], win[1], 0, win[3], win[4], win[5])
    live = {k: v for k, v in state.items() if v[0] is not None and v[0] != "D"}
    return live, tied


@pytest.mark.parametrize("tombstones", [False, True])
def test_replays_match_a_plain_python_fold(spark, tombstones):
    snapshot = spark.read.parquet(f"{DATA}/position_snapshot.parquet").collect()
    changes = spark.read.parquet(f"{DATA}/position_changes.parquet").collect()
    want, tied = python_replay(snapshot, changes, remember_deletes=tombstones)
    job = daily.merge_with_tombstones if tombstones else daily.replay_change_log
    got = {r["position_id"]: (r["sys_operation"], r["sys_file_name"], r["net_value"])
           for r in job(spark, DATA).collect()}
    want = {k: (v[0], v[4], v[5]) for k, v in want.items()}
    keys = (set(got) | set(want)) - tied
    assert {k: got.get(k) for k in keys} == {k: want.get(k) for k in keys}
    assert len(keys) > 100


def test_a_merge_tells_the_size_of_the_table_from_the_rows_it_wrote(spark):
    table, size = MergedTable(spark, fs.new_work_dir(spark, "sizes")), 0
    days = [[(1, "I", 5), (2, "I", 5), (None, "I", 5), (3, "D", 5)], [(1, "D", 9), (2, "U", 9), (4, "I", 9), (5, None, 9)],
            [(1, "U", 7), (2, "D", 7), (4, "D", 9), (None, "U", 1)], [(9, "D", 1)]]
    for n, day in enumerate(days, start=1):
        batch = spark.createDataFrame([(k, "a", op, micros(t), f"2024-03-0{n}", "f") for k, op, t in day], LOG)
        table.merge(batch, ["id"], note={"rows_before": size})
        size = table.note()["row_count"]
        assert size == table.read().count() == [3, 3, 3, 3][n - 1]


def test_each_day_of_a_replay_reads_its_own_folder_only(spark):
    paths = ["positions/2024/03/01/a", "positions/2024/03/02/b", "positions/2024/03/02/b", "other/2024/03/02/c",
             "positions/2024/03/09/d", "positions/x"]
    changes = spark.createDataFrame([(i, p) for i, p in enumerate(paths)], "position_id long, landing_file string")
    by_day = daily.split_by_day(changes, ["2024-03-01", "2024-03-02", "2024-03-03"])
    for day, want in (("2024-03-01", [0]), ("2024-03-02", [1, 2]), ("2024-03-03", [])):
        rows = by_day.where(F.col(daily.LANDED) == day)
        assert sorted(r["position_id"] for r in rows.collect()) == want
        assert all(f"{daily.LANDED}={day}/" in r[0] for r in rows.select("_metadata.file_path").collect())


@pytest.mark.parametrize("remember_deletes", [False, True])
def test_batches_merged_in_turn_equal_one_merge_each(spark, remember_deletes):
    days = {"2024-03-01": [(1, "I", 5), (2, "I", 5), (None, "I", 5), (3, "D", 5)],
            "2024-03-02": [(1, "D", 9), (1, "U", 3), (2, "U", 9), (4, "I", 9), (5, None, 9), (3, "U", 4)],
            "2024-03-03": [(1, "U", 7), (2, "D", 7), (4, "D", None), (None, "D", 6)],
            "2024-03-04": [],
            "2024-03-05": [(1, "U", 6), (2, "D", 9), (4, "U", 1), (None, "I", 2)],
            "2024-03-06": [(2, "I", 8), (1, "U", 9)]}
    log = [(k, f"{day}{op}{t}", op, t if t is None else micros(t), day, "f") for day, rows in days.items() for k, op, t in rows]
    log = spark.createDataFrame(log, LOG)
    apart, together = (MergedTable(spark, fs.new_work_dir(spark, name)) for name in ("apart", "together"))
    for day in days:
        apart.merge(log.where(F.col("sys_file_date") == day), ["id"], remember_deletes)
    notes = {day: {"applied_day": day, "rows_before": None if n else 0} for n, day in enumerate(days)}
    assert together.merge_in_turn(log, ["id"], "sys_file_date", notes, remember_deletes) == len(days)
    for version, day in enumerate(days, start=1):
        assert rows_of(together.read(version)) == rows_of(apart.read(version))
        assert together.note(version) == {"applied_day": day, "row_count": apart.read(version).count()}
    assert len(fs.list_names(spark, f"{together.root}/data")) == 2


def test_days_replayed_together_are_written_once(spark):
    table = MergedTable(spark, fs.new_work_dir(spark, "replay-once"))
    daily.replay_days(spark, DATA, table, daily.days_between("2024-03-01", "2024-03-04"))
    assert len(table.versions()) == 5 and len(fs.list_names(spark, f"{table.root}/data")) == 2
