"""Reports on daily merges against a plain-Python replay of the first landing days."""

import datetime as dt

from lakesync.plans import audits, daily, positions
from data_paths import sf_dir

DATA = sf_dir("0.001")
START, END = "2024-03-01", "2024-03-12"
NEVER = dt.datetime(1, 1, 1)


def landed(row):
    return "-".join(row["landing_file"].split("/")[1:4])


def removes(row):
    return row["Op"] is None or row["Op"] == "D"


def replay(spark):
    """Counts per day and revivals, one key and one day at a time."""
    snapshot = spark.read.parquet(f"{DATA}/position_snapshot.parquet").collect()
    changes = spark.read.parquet(f"{DATA}/position_changes.parquet").collect()
    state = {r["position_id"]: r["sys_commit_timestamp"] or NEVER for r in snapshot}
    deletes, counts, revived = {}, [], set()
    for day in daily.days_between(START, END):
        rows = [r for r in changes if landed(r) == day]
        n = dict.fromkeys(["inserted", "updated", "deleted", "stale", "absent"], 0)
        for key in {r["position_id"] for r in rows}:
            mine = sorted((r for r in rows if r["position_id"] == key), key=lambda r: (r["Op"] is not None, r["Op"] or ""))
            win = max(mine, key=lambda r: (r["sys_commit_timestamp"] or NEVER, r["landing_file"]))
            time = win["sys_commit_timestamp"] or NEVER
            if key in state and state[key] > time:
                n["stale"] += 1
            elif removes(win):
                n["deleted" if state.pop(key, None) else "absent"] += 1
            else:
                n["updated" if key in state else "inserted"] += 1
                if key not in state and deletes.get(key, NEVER) > time:
                    revived.add((key, day, deletes[key]))
                state[key] = time
        for r in filter(removes, rows):
            deletes[r["position_id"]] = max(deletes.get(r["position_id"], NEVER), r["sys_commit_timestamp"] or NEVER)
        counts.append((day, len(rows), *n.values(), len(state)))
    return counts, revived


def test_audit_and_revivals_match_a_plain_replay(spark):
    counts, revived = replay(spark)
    assert [tuple(r) for r in audits.daily_merge_audit(spark, DATA, START, END).orderBy("landing_day").collect()] == counts
    got = audits.revived_after_delete(spark, DATA, START, END).collect()
    assert {(r["position_id"], r["revived_on"], r["delete_time"]) for r in got} == revived and len(got) == len(revived)


def test_versions_list_what_each_run_published(spark):
    out = audits.trusted_table_versions(spark, DATA, "2024-02-28", "2024-03-02").orderBy("version").collect()
    runs = [r for r in daily.raw_to_trusted_daily(spark, DATA, "2024-02-28", "2024-03-02").collect()
            if r["status"] != "skipped_empty"]
    assert [(r["applied_day"], r["batch_rows"], r["row_count"]) for r in out] == \
        [(r["run_day"], r["batch_rows"], r["target_rows"]) for r in runs]
    assert [r["version"] for r in out] == [1, 2, 3] and [r["is_current"] for r in out] == [False, False, True]


def test_key_changes_come_from_the_written_rows_without_ranking_the_history(spark):
    table = daily.MergedTable(spark, daily.fs.new_work_dir(spark, "key-changes"))
    daily.replay_days(spark, DATA, table, daily.days_between("2024-03-01", "2024-03-02"))
    changed = audits.key_changes(table)
    assert "Window" not in changed._jdf.queryExecution().optimizedPlan().toString()
    assert changed.where("live and not was_live").count() > 0


def test_only_revived_positions_are_merged_again_to_tell_the_excess(spark, tmp_path, monkeypatch):
    # Positions made up for the test: 1 stays revived, 2 is updated after its revival, 3 is inserted anew after its delete.
    log = [(key, op, dt.datetime(2024, 3, committed, 12), f"positions/2024/03/{landed:02}/a.parquet") for key, op, committed, landed in [
        (1, "I", 1, 2), (1, "D", 3, 3), (1, "U", 2, 4), (2, "I", 1, 2), (2, "D", 3, 3), (2, "U", 2, 4), (2, "U", 5, 5),
        (3, "I", 1, 2), (3, "D", 3, 3), (3, "I", 4, 4)]]
    log = spark.createDataFrame(log, "position_id long, Op string, sys_commit_timestamp timestamp, landing_file string")
    other = spark.read.parquet(f"{DATA}/position_changes.parquet").drop(*log.columns).limit(1)
    log.crossJoin(other).write.parquet(f"{tmp_path}/position_changes.parquet")
    for name in ("position_snapshot", "contract_docs"):
        spark.read.parquet(f"{DATA}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    merged = []

    def merged_state(snapshot, changes, contract):
        merged.extend([snapshot, changes])
        return positions.merged_state(snapshot, changes, contract)

    monkeypatch.setattr(audits, "merged_state", merged_state)
    revived = audits.revived_after_delete(spark, str(tmp_path), "2024-03-02", "2024-03-05").collect()
    assert {(r["position_id"], r["revived_on"], r["in_excess"]) for r in revived} == {(1, "2024-03-04", True), (2, "2024-03-04", False)}
    assert {r[0] for rows in merged for r in rows.select("position_id").distinct().collect()} == {1, 2}
