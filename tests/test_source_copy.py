"""A copy of a source table kept by overlapping incremental runs and weekly full ones, against a plain replay."""

import datetime as dt
import random

from lakesync.plans.extracts import refresh_source_copy
from lakesync.sinks import runs

SCHEMA = "id long, value string, changed timestamp"
START = dt.datetime(2024, 3, 6)  # a Wednesday


def day(n, hour=0):
    return START + dt.timedelta(days=n, hours=hour)


def source_tables(days):
    """Made-up states of a source table: rows come, change, go, and some keep an old or no marker."""
    rng, rows, out = random.Random(4), {}, []
    for n in range(days):
        for _ in range(6):
            key = rng.randrange(15)
            if rng.random() < 0.3:
                rows.pop(key, None)
            else:
                rows[key] = (f"v{n}-{rng.random():.3f}", rng.choice([None, day(n, -3), day(n, -40), day(n, -90)]))
        out.append({day(n): dict(rows)})
    return {k: v for d in out for k, v in d.items()}


def replay(tables, overlap):
    copy, before = {}, None
    for now, rows in sorted(tables.items()):
        if before is None or now.weekday() == 6:
            copy = dict(rows)
        else:
            copy |= {k: r for k, r in rows.items() if r[1] is None or r[1] >= before - overlap}
        before = now
    return copy


def test_equals_a_plain_replay_and_repeats_change_nothing(spark, tmp_path):
    tables, root, overlap = source_tables(9), str(tmp_path / "copy"), dt.timedelta(days=1)

    def read(now):
        return spark.createDataFrame([(k, *r) for k, r in tables[now].items()], SCHEMA)

    def refresh(until):
        copy = refresh_source_copy(spark, read, [t for t in tables if t <= until], ["id"], "changed", overlap, root)
        rows = copy.collect()
        assert len({r.id for r in rows}) == len(rows)
        return {r.id: (r.value, r.changed) for r in rows}

    for last in (day(0), day(3), day(5), day(8)):  # each call goes on after the runs that are there
        expected = replay({t: r for t, r in tables.items() if t <= last}, overlap)
        assert refresh(last) == expected
        assert refresh(last) == expected
    assert expected != tables[day(8)]  # some deletes and unmarked changes wait for the next full run


def test_a_stopped_run_is_not_read(spark, tmp_path):
    root = str(tmp_path / "copy")
    assert runs.read_runs(spark, root, ["id"]) is None
    full = spark.createDataFrame([(1, "a", None), (2, "b", None)], SCHEMA)
    runs.write_run(full, root, "20240301T000000", runs.FULL)
    runs.write_run(full.limit(0), root, "20240302T000000", runs.FULL)
    stopped = next((tmp_path / "copy").glob("run=20240302*"))
    (stopped / "_SUCCESS").unlink()
    assert runs.read_runs(spark, root, ["id"]).count() == 2
