"""Delivered position values against the lake's value on the same day, by brute force."""

import datetime as dt
import random

from lakesync.plans import history

VERSION = "position_id long, sys_commit_timestamp timestamp, fund_id long, net_value double"


def test_reconciles_each_delivered_day(spark, tmp_path):
    rng = random.Random(9)

    def moment():
        return rng.choice([None, *[dt.datetime(2024, 3, 1) + dt.timedelta(hours=rng.randrange(240)) for _ in range(9)]])

    value = lambda: rng.choice([None, 10.0, 10.004, 20.5, -3.0])
    # Position 1 has very many versions.
    loaded = [(p, moment(), 1, value()) for p in range(1, 9)]
    changed = [(p, moment(), 1, value(), rng.choice(["U", "U", "I", "D", None, "d"]), f"positions/2024/03/{rng.randrange(1, 12):02}/x.parquet")
               for p in [1] * 600 + [rng.randrange(12) for _ in range(60)]]
    lines = [(rng.randrange(13), rng.choice(["10.0", "10.001", "20.5", "", "x"]), dt.date(2024, 3, 1) + dt.timedelta(days=rng.randrange(-1, 12))) for _ in range(150)]
    spark.createDataFrame(loaded, VERSION).write.parquet(str(tmp_path / "position_snapshot.parquet"))
    spark.createDataFrame(changed, VERSION + ", Op string, landing_file string").write.parquet(str(tmp_path / "position_changes.parquet"))
    drop = tmp_path / "drop/inbound/adm"
    drop.mkdir(parents=True)
    header = "position_id|asset_code|net_value|position_date\r\n"
    odd = "|NULL id|1.0|2024-03-01\n5|no date|1.0|\n"
    (drop / "a.csv").write_text(header + "".join(f"{p}|split\rhere|{v}|{d}\r\n" for p, v, d in lines) + odd, newline="")

    def lake(position, day):
        end = dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1)
        known = [((t, 0, "", False, v is not None, v or 0), v) for p, t, _, v in loaded if p == position and t and t < end]
        known += [((t, 1, f, op in ("D", None), v is not None, v or 0), v) for p, t, _, v, op, f in changed if p == position and t and t < end]
        best = max(known, default=None)
        return None if best is None or best[0][3] else (best[1],)

    expected = set()
    for p, d in {(p, d) for p, _, d in lines}:
        texts = [v for q, v, e in lines if (q, e) == (p, d)]
        values = [float(v) for v in texts if v not in ("", "x")]
        held = lake(p, d)
        fits = held and held[0] is not None and len(values) == len(texts) and all(abs(v - held[0]) < 0.005 for v in values)
        expected.add((p, d, len(texts), min(values, default=None), max(values, default=None), held and held[0],
                      "not_in_lake" if held is None else "match" if fits else "differs"))
    found = {tuple(r) for r in history.reconcile_drop_positions(spark, str(tmp_path), str(tmp_path / "drop")).collect()}
    assert found == expected
    assert {r[-1] for r in found} == {"match", "differs", "not_in_lake"}
