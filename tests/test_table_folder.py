"""Landing a table's folder: full-load files, dated change folders, files with different columns."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakesync.plans.daily import land_table_folder
from lakesync.sources.landing import scan_landing_changes, scan_landing_full

NOON = dt.datetime(2024, 5, 5, 12, tzinfo=dt.timezone.utc)


def write(path, **columns):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


@pytest.fixture
def root(tmp_path):
    table = tmp_path / "2020/01/02" / "assets"  # a root that looks like a dated folder itself
    write(table / "LOAD 1+2.parquet", id=[1, 1], due=[dt.date(2024, 1, 2), None], sys_commit_timestamp=[NOON, NOON])
    write(table / "LOAD2.parquet", id=[2], rating=["A"], sys_commit_timestamp=[NOON])
    write(table / "2024/03/01/a.parquet", Op=["U"], id=[1], sys_commit_timestamp=[NOON])
    write(table / "2024/03/02/b.parquet", id=[1, 3], Op=["D", None], branch=["x", "y"], sys_commit_timestamp=[NOON, NOON])
    write(table / "backup/LOAD3.parquet", id=[9], sys_commit_timestamp=[NOON])
    (table / "notes.txt").write_text("not a landing file")
    return str(tmp_path / "2020/01/02")


def test_every_file_lands_in_the_day_of_its_folder(spark, root, tmp_path):
    raw = land_table_folder(spark, root, "assets", run_day="2024-03-01", clock="2024-03-09 01:00:00", raw_root=str(tmp_path / "raw"))
    assert raw.columns == ["sys_operation", "sys_commit_time", "sys_file_name", "id", "due", "rating", "branch", "sys_commit_timestamp", "sys_file_date"]
    assert sorted(map(repr, raw.select("sys_operation", "sys_file_name", "id", "due", "rating", "branch", "sys_file_date").collect())) == sorted(
        f"Row(sys_operation={o!r}, sys_file_name={f!r}, id={i}, due={d!r}, rating={r!r}, branch={b!r}, sys_file_date={day!r})"
        for o, f, i, d, r, b, day in [
            ("R", "assets/LOAD 1+2.parquet", 1, "2024-01-02", None, None, "2024-02-29"),
            ("R", "assets/LOAD 1+2.parquet", 1, None, None, None, "2024-02-29"),
            ("R", "assets/LOAD2.parquet", 2, None, "A", None, "2024-02-29"),
            ("U", "assets/2024/03/01/a.parquet", 1, None, None, None, "2024-03-01"),
            ("D", "assets/2024/03/02/b.parquet", 1, None, None, "x", "2024-03-02"),
            (None, "assets/2024/03/02/b.parquet", 3, None, None, "y", "2024-03-02"),
        ])
    assert raw.select("sys_commit_time").distinct().first()[0] == dt.datetime(2024, 3, 9, 1)
    assert sorted(p.name for p in (tmp_path / "raw").glob("sys_file_date=*")) == [f"sys_file_date=2024-{d}" for d in ("02-29", "03-01", "03-02")]


def test_parts_of_a_folder(spark, root, tmp_path):
    assert scan_landing_full(spark, root, "assets").count() == 3
    assert scan_landing_changes(spark, root, "assets", "2024-03-02").count() == 2
    assert scan_landing_changes(spark, root, "assets", "2024-03-03") is None
    write(tmp_path / "other/2024/03/01/a.parquet", Op=["I"], id=[5], sys_commit_timestamp=[NOON])
    assert [r.sys_operation for r in land_table_folder(spark, str(tmp_path), "other").collect()] == ["I"]
    with pytest.raises(FileNotFoundError):
        land_table_folder(spark, str(tmp_path), "absent")
