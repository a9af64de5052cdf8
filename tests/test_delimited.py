import random
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesync.sources import delimited
from lakesync.sources.delimited import read_delimited, write_delimited

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType())])
# Made-up cell values covering every character a pipe-delimited export has to survive.
ROWS = [
    (1, "plain"), (2, ""), (3, None), (4, "  padded  "), (5, 'say "hi"'), (6, "a|b|c"),
    (7, "line1\nline2\r\nline3"), (8, "tab\there"), (9, "ação ünïcode ✓"), (10, "\\N"), (11, "x" * 20000),
    (12, "\\\\N"), (13, "\\N\n"),
]


def test_round_trip_is_exact(spark):
    out = tempfile.mkdtemp(prefix="csv-")
    write_delimited(spark.createDataFrame(ROWS, SCHEMA).repartition(3), out)
    back = {r["id"]: r["text"] for r in read_delimited(spark, out, SCHEMA).collect()}
    assert back == dict(ROWS)


def test_glob_reads_every_matching_file(spark):
    root = tempfile.mkdtemp(prefix="csvs-")
    for i in range(3):
        write_delimited(spark.createDataFrame([(i, f"f{i}")], SCHEMA), f"{root}/part{i}")
    back = sorted(r["id"] for r in read_delimited(spark, f"{root}/part*", SCHEMA).collect())
    assert back == [0, 1, 2]


def test_a_large_file_is_cut_into_records_by_many_tasks(spark, tmp_path, monkeypatch):
    rng = random.Random(2)
    parts = ["a", "\n", "\r\n", '"', '""', "|", "\\N", "\\\\N", " ", "é", ",", "\r", "long " * 90]
    rows = [(i, None if rng.random() < 0.1 else "".join(rng.choices(parts, k=rng.randrange(6))), rng.choice([None, 1.5, -2.0])) for i in range(3000)]
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("note", T.StringType()), T.StructField("x", T.DoubleType())])
    path = str(tmp_path / "dump")
    delimited.write_delimited(spark.createDataFrame(rows, schema).coalesce(1), path)
    whole = delimited.read_delimited(spark, path, schema)
    assert whole.select(F.spark_partition_id()).distinct().count() == 1
    monkeypatch.setattr(delimited, "BLOCK", 4096)
    monkeypatch.setattr(delimited, "CHUNK", 1000)
    cut = delimited.read_delimited(spark, path, schema)
    assert cut.select(F.spark_partition_id()).distinct().count() > 1
    assert sorted(map(tuple, cut.collect())) == sorted(map(tuple, whole.collect())) == rows
