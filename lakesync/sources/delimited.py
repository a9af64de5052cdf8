"""Delimited text that round-trips exactly.

Spark's CSV defaults trim values and read an empty field back as NULL. These
options keep outer spaces, write NULL as ``\\N`` and the empty string as
``""``, double embedded quotes, and read quoted line breaks back as part of
the value. Text that looks like the NULL mark (backslashes, then ``N``) gets one
more backslash on writing and loses it on reading, so what is written is exactly
what is read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesync.operators.files import CHUNK, filesystem

PIPE = "|"
NULL_TOKEN = "\\N"
BLOCK = 64 << 20
RECORDS = 10_000
"""So many records leave a task at once."""

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TOKEN,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TOKEN,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "mode": "PERMISSIVE",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def _map_text(df: DataFrame, change) -> DataFrame:
    """Apply ``change`` to every text column."""
    return df.select(*[change(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
                       for f in df.schema.fields])


def _mark_text(c: Column) -> Column:
    return F.when(c.endswith("N") & c.rlike(r"^\\+N\z"), F.concat(F.lit("\\"), c)).otherwise(c)


def _unmark_text(c: Column) -> Column:
    return F.when(c.endswith("N") & c.rlike(r"^\\{2,}N\z"), F.substring(c, 2, 1 << 30)).otherwise(c)


def write_delimited(df: DataFrame, path: str, sep: str = PIPE, mode: str = "overwrite") -> None:
    """Write delimited text with a header line of the column names, in parallel."""
    _map_text(df, _mark_text).write.mode(mode).options(**WRITE_OPTIONS).option("sep", sep).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | list[str], sep: str = PIPE,
                   multi_line: bool = True) -> DataFrame:
    """Read delimited text with a header; ``schema`` may be a list of names read as strings.

    Values that hold line breaks need ``multi_line``. Spark then reads a file as one
    split, so files of more than ``BLOCK`` bytes are cut into records first, by many tasks.
    """
    if not isinstance(schema, T.StructType):
        schema = T.StructType([T.StructField(c, T.StringType()) for c in schema])
    files = spark.read.format("binaryFile").load(path).select("path", "length") if multi_line else None
    if files is not None and not files.where(F.col("length") > BLOCK).isEmpty():
        options = {k: v for k, v in READ_OPTIONS.items() if k not in ("header", "multiLine")} | {"sep": sep, "lineSep": "\n"}
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        rows = cut_records(files, BLOCK).select(F.from_csv("record", ddl, options).alias("row")).select("row.*")
    else:
        rows = (
            spark.read.options(**READ_OPTIONS)
            .option("sep", sep)
            .option("multiLine", "true" if multi_line else "false")
            .schema(schema)
            .csv(path)
        )
    return _map_text(rows, _unmark_text)


def cut_records(files: DataFrame, block: int) -> DataFrame:
    """The records (text) of large delimited ``files`` (``path``, ``length``) without their header lines.

    A line break ends a record unless it stands between quotes, and that depends on
    all quotes before it. So the quotes of each block of a file are counted first, and
    their running sum tells each task whether its block begins inside a quoted value.
    A record belongs to the block that it begins in. Quotes inside values must be
    doubled, as ``write_delimited`` does.
    """
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(block).cast("long")))
    blocks = files.where("length > 0").select("path", starts.alias("start"), F.lit(False).alias("inside"))
    tasks = files.sparkSession.sparkContext.defaultParallelism

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf[["path", "start"]].assign(quotes=[count_quotes(p, s, s + block) for p, s in zip(pdf["path"], pdf["start"])])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, start, inside in zip(pdf["path"], pdf["start"], pdf["inside"]):
                found = records(path, start, start + block, inside)
                while part := list(islice(found, RECORDS)):
                    yield pd.DataFrame({"record": [r.decode("utf-8", "replace") for r in part if r.strip(b"\r")]})

    counted = blocks.repartition(tasks, "path", "start").mapInPandas(count, "path string, start long, quotes long")
    before = F.sum("quotes").over(Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    placed = counted.select("path", "start", (F.coalesce(before, F.lit(0)) % 2 == 1).alias("inside"))
    return placed.repartition(tasks, "path", "start").mapInPandas(cut, "record string")


def count_quotes(path: str, start: int, end: int) -> int:
    fs, name = filesystem(path)
    total = 0
    with fs.open_input_file(name) as f:
        f.seek(start)
        while start < end and (chunk := f.read(min(CHUNK, end - start))):
            total += chunk.count(b'"')
            start += len(chunk)
    return total


def records(path: str, start: int, end: int, inside: bool) -> Iterator[bytes]:
    """The records that begin in ``start:end``, without the first one of the file. ``inside`` tells whether a quote is open at ``start``."""
    fs, name = filesystem(path)
    with fs.open_input_file(name) as f:
        f.seek(max(start - 1, 0))
        begun = start > 0 and f.read(1) == b"\n" and not inside
        held: list[bytes] = []
        while chunk := f.read(CHUNK):
            data = np.frombuffer(chunk, np.uint8)
            is_open = (np.cumsum(data == ord('"')) + inside) % 2 == 1
            inside, last = bool(is_open[-1]), 0
            for at in np.flatnonzero((data == ord("\n")) & ~is_open).tolist():
                if begun:
                    yield b"".join([*held, chunk[last:at]])
                held, last, begun = [], at + 1, True
                if start + last >= end:
                    return
            held.append(chunk[last:] if begun else b"")
            start += len(chunk)
        if begun:
            yield b"".join(held)
