"""Small file-system calls through Hadoop's FileSystem API.

They work for every scheme the cluster is configured for (file:, hdfs:, s3a:
and so on), from the Spark driver, and only ever touch metadata or small
marker files: table data is always read and written by Spark jobs.
"""

from __future__ import annotations

import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def any_match(spark: SparkSession, pattern: str) -> bool:
    """Whether a glob pattern matches any path."""
    fs, p = _path(spark, pattern)
    found = fs.globStatus(p)
    return found is not None and len(found) > 0


def size_of(spark: SparkSession, path: str) -> int:
    """Total bytes under a path (a file or a folder)."""
    fs, p = _path(spark, path)
    return int(fs.getContentSummary(p).getLength())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names directly under a folder; an absent folder gives an empty list."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _path(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def create_marker(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file only if it is absent; False if it exists."""
    fs, p = _path(spark, path)
    if fs.exists(p):
        return False
    try:
        out = fs.create(p, False)
    except Py4JJavaError as error:
        if "AlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    return True


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
    )
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` must name shared storage. Only a
    local-mode session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="lakesync-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the work root."""
    return f"{work_root(spark)}/lakesync/{name}-{uuid.uuid4().hex[:12]}"
