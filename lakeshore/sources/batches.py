"""Numbered outputs on shared storage, each complete or absent.

A batch writes its results into a folder named after its number and is marked done by
Spark's ``_SUCCESS`` file. A stream's batch that is replayed after a failure finds its
marker and does nothing, so sinks are exactly-once even though ``foreachBatch`` itself
is at-least-once.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the file system it belongs to, as the catalog writes it."""
    p, fs = _fs(spark, path)
    return fs.makeQualified(p).toString()


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """The folders directly under ``path``; none if it does not exist."""
    p, fs = _fs(spark, path)
    return sorted(st.getPath().toString() for st in fs.listStatus(p) if st.isDirectory()) if fs.exists(p) else []


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """A digest of the names, sizes and times of all files under ``paths``. It changes when a
    file is added, replaced or removed."""
    found = []
    for path in paths:
        p, fs = _fs(spark, path)
        files = fs.listFiles(p, True)
        while files.hasNext():
            st = files.next()
            found.append(f"{st.getPath()} {st.getLen()} {st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()


def batch_folder(root: str, name: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{name}/batch={batch_id:012d}"


def is_committed(spark: SparkSession, root: str, name: str, batch_id: int) -> bool:
    return exists(spark, batch_folder(root, name, batch_id) + "/_SUCCESS")


def committed_batches(spark: SparkSession, root: str, name: str) -> list[int]:
    """Ids of the committed batches of output ``name``, ascending."""
    p, fs = _fs(spark, f"{root.rstrip('/')}/{name}")
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        n = st.getPath().getName()
        if n.startswith("batch=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            out.append(int(n.split("=", 1)[1]))
    return sorted(out)
