"""Published tables with atomic replacement.

A table is a folder of immutable snapshots, ``<root>/<name>/v<ms>-<id>``.
Spark's output committer writes ``_SUCCESS`` only after a snapshot is
complete, and readers take the newest snapshot that has it.  Replacing a
table therefore never exposes a half-written state: a failed run leaves the
previous snapshot current, and a rerun simply writes a new one.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def folder_state(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, length and time of the last change of everything that lies directly in a folder."""
    fs, folder = _hadoop_fs(spark, path)
    return sorted((s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(folder))


def publish_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the new current snapshot of table ``name``; returns its path."""
    version = f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    path = f"{root.rstrip('/')}/{name}/{version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def current_snapshot(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the newest complete snapshot of ``name``, or None."""
    fs, base = _hadoop_fs(spark, f"{root.rstrip('/')}/{name}")
    if not fs.exists(base):
        return None
    jvm = spark.sparkContext._jvm
    best = None
    for status in fs.listStatus(base):
        if not status.isDirectory():
            continue
        child = status.getPath()
        label = child.getName()
        if not label.startswith("v"):
            continue
        if fs.exists(jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")) and (best is None or label > best[0]):
            best = (label, child.toString())
    return best[1] if best else None


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    path = current_snapshot(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"table {name!r} has no complete snapshot under {root}")
    return spark.read.parquet(path)


def write_csv_report(df: DataFrame, path: str) -> str:
    """Write a small report as one CSV file with a header row."""
    df.coalesce(1).write.mode("errorifexists").option("header", True).csv(path)
    return path
