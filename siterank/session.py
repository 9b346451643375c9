"""Session and scratch-space helpers.

Every job reads its scratch and table locations from the session, so the same
code runs on a laptop and on a cluster.  ``spark.checkpoint.dir`` names the
shared folder used to cut lineage; published tables live in
``siterank.warehouse.dir`` (default: a ``warehouse`` folder beside the
checkpoints).
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "siterank.warehouse.dir"


def build_session(app: str = "siterank", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    UTC session time, AQE with skew-join splitting, Arrow for pandas
    transfers, and no web UI.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and lineage-cutting tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh temporary folder; a
    cluster session without one is an error, since a machine-local folder
    would not be visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        conf = tempfile.mkdtemp(prefix="siterank-ckpt-")
    sc.setCheckpointDir(conf)
    return (sc.getCheckpointDir() or conf).rstrip("/")


def warehouse_root(spark: SparkSession, data_dir: str | None = None) -> str:
    """Folder holding the published tables.

    Below ``siterank.warehouse.dir`` when set, else beside the checkpoints.
    Each input folder has a folder of its own there, so tables built from
    different sources never mix.
    """
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    root = (configured or checkpoint_root(spark)).rstrip("/")
    parent = root if configured or "/" not in root else root.rsplit("/", 1)[0]
    base = parent if configured else f"{parent}/siterank-tables"
    if data_dir is None:
        return f"{base}/default"
    clean = data_dir.rstrip("/")
    label = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in clean.rsplit("/", 1)[-1])
    digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:10]
    return f"{base}/{label}-{digest}"


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/{purpose}-{stamp}-{uuid.uuid4().hex[:10]}"


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Cut lineage by writing ``df`` to a new folder beside the checkpoints and reading it back.

    A lost executor recomputes nothing upstream of this point.  Later plans
    see the real size of the files.  A Spark checkpoint would hand on the size
    that was estimated for its plan, and each join multiplies the estimates of
    its sides: in a loop of joins, that number soon fills the driver's memory.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
