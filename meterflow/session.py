"""Session and shared-folder helpers.

The library never creates machine-local scratch space on a cluster: lineage
cuts and job outputs live under ``spark.checkpoint.dir``, which a cluster
points at shared storage.  Only a local session without that setting gets a
fresh temporary folder, which is what tests and laptops need.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Spark removes the checkpoint files it wrote once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "meterflow", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the operators assume (AQE on, UI off)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job outputs.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set, a local session gets a fresh temporary folder; a cluster
    session raises, because a machine-local folder would be lost with its
    executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        configured = tempfile.mkdtemp(prefix="meterflow-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job's outputs."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = os.path.join(root, "meterflow-work", f"{name}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as Parquet files in a new folder under the checkpoint root, read back.

    Unlike a checkpoint it is compressed, can be read column by column, and has a size that Spark
    knows when it plans joins.
    """
    path = os.path.join(work_dir(df.sparkSession, name), "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (like ``--py-files``).

    Steps that run Python inside tasks (grouped pandas maps) need the package
    on every executor.  A zip of the package's sources is built once per
    application on the driver and distributed with ``addPyFile``.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg_dir)
    out = os.path.join(tempfile.mkdtemp(prefix="meterflow-pyfiles-"), "meterflow.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(out)
    _SHIPPED.add(app)


def spread_by_key(df, keys):
    """Hash-partition by ``keys`` into a fixed number of partitions.

    Used before compute-heavy grouped pandas maps: the input (one row per
    series hour) is small in bytes, and adaptive execution would otherwise
    coalesce it into very few partitions and run every group in one task.
    A fixed-count repartition is kept as asked, and the grouping reuses it.
    """
    spark = df.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                spark.sparkContext.defaultParallelism)
    return df.repartition(parts, *keys)


def folder_state(spark: SparkSession, path: str) -> str:
    """A short text that changes when files under ``path`` are added, removed or rewritten."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return "none"
    files, size, number, newest = fs.listFiles(hpath, True), 0, 0, 0
    while files.hasNext():
        f = files.next()
        size, number, newest = size + f.getLen(), number + 1, max(newest, f.getModificationTime())
    return f"{number}-{size}-{newest}"


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, on whatever filesystem its scheme names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())
