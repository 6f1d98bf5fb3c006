"""Session helpers: a configured SparkSession and a shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "pricecraft") -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach; jobs put
    staging tables and streaming checkpoints under it so that losing an executor
    loses no state.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, default: str | None = None) -> str:
    """Point RDD checkpoints (used by iterative MLlib fits) at the shared folder.

    ``default`` is used only when the session names no folder, as in tests.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if default is None:
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
        spark.conf.set("spark.checkpoint.dir", default)
        root = default
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def task_slots(spark: SparkSession) -> int:
    """Tasks the cluster runs at once (at least the shuffle partition count).

    Iterative fits (MLlib trees, GLMs) run one task per input partition in
    every pass, so their input is spread over this many partitions; a small
    frame left in one partition by adaptive coalescing would fit on one core.
    """
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    return max(spark.sparkContext.defaultParallelism, shuffle)


def partitions_for(spark: SparkSession, rows: int, most: int = 500_000) -> int:
    """Partitions that fill every task slot and hold about ``most`` rows each at the most,
    so that a task's share does not grow with the table."""
    return max(task_slots(spark), -(-rows // most))


def fit_partitions(spark: SparkSession, rows: int, most: int = 100_000) -> int:
    """Partitions for the many short passes of an iterative fit over ``rows`` rows: one a core,
    or as many more a core as keep each under ``most`` rows, some 35 MB in the form that trees read.

    Every core gets the same number, since one partition more than that would make each pass
    twice as long.  Shuffle partitions are set for the input tables; with that many, a pass over
    a small training set would mostly start tasks.
    """
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, -(-rows // (most * cores)))


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of one job."""
    return f"{checkpoint_root(spark)}/pricecraft/{purpose}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors (once per context).

    Jobs that run Python on executors (``applyInPandas``) need it.  The
    package is zipped in memory and written through Hadoop's file system API
    into the shared checkpoint folder, from where Spark distributes it.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_pricecraft_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(package_dir)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, base))
    target = f"{checkpoint_root(spark)}/pricecraft/pyfiles-{uuid.uuid4().hex[:12]}/pricecraft.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(path, True)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    sc._pricecraft_shipped = True
