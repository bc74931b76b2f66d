"""Session construction and the shared working folder.

Jobs that write tables (ledgers, recommendations, scenario reports) or cut
lineage with ``checkpoint()`` use the folder named by the session setting
``spark.checkpoint.dir``.  On a cluster that setting points at shared storage;
only when it is unset (a local session, a test) does :func:`shared_dir` create a
local folder and register it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tresorium") -> SparkSession:
    """A session tuned for the treasury jobs: UTC, AQE on, UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The session's shared working folder (``spark.checkpoint.dir``).

    A local session that names none gets a fresh local folder; on a cluster the
    setting is required, because executors do not share such folders.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = path.get() if path.isDefined() else None
    if not path:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="tresorium-")
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(path)
    return path


def checkpointed(df):
    """``df`` materialised in the shared folder with its lineage cut.

    Used for results several later stages read, so that they are computed once
    and an executor loss does not replay their lineage.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_path(spark: SparkSession, table: str) -> str:
    """A new, unique folder for one written table inside the shared folder."""
    return os.path.join(shared_dir(spark), "tables", table, uuid.uuid4().hex)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable by Python workers (once per application).

    Grouped pandas functions run in executor-side Python processes, which
    need the package just as ``--py-files`` would provide it.  The package is
    zipped from its installed location and registered with ``addPyFile``.
    """
    import zipfile

    import tresorium

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(tresorium.__file__))
    folder = tempfile.mkdtemp(prefix="tresorium-pyfiles-")
    archive = os.path.join(folder, "tresorium.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for dirpath, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def spread_for_python(df, *keys: str):
    """Hash-partitions ``df`` on ``keys`` across all cores before a grouped pandas function.

    Grouped fits are CPU-bound while their inputs are small, so adaptive
    execution would otherwise coalesce them into a few tasks.  An explicit
    partition count is kept as is, and the grouping reuses this partitioning.
    """
    spark = df.sparkSession
    n = max(8, 2 * spark.sparkContext.defaultParallelism)
    return df.repartition(n, *keys)
