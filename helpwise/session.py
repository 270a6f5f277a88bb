"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


def pin_utc(spark: SparkSession) -> None:
    """Event times carry no zone and are UTC; make the session agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def list_in_few_tasks(spark: SparkSession) -> None:
    """Have many small files listed by a few tasks per core; by default each gets a task of its own.

    A setting that the session already has is kept.
    """
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, str(2 * spark.sparkContext.defaultParallelism))


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables, checkpoints and cut lineage.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session with no
    such setting gets a fresh temporary folder of its own; on a cluster the
    setting must be present, because a machine-local folder would not survive
    the loss of an executor.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="helpwise-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the work root for one job run."""
    root = work_root(spark).rstrip("/")
    return f"{root}/helpwise/{name}-{uuid.uuid4().hex[:12]}"


def ensure_dir(spark: SparkSession, path: str) -> str:
    """Create a folder in whatever store the path names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(target)
    return path


def stored(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder.

    Used where several branches read the same rows or where lineage must end;
    a lost executor does not lose them.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per context).

    Python functions that Spark runs on executors (pandas UDFs, the state
    function of a stateful stream) import ``helpwise`` there.  Deployments
    usually pass the package with ``--py-files``; this does the same from a
    running session: the zip is built in a temporary folder of the driver and
    Spark sends it to every executor.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="helpwise-"), "helpwise.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for base, _, files in os.walk(package):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
