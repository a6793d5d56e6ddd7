"""Session construction and the shared working folder.

Jobs that write (streams, copied tables, index files) put their output under
the folder named by ``spark.checkpoint.dir``. On a cluster that setting must
point at shared storage; only a local session without it gets a fresh
temporary folder, so tests can run anywhere.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app: str = "quarry", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings every job here assumes (UTC, AQE)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Read from ``spark.checkpoint.dir``. When it is unset and the session runs
    in local mode, a new temporary folder is made and recorded in the setting;
    a cluster session without the setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
        root = tempfile.mkdtemp(prefix="quarry-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def reliable_checkpoint(df):
    """Materialise ``df`` into the shared folder and cut its lineage.

    Later reads of the result come from the checkpoint files, which survive
    the loss of the executors that computed them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder, one per call."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def hadoop_path(spark: SparkSession, path: str):
    """A path and the file system that holds it, as Spark itself reaches them."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


def stored_once(spark: SparkSession, source: str, name: str, build: Callable[[str], None]) -> str:
    """The folder that ``build`` has filled from the files of ``source``, kept in the shared folder.

    Its name follows from those files, so it is built by the first caller and again
    once they have changed.
    """
    place, system = hadoop_path(spark, source)
    files, state = system.listFiles(place, True), []
    while files.hasNext():
        file = files.next()
        state.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    digest = hashlib.sha256("\n".join(sorted(state)).encode()).hexdigest()[:16]
    stored = f"{checkpoint_root(spark)}/{name}-{digest}"
    place, system = hadoop_path(spark, stored)
    if not system.exists(place):
        # A finished folder takes its name in one step, so nobody reads half of one.
        folder = f"{fresh_dir(spark, name)}/built"
        build(folder)
        if system.exists(place) or not system.rename(hadoop_path(spark, folder)[0], place):
            return folder  # another session was faster
    return stored


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str):
    """Read one named Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))
