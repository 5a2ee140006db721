"""Spark session helpers and the shared scratch location.

Jobs never pick a machine-local folder on their own: intermediate results
that must survive the loss of an executor go under the folder named by
``spark.checkpoint.dir``, which a cluster points at shared storage.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every job relies on: times are taken as written (no zone
# shifts), AQE re-plans joins and partition counts from runtime sizes and
# splits skewed join partitions, and no web UI is started.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "martlet",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``master`` is left to ``spark-submit`` unless given (tests pass
    ``local[N]``).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job-owned intermediate tables.

    Read from ``spark.checkpoint.dir``, or from what ``setCheckpointDir``
    was given. Only a local session that has neither (a laptop or a unit
    test) gets a fresh local folder, recorded so that later calls agree; a
    cluster has to name shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="martlet-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df):
    """``df.checkpoint()`` into the session's checkpoint folder (set from ``spark.checkpoint.dir``).

    Materialises ``df`` once on shared storage and cuts its lineage, so a
    lost executor never forces recomputation from the raw tables.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


_MADE: set[str] = set()


def made_here(path: str) -> str:
    """``path``, noted as a file or folder that this process makes and may therefore remove."""
    _MADE.add(path)
    return path


def remove_made_here(spark: SparkSession, path: str) -> bool:
    """Remove ``path`` if this very process made it; anything else is left alone."""
    if path not in _MADE:
        return False
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark._jsc.hadoopConfiguration()).delete(where, True)
    _MADE.discard(path)
    return True


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A folder path, unique to this call, under the checkpoint root."""
    return made_here(f"{checkpoint_root(spark)}/martlet/{purpose}/{uuid.uuid4().hex}")


_SHIPPED_FLAG = "spark.martlet.pyfiles.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per session.

    Jobs that run Python on executors (grouped pandas functions, file
    decoders) need the package there. A cluster normally installs it on
    every node; when it is not installed, the package is zipped on the
    driver and distributed with ``addPyFile``.
    """
    if spark.conf.get(_SHIPPED_FLAG, "false") == "true":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="martlet-pyfiles-"), "martlet.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_FLAG, "true")
