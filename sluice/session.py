"""Session helpers: building a session for command-line use and tests, and
finding the shared folder where checkpoints and job outputs go."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every sluice job relies on. UTC keeps day arithmetic stable, AQE
# re-plans joins and coalesces partitions from runtime sizes, and skew-join
# handling splits hot keys (one user may hold a third of all files).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # remove checkpoint files of DataFrames that are no longer referenced
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "sluice",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings sluice expects.

    Without ``master`` or ``shuffle_partitions``, what the job was submitted with holds.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    ship_package(session)
    return session


# applications whose executors already received the package
_SHIPPED_TO: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the ``sluice`` package importable in every Python worker.

    Column functions, pandas UDFs and ``mapInPandas`` steps run in executor
    Python processes, which do not see the driver's ``sys.path``. The package
    is zipped once per session on the driver and added with ``addPyFile``,
    which Spark copies to each executor (the same as ``--py-files``).
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED_TO:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="sluice-code-"), "sluice.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED_TO.add(sc.applicationId)


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def limit_text_batches(spark: SparkSession, rows: int = 1_000) -> None:
    """Hand whole texts to Python workers in batches of at most ``rows``.

    Spark's own 10,000 rows of long texts, held by both the executor and its
    worker, take much of an executor's memory. A smaller setting stays.
    """
    if int(spark.conf.get(BATCH_ROWS)) <= 0 or int(spark.conf.get(BATCH_ROWS)) > rows:
        spark.conf.set(BATCH_ROWS, rows)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    The context's own checkpoint directory wins; otherwise the session setting
    is installed on the context. With neither, the job cannot cut lineage
    safely, so it stops with a clear message instead of guessing a local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root.

    Store files, catalog appends, exports and staged tables of a run are
    written here; every call gets a new folder so runs never collide.
    """
    root = checkpoint_root(spark)
    return f"{root}/sluice-runs/{job}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
