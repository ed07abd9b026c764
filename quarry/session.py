"""Session construction and the shared working folder.

Jobs that must write intermediate or final tables (ingest, quarantine, saved
models, streaming checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared by all executors; a
machine-local temporary folder would not survive the loss of an executor.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Broadcast a join side only when its measured size at run time is small,
    # never on a planning-time estimate; explicit broadcasts of one-row or
    # top-k results are hints and still apply.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "quarry", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with adaptive execution on and the time zone pinned to UTC."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured for this session.

    Raises if none is configured: writing job state to a local folder would
    silently lose it when an executor goes away.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for job outputs")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable: point it at spark.checkpoint.dir if it is unset."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))
    return sc.getCheckpointDir()


def job_dir(spark: SparkSession, job: str, source: object) -> str:
    """The folder of one job on one input, the same in every session.

    It lies in the folder named by ``spark.checkpoint.dir``. Where that is unset, Spark keeps
    checkpoints in a folder of its own for each session, and the job's folder is beside it.
    """
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) \
        or shared_dir(spark).rpartition("/")[0]
    name = source if isinstance(source, str) else "frame"
    return f"{base.rstrip('/')}/quarry/{job}-{hashlib.sha256(name.rstrip('/').encode()).hexdigest()[:12]}"


def _runs(spark: SparkSession, folder: str) -> tuple[object, list[str]]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [x.getPath().getName() for x in files.listStatus(path)] if files.exists(path) else []
    return files, sorted(x for x in found if x.startswith("run-"))


def new_run(spark: SparkSession, job: str, source: object) -> str:
    """A new folder for one run of a job. Later runs replace earlier ones without deleting them."""
    folder = job_dir(spark, job, source)
    _, runs = _runs(spark, folder)
    number = int(runs[-1].split("-")[1]) + 1 if runs else 1
    return f"{folder}/run-{number:08d}-{uuid.uuid4().hex[:8]}"


def last_output(spark: SparkSession, job: str, source: object, name: str) -> str | None:
    """Where the latest run that completed its table or model ``name`` put it; None before any did."""
    folder = job_dir(spark, job, source)
    files, runs = _runs(spark, folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for run in reversed(runs):
        out = f"{folder}/{run}/{name}"
        if files.exists(path(f"{out}/_SUCCESS")) or files.exists(path(f"{out}/metadata/_SUCCESS")):
            return out
    return None


# Settings for long-running streaming jobs whose state grows with the input
# (dedup by line id, per-host tables): keep state in RocksDB on local disk,
# backed up to the checkpoint folder, instead of on the JVM heap.
STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}
