"""Session set-up and the shared work folder.

Jobs never pick storage locations on their own. Scratch tables, checkpoints and stream state go
under the folder that the cluster names in ``spark.checkpoint.dir``, which must be shared storage
on a real cluster. Only a local session without that setting gets a fresh folder under the
system temporary directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for every job in the library: UTC session time, adaptive execution with
# partition coalescing and skew-join splitting, streaming state in RocksDB (off the JVM heap,
# so large aggregation state does not pressure executors' memory), and no web UI or console
# progress bars.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Most rows that Spark hands to a Python worker at once.
TEXT_ROWS = 2000


def build_session(
    master: str | None = None,
    app_name: str = "finlake",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or fetch a session with the library's defaults; ``conf`` overrides them."""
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


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the session; set here only for a local session where it is unset.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on shared storage"
        )
    local = tempfile.mkdtemp(prefix="finlake-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/finlake-work/{name}-{uuid.uuid4().hex[:12]}"


def hand_over_fewer_rows(spark: SparkSession) -> None:
    """Keep Arrow batches small, for this session from now on.

    Rows with texts are long, and both Spark and the Python workers hold whole batches of them.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= TEXT_ROWS:
        spark.conf.set(name, str(TEXT_ROWS))
