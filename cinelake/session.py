"""Session settings and the shared storage area jobs write into."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Runtime SQL settings every job relies on: UTC text for timestamps, ANSI
# arithmetic (so only the try_* forms are lenient), adaptive execution for
# coalescing small shuffles and splitting skewed join partitions, JSON
# objects that repeat a key, of which the last value counts, and file listings
# in a few dozen tasks instead of one for each folder.
RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "128",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the library depends on to an existing session."""
    for key, value in RUNTIME_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "cinelake") -> SparkSession:
    """Create (or reuse) a session with the library's settings; for scripts and tests."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in RUNTIME_CONF.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def start(spark: SparkSession, pool: ThreadPoolExecutor, step: Callable, *args) -> Future:
    """Start a step whose Spark jobs may run beside those of the caller, with the caller's job settings."""
    return pool.submit(inheritable_thread_target(spark)(step), *args)


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    When a local-mode session names none (a test), a fresh folder is made
    under /tmp and registered as the checkpoint folder, so later calls agree.
    A cluster session must name one: a machine-local folder would not be seen
    by other executors and would not survive losing this machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    else:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` inside the shared root."""
    return f"{shared_root(spark)}/cinelake/{job}/{uuid.uuid4().hex}"
