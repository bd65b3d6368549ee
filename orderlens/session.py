"""Session settings and the shared work folder for jobs that write.

Jobs that stage tables, export files or keep streaming progress write under
the folder the cluster names in ``spark.checkpoint.dir``, which every
executor can reach. Each run takes a fresh sub-folder, so nothing is ever
overwritten or removed.
"""

from __future__ import annotations

import logging
import re
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs are designed for. Adaptive execution re-plans joins from
# measured sizes (broadcasting only sides that really are small), coalesces
# small shuffle partitions and splits skewed join partitions (one seller or
# one state can hold a large share of all rows).
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def cluster_shuffle_partitions(total_cores: int, input_bytes: int, target_bytes: int = 256 * 2**20) -> int:
    """Initial shuffle partitions for a cluster: enough for every core and for
    partitions of about ``target_bytes`` at the given input size; adaptive
    execution then coalesces what turns out smaller."""
    return max(total_cores * 3, -(-input_bytes // target_bytes))


def build_session(master: str | None = None, app_name: str = "orderlens", **conf: str) -> SparkSession:
    """A session with adaptive execution, UTC session time and the UI off.

    Extra settings are passed as keyword arguments with dots replaced by
    the caller, e.g. ``build_session(**{"spark.sql.shuffle.partitions": "8"})``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_work_root(spark: SparkSession) -> str:
    """The cluster's shared folder for written intermediate data.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a session whose executor is the local process itself may do without:
    it gets a fresh temporary folder, with a warning, as its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "jobs that write intermediate data need it"
        )
    root = tempfile.mkdtemp(prefix="orderlens-")
    logging.getLogger(__name__).warning("spark.checkpoint.dir is not set; writing intermediate data to %s", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared work root (not created)."""
    return f"{shared_work_root(spark)}/orderlens/{purpose}/{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder.

    Unlike a cached frame, the result belongs to this frame alone: a later job
    over the same files computes anew and sees new rows. The files survive lost
    executors, and Spark removes them once the frame is no longer used if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_work_root(df.sparkSession))
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """Compute ``df`` once, and have joins broadcast it if it has few rows.

    Beyond ``most_rows`` joins shuffle both sides, and adaptive execution
    splits partitions that a frequent key makes large.
    """
    df = checkpointed(df)
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing has been written there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"
