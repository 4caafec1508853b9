"""Session helpers: the shared folder for checkpoints and job output.

On a cluster the shared folder comes from ``spark.checkpoint.dir``, which the cluster names. A
local session without that setting gets a fresh temporary folder, which is safe there because a
local session is one machine. A cluster session without it is refused rather than writing to a
machine-local folder that other executors cannot see.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_dir(spark: SparkSession) -> str:
    """Return the session's reliable shared folder, setting one only for a local session."""
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise ValueError(
            f"{CHECKPOINT_CONF} is not set; a cluster job needs a shared folder for its "
            "checkpoints and output"
        )
    folder = tempfile.mkdtemp(prefix="run-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet below the shared folder and read back.

    This cuts the lineage, so a lost executor costs a read instead of a recomputation, and it
    gives the planner the table's true size.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def build_session(
    master: str = "local[*]", app: str = "bivouac", conf: dict[str, str] | None = None
) -> SparkSession:
    """A session with the settings these jobs expect: adaptive execution, UTC, no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
    )
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
