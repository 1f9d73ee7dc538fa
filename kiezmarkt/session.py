"""Spark session settings and the shared work folder of a job."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that matter for these jobs at any scale: adaptive execution re-plans joins and
# splits skewed partitions (one seller holds a large share of listings, one listing draws a
# large share of messages), and timestamps carry no zone.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming de-duplication keeps one key per listing or message; RocksDB keeps that state
    # on local disk with bounded memory instead of in the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "kiezmarkt", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named in ``spark.checkpoint.dir``.

    Jobs write their intermediate tables and checkpoints below it. The folder must be
    visible to every executor; it is never replaced by a machine-local temporary folder.
    """
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise ValueError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    return f"{shared_folder(spark)}/{job}-{uuid.uuid4().hex[:12]}"


WORK_FOLDER = "spark.kiezmarkt.workFolder"


def work_folder(spark: SparkSession, job: str) -> str:
    """The folder named in ``spark.kiezmarkt.workFolder``, or a new one for this run of ``job``."""
    work = spark.conf.get(WORK_FOLDER, None)
    return work.rstrip("/") if work else new_job_folder(spark, job)


def job_folder(spark: SparkSession, job: str) -> str:
    """The folder of a job that carries on where its last run stopped.

    It lies below the folder named in ``spark.kiezmarkt.workFolder`` and is the same for every
    run. Without that setting each run gets a new folder and starts afresh.
    """
    work = spark.conf.get(WORK_FOLDER, None)
    return f"{work.rstrip('/')}/{job}" if work else new_job_folder(spark, job)


def checkpointed(df):
    """``df`` written to the shared checkpoint folder and read back, cutting its lineage.

    Unlike a local checkpoint, the files survive the loss of the executors that wrote them.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, name: str):
    """``df`` written as Parquet to a new folder below the shared folder, and read back.

    Cuts the lineage like a checkpoint, but later steps read only the columns they use.
    """
    folder = new_job_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
