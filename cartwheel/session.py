"""Session construction and the shared work folder.

Jobs that write (landed entity tables, archives, checkpoints, staged
extracts) take their folders as arguments.  When a caller does not name one,
it is placed under the cluster's shared checkpoint folder, read from the
session's ``spark.checkpoint.dir`` setting, never under a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every session gets: adaptive execution (runtime broadcast choice
# from measured sizes, partition coalescing, skew-join splitting), dynamic
# partition overwrite and Snappy Parquet.  The engine's results do not depend
# on the session time zone: stream times and parsed timestamps are zoneless.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "cartwheel", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the engine's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session settings."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a shared folder that every executor can reach"
        )
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/cartwheel/{job}/{uuid.uuid4().hex}"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh work folder and read back, for jobs that read it several times.

    Cuts the lineage: later steps, and retries after a lost executor, read the files.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sizing(input_bytes: int, cores: int, target_partition_bytes: int = 128 << 20) -> dict[str, str]:
    """Settings that keep partitions near ``target_partition_bytes`` for an input of ``input_bytes``.

    The initial shuffle partition count is set high enough that no
    partition exceeds the target even before adaptive execution coalesces
    small ones (and never below twice the core count); scans split files at
    the same target; joins broadcast sides measured under 64 MiB; a join
    partition five times the median and over 256 MiB is split.
    """
    partitions = max(2 * cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(256 << 20),
    }
