"""Session construction and shared settings."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Settings every job relies on: wall-clock times are read in UTC, adaptive
#: execution re-plans joins and coalesces partitions at run time, skewed
#: shuffle partitions are split, and no web server is started.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


#: Settings for runs over very large landings (hundreds of TB on many
#: executors): many shuffle partitions that adaptive execution coalesces to
#: ~256 MB each, scan splits of 512 MB, skewed partitions split above 1 GB,
#: and dimension broadcasts kept to tables under 64 MB.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str | None = None, app: str = "larder", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staging, from ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage. A local session may
    leave it unset and then uses a folder beside its staged tables.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
        value = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", value)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value


def warehouse_dir(spark: SparkSession) -> str:
    """Folder for the staged tables: ``spark.sql.warehouse.dir`` of the session."""
    return spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
