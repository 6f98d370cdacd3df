"""Session settings and shared locations.

The library never invents storage locations on its own: warehouse tables go
under the session's warehouse folder (``spark.quayside.warehouse.dir`` when set,
else ``spark.sql.warehouse.dir``), and lineage is cut in the folder the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.quayside.warehouse.dir"

# Settings a warehouse job wants at any scale: adaptive execution re-plans
# joins and shuffle sizes from runtime statistics and splits skewed join
# partitions; time arithmetic never depends on the machine's zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.scheduler.mode": "FAIR",
}


def build_session(
    app_name: str = "quayside",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the warehouse's recommended settings.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` so that
    one shuffle partition holds roughly 128 MB (about 2-3 times the cores).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the warehouse layers (raw, stg, core, mart)."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir", None) or "spark-warehouse"
    return base.rstrip("/") + "/quayside"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when none is configured.

    A local session without one gets a temporary folder.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path and re.match(r"local(\[|$)", spark.sparkContext.master):
        path = tempfile.mkdtemp(prefix="run-")  # executors are threads of this process
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for checkpoints")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def default_parallelism(spark: SparkSession) -> int:
    """Number of shuffle partitions the session uses by default."""
    value = spark.conf.get("spark.sql.shuffle.partitions", None)
    try:
        return max(1, int(value)) if value else max(1, spark.sparkContext.defaultParallelism)
    except ValueError:
        return max(1, os.cpu_count() or 1)
