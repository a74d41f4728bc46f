"""Session helpers: shared storage locations taken from the Spark session."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

STORAGE_ROOT_CONF = "spark.idrelease.storageRoot"


def _warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse folder, where Spark keeps its own tables too.

    On a cluster it must be shared.  Its name does not tell: a plain path may be
    a folder that every machine mounts.
    """
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def storage_root(spark: SparkSession) -> str:
    """Folder under which stored tables get their versioned data folders.

    Taken from ``spark.idrelease.storageRoot`` when set, else from the
    session's warehouse directory, which a cluster points at shared storage.
    """
    root = spark.conf.get(STORAGE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return _warehouse_dir(spark) + "/_idrelease"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, setting one if none is set.

    A cluster names its shared folder in ``spark.checkpoint.dir``; that value is
    used as it is.  Only when nothing is configured does this pick a folder
    under the session warehouse, which is shared storage on a cluster as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        configured = f"{_warehouse_dir(spark)}/_checkpoints/{uuid.uuid4().hex}"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured
