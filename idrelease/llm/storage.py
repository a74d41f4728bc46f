"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idrelease.session import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written below the session's checkpoint folder and read back.

    This computes it once, cuts its lineage, survives lost executors and tells
    the planner its size.  The files stay for as long as later results may need
    them; the checkpoint folder's own retention removes them.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a column ``name`` that tells its rows apart, stored so that the numbers stay the same."""
    return stored(df.withColumn(name, F.monotonically_increasing_id()))
