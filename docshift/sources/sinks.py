"""Where stages write: the shared run folder and Parquet sinks.

Stages never update a table in place. Each write goes to a new folder under
the cluster's shared checkpoint location (``spark.checkpoint.dir``), so a
job never overwrites a location it is still reading, a failed job leaves
the previous staging untouched, and a rerun after a lost executor simply
recomputes from the immutable inputs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session. When none is configured the warehouse serves, as
    the driver and all executors reach it too.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir")
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for one run's outputs."""
    return f"{shared_dir(spark)}/docshift/{label}-{uuid.uuid4().hex[:12]}"


def write_parquet(df: DataFrame, path: str, sort_by: list[str] | None = None,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new location and return it read back.

    ``sort_by`` clusters rows inside each file (staging is sorted by its
    scope key so range filters skip row groups); ``partition_by`` lays the
    table out in folders, e.g. one per import batch.
    """
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Cut a long lineage by writing ``df`` to the shared folder.

    Used between dependent stages of one job (e.g. headers are validated and
    materialized before lines read them), so a lost executor recomputes from
    the written table rather than from the start of the job.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
