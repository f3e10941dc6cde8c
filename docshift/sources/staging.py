"""Staging tables: refresh, append-new and keyed write-back.

Staging is a pair of Parquet tables (lines and headers) that each stage
reads and rewrites as a new version in a new folder; no table format with
MERGE is needed and no stage overwrites what it is reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.operators.frames import conform
from docshift.sources.schemas import SCHEMAS
from docshift.sources.sinks import write_parquet


def append_new(staged: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Rows of ``incoming`` whose ``key`` is in no staged row, whatever that
    row's status. A NULL staged key blocks nothing (anti join on ``=``)."""
    keys = staged.select(F.col(key).alias("__staged_key")).filter(
        F.col("__staged_key").isNotNull())
    return incoming.join(keys, incoming[key] == keys["__staged_key"], "left_anti")


def write_back(staged: DataFrame, updates: DataFrame, key: list[str],
               columns: list[str]) -> DataFrame:
    """Replace ``columns`` of staged rows that match an update by ``key``;
    a replacement by NULL is written as NULL, unmatched staged rows keep
    their values, unmatched updates are ignored and no row is inserted.
    Updates are reduced to one per key first (the smallest, so the result
    does not depend on partitioning), so a staged row is never multiplied."""
    u = updates.groupBy(*[F.col(k).alias(f"__u_{k}") for k in key]).agg(
        F.min(F.struct(*[F.col(c) for c in columns])).alias("__u")
    )
    j = staged.join(u, [staged[k] == u[f"__u_{k}"] for k in key], "left")
    hit = F.col("__u").isNotNull()
    return j.withColumns(
        {c: F.when(hit, F.col(f"__u.{c}")).otherwise(F.col(c)) for c in columns}
    ).drop("__u", *[f"__u_{k}" for k in key])


def write_staging(lines: DataFrame, headers: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write a new version of both staging tables, lines first, clustered by
    the scope key so later range filters skip row groups."""
    lines_path, headers_path = f"{out_dir}/stg_lines", f"{out_dir}/stg_headers"
    written_lines = write_parquet(conform(lines, SCHEMAS["stg_lines"]), lines_path,
                                  sort_by=["scope_id"])
    written_headers = write_parquet(conform(headers, SCHEMAS["stg_headers"]), headers_path,
                                    sort_by=["scope_id"])
    return written_lines, written_headers
