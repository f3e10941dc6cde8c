"""Counts, key profiles and audit reports over staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.operators import audit as au
from docshift.operators.keys import dense_ids
from docshift.plans.common import env
from docshift.sources.run_log import append_audit, audit_table, read_audit

# Run ids used when every mode's audit rows are shown together.
MODE_RUN_IDS = {au.EXTRACT: 1, au.REEXTRACT: 2, au.VALIDATE: 3, au.PROCESS: 4}


def status_counts(spark: SparkSession, base: str) -> DataFrame:
    e = env(spark, base)
    return au.status_counts(e["stg_headers"], e["stg_lines"])


def key_range_profile(spark: SparkSession, base: str) -> DataFrame:
    e = env(spark, base)
    return au.key_range_profile(e["po_conv_lines"], e["stg_headers"])


def counted_entries(spark: SparkSession, base: str, run_id: int | None = None,
                    run_mode: str | None = None) -> DataFrame:
    """Audit rows of one mode, or of every mode (each under its own run id)
    when no mode is given, counted from staging as it is."""
    e = env(spark, base)
    h, ln = e["stg_headers"], e["stg_lines"]
    if run_mode is not None:
        return au.audit_entries(h, ln, run_id if run_id is not None else 1, run_mode)
    out = None
    for mode, rid in MODE_RUN_IDS.items():
        part = au.audit_entries(h, ln, rid, mode)
        out = part if out is None else out.unionByName(part)
    return out


def audit_entries(spark: SparkSession, base: str, run_id: int | None = None, run_mode: str | None = None,
                  table: str | None = None) -> DataFrame:
    """Append the audit rows of :func:`counted_entries` to the table that holds the
    audit of all runs, and return them as stored there. Counting a run again replaces
    its rows for readers."""
    rows = counted_entries(spark, base, run_id, run_mode)
    table = table or audit_table(spark)
    append_audit(rows, table)
    runs = [run_id if run_id is not None else 1] if run_mode is not None else list(MODE_RUN_IDS.values())
    modes = [run_mode.upper()] if run_mode is not None else list(MODE_RUN_IDS)
    written = F.struct("run_id", "run_mode").isin(*[F.struct(F.lit(r).cast("bigint"), F.lit(m)) for r, m in zip(runs, modes)])
    return read_audit(spark, table).filter(written)


def audit_rows(spark: SparkSession, base: str) -> DataFrame:
    """Audit rows of every mode with ids in (run, entity, metric) order and
    a description ``MODE entity metric``."""
    entries = counted_entries(spark, base)
    numbered = dense_ids(entries, [F.col("run_id"), F.col("entity"), F.col("metric")], 1,
                         "audit_id", ranges=1)
    return numbered.select(
        "audit_id", "run_id",
        F.concat_ws(" ", "run_mode", "entity", "metric").alias("description"), "count")


def audit_summary(spark: SparkSession, base: str, run_id: int = 4) -> DataFrame:
    """Fixed-width report lines of one run's audit rows."""
    return au.audit_summary(audit_rows(spark, base), run_id)
