"""Status counts and audit rows, counted from the data after a stage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXTRACT, REEXTRACT, VALIDATE, PROCESS = "EXTRACT", "RE-EXTRACT", "VALIDATE", "PROCESS"
MODES = (EXTRACT, REEXTRACT, VALIDATE, PROCESS)


def status_counts(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Passed and failed validation rows of both staging tables (exact,
    case-sensitive status comparison)."""
    def counts(df: DataFrame, prefix: str) -> DataFrame:
        s = F.col("process_status")
        return df.agg(
            F.count_if(s == "validated").cast("bigint").alias(f"{prefix}_validated"),
            F.count_if(s == "validation error").cast("bigint").alias(f"{prefix}_failed"),
        )
    h, ln = counts(headers, "headers"), counts(lines, "lines")
    return h.select(
        "headers_validated", "headers_failed",
        ln.select("lines_validated").scalar().alias("lines_validated"),
        ln.select("lines_failed").scalar().alias("lines_failed"),
    )


def _metric_rows(df: DataFrame, entity: str, metrics: dict[str, F.Column]) -> DataFrame:
    agg = df.agg(*[F.count_if(cond).cast("bigint").alias(name) for name, cond in metrics.items()])
    stack = F.array(*[
        F.struct(F.lit(entity).alias("entity"), F.lit(name).alias("metric"),
                 F.col(name).alias("count"))
        for name in metrics
    ])
    return agg.select(F.inline(stack))


def audit_entries(headers: DataFrame, lines: DataFrame, run_id: int, run_mode: str) -> DataFrame:
    """One audit row per metric of the stage, zeros included."""
    mode = run_mode.upper()
    if mode not in MODES:
        raise ValueError(f"unknown run mode {run_mode!r}")
    s = F.col("process_status")
    never = F.lit(False)
    if mode in (EXTRACT, REEXTRACT):
        extracted = F.col("process_stage") == "Extract"
        parts = [
            _metric_rows(lines, "candidate", {"ok": extracted, "failed": never}),
            _metric_rows(headers, "header", {"ok": extracted, "failed": never}),
            _metric_rows(lines, "line", {"ok": extracted, "failed": never}),
        ]
    elif mode == VALIDATE:
        m = {"ok": s == "validated", "failed": s == "validation error"}
        parts = [_metric_rows(headers, "header", m), _metric_rows(lines, "line", m)]
    else:
        m = {
            "interfaced_ok": s.isin("interfaced", "import error", "success"),
            "interfaced_failed": s == "load_error",
            "imported_ok": s == "success",
            "imported_failed": s == "import error",
        }
        parts = [_metric_rows(headers, "header", m), _metric_rows(lines, "line", m)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        F.lit(run_id).cast("bigint").alias("run_id"), F.lit(mode).alias("run_mode"),
        "entity", "metric", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def describe(entity: F.Column, metric: F.Column) -> F.Column:
    """Report text of an audit row, e.g. ``line imported_failed``."""
    return F.concat_ws(" ", entity, metric)


def audit_summary(audit: DataFrame, run_id: int) -> DataFrame:
    """Fixed-width report lines of one run, in audit id order: the
    description padded or cut to 50 characters, then the count padded or cut
    to 10. The order is part of the result; the sort is over one run's
    audit rows only (a few per stage)."""
    a = audit.filter(audit["run_id"] == F.lit(run_id))
    desc = F.rpad(F.coalesce(F.col("description"), F.lit("")), 50, " ")
    cnt = F.lpad(F.coalesce(F.col("count").cast("string"), F.lit("")), 10, " ")
    return a.select("audit_id", F.concat(desc, cnt).alias("line")).orderBy("audit_id")


def key_range_profile(po_lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Scope key range, and range and count of interfaced header ids."""
    interfaced = F.col("process_status") == "interfaced"
    hid = F.when(interfaced, F.col("header_interface_id"))
    h = headers.agg(
        F.min(hid).alias("min_interface_id"), F.max(hid).alias("max_interface_id"),
        F.count_if(interfaced).cast("bigint").alias("interfaced_count"),
    )
    p = po_lines.agg(F.min("scope_id").alias("min_scope_id"), F.max("scope_id").alias("max_scope_id"))
    return h.select(
        p.select("min_scope_id").scalar().alias("min_scope_id"),
        p.select("max_scope_id").scalar().alias("max_scope_id"),
        "min_interface_id", "max_interface_id", "interfaced_count",
    )
