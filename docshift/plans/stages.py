"""The migration stages as Spark jobs that write new staging versions.

Each stage reads staging (and the legacy or target tables it needs), writes
a complete new version of both staging tables into a fresh folder and
appends its audit rows to the one audit table that all runs share. Inputs are never overwritten: a failed or stopped
run leaves the previous version as it was, and running it again starts
from the same inputs, so nothing is staged twice.

``out_dir`` defaults to a new folder under the cluster's shared checkpoint
location; pass the staging location your scheduler manages in production.
"""

from __future__ import annotations

import dataclasses
import functools
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.config import RunConfig
from docshift.functions.columns import in_range
from docshift.operators import audit as au
from docshift.operators.frames import conform
from docshift.operators import extract as ex
from docshift.plans.common import Env, env
from docshift.plans.loading import load_result, run_load
from docshift.plans.reconciliation import reconcile_result, run_reconcile
from docshift.plans.validation import run_validation
from docshift.sources.run_log import append_audit, audit_table, read_audit
from docshift.sources.schemas import SCHEMAS
from docshift.sources.sinks import materialize, new_run_dir, write_parquet
from docshift.sources.staging import append_new, write_staging

STAGED_LINE_REPORT = ["transaction_id", "shipment_header_id", "scope_id", "po_line_location_id",
                      "vendor", "vendor_site_code", "uom", "receipt_quantity", "process_status",
                      "process_stage"]


@dataclasses.dataclass
class StageResult:
    """Where a stage wrote, and what it reports."""

    out_dir: str
    lines: DataFrame    # the written line staging
    headers: DataFrame  # the written header staging
    audit: DataFrame    # the audit rows appended by this run
    result: DataFrame   # the stage's own output rows


def new_run_id(run_id: int | None) -> int:
    return run_id if run_id is not None else int(time.time() * 1000)


def finish_stage(e: Env, out_dir: str, lines: DataFrame, headers: DataFrame, mode: str,
            run_id: int | None, result) -> StageResult:
    written_lines, written_headers = write_staging(lines, headers, out_dir)
    rid, table = new_run_id(run_id), audit_table(e.spark)
    append_audit(au.audit_entries(written_headers, written_lines, rid, mode), table)
    audit = read_audit(e.spark, table).filter((F.col("run_id") == rid) & (F.col("run_mode") == mode))
    return StageResult(out_dir, written_lines, written_headers, audit,
                       result(written_lines, written_headers))


def _extracted(e: Env, scope_from, scope_to, require_received=True, shipments=None):
    """Written candidates and lines; headers are built from both."""
    cand = materialize(
        ex.receipt_candidates(e.tables, e.masters, e.cfg, scope_from, scope_to, require_received,
                              shipments), "candidates")
    lines = ex.stage_lines(ex.latest_receipt(cand, ex.LINE_FIELDS), e.tables, e.masters, e.cfg)
    return cand, materialize(lines, "extracted-lines")


# ---------------------------------------------------------------------------
# Extract, incremental extract, re-extract


def run_extract(e: Env, scope_from=None, scope_to=None, out_dir=None, run_id=None,
                ranges: list[tuple[int | None, int | None]] | None = None) -> StageResult:
    """Full extract: staging is replaced by the freshly extracted rows. With
    ``ranges``, candidates and lines are extracted range by range. Headers are built
    from all of them at the end, as a receipt may have lines in several ranges."""
    out_dir = out_dir or new_run_dir(e.spark, "extract")
    parts = [_extracted(e, lo, hi) for lo, hi in ranges or [(scope_from, scope_to)]]
    cand, lines = (functools.reduce(DataFrame.unionByName, tables) for tables in zip(*parts))
    headers = ex.stage_headers(cand, lines)
    return finish_stage(e, out_dir, lines, headers, au.EXTRACT, run_id,
                   lambda ln, h: ln.select(*STAGED_LINE_REPORT))


def run_extract_incremental(e: Env, scope_from=None, scope_to=None, out_dir=None,
                            run_id=None) -> StageResult:
    """Append newly eligible lines and headers that are not yet staged."""
    out_dir = out_dir or new_run_dir(e.spark, "extract-incremental")
    cand, lines = _extracted(e, scope_from, scope_to)
    headers = ex.stage_headers(cand, lines)
    new_lines = materialize(append_new(e["stg_lines"], lines, "transaction_id"), "appended-lines")
    new_headers = append_new(e["stg_headers"], headers, "shipment_header_id")
    all_lines = conform(e["stg_lines"], SCHEMAS["stg_lines"]).unionByName(new_lines)
    all_headers = conform(e["stg_headers"], SCHEMAS["stg_headers"]).unionByName(new_headers)
    return finish_stage(e, out_dir, all_lines, all_headers, au.EXTRACT, run_id,
                   lambda ln, h: new_lines.select(*STAGED_LINE_REPORT))


LOADED = ("interfaced", "success")


def flagged_documents(e: Env, scope_from=None, scope_to=None) -> DataFrame:
    """Shipment headers with an in-range staging row flagged RE-PROCESS."""
    flag = F.upper(F.col("process_status")) == "RE-PROCESS"
    ids = []
    for name in ("stg_headers", "stg_lines"):
        t = e[name]
        ids.append(t.filter(in_range(t["scope_id"], scope_from, scope_to) & flag)
                   .select(F.col("shipment_header_id").alias("__doc")))
    return ids[0].unionByName(ids[1]).filter(F.col("__doc").isNotNull()).distinct()


def _in_flagged(df: DataFrame, docs: DataFrame, scope_from, scope_to, keep_loaded: bool) -> tuple:
    """(rows to purge, rows that stay) of one staging table."""
    joined = df.join(docs.withColumn("__flagged", F.lit(True)),
                     df["shipment_header_id"] == docs["__doc"], "left").drop("__doc")
    purge = F.coalesce(F.col("__flagged"), F.lit(False)) & F.coalesce(
        in_range(F.col("scope_id"), scope_from, scope_to), F.lit(False))
    if keep_loaded:
        purge = purge & ~F.coalesce(F.lower(F.col("process_status")).isin(*LOADED), F.lit(False))
    return joined.filter(purge).drop("__flagged"), joined.filter(~purge).drop("__flagged")


def reextract_plan(e: Env, scope_from=None, scope_to=None):
    """(shipments to extract again, purged headers, kept headers, purged
    lines, kept lines). A flag marks its whole document; loaded lines stay
    and are never staged again."""
    docs = flagged_documents(e, scope_from, scope_to)
    ph, kh = _in_flagged(e["stg_headers"], docs, scope_from, scope_to, keep_loaded=False)
    pl, kl = _in_flagged(e["stg_lines"], docs, scope_from, scope_to, keep_loaded=True)
    shipments = pl.filter(F.col("po_line_location_id").isNotNull()).select(
        "po_line_location_id").distinct()
    return shipments, ph, kh, pl, kl


def run_reextract(e: Env, scope_from=None, scope_to=None, out_dir=None, run_id=None) -> StageResult:
    out_dir = out_dir or new_run_dir(e.spark, "reextract")
    shipments, _, kept_headers, _, kept_lines = reextract_plan(e, scope_from, scope_to)
    shipments = materialize(shipments, "reextract-shipments")
    cand, lines = _extracted(e, scope_from, scope_to, require_received=False, shipments=shipments)
    headers = ex.stage_headers(cand, lines)
    new_lines = materialize(append_new(kept_lines, lines, "transaction_id"), "reextracted-lines")
    new_headers = append_new(kept_headers, headers, "shipment_header_id")
    all_lines = conform(kept_lines, SCHEMAS["stg_lines"]).unionByName(new_lines)
    all_headers = conform(kept_headers, SCHEMAS["stg_headers"]).unionByName(new_headers)
    return finish_stage(e, out_dir, all_lines, all_headers, au.REEXTRACT, run_id,
                   lambda ln, h: new_lines.select(*STAGED_LINE_REPORT))


# ---------------------------------------------------------------------------
# Validate, load, reconcile


def run_validate(e: Env, scope_from=None, scope_to=None, out_dir=None, run_id=None,
                 whole_documents: bool = False) -> StageResult:
    out_dir = out_dir or new_run_dir(e.spark, "validate")
    run = run_validation(e, scope_from, scope_to, whole_documents)
    picked = run.lines.select("transaction_id", "shipment_header_id", "header_interface_id",
                              "interface_transaction_id", "error_codes", "process_status",
                              "process_stage")
    picked = materialize(picked, "validated-result")
    return finish_stage(e, out_dir, run.line_staging(), run.header_staging(), au.VALIDATE, run_id,
                   lambda ln, h: picked)


def run_load_stage(e: Env, scope_from=None, scope_to=None, out_dir=None, run_id=None,
                   existing_header_ids: DataFrame | None = None,
                   existing_line_ids: DataFrame | None = None,
                   keep_batches: bool = False) -> StageResult:
    """Write accepted interface rows (lines partitioned by import batch) and
    the staging statuses and batches. With ``keep_batches`` headers loaded earlier
    keep their batch, and only new ones are dealt to batches."""
    out_dir = out_dir or new_run_dir(e.spark, "load")
    run = run_load(e, scope_from, scope_to, existing_header_ids, existing_line_ids, keep_batches)
    accepted = F.col("accepted")
    status_cols = ("accepted", "reject_reason", "process_status")
    write_parquet(run.header_rows.filter(accepted).drop(*status_cols),
                  f"{out_dir}/rcv_headers_interface")
    # By range, so that each import batch is a few files, whatever its size.
    loaded = run.line_rows.filter(accepted).drop(*status_cols).repartitionByRange("group_id", "header_interface_id")
    write_parquet(loaded, f"{out_dir}/rcv_transactions_interface", partition_by=["group_id"])
    result = load_result(run)
    return finish_stage(e, out_dir, run.lines, run.headers, au.PROCESS, run_id, lambda ln, h: result)


def run_reconcile_stage(e: Env, finished_batches=None, out_dir=None, run_id=None) -> StageResult:
    out_dir = out_dir or new_run_dir(e.spark, "reconcile")
    run = run_reconcile(e, finished_batches)
    result = materialize(reconcile_result(run), "reconciled")
    return finish_stage(e, out_dir, run.line_staging(), run.header_staging(), au.PROCESS, run_id,
                   lambda ln, h: result)


# ---------------------------------------------------------------------------
# Entry points of (spark, base)


def extract_receipts(spark: SparkSession, base: str, scope_from: int | None = None,
                     scope_to: int | None = None, run_mode: str | None = None,
                     delete_flag: str | None = None, out_dir: str | None = None,
                     cfg: RunConfig | None = None) -> DataFrame:
    """Full extract; ``run_mode`` and ``delete_flag`` are accepted and ignored."""
    return run_extract(env(spark, base, cfg), scope_from, scope_to, out_dir).result


def extract_receipts_incremental(spark: SparkSession, base: str, scope_from: int | None = None,
                                 scope_to: int | None = None, out_dir: str | None = None,
                                 cfg: RunConfig | None = None) -> DataFrame:
    return run_extract_incremental(env(spark, base, cfg), scope_from, scope_to, out_dir).result


def reextract_receipts(spark: SparkSession, base: str, scope_from: int | None = None,
                       scope_to: int | None = None, out_dir: str | None = None,
                       cfg: RunConfig | None = None) -> DataFrame:
    return run_reextract(env(spark, base, cfg), scope_from, scope_to, out_dir).result


def validate_receipts(spark: SparkSession, base: str, scope_from: int | None = None,
                      scope_to: int | None = None, out_dir: str | None = None,
                      cfg: RunConfig | None = None) -> DataFrame:
    return run_validate(env(spark, base, cfg), scope_from, scope_to, out_dir).result


def load_interface(spark: SparkSession, base: str, scope_from: int | None = None,
                   scope_to: int | None = None, out_dir: str | None = None,
                   cfg: RunConfig | None = None) -> DataFrame:
    return run_load_stage(env(spark, base, cfg), scope_from, scope_to, out_dir).result


def reconcile_imports(spark: SparkSession, base: str, finished_batches: list[int] | None = None,
                      out_dir: str | None = None, cfg: RunConfig | None = None) -> DataFrame:
    return run_reconcile_stage(env(spark, base, cfg), finished_batches, out_dir).result


def reextract_scope(spark: SparkSession, base: str, scope_from: int | None = None,
                    scope_to: int | None = None) -> DataFrame:
    """PO shipments of flagged documents whose lines are not yet loaded."""
    shipments, *_ = reextract_plan(env(spark, base), scope_from, scope_to)
    return shipments


def reextract_purge(spark: SparkSession, base: str, scope_from: int | None = None,
                    scope_to: int | None = None) -> DataFrame:
    """Staging rows the re-extract removes before it appends."""
    _, ph, _, pl, _ = reextract_plan(env(spark, base), scope_from, scope_to)
    return ph.select(F.lit("header").alias("entity"), "shipment_header_id",
                     F.lit(None).cast("bigint").alias("transaction_id"), "ship_to_location_code",
                     "process_status").unionByName(
        pl.select(F.lit("line").alias("entity"), "shipment_header_id", "transaction_id",
                  F.lit(None).cast("string").alias("ship_to_location_code"), "process_status"))


def staging_refresh(spark: SparkSession, base: str, scope_from: int | None = None,
                    scope_to: int | None = None) -> DataFrame:
    """Line staging after a full extract replaced it."""
    run = run_extract(env(spark, base), scope_from, scope_to)
    return run.lines.select("transaction_id", "shipment_header_id", "scope_id", "process_status",
                            "process_stage")


def load_with_rejects(spark: SparkSession, base: str, scope_from: int | None = None,
                      scope_to: int | None = None, out_dir: str | None = None,
                      cfg: RunConfig | None = None) -> DataFrame:
    """Constraint check of every interface row: accepted rows are written as
    ``interfaced``, rejected rows become ``load_error`` with the reason. Both
    interface tables and the staging statuses are written to ``out_dir``."""
    result = run_load_stage(env(spark, base, cfg), scope_from, scope_to, out_dir).result
    return result.select("entity", "interface_id", F.col("reject_reason").isNull().alias("accepted"),
                         "process_status", "reject_reason")


def staging_append_new(spark: SparkSession, base: str, scope_from: int | None = None,
                       scope_to: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Append the extracted lines and headers that are not yet staged and
    return line staging afterwards, each row tagged ``staged`` or ``new``.
    Both staging tables are written to ``out_dir``."""
    e = env(spark, base)
    new_lines = run_extract_incremental(e, scope_from, scope_to, out_dir).result
    cols = ["transaction_id", "shipment_header_id", "process_status"]
    return e["stg_lines"].select(*cols, F.lit("staged").alias("source")).unionByName(
        new_lines.select(*cols, F.lit("new").alias("source")))


# ---------------------------------------------------------------------------
# One entry point for every mode


OK, WARNING, ERROR = 0, 1, 2
OUTCOME_NAMES = {OK: "ok", WARNING: "warning", ERROR: "error"}


def convert(e: Env, mode: str, ranges: list[tuple[int | None, int | None]] | None = None,
            out_dir: str | None = None, finished_batches=None,
            run_id: int | None = None) -> tuple[int, list[StageResult], str | None]:
    """Run the stage named by ``mode`` over each scope range in turn, each
    reading the staging the previous range wrote, so that several ranges give what
    one gives. Returns the run outcome
    (0 ok, 1 warning: rows failed, or no inventory organization, 2 error), the
    finished stages and the message of a failure.

    PROCESS loads rows for the importer and leaves them interfaced. Only the
    batches that ``finished_batches`` names are reconciled, since nothing else
    tells that the importer has run."""
    mode = mode.upper()
    if mode not in (au.EXTRACT, au.REEXTRACT, au.VALIDATE, au.PROCESS):
        raise ValueError(f"unknown mode {mode!r}")
    ranges = ranges or [(None, None)]
    results: list[StageResult] = []
    outcome = OK
    current = e
    rid = new_run_id(run_id)
    try:
        for i, (lo, hi) in enumerate([(None, None)] if mode == au.EXTRACT else ranges):
            sub = f"{out_dir}/range-{i}" if out_dir else None
            if mode == au.EXTRACT:
                r = run_extract(current, None, None, sub, rid, ranges)
            elif mode == au.REEXTRACT:
                r = run_reextract(current, lo, hi, sub, rid)
            elif mode == au.VALIDATE:
                r = run_validate(with_next_ids(current), lo, hi, sub, rid)
            else:
                r = run_load_stage(with_next_ids(current), lo, hi, sub, rid, keep_batches=True)
                if finished_batches:
                    current = current.with_tables(stg_lines=r.lines, stg_headers=r.headers)
                    r = run_reconcile_stage(current, finished_batches,
                                            f"{sub}/reconcile" if sub else None, rid)
            results.append(r)
            current = current.with_tables(stg_lines=r.lines, stg_headers=r.headers)
    except Exception as failure:
        return ERROR, results, f"{type(failure).__name__}: {failure}"
    failed = any(
        row["count"] for r in results
        for row in r.audit.filter(F.col("metric").contains("failed")).collect()
    )
    if failed or e.ctx.warning:
        outcome = WARNING
    return outcome, results, None


def with_next_ids(e: Env) -> Env:
    """The run continues after the highest interface ids and import batches in staging
    and in the interface tables, so that none is ever given out twice."""
    def ids(table: str, header: str, line: str) -> DataFrame:
        return e[table].select(F.col(header).alias("header"), F.col(line).alias("line"), F.col("group_id").alias("batch"))

    used = ids("stg_headers", "header_interface_id", "header_interface_id").withColumn("line", F.lit(None).cast("bigint"))
    used = used.unionByName(ids("stg_lines", "header_interface_id", "interface_transaction_id"))
    rcv = e["target_rcv"]
    of_header = rcv["source_table"] == "RCV_HEADERS_INTERFACE"
    used = used.unionByName(rcv.select(
        F.when(of_header, F.greatest("interface_id", "header_interface_id")).otherwise(rcv["header_interface_id"]).alias("header"),
        F.when(of_header, None).otherwise(rcv["interface_id"]).alias("line"), F.col("group_id").alias("batch")))
    top = used.agg(F.max("header"), F.max("line"), F.max("batch")).first()
    cfg = e.cfg.replace(header_start=1 + (top[0] or 0), line_start=1 + (top[1] or 0), batch_base=1 + (top[2] or 0))
    return Env(e.tables, e.masters, cfg, e._ctx)


def convert_receipts(spark: SparkSession, base: str, mode: str = "VALIDATE",
                     ranges: list[tuple[int | None, int | None]] | None = None,
                     out_dir: str | None = None, cfg: RunConfig | None = None) -> DataFrame:
    """Run one stage by mode and return its audit rows with the outcome. A run
    that fails adds a row with the outcome ``error`` and the failure's message."""
    outcome, results, message = convert(env(spark, base, cfg), mode, ranges, out_dir)
    label = F.lit(OUTCOME_NAMES[outcome])
    out = None
    if message is not None:
        out = spark.range(1).select(
            F.lit(None).cast("bigint").alias("run_id"), F.lit(mode.upper()).alias("run_mode"),
            F.lit("run").alias("entity"), F.lit(message).alias("metric"), F.lit(1).cast("bigint").alias("count"),
            label.alias("outcome"))
    for r in results:
        part = r.audit.withColumn("outcome", label)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out
