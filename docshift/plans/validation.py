"""Validation: the run shared by the validate stage and its reports.

Order is a real data dependency and is kept: headers are validated first
and get their interface ids, lines are validated against the headers as
they now stand, then failures cascade so a document's picked rows share
one status. Intermediate results are written to the shared folder between
the steps: that cuts the plan (about twenty joins) into stages a lost
executor can recompute cheaply, and it pins the dense ids so every later
reader sees the same numbering.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.config import RunConfig
from docshift.functions.columns import in_range, joined_errors
from docshift.operators import lookups as lk
from docshift.operators.cascade import cascade_header_to_lines, cascade_to_validated
from docshift.operators.frames import conform
from docshift.operators.keys import dense_ids, header_order, line_order
from docshift.operators import remap
from docshift.operators.remap import header_attribute_slots, line_attribute_slots
from docshift.operators.resolve import failed
from docshift.operators.validate import (
    collect_errors as collect, picked_for, validate_headers as vh, validate_lines as vl,
)
from docshift.plans.common import Env, env
from docshift.sources.schemas import SCHEMAS
from docshift.sources.sinks import materialize


def _split(df: DataFrame, cond) -> tuple[DataFrame, DataFrame]:
    c = F.coalesce(cond, F.lit(False))
    return df.filter(c), df.filter(~c)


@dataclasses.dataclass
class ValidationRun:
    headers: DataFrame        # picked headers after validation and cascade
    lines: DataFrame          # picked lines after validation and cascade
    other_headers: DataFrame  # unpicked header staging rows, unchanged
    other_lines: DataFrame    # unpicked line staging rows, unchanged

    def header_staging(self) -> DataFrame:
        h = self.headers.withColumn("error_message", joined_errors(F.col("error_codes")))
        return conform(h, SCHEMAS["stg_headers"]).unionByName(
            conform(self.other_headers, SCHEMAS["stg_headers"]))

    def line_staging(self) -> DataFrame:
        ln = self.lines.withColumn("error_message", joined_errors(F.col("error_codes")))
        return conform(ln, SCHEMAS["stg_lines"]).unionByName(
            conform(self.other_lines, SCHEMAS["stg_lines"]))


def validated_headers(e: Env, scope_from: int | None, scope_to: int | None,
                      ) -> tuple[DataFrame, DataFrame]:
    """(picked headers validated and numbered, unpicked headers)."""
    h = e["stg_headers"]
    picked, others = _split(h, in_range(h["scope_id"], scope_from, scope_to) & picked_for("validate"))
    # Written before numbering: the range partitioning samples its input
    # and then reads it again, which must not repeat the lookups.
    checked = materialize(vh(picked, e), "checked-headers")
    hv = dense_ids(checked, header_order(), e.cfg.header_start, "header_interface_id")
    return materialize(hv, "validated-headers"), others


def numbered_lines(e: Env, scope_from: int | None, scope_to: int | None,
                   ) -> tuple[DataFrame, DataFrame]:
    """(picked lines with new interface ids, unpicked lines). The ids come from rows
    that are written in their order, so the numbered lines need no copy of their own."""
    ln = e["stg_lines"]
    picked, others = _split(ln, in_range(ln["scope_id"], scope_from, scope_to) & picked_for("validate"))
    return dense_ids(picked, line_order(), e.cfg.line_start, "interface_transaction_id"), others


def run_validation(e: Env, scope_from: int | None = None, scope_to: int | None = None,
                   whole_documents: bool = False) -> ValidationRun:
    """Validate the picked rows. With ``whole_documents`` a failed line also fails the
    rows of its document that an earlier run left validated, so that none is loaded."""
    hv, hu = validated_headers(e, scope_from, scope_to)
    headers_now = conform(hv, SCHEMAS["stg_headers"]).unionByName(conform(hu, SCHEMAS["stg_headers"]))
    lp, lu = numbered_lines(e, scope_from, scope_to)
    lv = materialize(vl(lp, headers_now, e), "validated-lines")
    # Failed documents: in-range lines in validation error after the line pass.
    in_scope = in_range(F.col("scope_id"), scope_from, scope_to)
    failed_lines = lv.select("shipment_header_id", "process_status", "scope_id").unionByName(
        lu.select("shipment_header_id", "process_status", "scope_id")).filter(in_scope)
    headers = cascade_to_validated(hv, failed_lines, "line_failed", "line_failed", "error_codes")
    lines = cascade_to_validated(lv, failed_lines, "sibling_failed", "sibling_failed", "error_codes")
    if whole_documents:
        hu = _fail_earlier(hu, failed_lines, "line_failed", scope_from, scope_to)
        lu = _fail_earlier(lu, failed_lines, "sibling_failed", scope_from, scope_to)
    return ValidationRun(headers, lines, hu, lu)


def _fail_earlier(rows: DataFrame, failed_lines: DataFrame, code: str, scope_from, scope_to) -> DataFrame:
    """Rows validated by an earlier run, failed where their document has a failed line."""
    hit, others = _split(rows, in_range(F.col("scope_id"), scope_from, scope_to) & picked_for("load"))
    spread = cascade_to_validated(hit.withColumn("process_status", F.lit("validated")), failed_lines, code)
    message = F.when(F.col(code), F.lit(code)).otherwise(F.col("error_message"))
    return spread.withColumn("error_message", message).drop(code).unionByName(others)


# ---------------------------------------------------------------------------
# Reports


def select_by_status(spark: SparkSession, base: str, scope_from: int | None = None,
                     scope_to: int | None = None) -> DataFrame:
    """The staging rows each stage works on, one row per row and purpose."""
    e = env(spark, base)

    def picks(df: DataFrame, entity: str, txn) -> DataFrame:
        df = df.filter(in_range(df["scope_id"], scope_from, scope_to))
        parts = [
            df.filter(picked_for(p)).select(
                F.lit(entity).alias("entity"), "shipment_header_id", txn.alias("transaction_id"),
                "process_status", F.lit(p).alias("purpose"))
            for p in ("validate", "load")
        ]
        return parts[0].unionByName(parts[1])

    return picks(e["stg_headers"], "header", F.lit(None).cast("bigint")).unionByName(
        picks(e["stg_lines"], "line", F.col("transaction_id")))


def collect_errors(spark: SparkSession, base: str, cfg: RunConfig | None = None) -> DataFrame:
    """Three line rules run together (vendor, unit of measure, reason); all
    failures are kept in rule order."""
    e = env(spark, base, cfg)
    x = lk.resolve_vendor(e["stg_lines"], e.masters, e.cfg, "vendor", "vendor_name")
    x = lk.resolve_uom(x, e.masters, e.cfg, "uom")
    x = lk.resolve_reason(x, e.masters, "reason_name")
    x = collect(x, [("vendor", failed(F.col("vendor_outcome"))),
                    ("uom", failed(F.col("uom_outcome"))),
                    ("reason", failed(F.col("reason_outcome")))])
    return x.select("transaction_id", "error_codes", "process_status")


def staging_write_back(spark: SparkSession, base: str, cfg: RunConfig | None = None) -> DataFrame:
    """Line staging with status and error text replaced by the rule results
    of :func:`collect_errors`, keyed by transaction id; other rows and
    columns stay as stored, and no row is inserted."""
    from docshift.sources.staging import write_back

    updates = collect_errors(spark, base, cfg).withColumn(
        "error_message", joined_errors(F.col("error_codes"))).drop("error_codes")
    staged = env(spark, base, cfg)["stg_lines"]
    out = write_back(staged, updates, ["transaction_id"], ["process_status", "error_message"])
    return out.select("transaction_id", "process_status", "error_message")


def validate_headers(spark: SparkSession, base: str, scope_from: int | None = None,
                     scope_to: int | None = None, cfg: RunConfig | None = None) -> DataFrame:
    e = env(spark, base, cfg)
    h = e["stg_headers"]
    picked = h.filter(in_range(h["scope_id"], scope_from, scope_to) & picked_for("validate"))
    return vh(picked, e).select(
        "shipment_header_id", "ship_to_location_code", "vendor_id_r12", "vendor_site_id_r12",
        "ship_to_location_id_r12", "employee_id_r12", "payment_terms_id_r12", "org_id_r12",
        "ship_to_organization_id_r12", "created_by", "error_codes", "process_status",
        "process_stage")


def validate_lines(spark: SparkSession, base: str, scope_from: int | None = None,
                   scope_to: int | None = None, cfg: RunConfig | None = None) -> DataFrame:
    """Line rules against the headers as validated. Numbering is a step of the whole
    run, so headers and lines keep the interface ids that they have."""
    e = env(spark, base, cfg)
    h = e["stg_headers"]
    picked, others = _split(h, in_range(h["scope_id"], scope_from, scope_to) & picked_for("validate"))
    checked = materialize(vh(picked, e), "checked-headers")
    headers_now = conform(checked, SCHEMAS["stg_headers"]).unionByName(conform(others, SCHEMAS["stg_headers"]))
    ln = e["stg_lines"]
    picked = ln.filter(in_range(ln["scope_id"], scope_from, scope_to) & picked_for("validate"))
    return vl(picked, headers_now, e).select(
        "transaction_id", "header_interface_id", "txn_vendor_id_r12", "category_id_r12",
        "location_id_r12", "deliver_to_location_id_r12", "po_header_id_r12",
        "po_distribution_id_r12", "reason_id_r12", "uom_r12", "org_id_r12", "user_id_r12",
        "error_codes", "process_status", "process_stage")


def assign_interface_ids(spark: SparkSession, base: str, scope_from: int | None = None,
                         scope_to: int | None = None, header_start: int = 1,
                         line_start: int = 1) -> DataFrame:
    """Dense new interface ids for the rows a validation run processes."""
    e = env(spark, base)
    h, ln = e["stg_headers"], e["stg_lines"]
    hp = h.filter(in_range(h["scope_id"], scope_from, scope_to) & picked_for("validate"))
    lp = ln.filter(in_range(ln["scope_id"], scope_from, scope_to) & picked_for("validate"))
    hi = dense_ids(hp, header_order(), header_start, "interface_id").select(
        F.lit("header").alias("entity"), "shipment_header_id",
        F.lit(None).cast("bigint").alias("transaction_id"), "ship_to_location_code", "interface_id")
    li = dense_ids(lp, line_order(), line_start, "interface_id").select(
        F.lit("line").alias("entity"), "shipment_header_id", "transaction_id",
        F.lit(None).cast("string").alias("ship_to_location_code"), "interface_id")
    return hi.unionByName(li)


def default_organization(spark: SparkSession, base: str, cfg: RunConfig | None = None) -> DataFrame:
    """Header ship-to organizations replaced by the run's inventory organization."""
    e = env(spark, base, cfg)
    out = remap.default_organization(e["stg_headers"], e.ctx.inventory_org_id)
    return out.select("shipment_header_id", "ship_to_location_code", "ship_to_organization_id",
                      "ship_to_organization_id_r12")


def remap_header_attributes(spark: SparkSession, base: str) -> DataFrame:
    h = header_attribute_slots(env(spark, base)["stg_headers"])
    return h.select("shipment_header_id", "ship_to_location_code",
                    *[f"attribute{i}_r12" for i in range(1, 12)])


def remap_line_attributes(spark: SparkSession, base: str) -> DataFrame:
    ln = line_attribute_slots(env(spark, base)["stg_lines"])
    return ln.select("transaction_id", *[f"attribute{i}_r12_txn" for i in range(1, 15)])


def cascade_header_to_lines_report(spark: SparkSession, base: str) -> DataFrame:
    """Lines whose receipt header is in validation error, as stored."""
    e = env(spark, base)
    return cascade_header_to_lines(e["stg_lines"], e["stg_headers"]).select(
        "transaction_id", "shipment_header_id", "header_failed")


def _failed_in_range(e: Env, scope_from, scope_to) -> DataFrame:
    ln = e["stg_lines"]
    return ln.filter(in_range(ln["scope_id"], scope_from, scope_to))


def cascade_lines_to_header(spark: SparkSession, base: str, scope_from: int | None = None,
                            scope_to: int | None = None) -> DataFrame:
    """Validated headers that have a failed line in range fail."""
    e = env(spark, base)
    out = cascade_to_validated(e["stg_headers"], _failed_in_range(e, scope_from, scope_to),
                               "line_failed")
    return out.select("shipment_header_id", "ship_to_location_code", "process_status",
                      "line_failed")


def cascade_to_siblings(spark: SparkSession, base: str, scope_from: int | None = None,
                        scope_to: int | None = None) -> DataFrame:
    """Validated lines sharing a header with a failed line fail."""
    e = env(spark, base)
    out = cascade_to_validated(e["stg_lines"], _failed_in_range(e, scope_from, scope_to),
                               "sibling_failed")
    return out.select("transaction_id", "shipment_header_id", "process_status", "sibling_failed")



def validation_error_summary(spark: SparkSession, base: str, scope_from: int | None = None,
                             scope_to: int | None = None,
                             cfg: RunConfig | None = None) -> DataFrame:
    """Failed rows and blocked documents per entity and error code after a
    validation run: the size of each master-data fix a migration team has
    to make before the next run. Exploded codes are counted with a grouped
    aggregate that combines map-side."""
    run = run_validation(env(spark, base, cfg), scope_from, scope_to)
    codes = run.headers.select(
        F.lit("header").alias("entity"), "shipment_header_id",
        F.explode("error_codes").alias("error_code")).unionByName(
        run.lines.select(F.lit("line").alias("entity"), "shipment_header_id",
                         F.explode("error_codes").alias("error_code")))
    return codes.groupBy("entity", "error_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("shipment_header_id").alias("documents"))


# Codes that only spread another row's failure across a document.
CASCADE_CODES = ("header_failed", "line_failed", "sibling_failed")


def blocked_documents_by_rule(spark: SparkSession, base: str, scope_from: int | None = None,
                              scope_to: int | None = None,
                              cfg: RunConfig | None = None) -> DataFrame:
    """Receipt documents that one rule alone blocks after a validation run,
    counted per rule: fixing that rule's master data releases them. The
    per-document set holds at most one entry per rule, so a document with
    very many lines still aggregates to a handful of codes map-side."""
    run = run_validation(env(spark, base, cfg), scope_from, scope_to)
    codes = run.headers.select("shipment_header_id", F.explode("error_codes").alias("code")) \
        .unionByName(run.lines.select("shipment_header_id",
                                      F.explode("error_codes").alias("code")))
    own = codes.filter(~F.col("code").isin(*CASCADE_CODES))
    per_doc = own.groupBy("shipment_header_id").agg(F.collect_set("code").alias("codes"))
    single = per_doc.filter(F.size("codes") == 1).select(F.col("codes")[0].alias("error_code"))
    return single.groupBy("error_code").agg(F.count(F.lit(1)).alias("documents"))
