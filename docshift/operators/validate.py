"""Validation of staged receipt headers and lines.

Every rule runs on every row; failures are collected in rule order into an
array instead of stopping at the first. Each rule is one join against an
aggregated master (or a literal for the run-wide period checks), so a
validation run is a handful of broadcast joins plus shuffles only for the
fact-sized PO master, the existing receipts and the header link.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshift.functions.columns import error_list, status_from_errors, status_is
from docshift.operators import lookups as lk
from docshift.operators.remap import default_organization, header_attribute_slots, line_attribute_slots
from docshift.operators.resolve import failed

VALIDATE_STATUSES = ("new", "validation error", "import error")
LOAD_STATUSES = ("validated",)
VALIDATION_STAGE = "Validation"

HEADER_RULES = ["purchasing_period", "inventory_period", "vendor", "vendor_site",
                "ship_to_location", "employee", "payment_terms"]
LINE_RULES = ["header_failed", "purchasing_period", "inventory_period", "vendor", "vendor_site",
              "category", "location", "deliver_to", "employee", "po_number", "po_distribution",
              "reason", "uom", "already_received", "header_link"]


def picked_for(purpose: str) -> Column:
    """Rows a stage works on, status compared ignoring case, untrimmed."""
    statuses = VALIDATE_STATUSES if purpose == "validate" else LOAD_STATUSES
    return F.coalesce(status_is(F.col("process_status"), *statuses), F.lit(False))


def select_by_status(df: DataFrame, purpose: str) -> DataFrame:
    return df.filter(picked_for(purpose))


def collect_errors(df: DataFrame, rules: list[tuple[str, Column]],
                   errors: str = "error_codes") -> DataFrame:
    """Error codes of all failed rules in order, and the resulting status."""
    return df.withColumn(errors, error_list(*rules)).withColumn(
        "process_status", status_from_errors(F.col(errors))
    )


def validate_headers(headers: DataFrame, e) -> DataFrame:
    """Resolve the header keys, collect failures, stamp unit and creator."""
    cfg, m, ctx = e.cfg, e.masters, e.ctx
    h = lk.resolve_vendor(headers, m, cfg, "vendor_num", "vendor_name")
    h = lk.resolve_vendor_site(h, m, cfg, ctx.unit_id, "vendor_id_r12", "vendor_site_code")
    h = lk.resolve_location(h, m, cfg, "ship_to_location_code", "ship_to_location_id_r12",
                            "ship_to_location_outcome")
    h = lk.resolve_employee(h, m, cfg, "employee_name", "employee_number")
    h = lk.value_map_fallback(h, m, cfg, "payment_terms")
    rules = [
        ("purchasing_period", F.lit(not ctx.purchasing_open)),
        ("inventory_period", F.lit(not ctx.inventory_open)),
        ("vendor", failed(F.col("vendor_outcome"))),
        ("vendor_site", failed(F.col("vendor_site_outcome"))),
        ("ship_to_location", failed(F.col("ship_to_location_outcome"))),
        ("employee", failed(F.col("employee_outcome"))),
        ("payment_terms", failed(F.col("payment_terms_outcome"))),
    ]
    h = collect_errors(h, rules)
    h = default_organization(h, ctx.inventory_org_id)
    h = header_attribute_slots(h)
    return h.withColumns(
        {
            "org_id_r12": F.lit(ctx.unit_id).cast("bigint"),
            "created_by": F.lit(ctx.user_id).cast("bigint"),
            "process_stage": F.lit(VALIDATION_STAGE),
        }
    ).drop("vendor_outcome", "vendor_site_outcome", "ship_to_location_outcome", "employee_outcome",
           "payment_terms_outcome")


def validate_lines(lines: DataFrame, headers: DataFrame, e, header_failed: str = "header_failed",
                   ) -> DataFrame:
    """Resolve the line keys against masters, POs and existing receipts.

    ``headers`` is the whole header staging as it stands after the header
    pass (for the header-failed rule and the header link).
    """
    from docshift.operators.cascade import cascade_header_to_lines

    cfg, m, ctx = e.cfg, e.masters, e.ctx
    x = cascade_header_to_lines(lines, headers, out=header_failed)
    x = lk.resolve_vendor(x, m, cfg, "vendor", "vendor_name", out="txn_vendor_id_r12")
    x = lk.resolve_vendor_site(x, m, cfg, ctx.unit_id, "txn_vendor_id_r12", "vendor_site_code",
                               out="txn_vendor_site_id_r12")
    x = lk.resolve_category(x, m, cfg, "category")
    x = lk.resolve_location(x, m, cfg, "location_code", "location_id_r12", "location_outcome")
    x = lk.resolve_location(x, m, cfg, "deliverto", "deliver_to_location_id_r12",
                            "deliver_to_outcome")
    x = lk.resolve_employee(x, m, cfg, "employee_name", "employee_number")
    x = lk.resolve_po_header(x, e["target_pos"], cfg, ctx.unit_id)
    x = lk.resolve_po_distribution(x, e["target_pos"], ctx.unit_id)
    x = lk.resolve_reason(x, m, "reason_name")
    x = lk.resolve_uom(x, m, cfg, "uom")
    x = lk.already_received(x, e["target_rcv"])
    x = lk.link_lines_to_headers(x, headers)
    rules = [
        ("header_failed", F.col(header_failed)),
        ("purchasing_period", F.lit(not ctx.purchasing_open)),
        ("inventory_period", F.lit(not ctx.inventory_open)),
        ("vendor", failed(F.col("vendor_outcome"))),
        ("vendor_site", failed(F.col("vendor_site_outcome"))),
        ("category", failed(F.col("category_outcome"))),
        ("location", failed(F.col("location_outcome"))),
        ("deliver_to", failed(F.col("deliver_to_outcome"))),
        ("employee", failed(F.col("employee_outcome"))),
        ("po_number", failed(F.col("po_number_outcome"))),
        ("po_distribution", failed(F.col("po_distribution_outcome"))),
        ("reason", failed(F.col("reason_outcome"))),
        ("uom", failed(F.col("uom_outcome"))),
        ("already_received", F.col("already_received")),
        ("header_link", F.col("header_link_outcome") != "resolved"),
    ]
    x = collect_errors(x, rules)
    x = line_attribute_slots(x)
    return x.withColumns(
        {
            "org_id_r12": F.lit(ctx.unit_id).cast("bigint"),
            "user_id_r12": F.lit(ctx.user_id).cast("bigint"),
            "process_stage": F.lit(VALIDATION_STAGE),
        }
    ).drop("vendor_outcome", "vendor_site_outcome", "category_outcome", "location_outcome",
           "deliver_to_outcome", "employee_outcome", "po_number_outcome",
           "po_distribution_outcome", "reason_outcome", "uom_outcome", "already_received",
           "header_link_outcome", header_failed)
