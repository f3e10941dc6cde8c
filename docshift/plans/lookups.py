"""Lookup reports: each resolves one kind of staged natural key against the
target masters, over every staged row, so a migration team can see which
keys will fail validation and why (missing, ambiguous or skipped)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.config import RunConfig
from docshift.operators import context as cx
from docshift.operators import lookups as lk
from docshift.operators.masters import TARGET
from docshift.operators.resolve import resolve_unique
from docshift.plans.common import env


def resolve_unique_vendor(spark: SparkSession, base: str) -> DataFrame:
    """The exactly-one rule shown on the staged vendor number, with no
    validity test: one supplier row resolves, none or several fail, a NULL
    vendor skips."""
    e = env(spark, base)
    s = e.masters.target("SUPPLIER")
    r = resolve_unique(e["stg_lines"], s, [(F.col("vendor"), s["code"])],
                       {"vendor_id_r12": s["ref_id"]}, "outcome",
                       broadcast=e.masters.small(TARGET, "SUPPLIER"))
    return r.select("transaction_id", "vendor", "vendor_id_r12", "outcome")


def resolve_vendor(spark: SparkSession, base: str, cfg: RunConfig | None = None) -> DataFrame:
    e = env(spark, base, cfg)
    r = lk.resolve_vendor(e["stg_headers"], e.masters, e.cfg, "vendor_num", "vendor_name",
                          outcome="outcome")
    return r.select("shipment_header_id", "vendor_num", "vendor_id_r12", "outcome")


def resolve_vendor_site(spark: SparkSession, base: str, cfg: RunConfig | None = None,
                        unit_id: int | None = None) -> DataFrame:
    e = env(spark, base, cfg)
    unit = unit_id if unit_id is not None else e.unit_id
    r = lk.resolve_vendor(e["stg_headers"], e.masters, e.cfg, "vendor_num", "vendor_name")
    r = lk.resolve_vendor_site(r, e.masters, e.cfg, unit, "vendor_id_r12", "vendor_site_code",
                               outcome="outcome")
    return r.select("shipment_header_id", "vendor_site_code", "vendor_site_id_r12", "outcome")


def resolve_location(spark: SparkSession, base: str, cfg: RunConfig | None = None) -> DataFrame:
    e = env(spark, base, cfg)
    r = lk.resolve_location(e["stg_lines"], e.masters, e.cfg, "location_code", "location_id_r12",
                            "location_outcome")
    r = lk.resolve_location(r, e.masters, e.cfg, "deliverto", "deliver_to_location_id_r12",
                            "deliver_to_outcome")
    return r.select("transaction_id", "location_id_r12", "location_outcome",
                    "deliver_to_location_id_r12", "deliver_to_outcome")


def resolve_employee(spark: SparkSession, base: str, cfg: RunConfig | None = None) -> DataFrame:
    e = env(spark, base, cfg)
    r = lk.resolve_employee(e["stg_headers"], e.masters, e.cfg, "employee_name", "employee_number",
                            outcome="outcome")
    return r.select("shipment_header_id", "employee_name", "employee_id_r12", "outcome")


def resolve_payment_terms(spark: SparkSession, base: str) -> DataFrame:
    e = env(spark, base)
    r = lk.resolve_payment_terms(e["stg_headers"], e.masters, "payment_terms", outcome="outcome")
    return r.select("shipment_header_id", "payment_terms", "payment_terms_id_r12", "outcome")


def value_map_fallback(spark: SparkSession, base: str, cfg: RunConfig | None = None) -> DataFrame:
    e = env(spark, base, cfg)
    r = lk.value_map_fallback(e["stg_headers"], e.masters, e.cfg, "payment_terms",
                              outcome="outcome")
    return r.select("shipment_header_id", "payment_terms", "payment_terms_id_r12", "outcome")


def resolve_category(spark: SparkSession, base: str, cfg: RunConfig | None = None) -> DataFrame:
    e = env(spark, base, cfg)
    r = lk.resolve_category(e["stg_lines"], e.masters, e.cfg, "category", outcome="outcome")
    return r.select("transaction_id", "category", "category_id_r12", "outcome")


def resolve_uom(spark: SparkSession, base: str, cfg: RunConfig | None = None) -> DataFrame:
    e = env(spark, base, cfg)
    r = lk.resolve_uom(e["stg_lines"], e.masters, e.cfg, "uom", outcome="outcome")
    return r.select("transaction_id", "uom", "uom_r12", "outcome")


def resolve_reason(spark: SparkSession, base: str) -> DataFrame:
    e = env(spark, base)
    r = lk.resolve_reason(e["stg_lines"], e.masters, "reason_name", outcome="outcome")
    return r.select("transaction_id", "reason_name", "reason_id_r12", "outcome")


def resolve_po_header(spark: SparkSession, base: str, cfg: RunConfig | None = None,
                      unit_id: int | None = None) -> DataFrame:
    e = env(spark, base, cfg)
    unit = unit_id if unit_id is not None else e.unit_id
    r = lk.resolve_po_header(e["stg_lines"], e["target_pos"], e.cfg, unit, outcome="outcome")
    return r.select("transaction_id", "po_number", "po_header_id_r12", "outcome")


def resolve_po_distribution(spark: SparkSession, base: str, cfg: RunConfig | None = None,
                            unit_id: int | None = None) -> DataFrame:
    e = env(spark, base, cfg)
    unit = unit_id if unit_id is not None else e.unit_id
    r = lk.resolve_po_header(e["stg_lines"], e["target_pos"], e.cfg, unit)
    r = lk.resolve_po_distribution(r, e["target_pos"], unit, outcome="outcome")
    return r.select("transaction_id", "po_line_id_r12", "po_line_location_id_r12",
                    "po_distribution_id_r12", "outcome")


def already_received(spark: SparkSession, base: str) -> DataFrame:
    """Staged lines (with their stored resolved PO ids) already received in
    the target for the same distribution and legacy shipment line."""
    e = env(spark, base)
    r = lk.already_received(e["stg_lines"], e["target_rcv"])
    return r.select("transaction_id", "shipment_line_id", "already_received")


def link_lines_to_headers(spark: SparkSession, base: str) -> DataFrame:
    e = env(spark, base)
    r = lk.link_lines_to_headers(e["stg_lines"], e["stg_headers"], outcome="outcome")
    return r.select("transaction_id", "shipment_header_id", "header_interface_id", "outcome")


def resolve_operating_unit(spark: SparkSession, base: str, cfg: RunConfig | None = None) -> DataFrame:
    e = env(spark, base, cfg)
    return cx.operating_unit_lookup(e.masters, e.cfg)


def resolve_organization(spark: SparkSession, base: str, cfg: RunConfig | None = None,
                         unit_id: int | None = None) -> DataFrame:
    e = env(spark, base, cfg)
    unit = unit_id if unit_id is not None else e.unit_id
    return cx.organization_lookup(e.masters, e.cfg, unit)


def resolve_user(spark: SparkSession, base: str, cfg: RunConfig | None = None) -> DataFrame:
    e = env(spark, base, cfg)
    return cx.user_lookup(e.masters, e.cfg)


def run_context(spark: SparkSession, base: str, cfg: RunConfig | None = None) -> DataFrame:
    e = env(spark, base, cfg)
    return cx.context_row(e.masters, e.cfg).drop("purchasing_app_id")


def purchasing_period_open(spark: SparkSession, base: str, cfg: RunConfig | None = None) -> DataFrame:
    e = env(spark, base, cfg)
    c = e.ctx
    return cx.purchasing_periods(e.masters, e.cfg, c.ledger_id, c.purchasing_app_id)


def inventory_period_open(spark: SparkSession, base: str, cfg: RunConfig | None = None) -> DataFrame:
    e = env(spark, base, cfg)
    return cx.inventory_periods(e.masters, e.cfg)
