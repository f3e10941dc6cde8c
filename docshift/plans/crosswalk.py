"""Legacy ids and the target ids that stand for them, for the systems around purchasing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.config import RunConfig
from docshift.operators import lookups as lk
from docshift.operators.resolve import AMBIGUOUS, MISSING, RESOLVED
from docshift.plans.common import Env, env
from docshift.sources.sinks import materialize, new_run_dir, write_parquet


def _per_legacy_id(rows: DataFrame, entity: str) -> DataFrame:
    """One row per ``legacy_id`` of rows with the result of their lookup (``id``,
    ``outcome``): resolved if all hits are one target id."""
    found = rows.groupBy("legacy_id").agg(
        F.min("id").alias("least"), F.max("id").alias("most"),
        F.max(F.coalesce(F.col("outcome") == AMBIGUOUS, F.lit(False))).alias("unclear"))
    one = F.col("least") == F.col("most")
    return found.select(
        F.lit(entity).alias("entity"), "legacy_id", F.when(one, F.col("least")).alias("target_id"),
        F.when(one, RESOLVED).when(F.col("least").isNotNull() | F.col("unclear"), AMBIGUOUS).otherwise(MISSING)
        .alias("outcome"))


def _masters(e: Env) -> DataFrame:
    """Legacy master data, each version looked up as validation looks up staged rows."""
    m, cfg = e.masters, e.cfg

    def versions(kind: str, field: str) -> DataFrame:
        return m.legacy(kind).filter("ref_id IS NOT NULL").select(F.col("ref_id").alias("legacy_id"), "parent_id",
                                                                 F.col(field).alias("key"))

    vendors = materialize(_per_legacy_id(lk.resolve_vendor(
        versions("VENDOR", "code"), m, cfg, "key", "key", "id", "outcome"), "vendor"), "vendor-ids")
    sites = versions("VENDOR_SITE", "code").join(vendors.select(
        F.col("legacy_id").alias("parent_id"), F.col("target_id").alias("vendor")), "parent_id", "left")
    found = {
        "vendor_site": lk.resolve_vendor_site(sites, m, cfg, e.unit_id, "vendor", "key", "id", "outcome"),
        "location": lk.resolve_location(versions("LOCATION", "code"), m, cfg, "key", "id", "outcome"),
        "employee": lk.resolve_employee(versions("PERSON", "name"), m, cfg, "key", "key", "id", "outcome"),
        "payment_terms": lk.value_map_fallback(versions("TERMS", "name"), m, cfg, "key", "id", "outcome"),
        "category": lk.resolve_category(versions("CATEGORY", "code"), m, cfg, "key", "id", "outcome"),
        "reason": lk.resolve_reason(versions("REASON", "name"), m, "key", "id", "outcome"),
    }
    out = vendors
    for entity, rows in found.items():
        out = out.unionByName(_per_legacy_id(rows, entity))
    return out


def _purchase_orders(e: Env) -> DataFrame:
    """Converted purchase orders and their legacy distributions."""
    orders = e["po_conv_headers"].filter("po_header_id_11i IS NOT NULL").select(
        F.col("po_header_id_11i").alias("legacy_id"), "po_number")
    lines = e["po_conv_lines"].select(
        F.col("line_location_id_11i").alias("line_location_id"), "po_number", F.col("line_num").alias("po_line_num"),
        "shipment_num")
    dists = e["legacy_dists"].filter("po_distribution_id IS NOT NULL").select(
        F.col("po_distribution_id").alias("legacy_id"), "line_location_id",
        F.col("distribution_num").alias("po_distribution_num")).join(lines, "line_location_id", "left")
    placed = lk.resolve_po_header(dists, e["target_pos"], e.cfg, e.unit_id)
    placed = lk.resolve_po_distribution(placed, e["target_pos"], e.unit_id, outcome="outcome")
    return _per_legacy_id(lk.resolve_po_header(orders, e["target_pos"], e.cfg, e.unit_id, out="id", outcome="outcome"),
                          "po_header").unionByName(_per_legacy_id(
        placed.select("legacy_id", F.col("po_distribution_id_r12").alias("id"), "outcome"), "po_distribution"))


def _receipt_lines(e: Env) -> DataFrame:
    """Legacy receipt lines and the receipts that arrived for them."""
    arrived = e.tables.where("target_rcv", F.col("source_table") == "RCV_TRANSACTIONS").select(
        F.col("interface_source_line_id").alias("legacy_id"), F.col("interface_id").alias("id"))
    lines = e["ship_lines"].filter("shipment_line_id IS NOT NULL").select(F.col("shipment_line_id").alias("legacy_id"))
    return _per_legacy_id(lines.join(arrived, "legacy_id", "left").withColumn(
        "outcome", F.lit(None).cast("string")), "receipt_line")


def id_crosswalk(spark: SparkSession, base: str, out_dir: str | None = None, cfg: RunConfig | None = None) -> DataFrame:
    """Every legacy id of master data, purchase orders and receipt lines with its target
    id, written to ``out_dir``. An id without one clear target has none, and ``outcome``
    tells whether it is missing or ambiguous there."""
    e = env(spark, base, cfg)
    rows = _masters(e).unionByName(_purchase_orders(e)).unionByName(_receipt_lines(e))
    return write_parquet(rows, out_dir or new_run_dir(spark, "crosswalk"), partition_by=["entity"]).select(
        "entity", "legacy_id", "target_id", "outcome")
