"""Reports around a cut-over: what extraction leaves out and why, which master data is
missing, and whether everything arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docshift.config import RunConfig
from docshift.functions.columns import in_range
from docshift.operators import extract as ex
from docshift.operators import lookups as lk
from docshift.operators import losses
from docshift.operators.context import as_of_day
from docshift.operators.resolve import failed
from docshift.operators.validate import picked_for
from docshift.plans.common import Env, env, staged_line_keys
from docshift.sources.sinks import materialize, new_run_dir
from docshift.sources.staging import write_staging


def unmigrated_shipments(spark: SparkSession, base: str, scope_from: int | None = None,
                         scope_to: int | None = None, cfg: RunConfig | None = None) -> DataFrame:
    """Every open converted PO shipment that extraction leaves out, with the first
    condition that its receipts fail. Together with the staged lines these rows cover
    each open shipment once."""
    e = env(spark, base, cfg)
    pushed = (in_range(F.col("scope_id"), scope_from, scope_to) & (F.col("cancel_flag") == "N")
              & (F.col("process_status") == "SUCCESS"))
    shipments = ex.open_po_shipments(e.tables.where("po_conv_lines", pushed), scope_from, scope_to)
    receives = e.tables.where("receipt_txns", F.col("transaction_type") == ex.RECEIVE).select(
        "transaction_id", "shipment_header_id", "shipment_line_id", "po_header_id", "po_line_id",
        "po_line_location_id", "vendor_id", "vendor_site_id", "employee_id")
    furthest = losses.furthest_receipts(shipments, receives, e["ship_headers"], e["ship_lines"], e["po_conv_headers"],
                                        e.masters, e.cfg)
    return losses.loss_reasons(shipments, furthest, e["po_conv_headers"]).select(
        "line_location_id_11i", "scope_id", "open_quantity", "receipts", "reason")


def migration_completeness(spark: SparkSession, base: str, cfg: RunConfig | None = None) -> DataFrame:
    """Receipts that should migrate against those that arrived, per legacy receipt line.

    Both sides and the staged statuses become rows of one table that is added up per
    line, so each side is read and shuffled once and neither can hide the other's rows.
    """
    e = env(spark, base, cfg)
    none = F.lit(None)

    def counted(rows: DataFrame, key: str, expected: int, arrived: int, quantity: Column, status: Column) -> DataFrame:
        return rows.filter(F.col(key).isNotNull()).select(
            F.col(key).alias("shipment_line_id"), F.lit(expected).cast("bigint").alias("expected"),
            F.lit(arrived).cast("bigint").alias("arrived"), quantity.cast("decimal(28,10)").alias("receipt_quantity"),
            status.cast("string").alias("status"))

    arrived = e.tables.where("target_rcv", F.col("source_table") == "RCV_TRANSACTIONS")
    rows = counted(staged_line_keys(e), "shipment_line_id", 1, 0, F.col("receipt_quantity"), none).unionByName(
        counted(arrived, "interface_source_line_id", 0, 1, none, none)).unionByName(
        counted(e["stg_lines"], "shipment_line_id", 0, 0, none, F.lower("process_status")))
    sums = rows.groupBy("shipment_line_id").agg(
        F.sum("expected").alias("expected"), F.sum("arrived").alias("arrived"),
        F.sum("receipt_quantity").cast("decimal(38,10)").alias("receipt_quantity"),
        F.sort_array(F.collect_set("status")).alias("staged_statuses")).filter("expected + arrived > 0")
    outcome = (F.when(F.col("expected") == 0, "unexpected").when(F.col("expected") == F.col("arrived"), "complete")
               .when(F.col("expected") > F.col("arrived"), "missing").otherwise("surplus"))
    return sums.select("shipment_line_id", "expected", "arrived", "receipt_quantity", outcome.alias("outcome"),
                       "staged_statuses")


def _resolved_values(values: DataFrame, master: str, e: Env) -> DataFrame:
    """``values`` of one master (parent_value, key_value) with their outcome, by the
    rule that validation applies to them."""
    m, cfg, unit = e.masters, e.cfg, e.unit_id
    if master == "vendor":
        return lk.resolve_vendor(values, m, cfg, "key_value", "key_value", "id", "outcome")
    if master == "vendor_site":
        vendors = lk.resolve_vendor(values, m, cfg, "parent_value", "parent_value", "vendor_id", "vendor_outcome")
        return lk.resolve_vendor_site(vendors, m, cfg, unit, "vendor_id", "key_value", "id", "outcome")
    if master == "location":
        return lk.resolve_location(values, m, cfg, "key_value", "id", "outcome")
    if master == "employee":
        return lk.resolve_employee(values, m, cfg, "key_value", "key_value", "id", "outcome")
    if master == "payment_terms":
        return lk.value_map_fallback(values, m, cfg, "key_value", "id", "outcome")
    if master == "category":
        return lk.resolve_category(values, m, cfg, "key_value", "id", "outcome")
    if master == "uom":
        return lk.resolve_uom(values, m, cfg, "key_value", "id", "outcome")
    if master == "reason":
        return lk.resolve_reason(values, m, "key_value", "id", "outcome")
    return lk.resolve_po_header(values, e["target_pos"], cfg, unit, "key_value", "id", "outcome")


# Master, staged column, and the columns that must be filled for the lookup to take place.
HEADER_KEYS = [("vendor", "vendor_num", ["vendor_name"]), ("vendor_site", "vendor_site_code", ["vendor_name"]),
               ("location", "ship_to_location_code", []), ("employee", "employee_name", ["employee_number"]),
               ("payment_terms", "payment_terms", [])]
LINE_KEYS = [("vendor", "vendor", ["vendor_name"]), ("vendor_site", "vendor_site_code", ["vendor_name"]),
             ("location", "location_code", []), ("location", "deliverto", []),
             ("employee", "employee_name", ["employee_number"]), ("category", "category", []), ("uom", "uom", []),
             ("reason", "reason_name", []), ("purchase_order", "po_number", [])]


def _uses(rows: DataFrame, keys: list, vendor: str) -> DataFrame:
    """(master, parent_value, key_value, document) of every value that rows look up."""
    entries = []
    for master, column, guards in keys:
        parent = F.col(vendor) if master == "vendor_site" else F.lit(None).cast("string")
        looked_up = F.col(column).isNotNull()
        for guard in [*guards, *([vendor] if master == "vendor_site" else [])]:
            looked_up = looked_up & F.col(guard).isNotNull()
        entries.append(F.when(looked_up, F.struct(F.lit(master).alias("master"), parent.alias("parent_value"),
                                                  F.col(column).alias("key_value"))))
    return rows.select(F.inline(F.array_compact(F.array(*entries))), F.col("shipment_header_id").alias("document"))


def master_data_gaps(spark: SparkSession, base: str, scope_from: int | None = None, scope_to: int | None = None,
                     cfg: RunConfig | None = None) -> DataFrame:
    """Every staged code or name that the target can't resolve, with the number of
    receipt documents waiting for it.

    The staged values are reduced to a dictionary of distinct ones. Each is looked up
    once, however many rows hold it, and the gaps are joined back to the documents.
    """
    e = env(spark, base, cfg)

    def picked(name: str) -> DataFrame:
        return e[name].filter(in_range(F.col("scope_id"), scope_from, scope_to) & picked_for("validate"))

    uses = materialize(_uses(picked("stg_headers"), HEADER_KEYS, "vendor_num").unionByName(
        _uses(picked("stg_lines"), LINE_KEYS, "vendor")).distinct(), "looked-up-values")
    values = materialize(uses.select("master", "parent_value", "key_value").distinct(), "distinct-values")
    gaps = None
    for master in dict.fromkeys(k[0] for k in HEADER_KEYS + LINE_KEYS):
        found = _resolved_values(values.filter(F.col("master") == master), master, e)
        part = found.filter(failed(F.col("outcome"))).select("master", "parent_value", "key_value", "outcome")
        gaps = part if gaps is None else gaps.unionByName(part)
    gaps = gaps.select(*[F.col(c).alias(f"gap_{c}") for c in gaps.columns])
    joined = uses.join(gaps, (F.col("master") == F.col("gap_master")) & (F.col("key_value") == F.col("gap_key_value"))
                       & F.col("parent_value").eqNullSafe(F.col("gap_parent_value")))
    return joined.groupBy("master", "parent_value", "key_value", F.col("gap_outcome").alias("outcome")).agg(
        F.count("document").alias("documents"))


# ---------------------------------------------------------------------------
# Changes since staging, and what finance must record


def flag_stale_receipts(spark: SparkSession, base: str, scope_from: int | None = None, scope_to: int | None = None,
                        out_dir: str | None = None, cfg: RunConfig | None = None) -> DataFrame:
    """Staged receipts against what extraction would stage now: ``closed``, replaced by
    an ``other_receipt``, of another ``quantity``, or ``current``.

    Changed lines that are not loaded yet get the status ``RE-PROCESS`` in a new version
    of staging, so that the next re-extraction takes them. Loaded ones are only reported,
    since they must not load twice.
    """
    e = env(spark, base, cfg)
    cand = ex.receipt_candidates(e.tables, e.masters, e.cfg, require_received=False, scalar_lookups=False)
    now = ex.stage_lines(ex.latest_receipt(cand, ex.NARROW_FIELDS), e.tables, e.masters, e.cfg, full=False).select(
        F.col("po_line_location_id").alias("__shipment"), F.col("transaction_id").alias("current_transaction_id"),
        F.col("receipt_quantity").alias("current_quantity"))
    ln = e["stg_lines"]
    inside = F.coalesce(in_range(ln["scope_id"], scope_from, scope_to), F.lit(False))
    joined = ln.filter(inside).join(now, ln["po_line_location_id"] == now["__shipment"], "left")
    outcome = (F.when(F.col("__shipment").isNull(), "closed")
               .when(~F.col("transaction_id").eqNullSafe(F.col("current_transaction_id")), "other_receipt")
               .when(~F.col("receipt_quantity").eqNullSafe(F.col("current_quantity")), "quantity").otherwise("current"))
    loaded = F.coalesce(F.lower("process_status").isin("interfaced", "success"), F.lit(False))
    checked = materialize(joined.withColumn("outcome", outcome).withColumn(
        "flagged", (F.col("outcome") != "current") & ~loaded), "checked-receipts")
    status = F.when(F.col("flagged"), "RE-PROCESS").otherwise(F.col("process_status"))
    lines = checked.withColumn("process_status", status).select(*ln.columns).unionByName(ln.filter(~inside))
    write_staging(lines, e["stg_headers"], out_dir or new_run_dir(spark, "flagged"))
    return checked.select("transaction_id", "shipment_header_id", "po_line_location_id", "outcome",
                          "current_transaction_id", "current_quantity", "flagged")


def unbilled_receipt_aging(spark: SparkSession, base: str, cfg: RunConfig | None = None) -> DataFrame:
    """Received but not invoiced quantity per receipt, with its age.

    What a PO shipment was billed pays for its receipts in order of their date. The
    order is added up in two steps, over days and within each day, so that a shipment
    with very many receipts is spread over several tasks.
    """
    e = env(spark, base, cfg)
    kind = F.upper("transaction_type")
    txns = e["receipt_txns"].filter(kind.isin("RECEIVE", "CORRECT", "RETURN TO VENDOR")).select(
        "transaction_id", "po_line_location_id", "shipment_line_id", "transaction_date", "quantity",
        kind.alias("kind")).dropDuplicates(["transaction_id"])
    po = e["po_conv_lines"].select(
        F.col("line_location_id_11i").alias("po_line_location_id"), "scope_id",
        F.greatest(F.coalesce("quantity_billed", F.lit(0)), F.lit(0)).cast("decimal(28,10)").alias("billed"))
    net = F.sum(F.when(F.col("kind") == "RETURN TO VENDOR", -F.col("quantity")).otherwise(F.col("quantity")))
    receipts = txns.groupBy("po_line_location_id", "shipment_line_id").agg(
        F.min(F.when(F.col("kind") == "RECEIVE", F.col("transaction_date"))).alias("receipt_date"),
        F.greatest(net, F.lit(0)).cast("decimal(38,10)").alias("net_quantity")).filter("receipt_date IS NOT NULL")
    receipts = materialize(receipts.join(po, "po_line_location_id").withColumn("day", F.to_date("receipt_date")),
                           "receipts")

    shipment = Window.partitionBy("po_line_location_id")
    days = receipts.groupBy("po_line_location_id", "day").agg(F.sum("net_quantity").alias("of_day"))
    earlier = days.select("po_line_location_id", "day", F.coalesce(F.sum("of_day").over(
        shipment.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    same_day = Window.partitionBy("po_line_location_id", "day").orderBy("receipt_date", "shipment_line_id")
    before = F.col("earlier") + F.coalesce(
        F.sum("net_quantity").over(same_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    paid = F.greatest(F.col("billed") - before, F.lit(0))
    aged = receipts.join(earlier, ["po_line_location_id", "day"]).withColumn(
        "unbilled_quantity", (F.col("net_quantity") - paid).cast("decimal(38,10)")).filter("unbilled_quantity > 0")
    vendors = e["po_conv_headers"].select("scope_id", "vendor_num")
    return aged.join(vendors, "scope_id", "left").select(
        "po_line_location_id", "shipment_line_id", "vendor_num", "receipt_date",
        F.datediff(as_of_day(e.cfg), F.col("day")).cast("bigint").alias("age_days"), "net_quantity", "unbilled_quantity")
