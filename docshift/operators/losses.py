"""Why an open PO shipment has no receipt to migrate.

Extraction keeps receive transactions that meet a row of conditions. Instead of
filtering by one after the other, each transaction gets the number of leading
conditions that it meets. The highest number per shipment then names the condition
that stopped its last receipt, in one pass over the transactions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshift.config import RunConfig
from docshift.functions.columns import like_prefix
from docshift.operators.masters import LEGACY, Masters, chosen_people, person_kept

# In the order in which extraction applies them.
CANDIDATE_CONDITIONS = ["receive", "receipt_header", "receipt_line", "vendor", "vendor_site",
                        "ship_to_location", "po_match", "receiver"]
STAGING_CONDITIONS = ["txn_vendor", "txn_vendor_site", "converted_po", "txn_receiver"]


def leading_true(conditions: list[Column]) -> Column:
    """How many conditions hold before the first that doesn't; NULL counts as not."""
    out = F.lit(len(conditions))
    for number, condition in reversed(list(enumerate(conditions))):
        out = F.when(F.coalesce(condition, F.lit(False)), out).otherwise(F.lit(number))
    return out


def known(rows: DataFrame, key: str, masters: Masters, kind: str, out: str) -> DataFrame:
    """Add boolean ``out``: the legacy master has a row for ``key``."""
    ids = masters.hint(masters.legacy(kind).select(F.col("ref_id").alias(f"__{out}")).distinct(), LEGACY, kind)
    return rows.join(ids, rows[key] == ids[f"__{out}"], "left").withColumn(
        out, F.col(f"__{out}").isNotNull()).drop(f"__{out}")


def _receiver_kept(rows: DataFrame, key: str, masters: Masters, cfg: RunConfig, out: str) -> DataFrame:
    people = masters.hint(chosen_people(masters.legacy("PERSON"), cfg.excluded_person_type).select(
        F.col("person_id").alias("__person"), F.col("person_type_id").alias("__type")), LEGACY, "PERSON")
    return rows.join(people, rows[key] == people["__person"], "left").withColumn(
        out, person_kept(F.col("__type"), cfg.excluded_person_type)).drop("__person", "__type")


def furthest_receipts(shipments: DataFrame, receives: DataFrame, headers: DataFrame, lines: DataFrame,
                      converted: DataFrame, masters: Masters, cfg: RunConfig) -> DataFrame:
    """Per shipment with receive transactions: how many there are (``receipts``), the
    conditions that the furthest of them meets (``met``), and how many tests of its own
    vendor, site and receiver the latest candidate passes (``passed``).

    ``receives`` holds transactions of the type that migrates, so they all meet the
    first condition. Copies of a transaction count once. The masters are looked up
    first, so that only ids and one small number per transaction are shuffled, and the
    aggregates are plain numbers, which need no sorting. Nor do the joins: a task holds
    its part of the shipments, receipt headers or lines, and the transactions stream by.
    """
    keys = ["po_line_location_id", "po_header_id", "po_line_id"]
    c = converted.select(F.col("po_header_id_11i").alias("__po"), "segment1_11i")
    po = shipments.select(
        F.col("line_location_id_11i").alias(keys[0]), F.col("po_header_id_11i").alias(keys[1]),
        F.col("po_line_id_11i").alias(keys[2]))
    po = po.join(c, po[keys[1]] == c["__po"], "left").drop("__po")
    txns = known(known(receives, "vendor_id", masters, "VENDOR", "txn_vendor"), "vendor_site_id", masters,
                 "VENDOR_SITE", "txn_vendor_site")
    txns = _receiver_kept(txns, "employee_id", masters, cfg, "txn_receiver").select(
        "transaction_id", "shipment_header_id", "shipment_line_id", *keys,
        leading_true([F.col("txn_vendor"), F.col("txn_vendor_site"), F.col("txn_receiver")]).alias("passed"))
    txns = txns.join(po.hint("shuffle_hash"), keys).drop(*keys[1:])
    h = headers.select(F.col("shipment_header_id").alias("__header"), F.col("vendor_id").alias("h_vendor"),
                       F.col("vendor_site_id").alias("h_site"), F.col("employee_id").alias("h_employee"), "attribute9")
    h = known(known(h, "h_vendor", masters, "VENDOR", "vendor"), "h_site", masters, "VENDOR_SITE", "vendor_site")
    h = _receiver_kept(h, "h_employee", masters, cfg, "receiver").drop("h_vendor", "h_site", "h_employee")
    s = known(lines.select(F.col("shipment_line_id").alias("__line"), F.col("shipment_header_id").alias("__line_header"),
                           "ship_to_location_id"), "ship_to_location_id", masters, "LOCATION", "ship_to_location").drop(
        "ship_to_location_id").hint("shuffle_hash")
    h = h.hint("shuffle_hash")
    rows = txns.join(
        s, (txns["shipment_line_id"] == s["__line"]) & (txns["shipment_header_id"] == s["__line_header"]), "left").join(
        h, txns["shipment_header_id"] == h["__header"], "left")
    met = leading_true([
        F.lit(True), F.col("__header").isNotNull(), F.col("__line").isNotNull(), F.col("vendor"), F.col("vendor_site"),
        F.col("ship_to_location"), like_prefix(F.col("segment1_11i"), F.col("attribute9")), F.col("receiver")])
    candidate = F.when(F.col("met") == len(CANDIDATE_CONDITIONS), F.col("transaction_id"))
    return rows.select("po_line_location_id", "transaction_id", "passed", met.alias("met")).groupBy(
        "po_line_location_id").agg(
        F.count_distinct("transaction_id").alias("receipts"), F.max("met").alias("met"),
        F.max_by("passed", candidate).alias("passed"))


def loss_reasons(shipments: DataFrame, furthest: DataFrame, converted: DataFrame) -> DataFrame:
    """``shipments`` that get no staged line, with ``receipts`` and ``reason``.

    A shipment whose furthest receipt meets every condition has a candidate. Only the
    latest candidate is staged, so then ``reason`` is the first test that it fails.
    """
    scopes = converted.select(F.col("scope_id").alias("__scope")).filter("__scope IS NOT NULL").distinct()
    rows = shipments.join(
        furthest, shipments["line_location_id_11i"] == furthest["po_line_location_id"], "left").join(
        scopes, shipments["scope_id"] == scopes["__scope"], "left")
    # Vendor and site come before the scope's converted PO, the receiver after it.
    passed = leading_true([F.col("passed") > 0, F.col("passed") > 1, F.col("__scope").isNotNull(), F.col("passed") > 2])
    step = F.coalesce("met", F.lit(0))
    step = F.when(step == len(CANDIDATE_CONDITIONS), step + passed).otherwise(step)
    names = F.array(*[F.lit(c) for c in CANDIDATE_CONDITIONS + STAGING_CONDITIONS])
    return rows.withColumns({"receipts": F.coalesce("receipts", F.lit(0)), "reason": F.get(names, step)}).filter(
        F.col("reason").isNotNull())
