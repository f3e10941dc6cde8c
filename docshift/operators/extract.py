"""Extraction: from legacy receipts to staged receipt lines and headers.

The flow is one declarative plan that Catalyst optimizes as a whole:

    open converted PO shipments  -- receive transactions (fact, shuffled once)
      -- eligible receipt headers (vendor, site, receiver, document prefix)
      -- receipt lines, ship-to locations, legacy lookups (broadcast masters)
    -> candidates -> latest candidate per PO shipment -> staged lines
    -> distinct header values of staged shipments -> staged headers

Lookups against the legacy masters are broadcast joins behind a checked
size, so the fact side is never shuffled for them, and the one-third-hot
vendor or header keys never land in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshift.config import RunConfig
from docshift.functions.columns import QTY_TYPE, in_range, like_prefix
from docshift.operators.frames import conform
from docshift.operators.masters import LEGACY, Masters, chosen_people, person_kept
from docshift.sources.schemas import SCHEMAS
from docshift.sources.tables import Tables

RECEIVE = "RECEIVE"
NEW, EXTRACT_STAGE = "new", "Extract"


# ---------------------------------------------------------------------------
# Quantities and open shipments


def open_difference(received: Column, billed: Column) -> Column:
    """Received minus billed, a NULL quantity counting as 0, exact."""
    diff = F.coalesce(received, F.lit(0).cast(QTY_TYPE)) - F.coalesce(
        billed, F.lit(0).cast(QTY_TYPE)
    )
    return diff.cast(QTY_TYPE)


def receipt_quantity(received: Column, billed: Column) -> Column:
    """The unbilled part when positive, otherwise the whole received
    quantity as stored (an over-billed shipment still carries its receipt)."""
    d = open_difference(received, billed)
    return F.when(d > 0, d).otherwise(received).cast(QTY_TYPE)


def open_po_shipments(po_lines: DataFrame, scope_from: int | None = None,
                      scope_to: int | None = None, require_received: bool = True) -> DataFrame:
    """Converted PO shipments that still have something to receive.

    Kept: scope in range, cancel flag exactly ``N``, conversion status
    exactly ``SUCCESS``, received quantity not 0 (dropped for re-extraction),
    and an open difference that is not 0 at one decimal, rounded half away
    from zero (a gap of 0.05 is open, 0.04 is not).
    """
    d = open_difference(po_lines["quantity_received"], po_lines["quantity_billed"])
    cond = (
        in_range(po_lines["scope_id"], scope_from, scope_to)
        & (po_lines["cancel_flag"] == "N")
        & (po_lines["process_status"] == "SUCCESS")
        & (F.round(d, 1) != 0)
    )
    if require_received:
        cond = cond & po_lines["quantity_received"].isNotNull() & (po_lines["quantity_received"] != 0)
    return po_lines.filter(cond).withColumns(
        {
            "open_quantity": d,
            "receipt_quantity": receipt_quantity(
                po_lines["quantity_received"], po_lines["quantity_billed"]
            ),
        }
    )


# ---------------------------------------------------------------------------
# Header-level predicates


def receiver_exclusion(headers: DataFrame, people: DataFrame, cfg: RunConfig,
                       employee_col: str = "employee_id", broadcast: bool = False) -> DataFrame:
    """Drop rows whose receiving employee's chosen legacy version has the
    excluded person type. Adds ``person_type_id``, ``employee_name`` and
    ``employee_number`` of that version (NULL when there is none)."""
    chosen = chosen_people(people, cfg.excluded_person_type)
    if broadcast:
        chosen = F.broadcast(chosen)
    joined = headers.join(chosen, headers[employee_col] == chosen["person_id"], "left")
    return joined.filter(person_kept(F.col("person_type_id"), cfg.excluded_person_type)).drop(
        "person_id", "person_code"
    ).withColumnsRenamed({"person_name": "employee_name", "person_number": "employee_number"})


def document_prefix_match(pairs: DataFrame, attribute9: str = "attribute9",
                          po_number: str = "segment1_11i") -> DataFrame:
    """Keep (receipt header, converted PO) pairs whose legacy PO number
    starts with the header's attribute9 pattern (SQL LIKE semantics)."""
    return pairs.filter(
        pairs[attribute9].isNotNull() & like_prefix(pairs[po_number], pairs[attribute9])
    )


def distribution_numbers(dists: DataFrame) -> DataFrame:
    """Legacy distribution number per PO shipment, with the count of
    distributions so a shipment with several can fail the job."""
    return dists.groupBy(
        F.col("line_location_id").alias("dist_line_location_id"),
        F.col("po_line_id").alias("dist_po_line_id"),
        F.col("po_header_id").alias("dist_po_header_id"),
    ).agg(
        F.count(F.lit(1)).alias("dist_count"),
        F.min("distribution_num").alias("po_distribution_num"),
    )


def with_distribution_number(rows: DataFrame, dists: DataFrame) -> DataFrame:
    """Add ``po_distribution_num``; a used shipment with two or more legacy
    distributions stops the job with an error (the migration cannot tell
    which distribution the receipt belongs to)."""
    agg = distribution_numbers(dists)
    joined = rows.join(
        agg,
        (rows["po_line_location_id"] == agg["dist_line_location_id"])
        & (rows["po_line_id"] == agg["dist_po_line_id"])
        & (rows["po_header_id"] == agg["dist_po_header_id"]),
        "left",
    )
    check = F.when(
        F.col("dist_count") > 1,
        F.raise_error(
            F.concat(
                F.lit("PO shipment has several legacy distributions: "),
                F.col("po_line_location_id").cast("string"),
            )
        ),
    ).otherwise(F.lit(True))
    return joined.filter(check.cast("boolean")).drop(
        "dist_line_location_id", "dist_po_line_id", "dist_po_header_id", "dist_count"
    )


def with_terms_name(rows: DataFrame, masters: Masters, terms_id: str = "payment_terms_id") -> DataFrame:
    """Name of the legacy payment terms; terms in use that have several rows
    fail the job, as they have no single name."""
    terms = masters.hint(
        masters.legacy("TERMS").groupBy(F.col("ref_id").alias("terms_ref_id")).agg(
            F.min("name").alias("terms_name"), F.count("*").alias("terms_count")
        ),
        LEGACY,
        "TERMS",
    )
    name = F.when(
        F.col("terms_count") > 1,
        F.raise_error(F.concat(F.lit("legacy payment terms have several rows: "),
                               F.col("terms_ref_id").cast("string"))).cast("string"),
    ).otherwise(F.col("terms_name"))
    return rows.join(terms, rows[terms_id] == terms["terms_ref_id"], "left").withColumn(
        "payment_terms", name).drop("terms_ref_id", "terms_name", "terms_count")


# ---------------------------------------------------------------------------
# Candidates


def receipt_candidates(t: Tables, masters: Masters, cfg: RunConfig,
                       scope_from: int | None = None, scope_to: int | None = None,
                       require_received: bool = True,
                       shipments: DataFrame | None = None, scalar_lookups: bool = True) -> DataFrame:
    """Receive transactions eligible for migration, one row per transaction
    row (exact duplicate transactions are not removed here; the latest-per-
    shipment aggregate and the header distinct absorb them).

    ``shipments`` optionally restricts the PO shipments (re-extraction). Without
    ``scalar_lookups`` payment terms and distributions are left out, and several of
    them for one receipt don't fail the job.
    """
    pushed = (in_range(F.col("scope_id"), scope_from, scope_to) & (F.col("cancel_flag") == "N")
              & (F.col("process_status") == "SUCCESS"))
    po = open_po_shipments(t.where("po_conv_lines", pushed), scope_from, scope_to, require_received)
    if shipments is not None:
        po = po.join(shipments, po["line_location_id_11i"] == shipments["po_line_location_id"],
                     "left_semi")
    po = po.select(
        F.col("line_location_id_11i").alias("po_line_location_id"),
        F.col("po_header_id_11i").alias("po_header_id"),
        F.col("po_line_id_11i").alias("po_line_id"),
        "scope_id",
        F.col("po_number"),
        F.col("line_num").alias("po_line_num"),
        "shipment_num",
        F.col("uom_code").alias("uom"),
        "receipt_quantity",
        *[F.col(f"line_attribute{i}_r12").alias(f"attribute{i}_r12_txn") for i in (1, 2, 5, 6)],
    )
    # Shipments meet their converted PO first: they are fewer and narrower than the receipts.
    conv = t["po_conv_headers"].select(
        F.col("po_header_id_11i").alias("conv_po_header_id"), "segment1_11i"
    )
    po = po.join(conv, po["po_header_id"] == conv["conv_po_header_id"], "inner").drop("conv_po_header_id")

    txn = t.where("receipt_txns", F.col("transaction_type") == RECEIVE).select(
        "transaction_id", "shipment_header_id", "shipment_line_id", "po_header_id", "po_line_id",
        "po_line_location_id", "po_distribution_id", "transaction_type", "transaction_date",
        "creation_date", F.col("employee_id").alias("txn_employee_id"),
        F.col("vendor_id").alias("txn_vendor_id"), F.col("vendor_site_id").alias("txn_vendor_site_id"),
        "destination_type_code", "location_id", "deliver_to_location_id", "reason_id",
        *[F.col(f"attribute{i}").alias(f"attribute{i}_11i_txn") for i in range(1, 15)],
    )
    cand = txn.join(po, ["po_line_location_id", "po_header_id", "po_line_id"], "inner")

    # Eligible headers: a legacy vendor and site exist, the receiver is not excluded.
    sh = t["ship_headers"]
    vendors = masters.hint(
        masters.legacy("VENDOR").select(
            F.col("ref_id").alias("vendor_ref_id"),
            F.col("code").alias("vendor_num"),
            F.col("name").alias("vendor_name"),
        ),
        LEGACY,
        "VENDOR",
    )
    sites = masters.hint(masters.legacy("VENDOR_SITE").select(F.col("ref_id").alias("site_ref_id")),
                         LEGACY, "VENDOR_SITE")
    headers = sh.select(
        "shipment_header_id", "vendor_id", "vendor_site_id", "payment_terms_id", "employee_id",
        "last_update_date", "last_updated_by",
        *[F.col(f"attribute{i}").alias(f"attribute{i}_11i") for i in range(1, 12)],
    )
    headers = headers.join(vendors, headers["vendor_id"] == vendors["vendor_ref_id"], "inner").drop(
        "vendor_ref_id"
    )
    headers = headers.join(sites, headers["vendor_site_id"] == sites["site_ref_id"], "inner").drop("site_ref_id")
    headers = receiver_exclusion(headers, masters.legacy("PERSON"), cfg,
                                 broadcast=masters.small(LEGACY, "PERSON")).drop("person_type_id")
    if scalar_lookups:
        headers = with_terms_name(headers, masters)

    # Receipt line of the same header, and its legacy ship-to location.
    lines = t["ship_lines"].select(
        F.col("shipment_line_id").alias("sl_line_id"),
        F.col("shipment_header_id").alias("sl_header_id"),
        "ship_to_location_id", "category_id", "item_id",
        "from_organization_id", "to_organization_id",
    )
    cand = cand.join(
        lines,
        (cand["shipment_line_id"] == lines["sl_line_id"])
        & (cand["shipment_header_id"] == lines["sl_header_id"]),
        "inner",
    ).drop("sl_line_id", "sl_header_id")
    locations = masters.hint(
        masters.legacy("LOCATION").select(
            F.col("ref_id").alias("loc_ref_id"),
            F.col("code").alias("ship_to_location_code"),
            F.col("org_id").alias("ship_to_organization_id"),
        ),
        LEGACY,
        "LOCATION",
    )
    cand = cand.join(locations, cand["ship_to_location_id"] == locations["loc_ref_id"], "inner").drop(
        "loc_ref_id"
    )

    # The wide header values come last. The receipt must belong to the converted PO named
    # by its header's prefix.
    cand = document_prefix_match(cand.join(headers, "shipment_header_id", "inner"),
                                 attribute9="attribute9_11i").drop("segment1_11i")
    return with_distribution_number(cand, t["legacy_dists"]) if scalar_lookups else cand


# Candidate columns the line staging needs from the winning receipt.
LINE_FIELDS = [
    "transaction_id", "shipment_header_id", "shipment_line_id", "scope_id", "po_header_id",
    "po_line_id", "po_distribution_id", "po_number", "po_line_num", "shipment_num",
    "po_distribution_num", "txn_vendor_id", "txn_vendor_site_id", "txn_employee_id",
    "category_id", "employee_id", "location_id", "deliver_to_location_id", "reason_id", "uom",
    "receipt_quantity", "transaction_type", "transaction_date", "creation_date",
    "destination_type_code",
    *[f"attribute{i}_11i_txn" for i in range(1, 15)],
    *[f"attribute{i}_r12_txn" for i in (1, 2, 5, 6)],
]
# Candidate columns the header staging takes over.
HEADER_FIELDS = [
    "vendor_id", "vendor_num", "vendor_name", "vendor_site_id", "ship_to_location_id",
    "ship_to_organization_id", "payment_terms_id", "payment_terms", "employee_id",
    "employee_number", "employee_name", "last_update_date", "last_updated_by",
    *[f"attribute{i}_11i" for i in range(1, 12)],
]
# The few a sizing or readiness report needs.
NARROW_FIELDS = ["transaction_id", "shipment_header_id", "shipment_line_id", "scope_id", "txn_vendor_id",
                 "txn_vendor_site_id", "txn_employee_id", "uom", "receipt_quantity",
                 "transaction_date", "creation_date"]


def latest_receipt(candidates: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """The candidate with the highest transaction id per PO shipment.

    Dates play no part. Expressed as a grouped ``max_by`` instead of a
    ranked window: the aggregate is combined map-side, so a shipment with
    a third of all receipts reduces to one row per task before the shuffle.
    Exact duplicate transaction rows are identical, so either copy wins.
    Only ``fields`` travel in the aggregate (the optimizer cannot prune
    inside it), so callers name what they use downstream.
    """
    keep = fields or [c for c in candidates.columns if c != "po_line_location_id"]
    return candidates.groupBy("po_line_location_id").agg(
        F.max_by(F.struct(*keep), F.col("transaction_id")).alias("w")
    ).select("po_line_location_id", "w.*")


# ---------------------------------------------------------------------------
# Staging rows


def stage_lines(latest: DataFrame, t: Tables, masters: Masters, cfg: RunConfig,
                full: bool = True) -> DataFrame:
    """Line staging rows (the full staging layout) from the winners.

    Ranking came first, so a winner dropped here is not replaced: it needs
    a legacy vendor and site for the transaction, a converted PO header for
    its scope, and a receiving employee that is not excluded. With
    ``full=False`` only the keys, vendor, site, unit and quantity are built
    (from winners of :data:`NARROW_FIELDS`), for reports that size or gate
    the migration without writing staging.
    """
    w = latest
    vendors = masters.hint(
        masters.legacy_version("VENDOR", "code", "name").select(
            F.col("ref_id").alias("tv_ref_id"),
            F.col("code").alias("vendor"),
            F.col("name").alias("txn_vendor_name"),
        ),
        LEGACY,
        "VENDOR",
    )
    w = w.join(vendors, w["txn_vendor_id"] == vendors["tv_ref_id"], "inner").drop("tv_ref_id")
    sites = masters.hint(masters.legacy("VENDOR_SITE").select(F.col("ref_id").alias("ts_ref_id")),
                         LEGACY, "VENDOR_SITE")
    w = w.join(sites, w["txn_vendor_site_id"] == sites["ts_ref_id"], "left_semi")
    conv = t["po_conv_headers"].select(
        F.col("scope_id").alias("conv_scope_id"),
        F.col("vendor_site_code").alias("conv_vendor_site_code"),
    )
    w = w.join(conv, w["scope_id"] == conv["conv_scope_id"], "inner").drop("conv_scope_id")
    w = w.drop("employee_name", "employee_number")
    w = receiver_exclusion(w, masters.legacy("PERSON"), cfg, employee_col="txn_employee_id",
                           broadcast=masters.small(LEGACY, "PERSON")).drop("person_type_id")
    if not full:
        return w.select(
            "transaction_id", "shipment_header_id", "shipment_line_id", "scope_id", "po_line_location_id", "vendor",
            F.col("txn_vendor_name").alias("vendor_name"),
            F.col("conv_vendor_site_code").alias("vendor_site_code"), "txn_vendor_id", "uom", "receipt_quantity",
            F.lit(NEW).alias("process_status"), F.lit(EXTRACT_STAGE).alias("process_stage"),
        )

    def code_of(kind: str, key: str, out: str, field: str = "code") -> None:
        nonlocal w
        m = masters.hint(
            masters.legacy_version(kind, field).select(
                F.col("ref_id").alias(f"{out}_ref"), F.col(field).alias(out)),
            LEGACY,
            kind,
        )
        w = w.join(m, w[key] == m[f"{out}_ref"], "left").drop(f"{out}_ref")

    code_of("LOCATION", "location_id", "location_code")
    code_of("LOCATION", "deliver_to_location_id", "deliverto")
    code_of("CATEGORY", "category_id", "category")
    code_of("REASON", "reason_id", "reason_name", field="name")

    out = w.select(
        "transaction_id", "shipment_header_id", "shipment_line_id", "scope_id",
        "po_header_id", "po_line_id", "po_line_location_id", "po_distribution_id", "po_number",
        "po_line_num", "shipment_num", "po_distribution_num", "vendor",
        F.col("txn_vendor_name").alias("vendor_name"),
        F.col("conv_vendor_site_code").alias("vendor_site_code"),
        "txn_vendor_id", "category_id", "category",
        # The line carries the header's employee id but the transaction's name.
        "employee_id", "employee_number", "employee_name",
        "location_id", "location_code", "deliver_to_location_id", "deliverto",
        "reason_id", "reason_name", "uom", "receipt_quantity", "transaction_type",
        "transaction_date", "destination_type_code",
        *[f"attribute{i}_11i_txn" for i in range(1, 15)],
        *[f"attribute{i}_r12_txn" for i in (1, 2, 5, 6)],
        F.lit(NEW).alias("process_status"),
        F.lit(EXTRACT_STAGE).alias("process_stage"),
    )
    return conform(out, SCHEMAS["stg_lines"])


def stage_headers(candidates: DataFrame, lines: DataFrame) -> DataFrame:
    """Header staging rows: candidates of shipments that got a staged line,
    paired with each distinct site code of those lines, one row per distinct
    (shipment header, scope, ship-to location code, site code). A shipment
    whose receipt lines name two ship-to locations gives two rows."""
    keys = ["shipment_header_id", "scope_id", "ship_to_location_code"]
    # One row gives all values, so that they never mix versions of a master.
    # Taken before the sites are paired, so that only one row per receipt is joined.
    rows = candidates.groupBy(*keys).agg(F.min(F.struct(*HEADER_FIELDS)).alias("row")).select(*keys, "row.*")
    sites = lines.select(
        F.col("shipment_header_id").alias("st_header_id"),
        F.col("vendor_site_code"),
    ).distinct()
    out = rows.join(sites, rows["shipment_header_id"] == sites["st_header_id"], "inner").withColumns(
        {"process_status": F.lit(NEW), "process_stage": F.lit(EXTRACT_STAGE)}
    )
    return conform(out, SCHEMAS["stg_headers"])
