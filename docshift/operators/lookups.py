"""Resolution of staged natural keys against the target masters.

Each function adds an id column and an outcome column to the rows it is
given and never changes their number (see :mod:`docshift.operators.resolve`).
Validity boundaries differ between masters and are kept as the target
system defines them: "active" is start <= as_of <= end with NULL bounds
open; "not expired" is an end date that is NULL or strictly after as_of.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshift.config import RunConfig
from docshift.functions.columns import active_on, not_expired
from docshift.operators.context import as_of_col
from docshift.operators.masters import TARGET, Masters
from docshift.operators.resolve import RESOLVED, SKIPPED, resolve_unique


def resolve_vendor(rows: DataFrame, masters: Masters, cfg: RunConfig, number: str, name: str,
                   out: str = "vendor_id_r12", outcome: str = "vendor_outcome") -> DataFrame:
    """Supplier by exact number: enabled, active on the run date. The name
    is only a guard, it is not compared."""
    s = masters.target("SUPPLIER")
    s = s.filter((s["flag"] == "Y") & active_on(s["start_date"], s["end_date"], as_of_col(cfg)))
    return resolve_unique(
        rows, s, [(F.col(number), s["code"])], {out: s["ref_id"]}, outcome,
        guards=[F.col(number), F.col(name)], broadcast=masters.small(TARGET, "SUPPLIER"),
    )


def resolve_vendor_site(rows: DataFrame, masters: Masters, cfg: RunConfig, unit_id: int | None,
                        vendor_id: str, site_code: str, out: str = "vendor_site_id_r12",
                        outcome: str = "vendor_site_outcome") -> DataFrame:
    """Site code ignoring case under the resolved supplier, in the run's
    operating unit, not inactive. An unresolved supplier skips it, so only
    the supplier error is reported."""
    s = masters.target("SUPPLIER_SITE")
    s = s.filter((s["org_id"] == F.lit(unit_id)) & not_expired(s["end_date"], as_of_col(cfg)))
    return resolve_unique(
        rows, s,
        [(F.col(vendor_id), s["parent_id"]), (F.upper(F.col(site_code)), F.upper(s["code"]))],
        {out: s["ref_id"]}, outcome,
        guards=[F.col(vendor_id), F.col(site_code)],
        broadcast=masters.small(TARGET, "SUPPLIER_SITE"),
    )


def location_lookup_code(code: Column) -> Column:
    """Target location codes are the legacy code prefixed with 0, except the
    corporate location, which keeps its name as written."""
    return F.when(F.upper(code) == "CORPORATE", code).otherwise(F.concat(F.lit("0"), code))


def resolve_location(rows: DataFrame, masters: Masters, cfg: RunConfig, code: str, out: str,
                     outcome: str) -> DataFrame:
    loc = masters.target("LOCATION")
    loc = loc.filter(not_expired(loc["end_date"], as_of_col(cfg)))
    return resolve_unique(
        rows, loc, [(location_lookup_code(F.col(code)), loc["code"])], {out: loc["ref_id"]},
        outcome, guards=[F.col(code)], broadcast=masters.small(TARGET, "LOCATION"),
    )


def resolve_employee(rows: DataFrame, masters: Masters, cfg: RunConfig, name: str, number: str,
                     out: str = "employee_id_r12", outcome: str = "employee_outcome") -> DataFrame:
    """Current employee by full name ignoring case; both effective dates
    must be present. The number is only a guard, so namesakes are
    ambiguous."""
    p = masters.target("PERSON")
    now = as_of_col(cfg)
    p = p.filter(
        (p["type_id"] == F.lit(cfg.employee_person_type))
        & p["start_date"].isNotNull() & p["end_date"].isNotNull()
        & (p["start_date"] <= now) & (now <= p["end_date"])
    )
    return resolve_unique(
        rows, p, [(F.upper(F.col(name)), F.upper(p["name"]))], {out: p["ref_id"]}, outcome,
        guards=[F.col(name), F.col(number)], broadcast=masters.small(TARGET, "PERSON"),
    )


def _enabled_terms(masters: Masters) -> DataFrame:
    t = masters.target("TERMS")
    return t.filter(F.upper(t["flag"]) == "Y")


def resolve_payment_terms(rows: DataFrame, masters: Masters, name: str,
                          out: str = "payment_terms_id_r12",
                          outcome: str = "payment_terms_outcome") -> DataFrame:
    """Terms by trimmed, case-sensitive name, enabled. A name of blanks
    looks up NULL and is missing, not skipped."""
    t = _enabled_terms(masters)
    trimmed = F.nullif(F.trim(F.col(name)), F.lit(""))
    return resolve_unique(
        rows, t, [(trimmed, t["name"])], {out: t["ref_id"]}, outcome,
        guards=[F.col(name)], broadcast=masters.small(TARGET, "TERMS"),
    )


def value_map_fallback(rows: DataFrame, masters: Masters, cfg: RunConfig, name: str,
                       out: str = "payment_terms_id_r12",
                       outcome: str = "payment_terms_outcome") -> DataFrame:
    """Terms resolved directly, else through the terms value map.

    The untrimmed name is translated by the one unexpired map row of the
    configured map code and the mapped name is resolved again. Every row
    gets its own result. Outcomes: skipped, resolved (direct), mapped,
    ambiguous (any step had several rows and nothing resolved), missing.
    """
    direct = resolve_payment_terms(rows, masters, name, out="__terms_direct_id",
                                   outcome="__terms_direct")
    vm = masters.target("VALUE_MAP")
    vm = vm.filter((vm["code"] == F.lit(cfg.map_code)) & not_expired(vm["end_date"], as_of_col(cfg)))
    mapped = resolve_unique(
        direct, vm, [(F.col(name), vm["name"])], {"__terms_mapped_name": vm["value"]},
        "__terms_map", guards=[F.col(name)], broadcast=masters.small(TARGET, "VALUE_MAP"),
    )
    again = resolve_payment_terms(mapped, masters, "__terms_mapped_name", out="__terms_mapped_id",
                                  outcome="__terms_again")
    d, m, a = F.col("__terms_direct"), F.col("__terms_map"), F.col("__terms_again")
    result = (
        F.when(d == SKIPPED, F.lit(SKIPPED))
        .when(d == RESOLVED, F.lit(RESOLVED))
        .when((m == RESOLVED) & (a == RESOLVED), F.lit("mapped"))
        .when((d == "ambiguous") | (m == "ambiguous") | (a == "ambiguous"), F.lit("ambiguous"))
        .otherwise(F.lit("missing"))
    )
    return again.withColumns(
        {
            outcome: result,
            out: F.when(d == RESOLVED, F.col("__terms_direct_id")).when(
                (m == RESOLVED) & (a == RESOLVED), F.col("__terms_mapped_id")
            ),
        }
    ).drop("__terms_direct", "__terms_direct_id", "__terms_map", "__terms_mapped_name",
           "__terms_again", "__terms_mapped_id")


def category_members(masters: Masters, cfg: RunConfig) -> DataFrame:
    """Enabled target categories paired with each membership in the
    configured category set; each pair is one qualifying row."""
    cat = masters.target("CATEGORY")
    cat = cat.filter(cat["flag"] == "Y").select(
        F.col("ref_id").alias("cat_id"), F.upper(F.col("code")).alias("cat_code")
    )
    mem = masters.target("CATEGORY_SET_MEMBER").select(
        F.col("ref_id").alias("mem_cat_id"), F.col("parent_id").alias("mem_set_id")
    )
    sets = masters.target("CATEGORY_SET")
    sets = sets.filter(sets["name"] == F.lit(cfg.set_name)).select(F.col("ref_id").alias("set_id"))
    members = mem.join(sets, mem["mem_set_id"] == sets["set_id"], "left_semi")
    return cat.join(members, cat["cat_id"] == members["mem_cat_id"], "inner").select(
        "cat_id", "cat_code"
    )


def resolve_category(rows: DataFrame, masters: Masters, cfg: RunConfig, category: str,
                     out: str = "category_id_r12", outcome: str = "category_outcome") -> DataFrame:
    """Category by its first dotted segment, ignoring case."""
    m = category_members(masters, cfg)
    first_segment = F.upper(F.split_part(F.col(category), F.lit("."), F.lit(1)))
    return resolve_unique(
        rows, m, [(first_segment, m["cat_code"])], {out: m["cat_id"]}, outcome,
        guards=[F.col(category)],
        broadcast=masters.small(TARGET, "CATEGORY", "CATEGORY_SET_MEMBER", "CATEGORY_SET"),
    )


def resolve_uom(rows: DataFrame, masters: Masters, cfg: RunConfig, uom: str,
                out: str = "uom_r12", outcome: str = "uom_outcome") -> DataFrame:
    """Unit code, case-sensitive, not disabled; returns the code itself."""
    u = masters.target("UOM")
    u = u.filter(not_expired(u["end_date"], as_of_col(cfg)))
    return resolve_unique(rows, u, [(F.col(uom), u["code"])], {out: u["code"]}, outcome,
                          guards=[F.col(uom)], broadcast=masters.small(TARGET, "UOM"))


def resolve_reason(rows: DataFrame, masters: Masters, reason: str, out: str = "reason_id_r12",
                   outcome: str = "reason_outcome") -> DataFrame:
    r = masters.target("REASON")
    return resolve_unique(rows, r, [(F.upper(F.col(reason)), F.upper(r["name"]))],
                          {out: r["ref_id"]}, outcome, guards=[F.col(reason)],
                          broadcast=masters.small(TARGET, "REASON"))


def resolve_po_header(rows: DataFrame, target_pos: DataFrame, cfg: RunConfig, unit_id: int | None,
                      po_number: str = "po_number", out: str = "po_header_id_r12",
                      outcome: str = "po_number_outcome") -> DataFrame:
    """The one approved, enabled, active target PO of the operating unit
    with this number. The PO master repeats a header per distribution, so
    distinct header ids are counted: two headers with one number are
    ambiguous. This master is fact-sized, so the join is left to the
    planner (shuffle, or broadcast when adaptive execution measures it
    small)."""
    p = target_pos
    p = p.filter(
        (p["authorization_status"] == "APPROVED") & (p["enabled_flag"] == "Y")
        & active_on(p["start_date_active"], p["end_date_active"], as_of_col(cfg))
        & (p["org_id"] == F.lit(unit_id))
    )
    return resolve_unique(rows, p, [(F.col(po_number), p["segment1"])], {out: p["po_header_id"]},
                          outcome, guards=[F.col(po_number)],
                          count=F.count_distinct(p["po_header_id"]))


def resolve_po_distribution(rows: DataFrame, target_pos: DataFrame, unit_id: int | None,
                            header_id: str = "po_header_id_r12",
                            outcome: str = "po_distribution_outcome") -> DataFrame:
    """Walk the resolved PO by line, shipment and distribution numbers."""
    p = target_pos.filter(target_pos["org_id"] == F.lit(unit_id))
    return resolve_unique(
        rows, p,
        [
            (F.col(header_id), p["po_header_id"]),
            (F.col("po_line_num"), p["line_num"]),
            (F.col("shipment_num"), p["shipment_num"]),
            (F.col("po_distribution_num"), p["distribution_num"]),
        ],
        {
            "po_line_id_r12": p["po_line_id"],
            "po_line_location_id_r12": p["line_location_id"],
            "po_distribution_id_r12": p["po_distribution_id"],
        },
        outcome,
        guards=[F.col("po_line_num"), F.col("shipment_num"), F.col("po_distribution_num"),
                F.col(header_id)],
    )


def already_received(rows: DataFrame, target_rcv: DataFrame,
                     out: str = "already_received") -> DataFrame:
    """Flag lines already received in the target for the same four PO ids
    and legacy shipment line; NULL never matches. Matching receipts are
    reduced to distinct keys first, so several of them still give one row."""
    keys = ["po_header_id", "po_line_id", "po_line_location_id", "po_distribution_id",
            "interface_source_line_id"]
    rcv = target_rcv.filter(target_rcv["source_table"] == "RCV_TRANSACTIONS").select(
        *[F.col(k).alias(f"__rcv_{k}") for k in keys]
    ).dropna().distinct().withColumn("__rcv_hit", F.lit(True))
    mine = ["po_header_id_r12", "po_line_id_r12", "po_line_location_id_r12",
            "po_distribution_id_r12", "shipment_line_id"]
    cond = [rows[m] == rcv[f"__rcv_{k}"] for m, k in zip(mine, keys)]
    joined = rows.join(rcv, cond, "left")
    return joined.withColumn(out, F.coalesce(F.col("__rcv_hit"), F.lit(False))).drop(
        "__rcv_hit", *[f"__rcv_{k}" for k in keys]
    )


def link_lines_to_headers(lines: DataFrame, headers: DataFrame,
                          outcome: str = "header_link_outcome") -> DataFrame:
    """Copy the header interface id from the single header staging row of
    the line's shipment; none or several fail the line."""
    h = headers.select(
        F.col("shipment_header_id").alias("__h_shipment_header_id"),
        F.col("header_interface_id").alias("__h_interface_id"),
    )
    linked = resolve_unique(
        lines.drop("header_interface_id"), h,
        [(F.col("shipment_header_id"), h["__h_shipment_header_id"])],
        {"header_interface_id": h["__h_interface_id"]}, outcome,
        guards=[],
    )
    return linked
