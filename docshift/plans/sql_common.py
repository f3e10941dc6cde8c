"""Building blocks of the SQL statements that state what queries return.

The statements run in DuckDB over the stored tables registered as views
under their own names; they read empty strings as NULL, as the Spark jobs
do, and are written in the plain correlated shape (scalar subqueries,
``EXISTS``, correlated ``MAX``) so they share no logic with the Spark
plans they check.
"""

from __future__ import annotations

from docshift.sources.schemas import SCHEMAS

AS_OF = "TIMESTAMP '2026-12-28 12:00:00'"
AS_OF_DAY = "DATE '2026-12-28'"


def cleaned(name: str, alias: str | None = None) -> str:
    """A CTE reading table ``name`` with empty strings as NULL."""
    cols = ", ".join(
        f"NULLIF({f.name}, '') AS {f.name}" if f.dataType.simpleString() == "string" else f.name
        for f in SCHEMAS[name].fields
    )
    return f"{alias or name + '_c'} AS (SELECT {cols} FROM {name})"


def with_cleaned(*names: str) -> str:
    return "WITH " + ",\n".join(cleaned(n) for n in names)


# Legacy masters and the chosen version of each legacy person.
LEGACY_MASTERS = """
lv AS (SELECT * FROM ref_codes_c WHERE system = 'LEGACY' AND kind = 'VENDOR'),
lsite AS (SELECT * FROM ref_codes_c WHERE system = 'LEGACY' AND kind = 'VENDOR_SITE'),
lloc AS (SELECT * FROM ref_codes_c WHERE system = 'LEGACY' AND kind = 'LOCATION'),
lterms AS (SELECT * FROM ref_codes_c WHERE system = 'LEGACY' AND kind = 'TERMS'),
lcat AS (SELECT * FROM ref_codes_c WHERE system = 'LEGACY' AND kind = 'CATEGORY'),
lreason AS (SELECT * FROM ref_codes_c WHERE system = 'LEGACY' AND kind = 'REASON'),
people AS (
  SELECT ref_id AS person_id, type_id, code, number, name FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY ref_id ORDER BY
      CASE WHEN type_id = 9 THEN 1 ELSE 0 END, code NULLS LAST, name NULLS LAST, row_id) AS rn
    FROM ref_codes_c WHERE system = 'LEGACY' AND kind = 'PERSON') p
  WHERE rn = 1)"""

EXTRACT_TABLES = ("receipt_txns", "ship_headers", "ship_lines", "po_conv_lines",
                  "po_conv_headers", "ref_codes", "legacy_dists")


def extraction_ctes(require_received: bool = True, shipment_filter: str = "TRUE",
                    dedupe: bool = True) -> str:
    """CTEs ``open_po``, ``cand``, ``latest``, ``lines`` and ``hdrs`` of a
    fresh extract over the whole scope."""
    received = "AND quantity_received IS NOT NULL AND quantity_received <> 0" \
        if require_received else ""
    txns = "(SELECT DISTINCT * FROM receipt_txns_c)" if dedupe else "receipt_txns_c"
    return with_cleaned(*EXTRACT_TABLES) + "," + LEGACY_MASTERS + f""",
open_po AS (
  SELECT * FROM po_conv_lines_c
  WHERE cancel_flag = 'N' AND process_status = 'SUCCESS' {received}
    AND ROUND(CAST(COALESCE(quantity_received, 0) - COALESCE(quantity_billed, 0) AS DECIMAL(28,10)), 1) <> 0
    AND ({shipment_filter})),
cand AS (
  SELECT t.transaction_id, t.shipment_header_id, t.shipment_line_id, t.po_line_location_id,
    t.po_header_id, t.po_line_id, p.scope_id, v.code AS vendor_num, v.name AS vendor_name,
    loc.code AS ship_to_location_code,
    CAST(CASE WHEN COALESCE(p.quantity_received, 0) - COALESCE(p.quantity_billed, 0) > 0
         THEN COALESCE(p.quantity_received, 0) - COALESCE(p.quantity_billed, 0)
         ELSE p.quantity_received END AS DECIMAL(28,10)) AS receipt_quantity,
    (SELECT min(tm.name) FROM lterms tm WHERE tm.ref_id = h.payment_terms_id) AS payment_terms,
    CASE WHEN (SELECT count(*) FROM legacy_dists_c d WHERE d.line_location_id = t.po_line_location_id
                 AND d.po_line_id = t.po_line_id AND d.po_header_id = t.po_header_id) > 1
         THEN CAST(error('PO shipment has several legacy distributions') AS BIGINT)
         ELSE (SELECT min(d.distribution_num) FROM legacy_dists_c d
               WHERE d.line_location_id = t.po_line_location_id AND d.po_line_id = t.po_line_id
                 AND d.po_header_id = t.po_header_id) END AS po_distribution_num,
    t.transaction_date, t.creation_date, t.vendor_id AS txn_vendor_id,
    t.vendor_site_id AS txn_vendor_site_id, t.employee_id AS txn_employee_id, t.location_id,
    t.deliver_to_location_id, t.reason_id, l.category_id, p.uom_code AS uom,
    hp.name AS employee_name, h.attribute9
  FROM {txns} t
  JOIN open_po p ON p.line_location_id_11i = t.po_line_location_id
    AND p.po_header_id_11i = t.po_header_id AND p.po_line_id_11i = t.po_line_id
  JOIN ship_headers_c h ON h.shipment_header_id = t.shipment_header_id
  JOIN ship_lines_c l ON l.shipment_line_id = t.shipment_line_id
    AND l.shipment_header_id = t.shipment_header_id
  JOIN lv v ON v.ref_id = h.vendor_id
  JOIN lsite vs ON vs.ref_id = h.vendor_site_id
  JOIN lloc loc ON loc.ref_id = l.ship_to_location_id
  JOIN po_conv_headers_c c ON c.po_header_id_11i = t.po_header_id
  LEFT JOIN people hp ON hp.person_id = h.employee_id
  WHERE t.transaction_type = 'RECEIVE'
    AND h.attribute9 IS NOT NULL AND c.segment1_11i LIKE h.attribute9 || '%'
    AND (hp.type_id IS NULL OR hp.type_id <> 9)),
latest AS (
  SELECT * FROM cand c
  WHERE c.transaction_id = (SELECT max(c2.transaction_id) FROM cand c2
                            WHERE c2.po_line_location_id = c.po_line_location_id)),
lines AS (
  SELECT DISTINCT w.transaction_id, w.shipment_header_id, w.shipment_line_id, w.scope_id,
    w.po_line_location_id, tv.code AS vendor, tv.name AS vendor_name, ch.vendor_site_code,
    l1.code AS location_code, l2.code AS deliverto, cat.code AS category,
    rsn.name AS reason_name, tp.name AS employee_name, w.uom, w.receipt_quantity,
    'new' AS process_status, 'Extract' AS process_stage
  FROM latest w
  JOIN lv tv ON tv.ref_id = w.txn_vendor_id
  JOIN po_conv_headers_c ch ON ch.scope_id = w.scope_id
  LEFT JOIN people tp ON tp.person_id = w.txn_employee_id
  LEFT JOIN lloc l1 ON l1.ref_id = w.location_id
  LEFT JOIN lloc l2 ON l2.ref_id = w.deliver_to_location_id
  LEFT JOIN lcat cat ON cat.ref_id = w.category_id
  LEFT JOIN lreason rsn ON rsn.ref_id = w.reason_id
  WHERE EXISTS (SELECT 1 FROM lsite s WHERE s.ref_id = w.txn_vendor_site_id)
    AND (tp.type_id IS NULL OR tp.type_id <> 9)),
hdrs AS (
  SELECT DISTINCT c.shipment_header_id, c.scope_id, c.ship_to_location_code,
    s.vendor_site_code, c.vendor_num, c.vendor_name, c.payment_terms, c.employee_name,
    c.attribute9 AS attribute9_11i, 'new' AS process_status, 'Extract' AS process_stage
  FROM cand c
  JOIN (SELECT DISTINCT shipment_header_id, vendor_site_code FROM lines) s
    ON s.shipment_header_id = c.shipment_header_id)"""


def resolve_outcome(count_sql: str, guard_sql: str) -> str:
    """The exactly-one outcome of a lookup: skipped, resolved, missing or
    ambiguous, from a scalar count subquery and a guard condition."""
    return (f"CASE WHEN NOT ({guard_sql}) THEN 'skipped' ELSE "
            f"CASE ({count_sql}) WHEN 0 THEN 'missing' WHEN 1 THEN 'resolved' "
            f"ELSE 'ambiguous' END END")
