"""SQL statements of what the extraction reports return (DuckDB)."""

from docshift.plans.sql_common import AS_OF, LEGACY_MASTERS, extraction_ctes, with_cleaned

SCOPED_PO_LINES = with_cleaned("po_conv_lines") + """
SELECT * FROM po_conv_lines_c WHERE scope_id IS NOT NULL"""

OPEN_PO_SHIPMENTS = with_cleaned("po_conv_lines") + """
SELECT line_location_id_11i, scope_id, po_header_id_11i, po_line_id_11i, quantity_received,
  quantity_billed,
  CAST(COALESCE(quantity_received, 0) - COALESCE(quantity_billed, 0) AS DECIMAL(28,10)) AS open_quantity
FROM po_conv_lines_c
WHERE scope_id IS NOT NULL AND cancel_flag = 'N' AND process_status = 'SUCCESS'
  AND quantity_received IS NOT NULL AND quantity_received <> 0
  AND ROUND(CAST(COALESCE(quantity_received, 0) - COALESCE(quantity_billed, 0) AS DECIMAL(28,10)), 1) <> 0"""

RECEIPT_QUANTITY = with_cleaned("po_conv_lines") + """
SELECT line_location_id_11i,
  CAST(CASE WHEN COALESCE(quantity_received, 0) - COALESCE(quantity_billed, 0) > 0
       THEN COALESCE(quantity_received, 0) - COALESCE(quantity_billed, 0)
       ELSE quantity_received END AS DECIMAL(28,10)) AS receipt_quantity
FROM po_conv_lines_c"""

DOCUMENT_PREFIX_MATCHES = with_cleaned("ship_headers", "po_conv_headers", "receipt_txns") + """
SELECT DISTINCT h.shipment_header_id, c.scope_id, h.attribute9, c.segment1_11i
FROM ship_headers_c h, po_conv_headers_c c
WHERE EXISTS (SELECT 1 FROM receipt_txns_c t WHERE t.shipment_header_id = h.shipment_header_id
                AND t.po_header_id = c.po_header_id_11i)
  AND h.attribute9 IS NOT NULL AND c.segment1_11i LIKE h.attribute9 || '%'"""

KEPT_RECEIVERS = with_cleaned("ship_headers", "ref_codes") + "," + LEGACY_MASTERS + """
SELECT h.shipment_header_id, h.employee_id, p.type_id AS person_type_id
FROM ship_headers_c h LEFT JOIN people p ON p.person_id = h.employee_id
WHERE p.type_id IS NULL OR p.type_id <> 9"""

RECEIVE_SCALAR_LOOKUPS = with_cleaned("receipt_txns", "ship_headers", "po_conv_lines", "ref_codes",
                                      "legacy_dists") + """
SELECT t.transaction_id,
  (SELECT min(r.name) FROM ref_codes_c r WHERE r.system = 'LEGACY' AND r.kind = 'TERMS'
     AND r.ref_id = h.payment_terms_id) AS payment_terms,
  CASE WHEN (SELECT count(*) FROM legacy_dists_c d WHERE d.line_location_id = t.po_line_location_id
               AND d.po_line_id = t.po_line_id AND d.po_header_id = t.po_header_id) > 1
       THEN CAST(error('PO shipment has several legacy distributions') AS BIGINT)
       ELSE (SELECT min(d.distribution_num) FROM legacy_dists_c d
             WHERE d.line_location_id = t.po_line_location_id AND d.po_line_id = t.po_line_id
               AND d.po_header_id = t.po_header_id) END AS po_distribution_num
FROM (SELECT DISTINCT transaction_id, shipment_header_id, po_header_id, po_line_id,
        po_line_location_id FROM receipt_txns_c WHERE transaction_type = 'RECEIVE') t
JOIN ship_headers_c h ON h.shipment_header_id = t.shipment_header_id
WHERE EXISTS (SELECT 1 FROM po_conv_lines_c p WHERE p.line_location_id_11i = t.po_line_location_id
                AND p.po_header_id_11i = t.po_header_id AND p.po_line_id_11i = t.po_line_id)"""

RECEIPT_CANDIDATES = extraction_ctes() + """
SELECT transaction_id, shipment_header_id, shipment_line_id, po_line_location_id, scope_id,
  vendor_num, vendor_name, ship_to_location_code, receipt_quantity, payment_terms,
  po_distribution_num
FROM cand"""

LATEST_RECEIPTS = extraction_ctes() + """
SELECT DISTINCT po_line_location_id, transaction_id, transaction_date, creation_date FROM latest"""

STAGED_LINES = extraction_ctes() + """
SELECT transaction_id, shipment_header_id, shipment_line_id, scope_id, po_line_location_id, vendor,
  vendor_site_code, location_code, deliverto, category, reason_name, employee_name, uom,
  receipt_quantity, process_status, process_stage
FROM lines"""

STAGED_HEADERS = extraction_ctes() + """
SELECT * FROM hdrs"""

EXTRACTED_LINES = extraction_ctes() + """
SELECT transaction_id, shipment_header_id, scope_id, po_line_location_id, vendor, vendor_site_code,
  uom, receipt_quantity, process_status, process_stage
FROM lines"""

LINE_STAGING_AFTER_REFRESH = extraction_ctes() + """
SELECT transaction_id, shipment_header_id, scope_id, process_status, process_stage FROM lines"""

NEWLY_EXTRACTED_LINES = extraction_ctes() + """,
staged AS (SELECT transaction_id FROM stg_lines)
SELECT transaction_id, shipment_header_id, scope_id, po_line_location_id, vendor, vendor_site_code,
  uom, receipt_quantity, process_status, process_stage
FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM staged s WHERE s.transaction_id = l.transaction_id)"""

LINE_STAGING_AFTER_APPEND = extraction_ctes() + """
SELECT transaction_id, shipment_header_id, process_status, 'staged' AS source FROM stg_lines
UNION ALL
SELECT transaction_id, shipment_header_id, process_status, 'new' AS source FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM stg_lines s WHERE s.transaction_id = l.transaction_id)"""

VENDOR_READINESS = extraction_ctes() + f""",
sup AS (SELECT * FROM ref_codes_c WHERE system = 'TARGET' AND kind = 'SUPPLIER' AND flag = 'Y'
        AND (start_date IS NULL OR start_date <= {AS_OF})
        AND (end_date IS NULL OR end_date >= {AS_OF})),
r AS (
  SELECT l.*, CASE WHEN l.vendor IS NULL OR l.vendor_name IS NULL THEN 'skipped'
    ELSE CASE (SELECT count(*) FROM sup WHERE sup.code = l.vendor)
         WHEN 0 THEN 'missing' WHEN 1 THEN 'resolved' ELSE 'ambiguous' END END AS vendor_outcome
  FROM lines l)
SELECT transaction_id, shipment_header_id, vendor, receipt_quantity, vendor_outcome,
  CASE WHEN vendor_outcome IN ('missing', 'ambiguous') THEN ['vendor']
       WHEN EXISTS (SELECT 1 FROM r r2 WHERE r2.shipment_header_id = r.shipment_header_id
                      AND r2.vendor_outcome IN ('missing', 'ambiguous')) THEN ['sibling_failed']
       ELSE CAST([] AS VARCHAR[]) END AS error_codes,
  CASE WHEN vendor_outcome IN ('missing', 'ambiguous')
         OR EXISTS (SELECT 1 FROM r r2 WHERE r2.shipment_header_id = r.shipment_header_id
                      AND r2.vendor_outcome IN ('missing', 'ambiguous'))
       THEN 'validation error' ELSE 'validated' END AS process_status
FROM r"""

OPEN_RECEIPTS_PER_VENDOR = extraction_ctes() + """
SELECT vendor, count(*) AS lines, count(DISTINCT shipment_header_id) AS headers,
  CAST(sum(receipt_quantity) AS DECIMAL(38,10)) AS receipt_quantity
FROM lines GROUP BY vendor"""

LANDED_RECEIPT_TXNS = with_cleaned("receipt_txns") + """
SELECT DISTINCT * FROM receipt_txns_c"""


# Documents flagged for re-processing in staging, read as stored ('' is not
# a flag and is not a loaded status, as it would be once read as NULL).
_FLAGGED_DOCS = """(SELECT shipment_header_id FROM stg_headers
   WHERE scope_id IS NOT NULL AND upper(process_status) = 'RE-PROCESS'
   UNION SELECT shipment_header_id FROM stg_lines
   WHERE scope_id IS NOT NULL AND upper(process_status) = 'RE-PROCESS')"""
_UNLOADED = "COALESCE(lower(NULLIF({c}, '')) NOT IN ('interfaced', 'success'), TRUE)"
_REEXTRACT_SHIPMENTS = f"""line_location_id_11i IN (
  SELECT l.po_line_location_id FROM stg_lines l
  WHERE l.scope_id IS NOT NULL AND l.shipment_header_id IN {_FLAGGED_DOCS}
    AND {_UNLOADED.format(c='l.process_status')})"""

REEXTRACTED_LINES = extraction_ctes(require_received=False,
                                    shipment_filter=_REEXTRACT_SHIPMENTS) + f""",
kept AS (SELECT transaction_id FROM stg_lines s
         WHERE NOT (s.scope_id IS NOT NULL AND s.shipment_header_id IN {_FLAGGED_DOCS}
                    AND {_UNLOADED.format(c='s.process_status')}))
SELECT transaction_id, shipment_header_id, scope_id, po_line_location_id, vendor, vendor_site_code,
  uom, receipt_quantity, process_status, process_stage
FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM kept WHERE kept.transaction_id = l.transaction_id)"""
