"""SQL statement of the vendor groups of a cut-over (DuckDB)."""

from docshift.plans.sql_common import extraction_ctes

VENDOR_GROUPS = extraction_ctes().replace("WITH ", "WITH RECURSIVE ", 1) + """,
docs AS MATERIALIZED (SELECT DISTINCT l.shipment_header_id AS doc, t.vendor_id, l.scope_id
  FROM lines l JOIN receipt_txns_c t ON t.transaction_id = l.transaction_id),
named AS MATERIALIZED (
  SELECT d.doc, v.code AS vendor FROM docs d JOIN lv v ON v.ref_id = d.vendor_id WHERE v.code IS NOT NULL
  UNION SELECT d.doc, v.code FROM docs d JOIN ship_headers_c h ON h.shipment_header_id = d.doc
    JOIN lv v ON v.ref_id = h.vendor_id WHERE v.code IS NOT NULL
  UNION SELECT d.doc, c.vendor_num FROM docs d JOIN po_conv_headers_c c ON c.scope_id = d.scope_id
    WHERE c.vendor_num IS NOT NULL),
neighbours AS MATERIALIZED (
  SELECT DISTINCT a.vendor AS x, b.vendor AS y FROM named a JOIN named b ON a.doc = b.doc),
reach AS (SELECT x, y FROM neighbours UNION SELECT r.x, n.y FROM reach r JOIN neighbours n ON n.x = r.y),
grouped AS MATERIALIZED (SELECT x AS vendor, min(y) AS leader FROM reach GROUP BY x)
SELECT g.vendor AS vendor_num, g.leader AS group_vendor,
  (SELECT count(DISTINCT n.doc) FROM named n WHERE n.vendor = g.vendor) AS documents,
  (SELECT count(*) FROM grouped o WHERE o.leader = g.leader) AS group_vendors,
  (SELECT count(DISTINCT n.doc) FROM named n JOIN grouped o ON o.vendor = n.vendor
   WHERE o.leader = g.leader) AS group_documents
FROM grouped g"""
