"""SQL statements of what the reports around a cut-over return (DuckDB)."""

from docshift.plans.lookups_sql import UNIT_ID
from docshift.plans.sql_common import AS_OF, cleaned, extraction_ctes, with_cleaned
from docshift.plans.validation_sql import HEADER_VALIDATION_CTES, LINE_VALIDATION_CTES

# Condition by condition: the receipts that are left after each.
OPEN_SHIPMENTS_LEFT_OUT = extraction_ctes() + """,
t AS (SELECT DISTINCT t.* FROM receipt_txns_c t JOIN open_po p ON p.line_location_id_11i = t.po_line_location_id
        AND p.po_header_id_11i = t.po_header_id AND p.po_line_id_11i = t.po_line_id),
c1 AS (SELECT *, po_line_location_id AS loc FROM t WHERE transaction_type = 'RECEIVE'),
c2 AS (SELECT c1.*, h.vendor_id AS hv, h.vendor_site_id AS hs, h.employee_id AS he, h.attribute9 AS a9
       FROM c1 JOIN ship_headers_c h ON h.shipment_header_id = c1.shipment_header_id),
c3 AS (SELECT c2.*, l.ship_to_location_id AS shipto FROM c2 JOIN ship_lines_c l
         ON l.shipment_line_id = c2.shipment_line_id AND l.shipment_header_id = c2.shipment_header_id),
c4 AS (SELECT * FROM c3 WHERE hv IN (SELECT ref_id FROM lv)),
c5 AS (SELECT * FROM c4 WHERE hs IN (SELECT ref_id FROM lsite)),
c6 AS (SELECT * FROM c5 WHERE shipto IN (SELECT ref_id FROM lloc)),
c7 AS (SELECT * FROM c6 WHERE EXISTS (SELECT 1 FROM po_conv_headers_c c WHERE c.po_header_id_11i = c6.po_header_id
         AND c.segment1_11i LIKE c6.a9 || '%')),
c8 AS (SELECT * FROM c7 WHERE COALESCE((SELECT type_id FROM people WHERE person_id = c7.he), 0) <> 9),
w AS (SELECT * FROM c8 WHERE transaction_id = (SELECT max(x.transaction_id) FROM c8 x WHERE x.loc = c8.loc))
SELECT p.line_location_id_11i, p.scope_id,
  CAST(COALESCE(p.quantity_received, 0) - COALESCE(p.quantity_billed, 0) AS DECIMAL(28,10)) AS open_quantity,
  (SELECT count(DISTINCT transaction_id) FROM c1 WHERE c1.loc = p.line_location_id_11i) AS receipts,
  CASE WHEN p.line_location_id_11i NOT IN (SELECT loc FROM c1) THEN 'receive'
       WHEN p.line_location_id_11i NOT IN (SELECT loc FROM c2) THEN 'receipt_header'
       WHEN p.line_location_id_11i NOT IN (SELECT loc FROM c3) THEN 'receipt_line'
       WHEN p.line_location_id_11i NOT IN (SELECT loc FROM c4) THEN 'vendor'
       WHEN p.line_location_id_11i NOT IN (SELECT loc FROM c5) THEN 'vendor_site'
       WHEN p.line_location_id_11i NOT IN (SELECT loc FROM c6) THEN 'ship_to_location'
       WHEN p.line_location_id_11i NOT IN (SELECT loc FROM c7) THEN 'po_match'
       WHEN p.line_location_id_11i NOT IN (SELECT loc FROM c8) THEN 'receiver'
       WHEN NOT EXISTS (SELECT 1 FROM w JOIN lv ON lv.ref_id = w.vendor_id WHERE w.loc = p.line_location_id_11i)
         THEN 'txn_vendor'
       WHEN NOT EXISTS (SELECT 1 FROM w JOIN lsite ON lsite.ref_id = w.vendor_site_id
                        WHERE w.loc = p.line_location_id_11i) THEN 'txn_vendor_site'
       WHEN p.scope_id NOT IN (SELECT scope_id FROM po_conv_headers_c WHERE scope_id IS NOT NULL) THEN 'converted_po'
       ELSE 'txn_receiver' END AS reason
FROM open_po p
WHERE p.scope_id IS NOT NULL AND p.line_location_id_11i NOT IN (SELECT po_line_location_id FROM lines)"""

EXPECTED_AND_ARRIVED_RECEIPTS = extraction_ctes() + ",\n" + cleaned("target_rcv") + ",\n" + cleaned("stg_lines") + """,
a AS (SELECT interface_source_line_id AS id FROM target_rcv_c
      WHERE source_table = 'RCV_TRANSACTIONS' AND interface_source_line_id IS NOT NULL),
k AS (SELECT shipment_line_id AS id FROM lines UNION SELECT id FROM a),
n AS (SELECT k.id, (SELECT count(*) FROM lines l WHERE l.shipment_line_id = k.id) AS e,
        (SELECT count(*) FROM a WHERE a.id = k.id) AS r,
        (SELECT sum(receipt_quantity) FROM lines l WHERE l.shipment_line_id = k.id) AS q FROM k)
SELECT id AS shipment_line_id, e AS expected, r AS arrived, CAST(q AS DECIMAL(38,10)) AS receipt_quantity,
  CASE WHEN e = 0 THEN 'unexpected' WHEN e = r THEN 'complete' WHEN r < e THEN 'missing' ELSE 'surplus' END AS outcome,
  COALESCE((SELECT list_sort(list(DISTINCT lower(s.process_status))) FROM stg_lines_c s
            WHERE s.shipment_line_id = n.id AND s.process_status IS NOT NULL), CAST([] AS VARCHAR[])) AS staged_statuses
FROM n"""

UNRESOLVED_MASTER_DATA = with_cleaned("stg_headers", "stg_lines", "ref_codes", "target_pos", "target_rcv") + ",\n" + \
    HEADER_VALIDATION_CTES + ",\n" + LINE_VALIDATION_CTES + """,
used(master, parent_value, key_value, outcome, document) AS (
  SELECT 'vendor', NULL, vendor_num, vo, shipment_header_id FROM d
  UNION ALL SELECT 'vendor_site', vendor_num, vendor_site_code, so, shipment_header_id FROM d
  UNION ALL SELECT 'location', NULL, ship_to_location_code, lo, shipment_header_id FROM d
  UNION ALL SELECT 'employee', NULL, employee_name, eo, shipment_header_id FROM d
  UNION ALL SELECT 'payment_terms', NULL, payment_terms, tho, shipment_header_id FROM d
  UNION ALL SELECT 'vendor', NULL, vendor, vo, shipment_header_id FROM l3
  UNION ALL SELECT 'vendor_site', vendor, vendor_site_code, so, shipment_header_id FROM l3
  UNION ALL SELECT 'location', NULL, location_code, lo, shipment_header_id FROM l3
  UNION ALL SELECT 'location', NULL, deliverto, dlo, shipment_header_id FROM l3
  UNION ALL SELECT 'employee', NULL, employee_name, eo, shipment_header_id FROM l3
  UNION ALL SELECT 'category', NULL, category, co, shipment_header_id FROM l3
  UNION ALL SELECT 'uom', NULL, uom, uo, shipment_header_id FROM l3
  UNION ALL SELECT 'reason', NULL, reason_name, ro, shipment_header_id FROM l3
  UNION ALL SELECT 'purchase_order', NULL, po_number, ho, shipment_header_id FROM l3)
SELECT master, parent_value, key_value, outcome, count(DISTINCT document) AS documents FROM used
WHERE outcome IN ('missing', 'ambiguous') GROUP BY master, parent_value, key_value, outcome"""

STAGED_AND_CURRENT_RECEIPTS = extraction_ctes(require_received=False) + ",\n" + cleaned("stg_lines") + """,
c AS (SELECT s.transaction_id, s.shipment_header_id, s.po_line_location_id, s.receipt_quantity, s.process_status,
        (SELECT max(l.transaction_id) FROM lines l WHERE l.po_line_location_id = s.po_line_location_id) AS t,
        (SELECT max(l.receipt_quantity) FROM lines l WHERE l.po_line_location_id = s.po_line_location_id) AS q
      FROM stg_lines_c s WHERE s.scope_id IS NOT NULL),
o AS (SELECT *, CASE WHEN t IS NULL THEN 'closed' WHEN t IS DISTINCT FROM transaction_id THEN 'other_receipt'
                     WHEN q IS DISTINCT FROM receipt_quantity THEN 'quantity' ELSE 'current' END AS outcome FROM c)
SELECT transaction_id, shipment_header_id, po_line_location_id, outcome, t AS current_transaction_id,
  q AS current_quantity,
  outcome <> 'current' AND COALESCE(lower(process_status) NOT IN ('interfaced', 'success'), TRUE) AS flagged
FROM o"""

UNBILLED_RECEIPTS = with_cleaned("receipt_txns", "po_conv_lines", "po_conv_headers") + f""",
t AS (SELECT DISTINCT * FROM receipt_txns_c),
r AS (SELECT po_line_location_id, shipment_line_id,
        min(transaction_date) FILTER (upper(transaction_type) = 'RECEIVE') AS receipt_date,
        greatest(sum(CASE upper(transaction_type) WHEN 'RECEIVE' THEN quantity WHEN 'CORRECT' THEN quantity
                     WHEN 'RETURN TO VENDOR' THEN -quantity ELSE 0 END), 0) AS net
      FROM t GROUP BY po_line_location_id, shipment_line_id),
b AS (SELECT r.*, p.scope_id, greatest(COALESCE(p.quantity_billed, 0), 0) AS billed,
        sum(net) OVER (PARTITION BY po_line_location_id ORDER BY receipt_date, shipment_line_id) AS upto
      FROM r JOIN po_conv_lines_c p ON p.line_location_id_11i = r.po_line_location_id WHERE receipt_date IS NOT NULL)
SELECT po_line_location_id, shipment_line_id,
  (SELECT min(h.vendor_num) FROM po_conv_headers_c h WHERE h.scope_id = b.scope_id) AS vendor_num, receipt_date,
  date_diff('day', CAST(receipt_date AS DATE), CAST({AS_OF} AS DATE)) AS age_days,
  CAST(net AS DECIMAL(38,10)) AS net_quantity,
  CAST(least(net, upto - billed) AS DECIMAL(38,10)) AS unbilled_quantity
FROM b WHERE least(net, upto - billed) > 0"""


def _matches(entity: str, kind: str, hits: str) -> str:
    """Per version of a legacy master: how many target rows match, and the least id."""
    return f"""SELECT '{entity}' AS entity, r.ref_id AS legacy_id, (SELECT count(*) {hits}) AS n,
  (SELECT min(x.ref_id) {hits}) AS t FROM ref_codes_c r WHERE r.system = 'LEGACY' AND r.kind = '{kind}'"""


_LOOKED_UP = "CASE WHEN upper(r.code) = 'CORPORATE' THEN r.code ELSE '0' || r.code END"
_TARGET = """SELECT entity, legacy_id,
  CASE WHEN count(DISTINCT t) FILTER (n = 1) = 1 THEN min(t) FILTER (n = 1) END AS target_id,
  CASE WHEN count(DISTINCT t) FILTER (n = 1) = 1 THEN 'resolved'
       WHEN count(DISTINCT t) FILTER (n = 1) > 1 OR max(n) > 1 THEN 'ambiguous' ELSE 'missing' END AS outcome
FROM {rows} GROUP BY entity, legacy_id"""

TARGET_IDS_OF_LEGACY_IDS = with_cleaned(
    "stg_headers", "stg_lines", "ref_codes", "target_pos", "target_rcv", "po_conv_headers", "po_conv_lines",
    "legacy_dists", "ship_lines") + ",\n" + HEADER_VALIDATION_CTES + ",\n" + LINE_VALIDATION_CTES + f""",
vm1 AS ({_matches('vendor', 'VENDOR', 'FROM sup x WHERE x.code = r.code')}),
vt AS ({_TARGET.format(rows='vm1')}),
terms1 AS (SELECT r.ref_id, r.name, (SELECT count(*) FROM terms x WHERE x.name = trim(r.name)) AS direct,
    (SELECT CASE WHEN count(*) = 1 THEN min(v.value) END FROM vm v WHERE v.name = r.name) AS mapped,
    (SELECT count(*) FROM vm v WHERE v.name = r.name) AS maps
  FROM ref_codes_c r WHERE r.system = 'LEGACY' AND r.kind = 'TERMS'),
terms2 AS (SELECT *, (SELECT count(*) FROM terms x WHERE x.name = trim(mapped)) AS again FROM terms1),
po AS (SELECT d.po_distribution_id AS legacy_id, l.line_num, l.shipment_num, d.distribution_num,
    (SELECT CASE WHEN count(DISTINCT x.po_header_id) = 1 THEN min(x.po_header_id) END FROM pos x
     WHERE x.segment1 = l.po_number) AS h
  FROM legacy_dists_c d LEFT JOIN po_conv_lines_c l ON l.line_location_id_11i = d.line_location_id),
every AS (
  {_matches('vendor_site', 'VENDOR_SITE', """FROM site x WHERE upper(x.code) = upper(r.code)
    AND x.parent_id = (SELECT vt.target_id FROM vt WHERE vt.legacy_id = r.parent_id)""")}
  UNION ALL {_matches('location', 'LOCATION', f'FROM loc x WHERE x.code = {_LOOKED_UP}')}
  UNION ALL {_matches('employee', 'PERSON', 'FROM emp x WHERE upper(x.name) = upper(r.name)')}
  UNION ALL {_matches('category', 'CATEGORY', "FROM cats x WHERE x.ucode = upper(split_part(r.code, '.', 1))")}
  UNION ALL {_matches('reason', 'REASON', 'FROM rs x WHERE upper(x.name) = upper(r.name)')}
  UNION ALL SELECT 'payment_terms', ref_id, CASE WHEN direct = 1 OR again = 1 THEN 1
      ELSE greatest(direct, maps * (maps > 1)::INT, again) END,
    CASE WHEN direct = 1 THEN (SELECT min(x.ref_id) FROM terms x WHERE x.name = trim(terms2.name))
         ELSE (SELECT min(x.ref_id) FROM terms x WHERE x.name = trim(mapped)) END FROM terms2
  UNION ALL SELECT 'po_header', c.po_header_id_11i,
    (SELECT count(DISTINCT x.po_header_id) FROM pos x WHERE x.segment1 = c.po_number),
    (SELECT min(x.po_header_id) FROM pos x WHERE x.segment1 = c.po_number) FROM po_conv_headers_c c
  UNION ALL SELECT 'po_distribution', legacy_id,
    (SELECT count(*) FROM target_pos_c x WHERE x.po_header_id = po.h AND x.line_num = po.line_num AND x.org_id = {UNIT_ID}
       AND x.shipment_num = po.shipment_num AND x.distribution_num = po.distribution_num),
    (SELECT min(x.po_distribution_id) FROM target_pos_c x WHERE x.po_header_id = po.h AND x.line_num = po.line_num
       AND x.org_id = {UNIT_ID} AND x.shipment_num = po.shipment_num AND x.distribution_num = po.distribution_num) FROM po
  UNION ALL SELECT 'receipt_line', s.shipment_line_id, (t.interface_id IS NOT NULL)::INT, t.interface_id
  FROM ship_lines_c s LEFT JOIN target_rcv_c t ON t.source_table = 'RCV_TRANSACTIONS'
    AND t.interface_source_line_id = s.shipment_line_id)
SELECT * FROM vt UNION ALL {_TARGET.format(rows='every')}"""
