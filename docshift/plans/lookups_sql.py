"""SQL statements of what the lookup reports return (DuckDB), with the
default run constants (run instant, operating unit 'Domestic Merchandise',
user 'CONVUSER', inventory organization 'DMI', category set 'Inventory',
terms map 'AP_TERMS_MAP')."""

from docshift.plans.sql_common import AS_OF, AS_OF_DAY, resolve_outcome, with_cleaned

ACTIVE = f"(start_date IS NULL OR start_date <= {AS_OF}) AND (end_date IS NULL OR end_date >= {AS_OF})"
NOT_EXPIRED = f"(end_date IS NULL OR end_date > {AS_OF})"

# The run's operating unit id: the one active unit of that name.
UNIT_ID = f"""(SELECT CASE WHEN count(*) = 1 THEN min(ref_id) END FROM ref_codes_c
  WHERE system = 'TARGET' AND kind = 'OPERATING_UNIT' AND name = 'Domestic Merchandise' AND {ACTIVE})"""
LEDGER_ID = f"""(SELECT CASE WHEN count(*) = 1 THEN min(parent_id) END FROM ref_codes_c
  WHERE system = 'TARGET' AND kind = 'OPERATING_UNIT' AND name = 'Domestic Merchandise' AND {ACTIVE})"""

VENDOR_IDS_ANY_VALIDITY = with_cleaned("stg_lines", "ref_codes") + f"""
SELECT transaction_id, vendor,
  CASE WHEN o = 'resolved' THEN (SELECT min(ref_id) FROM ref_codes_c r WHERE r.system = 'TARGET'
       AND r.kind = 'SUPPLIER' AND r.code = x.vendor) END AS vendor_id_r12, o AS outcome
FROM (SELECT l.*, {resolve_outcome(
    "SELECT count(*) FROM ref_codes_c r WHERE r.system = 'TARGET' AND r.kind = 'SUPPLIER' AND r.code = l.vendor",
    "l.vendor IS NOT NULL")} AS o FROM stg_lines_c l) x"""

_SUPPLIERS = f"""sup AS (SELECT * FROM ref_codes_c WHERE system = 'TARGET' AND kind = 'SUPPLIER'
  AND flag = 'Y' AND {ACTIVE})"""

HEADER_VENDOR_IDS = with_cleaned("stg_headers", "ref_codes") + f""", {_SUPPLIERS}
SELECT shipment_header_id, vendor_num,
  CASE WHEN o = 'resolved' THEN (SELECT min(ref_id) FROM sup WHERE sup.code = x.vendor_num) END
    AS vendor_id_r12, o AS outcome
FROM (SELECT h.*, {resolve_outcome("SELECT count(*) FROM sup WHERE sup.code = h.vendor_num",
                                   "h.vendor_num IS NOT NULL AND h.vendor_name IS NOT NULL")} AS o
      FROM stg_headers_c h) x"""

HEADER_VENDOR_SITE_IDS = with_cleaned("stg_headers", "ref_codes") + f""", {_SUPPLIERS},
v AS (SELECT h.*, CASE WHEN h.vendor_num IS NOT NULL AND h.vendor_name IS NOT NULL
        AND (SELECT count(*) FROM sup WHERE sup.code = h.vendor_num) = 1
        THEN (SELECT min(ref_id) FROM sup WHERE sup.code = h.vendor_num) END AS vid
      FROM stg_headers_c h),
site AS (SELECT * FROM ref_codes_c WHERE system = 'TARGET' AND kind = 'SUPPLIER_SITE'
         AND org_id = {UNIT_ID} AND {NOT_EXPIRED}),
o AS (SELECT v.*, {resolve_outcome(
    "SELECT count(*) FROM site WHERE site.parent_id = v.vid AND upper(site.code) = upper(v.vendor_site_code)",
    "v.vid IS NOT NULL AND v.vendor_site_code IS NOT NULL")} AS o FROM v)
SELECT shipment_header_id, vendor_site_code,
  CASE WHEN o = 'resolved' THEN (SELECT min(ref_id) FROM site WHERE site.parent_id = o.vid
       AND upper(site.code) = upper(o.vendor_site_code)) END AS vendor_site_id_r12, o AS outcome
FROM o"""

_LOC = f"""loc AS (SELECT * FROM ref_codes_c WHERE system = 'TARGET' AND kind = 'LOCATION'
  AND {NOT_EXPIRED})"""


def _loc_lookup(col: str) -> str:
    return f"CASE WHEN upper({col}) = 'CORPORATE' THEN {col} ELSE '0' || {col} END"


LINE_LOCATION_IDS = with_cleaned("stg_lines", "ref_codes") + f""", {_LOC},
k AS (SELECT l.*, {_loc_lookup('l.location_code')} AS lk, {_loc_lookup('l.deliverto')} AS dk
      FROM stg_lines_c l),
o AS (SELECT k.*,
  {resolve_outcome("SELECT count(*) FROM loc WHERE loc.code = k.lk", "k.location_code IS NOT NULL")} AS lo,
  {resolve_outcome("SELECT count(*) FROM loc WHERE loc.code = k.dk", "k.deliverto IS NOT NULL")} AS dlo
  FROM k)
SELECT transaction_id,
  CASE WHEN lo = 'resolved' THEN (SELECT min(ref_id) FROM loc WHERE loc.code = o.lk) END
    AS location_id_r12, lo AS location_outcome,
  CASE WHEN dlo = 'resolved' THEN (SELECT min(ref_id) FROM loc WHERE loc.code = o.dk) END
    AS deliver_to_location_id_r12, dlo AS deliver_to_outcome
FROM o"""

_EMP = f"""emp AS (SELECT * FROM ref_codes_c WHERE system = 'TARGET' AND kind = 'PERSON'
  AND type_id = 6 AND start_date IS NOT NULL AND end_date IS NOT NULL
  AND start_date <= {AS_OF} AND {AS_OF} <= end_date)"""

HEADER_EMPLOYEE_IDS = with_cleaned("stg_headers", "ref_codes") + f""", {_EMP},
o AS (SELECT h.*, {resolve_outcome(
    "SELECT count(*) FROM emp WHERE upper(emp.name) = upper(h.employee_name)",
    "h.employee_name IS NOT NULL AND h.employee_number IS NOT NULL")} AS o FROM stg_headers_c h)
SELECT shipment_header_id, employee_name,
  CASE WHEN o = 'resolved' THEN (SELECT min(ref_id) FROM emp
       WHERE upper(emp.name) = upper(o.employee_name)) END AS employee_id_r12, o AS outcome
FROM o"""

_TERMS = """terms AS (SELECT * FROM ref_codes_c WHERE system = 'TARGET' AND kind = 'TERMS'
  AND upper(flag) = 'Y')"""

HEADER_TERMS_IDS = with_cleaned("stg_headers", "ref_codes") + f""", {_TERMS},
o AS (SELECT h.*, NULLIF(trim(h.payment_terms), '') AS tk FROM stg_headers_c h),
r AS (SELECT o.*, {resolve_outcome("SELECT count(*) FROM terms WHERE terms.name = o.tk",
                                   "o.payment_terms IS NOT NULL")} AS o FROM o)
SELECT shipment_header_id, payment_terms,
  CASE WHEN o = 'resolved' THEN (SELECT min(ref_id) FROM terms WHERE terms.name = r.tk) END
    AS payment_terms_id_r12, o AS outcome
FROM r"""

HEADER_TERMS_IDS_WITH_MAP = with_cleaned("stg_headers", "ref_codes") + f""", {_TERMS},
vm AS (SELECT * FROM ref_codes_c WHERE system = 'TARGET' AND kind = 'VALUE_MAP'
       AND code = 'AP_TERMS_MAP' AND {NOT_EXPIRED}),
a AS (SELECT h.shipment_header_id, h.payment_terms, NULLIF(trim(h.payment_terms), '') AS tk,
        (SELECT count(*) FROM vm WHERE vm.name = h.payment_terms) AS mn,
        (SELECT min(vm.value) FROM vm WHERE vm.name = h.payment_terms) AS mv
      FROM stg_headers_c h),
b AS (SELECT a.*, (SELECT count(*) FROM terms WHERE terms.name = a.tk) AS dn,
        NULLIF(trim(CASE WHEN mn = 1 THEN mv END), '') AS mk FROM a),
c AS (SELECT b.*, (SELECT count(*) FROM terms WHERE terms.name = b.mk) AS an FROM b)
SELECT shipment_header_id, payment_terms,
  CASE WHEN payment_terms IS NULL THEN NULL
       WHEN dn = 1 THEN (SELECT min(ref_id) FROM terms WHERE terms.name = c.tk)
       WHEN mn = 1 AND mv IS NOT NULL AND an = 1
         THEN (SELECT min(ref_id) FROM terms WHERE terms.name = c.mk) END AS payment_terms_id_r12,
  CASE WHEN payment_terms IS NULL THEN 'skipped'
       WHEN dn = 1 THEN 'resolved'
       WHEN mn = 1 AND mv IS NOT NULL AND an = 1 THEN 'mapped'
       WHEN dn > 1 OR mn > 1 OR (mn = 1 AND mv IS NOT NULL AND an > 1) THEN 'ambiguous'
       ELSE 'missing' END AS outcome
FROM c"""

_CATS = """cats AS (
  SELECT c.ref_id, upper(c.code) AS ucode
  FROM ref_codes_c c
  JOIN ref_codes_c m ON m.system = 'TARGET' AND m.kind = 'CATEGORY_SET_MEMBER' AND m.ref_id = c.ref_id
  JOIN ref_codes_c s ON s.system = 'TARGET' AND s.kind = 'CATEGORY_SET' AND s.name = 'Inventory'
    AND m.parent_id = s.ref_id
  WHERE c.system = 'TARGET' AND c.kind = 'CATEGORY' AND c.flag = 'Y')"""

LINE_CATEGORY_IDS = with_cleaned("stg_lines", "ref_codes") + f""", {_CATS},
o AS (SELECT l.*, upper(split_part(l.category, '.', 1)) AS seg FROM stg_lines_c l),
r AS (SELECT o.*, {resolve_outcome("SELECT count(*) FROM cats WHERE cats.ucode = o.seg",
                                   "o.category IS NOT NULL")} AS o FROM o)
SELECT transaction_id, category,
  CASE WHEN o = 'resolved' THEN (SELECT min(ref_id) FROM cats WHERE cats.ucode = r.seg) END
    AS category_id_r12, o AS outcome
FROM r"""

LINE_UOM_CODES = with_cleaned("stg_lines", "ref_codes") + f""",
u AS (SELECT * FROM ref_codes_c WHERE system = 'TARGET' AND kind = 'UOM' AND {NOT_EXPIRED}),
r AS (SELECT l.*, {resolve_outcome("SELECT count(*) FROM u WHERE u.code = l.uom",
                                   "l.uom IS NOT NULL")} AS o FROM stg_lines_c l)
SELECT transaction_id, uom, CASE WHEN o = 'resolved' THEN uom END AS uom_r12, o AS outcome FROM r"""

LINE_REASON_IDS = with_cleaned("stg_lines", "ref_codes") + f""",
rs AS (SELECT * FROM ref_codes_c WHERE system = 'TARGET' AND kind = 'REASON'),
r AS (SELECT l.*, {resolve_outcome("SELECT count(*) FROM rs WHERE upper(rs.name) = upper(l.reason_name)",
                                   "l.reason_name IS NOT NULL")} AS o FROM stg_lines_c l)
SELECT transaction_id, reason_name,
  CASE WHEN o = 'resolved' THEN (SELECT min(ref_id) FROM rs
       WHERE upper(rs.name) = upper(r.reason_name)) END AS reason_id_r12, o AS outcome
FROM r"""

_POS = f"""pos AS (SELECT * FROM target_pos_c WHERE authorization_status = 'APPROVED'
  AND enabled_flag = 'Y'
  AND (start_date_active IS NULL OR start_date_active <= {AS_OF})
  AND (end_date_active IS NULL OR end_date_active >= {AS_OF})
  AND org_id = {UNIT_ID})"""

_PO_HEADER = f""", {_POS},
ph AS (SELECT l.*, {resolve_outcome(
    "SELECT count(DISTINCT po_header_id) FROM pos WHERE pos.segment1 = l.po_number",
    "l.po_number IS NOT NULL")} AS ho FROM stg_lines_c l),
ph2 AS (SELECT ph.*, CASE WHEN ho = 'resolved' THEN (SELECT min(po_header_id) FROM pos
          WHERE pos.segment1 = ph.po_number) END AS hid FROM ph)"""

LINE_PO_HEADER_IDS = with_cleaned("stg_lines", "ref_codes", "target_pos") + _PO_HEADER + """
SELECT transaction_id, po_number, hid AS po_header_id_r12, ho AS outcome FROM ph2"""

_DIST_MATCH = """FROM target_pos_c d WHERE d.po_header_id = ph2.hid AND d.line_num = ph2.po_line_num
      AND d.shipment_num = ph2.shipment_num AND d.distribution_num = ph2.po_distribution_num
      AND d.org_id = """ + UNIT_ID

LINE_PO_DISTRIBUTION_IDS = with_cleaned("stg_lines", "ref_codes", "target_pos") + _PO_HEADER + f""",
r AS (SELECT ph2.*, {resolve_outcome(
    "SELECT count(*) " + _DIST_MATCH,
    "ph2.po_line_num IS NOT NULL AND ph2.shipment_num IS NOT NULL "
    "AND ph2.po_distribution_num IS NOT NULL AND ph2.hid IS NOT NULL")} AS o,
    (SELECT min(d.po_line_id) {_DIST_MATCH}) AS l_id,
    (SELECT min(d.line_location_id) {_DIST_MATCH}) AS ll_id,
    (SELECT min(d.po_distribution_id) {_DIST_MATCH}) AS d_id
  FROM ph2)
SELECT transaction_id, CASE WHEN o = 'resolved' THEN l_id END AS po_line_id_r12,
  CASE WHEN o = 'resolved' THEN ll_id END AS po_line_location_id_r12,
  CASE WHEN o = 'resolved' THEN d_id END AS po_distribution_id_r12, o AS outcome
FROM r"""

ALREADY_RECEIVED_LINES = with_cleaned("stg_lines", "target_rcv") + """
SELECT l.transaction_id, l.shipment_line_id,
  EXISTS (SELECT 1 FROM target_rcv_c t WHERE t.source_table = 'RCV_TRANSACTIONS'
    AND t.po_header_id = l.po_header_id_r12 AND t.po_line_id = l.po_line_id_r12
    AND t.po_line_location_id = l.po_line_location_id_r12
    AND t.po_distribution_id = l.po_distribution_id_r12
    AND t.interface_source_line_id = l.shipment_line_id) AS already_received
FROM stg_lines_c l"""

LINE_HEADER_LINKS = with_cleaned("stg_lines", "stg_headers") + """
SELECT l.transaction_id, l.shipment_header_id,
  CASE WHEN (SELECT count(*) FROM stg_headers_c h WHERE h.shipment_header_id = l.shipment_header_id) = 1
       THEN (SELECT min(h.header_interface_id) FROM stg_headers_c h
             WHERE h.shipment_header_id = l.shipment_header_id) END AS header_interface_id,
  CASE (SELECT count(*) FROM stg_headers_c h WHERE h.shipment_header_id = l.shipment_header_id)
    WHEN 0 THEN 'missing' WHEN 1 THEN 'resolved' ELSE 'ambiguous' END AS outcome
FROM stg_lines_c l"""

RUN_OPERATING_UNIT = with_cleaned("ref_codes") + f""",
u AS (SELECT * FROM ref_codes_c WHERE system = 'TARGET' AND kind = 'OPERATING_UNIT'
      AND name = 'Domestic Merchandise' AND {ACTIVE})
SELECT 'Domestic Merchandise' AS unit_name,
  CASE WHEN count(*) = 1 THEN min(ref_id) END AS unit_id,
  CASE WHEN count(*) = 1 THEN min(parent_id) END AS ledger_id,
  CASE count(*) WHEN 0 THEN 'missing' WHEN 1 THEN 'resolved' ELSE 'ambiguous' END AS outcome
FROM u"""

ORGANIZATIONS_OF_UNIT = with_cleaned("ref_codes") + f""",
org AS (SELECT * FROM ref_codes_c WHERE system = 'TARGET' AND kind = 'ORGANIZATION')
SELECT c.code,
  CASE WHEN count(q.ref_id) = 1 THEN min(q.ref_id) END AS organization_id,
  CASE count(q.ref_id) WHEN 0 THEN 'missing' WHEN 1 THEN 'resolved' ELSE 'ambiguous' END AS outcome
FROM (SELECT DISTINCT code FROM org WHERE code IS NOT NULL) c
LEFT JOIN org q ON q.code = c.code AND q.parent_id = {UNIT_ID}
  AND (q.end_date IS NULL OR q.end_date >= {AS_OF})
GROUP BY c.code"""

CONVERSION_USERS = with_cleaned("ref_codes") + f""",
u AS (SELECT * FROM ref_codes_c WHERE system = 'TARGET' AND kind = 'USER' AND {ACTIVE}),
v AS (SELECT 'exact' AS variant, count(*) AS n, min(ref_id) AS id FROM u WHERE name = 'CONVUSER'
      UNION ALL
      SELECT 'any_case', count(*), min(ref_id) FROM u WHERE upper(name) = 'CONVUSER')
SELECT variant, CASE WHEN n = 1 THEN id END AS user_id,
  CASE n WHEN 0 THEN 'missing' WHEN 1 THEN 'resolved' ELSE 'ambiguous' END AS outcome
FROM v"""

# Open purchasing periods of the run's ledger containing the run day.
PURCHASING_OPEN_COUNT = f"""(SELECT count(*) FROM ref_codes_c p
WHERE p.system = 'TARGET' AND p.kind = 'PERIOD' AND p.status = 'O' AND p.org_id = {LEDGER_ID}
  AND p.parent_id = (SELECT CASE WHEN count(*) = 1 THEN min(ref_id) END FROM ref_codes_c
                     WHERE system = 'TARGET' AND kind = 'APPLICATION' AND code = 'PO')
  AND p.start_date <= CAST({AS_OF_DAY} AS TIMESTAMP) AND CAST({AS_OF_DAY} AS TIMESTAMP) < p.end_date)"""

# Inventory periods of the run's organization containing the run day.
INVENTORY_OPEN_COUNT = f"""(SELECT count(*) FROM ref_codes_c p
WHERE p.system = 'TARGET' AND p.kind = 'INV_PERIOD'
  AND EXISTS (SELECT 1 FROM ref_codes_c o WHERE o.system = 'TARGET' AND o.kind = 'ORGANIZATION'
                AND upper(o.code) = 'DMI' AND o.ref_id = p.org_id)
  AND CAST(p.start_date AS DATE) <= {AS_OF_DAY} AND {AS_OF_DAY} <= CAST(p.end_date AS DATE))"""

OPEN_PURCHASING_PERIODS = with_cleaned("ref_codes") + f"""
SELECT {LEDGER_ID} AS ledger_id, {PURCHASING_OPEN_COUNT} AS open_count,
  {PURCHASING_OPEN_COUNT} > 0 AS is_open"""

OPEN_INVENTORY_PERIODS = with_cleaned("ref_codes") + f"""
SELECT {INVENTORY_OPEN_COUNT} AS open_count, {INVENTORY_OPEN_COUNT} > 0 AS is_open"""

RUN_CONSTANTS = with_cleaned("ref_codes") + f"""
SELECT
  (SELECT CASE WHEN count(*) = 1 THEN min(ref_id) END FROM ref_codes_c WHERE system = 'TARGET'
     AND kind = 'USER' AND name = 'CONVUSER' AND {ACTIVE}) AS user_id,
  {UNIT_ID} AS unit_id,
  {LEDGER_ID} AS ledger_id,
  (SELECT CASE WHEN count(*) = 1 THEN min(ref_id) END FROM ref_codes_c WHERE system = 'TARGET'
     AND kind = 'ORGANIZATION' AND upper(code) = 'DMI') AS inventory_org_id,
  (SELECT CASE WHEN count(*) = 1 THEN min(parent_id) END FROM ref_codes_c WHERE system = 'TARGET'
     AND kind = 'CATEGORY_SET' AND name = 'Inventory') AS default_category_id"""
