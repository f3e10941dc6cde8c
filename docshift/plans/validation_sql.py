"""SQL statements of what the validation, load, reconciliation and audit
reports return (DuckDB), with the default run constants."""

from docshift.plans.lookups_sql import (
    ACTIVE, INVENTORY_OPEN_COUNT, NOT_EXPIRED, PURCHASING_OPEN_COUNT, UNIT_ID,
)
from docshift.plans.sql_common import AS_OF, resolve_outcome, with_cleaned
from docshift.sources.schemas import INTERFACE_WIDTHS

VALIDATE_PICK = "upper(process_status) IN ('NEW', 'VALIDATION ERROR', 'IMPORT ERROR')"
LOAD_PICK = "upper(process_status) = 'VALIDATED'"

ROWS_BY_PURPOSE = with_cleaned("stg_headers", "stg_lines") + f"""
SELECT 'header' AS entity, shipment_header_id, CAST(NULL AS BIGINT) AS transaction_id,
  process_status, 'validate' AS purpose FROM stg_headers_c
WHERE scope_id IS NOT NULL AND {VALIDATE_PICK}
UNION ALL
SELECT 'header', shipment_header_id, NULL, process_status, 'load' FROM stg_headers_c
WHERE scope_id IS NOT NULL AND {LOAD_PICK}
UNION ALL
SELECT 'line', shipment_header_id, transaction_id, process_status, 'validate' FROM stg_lines_c
WHERE scope_id IS NOT NULL AND {VALIDATE_PICK}
UNION ALL
SELECT 'line', shipment_header_id, transaction_id, process_status, 'load' FROM stg_lines_c
WHERE scope_id IS NOT NULL AND {LOAD_PICK}"""

_LINE_RULE_OUTCOMES = f""",
sup AS (SELECT * FROM ref_codes_c WHERE system = 'TARGET' AND kind = 'SUPPLIER' AND flag = 'Y'
        AND {ACTIVE}),
u AS (SELECT * FROM ref_codes_c WHERE system = 'TARGET' AND kind = 'UOM' AND {NOT_EXPIRED}),
rs AS (SELECT * FROM ref_codes_c WHERE system = 'TARGET' AND kind = 'REASON'),
o AS (SELECT l.transaction_id,
  {resolve_outcome("SELECT count(*) FROM sup WHERE sup.code = l.vendor",
                   "l.vendor IS NOT NULL AND l.vendor_name IS NOT NULL")} AS vo,
  {resolve_outcome("SELECT count(*) FROM u WHERE u.code = l.uom", "l.uom IS NOT NULL")} AS uo,
  {resolve_outcome("SELECT count(*) FROM rs WHERE upper(rs.name) = upper(l.reason_name)",
                   "l.reason_name IS NOT NULL")} AS ro
  FROM stg_lines_c l),
e AS (SELECT transaction_id, list_filter([
    CASE WHEN vo IN ('missing', 'ambiguous') THEN 'vendor' END,
    CASE WHEN uo IN ('missing', 'ambiguous') THEN 'uom' END,
    CASE WHEN ro IN ('missing', 'ambiguous') THEN 'reason' END], lambda x: x IS NOT NULL) AS error_codes
  FROM o)"""

THREE_RULE_ERRORS = with_cleaned("stg_lines", "ref_codes") + _LINE_RULE_OUTCOMES + """
SELECT transaction_id, error_codes,
  CASE WHEN len(error_codes) = 0 THEN 'validated' ELSE 'validation error' END AS process_status
FROM e"""

LINES_AFTER_WRITE_BACK = with_cleaned("stg_lines", "ref_codes") + _LINE_RULE_OUTCOMES + """,
upd AS (SELECT transaction_id,
  min({'s': CASE WHEN len(error_codes) = 0 THEN 'validated' ELSE 'validation error' END,
       'm': CASE WHEN len(error_codes) > 0 THEN array_to_string(error_codes, '; ') END}) AS v
  FROM e GROUP BY transaction_id)
SELECT l.transaction_id,
  CASE WHEN upd.transaction_id IS NOT NULL THEN upd.v.s ELSE l.process_status END AS process_status,
  CASE WHEN upd.transaction_id IS NOT NULL THEN upd.v.m ELSE l.error_message END AS error_message
FROM stg_lines_c l LEFT JOIN upd ON upd.transaction_id = l.transaction_id"""

HEADER_TARGET_SLOTS = with_cleaned("stg_headers") + """
SELECT shipment_header_id, ship_to_location_code,
  CASE WHEN upper(attribute1_11i) = 'CUSTOM DECORATING' THEN 'PIC' ELSE 'RMS' END AS attribute1_r12,
  attribute2_11i AS attribute2_r12,
  '0' || COALESCE(attribute3_11i, '') AS attribute3_r12,
  attribute4_11i AS attribute4_r12, attribute5_11i AS attribute5_r12,
  attribute6_11i AS attribute6_r12, attribute7_11i AS attribute7_r12,
  attribute8_11i AS attribute8_r12,
  CASE WHEN trim(split_part(attribute9_11i, '-', 2)) = 'CMD'
       THEN split_part(attribute9_11i, '-', 1) || '-PIC' ELSE attribute9_11i END AS attribute9_r12,
  CAST(NULL AS VARCHAR) AS attribute10_r12, CAST(NULL AS VARCHAR) AS attribute11_r12
FROM stg_headers_c"""

LINE_TARGET_SLOTS = with_cleaned("stg_lines") + """
SELECT transaction_id,
  attribute1_r12_txn, attribute2_r12_txn, CAST(NULL AS VARCHAR) AS attribute3_r12_txn,
  attribute3_11i_txn AS attribute4_r12_txn, attribute5_r12_txn, attribute6_r12_txn,
  CAST(NULL AS VARCHAR) AS attribute7_r12_txn, attribute8_11i_txn AS attribute8_r12_txn,
  CAST(NULL AS VARCHAR) AS attribute9_r12_txn, attribute6_11i_txn AS attribute10_r12_txn,
  CASE WHEN attribute5_11i_txn = 'R' THEN NULL ELSE attribute5_11i_txn END AS attribute11_r12_txn,
  CAST(NULL AS VARCHAR) AS attribute12_r12_txn, attribute11_11i_txn AS attribute13_r12_txn,
  attribute4_11i_txn AS attribute14_r12_txn
FROM stg_lines_c"""

INVENTORY_ORG_ID = """(SELECT CASE WHEN count(*) = 1 THEN min(ref_id) END FROM ref_codes_c
  WHERE system = 'TARGET' AND kind = 'ORGANIZATION' AND upper(code) = 'DMI')"""

USER_ID = f"""(SELECT CASE WHEN count(*) = 1 THEN min(ref_id) END FROM ref_codes_c
  WHERE system = 'TARGET' AND kind = 'USER' AND name = 'CONVUSER' AND {ACTIVE})"""

DEFAULTED_ORGANIZATIONS = with_cleaned("stg_headers", "ref_codes") + f"""
SELECT shipment_header_id, ship_to_location_code, ship_to_organization_id,
  CASE WHEN ship_to_organization_id IS NOT NULL THEN {INVENTORY_ORG_ID} END
    AS ship_to_organization_id_r12
FROM stg_headers_c"""

LINES_UNDER_FAILED_HEADERS = with_cleaned("stg_headers", "stg_lines") + """
SELECT l.transaction_id, l.shipment_header_id,
  EXISTS (SELECT 1 FROM stg_headers_c h WHERE h.shipment_header_id = l.shipment_header_id
            AND upper(h.process_status) = 'VALIDATION ERROR') AS header_failed
FROM stg_lines_c l"""

_FAILED_DOC = """EXISTS (SELECT 1 FROM stg_lines_c f WHERE f.scope_id IS NOT NULL
  AND upper(f.process_status) = 'VALIDATION ERROR' AND f.shipment_header_id = {row}.shipment_header_id)"""

HEADERS_AFTER_LINE_CASCADE = with_cleaned("stg_headers", "stg_lines") + f"""
SELECT h.shipment_header_id, h.ship_to_location_code,
  CASE WHEN h.process_status = 'validated' AND {_FAILED_DOC.format(row='h')}
       THEN 'validation error' ELSE h.process_status END AS process_status,
  COALESCE(h.process_status = 'validated' AND {_FAILED_DOC.format(row='h')}, FALSE) AS line_failed
FROM stg_headers_c h"""

LINES_AFTER_SIBLING_CASCADE = with_cleaned("stg_lines") + f"""
SELECT l.transaction_id, l.shipment_header_id,
  CASE WHEN l.process_status = 'validated' AND {_FAILED_DOC.format(row='l')}
       THEN 'validation error' ELSE l.process_status END AS process_status,
  COALESCE(l.process_status = 'validated' AND {_FAILED_DOC.format(row='l')}, FALSE) AS sibling_failed
FROM stg_lines_c l"""

VALIDATION_STATUS_COUNTS = with_cleaned("stg_headers", "stg_lines") + """
SELECT
  (SELECT count(*) FROM stg_headers_c WHERE process_status = 'validated') AS headers_validated,
  (SELECT count(*) FROM stg_headers_c WHERE process_status = 'validation error') AS headers_failed,
  (SELECT count(*) FROM stg_lines_c WHERE process_status = 'validated') AS lines_validated,
  (SELECT count(*) FROM stg_lines_c WHERE process_status = 'validation error') AS lines_failed"""

KEY_RANGES = with_cleaned("po_conv_lines", "stg_headers") + """
SELECT (SELECT min(scope_id) FROM po_conv_lines_c) AS min_scope_id,
  (SELECT max(scope_id) FROM po_conv_lines_c) AS max_scope_id,
  (SELECT min(header_interface_id) FROM stg_headers_c WHERE process_status = 'interfaced')
    AS min_interface_id,
  (SELECT max(header_interface_id) FROM stg_headers_c WHERE process_status = 'interfaced')
    AS max_interface_id,
  (SELECT count(*) FROM stg_headers_c WHERE process_status = 'interfaced') AS interfaced_count"""

_AUDIT = with_cleaned("stg_headers", "stg_lines") + """,
audit AS (
  SELECT 1 AS run_id, 'EXTRACT' AS run_mode, 'candidate' AS entity, 'ok' AS metric,
    (SELECT count(*) FROM stg_lines_c WHERE process_stage = 'Extract') AS count
  UNION ALL SELECT 1, 'EXTRACT', 'candidate', 'failed', 0
  UNION ALL SELECT 1, 'EXTRACT', 'header', 'ok',
    (SELECT count(*) FROM stg_headers_c WHERE process_stage = 'Extract')
  UNION ALL SELECT 1, 'EXTRACT', 'header', 'failed', 0
  UNION ALL SELECT 1, 'EXTRACT', 'line', 'ok',
    (SELECT count(*) FROM stg_lines_c WHERE process_stage = 'Extract')
  UNION ALL SELECT 1, 'EXTRACT', 'line', 'failed', 0
  UNION ALL SELECT 2, 'RE-EXTRACT', 'candidate', 'ok',
    (SELECT count(*) FROM stg_lines_c WHERE process_stage = 'Extract')
  UNION ALL SELECT 2, 'RE-EXTRACT', 'candidate', 'failed', 0
  UNION ALL SELECT 2, 'RE-EXTRACT', 'header', 'ok',
    (SELECT count(*) FROM stg_headers_c WHERE process_stage = 'Extract')
  UNION ALL SELECT 2, 'RE-EXTRACT', 'header', 'failed', 0
  UNION ALL SELECT 2, 'RE-EXTRACT', 'line', 'ok',
    (SELECT count(*) FROM stg_lines_c WHERE process_stage = 'Extract')
  UNION ALL SELECT 2, 'RE-EXTRACT', 'line', 'failed', 0
  UNION ALL SELECT 3, 'VALIDATE', 'header', 'ok',
    (SELECT count(*) FROM stg_headers_c WHERE process_status = 'validated')
  UNION ALL SELECT 3, 'VALIDATE', 'header', 'failed',
    (SELECT count(*) FROM stg_headers_c WHERE process_status = 'validation error')
  UNION ALL SELECT 3, 'VALIDATE', 'line', 'ok',
    (SELECT count(*) FROM stg_lines_c WHERE process_status = 'validated')
  UNION ALL SELECT 3, 'VALIDATE', 'line', 'failed',
    (SELECT count(*) FROM stg_lines_c WHERE process_status = 'validation error')
  UNION ALL SELECT 4, 'PROCESS', e.entity, m.metric,
    CASE e.entity WHEN 'header' THEN (SELECT count(*) FROM stg_headers_c s WHERE
           (m.metric = 'interfaced_ok' AND s.process_status IN ('interfaced', 'import error', 'success'))
        OR (m.metric = 'interfaced_failed' AND s.process_status = 'load_error')
        OR (m.metric = 'imported_ok' AND s.process_status = 'success')
        OR (m.metric = 'imported_failed' AND s.process_status = 'import error'))
      ELSE (SELECT count(*) FROM stg_lines_c s WHERE
           (m.metric = 'interfaced_ok' AND s.process_status IN ('interfaced', 'import error', 'success'))
        OR (m.metric = 'interfaced_failed' AND s.process_status = 'load_error')
        OR (m.metric = 'imported_ok' AND s.process_status = 'success')
        OR (m.metric = 'imported_failed' AND s.process_status = 'import error')) END
  FROM (VALUES ('header'), ('line')) e(entity),
       (VALUES ('interfaced_ok'), ('interfaced_failed'), ('imported_ok'), ('imported_failed')) m(metric))"""

AUDIT_ROWS_ALL_MODES = _AUDIT + """
SELECT run_id, run_mode, entity, metric, CAST(count AS BIGINT) AS count FROM audit"""

PROCESS_AUDIT_REPORT = _AUDIT + """,
numbered AS (SELECT ROW_NUMBER() OVER (ORDER BY run_id, entity, metric) AS audit_id, * FROM audit)
SELECT audit_id,
  rpad(concat_ws(' ', run_mode, entity, metric), 50, ' ') || lpad(CAST(count AS VARCHAR), 10, ' ') AS line
FROM numbered WHERE run_id = 4"""

NEW_INTERFACE_IDS = with_cleaned("stg_headers", "stg_lines") + f"""
SELECT 'header' AS entity, shipment_header_id, CAST(NULL AS BIGINT) AS transaction_id,
  ship_to_location_code,
  ROW_NUMBER() OVER (ORDER BY shipment_header_id NULLS FIRST, ship_to_location_code NULLS FIRST,
                     vendor_site_code NULLS FIRST, scope_id NULLS FIRST) AS interface_id
FROM stg_headers_c WHERE scope_id IS NOT NULL AND {VALIDATE_PICK}
UNION ALL
SELECT 'line', shipment_header_id, transaction_id, NULL,
  ROW_NUMBER() OVER (ORDER BY transaction_id NULLS FIRST)
FROM stg_lines_c WHERE scope_id IS NOT NULL AND {VALIDATE_PICK}"""

HEADER_INTERFACE_ROWS = with_cleaned("stg_headers", "ref_codes") + f"""
SELECT header_interface_id, CAST(NULL AS BIGINT) AS group_id, 'PENDING' AS processing_status_code,
  'VENDOR' AS receipt_source_code, 'NEW' AS transaction_type, {AS_OF} AS creation_date,
  {AS_OF} AS last_update_date, {USER_ID} AS created_by, {USER_ID} AS last_updated_by,
  vendor_id_r12 AS vendor_id, vendor_num, vendor_site_id_r12 AS vendor_site_id, vendor_site_code,
  ship_to_location_id_r12 AS ship_to_location_id, ship_to_location_code,
  ship_to_organization_id_r12 AS ship_to_organization_id, org_id_r12 AS org_id,
  payment_terms_id_r12 AS payment_terms_id, employee_id_r12 AS employee_id,
  attribute1_r12 AS attribute1, attribute2_r12 AS attribute2, attribute3_r12 AS attribute3,
  attribute4_r12 AS attribute4, attribute5_r12 AS attribute5, attribute6_r12 AS attribute6,
  attribute7_r12 AS attribute7, attribute8_r12 AS attribute8, attribute9_r12 AS attribute9,
  attribute10_r12 AS attribute10, attribute11_r12 AS attribute11
FROM stg_headers_c WHERE scope_id IS NOT NULL AND {LOAD_PICK}"""

LINE_INTERFACE_ROWS = with_cleaned("stg_lines") + f"""
SELECT interface_transaction_id, header_interface_id, CAST(NULL AS BIGINT) AS group_id,
  'PENDING' AS processing_status_code, 'PENDING' AS transaction_status_code,
  'VENDOR' AS receipt_source_code, 'RECEIVE' AS transaction_type,
  'DELIVER' AS auto_transact_code, 'PO' AS source_document_code, 'BATCH' AS processing_mode_code,
  'Y' AS validation_flag, {AS_OF} AS transaction_date, {AS_OF} AS creation_date,
  receipt_quantity AS quantity, uom_r12 AS uom_code, destination_type_code,
  shipment_line_id AS interface_source_line_id, location_id_r12 AS location_id,
  location_id_r12 AS ship_to_location_id, location_id_r12 AS deliver_to_location_id,
  txn_vendor_id_r12 AS vendor_id, po_header_id_r12 AS po_header_id, po_line_id_r12 AS po_line_id,
  po_line_location_id_r12 AS po_line_location_id, po_distribution_id_r12 AS po_distribution_id,
  employee_id_r12 AS employee_id, CAST(NULL AS BIGINT) AS item_id,
  attribute1_r12_txn AS attribute1, attribute2_r12_txn AS attribute2,
  attribute3_r12_txn AS attribute3, attribute4_r12_txn AS attribute4,
  attribute5_r12_txn AS attribute5, attribute6_r12_txn AS attribute6,
  attribute7_r12_txn AS attribute7, attribute8_r12_txn AS attribute8,
  attribute9_r12_txn AS attribute9, attribute10_r12_txn AS attribute10,
  attribute11_r12_txn AS attribute11, attribute12_r12_txn AS attribute12,
  attribute13_r12_txn AS attribute13, attribute14_r12_txn AS attribute14
FROM stg_lines_c WHERE scope_id IS NOT NULL AND {LOAD_PICK}"""

_BATCH = with_cleaned("stg_headers", "stg_lines") + """,
ih AS (SELECT * FROM stg_headers_c WHERE process_status = 'interfaced'
       AND header_interface_id IS NOT NULL),
p AS (SELECT min(header_interface_id) AS m, max(header_interface_id) AS mx, count(*) AS c FROM ih),
q AS (SELECT m, CASE WHEN c > {size} THEN CAST(round(CAST(c AS DECIMAL(38,6)) / {size}, 0) AS BIGINT)
                     ELSE 1 END AS n, mx FROM p),
w AS (SELECT m, CAST(round(CAST(mx - m AS DECIMAL(38,6)) / n, 0) AS BIGINT) AS w FROM q),
hb AS (SELECT ih.header_interface_id,
         {base} + CAST(floor((ih.header_interface_id - w.m) / (w.w + 1)) AS BIGINT) AS group_id
       FROM ih, w)"""

IMPORT_BATCHES = _BATCH.format(size=10000, base=1) + """
SELECT 'header' AS entity, header_interface_id, header_interface_id AS interface_id, group_id FROM hb
UNION ALL
SELECT 'line', l.header_interface_id, l.interface_transaction_id,
  (SELECT min(hb.group_id) FROM hb WHERE hb.header_interface_id = l.header_interface_id)
FROM stg_lines_c l
WHERE EXISTS (SELECT 1 FROM hb WHERE hb.header_interface_id = l.header_interface_id)"""

_COUNTING = """
SELECT e.{id} AS iid, list_sort(list_distinct(list(e.error_message))) AS msgs
FROM import_errors_c e
WHERE e.interface_type = 'RCV-856' AND e.table_name = '{table}'
  AND EXISTS (SELECT 1 FROM target_rcv_c t WHERE t.source_table = '{table}'
                AND t.interface_id = e.{id} AND upper(t.processing_status_code) = 'ERROR'
                AND t.group_id = e.batch_id)
GROUP BY e.{id}"""

HEADER_IMPORT_FAILURES = with_cleaned("stg_headers", "target_rcv", "import_errors") + f""",
errs AS ({_COUNTING.format(id='interface_header_id', table='RCV_HEADERS_INTERFACE')})
SELECT h.shipment_header_id, h.header_interface_id, 'import error' AS process_status,
  errs.msgs AS error_messages
FROM stg_headers_c h JOIN errs ON errs.iid = h.header_interface_id"""

LINE_IMPORT_FAILURES = with_cleaned("stg_lines", "target_rcv", "import_errors") + f""",
errs AS ({_COUNTING.format(id='interface_line_id', table='RCV_TRANSACTIONS_INTERFACE')})
SELECT l.transaction_id, l.interface_transaction_id, 'import error' AS process_status,
  errs.msgs AS error_messages
FROM stg_lines_c l JOIN errs ON errs.iid = l.interface_transaction_id"""

ONE_HOP_IMPORT_CASCADE = with_cleaned("stg_headers", "stg_lines") + """,
hset AS (SELECT DISTINCT header_interface_id AS id FROM stg_lines_c
         WHERE upper(process_status) = 'IMPORT ERROR' AND header_interface_id IS NOT NULL),
lset AS (SELECT DISTINCT header_interface_id AS id FROM stg_headers_c
         WHERE upper(process_status) = 'IMPORT ERROR' AND header_interface_id IS NOT NULL)
SELECT 'header' AS entity, shipment_header_id, CAST(NULL AS BIGINT) AS transaction_id,
  header_interface_id,
  CASE WHEN header_interface_id IN (SELECT id FROM hset) THEN 'import error'
       ELSE process_status END AS process_status,
  COALESCE(header_interface_id IN (SELECT id FROM hset), FALSE) AS cascaded
FROM stg_headers_c
UNION ALL
SELECT 'line', shipment_header_id, transaction_id, header_interface_id,
  CASE WHEN header_interface_id IN (SELECT id FROM lset) THEN 'import error'
       ELSE process_status END,
  COALESCE(header_interface_id IN (SELECT id FROM lset), FALSE)
FROM stg_lines_c"""

ROWS_MARKED_IMPORTED = with_cleaned("stg_headers", "stg_lines") + """
SELECT 'header' AS entity, shipment_header_id, CAST(NULL AS BIGINT) AS transaction_id,
  CASE WHEN process_status = 'interfaced' AND group_id IS NOT NULL THEN 'success'
       ELSE process_status END AS process_status,
  COALESCE(process_status = 'interfaced' AND group_id IS NOT NULL, FALSE) AS changed
FROM stg_headers_c
UNION ALL
SELECT 'line', shipment_header_id, transaction_id,
  CASE WHEN process_status = 'interfaced' AND group_id IS NOT NULL THEN 'success'
       ELSE process_status END,
  COALESCE(process_status = 'interfaced' AND group_id IS NOT NULL, FALSE)
FROM stg_lines_c"""

_FLAGGED = with_cleaned("stg_headers", "stg_lines") + """,
docs AS (SELECT shipment_header_id FROM stg_headers_c
         WHERE scope_id IS NOT NULL AND upper(process_status) = 'RE-PROCESS'
         UNION
         SELECT shipment_header_id FROM stg_lines_c
         WHERE scope_id IS NOT NULL AND upper(process_status) = 'RE-PROCESS')"""

REEXTRACT_SHIPMENTS = _FLAGGED + """
SELECT DISTINCT l.po_line_location_id FROM stg_lines_c l
WHERE l.scope_id IS NOT NULL AND l.shipment_header_id IN (SELECT shipment_header_id FROM docs)
  AND COALESCE(lower(l.process_status) NOT IN ('interfaced', 'success'), TRUE)
  AND l.po_line_location_id IS NOT NULL"""

PURGED_STAGING_ROWS = _FLAGGED + """
SELECT 'header' AS entity, shipment_header_id, CAST(NULL AS BIGINT) AS transaction_id,
  ship_to_location_code, process_status
FROM stg_headers_c
WHERE scope_id IS NOT NULL AND shipment_header_id IN (SELECT shipment_header_id FROM docs)
UNION ALL
SELECT 'line', shipment_header_id, transaction_id, NULL, process_status FROM stg_lines_c
WHERE scope_id IS NOT NULL AND shipment_header_id IN (SELECT shipment_header_id FROM docs)
  AND COALESCE(lower(process_status) NOT IN ('interfaced', 'success'), TRUE)"""


def _fails(outcome: str) -> str:
    return f"{outcome} IN ('missing', 'ambiguous')"


def _loc_key(col: str) -> str:
    return f"CASE WHEN upper({col}) = 'CORPORATE' THEN {col} ELSE '0' || {col} END"


HEADER_VALIDATION_CTES = f"""
sup AS (SELECT * FROM ref_codes_c WHERE system = 'TARGET' AND kind = 'SUPPLIER' AND flag = 'Y'
        AND {ACTIVE}),
site AS (SELECT * FROM ref_codes_c WHERE system = 'TARGET' AND kind = 'SUPPLIER_SITE'
         AND org_id = {UNIT_ID} AND {NOT_EXPIRED}),
loc AS (SELECT * FROM ref_codes_c WHERE system = 'TARGET' AND kind = 'LOCATION' AND {NOT_EXPIRED}),
emp AS (SELECT * FROM ref_codes_c WHERE system = 'TARGET' AND kind = 'PERSON' AND type_id = 6
        AND start_date IS NOT NULL AND end_date IS NOT NULL
        AND start_date <= {AS_OF} AND {AS_OF} <= end_date),
terms AS (SELECT * FROM ref_codes_c WHERE system = 'TARGET' AND kind = 'TERMS' AND upper(flag) = 'Y'),
vm AS (SELECT * FROM ref_codes_c WHERE system = 'TARGET' AND kind = 'VALUE_MAP'
       AND code = 'AP_TERMS_MAP' AND {NOT_EXPIRED}),
p AS (SELECT * FROM stg_headers_c WHERE scope_id IS NOT NULL AND {VALIDATE_PICK}),
a AS (SELECT p.*,
  {resolve_outcome("SELECT count(*) FROM sup WHERE sup.code = p.vendor_num",
                   "p.vendor_num IS NOT NULL AND p.vendor_name IS NOT NULL")} AS vo,
  {_loc_key('p.ship_to_location_code')} AS lk,
  {resolve_outcome("SELECT count(*) FROM emp WHERE upper(emp.name) = upper(p.employee_name)",
                   "p.employee_name IS NOT NULL AND p.employee_number IS NOT NULL")} AS eo,
  NULLIF(trim(p.payment_terms), '') AS tk,
  (SELECT count(*) FROM vm WHERE vm.name = p.payment_terms) AS mn,
  (SELECT min(vm.value) FROM vm WHERE vm.name = p.payment_terms) AS mv
  FROM p),
b AS (SELECT a.*,
  CASE WHEN vo = 'resolved' THEN (SELECT min(ref_id) FROM sup WHERE sup.code = a.vendor_num) END AS vid,
  {resolve_outcome("SELECT count(*) FROM loc WHERE loc.code = a.lk",
                   "a.ship_to_location_code IS NOT NULL")} AS lo,
  (SELECT count(*) FROM terms WHERE terms.name = a.tk) AS dn,
  NULLIF(trim(CASE WHEN mn = 1 THEN mv END), '') AS mk
  FROM a),
c AS (SELECT b.*,
  {resolve_outcome("SELECT count(*) FROM site WHERE site.parent_id = b.vid "
                   "AND upper(site.code) = upper(b.vendor_site_code)",
                   "b.vid IS NOT NULL AND b.vendor_site_code IS NOT NULL")} AS so,
  (SELECT count(*) FROM terms WHERE terms.name = b.mk) AS an
  FROM b),
d AS (SELECT c.*,
  CASE WHEN payment_terms IS NULL THEN 'skipped' WHEN dn = 1 THEN 'resolved'
       WHEN mn = 1 AND mv IS NOT NULL AND an = 1 THEN 'mapped'
       WHEN dn > 1 OR mn > 1 OR (mn = 1 AND mv IS NOT NULL AND an > 1) THEN 'ambiguous'
       ELSE 'missing' END AS tho,
  list_filter([
    CASE WHEN NOT ({PURCHASING_OPEN_COUNT} > 0) THEN 'purchasing_period' END,
    CASE WHEN NOT ({INVENTORY_OPEN_COUNT} > 0) THEN 'inventory_period' END,
    CASE WHEN {_fails('vo')} THEN 'vendor' END,
    CASE WHEN {_fails('so')} THEN 'vendor_site' END,
    CASE WHEN {_fails('lo')} THEN 'ship_to_location' END,
    CASE WHEN {_fails('eo')} THEN 'employee' END,
    NULL], lambda x: x IS NOT NULL) AS codes
  FROM c),
vh AS (SELECT shipment_header_id, ship_to_location_code, vendor_site_code, scope_id, header_interface_id AS old_interface_id, vid AS vendor_id_r12,
  CASE WHEN so = 'resolved' THEN (SELECT min(ref_id) FROM site WHERE site.parent_id = d.vid
       AND upper(site.code) = upper(d.vendor_site_code)) END AS vendor_site_id_r12,
  CASE WHEN lo = 'resolved' THEN (SELECT min(ref_id) FROM loc WHERE loc.code = d.lk) END
    AS ship_to_location_id_r12,
  CASE WHEN eo = 'resolved' THEN (SELECT min(ref_id) FROM emp
       WHERE upper(emp.name) = upper(d.employee_name)) END AS employee_id_r12,
  CASE WHEN tho = 'resolved' THEN (SELECT min(ref_id) FROM terms WHERE terms.name = d.tk)
       WHEN tho = 'mapped' THEN (SELECT min(ref_id) FROM terms WHERE terms.name = d.mk) END
    AS payment_terms_id_r12,
  {UNIT_ID} AS org_id_r12,
  CASE WHEN ship_to_organization_id IS NOT NULL THEN {INVENTORY_ORG_ID} END
    AS ship_to_organization_id_r12,
  {USER_ID} AS created_by,
  CASE WHEN {_fails('tho')} THEN list_append(codes, 'payment_terms') ELSE codes END AS error_codes,
  CASE WHEN len(codes) > 0 OR {_fails('tho')} THEN 'validation error' ELSE 'validated' END
    AS process_status,
  'Validation' AS process_stage
FROM d)"""

VALIDATED_HEADERS = with_cleaned("stg_headers", "ref_codes") + ",\n" + HEADER_VALIDATION_CTES + """
SELECT shipment_header_id, ship_to_location_code, vendor_id_r12, vendor_site_id_r12,
  ship_to_location_id_r12, employee_id_r12, payment_terms_id_r12, org_id_r12,
  ship_to_organization_id_r12, created_by, error_codes, process_status, process_stage
FROM vh"""



# Lines are validated against the headers as they stand after the header
# pass: picked headers with their new status and dense id, others as stored.
LINE_VALIDATION_CTES = f"""hnew AS (SELECT shipment_header_id, process_status,
  ROW_NUMBER() OVER (ORDER BY shipment_header_id NULLS FIRST, ship_to_location_code NULLS FIRST,
                     vendor_site_code NULLS FIRST, scope_id NULLS FIRST) AS header_interface_id
  FROM vh
  UNION ALL
  SELECT shipment_header_id, process_status, header_interface_id FROM stg_headers_c
  WHERE NOT (scope_id IS NOT NULL AND COALESCE({VALIDATE_PICK}, FALSE))),
cats AS (
  SELECT c.ref_id, upper(c.code) AS ucode FROM ref_codes_c c
  JOIN ref_codes_c m ON m.system = 'TARGET' AND m.kind = 'CATEGORY_SET_MEMBER' AND m.ref_id = c.ref_id
  JOIN ref_codes_c s ON s.system = 'TARGET' AND s.kind = 'CATEGORY_SET' AND s.name = 'Inventory'
    AND m.parent_id = s.ref_id
  WHERE c.system = 'TARGET' AND c.kind = 'CATEGORY' AND c.flag = 'Y'),
u AS (SELECT * FROM ref_codes_c WHERE system = 'TARGET' AND kind = 'UOM' AND {NOT_EXPIRED}),
rs AS (SELECT * FROM ref_codes_c WHERE system = 'TARGET' AND kind = 'REASON'),
pos AS (SELECT * FROM target_pos_c WHERE authorization_status = 'APPROVED' AND enabled_flag = 'Y'
  AND (start_date_active IS NULL OR start_date_active <= {AS_OF})
  AND (end_date_active IS NULL OR end_date_active >= {AS_OF}) AND org_id = {UNIT_ID}),
l0 AS (SELECT * FROM stg_lines_c WHERE scope_id IS NOT NULL AND {VALIDATE_PICK}),
l1 AS (SELECT l0.*,
  EXISTS (SELECT 1 FROM hnew h WHERE h.shipment_header_id = l0.shipment_header_id
            AND upper(h.process_status) = 'VALIDATION ERROR') AS hf,
  {resolve_outcome("SELECT count(*) FROM sup WHERE sup.code = l0.vendor",
                   "l0.vendor IS NOT NULL AND l0.vendor_name IS NOT NULL")} AS vo,
  upper(split_part(l0.category, '.', 1)) AS seg,
  {_loc_key('l0.location_code')} AS lk, {_loc_key('l0.deliverto')} AS dk,
  {resolve_outcome("SELECT count(*) FROM emp WHERE upper(emp.name) = upper(l0.employee_name)",
                   "l0.employee_name IS NOT NULL AND l0.employee_number IS NOT NULL")} AS eo,
  {resolve_outcome("SELECT count(DISTINCT po_header_id) FROM pos WHERE pos.segment1 = l0.po_number",
                   "l0.po_number IS NOT NULL")} AS ho,
  {resolve_outcome("SELECT count(*) FROM rs WHERE upper(rs.name) = upper(l0.reason_name)",
                   "l0.reason_name IS NOT NULL")} AS ro,
  {resolve_outcome("SELECT count(*) FROM u WHERE u.code = l0.uom", "l0.uom IS NOT NULL")} AS uo,
  (SELECT count(*) FROM hnew h WHERE h.shipment_header_id = l0.shipment_header_id) AS hn
  FROM l0),
l2 AS (SELECT l1.*,
  CASE WHEN vo = 'resolved' THEN (SELECT min(ref_id) FROM sup WHERE sup.code = l1.vendor) END AS vid,
  CASE WHEN ho = 'resolved' THEN (SELECT min(po_header_id) FROM pos
       WHERE pos.segment1 = l1.po_number) END AS hid,
  {resolve_outcome("SELECT count(*) FROM cats WHERE cats.ucode = l1.seg",
                   "l1.category IS NOT NULL")} AS co,
  {resolve_outcome("SELECT count(*) FROM loc WHERE loc.code = l1.lk",
                   "l1.location_code IS NOT NULL")} AS lo,
  {resolve_outcome("SELECT count(*) FROM loc WHERE loc.code = l1.dk",
                   "l1.deliverto IS NOT NULL")} AS dlo
  FROM l1),
l3 AS (SELECT l2.*,
  {resolve_outcome("SELECT count(*) FROM site WHERE site.parent_id = l2.vid "
                   "AND upper(site.code) = upper(l2.vendor_site_code)",
                   "l2.vid IS NOT NULL AND l2.vendor_site_code IS NOT NULL")} AS so,
  {resolve_outcome("SELECT count(*) FROM target_pos_c d WHERE d.po_header_id = l2.hid "
                   "AND d.line_num = l2.po_line_num AND d.shipment_num = l2.shipment_num "
                   "AND d.distribution_num = l2.po_distribution_num AND d.org_id = " + UNIT_ID,
                   "l2.po_line_num IS NOT NULL AND l2.shipment_num IS NOT NULL "
                   "AND l2.po_distribution_num IS NOT NULL AND l2.hid IS NOT NULL")} AS dio
  FROM l2),
l4 AS (SELECT l3.*,
  CASE WHEN dio = 'resolved' THEN (SELECT min(d.po_line_id) FROM target_pos_c d
       WHERE d.po_header_id = l3.hid AND d.line_num = l3.po_line_num
       AND d.shipment_num = l3.shipment_num AND d.distribution_num = l3.po_distribution_num
       AND d.org_id = {UNIT_ID}) END AS pl_id,
  CASE WHEN dio = 'resolved' THEN (SELECT min(d.line_location_id) FROM target_pos_c d
       WHERE d.po_header_id = l3.hid AND d.line_num = l3.po_line_num
       AND d.shipment_num = l3.shipment_num AND d.distribution_num = l3.po_distribution_num
       AND d.org_id = {UNIT_ID}) END AS pll_id,
  CASE WHEN dio = 'resolved' THEN (SELECT min(d.po_distribution_id) FROM target_pos_c d
       WHERE d.po_header_id = l3.hid AND d.line_num = l3.po_line_num
       AND d.shipment_num = l3.shipment_num AND d.distribution_num = l3.po_distribution_num
       AND d.org_id = {UNIT_ID}) END AS pd_id
  FROM l3),
l5 AS (SELECT l4.*,
  EXISTS (SELECT 1 FROM target_rcv_c t WHERE t.source_table = 'RCV_TRANSACTIONS'
    AND t.po_header_id = l4.hid AND t.po_line_id = l4.pl_id
    AND t.po_line_location_id = l4.pll_id AND t.po_distribution_id = l4.pd_id
    AND t.interface_source_line_id = l4.shipment_line_id) AS ar
  FROM l4),
l6 AS (SELECT l5.*, list_filter([
    CASE WHEN hf THEN 'header_failed' END,
    CASE WHEN NOT ({PURCHASING_OPEN_COUNT} > 0) THEN 'purchasing_period' END,
    CASE WHEN NOT ({INVENTORY_OPEN_COUNT} > 0) THEN 'inventory_period' END,
    CASE WHEN {_fails('vo')} THEN 'vendor' END,
    CASE WHEN {_fails('so')} THEN 'vendor_site' END,
    CASE WHEN {_fails('co')} THEN 'category' END,
    CASE WHEN {_fails('lo')} THEN 'location' END,
    CASE WHEN {_fails('dlo')} THEN 'deliver_to' END,
    CASE WHEN {_fails('eo')} THEN 'employee' END,
    CASE WHEN {_fails('ho')} THEN 'po_number' END,
    CASE WHEN {_fails('dio')} THEN 'po_distribution' END,
    CASE WHEN {_fails('ro')} THEN 'reason' END,
    CASE WHEN {_fails('uo')} THEN 'uom' END,
    CASE WHEN ar THEN 'already_received' END,
    CASE WHEN hn <> 1 THEN 'header_link' END], lambda x: x IS NOT NULL) AS codes
  FROM l5)"""

# Without a numbering run headers keep the interface ids that they have.
_STORED_HEADER_IDS = """  old_interface_id AS header_interface_id
  FROM vh
"""
_NEW_HEADER_IDS = """  ROW_NUMBER() OVER (ORDER BY shipment_header_id NULLS FIRST, ship_to_location_code NULLS FIRST,
                     vendor_site_code NULLS FIRST, scope_id NULLS FIRST) AS header_interface_id
  FROM vh
"""

VALIDATED_LINES = with_cleaned("stg_headers", "stg_lines", "ref_codes", "target_pos",
                               "target_rcv") + ",\n" + HEADER_VALIDATION_CTES + ",\n" + \
    LINE_VALIDATION_CTES.replace(_NEW_HEADER_IDS, _STORED_HEADER_IDS) + f"""
SELECT transaction_id,
  CASE WHEN hn = 1 THEN (SELECT min(h.header_interface_id) FROM hnew h
       WHERE h.shipment_header_id = l6.shipment_header_id) END AS header_interface_id,
  vid AS txn_vendor_id_r12,
  CASE WHEN co = 'resolved' THEN (SELECT min(ref_id) FROM cats WHERE cats.ucode = l6.seg) END
    AS category_id_r12,
  CASE WHEN lo = 'resolved' THEN (SELECT min(ref_id) FROM loc WHERE loc.code = l6.lk) END
    AS location_id_r12,
  CASE WHEN dlo = 'resolved' THEN (SELECT min(ref_id) FROM loc WHERE loc.code = l6.dk) END
    AS deliver_to_location_id_r12,
  hid AS po_header_id_r12, pd_id AS po_distribution_id_r12,
  CASE WHEN ro = 'resolved' THEN (SELECT min(ref_id) FROM rs
       WHERE upper(rs.name) = upper(l6.reason_name)) END AS reason_id_r12,
  CASE WHEN uo = 'resolved' THEN uom END AS uom_r12,
  {UNIT_ID} AS org_id_r12, {USER_ID} AS user_id_r12, codes AS error_codes,
  CASE WHEN len(codes) = 0 THEN 'validated' ELSE 'validation error' END AS process_status,
  'Validation' AS process_stage
FROM l6"""


# A whole validation run: lines numbered from 1 in transaction order, then
# validated lines of a document with a failed line fail as siblings.
VALIDATION_RUN_LINES = with_cleaned("stg_headers", "stg_lines", "ref_codes", "target_pos",
                                    "target_rcv") + ",\n" + HEADER_VALIDATION_CTES + ",\n" + \
    LINE_VALIDATION_CTES + f""",
vl AS (SELECT transaction_id, shipment_header_id,
  CASE WHEN hn = 1 THEN (SELECT min(h.header_interface_id) FROM hnew h
       WHERE h.shipment_header_id = l6.shipment_header_id) END AS header_interface_id,
  ROW_NUMBER() OVER (ORDER BY transaction_id NULLS FIRST) AS interface_transaction_id,
  codes, CASE WHEN len(codes) = 0 THEN 'validated' ELSE 'validation error' END AS st
  FROM l6),
failed_docs AS (
  SELECT shipment_header_id FROM vl WHERE st = 'validation error'
  UNION
  SELECT shipment_header_id FROM stg_lines_c
  WHERE scope_id IS NOT NULL AND NOT COALESCE({VALIDATE_PICK}, FALSE)
    AND upper(process_status) = 'VALIDATION ERROR')
SELECT transaction_id, shipment_header_id, header_interface_id, interface_transaction_id,
  CASE WHEN st = 'validated' AND shipment_header_id IN (SELECT shipment_header_id FROM failed_docs)
       THEN list_append(codes, 'sibling_failed') ELSE codes END AS error_codes,
  CASE WHEN st = 'validated' AND shipment_header_id IN (SELECT shipment_header_id FROM failed_docs)
       THEN 'validation error' ELSE st END AS process_status,
  'Validation' AS process_stage
FROM vl"""


_FOLDED = """
he AS ({headers}),
le AS ({lines}),
h2 AS (SELECT h.*, COALESCE(he.msgs, CAST([] AS VARCHAR[])) AS msgs,
  CASE WHEN he.iid IS NOT NULL THEN 'import error' ELSE h.process_status END AS st
  FROM stg_headers_c h LEFT JOIN he ON he.iid = h.header_interface_id),
l2 AS (SELECT l.*, COALESCE(le.msgs, CAST([] AS VARCHAR[])) AS msgs,
  CASE WHEN le.iid IS NOT NULL THEN 'import error' ELSE l.process_status END AS st
  FROM stg_lines_c l LEFT JOIN le ON le.iid = l.interface_transaction_id),
hset AS (SELECT DISTINCT header_interface_id AS id FROM l2
         WHERE upper(st) = 'IMPORT ERROR' AND header_interface_id IS NOT NULL),
lset AS (SELECT DISTINCT header_interface_id AS id FROM h2
         WHERE upper(st) = 'IMPORT ERROR' AND header_interface_id IS NOT NULL),
h3 AS (SELECT h2.*, CASE WHEN header_interface_id IN (SELECT id FROM hset) THEN 'import error'
       ELSE st END AS st2 FROM h2),
l3 AS (SELECT l2.*, CASE WHEN header_interface_id IN (SELECT id FROM lset) THEN 'import error'
       ELSE st END AS st2 FROM l2)""".format(
    headers=_COUNTING.format(id="interface_header_id", table="RCV_HEADERS_INTERFACE"),
    lines=_COUNTING.format(id="interface_line_id", table="RCV_TRANSACTIONS_INTERFACE"))

# Reconciliation: import errors folded in, spread one hop, finished rows marked.
RECONCILED_STAGING = with_cleaned("stg_headers", "stg_lines", "target_rcv", "import_errors") + \
    "," + _FOLDED + """
SELECT 'header' AS entity, shipment_header_id, CAST(NULL AS BIGINT) AS transaction_id,
  CASE WHEN st2 = 'interfaced' AND group_id IS NOT NULL THEN 'success' ELSE st2 END
    AS process_status, msgs AS error_messages
FROM h3
UNION ALL
SELECT 'line', shipment_header_id, transaction_id,
  CASE WHEN st2 = 'interfaced' AND group_id IS NOT NULL THEN 'success' ELSE st2 END, msgs
FROM l3"""


_HEADER_STRINGS = ["processing_status_code", "receipt_source_code", "transaction_type",
                   "vendor_num", "vendor_site_code", "ship_to_location_code",
                   *[f"attribute{i}" for i in range(1, 12)]]
_LINE_STRINGS = ["processing_status_code", "transaction_status_code", "receipt_source_code",
                 "transaction_type", "auto_transact_code", "source_document_code",
                 "processing_mode_code", "validation_flag", "uom_code", "destination_type_code",
                 *[f"attribute{i}" for i in range(1, 15)]]


def _reasons(id_col: str, strings: list[str]) -> str:
    """Failed constraints of an interface row, in declaration order."""
    parts = [f"CASE WHEN {id_col} IS NULL THEN 'not null: {id_col}' END",
             f"CASE WHEN uses > 1 THEN 'unique: {id_col}' END"]
    parts += [f"CASE WHEN strlen({name}) > {width} THEN 'width: {name} exceeds {width} bytes' END"
              for name, width in INTERFACE_WIDTHS.items() if name in strings]
    return ("NULLIF(array_to_string(list_filter([" + ", ".join(parts)
            + "], lambda x: x IS NOT NULL), '; '), '')")


def _checked(rows_sql: str, id_col: str, strings: list[str]) -> str:
    return f"""SELECT r.*, {_reasons(id_col, strings)} AS reject_reason
  FROM (SELECT x.*, CASE WHEN x.{id_col} IS NULL THEN 0 ELSE
          count(*) OVER (PARTITION BY x.{id_col}) END AS uses FROM ({rows_sql}) x) r"""


def _body(statement: str) -> str:
    """The final SELECT of a statement built on cleaned-table CTEs."""
    return statement[statement.rindex("\nSELECT "):]


_LOAD_CTES = with_cleaned("stg_headers", "stg_lines", "ref_codes") + f""",
hc AS ({_checked(_body(HEADER_INTERFACE_ROWS), "header_interface_id", _HEADER_STRINGS)}),
lc AS ({_checked(_body(LINE_INTERFACE_ROWS), "interface_transaction_id", _LINE_STRINGS)})"""

INTERFACE_ROWS_CHECKED = _LOAD_CTES + """
SELECT 'header' AS entity, header_interface_id AS interface_id, reject_reason IS NULL AS accepted,
  CASE WHEN reject_reason IS NULL THEN 'interfaced' ELSE 'load_error' END AS process_status,
  reject_reason
FROM hc
UNION ALL
SELECT 'line', interface_transaction_id, reject_reason IS NULL,
  CASE WHEN reject_reason IS NULL THEN 'interfaced' ELSE 'load_error' END, reject_reason
FROM lc"""

# Import batches over every header interfaced after the load: stored
# 'interfaced' rows that were not picked, plus picked rows accepted now.
INTERFACE_LOAD_RESULT = _LOAD_CTES + f""",
ih AS (SELECT header_interface_id FROM stg_headers_c
       WHERE process_status = 'interfaced' AND header_interface_id IS NOT NULL
         AND NOT (scope_id IS NOT NULL AND COALESCE({LOAD_PICK}, FALSE))
       UNION ALL
       SELECT header_interface_id FROM hc WHERE reject_reason IS NULL),
p AS (SELECT min(header_interface_id) AS m, max(header_interface_id) AS mx, count(*) AS c FROM ih),
q AS (SELECT m, CASE WHEN c > 10000 THEN CAST(round(CAST(c AS DECIMAL(38,6)) / 10000, 0) AS BIGINT)
                     ELSE 1 END AS n, mx FROM p),
w AS (SELECT m, CAST(round(CAST(mx - m AS DECIMAL(38,6)) / n, 0) AS BIGINT) AS w FROM q),
hb AS (SELECT DISTINCT ih.header_interface_id,
         1 + CAST(floor((ih.header_interface_id - w.m) / (w.w + 1)) AS BIGINT) AS group_id
       FROM ih, w)
SELECT 'header' AS entity, header_interface_id AS interface_id, header_interface_id,
  CASE WHEN reject_reason IS NULL THEN 'interfaced' ELSE 'load_error' END AS process_status,
  CASE WHEN reject_reason IS NULL THEN (SELECT min(group_id) FROM hb
       WHERE hb.header_interface_id = hc.header_interface_id) END AS group_id,
  reject_reason
FROM hc
UNION ALL
SELECT 'line', interface_transaction_id, header_interface_id,
  CASE WHEN reject_reason IS NULL THEN 'interfaced' ELSE 'load_error' END,
  CASE WHEN reject_reason IS NULL THEN (SELECT min(group_id) FROM hb
       WHERE hb.header_interface_id = lc.header_interface_id) END,
  reject_reason
FROM lc"""

# Failed rows and blocked documents per entity and error code after a run.
VALIDATION_ERRORS_PER_CODE = with_cleaned("stg_headers", "stg_lines", "ref_codes", "target_pos",
                                          "target_rcv") + ",\n" + HEADER_VALIDATION_CTES + \
    ",\n" + LINE_VALIDATION_CTES + f""",
vl AS (SELECT shipment_header_id, codes,
  CASE WHEN len(codes) = 0 THEN 'validated' ELSE 'validation error' END AS st FROM l6),
failed_docs AS (
  SELECT shipment_header_id FROM vl WHERE st = 'validation error'
  UNION
  SELECT shipment_header_id FROM stg_lines_c
  WHERE scope_id IS NOT NULL AND NOT COALESCE({VALIDATE_PICK}, FALSE)
    AND upper(process_status) = 'VALIDATION ERROR'),
hc AS (SELECT shipment_header_id,
  CASE WHEN process_status = 'validated'
         AND shipment_header_id IN (SELECT shipment_header_id FROM failed_docs)
       THEN list_append(error_codes, 'line_failed') ELSE error_codes END AS codes FROM vh),
lc AS (SELECT shipment_header_id,
  CASE WHEN st = 'validated' AND shipment_header_id IN (SELECT shipment_header_id FROM failed_docs)
       THEN list_append(codes, 'sibling_failed') ELSE codes END AS codes FROM vl),
x AS (SELECT 'header' AS entity, shipment_header_id, unnest(codes) AS error_code FROM hc
      UNION ALL
      SELECT 'line', shipment_header_id, unnest(codes) FROM lc)
SELECT entity, error_code, count(*) AS rows, count(DISTINCT shipment_header_id) AS documents
FROM x GROUP BY entity, error_code"""

# Documents blocked by exactly one rule (cascade codes aside), per rule.
DOCUMENTS_BLOCKED_BY_ONE_RULE = with_cleaned("stg_headers", "stg_lines", "ref_codes",
                                             "target_pos", "target_rcv") + ",\n" + \
    HEADER_VALIDATION_CTES + ",\n" + LINE_VALIDATION_CTES + """,
rule_codes AS (SELECT shipment_header_id, unnest(error_codes) AS code FROM vh
      UNION ALL
      SELECT shipment_header_id, unnest(codes) FROM l6),
doc_codes AS (SELECT shipment_header_id, list_distinct(list(code)) AS codes FROM rule_codes
      WHERE code NOT IN ('header_failed', 'line_failed', 'sibling_failed')
      GROUP BY shipment_header_id)
SELECT codes[1] AS error_code, count(*) AS documents FROM doc_codes WHERE len(codes) = 1
GROUP BY codes[1]"""
