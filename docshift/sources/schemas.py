"""Declared schemas of the migration tables.

Ids are ``bigint``, quantities exact ``decimal(28,10)``, dates
``timestamp_ntz`` (the source systems store wall-clock dates without a
zone) and everything else ``string``. Tables are read by name with these
schemas; a column that is missing or stored with another type fails the
read before anything is written.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType, DecimalType, LongType, StringType, StructField, StructType, TimestampNTZType,
)


def _slots(pattern: str, count: int, kind: str = "string") -> str:
    """DDL for numbered attribute slots, e.g. attribute1 .. attribute14."""
    return ", ".join(f"{pattern.format(i)} {kind}" for i in range(1, count + 1))


QTY = "decimal(28,10)"

DDL: dict[str, str] = {
    # Legacy receiving transactions (the fact table).
    "receipt_txns": (
        "transaction_id bigint, shipment_header_id bigint, shipment_line_id bigint, "
        "po_header_id bigint, po_line_id bigint, po_line_location_id bigint, "
        "po_distribution_id bigint, transaction_type string, transaction_date timestamp_ntz, "
        f"creation_date timestamp_ntz, quantity {QTY}, employee_id bigint, vendor_id bigint, "
        "vendor_site_id bigint, destination_type_code string, location_id bigint, "
        "deliver_to_location_id bigint, reason_id bigint, " + _slots("attribute{}", 14)
    ),
    # Legacy receipt (shipment) headers and lines.
    "ship_headers": (
        "shipment_header_id bigint, receipt_num string, vendor_id bigint, vendor_site_id bigint, "
        "payment_terms_id bigint, employee_id bigint, last_update_date timestamp_ntz, "
        "last_updated_by bigint, " + _slots("attribute{}", 11)
    ),
    "ship_lines": (
        "shipment_line_id bigint, shipment_header_id bigint, line_num bigint, "
        "ship_to_location_id bigint, category_id bigint, item_id bigint, "
        "from_organization_id bigint, to_organization_id bigint, " + _slots("attribute{}", 3)
    ),
    # Purchase orders converted by an earlier migration; scope_id is the migration key.
    "po_conv_headers": (
        "scope_id bigint, po_header_id_11i bigint, segment1_11i string, po_number string, "
        "vendor_num string, vendor_site_code string, org_id bigint, process_status string, "
        "last_update_date timestamp_ntz"
    ),
    "po_conv_lines": (
        "line_location_id_11i bigint, scope_id bigint, po_header_id_11i bigint, "
        "po_line_id_11i bigint, po_number string, line_num bigint, shipment_num bigint, "
        f"uom_code string, quantity {QTY}, quantity_received {QTY}, quantity_billed {QTY}, "
        f"sum_inv_quantity {QTY}, cancel_flag string, process_status string, "
        "line_attribute1_r12 string, line_attribute2_r12 string, line_attribute5_r12 string, "
        "line_attribute6_r12 string"
    ),
    "legacy_dists": (
        "po_distribution_id bigint, po_header_id bigint, po_line_id bigint, "
        f"line_location_id bigint, distribution_num bigint, quantity_ordered {QTY}"
    ),
    # Master data of both systems, one row per version.
    "ref_codes": (
        "row_id bigint, system string, kind string, ref_id bigint, parent_id bigint, "
        "org_id bigint, code string, name string, number string, value string, type_id bigint, "
        "flag string, status string, start_date timestamp_ntz, end_date timestamp_ntz"
    ),
    # Target purchase orders at distribution grain.
    "target_pos": (
        "po_distribution_id bigint, distribution_num bigint, line_location_id bigint, "
        "shipment_num bigint, po_line_id bigint, line_num bigint, po_header_id bigint, "
        "segment1 string, authorization_status string, enabled_flag string, "
        "start_date_active timestamp_ntz, end_date_active timestamp_ntz, org_id bigint, "
        f"item_description string, quantity {QTY}, quantity_received {QTY}, quantity_billed {QTY}"
    ),
    # Receipt header staging.
    "stg_headers": (
        "shipment_header_id bigint, scope_id bigint, header_interface_id bigint, group_id bigint, "
        "vendor_id bigint, vendor_num string, vendor_name string, vendor_site_id bigint, "
        "vendor_site_code string, ship_to_location_id bigint, ship_to_location_code string, "
        "ship_to_organization_id bigint, payment_terms_id bigint, payment_terms string, "
        "employee_id bigint, employee_number string, employee_name string, "
        "last_update_date timestamp_ntz, last_updated_by bigint, "
        + _slots("attribute{}_11i", 11)
        + ", vendor_id_r12 bigint, vendor_site_id_r12 bigint, ship_to_location_id_r12 bigint, "
        "org_id_r12 bigint, ship_to_organization_id_r12 bigint, payment_terms_id_r12 bigint, "
        "employee_id_r12 bigint, created_by bigint, "
        + _slots("attribute{}_r12", 11)
        + ", processing_status_code string, receipt_source_code string, transaction_type string, "
        "process_status string, error_message string, process_stage string"
    ),
    # Receipt line staging, one row per staged PO shipment.
    "stg_lines": (
        "transaction_id bigint, shipment_header_id bigint, shipment_line_id bigint, "
        "scope_id bigint, interface_transaction_id bigint, header_interface_id bigint, "
        "group_id bigint, po_header_id bigint, po_line_id bigint, po_line_location_id bigint, "
        "po_distribution_id bigint, po_number string, po_line_num bigint, shipment_num bigint, "
        "po_distribution_num bigint, vendor string, vendor_name string, vendor_site_code string, "
        "txn_vendor_id bigint, category_id bigint, category string, employee_id bigint, "
        "employee_number string, employee_name string, location_id bigint, "
        "location_code string, deliver_to_location_id bigint, deliverto string, "
        "reason_id bigint, reason_name string, uom string, "
        f"receipt_quantity {QTY}, transaction_type string, transaction_date timestamp_ntz, "
        "destination_type_code string, "
        + _slots("attribute{}_11i_txn", 14)
        + ", "
        + _slots("attribute{}_r12_txn", 14)
        + ", txn_vendor_id_r12 bigint, txn_vendor_site_id_r12 bigint, location_id_r12 bigint, "
        "deliver_to_location_id_r12 bigint, employee_id_r12 bigint, category_id_r12 bigint, "
        "reason_id_r12 bigint, po_header_id_r12 bigint, po_line_id_r12 bigint, "
        "po_line_location_id_r12 bigint, po_distribution_id_r12 bigint, org_id_r12 bigint, "
        "user_id_r12 bigint, uom_r12 string, processing_status_code string, "
        "process_status string, error_message string, process_stage string"
    ),
    # Rows of the target's receiving tables: interface rows and completed receipts.
    "target_rcv": (
        "row_id bigint, source_table string, interface_id bigint, header_interface_id bigint, "
        "group_id bigint, processing_status_code string, po_header_id bigint, po_line_id bigint, "
        "po_line_location_id bigint, po_distribution_id bigint, "
        "interface_source_line_id bigint, creation_date timestamp_ntz"
    ),
    # Errors the importer wrote, several per interface row.
    "import_errors": (
        "error_id bigint, interface_type string, table_name string, batch_id bigint, "
        "interface_header_id bigint, interface_line_id bigint, column_name string, "
        "error_message string, creation_date timestamp_ntz"
    ),
    # What the importer of a test target answered per legacy receipt; later replies
    # have higher ids, and a reply without a line is about the receipt header.
    "importer_replies": (
        "reply_id bigint, shipment_header_id bigint, shipment_line_id bigint, status string, "
        "error_message string, reply_date timestamp_ntz"
    ),
}

# The four column types the tables use.
TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "string": StringType(),
    "timestamp_ntz": TimestampNTZType(),
    QTY: DecimalType(28, 10),
}


def _schema(ddl: str) -> StructType:
    """StructType of a ``name type, ...`` column list (built without a
    running session, so the package imports anywhere)."""
    fields = []
    for item in ddl.split(", "):
        name, kind = item.strip().split(" ")
        fields.append(StructField(name, TYPES[kind], True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {name: _schema(ddl) for name, ddl in DDL.items()}

# Width in UTF-8 bytes of the string columns of the importer's interface
# tables, as declared by the staging tables they are copied from.
INTERFACE_WIDTHS: dict[str, int] = {
    **{f"attribute{i}": 150 for i in range(1, 15)},
    "vendor_num": 30,
    "vendor_site_code": 15,
    "ship_to_location_code": 60,
    "uom_code": 3,
    "processing_status_code": 25,
    "transaction_status_code": 25,
    "receipt_source_code": 25,
    "transaction_type": 25,
    "auto_transact_code": 25,
    "source_document_code": 25,
    "processing_mode_code": 25,
    "destination_type_code": 25,
    "validation_flag": 1,
}
