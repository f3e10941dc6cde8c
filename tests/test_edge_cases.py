"""Boundaries and decisions of the operators, on small rows built here.

All ids, codes and names below are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from docshift.config import RunConfig
from docshift.functions.columns import like_prefix
from docshift.operators import audit as au
from docshift.operators import extract as ex
from docshift.operators import lookups as lk
from docshift.operators.cascade import cascade_to_validated
from docshift.operators.context import RunContext
from docshift.operators.keys import dense_ids, header_batches
from docshift.operators.masters import Masters
from docshift.operators.resolve import resolve_unique
from docshift.sources.schemas import SCHEMAS
from docshift.sources.staging import append_new, write_back
from docshift.sources.tables import SchemaMismatch, read_declared

AS_OF = dt.datetime(2026, 12, 28, 12, 0, 0)
D = decimal.Decimal


def ref_codes(spark, rows: list[dict]):
    names = SCHEMAS["ref_codes"].fieldNames()
    data = [tuple(r.get(n) for n in names) for r in
            ({"row_id": i, **r} for i, r in enumerate(rows))]
    return spark.createDataFrame(data, SCHEMAS["ref_codes"])


def masters(spark, rows):
    return Masters(ref_codes(spark, rows), broadcast_rows=1000)


# -- quantities and open shipments ------------------------------------------


def test_open_shipments_and_receipt_quantity(spark):
    rows = [
        (1, D(10), D(4)), (2, D(10), None), (3, D(10), D(12)), (4, D(10), D(10)),
        (5, D(10), D("9.96")), (6, D(10), D("9.95")), (7, D(0), D(3)),
    ]
    po = spark.createDataFrame(
        [(i, 1, "N", "SUCCESS", r, b) for i, r, b in rows],
        "line_location_id_11i bigint, scope_id bigint, cancel_flag string, process_status string, "
        "quantity_received decimal(28,10), quantity_billed decimal(28,10)")
    kept = {r.line_location_id_11i: r.receipt_quantity
            for r in ex.open_po_shipments(po).collect()}
    assert kept == {1: D(6), 2: D(10), 3: D(10), 6: D("0.05")}
    loose = {r.line_location_id_11i: r.receipt_quantity
             for r in ex.open_po_shipments(po, require_received=False).collect()}
    assert loose[7] == D(0)


def test_cancel_flag_and_status_are_exact(spark):
    po = spark.createDataFrame(
        [(1, 1, "n", "SUCCESS"), (2, 1, None, "SUCCESS"), (3, 1, "N", "Success"),
         (4, 1, "N", "SUCCESS")],
        "line_location_id_11i bigint, scope_id bigint, cancel_flag string, process_status string"
    ).withColumns({"quantity_received": F.lit(5).cast("decimal(28,10)"),
                   "quantity_billed": F.lit(None).cast("decimal(28,10)")})
    assert [r.line_location_id_11i for r in ex.open_po_shipments(po).collect()] == [4]


def test_scope_range_is_inclusive_and_null_never_qualifies(spark):
    po = spark.createDataFrame([(1,), (2,), (3,), (None,)], "scope_id bigint")
    from docshift.sources.tables import scoped_scan
    assert sorted(r.scope_id for r in scoped_scan(po, 2, 3).collect()) == [2, 3]
    assert scoped_scan(po, 3, 2).count() == 0
    assert scoped_scan(po).count() == 3


# -- document prefix, receivers, distributions ------------------------------


def test_document_prefix_uses_like_without_escape(spark):
    df = spark.createDataFrame(
        [("A12-1", "A12"), ("A12-1", "A_2"), ("A12-1", "B"), ("A12-1", None),
         ("A\\1-9", "A\\1"), ("a12-1", "A12")], "po string, pat string")
    got = [(r.po, r.pat) for r in df.filter(like_prefix(F.col("po"), F.col("pat"))).collect()]
    assert sorted(got) == sorted([("A12-1", "A12"), ("A12-1", "A_2"), ("A\\1-9", "A\\1")])


def test_receiver_exclusion_keeps_unknown_and_missing_employees(spark):
    m = masters(spark, [
        {"system": "LEGACY", "kind": "PERSON", "ref_id": 1, "code": "E1", "name": "Ann", "type_id": 6},
        {"system": "LEGACY", "kind": "PERSON", "ref_id": 2, "code": "E2", "name": "Bob", "type_id": 9},
        # Two versions: the excluded type sorts last, so the person is kept.
        {"system": "LEGACY", "kind": "PERSON", "ref_id": 3, "code": "E3", "name": "Cy", "type_id": 9},
        {"system": "LEGACY", "kind": "PERSON", "ref_id": 3, "code": "E3", "name": "Cy", "type_id": 6},
    ])
    headers = spark.createDataFrame([(10, None), (11, 99), (12, 2), (13, 1), (14, 3)],
                                    "shipment_header_id bigint, employee_id bigint")
    kept = ex.receiver_exclusion(headers, m.legacy("PERSON"), RunConfig())
    assert sorted(r.shipment_header_id for r in kept.collect()) == [10, 11, 13, 14]


def test_two_legacy_distributions_fail_the_job(spark):
    rows = spark.createDataFrame([(1, 1, 1)], "po_line_location_id bigint, po_line_id bigint, "
                                              "po_header_id bigint")
    dists = spark.createDataFrame([(1, 1, 1, 1), (1, 1, 1, 2)],
                                  "line_location_id bigint, po_line_id bigint, po_header_id bigint, "
                                  "distribution_num bigint")
    with pytest.raises(Exception, match="several legacy distributions"):
        ex.with_distribution_number(rows, dists).collect()
    one = ex.with_distribution_number(rows, dists.limit(1)).collect()
    assert one[0].po_distribution_num == 1


def test_latest_receipt_is_highest_id_not_latest_date(spark):
    cand = spark.createDataFrame(
        [(1, 5, dt.datetime(2026, 5, 1)), (1, 9, dt.datetime(2025, 1, 1)),
         (1, 9, dt.datetime(2025, 1, 1))],
        "po_line_location_id bigint, transaction_id bigint, transaction_date timestamp_ntz")
    assert [r.transaction_id for r in ex.latest_receipt(cand).collect()] == [9]


# -- exactly-one lookups ----------------------------------------------------


def test_resolve_unique_outcomes_and_row_count(spark):
    master = spark.createDataFrame([("A", 1), ("B", 2), ("B", 3)], "code string, id bigint")
    rows = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C"), (4, None), (5, "A")],
                                 "k bigint, code string")
    out = resolve_unique(rows, master, [(F.col("code"), master["code"])], {"id": master["id"]},
                         "outcome")
    got = {r.k: (r.id, r.outcome) for r in out.collect()}
    assert got == {1: (1, "resolved"), 2: (None, "ambiguous"), 3: (None, "missing"),
                   4: (None, "skipped"), 5: (1, "resolved")}
    assert out.count() == rows.count()


def test_vendor_end_on_run_date_is_valid_but_site_is_not(spark):
    m = masters(spark, [
        {"system": "TARGET", "kind": "SUPPLIER", "ref_id": 7, "code": "V1", "flag": "Y",
         "end_date": AS_OF},
        {"system": "TARGET", "kind": "SUPPLIER_SITE", "ref_id": 70, "parent_id": 7, "org_id": 101,
         "code": "SITE", "end_date": AS_OF},
    ])
    cfg = RunConfig(as_of=AS_OF)
    rows = spark.createDataFrame([(1, "V1", "Vendor", "site")],
                                 "h bigint, vendor_num string, vendor_name string, site string")
    r = lk.resolve_vendor(rows, m, cfg, "vendor_num", "vendor_name")
    r = lk.resolve_vendor_site(r, m, cfg, 101, "vendor_id_r12", "site").collect()[0]
    assert (r.vendor_id_r12, r.vendor_outcome) == (7, "resolved")
    assert r.vendor_site_outcome == "missing"


def test_unresolved_vendor_skips_the_site(spark):
    m = masters(spark, [])
    rows = spark.createDataFrame([(1, "V9", "Vendor", "S")],
                                 "h bigint, vendor_num string, vendor_name string, site string")
    r = lk.resolve_vendor(rows, m, RunConfig(), "vendor_num", "vendor_name")
    r = lk.resolve_vendor_site(r, m, RunConfig(), 101, "vendor_id_r12", "site").collect()[0]
    assert (r.vendor_outcome, r.vendor_site_outcome) == ("missing", "skipped")


def test_location_codes_get_a_zero_except_corporate(spark):
    m = masters(spark, [
        {"system": "TARGET", "kind": "LOCATION", "ref_id": 1, "code": "0123"},
        {"system": "TARGET", "kind": "LOCATION", "ref_id": 2, "code": "Corporate"},
    ])
    rows = spark.createDataFrame([(1, "123"), (2, "Corporate"), (3, "0123")],
                                 "t bigint, code string")
    got = {r.t: r.loc for r in
           lk.resolve_location(rows, m, RunConfig(), "code", "loc", "o").collect()}
    assert got == {1: 1, 2: 2, 3: None}


def test_terms_map_gives_each_header_its_own_id(spark):
    m = masters(spark, [
        {"system": "TARGET", "kind": "TERMS", "ref_id": 1, "name": "NET30", "flag": "Y"},
        {"system": "TARGET", "kind": "TERMS", "ref_id": 2, "name": "NET60", "flag": "y"},
        {"system": "TARGET", "kind": "VALUE_MAP", "ref_id": 3, "code": "AP_TERMS_MAP",
         "name": "60 DAYS ", "value": "NET60"},
    ])
    rows = spark.createDataFrame([(1, " NET30 "), (2, "60 DAYS "), (3, "   "), (4, None)],
                                 "h bigint, payment_terms string")
    got = {r.h: (r.payment_terms_id_r12, r.payment_terms_outcome) for r in
           lk.value_map_fallback(rows, m, RunConfig(), "payment_terms").collect()}
    assert got == {1: (1, "resolved"), 2: (2, "mapped"), 3: (None, "missing"),
                   4: (None, "skipped")}


def test_period_boundaries(spark):
    day = dt.datetime(2026, 12, 28)
    m = masters(spark, [
        {"system": "TARGET", "kind": "OPERATING_UNIT", "ref_id": 101, "parent_id": 500,
         "name": "Domestic Merchandise"},
        {"system": "TARGET", "kind": "APPLICATION", "ref_id": 201, "code": "PO"},
        {"system": "TARGET", "kind": "PERIOD", "parent_id": 201, "org_id": 500, "status": "O",
         "start_date": dt.datetime(2026, 12, 1), "end_date": day},
        {"system": "TARGET", "kind": "ORGANIZATION", "ref_id": 9, "code": "dmi"},
        {"system": "TARGET", "kind": "INV_PERIOD", "org_id": 9, "status": "C",
         "start_date": dt.datetime(2026, 12, 1), "end_date": dt.datetime(2026, 12, 28, 6)},
    ])
    ctx = RunContext.resolve(m, RunConfig(as_of=AS_OF))
    assert not ctx.purchasing_open
    assert ctx.inventory_open
    assert ctx.inventory_org_id == 9 and ctx.unit_id == 101 and ctx.ledger_id == 500


# -- attribute slots --------------------------------------------------------


# -- cascades ---------------------------------------------------------------


def test_one_bad_line_fails_the_whole_document(spark):
    lines = spark.createDataFrame(
        [(1, 100, "validated"), (2, 100, "validation error"), (3, 100, "validated"),
         (4, 200, "validated")],
        "transaction_id bigint, shipment_header_id bigint, process_status string")
    headers = spark.createDataFrame([(100, "validated"), (200, "validated")],
                                    "shipment_header_id bigint, process_status string")
    h = {r.shipment_header_id: r.process_status
         for r in cascade_to_validated(headers, lines, "line_failed").collect()}
    ln = {r.transaction_id: r.process_status
          for r in cascade_to_validated(lines, lines, "sibling_failed").collect()}
    assert h == {100: "validation error", 200: "validated"}
    assert ln == {1: "validation error", 2: "validation error", 3: "validation error",
                  4: "validated"}


# -- ids and batches --------------------------------------------------------


def test_dense_ids_equal_row_number(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5003).alias("k")).repartition(7)
    got = dense_ids(df, [F.col("k")], 11, "iid").collect()
    pairs = sorted((r.k, r.iid) for r in got)
    assert [i for _, i in pairs] == list(range(11, 11 + 5000))


@pytest.mark.parametrize("count,batches", [(10000, 1), (14999, 1), (15000, 2), (25000, 3)])
def test_batch_count(spark, count, batches):
    headers = spark.range(1, count + 1).select(F.col("id").alias("header_interface_id"))
    got = header_batches(headers, 10000, 1).select("group_id").distinct().count()
    assert got == batches


def test_no_interfaced_header_gives_no_batches(spark):
    empty = spark.createDataFrame([], "header_interface_id bigint")
    assert header_batches(empty, 10000, 1).count() == 0


# -- load, staging, audit ---------------------------------------------------


def test_append_new_twice_adds_nothing(spark):
    staged = spark.createDataFrame([(1,), (None,)], "transaction_id bigint")
    incoming = spark.createDataFrame([(1,), (2,)], "transaction_id bigint")
    first = append_new(staged, incoming, "transaction_id")
    assert [r.transaction_id for r in first.collect()] == [2]
    assert append_new(staged.unionByName(first), incoming, "transaction_id").count() == 0


def test_write_back_writes_null_and_never_inserts(spark):
    staged = spark.createDataFrame([(1, "new", "old"), (2, "new", "keep")],
                                   "transaction_id bigint, process_status string, error_message string")
    updates = spark.createDataFrame([(1, "validated", None), (9, "x", "y")],
                                    "transaction_id bigint, process_status string, error_message string")
    got = {r.transaction_id: (r.process_status, r.error_message) for r in
           write_back(staged, updates, ["transaction_id"], ["process_status", "error_message"]).collect()}
    assert got == {1: ("validated", None), 2: ("new", "keep")}


def test_audit_summary_pads_and_cuts(spark):
    audit = spark.createDataFrame([(2, 1, "x" * 51, 7), (1, 1, None, None), (3, 2, "other", 1)],
                                  "audit_id bigint, run_id bigint, description string, count bigint")
    out = au.audit_summary(audit, 1).collect()
    assert [r.audit_id for r in out] == [1, 2]
    assert out[0].line == " " * 60
    assert out[1].line == "x" * 50 + " " * 9 + "7"


def test_audit_rows_include_zeros(spark):
    empty_h = spark.createDataFrame([], SCHEMAS["stg_headers"])
    empty_l = spark.createDataFrame([], SCHEMAS["stg_lines"])
    for mode, n in (("extract", 6), ("RE-EXTRACT", 6), ("validate", 4), ("process", 8)):
        rows = au.audit_entries(empty_h, empty_l, 1, mode).collect()
        assert len(rows) == n and all(r["count"] == 0 for r in rows)


def test_declared_schema_is_enforced(spark, tmp_path):
    path = str(tmp_path / "po_conv_lines")
    spark.createDataFrame([(1, "x")], "line_location_id_11i bigint, scope_id string") \
        .write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_declared(spark, path, "po_conv_lines")
