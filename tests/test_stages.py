"""Properties of the whole stages, on the smallest sample.

Validation, load, reconciliation, re-extraction and streaming have no
single SQL statement; their results are checked by what must hold after
each stage runs.
"""

from __future__ import annotations

import collections
import os

import pytest
from pyspark.sql import functions as F

from docshift.plans import stages
from docshift.plans.common import env
from docshift.streaming import receipts as streaming

PICKED = ("NEW", "VALIDATION ERROR", "IMPORT ERROR")


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _rows(df, *cols):
    return collections.Counter(tuple(r) for r in df.select(*cols).collect())


def test_validation_passes_documents_whole(spark, base, tmp_path):
    e = env(spark, base)
    before_h, before_l = e["stg_headers"], e["stg_lines"]
    run = stages.run_validate(e, out_dir=str(tmp_path / "v"), run_id=7)
    picked_lines = before_l.filter(F.upper("process_status").isin(*PICKED)).count()
    assert run.result.count() == picked_lines

    # Every picked row of a document ends with one status.
    statuses = collections.defaultdict(set)
    for r in run.result.select("shipment_header_id", "process_status").collect():
        statuses[r[0]].add(r[1])
    assert all(len(s) == 1 for s in statuses.values())
    assert {s for v in statuses.values() for s in v} <= {"validated", "validation error"}

    # Unpicked rows are written back unchanged.
    cols = ["transaction_id", "process_status", "error_message", "interface_transaction_id"]
    unpicked = before_l.filter(~F.upper("process_status").isin(*PICKED))
    after = run.lines.join(unpicked.select("transaction_id"), "transaction_id", "left_semi")
    assert _rows(after, *cols) == _rows(unpicked, *cols)
    assert run.lines.count() == before_l.count()
    assert run.headers.count() == before_h.count()

    # New line interface ids are dense from the start offset.
    ids = sorted(r[0] for r in run.result.select("interface_transaction_id").collect())
    assert ids == list(range(1, len(ids) + 1))
    assert run.audit.filter(F.col("run_mode") == "VALIDATE").count() == 4


def test_validation_errors_follow_rule_order(spark, base, tmp_path):
    from docshift.operators.validate import LINE_RULES

    run = stages.run_validate(env(spark, base), out_dir=str(tmp_path / "v"), run_id=8)
    order = {c: i for i, c in enumerate(LINE_RULES + ["sibling_failed"])}
    for r in run.result.select("error_codes", "process_status").collect():
        codes = list(r.error_codes)
        assert codes == sorted(codes, key=order.__getitem__)
        assert (r.process_status == "validated") == (not codes)


def test_load_accepts_plus_rejects_equal_input(spark, base, tmp_path):
    e = env(spark, base)
    picked = e["stg_headers"].filter(F.upper("process_status") == "VALIDATED").count() + \
        e["stg_lines"].filter(F.upper("process_status") == "VALIDATED").count()
    run = stages.run_load_stage(e, out_dir=str(tmp_path / "l"), run_id=9)
    result = run.result.collect()
    assert len(result) == picked
    assert all(r.process_status in ("interfaced", "load_error") for r in result)
    assert all((r.process_status == "load_error") == (r.reject_reason is not None) for r in result)
    written = spark.read.parquet(str(tmp_path / "l" / "rcv_transactions_interface"))
    assert written.count() == sum(1 for r in result if r.entity == "line" and r.process_status == "interfaced")
    # The importer also needs what validation resolved for each line.
    resolved = {"vendor_site_id": "txn_vendor_site_id_r12", "category_id": "category_id_r12",
                "reason_id": "reason_id_r12", "org_id": "org_id_r12", "created_by": "user_id_r12"}
    staged = e["stg_lines"].filter(F.upper("process_status") == "VALIDATED")
    assert _rows(written, "interface_transaction_id", *resolved) <= _rows(
        staged, "interface_transaction_id", *resolved.values())
    assert written.filter("last_update_date IS NULL OR expected_receipt_date IS NULL").isEmpty()


def test_checked_rows_are_written_without_rejects(spark, base, tmp_path):
    checked = stages.load_with_rejects(spark, base, out_dir=str(tmp_path / "w"))
    for entity, table, key in [("header", "rcv_headers_interface", "header_interface_id"),
                               ("line", "rcv_transactions_interface", "interface_transaction_id")]:
        written = spark.read.parquet(str(tmp_path / "w" / table))
        assert _rows(written, key) == _rows(checked.filter(F.col("accepted") & (F.col("entity") == entity)), "interface_id")


def test_appended_rows_are_written(spark, base, tmp_path):
    after = stages.staging_append_new(spark, base, out_dir=str(tmp_path / "n"))
    written = spark.read.parquet(str(tmp_path / "n" / "stg_lines"))
    assert _rows(written, "transaction_id", "process_status") == _rows(after, "transaction_id", "process_status")
    assert not after.filter("source = 'new'").isEmpty()


def test_incremental_extract_rerun_appends_nothing(spark, base, tmp_path):
    e = env(spark, base)
    first = stages.run_extract_incremental(e, out_dir=str(tmp_path / "a"), run_id=1)
    assert first.result.count() > 0
    again = stages.run_extract_incremental(
        e.with_tables(stg_lines=first.lines, stg_headers=first.headers),
        out_dir=str(tmp_path / "b"), run_id=2)
    assert again.result.count() == 0
    assert again.lines.count() == first.lines.count()


def test_full_extract_replaces_staging(spark, base, tmp_path):
    e = env(spark, base)
    run = stages.run_extract(e, out_dir=str(tmp_path / "x"), run_id=3)
    assert run.lines.filter(F.col("process_status") != "new").count() == 0
    assert run.lines.select("transaction_id").distinct().count() == run.lines.count()
    assert run.audit.count() == 6


def test_reextract_purges_flagged_documents(spark, base, tmp_path):
    e = env(spark, base)
    run = stages.run_reextract(e, out_dir=str(tmp_path / "r"), run_id=4)
    flagged = run.lines.filter(F.upper("process_status") == "RE-PROCESS").count() + \
        run.headers.filter(F.upper("process_status") == "RE-PROCESS").count()
    assert flagged == 0
    loaded = e["stg_lines"].filter(F.lower("process_status").isin("interfaced", "success"))
    kept = run.lines.join(loaded.select("transaction_id"), "transaction_id", "left_semi")
    assert kept.count() == loaded.count()
    appended = run.result.select("transaction_id")
    assert appended.join(loaded.select("transaction_id"), "transaction_id", "left_semi").count() == 0


def test_reconcile_marks_and_cascades(spark, base, tmp_path):
    e = env(spark, base)
    run = stages.run_reconcile_stage(e, out_dir=str(tmp_path / "c"), run_id=5)
    rows = run.result.collect()
    assert len(rows) == e["stg_headers"].count() + e["stg_lines"].count()
    assert all(r.error_messages == sorted(set(r.error_messages)) for r in rows)
    assert all(r.process_status == "import error" for r in rows if r.error_messages)


def test_stream_appends_what_the_incremental_extract_appends(spark, base, tmp_path):
    e = env(spark, base)
    batch = stages.run_extract_incremental(e, out_dir=str(tmp_path / "i"), run_id=6)
    streamed = streaming.receipt_stream_staging(spark, base, out_dir=str(tmp_path / "s"))
    assert _rows(streamed, "transaction_id") == _rows(batch.result, "transaction_id")


def test_convert_reports_an_outcome(spark, base, tmp_path):
    outcome, results, message = stages.convert(env(spark, base), "validate", out_dir=str(tmp_path / "m"))
    assert outcome in (stages.OK, stages.WARNING)
    assert len(results) == 1 and results[0].audit.count() == 4
