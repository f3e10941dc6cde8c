"""Whole cut-overs, checked by reading the written tables back."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from docshift.operators import audit as au
from docshift.operators.replies import latest_replies, settle
from docshift.plans import signoff, stages
from docshift.plans.common import env


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def ids(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def top_ids(e):
    """All interface ids and batches that staging and the target hold."""
    used = set()
    for table, columns in (("stg_headers", ["header_interface_id"]), ("target_rcv", ["interface_id", "header_interface_id"]),
                           ("stg_lines", ["header_interface_id", "interface_transaction_id"])):
        for c in columns:
            used |= {r[0] for r in e[table].select(c).collect()}
    batches = {r[0] for t in ("stg_headers", "stg_lines", "target_rcv") for r in e[t].select("group_id").collect()}
    return used - {None}, batches - {None}


def test_several_ranges_give_what_one_gives(spark, base, tmp_path):
    e = env(spark, base)
    scope = e["po_conv_lines"].agg(F.percentile_approx("scope_id", 0.5)).first()[0]
    ranges = [(None, scope), (scope + 1, None)]
    one, two = (stages.convert(e, au.EXTRACT, r, str(tmp_path / n))[1][-1] for n, r in (("one", None), ("two", ranges)))
    for table in ("lines", "headers"):
        a, b = getattr(one, table), getattr(two, table)
        assert a.count() == b.count() > 0 and a.exceptAll(b).isEmpty()

    _, loads, message = stages.convert(
        env(spark, base, e.cfg.replace(batch_size=5)), au.PROCESS, ranges, str(tmp_path / "load"))
    assert message is None
    staged = ids(loads[-1].lines.filter("process_status = 'interfaced'"), "interface_transaction_id", "group_id")
    written = set()
    for k in range(2):
        written |= ids(spark.read.parquet(f"{tmp_path}/load/range-{k}/rcv_transactions_interface"),
                       "interface_transaction_id", "group_id")
    assert written and written <= staged


def test_latest_reply_wins(spark):
    """Replies and rows made up for the test."""
    replies = spark.createDataFrame(
        [(1, 7, None, "success", None), (3, 7, None, "Error", "revoked"), (2, 7, None, "SUCCESS", None),
         (4, 8, None, "PENDING", None), (5, 7, 70, "SUCCESS", None)],
        "reply_id long, shipment_header_id long, shipment_line_id long, status string, error_message string")
    rows = spark.createDataFrame([(7, 70, "interfaced"), (8, 80, "interfaced"), (9, 90, "interfaced"), (7, 71, "load_error")],
                                 "shipment_header_id long, shipment_line_id long, process_status string").withColumn(
        "error_message", F.lit(None).cast("string"))
    latest = latest_replies(replies)
    assert ids(settle(rows, latest, lines=False), "shipment_line_id", "process_status", "error_message") == {
        (70, "import error", "revoked"), (80, "interfaced", None), (90, "interfaced", None), (71, "load_error", None)}
    assert ids(settle(rows, latest, lines=True), "shipment_line_id", "process_status") == {
        (70, "success"), (80, "interfaced"), (90, "interfaced"), (71, "load_error")}


def test_stale_receipts_are_flagged_in_staging(spark, base, tmp_path):
    first = signoff.flag_stale_receipts(spark, base, out_dir=str(tmp_path)).collect()
    before, after = env(spark, base)["stg_lines"], spark.read.parquet(str(tmp_path / "stg_lines"))
    flagged = [r.transaction_id for r in first if r.flagged]
    assert flagged and len({r.outcome for r in first}) > 1
    changed = after.filter(F.col("transaction_id").isin(*flagged))
    assert ids(changed, "process_status") == {("RE-PROCESS",)}
    rest = ~F.col("transaction_id").isin(*flagged)
    assert after.filter(rest).exceptAll(before.filter(rest)).isEmpty() and after.count() == before.count()
    assert changed.drop("process_status").exceptAll(before.drop("process_status")).isEmpty()
