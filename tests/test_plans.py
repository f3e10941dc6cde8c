"""Shape of the physical plans: no Python in the hot path, no cartesian
products, and predicates and column pruning reaching the Parquet scans."""

from __future__ import annotations

import os

import pytest

from docshift.plans import lookups, signoff, validation
from docshift.plans.common import env, staged_extract, staged_line_keys

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def scans_of(text: str, table: str) -> list[str]:
    """The formatted scan nodes that read ``table``."""
    nodes = text.split("\n\n")
    return [n for n in nodes if "Scan parquet" in n and f"{table}.parquet" in n]


@pytest.fixture(scope="module")
def e(spark, data_dir):
    return env(spark, os.path.join(data_dir, "sf0.001"))


def test_extract_plan_has_no_python_and_no_cartesian(e):
    lines, headers = staged_extract(e)
    for df in (lines, headers):
        text = plan_text(df)
        assert not [f for f in FORBIDDEN if f in text]


def test_receive_filter_and_scope_reach_the_scan(e):
    text = plan_text(staged_line_keys(e, scope_from=1, scope_to=10**12))
    txn = scans_of(text, "receipt_txns")
    assert txn and all("EqualTo(transaction_type,RECEIVE)" in n for n in txn)
    po = scans_of(text, "po_conv_lines")
    assert po and all("GreaterThanOrEqual(scope_id,1)" in n and "EqualTo(cancel_flag,N)" in n
                      for n in po)


def test_readiness_reads_no_attribute_slots(e):
    text = plan_text(staged_line_keys(e))
    for node in scans_of(text, "receipt_txns"):
        schema = node[node.index("ReadSchema"):]
        assert "attribute" not in schema


def test_lookups_broadcast_small_masters(spark, data_dir):
    df = lookups.resolve_vendor(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(df)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_unmigrated_shipments_group_receipts_without_sorting(spark, data_dir):
    nodes = plan_text(signoff.unmigrated_shipments(spark, os.path.join(data_dir, "sf0.001"))).split("\n\n")
    grouped = [n for n in nodes if "Aggregate" in n and "Keys" in n and "po_line_location_id" in n]
    assert grouped and not [n for n in grouped if "SortAggregate" in n]


def test_numbered_lines_are_written_once(e):
    numbered, _ = validation.numbered_lines(e, None, None)
    assert all("ranged-rows" in f for f in numbered.inputFiles())
