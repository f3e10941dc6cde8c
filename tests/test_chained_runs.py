"""Stages run one after another, and masters that hold several versions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from docshift.operators import audit as au
from docshift.plans import stages
from docshift.plans.common import env
from docshift.streaming import receipts as streaming


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_loaded_receipts_wait_for_the_importer(spark, base, tmp_path):
    _, validated, _ = stages.convert(env(spark, base), au.VALIDATE, out_dir=str(tmp_path / "v"))
    ready = env(spark, base).with_tables(stg_lines=validated[-1].lines, stg_headers=validated[-1].headers)
    before = ready["stg_headers"].filter("process_status = 'success'").count()
    _, loaded, message = stages.convert(ready, au.PROCESS, out_dir=str(tmp_path / "p"))
    assert message is None
    assert loaded[-1].headers.filter("process_status = 'success'").count() == before
    assert loaded[-1].headers.filter("process_status = 'interfaced'").count() > 0


def test_ids_never_repeat_over_ranges(spark, base, tmp_path):
    scope = env(spark, base)["stg_lines"].agg(F.percentile_approx("scope_id", 0.5)).first()[0]
    _, results, _ = stages.convert(env(spark, base), au.VALIDATE, [(None, scope), (scope + 1, None)],
                                   out_dir=str(tmp_path / "r"))
    ids = results[-1].lines.filter("interface_transaction_id IS NOT NULL AND process_stage = 'Validation'")
    assert not ids.isEmpty()
    new = ids.groupBy("interface_transaction_id").count()
    assert new.filter("count > 1").count() == 0


def test_a_failing_stage_tells_why(spark, base, monkeypatch):
    def fails(*_):
        raise RuntimeError("no room left")

    monkeypatch.setattr(stages, "run_extract", fails)
    rows = stages.convert_receipts(spark, base, "EXTRACT").collect()
    assert [(r.outcome, r.metric) for r in rows] == [("error", "RuntimeError: no room left")]


def test_stream_reads_a_table_stored_as_a_folder(spark, base, tmp_path):
    spark.read.parquet(f"{base}/receipt_txns.parquet").repartition(3).write.parquet(
        str(tmp_path / "t" / "receipt_txns.parquet"))
    whole = streaming.transaction_stream(spark, base)
    parts = streaming.transaction_stream(spark, str(tmp_path / "t"))
    counts = []
    for k, stream in enumerate((whole, parts)):
        query = (stream.select("transaction_id").writeStream.format("parquet").trigger(availableNow=True)
                 .option("checkpointLocation", str(tmp_path / f"c{k}")).start(str(tmp_path / f"o{k}")))
        query.awaitTermination()
        counts.append(spark.read.parquet(str(tmp_path / f"o{k}")).count())
    assert counts[0] == counts[1] > 0


def test_any_split_of_the_stream_stages_the_same_receipts(spark, base, tmp_path):
    """Each file is a batch of its own, and later receipts come first or last."""
    txns = spark.read.parquet(f"{base}/receipt_txns.parquet")
    whole = {r.transaction_id for r in streaming.receipt_stream_staging(spark, base, out_dir=str(tmp_path / "w")).collect()}
    assert whole
    for name, order in (("up", F.col("transaction_id")), ("down", -F.col("transaction_id"))):
        parts = txns.withColumn("part", F.ntile(3).over(Window.orderBy(order)))
        for k in (1, 2, 3):
            parts.filter(F.col("part") == k).drop("part").coalesce(1).write.mode("append").parquet(str(tmp_path / name))
        e, out = env(spark, base), str(tmp_path / f"{name}-out")
        stream = streaming.transaction_stream(spark, str(tmp_path / name), "*.parquet", files_per_batch=1)
        streaming.start_staging_stream(e, stream, out).awaitTermination()
        staged = streaming.staged_receipts(spark, out).collect()
        assert {r.transaction_id for r in staged} == whole and len(staged) == len(whole)
        assert spark.read.parquet(f"{out}/latest").select("epoch").distinct().count() == 3
