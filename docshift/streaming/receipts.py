"""Continuous staging of receive transactions as they land.

New legacy transactions arrive as Parquet files. A Structured Streaming query joins
each micro-batch to the converted POs, receipt headers and lines and legacy masters,
and stages the latest receipt of each PO shipment in the batch.

A later batch may bring a later receipt of a shipment. Each batch therefore also notes
which receipt it found to be the latest per shipment, staged or not, and readers of the
staged receipts take those that no later one replaces. So transactions stage the same
receipts however they are split into files and batches, and the query keeps no state.

Exactly-once appends: every micro-batch writes to its own ``epoch=N`` folders with
overwrite. A batch replayed after a failure rewrites the same folders, and the
checkpoint in the shared folder lets the query resume after a lost driver or executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from docshift.config import RunConfig
from docshift.functions.columns import blanks_to_null
from docshift.operators import extract as ex
from docshift.operators.frames import conform
from docshift.plans.common import Env, env
from docshift.sources.schemas import SCHEMAS
from docshift.sources.sinks import materialize, new_run_dir
from docshift.sources.staging import append_new


def transaction_stream(spark: SparkSession, folder: str, pattern: str = "receipt_txns*.parquet",
                       files_per_batch: int = 1000) -> DataFrame:
    """Receiving transactions landing under ``folder``, in files or in folders
    of files whose name fits ``pattern``. Many files make one micro-batch, so
    the static tables are read once for all of them."""
    src = (spark.readStream.schema(SCHEMAS["receipt_txns"])
           .option("maxFilesPerTrigger", files_per_batch)
           .parquet(f"{folder.rstrip('/')}/{pattern}"))
    return blanks_to_null(src)


LATEST = "po_line_location_id bigint, latest bigint, epoch bigint"


def start_staging_stream(e: Env, txns: DataFrame, out_dir: str, scope_from=None, scope_to=None,
                         available_now: bool = True):
    """Start the query; staged lines land under ``out_dir/appended``, and the latest
    receipt per shipment and batch under ``out_dir/latest``."""
    staged_at_start = e["stg_lines"].select("transaction_id")

    def stage_batch(batch: DataFrame, epoch_id: int) -> None:
        arrived = e.tables.with_tables(receipt_txns=batch)
        candidates = ex.receipt_candidates(arrived, e.masters, e.cfg, scope_from, scope_to)
        winners = materialize(ex.latest_receipt(candidates, ex.LINE_FIELDS), "latest-arrived")
        winners.select("po_line_location_id", F.col("transaction_id").alias("latest")).write.mode("overwrite").parquet(
            f"{out_dir}/latest/epoch={epoch_id}")
        lines = ex.stage_lines(winners, e.tables, e.masters, e.cfg)
        append_new(staged_at_start, lines, "transaction_id").write.mode("overwrite").parquet(
            f"{out_dir}/appended/epoch={epoch_id}")

    writer = txns.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint").foreachBatch(stage_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def staged_receipts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lines that a stream staged under ``out_dir`` and no later receipt replaces,
    with the ``epoch`` of their batch."""
    schema = StructType(SCHEMAS["stg_lines"].fields + [StructField("epoch", LongType())])
    lines = spark.read.schema(schema).parquet(f"{out_dir}/appended")
    latest = spark.read.schema(LATEST).parquet(f"{out_dir}/latest").groupBy(
        F.col("po_line_location_id").alias("__shipment")).agg(F.max("latest").alias("__latest"))
    staged = lines.join(latest, (lines["po_line_location_id"] == latest["__shipment"])
                        & (lines["transaction_id"] == latest["__latest"]), "left_semi")
    # A transaction that is landed again in a later batch is staged there, too.
    first = F.min(F.struct("epoch", *[c for c in lines.columns if c != "epoch"])).alias("row")
    return staged.groupBy("transaction_id").agg(first).select("row.*")


def receipt_stream_staging(spark: SparkSession, base: str, scope_from: int | None = None,
                           scope_to: int | None = None, out_dir: str | None = None,
                           cfg: RunConfig | None = None) -> DataFrame:
    """Run the staging stream over the transactions present under ``base``
    until they are all processed, and return the receipts it staged."""
    e = env(spark, base, cfg)
    out_dir = out_dir or new_run_dir(spark, "receipt-stream")
    query = start_staging_stream(e, transaction_stream(spark, base), out_dir, scope_from, scope_to)
    query.awaitTermination()
    columns = ["transaction_id", "shipment_header_id", "scope_id", "po_line_location_id", "vendor", "vendor_site_code",
               "uom", "receipt_quantity", "process_status", "process_stage"]
    if query.lastProgress is None:  # no transactions, so no batch
        none = conform(spark.createDataFrame([], SCHEMAS["stg_lines"]), SCHEMAS["stg_lines"])
        return none.select(F.lit(None).cast("bigint").alias("epoch"), *columns)
    return staged_receipts(spark, out_dir).select("epoch", *columns)
