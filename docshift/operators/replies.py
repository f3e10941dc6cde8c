"""Settling loaded rows by the importer's replies.

Replies are a log: rows are answered again, and successes are revoked. The latest
reply per receipt header or line gives its state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.operators.cascade import IMPORT_ERROR, INTERFACED, SUCCESS


def latest_replies(replies: DataFrame) -> DataFrame:
    """(header, line, status, message) of the highest reply id per header and line."""
    return replies.groupBy(F.col("shipment_header_id").alias("__header"), F.col("shipment_line_id").alias("__line")).agg(
        F.max_by(F.struct(F.upper("status").alias("status"), F.col("error_message").alias("message")), "reply_id")
        .alias("__reply"))


def settle(rows: DataFrame, latest: DataFrame, lines: bool) -> DataFrame:
    """Rows that are ``interfaced`` become ``success`` or ``import error`` by their
    latest reply; with another or no reply they keep waiting."""
    waiting = F.coalesce(F.col("process_status") == INTERFACED, F.lit(False))
    latest = latest.filter(F.col("__line").isNotNull() if lines else F.col("__line").isNull())
    key = rows["shipment_header_id"] == latest["__header"]
    if lines:
        key = key & (rows["shipment_line_id"] == latest["__line"])
    status = F.when(F.col("__reply.status") == "SUCCESS", F.lit(SUCCESS)).when(
        F.col("__reply.status") == "ERROR", F.lit(IMPORT_ERROR)).otherwise(F.col("process_status"))
    message = F.when(F.col("__reply.status") == "ERROR", F.col("__reply.message")).otherwise(F.col("error_message"))
    settled = rows.filter(waiting).join(latest, key, "left").withColumns(
        {"process_status": status, "error_message": message}).drop("__header", "__line", "__reply")
    return settled.unionByName(rows.filter(~waiting))
