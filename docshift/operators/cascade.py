"""Document-level status cascades.

A receipt document is a shipment header with its lines. Failures spread
across a document by joining rows to the *distinct* ids of failed
documents rather than by a window over each document: the distinct is
pre-aggregated map-side, and a document holding a third of all lines is
split by adaptive skew handling instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALIDATED, VALIDATION_ERROR = "validated", "validation error"
IMPORT_ERROR, INTERFACED, SUCCESS, LOAD_ERROR = "import error", "interfaced", "success", "load_error"


def failed_ids(rows: DataFrame, failed: Column, key: str) -> DataFrame:
    """Distinct non-NULL ``key`` values of rows where ``failed`` holds."""
    return rows.filter(F.coalesce(failed, F.lit(False)) & F.col(key).isNotNull()).select(
        F.col(key).alias(f"__failed_{key}")
    ).distinct()


def flag_members(rows: DataFrame, ids: DataFrame, key: str, out: str) -> DataFrame:
    """Add boolean ``out``: the row's ``key`` is among ``ids`` (as produced
    by :func:`failed_ids` for the same key). NULL keys match nothing."""
    ids = ids.withColumn("__hit", F.lit(True))
    joined = rows.join(ids, rows[key] == ids[f"__failed_{key}"], "left")
    return joined.withColumn(out, F.coalesce(F.col("__hit"), F.lit(False))).drop(
        f"__failed_{key}", "__hit"
    )


def cascade_header_to_lines(lines: DataFrame, headers: DataFrame,
                            out: str = "header_failed") -> DataFrame:
    """Lines whose shipment has a header row in ``validation error``."""
    ids = failed_ids(headers, F.upper(headers["process_status"]) == "VALIDATION ERROR",
                     "shipment_header_id")
    return flag_members(lines, ids, "shipment_header_id", out)


def cascade_to_validated(rows: DataFrame, failed_lines: DataFrame, flag: str,
                         code: str | None = None, errors: str | None = None) -> DataFrame:
    """Rows stored exactly ``validated`` whose document has a failed line
    become ``validation error``; ``flag`` tells which changed, and ``code``
    is appended once to their ``errors`` array when given."""
    ids = failed_ids(failed_lines, F.upper(failed_lines["process_status"]) == "VALIDATION ERROR",
                     "shipment_header_id")
    flagged = flag_members(rows, ids, "shipment_header_id", "__doc_failed")
    hit = F.coalesce((F.col("process_status") == VALIDATED) & F.col("__doc_failed"), F.lit(False))
    changes = {
        flag: hit,
        "process_status": F.when(hit, F.lit(VALIDATION_ERROR)).otherwise(F.col("process_status")),
    }
    if code is not None and errors is not None:
        changes[errors] = F.when(
            hit, F.array_union(F.coalesce(F.col(errors), F.array().cast("array<string>")),
                               F.array(F.lit(code)))
        ).otherwise(F.col(errors))
    return flagged.withColumns(changes).drop("__doc_failed")
