"""Joining with a table that is broadcast only when it is small enough."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000  # narrow rows of an id and a few values, some 20 MB


def sized(rows: DataFrame) -> DataFrame:
    """``rows`` with a broadcast hint if there are few; else they are shuffled.

    ``rows`` must be cheap to count, such as a written table of narrow rows.
    """
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows
