"""Small DataFrame helpers: conforming to a declared layout, tagging entities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns in order with their declared types; a
    column ``df`` lacks becomes a typed NULL."""
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def typed_null(ddl_type: str):
    return F.lit(None).cast(ddl_type)
