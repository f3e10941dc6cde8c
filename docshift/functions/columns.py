"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

QTY_TYPE = "decimal(28,10)"


def blank_to_null(c: Column) -> Column:
    """The source systems store an empty string as NULL; do the same."""
    return F.nullif(c, F.lit(""))


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Turn empty strings into NULL in every string column of ``df``."""
    changes = {
        f.name: blank_to_null(F.col(f.name))
        for f in df.schema.fields
        if isinstance(f.dataType, StringType)
    }
    return df.withColumns(changes) if changes else df


def in_range(c: Column, lo: int | None, hi: int | None) -> Column:
    """Inclusive range test with open ends; a NULL value never qualifies."""
    cond = c.isNotNull()
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return cond


def like_prefix(value: Column, pattern: Column) -> Column:
    """``value LIKE pattern || '%'`` with ``%`` and ``_`` in the pattern as
    wildcards and no escape character: a backslash in the pattern is matched
    literally."""
    escaped = F.replace(pattern, F.lit("\\"), F.lit("\\\\"))
    return F.like(value, F.concat(escaped, F.lit("%")))


def active_on(start: Column, end: Column, as_of: Column) -> Column:
    """start <= as_of <= end, a NULL bound being open."""
    return (start.isNull() | (start <= as_of)) & (end.isNull() | (end >= as_of))


def not_expired(end: Column, as_of: Column) -> Column:
    """The end date is NULL or strictly after ``as_of``."""
    return end.isNull() | (end > as_of)


def eq_upper(a: Column, b: Column) -> Column:
    return F.upper(a) == F.upper(b)


def status_is(c: Column, *values: str) -> Column:
    """Case-insensitive, untrimmed status test."""
    return F.upper(c).isin([v.upper() for v in values])


def qty(c: Column) -> Column:
    return c.cast(QTY_TYPE)


def error_list(*checks: tuple[str, Column]) -> Column:
    """Array of the codes whose failure condition is true, in rule order.

    A NULL condition counts as passed, so a rule whose inputs are missing
    never adds an error by accident.
    """
    return F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in checks])
    )


def status_from_errors(errors: Column) -> Column:
    return F.when(F.size(errors) == 0, F.lit("validated")).otherwise(F.lit("validation error"))


def joined_errors(errors: Column) -> Column:
    """Render an error array as staging's delimited text, NULL when empty."""
    return F.when(F.size(errors) > 0, F.array_join(errors, "; "))
