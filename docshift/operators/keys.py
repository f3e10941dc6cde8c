"""Dense, repeatable ids and import batches.

A global ``row_number() over (order by key)`` runs in a single task, and
``monotonically_increasing_id`` leaves gaps that would unbalance the
batches cut by id range. Dense ids are built in three distributed steps
instead:

1. range-partition the rows by the ordering key and sort within each range;
2. count the rows of each range (one small row per range) and turn the
   counts into starting offsets;
3. add each row's position inside its range to its range's offset.

The result equals ``start + row_number() over (order by key) - 1``; rows
that tie on the whole key take consecutive ids in some order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docshift.sources.sinks import materialize

# monotonically_increasing_id keeps the partition index in the upper 31 bits
# and the row's position inside the partition in the lower 33 bits.
_POSITION_BITS = 33


def dense_ids(df: DataFrame, order: list[Column], start: int, out: str,
              ranges: int | None = None) -> DataFrame:
    """Add ``out``: dense ids from ``start`` in the order of ``order``."""
    spark = df.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("__range", F.spark_partition_id())
        .withColumn(
            "__pos",
            F.monotonically_increasing_id()
            - F.shiftleft(F.col("__range").cast("bigint"), _POSITION_BITS),
        )
    )
    # Positions and range counts must come from one computation of the
    # ranges: written once, they cannot drift between the two reads.
    ranged = materialize(ranged, "ranged-rows")
    counts = ranged.groupBy("__range").agg(F.count(F.lit(1)).alias("__n"))
    # At most ``n`` rows: one per range, so the window below is tiny.
    offsets = counts.select(
        F.col("__range").alias("__orange"),
        (F.sum("__n").over(Window.orderBy("__range")) - F.col("__n")).alias("__offset"),
    )
    joined = ranged.join(F.broadcast(offsets), ranged["__range"] == offsets["__orange"], "inner")
    return joined.withColumn(
        out, (F.lit(start) + F.col("__offset") + F.col("__pos")).cast("bigint")
    ).drop("__range", "__pos", "__orange", "__offset")


def header_order() -> list[Column]:
    """Processing order of headers: shipment, ship-to code, site code,
    scope, NULLs first."""
    return [F.col(c).asc_nulls_first() for c in
            ("shipment_header_id", "ship_to_location_code", "vendor_site_code", "scope_id")]


def line_order() -> list[Column]:
    return [F.col("transaction_id").asc_nulls_first()]


def round_half_away(x: Column) -> Column:
    """Round an exact decimal half away from zero to an integer."""
    return F.round(x.cast("decimal(38,6)"), 0).cast("bigint")


def batch_plan(headers: DataFrame, batch_size: int) -> DataFrame:
    """One row: min, max and count of interfaced header ids, the number of
    batches n = round(count / size) above ``batch_size`` headers (else 1) and
    the id width w = round((max - min) / n) of a batch."""
    s = headers.agg(
        F.min("header_interface_id").alias("m"),
        F.max("header_interface_id").alias("mx"),
        F.count(F.lit(1)).alias("c"),
    )
    n = F.when(F.col("c") > batch_size,
               round_half_away(F.col("c").cast("decimal(38,6)") / F.lit(batch_size))).otherwise(1)
    s = s.withColumn("n", n)
    w = round_half_away((F.col("mx") - F.col("m")).cast("decimal(38,6)") / F.col("n"))
    return s.withColumn("w", w)


def header_batches(headers: DataFrame, batch_size: int, batch_base: int) -> DataFrame:
    """Group ids for interfaced headers, cut by interface id range.

    The plan's two scalars enter the row-level expression as scalar
    subqueries, evaluated once, so no data passes through the driver and
    no join is needed. No interfaced header means no rows and no error.
    """
    plan = batch_plan(headers, batch_size)
    m = plan.select("m").scalar()
    w = plan.select("w").scalar()
    group = (F.lit(batch_base) + F.floor((F.col("header_interface_id") - m) / (w + 1))).cast("bigint")
    return headers.withColumn("group_id", group)


def batch_by_header(batched_headers: DataFrame) -> DataFrame:
    """(header interface id, group id), one row per id."""
    return batched_headers.groupBy(F.col("header_interface_id").alias("__bh")).agg(
        F.min("group_id").alias("__bg"))


def line_batches(lines: DataFrame, batched_headers: DataFrame) -> DataFrame:
    """Lines of batched headers with their header's group id; a document is
    never split. Lines without such a header are not returned."""
    hb = batch_by_header(batched_headers)
    ln = lines.drop("group_id").join(hb, lines["header_interface_id"] == hb["__bh"], "inner")
    return ln.withColumnRenamed("__bg", "group_id").drop("__bh")
