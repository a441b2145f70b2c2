"""Exact positions and running totals over one global order of a large table.

A window without partitions would sort the whole table in one task.  Here
Spark's range-partitioned sort spreads the rows, each partition counts its own
part, and the totals of the partitions before it are added.  Only one small row
per partition is shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.session import cut_lineage

_ROW_BITS = 33  # monotonically_increasing_id: the partition's number, then 33 bits of the row's


def with_positions(rows: DataFrame, order_by: list[str], weight: str | None = None) -> DataFrame:
    """``rows`` with ``position``, counted from 0 in the given order.

    With ``weight``, also ``before`` (the weight of all earlier rows) and
    ``total`` (the weight of all rows).

    ``rows`` is sorted through a sample of it, so it should be cheap to compute
    twice.  The sorted rows are checkpointed: a lost executor cannot make Spark
    draw other partition bounds half-way.  Nulls sort first.
    """
    placed = cut_lineage(rows.orderBy(*order_by).withColumn("_row", F.monotonically_increasing_id())
                         .withColumn("_part", F.shiftright("_row", _ROW_BITS)))
    amount = F.col(weight) if weight else F.lit(0)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy("_part").agg(F.count("*").alias("_n"), F.sum(amount).alias("_w"))
             .select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_rows_before"),
                     F.coalesce(F.sum("_w").over(earlier), F.lit(0)).alias("_weight_before"),
                     F.sum("_w").over(Window.partitionBy()).alias("total")))
    numbered = (placed.join(F.broadcast(parts), "_part")  # one row per partition
                .withColumn("position", F.col("_rows_before") + F.col("_row").bitwiseAND((1 << _ROW_BITS) - 1)))
    if not weight:
        return numbered.drop("_row", "_part", "_rows_before", "_weight_before", "total")
    within = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    return (numbered.withColumn("before", F.col("_weight_before") + F.coalesce(F.sum(amount).over(within), F.lit(0)))
            .drop("_row", "_part", "_rows_before", "_weight_before"))
