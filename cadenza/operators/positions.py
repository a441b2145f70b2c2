"""Gap-free positions within groups that may be very large.

``row_number()`` over ``Window.partitionBy(group)`` sorts a whole group in one
task, which fails when one group holds a large share of the rows.  Here the
ordering column is cut into ranges at approximate quantiles; rows are numbered
within each (group, range) cell, and each cell is offset by the sizes of the
earlier cells of its group.  The cell-count table is small (groups x ranges).
The result is exact: ranges are disjoint and ordered, so only the cut points
are approximate.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.session import cut_lineage

_ROW_BITS = 33  # monotonically_increasing_id: the partition's number, then 33 bits of the row's


def numbered(df: DataFrame, order_col: str, out_col: str) -> DataFrame:
    """All rows numbered from 0 by ``order_col``, without a task that sees them all.

    The sorted rows are kept, so that a lost executor cannot change their order."""
    placed = cut_lineage(cut_lineage(df).orderBy(order_col).withColumn("_row", F.monotonically_increasing_id()))
    placed = placed.withColumn("_part", F.shiftright("_row", _ROW_BITS))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    parts = placed.groupBy("_part").agg(F.count("*").alias("_n")).select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = F.col("_row").bitwiseAND((1 << _ROW_BITS) - 1)
    return placed.join(parts, "_part").withColumn(out_col, F.col("_before") + within).drop("_row", "_part", "_before")


def ordered_positions(df: DataFrame, group_cols: list[str], order_col: str, tie_col: str,
                      out_col: str = "position", start: int = 0, n_ranges: int = 64) -> DataFrame:
    """Number the rows of each group by ``(order_col, tie_col)`` from ``start``."""
    cuts = df.approxQuantile(order_col, [i / n_ranges for i in range(1, n_ranges)], 0.001)
    splits = [float("-inf")] + sorted(set(float(c) for c in cuts if c is not None)) + [float("inf")]
    cells = (Bucketizer(splits=splits, inputCol="__o", outputCol="__cell")
             .transform(df.withColumn("__o", F.col(order_col).cast("double")))
             .drop("__o"))
    cell_key = group_cols + ["__cell"]
    sizes = cells.groupBy(*cell_key).agg(F.count("*").alias("__n"))
    offsets = sizes.withColumn(
        "__offset",
        F.sum("__n").over(Window.partitionBy(*group_cols).orderBy("__cell")
                          .rowsBetween(Window.unboundedPreceding, -1))).fillna(0, ["__offset"])
    within = F.row_number().over(Window.partitionBy(*cell_key).orderBy(order_col, tie_col))
    numbered = cells.withColumn("__rn", within)
    return (numbered.join(offsets.drop("__n"), cell_key)
            .withColumn(out_col, (F.col("__offset") + F.col("__rn") - 1 + start).cast("bigint"))
            .drop("__cell", "__rn", "__offset"))
