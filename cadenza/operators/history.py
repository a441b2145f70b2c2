"""Periods in which something stays the same, from a log of its states.

A window over one thing's log would sort it in a single task, and a few hot things
may own much of the log.  Here the whole log is sorted over all tasks.  Each part of
it is reduced to periods by itself, and a small table of how each part begins and
ends joins the periods that continue in the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.session import cut_lineage

_ROW_BITS = 33  # monotonically_increasing_id: the partition's number, then 33 bits of the row's


def state_periods(log: DataFrame, owner: str, state: str, at: str, ties: list[str]) -> DataFrame:
    """``owner, period, state, first_at, last_at, n`` with periods numbered from 1.

    A period is a row of consecutive log rows with an equal ``state``, in the order
    of ``at``, then ``ties``.  A state that returns later starts a new period.
    """
    rows = cut_lineage(log.select(owner, state, at, *ties))  # sorted through a sample, so read twice
    placed = cut_lineage(rows.orderBy(owner, at, *ties).select(owner, state, at, F.monotonically_increasing_id().alias("_row"))
                         .withColumn("_part", F.shiftright("_row", _ROW_BITS)))
    along = Window.partitionBy("_part", owner).orderBy("_row")
    changed = (F.col(state) != F.lag(state).over(along)).cast("long")
    local = (placed.withColumn("_changed", F.coalesce(changed, F.lit(0))).withColumn("_local", F.sum("_changed").over(along))
             .groupBy("_part", owner, "_local")
             .agg(F.first(state).alias(state), F.min(at).alias("first_at"), F.max(at).alias("last_at"), F.count("*").alias("n")))
    local = cut_lineage(local)

    parts = local.groupBy("_part", owner).agg(F.min_by(state, "_local").alias("_begins"), F.max_by(state, "_local").alias("_ends"),
                                              F.max("_local").alias("_changes"))
    earlier = Window.partitionBy(owner).orderBy("_part")  # at most one row per part of the log
    begins_anew = F.coalesce((F.col("_begins") != F.lag("_ends").over(earlier)).cast("long"), F.lit(1))
    offsets = (parts.withColumn("_new", begins_anew)
               .withColumn("_offset", F.sum(F.col("_new") + F.col("_changes")).over(earlier) - F.col("_changes"))
               .select("_part", owner, "_offset"))
    return (local.join(offsets, ["_part", owner]).groupBy(owner, (F.col("_offset") + F.col("_local")).cast("int").alias("period"))
            .agg(F.first(state).alias(state), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
                 F.sum("n").alias("n")))


def with_changes(periods: DataFrame, owner: str, state: str) -> DataFrame:
    """``periods`` of a sorted array ``state`` with what it ``added`` and ``removed``
    against the period before; the first one adds all it has."""
    none = F.array().cast(periods.schema[state].dataType)
    before = periods.select(owner, (F.col("period") + 1).alias("period"), F.col(state).alias("_before"))
    old = F.coalesce("_before", none)
    return (periods.join(before, [owner, "period"], "left")
            .withColumn("added", F.array_except(state, old)).withColumn("removed", F.array_except(old, state)).drop("_before"))
