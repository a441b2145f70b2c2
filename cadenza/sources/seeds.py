"""Ranked name lists (charts) as clean seed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.text import is_blank


def ranked_seeds(entries: DataFrame) -> DataFrame:
    """One row per distinct ``entry_id``; names kept exactly as typed.

    The rank stays with the seed, so later misses leave gaps.  ``usable`` is
    false for a NULL name or one made only of white space.
    """
    return (entries.select("entry_id", "chart_id", "ranking", "query_name", "listed_at")
            .dropDuplicates(["entry_id"])
            .withColumn("usable", ~is_blank(F.col("query_name"))))


def rank_name_lists(lists: DataFrame, chart_col: str, names_col: str) -> DataFrame:
    """Turn one ordered array of names per chart into seed rows ranked from 1."""
    return (lists.select(chart_col, F.posexplode(names_col).alias("pos", "query_name"))
            .select(F.col(chart_col).alias("chart_id"), (F.col("pos") + 1).cast("bigint").alias("ranking"),
                    "query_name"))
